"""Synthetic test data, including deliberately malformed dates, CSV text and JSON."""

import json
import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formcast.schemas import TABLES

NAN = float("nan")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "Date,Player,Team,Result,PTS,AST,TRB,TOV,FG%,3P%,FT%,+/-"
BAD_DATES = [
    None,
    "",
    "tbd",
    "2024-10",
    "2024-02-30",
    "2023-02-29",
    "2024-13-01",
    "2024-1-05",
    "2024-01-5 ",
    "2024-01-5T",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T00:00",
    "+024-01-05",
    "0000-01-05",
    "２０２４-01-05",
]
LEAGUES = ["north", "North", "süd"]
TEAMS = ["BOS", "bos", "BOS ", "A-B", "A", "B-C", "C", "", "0", "Ａ", "\U0001f3c0"]
PLAYERS = [
    "Ana",
    "ana",
    " Ana ",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    'Al "Ace" Ray',
    "Ray, Jr.",
    "",
    "null",
    "back\\slash\\",
    "two\r\nlines",
    "#1",
    "Ａ",
    "\U0001f3c0",
]
DAYS = [date(2023, 12, 25) + timedelta(days=11 * step) for step in range(46)]
DAYS += [date(2023, 12, 31), date(2024, 1, 1), date(2025, 4, 15), date(2025, 4, 16)]
MODEL_TABLES = ("saved_scalers", "saved_networks")


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def frame(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(output_dir: Path, models_dir: str, rows: dict[str, list[dict]]) -> str:
    """Write every table as Parquet to `output_dir` and return the directory path.

    Tables missing from `rows` are empty, except model tables, which are copied from `models_dir`.
    """
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        if name in MODEL_TABLES and name not in rows:
            shutil.copyfile(
                Path(models_dir, f"{name}.parquet"), output_dir / f"{name}.parquet"
            )
        else:
            pq.write_table(
                make_arrow_table(name, rows.get(name, [])),
                output_dir / f"{name}.parquet",
            )
    return str(output_dir)


def make_line(
    line_id: int,
    game_date: str | None,
    player: str | None,
    team: str | None,
    **overrides,
):
    base_fields = {
        "line_id": line_id,
        "game_date": game_date,
        "player": player,
        "team": team,
    }
    return (
        {"league": "north", "received_at": datetime(2025, 1, 1)}
        | base_fields
        | overrides
    )


def make_export(
    export_id: int, csv_text: str, dataset="club", exported_at=datetime(2025, 1, 1)
):
    return dict(
        export_id=export_id, dataset=dataset, exported_at=exported_at, csv_text=csv_text
    )


def make_response(
    response_id: int, body, fetched_at=datetime(2025, 1, 1), http_status=200
):
    body = json.dumps({"data": body}) if isinstance(body, list) else body
    return dict(
        response_id=response_id,
        fetched_at=fetched_at,
        http_status=http_status,
        body=body,
    )


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows for small tables with many edge-case values, nulls, duplicates and hot keys."""
    rng = random.Random(7)
    return {
        "box_scores": _make_edge_case_lines(rng),
        "box_exports": _make_edge_case_exports(rng),
        "feed_responses": _make_edge_case_responses(rng),
        "forecast_requests": _make_edge_case_requests(rng),
        "forecast_log": _make_edge_case_forecasts(rng),
        "loss_history": _make_edge_case_losses(rng),
    }


def _maybe_replace(rng, value, *replacements):
    return rng.choice(replacements or [None]) if rng.random() < 0.15 else value


def _random_timestamp(rng, day: date) -> datetime:
    delay = timedelta(
        days=rng.choice([0, 0, 1, 400]), microseconds=rng.choice([0, 7, -1])
    )
    return datetime(day.year, day.month, day.day) + delay


def _make_edge_case_lines(rng) -> list[dict]:
    lines = []
    for line_id in rng.sample(range(-(2**50), 2**50), 1500):
        day = rng.choice(DAYS)
        int_stats = {
            name: _maybe_replace(rng, rng.randrange(9))
            for name in "ast trb tov fga tpa fta".split()
        }
        float_stats = {
            name: _maybe_replace(rng, rng.random(), None, NAN)
            for name in ("fg_pct", "tp_pct", "mp")
        }
        lines.append(
            make_line(
                line_id,
                _maybe_replace(rng, str(day), *BAD_DATES),
                _maybe_replace(rng, rng.choice([rng.choice(PLAYERS), "Others"])),
                _maybe_replace(rng, rng.choice(TEAMS)),
                league=rng.choice(LEAGUES),
                game_id=_maybe_replace(rng, rng.randrange(2)),
                result=_maybe_replace(
                    rng, rng.choice(["W 9-1", "W", "L 1-9", "w", " W", ""])
                ),
                venue=_maybe_replace(
                    rng, rng.choice(["Home", "Home", "Away", "home", "Home "])
                ),
                pts=_maybe_replace(rng, rng.randrange(41), None, None, None, 997, -3),
                ft_pct=_maybe_replace(rng, 0.1, None, NAN),
                plus_minus=_maybe_replace(rng, rng.randrange(-20, 20)),
                received_at=_random_timestamp(rng, day),
                **int_stats,
                **float_stats,
            )
        )
    lines.append(make_line(0, "tbd", None, None, league="undated"))
    lines += (
        rng.choices(lines, k=100)
        + [make_line(1, "2025-04-15", "Ana", "BOS", pts=1)] * 700
    )
    rng.shuffle(lines)
    return lines


def _make_edge_case_exports(rng) -> list[dict]:
    numeric_values = [
        "5",
        "+5",
        "-0",
        "007",
        "5.",
        ".5",
        ".",
        "1e3",
        " 5",
        "NA",
        "DNP",
        "",
        "9" * 20,
    ]
    column_values = {
        "Date": ["2024-03-01"] * 4
        + ["2023-12-31", '"2025-01-01"', "2024-02-30", "N/A"],
        "Player": [
            "Zoë",
            " Ana ",
            '"Ray, Jr."',
            '"Al ""Ace"""',
            '""',
            '""""',
            "null",
            "a\\",
            "A",
        ],
    }
    headers = [
        HEADER,
        f",{HEADER},Notes",
        "Unnamed: 0,Home/Away," + ",".join(reversed(HEADER.split(","))),
        HEADER.replace("Team", '"Team"') + ',"Notes, more"',
        HEADER.replace("PTS", "Points").replace("Date", "date"),
    ]
    csv_texts = ["", "\n\r\n", BYTE_ORDER_MARK, HEADER, f"{HEADER}\ncut"]
    csv_texts.append(f"{HEADER}\n2023-01-01" + ",1" * 11)
    for _ in range(40):
        header = rng.choice(headers)
        columns = header.replace('"Notes, more"', "Notes").split(",")
        rows = [
            ",".join(
                rng.choice(
                    column_values.get(name)
                    or [_maybe_replace(rng, "5", *numeric_values)]
                )
                for name in columns
            )
            for _ in range(rng.randrange(1, 12))
        ]
        rows += [
            rows[0],
            "",
            " ",
            rows[0] + ",extra",
            rows[0] + '\n"open,' + "1," * 10 + "1",
        ]
        rows = [header, *rng.sample(rows, len(rows)), _maybe_replace(rng, "", header)]
        csv_texts.append(
            _maybe_replace(rng, "", BYTE_ORDER_MARK, "\n")
            + rng.choice(["\n", "\r\n"]).join(rows)
        )
    datasets = ["007", "7", "Club", "club", "", "a/b=c%d *", "jaluñia", "x" * 300]
    return [
        make_export(
            export_id,
            csv_text,
            rng.choice(datasets),
            datetime(2025, 4, rng.randrange(13, 17), rng.choice([0, 23])),
        )
        for export_id, csv_text in enumerate(csv_texts)
    ]


def _make_edge_case_responses(rng) -> list[dict]:
    def make_team():
        code = rng.choice(TEAMS)
        maybe_malformed = _maybe_replace(rng, code, {}, '{"code":"A"}')
        return rng.choice([code, code, {"code": code, "name": "Ü"}, maybe_malformed])

    def make_record():
        fields = {
            "id": rng.randrange(120),
            "league": rng.choice(LEAGUES),
            "date": _maybe_replace(rng, str(rng.choice(DAYS)), *BAD_DATES),
            "season": 2024,
            "status": rng.choice(["Pre", "Pre", "Q4", "Final", "Final", "final"]),
            "home_team": make_team(),
            "visitor_team": make_team(),
            "score": rng.choice(
                ["10-20", "0-0", "007-1", "1-2\n", "1234567890-1", "", "-1-2"]
            ),
        }
        included_fields = [
            name
            for name in rng.sample(list(fields), len(fields))
            if rng.random() < 0.97
        ]
        return {
            name: fields[name] if rng.random() < 0.97 else None
            for name in included_fields
        }

    records = [make_record() for _ in range(250)]
    bodies = [rng.choices(records, k=rng.randrange(1, 15)) for _ in range(50)]
    valid_json = json.dumps({"data": records[:3], "meta": {"next": [1, {}]}}, indent=1)
    bodies += [
        valid_json,
        valid_json[:-1],
        valid_json + " junk",
        valid_json + valid_json,
        f"[{valid_json}]",
        f" {valid_json}\n",
    ]
    bodies += [None, "", "null", "7", "{}", '{"data": null}', [], [{}, {}]]
    bodies += ["<html>", "{'data': []}"]
    return [
        make_response(
            response_id,
            body,
            _random_timestamp(rng, rng.choice(DAYS[:4])),
            _maybe_replace(rng, 200, None, 500),
        )
        for response_id, body in enumerate(rng.sample(bodies * 2, 2 * len(bodies)))
    ]


def _make_edge_case_requests(rng) -> list[dict]:
    team_lists = [None, [], [None]] + [
        rng.choices([*TEAMS, None, "???"], k=6) for _ in range(12)
    ]
    return [
        {
            "request_id": request_id,
            "league": rng.choice([*LEAGUES, "unknown"]),
            "teams": teams,
        }
        for request_id, teams in enumerate(team_lists)
    ]


def _make_edge_case_forecasts(rng) -> list[dict]:
    forecasts = []
    for forecast_id in range(400):
        day = rng.choice(DAYS)
        forecasts.append(
            {
                "forecast_id": forecast_id,
                "model_name": (
                    rng.choice(["old", "older"])
                    if forecast_id > 8
                    else f"once-{forecast_id}"
                ),
                "league": rng.choice([*LEAGUES, "unknown"]),
                "team": _maybe_replace(rng, rng.choice(TEAMS)),
                "game_date": day,
                "predicted_pts": _maybe_replace(rng, rng.uniform(0, 60), None, NAN),
                "issued_at": _random_timestamp(rng, day),
            }
        )
    return forecasts + rng.choices(forecasts, k=60)


def _make_edge_case_losses(rng) -> list[dict]:
    entries = [(0, epoch, NAN) for epoch in range(1, 20)] + [(1, 5, None)]
    entries += [(2, epoch, 1.0) for epoch in range(1, 17)] + [(2, 17, 0.5)]
    for run_id in range(3, 15):
        for epoch in rng.choices(range(1, 60), k=rng.randrange(5, 80)):
            entries.append(
                (
                    run_id,
                    epoch,
                    _maybe_replace(rng, float(rng.randrange(30)), None, NAN),
                )
            )
    return [
        {"entry_id": entry_id, "run_id": run_id, "epoch": epoch, "val_loss": loss}
        for entry_id, (run_id, epoch, loss) in enumerate(entries)
    ]

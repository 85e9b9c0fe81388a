"""Test reports on small synthetic datasets against hand-calculated values."""

from datetime import date, datetime

import pytest

from formcast.plans import (
    exports,
    feed,
    form,
    matchups,
    scoring,
    updates,
)
from formcast.schemas import MATCHUP_INPUTS
from tests.compare import assert_rows_equal
from tests.made_up import HEADER, NAN, make_export, make_line, make_response

pytestmark = pytest.mark.background

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 3, 6))
LATE_ARRIVAL = datetime(2025, 3, 5)


def side(line_id, game_id, game_date, player, team, pts, result, **overrides):
    return make_line(
        line_id,
        str(game_date),
        player,
        team,
        game_id=game_id,
        pts=pts,
        result=result,
        **overrides,
    )


# A beats B 30-20 and loses 10-40; then B and C draw 20-20. Line 4 arrives late.
SEASON_LINES = [
    side(1, 1, FIRST, "Ana", "A", 18, "W", ast=1),
    side(2, 1, FIRST, "Al", "A", 12, "W", ast=2),
    side(3, 1, FIRST, "Bo", "B", 20, "L", ast=3),
    side(4, 2, SECOND, "Ana", "A", 10, "L", ast=5, received_at=LATE_ARRIVAL),
    side(5, 2, SECOND, "Bo", "B", 40, "W", fg_pct=NAN),
    side(6, 3, THIRD, "Bo", "B", 20, "L", ast=6, fg_pct=0.5),
    side(7, 3, THIRD, "Cy", "C", 20, "L", ast=7),
]
# With an EMA span of 5, each game has 2/3 the weight of the next one.
FORM_A = 18.0
FORM_B = 32.0
LAST_FORM_B = (20 + 40 * 2 / 3 + 20 * 4 / 9) / (19 / 9)


def make_linear_model(name, weights, bias):
    """Build saved-model rows for a network with no hidden layers and a scaler that subtracts 1."""
    ones = [1.0] * len(weights)
    layer = {"weights": [list(weights.values())], "biases": [bias]}
    return {
        "saved_scalers": [
            dict(model_name=name, features=list(weights), means=ones, scales=ones)
        ],
        "saved_networks": [dict(model_name=name, layers=[layer])],
    }


def make_export_csv(*points):
    return "\n".join(
        [HEADER, *[f"2024-03-01,Ana,A,W,{pts},1,1,1,.5,.5,.5,+1" for pts in points]]
    )


def make_game(game_id, game_date, home, visitor, score, status="Final"):
    teams = {"home_team": home, "visitor_team": visitor}
    return dict(
        id=game_id,
        league="north",
        date=str(game_date),
        score=score,
        status=status,
        **teams,
    )


def test_infers_column_types(spark, tables_with):
    csv_text = ",PTS,AST,FG%,Note,Gap\n0,5,+1,.5,x,NA\n1,NA,2,1,3,\ncut,off"
    files = [make_export(1, csv_text), make_export(2, "")]
    assert_rows_equal(
        exports.infer_export_types(spark, tables_with(box_exports=files)),
        [
            (1, 1, "Unnamed: 0", 2, "bigint", False),
            (1, 2, "PTS", 1, "bigint", False),
            (1, 3, "AST", 2, "bigint", True),
            (1, 4, "FG%", 2, "double", True),
            (1, 5, "Note", 2, "string", False),
            (1, 6, "Gap", 0, "double", True),
        ],
    )


def test_file_validation(spark, tables_with):
    malformed_csv = make_export_csv(1, 2).replace("03-01", "02-30", 1) + '\ncut,"off'
    files = [
        make_export(1, malformed_csv),
        make_export(2, make_export_csv(1).replace("AST", "ast")),
        make_export(3, make_export_csv()),
    ]
    assert_rows_equal(
        exports.validate_box_exports(spark, tables_with(box_exports=files)).drop(
            "dataset"
        ),
        [(1, 3, 1, 1, "", True), (2, 1, 0, 0, "AST", False), (3, 0, 0, 0, "", False)],
    )


def test_changes_between_snapshots(spark, tables_with):
    snapshots = {
        1: make_export_csv(1, 2),
        3: make_export_csv(1, 1, 1, 3),
        6: make_export_csv(2),
    }
    # Add an index column so that identical rows are not deduplicated.
    indexed_snapshots = {
        day: "\n".join(f"{n or ''},{row}" for n, row in enumerate(text.splitlines()))
        for day, text in snapshots.items()
    }
    files = [
        make_export(day, text, "club", datetime(2025, 1, day))
        for day, text in indexed_snapshots.items()
    ]
    assert_rows_equal(
        exports.snapshot_changes(spark, tables_with(box_exports=files)).drop("dataset"),
        [(FIRST, None, 2, 2, 0), (SECOND, FIRST, 4, 3, 1), (THIRD, SECOND, 1, 1, 4)],
    )


def test_score_reconciliation(spark, tables_with):
    games = [
        make_game(1, FIRST, "B", "A", "20-30"),
        make_game(2, SECOND, "A", "B", "10-41"),
    ]
    games += [
        make_game(3, THIRD, "A", "C", "5-20"),
        make_game(4, FIRST, "A", "B", "30:20"),
    ]
    responses = [make_response(1, [*games, make_game(5, FIRST, "A", "B", "2-0", "Q1")])]
    tables = tables_with(box_scores=SEASON_LINES, feed_responses=responses)
    actual_df = feed.reconcile_feed_scores(spark, tables)
    assert_rows_equal(
        actual_df.drop("league", "game_date", "home_team", "visitor_team"),
        [
            (1, 20, 30, 20, 30, "match"),
            (2, 10, 41, 10, 40, "mismatch"),
            (3, 5, 20, None, 20, "no_lines"),
            (4, None, None, 30, 20, "no_score"),
        ],
    )


def test_ema_span_search_errors(spark, tables_with):
    # Both second-game forecasts are off by 20. B's third is 40 with span 1 and 32 with span 5.
    assert_rows_equal(
        form.ema_span_search(spark, tables_with(box_scores=SEASON_LINES)).filter(
            "span IN (1, 5)"
        ),
        [(1, 3, 20.0, 20.0), (5, 3, 52 / 3, (944 / 3) ** 0.5)],
    )


def test_team_coverage(spark, tables_with):
    lines = [
        *SEASON_LINES,
        SEASON_LINES[0],
        make_line(8, "tbd", None, "a"),
        make_line(9, str(FIRST), "Di", None),
    ]
    assert_rows_equal(
        form.available_teams(spark, tables_with(box_scores=lines)).drop("league"),
        [
            ("A", 4, 2, 2, FIRST, SECOND),
            ("B", 3, 1, 3, FIRST, THIRD),
            ("C", 1, 1, 1, THIRD, THIRD),
            ("a", 1, 0, 0, None, None),
        ],
    )


def test_first_line_per_player_game(spark, tables_with):
    entries = [
        (5, "Ana", 9),
        (5, "Ana", 9),
        (2, "Ana", None),
        (7, "Al", 3),
        (8, "Al", 4),
    ]
    lines = [
        make_line(line_id, str(FIRST), player, "A", pts=pts)
        for line_id, player, pts in entries
    ]
    actual_df = form.first_line_per_player_game(spark, tables_with(box_scores=lines))
    assert_rows_equal(
        actual_df.select(
            "player", "line_id", "pts", "n_rows", "n_entries", "pts_conflict"
        ),
        [("Ana", 2, None, 3, 2, False), ("Al", 7, 3, 2, 2, True)],
    )


def test_head_to_head(spark, tables_with):
    assert_rows_equal(
        matchups.head_to_head(spark, tables_with(box_scores=SEASON_LINES)).drop(
            "league"
        ),
        [
            ("A", "B", "A-B", 2, 1, 1, 50.0, SECOND),
            ("B", "C", "B-C", 1, 0, 0, 40.0, THIRD),
        ],
    )


def test_logged_forecast_calibration(spark, tables_with):
    forecasts = [
        ("A", SECOND, 14.0),
        ("B", FIRST, 21.0),
        ("C", THIRD, 25.0),
        ("B", SECOND, 35.0),
    ]
    common_fields = dict(model_name="old", league="north", issued_at=LATE_ARRIVAL)
    log_rows = [
        dict(common_fields, forecast_id=i, team=team, game_date=day, predicted_pts=pts)
        for i, (team, day, pts) in enumerate(
            [*forecasts, ("A", FIRST, NAN), ("C", FIRST, 9.0)]
        )
    ]
    assert_rows_equal(
        scoring.predicted_vs_actual(
            spark, tables_with(box_scores=SEASON_LINES, forecast_log=log_rows * 2)
        ),
        [
            ("old", 1, 1, 10, 10, 10.0, 14.0, -4.0),
            ("old", 7, 2, 20, 20, 20.0, 23.0, -3.0),
            ("old", 20, 1, 40, 40, 40.0, 35.0, 5.0),
        ],
    )


def test_saved_network_calibration(spark, tables_with):
    tables = tables_with(
        box_scores=SEASON_LINES, **make_linear_model("player_deep", {"ast": 2.0}, 12.0)
    )
    actual_df = scoring.saved_network_calibration(spark, tables)
    assert_rows_equal(
        actual_df.select("bin_no", "n_rows", "mean_residual"),
        [(1, 1, -10.0), (2, 1, -2.0), (6, 1, 6.0), (7, 3, -2 / 3), (20, 1, 30.0)],
    )


def test_input_importance(spark, tables_with):
    # Predictions are 12 and 14. Ablating ast makes both 12; ablating tov increases both by 3.
    model = make_linear_model("player_deep", {"ast": 2.0, "tov": 3.0, "mp": 0.0}, 15.0)
    assert_rows_equal(
        scoring.network_input_importance(
            spark, tables_with(box_scores=SEASON_LINES[:2] * 2, **model)
        ),
        [
            ("ast", 2, 20.0, 18.0, -2.0),
            ("tov", 2, 20.0, 17.0, -3.0),
            ("mp", 2, 20.0, 20.0, 0.0),
        ],
    )
    assert scoring.network_input_importance(spark, tables_with(**model)).isEmpty()


def test_roster_forecast(spark, tables_with):
    # Al missed A's last game. Bo's null assists count as 0, and Cy's May game is after the cutoff.
    extra_lines = [
        side(8, 3, THIRD, "Bea", "B", 0, "L"),
        side(9, 9, "2025-05-01", "Cy", "C", 0, "L"),
    ]
    model = make_linear_model("player_compact", {"ast": 2.0}, 12.0)
    assert_rows_equal(
        scoring.roster_forecast(
            spark, tables_with(box_scores=SEASON_LINES * 2 + extra_lines, **model)
        ),
        [
            ("north", "A", "Ana", SECOND, 2, 16.0, 16.0),
            ("north", "B", "Bo", THIRD, 3, 16.0, 26.0),
            ("north", "B", "Bea", THIRD, 1, 10.0, 26.0),
            ("north", "C", "Cy", THIRD, 1, 24.0, 24.0),
        ],
    )


def test_upcoming_game_forecast(spark, tables_with):
    games = [
        make_game(8, THIRD, "B", "A", None, "Pre"),
        make_game(9, THIRD, "A", "C", None, "Pre"),
    ]
    model = make_linear_model(
        "matchup_compact", dict.fromkeys(MATCHUP_INPUTS, 1.0), 8.0
    )
    tables = tables_with(
        box_scores=SEASON_LINES, feed_responses=[make_response(1, games)], **model
    )
    assert_rows_equal(
        scoring.upcoming_game_forecast(spark, tables).select(
            "team_b",
            "pts_ema_5_a",
            "pts_ema_5_b",
            "days_rest_b",
            "home_a",
            "predicted_total",
        ),
        [
            ("B", FORM_A, FORM_B, 3, 0, 18.0 + 19 + 32 + 31 + 7),
            ("C", FORM_A, None, None, 1, None),
        ],
    )


def test_refresh_classifies_changes(spark, tables_with):
    lines = [
        *SEASON_LINES,
        side(8, 2, SECOND, "Bea", "B", 0, "W", received_at=LATE_ARRIVAL),
    ]
    actual_df = updates.refresh_matchup_features(spark, tables_with(box_scores=lines))
    assert_rows_equal(
        actual_df.select("game_date", "total_points", "change_kind"),
        [(FIRST, 50, "kept"), (SECOND, 50, "inserted"), (THIRD, 40, "revised")],
    )

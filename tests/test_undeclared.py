"""Test schema inference against plain Python. The edge-case CSV and JSON inputs are synthetic."""

import csv
import io
import json
import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from formcast.plans import exports, feed
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.storage import new_scratch_path
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.made_up import BYTE_ORDER_MARK, make_export, frame, make_response
from tests.test_text_properties import reference_parse_date

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean"}
NUMERIC_PARSERS = {
    "bigint": (r"[+-]?[0-9]+", int),
    "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", float),
}


def typed(cells):
    """Return a column's inferred type and its values cast to that type."""
    cells = [
        None if cell in ("", "NA", "N/A", "NaN", "null") else cell for cell in cells
    ]
    for dtype, (pattern, convert) in NUMERIC_PARSERS.items():
        if any(cells) and all(re.fullmatch(pattern, cell) for cell in cells if cell):
            return dtype, [cell and convert(cell) for cell in cells]
    return "string" if any(cells) else "double", cells


def reference_cells(export_id, csv_text):
    lines = io.StringIO(csv_text.removeprefix(BYTE_ORDER_MARK) + "\nend", newline="")
    header, *records = list(filter(None, csv.reader(lines)))[:-1] or [[]]
    valid_records = {
        n: cells
        for n, cells in enumerate(records, start=1)
        if len(cells) == len(header)
    }
    if "Date" not in header or not valid_records:
        return
    dtypes, columns = zip(*map(typed, zip(*valid_records.values())))
    first_record_nos = {}
    for (record_no, cells), values in zip(valid_records.items(), zip(*columns)):
        if (reference_parse_date(cells[header.index("Date")]) or date.min).year >= 2024:
            first_record_nos.setdefault(values, record_no)
    for values, record_no in first_record_nos.items():
        for column_no, (name, dtype, value) in enumerate(
            zip(header, dtypes, values), start=1
        ):
            cell = (
                (None, value or "0") if dtype == "string" else (float(value or 0), None)
            )
            if name not in ("", "Unnamed: 0"):
                yield export_id, record_no, column_no, name, dtype, *cell


@pytest.mark.background
def test_inferred_cleaning_matches_python_reference(spark, any_tables):
    files = collect_sorted_rows(
        run_sql("SELECT export_id, csv_text FROM box_exports", any_tables)
    )
    expected = [cell for file in files for cell in reference_cells(*file)]
    assert_rows_equal(exports.clean_exports_inferred(spark, any_tables), expected)


@pytest.mark.background
def test_inferred_cleaning_preserves_values_and_audits_dropped_rows(spark):
    csv_rows = [
        ",Date,Home Team,Home-Team,pts,PTS,MP,Id",
        '0,2024-11-01,"two\r\nlines",x,12.5,+05,34:12,9007199254740993',
        '-0,2024-11-01,"two\r\nlines","x",12.50,5,34:12,9007199254740993',
        "",
        '0,2024-11-01,"two\r\nlines",x,12.5,5,34:12,9007199254740992',
        "1,2024-11-02,NA,,-0.0,N/A,7,1",
        "1,2024-11-02,,null,0,,7,1",
        "1,2024-11-02,,null,0,0,7,1",
        "2,2023-11-02,a,b,1,-07,1,1",
        "3,tbd,a,b,1,1,1,1",
        "4,2024-11-02,short,DNP",
        '5,2024-11-02,a,b,1,1,1,"open\n6,2024-11-03,a,b,1,1,1,1',
    ]
    files = [
        make_export(1, "\r\n".join(csv_rows)),
        make_export(2, "date,PTS\n2024-11-01,1"),
        make_export(3, ""),
    ]
    output_dir = new_scratch_path(spark, "exports")
    audit = exports.run_inferred_cleaning(
        frame(spark, "box_exports", files), output_dir, 2024
    )
    assert list(audit.values()) == [11, 2, 2, 1, 2, 4, "Unnamed: 0", 5]
    cells_df = KeyedTable.open(spark, f"{output_dir}/cells").read()
    assert_rows_equal(cells_df, list(reference_cells(1, files[0]["csv_text"])))
    first_record = {
        row.column_name: row[4:] for row in cells_df.filter("record_no = 1").collect()
    }
    assert (
        first_record["Home Team"] == ("string", None, "two\r\nlines")
        and len(first_record) == 7
    )
    assert (first_record["pts"], first_record["PTS"]) == (
        ("double", 12.5, None),
        ("bigint", 5.0, None),
    )
    assert first_record["MP"] == ("string", None, "34:12")
    malformed_df = KeyedTable.open(
        spark, f"{output_dir}/quarantine/broken_lines"
    ).read()
    assert_rows_equal(
        malformed_df,
        [(1, 9, csv_rows[-2], "cell_count"), (1, 10, csv_rows[-1], "open_quote")],
    )


def walk_fields(record, prefix=""):
    for name, value in record.items() if isinstance(record, dict) else ():
        yield prefix + name, JSON_TYPES.get(type(value), "number")
        yield from walk_fields(value, f"{prefix}{name}.")


def reference_fields(responses):
    def drop_null_fields(fields):
        return {name: value for name, value in fields.items() if value is not None}

    occurrences_by_field = defaultdict(list)
    for response in responses:
        try:
            records = json.loads(response["body"], object_hook=drop_null_fields)["data"]
        except (ValueError, TypeError, KeyError):
            continue
        for record in records if response["http_status"] == 200 else ():
            for field in set(walk_fields(record)):
                occurrences_by_field[field].append(
                    (json.dumps(record, sort_keys=True), response["fetched_at"])
                )
    for (path, json_type), occurrences in occurrences_by_field.items():
        json_records, fetch_times = zip(*occurrences)
        counts = len(json_records), len(set(json_records))
        yield path, json_type, path in feed.DECLARED_FIELDS, *counts, min(
            fetch_times
        ), max(fetch_times)


@pytest.mark.background
def test_field_discovery_matches_python_reference(spark, any_tables):
    responses = run_sql("FROM feed_responses", any_tables).to_pylist()
    assert_rows_equal(
        feed.discover_feed_fields(spark, any_tables), list(reference_fields(responses))
    )


@pytest.mark.background
def test_field_discovery_finds_nested_fields_and_stores_full_records(spark):
    game = {"id": 1, "odds": {"home": {"open": 1.5, "live": True}, "": [{"hidden": 1}]}}
    records = [
        game,
        {"gone": None, **game, "lost": None},
        game | {"ID": "1"},
        {"id": "1"},
        {},
    ]
    records += [{"a.b": 1, "a": {"b": 2, "c": None}}, {"a": {"c": None}}, {"a": {}}]
    records += [
        {"note": ',"x":null', 'q"\\': "é"},
        {"a: BIGINT, b": 1},
        {"a": 1, "b": 1},
    ]
    equivalent_json = (
        '{ "data" : [ {"q\\"\\\\": "é",\n "n\\u006fte": ",\\u0022x\\":null"} ] }'
    )
    responses = [
        make_response(1, records),
        make_response(2, equivalent_json, datetime(2025, 2, 1)),
    ]
    responses += [
        make_response(3, [{"unseen": 1}], http_status=500),
        make_response(4, '{"data": [{"cut": 1}'),
    ]
    output_dir = new_scratch_path(spark, "fields")
    fields_df = feed.run_field_discovery(
        frame(spark, "feed_responses", responses), output_dir
    )
    assert_rows_equal(fields_df, list(reference_fields(responses)))
    counts = {row.path: row[3:5] for row in fields_df.collect()}
    assert (counts["odds.home.live"], counts["a.b"], counts["note"]) == (
        (3, 2),
        (1, 1),
        (2, 1),
    )
    stored_rows = KeyedTable.open(spark, f"{output_dir}/records").read().collect()
    assert len(stored_rows) == 9 and game in [
        json.loads(row.record) for row in stored_rows
    ]
    quarantine_df = KeyedTable.open(spark, f"{output_dir}/quarantine").read()
    assert_rows_equal(
        quarantine_df.select("response_id", "outcome"), [(3, "failed"), (4, "corrupt")]
    )

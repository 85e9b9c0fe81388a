"""Tests for the cleaning jobs and their sources. The malformed CSV and JSON inputs are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from formcast.plans.cleaning_sql import CLEANING_AUDIT
from formcast.plans.exports import (
    CLUB_RULES,
    run_cleaning_by_rules,
    run_export_cleaning,
)
from formcast.plans.feed import run_feed_cleaning, extract_records
from formcast.plans.matchups import build_validated_recent_form, run_training_table
from formcast.sources import exports
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.tables import read_box_scores
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import HEADER, make_export, frame, make_line, make_response

MAY_FIRST = date(2025, 5, 1)
DIRTY_CSV = """,Date,Player,Team,Result,PTS
0,2023-12-30,a1,BOS,W,10
0,2023-12-30,a1,BOS,W,10
1,2024-03-01,a1,BOS,L,12.0
2,2024-11-01,a2,BOS,,NA
2,2024-11-01,a2,BOS,,NA
3,2024-11-01,b1,LAL,L,20
4,2024-11-01,b1,LAL,L,20
5,not-a-date,b2,LAL,L,7
"""


def write_file(folder: Path, name: str, text: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)
    return str(folder / name)


def make_export_csv(*points, day="2024-03-01") -> str:
    return "\n".join(
        [HEADER, *[f"{day},Ana,BOS,W,{pts},1,1,1,.5,.5,.5,+1" for pts in points]]
    )


def test_large_csv_header_applies_to_all_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    csv_text = "\n".join(["AST,PTS", *(f"1,{pts}" for pts in range(900))])
    lines_df = read_box_scores(session, write_file(tmp_path, "long.csv", csv_text))
    assert_rows_equal(lines_df.select("pts", "ast"), [(pts, 1) for pts in range(900)])
    assert lines_df.rdd.getNumPartitions() > 3


def test_rule_based_cleaning_accounts_for_every_line(spark, folder):
    ranked_csv = """Rk,Date,PTS,Player,MP
1,03/11/2024,5,Ana,NA
1,03/11/2024,5,"Ana",NA
2,2024-11-03 19:30:00,5,Ana,
3,31/12/2023,1,Al,2
4,3/11/2024,1,Al,2
5,2024-11-03"""
    files = [
        make_export(1, ranked_csv),
        make_export(2, "Notes,,Home/Away,Date\nx,0,,2024-01-01"),
        make_export(3, ""),
    ]
    audit = run_cleaning_by_rules(
        frame(spark, "box_exports", files), folder, CLUB_RULES
    )
    assert list(audit.values()) == [7, 1, 1, 1, 1, 3, "Unnamed: 0,Notes,Rk", 3]
    cleaned_df = KeyedTable.open(spark, f"{folder}/rows").read()
    assert "plus_minus" not in cleaned_df.columns
    assert_rows_equal(
        cleaned_df.select(
            "game_date", "player", "venue", "pts", "mp", "columns_removed"
        ),
        [(date(2024, 11, 3), "Ana", None, 5, 0.0, "Rk")] * 2
        + [(date(2024, 1, 1), None, "0", None, None, "Unnamed: 0,Notes")],
    )
    malformed_df = KeyedTable.open(spark, f"{folder}/quarantine/broken_lines").read()
    assert_rows_equal(malformed_df.select("export_id", "line"), [(1, "5,2024-11-03")])


def test_malformed_dates_are_logged_or_raise_in_strict_mode(spark, caplog):
    lines = [
        make_line(1, "2024-01-01", "a", "BOS", pts=9),
        make_line(2, "2024-01-01", "b", "LAL", pts=4),
    ]
    lines += [
        make_line(3, None, "c", "MIL"),
        make_line(4, "9000-01-01", "a", "BOS", pts=1),
    ]
    valid_df = frame(spark, "box_scores", lines).drop("venue")
    expected = [
        ("north", date(2024, 1, 1), "BOS", "LAL", 9.0, 9.0, 4.0, 4.0, 0, 0, 0.0, 0.0)
    ]
    assert_rows_equal(build_validated_recent_form(valid_df, strict=True), expected)

    invalid_df = frame(
        spark, "box_scores", [*lines, make_line(5, "2024-02-30", None, "MIL")]
    )
    assert_rows_equal(build_validated_recent_form(invalid_df), expected)
    assert "1 lines with malformed dates" in caplog.text
    with pytest.raises(SparkRuntimeException, match="2024-02-30"):
        build_validated_recent_form(invalid_df, strict=True)


def test_feed_without_records_writes_nothing(spark, tmp_path, folder):
    audit = run_feed_cleaning(
        spark, write_file(tmp_path, "1.json", '{"data": []}'), folder, MAY_FIRST
    )
    assert audit["responses_without_records"] == 1
    assert not Path(folder).exists()


def test_failed_and_corrupt_responses_are_quarantined(spark, folder):
    responses = [
        make_response(1, [{"id": 5}]),
        make_response(2, [{"id": 6}], http_status=502),
    ]
    responses += [make_response(3, '{"data": []} and more'), make_response(4, [])]
    records_df = extract_records(frame(spark, "feed_responses", responses), folder)
    assert_rows_equal(records_df.select("game_id"), [(5,)])
    quarantined_df = KeyedTable.open(spark, folder).read()
    assert_rows_equal(
        quarantined_df.select("response_id", "outcome"), [(2, "failed"), (3, "corrupt")]
    )


def test_csv_dataset_is_derived_from_parent_directory(spark, tmp_path):
    write_file(tmp_path / "club one", "monday.csv", make_export_csv(4, 5))
    exports_df = exports.read_exports(spark, f"{tmp_path}/*/*.csv")
    parsed_df = exports.parse_typed_rows(exports_df, ["dataset"])
    assert_rows_equal(
        parsed_df.select("dataset", "pts"), [("club one", 4), ("club one", 5)]
    )


def test_later_export_overwrites_only_its_own_snapshot(spark, folder):
    def ingest(*files):
        snapshots = run_export_cleaning(
            frame(spark, "box_exports", list(files)), folder, 2024
        )
        return collect_sorted_rows(snapshots.read().select("dataset", "pts")), snapshots

    def list_csv_files():
        return sorted(Path(folder, "sheets").rglob("*.csv"))

    morning, noon, evening = (datetime(2025, 1, 2, hour) for hour in (8, 12, 20))
    first_batch = [
        make_export(1, make_export_csv(1)),
        make_export(2, make_export_csv(2), "club", morning),
    ]
    first_batch.append(make_export(3, make_export_csv(3), "other"))
    assert ingest(*first_batch)[0] == [("club", 1), ("club", 2), ("other", 3)]
    initial_files = list_csv_files()
    assert ingest(*first_batch)[0] == [("club", 1), ("club", 2), ("other", 3)]
    assert list_csv_files() == initial_files

    second_batch = [
        make_export(4, make_export_csv(4) + '\n"cut', "club", noon),
        make_export(5, "Points\n1", "club", evening),
    ]
    assert ingest(*second_batch)[0] == [("club", 1), ("club", 4), ("other", 3)]
    rejected_df = KeyedTable.open(spark, f"{folder}/quarantine/rejected_files").read()
    assert_rows_equal(rejected_df.select("export_id", "csv_text"), [(5, "Points\n1")])
    malformed_df = KeyedTable.open(spark, f"{folder}/quarantine/broken_lines").read()
    assert_rows_equal(malformed_df, [(4, 2, '"cut', "open_quote")])

    rows, snapshots = ingest(
        make_export(6, make_export_csv(6, day="2023-03-01"), "club", evening)
    )
    assert rows == [("club", 1), ("other", 3)]
    assert_rows_equal(snapshots.read_latest().select("dataset", "pts"), rows)


def test_read_latest_does_not_scan_older_snapshots(spark, folder):
    files = [
        make_export(1, make_export_csv(1)),
        make_export(2, make_export_csv(2), exported_at=datetime(2025, 2, 1)),
    ]
    snapshots = run_export_cleaning(frame(spark, "box_exports", files), folder, 2024)
    (older_file,) = Path(folder).glob("sheets/*/run_date=2025-01-01/*/*.csv")
    older_file.write_text("unreadable\non,purpose")
    assert_rows_equal(snapshots.read_latest().select("pts"), [(2,)])
    before_first_df = snapshots.read_latest(date(2020, 1, 1))
    assert before_first_df.isEmpty() and not [
        name for name in before_first_df.inputFiles() if ".csv" in name
    ]
    with pytest.raises(Exception, match="CSV"):
        snapshots.read().collect()


def test_superseded_revision_is_never_read(spark, folder):
    run_export_cleaning(
        frame(spark, "box_exports", [make_export(1, make_export_csv(1))]), folder, 2024
    )
    (superseded_file,) = Path(folder).glob("sheets/*/*/*/*.csv")
    update_df = frame(spark, "box_exports", [make_export(2, make_export_csv(2))])
    snapshots = run_export_cleaning(update_df, folder, 2024)
    superseded_file.write_text("unreadable\non,purpose")
    assert_rows_equal(snapshots.read().select("pts"), [(2,)])


def test_snapshots_use_native_csv_scan_of_active_directories_only(
    spark, folder, capsys
):
    files = [
        make_export(1, make_export_csv(1)),
        make_export(2, make_export_csv(2), "other"),
    ]
    run_export_cleaning(frame(spark, "box_exports", files), folder, 2024)
    update_df = frame(spark, "box_exports", [make_export(3, make_export_csv(3))])
    snapshots = run_export_cleaning(update_df, folder, 2024)
    # This directory breaks the partition layout, so listing the root would fail.
    write_file(Path(folder, "sheets", "stray"), "stray.csv", "unreadable")
    points_df = snapshots.read().select("pts")
    points_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan csv" in plan and "ReadSchema: struct<pts:bigint>" in plan
    assert "Arrow" not in plan and "Python" not in plan
    assert len(points_df.inputFiles()) == 2 and collect_sorted_rows(points_df) == [
        (2,),
        (3,),
    ]

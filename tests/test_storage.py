from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from formcast.sources import storage
from formcast.sources.keyed_table import KeyedTable, Layout
from formcast.sources.reports import create_report_df
from tests.compare import assert_rows_equal

APRIL, MAY = date(2025, 4, 30), date(2025, 5, 1)


def make_keyed_df(spark, *rows):
    return create_report_df(spark, rows, "key bigint, version bigint, value string")


def get_input_dirs(df) -> set[Path]:
    return {Path(path).parent for path in df.inputFiles()}


def with_write_failure(df):
    """Inject an error on key 2 so that writing the DataFrame fails partway through."""
    failing_value = when(col("key") == 2, raise_error("stopped")).otherwise(
        col("value")
    )
    return df.repartition(2).withColumn("value", failing_value)


@pytest.mark.parametrize("layout", [Layout(buckets=1), Layout(["key"], buckets=3)])
@pytest.mark.parametrize("first_load", [3, 20_000])
def test_upserts_match_reference_dict_across_compactions(
    spark, folder, first_load, layout
):
    table = KeyedTable(spark, folder, ["key"], layout, max_parts=3)
    expected = {}
    for version, keys in enumerate(
        [range(first_load), [1, -1], [], [1, 2], [-2], [-1, 2]]
    ):
        rows = [(key, version, None if version % 2 else str(key)) for key in keys]
        table.upsert(make_keyed_df(spark, *rows))
        expected |= {row[0]: row for row in rows}
    assert_rows_equal(KeyedTable.open(spark, folder).read(), list(expected.values()))
    assert_rows_equal(
        table.lookup(make_keyed_df(spark, (1, 0, "")), ["key"]), [expected[1]]
    )
    assert (
        max(
            Counter(
                partition.name for partition in get_input_dirs(table.read())
            ).values()
        )
        <= 3
    )


def test_single_key_batch_scans_and_shuffles_only_its_partition(spark, folder):
    table = KeyedTable(spark, folder, ["key"], Layout(["key"], buckets=6))
    table.upsert(make_keyed_df(spark, *[(key, 1, "old") for key in range(100)]))
    batch_df = make_keyed_df(spark, (7, 2, "new"))
    (target_partition,) = get_input_dirs(table.newer_rows(batch_df, ["version"]))
    table.merge(batch_df, ["version"])
    for actual_df in (table.lookup(batch_df, ["key"]), table.touched_groups(["key"])):
        assert [partition.name for partition in get_input_dirs(actual_df)] == [
            target_partition.name
        ] * 2
        assert_rows_equal(actual_df, [(7, 2, "new")])
    table_df = table.read()
    untouched_scan = table_df._jdf.queryExecution().sparkPlan().children().head()
    assert untouched_scan.children().isEmpty()
    assert untouched_scan.relation().location().rootPaths().size() == 5
    assert_rows_equal(
        table_df, [(7, 2, "new"), *[(key, 1, "old") for key in range(100) if key != 7]]
    )


def test_merge_keeps_entire_row_with_highest_version(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    table.merge(
        make_keyed_df(spark, (1, 5, "kept"), (2, 1, "old"), (2, 1, "old")), ["version"]
    )
    late_df = make_keyed_df(
        spark, (1, 4, "stale"), (2, 3, None), (2, 2, "between"), (3, 1, "new")
    )
    for _ in range(2):
        table.merge(late_df, ["version"])
        assert_rows_equal(table.read(), [(1, 5, "kept"), (2, 3, None), (3, 1, "new")])
    assert table.last_written().isEmpty()


def test_lookup_pushes_down_date_filter(spark, folder, capsys):
    df = create_report_df(
        spark, [(APRIL, "a"), (MAY, "a"), (MAY, "b")], "played date, team string"
    )
    table = KeyedTable(spark, folder, ["played", "team"], Layout(day="played"))
    table.upsert(df)
    actual_df = KeyedTable.open(spark, folder).lookup(
        df.filter("team = 'b'"), ["played"]
    )
    assert_rows_equal(actual_df, [(MAY, "a"), (MAY, "b")])
    actual_df.explain("formatted")
    assert f"EqualTo(played,{MAY})" in capsys.readouterr().out
    assert table.lookup(df.filter("false"), ["played"]).isEmpty()


def test_upsert_is_atomic_and_idempotent_on_retry(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    table.upsert(make_keyed_df(spark, (1, 1, "before")), batch_no=0)
    batch_df = make_keyed_df(spark, (1, 2, "after"), (2, 2, "after"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_write_failure(batch_df), batch_no=1)
    assert_rows_equal(table.read(), [(1, 1, "before")])
    table.upsert(batch_df, batch_no=1)
    table.upsert(make_keyed_df(spark, (1, 9, "same batch again")), batch_no=1)
    assert_rows_equal(table.read(), [(1, 2, "after"), (2, 2, "after")])


def test_write_bytes_does_not_overwrite_existing_file(spark, folder):
    storage.write_bytes(spark, f"{folder}/commit-1", b"\x00\xff")
    with pytest.raises(FileExistsError):
        storage.write_bytes(spark, f"{folder}/commit-1", b"other")
    assert storage.read_bytes(spark, f"{folder}/commit-1") == b"\x00\xff"
    assert storage.list_entry_numbers(spark, f"file://{folder}", "commit-") == [1]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))

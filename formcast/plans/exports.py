"""Clean delivered CSV exports into dated snapshots of each club's dataset."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, least, max_by, when

from formcast.features.cleaning import clean_lines
from formcast.features.inferred import clean_cells
from formcast.features.rules import Rules, clean_files
from formcast.operators.ranking import latest_per_key
from formcast.operators.reuse import cached, checkpoint_rows
from formcast.operators.skew import broadcast_if_small
from formcast.plans import season
from formcast.session import run_concurrently, get_shuffle_partitions
from formcast.sources import exports
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.snapshots import SNAPSHOT, DailySnapshots, DatasetSnapshots
from formcast.sources.storage import new_scratch_path
from formcast.sources.tables import read_table

log = logging.getLogger(__name__)

# The date formats used in club exports, and the columns to drop because they hold no player data.
CLUB_RULES = Rules(
    season.YEAR,
    date_formats=("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy"),
    junk=("Unnamed: 0", "Notes", "+/-", "Rk"),
)

_DELIVERY_ORDER = ("exported_at", "export_id")


def quarantine_broken_lines(
    files_df: DataFrame, base_path: str, multiline: bool = False
) -> None:
    quarantine_table = KeyedTable(
        files_df.sparkSession, f"{base_path}/broken_lines", ["export_id", "line_no"]
    )
    quarantine_table.upsert(exports.find_malformed_lines(files_df, multiline))


def _quarantine_invalid_input(files_df: DataFrame, base_path: str) -> None:
    """Upsert rejected files and malformed lines into the tables under ``base_path/quarantine``."""
    rejected_table = KeyedTable(
        files_df.sparkSession, f"{base_path}/quarantine/rejected_files", ["export_id"]
    )
    rejected_table.upsert(
        exports.with_validation_status(files_df).filter(~col("accepted"))
    )
    quarantine_broken_lines(files_df, f"{base_path}/quarantine")


def get_sheet_snapshots(spark: SparkSession, base_path: str) -> DatasetSnapshots:
    return DatasetSnapshots(spark, f"{base_path}/sheets", exports.EXPORT_ROW_SCHEMA)


def _select_accepted_exports(validated_df: DataFrame) -> DataFrame:
    run_date = col("exported_at").cast("date").alias("run_date")
    return validated_df.filter("accepted").select("dataset", run_date, *_DELIVERY_ORDER)


def _build_snapshot_rows(
    files_df: DataFrame, selected_df: DataFrame, year: int
) -> DataFrame:
    """Return the cleaned rows of the selected exports.

    A single shuffle on ``export_id`` serves the join, deduplication and a later partitioned write.
    """
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    csv_df = files_df.select("export_id", "csv_text").repartition(
        num_partitions, "export_id"
    )
    rows_df = exports.parse_typed_rows(
        csv_df.join(selected_df, "export_id"), ["export_id", *SNAPSHOT]
    )
    return clean_lines(rows_df, year).drop("export_id")


def run_export_cleaning(
    files_df: DataFrame, base_path: str, year: int
) -> DatasetSnapshots:
    """Clean the latest accepted export per dataset and day and write it as that day's snapshot.

    The input can be a full or an incremental load: a snapshot is overwritten only by an export
    newer than the one it was built from. Rejected files and malformed lines are written
    under ``base_path/quarantine``.
    """
    spark = files_df.sparkSession
    snapshots = get_sheet_snapshots(spark, base_path)
    validated_df = exports.with_validation_status(files_df)

    def write_snapshots() -> None:
        with cached(
            snapshots.current.newer_rows(
                _select_accepted_exports(validated_df), _DELIVERY_ORDER
            )
        ) as pending_df:
            snapshots.write(
                pending_df, _build_snapshot_rows(files_df, pending_df, year)
            )

    run_concurrently(
        spark, [write_snapshots, lambda: _quarantine_invalid_input(files_df, base_path)]
    )
    return snapshots


def run_cleaning_by_rules(
    files_df: DataFrame, base_path: str, rules: Rules
) -> dict[str, int | str]:
    """Clean every file using ``rules``, write to ``base_path/rows`` and return the audit metrics.

    A rerun overwrites the table. Malformed lines are written under ``base_path/quarantine``.
    """
    spark = files_df.sparkSession
    audit = Observation()
    rows_table = KeyedTable(spark, f"{base_path}/rows", ())
    cleaned_df = clean_files(files_df, rules, audit)
    tasks = [
        lambda: rows_table.replace(cleaned_df),
        lambda: quarantine_broken_lines(files_df, f"{base_path}/quarantine"),
    ]
    run_concurrently(spark, tasks)
    log.info("cleaned the files by rules: %s", audit.get)
    return audit.get


def run_inferred_cleaning(
    files_df: DataFrame, base_path: str, year: int
) -> dict[str, int | str]:
    """Clean files of any schema, write to ``base_path/cells`` and return the audit metrics.

    A rerun overwrites the table. Malformed records are written under ``base_path/quarantine``.
    """
    spark = files_df.sparkSession
    audit = Observation()
    cells_table = KeyedTable(
        spark, f"{base_path}/cells", ["export_id", "record_no", "column_no"]
    )
    tasks = [
        lambda: cells_table.replace(clean_cells(files_df, year, audit)),
        lambda: quarantine_broken_lines(
            files_df, f"{base_path}/quarantine", multiline=True
        ),
    ]
    run_concurrently(spark, tasks)
    log.info("cleaned the files with inferred types: %s", audit.get)
    return audit.get


def get_joint_snapshots(spark: SparkSession, base_path: str) -> DailySnapshots:
    return DailySnapshots(spark, f"{base_path}/all_sheets")


def run_joint_cleaning(
    files_df: DataFrame, base_path: str, run_date: date, rules: Rules
) -> dict[str, int | str]:
    """Clean each dataset's latest accepted export on or before ``run_date`` into one snapshot.

    Returns the audit metrics. Rejected files and malformed lines go to ``base_path/quarantine``.
    """
    eligible_df = files_df.filter(col("exported_at").cast("date") <= run_date)
    audit = Observation()
    accepted_df = _select_accepted_exports(exports.with_validation_status(eligible_df))
    latest_df = latest_per_key(accepted_df, ["dataset"], _DELIVERY_ORDER).select(
        "dataset", "export_id"
    )
    tasks = [
        lambda: broadcast_if_small(latest_df),
        lambda: _quarantine_invalid_input(eligible_df, base_path),
    ]
    selected_df, _ = run_concurrently(files_df.sparkSession, tasks)
    cleaned_df = clean_files(
        checkpoint_rows(eligible_df.join(selected_df, "export_id", "left_semi")),
        rules,
        audit,
    )
    rows_df = cleaned_df.drop("columns_removed").join(selected_df, "export_id", "left")
    get_joint_snapshots(files_df.sparkSession, base_path).write(rows_df, run_date)
    log.info("cleaned the latest exports for %s: %s", run_date, audit.get)
    return audit.get


def diff_snapshots(rows_df: DataFrame) -> DataFrame:
    """Count the rows added and removed in each snapshot relative to the dataset's previous one.

    Duplicates are counted. Both counts derive from the number of rows that two snapshots have in
    common, which is computed with a window over the run dates of each distinct row.
    """
    row_counts_df = rows_df.groupBy(*rows_df.columns).agg(count("*").alias("copies"))
    row_window = Window.partitionBy(*rows_df.drop("run_date").columns).orderBy(
        "run_date"
    )
    last_seen = lag("run_date").over(row_window).alias("last_seen")
    retained_count = least("copies", lag("copies", default=0).over(row_window)).alias(
        "still_held"
    )
    counts_by_last_seen_df = (
        row_counts_df.select(*SNAPSHOT, "copies", last_seen, retained_count)
        .groupBy(*SNAPSHOT, "last_seen")
        .agg(F.sum("copies").alias("copies"), F.sum("still_held").alias("still_held"))
    )
    dataset_window = Window.partitionBy("dataset").orderBy("run_date")
    previous_run_date = lag("run_date").over(dataset_window)
    common_count = when(
        col("last_seen") == previous_run_date, col("still_held")
    ).otherwise(0)
    return (
        counts_by_last_seen_df.groupBy(*SNAPSHOT)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.max("last_seen").alias("last_seen"),
            max_by("still_held", "last_seen").alias("still_held"),
        )
        .select(
            *SNAPSHOT,
            previous_run_date.alias("previous_run_date"),
            "n_rows",
            (col("n_rows") - common_count).alias("n_added"),
            (lag("n_rows", default=0).over(dataset_window) - common_count).alias(
                "n_removed"
            ),
        )
    )


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_exports")


def _build_clean_snapshots(spark: SparkSession, data_dir: str) -> DatasetSnapshots:
    base_path = new_scratch_path(spark, "exports")
    return run_export_cleaning(
        _read_export_files(spark, data_dir), base_path, season.YEAR
    )


def read_box_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all export files into one typed DataFrame and quarantine malformed lines."""
    files_df = _read_export_files(spark, data_dir)
    quarantine_broken_lines(files_df, new_scratch_path(spark, "quarantine"))
    return exports.parse_typed_rows(files_df)


def broken_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed export line with its failure reason, to report back to the club."""
    return exports.find_malformed_lines(_read_export_files(spark, data_dir))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each export file and flag the model input columns."""
    return exports.infer_column_types(_read_export_files(spark, data_dir))


def validate_box_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's validation errors and whether it is accepted for cleaning."""
    return exports.build_validation_report(_read_export_files(spark, data_dir))


def clean_exports_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dataset's daily snapshots and return their rows as read back from storage."""
    return _build_clean_snapshots(spark, data_dir).read()


def clean_exports_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all export files, cleaned according to ``CLUB_RULES``."""
    base_path = new_scratch_path(spark, "exports")
    run_cleaning_by_rules(_read_export_files(spark, data_dir), base_path, CLUB_RULES)
    return KeyedTable.open(spark, f"{base_path}/rows").read()


def clean_exports_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the cleaned export records, typed by its file's inferred schema."""
    base_path = new_scratch_path(spark, "exports")
    run_inferred_cleaning(_read_export_files(spark, data_dir), base_path, season.YEAR)
    return KeyedTable.open(spark, f"{base_path}/cells").read()


def read_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each dataset's latest snapshot as of the reporting date."""
    return _build_clean_snapshots(spark, data_dir).read_latest(season.AS_OF)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added and removed between consecutive snapshots."""
    files_df = _read_export_files(spark, data_dir)
    selected_df = latest_per_key(
        _select_accepted_exports(exports.with_validation_status(files_df)),
        SNAPSHOT,
        _DELIVERY_ORDER,
    )
    return diff_snapshots(_build_snapshot_rows(files_df, selected_df, season.YEAR))

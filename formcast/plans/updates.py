"""Incrementally update stored tables with late-arriving and corrected box-score lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from formcast.features import matchups, teams
from formcast.features.lines import filter_valid_lines, game_date
from formcast.operators.reuse import checkpoint_rows
from formcast.schemas import (
    MATCHUP_KEY,
    MATCHUP_INPUTS,
    PLAYER_GAME_KEY,
    TEAM_KEY,
    TEAM_DAY_KEY,
)
from formcast.session import run_concurrently
from formcast.sources.keyed_table import KeyedTable, Layout
from formcast.sources.storage import new_scratch_path
from formcast.sources.tables import box_scores

CORRECTIONS_FROM = date(2025, 1, 1)
NEW_LINES_FROM = date(2025, 3, 1)


def upsert_lines(lines_df: DataFrame, output_dir: str) -> KeyedTable:
    """Upsert lines into ``output_dir/lines``, keeping the latest line per player and game.

    Lines with an incomplete key are written to ``output_dir/quarantine``.
    """
    spark = lines_df.sparkSession
    lines_table = KeyedTable(
        spark, f"{output_dir}/lines", PLAYER_GAME_KEY, Layout(TEAM_KEY, "game_date")
    )
    quarantine_table = KeyedTable(spark, f"{output_dir}/quarantine", ["line_id"])
    value_cols = [name for name in lines_df.columns if name not in PLAYER_GAME_KEY]
    valid_df = filter_valid_lines(lines_df, "player", "team").select(
        *PLAYER_GAME_KEY, *value_cols
    )
    missing_key_df = lines_df.filter(
        isnull("player") | isnull("team") | game_date(lines_df).isNull()
    )
    write_tasks = [
        lambda: lines_table.merge(valid_df, ["received_at", "line_id"]),
        lambda: quarantine_table.upsert(missing_key_df.distinct()),
    ]
    run_concurrently(spark, write_tasks)
    return lines_table


def refresh_training_table(
    new_lines_df: DataFrame, output_dir: str, batch_no: int
) -> KeyedTable:
    """Apply a batch of lines to the training table in ``output_dir/matchups``, creating it if needed.

    Earlier lines are never reread because their daily sums are stored in ``output_dir/team_days``.
    A new line changes its team's form from its game date onward, so only those matchups are
    upserted, tagged with ``batch_no`` and a ``change_kind``. Batch numbers must be increasing.
    Rerunning a batch after a success or a failure is idempotent.
    """
    spark = new_lines_df.sparkSession
    team_days_table = KeyedTable(
        spark, f"{output_dir}/team_days", TEAM_DAY_KEY, Layout(["league"])
    )
    matchups_table = KeyedTable(
        spark, f"{output_dir}/matchups", MATCHUP_KEY, Layout(["league"])
    )
    last_completed = matchups_table.last_batch()
    last_started = team_days_table.last_batch()
    if last_completed < batch_no:
        if last_started not in (last_completed, batch_no):
            raise ValueError(
                f"batch {last_started} stopped midway and must be repeated first"
            )
        team_days_table.upsert(
            _accumulate_team_day_totals(
                teams.aggregate_daily_sums(new_lines_df), team_days_table, batch_no
            ),
            batch_no,
        )
        matchups_table.upsert(
            _build_affected_matchups(team_days_table, batch_no), batch_no
        )
    return matchups_table


def _accumulate_team_day_totals(
    sums_df: DataFrame, team_days_table: KeyedTable, batch_no: int
) -> DataFrame:
    """Return updated totals and first/last batch numbers for each team day in ``sums_df``."""
    sum_aggs = [
        F.sum(name).alias(name) for name in sums_df.columns if name not in TEAM_DAY_KEY
    ]
    sums_df = sums_df.withColumns(
        {"first_batch": lit(batch_no), "last_batch": lit(batch_no)}
    )
    if not team_days_table.exists():
        return sums_df
    sums_df = checkpoint_rows(sums_df)
    batch_aggs = [
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]
    return (
        sums_df.unionByName(team_days_table.lookup(sums_df, TEAM_DAY_KEY))
        .groupBy(*TEAM_DAY_KEY)
        .agg(*sum_aggs, *batch_aggs)
    )


def _build_affected_matchups(team_days_table: KeyedTable, batch_no: int) -> DataFrame:
    is_changed = col("last_batch") == batch_no
    cumulative_window = teams.team_history_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    history_df = team_days_table.touched_groups(["league"]).withColumns(
        {
            "affected": F.max(is_changed).over(cumulative_window),
            "new": col("first_batch") == batch_no,
        }
    )
    change_kind = when(col("new_a") | col("new_b"), "inserted").otherwise("revised")
    return (
        matchups.pair_team_days(teams.with_form(history_df), "affected", "new")
        .filter(col("affected_a") | col("affected_b"))
        .select(*matchups.TRAINING_COLUMNS, change_kind.alias("change_kind"))
        .withColumn("batch_no", lit(batch_no))
    )


def _is_received_before(cutoff_date: date) -> Column:
    return col("received_at") < lit(cutoff_date).cast("timestamp_ntz")


def merge_box_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and one merge, then return the latest line per player and game."""
    lines_df = box_scores(spark, data_dir)
    output_dir = new_scratch_path(spark, "corrections")
    upsert_lines(lines_df.filter(_is_received_before(CORRECTIONS_FROM)), output_dir)
    return upsert_lines(
        lines_df.filter(~_is_received_before(CORRECTIONS_FROM)), output_dir
    ).read()


def refresh_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and one refresh, then return the training table with ``change_kind``."""
    lines_df = box_scores(spark, data_dir)
    output_dir = new_scratch_path(spark, "refresh")
    refresh_training_table(
        lines_df.filter(_is_received_before(NEW_LINES_FROM)), output_dir, 0
    )
    matchups_table = refresh_training_table(
        lines_df.filter(~_is_received_before(NEW_LINES_FROM)), output_dir, 1
    )
    change_kind = when(col("batch_no") == 1, col("change_kind")).otherwise("kept")
    refreshed_df = matchups_table.read().withColumn("change_kind", change_kind)
    return refreshed_df.select(
        *MATCHUP_KEY, *MATCHUP_INPUTS, "total_points", "change_kind"
    )

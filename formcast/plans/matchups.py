"""Build the training tables for the total-points models."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formcast.features import matchups
from formcast.features.lines import find_malformed_dates
from formcast.functions.dates import parse_date_strict
from formcast.operators.sampling import with_holdout
from formcast.plans import season
from formcast.plans.cleaning import clean_box_scores
from formcast.schemas import MATCHUP_KEY
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.storage import new_scratch_path
from formcast.sources.tables import box_scores, read_box_scores, table_path

log = logging.getLogger(__name__)


def run_training_table(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Build, write and return the training table for the box scores at ``source_path``."""
    table = KeyedTable(spark, target_path, MATCHUP_KEY)
    table.replace(matchups.training_table(read_box_scores(spark, source_path)))
    return table.read()


def build_validated_recent_form(
    lines_df: DataFrame, as_of: date | None = None, strict: bool = False
) -> DataFrame:
    """The recent-form table as of a day, by default today, with malformed dates accounted for.

    Lines with such dates are counted in a warning and left out. In strict mode the first one
    that Spark meets fails the call instead.
    """
    if strict:
        lines_df.agg(
            F.count(parse_date_strict(col("game_date").cast("string")))
        ).collect()
    else:
        count, example = (
            find_malformed_dates(lines_df).agg(F.count("*"), F.max("game_date")).first()
        )
        if count:
            log.warning(
                "leaving out %d lines with malformed dates, such as %r", count, example
            )
    return matchups.build_recent_form_table(lines_df, as_of)


def build_all_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table unmaterialized, so that Spark can prune unused columns."""
    return matchups.training_table(box_scores(spark, data_dir))


def build_recent_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchups.build_recent_form_table(box_scores(spark, data_dir), season.AS_OF)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: stats, form, rest days and total points per matchup."""
    source_path = table_path(data_dir, "box_scores")
    return run_training_table(spark, source_path, new_scratch_path(spark, "matchups"))


def season_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the persisted season snapshot instead of raw lines."""
    return matchups.training_table(clean_box_scores(spark, data_dir))


def recent_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight model features per matchup from each player's last ten games."""
    return build_validated_recent_form(box_scores(spark, data_dir), season.AS_OF)


def recent_form_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight model features for team pairs with recent lines received in the same hour."""
    lines_df = box_scores(spark, data_dir)
    period = timedelta(hours=1)
    return matchups.timed_form_table(
        lines_df, "received_at", season.AS_OF_TIME, period=period
    )


def matchup_features_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for team pairs whose lines were received in the same hour."""
    lines_df = box_scores(spark, data_dir)
    period = timedelta(hours=1)
    return matchups.timed_training_table(lines_df, "received_at", period=period)


def fixture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points scored in each actual game, joining opponents on game ID."""
    return matchups.fixtures(box_scores(spark, data_dir))


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual games with point-in-time features, using only data known before each game."""
    return matchups.build_pregame_table(box_scores(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game count, wins and mean total points for each pair of opponents."""
    return matchups.aggregate_head_to_head(fixture_totals(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each matchup to the training set (80%) or the test set (20%)."""
    return with_holdout(
        build_all_matchups(spark, data_dir).select(*MATCHUP_KEY, "total_points"),
        MATCHUP_KEY,
    )

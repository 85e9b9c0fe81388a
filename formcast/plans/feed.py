"""Read, clean and store the games feed."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_size,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    parse_json,
    schema_of_variant,
)

from formcast.features import games
from formcast.features.cleaning import audit_games, clean_games, tally_feed
from formcast.functions.missing import total
from formcast.operators.json_fields import explode_field_paths
from formcast.operators.reuse import cached, checkpoint_rows
from formcast.plans import season
from formcast.session import run_concurrently
from formcast.sources import feed
from formcast.sources.keyed_table import KeyedTable, Layout
from formcast.sources.snapshots import DailySnapshots
from formcast.sources.storage import new_scratch_path
from formcast.sources.tables import box_scores, read_table, table_path

log = logging.getLogger(__name__)

# The feed fields used to build the games snapshot.
DECLARED_FIELDS = ("id", "home_team", "visitor_team", "score", "date", "season")
_MAX_LOGGED_FIELDS = 50


def run_feed_cleaning(
    spark: SparkSession,
    source_path: str,
    base_path: str,
    run_date: date,
    all_fields: bool = False,
) -> dict[str, int]:
    """Clean the responses at ``source_path`` into a daily games snapshot and return audit metrics.

    Failed and corrupt responses are counted and skipped. Nothing is written if there are no records.
    With ``all_fields``, records that differ only in undeclared fields are not deduplicated.
    """
    with cached(
        tally_feed(feed.read_responses(spark, source_path), all_fields)
    ) as counts_df:
        audit = audit_games(counts_df).first().asDict()
        if audit["records_out"]:
            DailySnapshots(spark, f"{base_path}/games").write(
                clean_games(counts_df), run_date
            )
    log.info("cleaned the games feed for %s: %s", run_date, audit)
    return audit


def upsert_responses(responses_df: DataFrame, base_path: str) -> KeyedTable:
    """Upsert each game's latest record into ``base_path/games``; quarantine records with no ID."""
    spark = responses_df.sparkSession
    games_table = KeyedTable(
        spark, f"{base_path}/games", ["game_id"], Layout(["game_id"])
    )
    quarantine_table = KeyedTable(
        spark, f"{base_path}/quarantine", ["response_id", "record_no"]
    )
    with cached(feed.records(feed.parse_responses(responses_df))) as records_df:
        tasks = [
            lambda: games_table.merge(
                games.filter_identified_games(records_df), feed.RECENCY_COLUMNS
            ),
            lambda: quarantine_table.upsert(records_df.filter(col("game_id").isNull())),
        ]
        run_concurrently(spark, tasks)
    return games_table


def extract_records(responses_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine failed and corrupt responses and return the records of the valid ones."""
    parsed_df = feed.parse_responses(responses_df)
    quarantine_table = KeyedTable(
        responses_df.sparkSession, quarantine_path, ["response_id"]
    )
    quarantine_table.upsert(feed.get_invalid_responses(parsed_df))
    return feed.records(parsed_df)


def run_field_discovery(
    responses_df: DataFrame,
    base_path: str,
    declared_fields: Sequence[str] = DECLARED_FIELDS,
) -> DataFrame:
    """Write the distinct records with all fields to ``base_path/records`` and profile the fields.

    Returns one row per path and JSON type, with record counts and the first and last fetch times.
    Failed and corrupt responses go to ``base_path/quarantine``. Records are aggregated by schema
    first, so that only one sample record per schema has to be flattened.
    """
    spark = responses_df.sparkSession
    parsed_df = feed.parse_responses(responses_df, all_fields=True)
    records_table = KeyedTable(spark, f"{base_path}/records", ["record"])
    quarantine_table = KeyedTable(spark, f"{base_path}/quarantine", ["response_id"])
    distinct_records = feed.records(parsed_df).dropna(subset="record").groupBy("record")
    distinct_records = distinct_records.agg(
        count("*").alias("n_records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    invalid_df = feed.get_invalid_responses(parsed_df)
    run_concurrently(
        spark,
        [
            lambda: records_table.replace(distinct_records),
            lambda: quarantine_table.upsert(invalid_df),
        ],
    )

    agg_exprs = [F.sum(name).alias(name) for name in ("n_records", "n_distinct")]
    agg_exprs.append(F.min("first_fetched_at").alias("first_fetched_at"))
    agg_exprs.append(F.max("last_fetched_at").alias("last_fetched_at"))
    schemas_df = (
        records_table.read()
        .withColumn("n_distinct", lit(1))
        .groupBy(schema_of_variant(parse_json("record")).alias("shape"))
        .agg(any_value("record").alias("example"), *agg_exprs)
    )
    is_declared = col("path").isin(list(declared_fields)).alias("declared")
    field_stats = explode_field_paths(schemas_df, "example").groupBy(
        "path", "json_type", is_declared
    )
    field_stats = checkpoint_rows(field_stats.agg(*agg_exprs))
    undeclared_df = field_stats.filter("NOT declared").orderBy(
        desc("first_fetched_at"), "path"
    )
    if newest_fields := undeclared_df.take(_MAX_LOGGED_FIELDS):
        log.info(
            "undeclared fields, newest first: %s",
            ", ".join(row.path for row in newest_fields),
        )
    return field_stats


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest record, computed in one batch rather than merged incrementally."""
    return games.get_latest_games(
        feed.records(feed.parse_responses(_read_responses(spark, data_dir)))
    )


def read_game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed game records of all valid responses, each with its source response."""
    return extract_records(
        _read_responses(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def discover_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and type found in the feed's records, flagging the declared fields."""
    return run_field_discovery(
        _read_responses(spark, data_dir), new_scratch_path(spark, "fields")
    )


def feed_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and records by fetch date and outcome."""
    return (
        feed.parse_responses(_read_responses(spark, data_dir))
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"), "outcome")
        .agg(
            count("*").alias("n_responses"),
            total(array_size("records")).alias("n_records"),
        )
    )


def clean_game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean the feed, and return the games as read back from the daily snapshot."""
    base_path = new_scratch_path(spark, "snapshots")
    audit = run_feed_cleaning(
        spark, table_path(data_dir, "feed_responses"), base_path, season.RUN_DATE
    )
    if audit["records_out"]:
        return DailySnapshots(spark, f"{base_path}/games").read()
    empty_games_df = clean_games(tally_feed(_read_responses(spark, data_dir)))
    return empty_games_df.withColumn("run_date", lit(season.RUN_DATE))


def audit_feed_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of audit metrics covering every response and record read by feed cleaning."""
    audit_df = audit_games(tally_feed(_read_responses(spark, data_dir)))
    return audit_df.drop(*[f"responses_{outcome}" for outcome in feed.INVALID_OUTCOMES])


def merge_game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses in two batches, earlier then later, and return the games table."""
    responses_df = _read_responses(spark, data_dir)
    base_path = new_scratch_path(spark, "games")
    (split_id,) = responses_df.agg(coalesce(floor(avg("response_id")), lit(0))).first()
    upsert_responses(responses_df.filter(col("response_id") <= split_id), base_path)
    games_table = upsert_responses(
        responses_df.filter(col("response_id") > split_id), base_path
    )
    return games_table.read().drop("record_no")


def reconcile_feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each final score in the feed against the points in the box scores."""
    return games.reconcile_scores(
        current_games(spark, data_dir), box_scores(spark, data_dir)
    )

"""Read and parse raw JSON responses from the games API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from formcast.functions.once import evaluate_once
from formcast.operators.json_fields import canonical_json
from formcast.schemas import FEED_RESPONSES
from formcast.sources.tables import read_parquet, read_whole_files

# A team is either a string code or an object with a code field, so it must be parsed as a variant.
_RECORD_SCHEMA = (
    "struct<id: bigint, league: string, date: string, season: int, status: string,"
    " home_team: variant, visitor_team: variant, score: string>"
)
_BODY_SCHEMA_TEMPLATE = "array<struct<data: array<{}>, _end: boolean>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TEAM_COLUMNS = ("home_team", "visitor_team")
RECORD_COLUMNS = (
    "game_id",
    "league",
    "date_text",
    "season",
    "status",
    *TEAM_COLUMNS,
    "score",
)
RECENCY_COLUMNS = ("fetched_at", "response_id", "record_no")
INVALID_OUTCOMES = ("failed", "corrupt")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses table, or raw response bodies if the path or glob ends in ``.json``."""
    if not path.endswith(".json"):
        return read_parquet(spark, path, FEED_RESPONSES)
    return read_whole_files(spark, path).select(
        col("file_id").alias("response_id"),
        col("modified_at").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("text").alias("body"),
    )


def parse_responses(responses_df: DataFrame, all_fields: bool = False) -> DataFrame:
    """Add the ``outcome`` (failed, corrupt, empty or ok) and, where it is ok, the ``records``.

    Records follow ``_RECORD_SCHEMA``, or with ``all_fields`` are variants that preserve every field.

    Spark's JSON parser stops after the first value and ignores trailing garbage. The body is
    therefore wrapped in an array with a sentinel element, and is valid only if the sentinel is parsed.
    """
    is_http_ok = col("http_status").eqNullSafe(200)
    record_type = "variant" if all_fields else _RECORD_SCHEMA
    wrapped_body = when(is_http_ok, concat(lit("["), "body", lit(', {"_end": true}]')))
    parsed = from_json(
        wrapped_body, _BODY_SCHEMA_TEMPLATE.format(record_type), _STRICT_JSON_OPTIONS
    )
    payload = get("_parsed", 0)
    sentinel = get("_parsed", 1)
    is_valid = (array_size("_parsed") == 2) & payload.isNotNull() & sentinel["_end"]
    outcome = (
        when(~is_http_ok, "failed")
        .when(is_valid & (array_size(payload["data"]) > 0), "ok")
        .when(is_valid, "empty")
        .otherwise("corrupt")
    )
    return responses_df.withColumn("_parsed", evaluate_once(parsed)).select(
        *responses_df.columns,
        outcome.alias("outcome"),
        when(is_valid, payload["data"]).alias("records"),
    )


def _extract_team_code(team: Column) -> Column:
    string_code = when(schema_of_variant(team) == "STRING", team.cast("string"))
    return coalesce(try_variant_get(team, "$.code", "string"), string_code)


def explode_records(parsed_df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode to one row per record. A response with no records gets one row with a null ``record_no``.

    Records parsed with ``all_fields`` also get a ``record`` column holding their canonical JSON.
    """
    exploded_df = parsed_df.select(
        "*", posexplode_outer("records").alias("_place", "_record")
    )
    record = col("_record")
    if isinstance(exploded_df.schema["_record"].dataType, VariantType):
        exploded_df = exploded_df.withColumn(
            "record", evaluate_once(canonical_json(record))
        )
        record, keep_cols = from_json("record", _RECORD_SCHEMA), (*keep_cols, "record")
    return exploded_df.select(
        "response_id",
        (col("_place") + 1).alias("record_no"),
        "fetched_at",
        record["id"].alias("game_id"),
        record["league"].alias("league"),
        record["date"].alias("date_text"),
        record["season"].alias("season"),
        record["status"].alias("status"),
        *[_extract_team_code(record[name]).alias(name) for name in TEAM_COLUMNS],
        record["score"].alias("score"),
        *keep_cols,
    )


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the game records of parsed responses, each with its response ID and position."""
    return explode_records(parsed_df).filter(col("record_no").isNotNull())


def get_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the failed and corrupt responses with their raw columns and ``outcome``."""
    return parsed_df.filter(col("outcome").isin(*INVALID_OUTCOMES)).drop("records")

"""Transformations for box-score lines. A line holds one player's stats for one game."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import StringType

from formcast.functions.dates import (
    ISO_TIME_FORMATS,
    timestamp_ntz_literal,
    is_malformed_date,
    parse_date,
    try_parse_date,
    try_parse_timestamp,
)
from formcast.functions.flags import equals_flag, prefix_flag
from formcast.functions.once import evaluate_once
from formcast.operators.ranking import nulls_last, with_global_row_number
from formcast.schemas import PLAYER_GAME_KEY, TEAM_STATS, require_columns


def _has_text_dates(lines: DataFrame) -> bool:
    return isinstance(lines.schema["game_date"].dataType, StringType)


def game_date(lines: DataFrame) -> Column:
    """Return ``game_date`` as a date column, for either raw or cleaned lines."""
    require_columns(lines, ["game_date"], "every job on dated lines")
    if _has_text_dates(lines):
        return parse_date(col("game_date"))
    return col("game_date").cast("date")


def with_game_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("game_date", game_date(lines))


def normalize_game_dates(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert game dates matching any of ``formats`` to yyyy-MM-dd, leaving others unchanged."""
    require_columns(lines, ["game_date"], "every job on dated lines")
    if not formats or not _has_text_dates(lines):
        return lines
    parsed_date = try_parse_date(col("game_date"), formats)
    return lines.withColumn(
        "game_date", coalesce(parsed_date.cast("string"), "game_date")
    )


def filter_date_range(
    lines: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Filter lines to an inclusive date range. Lines with invalid dates may or may not be dropped.

    Valid date strings sort chronologically, so the filter needs no parsing and can be pushed down.
    """
    parsed_date = game_date(lines)
    filter_col = col("game_date") if _has_text_dates(lines) else parsed_date
    return lines.filter(
        filter_col.between(start_date.isoformat(), end_date.isoformat())
    )


def filter_before_cutoff(
    lines: DataFrame,
    time_col: str,
    as_of: datetime,
    formats: Sequence[str] = ISO_TIME_FORMATS,
) -> DataFrame:
    """Convert ``time_col`` to ``timestamp_ntz`` and keep the lines strictly before ``as_of``.

    Strings are parsed with ``formats``, and dates are treated as midnight. If the column is already
    stored as that type, the filter is pushed down to the scan.
    """
    require_columns(lines, [time_col], "a job on times of day")
    is_text = isinstance(lines.schema[time_col].dataType, StringType)
    raw_time = col(time_col)
    timestamp = (
        evaluate_once(try_parse_timestamp(raw_time, formats))
        if is_text
        else raw_time.cast("timestamp_ntz")
    )
    return lines.withColumn(time_col, timestamp).filter(
        col(time_col) < timestamp_ntz_literal(as_of)
    )


def filter_valid_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Parse ``game_date`` and keep the lines with a valid date and non-null ``keys``."""
    parsed_date = game_date(lines)
    lines = lines.withColumn(
        "game_date",
        evaluate_once(parsed_date) if _has_text_dates(lines) else parsed_date,
    )
    for name in (*keys, "game_date"):
        lines = lines.filter(col(name).isNotNull())
    return lines


def deduplicate_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` with one row per ``line_id``, assuming rows sharing an id are identical.

    Duplicates are combined map-side, and only the selected columns are shuffled.
    """
    require_columns(lines, ["line_id", *columns], "a job on distinct lines")
    return lines.select("line_id", *dict.fromkeys(columns)).distinct()


def is_win() -> Column:
    return prefix_flag("result", "W")


def is_at_home(lines: DataFrame) -> Column:
    return equals_flag(lines, "venue", "Home")


def build_date_report(lines: DataFrame, keys: Sequence[str] = ("league",)) -> DataFrame:
    """Report, per key, whether strict date parsing would pass and the first malformed line."""
    line_id = col("line_id") if "line_id" in lines.columns else lit(0)
    parsed_df = lines.select(
        *keys,
        col("game_date").cast("string").alias("text"),
        game_date(lines).alias("day"),
        line_id.alias("line_id"),
    )
    is_malformed = col("text").isNotNull() & col("day").isNull()
    # Pre-aggregate by malformed text so the per-line aggregation uses only fixed-width buffers.
    by_text_df = parsed_df.groupBy(
        *keys, when(is_malformed, col("text")).alias("bad_text")
    ).agg(
        count("*").alias("n_lines"),
        count_if(col("text").isNull()).alias("n_missing"),
        count_if(is_malformed).alias("n_malformed"),
        F.min(when(is_malformed, col("line_id"))).alias("bad_id"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return by_text_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("n_lines", "n_missing", "n_malformed")],
        F.min("bad_id").alias("first_bad_line_id"),
        min_by("bad_text", "bad_id").alias("first_bad_text"),
        year(F.min("first_day")).alias("first_year"),
        year(F.max("last_day")).alias("last_year"),
        (F.sum("n_malformed") == 0).alias("passes"),
    )


def find_malformed_dates(lines: DataFrame) -> DataFrame:
    """Return the lines whose game date is non-null but cannot be parsed."""
    return lines.filter(is_malformed_date(col("game_date").cast("string")))


def get_first_entries(lines: DataFrame) -> DataFrame:
    """Return the line with the lowest id per player and game, flagging conflicting points."""
    entries_df = (
        filter_valid_lines(lines, "player", "team")
        .groupBy(*PLAYER_GAME_KEY, "line_id", *TEAM_STATS)
        .count()
    )
    return entries_df.groupBy(*PLAYER_GAME_KEY).agg(
        F.min("line_id").alias("line_id"),
        *[min_by(name, "line_id").alias(name) for name in TEAM_STATS],
        F.sum("count").alias("n_rows"),
        count("*").alias("n_entries"),
        (~F.min("pts").eqNullSafe(F.max("pts"))).alias("pts_conflict"),
    )


def with_player_row_number(
    lines: DataFrame, tiebreaker_col: str, num_slices: int | None = None
) -> DataFrame:
    """Add a global ``row_no`` ordered by player, date descending and ``line_id``, with nulls last.

    ``tiebreaker_col`` must be a deterministic column that differs between duplicates of a line.
    """
    date_desc_key = -unix_date("game_date")
    sort_keys = [*nulls_last(col("player")), *nulls_last(date_desc_key), col("line_id")]
    return with_global_row_number(
        with_game_date(lines), [*sort_keys, col(tiebreaker_col)], "row_no", num_slices
    )

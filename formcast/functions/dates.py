"""Parsing and arithmetic for game dates and timezone-naive timestamps."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    datediff,
    hour,
    lag,
    lit,
    make_dt_interval,
    minute,
    raise_error,
    second,
    to_timestamp_ntz,
    trunc,
    try_to_date,
    weekday,
    when,
    year,
)

ISO_FORMAT = "yyyy-MM-dd"
ISO_TIME_FORMATS = (
    ISO_FORMAT,
    *(f"{ISO_FORMAT}{separator}HH:mm[:ss[.SSSSSS]]" for separator in (" ", "'T'")),
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse text that is a valid date in exactly yyyy-MM-dd format; return null otherwise.

    The format is checked first because a cast alone also accepts "2024-10" and padded text.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def try_parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a valid date with the first Spark pattern that matches the whole text, else null.

    Formats are never inferred. Any time component must be valid and is then dropped.
    """

    def parse_with_pattern(pattern: str) -> Column:
        if pattern == ISO_FORMAT:
            return parse_date(text)
        parsed_date = try_to_date(text, pattern)
        return when(year(parsed_date).between(1, 9999), parsed_date)

    return coalesce(*map(parse_with_pattern, formats))


def try_parse_timestamp(
    text: Column, formats: Sequence[str] = ISO_TIME_FORMATS
) -> Column:
    """Parse a timestamp with the first Spark pattern that matches the whole text, else null."""

    def parse_with_pattern(pattern: str) -> Column:
        is_parseable = try_parse_date(text, [pattern]).isNotNull()
        return when(is_parseable, to_timestamp_ntz(text, lit(pattern)))

    return coalesce(*map(parse_with_pattern, formats))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Spark would read a plain one in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_malformed_date(text: Column) -> Column:
    """Return true for non-null text that is not a valid date. Null is missing, not malformed."""
    return text.isNotNull() & parse_date(text).isNull()


def parse_date_strict(text: Column, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Like ``try_parse_date``, but fail the job on malformed text and include it in the error."""
    error_message = concat(lit("malformed date: '"), text, lit("'"))
    raise_if_not_null = when(text.isNotNull(), raise_error(error_message))
    return coalesce(try_parse_date(text, formats), raise_if_not_null)


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Floor a timezone-naive timestamp to the start of its period, aligned to midnight."""
    if period <= timedelta(0) or period.microseconds or timedelta(days=1) % period:
        raise ValueError(f"a period must be whole seconds that divide a day: {period}")
    elapsed_seconds = (
        3600 * hour(timestamp) + 60 * minute(timestamp) + second(timestamp)
    )
    period_offset = make_dt_interval(
        secs=elapsed_seconds - elapsed_seconds % int(period.total_seconds())
    )
    return timestamp.cast("date").cast("timestamp_ntz") + period_offset


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the 24-hour periods between two dates or timestamps, rounded down.

    For example, 23 hours gives 0, even across midnight, and minus one hour gives -1.
    """
    start = start.cast("timestamp_ntz")
    end = end.cast("timestamp_ntz")
    calendar_days = datediff(end, start)
    return calendar_days - (end < start + make_dt_interval(calendar_days)).cast("int")


def days_since_previous(timestamp: Column, window: WindowSpec) -> Column:
    """Return whole days since the previous row in an ordered window, or 0 for the first row."""
    return coalesce(whole_days_between(lag(timestamp).over(window), timestamp), lit(0))

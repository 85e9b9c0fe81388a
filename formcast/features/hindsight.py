"""Point-in-time team form, computed without late-arriving lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from formcast.features.lines import filter_valid_lines
from formcast.functions.missing import total
from formcast.operators.recurrence import with_running_sums
from formcast.operators.reuse import checkpoint_rows
from formcast.operators.skew import salted_join
from formcast.operators.smoothing import decay_factor
from formcast.schemas import (
    FORM_COLUMNS,
    EMA_SPANS,
    TEAM_KEY,
    TEAM_DAY_KEY,
    require_columns,
)

_SUM_COLUMNS = ("n_lines", "pts")


def _build_team_histories(arrivals_df: DataFrame) -> DataFrame:
    """Collect each team's daily sums and first and last arrival times into a ``days`` array.

    The array has one element per game date, so its size is bounded.
    """
    daily_df = arrivals_df.groupBy(*TEAM_DAY_KEY).agg(
        struct(*[F.sum(name).alias(name) for name in _SUM_COLUMNS]).alias("sums"),
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
    )
    day_struct = struct("game_date", "sums", "first", "last")
    return daily_df.groupBy(*TEAM_KEY).agg(
        sort_array(collect_list(day_struct)).alias("days")
    )


def _aggregate_partial_days(
    requests_df: DataFrame,
    arrivals_df: DataFrame,
    histories_df: DataFrame,
    num_slices: int | None,
) -> DataFrame:
    """Map each partially received day to its running sums, per team and ``issued_at``.

    A marker row at ``issued_at`` is added to the arrivals for these few days only. It sorts before
    arrivals with the same timestamp, which excludes them from its sums.
    """
    issued_at = col("issued_at")
    partial_days = F.filter(
        "days", lambda day: (day["first"] < issued_at) & (issued_at <= day["last"])
    )
    markers_df = salted_join(
        requests_df.select(*TEAM_KEY, issued_at).distinct(), histories_df, TEAM_KEY
    ).select(
        *TEAM_KEY,
        explode(partial_days["game_date"]),
        issued_at,
        *[lit(0) for _ in _SUM_COLUMNS],
    )
    timeline_df = checkpoint_rows(
        arrivals_df.union(markers_df).withColumn("arrived", col("n_lines") > 0)
    )
    running_sums_df = with_running_sums(
        timeline_df, TEAM_DAY_KEY, ["moment", "arrived"], _SUM_COLUMNS, num_slices
    )
    entries = collect_list(struct("game_date", struct(*_SUM_COLUMNS)))
    grouped_markers = running_sums_df.filter(~col("arrived")).groupBy(
        *TEAM_KEY, col("moment").alias("issued_at")
    )
    return grouped_markers.agg(map_from_entries(entries).alias("partial"))


def _line_count(sums: Column) -> Column:
    count = aggregate(sums["n_lines"], lit(0).cast("long"), lambda acc, x: acc + x)
    return coalesce(count, lit(0))


def _weighted_mean(values: Column, span: int) -> Column:
    decay = decay_factor(span)
    weighted_sum = aggregate(values, lit(0.0), lambda acc, x: acc * decay + x)
    return try_divide(weighted_sum * (1 - decay), 1 - F.pow(decay, array_size(values)))


def compute_point_in_time_form(
    requests_df: DataFrame, lines: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Compute team form as of ``issued_at`` for each requested team and ``game_date``.

    Only lines from earlier game dates are considered. Those received strictly before ``issued_at``
    are counted in ``n_known`` and the rest in ``n_late``. ``last_game_date``, the weighted form
    and ``days_rest`` use only the known lines and are null if there are none. A partially received
    day therefore contributes a partial sum, and a day whose lines all arrived late is ignored.
    """
    require_columns(
        lines, [*TEAM_DAY_KEY, "pts", "received_at"], "form as it was known"
    )
    arrivals_df = checkpoint_rows(
        filter_valid_lines(lines, *TEAM_KEY)
        .groupBy(*TEAM_DAY_KEY, col("received_at").alias("moment"))
        .agg(F.count("*").alias("n_lines"), total("pts").alias("pts"))
    )
    histories_df = checkpoint_rows(_build_team_histories(arrivals_df))
    partial_sums_df = _aggregate_partial_days(
        requests_df, arrivals_df, histories_df, num_slices
    )

    def get_known_sums(day: Column) -> Column:
        partial_sums = try_element_at("partial", day["game_date"])
        return when(day["last"] < col("issued_at"), day["sums"]).otherwise(partial_sums)

    joined_df = salted_join(
        requests_df, partial_sums_df, [*TEAM_KEY, "issued_at"], "left"
    )
    prior_days = F.filter("days", lambda day: day["game_date"] < col("game_date"))
    known_days = F.filter("days", lambda day: day["first"] < col("issued_at"))
    last_game_date = try_element_at("begun", lit(-1))["game_date"]
    known_sums = col("known")
    return (
        salted_join(joined_df, histories_df, TEAM_KEY, "left")
        .withColumn("days", prior_days)
        .withColumn("begun", known_days)
        .withColumn("known", transform("begun", get_known_sums))
        .withColumns(
            {"n_known": _line_count(known_sums), "last_game_date": last_game_date}
        )
        .select(
            *requests_df.columns,
            "n_known",
            (_line_count(col("days.sums")) - col("n_known")).alias("n_late"),
            "last_game_date",
            *[
                _weighted_mean(known_sums["pts"], span).alias(name)
                for span, name in zip(EMA_SPANS, FORM_COLUMNS)
            ],
            datediff("game_date", "last_game_date").alias("days_rest"),
        )
    )

"""Team features: daily totals, scoring form and rest days, keyed by league and team code.

Box score lines are aggregated to one row per team and day before any window is applied, so window
partition size is bounded by the number of days, however many lines a team has. Timestamp-level
series have no such bound and are split into slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lag,
    last,
    lit,
    sqrt,
    struct,
    try_divide,
)

from formcast.features.lines import (
    filter_valid_lines,
    is_at_home,
    is_win,
    with_game_date,
)
from formcast.functions.dates import days_since_previous, whole_days_between
from formcast.functions.flags import majority_flag
from formcast.functions.missing import nan_to_null, total
from formcast.operators.recurrence import with_recursive_history_means
from formcast.operators.reuse import checkpoint_rows
from formcast.operators.slicing import Slicing
from formcast.operators.smoothing import (
    ema_column_name,
    with_history_means,
    with_recursive_means,
    with_weighted_means,
)
from formcast.schemas import (
    FORM_COLUMNS,
    PERCENTAGE_COLUMNS,
    EMA_SPANS,
    TEAM_KEY,
    TEAM_DAY_KEY,
    TEAM_STATS,
    require_columns,
)


def team_history_window() -> WindowSpec:
    return Window.partitionBy(*TEAM_KEY).orderBy("game_date")


def _build_sum_count_aggs(lines_df: DataFrame) -> list[Column]:
    aggs = {"n_lines": count("*"), "n_at_home": F.sum(is_at_home(lines_df))}
    if "result" in lines_df.columns:
        aggs["n_wins"] = F.sum(is_win())
    for name in (name for name in TEAM_STATS if name in lines_df.columns):
        if name in PERCENTAGE_COLUMNS:
            aggs[f"{name}_sum"] = total(nan_to_null(name))
            aggs[f"{name}_count"] = count(nan_to_null(name))
        else:
            aggs[name] = total(name)
    return [agg.alias(name) for name, agg in aggs.items()]


def aggregate_daily_sums(lines_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the available stats into sums and counts per team and day.

    All aggregates are additive across batches. Streaming DataFrames are supported.
    """
    require_columns(lines_df, [*TEAM_DAY_KEY, "pts"], "team totals")
    return (
        filter_valid_lines(lines_df, *TEAM_KEY)
        .groupBy(*TEAM_DAY_KEY, *extra_keys)
        .agg(*_build_sum_count_aggs(lines_df))
    )


def build_stat_columns() -> list[Column]:
    """Build team stat columns from daily sums. Percentages are unweighted means over the lines."""
    return [
        (
            try_divide(f"{name}_sum", f"{name}_count").alias(name)
            if name in PERCENTAGE_COLUMNS
            else col(name)
        )
        for name in TEAM_STATS
    ]


def compute_game_stats(lines_df: DataFrame) -> DataFrame:
    """Return one row of stats per team and day."""
    require_columns(lines_df, TEAM_STATS, "team stats")
    return aggregate_daily_sums(lines_df).select(
        *TEAM_DAY_KEY, "n_lines", *build_stat_columns()
    )


def aggregate_daily_points(lines_df: DataFrame) -> DataFrame:
    return aggregate_daily_sums(lines_df).select(*TEAM_DAY_KEY, "pts")


def with_rest_days(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn(
        "days_rest", days_since_previous(col("game_date"), team_history_window())
    )


def with_weighted_points(
    daily_df: DataFrame, spans: Sequence[int] = EMA_SPANS
) -> DataFrame:
    return with_weighted_means(daily_df, TEAM_KEY, ["game_date"], "pts", spans)


def with_form(sums_df: DataFrame) -> DataFrame:
    """Add weighted form, rest days and ``home`` to daily sums covering each team's full history.

    Here ``home`` is 1 when most of the day's lines report a win. It does not depend on the venue.
    """
    flagged_df = sums_df.withColumn("home", majority_flag("n_wins", "n_lines"))
    return with_weighted_points(with_rest_days(flagged_df))


def with_recursive_form(sums_df: DataFrame) -> DataFrame:
    """Add recursive form, rest days and ``home``, here the fraction of lines played at home."""
    home_ratio_df = sums_df.withColumn("home", col("n_at_home") / col("n_lines"))
    return with_recursive_means(
        with_rest_days(home_ratio_df), TEAM_KEY, ["game_date"], "pts", EMA_SPANS
    )


def _build_history_by_timestamp(
    lines_df: DataFrame,
    timestamp: Column,
    aggs: Sequence[Column],
    with_means: Callable[..., DataFrame],
    num_slices: int | None,
) -> DataFrame:
    """Compute ``aggs``, form and rest days (full 24-hour periods) per team and timestamp."""
    sums_df = checkpoint_rows(
        lines_df.dropna(subset=TEAM_KEY)
        .filter(timestamp.isNotNull())
        .groupBy(struct(*TEAM_KEY).alias("side"), timestamp.alias("moment"))
        .agg(*aggs)
    )
    slicing = Slicing.of(sums_df, [col("side"), col("moment")], num_slices)
    history_df = with_means(sums_df, slicing, "side", "moment", "pts", EMA_SPANS)
    rest_days = coalesce(
        whole_days_between(col("previous_moment"), col("moment")), lit(0)
    )
    return history_df.select(
        "side.*", *sums_df.columns[1:], *FORM_COLUMNS, rest_days.alias("days_rest")
    )


def compute_form_by_timestamp(
    lines_df: DataFrame, timestamp: Column, num_slices: int | None = None
) -> DataFrame:
    """Compute recursive form, ``home`` fraction and full 24-hour rest days per team and timestamp."""
    require_columns(lines_df, [*TEAM_KEY, "pts"], "team form by time")
    aggs = [total("pts").alias("pts"), avg(is_at_home(lines_df)).alias("home")]
    history_df = _build_history_by_timestamp(
        lines_df, timestamp, aggs, with_recursive_history_means, num_slices
    )
    return history_df.select(*TEAM_KEY, "moment", *FORM_COLUMNS, "days_rest", "home")


def compute_stats_by_timestamp(
    lines_df: DataFrame, timestamp: Column, num_slices: int | None = None
) -> DataFrame:
    """Compute stats per team and timestamp, with form, rest days and ``home`` as in ``with_form``."""
    require_columns(lines_df, [*TEAM_KEY, "result", *TEAM_STATS], "team stats by time")
    history_df = _build_history_by_timestamp(
        lines_df,
        timestamp,
        _build_sum_count_aggs(lines_df),
        with_history_means,
        num_slices,
    )
    win_flag = majority_flag("n_wins", "n_lines").alias("home")
    return history_df.select(
        *TEAM_KEY, "moment", *build_stat_columns(), *FORM_COLUMNS, "days_rest", win_flag
    )


def compute_pregame_form(sums_df: DataFrame) -> DataFrame:
    """Return the form, rest days and venue known before each game day except a team's first."""
    window = team_history_window()
    return (
        with_weighted_points(sums_df)
        .select(
            *TEAM_DAY_KEY,
            *[lag(name).over(window).alias(name) for name in FORM_COLUMNS],
            days_since_previous(col("game_date"), window).alias("days_rest"),
            majority_flag("n_at_home", "n_lines").alias("home"),
        )
        .filter(col("days_rest") > 0)
    )


def join_form_as_of(team_days_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Return form and rest days as of the previous game for each team day, played or not.

    The as-of join unions the distinct requested days with the team's history, sorts them before
    any game on the same date, and forward-fills the latest form. Days with no earlier game get
    nulls.
    """
    game_form = struct("game_date", *FORM_COLUMNS).alias("_played")
    timeline_df = with_weighted_points(points_df).select(*TEAM_DAY_KEY, game_form)
    timeline_df = timeline_df.unionByName(
        team_days_df.select(*TEAM_DAY_KEY).distinct(), allowMissingColumns=True
    )
    window = Window.partitionBy(*TEAM_KEY).orderBy(
        "game_date", col("_played").isNotNull()
    )
    latest_form = last("_played", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn("_last", latest_form)
        .filter(col("_played").isNull())
        .select(
            *TEAM_DAY_KEY,
            *[f"_last.{name}" for name in FORM_COLUMNS],
            datediff("game_date", "_last.game_date").alias("days_rest"),
        )
    )


def compute_span_errors(points_df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Compute MAE and RMSE per span, forecasting points with the previous game day's EMA."""
    window = team_history_window()
    error_columns = [
        (lag(ema_column_name("pts", span)).over(window) - col("pts")).alias(
            f"miss_{span}"
        )
        for span in spans
    ]

    def build_error_metrics(span: int) -> Column:
        error = col(f"miss_{span}")
        return struct(
            lit(span).alias("span"),
            count(error).alias("n_forecasts"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )

    return (
        with_weighted_points(points_df, spans)
        .select(*error_columns)
        .agg(array(*map(build_error_metrics, spans)).alias("spans"))
        .select(inline("spans"))
    )


def compute_team_coverage(lines_df: DataFrame) -> DataFrame:
    """Return each team's date range and its counts of lines, players and valid dates."""
    return (
        with_game_date(lines_df)
        .filter(col("team").isNotNull())
        .groupBy(*TEAM_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("player").alias("n_players"),
            count_distinct("game_date").alias("n_dates"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )

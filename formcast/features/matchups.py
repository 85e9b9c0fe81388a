"""Feature tables for pairs of teams.

A *matchup* is any two teams that played in the same league on the same day, opponents or not.
A *fixture* is two teams that actually played each other, identified by ``game_id``.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from formcast.features import players, teams
from formcast.features.lines import filter_valid_lines, filter_before_cutoff
from formcast.functions.dates import ISO_TIME_FORMATS, period_start
from formcast.functions.missing import total
from formcast.functions.names import pair_key
from formcast.operators.pairing import SIDES, pair_within_groups
from formcast.operators.reuse import checkpoint_rows, share_shuffle
from formcast.operators.skew import salted_join
from formcast.schemas import (
    FIXTURE_KEY,
    FORM_COLUMNS,
    GAME_KEY,
    MATCHUP_KEY,
    MATCHUP_INPUTS,
    TEAM_KEY,
    TEAM_DAY_KEY,
    TEAM_STATS,
    require_columns,
)

LEAGUE_DAY_KEYS = ("league", "game_date")
LEAGUE_TIMESTAMP_KEYS = ("league", "moment")
TIMED_MATCHUP_KEYS = (*LEAGUE_TIMESTAMP_KEYS, "team_a", "team_b")
SIDE_FEATURES = (*FORM_COLUMNS, "days_rest", "home")
TRAINING_METRICS = (
    *[f"{name}_{side}" for side in SIDES for name in TEAM_STATS],
    *MATCHUP_INPUTS,
    "total_points",
)
TRAINING_COLUMNS = (*MATCHUP_KEY, *TRAINING_METRICS)


def sum_both_sides(name: str) -> Column:
    return col(f"{name}_a") + col(f"{name}_b")


def training_table(lines: DataFrame) -> DataFrame:
    """Build the stats, form, rest days and total points for every matchup.

    Form includes same-day points, which leaks the target: models fitted on this table describe
    games rather than forecast them. Use ``build_pregame_table`` for leakage-free features.
    """
    require_columns(lines, [*TEAM_DAY_KEY, "result", *TEAM_STATS], "the training table")
    return pair_team_days(teams.with_form(teams.aggregate_daily_sums(lines))).select(
        *TRAINING_COLUMNS
    )


def pair_team_days(form: DataFrame, *extra_cols: str) -> DataFrame:
    """Pair team-day rows that already have form columns into matchups, using a single join."""
    sides_df = form.select(
        *TEAM_DAY_KEY, *teams.build_stat_columns(), *SIDE_FEATURES, *extra_cols
    )
    return pair_within_groups(sides_df, LEAGUE_DAY_KEYS, "team").withColumn(
        "total_points", sum_both_sides("pts")
    )


def build_recent_form_table(
    lines: DataFrame, as_of: date | None = None, n: int = players.RECENT_GAMES
) -> DataFrame:
    """Build the eight model features for every matchup from each player's latest ``n`` lines."""
    form_df = teams.with_recursive_form(
        teams.aggregate_daily_sums(players.recent_lines(lines, as_of, n))
    )
    sides_df = form_df.select(*TEAM_DAY_KEY, *SIDE_FEATURES)
    return pair_within_groups(sides_df, LEAGUE_DAY_KEYS, "team").select(
        *MATCHUP_KEY, *MATCHUP_INPUTS
    )


def _moment(time_col: str, period: timedelta | None) -> Column:
    return col(time_col) if period is None else period_start(col(time_col), period)


def timed_form_table(
    lines: DataFrame,
    time_col: str = "game_date",
    as_of: datetime | None = None,
    formats: Sequence[str] = ISO_TIME_FORMATS,
    period: timedelta | None = None,
    n: int = players.RECENT_GAMES,
    slices: int | None = None,
) -> DataFrame:
    """Build the ``build_recent_form_table`` features at timestamp granularity.

    Lines are aggregated and teams are paired by ``moment``: the exact ``time_col`` value, or the
    start of its ``period``. Two games on the same day can thus stay separate, and a 23-hour gap
    counts as zero rest days. Lines at or after ``as_of``, or whose timestamp matches none of
    ``formats``, are excluded.
    """
    recent_df = players.recent_lines_by_time(lines, time_col, as_of, formats, n)
    sides_df = checkpoint_rows(
        teams.compute_form_by_timestamp(recent_df, _moment(time_col, period), slices)
    )
    return pair_within_groups(sides_df, LEAGUE_TIMESTAMP_KEYS, "team").select(
        *TIMED_MATCHUP_KEYS, *MATCHUP_INPUTS
    )


def timed_training_table(
    lines: DataFrame,
    time_col: str = "game_date",
    as_of: datetime | None = None,
    formats: Sequence[str] = ISO_TIME_FORMATS,
    period: timedelta | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Build the training table by ``moment`` (see ``timed_form_table``) instead of by date.

    The full history is used unless ``as_of`` is set. A team is no longer limited to one row per
    day, so its history is partitioned into slices. A one-day ``period`` matches ``training_table``.
    """
    filtered_df = filter_before_cutoff(lines, time_col, as_of or datetime.max, formats)
    sides_df = checkpoint_rows(
        teams.compute_stats_by_timestamp(filtered_df, _moment(time_col, period), slices)
    )
    pairs_df = pair_within_groups(sides_df, LEAGUE_TIMESTAMP_KEYS, "team").withColumn(
        "total_points", sum_both_sides("pts")
    )
    return pairs_df.select(*TIMED_MATCHUP_KEYS, *TRAINING_METRICS)


def with_label(recent_form_df: DataFrame, lines: DataFrame, label: str) -> DataFrame:
    """Join ``label`` from the training table onto recent-form matchups, unless already present."""
    if label in recent_form_df.columns:
        return recent_form_df
    training_df = training_table(lines)
    require_columns(training_df, [label], "the label")
    return recent_form_df.join(
        training_df.select(*MATCHUP_KEY, label), list(MATCHUP_KEY)
    )


def aggregate_game_sides(lines: DataFrame) -> DataFrame:
    """Sum points per team and game, skipping null game ids. Supports streaming DataFrames."""
    require_columns(lines, [*GAME_KEY, "team", "pts"], "fixtures")
    valid_df = filter_valid_lines(lines, "game_id", *TEAM_KEY)
    return valid_df.groupBy(*GAME_KEY, "team").agg(total("pts").alias("pts"))


def pair_game_sides(sides_df: DataFrame) -> DataFrame:
    return pair_within_groups(sides_df, GAME_KEY, "team").select(
        *FIXTURE_KEY,
        "pts_a",
        "pts_b",
        sum_both_sides("pts").alias("total_points"),
        (col("pts_a") - col("pts_b")).alias("margin"),
    )


def fixtures(lines: DataFrame) -> DataFrame:
    """Return every fixture with each team's points, the total and the margin for ``team_a``."""
    return pair_game_sides(aggregate_game_sides(lines))


def build_pregame_table(lines: DataFrame) -> DataFrame:
    """Build fixture features from earlier days only, for fixtures where both teams have history."""
    sum_cols = ("n_lines", "n_at_home", "pts")
    sides_df = share_shuffle(
        teams.aggregate_daily_sums(lines, "game_id").select(
            *TEAM_DAY_KEY, "game_id", *sum_cols
        )
    )
    daily_df = sides_df.groupBy(*TEAM_DAY_KEY).agg(
        *[total(name).alias(name) for name in sum_cols]
    )
    form_df = salted_join(
        sides_df.dropna(subset="game_id"),
        teams.compute_pregame_form(daily_df),
        TEAM_DAY_KEY,
    )
    games = pair_within_groups(
        form_df.select(*GAME_KEY, "team", "pts", *SIDE_FEATURES), GAME_KEY, "team"
    )
    return games.select(
        *FIXTURE_KEY, *MATCHUP_INPUTS, sum_both_sides("pts").alias("total_points")
    )


def aggregate_head_to_head(games: DataFrame) -> DataFrame:
    """Aggregate fixtures into one head-to-head summary row per league and pair of teams."""
    pair_key_col = pair_key(col("team_a"), col("team_b")).alias("pair_key")
    return games.groupBy("league", "team_a", "team_b").agg(
        pair_key_col,
        count("*").alias("n_games"),
        count_if(col("margin") > 0).alias("wins_a"),
        count_if(col("margin") < 0).alias("wins_b"),
        avg("total_points").alias("mean_total_points"),
        F.max("game_date").alias("last_date"),
    )

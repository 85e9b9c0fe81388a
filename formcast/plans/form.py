"""Queries for team and player stats and form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formcast.features import lines, players, teams
from formcast.features.hindsight import compute_point_in_time_form
from formcast.operators.ranking import SortKey
from formcast.plans import season
from formcast.schemas import FORM_COLUMNS, TEAM_DAY_KEY
from formcast.sources.tables import box_scores, read_table

CANDIDATE_SPANS = (1, 2, 3, 5, 10, 20, 40)
SCORING_TABLE_ORDER = tuple(
    map(SortKey.parse, ("league:desc", "mean_pts:desc", "player", "team:desc"))
)


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player box score lines into one row of stats per team and game date."""
    return teams.compute_game_stats(box_scores(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, weighted EMAs, rest days and the majority-win flag per team and game date."""
    form_df = teams.with_form(teams.aggregate_daily_sums(box_scores(spark, data_dir)))
    return form_df.select(*TEAM_DAY_KEY, "pts", *FORM_COLUMNS, "days_rest", "home")


def team_form_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, recursive EMAs and the share of home lines per team and game date."""
    form_df = teams.with_recursive_form(
        teams.aggregate_daily_sums(box_scores(spark, data_dir))
    )
    return form_df.select(*TEAM_DAY_KEY, "pts", *FORM_COLUMNS, "home")


def ema_span_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate EMA span's error in forecasting a team's next-game points."""
    return teams.compute_span_errors(
        teams.aggregate_daily_points(box_scores(spark, data_dir)), CANDIDATE_SPANS
    )


def available_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams available for forecasting, with data coverage for each."""
    return teams.compute_team_coverage(box_scores(spark, data_dir))


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest ten lines, with EMAs and day gaps computed newest to oldest."""
    return players.recent_form(box_scores(spark, data_dir), season.AS_OF)


def recent_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average recent player form by team and game date."""
    return players.team_rollup(player_recent_form(spark, data_dir))


def player_form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted EMAs of points and rest days over each player's full history."""
    return players.form_history(box_scores(spark, data_dir))


def player_form_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive EMAs of points and whole days between lines, ordered by arrival time."""
    return players.form_by_time(
        box_scores(spark, data_dir), "received_at", season.AS_OF_TIME
    )


def form_at_forecast_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team form as of each logged forecast's issue time, and count late-arriving lines."""
    forecast_log_df = read_table(spark, data_dir, "forecast_log").select(
        "forecast_id", *TEAM_DAY_KEY, "issued_at"
    )
    return compute_point_in_time_form(
        forecast_log_df.distinct(), box_scores(spark, data_dir)
    )


def season_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season stats per player and team, numbered by league, then descending mean points."""
    return players.scoring_table(
        box_scores(spark, data_dir), season.YEAR, SCORING_TABLE_ORDER
    )


def first_line_per_player_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line entered for each player and game, flagging later conflicts."""
    return lines.get_first_entries(box_scores(spark, data_dir))


def sorted_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to every line, ordered by player and then newest first."""
    indexed_df = box_scores(spark, data_dir).withColumn(
        "position", col("_metadata.row_index")
    )
    numbered_df = lines.with_player_row_number(indexed_df, "position")
    return numbered_df.select(
        "row_no", "player", "game_date", "line_id", "league", "team", "pts"
    )

"""Run the streaming jobs as backfills over the full input tables."""

from pyspark.sql import DataFrame, SparkSession

from formcast.ml.catalog import load_network, load_scaler
from formcast.plans import season
from formcast.sources.storage import new_scratch_path
from formcast.streaming.backfill import backfill
from formcast.streaming.feed import GameStatus
from formcast.streaming.forecasts import ScalerDrift, TeamForecasts, WeeklyErrors
from formcast.streaming.job import StreamJob
from formcast.streaming.form import LatestPlayerLines, TeamForm
from formcast.streaming.lines import CleanLines, FixtureTotals
from formcast.streaming.retraining import Retraining


def _run_backfill(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob], *job_args
) -> DataFrame:
    job_dir = new_scratch_path(spark, "stream")
    return backfill(job_cls(spark, job_dir, *job_args), data_dir, f"{job_dir}/inbox")


def stream_clean_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the season's lines as they arrive and append them with exactly-once semantics."""
    return _run_backfill(spark, data_dir, CleanLines, season.YEAR)


def stream_fixture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each game's total as the two teams' box scores arrive, regardless of the delay."""
    return _run_backfill(spark, data_dir, FixtureTotals)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each team's daily points, form and rest days, updating for late-arriving games."""
    return _run_backfill(spark, data_dir, TeamForm)


def stream_player_last_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each player's ten most recent lines, handling out-of-order arrivals."""
    return _run_backfill(spark, data_dir, LatestPlayerLines)


def stream_game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each game's latest status and score as feed responses arrive."""
    return _run_backfill(spark, data_dir, GameStatus)


def stream_team_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lines as they arrive and aggregate actual and predicted points by team and day."""
    network = load_network(spark, data_dir, "player_compact")
    return _run_backfill(spark, data_dir, TeamForecasts, network)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's weekly error metrics as forecasts and box scores arrive."""
    return _run_backfill(spark, data_dir, WeeklyErrors)


def stream_scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift of incoming lines against the deep network's saved scaler."""
    return _run_backfill(
        spark, data_dir, ScalerDrift, load_scaler(spark, data_dir, "player_deep")
    )


def stream_retrain_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the saved compact network and report each batch's publication status."""
    network = load_network(spark, data_dir, "player_compact")
    return _run_backfill(spark, data_dir, Retraining, network)

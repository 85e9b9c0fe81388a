"""Prediction intervals calibrated on earlier games and evaluated on later ones."""

from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formcast.features.forecasts import with_outcomes
from formcast.features.matchups import LEAGUE_DAY_KEYS, build_pregame_table
from formcast.ml.intervals import (
    DEFAULT_COVERAGE_PERCENT,
    IntervalCalibrator,
    compute_coverage,
    is_covered,
)
from formcast.ml.releases import Releases
from formcast.operators.reuse import checkpoint_rows
from formcast.operators.sampling import SEED, is_sampled
from formcast.plans.baselines import LABEL, TEST_GAMES_FROM, baseline_models
from formcast.schemas import FIXTURE_KEY, TEAM_DAY_KEY
from formcast.sources.storage import new_scratch_path
from formcast.sources.tables import box_scores, read_table

CALIBRATION_FRACTION = 0.3


def run_interval_forecasts(
    lines_df: DataFrame,
    base_path: str,
    estimator: Estimator,
    test_from: date,
    percent: int = DEFAULT_COVERAGE_PERCENT,
) -> DataFrame:
    """Publish a total points model and its per-league prediction intervals as one pipeline.

    Games before ``test_from`` are randomly split by league and day into calibration and training
    sets; the rest form the test set. Returns the reloaded pipeline's predictions for the test set.
    The release's leaderboard records the interval coverage on that set.
    """
    games_df = checkpoint_rows(build_pregame_table(lines_df))
    releases = Releases(lines_df.sparkSession, base_path)
    is_test = col("game_date") >= test_from
    is_calibration = is_sampled(
        LEAGUE_DAY_KEYS, CALIBRATION_FRACTION, SEED, "calibration"
    )
    model = estimator.fit(games_df.filter(~is_test & ~is_calibration))
    calibration_df = model.transform(games_df.filter(~is_test & is_calibration))
    interval_model = IntervalCalibrator(LABEL, ["league"], percent=percent).fit(
        calibration_df
    )
    pipeline = PipelineModel([model, interval_model])
    test_df = games_df.filter(is_test)
    coverage = compute_coverage(pipeline.transform(test_df), LABEL).first().asDict()
    releases.publish(
        {"totals": pipeline}, [{"model_name": "totals", "percent": percent, **coverage}]
    )
    forecasts_df = (
        releases.load().transform(test_df).withColumn("covered", is_covered(LABEL))
    )
    return forecasts_df.select(
        *FIXTURE_KEY, "prediction", "low", "high", LABEL, "covered"
    )


def pregame_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total points for the test games with a saved linear model and 90% intervals."""
    lines_df = box_scores(spark, data_dir)
    base_path = new_scratch_path(spark, "models")
    return run_interval_forecasts(
        lines_df, base_path, baseline_models()["linear"], TEST_GAMES_FROM
    )


def logged_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 90% intervals to logged test forecasts, from earlier errors per model and league."""
    forecast_log_df = read_table(spark, data_dir, "forecast_log")
    outcomes_df = checkpoint_rows(
        with_outcomes(forecast_log_df, box_scores(spark, data_dir))
    )
    is_test = col("game_date") >= TEST_GAMES_FROM
    calibrator = IntervalCalibrator(
        "pts", ["model_name", "league"], predictionCol="predicted_pts"
    )
    intervals_df = calibrator.fit(outcomes_df.filter(~is_test)).transform(
        outcomes_df.filter(is_test)
    )
    value_cols = [
        "predicted_pts",
        "low",
        "high",
        "pts",
        is_covered("pts").alias("covered"),
    ]
    return intervals_df.select("forecast_id", "model_name", *TEAM_DAY_KEY, *value_cols)

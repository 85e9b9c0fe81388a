"""Score data with saved models and evaluate logged forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from formcast.features import forecasts, games
from formcast.features.lines import deduplicate_lines
from formcast.ml import catalog
from formcast.ml.importance import compute_ablation_errors
from formcast.operators.distributions import calibration
from formcast.operators.metrics import defined_r2, regression_metrics
from formcast.plans import season
from formcast.plans.feed import current_games
from formcast.plans.matchups import build_recent_matchups
from formcast.schemas import MATCHUP_KEY
from formcast.sources.storage import new_scratch_path
from formcast.sources.tables import box_scores, read_table


def run_bundling(
    scalers_df: DataFrame, networks_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write each valid scaler/network pair as a model bundle in the new directory ``output_dir``.

    Returns each model's validation result, plus metadata read back from any bundle written for it.
    """
    validated_df = catalog.validate_models(scalers_df, networks_df)
    catalog.write_bundles(validated_df, output_dir)
    metadata_df = catalog.describe_bundles(scalers_df.sparkSession, output_dir)
    return validated_df.select("model_name", "verdict").join(
        metadata_df, "model_name", "left"
    )


def bundle_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved scalers and networks, and write each compatible pair as a model bundle."""
    scalers_df = read_table(spark, data_dir, "saved_scalers")
    networks_df = read_table(spark, data_dir, "saved_networks")
    return run_bundling(scalers_df, networks_df, new_scratch_path(spark, "models"))


def scaled_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and standardized features of each deduplicated line as float32 columns."""
    scaler = catalog.load_scaler(spark, data_dir, "player_deep")
    lines_df = deduplicate_lines(box_scores(spark, data_dir), ["pts", *scaler.features])
    return scaler.transform(lines_df).select(
        "line_id",
        coalesce("pts", lit(0)).cast("float").alias("label"),
        *[col(name).cast("float") for name in scaler.features],
    )


def score_player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict points for each deduplicated line with the saved deep network."""
    network = catalog.load_network(spark, data_dir, "player_deep")
    output_cols = ["league", "team", "player", "pts"]
    lines_df = deduplicate_lines(
        box_scores(spark, data_dir), [*output_cols, *network.scaler.features]
    )
    predicted_pts = col("prediction").alias("predicted_pts")
    return network.transform(lines_df).select("line_id", *output_cols, predicted_pts)


def saved_network_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved deep network's error metrics by league to show where it needs retraining."""
    scored_df = score_player_lines(spark, data_dir)
    metrics_df = regression_metrics(scored_df, "pts", "predicted_pts", ["league"])
    return metrics_df.withColumn("r2", defined_r2())


def saved_network_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved deep network's calibration table, binned by actual player points."""
    scored_df = score_player_lines(spark, data_dir).filter(isnotnull("pts"))
    return calibration(scored_df, "pts", "predicted_pts")


def network_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the saved deep network's error increases when each feature is ablated."""
    network = catalog.load_network(spark, data_dir, "player_deep")
    lines_df = deduplicate_lines(
        box_scores(spark, data_dir), ["pts", *network.scaler.features]
    )
    return compute_ablation_errors(lines_df, network, "pts")


def score_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total points for each recent-form matchup with the saved compact network."""
    network = catalog.load_network(spark, data_dir, "matchup_compact")
    scored_df = network.transform(build_recent_matchups(spark, data_dir))
    return scored_df.select(*MATCHUP_KEY, col("prediction").alias("predicted_total"))


def team_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the saved network's predictions over all lines of each requested team."""
    network = catalog.load_network(spark, data_dir, "player_compact")
    requests_df = read_table(spark, data_dir, "forecast_requests")
    forecasts_df = forecasts.answer_requests(
        requests_df, box_scores(spark, data_dir), network
    )
    return forecasts_df.drop("actual_pts")


def roster_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's next-game points per player, using each player's last ten lines."""
    network = catalog.load_network(spark, data_dir, "player_compact")
    return forecasts.forecast_rosters(
        box_scores(spark, data_dir), network, season.AS_OF
    )


def upcoming_game_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total points for the feed's unplayed games; null if either team has no history."""
    network = catalog.load_network(spark, data_dir, "matchup_compact")
    upcoming_df = games.build_upcoming_features(
        current_games(spark, data_dir), box_scores(spark, data_dir)
    )
    has_history = isnotnull("days_rest_a") & isnotnull("days_rest_b")
    predicted_total = when(has_history, col("prediction")).alias("predicted_total")
    return network.transform(upcoming_df).select(*upcoming_df.columns, predicted_total)


def _load_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_log_df = read_table(spark, data_dir, "forecast_log")
    return forecasts.with_outcomes(forecast_log_df, box_scores(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the logged forecasts by model and league."""
    group_keys = ["model_name", "league"]
    metrics_df = regression_metrics(
        _load_forecast_outcomes(spark, data_dir), "pts", "predicted_pts", group_keys
    )
    n_forecasts = col("n_rows").alias("n_forecasts")
    return metrics_df.select(
        *group_keys, n_forecasts, "n_scored", "mae", "mse", "rmse", defined_r2()
    )


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a calibration table for each model's logged forecasts, binned by actual points."""
    scored_df = _load_forecast_outcomes(spark, data_dir).dropna(
        subset=["pts", "predicted_pts"]
    )
    return calibration(scored_df, "pts", "predicted_pts", ["model_name"])

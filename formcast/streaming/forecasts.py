"""Streaming jobs for model inference, feature drift detection and forecast error monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
)

from formcast.features.forecasts import forecast_values
from formcast.features.lines import filter_valid_lines
from formcast.functions.dates import month_start, week_start
from formcast.functions.missing import is_missing, total
from formcast.ml.network import Network
from formcast.ml.scaler import Scaler
from formcast.operators.reuse import share_shuffle
from formcast.operators.skew import salted_join
from formcast.schemas import TEAM_KEY, TEAM_DAY_KEY
from formcast.sources.keyed_table import Layout
from formcast.streaming.job import StreamJob, foreach_update_batch


class TeamForecasts(StreamJob):
    """Maintains actual and predicted points per team and day."""

    def __init__(self, spark: SparkSession, folder: str, network: Network):
        super().__init__(spark, folder)
        self.network = network
        self.inputs = {"box_scores": (*TEAM_DAY_KEY, "pts", *network.scaler.features)}

    def sinks(self, lines_df: DataFrame):
        totals_df = (
            self.network.transform(filter_valid_lines(lines_df, "team"))
            .groupBy(*TEAM_DAY_KEY)
            .agg(
                count("*").alias("n_lines"),
                total("pts").alias("actual_pts"),
                F.sum("prediction").alias("predicted_points"),
            )
        )
        return {
            "totals": foreach_update_batch(
                totals_df, self.table("totals", TEAM_DAY_KEY, Layout(TEAM_KEY)).upsert
            )
        }

    def result(self) -> DataFrame:
        return self.table("totals", TEAM_DAY_KEY).read()


class ScalerDrift(StreamJob):
    """Maintains the mean and standard deviation of each standardised feature per arrival month.

    They stay near 0 and 1 unless the data drifts from the distribution the scaler was fitted on.
    """

    keys = ("month_start", "feature")

    def __init__(self, spark: SparkSession, folder: str, scaler: Scaler):
        super().__init__(spark, folder)
        self.scaler = scaler
        self.inputs = {"box_scores": ("received_at", *scaler.features)}

    def sinks(self, lines_df: DataFrame):
        def summarise_feature(name: str, z_score: Column) -> Column:
            return struct(
                lit(name).alias("feature"),
                count("*").alias("n_lines"),
                count_if(is_missing(lines_df.schema[name])).alias("n_missing"),
                avg(z_score).alias("mean_z"),
                stddev_pop(z_score).alias("sd_z"),
            )

        summaries = map(
            summarise_feature, self.scaler.features, self.scaler.columns(lines_df)
        )
        monthly_stats_df = (
            lines_df.groupBy(month_start(col("received_at")).alias("month_start"))
            .agg(array(*summaries).alias("features"))
            .select("month_start", inline("features"))
        )
        return {
            "drift": foreach_update_batch(
                monthly_stats_df, self.table("drift", self.keys).upsert
            )
        }

    def result(self) -> DataFrame:
        return self.table("drift", self.keys).read()


class WeeklyErrors(StreamJob):
    """Maintains weekly error metrics per model, whether the forecast or the game result arrives first.

    A stream-stream join would keep every line in state indefinitely and could not update an emitted
    match. Instead, both streams are aggregated into a fact table of distinct forecasts and team-day
    points. Each micro-batch recomputes the error sums for the affected leagues and weeks, then
    rolls them up by model and week.
    """

    inputs = {
        "forecast_log": ("forecast_id", "model_name", *TEAM_DAY_KEY, "predicted_pts"),
        "box_scores": (*TEAM_DAY_KEY, "pts"),
    }
    keys = ("model_name", "week_start")
    _LEAGUE_WEEK = ("league", "week_start")

    def sinks(self, forecast_log_df: DataFrame, lines_df: DataFrame):
        forecasts_df = forecast_values(forecast_log_df)
        facts_df = (
            forecasts_df.unionByName(
                filter_valid_lines(lines_df, "team"), allowMissingColumns=True
            )
            .groupBy(*forecasts_df.columns)
            .agg(total("pts").alias("pts"))
            .withColumn("week_start", week_start(col("game_date")))
            .withColumn("fact", to_json(struct("forecast_id", "team", "game_date")))
        )
        return {"errors": foreach_update_batch(facts_df, self._update)}

    def _update(self, changed_facts_df: DataFrame) -> None:
        facts_table = self.table(
            "facts", (*self._LEAGUE_WEEK, "fact"), Layout(["league"], "week_start")
        )
        facts_table.upsert(changed_facts_df)
        sums_layout = Layout(["model_name"], "week_start")
        sums_table = self.table(
            "league_sums", (*self._LEAGUE_WEEK, "model_name"), sums_layout
        )
        sums_table.upsert(
            self._error_sums(facts_table.touched_groups(self._LEAGUE_WEEK))
        )

        def mean_error(sum_col: str) -> Column:
            return try_divide(F.sum(sum_col), F.sum("n_scored"))

        by_model_week = sums_table.touched_groups(self.keys).groupBy(*self.keys)
        self.table("errors", self.keys).upsert(
            by_model_week.agg(
                F.sum("n_forecasts").alias("n_forecasts"),
                F.sum("n_scored").alias("n_scored"),
                mean_error("absolute").alias("mae"),
                sqrt(mean_error("squared")).alias("rmse"),
                mean_error("signed").alias("bias"),
            )
        )

    def _error_sums(self, facts_df: DataFrame) -> DataFrame:
        is_forecast = isnotnull("forecast_id")
        error = col("predicted_pts") - col("pts")
        facts_df = share_shuffle(facts_df)
        actuals_df = facts_df.filter(~is_forecast).select(*TEAM_DAY_KEY, "pts")
        return (
            salted_join(
                facts_df.filter(is_forecast).drop("pts"),
                actuals_df,
                TEAM_DAY_KEY,
                "left",
            )
            .groupBy(*self._LEAGUE_WEEK, "model_name")
            .agg(
                count("*").alias("n_forecasts"),
                count(error).alias("n_scored"),
                F.sum(error).alias("signed"),
                F.sum(F.abs(error)).alias("absolute"),
                F.sum(error * error).alias("squared"),
            )
        )

    def result(self) -> DataFrame:
        return self.table("errors", self.keys).read()

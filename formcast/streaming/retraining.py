"""Incremental retraining of the player network on streaming box score lines."""

from pyspark.sql import DataFrame, SparkSession

from formcast.ml.network import Network
from formcast.ml.training import (
    COMPACT_SETTINGS,
    Learner,
    Progress,
    Settings,
    compute_test_losses,
    run_epoch,
)
from formcast.operators.reuse import cached
from formcast.operators.sampling import with_holdout
from formcast.operators.skew import deduplicate_stream_by_id
from formcast.sources import model_files, storage
from formcast.sources.reports import create_report_df
from formcast.streaming.job import StreamJob

_LOG_SCHEMA = (
    "batch_no bigint, n_train bigint, n_test bigint, train_loss double,"
    " published_loss double, candidate_loss double, published boolean"
)


class Retraining(StreamJob):
    """Train a candidate model for one epoch per micro-batch and publish it if its test loss is lower.

    20% of the lines, selected by id, are held out from training. The candidate and published
    models are evaluated on the current batch's holdout rows, so the comparison reflects recent
    data and its cost does not grow with history. The published model is the latest version in
    ``folder/model``. The initial network is the first version, and its scaler is never refitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        network: Network,
        settings: Settings | None = None,
    ):
        super().__init__(spark, folder)
        self.network = network
        self.settings = settings or COMPACT_SETTINGS.for_session(spark)
        self.inputs = {"box_scores": ("line_id", "pts", *network.scaler.features)}

    def sinks(self, lines: DataFrame):
        new_lines = with_holdout(
            deduplicate_stream_by_id(lines, "line_id"), ["line_id"]
        )
        return {"training": new_lines.writeStream.foreachBatch(self._learn)}

    def _learn(self, batch_df: DataFrame, batch_no: int) -> None:
        """Train on one micro-batch, resuming from the previous batch's state so replays are idempotent."""
        progress = self._state_after(batch_no - 1)
        layer_sizes = self.network.sizes
        train_loss, scaler = None, self.network.scaler
        with cached(batch_df):
            blocks = self.settings.blocks(batch_df, scaler, "pts", ["line_id"])
        if storage.exists(self.spark, self._state_file(batch_no)):
            return
        if blocks.n_train:
            (epoch,) = run_epoch(blocks, [(progress.learner, self.settings)], batch_no)
            progress.learner, train_loss = epoch.learner, epoch.train_loss
        models = [
            (layer_sizes, progress.best_parameters),
            (layer_sizes, progress.learner.parameters),
        ]
        published_loss, candidate_loss = compute_test_losses(blocks, models)
        improved = bool(blocks.n_test) and candidate_loss < published_loss
        if improved:
            progress.best_parameters = progress.learner.parameters
            self._publish(progress)
        log_row = (
            batch_no,
            blocks.n_train,
            blocks.n_test,
            train_loss,
            published_loss,
            candidate_loss,
            improved,
        )
        self.table("log", ["batch_no"]).upsert(
            create_report_df(self.spark, [log_row], _LOG_SCHEMA)
        )
        storage.write_bytes(self.spark, self._state_file(batch_no), progress.to_bytes())

    def _state_after(self, batch_no: int) -> Progress:
        if batch_no >= 0:
            return Progress.from_bytes(
                storage.read_bytes(self.spark, self._state_file(batch_no))
            )
        parameters = self.network.parameters
        progress = Progress(
            Learner.starting_at(self.network.sizes, parameters), parameters
        )
        if model_files.find_latest_file(self.spark, f"{self.folder}/model") is None:
            self._publish(progress)
        return progress

    def _publish(self, progress: Progress) -> None:
        best_network = progress.best_network(self.network.scaler, self.settings)
        best_network.publish(self.spark, f"{self.folder}/model")

    def _state_file(self, batch_no: int) -> str:
        return f"{self.folder}/state/batch-{batch_no}"

    def result(self) -> DataFrame:
        """Return one row per batch with its row counts, losses and whether a model was published."""
        return self.table("log", ["batch_no"]).read()

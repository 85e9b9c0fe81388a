"""Data-parallel training of regression networks.

In each sync round, replicas start from the same broadcast network and take a fixed number of
mini-batch steps on their own rows. Executors then average the results in groups, weighted by row
count (local SGD; Stich, 2019). The next round starts from that average plus an outer momentum term,
which compensates for the progress lost to averaging (Chen and Huo, 2016). An epoch runs rounds
until every row has been used once. It is a single Spark job that is retried if a task fails, and
the driver receives at most a few network states, regardless of the number of rows and replicas.
"""

import hashlib
import io
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formcast.ml.blocks import Block, Blocks, pack_blocks
from formcast.ml.network import Network
from formcast.ml.perceptron import (
    CHUNK_ROWS,
    Adam,
    Dropout,
    Workspace,
    aligned_zeros,
    backpropagate,
    get_layer_views,
    predict,
    init_parameters,
)
from formcast.ml.scaler import Scaler
from formcast.ml.stopping import PATIENCE, improvements, out_of_patience
from formcast.operators.sampling import SEED
from formcast.sources import storage

log = logging.getLogger(__name__)

MAX_EPOCHS = 300
REPLICAS = 8
SYNC_STEPS = 250
OUTER_MOMENTUM = 0.5
# Session config keys for scaling training in the built-in queries and commands to a large cluster.
REPLICAS_CONF_KEY = "spark.formcast.replicas"
SYNC_STEPS_CONF_KEY = "spark.formcast.syncSteps"

_STEPS_PER_FLUSH = 32
# Launching a job costs a few sync rounds, so short epochs share a job, up to this many rounds.
_SYNC_ROUNDS_PER_JOB = 48
_EPOCH_PREFIX = "epoch-"


@dataclass(frozen=True)
class Settings:
    """Hidden layer widths and hyperparameters. Dropout follows all but the last hidden layer.

    ``replicas`` copies of the network train in parallel and are averaged every ``sync_steps``
    steps, or fewer to divide the epoch evenly. ``outer_momentum`` is the fraction of the last
    averaged update that is reapplied before the next round. All three affect the trained model, so
    none is inferred from the data or cluster. For large inputs, raise ``replicas`` to the core count.
    """

    hidden: tuple[int, ...]
    dropout: float = 0.0
    learning_rate: float = 0.001
    weight_decay: float = 0.00001
    batch_size: int = 64
    max_epochs: int = MAX_EPOCHS
    patience: int = PATIENCE
    seed: int = SEED
    replicas: int = REPLICAS
    sync_steps: int = SYNC_STEPS
    outer_momentum: float = OUTER_MOMENTUM

    def __post_init__(self):
        if min(self.replicas, self.sync_steps, self.batch_size) < 1:
            raise ValueError("replicas, sync_steps and batch_size must be at least 1")
        if not 0 <= self.outer_momentum < 1:
            raise ValueError(
                f"outer_momentum must lie from 0 to below 1: {self.outer_momentum}"
            )

    def for_session(self, spark: SparkSession) -> "Settings":
        """Return a copy with any ``replicas`` and ``sync_steps`` overrides from the session config."""
        conf_keys = {"replicas": REPLICAS_CONF_KEY, "sync_steps": SYNC_STEPS_CONF_KEY}
        overrides = {
            name: spark.conf.get(conf_key, None) for name, conf_key in conf_keys.items()
        }
        return replace(
            self, **{name: int(value) for name, value in overrides.items() if value}
        )

    def blocks(
        self,
        df: DataFrame,
        scaler: Scaler,
        label: str,
        keys: Sequence[str],
        dtype=np.float32,
    ) -> Blocks:
        """Pack the rows into blocks, one per replica per sync round."""
        block_rows = self.sync_steps * self.batch_size
        return pack_blocks(df, scaler, label, keys, self.replicas, block_rows, dtype)


# The two architectures: deep for player stat lines, compact for matchups.
DEEP_SETTINGS = Settings(hidden=(128, 256, 128), dropout=0.3)
COMPACT_SETTINGS = Settings(hidden=(128, 64))


class Learner(NamedTuple):
    """A network's training state. ``move`` is the parameter update from the last sync round."""

    sizes: tuple[int, ...]
    adam: Adam
    move: np.ndarray

    @classmethod
    def starting_at(cls, sizes: Sequence[int], parameters: np.ndarray) -> "Learner":
        return cls(
            tuple(sizes), Adam.starting_at(parameters), np.zeros_like(parameters)
        )

    @property
    def parameters(self) -> np.ndarray:
        return self.adam.parameters

    def state_ahead(self, momentum: float) -> np.ndarray:
        """Return the replicas' starting state for the next round, with outer momentum applied."""
        state = aligned_zeros(self.adam.state.shape, self.adam.state.dtype)
        state[:] = self.adam.state
        state[0] += momentum * self.move
        return state

    def moved_to(self, adam: Adam) -> "Learner":
        return Learner(self.sizes, adam, adam.parameters - self.parameters)

    def to_plain(self) -> tuple:
        """Serialize to a tuple that can be unpickled without this package installed."""
        return self.sizes, self.adam.state, self.adam.steps, self.move

    @classmethod
    def from_plain(cls, serialized: tuple) -> "Learner":
        sizes, state, steps, last_update = serialized
        return cls(sizes, Adam(state, steps), last_update)


@dataclass
class Progress:
    """The state needed to resume training after the last completed epoch."""

    learner: Learner
    best_parameters: np.ndarray
    train_losses: list[float] = field(default_factory=list)
    val_losses: list[float] = field(default_factory=list)

    @classmethod
    def fresh(cls, blocks: Blocks, settings: Settings) -> "Progress":
        """Initialize random weights, with the output bias set to the mean training label."""
        sizes = (blocks.width - 1, *settings.hidden, 1)
        parameters = init_parameters(sizes, settings.seed)
        parameters[-1] = blocks.label_mean
        return cls(Learner.starting_at(sizes, parameters), parameters)

    @property
    def epoch(self) -> int:
        return len(self.val_losses)

    @property
    def improved(self) -> list[bool]:
        return improvements(self.val_losses)

    def best_network(self, scaler: Scaler, settings: Settings) -> Network:
        return Network(
            scaler, self.learner.sizes, self.best_parameters, asdict(settings)
        )

    def is_finished(self, settings: Settings, extra_epochs: int = 0) -> bool:
        """Return whether training has stopped, or would after ``extra_epochs`` without improving."""
        losses = [*self.val_losses, *[math.inf] * extra_epochs]
        return (
            out_of_patience(losses, settings.patience)
            or len(losses) >= settings.max_epochs
        )

    def record(self, learner: Learner, train_loss: float, val_loss: float) -> None:
        self.learner = learner
        self.train_losses.append(train_loss)
        self.val_losses.append(val_loss)
        if self.improved[-1]:
            self.best_parameters = learner.parameters
        log.info(
            "epoch %d: training loss %.4f, test loss %.4f",
            self.epoch,
            train_loss,
            val_loss,
        )

    def to_bytes(self) -> bytes:
        buffer, fields = io.BytesIO(), dict(vars(self))
        sizes, adam, last_update = fields.pop("learner")
        np.savez(buffer, **fields, **vars(adam), sizes=sizes, move=last_update)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Progress":
        arrays = np.load(io.BytesIO(content))
        adam = Adam(arrays["state"], int(arrays["steps"]))
        return cls(
            Learner(tuple(arrays["sizes"].tolist()), adam, arrays["move"]),
            arrays["best_parameters"],
            arrays["train_losses"].tolist(),
            arrays["val_losses"].tolist(),
        )


def _sum_squared_errors(
    sizes: Sequence[int], parameters: np.ndarray, rows: np.ndarray
) -> float:
    errors = (
        predict(get_layer_views(sizes, parameters), rows[:, :-1]).astype(float)
        - rows[:, -1]
    )
    return float(errors @ errors)


def _train_minibatches(
    sizes: Sequence[int],
    adam: Adam,
    rows: np.ndarray,
    settings: Settings,
    rng: Generator,
) -> float:
    """Train in place on one shuffled pass of mini-batches and return the sum of squared errors."""
    flat_gradient = aligned_zeros(adam.parameters.shape, adam.parameters.dtype)
    layers = get_layer_views(sizes, adam.parameters)
    gradients = get_layer_views(sizes, flat_gradient)
    dropout_widths = sizes[1:-2] if settings.dropout else ()
    shuffled = rows[rng.permutation(len(rows))]
    sse = 0.0
    workspace = None
    dropout = Dropout(settings.dropout, rng)
    for start in range(0, len(rows), settings.batch_size):
        batch = shuffled[start : start + settings.batch_size]
        masks = [dropout.mask(len(batch), width) for width in dropout_widths]
        if workspace is None or workspace.height != len(batch):
            workspace = Workspace(layers, len(batch), rows.dtype)
        sse += workspace.backpropagate(gradients, batch[:, :-1], batch[:, -1], masks)
        adam.step(flat_gradient, settings.learning_rate, settings.weight_decay)
        if adam.steps % _STEPS_PER_FLUSH == 0:
            adam.flush()
    return sse


class EpochResult(NamedTuple):
    """The learner after an epoch, the epoch's training loss, and the test loss before the epoch."""

    learner: Learner
    train_loss: float
    earlier_test_loss: float | None


def compute_test_losses(
    blocks: Blocks, models: Sequence[tuple[Sequence[int], np.ndarray]]
) -> list[float | None]:
    """Return the test MSE of each (sizes, parameters) pair, or None if there are no test rows."""
    if not blocks.n_test:
        return [None] * len(models)

    def evaluate_block(block: Block, broadcast_models: list) -> list[float]:
        return [_sum_squared_errors(*model, block.test) for model in broadcast_models]

    return [
        sse / blocks.n_test
        for sse in blocks.test_rows().total(evaluate_block, list(models))
    ]


def run_epoch(
    blocks: Blocks, runs: Sequence[tuple[Learner, Settings]], epoch: int
) -> list[EpochResult]:
    """Train all learners for one epoch in a single Spark job."""
    return run_epochs(blocks, runs, [epoch])[0]


def run_epochs(
    blocks: Blocks, runs: Sequence[tuple[Learner, Settings]], epochs: Sequence[int]
) -> list[list[EpochResult]]:
    """Run consecutive epochs in a single job and return the results per epoch and learner.

    Each sync round replaces a learner with the average of its replicas. The same pass accumulates
    squared errors on the training rows and, using the pre-epoch parameters, on the test rows.
    """
    # Classes are pickled to the tasks with all their code, so send the settings as plain values.
    run_settings = [SimpleNamespace(**vars(settings)) for _, settings in runs]
    rounds_per_epoch = blocks.turns

    def train_replica(block: Block, acc: tuple) -> list:
        run_states, _, _, completed = acc
        n_rows = len(block.train)
        epoch = epochs[len(completed)]
        metrics = []
        weighted_states = []
        for settings, (serialized, eval_params) in zip(run_settings, run_states):
            learner = Learner.from_plain(serialized)
            adam = Adam(
                learner.state_ahead(settings.outer_momentum), learner.adam.steps
            )
            rng = np.random.default_rng([settings.seed, epoch, block.number])
            train_sse = _train_minibatches(
                learner.sizes, adam, block.train, settings, rng
            )
            test_sse = _sum_squared_errors(learner.sizes, eval_params, block.test)
            metrics.append((n_rows * adam.steps, train_sse, test_sse))
            weighted_states.append(n_rows * adam.state)
        return [n_rows, np.array(metrics), *weighted_states]

    def average_replicas(acc: tuple, sums: list) -> tuple:
        run_states, (errors, rounds_done, completed) = list(acc[0]), acc[1:]
        n_rows, metrics, *weighted_states = sums or [
            0,
            np.zeros((len(run_settings), 3)),
        ]
        for i, (serialized, eval_params) in enumerate(run_states if n_rows else ()):
            adam = Adam(weighted_states[i] / n_rows, round(metrics[i, 0] / n_rows))
            run_states[i] = (
                Learner.from_plain(serialized).moved_to(adam).to_plain(),
                eval_params,
            )
        errors = errors + metrics[:, 1:]
        if rounds_done + 1 < rounds_per_epoch:
            return run_states, errors, rounds_done + 1, completed
        serialized_learners = [serialized for serialized, _ in run_states]
        # The final accumulator goes to the driver, which needs no second copy of the parameters.
        continuing = serialized_learners if len(completed) + 1 < len(epochs) else []
        run_states = [
            (serialized, Learner.from_plain(serialized).parameters)
            for serialized in continuing
        ]
        return (
            run_states,
            0,
            0,
            [*completed, list(zip(serialized_learners, errors.tolist()))],
        )

    def build_result(
        serialized: tuple, train_sse: float, test_sse: float
    ) -> EpochResult:
        test_loss = test_sse / blocks.n_test if blocks.n_test else None
        return EpochResult(
            Learner.from_plain(serialized), train_sse / blocks.n_train, test_loss
        )

    run_states = [(learner.to_plain(), learner.parameters) for learner, _ in runs]
    permutations = [
        np.random.default_rng(epoch).permutation(rounds_per_epoch) for epoch in epochs
    ]
    round_order = np.concatenate(permutations).tolist()
    *_, completed = blocks.fold(
        train_replica,
        average_replicas,
        (run_states, 0, 0, []),
        round_order,
        passes=len(runs),
    )
    return [
        [build_result(serialized, *errors) for serialized, errors in results]
        for results in completed
    ]


def train_until_stopped(
    blocks: Blocks,
    runs: Sequence[tuple[Progress, Settings]],
    on_epoch_end: Callable[[Progress], None] | None = None,
) -> None:
    """Train runs that start at the same epoch until each reaches ``max_epochs`` or stops early.

    Each run ends as it would if trained alone. An epoch that cannot be any run's last is evaluated
    during the next one, which saves a job. Without test rows, the training loss is used instead.
    Short epochs that are guaranteed to run share a job, unless ``on_epoch_end`` is given.
    """
    lookahead = []
    while blocks.n_train and (
        runs := [run for run in runs if not run[0].is_finished(run[1])]
    ):
        progresses, run_settings = zip(*runs)
        epoch, learners = progresses[0].epoch + 1, [
            progress.learner for progress in progresses
        ]
        results = (
            lookahead.pop(0)
            if lookahead
            else run_epoch(blocks, list(zip(learners, run_settings)), epoch)
        )
        learners = [result.learner for result in results]
        if not lookahead:
            can_share_job = on_epoch_end is None and blocks.folds_in_one_job
            max_lookahead = (
                max(_SYNC_ROUNDS_PER_JOB // (blocks.turns * len(runs)), 1)
                if can_share_job
                else 1
            )
            next_epochs = [
                epoch + offset
                for offset in range(1, max_lookahead + 1)
                if not any(
                    progress.is_finished(settings, offset)
                    for progress, settings in runs
                )
            ]
            lookahead = (
                run_epochs(blocks, list(zip(learners, run_settings)), next_epochs)
                if next_epochs
                else []
            )
        if lookahead:
            test_losses = [result.earlier_test_loss for result in lookahead[0]]
        else:
            test_losses = compute_test_losses(
                blocks, [(learner.sizes, learner.parameters) for learner in learners]
            )
        for progress, (learner, train_loss, _), test_loss in zip(
            progresses, results, test_losses
        ):
            progress.record(
                learner, train_loss, train_loss if test_loss is None else test_loss
            )
            if on_epoch_end:
                on_epoch_end(progress)


@dataclass(frozen=True)
class Checkpoints:
    """Stores each epoch's training state under ``epochs/`` and each improved model under ``best/``."""

    spark: SparkSession
    folder: str
    scaler: Scaler
    settings: Settings

    @classmethod
    def of_run(
        cls, root: str, blocks: Blocks, scaler: Scaler, settings: Settings
    ) -> "Checkpoints":
        """Return a run's checkpoints. Runs differing only in stopping criteria share a directory."""
        base_settings = replace(settings, max_epochs=0, patience=0)
        fingerprint = repr(
            (base_settings, scaler.features, blocks.n_train, blocks.checksum)
        )
        digest = hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
        return cls(blocks.spark, f"{root}/run-{digest}", scaler, settings)

    def latest(self) -> Progress | None:
        epochs = storage.list_entry_numbers(
            self.spark, f"{self.folder}/epochs", _EPOCH_PREFIX
        )
        if not epochs:
            return None
        log.info("resuming after epoch %d", epochs[-1])
        return Progress.from_bytes(
            storage.read_bytes(self.spark, self._file(epochs[-1]))
        )

    def save(self, progress: Progress) -> None:
        if progress.improved[-1]:
            best_model = progress.best_network(self.scaler, self.settings)
            best_model.publish(self.spark, f"{self.folder}/best")
        storage.write_bytes(self.spark, self._file(progress.epoch), progress.to_bytes())

    def _file(self, epoch: int) -> str:
        return f"{self.folder}/epochs/{_EPOCH_PREFIX}{epoch}"


def train_network(
    df: DataFrame,
    scaler: Scaler,
    label: str,
    keys: Sequence[str],
    settings: Settings,
    checkpoint_dir: str | None,
    restore_best: bool = True,
) -> tuple[Network, Progress]:
    """Train on a DataFrame with unique ``keys`` and an ``is_test`` column, holding out test rows.

    Resumes from any checkpoints for the same data and settings, with the same result as an
    uninterrupted run. Returns the best epoch's network if ``restore_best``, else the last epoch's.
    """
    blocks = settings.blocks(df, scaler, label, keys)
    progress = Progress.fresh(blocks, settings)
    on_epoch_end = None
    if checkpoint_dir:
        checkpoints = Checkpoints.of_run(checkpoint_dir, blocks, scaler, settings)
        progress = checkpoints.latest() or progress
        on_epoch_end = checkpoints.save
    train_until_stopped(blocks, [(progress, settings)], on_epoch_end)
    best_model = progress.best_network(scaler, settings)
    return (
        best_model
        if restore_best
        else best_model.with_parameters(progress.learner.parameters)
    ), progress


def fine_tune(
    df: DataFrame,
    network: Network,
    label: str,
    keys: Sequence[str],
    steps: int,
    settings: Settings = COMPACT_SETTINGS,
) -> tuple[Network, list[float], int]:
    """Fine-tune a network with full-batch Adam steps in double precision.

    Returns the tuned network, the losses (initial and after each step), and the row count.
    """
    sizes = network.sizes
    adam = Adam.starting_at(network.parameters.astype(np.float64))

    def sum_loss_and_gradient(block: Block, parameters: np.ndarray) -> list[np.ndarray]:
        totals = np.zeros(1 + parameters.size)
        flat_gradient = np.empty_like(parameters)
        layers = get_layer_views(sizes, parameters)
        gradients = get_layer_views(sizes, flat_gradient)
        for start in range(0, len(block.train), CHUNK_ROWS):
            chunk = block.train[start : start + CHUNK_ROWS]
            totals[0] += backpropagate(layers, gradients, chunk[:, :-1], chunk[:, -1])
            totals[1:] += flat_gradient * len(chunk)
        return [totals]

    losses = []
    train_df = df.withColumn("is_test", lit(False))
    blocks = settings.blocks(train_df, network.scaler, label, keys, np.float64)
    for step in range(steps + 1 if blocks.n_train else 0):
        means = blocks.total(sum_loss_and_gradient, adam.parameters)[0] / blocks.n_train
        losses.append(float(means[0]))
        if step < steps:
            adam.step(means[1:], settings.learning_rate, settings.weight_decay)
    return network.with_parameters(adam.parameters), losses, blocks.n_train

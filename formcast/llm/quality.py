"""Byte-level convolutional neural network for document quality classification.

Each text is split into overlapping chunks. Every chunk goes through a convolution, max pooling
and a hidden layer, and the chunk logits are averaged to give one probability per text. The model
is trained on a bounded sample; scoring covers every byte of every text in a single pass without
a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, xxhash64

from formcast.llm.arrays import expand_ranges, sizes_to_offsets
from formcast.llm.examples import SampleLimits, sample_examples
from formcast.llm.texts import map_texts
from formcast.ml.perceptron import Adam
from formcast.operators.reuse import checkpoint_rows
from formcast.sources import model_files

MIN_SCORE = 0.7
CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32

# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"
_CONV_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNK_BATCH_SIZE = 16
_PARAMETER_SHAPES = [
    (FILTER_BYTES, 256, FILTERS),
    (FILTERS, HIDDEN_UNITS),
    (HIDDEN_UNITS,),
    (HIDDEN_UNITS,),
    (1,),
]


@dataclass(frozen=True)
class Training:
    """Training settings. Each Adam step samples ``texts`` texts and ``chunks`` chunks per text."""

    sample: SampleLimits = SampleLimits()
    steps: int = 800
    texts: int = 32
    chunks: int = 3
    learning_rate: float = 0.02
    weight_decay: float = 0.00001
    seed: int = 42


class Weights(NamedTuple):
    """Layer views into a flat vector. ``filters[offset, byte]`` holds one weight per filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def within(cls, vector: np.ndarray) -> "Weights":
        parts = np.split(
            vector, sizes_to_offsets(list(map(prod, _PARAMETER_SHAPES)))[1:-1]
        )
        return cls(*map(np.reshape, parts, _PARAMETER_SHAPES))

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (position, chunk, filter)."""
        total = self.filters[0].take(chunks[:_CONV_POSITIONS], axis=0)
        for offset in range(1, FILTER_BYTES):
            total += self.filters[offset].take(
                chunks[offset : offset + _CONV_POSITIONS], axis=0
            )
        return total

    def units(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0)


class Chunks:
    """Overlapping chunks of texts. A text's last chunk is end-aligned; short texts are padded."""

    def __init__(self, texts: Sequence[bytes]):
        padded = [text.ljust(CHUNK_BYTES, _PAD_BYTE) for text in texts]
        sizes = np.array([len(text) for text in padded])
        self._bytes = np.frombuffer(b"".join(padded), np.uint8)
        self.counts = -(-(sizes - CHUNK_BYTES) // CHUNK_STRIDE) + 1
        self.owners, chunk_indices = expand_ranges(0, self.counts)
        local_starts = np.minimum(
            chunk_indices * CHUNK_STRIDE, sizes[self.owners] - CHUNK_BYTES
        )
        self._starts = sizes_to_offsets(sizes)[self.owners] + local_starts

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        """Return the bytes of the selected chunks, one chunk per column."""
        return self._bytes[
            np.arange(CHUNK_BYTES)[:, None] + self._starts[index]
        ].astype(np.intp)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def initialize_parameters(rng: np.random.Generator) -> np.ndarray:
    return rng.normal(0, 0.1, sum(map(prod, _PARAMETER_SHAPES))).astype(np.float32)


def compute_loss_gradient(
    parameters: np.ndarray, chunks: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the mean log loss gradient. ``chunks`` must be grouped by text, in equal numbers."""
    gradient = np.zeros_like(parameters)
    weights = Weights.within(parameters)
    grads = Weights.within(gradient)
    conv_output = weights.responses(chunks)
    max_pos = conv_output.argmax(axis=0)
    pooled = np.take_along_axis(conv_output, max_pos[None], axis=0)[0]
    hidden = weights.units(pooled)
    logits = (hidden @ weights.output).reshape(len(labels), -1).mean(
        axis=1
    ) + weights.output_bias
    logit_grad = np.repeat(_sigmoid(logits) - labels, len(hidden) // len(labels)) / len(
        hidden
    )
    hidden_grad = np.outer(logit_grad, weights.output) * (hidden > 0)
    grads.output_bias[:] = logit_grad.sum()
    grads.output[:] = logit_grad @ hidden
    grads.hidden_bias[:] = hidden_grad.sum(axis=0)
    grads.hidden[:] = pooled.T @ hidden_grad
    pooled_grad = (hidden_grad @ weights.hidden.T).ravel()
    for offset, filter_grad in enumerate(grads.filters):
        bins = np.take_along_axis(
            chunks.T, max_pos + offset, axis=1
        ) * FILTERS + np.arange(FILTERS)
        filter_grad.flat = np.bincount(bins.ravel(), pooled_grad, filter_grad.size)
    return gradient


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Without training examples, ``parameters`` is None and scores are 1."""

    parameters: np.ndarray | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: Training = Training(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> "QualityModel":
        """Train on a bounded sample of the documents labelled 1 (high quality) or 0.

        Other label values, null ids, labels with no matching document and extra columns are
        ignored. Multiple labels for the same document are averaged.
        """
        label = labels[label_col].cast("double")
        sampled_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy(labels[id_col].alias("id"))
            .agg(avg(label).alias("label"))
            .join(docs.select(docs[id_col].alias("id")).distinct(), "id", "left_semi")
            .orderBy(xxhash64("id"))
            .limit(training.sample.rows)
        )
        texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        examples = checkpoint_rows(texts.join(broadcast(sampled_labels), "id"))
        return cls.fit_texts(
            *sample_examples(examples, training.sample, balanced=False), training
        )

    @classmethod
    def fit_texts(
        cls,
        labels: Sequence[float],
        texts: Sequence[bytes],
        training: Training = Training(),
    ) -> "QualityModel":
        if not texts:
            return cls(None)
        rng = np.random.default_rng(training.seed)
        chunks, targets = Chunks(texts), np.array(labels)
        chunk_offsets = sizes_to_offsets(chunks.counts)
        adam = Adam.starting_at(initialize_parameters(rng))
        for learning_rate in np.linspace(
            training.learning_rate, 0, training.steps, endpoint=False
        ):
            batch = rng.integers(len(texts), size=training.texts)
            text_indices = np.repeat(batch, training.chunks)
            inputs = chunks[
                chunk_offsets[text_indices] + rng.integers(chunks.counts[text_indices])
            ]
            gradient = compute_loss_gradient(adam.parameters, inputs, targets[batch])
            adam.step(gradient, learning_rate, training.weight_decay)
            adam.flush()
        return cls(adam.parameters.copy())

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``."""
        parameters = pa.array([self.parameters], pa.list_(pa.float32()))
        model_files.save(spark, model_dir, pa.table({"parameters": parameters}))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityModel":
        parameters = model_files.load(spark, model_dir)["parameters"]
        return cls(None if parameters is None else np.array(parameters, np.float32))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        if self.parameters is None:
            return np.ones(len(texts))
        weights = Weights.within(self.parameters)
        chunks = Chunks(texts)
        logits = np.empty(len(chunks.owners))
        for start in range(0, len(logits), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            pooled = weights.responses(chunks[batch]).max(axis=0)
            logits[batch] = weights.units(pooled) @ weights.output
        return _sigmoid(
            np.bincount(chunks.owners, logits) / chunks.counts + weights.output_bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        return map_texts(text, lambda: self.probabilities, pa.float64())

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, preserving duplicates and all columns."""
        return docs.filter(self.score(text_col) >= min_score)

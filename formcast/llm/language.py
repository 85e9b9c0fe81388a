"""Language identification by averaged subword embeddings (Joulin et al., 2017).

The byte n-grams of a text's words are hashed into an embedding table, and their mean embedding
feeds a linear softmax classifier. Both are trained by stochastic gradient descent on a bounded
sample. A held-out part of the sample is then used to calibrate the probabilities, so that the
confidence threshold is meaningful. Prediction reads whole texts in one pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from formcast.llm.arrays import (
    balanced_slices,
    expand_ranges,
    sizes_to_offsets,
    sum_ranges,
)
from formcast.llm.examples import SampleLimits, sample_examples
from formcast.llm.texts import BATCH_BYTES, fold, map_texts, split_at_spaces
from formcast.sources import model_files

UNDETERMINED = "und"
# By default, reject a prediction that is more likely to be wrong than right.
MIN_CONFIDENCE = 0.5
MAX_SUBWORD_BYTES = 5
MAX_WORD_BYTES = 48
BUCKET_BITS = 18

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)
# 2**64 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SUBWORD_BATCH_SIZE = 2**15
_CALIBRATION_STRIDE = 5
_CALIBRATION_SPANS = 3000
_SHARPNESS_GRID = np.geomspace(0.1, 30, 24)
_HALF_WORDS_GRID = (0, 1, 2, 4, 8, 16)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each step uses ``spans`` random spans of 1 to ``span_words`` words.

    Training on short spans makes the model accurate on short texts; long texts are easy to classify.
    """

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=8 * 2**20)
    dimensions: int = 12
    steps: int = 800
    spans: int = 64
    span_words: int = 24
    learning_rate: float = 0.3
    seed: int = 42


def normalize_text(text: str) -> bytes:
    """Lowercase the text and replace digits and punctuation with spaces."""
    return fold(text.lower().encode().translate(_DIGITS_TO_SPACES))


def chunk_normalized_text(normalized: bytes, size: int) -> Iterator[bytes]:
    """Split normalized text into chunks of about ``size`` bytes without changing its subwords."""
    start, step = 0, max(size, MAX_WORD_BYTES)
    while len(normalized) - start > step:
        word_start = max(normalized.rfind(b" ", start, start + step) + 1, start)
        end = start + step - (start + step - word_start) % MAX_WORD_BYTES
        yield normalized[start:end]
        start = end
    yield normalized[start:]


class Subwords:
    """The hashed subwords of a batch of normalized texts, stored once per distinct word.

    A subword is an n-gram of 2 to ``MAX_SUBWORD_BYTES`` bytes from a word padded with a space on
    each side. Scripts without spaces are split into words of ``MAX_WORD_BYTES`` bytes.
    """

    def __init__(self, normalized_texts: Sequence[bytes]):
        words = split_at_spaces(normalized_texts, MAX_WORD_BYTES)
        self.codes = words.codes
        self.text_offsets = words.offsets
        padded = np.frombuffer(
            b" ".join([b"", *words.terms.to_pylist(), b""]), np.uint8
        )
        in_word = padded != ord(" ")
        hashes = np.zeros((len(padded), MAX_SUBWORD_BYTES - 1), np.int32)
        is_valid = np.zeros(hashes.shape, bool)
        ngrams = padded.astype(np.uint64)
        no_inner_space = np.ones(len(padded), bool)
        for offset in range(1, MAX_SUBWORD_BYTES):
            ngrams = (ngrams[:-1] << 8) | padded[offset:]
            hashes[:-offset, offset - 1] = (ngrams * _GOLDEN_RATIO_64) >> (
                64 - BUCKET_BITS
            )
            is_valid[:-offset, offset - 1] = no_inner_space[:-1]
            no_inner_space = no_inner_space[:-1] & in_word[offset:]
        self.buckets = hashes[is_valid]
        self.term_offsets = sizes_to_offsets(is_valid.sum(axis=1))[
            np.flatnonzero(~in_word)
        ]

    def sums(
        self, table: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Sum the rows of ``table`` indexed by the subwords of each word span."""
        term_sums = np.empty((len(self.term_offsets) - 1, table.shape[1]), table.dtype)
        for terms in balanced_slices(np.diff(self.term_offsets), _SUBWORD_BATCH_SIZE):
            offsets = self.term_offsets[terms.start : terms.stop + 1]
            selected = table.take(self.buckets[offsets[0] : offsets[-1]], axis=0)
            term_sums[terms] = sum_ranges(selected, offsets - offsets[0])
        codes = self.codes[expand_ranges(starts, sizes)[1]]
        return sum_ranges(
            term_sums.take(codes, axis=0), sizes_to_offsets(sizes)
        ).astype(np.float64)

    def listed(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span index and hash bucket of every subword in the given word spans."""
        span_idx, words = expand_ranges(starts, sizes)
        term_starts, term_ends = (
            self.term_offsets[self.codes[words] + shift] for shift in (0, 1)
        )
        word_idx, subword_idx = expand_ranges(term_starts, term_ends - term_starts)
        return span_idx[word_idx], self.buckets[subword_idx]

    def random_runs(
        self, text_idx: np.ndarray, max_words: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one word span of log-uniform length per text and return the starts and lengths."""
        word_counts = np.diff(self.text_offsets)[text_idx]
        sizes = np.minimum(
            ((max_words + 1) ** rng.random(len(text_idx))).astype(int), word_counts
        )
        return (
            self.text_offsets[text_idx] + rng.integers(word_counts - sizes + 1),
            sizes,
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _run_gradient_descent(
    subwords: Subwords,
    targets: np.ndarray,
    train_idx: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train and return the embeddings and softmax weights. Embeddings of unseen subwords stay zero.

    Texts are sampled in proportion to the square root of their length, so a language with only a
    few long texts is still sampled often.
    """
    rng = np.random.default_rng(training.seed)
    dim = training.dimensions
    weights = np.sqrt(np.diff(subwords.text_offsets)[train_idx].clip(1))
    batches = rng.choice(
        train_idx, (training.steps, training.spans), p=weights / weights.sum()
    )
    rates = np.linspace(training.learning_rate, 0, training.steps, endpoint=False)
    embeddings = np.zeros((2**BUCKET_BITS, dim), np.float32)
    output_weights = rng.normal(0, 1, (dim, targets.max() + 1)).astype(np.float32)
    for batch, rate in zip(batches, rates.tolist()):
        span_idx, buckets = subwords.listed(
            *subwords.random_runs(batch, training.span_words, rng)
        )
        counts = np.bincount(span_idx, minlength=len(batch))
        inv_counts = (1 / np.maximum(counts, 1)).astype(np.float32)[:, None]
        means = (
            sum_ranges(embeddings.take(buckets, axis=0), sizes_to_offsets(counts))
            * inv_counts
        )
        errors = _softmax(means @ output_weights)
        errors[np.arange(len(batch)), targets[batch]] -= 1
        updates = (errors @ output_weights.T * inv_counts * rate).take(span_idx, axis=0)
        flat_idx = buckets[:, None] * dim + np.arange(dim)
        np.subtract.at(embeddings.reshape(-1), flat_idx.ravel(), updates.ravel())
        output_weights -= means.T @ errors * (rate / len(batch))
    return embeddings, output_weights


@dataclass(frozen=True)
class Calibration:
    """Length-dependent temperature scaling, since a mean over few words is less certain.

    Logits are scaled by up to ``sharpness``, and by half of it for a text of ``half_words`` words.
    """

    sharpness: float = 1.0
    half_words: float = 0.0

    def probabilities(self, logits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        scale = self.sharpness * n_words / np.maximum(n_words + self.half_words, 1)
        return _softmax(logits * scale[:, None])

    @classmethod
    def fit(
        cls, logits: np.ndarray, n_words: np.ndarray, targets: np.ndarray
    ) -> "Calibration":
        def log_loss(calibration: Calibration) -> float:
            target_probs = calibration.probabilities(logits, n_words)[
                np.arange(len(targets)), targets
            ]
            return -np.log(target_probs + 1e-9).mean()

        param_grid = product(_SHARPNESS_GRID.tolist(), _HALF_WORDS_GRID)
        return min((cls(*params) for params in param_grid), key=log_loss)


def _compute_logits_and_coverage(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert summed table rows to logits and coverage, the fraction of subwords seen in training."""
    means = sums / np.maximum(sums[:, -1:], 1)
    return means[:, :-2], means[:, -2]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Averaging and the output layer are both linear, so ``table`` stores each bucket's embedding
    premultiplied by the softmax weights. Two extra columns hold a flag for trained buckets and a
    constant 1 for counting subwords. A text whose subword coverage is below ``min_familiarity``
    (half the median coverage on held-out texts) is treated as being in an unknown language.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    calibration: Calibration = Calibration()
    min_familiarity: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Train on a bounded sample of the rows that have a language and at least one letter.

        Every language gets an equal share of the sample, regardless of the number or length of its
        texts. Duplicate rows count once, and extra columns are ignored.
        """
        examples = docs.select(
            docs[lang_col].alias("label"), docs[text_col].alias("text")
        )
        with_letters = examples.filter(col("text").rlike(r"\p{L}"))
        return cls.fit_texts(
            *sample_examples(with_letters, training.sample, balanced=True), training
        )

    @classmethod
    def fit_texts(
        cls,
        labels: Sequence[str],
        texts: Sequence[bytes],
        training: TrainingConfig = TrainingConfig(),
    ) -> "LanguageModel":
        if not texts:
            return cls((UNDETERMINED,), np.zeros((2**BUCKET_BITS, 3), np.float32))
        languages, targets, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        by_language = np.argsort(targets, kind="stable")
        ranks = expand_ranges(1, counts)[1]
        train_idx, holdout_idx = (
            by_language[(ranks % _CALIBRATION_STRIDE == 0) == s] for s in (0, 1)
        )
        holdout_idx = holdout_idx if len(holdout_idx) else train_idx
        subwords = Subwords(
            [normalize_text(text.decode(errors="replace")) for text in texts]
        )
        embeddings, output_weights = _run_gradient_descent(
            subwords, targets, train_idx, training
        )
        is_trained = embeddings.any(axis=1)
        table = np.column_stack(
            [embeddings @ output_weights, is_trained, np.ones_like(is_trained)]
        )
        rng = np.random.default_rng(training.seed)
        calibration_idx = rng.choice(holdout_idx, _CALIBRATION_SPANS)
        starts, sizes = subwords.random_runs(
            calibration_idx, 4 * training.span_words, rng
        )
        logits, coverage = _compute_logits_and_coverage(
            subwords.sums(table, starts, sizes)
        )
        calibration = Calibration.fit(logits, sizes, targets[calibration_idx])
        return cls(
            tuple(languages.tolist()),
            table,
            calibration,
            float(np.median(coverage)) / 2,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``."""
        record = asdict(self) | {"table": self.table.ravel()}
        model_files.save(spark, folder, pa.Table.from_pylist([record]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        languages, table, calibration, min_familiarity = model_files.load(
            spark, folder
        ).values()
        table = np.array(table, np.float32).reshape(2**BUCKET_BITS, -1)
        return cls(tuple(languages), table, Calibration(**calibration), min_familiarity)

    def _totals(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's summed table rows and word count, processing long texts in chunks."""
        sums = np.zeros((len(texts), self.table.shape[1]))
        n_words = np.zeros(len(texts))
        chunks_by_text = [
            list(chunk_normalized_text(normalize_text(text), BATCH_BYTES))
            for text in texts
        ]
        text_idx = np.repeat(np.arange(len(texts)), list(map(len, chunks_by_text)))
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        for batch in balanced_slices(list(map(len, chunks)), 2 * BATCH_BYTES):
            subwords = Subwords(chunks[batch])
            starts = subwords.text_offsets[:-1]
            sizes = np.diff(subwords.text_offsets)
            np.add.at(sums, text_idx[batch], subwords.sums(self.table, starts, sizes))
            np.add.at(n_words, text_idx[batch], sizes)
        return sums, n_words

    def identify(
        self, texts: Sequence[bytes], min_confidence: float = MIN_CONFIDENCE
    ) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts]
        has_letters = np.array([any(map(str.isalpha, text)) for text in decoded])
        sums, n_words = self._totals(decoded)
        logits, coverage = _compute_logits_and_coverage(sums)
        probs = self.calibration.probabilities(logits, n_words)
        langs = np.array(self.languages, object)[probs.argmax(axis=1)]
        langs[~has_letters] = UNDETERMINED
        below_threshold = (probs.max(axis=1) < min_confidence) | (
            coverage < self.min_familiarity
        )
        scores = np.where(langs == UNDETERMINED, 0.0, probs.max(axis=1))
        return pa.StructArray.from_arrays(
            [langs, scores, below_threshold | ~has_letters],
            fields=list(_PREDICTION_TYPE),
        )

    def predict(
        self, text: Column | str, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return a struct of the whole text's most likely ``lang``, its ``score`` and ``rejected``.

        Ties go to the language that sorts first. A text is rejected if its score is below
        ``min_confidence`` or its subword coverage is below ``min_familiarity``. A text that is null
        or has no letters is rejected as ``und`` with score 0. A model trained on no examples
        predicts ``und`` with score 0 for every text, but does not reject those with letters.
        """
        return map_texts(
            text,
            lambda: lambda texts: self.identify(texts, min_confidence),
            _PREDICTION_TYPE,
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_confidence: float = MIN_CONFIDENCE,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter out rejected rows, preserving duplicates and all columns."""
        return docs.filter(~self.predict(text_col, min_confidence)["rejected"])

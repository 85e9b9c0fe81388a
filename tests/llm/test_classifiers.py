import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formcast.llm import language, quality, queries
from formcast.llm.examples import SampleLimits, sample_examples
from formcast.llm.language import (
    LanguageModel,
    Subwords,
    normalize_text,
    chunk_normalized_text,
)
from formcast.llm.quality import Chunks, QualityModel, Weights
from formcast.sources.storage import new_scratch_path
from tests.llm.made_up import (
    SYLLABLES,
    frame,
    junk,
    make_edge_case_documents,
    prose,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, quality int"
LANG_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def save_and_reload(spark, model):
    model_dir = new_scratch_path(spark, "model")
    model.save(spark, model_dir)
    return type(model).load(spark, model_dir)


def misleading_tables(tmp_path_factory, medium_tables):
    """Copy the test tables, reversing the document order and corrupting all holdout labels."""
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pandas()[::-1].copy()
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pandas()
    docs.loc[docs.doc_id.map(held_out), ["lang", "source"]] = "xx"
    labels.loc[labels.doc_id.map(held_out), "quality"] ^= 1
    tables = {"documents": docs, "labels": labels}
    return write_tables(
        tmp_path_factory.mktemp("misleading"),
        **{
            name: pa.Table.from_pandas(pdf, preserve_index=False)
            for name, pdf in tables.items()
        },
    )


@pytest.mark.background
def test_balanced_sample_respects_limits_and_keeps_rare_labels(spark):
    rows = [("common", prose(i, 30)) for i in range(900)] + [("common", "copied")] * 500
    rows += [("rare", prose(i, 5, "bb")) for i in range(4)] + [
        (None, "x"),
        ("common", "y" * 9000),
    ]
    examples = frame(spark, rows, "label string, text string")
    limits = SampleLimits(40, 6000)
    labels, texts = sample_examples(examples, limits, balanced=True)
    assert labels.count("rare") == 4 and 3 < labels.count("common") <= 20
    assert sum(map(len, texts)) <= 6000 and len(set(texts)) == len(texts)
    assert sample_examples(examples.repartition(5), limits, balanced=True) == (
        labels,
        texts,
    )


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 248, 249, 5000])
def test_chunks_cover_every_filter_window(size):
    text = np.random.default_rng(size).bytes(size)
    width = quality.FILTER_BYTES
    chunks = [bytes(column.tolist()) for column in Chunks([text])[:].T]
    assert all(
        any(text[i : i + width] in chunk for chunk in chunks) for i in range(size)
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = quality.initialize_parameters(rng).astype(np.float64)
    chunks = rng.integers(256, size=(quality.CHUNK_BYTES, 6))
    labels = np.array([1.0, 0.0])

    def compute_loss(vector):
        weights = Weights.within(vector)
        activations = weights.units(weights.responses(chunks).max(axis=0))
        logits = (activations @ weights.output).reshape(2, -1).mean(
            axis=1
        ) + weights.output_bias
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradient = quality.compute_loss_gradient(parameters, chunks, labels)
    for layer in range(len(Weights._fields)):
        step = np.zeros_like(parameters)
        layer_step = Weights.within(step)[layer]
        layer_step[...] = rng.normal(0, 1e-7, layer_step.shape)
        loss_delta = compute_loss(parameters + step) - compute_loss(parameters - step)
        assert 2 * gradient @ step == pytest.approx(loss_delta, rel=1e-4)


@pytest.mark.background
def test_quality_model_handles_invalid_labels_and_scores_full_texts(spark):
    rows = [(i, (prose if i % 3 else junk)(i, 60)) for i in range(90)]
    labels = [(i, int(i % 3 > 0)) for i in range(60)]
    labels += [(0, 0), (1, None), (2, 7), (None, 0), (555, 1), (1000, 0)]
    docs = frame(spark, [*rows, *make_edge_case_documents()])
    model = QualityModel.fit(
        docs, frame(spark, labels, LABELS_SCHEMA), quality.Training(steps=80)
    )
    filtered_df = save_and_reload(spark, model).keep_good(docs)
    assert filtered_df.columns == docs.columns
    expected_ids = {i for i in range(90) if i % 3}
    assert {
        row.doc_id for row in filtered_df.where("doc_id < 90").collect()
    } == expected_ids
    scores = docs.select("doc_id", model.score("text")).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1000] == pytest.approx(dict(scores)[1001])
    prefix = prose(0, 2000)
    clean_score, junk_score = model.probabilities(
        [prefix.encode(), (prefix + junk(0, 20_000)).encode()]
    )
    assert clean_score > 0.9 and junk_score < 0.1


@pytest.mark.background
def test_quality_model_without_labels_rejects_nothing(spark):
    docs = frame(spark, make_edge_case_documents())
    assert (
        QualityModel.fit(docs, frame(spark, [], LABELS_SCHEMA)).keep_good(docs).count()
        == docs.count()
    )
    empty_df = frame(spark, [])
    assert (
        QualityModel.fit(empty_df, frame(spark, [(1, 1)], LABELS_SCHEMA))
        .keep_good(empty_df)
        .count()
        == 0
    )


@pytest.mark.background
def test_predicts_holdout_quality_without_label_leakage(
    spark, medium_tables, tmp_path_factory
):
    data_dir = misleading_tables(tmp_path_factory, medium_tables)
    predictions = queries.quality_scores(spark, data_dir).toPandas()
    assert (predictions.held_out == predictions.doc_id.map(held_out)).all() and len(
        predictions
    ) == 1000
    assert (predictions.predicted == (predictions.score >= 0.7)).all()
    ground_truth = pq.read_table(f"{medium_tables}/labels.parquet").to_pandas()
    holdout = predictions[predictions.held_out].merge(ground_truth)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_subwords_do_not_cross_word_boundaries():
    subwords = Subwords([normalize_text("Ab, x1ab"), b""])
    assert subwords.codes.tolist() == [0, 1, 0] and subwords.text_offsets.tolist() == [
        0,
        3,
        3,
    ]
    # " ab " has three bigrams, two trigrams and one 4-gram; " x " has two bigrams and one trigram.
    assert (
        subwords.term_offsets.tolist() == [0, 6, 9] and len(set(subwords.buckets)) == 9
    )
    assert (subwords.buckets[6:] == Subwords([b"x"]).buckets).all()
    assert Subwords([normalize_text("漢" * 33), b"z" * 48]).text_offsets.tolist() == [
        0,
        3,
        4,
    ]


def test_confidence_is_calibrated_under_label_noise():
    rng = np.random.default_rng(0)
    true_langs = rng.choice(["aa", "bb"], 2000)
    noisy_langs = np.where(
        rng.random(2000) < 0.2, np.where(true_langs == "aa", "bb", "aa"), true_langs
    )
    texts = [prose(i, 40, lang).encode() for i, lang in enumerate(true_langs)]
    model = LanguageModel.fit_texts(
        noisy_langs[:1500], texts[:1500], language.TrainingConfig(steps=150)
    )
    predictions = model.identify(texts[1500:])
    assert predictions.field("lang").to_pylist() == true_langs[1500:].tolist()
    assert np.mean(predictions.field("score")) == pytest.approx(0.8, abs=0.07)


@pytest.mark.background
def test_rejects_non_alphabetic_and_unknown_language_texts_and_keeps_clean_ones(spark):
    rows = [
        (i, prose(i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)
    ]
    unlabelled = [*make_edge_case_documents(), (3000, "совсем другой язык " * 30)]
    unlabelled.append((3001, prose(0, 99_000, "cc")))
    labelled = [
        *rows,
        (4000, None, "zz"),
        (4001, "ka" * 200_000, "aa"),
        (4002, "ed" * 2**21, "aa"),
    ]
    docs = frame(
        spark, [*labelled, *((*row, None) for row in unlabelled)], LANG_DOCUMENTS_SCHEMA
    )
    model = save_and_reload(
        spark, LanguageModel.fit(docs, language.TrainingConfig(steps=150))
    )
    predictions = dict(docs.select("doc_id", model.predict("text")).collect())
    assert model.languages == tuple(SYLLABLES)
    assert all(
        (predictions[i].lang, predictions[i].rejected) == (lang, False)
        for i, _, lang in rows
    )
    assert all(
        tuple(predictions[i]) == ("und", 0.0, True) for i in (1000, 1001, 1002, 1004)
    )
    assert predictions[3000].rejected and predictions[3000].lang in SYLLABLES
    assert (predictions[3001].lang, predictions[4002].lang) == ("cc", "aa")
    filtered_df = model.keep_identified(docs)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.where("doc_id = 2000").count() == 3
    )


@pytest.mark.background
def test_language_model_without_examples_rejects_only_non_alphabetic_texts(spark):
    empty_df = frame(spark, [], LANG_DOCUMENTS_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert model.keep_identified(empty_df).collect() == []
    predictions = (
        frame(spark, [(1, "word"), (2, "1")]).select(model.predict("text")).collect()
    )
    assert [tuple(row[0]) for row in predictions] == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


@pytest.mark.background
def test_predicts_holdout_languages_without_label_leakage(
    spark, medium_tables, tmp_path_factory
):
    data_dir = misleading_tables(tmp_path_factory, medium_tables)
    predictions = queries.document_languages(spark, data_dir).toPandas()
    ground_truth = pq.read_table(f"{medium_tables}/documents.parquet").to_pandas()
    holdout = predictions[predictions.held_out].merge(ground_truth)
    assert (predictions.held_out == predictions.doc_id.map(held_out)).all() and len(
        predictions
    ) == 1000
    assert (
        "xx" not in set(predictions.lang_pred) and predictions.score.between(0, 1).all()
    )
    assert (
        holdout.lang_pred == holdout.lang
    ).mean() >= 0.99 and holdout.rejected.mean() <= 0.01


def reference_quality_score(parameters, text):
    """Compute the quality probability with a naive forward pass over each chunk, position and filter."""
    weights, text = Weights.within(parameters.astype(float)), text.ljust(128, b"\xff")
    logits = []
    for start in [*range(0, len(text) - 128, 120), len(text) - 128]:
        responses = [
            sum(weights.filters[offset, text[position + offset]] for offset in range(4))
            for position in range(start, start + 125)
        ]
        activations = np.maximum(
            np.max(responses, axis=0) @ weights.hidden + weights.hidden_bias, 0
        )
        logits.append(activations @ weights.output + weights.output_bias[0])
    return 1 / (1 + np.exp(-np.mean(logits)))


def test_quality_scores_match_reference_forward_pass():
    parameters = 3 * quality.initialize_parameters(np.random.default_rng(0))
    texts = [
        prose(size, 999, "bb").encode()[:size]
        for size in (0, 3, 128, 129, 248, 249, 2500)
    ]
    expected = [reference_quality_score(parameters, text) for text in texts]
    np.testing.assert_allclose(
        QualityModel(parameters).probabilities(texts), expected, rtol=1e-4
    )


@pytest.mark.background
def test_text_spanning_multiple_batches_is_scored_in_full(spark):
    parameters = quality.initialize_parameters(np.random.default_rng(1))
    patterns = [prose(0, 99)[:120], junk(0, 99)[:120]]
    docs = frame(spark, [(1, patterns[0] * 12_000 + patterns[1] * 12_000)])
    probs = np.array(
        [
            reference_quality_score(parameters, (pattern * 2)[:128].encode())
            for pattern in patterns
        ]
    )
    expected = 1 / (1 + np.exp(-np.log(probs / (1 - probs)).mean()))
    assert abs(probs[0] - probs[1]) > 0.002
    (score,) = docs.select(QualityModel(parameters).score("text")).first()
    assert score == pytest.approx(expected, abs=1e-5)


def reference_subword_buckets(text):
    """Yield the n-gram hash buckets for each word in the text."""
    for word in re.findall(rb"[a-z\x80-\xff]{1,48}", text.lower().encode()):
        padded = b" %b " % word
        ngrams = (
            padded[i : i + n] for n in range(2, 6) for i in range(len(padded) - n + 1)
        )
        yield [
            int.from_bytes(ngram) * 0x9E3779B97F4A7C15 % 2**64 >> 46 for ngram in ngrams
        ]


@pytest.mark.parametrize("batch_bytes", [1, 50, 97, 2**20])
def test_language_predictions_match_reference_at_any_batch_size(
    batch_bytes, monkeypatch
):
    monkeypatch.setattr(language, "BATCH_BYTES", batch_bytes)
    weights = np.random.default_rng(0).normal(size=(2**language.BUCKET_BITS, 5))
    weights[:, -2:] = 1
    model = LanguageModel(tuple(SYLLABLES), weights, language.Calibration(9.0, 4.0))
    texts = [prose(i, 70, lang).title() for i, lang in enumerate(SYLLABLES)]
    texts += ["x", f"a1b {'漢字かな' * 50}, {'z' * 96} {'y' * 97}", " " * 200 + "ΟΔΟΣ"]
    for text, prediction in zip(
        texts, model.identify([text.encode() for text in texts]).to_pylist()
    ):
        word_buckets = list(reference_subword_buckets(text))
        subwords = Subwords(
            list(chunk_normalized_text(normalize_text(text), batch_bytes))
        )
        assert sorted(subwords.listed(0, [len(subwords.codes)])[1]) == sorted(
            sum(word_buckets, [])
        )
        exp_logits = np.exp(
            weights[sum(word_buckets, []), :3].mean(axis=0)
            * 9
            * len(word_buckets)
            / (len(word_buckets) + 4)
        )
        assert prediction["lang"] == model.languages[exp_logits.argmax()]
        assert prediction["score"] == pytest.approx(exp_logits.max() / exp_logits.sum())


def test_language_ties_are_broken_alphabetically():
    texts = [prose(0, 40, lang).encode() for lang in ("cc", "bb")]
    model = LanguageModel.fit_texts(
        ["cc", "bb"], texts, language.TrainingConfig(steps=20)
    )
    model.table[:, 0] = model.table[:, 1]
    assert (
        model.identify(texts).to_pylist()
        == [dict(lang="bb", score=0.5, rejected=False)] * 2
    )


@pytest.mark.background
def test_language_with_only_long_texts_is_learned_and_kept(spark):
    letters = np.array([*"абвгдежзиклмнопрстуфхцчшыэюя", *" " * 5])
    long_texts = [
        "".join(np.random.default_rng(i).choice(letters, 350_000)) for i in range(12)
    ]
    rows = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(["aa", "bb"] * 200)]
    docs = frame(
        spark,
        [*rows, *((-1 - i, text, "ru") for i, text in enumerate(long_texts))],
        LANG_DOCUMENTS_SCHEMA,
    )
    model = LanguageModel.fit(docs)
    assert model.languages == ("aa", "bb", "ru")
    assert model.keep_identified(docs).count() == len(rows) + len(long_texts)


@pytest.mark.background
def test_balanced_sample_covers_every_label_or_raises(spark):
    rows = [(f"label {i % 150}", f"{i} " * 900) for i in range(600)] + [
        ("copied", "x")
    ] * 5000
    examples = frame(spark, rows, "label string, text string")
    labels, texts = sample_examples(examples, SampleLimits(400, 100_000), balanced=True)
    assert set(labels) == set(dict(rows)) and len(labels) <= 400
    assert 40_000 < sum(map(len, texts)) <= 100_000
    with pytest.raises(ValueError, match="cannot hold every label"):
        sample_examples(examples, SampleLimits(rows=150), balanced=True)

import os
from functools import cache

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.arrays import balanced_slices
from formcast.llm.token_counts import count_batch, count_tokens
from formcast.llm.vocabularies import Vocabulary
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [" ", "  ", "\n", "\t", "▁", "the", "a", "é", "é", "漢", "😀"]
FRAGMENTS += ["1", "'s", ".", "</s>", "<|endoftext|>"]


@cache
def encoder(name):
    return Vocabulary.read(name).encoder()


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30))
def test_splitting_at_every_safe_boundary_preserves_token_count(name, fragments):
    text = "".join(fragments)
    (count,) = count_batch(encoder(name), [text.encode()], chunk_chars=1, batch_bytes=7)
    assert count == len(library(name)(text))


def test_splits_long_texts_without_spaces():
    text = "漢字かな交じり文" * 1000
    assert encoder(TOKENIZER_FILES[0]).next_boundary(text, 100) < 110
    assert count_batch(encoder(TOKENIZER_FILES[0]), [text.encode()], 100, 500) == len(
        library(TOKENIZER_FILES[0])(text)
    )


@given(st.lists(st.integers(0, 500)), st.integers(1, 300))
def test_batches_cover_all_items_and_exceed_target_by_at_most_one_item(sizes, target):
    batches = [sizes[batch_slice] for batch_slice in balanced_slices(sizes, target)]
    assert [size for batch in batches for size in batch] == sizes
    assert all(batch and sum(batch[1:]) <= target for batch in batches)


@pytest.mark.background
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rows = [*make_edge_case_documents(), (1, prose(1, 20_000))]
    counts_df = count_tokens(frame(spark, rows), Vocabulary.read(name), limit=100)
    sizes = [(i, len((t or "").encode()), len(library(name)(t or ""))) for i, t in rows]
    assert sort_rows(counts_df.collect()) == sort_rows(
        (*size, size[2] > 100) for size in sizes
    )


@pytest.mark.background
def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(frame(spark, []), Vocabulary.read(TOKENIZER_FILES[0]), 1).collect()
        == []
    )


@pytest.mark.background
def test_report_matches_reference_tokenizer_on_sample_documents(spark, small_tables):
    docs = queries.read_table(spark, small_tables, "documents").collect()
    counts_df = queries.document_token_counts(spark, small_tables).select(
        "doc_id", "n_tokens"
    )
    assert dict(counts_df.collect()) == {
        d.doc_id: len(library(TOKENIZER_FILES[0])(d.text)) for d in docs
    }

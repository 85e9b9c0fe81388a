import os
import struct
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.bin_packing import (
    best_fit_decreasing,
    pack_length_histogram,
    reduce_instance,
)
from formcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_sequences
from formcast.llm.token_ids import batch_encoder
from formcast.llm.vocabularies import Vocabulary
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85 ́'sΣİ1.,\x01",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]
FRAGMENTS += [*'!"#$%&()*+-/:;?@', "The", "'S", "<|ENDOFTEXT|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@cache
def encoder(name):
    return batch_encoder(Vocabulary.read(name))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*library(WORDS).encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_idx, start, len(chunk), pack_token_ids(chunk)


def compute_bin_loads(assignments, capacity):
    """Return sorted bin loads, asserting that the (bin, offset, length) items leave no gaps."""
    bins = defaultdict(list)
    for bin_id, offset, length in assignments:
        bins[bin_id].append((offset, length))
    assert set(bins) == set(range(len(bins)))
    for items in bins.values():
        offsets, lengths = zip(*sorted(items))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return sorted(sum(length for _, length in items) for items in bins.values())


def expand_placements(placements):
    return [
        (p.first_bin + bin_idx, p.first_offset + slot * p.length, p.length)
        for p in placements
        for bin_idx in range(p.bins)
        for slot in range(p.per_bin)
    ]


def optimal_bin_count(lengths, capacity):
    @cache
    def search(index, free_space):
        if index == len(lengths):
            return len(free_space)
        with_new_bin = (*free_space, capacity)
        choices = [
            with_new_bin if i == len(free_space) else free_space
            for i in range(len(with_new_bin))
        ]
        return min(
            search(
                index + 1, tuple(sorted((*c[:i], c[i] - lengths[index], *c[i + 1 :])))
            )
            for i, c in enumerate(choices)
            if c[i] >= lengths[index]
        )

    return search(0, ())


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(3, 20), max_size=9))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining_counts = reduce_instance(
        np.bincount(np.array(lengths, int), minlength=31)
    )
    remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
    assert sum(count for _, count in fixed_bins) + optimal_bin_count(
        remaining_lengths, 30
    ) == optimal_bin_count(lengths, 30)


def test_reduction_assigns_single_items_pairs_and_triples():
    fixed_bins, remaining_counts = reduce_instance(
        np.bincount([99, 70, 30, 50, 26, 20], minlength=101)
    )
    assert [sorted(items.elements()) for items, _ in fixed_bins] == [
        [99],
        [30, 70],
        [20, 26, 50],
    ]
    assert not remaining_counts.any()


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    counts = np.bincount(np.array(lengths, int), minlength=21)
    assert compute_bin_loads(
        expand_placements(best_fit_decreasing(counts)), 20
    ) == sorted(bin_loads)
    assignments = expand_placements(pack_length_histogram(Counter(lengths), 20))
    assert sum(compute_bin_loads(assignments, 20)) == sum(lengths)
    assert Counter(assignment[2] for assignment in assignments) == Counter(lengths)


def test_packing_plan_stays_small_for_billions_of_items():
    histogram = {length: 10**10 // length for length in range(1, 513)}
    placements = pack_length_histogram(histogram, 512)
    n_bins = max(placement.first_bin + placement.bins for placement in placements)
    assert len(placements) < 5000
    assert n_bins * 512 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=3))
def test_token_ids_match_reference_tokenizer(name, texts):
    encodings = library(name).encode_batch(texts, add_special_tokens=False)
    expected = [pack_token_ids(encoding.ids) for encoding in encodings]
    assert encoder(name)([text.encode() for text in texts]) == expected


@pytest.mark.parametrize("memory_bytes", [0, 2000, 2**20])
def test_cache_eviction_does_not_change_token_ids(memory_bytes):
    encode = batch_encoder(Vocabulary.read(WORDS), memory_bytes)
    # Synthetic suffixes: a letter that lowercases to two code points, and invalid UTF-8 bytes.
    for seed, suffix in [(0, b""), (1, " İs".encode()), (0, b" a\xff. \xc3"), (1, b"")]:
        text = prose(seed, 300).title().encode() + suffix
        expected = library(WORDS).encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        assert encode([text]) == [pack_token_ids(expected.ids)]


def test_token_ids_are_preserved_when_text_spans_many_batches():
    sentence = prose(0, 50) + ".\n"
    ids = pack_token_ids(library(WORDS).encode(sentence, add_special_tokens=False).ids)
    assert encoder(WORDS)([b"", sentence.encode() * 20_000, b" "]) == [
        b"",
        ids * 20_000,
        b"",
    ]


@cache
def stretcher(name):
    return Vocabulary.read(name).encoder()


TEXTS_WITHOUT_SPACES = {
    "Japanese": "日本語の文章には、単語の間に空白がありません。",
    "one word": "acgt",
    "one letter": "z",
    "numbers": "0123456789,,.",
    "marks": "!'s=-",
    "accents": "ae\u0301\u0323\u1100\u1161\u11a8😀",
    "anything": FRAGMENTS,
}


@pytest.mark.parametrize("name", [WORDS, BYTES])
@pytest.mark.parametrize("kind", TEXTS_WITHOUT_SPACES)
def test_chunked_encoding_matches_full_text_encoding(name, kind):
    text = "".join(
        np.random.default_rng(0).choice(list(TEXTS_WITHOUT_SPACES[kind]), 40_000)
    )
    expected = library(name).encode(text, add_special_tokens=False).ids
    for chunk_chars in (50, 700):
        chunks = list(stretcher(name).stretches(text, chunk_chars))
        assert list(chain(*chunks)) == expected and len(chunks) > 20
    assert encoder(name)([text.encode()]) == [pack_token_ids(expected)]


MEMORY_PROBE_SCRIPT = """
import random, re, sys
from formcast.llm.token_ids import batch_encoder
from formcast.llm.vocabularies import Vocabulary
block = "".join(random.Random(0).choices(sys.argv[2], k=100_003)).encode()
(ids,) = batch_encoder(Vocabulary.read(sys.argv[1]))([block * (10_000_000 // len(block) + 1)])
print(len(ids) // 4, re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1])
"""


@pytest.mark.background
@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
@pytest.mark.parametrize("kind", ["Japanese", "numbers"])
def test_peak_memory_is_bounded_for_10mb_text_without_whitespace(kind):
    command = [
        sys.executable,
        "-c",
        MEMORY_PROBE_SCRIPT,
        WORDS,
        TEXTS_WITHOUT_SPACES[kind],
    ]
    output = subprocess.check_output(command, cwd=Path(__file__).parents[2])
    n_tokens, peak_kilobytes = map(int, output.split())
    assert n_tokens > 4_000_000 and peak_kilobytes < 480_000


@pytest.mark.background
def test_edge_cases_round_trip_through_assembled_sequences(spark):
    rows = [
        *make_edge_case_documents(),
        *((i, prose(i, i)) for i in range(60)),
        *[(77, "a copy")] * 300,
    ]
    packed_df = pack_sequences(
        tokenize_and_chunk(frame(spark, rows), Vocabulary.read(WORDS), 64, end_id=1), 64
    )
    chunks = packed_df.collect()
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(
        reference_pieces(rows, 64)
    )
    bin_loads = compute_bin_loads(
        [(c.sequence_id, c.offset, c.length) for c in chunks], 64
    )
    assert len(bin_loads) <= sum(bin_loads) / 64 + 2
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        assert chunk.offset in sequences[chunk.sequence_id].offsets


@pytest.mark.background
def test_packing_preserves_columns_and_is_independent_of_partitioning(spark):
    rows = [(i, i % 7 + 1, -1, "x") for i in range(200)]
    chunks_df = frame(spark, rows, "row long, length int, offset long, rank string")
    packed_df = pack_sequences(chunks_df, 10)
    assert set(packed_df.columns) == {*chunks_df.columns, "sequence_id"}
    assert sort_rows(packed_df.collect()) == sort_rows(
        pack_sequences(chunks_df.repartition(7), 10).collect()
    )
    with pytest.raises(ValueError, match="no length from 1 to 6"):
        pack_sequences(chunks_df, 6)


@pytest.mark.background
def test_empty_input_returns_no_chunks(spark):
    assert queries.build_packing_layout(frame(spark, [])).collect() == []


@pytest.mark.background
def test_report_packs_sample_documents_within_one_sequence_of_lower_bound(
    spark, medium_tables
):
    docs = (
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = queries.packed_documents(spark, medium_tables).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_pieces(docs, 4096)
    ]
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    bin_loads = compute_bin_loads(
        [(c.sequence_id, c.offset, c.length) for c in chunks], 4096
    )
    assert len(bin_loads) <= -(-sum(bin_loads) // 4096) + 1

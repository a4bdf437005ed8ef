"""Tests that sequence packing preserves each document's token ids and matches a naive best-fit placement."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flamewatch.llm import jobs, packing
from flamewatch.llm.encoding import Encoder
from tests.llm import corpus

FRAGMENTS = [
    *"aZéßÿ×'s.,!<|>-9 \t\n\x1c\x85\xa0́̌İΣ日😀",
    "'re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def assert_gapless(pieces, window):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer_json = Path(jobs.resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert (encoder._words is not None) == by_word

    @settings(max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_same_ids(texts):
        texts.append(
            " ".join(
                f"a{chr(codepoint)} {chr(codepoint)}b." for codepoint in range(256)
            )
            * (len(texts) == 3)
        )
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder(pa.array(["skipped", *texts])[1:]).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_ids()


@given(st.integers(1, 40), st.lists(st.integers(1, 40)))
def test_capacity_tree_selects_best_fit_window(window, lengths):
    tree, capacities = packing.WindowCapacityTree(window), []
    for length in (min(length, window) for length in lengths):
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        capacities += [window] * (best_fit == window)
        window_index, offset = tree.place(length)
        assert capacities[window_index] == best_fit == window - offset
        capacities[window_index] -= length


def test_job_packs_each_token_once_with_little_padding(spark, medium_dir, ids_of):
    pieces = jobs.packed_pieces(spark, medium_dir).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, text in corpus.read(medium_dir, "documents", "doc_id", "text")
        for ids in [ids_of(text)]
        for start in range(0, len(ids), 4096)
    ]
    assert corpus.bag(piece[:5] for piece in pieces) == corpus.bag(expected)
    sequence_lengths = assert_gapless(pieces, 4096)
    assert sum(sequence_lengths.values()) / (4096 * len(sequence_lengths)) > 0.99


def test_edge_case_rows_round_trip_through_sequences(odd_docs, tokenizer_file, ids_of):
    packed_df = packing.pack_documents(odd_docs, tokenizer_file, end_id=2, window=1000)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df, 0, 1000).collect()
    }
    pieces = packed_df.collect()
    assert_gapless(pieces, 1000)
    actual = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in pieces
    ]
    assert corpus.bag(actual) == corpus.bag(
        (doc_id, start, ids[start : start + 1000].tobytes())
        for doc_id, text in corpus.EDGE_CASE_DOCS
        for ids in [ids_of(text)]
        for start in range(0, len(ids), 1000)
    )


def test_placement_is_independent_of_partitioning_and_extra_columns(spark):
    rows = [(n, 0, n * 37 % 64 + 1) for n in range(500)]
    schema = "doc_id long, start long, length long"
    first = packing.place_pieces(corpus.table(spark, rows, schema, 1), 3, 64)
    second = packing.place_pieces(
        corpus.table(spark, rows, schema, 7).selectExpr("*", "1 offset", "2 shard"),
        3,
        64,
    )
    assert corpus.bag(first.collect()) == corpus.bag(
        second.select(first.columns).collect()
    )
    assert_gapless(first.collect(), 64)


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 1, 4, bytes(16)), (1, 0, 2, 3, bytes(12))]
    packed_df = corpus.table(
        spark,
        rows,
        "sequence_id long, offset long, doc_id long, length long, ids binary",
    )
    sequences = sorted(packing.assemble_sequences(packed_df, 9, 8).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [0] * 4,
        [0] * 3 + [9] * 5,
    ]


def test_empty_input(no_docs, tokenizer_file):
    assert packing.pack_documents(no_docs, tokenizer_file, end_id=2).count() == 0

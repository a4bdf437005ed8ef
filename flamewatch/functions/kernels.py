"""Vectorized text cleaning and sparse vector kernels that run on Arrow batches inside Spark tasks.

Spark has no constant-time dictionary lookup inside an array, so lemmatization alone would shuffle every
token. Each batch is dictionary-encoded instead, so each distinct word is cleaned and hashed once. This is
about four times faster than the built-in stages, which remain the fallback for word lists that are too
large to broadcast. The tests verify that both implementations produce the same results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop words, inflected forms, and the lemma of each form.
WordLists = tuple[pa.Array, pa.Array, pa.Array]

# Storage schema of a Spark ML vector. Type 0 is sparse; dense vectors have null size and indices.
_VECTOR_FIELDS = [
    pa.field("type", pa.int8(), nullable=False),
    pa.field("size", pa.int32()),
    pa.field("indices", pa.list_(pa.int32())),
    pa.field("values", pa.list_(pa.float64())),
]

_SIX_DECIMALS = Decimal("0.000001")

_HASH_SEED = 42
_UINT32 = 0xFFFFFFFF
_MIN_WORDS_PER_STEP = 32

_MAX_BYTES_PER_SLICE = 2 << 20


def slices(batch: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into consecutive slices that each fit the size limit or contain a single row.

    A Spark batch can hold thousands of long documents, and a kernel needs many times its input size in memory.
    """
    n_slices = min(len(batch), -(-batch.nbytes // _MAX_BYTES_PER_SLICE))
    if n_slices <= 1:
        yield batch
        return
    step = -(-len(batch) // n_slices)
    for start in range(0, len(batch), step):
        yield from slices(batch.slice(start, step))


def clean_terms(texts: pa.Array, lists: WordLists) -> pa.ListArray:
    """Return the cleaned terms of each text in their original order."""
    rows, codes, terms = _encode_tokens(texts, lists)
    return pa.ListArray.from_arrays(_offsets(rows, len(texts)), terms.take(codes))


def lemmatize(tokens: pa.ListArray, lists: WordLists) -> pa.ListArray:
    """Replace each token with its lemma, leaving unknown tokens unchanged."""
    rows = pc.list_parent_indices(tokens).to_numpy()
    return pa.ListArray.from_arrays(
        _offsets(rows, len(tokens)),
        _lemmatize(tokens.flatten().cast(pa.string()), lists),
    )


def hashes(words: pa.Array) -> pa.Array:
    """Return the ``murmur3`` hash of each word as an Arrow array."""
    return pa.array(murmur3(words))


def any_marked(tokens: pa.ListArray, bitmap: np.ndarray) -> pa.Array:
    """Return whether any token in each row hashes to a set bit in ``bitmap``, an array of 64-bit integers."""
    encoded = tokens.flatten().fill_null("").dictionary_encode()
    bitmap_indices, bit_offsets = np.divmod(
        murmur3(encoded.dictionary) % (64 * len(bitmap)), 64
    )
    is_set = (bitmap[bitmap_indices] >> bit_offsets & 1)[encoded.indices.to_numpy()]
    return pa.array(
        np.bincount(pc.list_parent_indices(tokens).to_numpy(), is_set, len(tokens)) > 0
    )


def count_terms(texts: pa.Array, lists: WordLists, num_features: int) -> pa.StructArray:
    """Clean each text and return its sparse term frequency vector, matching ``HashingTF``."""
    rows, codes, terms = _encode_tokens(texts, lists)
    buckets = murmur3(terms) % num_features
    flat_indices, counts = np.unique(
        rows * num_features + buckets[codes], return_counts=True
    )
    return _build_sparse_vectors(
        *np.divmod(flat_indices, num_features), counts, len(texts), num_features
    )


def select_features(vectors: pa.StructArray, kept: np.ndarray) -> pa.StructArray:
    """Select the features in the sorted array ``kept`` from each vector and reindex them from 0."""
    rows, features, values = _extract_entries(vectors)
    new_indices = np.searchsorted(kept, features)
    is_selected = kept.take(new_indices, mode="clip") == features
    return _build_sparse_vectors(
        rows[is_selected],
        new_indices[is_selected],
        values[is_selected],
        len(vectors),
        len(kept),
    )


def margins(
    vectors: pa.StructArray, weights: np.ndarray, intercepts: np.ndarray
) -> pa.ListArray:
    """Compute each vector's dot product with every row of ``weights``, plus that row's intercept."""
    rows, features, values = _extract_entries(vectors)
    dot_products = [
        np.bincount(rows, values * model_weights[features], len(vectors))
        for model_weights in weights
    ]
    return _matrix_to_list_array(np.column_stack(dot_products) + intercepts)


def find_leaves(
    vectors: pa.StructArray, nodes: np.ndarray, roots: list[int]
) -> pa.ListArray:
    """Return the index in ``nodes`` of the leaf that each vector reaches from each of ``roots``.

    Each node splits on ``feature`` at ``threshold``, with children at ``left`` and ``left + 1``.
    Leaves have ``left == 0``.
    """
    rows, features, values = _extract_entries(vectors)
    is_split_feature = np.isin(features, nodes["feature"])
    rows = rows[is_split_feature]
    features = features[is_split_feature]
    values = values[is_split_feature]
    leaves = []
    for root in roots:
        node_ids = np.full(len(vectors), root, np.int32)
        while (is_internal := nodes["left"][node_ids] > 0).any():
            feature_values = np.bincount(
                rows,
                np.where(features == nodes["feature"][node_ids][rows], values, 0),
                len(vectors),
            )
            node_ids[is_internal] = (
                nodes["left"][node_ids]
                + (feature_values > nodes["threshold"][node_ids])
            )[is_internal]
        leaves.append(node_ids)
    return _matrix_to_list_array(np.column_stack(leaves))


def margins_and_leaves(
    vectors: pa.StructArray, linear: tuple, trees: tuple
) -> pa.StructArray:
    """Run ``margins`` and ``find_leaves`` on the same vectors, with ``linear`` and ``trees`` as their arguments."""
    return pa.StructArray.from_arrays(
        [margins(vectors, *linear), find_leaves(vectors, *trees)], ["margins", "leaves"]
    )


def as_csv(vectors: pa.StructArray, width: int) -> pa.Array:
    """Format each vector as comma-separated values, generating runs of zeros in bulk rather than per element."""
    rows, features, values = _format_entries(vectors)
    offsets = _offsets(rows, len(vectors))
    # Append a sentinel at index ``width`` to each vector so that its trailing zeros form their own gap.
    with_sentinels = np.insert(features, offsets[1:], width)
    gaps = (np.diff(with_sentinels, prepend=-1) - 1) % (width + 1)
    zeros = pc.binary_repeat("0,", gaps)
    segments = pc.binary_join_element_wise(
        zeros.filter(with_sentinels < width), values, ",", ""
    )
    body = pc.binary_join(pa.ListArray.from_arrays(offsets, segments), "")
    return pc.ascii_rtrim(
        pc.binary_join_element_wise(body, zeros.filter(with_sentinels == width), ""),
        ",",
    )


def as_pairs(vectors: pa.StructArray) -> pa.Array:
    """Format each vector's non-zero entries as space-separated ``index:value`` pairs."""
    rows, features, values = _format_entries(vectors)
    pairs = pc.binary_join_element_wise(
        pa.array(features).cast(pa.string()), values, ":"
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(_offsets(rows, len(vectors)), pairs), " "
    )


def murmur3(words: pa.Array) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each word's UTF-8 bytes, as used by ``HashingTF``.

    The SQL function ``hash`` is not equivalent because it handles the trailing bytes differently.
    """
    _, offset_buffer, byte_buffer = pa.concat_arrays(
        [words.cast(pa.large_binary())]
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(words) + 1)
    lengths = np.diff(offsets)
    data = byte_buffer.to_pybytes() + bytes(4)
    blocks_by_offset = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))

    state = np.full(len(words), _HASH_SEED, np.uint32)
    cursor = offsets[:-1].copy()
    tail = offsets[1:] - lengths % 4
    pending = np.flatnonzero(cursor < tail)
    while len(pending) >= _MIN_WORDS_PER_STEP:
        state[pending] = _mix(
            state[pending], _scramble(blocks_by_offset[cursor[pending]])
        )
        cursor[pending] += 4
        pending = pending[cursor[pending] < tail[pending]]
    # Finish the longest words in a scalar loop: a huge token would need thousands of nearly empty vectorized steps.
    for word_index in pending:
        word_state = int(state[word_index])
        for block in _scramble(
            blocks_by_offset[cursor[word_index] : tail[word_index] : 4]
        ).tolist():
            word_state = _mix(word_state, block)
        state[word_index] = word_state

    state ^= _scramble(
        blocks_by_offset[tail] & ((1 << 8 * (lengths % 4)) - 1).astype(np.uint32)
    )
    state ^= lengths.astype(np.uint32)
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return (state ^ state >> 16).view(np.int32)


def _scramble(blocks: np.ndarray) -> np.ndarray:
    blocks = blocks * 0xCC9E2D51
    return (blocks << 15 | blocks >> 17) * 0x1B873593


def _mix(state, block):
    state = state ^ block
    return ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _UINT32


def _encode_tokens(
    texts: pa.Array, lists: WordLists
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize and clean texts, returning each remaining token's row index and code, plus the term dictionary."""
    stop_words, _, _ = lists
    tokens = pc.utf8_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    words = _lower_non_ascii(encoded.dictionary.cast(pa.string()))
    stripped_words = pc.replace_substring_regex(words, "[[:punct:]]", "")
    is_valid_word = pc.and_not(
        pc.not_equal(stripped_words, ""), pc.is_in(words, stop_words)
    )

    codes = encoded.indices.to_numpy()
    is_valid_token = is_valid_word.to_numpy(zero_copy_only=False)[codes]
    return (
        pc.list_parent_indices(tokens).to_numpy()[is_valid_token],
        codes[is_valid_token],
        _lemmatize(stripped_words, lists),
    )


def _lemmatize(words: pa.Array, lists: WordLists) -> pa.Array:
    _, forms, lemmas = lists
    return pc.coalesce(lemmas.take(pc.index_in(words, forms)), words)


def _lower_non_ascii(words: pa.Array) -> pa.Array:
    """Lowercase non-ASCII words in Python, because Arrow lacks the rules for final sigma and dotted I."""
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    lowercased = [word.lower() for word in words.filter(is_non_ascii).to_pylist()]
    return pc.replace_with_mask(words, is_non_ascii, pa.array(lowercased, words.type))


def _extract_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of every stored entry in a batch of sparse or dense vectors."""
    indices = pc.struct_field(vectors, "indices")
    values = pc.struct_field(vectors, "values")
    rows = pc.list_parent_indices(values).to_numpy()
    features = indices.flatten().to_numpy().astype(np.intp)
    if len(features) < len(rows):
        positions = np.arange(len(rows)) - _offsets(rows, len(vectors))[rows]
        positions[indices.is_valid().to_numpy(zero_copy_only=False)[rows]] = features
        features = positions
    return rows, features, values.flatten().to_numpy()


def _format_entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the non-zero entries, formatting each distinct value once to six decimals with half-up rounding."""
    rows, features, values = _extract_entries(vectors)
    is_nonzero = values != 0
    encoded = pa.array(values[is_nonzero]).dictionary_encode()
    formatted = [
        str(Decimal(value).quantize(_SIX_DECIMALS, ROUND_HALF_UP))
        for value in encoded.dictionary.to_numpy()
    ]
    return (
        rows[is_nonzero],
        features[is_nonzero],
        pa.array(formatted, pa.string()).take(encoded.indices),
    )


def _build_sparse_vectors(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, n_rows: int, size: int
) -> pa.StructArray:
    offsets = _offsets(rows, n_rows)
    columns = [
        np.zeros(n_rows, np.int8),
        np.full(n_rows, size, np.int32),
        pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, values.astype(np.float64)),
    ]
    return pa.StructArray.from_arrays(columns, fields=_VECTOR_FIELDS)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _offsets(sorted_rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.searchsorted(sorted_rows, np.arange(n_rows + 1)).astype(np.int32)

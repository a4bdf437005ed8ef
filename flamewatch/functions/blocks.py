"""Blocks of sparse training rows, and per-block aggregates for fitting several logistic regression models.

A block stores its row lengths, the feature index and value of each entry, and one row of labels per model,
where -1 excludes a row from that model. Every row starts with a 1 at feature -1 for the intercept.

Text features derive from small counts, so the same (feature, value) pairs recur across rows. Such blocks are
tabulated (dictionary-encoded): each pair is stored once, with row-to-pair and pair-to-row indexes. This halves
memory use and reduces a pass over the block to summing rows of a lookup table with one column per model.
"""

from __future__ import annotations

import gc
import itertools
import os
import pickle
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from flamewatch.functions.kernels import slices

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Index lists bucketed by padded length: each list's position, the flattened indices, and (length, count) per bucket.
PaddedLists = tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]
# A tabulated block stores the row-to-pair and pair-to-row indexes instead of the row lengths.
Block = tuple[
    np.ndarray | tuple[PaddedLists, PaddedLists], np.ndarray, np.ndarray, np.ndarray
]

_MIN_ENTRIES_PER_PAIR = 16
_GC_FROZEN_ENV_VAR = "FLAMEWATCH_IMPORTS_FROZEN_IN"


def pack(
    batches: Iterator[pa.RecordBatch], tabulate: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield one pickled block per slice of the input batches of ``vector(indices, values)`` and ``labels``."""
    for batch in itertools.chain.from_iterable(map(slices, batches)):
        indices, values = batch["vector"].flatten()
        offsets = indices.offsets.to_numpy()
        features = np.insert(
            indices.flatten().to_numpy(), offsets[:-1] - offsets[0], -1
        )
        block = (
            np.diff(offsets) + 1,
            features.astype(np.min_scalar_type(-2 - int(features.max()))),
            np.insert(values.flatten().to_numpy(), offsets[:-1] - offsets[0], 1),
            batch["labels"].flatten().to_numpy().reshape(len(batch), -1).T.copy(),
        )
        yield pa.record_batch(
            {"block": [pickle.dumps(_tabulate_block(block) if tabulate else block)]}
        )


def moments(block: Block, width: int) -> np.ndarray:
    """Return each feature's sum and sum of squares per model. The last column holds the row and positive counts."""
    layout, features, values, labels = block
    features = features.astype(np.intp) % (width + 1)
    sums = np.empty((len(labels), 2, width + 1))
    for model_sums, model_labels in zip(sums, labels):
        counts = (
            _sum_rows_by_list(layout[1], model_labels[:, None] >= 0)[:, 0]
            if isinstance(layout, tuple)
            else (model_labels >= 0).repeat(layout)
        )
        weighted_values = values * counts
        model_sums[:] = np.bincount(features, weighted_values, width + 1), np.bincount(
            features, weighted_values * values, width + 1
        )
        model_sums[1, -1] = np.count_nonzero(model_labels == 1)
    return sums


def log_loss(block: Block, models: Sequence[int], weights: np.ndarray) -> np.ndarray:
    """Return the summed gradient followed by the summed log-loss for each model, given its row of ``weights``."""
    _freeze_gc_once()
    if isinstance(block[0], tuple):
        return _tabulated_log_loss(block, models, weights)
    lengths, features, values, labels = block
    n_weights = weights.shape[1]
    starts = lengths.cumsum() - lengths
    features = features.astype(np.intp)
    sums = np.empty((len(models), n_weights + 1))
    features[starts] = n_weights - 1
    for model_sums, model_labels, model_weights in zip(sums, labels[models], weights):
        residuals, model_sums[-1] = _compute_residuals_and_loss(
            np.add.reduceat(values * model_weights.take(features), starts), model_labels
        )
        model_sums[:-1] = np.bincount(
            features, values * residuals.repeat(lengths), n_weights
        )
    return sums


def _tabulated_log_loss(
    block: Block, models: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    (pairs_by_row, rows_by_pair), features, values, labels = block
    n_weights = weights.shape[1]
    features = features.astype(np.intp) % n_weights
    margins = _sum_rows_by_list(pairs_by_row, weights.T[features] * values[:, None])
    residuals, losses = zip(
        *map(_compute_residuals_and_loss, margins.T, labels[models])
    )
    pair_gradients = _sum_rows_by_list(rows_by_pair, np.array(residuals).T).T * values
    return np.column_stack(
        [
            [np.bincount(features, gradient, n_weights) for gradient in pair_gradients],
            losses,
        ]
    )


def _compute_residuals_and_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the per-row residuals and the summed log-loss for one model."""
    signs = 1.0 - 2.0 * (labels == 1)
    is_labelled = labels >= 0
    signed_margins = margins * signs * is_labelled
    odds = np.exp(-np.abs(signed_margins)) * is_labelled
    return (
        signs * np.maximum(odds, signed_margins > 0) / (1 + odds),
        np.maximum(signed_margins, 0).sum() + np.log1p(odds).sum(),
    )


def _tabulate_block(block: Block) -> Block:
    """Dictionary-encode a block's (feature, value) pairs, or return the block unchanged if they rarely repeat."""
    lengths, features, values, labels = block
    encoded_values = pa.array(values).dictionary_encode()
    encoded_pairs = pa.array(
        features.astype(np.int64) << 32 | encoded_values.indices.to_numpy()
    ).dictionary_encode()
    pairs = encoded_pairs.dictionary.to_numpy()
    if len(features) < _MIN_ENTRIES_PER_PAIR * len(pairs):
        return block
    codes = encoded_pairs.indices.to_numpy().astype(np.min_scalar_type(len(pairs)))
    rows = np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths))).repeat(
        lengths
    )
    layout = _build_padded_lists(codes, lengths), _build_padded_lists(
        rows[codes.argsort(kind="stable")], np.bincount(codes)
    )
    return (
        layout,
        (pairs >> 32).astype(features.dtype),
        encoded_values.dictionary.to_numpy()[pairs & 0xFFFFFFFF],
        labels,
    )


def _build_padded_lists(indices: np.ndarray, lengths: np.ndarray) -> PaddedLists:
    """Bucket consecutive index lists by padded length, storing each list as a column of its bucket's matrix.

    Stored indices are 1-based. Padding uses 0 and adds at most 25% to a list's length.
    """
    step = 1 << np.maximum(np.log2(lengths).astype(np.intp) - 2, 0)
    padded_lengths = -(-lengths // step) * step
    starts = lengths.cumsum() - lengths
    order = padded_lengths.argsort(kind="stable")
    heights, counts = np.unique(padded_lengths, return_counts=True)
    matrices = []
    for height, list_ids in zip(heights, np.split(order, counts.cumsum()[:-1])):
        offsets = np.arange(height)[:, None]
        matrices.append(
            (
                (indices.take(starts[list_ids] + offsets, mode="clip") + 1)
                * (offsets < lengths[list_ids])
            ).ravel()
        )
    positions = order.argsort().astype(np.min_scalar_type(len(order)))
    return (
        positions,
        np.concatenate(matrices),
        list(zip(heights.tolist(), counts.tolist())),
    )


def _sum_rows_by_list(index_lists: PaddedLists, table: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each index list."""
    positions, indices, shapes = index_lists
    padded_table = np.zeros((len(table) + 1, table.shape[1]))
    sums = np.empty((len(positions), table.shape[1]))
    padded_table[1:], remaining_sums, ones = table, sums, np.ones(shapes[-1][0])
    for height, count in shapes:
        selected_rows = padded_table.take(
            indices[: height * count], axis=0, mode="clip"
        )
        np.dot(
            ones[:height],
            selected_rows.reshape(height, -1),
            out=remaining_sums[:count].ravel(),
        )
        indices = indices[height * count :]
        remaining_sums = remaining_sums[count:]
    return sums.take(positions, axis=0)


def _freeze_gc_once() -> None:
    """Exclude existing objects from garbage collection, once per Python worker.

    Workers run GC after each task, and scanning all imported objects can take longer than a pass over the data.
    The flag is stored in an environment variable because these functions are deserialized again for each task.
    """
    if os.environ.get(_GC_FROZEN_ENV_VAR) != str(os.getpid()):
        os.environ[_GC_FROZEN_ENV_VAR] = str(os.getpid())
        gc.collect()
        gc.freeze()

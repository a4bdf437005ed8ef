"""Executor-side bias audit functions: serialize comments by margin band and count pairs within each band.

A comment's lead is the number of opposite-class comments with a lower margin minus the number with a higher one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYLOAD_SCHEMA = "target string, band bigint, piece bigint, parcel binary"
TERM_STATS_SCHEMA = """
    target string, band bigint, term string, is_total boolean, n_positive bigint, n_negative bigint,
    n_false_flags bigint, positives_lead bigint, negatives_lead bigint, lead_within bigint"""

_BYTES_PER_CHUNK = 32 << 20
_LEVEL_BITS = 32


def serialize_by_band(
    batches: Iterator[pa.RecordBatch], boundaries: Mapping, common_terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Serialize labelled comments into compressed payloads by target and band, encoding ``common_terms`` as indices.

    Even bands lie between a target's sorted ``boundaries``, and odd bands lie exactly on one. An odd band contains
    only ties, whose lead is zero, so each of its payloads gets its own ``piece`` key and is aggregated independently.
    """
    for chunk_index, chunk in enumerate(_coalesce_batches(batches)):
        terms, results = (
            _encode_terms(chunk["terms"].combine_chunks(), common_terms),
            chunk["verdicts"].combine_chunks(),
        )
        targets, labels, predictions, margins = results.flatten().flatten()
        flags = {
            "positive": pc.equal(labels, 1),
            "flagged": pc.equal(predictions, 1).fill_null(False),
        }
        scored = pa.record_batch(
            {"row": pc.list_parent_indices(results), "margin": margins, **flags}
        )
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        for target in (
            targets.filter(labels.is_valid()).unique().drop_null().to_pylist()
        ):
            labelled = scored.filter(
                pc.and_(pc.equal(targets, target), labels.is_valid())
            )
            target_margins = labelled["margin"].to_numpy()
            bands = sum(
                np.searchsorted(boundaries.get(target, ()), target_margins, side)
                for side in ("left", "right")
            )
            order = bands.argsort(kind="stable")
            unique_bands, starts = np.unique(bands[order], return_index=True)
            payloads = [
                _serialize_payload(labelled.take(band_rows), terms)
                for band_rows in np.split(order, starts[1:])
            ]
            keys = {
                "target": [target] * len(unique_bands),
                "band": unique_bands,
                "piece": unique_bands % 2 * chunk_id,
            }
            yield pa.record_batch({**keys, "parcel": payloads})


def aggregate_term_stats(payloads: pa.Table, common_terms: pa.Array) -> pa.Table:
    """Compute comment counts and summed leads per term for one ``(target, band, piece)`` group.

    The last row, marked ``is_total``, covers all comments in the group.
    """
    comments = pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in payloads["parcel"]
    )
    is_positive = comments["positive"].to_numpy()
    is_flagged = comments["flagged"].to_numpy()
    margins, ranks = np.unique(comments["margin"].to_numpy(), return_inverse=True)
    rare_terms = pc.list_flatten(comments["rare"].combine_chunks()).dictionary_encode(
        null_encoding="encode"
    )
    terms = pa.concat_arrays(
        [common_terms, rare_terms.dictionary, pa.nulls(1, pa.string())]
    )

    total_code = len(terms) - 1
    common_codes = pc.list_flatten(comments["common"].combine_chunks()).to_numpy()
    codes = np.concatenate(
        [
            common_codes,
            rare_terms.indices.to_numpy() + len(common_terms),
            np.full(len(comments), total_code, np.int32),
        ]
    )
    lengths = [
        pc.list_value_length(comments[name]).to_numpy() for name in ("common", "rare")
    ]
    rows = np.concatenate(
        [
            np.arange(len(comments), dtype=np.int32).repeat(repeats)
            for repeats in (*lengths, 1)
        ]
    )

    def compute_class_stats(
        class_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one class's sorted (term, margin rank) keys, and each term's start offset and summed lead."""
        in_class = class_mask[rows]
        keys = codes[in_class].astype(np.int64) << _LEVEL_BITS | ranks[rows[in_class]]
        keys.sort()
        starts = keys.searchsorted(np.arange(len(terms) + 1) << _LEVEL_BITS)
        opposite_counts = np.bincount(ranks[~class_mask], minlength=len(margins))
        leads = 2 * opposite_counts.cumsum() - opposite_counts - opposite_counts.sum()
        return keys, starts, _sum_segments(leads[keys & (1 << _LEVEL_BITS) - 1], starts)

    positive_keys, positive_starts, positives_lead = compute_class_stats(is_positive)
    negative_keys, negative_starts, negatives_lead = compute_class_stats(~is_positive)
    position_sums = negative_keys.searchsorted(
        positive_keys, "left"
    ) + negative_keys.searchsorted(positive_keys, "right")
    n_positive = np.diff(positive_starts)
    n_negative = np.diff(negative_starts)
    return pa.table(
        {
            "target": pa.repeat(payloads["target"][0], len(terms)),
            "band": pa.repeat(payloads["band"][0], len(terms)),
            "term": terms,
            "is_total": np.arange(len(terms)) == total_code,
            "n_positive": n_positive,
            "n_negative": n_negative,
            "n_false_flags": np.bincount(
                codes[(is_flagged & ~is_positive)[rows]], minlength=len(terms)
            ),
            "positives_lead": positives_lead,
            "negatives_lead": negatives_lead,
            "lead_within": _sum_segments(position_sums, positive_starts)
            - n_positive * (negative_starts[:-1] + negative_starts[1:]),
        }
    ).filter(n_positive + n_negative > 0)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into larger chunks to avoid tiny payloads."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_terms(
    terms: pa.ListArray, common_terms: pa.Array
) -> dict[str, pa.ListArray]:
    """Split each comment's terms into ``common`` dictionary indices and ``rare`` strings."""
    words = terms.flatten().cast(pa.string())
    codes = pc.index_in(words, common_terms)
    offsets = np.append(0, pc.list_value_length(terms).fill_null(0).to_numpy().cumsum())
    rare_indices = np.flatnonzero(codes.is_null().to_numpy(zero_copy_only=False))
    rare_offsets = rare_indices.searchsorted(offsets)
    return {
        "common": pa.ListArray.from_arrays(
            offsets - rare_offsets, codes.drop_null().cast(pa.uint16())
        ),
        "rare": pa.ListArray.from_arrays(rare_offsets, words.take(rare_indices)),
    }


def _serialize_payload(
    labelled: pa.RecordBatch, terms: Mapping[str, pa.ListArray]
) -> bytes:
    columns = {name: labelled[name] for name in ("margin", "positive", "flagged")}
    comments = pa.record_batch(
        columns
        | {name: term_lists.take(labelled["row"]) for name, term_lists in terms.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, comments.schema, options=options) as writer:
        writer.write_batch(comments)
    return sink.getvalue().to_pybytes()


def _sum_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, values.cumsum())[starts])

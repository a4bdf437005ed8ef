"""Score text quality by comparing compression with dictionaries trained on good and bad text.

The main feature is the difference between the two Zstandard compressed sizes, divided by their sum. Highly
repetitive text compresses to almost nothing with either dictionary, which makes the difference noisy, so the
calibration also uses the compression ratio as a feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.llm.calibration import Calibration, fit_calibration
from flamewatch.llm.frames import with_kernel_columns
from flamewatch.llm.labels import get_binary_labels, join_labels
from flamewatch.sources.storage import materialize, release
from flamewatch.sources.tables import create_local_df

_COMPRESSION_LEVEL = 3
# Number of two-fold splits of the sample. Averaging over them reduces variance from dictionary contents.
_N_SPLITS = 2
# Cap the dictionary size at this fraction of the smaller class's bytes, so it holds only typical content.
_DICTIONARY_SHARE = 1 / 16
_MIN_DICTIONARY_BYTES = 1024
# Build dictionaries from many short segments, so that every kind of text in a class is represented.
_SEGMENT_BYTES, _MATCH_BYTES = 50, 6
# Additive smoothing for the compression ratio, so that very short texts look like ordinary prose.
_PRIOR_COMPRESSED, _PRIOR_PLAIN = 20, 60


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of (bad, good) dictionary pairs, each with its own probability calibration. Scores are averaged."""

    dictionaries: list[tuple[bytes, bytes]]
    calibrations: list[Calibration]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        features = np.array(
            [
                _compute_compression_features(text_bytes, pair)
                for pair in self.dictionaries
            ]
        )
        scores = [
            calibration(fold_features)
            for calibration, fold_features in zip(self.calibrations, features)
        ]
        return [features[:, :, 0].mean(axis=0), np.mean(scores, axis=0)]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit a model on a sample of the ``(doc_id, text)`` rows labelled 0 or 1; see ``get_binary_labels``.

    Sampling is hash-based and takes at most ``sample_rows`` distinct, untruncated texts and ``sample_bytes``
    per class. A dictionary pair is trained on each half of the sample and calibrated on the held-out half.
    Unless both classes are present, all texts get the same score.
    """
    sample = _sample_texts(
        docs, get_binary_labels(labels, label), sample_rows, sample_bytes
    )
    texts, classes, hashes, weights = (
        sample[name].to_numpy() for name in ("text", "label", "hash", "weight")
    )
    model = QualityModel([], [])
    folds = [hashes >> split & 1 == bit for split in range(_N_SPLITS) for bit in (0, 1)]
    for holdout in [fold for fold in folds if fold.any()] or folds[:1]:
        pair = _train_dictionaries(texts[~holdout], classes[~holdout], dictionary_bytes)
        model.dictionaries.append(pair)
        model.calibrations.append(
            fit_calibration(
                _compute_compression_features(texts[holdout], pair),
                classes[holdout],
                weights[holdout],
            )
        )
    return model


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``size_difference`` and a ``quality`` score from 0 to 1, computed from ``text`` without a shuffle.

    Existing columns with those names are replaced. Null text is scored as empty, with a size difference of 0.
    Identical texts get identical scores, long texts are not truncated, and empty input gives empty output.
    """
    return with_kernel_columns(
        docs, "text", model, "size_difference double, quality double", 4 << 20
    )


def _sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a stratified sample of ``(hash, label, text, weight)``. Weights restore the true class proportions."""
    labels = materialize(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_counts = dict(labels.groupBy("label").count().collect())
    class_samples = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        for label in (0, 1)
    )
    texts = join_labels(
        docs, F.broadcast(reduce(DataFrame.union, class_samples))
    ).distinct()
    texts = materialize(
        texts.select(
            F.xxhash64("text").alias("hash"), "label", F.col("text").cast("binary")
        ),
        "sample",
    )

    selected = {0: [], 1: []}
    remaining_bytes = {0: max_bytes, 1: max_bytes}
    for text_hash, label, size in sorted(
        texts.select("hash", "label", F.length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            selected[label].append(text_hash)
            remaining_bytes[label] -= size
    sample_fraction = sum(map(len, selected.values())) / max(
        sum(class_counts.values()), 1
    )
    rows = [
        (h, label, sample_fraction * class_counts[label] / len(hashes))
        for label, hashes in selected.items()
        for h in hashes
    ]
    weights = create_local_df(
        docs.sparkSession, rows, "hash long, label int, weight double"
    )
    sample = texts.join(F.broadcast(weights), ["hash", "label"]).toArrow()
    release(texts)
    release(labels)
    return sample.sort_by([("hash", "ascending"), ("label", "ascending")])


def _train_dictionaries(
    texts: np.ndarray, classes: np.ndarray, max_bytes: int
) -> tuple[bytes, bytes]:
    """Train (bad, good) dictionaries with the same target size, so class imbalance does not bias the score."""
    bad_texts, good_texts = (texts[classes == label].tolist() for label in (0, 1))
    size = int(
        min(sum(map(len, bad_texts)), sum(map(len, good_texts))) * _DICTIONARY_SHARE
    )
    size = min(max(size, _MIN_DICTIONARY_BYTES), max_bytes)
    return _train_dictionary(bad_texts, size), _train_dictionary(good_texts, size)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, texts, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data, so fall back to using the raw texts as the dictionary.
        return b"\n".join(texts)[:size]


def _compute_compression_features(
    texts: list[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's normalised size difference (positive for good text) and log compression ratio."""
    bad_sizes, good_sizes = (
        _compressed_sizes(texts, dictionary) for dictionary in dictionaries
    )
    raw_sizes = np.array([len(text) for text in texts], float)
    ratio = (np.minimum(bad_sizes, good_sizes) + _PRIOR_COMPRESSED) / (
        raw_sizes + _PRIOR_PLAIN
    )
    return np.column_stack(
        [(bad_sizes - good_sizes) / (bad_sizes + good_sizes), np.log(ratio)]
    )


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.array([len(compressor.compress(text)) for text in texts], float)

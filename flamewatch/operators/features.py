"""TF-IDF weighting of hashed term counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flamewatch.functions.vectors import SparseEntries
from flamewatch.operators.cleaning import NUM_FEATURES
from flamewatch.sources.storage import Folder, materialize

# Sentinel bucket appended to every comment, so that the total comment count is computed in the same pass.
_TOTAL_COUNT_BUCKET = -1

_ENTRIES_PER_SMALL_TASK = 2_000_000
# Per-row memory overhead, measured in vector entries. It applies even if the vector is empty.
_ENTRIES_PER_ROW = 12


@dataclass(frozen=True, eq=False)
class IdfWeights:
    """The document frequency of each hash bucket across ``n_comments`` comments.

    The weights match Spark's ``IDF``. Storing the underlying counts allows two instances to be added,
    so the weights can be updated incrementally without rescanning old comments.
    """

    n_comments: int
    doc_freq: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, num_features: int = NUM_FEATURES) -> IdfWeights:
        """Compute document frequencies from ``counts`` in one pass, collecting only one row per bucket."""
        buckets = F.array_append(
            SparseEntries.of("counts").indices, _TOTAL_COUNT_BUCKET
        )
        bucket_counts = (
            df.select(F.explode(buckets).alias("bucket"))
            .groupBy("bucket")
            .count()
            .toArrow()
        )
        totals = np.zeros(num_features + 1, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
        return cls(int(totals[_TOTAL_COUNT_BUCKET]), totals[:num_features])

    @classmethod
    def load(cls, folder: Folder) -> IdfWeights:
        """Load weights from the stored output of ``to_table``."""
        table = (
            folder.read("bucket int, n_comments bigint, doc_freq bigint")
            .toArrow()
            .sort_by("bucket")
        )
        return cls(table["n_comments"][0].as_py(), table["doc_freq"].to_numpy())

    def __add__(self, other: IdfWeights) -> IdfWeights:
        return IdfWeights(
            self.n_comments + other.n_comments, self.doc_freq + other.doc_freq
        )

    @property
    def num_features(self) -> int:
        """The number of hash buckets."""
        return len(self.doc_freq)

    @property
    def idf(self) -> np.ndarray:
        """The inverse document frequency of each bucket: 0 if it occurs in every comment, higher if it is rarer."""
        return np.log((self.n_comments + 1) / (self.doc_freq + 1))

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add a sparse ``features`` column by scaling ``counts`` by the IDF weights."""
        weights = Vectors.dense(self.idf)
        return ElementwiseProduct(
            inputCol="counts", outputCol="features", scalingVec=weights
        ).transform(df)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(bucket, n_comments, doc_freq, idf)`` for every bucket, including unused ones."""
        columns = {
            "bucket": np.arange(self.num_features, dtype=np.int32),
            "n_comments": np.full(self.num_features, self.n_comments, np.int64),
            "doc_freq": self.doc_freq,
            "idf": self.idf,
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)


def fit_tfidf(
    counts_df: DataFrame, num_features: int = NUM_FEATURES
) -> tuple[IdfWeights, DataFrame]:
    """Return fitted IDF weights and the rows with ``features``. Counts are materialized so text is cleaned only once."""
    materialized_df = materialize(counts_df, "counts")
    idf = IdfWeights.fit(materialized_df, num_features)
    return idf, idf.weigh(materialized_df)


def with_tfidf(counts_df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add TF-IDF ``features`` fitted on the input, and record its row and entry totals in the ``counts`` metadata."""
    idf, tfidf_df = fit_tfidf(counts_df, num_features)
    totals = {"n_rows": idf.n_comments, "n_entries": int(idf.doc_freq.sum())}
    return tfidf_df.withMetadata("counts", tfidf_df.schema["counts"].metadata | totals)


def repartition_by_entries(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` to bound the number of ``counts`` entries per task.

    Stored counts are so compact that one input split holds millions of comments. The direct output of
    ``with_tfidf`` already has its totals in the column metadata; other inputs need an extra pass to count them.
    """
    metadata = df.schema["counts"].metadata
    if "n_entries" in metadata:
        n_entries = metadata["n_entries"] + metadata["n_rows"] * _ENTRIES_PER_ROW
    else:
        n_entries = (
            df.agg(
                F.sum(F.size(SparseEntries.of("counts").values) + _ENTRIES_PER_ROW)
            ).first()[0]
            or 0
        )
    n_partitions = n_entries // _ENTRIES_PER_SMALL_TASK + 1
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if n_partitions == 1 else df.repartition(max(n_partitions, parallelism), key)
    )


def explode_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the vectors into long format: ``keys``, ``bucket``, ``tf`` and, if ``features`` exists, ``tfidf``."""
    counts = SparseEntries.of("counts")
    arrays = {"bucket": counts.indices, "tf": counts.values.cast("array<int>")}
    if "features" in df.columns:
        arrays["tfidf"] = SparseEntries.of("features").values
    return df.select(*keys, F.inline(F.arrays_zip(*arrays.values())).alias(*arrays))

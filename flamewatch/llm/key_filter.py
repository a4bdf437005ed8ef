"""A fixed-size Bloom filter that drops most unmatched rows before a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flamewatch.llm.arrays import mix64
from flamewatch.llm.frames import KernelSchema, broadcast_value

# A 16 MB filter. The false positive rate is about 1% at 10 million keys and 30% at 50 million.
_WORD_BITS = 21
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter over join keys. It has no false negatives; the false positive rate grows with the key count."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> KeyBloomFilter:
        """Build a filter from any number of keys, which must be non-null longs."""
        schema = KernelSchema(df.sparkSession, "word long, bits long")

        def compute_bitmasks(batches):
            for batch in batches:
                yield schema.batch(_locate_key_bits(batch[0].to_numpy()))

        bitmasks_df = df.select(key.alias("key")).mapInArrow(
            compute_bitmasks, schema.fields
        )
        nonzero_words = (
            bitmasks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(1 << _WORD_BITS, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the filter."""
        word_indices, bitmasks = _locate_key_bits(keys)
        return self.words.take(word_indices) & bitmasks == bitmasks

    def narrow(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key might be in the filter, without a shuffle."""
        return self.split(df, key)[0]

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        broadcast_filter = broadcast_value(df.sparkSession, self)

        def might_contain(keys):
            return pa.array(broadcast_filter.value.passes(keys.to_numpy()))

        # Mark the UDF nondeterministic so that Spark does not push the predicate to the other side of the join.
        might_contain_udf = F.arrow_udf(might_contain, "boolean").asNondeterministic()
        return df.filter(might_contain_udf(key)), df.filter(~might_contain_udf(key))


def _locate_key_bits(keys: np.ndarray) -> list[np.ndarray]:
    """Return each key's word index in the filter and its bitmask within that word."""
    hashes = mix64(keys)
    bitmasks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * probe & 63) for probe in range(_BITS_PER_KEY)]
    )
    return [(hashes >> 64 - _WORD_BITS).view(np.int64), bitmasks.view(np.int64)]

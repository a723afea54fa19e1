"""A size-bounded Bloom filter, built with Spark from any number of keys and probed with NumPy."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.limits import Limit
from cohortwise.llm.texts import mix64
from cohortwise.workspace import map_partitions

# Maximum size of a broadcast filter. Exceeding its capacity adds false positives but never false negatives.
FILTER_BYTES = Limit("spark.cohortwise.llm.filterBytes", 64 * 2**20)

# These give a false positive rate of about 1 in 500.
_KEYS_PER_WORD, _BITS_PER_KEY = 3, 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Each key sets a few bits in one 64-bit word, so a probe takes one memory read."""

    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame) -> "BloomFilter":
        """Build from a materialized DataFrame with one long column. Only the filter's words reach the driver."""
        size = max(
            1,
            min(
                keys_df.count() // _KEYS_PER_WORD,
                FILTER_BYTES.get(keys_df.sparkSession) // 8,
            ),
        )
        bitmasks_df = map_partitions(
            keys_df, partial(_hash_batches_to_bitmasks, size), "word int, bits long"
        )
        merged_bitmasks = bitmasks_df.groupBy("word").agg(F.bit_or("bits")).toArrow()
        words = np.zeros(size, np.int64)
        words[merged_bitmasks[0].to_numpy()] = merged_bitmasks[1].to_numpy()
        return cls(words)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        word_indices, bitmasks = _hash_to_bitmasks(values, len(self.words))
        return self.words[word_indices] & bitmasks == bitmasks

    def passes(self, spark: SparkSession, values: Column) -> Column:
        """Apply ``may_hold`` to a long column, which must not contain nulls."""
        broadcast_words = spark.sparkContext.broadcast(self.words)

        def probe(batch: pa.Array) -> pa.Array:
            return pa.array(
                BloomFilter(broadcast_words.value).may_hold(batch.to_numpy())
            )

        return F.arrow_udf(probe, "boolean")(values)


def _hash_to_bitmasks(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(values.view(np.uint64))
    bitmasks = np.uint64(0)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        bitmasks = bitmasks | np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64), bitmasks.view(
        np.int64
    )


def _hash_batches_to_bitmasks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, bitmasks = _hash_to_bitmasks(batch[0].to_numpy(), size)
        yield pa.record_batch({"word": word_indices.astype(np.int32), "bits": bitmasks})

"""Finds heavy-hitter candidates in a stream too large to count exactly, using mergeable Misra-Gries summaries.

A summary of ``capacity`` counters undercounts a key by at most mass / (capacity + 1), where mass is the total count,
regardless of merge order (Misra and Gries, 1982; Agarwal et al., 2012). Keys are hash-partitioned, and each partition's
capacity exceeds its own mass divided by the threshold, so every key that reaches the threshold keeps a counter.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.limits import Limit
from cohortwise.llm.tasks import release_memory
from cohortwise.llm.texts import run_start_mask

# Target number of counters in the summary of one hash partition. A task uses about 100 bytes per counter.
COUNTERS = Limit("spark.cohortwise.llm.counters", 2**21)

SUMMARY_SCHEMA = "partition long, mass long, size long, counters binary"

# Number of keys a task sorts at once, as a multiple of ``COUNTERS``.
_BUFFER_FACTOR = 2


class Summary(NamedTuple):
    """Counters for sorted 32-bit ``keys``. A key's true count exceeds its counter by at most ``error``."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    @classmethod
    def merge(cls, summaries: Sequence["Summary"], capacity: int) -> "Summary":
        """Sum the counters by key, then subtract the largest count outside the top ``capacity`` from all of them."""
        counters = np.concatenate(
            [
                summary.keys.astype(np.uint64) << 32 | summary.counts
                for summary in summaries
            ]
        )
        counters.sort()
        keys = (counters >> 32).astype(np.uint32)
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = (
            np.add.reduceat(counters & 2**32 - 1, run_starts)
            .clip(max=2**32 - 1)
            .astype(np.uint32)
        )
        cutoff = int(np.sort(counts)[-capacity - 1]) if len(counts) > capacity else 0
        return cls(
            keys[run_starts[counts > cutoff]],
            counts[counts > cutoff] - cutoff,
            sum(summary.error for summary in summaries) + cutoff,
        )

    def pack(self) -> bytes:
        """Serialize delta-encoded keys and their counts, byte-shuffled and compressed to under two bytes per counter."""
        values = np.concatenate(
            [np.diff(self.keys, prepend=np.uint32(0)), self.counts]
        ).astype("<u4")
        return pa.compress(
            values.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
        )

    @classmethod
    def unpack(cls, packed: pa.Buffer, size: int) -> "Summary":
        byte_planes = np.frombuffer(
            pa.decompress(packed, 8 * size, "zstd"), np.uint8
        ).reshape(4, -1)
        key_deltas, counts = np.stack(byte_planes, axis=1).view("<u4").reshape(2, size)
        return cls(np.cumsum(key_deltas, dtype=np.uint32), counts)


@dataclass(frozen=True)
class FrequentKeys:
    """Finds candidates for the hashes that occur at least ``threshold`` times.

    Each hash is reduced to a slot: its partition in the high 32 bits, and a key of ``key_bits`` in the low 32 bits.
    Hashes that collide in a slot share a count, which can cause false positives but never false negatives.
    """

    threshold: int
    partitions: int
    key_bits: int
    backlog: int

    @classmethod
    def planned(
        cls, spark: SparkSession, threshold: int, expected_mass: int
    ) -> "FrequentKeys":
        """Size the search for ``expected_mass``.

        A poor estimate only costs time or memory, because capacities are derived from the observed mass.
        """
        target_counters = COUNTERS.get(spark)
        num_partitions = max(
            -(-expected_mass // (threshold * target_counters)),
            2 * spark.sparkContext.defaultParallelism,
        )
        return cls(
            threshold,
            num_partitions,
            min(32, (expected_mass // num_partitions).bit_length() + 1),
            _BUFFER_FACTOR * target_counters,
        )

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.partitions) & np.uint64(
            2**64 - 2**32
        ) | hashes & 2**self.key_bits - 1

    def summarize(self, slot_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Buffer slots within a task, and yield one zero-error ``SUMMARY_SCHEMA`` row per partition on each flush."""
        buffer, buffered_count = [], 0
        for slots in slot_batches:
            buffer.append(slots)
            if (buffered_count := buffered_count + len(slots)) >= self.backlog:
                yield self._summaries(np.concatenate(buffer))
                buffer, buffered_count = [], 0
        if buffered_count:
            yield self._summaries(np.concatenate(buffer))

    def _summaries(self, slots: np.ndarray) -> pa.RecordBatch:
        slots.sort()
        run_starts = np.flatnonzero(run_start_mask(slots))
        # Cap counts at the threshold: the excess is irrelevant, and a hot key would inflate its partition's mass.
        counts = (
            np.diff(run_starts, append=len(slots))
            .clip(max=self.threshold)
            .astype(np.uint32)
        )
        keys = slots[run_starts].astype(np.uint32)
        partitions = slots[run_starts] >> 32
        bounds = np.append(np.flatnonzero(run_start_mask(partitions)), len(keys))
        columns = {
            "partition": partitions[bounds[:-1]].astype(np.int64),
            "mass": np.add.reduceat(counts, bounds[:-1], dtype=np.int64),
            "size": np.diff(bounds),
            "counters": [
                Summary(keys[start:end], counts[start:end]).pack()
                for start, end in pairwise(bounds)
            ],
        }
        return pa.record_batch(columns)

    def survivors(self, summaries: DataFrame) -> DataFrame:
        """Merge each partition's ``SUMMARY_SCHEMA`` rows incrementally, and return every ``slot`` that may be frequent."""

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_count = [], 0
            for batch in batches:
                partition, capacity = (
                    batch[name][0].as_py() for name in ("partition", "capacity")
                )
                for size, counters in zip(batch["size"].to_pylist(), batch["counters"]):
                    buffer.append(Summary.unpack(counters.as_buffer(), size))
                    if (buffered_count := buffered_count + size) > max(
                        capacity, self.backlog // _BUFFER_FACTOR
                    ):
                        buffer = [Summary.merge(buffer, capacity)]
                        buffered_count = 0
            keys, counts, error = Summary.merge(buffer, capacity)
            release_memory()
            yield pa.record_batch(
                {
                    "slot": partition << 32
                    | keys[counts >= self.threshold - error].astype(np.int64)
                }
            )

        partition_mass = F.sum("mass").over(Window.partitionBy("partition"))
        with_capacity = summaries.withColumn("mass", partition_mass).withColumn(
            "capacity", F.expr(f"mass div {self.threshold} + 1")
        )
        return with_capacity.groupBy("partition").applyInArrow(
            merge_partition, "slot long"
        )

"""Partition benchmark items into blocks that are small enough to broadcast."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.limits import Limit
from cohortwise.llm.tasks import ROW_BYTES, text_bytes
from cohortwise.workspace import materialize

# Target size of one benchmark block, in bytes.
BENCHMARK_BYTES = Limit("spark.cohortwise.llm.benchmarkBytes", 8 * 2**20)


class BenchmarkBlocks:
    """Distinct (``item_id``, ``text``) rows, hash-partitioned into as many blocks as their total size requires.

    Rows with null text are dropped. There is always at least one block, and blocks are collected lazily.
    """

    def __init__(self, benchmark: DataFrame):
        items = (
            benchmark.select("item_id", text_bytes())
            .toDF("item_id", "text")
            .where("text IS NOT NULL")
            .distinct()
        )
        row_bytes = (
            F.length("text")
            + F.nvl(F.octet_length(F.col("item_id").cast("string")), F.lit(0))
            + ROW_BYTES
        )
        self._items = materialize(items)
        total_bytes = self._items.agg(F.sum(row_bytes)).first()[0] or 1
        self._count = -(-total_bytes // BENCHMARK_BYTES.get(benchmark.sparkSession))

    def __len__(self) -> int:
        return self._count

    def __iter__(self) -> Iterator[pa.Table]:
        block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(self._count))
        return (
            self._items.where(block_col == block_id).toArrow()
            for block_id in range(self._count)
        )

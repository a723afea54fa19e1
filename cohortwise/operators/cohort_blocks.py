"""Pack the rows of many cohorts into cached blocks, so that only small tables are shuffled to their partitions.

Blocks are processed in bundles with roughly the workload of one full block, which amortizes the Python UDF
call overhead across small cohorts.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.functions.sql import extend, aliased_columns
from cohortwise.functions.vectors import FeatureBlock
from cohortwise.limits import BLOCK_ROWS
from cohortwise.operators.groups import lookup_join
from cohortwise.operators.passes import BLOCKS_PER_TASK
from cohortwise.workspace import cached, materialize

# The block key and its cohort's block count. Every table sent to blocks must have ``cohort`` and ``parts``.
BLOCK = ["cohort", "part", "parts"]
# Rows that were sent to blocks can be grouped by these columns without a shuffle.
PLACE = ["bundle", *BLOCK]
# Maximum partial results merged per key in one group. Cohorts with more blocks use tree aggregation.
FAN_IN = 32

# Up to this many partial results are replicated directly to every block of their cohort, saving a shuffle.
_DIRECT_PARTS = 4
# Fixed cost of processing a block, expressed as an equivalent number of rows.
_BLOCK_OVERHEAD = 1_000

Kernel = Callable[[FeatureBlock, pa.RecordBatch], pa.Table | Mapping[str, Any]]


def collect_cohort_features(shapes: DataFrame, features: DataFrame) -> DataFrame:
    """Add each cohort's block count (``parts``) and ``features`` list: numeric first, then sorted categories.

    The list is collected into a single array, so the cohorts in ``shapes`` must be known to have few features.
    """
    cohort_features = lookup_join(
        features,
        shapes.select("cohort"),
        ["cohort"],
        "hash(source, category)",
        "left_semi",
    )
    feature_lists = cohort_features.groupBy("cohort").agg(
        *aliased_columns(
            features="sort_array(collect_list(struct(is_text, source, category)))"
        )
    )
    joined = extend(
        shapes.join(feature_lists, "cohort", "left"),
        features="coalesce(features, array())",
    )
    return materialize(
        extend(joined, parts=f"int(ceil(size / {BLOCK_ROWS.get(shapes.sparkSession)}))")
    )


def pack_blocks(vectors: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Partition each cohort's rows by key into materialized blocks that share its ``collect_cohort_features`` list."""

    def pack_block(rows: pa.Table, cohort: pa.Table) -> pa.Table:
        features = [
            (feature["source"], feature["category"])
            for feature in cohort["features"][0].as_py()
        ]
        serialized = (
            [FeatureBlock.of(rows.sort_by("key")).over(features).to_bytes()]
            if len(rows)
            else []
        )
        return rows.select([*BLOCK, "size"])[:1].append_column(
            "block", pa.array(serialized, pa.binary())
        )

    partitioned = extend(
        vectors, parts=f"int(ceil(size / {BLOCK_ROWS.get(vectors.sparkSession)}))"
    )
    partitioned = extend(partitioned, part="int(pmod(key, parts))").select(
        *BLOCK, "size", "key", "weight", "numbers", "texts"
    )
    cogrouped = _group_renamed_copy(partitioned, *BLOCK).cogroup(
        _group_renamed_copy(_replicate_per_part(cohorts), *BLOCK)
    )
    return materialize(
        cogrouped.applyInArrow(
            pack_block, "cohort string, part int, parts int, size bigint, block binary"
        )
    )


def vector_sum_expr(column: str, depth: int = 1) -> str:
    """Return a SQL aggregate that sums a few arrays, nested ``depth`` levels, element-wise in deterministic order."""
    return _elementwise_agg_expr(column, depth, "left0 + right0")


def vector_max_expr(column: str) -> str:
    """Return a SQL aggregate for the element-wise maximum of a few arrays."""
    return _elementwise_agg_expr(column, 1, "greatest(left0, right0)")


def _elementwise_agg_expr(column: str, depth: int, element_expr: str) -> str:
    merge_lambda = f"(left0, right0) -> {element_expr}"
    for level in range(1, depth + 1):
        merge_lambda = f"(left{level}, right{level}) -> zip_with(left{level}, right{level}, {merge_lambda})"
    arrays = f"sort_array(collect_list({column}))"
    return f"aggregate(slice({arrays}, 2, {2**30}), {arrays}[0], {merge_lambda})"


@dataclass(frozen=True)
class CohortBlocks:
    """Cached ``blocks`` in ``bundles``, balanced across ``tasks``. Small cohorts share a bundle; large ones span many."""

    blocks: DataFrame
    count: int
    bundles: int
    tasks: int
    most_parts: int

    @classmethod
    @contextmanager
    def holding(cls, packed_blocks: DataFrame) -> Iterator[CohortBlocks]:
        spark = packed_blocks.sparkSession
        workload_expr = f"sum(size / parts + {_BLOCK_OVERHEAD}) / {BLOCK_ROWS.get(spark) + _BLOCK_OVERHEAD}"
        num_blocks, min_bundles, max_parts = packed_blocks.selectExpr(
            "count(*)", f"nvl(ceil({workload_expr}), 1)", "nvl(max(parts), 1)"
        ).first()
        num_tasks = max(
            math.ceil(min_bundles / BLOCKS_PER_TASK),
            min(num_blocks, spark.sparkContext.defaultParallelism),
        )
        num_bundles = num_tasks * math.ceil(min_bundles / num_tasks)
        with cached(
            _assign_bundles(packed_blocks, num_bundles, num_tasks).sortWithinPartitions(
                "bundle"
            )
        ) as blocks:
            # Spark only uses a cache's partitioning once the cache is materialized.
            blocks.count()
            yield cls(blocks, num_blocks, num_bundles, num_tasks, max_parts)

    def send(self, table: DataFrame) -> DataFrame:
        """Replicate each row for every block of its cohort, co-partitioned with that block."""
        return _assign_bundles(_replicate_per_part(table), self.bundles, self.tasks)

    def visit(
        self, replicated: DataFrame, kernel: Kernel, fields: str, order: Sequence[str]
    ) -> DataFrame:
        """Apply ``kernel`` to each block and its ``replicated`` rows, sorted by ``order``. ``fields`` is its output DDL."""
        spark_schema = StructType.fromDDL(
            f"cohort string, part int, parts int, {fields}"
        )
        arrow_schema, sort_keys = to_arrow_schema(spark_schema), [
            (name, "ascending") for name in ("cohort", "part", *order)
        ]
        pickled_kernel, loaded_kernel = _serialize_kernel(kernel), None

        def process_bundle(bundle: pa.Table, rows: pa.Table) -> pa.Table:
            nonlocal loaded_kernel
            if not len(rows):
                return arrow_schema.empty_table()
            loaded_kernel, blocks_by_key = loaded_kernel or pickle.loads(
                pickled_kernel
            ), dict(zip(_iter_block_keys(bundle), bundle["block"]))
            (remaining,), outputs, key_indices = (
                rows.sort_by(sort_keys).combine_chunks().to_batches(),
                [],
                [],
            )
            block_keys = remaining.select(BLOCK)
            for block_key, group in groupby(_iter_block_keys(remaining)):
                num_rows = len(list(group))
                outputs.append(
                    pa.table(
                        loaded_kernel(
                            blocks_by_key[block_key].as_buffer(), remaining[:num_rows]
                        )
                    )
                )
                key_indices.append(
                    np.full(len(outputs[-1]), len(block_keys) - len(remaining))
                )
                remaining = remaining[num_rows:]
            results = (
                pa.concat_tables(outputs)
                .select(arrow_schema.names[len(BLOCK) :])
                .combine_chunks()
            )
            return pa.table(
                [
                    *block_keys.take(np.concatenate(key_indices)).columns,
                    *results.columns,
                ],
                schema=arrow_schema,
            )

        return (
            _group_renamed_copy(self.blocks, "bundle")
            .cogroup(_group_renamed_copy(replicated, "bundle"))
            .applyInArrow(process_bundle, spark_schema)
        )

    def total(
        self, partials: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Aggregate per-block partial results by cohort and ``keys``, and ``send`` the totals back to the blocks.

        Each aggregate must be associative and have the same name as its input column.
        """
        num_parts = self.most_parts
        while num_parts > _DIRECT_PARTS:
            num_parts = math.ceil(num_parts / FAN_IN)
            partials = (
                extend(partials, part=f"part div {FAN_IN}")
                .groupBy(*BLOCK, *keys)
                .agg(*aliased_columns(**aggregates))
            )
        return (
            self.send(partials)
            .groupBy(*PLACE, *keys)
            .agg(*aliased_columns(**aggregates))
        )


@lru_cache(maxsize=4)
def _serialize_kernel(kernel: Kernel) -> bytes:
    """Pickle the kernel. Cached because code ships to tasks by value and would be re-pickled every iteration."""
    return cloudpickle.dumps(
        lambda block_bytes, batch: kernel(FeatureBlock.from_bytes(block_bytes), batch)
    )


def _replicate_per_part(table: DataFrame) -> DataFrame:
    return table.drop("part").selectExpr("*", "explode(sequence(0, parts - 1)) AS part")


def _assign_bundles(table: DataFrame, num_bundles: int, num_tasks: int) -> DataFrame:
    """Assign a cohort's blocks to consecutive bundles, and those bundles to consecutive partitions."""
    bundled = extend(
        table, bundle=f"int(pmod(bigint(hash(cohort)) + part, {num_bundles}))"
    )
    return bundled.repartitionById(num_tasks, F.col("bundle"))


def _iter_block_keys(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[str, int]]:
    return zip(
        *(
            rows[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("cohort", "part")
        )
    )


def _group_renamed_copy(frame: DataFrame, *keys: str) -> GroupedData:
    """Group a re-aliased copy to avoid ambiguous column references with DataFrames derived from the original."""
    return frame.toDF(*frame.columns).groupBy(*keys)

"""Iterative passes over the feature vectors of a few cohorts of any size and width, with all cohorts sharing each pass.

Each pass evaluates every block of rows against its cohort's centroids, then merges the per-block summaries
to determine the next step. The centroids are broadcast if their size, estimated from the numbers of common and
rare features, is small enough. Otherwise they stay in a table of (cohort, id, source, category, value), and each
block is joined with the cells for the features it contains.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.functions.centres import Centroids, PassSummary
from cohortwise.functions.sql import extend, aliased_columns
from cohortwise.functions.sums import CELL_SCHEMA, RARE_CATEGORY_ROWS, FeatureSums
from cohortwise.functions.vectors import FeatureBlock
from cohortwise.limits import BLOCK_ROWS, CENTROID_BYTES
from cohortwise.operators.groups import lookup_join
from cohortwise.shipping import ClosureSerializer, unpack
from cohortwise.workspace import (
    cached,
    map_partitions,
    materialize,
    materialize_without_stats,
)

# Maximum number of partial summaries merged at once (fewer if they are large); more use a tree aggregation.
DIRECT_PARTIALS = 32
BLOCKS_PER_TASK = 32

# Memory budget for the summaries merged at once, as a multiple of ``CENTROID_BYTES``.
_REPORT_ALLOWANCE = 3
# To use all cores, a small cohort is split into blocks as small as this fraction of ``BLOCK_ROWS``.
_SMALLEST_BLOCK = 0.1
# Map-side packing buffers one partial block per cohort in each task, up to this limit.
_OPEN_BLOCKS = 8
_IDS_PER_PASS = 2**32
# Per-centroid memory overhead on top of its features, in the same 8-byte units.
_CENTRE_OVERHEAD = 64
_BLOCKS = "cohort string, part bigint, size bigint, width bigint, block binary"
_PACKED = ["cohort", "size", "width", "key", "weight", "numbers", "texts"]
_CELLS = "cells array<struct<id: bigint, source: int, category: string, value: double>>"
_OUTCOMES = f"cohort string, facts string, k int, {_CELLS}"
_REPORTS = "cohort string, part bigint, report binary"
_STATES = "cohort string, step binary, needs array<bigint>, facts string, scales array<double>"
_FEATURE = ["cohort", "source", "category"]


class FitResult(NamedTuple):
    """A cohort's final centroids and JSON-serializable fit metadata."""

    centres: Centroids
    facts: Any = None

    @property
    def needs(self) -> np.ndarray:
        return self.centres.ids


class PassStep(Protocol):
    """The computation that one pass performs for one cohort."""

    @property
    def needs(self) -> np.ndarray:
        """The ids of the stored sums that this or a later step reads."""

    def visit(self, block: FeatureBlock, sums: FeatureSums) -> PassSummary: ...

    def advance(
        self, report: PassSummary, new_centroids: Centroids
    ) -> PassStep | FitResult:
        """Return the next step given the merged summary of all blocks. ``new_centroids`` references its sums."""


# Builds a cohort's first step from its row count and feature count.
StepFactory = Callable[[int, int], PassStep]


class FittedTables(NamedTuple):
    """Centroid rows of (cohort, cluster, source, category, value), and one (cohort, k, facts) row per cohort.

    Zero values are omitted, but every cluster has a placeholder row with source -1 so that it is always present.
    """

    centres: DataFrame
    facts: DataFrame

    def only(self) -> tuple[int, Any]:
        """Return the centroid count and fit metadata of a single-cohort result."""
        row = self.facts.first()
        return row.k, json.loads(row.facts)


@dataclass(frozen=True)
class CohortVectors:
    """Prepared ``vectors`` (cohort, key, weight, numbers, texts, size, width), and each cohort's ``shapes``."""

    vectors: DataFrame
    shapes: DataFrame

    def run(
        self,
        step_factory: StepFactory,
        max_centroids: int,
        initial_centroids: DataFrame | None = None,
    ) -> FittedTables:
        """Run passes until every cohort is fitted. ``initial_centroids`` seed the sums, with cluster numbers as ids."""
        spark = self.vectors.sparkSession
        cores = spark.sparkContext.defaultParallelism
        max_bytes = CENTROID_BYTES.get(spark)
        full_blocks_expr = f"greatest(size, width) / {BLOCK_ROWS.get(spark)}"
        parts_expr = f"greatest(ceil({full_blocks_expr}), least(floor({full_blocks_expr} / {_SMALLEST_BLOCK}), {cores}))"
        totals = aliased_columns(
            cohorts="count(*)", blocks=f"sum({parts_expr})", features="sum(width)"
        )
        num_cohorts, num_blocks, num_features = (
            value or 0 for value in self.shapes.agg(*totals).first()
        )
        model_bytes = (
            8 * max_centroids * (num_features + num_cohorts * _CENTRE_OVERHEAD)
        )
        if initial_centroids is not None:
            initial_centroids = initial_centroids.selectExpr(
                "cohort", "bigint(cluster) AS id", "source", "category", "value"
            )
        elif model_bytes * DIRECT_PARTIALS > max_bytes * _REPORT_ALLOWANCE:
            model_bytes -= 7 * max_centroids * self._rare_categories()

        num_tasks = min(
            num_blocks, max(cores, num_blocks // BLOCKS_PER_TASK // cores * cores)
        )
        if (
            model_bytes <= max_bytes
            and num_cohorts <= _OPEN_BLOCKS
            and num_blocks > num_cohorts * cores
        ):
            packed = _pack_blocks_in_scan_order(self.vectors, num_tasks)
        else:
            packed = _pack_blocks_by_key(
                extend(self.vectors, parts=parts_expr), num_tasks
            )
        with cached(packed) as blocks:
            if model_bytes > max_bytes:
                return _run_joined(blocks, num_blocks, step_factory, initial_centroids)
            initial_sums = (
                {}
                if initial_centroids is None
                else _split_sums_by_cohort(initial_centroids.toArrow())
            )
            fan_in = min(max_bytes * _REPORT_ALLOWANCE // model_bytes, DIRECT_PARTIALS)
            return _run_broadcast(blocks, step_factory, initial_sums, fan_in)

    def _rare_categories(self) -> int:
        """Count the features guaranteed to take one byte per centroid instead of eight."""
        cells = self.vectors.selectExpr(
            "cohort", "weight", "posexplode(texts) AS (source, category)"
        ).dropna()
        is_rare = f"count(*) <= {RARE_CATEGORY_ROWS} AND every(weight = 1)"
        return (
            cells.groupBy(*_FEATURE)
            .agg(*aliased_columns(is_rare=is_rare))
            .where("is_rare")
            .count()
        )


def _split_sums_by_cohort(cells: pa.Table) -> dict[str, FeatureSums]:
    cohorts = cells["cohort"].to_numpy()
    return {
        cohort: FeatureSums.of_cells(cells.filter(cohorts == cohort))
        for cohort in set(cohorts)
    }


def _pack_blocks_by_key(vectors: DataFrame, num_tasks: int) -> DataFrame:
    """Partition each cohort's rows by key into serialized blocks, materialized for all passes and task retries."""

    def pack_block(rows: pa.Table) -> pa.Table:
        block = FeatureBlock.of(rows.sort_by("key")).to_bytes()
        return rows.select(["cohort", "part", "size", "width"])[:1].append_column(
            "block", [[block]]
        )

    bucketed = vectors.selectExpr(*_PACKED, "pmod(key, parts) AS part")
    bucketed = extend(bucketed, task=f"int(pmod(hash(cohort) + part, {num_tasks}))")
    # Set the partition count explicitly: Spark sizes partitions by bytes, and these are expensive to process per byte.
    groups = bucketed.repartitionById(num_tasks, F.col("task")).groupBy(
        "task", "cohort", "part"
    )
    return materialize(groups.applyInArrow(pack_block, _BLOCKS))


def _pack_blocks_in_scan_order(vectors: DataFrame, num_tasks: int) -> DataFrame:
    """Pack rows in scan order and shuffle only the blocks. Replaces ``_pack_blocks_by_key`` for a few large cohorts."""
    block_rows = BLOCK_ROWS.get(vectors.sparkSession)

    def chunk_by_cohort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffers = {}
        for batch in batches:
            for cohort in (batch_cohorts := batch["cohort"].unique().to_pylist()):
                cohort_batch = (
                    batch
                    if len(batch_cohorts) == 1
                    else batch.filter(pc.equal(batch["cohort"], cohort))
                )
                rows = pa.Table.from_batches([*buffers.pop(cohort, []), cohort_batch])
                while len(rows) >= block_rows:
                    yield rows[:block_rows]
                    rows = rows[block_rows:]
                if len(rows):
                    buffers[cohort] = rows.to_batches()
        yield from map(pa.Table.from_batches, buffers.values())

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in enumerate(
            chunk_by_cohort(batches), start=TaskContext.get().partitionId() << 32
        ):
            metadata = rows.select(["cohort", "size", "width"])[:1].add_column(
                1, "part", [[part]]
            )
            yield from metadata.append_column(
                "block", [[FeatureBlock.of(rows).to_bytes()]]
            ).to_batches()

    packed = map_partitions(vectors.select(*_PACKED), pack_partition, _BLOCKS)
    # Input partitions distribute their blocks to tasks round-robin, starting at evenly spaced offsets.
    offset_expr = f"shiftright(part, 32) * {num_tasks} div {max(vectors.rdd.getNumPartitions(), 1)}"
    repartitioned = packed.repartitionById(
        num_tasks, F.expr(f"int(({offset_expr} + part % {2**32}) % {num_tasks})")
    )
    return materialize(repartitioned.sortWithinPartitions("cohort", "part"))


def _process_blocks(
    step: PassStep, sums: FeatureSums, blocks: Iterable[bytes]
) -> PassSummary:
    return PassSummary.merged(
        step.visit(section, sums)
        for block in blocks
        for section in FeatureBlock.from_bytes(block).sections()
    )


def _advance_step(
    step: PassStep, sums: FeatureSums, report: PassSummary, number: int
) -> tuple[PassStep | FitResult, FeatureSums]:
    """Finish pass ``number``: assign new ids to its sums, and return the next step with the sums it still needs."""
    new_sums = replace(report.sums, ids=report.sums.ids + number * _IDS_PER_PASS)
    step = step.advance(
        report,
        Centroids(new_sums.ids, np.ones(len(new_sums.ids)), new_sums.squared_norms()),
    )
    required_ids = np.unique(step.needs[step.needs >= 0])
    return step, FeatureSums.total(
        [part for part in (sums, new_sums) if np.isin(part.ids, required_ids).any()],
        required_ids,
    )


def _to_list_array(cells: pa.Table) -> pa.Array:
    """Pack all cells into a single-row Arrow list array."""
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in cells.columns], fields=list(CELL_SCHEMA)
    )
    return pa.ListArray.from_arrays([0, len(cells)], entries)


def _build_result_row(cohort: str, outcome: FitResult, sums: FeatureSums) -> pa.Table:
    centroids = outcome.centres
    values = sums.at(centroids.ids, sums.features) * centroids.scales[:, None]
    means = FeatureSums.of_matrix(np.arange(len(centroids)), sums.features, values)
    columns = [
        [cohort],
        [json.dumps(outcome.facts)],
        pa.array([len(centroids)], pa.int32()),
        _to_list_array(means.cells()),
    ]
    return pa.table(columns, names=["cohort", "facts", "k", "cells"])


def _build_fitted_tables(
    facts: DataFrame, cells: DataFrame | None = None
) -> FittedTables:
    cells = facts.selectExpr("cohort", "inline(cells)") if cells is None else cells
    placeholders = facts.selectExpr(
        "cohort", "explode(sequence(0, k - 1))", "-1", "NULL", "0D"
    )
    centroids = cells.selectExpr(
        "cohort", "int(id) AS cluster", "source", "category", "value"
    ).union(placeholders)
    return FittedTables(centroids, facts.select("cohort", "k", "facts"))


def _serialize_report(report: PassSummary) -> bytes:
    return pickle.dumps(tuple(report._replace(sums=report.sums.sparse())))


def _merged(serialized: Iterable[bytes]) -> PassSummary:
    reports = (
        PassSummary(totals, FeatureSums.of_sparse(sums), *rest)
        for totals, sums, *rest in map(pickle.loads, serialized)
    )
    return PassSummary.merged(reports)


def _merge_reports(
    reports: DataFrame, parts: int, fan_in: int, max_reports: int
) -> DataFrame:
    """Tree-aggregate the summaries of parts numbered below ``parts`` to at most ``max_reports`` per cohort."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged = _serialize_report(_merged(group.sort_by("part")["report"].to_pylist()))
        return group.select(["cohort", "part"])[:1].append_column("report", [[merged]])

    while parts > max_reports:
        parts = math.ceil(parts / fan_in)
        reports = (
            extend(reports, part=f"part div {fan_in}")
            .groupBy("cohort", "part")
            .applyInArrow(merge_group, _REPORTS)
        )
    return reports


def _process_cohort_batches(
    current: dict[str, tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (cohort, partition_id), cohort_rows in groupby(rows, itemgetter(0, 1)):
        if cohort in current:
            step, sparse_sums = current[cohort]
            report = _process_blocks(
                step,
                FeatureSums.of_sparse(sparse_sums),
                map(itemgetter(2), cohort_rows),
            )
            yield pa.record_batch(
                {
                    "cohort": [cohort],
                    "part": [partition_id],
                    "report": [_serialize_report(report)],
                }
            )


def _run_broadcast(
    blocks: DataFrame,
    step_factory: StepFactory,
    initial_sums: dict[str, FeatureSums],
    fan_in: int,
) -> FittedTables:
    spark = blocks.sparkSession
    num_tasks = blocks.rdd.getNumPartitions()
    shapes = blocks.select("cohort", "size", "width").distinct().collect()
    states = {
        cohort: (
            step_factory(size, width),
            initial_sums.get(cohort, FeatureSums.zeros()),
        )
        for cohort, size, width in shapes
    }
    packed = blocks.selectExpr("cohort", "spark_partition_id()", "block")
    schema = StructType.fromDDL(_REPORTS)
    serializer = ClosureSerializer(step_factory, _process_cohort_batches)
    results = []
    for pass_number in count(1):
        sparse_states = {
            cohort: (step, sums.sparse()) for cohort, (step, sums) in states.items()
        }
        broadcast_func = spark.sparkContext.broadcast(
            serializer.pack(partial(_process_cohort_batches, sparse_states))
        )
        partials = map_partitions(
            packed, lambda batches: unpack(broadcast_func.value)(batches), schema
        )
        reports_by_cohort = {cohort: [] for cohort in states}
        for row in _merge_reports(partials, num_tasks, fan_in, fan_in).collect():
            reports_by_cohort[row.cohort].append(row.report)
        broadcast_func.destroy()
        for cohort, reports in reports_by_cohort.items():
            states[cohort] = _advance_step(
                *states[cohort], _merged(reports), pass_number
            )
            if isinstance(states[cohort][0], FitResult):
                results.append(_build_result_row(cohort, *states.pop(cohort)))
        if not states:
            return _build_fitted_tables(
                spark.createDataFrame(pa.concat_tables(results))
            )


def _build_state_row(cohort: str, step: PassStep | FitResult) -> pa.RecordBatch:
    done = isinstance(step, FitResult)
    columns = {
        "cohort": [cohort],
        "step": pa.array([None if done else cloudpickle.dumps(step)], pa.binary()),
        "needs": pa.array([step.needs], pa.list_(pa.int64())),
        "facts": pa.array([json.dumps(step.facts) if done else None], pa.string()),
        "scales": pa.array(
            [step.centres.scales if done else None], pa.list_(pa.float64())
        ),
    }
    return pa.record_batch(columns)


def _map_rows_and_materialize(
    frame: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Call ``func`` on each row (a whole block or cohort), passing columns by keyword, and materialize the result."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(**row) for batch in batches for row in batch.to_pylist())

    return materialize(map_partitions(frame, map_batches, schema))


def _run_joined(
    blocks: DataFrame, parts: int, step_factory: StepFactory, cells: DataFrame | None
) -> FittedTables:
    def extract_block_features(cohort: str, part: int, block: bytes) -> pa.RecordBatch:
        features = FeatureBlock.from_bytes(block).features
        indicators = FeatureSums.of_matrix(
            np.zeros(1, np.int64), features, np.ones((1, len(features)))
        )
        return pa.record_batch(
            {
                "cohort": [cohort],
                "part": [part],
                "cells": _to_list_array(indicators.cells()),
            }
        )

    def process_block(block_table: pa.Table, centroid_cells: pa.Table) -> pa.Table:
        (row,) = block_table.to_pylist()
        report = _process_blocks(
            cloudpickle.loads(row["step"]),
            FeatureSums.of_cells(centroid_cells),
            [row["block"]],
        )
        ids = report.sums.ids + pass_number * _IDS_PER_PASS
        report_without_sums = _serialize_report(
            report._replace(sums=FeatureSums.zeros(ids))
        )
        sum_cells = _to_list_array(replace(report.sums, ids=ids).cells())
        return (
            block_table.select(["cohort", "part"])
            .append_column("report", [[report_without_sums]])
            .append_column("cells", sum_cells)
        )

    def advance_cohort(
        cohort: str, step: bytes, report: bytes, norms: list | None
    ) -> pa.RecordBatch:
        summary = _merged([report])
        norms_by_id = dict(norms or [])
        ids = summary.sums.ids
        new_centroids = Centroids(
            ids,
            np.ones(len(ids)),
            np.array([norms_by_id.get(sum_id, 0.0) for sum_id in ids]),
        )
        return _build_state_row(
            cohort, cloudpickle.loads(step).advance(summary, new_centroids)
        )

    block_features = _map_rows_and_materialize(
        blocks.select("cohort", "part", "block"),
        extract_block_features,
        f"cohort string, part bigint, {_CELLS}",
    )
    block_features = block_features.selectExpr("cohort", "part", "inline(cells)")
    cells = block_features.drop("part").limit(0) if cells is None else cells
    shapes = blocks.select("cohort", "size", "width").distinct()
    states = _map_rows_and_materialize(
        shapes,
        lambda cohort, size, width: _build_state_row(cohort, step_factory(size, width)),
        _STATES,
    )
    for pass_number in count(1):
        active_steps = states.where("step IS NOT NULL").select("cohort", "step")
        if active_steps.isEmpty():
            break
        grouped_blocks = lookup_join(
            blocks, active_steps, ["cohort"], "part", "inner"
        ).groupBy("cohort", "part")
        active_cells = materialize(
            lookup_join(
                cells,
                active_steps.select("cohort"),
                ["cohort"],
                "hash(id, category)",
                "left_semi",
            )
        )
        grouped_cells = lookup_join(
            block_features.drop("id", "value"), active_cells, _FEATURE, "part", "inner"
        ).groupBy("cohort", "part")
        partials = materialize(
            grouped_blocks.cogroup(grouped_cells).applyInArrow(
                process_block, f"{_REPORTS}, {_CELLS}"
            )
        )
        new_cells = (
            partials.selectExpr("cohort", "inline(cells)")
            .groupBy(*_FEATURE, "id")
            .agg(*aliased_columns(value="sum(value)"))
        )
        new_cells = materialize(new_cells)
        norms = (
            new_cells.groupBy("cohort", "id")
            .agg(*aliased_columns(norm="sum(value * value)"))
            .groupBy("cohort")
        )
        norms = norms.agg(
            *aliased_columns(norms="map_from_entries(collect_list(struct(id, norm)))")
        )
        reports = _merge_reports(
            partials.drop("cells"), parts, DIRECT_PARTIALS, 1
        ).drop("part")
        next_states = _map_rows_and_materialize(
            active_steps.join(reports, "cohort").join(norms, "cohort", "left"),
            advance_cohort,
            _STATES,
        )
        states = materialize_without_stats(
            states.where("step IS NULL").union(next_states).hint("rebalance")
        )
        required_ids = states.selectExpr("cohort", "explode(needs) AS id")
        required_cells = lookup_join(
            cells.unionByName(new_cells),
            required_ids,
            ["cohort", "id"],
            "hash(source, category)",
            "left_semi",
        )
        cells = materialize_without_stats(required_cells.hint("rebalance"))

    final_centroids = states.selectExpr(
        "cohort", "scales", "posexplode(needs) AS (cluster, id)"
    )
    final_centroids = final_centroids.selectExpr(
        "cohort", "id", "cluster", "scales[cluster] AS scale"
    )
    final_cells = lookup_join(
        cells, final_centroids, ["cohort", "id"], "hash(source, category)", "inner"
    )
    return _build_fitted_tables(
        extend(states, k="size(needs)"),
        extend(final_cells, id="cluster", value="value * scale"),
    )

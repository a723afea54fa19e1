"""Compute the exact Euclidean silhouette coefficient of every point in a labelled DataFrame.

The computation is quadratic in the number of distinct points, but pairs are never materialized as
rows. Duplicate points are collapsed into one weighted point. The distance matrix is partitioned
into tiles of bounded size, and each task immediately reduces its tile to a few partial sums for
each point on either side.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql import extend, case_when, aliased_columns
from cohortwise.functions.vectors import squared_norms
from cohortwise.limits import GROUP_ROWS
from cohortwise.operators.groups import OrderedGroups
from cohortwise.workspace import materialize

# Limits on the coordinate values per tile side, and on the distances a task holds in memory at once.
TILE_SIDE_VALUES = 4_000_000
_DISTANCES_AT_ONCE = 2**19
# Squared distances below this fraction of a point's squared norm are recomputed by direct subtraction.
_CANCELLATION = 1e-6

_SUMS = pa.schema(
    {
        "point_id": pa.int64(),
        "group_id": pa.int64(),
        "is_own": pa.bool_(),
        "part": pa.float64(),
    }
)


def compute_point_silhouettes(points: DataFrame) -> DataFrame:
    """Compute silhouettes for a DataFrame of ``point`` (equal-length double arrays) and ``label``.

    Returns one row per distinct (label, point) with its ``weight``, ``own_distance``, ``other_distance``
    and ``silhouette``. A point in a singleton cluster has a null ``own_distance`` and scores 0. If there
    is only one label, ``other_distance`` and ``silhouette`` are null.
    """
    deduped = points.groupBy("label", "point").agg(*aliased_columns(weight="count(*)"))
    deduped = materialize(extend(deduped, point_id="monotonically_increasing_id()"))
    groups = OrderedGroups.of(deduped, ["label"], ["point_id"])
    with_sizes = groups.totals(
        group_id="min(point_id)", members="sum(weight)", spots="count(*)"
    ).rows()

    mean_distances = (
        _compute_tile_sums(deduped, with_sizes)
        .groupBy("point_id", "group_id", "is_own")
        .sum("part")
    )
    distances = mean_distances.groupBy("point_id").agg(
        *aliased_columns(
            own_distance="max(`sum(part)`) FILTER (WHERE is_own)",
            other_distance="min(`sum(part)`) FILTER (WHERE NOT is_own)",
        )
    )
    max_distance = "greatest(own_distance, other_distance)"
    silhouette = case_when(
        [
            ("other_distance IS NULL", "NULL"),
            (f"own_distance IS NULL OR {max_distance} = 0", "0D"),
        ],
        f"(other_distance - own_distance) / {max_distance}",
    )
    return extend(
        deduped.join(distances, "point_id", "left"), silhouette=silhouette
    ).drop("point_id")


def _compute_tile_sums(deduped: DataFrame, with_sizes: DataFrame) -> DataFrame:
    spark = deduped.sparkSession
    num_points, num_dims = deduped.selectExpr(
        "greatest(count(*), 1)", "max(size(point))"
    ).first()
    block_size = max(1, min(GROUP_ROWS.get(spark), TILE_SIDE_VALUES // (num_dims or 1)))
    num_blocks = max(
        math.ceil(num_points / block_size),
        math.isqrt(4 * spark.sparkContext.defaultParallelism),
    )

    # Keep each small label in a single block, and salt large labels to spread them evenly over several.
    num_splits = f"ceil(spots / {max(1, num_points // num_blocks // 4)})"
    block_expr = (
        f"pmod(hash(group_id) + pmod(hash(point_id), {num_splits}), {num_blocks})"
    )
    rows = extend(with_sizes, is_whole=f"{num_splits} = 1", block=block_expr).drop(
        "label", "spots"
    )
    rows = extend(rows, partner=f"explode(sequence(0, {num_blocks - 1}))")
    high = "greatest(block, partner)"
    low = "least(block, partner)"
    rows = extend(rows, tile=f"int({high} * ({high} + 1) div 2 + {low})")
    tiles = rows.repartitionById(
        num_blocks * (num_blocks + 1) // 2, F.col("tile")
    ).groupBy("tile")
    return tiles.applyInArrow(
        _reduce_tile, "point_id bigint, group_id bigint, is_own boolean, part double"
    )


def _reduce_tile(tile: pa.Table) -> pa.Table:
    """Compute each point's partial mean distance to the labels on the opposite side, in one pass for both sides."""
    # Sort and split row indices only, because each copy of the coordinates is as large as the tile.
    order = np.argsort(tile["group_id"].to_numpy(), kind="stable")
    block = tile["block"].to_numpy()[order]
    partner = tile["partner"].to_numpy()[order]
    left = order[block <= partner]
    right = order[block >= partner]
    if not len(left) or not len(right):
        return _SUMS.empty_table()
    left = _Side(tile, left)
    right = _Side(tile, right)
    is_off_diagonal = block[0] != partner[0]
    coordinates = _TilePoints(tile["point"])
    compute_distances = _DistanceCalculator(coordinates, right.rows)
    carry = 0.0
    batch_size = max(16, _DISTANCES_AT_ONCE // len(right.ids))
    for start in range(0, len(left.ids), batch_size):
        batch = slice(start, start + batch_size)
        distances = compute_distances(coordinates[left.rows[batch]])
        left.add(
            batch,
            right,
            right.starts,
            np.add.reduceat(distances * right.weights, right.starts, axis=1),
        )
        if is_off_diagonal:
            label_offsets = np.unique(left.groups[batch], return_index=True)[1]
            sums = np.add.reduceat(distances * left.weights[batch, None], label_offsets)
            sums[0] += carry
            # The last label in this batch may continue into the next one.
            num_complete = len(label_offsets) - (
                left.groups[batch][-1] in left.groups[batch.stop : batch.stop + 1]
            )
            carry = sums[num_complete:].sum(axis=0)
            if num_complete:
                right.add(
                    slice(None),
                    left,
                    start + label_offsets[:num_complete],
                    sums[:num_complete].T,
                )
    return pa.Table.from_batches(
        [*left.results(right), *right.results(left)], _SUMS
    ).combine_chunks()


class _Side:
    """One side of a tile: a block's points sorted by label, and their accumulated partial mean distances."""

    def __init__(self, tile: pa.Table, rows: np.ndarray):
        columns = (
            tile[name].to_numpy()[rows]
            for name in ("point_id", "group_id", "weight", "members", "is_whole")
        )
        self.ids, self.groups, self.weights, self.members, self.is_whole = columns
        self.block = tile["block"][rows[0]].as_py()
        self.rows = rows
        self.starts = np.unique(self.groups, return_index=True)[1]
        self._nearest = np.full(len(rows), np.inf)
        self._parts = []

    def add(
        self, points: slice, other: "_Side", labels: np.ndarray, sums: np.ndarray
    ) -> None:
        """Accumulate the distance ``sums`` from ``points`` to each label, given as row indices into ``other``.

        Among labels fully contained in ``other``, only a point's own and the nearest other one affect its score.
        """
        is_own = self.groups[points, None] == other.groups[labels]
        pair_counts = other.members[labels] - is_own
        partial_means = sums / np.maximum(pair_counts, 1)
        emit_mask = is_own | ~other.is_whole[labels]
        nearest = np.where(emit_mask, np.inf, partial_means).min(axis=1, initial=np.inf)
        self._nearest[points] = np.minimum(self._nearest[points], nearest)
        idx = np.nonzero(emit_mask & (pair_counts > 0))
        columns = [
            self.ids[points][idx[0]],
            other.groups[labels][idx[1]],
            is_own[idx],
            partial_means[idx],
        ]
        self._parts.append(pa.record_batch(columns, schema=_SUMS))

    def results(self, other: "_Side") -> list[pa.RecordBatch]:
        """Return the partial means, plus each point's mean distance to the nearest unsplit label in ``other``.

        The latter is keyed by a negative group id that identifies the other block.
        """
        indices = np.flatnonzero(np.isfinite(self._nearest))
        group_ids = np.full(len(indices), -1 - other.block)
        is_own = np.zeros(len(indices), bool)
        columns = [self.ids[indices], group_ids, is_own, self._nearest[indices]]
        return [*self._parts, pa.record_batch(columns, schema=_SUMS)]


class _TilePoints:
    """Row-indexed access to a tile's points, read from their original Arrow batches."""

    def __init__(self, points: pa.ChunkedArray):
        self._batches = [
            chunk.flatten().to_numpy().reshape(len(chunk), -1)
            for chunk in points.chunks
            if len(chunk)
        ]
        self._starts = np.cumsum([0, *map(len, self._batches)])
        self.length = self._batches[0].shape[1]

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        points = np.empty((len(rows), self.length))
        batch_ids = self._starts.searchsorted(rows, "right") - 1
        for batch_id in np.unique(batch_ids):
            points[batch_ids == batch_id] = self._batches[batch_id][
                rows[batch_ids == batch_id] - self._starts[batch_id]
            ]
        return points

    def stretches(self, count: int) -> Iterator[slice]:
        """Split ``count`` rows into slices that each hold a bounded number of coordinates."""
        batch_size = max(1, _DISTANCES_AT_ONCE // max(self.length, 1))
        return (
            slice(start, start + batch_size) for start in range(0, count, batch_size)
        )


class _DistanceCalculator:
    """Compute distances to fixed targets with one matrix product, correcting for catastrophic cancellation."""

    def __init__(self, coordinates: _TilePoints, targets: np.ndarray):
        self.coordinates = coordinates
        self.targets = targets
        self.factors = np.ones((coordinates.length + 2, len(targets)))
        centred = self.factors[:-2]
        for batch in coordinates.stretches(len(targets)):
            centred[:, batch] = coordinates[targets[batch]].T
        self.origin = np.array([np.median(values) for values in centred])
        centred -= self.origin[:, None]
        self.factors[-1] = squared_norms(centred.T)
        centred *= -2

    def __call__(self, sources: np.ndarray) -> np.ndarray:
        centred = sources - self.origin
        norms = squared_norms(centred)[:, None]
        squared = np.hstack([centred, norms, np.ones_like(norms)]) @ self.factors
        close_pairs = np.flatnonzero(squared <= _CANCELLATION * norms)
        for batch in self.coordinates.stretches(len(close_pairs)):
            rows, columns = np.divmod(close_pairs[batch], len(self.targets))
            squared[rows, columns] = squared_norms(
                sources[rows] - self.coordinates[self.targets[columns]]
            )
        return np.sqrt(squared, out=squared)


def filter_valid_vectors(table: DataFrame, vector_col: str, label: str) -> DataFrame:
    """Return ``point`` and ``label`` for the labelled, finite vectors of the most common length."""
    points = table.selectExpr(
        f"CAST({vector_col} AS ARRAY<DOUBLE>) AS point", f"{label} AS label"
    )
    is_finite = "forall(point, value -> abs(value) < double('inf'))"
    points = points.where(f"label IS NOT NULL AND size(point) > 0 AND {is_finite}")
    length_counts = points.groupBy(F.size("point").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return points.where(f"size(point) = {most_common.length if most_common else 0}")


def compute_label_silhouettes(points: DataFrame) -> DataFrame:
    """Compute the mean silhouette per label and overall. Both are null unless there are 2 to n - 1 labels."""
    by_label = compute_point_silhouettes(points).groupBy("label")
    totals = materialize(
        by_label.agg(
            *aliased_columns(
                point_count="sum(weight)", score="sum(weight * silhouette)"
            )
        )
    )
    num_labels, num_points, total_score = totals.selectExpr(
        "count(*)", "sum(point_count)", "sum(score)"
    ).first()
    is_defined = num_labels >= 2 and num_labels < num_points
    return totals.select(
        "label",
        "point_count",
        F.expr(f"if({is_defined}, score / point_count, NULL) AS label_silhouette"),
        F.lit(total_score / num_points if is_defined else None)
        .cast("double")
        .alias("overall_silhouette"),
    )

"""Compact storage for a task's block of cohort feature vectors, densified one chunk at a time."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum feature count for which rows and centroids are densified over the full feature space.
DENSE_WIDTH = 512
# Squared distances that differ by less than this, relative to a row's norm, are treated as equal.
ROUNDING_TOLERANCE = 1e-12
# Distances per chunk (sized to fit in the CPU cache), and the minimum and maximum rows per chunk.
_PIECE_DISTANCES = 2**16
_FEWEST_ROWS = 256
_MOST_ROWS = 1000
# Minimum fraction of duplicate rows in a block for deduplication to be worth its cost.
_DUPLICATE_RATIO_THRESHOLD = 0.1

# (numeric column index, None) for a numeric feature, or (text column index, category) for a one-hot feature.
Feature = tuple[int, str | None]


class DenseChunk(NamedTuple):
    """Consecutive rows of a block as a dense matrix, each augmented with a 1 and its squared norm.

    Categories absent from the chunk are dropped. ``columns`` holds the indices of the remaining columns.
    """

    rows: slice
    extended: np.ndarray
    columns: np.ndarray

    @property
    def noise(self) -> np.ndarray:
        return ROUNDING_TOLERANCE * (1 + self.extended[:, -1])

    def products(self, targets: np.ndarray) -> np.ndarray:
        """Return ``distances`` without zeroing rounding error. Column-major targets are the fastest to index."""
        return targets.T[self.columns].T @ self.extended.T

    def distances(self, targets: np.ndarray) -> np.ndarray:
        """Return the squared distances as a (target, row) matrix."""
        squared_distances = self.products(targets)
        squared_distances[squared_distances < self.noise] = 0.0
        return squared_distances


def augment_points(points: np.ndarray, norms: np.ndarray | None = None) -> np.ndarray:
    """Augment points so that their dot product with an augmented row is the squared distance to that row.

    Pass the squared ``norms`` if the points have additional features that the rows lack.
    """
    return np.column_stack(
        [
            -2 * points,
            squared_norms(points) if norms is None else norms,
            np.ones(len(points)),
        ]
    )


@dataclass(frozen=True)
class FeatureBlock:
    """Weighted rows over ``features``: scaled ``numbers`` followed by one-hot features indexed by ``slots``.

    ``keys`` are hashes of the row ids. They seed all random draws, so results do not depend on
    how the rows are partitioned into blocks or on task retries.
    """

    keys: np.ndarray
    weights: np.ndarray
    numbers: np.ndarray
    slots: np.ndarray
    features: list[Feature]

    @classmethod
    def of(cls, vectors: pa.Table) -> FeatureBlock:
        """Build a block from one cohort's prepared rows. Each text column must be all null or have no nulls."""
        num_rows = len(vectors)
        numbers, texts = (
            vectors[name].combine_chunks().flatten() for name in ("numbers", "texts")
        )
        numbers = numbers.to_numpy().reshape(num_rows, len(numbers) // num_rows)
        features = [(column_index, None) for column_index in range(numbers.shape[1])]
        slots = []
        for column_index, positions in enumerate(
            np.arange(len(texts)).reshape(num_rows, len(texts) // num_rows).T
        ):
            if len((column := texts.take(positions).dictionary_encode()).dictionary):
                slots.append(len(features) + column.indices.to_numpy())
                features += [
                    (column_index, category)
                    for category in column.dictionary.to_pylist()
                ]
        slots = (
            np.array(slots, np.min_scalar_type(len(features)))
            .reshape(len(slots), num_rows)
            .T.copy()
        )
        block = cls(
            vectors["key"].to_numpy(),
            vectors["weight"].to_numpy(),
            numbers,
            slots,
            features,
        )
        if num_rows <= _MOST_ROWS or not slots.size:
            return block
        # Sort by the text columns, highest cardinality first, so that each chunk spans few categories.
        return block.taking(
            np.lexsort(slots.T[np.argsort(np.ptp(slots, axis=0), kind="stable")])
        )

    def taking(self, rows: np.ndarray) -> FeatureBlock:
        return FeatureBlock(
            self.keys[rows],
            self.weights[rows],
            self.numbers[rows],
            self.slots[rows],
            self.features,
        )

    def without_copies(self) -> FeatureBlock:
        """Merge adjacent duplicate rows and sum their weights if duplicates are common, as after resampling."""
        is_duplicate = np.append(False, (self.slots[1:] == self.slots[:-1]).all(axis=1))
        if is_duplicate.mean() >= _DUPLICATE_RATIO_THRESHOLD:
            is_duplicate[1:] &= (self.numbers[1:] == self.numbers[:-1]).all(axis=1)
        if is_duplicate.mean() < _DUPLICATE_RATIO_THRESHOLD:
            return self
        run_starts = np.flatnonzero(~is_duplicate)
        return replace(
            self.taking(run_starts), weights=np.add.reduceat(self.weights, run_starts)
        )

    def to_bytes(self) -> bytes:
        """Serialize the block, dictionary-encoding weights and numbers to about one byte per cell."""
        cells = np.column_stack([self.weights, self.numbers])
        encoded = pa.array(cells.ravel()).dictionary_encode()
        codes = (
            encoded.indices.to_numpy()
            .astype(np.min_scalar_type(len(encoded.dictionary)))
            .reshape(cells.shape)
        )
        return pickle.dumps(
            (self.keys, encoded.dictionary.to_numpy(), codes, self.slots, self.features)
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> FeatureBlock:
        keys, values, codes, slots, features = pickle.loads(payload)
        return cls(
            keys, values.take(codes[:, 0]), values.take(codes[:, 1:]), slots, features
        )

    def over(self, features: list[Feature]) -> FeatureBlock:
        """Reindex the rows onto a superset of their features, which must start with the same numeric features."""
        slot_by_feature = {feature: slot for slot, feature in enumerate(features)}
        slot_map = np.array(
            [slot_by_feature[feature] for feature in self.features],
            np.min_scalar_type(len(features)),
        )
        return replace(self, slots=slot_map[self.slots], features=features)

    def sections(self) -> Iterator[FeatureBlock]:
        """Yield the whole block if it is narrow, otherwise small sub-blocks restricted to the features they use."""
        if len(self.features) <= DENSE_WIDTH:
            yield self
            return
        for start in range(0, len(self.keys), _FEWEST_ROWS):
            rows = slice(start, start + _FEWEST_ROWS)
            used_slots = np.union1d(np.arange(self.numbers.shape[1]), self.slots[rows])
            slots = np.searchsorted(used_slots, self.slots[rows])
            features = self._feature_array[used_slots].tolist()
            yield FeatureBlock(
                self.keys[rows], self.weights[rows], self.numbers[rows], slots, features
            )

    def pieces(self, num_targets: int) -> Iterator[DenseChunk]:
        """Yield all rows as dense chunks sized for computing distances to ``num_targets`` targets."""
        chunk_size = min(
            max(_PIECE_DISTANCES // max(num_targets, 1), _FEWEST_ROWS), _MOST_ROWS
        )
        for start in range(0, len(self.keys), chunk_size):
            rows = slice(start, start + chunk_size)
            is_used = np.ones(len(self.features) + 2, bool)
            slots = self.slots[rows].astype(np.intp)
            is_used[self.numbers.shape[1] : -2] = False
            is_used[slots] = True
            columns = np.flatnonzero(is_used)
            slot_map = is_used.cumsum() - 1
            yield DenseChunk(
                rows,
                _build_augmented_matrix(
                    self.numbers[rows], slot_map.take(slots), len(columns)
                ),
                columns,
            )

    def extended(self, rows: slice | np.ndarray) -> np.ndarray:
        """Return the given rows as an augmented matrix over all features, laid out as in ``DenseChunk``."""
        return _build_augmented_matrix(
            self.numbers[rows], self.slots[rows], len(self.features) + 2
        )

    def draws(self, rows: slice, draw_ids: np.ndarray) -> np.ndarray:
        """Return a uniform number in (0, 1) for each draw id and row, using the SplitMix64 finalizer."""
        state = self.keys[rows].view(np.uint64) + draw_ids[..., None].astype(
            np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> shift
            state *= np.uint64(multiplier)
        state >>= 12
        uniform = state.view(np.int64) + 0.5
        uniform *= 2.0**-52
        return uniform

    def points(self, rows: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Export the given rows and their ``metadata`` as a structured array that any block of the cohort can read."""
        fields = {
            "notes": metadata,
            "numbers": self.numbers[rows],
            "features": self._feature_array[self.slots[rows]],
            "norm": squared_norms(self.numbers[rows]) + self.slots.shape[1],
        }
        points = np.empty(
            rows.shape,
            [
                (name, array.dtype, array.shape[rows.ndim :])
                for name, array in fields.items()
            ],
        )
        for name, array in fields.items():
            points[name] = array
        return points

    def spread(self, points: np.ndarray) -> np.ndarray:
        """Convert ``points`` to a dense matrix over this block's features."""
        # Features missing from this block go to an extra last column, which is then dropped.
        dense = np.zeros((len(points), len(self.features) + 1))
        dense[:, : self.numbers.shape[1]] = points["numbers"]
        slots = np.array(
            [self._slot_of.get(feature, -1) for feature in points["features"].flat], int
        )
        np.put_along_axis(dense, slots.reshape(points["features"].shape), 1.0, axis=1)
        return dense[:, :-1]

    def records(self, rows: np.ndarray) -> pa.BinaryArray:
        """Encode the given rows as binary records that any block with the same ``features`` can ``expand``."""
        records = np.empty(len(rows), self._record)
        records["key"], records["numbers"], records["slots"] = (
            self.keys[rows],
            self.numbers[rows],
            self.slots[rows],
        )
        buffers = [None, pa.py_buffer(records.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(records.itemsize), len(rows), buffers
        ).cast(pa.binary())

    def expand(self, records: pa.BinaryArray) -> np.ndarray:
        """Decode binary ``records`` into a dense matrix."""
        rows = np.frombuffer(
            b"".join(records.to_numpy(zero_copy_only=False)), self._record
        )
        return replace(self, numbers=rows["numbers"], slots=rows["slots"]).extended(
            slice(None)
        )[:, :-2]

    @cached_property
    def _record(self) -> np.dtype:
        fields = {"key": self.keys, "numbers": self.numbers, "slots": self.slots}
        return np.dtype(
            [(name, array.dtype, array.shape[1:]) for name, array in fields.items()]
        )

    @cached_property
    def _feature_array(self) -> np.ndarray:
        return np.fromiter(self.features, object, len(self.features))

    @cached_property
    def _slot_of(self) -> dict[Feature, int]:
        return {feature: slot for slot, feature in enumerate(self.features)}


def _build_augmented_matrix(
    numbers: np.ndarray, slots: np.ndarray, width: int
) -> np.ndarray:
    matrix = np.zeros((len(numbers), width))
    matrix[:, : numbers.shape[1]] = numbers
    matrix.ravel()[slots + width * np.arange(len(slots))[:, None]] = matrix[:, -2] = 1.0
    matrix[:, -1] = squared_norms(numbers) + slots.shape[1]
    return matrix


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", rows, rows)

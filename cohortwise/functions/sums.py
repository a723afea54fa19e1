"""Sums of encoded feature rows, stored compactly to support high-cardinality categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa

from cohortwise.functions.vectors import Feature

CELL_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "source": pa.int32(),
        "category": pa.string(),
        "value": pa.float64(),
    }
)

_UINT8_MAX = np.iinfo(np.uint8).max
# A category with at most this many rows stays rare (fits in uint8) even when the sums of two passes are merged.
RARE_CATEGORY_ROWS = _UINT8_MAX // 2


@dataclass(frozen=True)
class FeatureSums:
    """Sums indexed by feature and by ascending id. Missing entries are 0.

    Numeric features and common categories come first, each stored as a row of doubles. The sums of a rare category
    are small counts and mostly 0, so they are stored as uint8 and only the nonzero values are serialized.
    """

    ids: np.ndarray
    features: Sequence[Feature]
    common: np.ndarray
    rare: np.ndarray

    @classmethod
    def zeros(cls, ids: Sequence[int] = ()) -> FeatureSums:
        return cls.of_matrix(np.array(ids, np.int64), [], np.empty((len(ids), 0)))

    @classmethod
    def of_matrix(
        cls, ids: np.ndarray, features: Sequence[Feature], values: np.ndarray
    ) -> FeatureSums:
        """Build the sums from a dense (id, feature) matrix."""
        counts = values.clip(0, _UINT8_MAX).astype(np.uint8)
        is_rare = (counts == values).all(axis=0)
        return cls(
            ids,
            _order_rare_last(features, is_rare),
            values.T[~is_rare],
            counts.T[is_rare],
        )

    @classmethod
    def of_cells(cls, cells: pa.Table) -> FeatureSums:
        ids, rows = np.unique(cells["id"].to_numpy(), return_inverse=True)
        categories = (
            cells["category"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        feature_keys = (
            categories.indices.to_numpy().astype(np.int64) * 2**32
            + cells["source"].to_numpy()
        )
        _, first_indices, columns = np.unique(
            feature_keys, return_index=True, return_inverse=True
        )
        values = np.zeros((len(ids), len(first_indices)))
        values[rows, columns] = cells["value"].to_numpy()
        features = list(
            zip(
                *cells.select(["source", "category"])
                .take(first_indices)
                .to_pydict()
                .values()
            )
        )
        return cls.of_matrix(ids, features, values)

    @classmethod
    def total(cls, parts: Sequence[FeatureSums], ids: np.ndarray) -> FeatureSums:
        """Sum ``parts`` for the given ids only. A rare category becomes common if its count could overflow uint8."""
        features = list(
            dict.fromkeys(chain.from_iterable(part.features for part in parts))
        )
        feature_index = {feature: i for i, feature in enumerate(features)}
        upper_bounds = np.zeros(len(features))
        part_indices = [
            np.array([feature_index[feature] for feature in part.features], int)
            for part in parts
        ]
        for part, indices in zip(parts, part_indices):
            upper_bounds[indices] += np.append(
                np.full(len(part.common), np.inf), part.rare.max(axis=1, initial=0)
            )
        is_rare = upper_bounds <= _UINT8_MAX
        rows = np.where(is_rare, np.cumsum(is_rare), np.cumsum(~is_rare)) - 1
        common = np.zeros((np.sum(~is_rare), len(ids)))
        rare = np.zeros((np.sum(is_rare), len(ids)), np.uint8)
        for part, indices in zip(parts, part_indices):
            common_indices, rare_indices = np.split(indices, [len(part.common)])
            counts = part._for_ids(part.rare, ids)
            still_rare = is_rare[rare_indices]
            common[rows[common_indices]] += part._for_ids(part.common, ids)
            common[rows[rare_indices[~still_rare]]] += counts[~still_rare]
            rare[rows[rare_indices[still_rare]]] += counts[still_rare]
        return cls(ids, _order_rare_last(features, is_rare), common, rare)

    def at(self, ids: np.ndarray, features: Sequence[Feature]) -> np.ndarray:
        """Return a dense (id, feature) matrix for the given ids and features."""
        rows = np.array([self._row_of.get(feature, -1) for feature in features], int)
        values = np.zeros((len(features), len(ids)))
        is_rare = rows >= len(self.common)
        is_common = (rows >= 0) & ~is_rare
        values[is_common] = self._for_ids(self.common[rows[is_common]], ids)
        values[is_rare] = self._for_ids(
            self.rare[rows[is_rare] - len(self.common)], ids
        )
        return values.T

    def squared_norms(self) -> np.ndarray:
        return sum(
            np.einsum("fi,fi->i", values, values, dtype=float)
            for values in (self.common, self.rare)
        )

    def cells(self) -> pa.Table:
        """Return the nonzero values as an Arrow table with ``CELL_SCHEMA``."""
        common = np.nonzero(self.common)
        rare = np.nonzero(self.rare)
        rows = np.append(common[0], rare[0] + len(self.common))
        columns = np.append(common[1], rare[1])
        sources = pa.array([source for source, _ in self.features], pa.int32())
        categories = pa.array([category for _, category in self.features], pa.string())
        values = np.append(self.common[common], self.rare[rare])
        return pa.table(
            [self.ids[columns], sources.take(rows), categories.take(rows), values],
            schema=CELL_SCHEMA,
        )

    def sparse(self) -> tuple:
        """Return plain arrays for serialization, encoding the rare sums as a bitmask plus their nonzero values."""
        mask = self.rare.ravel() > 0
        return (
            self.ids,
            self.features,
            self.common,
            np.packbits(mask),
            self.rare.ravel()[np.flatnonzero(mask)],
        )

    @classmethod
    def of_sparse(cls, sparse: tuple) -> FeatureSums:
        ids, features, common, bitmask, counts = sparse
        rare = np.zeros((len(features) - len(common), len(ids)), np.uint8)
        rare.ravel()[np.flatnonzero(np.unpackbits(bitmask).view(bool))] = counts
        return cls(ids, features, common, rare)

    def _for_ids(self, values: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if np.array_equal(ids, self.ids):
            return values
        if not len(self.ids):
            return np.zeros((len(values), len(ids)), values.dtype)
        columns = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
        return values.take(columns, axis=1) * (self.ids[columns] == ids)

    @cached_property
    def _row_of(self) -> dict[Feature, int]:
        return {feature: row for row, feature in enumerate(self.features)}


def _order_rare_last(features: Sequence[Feature], is_rare: np.ndarray) -> list[Feature]:
    return [
        *compress(features, (~is_rare).tolist()),
        *compress(features, is_rare.tolist()),
    ]

"""Fit the feature encoding (imputation, scaling and one-hot categories) from a small set of value counts."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Row


class EncodedFeature(NamedTuple):
    """One dimension of the feature vector: a scaled numeric column, or one category of a string column."""

    feature_no: int
    is_text: bool
    source: int
    fill_number: float | None = None
    mean: float | None = None
    deviation: float | None = None
    category: str | None = None
    is_fill: bool | None = None
    category_count: int | None = None


ENCODED_FEATURE_SCHEMA = """feature_no int, is_text boolean, source int, fill_number double, mean double,
    deviation double, category string, is_fill boolean, category_count bigint"""


def weighted_median(counts: Iterable[tuple[float, int]]) -> float | None:
    """Return the exact median of ``(value, count)`` pairs, or None if there are none."""
    sorted_counts = sorted(counts)
    if not sorted_counts:
        return None
    cumulative_counts = list(accumulate(n for _, n in sorted_counts))
    middle_ranks = ((cumulative_counts[-1] - 1) // 2, cumulative_counts[-1] // 2)
    low, high = (
        sorted_counts[bisect_right(cumulative_counts, rank)][0] for rank in middle_ranks
    )
    return low / 2 + high / 2


def fit_feature_encoding(counts: Iterable[Row]) -> list[EncodedFeature]:
    """Return the encoded features: numeric columns in order, then each string column's categories by code point."""
    counts_by_column = defaultdict(list)
    null_counts = defaultdict(int)
    for row in counts:
        value = row.text if row.is_text else row.number
        if value is None:
            null_counts[row.is_text, row.source] += row.n
        else:
            counts_by_column[row.is_text, row.source].append((value, row.n))
    features = []
    for column, value_counts in sorted(counts_by_column.items()):
        value_counts.sort()
        if column[0]:
            fill_value = max(value_counts, key=lambda entry: entry[1])[0]
            params = [
                (None, None, None, value, value == fill_value, n)
                for value, n in value_counts
            ]
        else:
            fill_value = weighted_median(value_counts)
            params = [
                (
                    fill_value,
                    *_mean_and_stddev(
                        [*value_counts, (fill_value, null_counts[column])]
                    ),
                )
            ]
        features += [
            EncodedFeature(len(features) + i, *column, *p) for i, p in enumerate(params)
        ]
    return features


def _mean_and_stddev(counts: Sequence[tuple[float, int]]) -> tuple[float, float]:
    min_value = min(counts)[0]
    max_value = max(counts)[0]
    if min_value == max_value:
        return min_value, 0.0
    # Scaling by a power of two is lossless and prevents overflow when squaring very large values.
    scale = 2.0 ** (math.frexp(max(-min_value, max_value))[1] - 1)
    row_count = sum(n for _, n in counts)
    mean = math.fsum(value / scale * n for value, n in counts) / row_count
    variance = (
        math.fsum((value / scale - mean) ** 2 * n for value, n in counts) / row_count
    )
    return mean * scale, math.sqrt(variance) * scale

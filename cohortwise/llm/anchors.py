"""Content-defined anchors: a sample of positions guaranteed to cover every repeated window.

A window's anchor is its n-gram with the minimum hash (winnowing; Schleimer et al., 2003). Identical windows
have identical anchors at the same offset, and adjacent windows usually share an anchor. A window whose anchor
occurs only once in the corpus cannot be a duplicate, so counting anchors rules out most of the corpus.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.llm.shards import Routes, find_key_indices, all_reduce_by_key, unpack
from cohortwise.llm.tasks import to_arrow_table
from cohortwise.llm.texts import find_segment_indices, run_start_mask, mix64

_COUNTS_SCHEMA = pa.schema(
    {"key": pa.uint64(), "count": pa.int64(), "sender": pa.int32()}
)
# Windows per chunk, sized to keep the working arrays in the CPU cache.
_CHUNK_SIZE = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` symbols. The high bits of each hash depend on all of its symbols."""
    hashes = (symbols + np.uint64(1)) * _HASH_MULTIPLIER
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        prefix_hashes = hashes[:-step]
        hashes = ((prefix_hashes ^ (prefix_hashes >> 29)) * _HASH_MULTIPLIER) + hashes[
            step:
        ]
        hashed_width += step
    return hashes


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``key`` is the anchor's hash."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def select(self, selection: np.ndarray) -> "Runs":
        return Runs(*(column[selection] for column in self))


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for windows of ``window`` symbols in a corpus of ``corpus_bytes`` bytes."""

    window: int
    corpus_bytes: int

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window needs at least one byte or word.")

    def runs(self, symbols: np.ndarray, bounds: np.ndarray) -> Runs:
        """Return the runs of all windows that lie entirely within one of the texts delimited by ``bounds``."""
        num_windows = max(bounds[-1] - self.window + 1, 0)
        changes = [
            self._changes(symbols[: bounds[-1]], start)
            for start in range(0, num_windows, _CHUNK_SIZE)
        ]
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        starts, anchors, hashes = map(np.concatenate, zip(empty, *changes))
        is_run_start = run_start_mask(anchors)
        starts = starts[is_run_start]
        anchors = anchors[is_run_start]
        text_indices = find_segment_indices(bounds, anchors)
        ends = np.minimum(
            np.append(starts, num_windows)[1:],
            bounds[text_indices + 1] - self.window + 1,
        )
        starts = np.maximum(starts, bounds[text_indices])
        return Runs(
            starts, ends - starts, anchors, self.shorten(mix64(hashes[is_run_start]))
        ).select(starts < ends)

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Keep just enough high bits to make collisions rare. A collision costs time but never loses a match."""
        dropped_bits = 64 - min(64, max(32, self.corpus_bytes.bit_length() + 4))
        return hashes >> dropped_bits << dropped_bits

    def _changes(
        self, symbols: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows of one chunk where the anchor changes, with each new anchor's position and hash."""
        ngram_size = max(1, 2 * self.window // 5)
        ngrams_per_window = self.window - ngram_size + 1
        hashes = hash_ngrams(
            symbols[start : start + _CHUNK_SIZE + self.window - 1], ngram_size
        )
        position_mask = np.uint64(2 ** (_CHUNK_SIZE + self.window).bit_length() - 1)
        rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(rolling_min))
        anchors = (rolling_min[run_starts] & position_mask).astype(np.int64)
        return start + run_starts, start + anchors, hashes[anchors]


def build_count_messages(routes: Routes, sender: int, runs: Runs) -> pa.Table:
    """Build the messages that report a shard's count of each of its anchors."""
    keys, counts = np.unique(runs.key, return_counts=True)
    return routes.send(
        sender,
        to_arrow_table(
            {"key": keys, "count": counts, "sender": np.full(len(keys), sender)},
            _COUNTS_SCHEMA,
        ),
    )


def find_duplicate_anchors(counts: DataFrame, routes: Routes) -> DataFrame:
    """Return messages telling each shard which of its anchors occur more than once in the corpus."""
    return all_reduce_by_key(
        counts,
        routes,
        _COUNTS_SCHEMA,
        _sum_counts_by_key,
        lambda _, totals: totals["count"].to_numpy() > 1,
    )


def filter_duplicate_runs(runs: Runs, responses: pa.Table) -> tuple[Runs, np.ndarray]:
    """Return the runs whose anchors are in a shard's ``find_duplicate_anchors`` output, and each anchor's count."""
    totals = unpack(responses, _COUNTS_SCHEMA)
    indices = find_key_indices(runs.key, totals)
    return runs.select(indices >= 0), totals["count"].to_numpy()[indices[indices >= 0]]


def _sum_counts_by_key(records: pa.Table) -> pa.Table:
    keys = records["key"].to_numpy()
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    sums = np.add.reduceat(records["count"].to_numpy()[order], group_starts)
    return records.take(order[group_starts]).set_column(1, "count", pa.array(sums))

"""An FM-index over the word IDs of one shard (Ferragina and Manzini, 2000).

All methods are vectorized, so phrases are searched and matches are located in bulk.
"""

import numpy as np

from cohortwise.llm.texts import offsets, concat_ranges, run_start_mask

# Suffix array sampling interval, in text positions. Locating a match takes fewer steps than this.
SAMPLE_RATE = 16
# Rounds that search a subset of phrases to prune overlapping ones. A final round searches all remaining phrases.
_PROBING_ROUNDS = 3


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout, with one bit vector per level (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the leaves end up sorted. Traversing from a
    position down to a leaf therefore gives the symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of all smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array.

    ``steps`` counts the backward search steps taken through the wavelet tree.
    """

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._symbol_rows = offsets(np.bincount(symbols))
        self.steps = 0

    def find(
        self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match. Phrases are given as ranges of ``source``.

        A negative symbol in ``source`` is out of vocabulary. Phrase starts and ends must both be
        non-decreasing.

        Overlapping phrases share work. A failed search finds the longest matching suffix of its phrase, and any
        phrase containing that suffix plus the preceding symbol is pruned. Most phrases are never searched directly.
        """
        ends = starts + lengths
        oov_counts = offsets(source < 0)
        pending = np.flatnonzero(oov_counts[starts] == oov_counts[ends])
        phrase_ids = []
        rows = []
        for round_index in range(_PROBING_ROUNDS + 1):
            stride = int(lengths[pending].max(initial=1))
            is_probe = run_start_mask(starts[pending] // stride) | (
                round_index == _PROBING_ROUNDS
            )
            probes = pending[is_probe]
            pending = pending[~is_probe]
            (low, high), symbols_read = self._backward_search(
                source, ends[probes], lengths[probes]
            )
            phrase_ids.append(np.repeat(probes, high - low))
            rows.append(concat_ranges(low, high - low))
            miss_ends = ends[probes[low == high]]
            max_miss_starts = np.maximum.accumulate(
                np.append(-1, miss_ends - symbols_read[low == high])
            )
            pending = pending[
                max_miss_starts[np.searchsorted(miss_ends, ends[pending], "right")]
                < starts[pending]
            ]
        return np.concatenate(phrase_ids), self._locate(np.concatenate(rows))

    def _backward_search(
        self, source: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's matching suffix array range and the number of symbols read."""
        rows = self._symbol_rows[source[ends - 1] + [[0], [1]]]
        symbols_read = np.ones(len(ends), np.int64)
        active = np.flatnonzero(lengths > 1)
        while active.size:
            self.steps += active.size
            symbols_read[active] += 1
            rows[:, active] = self._transform.sorted_rank(
                rows[:, active], source[ends[active] - symbols_read[active]]
            )
            active = active[
                (rows[0, active] < rows[1, active])
                & (lengths[active] > symbols_read[active])
            ]
        return rows, symbols_read

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The text must end in a unique 0 sentinel."""
    suffix_array = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    tied, prefix_length = suffix_array.copy(), 1
    while tied.size:
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return suffix_array

"""NumPy views over a batch of texts, for vectorized byte-level and word-level operations."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPANS = "array<struct<start: long, end: long>>"
# Bytes of text to split into words at a time. Intermediate arrays use about 30x this much memory.
STRETCH_BYTES = 2**20


def byte_class(members: bytes) -> bytes:
    """Build a lookup table for ``Texts.where`` that matches the bytes in ``members``."""
    return bytes(value in members for value in range(256))


NON_SPACE = byte_class(bytes(set(range(256)) - set(b" \t\n\v\f\r")))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every i."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, given the segment ``bounds``."""
    return np.searchsorted(bounds, positions, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Split into consecutive slices whose total weight, excluding the last element, is below ``size``."""
    starts = np.flatnonzero(run_start_mask(offsets(weights)[:-1] // size)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint half-open intervals, each contained in one of the segments defined by ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, bounds: np.ndarray) -> Self:
        """Build spans from an Arrow column (the inverse of ``to_arrow``). Null rows have no spans."""
        spans = column.flatten()
        origin = bounds[column.value_parent_indices().to_numpy()]
        return cls(
            origin + spans.field("start").to_numpy(),
            origin + spans.field("end").to_numpy(),
            bounds,
        )

    @classmethod
    def union(cls, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Self:
        """Merge overlapping or adjacent intervals within each segment."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_start = run_start_mask(find_segment_indices(bounds, starts))
        is_start[1:] |= starts[1:] > max_ends[:-1]
        return cls(starts[is_start], max_ends[np.roll(is_start, -1)], bounds)

    def covered(self) -> np.ndarray:
        """Return the total span length in each segment."""
        return np.diff(
            offsets(self.ends - self.starts)[np.searchsorted(self.starts, self.bounds)]
        )

    def to_arrow(self, shifts: np.ndarray | int = 0) -> pa.Array:
        """Convert to a ``SPANS`` column, with positions relative to each segment's start, plus ``shifts``."""
        origin = (self.bounds[:-1] - shifts)[
            find_segment_indices(self.bounds, self.starts)
        ]
        spans = pa.StructArray.from_arrays(
            [self.starts - origin, self.ends - origin], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.starts, self.bounds), spans
        )


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous buffer: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from a string or binary column, treating nulls as empty texts."""
        array = whole(column.cast(pa.large_binary())).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, bounds, data = array.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only, preserving byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def where(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.data.tobytes().translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class`` table."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.where(byte_table)), self.bounds)
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Copy the given ranges of ``data`` into new texts. The ranges may overlap."""
        bounds = offsets(lengths)
        data = np.empty(bounds[-1], np.uint8)
        for batch in slice_by_weight(lengths, 2**18):
            data[bounds[batch.start] : bounds[batch.stop]] = self.data[
                concat_ranges(starts[batch], lengths[batch])
            ]
        return Texts(data, bounds)

    def without(self, spans: Spans) -> "Texts":
        edges = np.concatenate(
            [[0], np.column_stack([spans.starts, spans.ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        return Texts(self.data[keep_mask], offsets(self.lengths - spans.covered()))

    def words(self, word_chars: bytes = NON_SPACE) -> "Words":
        """Split each text into words: maximal runs of bytes that match a ``byte_class`` table."""
        return self.runs(self.where(word_chars))

    def runs(self, mask: np.ndarray) -> "Words":
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[:-1] & mask[1:]
        continues[self.bounds] = False
        starts = np.flatnonzero(mask > continues[:-1])
        ends = np.flatnonzero(mask > continues[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def stretches(
        self, word_chars: bytes = NON_SPACE, overlap: int = 0, size: int | None = None
    ) -> Iterator["Stretch"]:
        """Yield chunks of about ``size`` bytes (default ``STRETCH_BYTES``), splitting longer texts between words.

        The last ``overlap`` words before a split are repeated after it, so every n-gram of ``overlap + 1``
        words falls in exactly one chunk, and every chunk of a split text has at least that many words.
        """
        size = size or STRETCH_BYTES
        for rows in slice_by_weight(self.lengths, size):
            bounds = self.bounds[rows.start : rows.stop + 1]
            if bounds[-1] - bounds[-2] <= size:
                yield self._stretch(rows.start, bounds)
                continue
            if len(bounds) > 2:
                yield self._stretch(rows.start, bounds[:-1])
            yield from self._cut(rows.stop - 1, word_chars, overlap, size)

    def cover(
        self, word_chars: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Spans]:
        """Merge word-aligned byte ranges that have no word between them.

        Returns the word count per text, the covered word count per text, and the merged spans.
        """
        byte_spans = Spans.union(starts, ends, self.bounds)
        edges = np.column_stack([byte_spans.starts, byte_spans.ends]).ravel()
        counts = np.zeros(len(self), np.int64)
        words_before = np.zeros(len(edges), np.int64)
        for chunk in self.stretches(word_chars):
            words = chunk.texts.words(word_chars)
            edge_slice = slice(
                *np.searchsorted(
                    edges, [chunk.start, chunk.start + len(chunk.texts.data) + 1]
                )
            )
            words_before[edge_slice] = counts.sum() + np.searchsorted(
                words.starts, edges[edge_slice] - chunk.start
            )
            counts[chunk.rows] += words.counts
        word_spans = Spans(words_before[::2], words_before[1::2], offsets(counts))
        is_start = run_start_mask(find_segment_indices(self.bounds, byte_spans.starts))
        is_start[1:] |= word_spans.starts[1:] > word_spans.ends[:-1]
        return (
            counts,
            word_spans.covered(),
            Spans(
                byte_spans.starts[is_start],
                byte_spans.ends[np.roll(is_start, -1)],
                self.bounds,
            ),
        )

    def remainders(self, spans: Spans) -> pa.Array:
        """Return each text with its ``spans`` removed, as a binary column. Texts with no spans are null."""
        removed_bytes = spans.covered()
        unchanged = np.flatnonzero((removed_bytes == 0) & (self.lengths > 0))
        starts = np.append(spans.starts, self.bounds[unchanged])
        ends = np.append(spans.ends, self.bounds[unchanged + 1])
        remaining = self.without(Spans.union(starts, ends, self.bounds))
        buffers = (
            np.packbits(removed_bytes > 0, bitorder="little"),
            remaining.bounds.astype(np.int32),
            remaining.data,
        )
        return pa.Array.from_buffers(
            pa.binary(), len(self), list(map(pa.py_buffer, buffers))
        )

    def _cut(
        self, row: int, word_chars: bytes, overlap: int, size: int
    ) -> Iterator["Stretch"]:
        (start, end), window_size, n_repeated = self.bounds[row : row + 2], size, 0
        while start + window_size < end:
            # The last word may extend past the window, so split before it.
            starts = (
                start
                + self._stretch(row, np.array([start, start + window_size]))
                .texts.words(word_chars)
                .starts
            )
            if len(starts) < overlap + 2:
                window_size *= 2
                continue
            yield self._stretch(row, np.array([start, starts[-1]]), n_repeated)
            start = starts[-1 - overlap]
            window_size = size
            n_repeated = overlap
        yield self._stretch(row, np.array([start, end]), n_repeated)

    def _stretch(
        self, first_row: int, bounds: np.ndarray, n_repeated: int = 0
    ) -> "Stretch":
        texts = Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])
        return Stretch(
            texts, slice(first_row, first_row + len(texts)), int(bounds[0]), n_repeated
        )


class Stretch(NamedTuple):
    """A chunk of a batch, holding complete ``rows`` or part of one row, beginning at byte offset ``start``.

    Its first ``repeated`` words overlap with the end of the previous chunk.
    """

    texts: Texts
    rows: slice
    start: int
    repeated: int


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in ``texts``. The words of text i start at index ``bounds[i]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def spellings(self) -> pa.Array:
        edges = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = Texts(self.texts.data, edges).to_arrow()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spellings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in the given vocabulary, or -1 if it is missing."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes and the seed."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.to_numpy(zero_copy_only=False),
            repeat(seed),
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def phrases(self, word_starts: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """Yield the n-grams of ``lengths[i]`` words starting at ``word_starts[i]``, joined by single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self)], self.spellings)
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        byte_offsets = offsets(self.ends - self.starts + 1)
        byte_ranges = zip(
            byte_offsets[word_starts].tolist(),
            (byte_offsets[word_starts + lengths] - 1).tolist(),
        )
        return (joined[start:end] for start, end in byte_ranges)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and length of each sliding window.

        A text with at least one word but fewer than ``size`` forms a single window.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.minimum(self.counts, size), counts
        )

    def in_bytes(self, spans: Spans) -> Spans:
        """Convert word spans to byte spans, from the start of the first word to the end of the last."""
        return Spans(
            self.starts[spans.starts], self.ends[spans.ends - 1], self.texts.bounds
        )

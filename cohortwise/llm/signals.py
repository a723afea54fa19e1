"""Per-document text statistics used by the quality rules and the quality ranker."""

import string
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.llm.tasks import Columns, apply_text_kernel, with_struct_fields
from cohortwise.llm.texts import (
    Texts,
    Words,
    byte_class,
    offsets,
    find_segment_indices,
    run_start_mask,
)

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text holds more than once",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines whose last word ends a sentence",
    "n_capitals": "letters A-Z",
    "n_exclamations": "exclamation and question marks",
    "n_distinct_words": "different words",
    "n_stutters": "words equal to the word before",
    "n_plain_words": "words that begin and end with a letter",
    "n_short_words": "plain words of at most three bytes, as most function words are",
    "n_sentence_ends": "words that end with a full stop",
}

_LETTER_MASK = np.frombuffer(
    byte_class(string.ascii_letters.encode() + bytes(range(0x80, 0x100))), bool
)
_TERMINAL_PUNCTUATION_MASK = np.frombuffer(byte_class(b".!?\"'"), bool)
_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
_SYMBOL_CHARS = byte_class(b"#*$%&|<>")
_UPPERCASE_CHARS = byte_class(string.ascii_uppercase.encode())
_EXCLAMATION_CHARS = byte_class(b"!?")
_NON_NEWLINE_CHARS = byte_class(bytes(set(range(256)) - set(b"\n")))
# Word trigrams compared per pass. In longer texts, trigrams are hash-partitioned by word ids across several passes.
_WINDOWS_AT_ONCE = 2**20


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a long column for each of ``SIGNALS``. All counts are exact, and 0 for a null or empty text.

    Long texts are processed in chunks. Only the vocabulary and a four-byte id per word are retained for the
    signals that compare words across the whole text.
    """
    return with_struct_fields(
        docs, apply_text_kernel(measure, ", ".join(f"{name} long" for name in SIGNALS))
    )


def measure(texts: Texts) -> Columns:
    signals = {name: np.zeros(len(texts), np.int64) for name in SIGNALS}
    vocabularies = []
    word_ids = []
    line_ends = []
    for chunk in texts.stretches():
        words = chunk.texts.words()
        for name, counts in _compute_word_signals(words).items():
            signals[name][chunk.rows] += counts
        vocabularies.append(words.vocabulary)
        word_ids.append(words.ids)
        line_ends.append(_find_line_ends(words, chunk.start))
    bounds = offsets(signals["n_words"])
    return (
        signals
        | _compute_repetition_signals(_unify_word_ids(vocabularies, word_ids), bounds)
        | _compute_line_signals(texts, np.concatenate(line_ends))
    )


def _count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _compute_word_signals(words: Words) -> Columns:
    """Compute the signals that can be summed across the chunks of a text."""
    texts = words.texts
    lengths = words.ends - words.starts
    last_bytes = words.texts.data[words.ends - 1]
    is_plain = _LETTER_MASK[texts.data[words.starts]] & _LETTER_MASK[last_bytes]
    return {
        "n_words": words.counts,
        "word_chars": np.diff(offsets(lengths)[words.bounds])
        - texts.count(_CONTINUATION_BYTES),
        "n_symbols": texts.count(_SYMBOL_CHARS),
        "n_capitals": texts.count(_UPPERCASE_CHARS),
        "n_exclamations": texts.count(_EXCLAMATION_CHARS),
        "n_plain_words": _count_per_segment(is_plain, words.bounds),
        "n_short_words": _count_per_segment(is_plain & (lengths <= 3), words.bounds),
        "n_sentence_ends": _count_per_segment(last_bytes == ord("."), words.bounds),
    }


def _unify_word_ids(
    vocabularies: list[pa.Array], word_ids: Iterable[np.ndarray]
) -> np.ndarray:
    """Re-encode the word ids of all chunks against one shared vocabulary and concatenate them."""
    encoded = pa.chunked_array(
        map(pa.DictionaryArray.from_arrays, word_ids, vocabularies)
    ).unify_dictionaries()
    return np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])


def _assign_pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based id, in order of first occurrence."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]


def _first_occurrence_mask(pair_ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(pair_ids), prepend=pair_ids.dtype.type(-1)) > 0


def _compute_repetition_signals(word_ids: np.ndarray, bounds: np.ndarray) -> Columns:
    """Compute the word repetition signals. ``word_ids`` must be assigned in order of first occurrence."""
    if len(bounds) > 2:
        # Re-encode so that no two texts share a word id.
        word_ids = _assign_pair_ids(
            np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), word_ids
        )
    num_buckets = len(word_ids) // _WINDOWS_AT_ONCE + 1
    is_repeated = np.zeros(len(word_ids), bool)
    bucket_ids = (word_ids[:-2] ^ word_ids[1:-1] ^ word_ids[2:]) % num_buckets
    cross_text_starts = (bounds[1:-1, None] - [1, 2]).ravel()
    bucket_ids[
        cross_text_starts[
            (cross_text_starts >= 0) & (cross_text_starts < len(bucket_ids))
        ]
    ] = -1
    for bucket in range(num_buckets):
        starts = np.flatnonzero(bucket_ids == bucket)
        trigram_ids = _assign_pair_ids(
            _assign_pair_ids(word_ids[starts], word_ids[1:][starts]),
            word_ids[2:][starts],
        )
        starts = starts[(np.bincount(trigram_ids) > 1)[trigram_ids]]
        is_repeated[starts] = is_repeated[1:][starts] = is_repeated[2:][starts] = True
    return {
        "n_repeat_words": _count_per_segment(is_repeated, bounds),
        "n_distinct_words": _count_per_segment(
            _first_occurrence_mask(word_ids), bounds
        ),
        "n_stutters": _count_per_segment(word_ids[1:] == word_ids[:-1], bounds),
    }


def _find_line_ends(words: Words, chunk_start: int) -> np.ndarray:
    """For each line in a chunk, return the block-relative offset of the final byte of its last word."""
    last_words = np.unique(
        np.searchsorted(words.starts, words.texts.words(_NON_NEWLINE_CHARS).ends) - 1
    )
    return chunk_start + words.ends[last_words[last_words >= 0]] - 1


def _compute_line_signals(texts: Texts, line_ends: np.ndarray) -> Columns:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    line_bounds = np.sort(np.concatenate([texts.bounds, newlines, newlines + 1]))
    line_indices = find_segment_indices(line_bounds, line_ends)
    # A line that spans several chunks has an end offset in each; keep only the last.
    is_last = np.roll(run_start_mask(line_indices), -1)
    line_indices = line_indices[is_last]
    line_ends = line_ends[is_last]
    content_ids = (
        Texts(texts.data, line_bounds)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()[line_indices]
    )
    text_indices = find_segment_indices(texts.bounds, line_ends)
    rows_by_signal = {
        "n_lines": text_indices,
        "n_dup_lines": text_indices[
            ~_first_occurrence_mask(_assign_pair_ids(text_indices, content_ids))
        ],
        "n_closed_lines": text_indices[
            _TERMINAL_PUNCTUATION_MASK[texts.data[line_ends]]
        ],
    }
    return {
        name: np.bincount(rows, minlength=len(texts))
        for name, rows in rows_by_signal.items()
    }

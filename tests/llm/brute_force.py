"""Reference implementations of the corpus operators that process one document at a time, without indexes."""

import math
import re
from collections import Counter, defaultdict

import xxhash

type Documents = list[tuple[int | None, str | None]]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def base_signals(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def benchmark_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def benchmark_hits(
    text: str | None, items: Documents, window: int
) -> tuple[set[int], list[str]]:
    """Return the positions of contaminated words and the ids of the matching benchmark items."""
    words = benchmark_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = benchmark_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if size else 0):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in matched_ids - {None})


def find_repeated_positions(
    sequences: list[tuple[int | None, tuple | bytes]], window: int
) -> list[set[int]]:
    """For each sequence, return the positions covered by a window that also occurs in a sequence with a lower id."""
    min_id_by_window = {}
    for doc_id, symbols in sorted(row for row in sequences if row[0] is not None):
        for start in range(len(symbols) - window + 1):
            min_id_by_window.setdefault(symbols[start : start + window], doc_id)
    return [
        {
            position
            for start in range(len(symbols) - window + 1)
            if doc_id is not None
            and min_id_by_window[symbols[start : start + window]] < doc_id
            for position in range(start, start + window)
        }
        for doc_id, symbols in sequences
    ]


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    groups = []
    for value in fingerprints:
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    return groups


def bm25_ranking(
    docs: Documents,
    items: Documents,
    top_k: int,
    k1_tenths: int = 8,
    b_percent: int = 90,
) -> list[tuple]:
    """Return each item's top BM25 matches as (item_id, rank, doc_id, score) rows."""
    term_freqs = [
        (doc_id, Counter(words))
        for doc_id, text in docs
        if (words := benchmark_words(text))
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    total_length = sum(counts.total() for _, counts in term_freqs)
    ranking = []
    for item_id, item_text in set(items):
        scored_docs = []
        for doc_id, counts in term_freqs:
            length_norm = (
                100
                - b_percent
                + b_percent * counts.total() * len(term_freqs) // total_length
            )
            score = sum(
                math.floor(
                    1000
                    * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * counts[term]
                    // (1000 * counts[term] + k1_tenths * length_norm)
                )
                for term in counts.keys() & benchmark_words(item_text)
            )
            scored_docs += [(doc_id, score)] * (score > 0)
        scored_docs.sort(key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0))
        ranking += [
            (item_id, rank, *entry)
            for rank, entry in enumerate(scored_docs[:top_k], start=1)
        ]
    return ranking


def phrase_counts(
    docs: list[tuple[str | None, str | None]], max_words: int
) -> dict[str, Counter]:
    """Count word n-grams per language from (lang, text) rows. The key () holds the total word count."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^ \t]+", segment))
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
    return counts


def find_collocations(
    docs: list[tuple], min_count: int, max_words: int, top_k: int, covered_percent: int
) -> list[tuple]:
    """Return each language's top collocations as (lang, rank, phrase, a, l, r, n, score) rows."""
    rows = []
    for lang, counts in phrase_counts(docs, max_words).items():
        candidates = {
            " ".join(words): freq
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        scored_phrases = []
        for phrase, freq in candidates.items():
            containing_freqs = (
                other_freq
                for other, other_freq in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if not any(
                100 * count >= covered_percent * freq for count in containing_freqs
            ):
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[words[:split]], counts[words[split:]])
                    for split in range(1, len(words))
                ]
                scores = [
                    1000 * freq * counts[()] // (left * right)
                    for left, right in split_counts
                ]
                scored_phrases.append(
                    (
                        phrase,
                        freq,
                        *split_counts[scores.index(min(scores))],
                        counts[()],
                        min(scores),
                    )
                )
        scored_phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [
            (lang, rank, *row)
            for rank, row in enumerate(scored_phrases[:top_k], start=1)
        ]
    return rows


def without_common_lines(
    docs: Documents, batches: list[Documents], min_length: int, min_documents: int
) -> list[tuple]:
    """Deduplicate lines that are common in ``batches`` and return (doc_id, n_lines, dropped_lines, kept_text) rows."""

    def normalize_lines(text: str | None) -> list[str]:
        return [line.strip(" \t\n\v\f\r") for line in lower_ascii(text).split("\n")]

    doc_ids_by_line = defaultdict(set)
    owner_by_line = {}
    rows = []
    for batch in batches:
        for doc_id, text in sorted(
            batch, key=lambda row: math.inf if row[0] is None else -row[0]
        ):
            for key in normalize_lines(text):
                doc_ids_by_line[key].add(doc_id)
                owner_by_line.setdefault(key, doc_id)
    for doc_id, text in docs:
        keys = normalize_lines(text)
        common_keys = {
            key
            for key in keys
            if len(key) >= min_length and len(doc_ids_by_line[key]) >= min_documents
        }
        drop_mask = [
            key in common_keys and owner_by_line[key] != doc_id for key in keys
        ]
        kept_text = text and "\n".join(
            line
            for line, is_dropped in zip(text.split("\n"), drop_mask)
            if not is_dropped
        )
        rows.append(
            (
                doc_id,
                len(keys),
                [line_no for line_no, is_dropped in enumerate(drop_mask) if is_dropped],
                kept_text,
            )
        )
    return rows


def min_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of sequences needed to pack the chunks, using exhaustive bin packing."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*packing[:index], used + length, *packing[index + 1 :]]))
            for packing in packings
            for index, used in enumerate([*packing, 0])
            if used + length <= capacity
        }
    return min(map(len, packings))

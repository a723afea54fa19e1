"""Rank a full corpus by BM25 for every benchmark item, without indexing or shuffling the corpus.

This is a reverse search: the inverted index is built over the items and broadcast. The first scan computes
each indexed term's document frequency. The second streams each document's term frequencies through the index
and keeps each item's top documents in a bounded heap. Tasks emit only their heap entries, which are then merged.
"""

import heapq
import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.items import BenchmarkBlocks
from cohortwise.llm.skew import top_n_per_key
from cohortwise.llm.tasks import WorkerCachedBroadcast, iter_text_blocks, text_bytes
from cohortwise.llm.texts import (
    Texts,
    byte_class,
    offsets,
    slice_by_weight,
    concat_ranges,
)
from cohortwise.workspace import map_partitions, materialize

_TERM_CHARS = byte_class(
    (string.digits + string.ascii_letters).encode() + bytes(range(0x80, 0x100))
)
# Sentinel term ID for the row of corpus-wide totals in the statistics table.
_ANY_TERM = -1
# This many of the longest posting lists (typically stop words) are scored with one dense matrix product.
_LONG_POSTINGS_THRESHOLD = 64
# Budget for postings plus (document, item) scores in one batch.
_MAX_CELLS = 2**20
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that ranks do not depend on summation order. k1 is in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return length normalization factors, in percent. Uses Python ints because the product may overflow int64."""
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * num_docs)
            // max(total_terms, 1)
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def rank_documents(
    docs: DataFrame, benchmark: DataFrame, top: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's ``top`` documents with a positive score.

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Terms are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Terms are deduplicated
    within each item. Ties are broken by ascending ``doc_id``, with nulls last.

    Every row of ``docs`` counts as a document, including duplicates. Null and empty texts have no terms, so they
    never match and are excluded from the corpus statistics. An item is a distinct pair of ``item_id`` (nullable)
    and ``text``. Long texts are processed in chunks without truncation. The result is empty if either input is
    empty. Extra columns are ignored.
    """
    if top < 1:
        raise ValueError("At least one document must be asked for.")
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    candidate_dfs = [
        _search_item_block(texts_df, items, id_type, top, bm25).withColumn(
            "block", F.lit(block_id)
        )
        for block_id, items in enumerate(BenchmarkBlocks(benchmark))
    ]
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked_df = top_n_per_key(
        reduce(DataFrame.union, candidate_dfs), ["block", "item"], order_by, top
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def _search_item_block(
    texts_df: DataFrame, items: pa.Table, id_type: str, top: int, bm25: Bm25
) -> DataFrame:
    """Return every task's top-k candidates for one block of items."""
    spark = texts_df.sparkSession
    index = WorkerCachedBroadcast(spark, _InvertedIndex, items)
    partial_stats_df = map_partitions(
        texts_df.select("text"),
        partial(_compute_term_statistics, index),
        "term long, holders long, uses long",
    )
    totals = partial_stats_df.groupBy("term").sum("holders", "uses").toArrow()
    statistics = spark.sparkContext.broadcast(tuple(_Statistics.of(totals, bm25)))
    schema = f"item long, item_id {id_type}, doc_id long, score long"
    candidates_df = map_partitions(
        texts_df, partial(_select_top_documents, index, statistics, top, bm25), schema
    )
    # The partition ID distinguishes candidates from duplicate rows, so the top-N merge can spread them across buckets.
    return materialize(candidates_df.withColumn("task", F.spark_partition_id()))


class _TermFrequencies(NamedTuple):
    """Document ``lengths`` and sparse (document, term, count) entries for indexed terms, sorted by document."""

    lengths: np.ndarray
    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class _InvertedIndex:
    """Map each term in a block of items to the items that contain it."""

    def __init__(self, items: pa.Table):
        words = Texts.of(items["text"]).lower().words(_TERM_CHARS)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        terms, item_indices = np.divmod(
            np.unique(words.ids.astype(np.int64) << 32 | words.owners), 2**32
        )
        dense_terms = np.argsort(-np.bincount(terms), kind="stable")[
            :_LONG_POSTINGS_THRESHOLD
        ]
        self._row_of = np.full(len(self.vocabulary), -1)
        self._row_of[dense_terms] = np.arange(len(dense_terms))
        is_dense = self._row_of[terms] >= 0
        self._matrix = np.zeros((len(dense_terms), len(items)))
        self._matrix[self._row_of[terms[is_dense]], item_indices[is_dense]] = 1
        self._postings = item_indices[~is_dense]
        self._sizes = np.bincount(terms[~is_dense], minlength=len(self.vocabulary))
        self._firsts = offsets(self._sizes)

    def count_terms(self, texts: Texts) -> _TermFrequencies:
        doc_lengths = np.zeros(len(texts), np.int64)
        partial_counts = []
        for chunk in texts.stretches(_TERM_CHARS):
            words = chunk.texts.lower().words(_TERM_CHARS)
            terms = words.ids_in(self.vocabulary)
            doc_lengths[chunk.rows] += words.counts
            partial_counts.append(
                np.unique(
                    (chunk.rows.start + words.owners << 32 | terms)[terms >= 0],
                    return_counts=True,
                )
            )
        doc_term_keys, counts = map(np.concatenate, zip(*partial_counts))
        doc_term_keys, inverse = np.unique(doc_term_keys, return_inverse=True)
        return _TermFrequencies(
            doc_lengths,
            *np.divmod(doc_term_keys, 2**32),
            np.bincount(inverse, counts).astype(np.int64),
        )

    def scores(
        self, term_freqs: _TermFrequencies, term_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Sum term scores over the items containing each term, yielding a (document, item) score matrix per batch."""
        num_items = len(self.item_ids)
        posting_counts = self._sizes[term_freqs.terms]
        doc_offsets = np.searchsorted(
            term_freqs.documents, np.arange(len(term_freqs.lengths) + 1)
        )
        for doc_slice in slice_by_weight(
            np.diff(offsets(posting_counts)[doc_offsets]) + num_items, _MAX_CELLS
        ):
            entries = slice(doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop])
            doc_indices = term_freqs.documents[entries] - doc_slice.start
            terms = term_freqs.terms[entries]
            rows = self._row_of[term_freqs.terms[entries]]
            # With so few dense terms, the sums stay far below 2**53 and are exact in float64.
            dense_scores = np.zeros(
                (doc_slice.stop - doc_slice.start, len(self._matrix))
            )
            dense_scores[doc_indices[rows >= 0], rows[rows >= 0]] = term_scores[
                entries
            ][rows >= 0]
            scores = (dense_scores @ self._matrix).astype(np.int64)
            flat_indices = (
                np.repeat(doc_indices * num_items, posting_counts[entries])
                + self._postings[
                    concat_ranges(self._firsts[terms], posting_counts[entries])
                ]
            )
            np.add.at(
                scores.ravel(),
                flat_indices,
                np.repeat(term_scores[entries], posting_counts[entries]),
            )
            yield doc_slice, scores


def _compute_term_statistics(
    shared: WorkerCachedBroadcast[_InvertedIndex], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's document frequency and occurrence count per indexed term, plus an ``_ANY_TERM`` total."""
    index = shared.get()
    doc_freqs, occurrences = np.zeros((2, len(index.vocabulary) + 1), np.int64)
    for block in iter_text_blocks(batches):
        term_freqs = index.count_terms(Texts.of(block["text"]))
        np.add.at(doc_freqs, term_freqs.terms, 1)
        np.add.at(occurrences, term_freqs.terms, term_freqs.counts)
        doc_freqs[_ANY_TERM] += np.count_nonzero(term_freqs.lengths)
        occurrences[_ANY_TERM] += term_freqs.lengths.sum()
    terms = np.append(np.flatnonzero(doc_freqs[:_ANY_TERM]), _ANY_TERM)
    yield pa.record_batch(
        {"term": terms, "holders": doc_freqs[terms], "uses": occurrences[terms]}
    )


class _Statistics(NamedTuple):
    """Corpus statistics: the count of documents with terms, total term occurrences, and IDFs of matched terms."""

    documents: int
    length: int
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, totals: pa.Table, bm25: Bm25) -> "_Statistics":
        terms, doc_freqs, occurrences = (
            column.to_numpy() for column in totals.sort_by("term").columns
        )
        num_docs, total_terms = (
            int(column[terms == _ANY_TERM].sum()) for column in (doc_freqs, occurrences)
        )
        idf_weights = np.array(
            [bm25.weight(doc_freq, num_docs) for doc_freq in doc_freqs.tolist()],
            np.int64,
        )
        return cls(num_docs, total_terms, terms, idf_weights)


class _TopKHeaps:
    """One bounded min-heap per item, holding its highest-scoring documents so far."""

    def __init__(self, num_items: int, size: int):
        self._size = size
        self._heaps = [[] for _ in range(num_items)]
        # Per-item admission thresholds: the minimum score and, for ties at that score, the maximum document ID.
        self._least_scores = np.ones(num_items, np.int64)
        self._greatest_ids = np.full(num_items, _MAX_ID)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        doc_indices, items = np.nonzero(scores >= self._least_scores)
        scores = scores[doc_indices, items]
        filled_ids = doc_ids.fill_null(_MAX_ID).to_numpy()[doc_indices]
        is_candidate = (scores > self._least_scores[items]) | (
            filled_ids <= self._greatest_ids[items]
        )
        candidates = (
            items[is_candidate].tolist(),
            scores[is_candidate].tolist(),
            doc_ids.take(doc_indices[is_candidate]).to_pylist(),
        )
        for item, score, doc_id in zip(*candidates):
            heap = self._heaps[item]
            push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
            push(heap, (score, -math.inf if doc_id is None else -doc_id))
        for item in set(candidates[0]):
            if len(heap := self._heaps[item]) == self._size:
                self._least_scores[item], self._greatest_ids[item] = heap[0][0], min(
                    -heap[0][1], _MAX_ID
                )

    def entries(self) -> dict[str, pa.Array]:
        entries = [entry for heap in self._heaps for entry in heap]
        return {
            "item": pa.array(
                [item for item, heap in enumerate(self._heaps) for _ in heap],
                pa.int64(),
            ),
            "doc_id": pa.array(
                [
                    None if negated_id == -math.inf else -negated_id
                    for _, negated_id in entries
                ],
                pa.int64(),
            ),
            "score": pa.array([score for score, _ in entries], pa.int64()),
        }


def _select_top_documents(
    shared: WorkerCachedBroadcast[_InvertedIndex],
    statistics: Broadcast,
    top: int,
    bm25: Bm25,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index = shared.get()
    corpus_stats = _Statistics(*statistics.value)
    heaps = _TopKHeaps(len(index.item_ids), top)
    for block in iter_text_blocks(batches):
        term_freqs = index.count_terms(Texts.of(block["text"]))
        length_factors = bm25.length_factors(
            term_freqs.lengths, corpus_stats.documents, corpus_stats.length
        )[term_freqs.documents]
        term_scores = corpus_stats.weights[
            np.searchsorted(corpus_stats.terms, term_freqs.terms)
        ] * bm25.saturation(term_freqs.counts, length_factors)
        for doc_slice, scores in index.scores(term_freqs, term_scores):
            heaps.offer(block["doc_id"][doc_slice], scores)
    entries = pa.record_batch(heaps.entries())
    yield entries.add_column(1, "item_id", index.item_ids.take(entries["item"]))

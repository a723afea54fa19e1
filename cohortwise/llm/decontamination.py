"""Find and remove benchmark passages in training documents.

Each task builds an FM-index once per shard of its documents and searches it for every benchmark n-gram.
The corpus is neither shuffled nor copied. Matching is exact and does not use hashes.
"""

import string
from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.limits import Limit
from cohortwise.llm.fm_index import FMIndex
from cohortwise.llm.items import BenchmarkBlocks
from cohortwise.llm.skew import sparse_left_join
from cohortwise.llm.tasks import (
    Columns,
    WorkerCachedBroadcast,
    apply_text_kernel,
    row_join_key,
    unique_column_name,
    with_struct_fields,
)
from cohortwise.llm.texts import (
    SPANS,
    Spans,
    Texts,
    byte_class,
    offsets,
    find_segment_indices,
    concat_ranges,
)
from cohortwise.workspace import materialize

# Bytes of document text per FM-index.
INDEX_BYTES = Limit("spark.cohortwise.llm.indexBytes", 2 * 2**20)
# Benchmark blocks searched against the same index. Further blocks need extra passes, which materialize only their hits.
BLOCKS_PER_PASS = 4

_WORD = byte_class(
    (string.digits + string.ascii_letters).encode() + bytes(range(0x80, 0x100))
)
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_FINDINGS = (
    f"n_words long, n_hit long, item_ids array<string>, spans {SPANS}, cut binary"
)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Flag and remove every occurrence of ``window`` consecutive words from a ``benchmark`` item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits, ASCII letters (case-insensitive)
    and non-ASCII characters. An item shorter than ``window`` is one n-gram, and one with no words matches nothing.

    Adds ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (the matched items, as sorted
    distinct strings), ``spans`` (merged byte ranges of the matched words) and ``clean_text`` (the text
    with those spans removed; null stays null). Matches of an item with a null id are removed but not listed.
    Each row's result depends only on its own text, so null or duplicate document ids have no effect.

    Long texts are processed in full, with one index per chunk, and empty input produces empty output. Other columns
    are passed through unless an output column of the same name overwrites them.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    key_col = unique_column_name(docs, "identity")
    findings_col = unique_column_name(docs, "findings")
    null_findings = F.lit(None).cast(f"struct<spans: {SPANS}, item_ids: array<string>>")
    findings = F.col(findings_col)

    def search_blocks(blocks: Sequence[pa.Table], previous: Column) -> Column:
        ngrams = WorkerCachedBroadcast(
            spark,
            lambda tables: [_BenchmarkNgrams(items, window) for items in tables],
            blocks,
        )
        index_bytes = INDEX_BYTES.get(spark)
        return apply_text_kernel(
            partial(_find_contamination, ngrams, window, index_bytes),
            _FINDINGS,
            index_bytes,
            previous.spans,
            previous.item_ids,
        )

    blocks = BenchmarkBlocks(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    )
    passes = batched(blocks, BLOCKS_PER_PASS)
    hit_dfs = []
    for _ in range((len(blocks) - 1) // BLOCKS_PER_PASS):
        pass_df = docs.select(
            row_join_key().alias(key_col),
            search_blocks(next(passes), null_findings).alias(findings_col),
        )
        hit_dfs.append(
            materialize(
                pass_df.where(findings.n_hit > 0).select(
                    key_col, f"{findings_col}.spans", f"{findings_col}.item_ids"
                )
            )
        )
    if hit_dfs:
        merged_findings = F.struct(
            *(
                F.flatten(F.collect_set(field)).alias(field)
                for field in ("spans", "item_ids")
            )
        )
        previous_hits = materialize(
            reduce(DataFrame.union, hit_dfs)
            .groupBy(key_col)
            .agg(merged_findings.alias(findings_col))
        )
        docs = sparse_left_join(
            docs.withColumn(key_col, row_join_key()), previous_hits, key_col
        ).drop(key_col)
    docs = docs.withColumn(
        findings_col,
        search_blocks(next(passes), findings if hit_dfs else null_findings),
    )
    output_cols = [
        findings[field].alias(field)
        for field in ("n_words", "n_hit", "item_ids", "spans")
    ]
    clean_text = F.coalesce(findings.cut.cast("string"), F.col("text")).alias(
        "clean_text"
    )
    return with_struct_fields(docs, F.struct(*output_cols, clean_text)).drop(
        findings_col
    )


def scrub(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Repeat ``decontaminate`` until no matches remain, since the words around a removed span may form a new match.

    Adds ``clean_text`` and ``words_left``, which is null for unchanged texts. Only changed texts are materialized
    and searched again. Edge cases and other columns are handled as in ``decontaminate``.
    """
    keyed_docs = docs.select(
        row_join_key().alias("identity"),
        F.struct("*").alias("row"),
        F.col("text").cast("string"),
    )
    pending, iterations = keyed_docs, []
    while not iterations or not pending.isEmpty():
        cleaned = decontaminate(pending, benchmark, window).where(
            "true" if iterations else "n_hit > 0"
        )
        columns = [
            "identity",
            "row",
            "clean_text AS text",
            "n_words - n_hit AS words_left",
            "n_hit > 0 AS changed",
        ]
        iterations.append(materialize(cleaned.selectExpr(*columns).hint("rebalance")))
        pending = iterations[-1].where("changed")
    flagged = sparse_left_join(
        keyed_docs,
        materialize(iterations[0].select("identity", "changed").distinct()),
        "identity",
    )
    converged = reduce(DataFrame.union, iterations).where("NOT changed")
    combined = flagged.where("changed IS NULL").unionByName(
        converged, allowMissingColumns=True
    )
    result_col = unique_column_name(docs, "result")
    result = F.struct(F.col("text").alias("clean_text"), "words_left").alias(result_col)
    return with_struct_fields(combined.select("row.*", result), F.col(result_col)).drop(
        result_col
    )


class _BenchmarkNgrams:
    """The distinct n-grams in a block of benchmark items, with an inverted index from n-gram to items."""

    def __init__(self, items: pa.Table, window: int):
        words = Texts.of(items["text"]).lower().words(_WORD)
        starts, lengths = words.windows(window)
        encoded_ngrams = Texts(words.ids.view(np.uint8), 4 * words.bounds).excerpts(
            4 * starts, 4 * lengths
        )
        ngram_ids = encoded_ngrams.to_arrow().dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            ngram_ids, return_index=True, return_counts=True
        )
        self._vocabulary = words.vocabulary
        self._word_ids = words.ids
        self._starts = starts[first_indices].astype(np.int32)
        self._lengths = lengths[first_indices].astype(np.int32)
        self._holders = words.owners[starts[np.argsort(ngram_ids)]].astype(np.int32)
        self._holder_bounds = offsets(counts).astype(np.int32)
        self._item_ids = items["item_id"].to_numpy()

    def find(
        self, index: FMIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram id, position and length of every match in an index built over ``vocabulary``."""
        symbols = (
            pc.add(pc.index_in(self._vocabulary, vocabulary), _FIRST_WORD)
            .fill_null(-1)
            .to_numpy()
        )
        ngram_ids, positions = index.find(
            symbols.astype(np.int32)[self._word_ids], self._starts, self._lengths
        )
        return ngram_ids, positions, self._lengths[ngram_ids]

    def items(self, documents: np.ndarray, ngram_ids: np.ndarray) -> pd.DataFrame:
        """Map the n-grams matched in each document to the benchmark items that contain them."""
        documents, ngram_ids = _distinct_pairs(documents, ngram_ids)
        counts = self._holder_bounds[ngram_ids + 1] - self._holder_bounds[ngram_ids]
        item_indices = self._holders[
            concat_ranges(self._holder_bounds[ngram_ids], counts)
        ]
        documents, item_indices = _distinct_pairs(
            np.repeat(documents, counts), item_indices
        )
        return pd.DataFrame(
            {"document": documents, "item_id": self._item_ids[item_indices]}
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)


def _find_contamination(
    shared: WorkerCachedBroadcast[list[_BenchmarkNgrams]],
    window: int,
    index_bytes: int,
    texts: Texts,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> Columns:
    """Index one shard, search it for all benchmark n-grams, and merge the matches with those of earlier passes."""
    previous = Spans.of(earlier_spans, texts.bounds)
    hits = [np.array([previous.starts, previous.ends])]
    matched_items = []
    for chunk in texts.stretches(_WORD, window - 1, index_bytes):
        words = chunk.texts.lower().words(_WORD)
        index = FMIndex(
            np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT)
        )
        for ngrams in shared.get():
            ngram_ids, positions, lengths = ngrams.find(index, words.vocabulary)
            # Index positions are offset by one end-of-document symbol for each preceding document.
            documents = find_segment_indices(
                words.bounds + np.arange(len(words.bounds)), positions
            )
            spans = words.in_bytes(
                Spans.union(
                    positions - documents, positions - documents + lengths, words.bounds
                )
            )
            hits.append(chunk.start + np.array([spans.starts, spans.ends]))
            matched_items.append(ngrams.items(chunk.rows.start + documents, ngram_ids))
    word_counts, hit_counts, spans = texts.cover(_WORD, *np.hstack(hits))
    return {
        "n_words": word_counts,
        "n_hit": hit_counts,
        "item_ids": _merge_item_ids(pd.concat(matched_items), earlier_items),
        "spans": spans.to_arrow(),
        "cut": texts.remainders(spans),
    }


def _merge_item_ids(found: pd.DataFrame, earlier_items: pa.Array) -> pa.Array:
    earlier_pairs = pa.table(
        {
            "document": earlier_items.value_parent_indices(),
            "item_id": earlier_items.flatten(),
        }
    ).to_pandas()
    pairs = (
        pd.concat([found, earlier_pairs])
        .dropna()
        .drop_duplicates()
        .sort_values(["document", "item_id"])
    )
    bounds = np.searchsorted(pairs["document"], np.arange(len(earlier_items) + 1))
    return pa.ListArray.from_arrays(bounds, pa.array(pairs["item_id"], pa.string()))

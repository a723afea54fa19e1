"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

A corpus has several n-grams per word, nearly all of them rare. The first pass shuffles under two bytes per
n-gram into Misra-Gries summaries, which retain every frequent n-gram as a candidate. The second pass builds
strings only for n-grams that match a candidate and counts them exactly. Self-joins on the counts give the scores.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.bloom import BloomFilter
from cohortwise.llm.misra_gries import SUMMARY_SCHEMA, FrequentKeys
from cohortwise.llm.shards import MESSAGE_SCHEMA, pack, unpack
from cohortwise.llm.skew import skew_aware_left_join, top_n_per_key
from cohortwise.llm.tasks import iter_text_blocks, text_bytes
from cohortwise.llm.texts import Stretch, Texts, byte_class, mix64
from cohortwise.workspace import map_partitions, materialize

UNKNOWN_LANGUAGE = "und"

# Delimiters that a phrase cannot span.
_STOPS = b".,;:!?\n\v\f\r"
_STOP = byte_class(_STOPS)
_WORD = byte_class(bytes(set(range(256)) - set(_STOPS + b" \t")))
_COUNTS = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.binary(),
        "words": pa.int32(),
        "uses": pa.int64(),
    }
)
# Bytes of counts a task buffers before aggregating them. The result is flushed if it still exceeds half of this.
_HELD_BYTES = 32 * 2**20
_EXPECTED_WORD_BYTES = 6
_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    longest: int = 5,
    top: int = 2000,
    covered_percent: int = 100,
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``longest`` words that occur at least ``min_count`` times.

    The output has ``lang``, ``rank``, ``phrase``, the phrase count ``a``, the language's word count ``n`` and
    ``score`` = floor(1000 * a * n / (l * r)), where ``l`` and ``r`` are the counts of the left and right parts at
    the phrase's lowest-scoring split. Ties go to the first split. A phrase is dropped if a longer phrase contains it
    and has at least ``covered_percent`` of its count. Ranking is by score (descending), count (descending), then
    phrase bytes.

    See ``frequent_phrases`` for tokenization, language handling and edge cases.
    """
    counts = materialize(frequent_phrases(docs, min_count, longest))
    splits = _drop_subsumed_phrases(
        counts.where("words > 1"), covered_percent
    ).selectExpr(*_KEY, "words", "uses AS a", "explode(sequence(1, words - 1)) AS cut")
    part_exprs = {
        "l": "substring_index(phrase, ' ', cut)",
        "r": "substring_index(phrase, ' ', cut - words)",
    }
    base_splits = splits = materialize(splits)
    for side, part_expr in part_exprs.items():
        part_counts = counts.where(F.col("words") < longest).selectExpr(
            "lang", "phrase AS part", f"uses AS {side}"
        )
        splits, skew_reference = (
            df.withColumn("part", F.expr(part_expr)) for df in (splits, base_splits)
        )
        splits = skew_aware_left_join(
            splits, part_counts, ["lang", "part"], skew_reference
        )
    splits = skew_aware_left_join(
        splits,
        counts.where("words = 0").selectExpr("lang", "uses AS n"),
        ["lang"],
        base_splits,
    )

    score_expr = "CAST(a AS DECIMAL(38)) * n * 1000 div (CAST(l AS DECIMAL(38)) * r)"
    min_splits = splits.groupBy(*_KEY, "a", "n").agg(
        F.expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest")
    )
    scored = materialize(min_splits.select(*_KEY, "a", "n", "weakest.*"))
    ranked = top_n_per_key(
        scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top
    )
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def frequent_phrases(
    docs: DataFrame, min_count: int = 100, longest: int = 5
) -> DataFrame:
    """Return exact per-language counts of phrases of up to ``longest`` words that occur at least ``min_count`` times.

    The output has ``lang``, ``phrase``, ``words`` and ``uses``. The empty phrase (0 words) holds the total word count.
    Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces and tabs. A-Z are
    lowercased, a phrase's words are joined by a single space, and overlapping occurrences are counted.

    A null ``lang`` becomes "und". Null and empty texts have no words, ids are ignored, and duplicate rows are each
    counted. Long texts are processed in full, chunk by chunk. Empty input produces no rows, and other
    columns are ignored.
    """
    if min_count < 1 or longest < 1:
        raise ValueError(
            "The least count and the longest phrase must both be positive."
        )
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), F.xxhash64(lang).alias("salt"), text_bytes().alias("text")
    )
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    search = FrequentKeys.planned(
        spark, min_count, longest * corpus_bytes // _EXPECTED_WORD_BYTES
    )

    summaries = map_partitions(
        texts.drop("lang"), partial(_summarize_ngrams, search, longest), SUMMARY_SCHEMA
    )
    candidate_filter = spark.sparkContext.broadcast(
        BloomFilter.of(materialize(search.survivors(summaries))).words
    )
    messages = map_partitions(
        texts,
        partial(_pack_partial_counts, search, candidate_filter, longest),
        MESSAGE_SCHEMA,
    )
    messages = messages.repartition(search.partitions, "address")
    partial_counts = map_partitions(
        messages,
        _merge_partial_counts,
        "lang string, phrase binary, words int, uses long",
    )
    totals = (
        partial_counts.groupBy(*_KEY, "words")
        .agg(F.sum("uses").alias("uses"))
        .where(F.col("uses") >= min_count)
    )
    return totals.withColumn("phrase", F.col("phrase").cast("string"))


def _drop_subsumed_phrases(phrases: DataFrame, covered_percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``covered_percent`` of their count.

    A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    """
    subphrase_expr = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    subphrases = phrases.where("words > 2").selectExpr(
        "lang", f"{subphrase_expr} AS phrase", "words - 1 AS words", "uses AS covered"
    )
    coverage = phrases.unionByName(subphrases, allowMissingColumns=True).groupBy(
        *_KEY, "words"
    )
    coverage = coverage.agg(
        F.max("uses").alias("uses"), F.max("covered").alias("covered")
    )
    return coverage.where(
        f"covered IS NULL OR 100 * covered < {int(covered_percent)} * uses"
    ).drop("covered")


class _NgramBuilder:
    """Builds a text chunk's n-grams one word at a time. An n-gram is extended only if its successor was kept too."""

    def __init__(self, chunk: Stretch, salts: np.ndarray):
        self.words = words = chunk.texts.lower().words(_WORD)
        self._word_hashes = words.hashes()
        self._repeated = chunk.repeated
        self._opens_piece = np.zeros(len(words) + 1, bool)
        self._opens_piece[
            np.searchsorted(words.starts, np.flatnonzero(chunk.texts.where(_STOP)))
        ] = True
        self._opens_piece[words.bounds] = True
        self.length = 1
        self.starts = np.arange(len(words))
        self.hashes = mix64(
            self._word_hashes + salts[chunk.rows].view(np.uint64)[words.owners]
        )

    @property
    def unseen(self) -> slice:
        """The slice of n-grams not already covered by the previous, overlapping chunk."""
        return slice(
            np.searchsorted(self.starts, self._repeated - self.length + 1), None
        )

    def keep(self, chosen: np.ndarray) -> None:
        self.starts, self.hashes = self.starts[chosen], self.hashes[chosen]

    def grow(self) -> np.ndarray:
        """Extend the n-grams by one word and return the previous indices of those that were extended."""
        extendable = np.flatnonzero(
            (np.diff(self.starts) == 1)
            & ~self._opens_piece[self.starts[:-1] + self.length]
        )
        self.keep(extendable)
        self.hashes = mix64(self.hashes + self._word_hashes[self.starts + self.length])
        self.length += 1
        return extendable

    def spell(self, starts: np.ndarray) -> pa.Array:
        tokens = self.words.spellings.take(
            (starts[:, None] + np.arange(self.length)).ravel()
        )
        phrases = pa.LargeListArray.from_arrays(
            self.length * np.arange(len(starts) + 1), tokens
        )
        return pc.binary_join(phrases, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )


def _summarize_ngrams(
    search: FrequentKeys, longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_slots() -> Iterator[np.ndarray]:
        for block in iter_text_blocks(batches):
            for chunk in Texts.of(block["text"]).stretches(_WORD, longest - 1):
                ngrams = _NgramBuilder(chunk, block["salt"].to_numpy())
                yield search.slots(ngrams.hashes[ngrams.unseen])
                while ngrams.length < longest:
                    ngrams.grow()
                    yield search.slots(ngrams.hashes[ngrams.unseen])

    return search.summarize(iter_slots())


def _pack_partial_counts(
    search: FrequentKeys,
    survivors: Broadcast,
    longest: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's exact counts and compress them into a message for each hash partition."""
    for counts in _combine_counts(
        _count_candidates(search, BloomFilter(survivors.value), longest, batches)
    ):
        yield from pack(
            counts.select(_COUNTS.names), counts["partition"].to_numpy()
        ).to_batches()


def _merge_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for counts in _combine_counts(
        unpack(batch[row : row + 1], _COUNTS)
        for batch in batches
        for row in range(len(batch))
    ):
        yield from counts.to_batches()


def _combine_counts(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Sum ``uses`` grouped by all other columns, flushing partial results to keep memory bounded."""

    def aggregate_buffer() -> pa.Table:
        column_names = buffer[0].column_names
        groups = pa.concat_tables(buffer).group_by(column_names[:-1], use_threads=False)
        return groups.aggregate([("uses", "sum")]).rename_columns(column_names)

    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        if (buffered_bytes := buffered_bytes + table.nbytes) > _HELD_BYTES:
            buffer = [aggregate_buffer()]
            if 2 * (buffered_bytes := buffer[0].nbytes) > _HELD_BYTES:
                yield buffer.pop()
                buffered_bytes = 0
    if buffer:
        yield aggregate_buffer()


def _count_candidates(
    search: FrequentKeys,
    survivors: BloomFilter,
    longest: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.Table]:
    def build_table(
        hashes: np.ndarray,
        langs: pa.Array,
        phrases: pa.Array,
        num_words: int,
        counts: np.ndarray,
    ) -> pa.Table:
        table = pa.table(
            [langs, phrases, np.full(len(counts), num_words, np.int32), counts],
            schema=_COUNTS,
        )
        return table.add_column(
            0, "partition", pa.array((search.slots(hashes) >> 32).astype(np.int32))
        )

    for block in iter_text_blocks(batches):
        for chunk in Texts.of(block["text"]).stretches(_WORD, longest - 1):
            ngrams, langs = (
                _NgramBuilder(chunk, block["salt"].to_numpy()),
                block["lang"][chunk.rows].dictionary_encode(),
            )
            words, lang_names = ngrams.words, langs.dictionary
            # N-grams share an id only if their language and all their words match, regardless of hash collisions.
            ids = lang_ids = langs.indices.to_numpy().astype(np.int64)[words.owners]
            counts = np.bincount(ids[ngrams.unseen], minlength=len(lang_names))
            yield build_table(
                np.zeros(len(lang_names), np.uint64),
                lang_names,
                pa.repeat(b"", len(lang_names)),
                0,
                counts,
            )
            while len(ids) and ngrams.length <= longest:
                candidates = np.flatnonzero(
                    survivors.may_hold(search.slots(ngrams.hashes))
                )
                ngrams.keep(candidates)
                ids, uniques = pd.factorize(
                    ids[candidates] * len(words)
                    + words.ids[ngrams.starts + ngrams.length - 1]
                )
                representatives = np.empty(len(uniques), np.int64)
                representatives[ids] = np.arange(len(ids))
                starts, counts = ngrams.starts[representatives], np.bincount(
                    ids[ngrams.unseen], minlength=len(uniques)
                )
                phrases = ngrams.spell(starts)
                yield build_table(
                    ngrams.hashes[representatives],
                    lang_names.take(lang_ids[starts]),
                    phrases,
                    ngrams.length,
                    counts,
                )
                ids = ids[ngrams.grow()]

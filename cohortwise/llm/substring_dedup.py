"""Word-level substring deduplication: removes passages found in an earlier document using Aho-Corasick automata.

1. Count anchors across the corpus and fingerprint the windows at duplicate anchors.
2. Find the earliest occurrence of each fingerprint. Consecutive windows of a document that map to
   consecutive windows of an earlier document are merged into one duplicate passage.
3. Fetch each passage's text from that earlier document, verify it, and send it to the shards with duplicates.
4. On each shard, compile the passages into automata and run all of the shard's documents through them.

An automaton contains only the passages its shard needs, so its size does not grow with the corpus. Fingerprints
only generate candidates: a word is removed only when an automaton matches it, and if two different windows share
a fingerprint, all windows with that fingerprint are rehashed. Hash collisions therefore cannot cause false
positives or false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwise.limits import Limit
from cohortwise.llm.anchors import (
    AnchorSelector,
    hash_ngrams,
    find_duplicate_anchors,
    filter_duplicate_runs,
    build_count_messages,
)
from cohortwise.llm.bloom import BloomFilter
from cohortwise.llm.parts import split_documents
from cohortwise.llm.shards import (
    SHARD_BYTES,
    Routes,
    Shard,
    ShardedCorpus,
    find_key_indices,
    all_reduce_by_key,
    unpack,
)
from cohortwise.llm.skew import sparse_left_join
from cohortwise.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    to_arrow_table,
    apply_text_kernel,
    row_join_key,
    unique_column_name,
    with_struct_fields,
)
from cohortwise.llm.texts import (
    NON_SPACE,
    SPANS,
    Spans,
    Texts,
    Words,
    find_segment_indices,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    mix64,
)
from cohortwise.workspace import materialize

# Maximum passage words per automaton, at about 200 bytes per word. A shard with more builds several automata.
AUTOMATON_WORDS = Limit("spark.cohortwise.llm.automatonWords", 2**19)
# Fingerprint width in bits for the first round. Fewer bits add rounds but do not change the result.
FINGERPRINT_BITS = Limit("spark.cohortwise.llm.fingerprintBits", 64)

# A fingerprint, its earliest occurrence (document id, shard and word offset) and whether a later document has it.
_SIGHTINGS = pa.schema(
    {
        "key": pa.uint64(),
        "recurs": pa.bool_(),
        "earliest": pa.int64(),
        "home": pa.int32(),
        "position": pa.int32(),
        "sender": pa.int32(),
    }
)
# Join key for requests: the location of a passage's earliest occurrence and the digest the requesting shard expects.
_REQUEST = ["home", "position", "words", "region", "asked"]
_FINDINGS = pa.schema(
    {
        "identity": pa.struct({"doc_id": pa.int64(), "digest": pa.int64()}),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "disputed": pa.list_(pa.int64()),
    }
)
_SIGNS_PER_WORD = 2


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are runs of characters other than ASCII whitespace, compared without normalization. Adds ``n_words``,
    ``n_removed``, ``spans`` (the merged byte ranges removed) and ``kept_text`` (the text with those spans removed
    and no other changes; null stays null). Windows are matched against the original input. Duplicates within a
    document, or between rows with the same id, are kept. Rows with a null id are left unchanged and never cause
    removals from other rows.

    Long texts are not truncated; they are split into overlapping parts across shards. Empty input gives empty output.
    Other columns are passed through unless an output column of the same name replaces them.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    key_col = unique_column_name(docs, "identity")
    matched_col = unique_column_name(docs, "matched")
    spans_by_row = _find_matching_spans(docs, window).groupBy(
        F.col("identity").alias(key_col)
    )
    matches_df = materialize(
        spans_by_row.agg(F.flatten(F.collect_set("spans")).alias(matched_col))
    )
    joined_df = sparse_left_join(
        docs.withColumn(key_col, row_join_key()), matches_df, key_col
    )
    schema = f"n_words long, n_removed long, spans {SPANS}, kept_text binary"
    deduped_df = with_struct_fields(
        joined_df,
        apply_text_kernel(
            _remove_matched_spans, schema, BLOCK_BYTES, F.col(matched_col)
        ),
    ).drop(key_col, matched_col)
    return deduped_df.withColumn(
        "kept_text", F.coalesce(F.col("kept_text").cast("string"), F.col("text"))
    )


@dataclass(frozen=True)
class _Fingerprinting:
    """Window hashing settings for one round. Retries cover only fingerprints that collided in the previous round."""

    window: int
    bits: int
    seed: int = 0
    earlier: "_Fingerprinting | None" = None
    disputed: Broadcast | None = None

    def again(self, disputed: DataFrame) -> "_Fingerprinting":
        bloom_broadcast = disputed.sparkSession.sparkContext.broadcast(
            BloomFilter.of(disputed).words
        )
        return _Fingerprinting(
            self.window, min(4 * self.bits, 64), self.seed + 1, self, bloom_broadcast
        )

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            mix64(hash_ngrams(word_hashes, self.window)[starts])
            >> 64 - self.bits
            << 64 - self.bits
        )

    def open_among(self, words: Words, starts: np.ndarray) -> np.ndarray:
        if self.earlier is None:
            return starts
        starts = self.earlier.open_among(words, starts)
        previous_keys = self.earlier.keys(words.hashes(self.earlier.seed), starts)
        return starts[BloomFilter(self.disputed.value).may_hold(previous_keys)]


def _find_matching_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``identity`` and byte ``spans`` of every document part in which an automaton matches a passage."""
    spark, round_dfs = docs.sparkSession, []
    corpus = ShardedCorpus(
        split_documents(
            docs.where("doc_id IS NOT NULL"), SHARD_BYTES.get(spark) // 6, window - 1
        )
    )
    fingerprinting = _Fingerprinting(window, FINGERPRINT_BITS.get(spark))
    schema = from_arrow_schema(_FINDINGS)
    while True:
        match_fn = partial(_match_passages, fingerprinting, AUTOMATON_WORDS.get(spark))
        round_dfs.append(
            materialize(
                corpus.deliver(
                    _recurring_passages(corpus, fingerprinting), match_fn, schema
                )
            )
        )
        if (collisions_df := round_dfs[-1].select(F.explode("disputed"))).isEmpty():
            return reduce(DataFrame.union, round_dfs).where("spans IS NOT NULL")
        fingerprinting = fingerprinting.again(collisions_df)


def _recurring_passages(
    corpus: ShardedCorpus, fingerprinting: _Fingerprinting
) -> DataFrame:
    """Return each passage and its earliest document id, addressed to every shard with a candidate duplicate."""
    anchoring = AnchorSelector(fingerprinting.window, corpus.size)
    routes = corpus.routes
    duplicate_anchors_df = find_duplicate_anchors(
        corpus.scan(partial(_count_anchors, anchoring, routes)), routes
    )
    occurrences_df = corpus.deliver(
        duplicate_anchors_df,
        partial(_send_occurrences, anchoring, fingerprinting, routes),
    )
    earliest_df = all_reduce_by_key(
        occurrences_df,
        routes,
        _SIGHTINGS,
        _keep_earliest_occurrences,
        _has_earlier_occurrence,
    )
    schema = ", ".join(
        f"{name} long not null" for name in ("home", "position", "words", "address")
    )
    schema += ", asked binary not null"
    # Both consumers of the requests reuse this shuffle. The region salts hot passages requested by every shard.
    requests_df = corpus.deliver(
        earliest_df, partial(_request_passages, fingerprinting), schema
    ).repartition("address")
    requests_df = requests_df.withColumn(
        "region", F.expr(f"coalesce(address div {routes.fan_in}, 0)")
    )
    distinct_requests_df = (
        requests_df.select(_REQUEST).distinct().withColumn("address", F.col("home"))
    )
    schema = f"{requests_df.select(_REQUEST).schema.toDDL()}, earliest long, verified boolean, passage binary"
    passages_df = corpus.deliver(distinct_requests_df, _fetch_passages, schema)
    return requests_df.join(passages_df.hint("merge"), _REQUEST).drop("region", "asked")


def _count_anchors(anchoring: AnchorSelector, routes: Routes, shard: Shard) -> pa.Table:
    words = shard.texts.words()
    return build_count_messages(
        routes, shard.number, anchoring.runs(words.hashes(), words.bounds)
    )


def _send_occurrences(
    anchoring: AnchorSelector,
    fingerprinting: _Fingerprinting,
    routes: Routes,
    shard: Shard,
    answers: pa.Table,
) -> pa.Table:
    words = shard.texts.words()
    hashes = words.hashes()
    runs, _ = filter_duplicate_runs(anchoring.runs(hashes, words.bounds), answers)
    positions = fingerprinting.open_among(
        words, concat_ranges(runs.first, runs.windows)
    )
    doc_ids = shard.doc_ids[find_segment_indices(words.bounds, positions)]
    shard_ids = np.full(len(positions), shard.number)
    keys = fingerprinting.keys(
        words.hashes(fingerprinting.seed) if fingerprinting.seed else hashes, positions
    )
    has_duplicate = np.zeros(len(positions), bool)
    columns = {
        "key": keys,
        "recurs": has_duplicate,
        "earliest": doc_ids,
        "home": shard_ids,
        "position": positions,
        "sender": shard_ids,
    }
    return routes.send(
        shard.number, _keep_earliest_occurrences(to_arrow_table(columns, _SIGHTINGS))
    )


def _keep_earliest_occurrences(sightings: pa.Table) -> pa.Table:
    """Return the earliest occurrence of each key. Rows stay in text order, which compresses best."""
    order = pc.sort_indices(
        sightings,
        [(name, "ascending") for name in ("key", "earliest", "home", "position")],
    )
    keys, doc_ids, has_duplicate = (
        sightings[name].take(order).to_numpy() for name in ("key", "earliest", "recurs")
    )
    group_starts = np.flatnonzero(run_start_mask(keys))
    has_duplicate = np.logical_or.reduceat(has_duplicate, group_starts) | (
        np.maximum.reduceat(doc_ids, group_starts) > doc_ids[group_starts]
    )
    earliest_rows = order.to_numpy()[group_starts]
    input_order = np.argsort(earliest_rows)
    return sightings.take(earliest_rows[input_order]).set_column(
        1, "recurs", pa.array(has_duplicate[input_order])
    )


def _has_earlier_occurrence(own: pa.Table, totals: pa.Table) -> np.ndarray:
    return own["recurs"].to_numpy() | (
        totals["earliest"].to_numpy() < own["earliest"].to_numpy()
    )


def _request_passages(
    fingerprinting: _Fingerprinting, shard: Shard, answers: pa.Table
) -> pa.Table:
    """Merge consecutive windows found in an earlier document into passage requests, keyed by source location."""
    occurrences = unpack(answers, _SIGHTINGS)
    words = shard.texts.words()
    window = fingerprinting.window
    starts = fingerprinting.open_among(
        words,
        concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0)),
    )
    rows = find_key_indices(
        fingerprinting.keys(words.hashes(fingerprinting.seed), starts), occurrences
    )
    starts, rows = starts[rows >= 0], rows[rows >= 0]
    text_indices = find_segment_indices(words.bounds, starts)
    is_duplicate = (
        occurrences["earliest"].to_numpy()[rows] < shard.doc_ids[text_indices]
    )
    source_doc_ids, source_shards, source_positions = (
        occurrences[name].to_numpy()[rows[is_duplicate]]
        for name in ("earliest", "home", "position")
    )
    row_numbers = np.arange(len(source_positions))
    run_keys = (
        text_indices[is_duplicate],
        source_doc_ids,
        source_shards,
        starts[is_duplicate] - row_numbers,
        source_positions - row_numbers,
    )
    run_starts = np.flatnonzero(
        np.logical_or.reduce([run_start_mask(values) for values in run_keys])
    )
    lengths = np.diff(run_starts, append=len(row_numbers)) + window - 1
    requests = {
        "home": source_shards[run_starts].astype(np.int64),
        "position": source_positions[run_starts].astype(np.int64),
        "words": lengths,
        "address": np.full(len(run_starts), shard.number),
        "asked": _compute_digests(
            words.phrases(starts[is_duplicate][run_starts], lengths)
        ),
    }
    return pa.table(requests).group_by(list(requests), use_threads=False).aggregate([])


def _compute_digests(passages: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [blake2b(passage, digest_size=20).digest() for passage in passages], pa.binary()
    )


def _fetch_passages(shard: Shard, wanted: pa.Table) -> pa.Table:
    words = shard.texts.words()
    starts = wanted["position"].to_numpy()
    passages = pa.array(
        words.phrases(starts, wanted["words"].to_numpy()), pa.binary(), size=len(wanted)
    )
    response_columns = {
        "earliest": shard.doc_ids[find_segment_indices(words.bounds, starts)],
        "verified": pc.equal(
            _compute_digests(passage.as_buffer() for passage in passages),
            wanted["asked"],
        ),
        "passage": passages,
    }
    return pa.table({name: wanted[name] for name in _REQUEST} | response_columns)


def _match_passages(
    fingerprinting: _Fingerprinting, most_words: int, shard: Shard, passages: pa.Table
) -> pa.Table:
    """Return one row per text containing a verified passage, plus one with the unverified passages' fingerprints."""
    words = shard.texts.words()
    verified = passages.filter(passages["verified"])
    passage_words = Texts.of(verified["passage"]).words()
    encoded_passages = _encode_word_ids(passage_words.ids)
    encoded_texts = _encode_word_ids(words.ids_in(passage_words.vocabulary))
    patterns = _split_overlapping_passages(
        verified, passage_words.bounds, fingerprinting.window
    )
    removed = Spans.union(*np.empty((2, 0), np.int64), words.bounds)
    for batch in slice_by_weight(patterns[:, 1], most_words):
        matched_ranges = _iter_matched_ranges(
            _compile(encoded_passages, patterns[batch]),
            encoded_texts,
            words.bounds.tolist(),
            shard.doc_ids.tolist(),
        )
        starts, ends = (
            np.fromiter(chain.from_iterable(matched_ranges), np.int64).reshape(-1, 2).T
        )
        removed = Spans.union(
            np.append(removed.starts, starts),
            np.append(removed.ends, ends),
            words.bounds,
        )
    spans = words.in_bytes(removed).to_arrow(shard.column("offset").to_numpy())
    matches = pa.table({"identity": shard.column("identity"), "spans": spans}).filter(
        removed.covered() > 0
    )

    unverified_words = Texts.of(
        passages["passage"].filter(pc.invert(passages["verified"]))
    ).words()
    keys = fingerprinting.keys(
        unverified_words.hashes(fingerprinting.seed),
        unverified_words.windows(fingerprinting.window)[0],
    )
    collisions = pa.table({"disputed": [np.unique(keys).view(np.int64)]})
    return pa.concat_tables([matches, collisions], promote_options="default").cast(
        _FINDINGS
    )


def _split_overlapping_passages(
    passages: pa.Table, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Split passages wherever another from the same source starts or ends, so no window is in two patterns.

    At most one pattern then ends at any word of a text, regardless of how the passages nest. Returns each
    pattern's start (a word offset on the same scale as ``bounds``), length and earliest document id.
    """
    starts = passages["home"].to_numpy() << 32 | passages["position"].to_numpy()
    order = np.argsort(starts)
    starts, ends = starts[order], (starts + np.diff(bounds) - window + 1)[order]
    # Running argmax: the index of the passage with the largest end among those started so far.
    max_end_indices = np.maximum.accumulate(
        np.arange(len(ends)) * (ends == np.maximum.accumulate(ends))
    )
    split_points = np.unique([starts, ends])
    source_indices = max_end_indices[find_segment_indices(starts, split_points[:-1])]
    pattern_starts = (
        bounds[order[source_indices]] + split_points[:-1] - starts[source_indices]
    )
    earliest_doc_ids = passages["earliest"].to_numpy()[order[source_indices]]
    return np.column_stack(
        [pattern_starts, np.diff(split_points) + window - 1, earliest_doc_ids]
    )[split_points[:-1] < ends[source_indices]]


def _compile(encoded_passages: str, patterns: np.ndarray) -> ahocorasick.Automaton:
    """Build an automaton that returns the earliest document id and the length of each pattern it matches."""
    automaton = ahocorasick.Automaton()
    for start, length, earliest_doc_id in patterns.tolist():
        automaton.add_word(
            encoded_passages[
                _SIGNS_PER_WORD * start : _SIGNS_PER_WORD * (start + length)
            ],
            (earliest_doc_id, length),
        )
    automaton.make_automaton()
    return automaton


def _iter_matched_ranges(
    automaton: ahocorasick.Automaton,
    encoded_texts: str,
    bounds: list[int],
    doc_ids: list[int],
) -> Iterator[tuple]:
    """Yield the word ranges that match a pattern from an earlier document, merging them incrementally."""
    for doc_id, text_start, text_end in zip(doc_ids, bounds, bounds[1:]):
        merged = []
        for last_char_index, (earliest_doc_id, length) in automaton.iter(
            encoded_texts[_SIGNS_PER_WORD * text_start : _SIGNS_PER_WORD * text_end]
        ):
            if earliest_doc_id < doc_id:
                stop = text_start + last_char_index // _SIGNS_PER_WORD + 1
                start = stop - length
                while merged and merged[-1][1] >= start:
                    start = min(start, merged.pop()[0])
                merged.append((start, stop))
        yield from merged


def _remove_matched_spans(texts: Texts, matched: pa.Array) -> Columns:
    matched_spans = Spans.of(matched, texts.bounds)
    n_words, n_removed, spans = texts.cover(
        NON_SPACE, matched_spans.starts, matched_spans.ends
    )
    return {
        "n_words": n_words,
        "n_removed": n_removed,
        "spans": spans.to_arrow(),
        "kept_text": texts.remainders(spans),
    }


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id (or -1) as two characters from disjoint ranges.

    This aligns matches to word boundaries and limits the edges per state, which the automaton scans linearly.
    """
    high, low = np.divmod(word_ids + 1, 64)
    return (
        np.column_stack([low + 1, high + 65])
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )

"""Byte-level substring deduplication: removes byte strings found in an earlier document using suffix sorting.

1. Count anchors across the corpus and keep only the text around duplicate anchors.
2. On each shard, split that text into chunks, one per run of windows, and shuffle them by anchor. All
   suffixes that share a full window then end up in the same group.
3. Sort the suffixes of each group so that equal windows are adjacent. Report all windows except those
   of the earliest document back to their shards.
4. On each shard, merge the reports into spans and remove them.

Each shard deduplicates identical chunks before sending them. To avoid skew, windows of an anchor too frequent
for one group (such as boilerplate in many different contexts) are sent individually, keyed by their own hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cohortwise.limits import Limit
from cohortwise.llm.anchors import (
    AnchorSelector,
    find_duplicate_anchors,
    filter_duplicate_runs,
    build_count_messages,
)
from cohortwise.llm.shards import (
    MESSAGE_SCHEMA,
    Routes,
    Shard,
    ShardedCorpus,
    pack,
    unpack,
)
from cohortwise.llm.suffix_sort import SuffixSorter
from cohortwise.llm.tasks import Columns, to_arrow_table
from cohortwise.llm.texts import (
    SPANS,
    Spans,
    Texts,
    offsets,
    find_segment_indices,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    mix64,
    whole,
)

# Maximum occurrences of one anchor to sort in a single group.
ANCHOR_ROWS = Limit("spark.cohortwise.llm.anchorRows", 50_000)

# A run of consecutive windows starting at ``position`` in a shard. They are duplicates if ``source`` is
# ``_REPEATED``; otherwise they inherit the result of the identical windows at position ``source``.
_REPORTS = pa.schema(
    {
        "shard": pa.int32(),
        "position": pa.int64(),
        "windows": pa.int32(),
        "source": pa.int64(),
    }
)
# A chunk is pending while its ``text`` is non-null. ``lead`` is the anchor's byte offset within the text.
_PIECES = pa.schema(
    [
        *_REPORTS,
        ("key", pa.uint64()),
        ("doc_id", pa.int64()),
        ("lead", pa.int32()),
        ("text", pa.large_binary()),
    ]
)
_REPEATED = -1
_SORT_BYTES = 2**19


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive bytes that also appears in a document with a smaller id.

    Adds ``spans`` (the merged ranges removed from the UTF-8 text) and ``kept_bytes`` (the remainder, as
    binary because a span may end inside a character). Windows are matched against the original input and never
    cross document boundaries. Duplicates within a document, or between rows with the same id, are kept. Rows
    with a null id are left unchanged and never cause removals from other rows.

    Each text is processed in full by a single task, which needs about 30 times its size in memory. Empty input
    gives empty output. Other columns are passed through unless an output column of the same name replaces them.
    """
    corpus = ShardedCorpus(docs)
    anchoring = AnchorSelector(window, corpus.size)
    routes = corpus.routes
    duplicate_anchors_df = find_duplicate_anchors(
        corpus.scan(partial(_count_anchors, anchoring, routes)), routes
    )
    chunks_df = corpus.deliver(
        duplicate_anchors_df,
        partial(_send_chunks, anchoring, routes, ANCHOR_ROWS.get(docs.sparkSession)),
    )
    while not routes.is_global:
        routes = routes.wider()
        chunks_df = _per_group(chunks_df, partial(_resolve_regional_duplicates, routes))
    reports_df = _per_group(chunks_df, partial(_report_duplicates, window))
    return corpus.annotate(
        reports_df, partial(_cut, window), f"spans {SPANS}, kept_bytes binary"
    )


def _per_group(parcels: DataFrame, step: partial) -> DataFrame:
    return parcels.groupBy("address").applyInArrow(
        lambda received: step(received), MESSAGE_SCHEMA
    )


def _count_anchors(anchoring: AnchorSelector, routes: Routes, shard: Shard) -> pa.Table:
    return build_count_messages(
        routes,
        shard.number,
        anchoring.runs(shard.texts.data, shard.identified(shard.texts.bounds)),
    )


def _send_chunks(
    anchoring: AnchorSelector,
    routes: Routes,
    crowd: int,
    shard: Shard,
    answers: pa.Table,
) -> pa.Table:
    texts = shard.texts
    runs, counts = filter_duplicate_runs(
        anchoring.runs(texts.data, shard.identified(texts.bounds)), answers
    )

    def build_chunks(
        starts: np.ndarray,
        window_counts: np.ndarray,
        anchors: np.ndarray,
        keys: np.ndarray,
    ) -> pa.Table:
        columns = {
            "shard": np.full(len(starts), shard.number),
            "position": starts,
            "windows": window_counts,
            "source": np.full(len(starts), _REPEATED),
            "key": keys,
            "doc_id": shard.doc_ids[find_segment_indices(texts.bounds, starts)],
            "lead": anchors - starts,
            "text": texts.excerpts(
                starts, window_counts + anchoring.window - 1
            ).to_arrow(),
        }
        return to_arrow_table(columns, _PIECES)

    unskewed_tables = _deduplicate_chunks(build_chunks(*runs.select(counts <= crowd)))
    skewed_chunks, skewed_duplicates = _deduplicate_chunks(
        build_chunks(*runs.select(counts > crowd))
    )
    starts = concat_ranges(
        skewed_chunks["position"].to_numpy(), skewed_chunks["windows"].to_numpy()
    )
    window_chunks, window_duplicates = _deduplicate_chunks(
        build_chunks(starts, np.ones_like(starts), starts, np.zeros_like(starts))
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, window_chunks["text"].to_numpy()),
        np.uint64,
        len(window_chunks),
    )
    window_chunks = _replace(window_chunks, key=anchoring.shorten(hashes))
    return routes.send(
        shard.number,
        pa.concat_tables(
            [*unskewed_tables, window_chunks, window_duplicates, skewed_duplicates]
        ),
    )


def _deduplicate_chunks(chunks: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a shard's chunks, given in document order, into the first occurrence of each text and its duplicates."""
    text_codes = whole(chunks["text"]).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(text_codes), prepend=-1) > 0
    originals = chunks.filter(is_first)
    duplicates = chunks.filter(~is_first)
    original_indices = text_codes[~is_first]
    is_same_doc = (
        originals["doc_id"].to_numpy()[original_indices]
        == duplicates["doc_id"].to_numpy()
    )
    return originals, _route_resolved_chunks(
        duplicates,
        np.where(
            is_same_doc, originals["position"].to_numpy()[original_indices], _REPEATED
        ),
    )


def _route_resolved_chunks(chunks: pa.Table, sources: np.ndarray) -> pa.Table:
    """Mark chunks as resolved. They only need to return to their shard, so rekey them to distribute evenly."""
    keys = (
        mix64(
            (chunks["position"].to_numpy() + chunks["shard"].to_numpy()).astype(
                np.uint64
            )
        )
        >> 32
        << 32
    )
    return _replace(
        chunks, source=sources, key=keys, text=pa.nulls(len(chunks), pa.large_binary())
    )


def _replace(table: pa.Table, **columns) -> pa.Table:
    return to_arrow_table(
        dict(zip(table.column_names, table.columns), **columns), table.schema
    )


def _split_resolved_and_pending(
    received: pa.Table,
) -> tuple[pa.Table, Iterator[pa.Table]]:
    """Return a group's resolved chunks, and its pending chunks in batches that never split an anchor."""
    chunks = unpack(received, _PIECES)
    lengths = pc.binary_length(chunks["text"]).fill_null(0).to_numpy()
    keys, pending_rows = chunks["key"].to_numpy(), np.flatnonzero(lengths)
    pending_rows = pending_rows[np.argsort(keys[pending_rows])]
    bounds = np.append(
        np.flatnonzero(run_start_mask(keys[pending_rows])), len(pending_rows)
    )
    batches = slice_by_weight(
        np.diff(offsets(lengths[pending_rows])[bounds]), _SORT_BYTES
    )
    return chunks.filter(lengths == 0), (
        chunks.take(pending_rows[bounds[batch.start] : bounds[batch.stop]])
        for batch in batches
    )


def _has_earlier_duplicate(
    texts: Texts,
    starts: np.ndarray,
    depths: np.ndarray,
    groups: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Return a mask of suffixes that equal, up to their depth, one in the same group with a smaller document id."""
    order, is_class_start = SuffixSorter(texts.data).classes(starts, depths, groups)
    earliest_doc_ids = np.minimum.reduceat(
        doc_ids[order], np.flatnonzero(is_class_start)
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        doc_ids[order] > earliest_doc_ids[np.cumsum(is_class_start) - 1]
    )
    return is_duplicate


def _find_fully_duplicated_chunks(chunks: pa.Table) -> np.ndarray:
    """Sort each chunk's first suffix to its full depth, which finds exact duplicates in few comparisons."""
    texts = Texts.of(chunks["text"])
    return _has_earlier_duplicate(
        texts,
        texts.bounds[:-1],
        texts.lengths,
        chunks["key"].to_numpy(),
        chunks["doc_id"].to_numpy(),
    )


def _resolve_regional_duplicates(onward: Routes, received: pa.Table) -> pa.Table:
    """Resolve the chunks that are exact duplicates within a region, then forward all chunks."""
    resolved, pending_batches = _split_resolved_and_pending(received)
    results = [resolved]
    for chunks in pending_batches:
        is_duplicate = _find_fully_duplicated_chunks(chunks)
        results += [
            chunks.filter(~is_duplicate),
            _route_resolved_chunks(
                chunks.filter(is_duplicate), np.full(is_duplicate.sum(), _REPEATED)
            ),
        ]
    return onward.send(received["address"][0].as_py(), pa.concat_tables(results))


def _report_duplicates(window: int, received: pa.Table) -> pa.Table:
    resolved, pending_batches = _split_resolved_and_pending(received)
    results = [resolved.select(_REPORTS.names)]
    for chunks in pending_batches:
        is_duplicate = _find_fully_duplicated_chunks(chunks)
        results += [
            chunks.select(_REPORTS.names).filter(is_duplicate),
            _find_duplicate_windows(window, chunks.filter(~is_duplicate)),
        ]
    reports = pa.concat_tables(results)
    return pack(reports, reports["shard"].to_numpy())


def _find_duplicate_windows(window: int, chunks: pa.Table) -> pa.Table:
    """Sort the suffixes at every window of ``chunks``, which must be ordered by key, and report the duplicates."""
    is_key_start = run_start_mask(chunks["key"].to_numpy())
    chunks = chunks.filter(~(is_key_start & np.roll(is_key_start, -1)))
    texts = Texts.of(chunks["text"])
    window_counts = chunks["windows"].to_numpy()
    chunk_indices = np.repeat(np.arange(len(chunks)), window_counts)
    window_offsets = concat_ranges(np.zeros(len(chunks), np.int64), window_counts)
    # Equal windows have their anchor at the same offset.
    groups = chunks["key"].to_numpy()[chunk_indices] + (
        chunks["lead"].to_numpy()[chunk_indices] - window_offsets
    ).astype(np.uint64)
    starts = texts.bounds[chunk_indices] + window_offsets
    depths = np.full(len(chunk_indices), window)
    duplicate_indices = np.flatnonzero(
        _has_earlier_duplicate(
            texts, starts, depths, groups, chunks["doc_id"].to_numpy()[chunk_indices]
        )
    )
    runs = Spans.union(duplicate_indices, duplicate_indices + 1, offsets(window_counts))
    reports = chunks.select(_REPORTS.names).take(chunk_indices[runs.starts])
    positions = reports["position"].to_numpy() + window_offsets[runs.starts]
    return _replace(reports, position=positions, windows=runs.ends - runs.starts)


def _cut(window: int, shard: Shard, received: pa.Table) -> Columns:
    reports = unpack(received, _REPORTS)
    positions, window_counts, sources = (
        reports[name].to_numpy() for name in ("position", "windows", "source")
    )
    is_duplicate = np.zeros(len(shard.texts.data), bool)
    duplicate_rows = np.flatnonzero(sources == _REPEATED)
    reference_rows = np.flatnonzero(sources != _REPEATED)
    for rows in (
        duplicate_rows[batch]
        for batch in slice_by_weight(window_counts[duplicate_rows], _SORT_BYTES)
    ):
        is_duplicate[concat_ranges(positions[rows], window_counts[rows])] = True
    # A reference may point to a chunk whose individual windows are references too, so resolve them in two passes.
    for rows in 2 * [
        reference_rows[batch]
        for batch in slice_by_weight(window_counts[reference_rows], _SORT_BYTES)
    ]:
        is_duplicate[concat_ranges(positions[rows], window_counts[rows])] = (
            is_duplicate[concat_ranges(sources[rows], window_counts[rows])]
        )
    runs = shard.texts.runs(is_duplicate)
    spans = Spans.union(runs.starts, runs.ends + window - 1, shard.texts.bounds)
    return {
        "spans": spans.to_arrow(),
        "kept_bytes": shard.texts.without(spans).to_arrow(),
    }

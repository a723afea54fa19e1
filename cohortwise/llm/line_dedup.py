"""Removes boilerplate lines shared by many documents, such as menus, notices and licences, from all but one of them.

Lines are identified by 128-bit hashes, which a ``LineIndex`` accumulates batch by batch. Only hashes and line
positions are joined with the index. Texts are then joined with the byte ranges to remove, and never exploded into lines.
"""

import io
from array import array
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.line_index import HASH_COLUMNS, LineIndex
from cohortwise.llm.skew import skew_aware_left_join, sparse_left_join
from cohortwise.llm.tasks import (
    Columns,
    apply_text_kernel,
    row_join_key,
    unique_column_name,
    with_struct_fields,
)
from cohortwise.llm.texts import Texts
from cohortwise.workspace import materialize, resolve_output_dir

_LINES_PER_BUCKET = 2**22
_LINE_POSITION_COLUMNS = ["line", "start", "size"]
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def remove_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents, except from the one with the highest id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z,
    and are always kept if fewer than ``min_length`` code points remain. Adds ``n_lines``, ``dropped_lines``
    (zero-based line numbers, ascending) and ``kept_text`` (the remaining lines, joined by line feeds).

    The input is added to a new index in ``batches`` batches of descending ids; this does not affect the result.

    A null or empty text counts as one empty line, and null stays null. Rows with the same id are one document, so
    they are counted once and treated alike; null is a distinct id that sorts lowest. Long texts are processed in
    full, line by line, and empty input gives empty output. Other columns are preserved, unless an output column
    of the same name overwrites them.
    """
    spark = docs.sparkSession
    lines = _build_line_hash_table(docs, min_length)
    quantiles = [i / batches for i in range(batches)]
    line_count, boundaries = lines.agg(
        F.count("*"), F.percentile_approx("doc_id", quantiles)
    ).first()
    buckets = max(
        line_count // _LINES_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    index = LineIndex(spark, resolve_output_dir(spark, None), buckets, merge_every=2)
    for batch_id, condition in enumerate(
        _descending_range_filters(sorted(set(boundaries or []))[1:]), start=1
    ):
        index.add(batch_id, lines.where(condition))
    return _drop_lines(docs, lines, index.totals(), min_documents)


@dataclass(frozen=True)
class LineDeduplicator:
    """Incremental ``remove_common_lines`` for a corpus that arrives in batches with disjoint ids.

    A line is kept by the highest id in the first batch that contains it, so later batches never change its keeper.
    """

    index: LineIndex
    min_length: int = 40
    min_documents: int = 5

    def ingest(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Index a batch and deduplicate it using the counts up to that batch. Replaying it returns the same rows."""
        lines = _build_line_hash_table(docs, self.min_length)
        self.index.add(batch_id, lines)
        return _drop_lines(docs, lines, self.index.totals(batch_id), self.min_documents)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate using the counts of all batches, which also drops lines that became common after ingestion."""
        return _drop_lines(
            docs,
            _build_line_hash_table(docs, self.min_length),
            self.index.totals(),
            self.min_documents,
        )


def _descending_range_filters(boundaries: list[int]) -> list[Column]:
    """Return filters that split ids at the ascending ``boundaries``, highest range first. Null ids fall in the last."""
    at_or_above = [
        F.lit(True),
        *(F.coalesce(F.col("doc_id") >= bound, F.lit(False)) for bound in boundaries),
        F.lit(False),
    ]
    return [lower & ~upper for lower, upper in pairwise(at_or_above)][::-1]


def _build_line_hash_table(docs: DataFrame, min_length: int) -> DataFrame:
    """Materialize one (doc_id, digest, line, start, size, high, low) row per line that meets ``min_length``.

    ``start`` and ``size`` are in bytes, and the size includes one line feed even for a text's last line.
    """
    if min_length < 1:
        raise ValueError("A line must have at least one code point to be dropped.")
    schema = (
        "lines array<struct<line: int, start: int, size: int, high: long, low: long>>"
    )
    line_hashes = apply_text_kernel(partial(_hash_lines, min_length), schema)
    hashed_df = docs.select(
        row_join_key().alias("identity"), line_hashes.alias("hashed")
    )
    return materialize(hashed_df.select("identity.*", F.inline("hashed.lines")))


def _hash_lines(min_length: int, texts: Texts) -> Columns:
    positions = array("i")
    digests = bytearray()
    list_offsets = [0]
    for start, end in pairwise(texts.bounds.tolist()):
        for line_number, line in enumerate(reader := io.BytesIO(texts.data[start:end])):
            if len(line) < min_length:
                continue
            stripped = line.strip()
            # A code point is at most four bytes, so most lines pass the length check without counting code points.
            if (
                len(stripped) >= 4 * min_length
                or len(stripped.translate(None, _CONTINUATION_BYTES)) >= min_length
            ):
                positions.extend(
                    (
                        line_number,
                        reader.tell() - len(line),
                        len(line) + (not line.endswith(b"\n")),
                    )
                )
                digests += xxhash.xxh3_128_digest(stripped.lower())
        list_offsets.append(len(positions) // len(_LINE_POSITION_COLUMNS))
    hash_halves = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    lines = pa.StructArray.from_arrays(
        [
            *np.asarray(positions).reshape(-1, len(_LINE_POSITION_COLUMNS)).T,
            *hash_halves,
        ],
        [*_LINE_POSITION_COLUMNS, *HASH_COLUMNS],
    )
    return {"lines": pa.ListArray.from_arrays(list_offsets, lines)}


def _drop_lines(
    docs: DataFrame, lines: DataFrame, totals: DataFrame, min_documents: int
) -> DataFrame:
    common_lines = materialize(totals.where(F.col("documents") >= min_documents))
    duplicates = skew_aware_left_join(lines, common_lines, HASH_COLUMNS).where(
        "documents IS NOT NULL AND NOT doc_id <=> keeper"
    )
    key_col, dropped_col, prefixed_col = (
        unique_column_name(docs, name) for name in ("identity", "dropped", "lines")
    )
    join_key = F.struct("doc_id", "digest").alias(key_col)
    spans_by_doc = materialize(
        duplicates.groupBy(join_key).agg(
            F.sort_array(F.collect_set(F.struct(_LINE_POSITION_COLUMNS))).alias(
                dropped_col
            )
        )
    )

    text = F.col("text").cast("string")
    joined = sparse_left_join(
        docs.withColumn(key_col, row_join_key()),
        spans_by_doc,
        key_col,
        like=lines.select(join_key),
    )
    joined = joined.withColumn(
        prefixed_col,
        F.when(F.isnotnull(dropped_col), F.concat(F.lit("\n"), text).cast("binary")),
    )
    line_feed_count = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"))
    )
    results = F.struct(
        (F.coalesce(line_feed_count, F.lit(0)).cast("long") + 1).alias("n_lines"),
        F.coalesce(F.col(dropped_col)["line"], F.array().cast("array<int>")).alias(
            "dropped_lines"
        ),
        F.when(F.isnull(dropped_col), text)
        .otherwise(_remove_line_spans(F.col(prefixed_col), F.col(dropped_col)))
        .alias("kept_text"),
    )
    return with_struct_fields(joined, results).drop(key_col, dropped_col, prefixed_col)


def _remove_line_spans(prefixed_text: Column, spans: Column) -> Column:
    """Remove line ``spans`` from a text that has been prefixed with a line feed, so that every line follows one."""
    starts = F.array_prepend(
        F.transform(spans, lambda span: span["start"] + span["size"]), 0
    )
    ends = F.array_append(spans["start"], F.length(prefixed_text))
    kept_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(prefixed_text, start + 1, end - start).cast(
            "string"
        ),
    )
    return F.substr(F.array_join(kept_segments, "").cast("binary"), F.lit(2)).cast(
        "string"
    )

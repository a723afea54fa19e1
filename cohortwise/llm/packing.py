"""Tokenizes documents and packs them into training sequences, splitting only those that cannot fit in one.

Spark counts the chunks of each length, a packing plan is fitted to that histogram, and each chunk is then assigned
a position by its rank among chunks of the same length. Even the most common length is never collected into one task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.errors import InputError
from cohortwise.limits import BROADCAST_BYTES, GROUP_ROWS
from cohortwise.llm.encoder import STRETCH_BYTES, WordwiseEncoder
from cohortwise.llm.packing_plan import PackingLayout, plan_sequences
from cohortwise.llm.tasks import (
    WorkerCachedBroadcast,
    read_tokenizer,
    unique_column_name,
    iter_text_blocks,
    text_bytes,
    with_struct_fields,
)
from cohortwise.llm.texts import Texts, offsets, slice_by_weight, concat_ranges
from cohortwise.workspace import map_partitions, materialize

ID_BYTES = 4


def split_into_chunks(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Return one row per chunk, with only ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text yields just that id.
    Longer documents are split into chunks of ``capacity`` tokens, of which only the first may be shorter. ``ids``
    holds little-endian unsigned 32-bit integers. Rows with a null or duplicate id are treated as ordinary documents.

    Long texts are processed in full, one segment at a time. Empty input gives empty output, and other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    encoder = WorkerCachedBroadcast(
        spark, WordwiseEncoder, read_tokenizer(spark, tokenizer_file)
    )
    texts = docs.select(F.col("doc_id").alias("doc_id"), text_bytes().alias("text"))
    schema = f"{texts.select('doc_id').schema.toDDL()}, piece int, start long, length long, ids binary"
    return map_partitions(texts, partial(_cut, encoder, capacity, end_id), schema)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, leaving no gaps within a sequence.

    Sequences are numbered from 0. Chunks of equal length are assigned in storage order. Raises ``InputError``
    if a length is null or outside 1..``capacity``.
    """
    spark = chunks.sparkSession
    sorted_chunks = chunks.select(
        F.struct("*").alias("row"), F.col("length").cast("long")
    ).sortWithinPartitions("length")
    # Serial numbers are consecutive within a partition, and materializing them keeps them stable across retries.
    id_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    numbered = materialize(sorted_chunks.withColumns(id_columns))
    length_counts = materialize(
        numbered.groupBy("length", "part").agg(
            F.count("*").alias("n"), F.min("serial").alias("first")
        )
    )
    if not length_counts.where(
        ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    ).isEmpty():
        raise InputError(f"Every piece must have a length from 1 to {capacity}.")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in length_counts.groupBy("length").sum("n").collect():
        histogram[length] = count

    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("n")
    rank_offsets = length_counts.select(
        "length", "part", (preceding_count - F.col("first")).alias("shift")
    )
    if 32 * length_counts.count() <= BROADCAST_BYTES.get(spark):
        rank_offsets = F.broadcast(rank_offsets)
    ranked = numbered.join(rank_offsets, ["length", "part"]).withColumn(
        "rank", F.col("serial") + F.col("shift")
    )

    slots = _build_slot_table(plan_sequences(histogram))
    if slots.nbytes <= BROADCAST_BYTES.get(spark):
        assigned = ranked.join(F.broadcast(spark.createDataFrame(slots)), "length")
    else:
        # Add a rank band to the join key so that common lengths do not skew the join.
        band_size = GROUP_ROWS.get(spark)
        band_expr = f"explode(sequence(first_rank div {band_size}, (end_rank - 1) div {band_size})) AS band"
        banded_slots = spark.createDataFrame(slots).selectExpr("*", band_expr)
        assigned = ranked.selectExpr("*", f"rank div {band_size} AS band").join(
            banded_slots, ["length", "band"]
        )
    assigned = assigned.where("rank >= first_rank AND rank < end_rank")
    position = F.struct(
        F.expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )
    position_col = unique_column_name(chunks, "place")
    return with_struct_fields(
        assigned.select("row.*", position.alias(position_col)), F.col(position_col)
    ).drop(position_col)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks)
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select("sequence_id", "pieces.doc_id", "pieces.length", ids).toDF(
        "sequence_id", "doc_ids", "lengths", "ids"
    )


def _build_slot_table(layouts: list[PackingLayout]) -> pa.Table:
    """Return one row per length in each layout, with the range of chunk ranks assigned to it."""
    next_rank: dict[int, int] = {}
    rows, first_sequence = [], 0
    for repeats, contents in layouts:
        offset = 0
        for length, copies in contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * copies
            rows.append(
                (length, copies, first_rank, next_rank[length], first_sequence, offset)
            )
            offset += copies * length
        first_sequence += repeats
    column_names = [
        "length",
        "copies",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
        names=column_names,
    )


def _cut(
    encoder: WorkerCachedBroadcast[WordwiseEncoder],
    capacity: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, STRETCH_BYTES):
        ids, bounds = encoder.get().encode(Texts.of(block["text"]))
        ids = np.insert(ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        chunk_counts = -(-doc_lengths // capacity)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = (
            np.repeat(doc_lengths - (chunk_counts - 1) * capacity, chunk_counts)
            + chunk_indices * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        columns = {
            "doc_id": block["doc_id"].take(
                np.repeat(np.arange(len(block)), chunk_counts)
            ),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
        }
        packed_ids = Texts(
            ids.view(np.uint8), ID_BYTES * offsets(ends - starts)
        ).to_arrow()
        for row_slice in slice_by_weight(ID_BYTES * (ends - starts), STRETCH_BYTES):
            yield pa.record_batch(columns)[row_slice].append_column(
                "ids", packed_ids[row_slice].cast(pa.binary())
            )

"""Splits long texts into rows of overlapping parts, so that a shuffle can distribute them across tasks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tasks import row_join_key, text_bytes
from cohortwise.llm.texts import Texts
from cohortwise.workspace import map_partitions, materialize


def split_documents(docs: DataFrame, part_bytes: int, overlap: int) -> DataFrame:
    """Split texts into parts of about ``part_bytes`` bytes, as rows of (doc_id, identity, offset, text).

    ``identity`` is the source row's join key, and ``offset`` is where the part starts. Every run of ``overlap`` + 1
    words lies in exactly one part. Texts that need no splitting are passed through without being materialized.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            for segment in Texts.of(row["text"]).stretches(
                overlap=overlap, size=part_bytes
            ):
                part = {
                    "offset": [segment.start],
                    "text": [segment.texts.data.tobytes()],
                }
                yield pa.record_batch(
                    {"doc_id": row["doc_id"], "identity": row["identity"]} | part
                )

    offset = F.lit(0).cast("long").alias("offset")
    text = text_bytes().alias("text")
    keyed_docs = docs.select(
        F.col("doc_id").alias("doc_id"), row_join_key().alias("identity"), offset, text
    )
    parts = materialize(
        map_partitions(
            keyed_docs.where(F.length("text") > part_bytes),
            split_batches,
            keyed_docs.schema,
        )
    )
    return (
        keyed_docs
        if parts.isEmpty()
        else keyed_docs.where(F.length("text") <= part_bytes).union(parts)
    )

"""Deduplication of redelivered rows in a stream."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.workspace import map_partitions


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate the stream on ``id_col``, no matter how late a duplicate arrives.

    Spark does no map-side deduplication for streams, so all duplicates of a row are shuffled to
    one task. To limit skew, each task first deduplicates within each of its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return map_partitions(stream, deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )

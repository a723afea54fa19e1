"""Streaming sinks that process the available data and write each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.limits import TRIGGER_SECONDS
from cohortwise.sources.stored import KeyedTable
from cohortwise.workspace import materialize


def append_to_parquet(stream: DataFrame, path: str) -> DataFrame:
    """Append the stream to the Parquet table at ``path`` and return the full table."""
    spark = stream.sparkSession
    _run_query(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        f"{path}_checkpoint",
    )
    return spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows and its 1-based version.

    After a restart, Spark replays the uncommitted batch with the same version.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the full batch so its state is committed even if ``handler`` never reads it.
        handler(materialize(batch_df), batch_id + 1)

    _run_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(handle_batch),
        checkpoint_dir,
    )


def upsert_into(stream: DataFrame, table: KeyedTable, checkpoint_dir: str) -> DataFrame:
    """Upsert a streaming aggregate into ``table`` and return the full table."""
    for_each_batch(
        stream,
        lambda batch_df, version: table.upsert(version, batch_df),
        checkpoint_dir,
    )
    return table.read(stream.schema)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    trigger_seconds = TRIGGER_SECONDS.get(spark)
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

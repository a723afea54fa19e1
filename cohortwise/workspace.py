"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BUFFER_BYTES = 64 * 2**20


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="cohortwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared root."""
    return output_dir or f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that plans can reuse it without recomputing it."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_without_stats(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and discard Spark's size estimate, for use in iterative algorithms.

    A checkpoint retains the estimate and a join multiplies the estimates of its inputs, so over many
    iterations the number would grow too large to compute with.
    """
    spark = frame.sparkSession
    jdf = materialize(frame)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def cached(stored: DataFrame) -> Iterator[DataFrame]:
    """Cache a materialized table for the duration of the context. Lost partitions are reread from storage."""
    try:
        yield stored.persist()
    finally:
        stored.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it does not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a table by ``partition_key`` if it has at most half as many partitions as there are cores.

    Large tables are returned unchanged, so this never shuffles more than a few file splits.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def map_partitions(
    frame: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, buffering output until the input is consumed or the buffer is full.

    A worker that writes while its input is still arriving can fill its socket buffers in both directions,
    which some OS kernels are slow to recover from.
    """

    def apply_buffered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in func(batches):
            buffer.append(result)
            if (buffered_bytes := buffered_bytes + result.nbytes) > _BUFFER_BYTES:
                yield from buffer
                buffer, buffered_bytes = [], 0
        yield from buffer

    return frame.mapInArrow(apply_buffered, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

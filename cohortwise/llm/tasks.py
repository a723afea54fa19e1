"""Utilities for applying block-wise NumPy kernels to a text column and broadcasting models to workers."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.errors import LimitExceededError
from cohortwise.limits import Limit
from cohortwise.llm.texts import Texts, slice_by_weight

# Maximum size in bytes of a model that every task loads in full, such as a tokenizer file.
MODEL_BYTES = Limit("spark.cohortwise.llm.modelBytes", 256 * 2**20)

BLOCK_BYTES = 2**20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

Columns = Mapping[str, Any]


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def apply_text_kernel(
    kernel: Callable[..., Columns],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
    *extra_cols: Column,
) -> Column:
    """Apply ``kernel`` to the ``text`` column and return a struct column matching ``schema_ddl``.

    Only ``text`` and ``extra_cols`` are transferred from the JVM. ``kernel`` receives them as ``Texts`` and
    Arrow arrays, in blocks of about ``block_bytes``. A text larger than that is passed unsplit, and the kernel
    should process it in chunks using ``stretches``.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        tables = [
            to_arrow_table(
                kernel(
                    Texts.of(texts[row_slice]),
                    *(array[row_slice] for array in extra_arrays),
                ),
                arrow_schema,
            )
            for row_slice in _iter_block_slices(texts, block_bytes)
        ]
        release_memory()
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # Mark the UDF as nondeterministic so Spark does not evaluate it again when filtering on its result.
    return F.arrow_udf(process_batch, spark_schema).asNondeterministic()(
        text_bytes(), *extra_cols
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into blocks containing about ``block_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _iter_block_slices(batch["text"], block_bytes)
        )
        release_memory()


def _iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield a row slice for each block, placing any text larger than ``block_bytes`` in its own block."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    for row_slice in slice_by_weight(row_sizes, block_bytes):
        if (
            row_slice.start < (last_index := row_slice.stop - 1)
            and row_sizes[last_index] > block_bytes
        ):
            yield from (
                slice(row_slice.start, last_index),
                slice(last_index, row_slice.stop),
            )
        else:
            yield row_slice


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_bytes() -> Column:
    return F.col("text").cast("string").cast("binary")


def row_join_key() -> Column:
    """Build a compact key from ``doc_id`` and a hash of ``text`` for joining results back to input rows."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("digest"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each field of ``struct_col``, which is evaluated once."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


class WorkerCachedBroadcast[Built]:
    """Broadcasts raw ``data``, from which each Python worker builds an object once and caches it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Built], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    tokenizer_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if tokenizer_path.stat().st_size > MODEL_BYTES.get(spark):
        raise LimitExceededError(
            f"{tokenizer_path} is larger than {MODEL_BYTES.setting} allows."
        )
    return tokenizer_path.read_text(encoding="utf-8")

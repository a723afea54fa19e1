"""Ingestion of a directory of roster files into the ``roster_files`` and ``roster_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import MissingInputError
from cohortwise.operators.groups import OrderedGroups
from cohortwise.sources.files import JsonDirectory
from cohortwise.workspace import materialize

# A redelivered file has the same path but a new modification time, so it gets a new id.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS file_id"


def read_class_files(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``input_dir`` recursively and return the delivery log and the lines of all files.

    Large files are read in splits. Byte offsets exclude the file's byte-order mark.
    """
    if not JsonDirectory(spark, input_dir).exists():
        raise MissingInputError(f"There are no class files at {input_dir}.")
    listing = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    received_at_expr = "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS received_at"
    files = listing.selectExpr(_FILE_ID, "path AS file_name", received_at_expr)

    raw_lines = spark.read.text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        _FILE_ID,
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
        "octet_length(value) + 1 AS size",
    )
    lines = OrderedGroups.of(
        materialize(raw_lines), ["file_id"], ["block", "place"]
    ).running(through="size")
    return files, lines.rows().selectExpr(
        "file_id", "through - size AS byte_offset", "line_text"
    )

"""Writers for result tables that are overwritten on each run: CSV for end users, Parquet for downstream jobs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cohortwise.limits import PLAIN_CSV_STUDENTS
from cohortwise.workspace import run_concurrently

# Use RFC 4180 quoting and disable whitespace trimming so that strings round-trip exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_COMPRESSED_CSV_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def export_csv(
    frame: DataFrame, path: str, folder_per: str | None = None, compressed: bool = False
) -> None:
    """Overwrite ``path`` with CSV part files, each with a header, optionally partitioned by ``folder_per``."""
    writer = frame.write.options(
        **_CSV_OPTIONS,
        **(_COMPRESSED_CSV_OPTIONS if compressed else {}),
        partitionOverwriteMode="static",
    )
    writer.save(path, "csv", "overwrite", folder_per)


def export_csv_tables(
    tables: Mapping[str, DataFrame], output_dir: str, student_count: int = 0
) -> dict[str, DataFrame]:
    """Write each table as CSV under its name and return the tables read back with their original schemas.

    Tables are written as ``.csv.gz`` files when ``student_count`` exceeds ``PLAIN_CSV_STUDENTS``.
    Files are read back without multiline support, so string values should not contain line breaks.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = {name: f"{output_dir}/{name}" for name in tables}
    export = partial(
        export_csv, compressed=student_count > PLAIN_CSV_STUDENTS.get(spark)
    )
    run_concurrently(
        spark, *(partial(export, tables[name], paths[name]) for name in tables)
    )
    return {
        name: spark.read.csv(paths[name], tables[name].schema, **_CSV_OPTIONS)
        for name in tables
    }


def replace_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and return a DataFrame that reads from it."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

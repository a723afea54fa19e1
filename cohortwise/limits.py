"""Size thresholds that select between execution strategies. Each is a Spark session config."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from cohortwise.errors import LimitExceededError


@dataclass(frozen=True)
class Limit:
    """An integer Spark session config with a default value."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Groups with more rows than this are split into slices for window functions and joins.
GROUP_ROWS = Limit("spark.cohortwise.groupRows", 100_000)
# Summaries up to this many rows are finalized on the driver; larger ones stay distributed.
SUMMARY_ROWS = Limit("spark.cohortwise.summaryRows", 50_000)
# Lookup tables with a measured size up to this are broadcast; larger ones are shuffled.
BROADCAST_BYTES = Limit("spark.cohortwise.broadcastBytes", 32 * 2**20)
# Block size for clustering a cohort, counted in rows or features, whichever is larger.
BLOCK_ROWS = Limit("spark.cohortwise.blockRows", 25_000)
# Centroids are broadcast if their total size across all initializations is within this; otherwise they are joined.
CENTROID_BYTES = Limit("spark.cohortwise.centreBytes", 128 * 2**20)
# Maximum rows in a configuration table that every task needs in full: prototypes, rules, fuzzy sets.
MODEL_ROWS = Limit("spark.cohortwise.modelRows", 1_000_000)
# Up to this many batch keys are pushed down into a stored table's scan; above that, their whole buckets are read.
LOOKUP_KEYS = Limit("spark.cohortwise.lookupKeys", 10_000)
# CSV tables are uncompressed for up to this many students, and compressed above that.
PLAIN_CSV_STUDENTS = Limit("spark.cohortwise.plainCsvStudents", 100_000)
# Maximum number of files per streaming micro-batch.
FILES_PER_BATCH = Limit("spark.cohortwise.filesPerBatch", 1_000)
# Trigger interval in seconds for a long-running stream; 0 stops the stream once it has caught up.
TRIGGER_SECONDS = Limit("spark.cohortwise.triggerSeconds", 0)


def collect_if_small(df: DataFrame, limit: Limit = SUMMARY_ROWS) -> list[Row] | None:
    """Collect all rows of ``df``, or return None if the row count exceeds ``limit``."""
    max_rows = limit.get(df.sparkSession)
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_model(df: DataFrame, description: str) -> list[Row]:
    """Collect a model or configuration table that every task needs in full, raising if it exceeds ``MODEL_ROWS``."""
    rows = collect_if_small(df, MODEL_ROWS)
    if rows is None:
        raise LimitExceededError(
            f"There are more {description} than {MODEL_ROWS.setting} allows."
        )
    return rows

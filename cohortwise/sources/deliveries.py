"""An incrementally loaded roster table in which a redelivered file supersedes its previous version."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import aliased_columns
from cohortwise.operators import rosters
from cohortwise.operators.groups import lookup_join
from cohortwise.sources.stored import BatchLog
from cohortwise.workspace import materialize


class DeliveryStore:
    """Stores the loaded rows of all deliveries, with a ledger that tracks which are current.

    Each run writes its rows before committing its ledger entries. Rows are only visible through the ledger,
    so a run interrupted between the two writes exposes no partial data, and the next run reprocesses its files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = BatchLog(spark, f"{path}/rows")
        self.ledger = BatchLog(spark, f"{path}/ledger")

    def load(self, files: DataFrame, lines: DataFrame) -> None:
        """Validate and load the logged ``files`` that have not been processed yet.

        Deliveries whose lines have not arrived are deferred to a later run.
        """
        if self.ledger.batches():
            files = materialize(files.join(self.ledger.read(), "file_id", "left_anti"))
        lines = lookup_join(
            lines, files.select("file_id"), ["file_id"], "byte_offset", "left_semi"
        )
        headers = materialize(rosters.parse_file_headers(lines).join(files, "file_id"))
        loaded = rosters.parse_lines(lines, headers).where("is_loaded")
        batch_id = self._rows.next_batch()
        self._rows.append(
            batch_id, loaded.select("file_id", "student_number", *rosters.TYPED_COLUMNS)
        )

        row_counts = self._rows.read([batch_id]).groupBy("file_id").count()
        ledger_entries = headers.join(row_counts, "file_id", "left").select(
            "file_id",
            "file_name",
            "received_at",
            "status",
            *aliased_columns(loaded_count="coalesce(count, 0)", run=f"{batch_id}L"),
        )
        self.ledger.append(batch_id, ledger_entries)

    def read(self) -> DataFrame:
        """For each ``file_name``, return the rows of the latest delivery that loaded at least one row."""
        latest_expr = "max_by(struct(file_id, run), struct(received_at, file_id))"
        by_file_name = self.ledger.read().where("loaded_count > 0").groupBy("file_name")
        latest_files = by_file_name.agg(*aliased_columns(latest=latest_expr))
        latest_files = latest_files.selectExpr(
            "file_name", "latest.file_id", "latest.run AS batch"
        )
        latest_rows = lookup_join(
            self._rows.read(),
            latest_files,
            ["file_id", "batch"],
            "student_number",
            "inner",
        )
        return latest_rows.select(
            "file_name", "student_number", "file_id", *rosters.TYPED_COLUMNS
        )

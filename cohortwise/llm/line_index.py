"""An LSM-style index of the line hashes seen in earlier batches of a corpus, stored as levelled sorted runs.

A run is a Parquet table, bucketed and sorted by hash, so it is not shuffled when joined with a batch or
compacted. Each batch adds a run at level 0. Whenever ``merge_every`` runs share a level they are compacted
into one run at the next level, so the number of runs grows logarithmically with the number of batches.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.sources.files import VersionedDocumentStore
from cohortwise.workspace import materialize

# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]


class IndexRun(NamedTuple):
    level: int
    folder: str


class LineIndex:
    """Stores (high, low, documents, keeper) rows: each line's document count and the document that keeps it.

    The keeper is the highest id in the first batch that contained the line. Batches are numbered from 1, and a
    batch is committed only once its manifest of runs is written, so a crash at any point is safe. Compacted runs
    are left for a retention policy to remove. The index assumes a single writer at a time, and the number of
    ``buckets`` is fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        merge_every: int = 4,
    ):
        if merge_every < 2:
            raise ValueError("Compacting takes at least two runs.")
        self.spark = spark
        self.path = path
        self.merge_every = merge_every
        self._manifests = VersionedDocumentStore(spark, f"{path}/_manifests")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if self.batches():
            self.buckets = self._manifests.read(1)["buckets"]

    def batches(self) -> int:
        return len(self._manifests.numbers())

    def runs(self, through: int | None = None) -> list[IndexRun]:
        """Return the active runs as of batch ``through`` (default: the latest), oldest first."""
        through = self.batches() if through is None else through
        return (
            [IndexRun(*run) for run in self._manifests.read(through)["runs"]]
            if through
            else []
        )

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the ``lines`` (high, low, doc_id) of the next batch. Re-adding a committed batch is a no-op."""
        if not 1 <= batch_id <= self.batches() + 1:
            raise ValueError(f"Batch {batch_id} cannot follow batch {self.batches()}.")
        if batch_id <= self.batches():
            return
        # Spark counts distinct values by first grouping on them, which spreads a hot line's documents across tasks.
        doc_count = F.count_distinct(F.struct("doc_id")).alias("documents")
        batch_totals = materialize(
            lines.groupBy(HASH_COLUMNS).agg(doc_count, F.max("doc_id").alias("keeper"))
        )
        new_keepers = self.unseen(batch_totals.drop("documents"))
        entries = (
            batch_totals.drop("keeper")
            .repartition(self.buckets, *HASH_COLUMNS)
            .join(new_keepers.hint("merge"), HASH_COLUMNS, "left")
        )
        runs = [*self.runs(), self._write(0, entries)]
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self.merge_every
        ):
            runs[-len(level_runs) :] = [
                self._write(level_runs[0].level + 1, self._merged(level_runs))
            ]
        self._manifests.add(batch_id, {"buckets": self.buckets, "runs": runs})

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return the rows of ``hashes`` (one per hash) not yet indexed, using a sort-merge anti-join with each run."""
        hashes = hashes.repartition(self.buckets, *HASH_COLUMNS)
        for run in self.runs():
            hashes = hashes.join(
                self._read([run]).select(HASH_COLUMNS).hint("merge"),
                HASH_COLUMNS,
                "left_anti",
            )
        return hashes

    def totals(self, through: int | None = None) -> DataFrame:
        """Return one row per distinct line, aggregated over the batches up to ``through`` (default: all)."""
        if not (runs := self.runs(through)):
            raise ValueError("No batch has been added yet.")
        return self._merged(runs)

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        """Aggregate runs by hash. Only a line's first entry sets a keeper, so ``max`` selects that one."""
        grouped = self._read(runs).groupBy(HASH_COLUMNS)
        return grouped.agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def _write(self, level: int, entries: DataFrame) -> IndexRun:
        run = IndexRun(level, f"level_{level}_{uuid.uuid4().hex}")
        with self._table_name() as name:
            writer = entries.write.bucketBy(self.buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            )
            writer.saveAsTable(name, "parquet", path=f"{self.path}/{run.folder}")
        return run

    def _read(self, runs: list[IndexRun]) -> DataFrame:
        """Read the runs as one bucketed table, so each task reads the same bucket from every run."""
        folders = ",".join(run.folder for run in runs)
        with self._table_name() as name:
            ddl = f"""CREATE TABLE {name} (high long, low long, documents long, keeper long) USING parquet
                CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self.buckets} BUCKETS LOCATION :pattern"""
            self.spark.sql(ddl, {"pattern": f"{self.path}/{{{folders}}}"})
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table leaves its files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

"""Incrementally written Parquet tables that support restarting after an interruption at any point.

Each write goes to a numbered directory and is visible only once its commit marker exists, so writes
are idempotent. Data is never deleted, and each table expects one writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwise.functions.sql import any_of, extend
from cohortwise.limits import LOOKUP_KEYS, collect_if_small
from cohortwise.operators.groups import join_null_safe
from cohortwise.session import IN_FILTER_THRESHOLD_KEY
from cohortwise.sources.files import VersionedDocumentStore

# A keyed table is fully rewritten once its changes reach this fraction of the snapshot's row count.
REWRITE_FRACTION = 0.25

# Rows per Parquet page in a bucketed log. A page is the smallest unit that a key lookup reads.
PAGE_ROWS = 100

_BUCKET, _LOCATOR = "bucket", "_locator"
# Small row groups limit the size of the page index that a lookup has to read.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.block.size": 8 * 2**20,
}


class BatchLog:
    """An append-only table of numbered batches, each committed at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._markers = VersionedDocumentStore(spark, f"{path}/_commits")

    def batches(self, after: int = -1) -> list[int]:
        return [batch_id for batch_id in self._markers.numbers() if batch_id > after]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(
        self,
        batch: int,
        frame: DataFrame,
        folders_by: str | None = None,
        **options: int,
    ) -> None:
        if batch not in self.batches():
            frame.write.options(**options).parquet(
                self._folder(batch), mode="overwrite", partitionBy=folders_by
            )
            self._markers.add(batch, frame.schema.jsonValue())

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in the ``batch`` column."""
        batches = self.batches() if batches is None else batches
        schema = StructType.fromJson(self._markers.read(batches[-1])).add(
            "batch", "long"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches))

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class BucketedLog:
    """A log of batches numbered from 1, hash-bucketed by ``key`` so that lookups read only matching pages.

    Rows are sorted by a locator: the bucket ID followed by additional hash bits. Parquet statistics on
    that column let the reader prune row groups and pages that cannot contain the requested keys.

    Compaction is tiered: every ``merge_every`` batches are merged into one run, every ``merge_every`` runs
    into a longer run, and so on. The number of files to read per bucket thus grows logarithmically with the
    number of batches. The bucket count is the session's shuffle partition count when the table is first opened.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, merge_every: int = 8):
        self.spark = spark
        self.path = path
        self.key = key
        self.merge_every = merge_every
        layout = VersionedDocumentStore(spark, f"{path}/_layout")
        if not layout.numbers():
            layout.add(
                0, {"buckets": int(spark.conf.get("spark.sql.shuffle.partitions"))}
            )
        key_hash = f"xxhash64(string({key}))"
        self._bucket = f"int(pmod({key_hash}, {layout.read(0)['buckets']}))"
        self._locator = f"shiftleft(bigint({self._bucket}), 40) + shiftrightunsigned({key_hash}, 24)"

    def append(self, batch: int, df: DataFrame) -> None:
        self._write(
            1, batch, extend(df, **{_LOCATOR: self._locator, _BUCKET: self._bucket})
        )
        run_length = 1
        while batch % (run_length * self.merge_every) == 0:
            runs_df = self._runs(run_length).read(
                range(batch, batch - run_length * self.merge_every, -run_length)
            )
            run_length *= self.merge_every
            self._write(run_length, batch, runs_df.drop("batch"))

    def around(self, keys_df: DataFrame, end_batch: int) -> DataFrame:
        """Return all rows for the keys in ``keys_df`` through ``end_batch``. May include rows for other keys.

        Above ``LOOKUP_KEYS`` keys, the matching buckets are read in full. Files in other buckets are never opened.
        """
        if (
            locations := collect_if_small(
                keys_df.selectExpr(self._bucket, self._locator).distinct(), LOOKUP_KEYS
            )
        ) is None:
            locations, predicate = (
                keys_df.selectExpr(self._bucket).distinct().collect(),
                "true",
            )
        else:
            chunks = batched(
                (f"{locator}L" for _, locator in locations),
                int(self.spark.conf.get(IN_FILTER_THRESHOLD_KEY)) or 1,
            )
            predicate = any_of(
                f"{_LOCATOR} IN ({', '.join(locators)})" for locators in chunks
            )
        run_dfs, run_length = [], 1
        while end_batch:
            tier_boundary = end_batch - end_batch % (run_length * self.merge_every)
            if tier_boundary < end_batch:
                run_dfs.append(
                    self._runs(run_length).read(
                        range(end_batch, tier_boundary, -run_length)
                    )
                )
            end_batch = tier_boundary
            run_length = run_length * self.merge_every
        df = reduce(DataFrame.unionByName, run_dfs)
        pruned_df = df.where(df[_BUCKET].isin({location[0] for location in locations}))
        return pruned_df.where(predicate).drop(_BUCKET, _LOCATOR, "batch")

    def _runs(self, run_length: int) -> BatchLog:
        """Return the log of runs spanning ``run_length`` batches, each identified by its last batch ID."""
        return BatchLog(self.spark, f"{self.path}/runs_of_{run_length}")

    def _write(self, run_length: int, end_batch: int, df: DataFrame) -> None:
        # Rebalancing splits the bucket of a hot key across several tasks.
        sorted_df = df.hint("rebalance", _BUCKET).sortWithinPartitions(
            _BUCKET, _LOCATOR
        )
        self._runs(run_length).append(
            end_batch, sorted_df, folders_by=_BUCKET, **_SMALL_PAGE_OPTIONS
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent upserts.

    An upsert writes only its own rows. Every ``merge_every`` upserts are compacted with the earlier
    ones to bound read cost. The snapshot is rewritten only once the changes reach ``REWRITE_FRACTION``
    of its row count, which avoids rewriting a large table that has few changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], merge_every: int = 16
    ):
        self.spark = spark
        self.keys = keys
        self.merge_every = merge_every
        self._snapshots = BatchLog(spark, f"{path}/snapshots")
        self._merged = BatchLog(spark, f"{path}/merged")
        self._upserts = BatchLog(spark, f"{path}/upserts")

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written to."""
        return max(self._snapshots.batches() + self._upserts.batches(), default=None)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it already exists."""
        self._snapshots.append(0, df)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key, as ``version`` (starting at 1)."""
        self._upserts.append(version, df)
        snapshot_ids, merged_ids, upsert_ids = self._current_batches()
        if len(upsert_ids) < self.merge_every:
            return
        changes_df = self._changes(merged_ids, upsert_ids)
        if (
            snapshot_ids
            and changes_df.count()
            < REWRITE_FRACTION * self._snapshots.read(snapshot_ids).count()
        ):
            self._merged.append(upsert_ids[-1], self._latest(changes_df))
        else:
            self._snapshots.append(upsert_ids[-1], self.read())

    def read(
        self,
        schema_if_new: StructType | str | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows. ``schema_if_new`` is required if the table has never been written to.

        ``only`` is a filter on the keys, such as one from ``build_key_filter``. It is applied before any shuffle.
        """
        snapshot_ids, merged_ids, upsert_ids = self._current_batches()
        snapshot_df = (
            only(self._snapshots.read(snapshot_ids).drop("batch"))
            if snapshot_ids
            else None
        )
        if not merged_ids and not upsert_ids:
            return (
                self.spark.createDataFrame([], schema_if_new)
                if snapshot_df is None
                else snapshot_df
            )
        changes_df = only(self._changes(merged_ids, upsert_ids))
        latest_df = (
            self._latest(changes_df)
            if len(merged_ids + upsert_ids) > 1
            else changes_df.drop("batch")
        )
        if snapshot_df is None:
            return latest_df
        unchanged_df = join_null_safe(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df)

    def _current_batches(self) -> tuple[list[int], list[int], list[int]]:
        """Return batch IDs for the latest snapshot, the latest merge since, and later upserts; any may be empty."""
        snapshot_ids = self._snapshots.batches()[-1:]
        merged_ids = self._merged.batches(after=max(snapshot_ids, default=-1))[-1:]
        return (
            snapshot_ids,
            merged_ids,
            self._upserts.batches(after=max(snapshot_ids + merged_ids, default=-1)),
        )

    def _changes(
        self, merged_ids: Sequence[int], upsert_ids: Sequence[int]
    ) -> DataFrame:
        sources = ((self._merged, merged_ids), (self._upserts, upsert_ids))
        return reduce(
            DataFrame.unionByName,
            (log.read(batches) for log, batches in sources if batches),
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        recency_rank = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"
        return (
            extend(changes_df, _age=recency_rank)
            .where("_age = 1")
            .drop("_age", "batch")
        )

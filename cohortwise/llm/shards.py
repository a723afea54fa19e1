"""Multi-pass processing of a sharded corpus, with small records shuffled between passes.

Documents are partitioned into shards once; Spark reuses that shuffle for every pass. A pass emits far more
records than there are documents, so records with the same destination are batched into one compressed message.

Each shard pre-aggregates its records by key before sending them. With more than ``FAN_IN`` shards, records are
tree-aggregated: first within groups of shards, then globally. As a result, no key, however frequent, sends more
than ``FAN_IN`` records to one task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.functions.sql import identifier
from cohortwise.limits import Limit
from cohortwise.llm.tasks import (
    ROW_BYTES,
    Columns,
    to_arrow_table,
    release_memory,
    text_bytes,
)
from cohortwise.llm.texts import Texts, run_start_mask, whole
from cohortwise.workspace import materialize

# Average bytes of text per shard. A task needs about thirty times as much memory.
SHARD_BYTES = Limit("spark.cohortwise.llm.shardBytes", 6 * 2**20)
# Maximum number of senders whose records for one key are aggregated in a single group.
FAN_IN = Limit("spark.cohortwise.llm.fanIn", 2048)

MESSAGE_SCHEMA = "address long, parcel binary"

# A small corpus is split into shards as small as this, so that every core has work.
_MIN_SHARD_BYTES = 2**18


def pack(records: pa.Table, addresses: np.ndarray) -> pa.Table:
    """Serialize records into one compressed ``MESSAGE_SCHEMA`` row per destination address."""
    order = np.argsort(addresses, kind="stable")
    records = records.take(order).combine_chunks()
    addresses = addresses[order]
    starts = np.flatnonzero(run_start_mask(addresses)).tolist()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, end in zip(starts, [*starts[1:], len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write(records[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "address": addresses[starts].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack(messages: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize ``messages`` into a single table of records."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in messages["parcel"]
    ]
    return pa.concat_tables([schema.empty_table(), *tables]).combine_chunks()


def find_key_indices(
    keys: np.ndarray | pa.ChunkedArray, records: pa.Table
) -> np.ndarray:
    """Return the row index of each key in ``records``, or -1 if it is missing."""
    return pc.index_in(keys, whole(records["key"])).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Routes:
    """Routing for one tree aggregation level: each block of ``reach`` senders partitions keys into as many groups."""

    shards: int
    fan_in: int
    reach: int

    @classmethod
    def among(cls, num_shards: int, max_fan_in: int) -> "Routes":
        """Use the fewest levels ``max_fan_in`` allows, with the smallest uniform fan-in, for fewer, larger messages."""
        num_levels = next(
            depth for depth in count(1) if max(2, max_fan_in) ** depth >= num_shards
        )
        fan_in = next(
            num_senders
            for num_senders in count(2)
            if num_senders**num_levels >= num_shards
        )
        return cls(num_shards, fan_in, reach=fan_in)

    @property
    def is_global(self) -> bool:
        return self.reach >= self.shards

    def wider(self) -> "Routes":
        return Routes(self.shards, self.fan_in, self.reach * self.fan_in)

    def send(self, sender: int, records: pa.Table) -> pa.Table:
        """Pack records into messages, partitioned by the high bits of their unsigned 64-bit ``key``."""
        base_address = sender - sender % self.reach
        num_groups = np.uint64(min(self.reach, self.shards - base_address))
        return pack(
            records,
            base_address + ((records["key"].to_numpy() >> 32) * num_groups >> 32),
        )


def all_reduce_by_key(
    messages: DataFrame,
    routes: Routes,
    schema: pa.Schema,
    combine: Callable[[pa.Table], pa.Table],
    needs_reply: Callable[[pa.Table, pa.Table], np.ndarray],
) -> DataFrame:
    """Aggregate records by key across the corpus and send the totals back to their senders.

    ``combine`` reduces records to one per key and must be associative. ``needs_reply`` takes the records and
    their row-aligned totals, and returns a mask of those to reply to. Records must have a ``sender`` column.
    """

    def build_replies(records: pa.Table, totals: pa.Table) -> pa.Table:
        indices = find_key_indices(records["key"], totals)
        records = records.filter(indices >= 0)
        totals = totals.take(indices[indices >= 0])
        reply_mask = needs_reply(records, totals)
        return pack(totals.filter(reply_mask), records["sender"].to_numpy()[reply_mask])

    def reduce_and_reply(received: pa.Table) -> pa.Table:
        records = unpack(received, schema)
        return build_replies(records, combine(records))

    def reduce_and_forward(received: pa.Table) -> pa.Table:
        address = received["address"][0].as_py()
        totals = combine(unpack(received, schema))
        columns = dict(
            zip(totals.column_names, totals.columns),
            sender=np.full(len(totals), address),
        )
        return routes.wider().send(address, to_arrow_table(columns, schema))

    def propagate_totals(received: pa.Table, totals: pa.Table) -> pa.Table:
        return build_replies(unpack(received, schema), unpack(totals, schema))

    grouped = messages.groupBy("address")
    if routes.is_global:
        return grouped.applyInArrow(reduce_and_reply, MESSAGE_SCHEMA)
    totals = all_reduce_by_key(
        grouped.applyInArrow(reduce_and_forward, MESSAGE_SCHEMA),
        routes.wider(),
        schema,
        combine,
        needs_reply,
    )
    return (
        _group_by_address(messages)
        .cogroup(_group_by_address(totals))
        .applyInArrow(propagate_totals, MESSAGE_SCHEMA)
    )


def _group_by_address(df: DataFrame):
    """Group by ``address``, re-aliasing the columns to avoid ambiguity with DataFrames derived from ``df``."""
    return df.toDF(*df.columns).groupBy("address")


class Shard:
    """The rows of one shard, sorted so that their order is deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table, aliases: dict[str, str]):
        release_memory()
        self.number = rows["address"][0].as_py()
        self._aliases = aliases
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()

    @cached_property
    def texts(self) -> Texts:
        """All texts in the shard, in ``doc_ids`` order, followed by those with a null id."""
        return Texts.of(self.rows["text"])

    def column(self, name: str) -> pa.ChunkedArray:
        """Return a passthrough column by its original name."""
        return self.rows[self._aliases[name]]

    def identified(self, bounds: np.ndarray) -> np.ndarray:
        """Truncate the bounds of all texts to those of the texts with a non-null id."""
        return bounds[: len(self.doc_ids) + 1]


def _measure_size_and_skew(docs: DataFrame, content_hash: Column) -> tuple[int, int]:
    """Return the total bytes of all rows and the most bytes added by duplicates of any one ``content_hash``."""
    row_bytes = F.nvl(F.length(text_bytes()), F.lit(0)) + ROW_BYTES
    group_sizes = docs.groupBy(content_hash).agg(
        F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "sum(together)", "max(together - one)"
    ).first()
    return total_bytes or 1, max_duplicate_bytes or 0


class ShardedCorpus:
    """Documents hash-partitioned on id and text, which spreads out rows that share only one of the two.

    Hashing cannot separate rows that are equal in both. If duplicates of one row would overflow a shard, rows are
    partitioned by a generated row id instead, and materialized so that every pass and retry sees the same shards.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        content_hash = F.xxhash64("doc_id", "text")
        self.size, max_duplicate_bytes = _measure_size_and_skew(docs, content_hash)
        is_skewed = max_duplicate_bytes > SHARD_BYTES.get(spark)
        min_shards = min(
            2 * spark.sparkContext.defaultParallelism, self.size // _MIN_SHARD_BYTES
        )
        num_shards = max(-(-self.size // SHARD_BYTES.get(spark)), min_shards)
        self.routes = Routes.among(num_shards, FAN_IN.get(spark))
        self._names = {
            name: "text" if name.lower() == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        }
        shard_key = (
            F.xxhash64(F.monotonically_increasing_id()) if is_skewed else content_hash
        )
        rows = docs.select(
            F.pmod(shard_key, F.lit(num_shards)).alias("address"),
            F.col("doc_id").cast("long").alias("doc_id"),
            text_bytes().alias("text"),
            *(
                F.col(identifier(name)).alias(alias)
                for name, alias in self._names.items()
                if alias != "text"
            ),
        )
        self._rows = materialize(rows) if is_skewed else rows

    def scan(self, func: Callable[[Shard], pa.Table]) -> DataFrame:
        """Apply ``func`` to each shard and return the messages it emits."""
        aliases = self._names
        return _group_by_address(self._rows).applyInArrow(
            lambda rows: func(Shard(rows, aliases)), MESSAGE_SCHEMA
        )

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup the shards with ``messages`` by ``address`` and apply ``func`` to each shard and its messages."""
        cogrouped = _group_by_address(self._rows).cogroup(_group_by_address(messages))
        aliases = self._names
        return cogrouped.applyInArrow(
            lambda rows, received: func(Shard(rows, aliases), received), schema
        )

    def annotate(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], Columns],
        fields_ddl: str,
    ) -> DataFrame:
        """Return the documents with the columns in ``fields_ddl`` added, computed per shard by ``func``."""
        added_schema = StructType.fromDDL(fields_ddl)
        arrow_schema = to_arrow_schema(added_schema)
        passthrough_names = list(self._names.values())

        def append_columns(shard: Shard, received: pa.Table) -> pa.Table:
            columns = (
                shard.rows.select(passthrough_names).columns
                + to_arrow_table(func(shard, received), arrow_schema).columns
            )
            return pa.table(columns, names=passthrough_names + arrow_schema.names)

        result = self.deliver(
            messages,
            append_columns,
            StructType(
                self._rows.select(passthrough_names).schema.fields + added_schema.fields
            ),
        )
        original_cols = (
            F.col(alias).alias(name)
            for name, alias in self._names.items()
            if name.lower() not in added_schema.names
        )
        return result.withColumn("text", F.col("text").cast("string")).select(
            *original_cols, *added_schema.names
        )

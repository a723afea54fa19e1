"""Joins and rankings that stay balanced under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.limits import GROUP_ROWS
from cohortwise.llm.bloom import BloomFilter
from cohortwise.operators.groups import fits_broadcast
from cohortwise.workspace import materialize

# A hot key must hold more than 1 / _MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 16_384


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup_df`` that has at most one row per key.

    ``lookup_df`` is broadcast if it is small enough. Otherwise only its hot-key rows are broadcast, so the
    matching rows of ``df`` skip the shuffle. This handles skew even from rows that are identical in every column.
    ``like`` is a DataFrame with the same keys as ``df`` that is cheaper to count.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, "left")
    like = df if like is None else like
    hot_threshold = max(GROUP_ROWS.get(df.sparkSession), like.count() // _MAX_HOT_KEYS)
    hot_keys = materialize(
        like.groupBy(keys).count().where(F.col("count") > hot_threshold).select(keys)
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, keys, "left")
    hot_keys = F.broadcast(hot_keys)
    hot_lookup = materialize(lookup_df.join(hot_keys, keys, "left_semi"))
    hot_lookup = F.broadcast(hot_lookup) if fits_broadcast(hot_lookup) else hot_lookup
    hot_joined = df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, "left")
    return (
        df.join(hot_keys, keys, "left_anti")
        .join(lookup_df, keys, "left")
        .union(hot_joined)
    )


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Apply ``skew_aware_left_join`` to wide rows of which few have a match.

    If ``lookup_df`` is too large to broadcast, a Bloom filter lets most unmatched rows skip the shuffle.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    may_match = BloomFilter.of(lookup_df.select(F.xxhash64(key))).passes(
        df.sparkSession, F.xxhash64(key)
    )
    joined = skew_aware_left_join(
        df.where(may_match), lookup_df, [key], df if like is None else like
    )
    return joined.unionByName(df.where(~may_match), allowMissingColumns=True)


def top_n_per_key(
    materialized_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based ``rank`` column.

    Keys with many rows are salted and ranked in rounds, keeping the top ``n`` of each salt bucket for the next round.
    """

    def keep_top_n(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("rank", rank).where(F.col("rank") <= n)

    rows_per_bucket = max(GROUP_ROWS.get(materialized_df.sparkSession), 4 * n)
    df, max_key_rows = (
        materialized_df,
        materialized_df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0,
    )
    while max_key_rows > rows_per_bucket:
        num_buckets = -(-max_key_rows // rows_per_bucket)
        df = keep_top_n(
            df,
            *keys,
            F.pmod(F.xxhash64(*df.columns, F.lit(num_buckets)), F.lit(num_buckets)),
        ).drop("rank")
        max_key_rows = num_buckets * n
    return keep_top_n(df, *keys)

"""Tests that skew-aware windows and joins match their standard equivalents and split hot keys."""

import pytest

from cohortwise import limits
from cohortwise.operators.groups import OrderedGroups, build_key_filter, lookup_join
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark, set_limit):
    """Return 600 skewed rows: a third with key 0, a third with a null key, and long runs of null ``mark``."""
    set_limit(limits.GROUP_ROWS, 40)
    return spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 20 END AS key",
        "nullif(hash(id) % 4, 0) AS moment",
        "id",
        "if(id % 97 = 0, id, NULL) AS mark",
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_sliced_windows_match_native_windows(skewed, keys):
    groups = OrderedGroups.of(skewed, keys, ["moment", "id"])
    sliced = (
        groups.running(so_far="id")
        .preceding(before="mark")
        .following(after="mark")
        .totals(n="count(*)")
    )
    partition_clause = "PARTITION BY key" if keys else ""
    window_prefix = f"OVER ({partition_clause} ORDER BY moment, id ROWS BETWEEN"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(id) {window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far",
        f"last(mark, true) {window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING) AS before",
        f"first(mark, true) {window_prefix} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after",
        f"count(*) OVER ({partition_clause}) AS n",
    )
    assert_same_rows(sliced.rows().toArrow(), expected_df.toArrow())


def test_hot_keys_are_split_into_bounded_slices(skewed):
    slice_counts = (
        OrderedGroups.of(skewed, ["key"], ["moment", "id"])
        .frame.groupBy("key", "_slice")
        .count()
    )
    assert slice_counts.agg({"count": "max"}).first()[0] <= 60


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000], ids=["salted", "broadcast"])
def test_lookup_join_is_null_safe_and_preserves_all_rows(
    spark, skewed, set_limit, broadcast_bytes
):
    set_limit(limits.BROADCAST_BYTES, broadcast_bytes)
    lookup_df = spark.range(-1, 10).selectExpr(
        "nullif(id, -1) AS key", "string(id) AS name"
    )
    expected_df = skewed.selectExpr(
        "*", "if(key >= 10, NULL, string(coalesce(key, -1))) AS name"
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], "id").toArrow(), expected_df.toArrow()
    )


def test_key_filter_broadcasts_only_below_size_limit(spark, skewed, set_limit):
    batch_df = spark.range(6).selectExpr("id % 2 AS key")
    assert_same_rows(
        build_key_filter(batch_df, "key")(skewed).toArrow(),
        skewed.where("key < 2").toArrow(),
    )
    set_limit(limits.BROADCAST_BYTES, 50)
    assert build_key_filter(batch_df, "key")(skewed) is skewed


def test_key_filter_drops_most_unmatched_rows_above_broadcast_limit(spark, set_limit):
    set_limit(limits.BROADCAST_BYTES, 4_000)
    key_filter = build_key_filter(spark.range(0, 20_000, 20).toDF("key"), "key")
    retained_keys = {
        key
        for (key,) in key_filter(
            spark.range(20_000).selectExpr("int(id) AS key")
        ).collect()
    }
    assert retained_keys >= set(range(0, 20_000, 20)) and len(retained_keys) < 1_500
    mismatched_type_df = spark.range(5).selectExpr("double(id) AS key")
    assert key_filter(mismatched_type_df) is mismatched_type_df

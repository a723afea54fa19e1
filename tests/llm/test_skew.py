"""Test that hot keys are distributed across partitions without Spark's skew handling and results stay correct."""

from collections import Counter

from pyspark.sql import functions as F

from cohortwise import limits
from cohortwise.llm.skew import skew_aware_left_join, top_n_per_key


def test_skew_join_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    settings = {
        limits.BROADCAST_BYTES.setting: 1_000,
        limits.GROUP_ROWS.setting: 100,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 8,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    skewed_df = session.range(0, 6_000, 1, 8).selectExpr(
        "array(0, -1, id)[id % 3] AS key"
    )
    actual = skew_aware_left_join(
        skewed_df,
        session.range(6_000).selectExpr("id AS key", "id + 1 AS value"),
        ["key"],
    )
    actual = actual.withColumn("task", F.spark_partition_id()).collect()
    assert len(actual) == 6_000 and all(
        row.value == (row.key + 1 or None) for row in actual
    )
    assert max(Counter(row.task for row in actual).values()) < 600


def test_top_n_skew_handling_preserves_ranks(spark, set_limit):
    set_limit(limits.GROUP_ROWS, 1)
    skewed_df = spark.range(500).selectExpr("int(id < 2) AS key", "id")
    expected = [(0, 497, 3), (0, 498, 2), (0, 499, 1), (1, 0, 2), (1, 1, 1)]
    assert (
        sorted(top_n_per_key(skewed_df, ["key"], [F.desc("id")], 3).collect())
        == expected
    )

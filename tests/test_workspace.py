"""Tests that intermediate results are written to shared storage, never to a cluster node's local disk."""

from types import SimpleNamespace

import pytest

from cohortwise import limits
from cohortwise.errors import LimitExceededError
from cohortwise.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize_without_stats,
    resolve_output_dir,
    get_shared_root,
)


def test_default_output_dirs_are_unique_and_under_shared_root(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and spark.conf.get(CHECKPOINT_DIR_KEY) in first_dir


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_model_raises_instead_of_truncating(spark, set_limit):
    set_limit(limits.MODEL_ROWS, 3)
    assert len(limits.collect_model(spark.range(3), "rules")) == 3
    with pytest.raises(LimitExceededError, match="rules"):
        limits.collect_model(spark.range(4), "rules")


def test_size_estimates_do_not_grow_across_iterative_joins(spark):
    df, size_estimates = spark.range(3), set()
    for _ in range(3):
        df = materialize_without_stats(df.join(spark.range(3), "id"))
        size_estimates.add(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    assert len(size_estimates) == 1 and df.count() == 3

"""Tests for per-group imputation and scaling, using both unrolled and loop-based expressions."""

from cohortwise.operators import preparation
from cohortwise.workspace import create_local_df


def test_unrolled_and_looped_preparation_match_for_different_group_shapes(
    spark, monkeypatch
):
    rows = [
        ("long", 1, [1.0, None], ["a", None]),
        ("long", 2, [3.0, None], [None, None]),
        ("short", 3, [5.0], []),
    ]
    records_df = create_local_df(
        spark,
        rows,
        "cohort string, key bigint, numbers array<double>, texts array<string>",
    )
    expected = [
        (1, [-1.0, 0.0], ["a", None]),
        (2, [1.0, 0.0], ["a", None]),
        (3, [0.0], []),
    ]
    unrolled_df = preparation.prepare_groups(records_df)[0].select(
        "key", "numbers", "texts"
    )
    assert (
        "zip_with" not in unrolled_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert sorted(unrolled_df.collect()) == expected
    monkeypatch.setattr(preparation, "WRITTEN_COLUMNS", 0)
    assert (
        sorted(
            preparation.prepare_groups(records_df)[0]
            .select(unrolled_df.columns)
            .collect()
        )
        == expected
    )

"""Tests for backtesting advice and segments as predictors of the final grade."""

import pandas as pd
import pyarrow as pa
import pytest

from cohortwise.operators.backtest import summarize_grades_by_group
from cohortwise.plans.advice_sql import statistics
from cohortwise.plans.backtests import final_grade_backtest
from cohortwise.workspace import create_local_df
from tests.support import read_rows, write_tables

GROUP = ["view_name", "group_name"]


@pytest.fixture(scope="module")
def report(spark, odd_dir) -> pd.DataFrame:
    return final_grade_backtest(spark, odd_dir).toPandas().set_index(GROUP).sort_index()


def test_groups_are_unchanged_when_final_grades_are_null(
    spark, odd_dir, report, tmp_path
):
    students = read_rows(odd_dir, "students")
    ungraded = students.drop_columns("g3").append_column(
        "g3", pa.nulls(len(students), pa.int32())
    )
    data_dir = write_tables(
        tmp_path, students=ungraded, prototypes=read_rows(odd_dir, "prototypes")
    )
    ungraded_report = (
        final_grade_backtest(spark, data_dir).toPandas().set_index(GROUP).sort_index()
    )
    assert ungraded_report["student_count"].equals(report["student_count"])
    assert not ungraded_report[["graded_count", "failed_count"]].any(axis=None)
    assert (
        ungraded_report[["mean_g3", "failed_share", "recall", "explained_share"]]
        .isna()
        .all(axis=None)
    )


def test_recall_and_explained_share_are_null_for_constant_passing_grades(spark):
    rows = [("a", 10.1)] * 3 + [("b", 10.1)] * 7 + [("c", None)]
    summary_df = summarize_grades_by_group(
        create_local_df(spark, rows, "kind string, g3 double"),
        {"kinds": "kind"},
        "g3",
        10,
    )
    metrics = sorted(
        summary_df.select(
            "group_name", "failed_share", "recall", "explained_share"
        ).collect()
    )
    assert metrics == [
        ("a", 0, None, None),
        ("b", 0, None, None),
        ("c", None, None, None),
    ]

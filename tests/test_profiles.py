"""Tests for data profiling, including approximation error bounds and empty tables."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from cohortwise.plans.profiles import (
    dataset_shape,
    describe_approx,
    describe_dataset,
    intake_profile_shift,
)
from cohortwise.sources.tables import SCHEMAS
from cohortwise.streaming.intake import stream_profile
from tests.odd_tables import EDGE_CASE_STRINGS, STUDENTS_SCHEMA
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    get_reference_sql,
    table,
    write_tables,
)


def test_approximate_profile_is_within_error_bounds(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (n, rng.randrange(40_000), "common", rng.random() ** 3, None)
        for n in range(60_000)
    ]
    rows += [(-1, None, None, degree, None) for degree in (0.5, 0.5, 7.0, math.nan)]
    rows += [(-2, 1, "unrated", degree, None) for degree in (None, math.inf)]
    facts = table(SCHEMAS["student_facts"], rows)
    profile = describe_approx(
        spark, write_tables(tmp_path, student_facts=facts)
    ).collect()
    profile = {row.concept: row for row in profile}

    assert profile["unrated"][1:] == (2, 0, *[None] * 6, 1)
    assert profile[None][1:] == (4, 3, 8 / 3, 0.5, 7.0, 0.5, 0.5, 7.0, 0)
    common_stats = profile["common"]
    degrees = np.array([row[3] for row in rows[:60_000]])
    assert common_stats.mean == pytest.approx(degrees.mean())
    percentile_ranks = [
        (degrees < value).mean()
        for value in (common_stats.p25, common_stats.p50, common_stats.p75)
    ]
    assert percentile_ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.002)
    assert common_stats.distinct_students == pytest.approx(
        len({row[1] for row in rows[:60_000]}), rel=0.03
    )


def test_empty_cohort_profile_includes_all_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, students=table(STUDENTS_SCHEMA, []))
    assert dataset_shape(spark, data_dir).collect() == [(0, 33, 16, 17, 0, 0)]
    profile = {
        row.column_name: row[1:] for row in describe_dataset(spark, data_dir).collect()
    }
    assert len(profile) == 33
    assert profile["school"] == (1, 0, 0, *[None] * 9)
    assert profile["age"] == (3, 0, *[None] * 10)


@pytest.mark.parametrize("job", [intake_profile_shift, stream_profile])
def test_empty_intake_profile_includes_all_columns(spark, odd_dir, tmp_path, job):
    empty_intake = read_rows(odd_dir, "new_students")[:0]
    data_dir = write_tables(
        tmp_path, students=read_rows(odd_dir, "students"), new_students=empty_intake
    )
    profile = job(spark, data_dir).toArrow()
    assert profile.num_rows == 33
    assert_same_rows(profile, run_sql(get_reference_sql(job), data_dir))


def test_profile_csv_preserves_special_characters_in_column_names_and_values(
    spark, tmp_path
):
    columns = {
        f"odd `name`.{idx}": [value] for idx, value in enumerate(EDGE_CASE_STRINGS)
    }
    pd.DataFrame({"student_id": [1], **columns}).to_parquet(
        tmp_path / "students.parquet"
    )
    describe_dataset(spark, str(tmp_path), f"{tmp_path}/out")

    (part_file,) = tmp_path.glob("out/dataset_description/*.csv")
    profile = pd.read_csv(part_file, keep_default_na=False)
    assert list(profile["column_name"]) == list(columns)
    assert list(profile["top"]) == EDGE_CASE_STRINGS

"""Tests that CSV exports of large cohorts are compressed, complete and read back without a broadcast."""

import pandas as pd
import pytest

from cohortwise import limits
from cohortwise.plans import exports
from tests.support import assert_same_rows, read_rows, run_sql, get_reference_sql


def test_full_run_compresses_output_for_large_cohort(
    spark, odd_dir, tmp_path, set_limit
):
    student_count = read_rows(odd_dir, "students").num_rows
    set_limit(limits.PLAIN_CSV_STUDENTS, student_count - 1)
    run = exports.run_cohort(spark, f"{odd_dir}/students.parquet", str(tmp_path))
    assert not list(tmp_path.glob("*/*.csv"))
    assert len({part_file.parent for part_file in tmp_path.glob("*/*.csv.gz")}) == 10
    assert (
        sum(
            len(pd.read_csv(part_file))
            for part_file in tmp_path.glob("expert_system_rule_trace/*.csv.gz")
        )
        == 8 * student_count
    )
    assert_same_rows(
        run.tables["final_aggregation"].toArrow(),
        run_sql(get_reference_sql(exports.advice_export), odd_dir),
    )
    overview = run.overview()
    assert len(overview.collect()) == student_count
    assert "Broadcast" not in overview._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [exports.advice_export, exports.knowledge_export])
def test_compressed_export_overwrites_uncompressed_without_data_loss(
    spark, odd_dir, tmp_path, set_limit, job
):
    uncompressed_rows = sorted(job(spark, odd_dir, str(tmp_path)).collect())
    uncompressed_bytes = sum(
        part_file.stat().st_size for part_file in tmp_path.glob("*/*.csv")
    )
    set_limit(limits.PLAIN_CSV_STUDENTS, 1)
    assert sorted(job(spark, odd_dir, str(tmp_path)).collect()) == uncompressed_rows
    assert not list(tmp_path.glob("*/*.csv"))
    assert (
        0
        < sum(part_file.stat().st_size for part_file in tmp_path.glob("*/*.csv.gz"))
        < uncompressed_bytes / 2
    )

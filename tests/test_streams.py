"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cohortwise import limits
from cohortwise.catalog import discover_jobs
from cohortwise.plans.rosters_sql import ROSTER_ADVISE
from cohortwise.sources.stored import BucketedLog
from cohortwise.streaming.advice import (
    stream_advise_updates,
    stream_answer_requests,
    stream_escalations,
)
from cohortwise.streaming.evidence import stream_evidence
from cohortwise.streaming.inbox import RosterInbox
from cohortwise.streaming.intake import stream_kmeans_update
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    count_scanned_rows,
    run_sql,
    get_reference_sql,
    table,
    write_tables,
)

SOURCE_TABLES = {
    "stream_advise_updates": "student_updates",
    "stream_current_advice": "student_updates",
    "stream_daily_decisions": "student_updates",
    "stream_escalations": "student_updates",
    "stream_answer_requests": "advice_requests",
    "stream_evidence": "student_facts",
    "stream_assign_clusters": "new_students",
    "stream_profile": "new_students",
    "stream_roster_inbox": "roster_lines",
}


def write_partial_input(data_dir: Path, source: str) -> tuple[str, pa.Table]:
    """Write all tables, omitting the second half of ``source``; return the data directory and the omitted rows."""
    tables = odd_tables.build_tables()
    midpoint = tables[source].num_rows // 2
    return (
        write_tables(data_dir, **tables | {source: tables[source][:midpoint]}),
        tables[source][midpoint:],
    )


def delete_first_commit(output_dir: Path) -> None:
    """Delete the first checkpoint commit to simulate a failure between writing the tables and committing."""
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    for name in ("0", ".0.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_resumed_stream_matches_sql(spark, tmp_path, name):
    job = discover_jobs()[name]
    output_dir = tmp_path / "out"
    data_dir, remaining_rows = write_partial_input(tmp_path / "in", SOURCE_TABLES[name])
    job(spark, data_dir, str(output_dir))
    delete_first_commit(output_dir)
    write_tables(tmp_path / "in", **{SOURCE_TABLES[name]: remaining_rows})

    assert_same_rows(
        job(spark, data_dir, str(output_dir)).toArrow(),
        run_sql(get_reference_sql(job), data_dir),
    )
    if name == "stream_roster_inbox":
        advice_df = RosterInbox(spark, f"{output_dir}/inbox").advice()
        assert_same_rows(advice_df.toArrow(), run_sql(ROSTER_ADVISE, data_dir))


def test_running_stream_processes_new_files(spark, tmp_path, set_limit):
    set_limit(limits.TRIGGER_SECONDS, 1)
    data_dir, remaining_rows = write_partial_input(tmp_path / "in", "student_facts")
    (late_file,) = Path(
        write_tables(tmp_path / "late", student_facts=remaining_rows)
    ).glob("*/*.parquet")

    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 60
        while not any(tmp_path.glob(f"out/*_checkpoint/commits/{batch_id}")):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_evidence, spark, data_dir, f"{tmp_path}/out")
        try:
            await_batch(0)
            late_file.rename(f"{data_dir}/student_facts.parquet/late.parquet")
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result().toArrow(), run_sql(get_reference_sql(stream_evidence), data_dir)
    )


def test_deduplicates_updates_after_restart(spark, tmp_path):
    data_dir, remaining_rows = write_partial_input(tmp_path / "in", "student_updates")
    stream_advise_updates(spark, data_dir, f"{tmp_path}/out")
    scorable_rows = remaining_rows.filter(
        pc.field("student_id").is_valid() & ~pc.field("withdrawn")
    )
    write_tables(
        tmp_path / "in",
        student_updates=pa.concat_tables(
            [remaining_rows, scorable_rows.take([0] * 2000)]
        ),
    )

    scored_df = stream_advise_updates(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        scored_df.toArrow(), run_sql(get_reference_sql(stream_advise_updates), data_dir)
    )


def test_escalations_handle_out_of_order_batch(spark, tmp_path, set_limit):
    set_limit(limits.FILES_PER_BATCH, 1)
    tables = odd_tables.build_tables()
    updates = tables.pop("student_updates").sort_by("changed_at")
    data_dir = write_tables(tmp_path, **tables)
    for batch in (updates[:80], updates[160:240], updates[80:160], updates[240:]):
        write_tables(tmp_path, student_updates=batch)

    alerts_df = stream_escalations(spark, data_dir)
    assert_same_rows(
        alerts_df.toArrow(), run_sql(get_reference_sql(stream_escalations), data_dir)
    )


@pytest.mark.parametrize(
    ("name", "key", "value"),
    [
        ("stream_escalations", "student_id", odd_tables.HOT_STUDENT_ID),
        ("stream_answer_requests", "student_id", odd_tables.HOT_STUDENT_ID),
        ("stream_roster_inbox", "file_id", 1),
    ],
)
def test_single_key_batch_reads_only_matching_bucket(spark, tmp_path, name, key, value):
    job = discover_jobs()[name]
    source = SOURCE_TABLES[name]
    tables = odd_tables.build_tables()
    late_indices = np.flatnonzero(
        pc.equal(tables[source][key], value).fill_null(False)
    )[::2]
    initial_rows = tables[source].take(
        np.delete(np.arange(tables[source].num_rows), late_indices)
    )
    data_dir = write_tables(tmp_path / "in", **tables | {source: initial_rows})
    job(spark, data_dir, f"{tmp_path}/out")

    # Corrupt the files in all other buckets so that reading any of them fails.
    bucket = spark.sql(
        f"SELECT pmod(xxhash64('{value}'), {spark.conf.get('spark.sql.shuffle.partitions')})"
    ).first()[0]
    other_files = [
        file
        for file in tmp_path.glob("out/**/bucket=*/*.parquet")
        if file.parent.name != f"bucket={bucket}"
    ]
    for file in other_files:
        file.write_bytes(b"unreadable")
    write_tables(tmp_path / "in", **{source: tables[source].take(late_indices)})
    assert other_files and len(late_indices)
    assert_same_rows(
        job(spark, data_dir, f"{tmp_path}/out").toArrow(),
        run_sql(get_reference_sql(job), data_dir),
    )


@pytest.mark.parametrize("job", [stream_answer_requests, stream_escalations])
def test_batch_scans_only_matching_pages_of_large_cohort(
    spark, tmp_path, monkeypatch, job
):
    lookup_dfs = []
    original_around = BucketedLog.around
    monkeypatch.setattr(
        BucketedLog,
        "around",
        lambda *args: lookup_dfs.append(original_around(*args)) or lookup_dfs[-1],
    )
    tables = odd_tables.build_tables()
    extra_students = (
        tables["students"]
        .take(np.zeros(200_000, int))
        .set_column(0, "student_id", [10**6 + np.arange(200_000)])
    )
    data_dir = write_tables(
        tmp_path,
        **tables | {"students": pa.concat_tables([tables["students"], extra_students])},
    )

    assert_same_rows(
        job(spark, data_dir).toArrow(), run_sql(get_reference_sql(job), data_dir)
    )
    (students_df,) = lookup_dfs
    assert 0 < len(students_df.collect()) <= count_scanned_rows(students_df) < 20_000


def test_new_student_is_found_after_restart(spark, tmp_path):
    data_dir, remaining_rows = write_partial_input(tmp_path / "in", "advice_requests")
    stream_answer_requests(spark, data_dir, f"{tmp_path}/out")
    request = pa.Table.from_pylist(
        [remaining_rows.to_pylist()[0] | {"request_id": 10**9, "student_id": 5000}],
        remaining_rows.schema,
    )
    new_student = table(odd_tables.STUDENTS_SCHEMA, [odd_tables.make_student(5000)])
    write_tables(tmp_path / "in", advice_requests=request, students=new_student)
    assert (
        stream_answer_requests(spark, data_dir, f"{tmp_path}/out")
        .where("student_id = 5000")
        .count()
        == 1
    )


def test_statistics_stay_frozen_when_the_cohort_changes(spark, tmp_path, odd_dir):
    data_dir, remaining_rows = write_partial_input(tmp_path / "in", "student_updates")
    stream_advise_updates(spark, data_dir, f"{tmp_path}/out")
    outlier_student = table(
        odd_tables.STUDENTS_SCHEMA, [odd_tables.make_student(5000, absences=900)]
    )
    write_tables(
        tmp_path / "in", student_updates=remaining_rows, students=outlier_student
    )

    scored_df = stream_advise_updates(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        scored_df.toArrow(), run_sql(get_reference_sql(stream_advise_updates), odd_dir)
    )


def test_every_request_is_answered_or_rejected(spark, tmp_path, sample_dir):
    answered_df = stream_answer_requests(spark, sample_dir, str(tmp_path)).select(
        "request_id"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_requests").select(
        "request_id"
    )
    expected_ids = run_sql(
        "SELECT DISTINCT request_id FROM advice_requests", sample_dir
    )
    assert_same_rows(answered_df.union(rejected_df).toArrow(), expected_ids)


def test_empty_source_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "student_facts.parquet").mkdir()
    assert stream_evidence(spark, str(tmp_path)).count() == 0


def test_centres_are_updated_exactly_once_per_batch(spark, tmp_path):
    data_dir, remaining_rows = write_partial_input(tmp_path / "in", "new_students")
    stream_kmeans_update(spark, data_dir, f"{tmp_path}/out")
    delete_first_commit(tmp_path / "out")
    write_tables(tmp_path / "in", new_students=remaining_rows)
    drift = stream_kmeans_update(spark, data_dir, f"{tmp_path}/out").toPandas()

    def pivot_to_matrix(column: str) -> np.ndarray:
        return drift.pivot(
            index="cluster", columns="feature_no", values=column
        ).to_numpy(copy=True)

    tables = odd_tables.build_tables()
    new_points = brute_force.feature_matrix(
        tables["students"].to_pandas(), tables["new_students"].to_pandas()
    )
    centres = pivot_to_matrix("fitted_value")
    weights = pivot_to_matrix("cohort_count")[:, :1]
    for batch in np.split(new_points, 2):
        assignments = np.eye(len(centres))[
            brute_force.squared_distances(batch, centres).argmin(axis=1)
        ].T
        sums = centres * weights + assignments @ batch
        weights = weights + assignments.sum(axis=1, keepdims=True)
        centres = sums / weights
    assert pivot_to_matrix("current_value") == pytest.approx(centres)
    assert pivot_to_matrix("intake_count")[:, 0].sum() == len(new_points)

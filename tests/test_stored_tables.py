"""Tests that persisted tables stay correct across reruns, restarts and late-arriving updates."""

import pytest

from cohortwise import limits
from cohortwise.plans.changes import advice_refresh, students_upsert
from cohortwise.plans.rosters import roster_incremental_load
from cohortwise.sources.files import VersionedDocumentStore
from cohortwise.sources.stored import PAGE_ROWS, BatchLog, BucketedLog, KeyedTable
from cohortwise.workspace import create_local_df
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    count_scanned_rows,
    run_sql,
    get_reference_sql,
    write_tables,
)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that fails the n-th subsequent write after its data files but before its commit marker."""
    original_add = VersionedDocumentStore.add

    def inject_failure(fail_on_call: int) -> None:
        call_counter = iter(range(1, 1000))

        def add_or_fail(self, version, document):
            if next(call_counter) == fail_on_call:
                raise InterruptedError
            original_add(self, version, document)

        monkeypatch.setattr(VersionedDocumentStore, "add", add_or_fail)

    return inject_failure


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=2)
    expected = {"kept": 0, None: 0}
    table.create(create_local_df(spark, expected.items(), "key string, value int"))
    for version, key in enumerate([None, "new", None], start=1):
        expected[key] = version
        for value in (version, -1):
            table.upsert(
                version, create_local_df(spark, [(key, value)], "key string, value int")
            )
        rows = table.read().collect()
        assert dict(rows) == expected and len(rows) == len(expected)


def test_snapshot_is_rewritten_only_after_enough_rows_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], merge_every=2)
    expected = dict.fromkeys(range(100), 0)
    table.create(spark.range(100).selectExpr("id", "0 AS value"))
    changed_id_ranges = [(0, 3), (2, 4), (3, 5), (99, 102), (1, 40), (0, 2), (1, 2)]
    for version, id_range in enumerate(changed_id_ranges, start=1):
        table.upsert(
            version, spark.range(*id_range).selectExpr("id", f"{version} AS value")
        )
        expected |= dict.fromkeys(range(*id_range), version)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert BatchLog(spark, f"{tmp_path}/merged").batches() == [2, 4]
    assert BatchLog(spark, f"{tmp_path}/snapshots").batches() == [0, 6]


def test_lookup_returns_all_rows_for_key_after_interrupted_compaction(
    spark, tmp_path, stop_before_commit
):
    log = BucketedLog(spark, str(tmp_path), "id", merge_every=2)
    batches = {
        n: spark.range(0 if n == 3 else 20).selectExpr("id", f"{n} AS sent")
        for n in range(1, 8)
    }
    log.append(1, batches[1])
    stop_before_commit(2)
    with pytest.raises(InterruptedError):
        log.append(2, batches[2])
    for batch_id, batch_df in batches.items():
        log.append(batch_id, batch_df)

    for max_batch_id, expected_file_count in ((3, 1), (4, 1), (7, 3)):
        rows = (
            log.around(spark.range(5, 6), max_batch_id)
            .selectExpr("*", "input_file_name() AS file")
            .collect()
        )
        assert sorted(row.sent for row in rows if row.id == 5) == sorted(
            {*range(1, max_batch_id + 1)} - {3}
        )
        assert (
            len({row.file for row in rows}) == expected_file_count
            and len({row.id for row in rows}) < 20
        )


def test_lookup_scans_similar_row_count_as_table_grows(spark, tmp_path):
    keys_df = spark.range(0, 300_000, 300)
    scanned_counts = []
    for size in (300_000, 3_000_000):
        log = BucketedLog(spark, f"{tmp_path}/{size}", "id")
        log.append(1, spark.range(size).selectExpr("id", "int(id % 7) AS grade"))
        result_df = log.around(keys_df, 1)
        assert sorted(result_df.collect()) == [
            (key, key % 7) for key in range(0, 300_000, 300)
        ]
        scanned_counts.append(count_scanned_rows(result_df))
    assert (
        1_000 <= scanned_counts[1] <= min(1_000 * PAGE_ROWS, 1.25 * scanned_counts[0])
    )


@pytest.mark.parametrize("most_keys", [10_000, 1], ids=["by page", "by bucket"])
def test_lookup_handles_hot_null_and_missing_keys(
    spark, tmp_path, set_limit, most_keys
):
    set_limit(limits.LOOKUP_KEYS, most_keys)
    log = BucketedLog(spark, str(tmp_path), "key")
    log.append(
        1,
        spark.range(30_000).selectExpr(
            "array('hot', NULL, string(id))[id % 3] AS key", "id"
        ),
    )
    keys_df = create_local_df(
        spark, zip(["hot", None, "absent", *map(str, range(9_990))]), "key string"
    )
    result_ids = {row.id for row in log.around(keys_df, 1).collect()}
    assert result_ids >= {
        row_id for row_id in range(30_000) if row_id % 3 < 2 or row_id < 9_990
    }
    assert log.around(keys_df.limit(0), 1).collect() == []


def test_upsert_handles_out_of_order_updates_and_interrupted_commit(
    spark, tmp_path, stop_before_commit
):
    tables = odd_tables.build_tables()
    updates = tables["student_updates"].sort_by([("changed_at", "descending")])
    data_dir = write_tables(tmp_path, **tables | {"student_updates": updates[:100]})
    stop_before_commit(3)
    with pytest.raises(InterruptedError):
        students_upsert(spark, data_dir, f"{tmp_path}/out")
    write_tables(tmp_path, student_updates=updates[100:])

    merged_df = students_upsert(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        merged_df.toArrow(), run_sql(get_reference_sql(students_upsert), data_dir)
    )
    null_key_updates = run_sql(
        "SELECT DISTINCT * FROM student_updates WHERE student_id IS NULL", data_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/updates_quarantine").toArrow(),
        null_key_updates,
    )


def test_files_are_loaded_exactly_once_after_interrupted_commit(
    spark, odd_dir, tmp_path, stop_before_commit
):
    stop_before_commit(4)
    with pytest.raises(InterruptedError):
        roster_incremental_load(spark, odd_dir, str(tmp_path))

    loaded_df = roster_incremental_load(spark, odd_dir, str(tmp_path), runs=1)
    assert_same_rows(
        loaded_df.toArrow(),
        run_sql(get_reference_sql(roster_incremental_load), odd_dir),
    )
    processed_file_ids = [
        row.file_id
        for row in BatchLog(spark, f"{tmp_path}/deliveries/ledger").read().collect()
    ]
    assert sorted(processed_file_ids) == [1, 2, 3, 4, 6, 9, 10, 11, 12]


def test_advice_refresh_is_idempotent(spark, odd_dir, tmp_path):
    advice_refresh(spark, odd_dir, str(tmp_path))
    result_df = advice_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        result_df.toArrow(), run_sql(get_reference_sql(advice_refresh), odd_dir)
    )

    table = KeyedTable(spark, f"{tmp_path}/advice", ["student_id"])
    remaining_ids = run_sql(
        f"SELECT student_id FROM ({get_reference_sql(students_upsert)})", odd_dir
    )
    assert table.version() == 1
    assert_same_rows(
        table.read().where("NOT removed").select("student_id").toArrow(), remaining_ids
    )


def test_keyed_table_applies_filter_before_merging_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(6).selectExpr("id", "'old' AS state"))
    table.upsert(1, spark.range(3, 8).selectExpr("id", "'new' AS state"))
    filtered_df = table.read(only=lambda df: df.where("id % 2 = 0"))
    assert sorted(filtered_df.collect()) == [
        (0, "old"),
        (2, "old"),
        (4, "new"),
        (6, "new"),
    ]

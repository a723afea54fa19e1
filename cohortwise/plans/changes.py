"""Batch change feed jobs: cohort upserts, advice and segment refreshes, and point-in-time queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import count_true, extend, case_when
from cohortwise.operators import changes
from cohortwise.operators.advice import ADVICE_COLUMNS, advise
from cohortwise.operators.changes import UPDATABLE_COLUMNS
from cohortwise.operators.features import (
    SCORING_COLUMNS,
    fit_statistics,
    cast_scoring_columns,
)
from cohortwise.operators.groups import build_key_filter
from cohortwise.operators.segmentation import PreparedCohort, Segmentation
from cohortwise.operators.segments import compare_segment_assignments
from cohortwise.plans.inputs import load_advised_cohort, load_cohort_and_centres
from cohortwise.plans.segmentation import name_segments, settle
from cohortwise.sources.exports import replace_table
from cohortwise.sources.models import SegmentStore
from cohortwise.sources.stored import KeyedTable
from cohortwise.sources.tables import read_table
from cohortwise.workspace import materialize, resolve_output_dir, run_concurrently

_STORED_ADVICE_COLUMNS = (*ADVICE_COLUMNS, "outcome")


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each update's scoring columns to numbers, counting unparseable values in ``rejected``."""
    non_null_count = count_true(f"isnotnull({name})" for name in SCORING_COLUMNS)
    updates = extend(
        read_table(spark, data_dir, "student_updates"), typed=non_null_count
    )
    columns = ["update_id", *SCORING_COLUMNS, f"typed - {non_null_count} AS rejected"]
    return cast_scoring_columns(updates).selectExpr(*columns).distinct()


def students_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the change feed into the stored cohort: update, insert and withdraw students.

    The feed is split into ``batches`` arrival-time ranges, each committed separately. Updates
    with a null ``student_id`` are quarantined.
    """
    output_root = resolve_output_dir(spark, output_dir)
    updates = read_table(spark, data_dir, "student_updates")
    null_key_updates = updates.where("student_id IS NULL").distinct()
    table = KeyedTable(spark, f"{output_root}/cohort", ["student_id"])
    *_, pending_batches = run_concurrently(
        spark,
        lambda: table.create(
            changes.with_update_metadata(read_table(spark, data_dir, "students"))
        ),
        lambda: replace_table(null_key_updates, f"{output_root}/updates_quarantine"),
        lambda: changes.split_by_arrival_time(updates, batches),
    )
    for batch in pending_batches:
        existing_rows = table.read(only=build_key_filter(batch, "student_id"))
        table.upsert(
            table.version() + 1, changes.build_upsert_rows(existing_rows, batch)
        )
    columns = ["student_id", *UPDATABLE_COLUMNS, "age", "last_update_id"]
    return table.read().where("NOT withdrawn").select(*columns)


def advice_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored advice from the merged cohort and return a change log of outcomes.

    The statistics are refitted, so outcomes can also change for students without an update. Only
    changed rows are written. If nothing changed, the previous refresh's change log is returned.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, f"{output_root}/advice", ["student_id"])

    def initialize_advice_table() -> None:
        if table.version() is None:
            initial_advice = load_advised_cohort(spark, data_dir)
            table.create(
                initial_advice.selectExpr(
                    "student_id", *_STORED_ADVICE_COLUMNS, "false AS removed"
                )
            )

    _, new_advice = run_concurrently(
        spark, initialize_advice_table, lambda: _compute_updated_advice(spark, data_dir)
    )
    old_advice = table.read().where("NOT removed")
    old_advice = old_advice.selectExpr(
        "student_id", f"struct({', '.join(_STORED_ADVICE_COLUMNS)}) AS old"
    )
    advice_diff = materialize(
        old_advice.join(new_advice, "student_id", "full").where(
            "old IS DISTINCT FROM new"
        )
    )

    version = table.version()
    if version and advice_diff.isEmpty():
        return spark.read.parquet(f"{output_root}/advice_changes/refresh={version}")
    change_kind = case_when(
        [("old IS NULL", "'added'"), ("new IS NULL", "'removed'")], "'changed'"
    )
    outcome_changes = advice_diff.where(
        "old.outcome IS DISTINCT FROM new.outcome"
    ).selectExpr(
        "student_id",
        f"{change_kind} AS change_kind",
        "old.outcome AS old_outcome",
        "new.outcome AS new_outcome",
        "old.urgent_cv AS old_urgent_cv",
        "new.urgent_cv AS new_urgent_cv",
        "had_update IS TRUE AS had_update",
    )
    # Write the change log first: until the upsert commits, a restart recomputes the same log.
    change_log = replace_table(
        outcome_changes, f"{output_root}/advice_changes/refresh={version + 1}"
    )
    table.upsert(
        version + 1,
        advice_diff.selectExpr("student_id", "new.*", "new IS NULL AS removed"),
    )
    return change_log


def _compute_updated_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's ``had_update`` flag and ``new`` advice struct (null if withdrawn)."""
    updates = read_table(spark, data_dir, "student_updates")
    latest = cast_scoring_columns(
        changes.get_latest_updates(updates, ["student_id"], SCORING_COLUMNS)
    )
    latest = materialize(
        latest.selectExpr(
            "student_id", *SCORING_COLUMNS, "withdrawn", "true AS had_update"
        )
    )
    unchanged = read_table(spark, data_dir, "students").join(
        latest, "student_id", "left_anti"
    )
    unchanged = extend(
        cast_scoring_columns(unchanged), withdrawn="false", had_update="false"
    )
    merged = latest.union(unchanged.select(*latest.columns))
    advised = advise(merged, fit_statistics(merged.where("NOT withdrawn")))
    new_advice_expr = (
        f"if(withdrawn, NULL, struct({', '.join(_STORED_ADVICE_COLUMNS)})) AS new"
    )
    return advised.selectExpr("student_id", "had_update", new_advice_expr)


def segment_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the stored segments on the merged cohort, preserving their IDs, and compare assignments.

    The initial segments match ``kmeans_refine``. Each centre is reinitialized to the mean of its
    remaining members, and empty segments are dropped. Every refresh starts from the initial segments,
    so the result does not depend on how the feed was split across runs. Retraining is skipped if the
    merged cohort is unchanged.
    """
    output_root = resolve_output_dir(spark, output_dir)
    store = SegmentStore(spark, f"{output_root}/segments")

    def train_and_save(
        cohort: PreparedCohort, initial_centres: Segmentation, digest: str | None = None
    ) -> None:
        statistics, (centres, _) = run_concurrently(
            spark,
            lambda: fit_statistics(cohort.students),
            lambda: settle(cohort, initial_centres, output_root),
        )
        segmented = name_segments(cohort, centres, statistics)
        store.add(segmented.model, segmented.labelled, digest)

    def initialize_store() -> None:
        if not store.versions():
            train_and_save(*load_cohort_and_centres(spark, data_dir))

    students, updates = (
        read_table(spark, data_dir, name) for name in ("students", "student_updates")
    )
    _, merged = run_concurrently(
        spark,
        initialize_store,
        lambda: materialize(changes.apply_updates(students, updates)),
    )
    # Hash rows as JSON, because hashing the columns directly would not capture which ones are null.
    digest = merged.selectExpr(
        "coalesce(hex(bit_xor(xxhash64(to_json(struct(*))))), '0')"
    ).first()[0]
    if store.trained_on() != digest:
        cohort = PreparedCohort.fit(merged)
        train_and_save(cohort, cohort.around_members(store.labels(0)), digest)
    return compare_segment_assignments(store.labels(0), store.labels())


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's outcome history as validity intervals (SCD Type 2)."""
    statistics = fit_statistics(read_table(spark, data_dir, "students"))
    history = changes.build_outcome_history(
        read_table(spark, data_dir, "student_updates"), statistics
    )
    return history.select(
        "student_id", "valid_from", "valid_to", "outcome", "update_count"
    )


def advise_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the advice as of each request's timestamp, for auditing."""
    table_names = ("advice_requests", "student_updates", "students")
    requests, updates, students = (
        read_table(spark, data_dir, name) for name in table_names
    )
    records, statistics = run_concurrently(
        spark,
        lambda: changes.get_records_as_of(requests, updates, students),
        lambda: fit_statistics(students),
    )
    decision_exprs = (
        f"if(basis IN ('update', 'cohort'), {name}, NULL) AS {name}"
        for name in ("urgent_cv", "normal_cv", "decision")
    )
    columns = ["request_id", "student_id", "update_id", "basis", *decision_exprs]
    return advise(records, statistics).selectExpr(*columns)

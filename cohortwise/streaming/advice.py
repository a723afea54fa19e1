"""Streaming advice for student updates and incoming requests, using frozen cohort statistics."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import extend, aliased_columns
from cohortwise.operators import changes
from cohortwise.operators.advice import (
    ADVICE_COLUMNS,
    OUTCOME_COUNTS,
    DECISION_COLUMNS,
    advise,
    score_requests,
    fired_rules,
)
from cohortwise.operators.features import (
    SCORING_COLUMNS,
    CohortStatistics,
    fit_statistics,
)
from cohortwise.operators.groups import build_key_filter
from cohortwise.sources.models import load_statistics, save_statistics
from cohortwise.sources.stored import BatchLog, BucketedLog, KeyedTable
from cohortwise.sources.tables import read_table, read_table_stream, get_table_version
from cohortwise.streaming import sinks
from cohortwise.streaming.repeats import deduplicate_stream
from cohortwise.workspace import materialize, resolve_output_dir, run_concurrently

LATE_AFTER_HOURS = 168

_ALERT_SCHEMA = """update_id bigint, student_id bigint, changed_at timestamp_ntz,
    previous_outcome string, urgent_cv double, is_alert boolean"""
_ANSWER_SCHEMA = """request_id bigint, requested_at timestamp_ntz, student_id bigint,
    decision string, maximum_method double, fired_rules string"""


def _load_or_fit_statistics(students_df: DataFrame, base_dir: str) -> CohortStatistics:
    """Load the saved statistics, or fit and save them on the first run, so scoring is consistent across restarts."""
    spark = students_df.sparkSession
    path = f"{base_dir}/frozen_statistics"
    try:
        return load_statistics(spark, path)
    except FileNotFoundError:
        statistics = fit_statistics(students_df)
    save_statistics(spark, statistics, path)
    return statistics


def _load_or_build_student_lookup(
    spark: SparkSession, data_dir: str, base_dir: str
) -> BucketedLog:
    """Return a lookup of the cohort's scoring columns, written as batch 1 once per ``students`` table version."""
    student_lookup = BucketedLog(
        spark,
        f"{base_dir}/cohort_by_student/{get_table_version(spark, data_dir, 'students')}",
        "student_id",
    )
    student_lookup.append(
        1,
        read_table(spark, data_dir, "students").select("student_id", *SCORING_COLUMNS),
    )
    return student_lookup


def _read_scored_updates(
    spark: SparkSession,
    data_dir: str,
    statistics: CohortStatistics,
    *extra_columns: str,
) -> DataFrame:
    """Return the deduplicated stream of scorable updates, with their advice and ``extra_columns``."""
    updates_df = changes.filter_scorable_updates(
        read_table_stream(spark, data_dir, "student_updates")
    )
    updates_df = updates_df.select(
        "update_id", "student_id", *SCORING_COLUMNS, *extra_columns
    )
    return advise(deduplicate_stream(updates_df, "update_id"), statistics)


def stream_advise_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming student update and append the result to a table."""
    base_dir = resolve_output_dir(spark, output_dir)
    statistics = _load_or_fit_statistics(
        read_table(spark, data_dir, "students"), base_dir
    )
    scored_df = _read_scored_updates(spark, data_dir, statistics).select(
        "update_id", "student_id", *ADVICE_COLUMNS
    )
    return sinks.append_to_parquet(scored_df, f"{base_dir}/scored_updates")


def stream_current_advice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each student's current advice, keeping their latest update as streaming state."""
    base_dir = resolve_output_dir(spark, output_dir)
    students_df = read_table(spark, data_dir, "students")
    statistics = _load_or_fit_statistics(students_df, base_dir)
    columns = ["student_id", "last_update_id", *DECISION_COLUMNS, "withdrawn"]
    table = KeyedTable(spark, f"{base_dir}/current_advice", ["student_id"])
    table.create(
        advise(changes.with_update_metadata(students_df), statistics).select(*columns)
    )

    updates_df = read_table_stream(spark, data_dir, "student_updates")
    latest_df = changes.get_latest_updates(updates_df, ["student_id"], SCORING_COLUMNS)
    advice_df = advise(
        latest_df.withColumnRenamed("update_id", "last_update_id"), statistics
    )
    current_df = sinks.upsert_into(
        advice_df.select(*columns), table, f"{base_dir}/current_advice_checkpoint"
    )
    return current_df.where("NOT withdrawn").drop("withdrawn")


def stream_daily_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count outcomes per school and change date, counting updates over a week late separately."""
    base_dir = resolve_output_dir(spark, output_dir)
    statistics = _load_or_fit_statistics(
        read_table(spark, data_dir, "students"), base_dir
    )
    scored_df = _read_scored_updates(
        spark, data_dir, statistics, "school", "changed_at", "received_at"
    )
    is_late = f"received_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
    dated_df = extend(
        scored_df.where("changed_at IS NOT NULL"),
        change_date="date(changed_at)",
        outcome=f"if({is_late}, 'late', outcome)",
    )
    keys = ["change_date", "school"]
    counts_df = dated_df.groupBy(*keys).agg(
        *aliased_columns(**OUTCOME_COUNTS, late_count="count_if(outcome = 'late')")
    )
    table = KeyedTable(spark, f"{base_dir}/daily_decisions", keys)
    return sinks.upsert_into(counts_df, table, f"{base_dir}/daily_decisions_checkpoint")


def stream_escalations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a student's outcome becomes urgent, and revise alerts when updates arrive out of order.

    A student's history is unbounded, so it is stored in a table rather than in a single state entry.
    Each batch reads only the Parquet pages for its students and writes only the alerts it may affect.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    statistics = _load_or_fit_statistics(
        read_table(spark, data_dir, "students"), base_dir
    )
    student_lookup = _load_or_build_student_lookup(spark, data_dir, base_dir)
    history_log = BucketedLog(spark, f"{base_dir}/escalation_history", "student_id")
    alerts_table = KeyedTable(spark, f"{base_dir}/escalations", ["update_id"])

    def update_alerts(batch_df: DataFrame, version: int) -> None:
        history_log.append(version, batch_df)
        updates_df = extend(batch_df, is_new="true")
        if version > 1:
            history_df = extend(
                history_log.around(batch_df, version - 1), is_new="false"
            )
            updates_df = updates_df.unionByName(
                changes.get_adjacent_updates(updates_df, history_df)
            )
        baseline_df = advise(
            student_lookup.around(batch_df, 1).transform(
                build_key_filter(batch_df, "student_id")
            ),
            statistics,
        )
        alerts_df = changes.recompute_alerts(
            updates_df, baseline_df.selectExpr("student_id", "outcome AS first_outcome")
        )
        columns = [
            "update_id",
            "student_id",
            "changed_at",
            "previous_outcome",
            "urgent_cv",
        ]
        alerts_table.upsert(version, alerts_df.select(*columns, "is_alert"))

    scored_df = _read_scored_updates(spark, data_dir, statistics, "changed_at")
    scored_df = scored_df.select(
        "update_id", "student_id", "changed_at", "outcome", "urgent_cv"
    )
    timestamped_df = scored_df.where("changed_at IS NOT NULL")
    sinks.for_each_batch(
        timestamped_df, update_alerts, f"{base_dir}/escalations_checkpoint"
    )
    return alerts_table.read(_ALERT_SCHEMA).where("is_alert").drop("is_alert")


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer incoming requests with the decision and fired rules; log unknown student IDs as rejects."""
    base_dir = resolve_output_dir(spark, output_dir)
    statistics = _load_or_fit_statistics(
        read_table(spark, data_dir, "students"), base_dir
    )
    student_lookup = _load_or_build_student_lookup(spark, data_dir, base_dir)
    answers_log = BatchLog(spark, f"{base_dir}/answers")
    rejects_log = BatchLog(spark, f"{base_dir}/rejected_requests")
    request_columns = ["request_id", "requested_at", "student_id"]

    def answer_requests(batch_df: DataFrame, version: int) -> None:
        advice_exprs = ["decision", "maximum_method", f"{fired_rules()} AS fired_rules"]
        scored_df = score_requests(
            batch_df, student_lookup.around(batch_df, 1), statistics
        )
        scored_df = materialize(
            scored_df.selectExpr(*request_columns, *advice_exprs, "found")
        )
        run_concurrently(
            spark,
            lambda: answers_log.append(version, scored_df.where("found").drop("found")),
            lambda: rejects_log.append(
                version, scored_df.where("NOT found").select(*request_columns)
            ),
        )

    requests_df = deduplicate_stream(
        read_table_stream(spark, data_dir, "advice_requests"), "request_id"
    )
    sinks.for_each_batch(requests_df, answer_requests, f"{base_dir}/answers_checkpoint")
    if not answers_log.batches():
        return spark.createDataFrame([], _ANSWER_SCHEMA)
    return answers_log.read().drop("batch")

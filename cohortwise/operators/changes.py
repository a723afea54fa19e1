"""Change feed operators. Each update overwrites a student's scoring fields or withdraws the student.

Updates are ordered by event time (the sender's ``changed_at``), then by ``update_id``. Results do
not depend on arrival order, and processing is idempotent when an update is redelivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.sql import count_true, double, extend, aliased_columns
from cohortwise.operators.advice import advise
from cohortwise.operators.features import (
    SCORING_COLUMNS,
    CohortStatistics,
    cast_scoring_columns,
)
from cohortwise.operators.groups import OrderedGroups, build_key_filter, lookup_join
from cohortwise.workspace import materialize

UPDATABLE_COLUMNS = ("school", *SCORING_COLUMNS)


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into ``num_batches`` ranges of ``received_at`` with roughly equal row counts."""
    arrival_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    arrival_seconds = f"coalesce({arrival_seconds}, 0)"
    quantiles = ", ".join(
        double((index + 1) / num_batches) for index in range(num_batches)
    )
    upper_bounds = feed.selectExpr(
        f"percentile_approx({arrival_seconds}, array({quantiles}), 100)"
    ).first()[0]
    batch_index = count_true(
        f"{arrival_seconds} > {bound}L" for bound in (upper_bounds or [])[:-1]
    )
    return [feed.where(f"{batch_index} = {index}") for index in range(num_batches)]


def filter_keyed_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null ``student_id``, defaulting a null ``withdrawn`` to false."""
    return extend(
        updates.where("student_id IS NOT NULL"), withdrawn="withdrawn IS TRUE"
    )


def filter_scorable_updates(updates: DataFrame) -> DataFrame:
    """Return updates that have a ``student_id`` and are not withdrawals."""
    return filter_keyed_updates(updates).where("NOT withdrawn")


def get_latest_updates(
    updates: DataFrame, group_keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the latest update per group with its ``value_columns``. Null timestamps sort earliest."""
    order_by = [name for name in ("changed_at", "update_id") if name not in group_keys]
    latest_expr = f"max_by(struct({', '.join([*order_by, 'withdrawn', *value_columns])}), struct({', '.join(order_by)}))"
    return (
        filter_keyed_updates(updates)
        .groupBy(*group_keys)
        .agg(*aliased_columns(last=latest_expr))
        .select(*group_keys, "last.*")
    )


def with_update_metadata(students: DataFrame) -> DataFrame:
    """Initialize the metadata columns that track each student's latest update."""
    return extend(
        cast_scoring_columns(students),
        last_changed_at="CAST(NULL AS TIMESTAMP_NTZ)",
        last_update_id="bigint(NULL)",
        withdrawn="false",
    )


def build_upsert_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the rows to upsert for students whose latest update is newer than their stored state.

    A withdrawn student keeps a tombstone row, marked ``withdrawn``, so a stale update cannot restore them.
    ``stored`` only needs the rows that pass a key filter on the updates (see ``build_key_filter``).
    """
    latest = cast_scoring_columns(
        get_latest_updates(updates, ["student_id"], UPDATABLE_COLUMNS)
    )
    current = stored.drop("withdrawn", *UPDATABLE_COLUMNS)
    is_newer = """last_update_id IS NULL OR named_struct('at', changed_at, 'id', update_id)
        > named_struct('at', last_changed_at, 'id', last_update_id)"""
    changed = latest.join(current, "student_id", "left").where(is_newer)
    changed = extend(changed, last_changed_at="changed_at", last_update_id="update_id")
    return changed.to(stored.schema)


def apply_updates(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the whole feed into the cohort. Non-updatable columns are null for inserted students."""
    latest = cast_scoring_columns(
        get_latest_updates(updates, ["student_id"], UPDATABLE_COLUMNS)
    )
    latest = latest.selectExpr(
        "student_id", f"struct(withdrawn, {', '.join(UPDATABLE_COLUMNS)}) AS _update"
    )
    active = (
        cast_scoring_columns(students)
        .join(latest, "student_id", "full")
        .where("_update.withdrawn IS NOT TRUE")
    )
    merged_columns = {
        name: f"if(_update IS NULL, {name}, _update.{name})"
        for name in UPDATABLE_COLUMNS
    }
    return extend(active, **merged_columns).drop("_update")


def build_outcome_history(
    updates: DataFrame, statistics: CohortStatistics
) -> DataFrame:
    """Collapse each student's consecutive equal outcomes into ``valid_from`` to ``valid_to`` intervals."""
    timestamped = updates.where("changed_at IS NOT NULL")
    scored = advise(
        get_latest_updates(timestamped, ["student_id", "changed_at"], SCORING_COLUMNS),
        statistics,
    )
    outcome_expr = "if(withdrawn, 'withdrawn', outcome) AS outcome"
    events = scored.selectExpr("student_id", "changed_at", outcome_expr)
    runs = (
        OrderedGroups.of(events, ["student_id"], ["changed_at"], like=updates)
        .computed_once()
        .following(next_at="changed_at", next_outcome="outcome")
        .extend(ends_at="if(next_outcome != outcome, next_at, NULL)")
        .following(later_end="ends_at")
        .extend(valid_to="coalesce(ends_at, later_end)")
    )
    periods = runs.rows().groupBy("student_id", "valid_to", "outcome")
    return periods.agg(
        *aliased_columns(valid_from="min(changed_at)", update_count="count(*)")
    )


def get_records_as_of(
    requests: DataFrame, updates: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the scoring columns as of each request's timestamp, with their source in ``basis``.

    Requests and updates are unioned into one timeline per student, and the latest update is
    forward-filled. A request is therefore never paired with more than one update.
    """
    scoring_columns = ", ".join(SCORING_COLUMNS)
    filter_requested = build_key_filter(requests, "student_id")
    valid_updates = cast_scoring_columns(
        filter_keyed_updates(filter_requested(updates)).where("changed_at IS NOT NULL")
    )
    events = valid_updates.selectExpr(
        "student_id",
        "changed_at AS moment",
        "false AS is_request",
        "update_id AS event_id",
        f"struct(update_id, withdrawn, {scoring_columns}) AS change",
    ).unionByName(
        requests.selectExpr(
            "student_id",
            "requested_at AS moment",
            "true AS is_request",
            "request_id AS event_id",
        ),
        allowMissingColumns=True,
    )
    cohort = cast_scoring_columns(filter_requested(students))
    cohort = cohort.selectExpr("student_id", f"struct({scoring_columns}) AS listed")
    order_by = ["moment", "is_request", "event_id"]
    matched = (
        OrderedGroups.of(events.distinct(), ["student_id"], order_by, like=events)
        .preceding(in_force="change")
        .where("is_request")
        .join(cohort)
    )
    return matched.rows().selectExpr(
        "event_id AS request_id",
        "student_id",
        "in_force.update_id",
        """CASE WHEN in_force.withdrawn THEN 'withdrawn' WHEN in_force IS NOT NULL THEN 'update'
                WHEN listed IS NOT NULL THEN 'cohort' ELSE 'unknown' END AS basis""",
        *(
            f"if(in_force IS NULL, listed.{name}, in_force.{name}) AS {name}"
            for name in SCORING_COLUMNS
        ),
    )


def get_adjacent_updates(
    new_updates: DataFrame, existing_updates: DataFrame
) -> DataFrame:
    """Return the ``existing_updates`` that may be adjacent in event time to ``new_updates``.

    For each student, this is every update at or after the earliest new timestamp, plus the last one before
    it. Older updates share one group, so partial aggregation reduces a long history to one row before the shuffle.
    """
    first_new_times = materialize(
        new_updates.groupBy("student_id").agg(
            *aliased_columns(first_new="min(changed_at)")
        )
    )
    rows = lookup_join(
        existing_updates, first_new_times, ["student_id"], "update_id", "inner"
    )
    rows = extend(rows, recent_id="if(changed_at >= first_new, update_id, NULL)")
    latest_expr = f"max_by(struct({', '.join(existing_updates.columns)}), struct(changed_at, update_id))"
    return materialize(
        rows.groupBy("student_id", "recent_id")
        .agg(*aliased_columns(last=latest_expr))
        .select("last.*")
    )


def recompute_alerts(history: DataFrame, first_outcomes: DataFrame) -> DataFrame:
    """Return the urgent updates whose alert status may be affected by the updates marked ``is_new``.

    ``history`` holds the new updates and their neighbours from ``get_adjacent_updates``.
    ``first_outcomes`` holds each student's ``first_outcome`` before any update. ``is_alert`` is false
    if the previous outcome was already urgent.
    """
    ordered = (
        OrderedGroups.of(history, ["student_id"], ["changed_at", "update_id"])
        .preceding(earlier_outcome="outcome", follows_new="is_new")
        .where("outcome = 'urgent' AND (is_new OR follows_new)")
        .join(first_outcomes)
        .extend(previous_outcome="coalesce(earlier_outcome, first_outcome)")
    )
    return extend(ordered.rows(), is_alert="previous_outcome IS DISTINCT FROM 'urgent'")

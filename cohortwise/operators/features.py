"""Derive the three features used for student advice: grade average, attendance and workload."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, Row

from cohortwise.errors import EmptyCohortError, EmptyFeatureError, MissingColumnsError
from cohortwise.functions.encoding import weighted_median
from cohortwise.functions.numbers import to_finite_double, clip_unit, finite_or_null
from cohortwise.functions.sql import double, extend, aliased_columns
from cohortwise.limits import collect_if_small
from cohortwise.operators.groups import OrderedGroups, lookup_join
from cohortwise.operators.profile import quantile_expr, with_ranks
from cohortwise.workspace import materialize

GRADES = ("g1", "g2", "g3")
SCORING_COLUMNS = ("studytime", "absences", *GRADES)
FEATURES = ("gpa", "attendance", "workload")
# The fixed range of each feature, which normalization maps onto 0..1.
FEATURE_RANGES = {"gpa": (0, 4), "attendance": (0, 100), "workload": (1, 4)}
INPUT_COLUMNS = {feature: f"{feature}_norm" for feature in FEATURES}
# Percentage points of attendance lost by the student with the most absences.
ABSENCE_PENALTY = 60

_ATTENDANCE_INDEX = FEATURES.index("attendance")


def _gpa_expr(grades: Sequence[str]) -> str:
    return finite_or_null(f"({' + '.join(grades)}) / {len(grades)} / 5")


def _attendance_expr(absences: str) -> str:
    return finite_or_null(f"100 - {absences} / max_absences * {ABSENCE_PENALTY}")


@dataclass(frozen=True)
class CohortStatistics:
    """Cohort-level statistics needed to scale and impute a student's features."""

    max_absences: float
    median_gpa: float
    median_attendance: float
    median_workload: float

    def as_sql(self) -> dict[str, str]:
        return {name: double(value) for name, value in asdict(self).items()}


STATISTIC_COLUMNS = tuple(field.name for field in fields(CohortStatistics))


def require_scoring_columns(df: DataFrame) -> None:
    present = {name.lower() for name in df.columns}
    if missing := [name for name in SCORING_COLUMNS if name not in present]:
        raise MissingColumnsError(missing)


def cast_scoring_columns(df: DataFrame) -> DataFrame:
    """Cast the five scoring columns, regardless of input type, to finite doubles or null."""
    return extend(df, **_scoring_cast_exprs(df))


def _scoring_cast_exprs(df: DataFrame) -> dict[str, str]:
    require_scoring_columns(df)
    types = {field.name.lower(): field.dataType for field in df.schema}
    return {name: to_finite_double(name, types[name]) for name in SCORING_COLUMNS}


def fit_statistics(
    students: DataFrame, grades: Sequence[str] = GRADES
) -> CohortStatistics:
    """Compute the maximum absence count and the exact medians in one scan. ``gpa`` averages the ``grades``."""
    counts = _count_feature_values(students, [], grades)
    rows = collect_if_small(counts)
    if rows == []:
        raise EmptyCohortError()
    values = (
        _compute_statistics_locally(rows)
        if rows
        else _compute_statistics_distributed(counts, []).first()
    )
    if empty_features := [
        name for name, median in zip(FEATURES, values[1:]) if median is None
    ]:
        raise EmptyFeatureError(
            f"No student has a value for: {', '.join(empty_features)}."
        )
    return CohortStatistics(*values)


def fit_group_statistics(students: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``STATISTIC_COLUMNS`` separately for each group, with nulls where a group has no values."""
    return materialize(
        _compute_statistics_distributed(_count_feature_values(students, keys), keys)
    )


def with_group_statistics(
    students: DataFrame, key: str, fallback: CohortStatistics
) -> DataFrame:
    """Join each student to their group's statistics, filling nulls from ``fallback``."""
    joined = lookup_join(
        students, fit_group_statistics(students, [key]), [key], "student_id"
    )
    fill_exprs = {
        name: f"coalesce({name}, {value})" for name, value in fallback.as_sql().items()
    }
    return extend(joined, **fill_exprs)


def _count_feature_values(
    students: DataFrame, keys: Sequence[str], grades: Sequence[str] = GRADES
) -> DataFrame:
    """Count values per feature. Absences are a proxy for attendance, whose scale is not yet known."""
    unpivot_expr = f"posexplode(array({_gpa_expr(grades)}, absences, studytime)) AS (feature, number)"
    unpivoted = cast_scoring_columns(students).selectExpr(*keys, unpivot_expr)
    return unpivoted.groupBy(*keys, "feature", "number").agg(
        *aliased_columns(n="count(*)")
    )


def _compute_statistics_locally(rows: Sequence[Row]) -> list[float | None]:
    gpa, absences, workload = (
        [
            (row.number, row.n)
            for row in rows
            if row.feature == index and row.number is not None
        ]
        for index in range(len(FEATURES))
    )
    max_absences = max([1.0, *(num_absences for num_absences, _ in absences)])
    attendance = [
        (100 - num_absences / max_absences * ABSENCE_PENALTY, n)
        for num_absences, n in absences
    ]
    attendance = [(value, n) for value, n in attendance if math.isfinite(value)]
    return [max_absences, *map(weighted_median, (gpa, attendance, workload))]


def _compute_statistics_distributed(
    counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Sorting by absences orders attendance in reverse, which does not affect the median.
    features = (
        OrderedGroups.of(materialize(counts), [*keys, "feature"], ["number"])
        .totals(max_absences="max(greatest(number, 1D))")
        .extend(
            value=f"if(feature = {_ATTENDANCE_INDEX}, {_attendance_expr('number')}, number)"
        )
    )
    ranked = with_ranks(features, "value").rows()
    medians = {
        f"median_{name}": f"{quantile_expr(0.5, 'value')} FILTER (WHERE feature = {index})"
        for index, name in enumerate(FEATURES)
    }
    max_absences_expr = (
        f"max(max_absences) FILTER (WHERE feature = {_ATTENDANCE_INDEX})"
    )
    return ranked.groupBy(*keys).agg(
        *aliased_columns(max_absences=max_absences_expr, **medians)
    )


def with_features(
    students: DataFrame,
    statistics: CohortStatistics | None = None,
    grades: Sequence[str] = GRADES,
) -> DataFrame:
    """Add the features, their ``*_filled`` imputation flags and their normalized ``*_norm`` columns.

    If ``statistics`` is omitted, the input must already contain ``STATISTIC_COLUMNS``. This is a pure
    projection, so it also works on streaming DataFrames.
    """
    constants = statistics.as_sql() if statistics else {}
    df = extend(students, **_scoring_cast_exprs(students), **constants)
    df = extend(
        df,
        gpa=_gpa_expr(grades),
        attendance=_attendance_expr("absences"),
        workload="studytime",
    )
    df = extend(
        df,
        **{name: f"coalesce({name}, median_{name})" for name in FEATURES},
        **{f"{name}_filled": f"isnull({name})" for name in FEATURES},
    )
    normalized = {
        INPUT_COLUMNS[name]: clip_unit(f"({name} - {low}) / {high - low}")
        for name, (low, high) in FEATURE_RANGES.items()
    }
    return extend(df, **normalized)

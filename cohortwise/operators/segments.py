"""Summarize clustered students: segment profiles, interpretations, distinguishing features and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwise import standard
from cohortwise.functions.numbers import round_for_comparison, round_even
from cohortwise.functions.sql import double, extend, case_when, aliased_columns, text
from cohortwise.operators.features import FEATURES
from cohortwise.operators.groups import OrderedGroups, lookup_join
from cohortwise.operators.preparation import Preparation
from cohortwise.workspace import materialize

PROFILE_DECIMALS = 2
OUTLIER_DECIMALS = 6
# Cell width of the scatter grid, in standard deviations.
GRID_STEP = 0.25
_INTERPRETATION_FEATURES = ("gpa", "attendance")


def compute_feature_means(
    students: DataFrame, group_keys: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Compute ``student_count``, the mean of each feature and any ``extra_aggregates`` per group."""
    mean_exprs = {name: f"avg({name})" for name in FEATURES}
    return students.groupBy(*group_keys).agg(
        *aliased_columns(student_count="count(*)", **mean_exprs, **extra_aggregates)
    )


def _to_hundredths_expr(mean: str) -> str:
    return f"rint({mean} * 1e{PROFILE_DECIMALS}D)"


def _interpretation_expr(group_count: str, sum_exprs: Mapping[str, str]) -> str:
    """Build SQL that labels a group by comparing its rounded means with their unweighted mean across groups.

    The comparison uses whole hundredths and no division, so it is exact.
    """
    gpa_meets_baseline, attendance_meets_baseline = (
        f"{_to_hundredths_expr(name)} * {group_count} >= {sum_exprs[name]}"
        for name in _INTERPRETATION_FEATURES
    )
    cases = [
        (
            f"{gpa_meets_baseline} AND {attendance_meets_baseline}",
            text(standard.STABLE_SEGMENT),
        ),
        (
            f"{gpa_meets_baseline} OR {attendance_meets_baseline}",
            text(standard.MIXED_SEGMENT),
        ),
    ]
    return case_when(cases, text(standard.AT_RISK_SEGMENT))


def summarize_segments(
    labelled: DataFrame, within: Sequence[str] = (), **extra_aggregates: str
) -> DataFrame:
    """Return each ``cluster``'s size, rounded means and ``interpretation`` relative to its ``within`` group."""
    means = compute_feature_means(labelled, [*within, "cluster"], **extra_aggregates)
    # Each window partition holds only one row per cluster of a single model.
    window = f"OVER (PARTITION BY {', '.join(within)})" if within else "OVER ()"
    sum_exprs = {
        name: f"sum({_to_hundredths_expr(name)}) {window}"
        for name in _INTERPRETATION_FEATURES
    }
    summary = extend(
        means, interpretation=_interpretation_expr(f"count(*) {window}", sum_exprs)
    )
    return extend(
        summary, **{name: round_even(name, PROFILE_DECIMALS) for name in FEATURES}
    )


def interpret_groups(students: DataFrame, group_key: str) -> DataFrame:
    """Return unrounded means and an ``interpretation`` for any number of groups, such as schools."""
    means = materialize(compute_feature_means(students, [group_key]))
    sum_exprs = {
        name: f"coalesce(sum({_to_hundredths_expr(name)}), 0)"
        for name in _INTERPRETATION_FEATURES
    }
    totals = means.agg(*aliased_columns(groups="count(*)", **sum_exprs)).first()
    baseline = {name: double(totals[name]) for name in sum_exprs}
    return extend(
        means, interpretation=_interpretation_expr(double(totals.groups), baseline)
    )


def compare_segment_assignments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join old and new segment assignments, marking each student as added, removed, moved or stayed."""
    old = old.selectExpr(
        "student_id", "cluster AS old_cluster", "interpretation AS old_interpretation"
    )
    new = new.withColumnsRenamed(
        {"cluster": "new_cluster", "interpretation": "new_interpretation"}
    )
    change_cases = [
        ("old_cluster IS NULL", "'added'"),
        ("new_cluster IS NULL", "'removed'"),
        ("old_cluster != new_cluster", "'moved'"),
    ]
    changes = extend(
        old.join(new, "student_id", "full"),
        change_kind=case_when(change_cases, "'stayed'"),
    )
    interpretation_columns = ["old_interpretation", "new_interpretation"]
    return changes.select(
        "student_id",
        "change_kind",
        "old_cluster",
        "new_cluster",
        "squared_distance",
        *interpretation_columns,
    )


def bin_scatter_points(points: DataFrame, bin_width: float) -> DataFrame:
    """Return ``student_count`` per ``cluster`` and grid cell, with the cell's lower bounds in ``x`` and ``y``."""
    lower_bounds = {
        axis: f"floor({axis} / {double(bin_width)}) * {double(bin_width)}"
        for axis in ("x", "y")
    }
    return (
        extend(points, **lower_bounds)
        .groupBy("x", "y", "cluster")
        .agg(*aliased_columns(student_count="count(*)"))
    )


def find_distinguishing_features(
    assigned: DataFrame, preparation: Preparation, top_n: int
) -> DataFrame:
    """Return the ``top_n`` encoded features per ``cluster`` whose means differ most from the cohort mean."""
    grouped_cells = preparation.cells(assigned, ["cluster"]).groupBy(
        "cluster", "feature_no"
    )
    sums = materialize(
        grouped_cells.agg(
            *aliased_columns(total="sum(feature_value)", cells="count(*)")
        )
    )
    column_count = max(1, len(preparation.layout.columns))
    sizes = (
        sums.groupBy("cluster")
        .agg(*aliased_columns(size=f"sum(cells) DIV {column_count}"))
        .collect()
    )
    size_entries = ", ".join(f"{row.cluster}L, {row.size}L" for row in sizes)

    # Pair every feature with every cluster so that categories absent from a cluster are ranked too.
    totals_expr = "map_from_entries(collect_list(struct(cluster, total)))"
    feature_totals = sums.groupBy("feature_no").agg(
        *aliased_columns(totals=totals_expr, overall="sum(total)")
    )
    feature_totals = feature_totals.join(preparation.positions, "feature_no")
    explode_clusters_expr = (
        f"explode(CAST(map({size_entries}) AS MAP<BIGINT, BIGINT>)) AS (cluster, size)"
    )
    means = extend(
        feature_totals.selectExpr("*", explode_clusters_expr),
        cluster_mean="coalesce(totals[cluster], 0D) / size",
        cohort_mean=f"if(category IS NULL, 0D, overall / {sum(row.size for row in sizes)}L)",
    )
    order_by = (
        f"{round_for_comparison('abs(cluster_mean - cohort_mean)')} DESC, feature_no"
    )
    ranked = extend(
        means,
        trait_rank=f"row_number() OVER (PARTITION BY cluster ORDER BY {order_by})",
    )
    return ranked.where(f"trait_rank <= {top_n}")


def find_cluster_outliers(assigned: DataFrame, rows_per_outlier: int) -> DataFrame:
    """Return exactly the ``ceil(size / rows_per_outlier)`` farthest members per cluster, with ``outlier_rank``.

    A quantile sketch with a guaranteed rank error gives a lower bound on the outliers' distances, so only
    about twice as many rows as are returned need sorting.
    """
    distances = assigned.select("student_id", "cluster", "squared_distance")
    distances = extend(
        materialize(distances), far=round_even("squared_distance", OUTLIER_DECIMALS)
    )
    cluster_statistics = distances.groupBy("cluster").agg(
        *aliased_columns(
            places=f"(count(*) + {rows_per_outlier - 1}) DIV {rows_per_outlier}",
            mean_distance="avg(squared_distance)",
            threshold=f"percentile_approx(far, {double(max(0.0, 1 - 2 / rows_per_outlier))}, {10 * rows_per_outlier})",
        )
    )
    candidates = lookup_join(
        distances, materialize(cluster_statistics), ["cluster"], "student_id", "inner"
    )
    ranked = OrderedGroups.of(
        candidates.where("far >= threshold"), ["cluster"], ["-far", "student_id"]
    )
    outliers = ranked.running(outlier_rank="1").rows().where("outlier_rank <= places")
    return extend(
        outliers, distance_ratio="try_divide(squared_distance, mean_distance)"
    )

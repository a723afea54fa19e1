"""Measure how well student groupings predict a held-out grade."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortwise.functions.sql import double, extend, explode_rows, aliased_columns, text


def summarize_grades_by_group(
    students: DataFrame, views: Mapping[str, str], grade: str, pass_mark: float
) -> DataFrame:
    """Compute the mean ``grade``, failure count and recall per ``view_name`` and ``group_name``.

    ``views`` maps each view name to a SQL grouping expression; all views share one scan. Students with a
    null grade count toward ``student_count`` only. ``explained_share`` is a view's between-group variance
    as a fraction of the total grade variance. Ratios with a zero denominator are null.
    """
    rows = (
        {"view_name": text(name), "group_name": f"string({sql})", "grade": grade}
        for name, sql in views.items()
    )
    groups = explode_rows(students, [], rows).groupBy("view_name", "group_name")
    groups = groups.agg(
        *aliased_columns(
            student_count="count(*)",
            graded_count="count(grade)",
            mean_grade="avg(grade)",
            failed_count=f"count_if(grade < {double(pass_mark)})",
            within="var_pop(grade) * count(grade)",
            lowest="min(grade)",
            highest="max(grade)",
        )
    )
    # The window runs over aggregated data, with only one row per group.
    window = "OVER (PARTITION BY view_name)"
    groups = extend(
        groups,
        overall=f"try_divide(sum(mean_grade * graded_count) {window}, sum(graded_count) {window})",
    )
    groups = extend(
        groups, across=f"sum(graded_count * pow(mean_grade - overall, 2)) {window}"
    )
    has_variance = f"min(lowest) {window} < max(highest) {window}"
    return extend(
        groups,
        failed_share="try_divide(failed_count, graded_count)",
        recall=f"try_divide(failed_count, sum(failed_count) {window})",
        explained_share=f"if({has_variance}, try_divide(across, across + sum(within) {window}), NULL)",
    ).drop("within", "lowest", "highest", "overall", "across")

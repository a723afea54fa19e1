"""Reports on the standard advice by school, rule and background, plus sensitivity and what-if analyses."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise import standard
from cohortwise.functions.numbers import round_for_comparison
from cohortwise.functions.sql import double, extend, explode_rows, aliased_columns, text
from cohortwise.operators import advice
from cohortwise.operators.advice import (
    CONCLUSION_COLUMNS,
    OUTCOME_COUNTS,
    advise,
    cv_column,
)
from cohortwise.operators.features import (
    FEATURES,
    INPUT_COLUMNS,
    SCORING_COLUMNS,
    fit_statistics,
    with_features,
)
from cohortwise.operators.groups import OrderedGroups
from cohortwise.operators.segments import interpret_groups
from cohortwise.plans.inputs import load_advised_cohort
from cohortwise.sources.exports import export_csv
from cohortwise.sources.tables import read_table
from cohortwise.workspace import materialize, resolve_output_dir

BACKGROUND_COLUMNS = (
    "sex",
    "address",
    "famsize",
    "pstatus",
    "guardian",
    "schoolsup",
    "internet",
)
WORKLIST_LENGTH = 25
# Multiplier applied to a rule's certainty factor in each sensitivity scenario.
FACTOR_SCENARIOS = {"removed": 0.0, "halved": 0.5}
# Raw column overrides for each what-if scenario.
WHAT_IF_SCENARIOS = {
    "half_absences": {"absences": "absences / 2"},
    "grades_plus_2": {"g1": "g1 + 2", "g2": "g2 + 2", "g3": "g3 + 2"},
    "less_study": {"studytime": "studytime - 1"},
}

_IS_URGENT = "outcome = 'urgent'"


def _load_advice_by_input_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advice for each distinct input combination, with its student count in ``students``."""
    students = read_table(spark, data_dir, "students")
    features = with_features(students, fit_statistics(students))
    return advice.apply_standard_rules(advice.count_distinct_inputs(features))


def school_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per school and in total, reporting urgent-by-default cases separately."""
    metrics = aliased_columns(
        is_total="grouping(school) = 1",
        student_count="count(*)",
        **OUTCOME_COUNTS,
        urgent_share=f"count_if({_IS_URGENT}) / count(*)",
        mean_urgent_cv=f"avg(urgent_cv) FILTER (WHERE {_IS_URGENT})",
    )
    outcomes = load_advised_cohort(spark, data_dir).select(
        "school", "outcome", "urgent_cv"
    )
    return outcomes.rollup("school").agg(*metrics)


def school_interpretation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each school at-risk, higher-performing or mixed, using the same rule as for segments."""
    return interpret_groups(
        load_advised_cohort(spark, data_dir).where("school IS NOT NULL"), "school"
    )


def school_worklists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = WORKLIST_LENGTH,
) -> DataFrame:
    """Export each school's top urgent cases by certainty as CSV, with one directory per school."""
    columns = ["student_id", "gpa", "attendance", "urgent_cv"]
    urgent = (
        load_advised_cohort(spark, data_dir)
        .where(_IS_URGENT)
        .select("school", *columns)
    )
    # Spark also applies the limit before the shuffle, so large schools do not cause skew.
    order_by = f"{round_for_comparison('urgent_cv')} DESC, {round_for_comparison('gpa')}, student_id"
    ranked = extend(
        urgent, list_rank=f"row_number() OVER (PARTITION BY school ORDER BY {order_by})"
    )
    worklists = materialize(
        ranked.where(f"list_rank <= {top_n}").select("school", "list_rank", *columns)
    )

    # The hash suffix prevents path collisions for names that are empty, truncated or differ only in case.
    slug_expr = "left(regexp_replace(school, '[^A-Za-z0-9-]', '_'), 40)"
    partition_expr = (
        f"coalesce({slug_expr} || '_' || left(sha2(school, 256), 12), 'no_school')"
    )
    path = f"{resolve_output_dir(spark, output_dir)}/worklists"
    export_csv(extend(worklists, worklist=partition_expr), path, folder_per="worklist")
    return worklists


def urgency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Globally rank urgent cases that have evidence; equal certainties share a rank.

    Ranks are derived from counts per certainty value, so rows only need sorting within each group of ties.
    """
    advised = load_advised_cohort(spark, data_dir)
    urgent = materialize(advised.where(_IS_URGENT).select("student_id", "urgent_cv"))
    urgent = extend(urgent, level=round_for_comparison("urgent_cv"))
    level_counts = materialize(
        urgent.groupBy("level").agg(*aliased_columns(tied="count(*)"))
    )
    level_counts = (
        OrderedGroups.of(level_counts, [], ["-level"])
        .totals(cases="sum(tied)")
        .running(reached="tied")
    )
    ranked = (
        OrderedGroups.of(urgent, ["level"], ["student_id"])
        .running(place="1")
        .join(level_counts.rows())
    )
    return ranked.rows().selectExpr(
        "student_id",
        "urgent_cv",
        "reached - tied + 1 AS urgency_rank",
        "reached - tied + place AS queue_no",
        "reached / cases AS top_share",
    )


def decision_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the urgent outcome rate in each background category with the overall rate."""
    category_exprs = {name: f"string({name})" for name in BACKGROUND_COLUMNS}
    advised = load_advised_cohort(spark, data_dir)
    unpivoted = advice.unpivot_columns(
        advised, ["outcome"], category_exprs, "column_name", "category"
    )
    counts = unpivoted.groupBy("column_name", "category")
    counts = materialize(
        counts.agg(*aliased_columns(student_count="count(*)", **OUTCOME_COUNTS))
    )
    overall_urgent_share = counts.selectExpr(
        "sum(urgent_count) / sum(student_count)"
    ).first()[0]
    return extend(
        counts.drop("normal_count"),
        urgent_share="urgent_count / student_count",
        share_ratio=f"try_divide(urgent_count / student_count, {double(overall_urgent_share)})",
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per school how often and how strongly each standard rule fires."""
    agg_exprs, row_exprs = {}, []
    for rule in standard.RULE_BASE.rules:
        nonzero_cv = f"nullif({cv_column(rule)}, 0D)"
        agg_functions = {"fired_count": "count", "mean_cv": "avg", "max_cv": "max"}
        columns = {name: f"{rule.rule_id}_{name}" for name in agg_functions}
        agg_exprs |= {
            columns[name]: f"{function}({nonzero_cv})"
            for name, function in agg_functions.items()
        }
        row_exprs.append({"rule_id": text(rule.rule_id), **columns})
    schools = load_advised_cohort(spark, data_dir).groupBy("school")
    schools = schools.agg(*aliased_columns(student_count="count(*)", **agg_exprs))
    return explode_rows(schools, ["school", "student_count"], row_exprs).selectExpr(
        "school",
        "rule_id",
        "student_count",
        "fired_count",
        "fired_count / student_count AS fired_share",
        "mean_cv",
        "max_cv",
    )


def inference_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted edge list linking facts to rules and rules to conclusions.

    An edge's value is a fact's degree or a rule's certainty. ``student_count`` is the number of students
    with a positive value, and ``mean_value`` is the mean over those students.
    """
    edges = []
    for rule in standard.RULE_BASE.rules:
        edges += [
            (name, rule.rule_id, CONCLUSION_COLUMNS.get(name, name))
            for name in rule.premise.names
        ]
        edges.append((rule.rule_id, rule.conclusion, cv_column(rule)))
    row_exprs = (
        {"source": text(source), "target": text(target), "value": value}
        for source, target, value in edges
    )
    by_edge = explode_rows(
        _load_advice_by_input_combination(spark, data_dir), ["students"], row_exprs
    ).groupBy("source", "target")
    positive_count_expr = "sum(if(value > 0, students, 0))"
    mean_expr = f"try_divide(sum(value * students), {positive_count_expr})"
    return by_edge.agg(
        *aliased_columns(student_count=positive_count_expr, mean_value=mean_expr)
    )


def rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions that change when each standard rule is removed or its certainty factor is halved."""
    rules = standard.RULE_BASE.rules
    baseline = _load_advice_by_input_combination(spark, data_dir)
    baseline = extend(
        baseline, was_normal="outcome = 'normal'", had_evidence="has_evidence"
    )
    factor_columns = {rule.rule_id: f"{rule.rule_id}_cf" for rule in rules}
    baseline_factors = {factor_columns[rule.rule_id]: double(rule.cf) for rule in rules}
    scenarios = (
        {
            "rule_id": text(rule.rule_id),
            "scenario": text(name),
            **baseline_factors,
            factor_columns[rule.rule_id]: double(rule.cf * multiplier),
        }
        for rule in rules
        for name, multiplier in FACTOR_SCENARIOS.items()
    )
    inputs = explode_rows(
        baseline,
        [*INPUT_COLUMNS.values(), "students", "was_normal", "had_evidence"],
        scenarios,
    )
    metrics = aliased_columns(
        to_urgent="sum(if(was_normal AND outcome != 'normal', students, 0))",
        to_normal="sum(if(NOT was_normal AND outcome = 'normal', students, 0))",
        evidence_lost="sum(if(had_evidence AND NOT has_evidence, students, 0))",
        mean_urgent_cv="sum(urgent_cv * students) / sum(students)",
        mean_normal_cv="sum(normal_cv * students) / sum(students)",
    )
    return (
        advice.apply_standard_rules(inputs, factor_columns)
        .groupBy("rule_id", "scenario")
        .agg(*metrics)
    )


def evidence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students who default to urgent because no rule fires, grouped by their strongest fuzzy terms."""
    advised = _load_advice_by_input_combination(spark, data_dir)
    term_exprs = {
        f"{feature}_term": advice.strongest_term_expr(feature) for feature in FEATURES
    }
    by_terms = extend(advised, **term_exprs).groupBy(*term_exprs)
    counts = by_terms.agg(
        *aliased_columns(
            student_count="sum(students)",
            no_evidence_count="sum(if(has_evidence, 0, students))",
        )
    )
    return extend(counts, no_evidence_share="no_evidence_count / student_count")


def what_if_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcome transitions under cohort-wide changes to absences, grades or study time."""
    students = read_table(spark, data_dir, "students")
    statistics = fit_statistics(students)
    baseline = advise(students, statistics).selectExpr(
        "outcome AS old_outcome", *SCORING_COLUMNS
    )
    scenarios = (
        {
            "scenario": text(name),
            **{column: overrides.get(column, column) for column in SCORING_COLUMNS},
        }
        for name, overrides in WHAT_IF_SCENARIOS.items()
    )
    rescored = advise(explode_rows(baseline, ["old_outcome"], scenarios), statistics)
    transitions = rescored.withColumnRenamed("outcome", "new_outcome")
    return transitions.groupBy("scenario", "old_outcome", "new_outcome").agg(
        *aliased_columns(student_count="count(*)")
    )

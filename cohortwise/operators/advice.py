"""Score students with the standard rules and build views that explain the advice.

Everything here is a projection. ``advise`` adds every intermediate value as a column, and Spark
prunes the columns that a job does not read.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwise import standard
from cohortwise.functions.fuzzy import fuzzy_or, probabilistic_union
from cohortwise.functions.numbers import (
    round_for_comparison,
    format_fixed_point,
    round_even,
)
from cohortwise.functions.sql import (
    double,
    extend,
    explode_rows,
    case_when,
    aliased_columns,
    text,
    string_array_literal,
)
from cohortwise.operators.features import (
    FEATURES,
    INPUT_COLUMNS,
    SCORING_COLUMNS,
    CohortStatistics,
    with_features,
)
from cohortwise.operators.groups import build_key_filter, salted_join
from cohortwise.operators.inference import Inference, Rule, forward_chain

DECISION_COLUMNS = ("urgent_cv", "normal_cv", "decision", "has_evidence")
ADVICE_COLUMNS = (*FEATURES, *DECISION_COLUMNS)
CONCLUSION_COLUMNS = {
    standard.HIGH_RISK: "risk_high",
    standard.MODERATE_RISK: "risk_moderate",
    standard.LOW_RISK: "risk_low",
    standard.URGENT: "urgent_cv",
    standard.NORMAL: "normal_cv",
}
OUTCOMES = ("urgent", "normal", "no_evidence")
OUTCOME = (
    "if(urgent_cv < normal_cv, 'normal', if(urgent_cv > 0, 'urgent', 'no_evidence'))"
)
OUTCOME_COUNTS = {f"{name}_count": f"count_if(outcome = '{name}')" for name in OUTCOMES}
TRACE_PLACES = 4
REPORT_PLACES = 3


def fv_column(rule: Rule) -> str:
    return f"{rule.rule_id}_fv"


def cv_column(rule: Rule) -> str:
    return f"{rule.rule_id}_cv"


def advise(
    students: DataFrame, statistics: CohortStatistics | None = None
) -> DataFrame:
    """Add features (see ``with_features``) and the output columns of ``apply_standard_rules``."""
    return apply_standard_rules(with_features(students, statistics))


def apply_standard_rules(
    inputs: DataFrame, certainty_factors: Mapping[str, str] | None = None
) -> DataFrame:
    """Add memberships, rule values, conclusions and the decision to normalized inputs.

    Ties resolve to urgent, even when no rule fires and both certainties are 0. ``has_evidence`` and
    the three-way ``outcome`` distinguish that default from an urgent decision backed by a rule.
    """
    inference = Inference(
        standard.RULE_BASE,
        {name: name for name in standard.MEMBERSHIPS},
        certainty_factors,
    )
    scored = forward_chain(with_membership_degrees(inputs), inference)
    conclusions = extend(
        scored,
        **{
            fv_column(rule): inference.fv[rule.rule_id] for rule in inference.base.rules
        },
        **{cv_column(rule): inference.cv(rule) for rule in inference.base.rules},
        **{
            column: inference.value(name) for name, column in CONCLUSION_COLUMNS.items()
        },
    ).drop(*inference.fv.values())
    return with_decision(conclusions)


def with_membership_degrees(inputs: DataFrame) -> DataFrame:
    """Add the membership degree of the normalized inputs in each standard fuzzy set."""
    return extend(
        inputs,
        **{
            fuzzy_set.name: fuzzy_set.degree(INPUT_COLUMNS[fuzzy_set.input_name])
            for fuzzy_set in standard.FUZZY_SETS
        },
    )


def with_decision(conclusions: DataFrame) -> DataFrame:
    """Add the aggregated certainties, decision and outcome derived from ``urgent_cv`` and ``normal_cv``."""
    max_certainty = fuzzy_or("urgent_cv", "normal_cv")
    urgent = text(standard.URGENT_DECISION)
    normal = text(standard.NORMAL_DECISION)
    return extend(
        conclusions,
        maximum_method=max_certainty,
        union_method=probabilistic_union("urgent_cv", "normal_cv"),
        decision=f"if(urgent_cv >= normal_cv, {urgent}, {normal})",
        has_evidence=f"{max_certainty} > 0",
        outcome=OUTCOME,
    )


def score_requests(
    requests: DataFrame, students: DataFrame, statistics: CohortStatistics
) -> DataFrame:
    """Return each distinct request with its student's advice, which is only valid if ``found`` is true.

    Scoring runs after the join, so only the requested students are scored.
    """
    cohort = students.selectExpr("student_id", "true AS found", *SCORING_COLUMNS)
    cohort = cohort.transform(build_key_filter(requests, "student_id"))
    joined = salted_join(
        requests.distinct(), cohort, ["student_id"], "request_id", like=requests
    )
    return extend(advise(joined, statistics), found="found IS TRUE")


def count_distinct_inputs(features: DataFrame) -> DataFrame:
    """Count the ``students`` for each distinct combination of normalized inputs.

    Grades and counts have low cardinality, so the result stays small as the cohort grows. Reports
    that evaluate many rules can then evaluate them once per combination.
    """
    return features.groupBy(*INPUT_COLUMNS.values()).agg(
        *aliased_columns(students="count(*)")
    )


def unpivot_columns(
    advice: DataFrame,
    id_columns: Sequence[str],
    columns: Mapping[str, str],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot ``columns``, a label-to-column mapping, into ``label_column`` and ``value_column``."""
    rows = (
        {label_column: text(label), value_column: column}
        for label, column in columns.items()
    )
    return explode_rows(advice, id_columns, rows)


def unpivot_memberships(advice: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per standard fuzzy set, with its ``membership`` name and ``degree``."""
    columns = {name: name for name in standard.MEMBERSHIPS}
    return unpivot_columns(advice, id_columns, columns, "membership", "degree")


def build_rule_trace(advice: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Explode to one row per standard rule. Values are rounded for display after ``fired`` is computed."""
    rows = (
        {
            "rule_id": text(rule.rule_id),
            "step": str(step),
            "description": text(rule.description),
            "fv": fv_column(rule),
            "cf": double(rule.cf),
            "cv": cv_column(rule),
            "fired": f"{cv_column(rule)} > 0",
            "conclusion": text(rule.conclusion),
            "conclusion_type": text(rule.conclusion_type),
        }
        for step, rule in enumerate(standard.RULE_BASE.rules, start=1)
    )
    rounded = {name: round_even(name, TRACE_PLACES) for name in ("fv", "cv")}
    return extend(explode_rows(advice, id_columns, rows), **rounded)


def fired_rules() -> str:
    """Return a SQL expression that lists the fired rules in order, such as ``R2,R5``."""
    rules = standard.RULE_BASE.rules
    fired_ids = (
        f"if({cv_column(rule)} > 0, {text(rule.rule_id)}, NULL)" for rule in rules
    )
    return f"concat_ws(',', {', '.join(fired_ids)})"


def student_report_expr() -> str:
    """Return a SQL expression that formats a student's full inference report, one step per line."""

    def format_metric(label: str, column: str) -> str:
        return f"{text(label + ' ')} || {format_fixed_point(column, REPORT_PLACES)}"

    def format_line(title: str, entries: Iterable[str]) -> str:
        return f"'{title}: ' || concat_ws(', ', {', '.join(entries)})"

    def format_fired_rule(rule: Rule) -> str:
        values = [
            format_metric("fv", fv_column(rule)),
            text(f"cf {rule.cf}"),
            format_metric("cv", cv_column(rule)),
        ]
        return f"if({cv_column(rule)} > 0, {format_line(f'{rule.rule_id} {rule.description}', values)}, NULL)"

    lines = [
        "'Student ' || student_id",
        format_line("Features", (format_metric(name, name) for name in FEATURES)),
        format_line(
            "Inputs",
            (format_metric(name, column) for name, column in INPUT_COLUMNS.items()),
        ),
        format_line(
            "Degrees",
            (
                f"if({name} > 0, {format_metric(name, name)}, NULL)"
                for name in standard.MEMBERSHIPS
            ),
        ),
        *map(format_fired_rule, standard.RULE_BASE.rules),
        format_line(
            "Certainties",
            (format_metric(name, name) for name in standard.EXPORTED_METRICS.values()),
        ),
        "'Decision: ' || decision || if(has_evidence, '', ' (by default, as no rule fired)')",
    ]
    return f"concat_ws(chr(10), {', '.join(lines)})"


def strongest_term_expr(feature: str) -> str:
    """Return a SQL expression for the feature's term (low, medium or high) with the highest membership."""
    return argmax_expr({term: f"{feature}_{term}" for term in standard.TERMS})


def argmax_expr(values: Mapping[str, str]) -> str:
    """Return a SQL expression for the first label with the maximum value, ignoring nulls."""
    rounded = [round_for_comparison(value) for value in values.values()]
    position = f"array_position(array({', '.join(rounded)}), {fuzzy_or(*rounded)})"
    return f"element_at({string_array_literal(values)}, int({position}))"


def with_explanation(advice: DataFrame) -> DataFrame:
    """Trace the decision back to its final rule, the upstream risk rule and that rule's limiting fact."""
    rule_base = standard.RULE_BASE
    final_rules = [rule for rule in rule_base.rules if rule.conclusion_type == "final"]
    risk_rules = [rule for rule in rule_base.rules if rule not in final_rules]

    def strongest_rule_expr(conclusion: str) -> str:
        rules = rule_base.concluding(conclusion)
        return argmax_expr(
            {rule.rule_id: f"nullif({cv_column(rule)}, 0D)" for rule in rules}
        )

    def get_premise_risk(rule: Rule) -> str:
        return next(
            name for name in rule.premise.names if name in rule_base.conclusions
        )

    def limiting_fact_expr(rule: Rule) -> str:
        degree = round_for_comparison(fv_column(rule))
        names = rule.premise.names
        return case_when(
            (f"{round_for_comparison(name)} = {degree}", text(name)) for name in names
        )

    def case_by_rule(column: str, values: Mapping[str, str]) -> str:
        return case_when(
            (f"{column} = {text(rule_id)}", value) for rule_id, value in values.items()
        )

    urgent_rule = strongest_rule_expr(standard.URGENT)
    normal_rule = strongest_rule_expr(standard.NORMAL)
    risk_rule_exprs = {
        rule.rule_id: strongest_rule_expr(get_premise_risk(rule))
        for rule in final_rules
    }
    advice = extend(
        advice, final_rule=f"if(urgent_cv >= normal_cv, {urgent_rule}, {normal_rule})"
    )
    advice = extend(
        advice,
        risk_rule=case_by_rule("final_rule", risk_rule_exprs),
        certainty=case_by_rule(
            "final_rule", {rule.rule_id: cv_column(rule) for rule in final_rules}
        ),
    )
    limiting_facts = {rule.rule_id: limiting_fact_expr(rule) for rule in risk_rules}
    return extend(advice, limiting_fact=case_by_rule("risk_rule", limiting_facts))

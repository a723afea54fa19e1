"""Validate and apply custom rule bases."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.premises import premise_from_function
from cohortwise.functions.sql import (
    extend,
    explode_rows,
    aliased_columns,
    text,
    string_array_literal,
)
from cohortwise.operators import advice
from cohortwise.operators.features import INPUT_COLUMNS, fit_statistics, with_features
from cohortwise.operators.inference import Inference, Rule, RuleBase, forward_chain
from cohortwise.operators.knowledge import VALID_FACT_CONDITION
from cohortwise.operators.local_rules import (
    LocalKnowledge,
    collect_valid_fuzzy_sets,
    validate_rule_bases,
)
from cohortwise.operators.profile import ColumnLayout
from cohortwise.sources.exports import export_csv
from cohortwise.sources.tables import read_table
from cohortwise.workspace import create_local_df, resolve_output_dir, run_concurrently

logger = logging.getLogger(__name__)

NO_RECOMMENDATION = "(none)"

# Rules that identify students who need tutoring. Premises are functions of raw columns.
TUTORING_RULES = (
    Rule(
        "early_drop",
        premise_from_function(lambda g1, g2: (g1 - g2) / 5, "g1", "g2"),
        "slipping",
        0.9,
    ),
    Rule(
        "late_drop",
        premise_from_function(lambda g2, g3: (g2 - g3) / 5, "g2", "g3"),
        "slipping",
        0.8,
    ),
    Rule(
        "failed_before",
        premise_from_function(lambda failures: failures / 3, "failures"),
        "repeating",
        0.7,
    ),
    Rule(
        "slipping_and_unwell",
        premise_from_function(
            lambda slipping, health: F.least(slipping * slipping, 1 - health / 5),
            "slipping",
            "health",
        ),
        "struggling",
        0.85,
    ),
    Rule(
        "slipping_again",
        premise_from_function(
            lambda slipping, repeating: F.sqrt(slipping * repeating),
            "slipping",
            "repeating",
        ),
        "struggling",
        0.9,
    ),
    Rule(
        "first_struggle",
        premise_from_function(
            lambda struggling, repeating: F.least(struggling, 1 - repeating),
            "struggling",
            "repeating",
        ),
        "tutoring",
        0.95,
        "final",
    ),
)


def _load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    students = read_table(spark, data_dir, "students")
    return with_features(students, fit_statistics(students)).select(
        "student_id", *INPUT_COLUMNS.values()
    )


def _load_inputs_and_knowledge(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LocalKnowledge]:
    tables = [
        read_table(spark, data_dir, name) for name in ("fuzzy_sets", "advice_rules")
    ]
    inputs, knowledge = run_concurrently(
        spark,
        lambda: _load_inputs(spark, data_dir),
        lambda: LocalKnowledge.from_tables(*tables),
    )
    for name, error in knowledge.rejected.items():
        logger.warning("Rule base %r is not used (%s): %s", name, error.status, error)
    return inputs, knowledge


def _build_certainty_exprs(
    knowledge: LocalKnowledge, inferences: Mapping[str, Inference]
) -> list[dict[str, str]]:
    return [
        {
            "rule_base": text(base_name),
            "conclusion": text(name),
            "certainty": inferences[base_name].value(name),
        }
        for base_name, name in knowledge.final_conclusions
    ]


def rule_base_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every local rule base for malformed premises, duplicate IDs and cycles."""
    return validate_rule_bases(read_table(spark, data_dir, "advice_rules"))


def custom_fuzzify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's membership degree in every valid local fuzzy set."""
    row_exprs = (
        {
            "set_name": text(fuzzy_set.name),
            "degree": fuzzy_set.degree(INPUT_COLUMNS[fuzzy_set.input_name]),
        }
        for fuzzy_set in collect_valid_fuzzy_sets(
            read_table(spark, data_dir, "fuzzy_sets")
        )
    )
    return explode_rows(
        _load_inputs(spark, data_dir),
        ["student_id"],
        row_exprs,
        "set_name string, degree double",
    )


def custom_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every student with each valid local rule base, and export the rejected rule bases as CSV."""
    inputs, knowledge = _load_inputs_and_knowledge(spark, data_dir)
    rejected_rows = [
        (name, error.status, str(error)) for name, error in knowledge.rejected.items()
    ]
    rejected = create_local_df(
        spark, rejected_rows, "rule_base string, status string, reason string"
    )
    export_csv(
        rejected.coalesce(1),
        f"{resolve_output_dir(spark, output_dir)}/rejected_rule_bases",
    )

    scored, (inferences,) = knowledge.score(inputs)
    schema = "rule_base string, conclusion string, certainty double"
    return explode_rows(
        scored, ["student_id"], _build_certainty_exprs(knowledge, inferences), schema
    )


def fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score students who have staff-recorded facts, both with and without those facts."""
    inputs, knowledge = _load_inputs_and_knowledge(spark, data_dir)
    # Only concepts referenced by a rule get their own entry, which bounds the size of each student's map.
    facts = read_table(spark, data_dir, "student_facts").where(VALID_FACT_CONDITION)
    facts = extend(
        facts,
        name_no=f"int(array_position({string_array_literal(knowledge.names)}, concept))",
    )
    max_degrees = facts.groupBy("student_id", "name_no").agg(
        *aliased_columns(degree="max(degree)")
    )
    map_expr = "map_from_entries(collect_list(struct(name_no, degree)))"
    students = inputs.join(
        max_degrees.groupBy("student_id").agg(*aliased_columns(noted=map_expr)),
        "student_id",
    )

    fact_exprs = {
        name: f"noted[{index}]" for index, name in enumerate(knowledge.names, start=1)
    }
    scored, (baseline, with_facts) = knowledge.score(students, fact_exprs)
    row_exprs = (
        {**fact_row, "certainty_without_facts": baseline_row["certainty"]}
        for fact_row, baseline_row in zip(
            _build_certainty_exprs(knowledge, with_facts),
            _build_certainty_exprs(knowledge, baseline),
        )
    )
    schema = "rule_base string, conclusion string, certainty double, certainty_without_facts double"
    return explode_rows(scored, ["student_id"], row_exprs, schema)


def custom_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each local rule's evaluation order, firing count and firing strength."""
    inputs, knowledge = _load_inputs_and_knowledge(spark, data_dir)
    scored, (inferences,) = knowledge.score(advice.count_distinct_inputs(inputs))
    row_exprs = []
    for base_name, rule_base in knowledge.bases.items():
        ordered_rules = [
            (level, rule)
            for level, rules in enumerate(rule_base.levels, 1)
            for rule in rules
        ]
        row_exprs += [
            {
                "rule_base": text(base_name),
                "rule_id": text(rule.rule_id),
                "rule_level": str(level),
                "step": str(step),
                "fv": inferences[base_name].fv[rule.rule_id],
                "cv": inferences[base_name].cv(rule),
            }
            for step, (level, rule) in enumerate(ordered_rules, 1)
        ]
    schema = "rule_base string, rule_id string, rule_level int, step int, fv double, cv double"
    rule_scores = explode_rows(scored, ["students"], row_exprs, schema)
    return rule_scores.groupBy("rule_base", "rule_id", "rule_level", "step").agg(
        *aliased_columns(
            fired_count="sum(if(cv > 0, students, 0))",
            mean_fv="sum(fv * students) / sum(students)",
            # A negative certainty factor can produce -0.0; adding zero normalizes it to 0.0.
            max_cv="max(cv) + 0D",
        )
    )


def rule_base_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each local rule base's highest-certainty conclusion against the standard outcome."""
    inputs, knowledge = _load_inputs_and_knowledge(spark, data_dir)
    advised = advice.apply_standard_rules(advice.count_distinct_inputs(inputs))
    advised = advised.selectExpr(
        *INPUT_COLUMNS.values(), "students", "outcome AS standard_outcome"
    )
    scored, (inferences,) = knowledge.score(advised)
    row_exprs = []
    for base_name, rule_base in knowledge.bases.items():
        if certainty_exprs := {
            name: inferences[base_name].value(name)
            for name in rule_base.final_conclusions
        }:
            recommendation_expr = advice.argmax_expr(
                {NO_RECOMMENDATION: "0D", **certainty_exprs}
            )
            row_exprs.append(
                {"rule_base": text(base_name), "recommendation": recommendation_expr}
            )
    schema = "rule_base string, recommendation string"
    recommendations = explode_rows(
        scored, ["standard_outcome", "students"], row_exprs, schema
    )
    counts = recommendations.groupBy("rule_base", "recommendation", "standard_outcome")
    counts = counts.agg(*aliased_columns(student_count="sum(students)"))
    return extend(
        counts, share="student_count / sum(student_count) OVER (PARTITION BY rule_base)"
    )


def function_premise_rules(
    spark: SparkSession, data_dir: str, rules: Iterable[Rule] = TUTORING_RULES
) -> DataFrame:
    """Score the cohort with the given rules, evaluating premises on raw numeric columns without imputation."""
    students = read_table(spark, data_dir, "students")
    rule_base = RuleBase(rules)
    layout = ColumnLayout.of(students, without=["student_id"])
    inference = Inference(
        rule_base, dict(zip(layout.numeric, layout.number_values(students)))
    )
    scored = forward_chain(students, inference)
    return scored.select(
        "student_id",
        *aliased_columns(
            **{name: inference.value(name) for name in rule_base.conclusions}
        ),
    )

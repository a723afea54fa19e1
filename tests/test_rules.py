"""Tests for premises, rule bases and local rules, checked against a per-student reference interpreter."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.errors import RuleBaseError
from cohortwise.functions.fuzzy import SHAPES, FuzzySet
from cohortwise.functions.premises import premise_from_function, written
from cohortwise.operators.inference import Inference, Rule, RuleBase, forward_chain
from cohortwise.plans import local_rules
from cohortwise.plans.advice_sql import ADVICE_SUBQUERY
from cohortwise.plans.knowledge_sql import VALID_FACTS
from cohortwise.plans.local_rules_sql import CUSTOM_FUZZIFY, FUNCTION_PREMISE_RULES
from cohortwise.sources.tables import SCHEMAS
from cohortwise.workspace import create_local_df
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, read_rows, run_sql, table, write_tables

premises = st.recursive(
    st.sampled_from(["a", " b_1 ", "AND", "9"]),
    lambda inner: st.one_of(
        inner.map("NOT({})".format),
        st.lists(inner, min_size=1).map(",".join).map("AND ({})".format),
        st.lists(inner, min_size=1).map(" , ".join).map("OR({})".format),
    ),
)


@given(premises)
@settings(database=None, deadline=None)
def test_nested_premises_parse_unless_parentheses_are_unbalanced(premise):
    assert set(written(premise).names) <= {"a", "b_1", "AND", "9"}
    with pytest.raises(RuleBaseError):
        written(f"OR({premise}")


BAD_NAMES = ["", "a b", "a,b", "(a)", "#0", "\u00e9"]
BAD_CALLS = ["AND()", "AND(a,)", "NOT(a,b)", "and(a)", "XOR(a)", "A ND(a)", "OR(a))"]


@pytest.mark.parametrize("premise", BAD_NAMES + BAD_CALLS)
def test_rejects_malformed_premises(premise):
    with pytest.raises(RuleBaseError):
        written(premise)


@pytest.mark.parametrize("shape", SHAPES)
def test_membership_degrees_match_piecewise_definition_exactly(spark, shape):
    points = [0.0, 0.35, 0.65, 0.85]
    inputs = [
        math.nextafter(x, toward) for x in (*points, 0.5, 1.0) for toward in (0, x, 1)
    ]
    fuzzy_sets = [
        FuzzySet("", "x", shape, *abc)
        for abc in [*product(points, repeat=3), (-1e308, 1e308, 1.5e308)]
    ]
    degrees_expr = (
        f"array({', '.join(fuzzy_set.degree('x') for fuzzy_set in fuzzy_sets)})"
    )
    for x, actual in (
        create_local_df(spark, zip(inputs), "x double")
        .selectExpr("x", degrees_expr)
        .collect()
    ):
        assert actual == [
            brute_force.degree(x, shape, fuzzy_set.a, fuzzy_set.b, fuzzy_set.c)
            for fuzzy_set in fuzzy_sets
        ]


def test_validation_reports_first_error_per_rule_base(spark, tmp_path):
    bases = {
        "deep": [
            ("1", "AND(B, A)", "C", 1),
            ("2", "x", "B", 2),
            ("3", "A", "B", -1),
            ("4", "x", "A", 0),
        ],
        "Deep": [("1", "A", "A", 1.0)],
        "hidden cycle": [
            ("1", "B", "A", 1.0),
            ("2", "A", "B", 1.0),
            ("3", "x", "B", 1.0),
        ],
        "twice": [("1", "A", "A", 1.0), ("1", "x", "B", 1.0)],
        "torn": [("1", "x", "A", 1.0), ("1", "OR(x", "B", 1.0)],
        "no factor": [("1", "x", "A", math.nan), ("1", "x", "B", 1.0)],
    }
    rules = [
        (base, rule_id, None, *rule, "final")
        for base in bases
        for rule_id, *rule in bases[base]
    ]
    rules_table = table(
        SCHEMAS["advice_rules"],
        [(rule_no, *rule) for rule_no, rule in enumerate(rules)],
    )
    validation_df = local_rules.rule_base_validate(
        spark, write_tables(tmp_path, advice_rules=rules_table)
    )
    assert {row[0]: row[1:] for row in validation_df.collect()} == {
        "deep": (4, "ok", 3),
        "Deep": (1, "cycle", None),
        "hidden cycle": (3, "cycle", None),
        "twice": (2, "duplicate_id", None),
        "torn": (2, "bad_rule", None),
        "no factor": (2, "bad_rule", None),
    }


def test_evaluates_long_rule_chain_listed_in_reverse_order(spark):
    rules = [
        Rule(str(n), written(f"OR(f{n}, AND(f{n}, NOT(f{n})))"), f"f{n + 1}", 0.99)
        for n in range(100)
    ]
    inference = Inference(RuleBase(reversed(rules)), {"f0": "double(id)"})
    scored_df = forward_chain(spark.range(2), inference).selectExpr(
        "id", inference.value("f100")
    )
    assert dict(scored_df.collect()) == pytest.approx({0: 0, 1: 0.99**100})


def test_filters_on_final_conclusion_of_long_rule_chain(spark):
    rules = [
        Rule(str(n), written(f"OR(f{n}, AND(f{n}, NOT(f{n})))"), f"f{n + 1}", 0.99)
        for n in range(30)
    ]
    inference = Inference(RuleBase(rules), {"f0": "double(id)"})
    fired_df = forward_chain(spark.range(2), inference).where(
        f"{inference.value('f30')} > 0"
    )
    assert fired_df.select("id").collect() == [(1,)]


def test_evaluates_deeply_nested_premise(spark):
    premise = written("NOT(OR(low, " * 301 + "x" + "))" * 301)
    inference = Inference(
        RuleBase([Rule("deep", premise, "done", 1.0)]), {"low": "0.25D", "x": "id / 8"}
    )
    scored_df = forward_chain(spark.range(9), inference).selectExpr(
        "id", inference.value("done")
    )
    assert dict(scored_df.collect()) == {
        n: 1 - min(max(n / 8, 0.25), 0.75) for n in range(9)
    }


def test_null_and_nan_premises_do_not_fire(spark):
    rule = Rule(
        "root",
        premise_from_function(lambda x: F.sqrt(F.coalesce(x, F.lit(1.0))), "x"),
        "done",
        0.5,
    )
    inference = Inference(RuleBase([rule]), {"x": "array(NULL, -1, 0.25, 9)[id]"})
    scored_df = forward_chain(spark.range(4), inference).selectExpr(
        "id", inference.value("done")
    )
    assert dict(scored_df.collect()) == {0: 0, 1: 0, 2: 0.25, 3: 0.5}


def test_user_supplied_rules_are_order_independent(spark, odd_dir):
    expected = run_sql(FUNCTION_PREMISE_RULES, odd_dir)
    scored_df = local_rules.function_premise_rules(
        spark, odd_dir, reversed(local_rules.TUTORING_RULES)
    )
    assert_same_rows(scored_df.select(*expected.column_names).toArrow(), expected)


def test_no_valid_rule_base_returns_no_rows_and_writes_rejection_report(
    spark, tmp_path
):
    tables = odd_tables.build_tables()
    data_dir = write_tables(
        tmp_path, **tables | {"advice_rules": tables["advice_rules"][-1:]}
    )
    assert local_rules.custom_rules(spark, data_dir, f"{tmp_path}/out").count() == 0
    assert local_rules.fact_rules(spark, data_dir).count() == 0
    report = spark.read.csv(f"{tmp_path}/out/rejected_rule_bases", header=True).first()
    assert tuple(report) == (
        "loop",
        "cycle",
        "Rules depend on themselves: self -> self.",
    )


class ReferenceInterpreter:
    """Recursively evaluates the valid rule bases in a data directory, one student at a time."""

    def __init__(self, data_dir: str, valid_bases: list[str]):
        self.data_dir = data_dir
        rules = read_rows(data_dir, "advice_rules").to_pylist()
        self.bases = {
            base: [rule for rule in rules if rule["rule_base"] == base]
            for base in valid_bases
        }
        inputs_sql = f"""SELECT student_id, unnest(['gpa', 'attendance', 'workload']),
                            unnest([gpa_norm, attendance_norm, workload_norm]) FROM {ADVICE_SUBQUERY}"""
        self.facts = self._per_student(f"{CUSTOM_FUZZIFY} UNION ALL {inputs_sql}")
        self.noted = self._per_student(
            f"SELECT student_id, concept, degree FROM {VALID_FACTS}"
        )

    def _per_student(self, sql: str) -> dict[int, list[tuple]]:
        facts_by_student = defaultdict(list)
        for student_id, *fact in zip(*run_sql(sql, self.data_dir).to_pydict().values()):
            facts_by_student[student_id].append(tuple(fact))
        return facts_by_student

    def evaluate(
        self, base: str, facts: list[tuple]
    ) -> tuple[dict[str, float], dict[str, float]]:
        """Return the certainty of each final conclusion and the premise value of each rule."""
        rules = {rule["rule_id"]: rule for rule in self.bases[base]}

        @cache
        def get_premise_value(rule_id: str) -> float:
            return brute_force.evaluate_premise(
                rules[rule_id]["premise"], get_certainty
            )

        def get_certainty(name: str) -> float:
            inferred = [
                get_premise_value(key) * rule["cf"]
                for key, rule in rules.items()
                if rule["conclusion"] == name
            ]
            return max(
                [0.0, *inferred, *(degree for fact, degree in facts if fact == name)]
            )

        conclusions = sorted(
            rule["conclusion"]
            for rule in rules.values()
            if rule["conclusion_type"] == "final"
        )
        return {name: get_certainty(name) for name in conclusions}, {
            rule_id: get_premise_value(rule_id) for rule_id in rules
        }

    def level(self, rule: dict) -> int:
        names = written(rule["premise"]).names
        dependencies = [
            other
            for other in self.bases[rule["rule_base"]]
            if other["conclusion"] in names
        ]
        return 1 + max(map(self.level, dependencies), default=0)


@pytest.fixture(scope="module", params=["odd", "sample"])
def interpreter(request, odd_dir, sample_dir):
    if request.param == "odd":
        return ReferenceInterpreter(odd_dir, ["mixed", "Mixed", "quiet"])
    return ReferenceInterpreter(
        sample_dir, ["retention", "honours", "pastoral", "ladder"]
    )


def assert_rows(df, expected_rows):
    schema = ", ".join(map(" ".join, df.dtypes))
    assert_same_rows(df.toArrow(), table(schema, expected_rows))


def test_custom_rules(spark, interpreter):
    expected_rows = [
        (student_id, base, *conclusion)
        for student_id, facts in interpreter.facts.items()
        for base in interpreter.bases
        for conclusion in interpreter.evaluate(base, facts)[0].items()
    ]
    assert_rows(local_rules.custom_rules(spark, interpreter.data_dir), expected_rows)


def test_fact_rules(spark, interpreter):
    expected_rows = []
    for student_id in interpreter.noted.keys() & interpreter.facts.keys():
        facts = interpreter.facts[student_id]
        for base in interpreter.bases:
            baseline = interpreter.evaluate(base, facts)[0]
            with_facts = interpreter.evaluate(
                base, facts + interpreter.noted[student_id]
            )[0]
            expected_rows += [
                (student_id, base, name, with_facts[name], baseline[name])
                for name in baseline
            ]
    assert_rows(local_rules.fact_rules(spark, interpreter.data_dir), expected_rows)


def test_custom_rule_coverage(spark, interpreter):
    expected_rows = []
    for base, rules in interpreter.bases.items():
        premise_values = [
            interpreter.evaluate(base, facts)[1] for facts in interpreter.facts.values()
        ]
        sorted_rules = sorted(
            rules, key=lambda rule: (interpreter.level(rule), rule["rule_no"])
        )
        for step, rule in enumerate(sorted_rules, start=1):
            strengths = [values[rule["rule_id"]] for values in premise_values]
            certainties = [value * rule["cf"] for value in strengths]
            metrics = (
                sum(value > 0 for value in certainties),
                sum(strengths) / len(strengths),
                max(certainties),
            )
            expected_rows.append(
                (base, rule["rule_id"], interpreter.level(rule), step, *metrics)
            )
    assert_rows(
        local_rules.custom_rule_coverage(spark, interpreter.data_dir), expected_rows
    )


def test_rule_base_compare(spark, interpreter):
    counts = Counter()
    students = run_sql(
        f"SELECT student_id, outcome FROM {ADVICE_SUBQUERY}", interpreter.data_dir
    ).to_pylist()
    for student in students:
        for base in interpreter.bases:
            if certainties := interpreter.evaluate(
                base, interpreter.facts[student["student_id"]]
            )[0]:
                rounded = {"(none)": 0.0} | {
                    name: round(value, 9) for name, value in certainties.items()
                }
                counts[base, max(rounded, key=rounded.get), student["outcome"]] += 1
    expected_rows = [
        (*group_key, count, count / len(students))
        for group_key, count in counts.items()
    ]
    assert_rows(
        local_rules.rule_base_compare(spark, interpreter.data_dir), expected_rows
    )

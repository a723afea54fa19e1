"""Learn fuzzy rules from labelled outcomes, one per cell of a fuzzy grid partition (Ishibuchi et al., 1992).

Training is a single aggregation over the cohort and produces a regular rule base.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortwise import standard
from cohortwise.functions.fuzzy import fuzzy_and
from cohortwise.functions.numbers import round_for_comparison
from cohortwise.functions.premises import written
from cohortwise.functions.sql import double, extend, case_when, aliased_columns, text
from cohortwise.operators.advice import with_decision, with_membership_degrees
from cohortwise.operators.features import (
    FEATURES,
    INPUT_COLUMNS,
    CohortStatistics,
    fit_statistics,
    with_features,
)
from cohortwise.operators.inference import Inference, Rule, RuleBase, forward_chain

# The grades available before the final grade, and the minimum final grade needed to pass.
EARLY_GRADES = ("g1", "g2")
PASS_MARK = 10.0

# All combinations of one term per feature, such as "low,high,medium", in code point order.
PREMISES = sorted(map(",".join, product(standard.TERMS, repeat=len(FEATURES))))


def _get_fuzzy_set_names(premise: str) -> list[str]:
    return [f"{feature}_{term}" for feature, term in zip(FEATURES, premise.split(","))]


class LearnedRule(NamedTuple):
    """A learned rule, with its premise's total firing strength over failing and over passing students."""

    premise: str
    conclusion: str
    cf: float
    failing: float
    passing: float

    def as_rule(self) -> Rule:
        premise = written(f"AND({', '.join(_get_fuzzy_set_names(self.premise))})")
        return Rule(self.premise, premise, self.conclusion, self.cf, "final")


@dataclass(frozen=True)
class RuleModel:
    """Learned ``rules`` sorted by premise, with the ``statistics`` of the training cohort."""

    statistics: CohortStatistics
    rules: Sequence[LearnedRule]

    @classmethod
    def fit(cls, students: DataFrame, pass_mark: float = PASS_MARK) -> RuleModel:
        """Learn a rule for each premise that fires for at least one student with a final grade.

        Each rule concludes the outcome with more support, and ties resolve to urgent. The certainty
        factor is the difference in support between the outcomes divided by their total support.
        """
        statistics = fit_statistics(students, EARLY_GRADES)
        graded = with_features(students, statistics, EARLY_GRADES).where(
            "g3 IS NOT NULL"
        )
        # Grades and counts have low cardinality, so evaluate premises per distinct input instead of per student.
        input_counts = (
            extend(graded, fails=f"g3 < {double(pass_mark)}")
            .groupBy(*INPUT_COLUMNS.values(), "fails")
            .count()
        )
        # Decimal sums are order-independent, so equal support for both outcomes always ties exactly.
        strength_exprs = (
            f"CAST({fuzzy_and(*_get_fuzzy_set_names(premise))} AS DECIMAL(25, 24))"
            for premise in PREMISES
        )
        sum_exprs = ", ".join(
            f"sum({strength} * CAST(count AS DECIMAL(12)))"
            for strength in strength_exprs
        )
        support = dict(
            with_membership_degrees(input_counts)
            .groupBy("fails")
            .agg(*aliased_columns(sums=f"array({sum_exprs})"))
            .collect()
        )
        rules, zero_support = [], [0] * len(PREMISES)
        for premise, fail_support, pass_support in zip(
            PREMISES, support.get(True, zero_support), support.get(False, zero_support)
        ):
            if fail_support + pass_support > 0:
                conclusion = (
                    standard.URGENT if fail_support >= pass_support else standard.NORMAL
                )
                metrics = (
                    abs(fail_support - pass_support) / (fail_support + pass_support),
                    fail_support,
                    pass_support,
                )
                rules.append(LearnedRule(premise, conclusion, *map(float, metrics)))
        return cls(statistics, rules)

    def advise(self, students: DataFrame) -> DataFrame:
        """Add the decision and ``top_rule``, the strongest rule (first on ties, null without evidence).

        The final grade is optional and ignored if present. This is a pure projection.
        """
        inputs = (
            students
            if "g3" in map(str.lower, students.columns)
            else extend(students, g3="double(NULL)")
        )
        rule_base = RuleBase(rule.as_rule() for rule in self.rules)
        inference = Inference(rule_base, {name: name for name in standard.MEMBERSHIPS})
        scored = forward_chain(
            with_membership_degrees(
                with_features(inputs, self.statistics, EARLY_GRADES)
            ),
            inference,
        )
        scored = extend(
            scored,
            urgent_cv=inference.value(standard.URGENT),
            normal_cv=inference.value(standard.NORMAL),
        )
        max_certainty = round_for_comparison("maximum_method")
        cases = (
            (
                f"{round_for_comparison(inference.cv(rule))} = {max_certainty}",
                text(rule.rule_id),
            )
            for rule in rule_base.rules
        )
        return extend(
            with_decision(scored),
            top_rule=f"if(has_evidence, string({case_when(cases)}), NULL)",
        )

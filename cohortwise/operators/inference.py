"""Forward chaining of fuzzy rules with certainty factors, as one projection per rule level."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from itertools import count, zip_longest

from pyspark.sql import DataFrame

from cohortwise.errors import RuleBaseError
from cohortwise.functions.fuzzy import fuzzy_or
from cohortwise.functions.premises import Premise
from cohortwise.functions.sql import add_pushdown_barrier, double, extend
from cohortwise.workspace import materialize

# Checkpoint interval, in rule levels. Keeps query plans shallow for long rule chains.
LEVELS_PER_PLAN = 48


@dataclass(frozen=True)
class Rule:
    """A fuzzy rule: if the premise holds to degree fv, the conclusion holds with certainty cv = fv * cf."""

    rule_id: str
    premise: Premise
    conclusion: str
    cf: float
    conclusion_type: str = "intermediate"
    description: str = ""


class RuleBase:
    """Topologically sorted rules: each rule follows all rules whose conclusions it depends on.

    ``levels`` groups the rules that can be evaluated together, preserving input order within each level.
    Raises ``RuleBaseError`` for a non-finite certainty factor, a duplicate id or a dependency cycle.
    """

    def __init__(self, rules: Iterable[Rule]):
        input_rules = list(rules)
        if non_finite_ids := [
            rule.rule_id for rule in input_rules if not math.isfinite(rule.cf)
        ]:
            raise RuleBaseError(
                "bad_rule", f"Certainty factors are not finite: {non_finite_ids}."
            )
        id_counts = Counter(rule.rule_id for rule in input_rules)
        if duplicate_ids := [
            rule_id for rule_id, occurrences in id_counts.items() if occurrences > 1
        ]:
            raise RuleBaseError(
                "duplicate_id", f"Rule ids are used twice: {duplicate_ids}."
            )
        self.levels = _group_by_dependency_level(input_rules)
        self.rules = [rule for level in self.levels for rule in level]
        self._producers = defaultdict(list)
        for rule in self.rules:
            self._producers[rule.conclusion].append(rule)

    @property
    def conclusions(self) -> list[str]:
        return list(dict.fromkeys(rule.conclusion for rule in self.rules))

    @property
    def final_conclusions(self) -> list[str]:
        """The distinct conclusions of the final rules, sorted by code point."""
        return sorted(
            {rule.conclusion for rule in self.rules if rule.conclusion_type == "final"}
        )

    @property
    def names(self) -> set[str]:
        """All fact names used in a premise or conclusion."""
        return {
            name
            for rule in self.rules
            for name in (*rule.premise.names, rule.conclusion)
        }

    def concluding(self, name: str) -> list[Rule]:
        return self._producers.get(name, [])


def _group_by_dependency_level(rules: list[Rule]) -> list[list[Rule]]:
    producers = defaultdict(list)
    for index, rule in enumerate(rules):
        producers[rule.conclusion].append(index)
    sorter = TopologicalSorter()
    for index, rule in enumerate(rules):
        sorter.add(
            index,
            *(
                dependency
                for name in rule.premise.names
                for dependency in producers[name]
            ),
        )
    try:
        sorter.prepare()
    except CycleError as error:
        cycle_path = " -> ".join(rules[index].rule_id for index in error.args[1])
        raise RuleBaseError(
            "cycle", f"Rules depend on themselves: {cycle_path}."
        ) from None
    levels = []
    while ready := sorted(sorter.get_ready()):
        levels.append([rules[index] for index in ready])
        sorter.done(*ready)
    return levels


class Inference:
    """One evaluation of a rule base, with SQL expressions for its results in the scored table.

    ``facts`` maps initial fact names to SQL expressions; other facts default to 0. A conclusion's
    value is the maximum of 0, its initial value and the certainties of its rules.
    ``cf_overrides`` maps rule ids to SQL expressions that replace their certainty factors. Unlike
    column names, fact names are case-sensitive free text, so access results through ``fv``,
    ``cv`` and ``value`` after ``forward_chain`` has run.
    """

    def __init__(
        self,
        rule_base: RuleBase,
        facts: Mapping[str, str],
        cf_overrides: Mapping[str, str] | None = None,
    ):
        self.base = rule_base
        self._facts = facts
        self._factors = cf_overrides or {}
        self.fv: dict[str, str] = {}
        self.concluded: dict[str, str] = {}

    def cv(self, rule: Rule) -> str:
        return f"({self.fv[rule.rule_id]} * {self._factors.get(rule.rule_id, double(rule.cf))})"

    def value(self, name: str) -> str:
        if name in self.concluded:
            return self.concluded[name]
        initial = [self._facts[name]] if name in self._facts else []
        certainties = [self.cv(rule) for rule in self.base.concluding(name)]
        return (
            initial[0]
            if initial and not certainties
            else fuzzy_or("0D", *initial, *certainties)
        )


def forward_chain(df: DataFrame, *inferences: Inference) -> DataFrame:
    """Evaluate any number of rule bases together for every row, without a shuffle."""
    column_names = (f"_fv{index}" for index in count(len(df.columns)))
    levels = zip_longest(
        *(inference.base.levels for inference in inferences), fillvalue=()
    )
    for depth, level in enumerate(levels, start=1):
        degrees = {}
        for inference, rules in zip(inferences, level):
            for rule in rules:
                operands = list(map(inference.value, rule.premise.names))
                for subexpression, column in zip(
                    rule.premise.inner_parts, column_names
                ):
                    df = _truncate_lineage(
                        extend(df, **{column: subexpression.format(*operands)})
                    )
                    operands.append(column)
                column = inference.fv[rule.rule_id] = next(column_names)
                degrees[column] = rule.premise.degree(operands)
        df = df.withColumns(degrees)
        # Store a multi-rule conclusion in a column after its last rule, so consumers don't repeat the expression.
        conclusion_exprs = {}
        for inference, rules in zip(inferences, level):
            for rule in rules:
                if (
                    len(producers := inference.base.concluding(rule.conclusion)) > 1
                    and rule is producers[-1]
                ):
                    column = next(column_names)
                    conclusion_exprs[column] = inference.value(rule.conclusion)
                    inference.concluded[rule.conclusion] = column
        df = extend(df, **conclusion_exprs) if conclusion_exprs else df
        if depth % LEVELS_PER_PLAN == 0:
            df = _truncate_lineage(df)
    result_cols = [
        name
        for inference in inferences
        for name in (*inference.fv.values(), *inference.concluded.values())
    ]
    return add_pushdown_barrier(df, result_cols)


def _truncate_lineage(df: DataFrame) -> DataFrame:
    return df if df.isStreaming else materialize(df)

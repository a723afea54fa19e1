"""Loading, validation and evaluation of school-defined fuzzy sets and rule bases stored in tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.errors import LimitExceededError, RuleBaseError
from cohortwise.functions.fuzzy import FuzzySet, fuzzy_or
from cohortwise.functions.premises import written
from cohortwise.functions.sql import extend
from cohortwise.limits import MODEL_ROWS, collect_model
from cohortwise.operators.features import INPUT_COLUMNS
from cohortwise.operators.inference import Inference, Rule, RuleBase, forward_chain

_RULE_COLUMNS = (
    "rule_base",
    "rule_no",
    "rule_id",
    "premise",
    "conclusion",
    "cf",
    "conclusion_type",
)


def collect_valid_fuzzy_sets(fuzzy_sets: DataFrame) -> list[FuzzySet]:
    """Collect the well-defined fuzzy sets that reference a known input, sorted by name."""
    definitions = fuzzy_sets.select("set_name", "input_name", "shape", "a", "b", "c")
    sets = sorted(
        (FuzzySet(*row) for row in collect_model(definitions, "fuzzy sets")),
        key=attrgetter("name"),
    )
    return [
        fuzzy_set
        for fuzzy_set in sets
        if fuzzy_set.input_name in INPUT_COLUMNS and fuzzy_set.is_well_defined()
    ]


def _build_rule_base(rows: Iterable[Mapping[str, Any]]) -> RuleBase:
    return RuleBase(
        Rule(
            rule_id=row["rule_id"],
            premise=written(row["premise"]),
            conclusion=row["conclusion"],
            cf=row["cf"],
            conclusion_type=row["conclusion_type"],
        )
        for row in sorted(rows, key=lambda row: row["rule_no"])
    )


def validate_rule_bases(rules: DataFrame) -> DataFrame:
    """Validate each rule base on an executor, returning its ``rule_count``, ``status`` and depth in ``levels``."""
    grouped_rules = rules.select(*_RULE_COLUMNS).groupBy("rule_base")
    if (
        not grouped_rules.count()
        .where(f"count > {MODEL_ROWS.get(rules.sparkSession)}")
        .isEmpty()
    ):
        raise LimitExceededError(
            f"A rule base has more rules than {MODEL_ROWS.setting} allows."
        )

    def validate_group(group: pa.Table) -> pa.Table:
        try:
            status, num_levels = "ok", len(_build_rule_base(group.to_pylist()).levels)
        except RuleBaseError as error:
            status, num_levels = error.status, None
        return pa.table(
            {
                "rule_base": group["rule_base"][:1],
                "rule_count": [group.num_rows],
                "status": pa.array([status], group["rule_base"].type),
                "levels": pa.array([num_levels], pa.int32()),
            }
        )

    schema = "rule_base string, rule_count bigint, status string, levels int"
    return grouped_rules.applyInArrow(validate_group, schema)


@dataclass(frozen=True)
class LocalKnowledge:
    """Valid fuzzy sets and rule bases, plus the validation error for each rejected rule base."""

    sets: Sequence[FuzzySet]
    bases: Mapping[str, RuleBase]
    rejected: Mapping[str, RuleBaseError]

    @classmethod
    def from_tables(cls, fuzzy_sets: DataFrame, rules: DataFrame) -> LocalKnowledge:
        rows_by_base = defaultdict(list)
        for row in collect_model(rules.select(*_RULE_COLUMNS), "rules"):
            rows_by_base[row.rule_base].append(row)
        bases, rejected = {}, {}
        for name in sorted(rows_by_base):
            try:
                bases[name] = _build_rule_base(rows_by_base[name])
            except RuleBaseError as error:
                rejected[name] = error
        return cls(collect_valid_fuzzy_sets(fuzzy_sets), bases, rejected)

    @property
    def names(self) -> list[str]:
        """All fact names used in a premise or conclusion of a valid rule base."""
        return sorted({name for base in self.bases.values() for name in base.names})

    @property
    def final_conclusions(self) -> list[tuple[str, str]]:
        """All (rule base name, final conclusion) pairs."""
        bases = self.bases.items()
        return [
            (name, conclusion)
            for name, base in bases
            for conclusion in base.final_conclusions
        ]

    def score(
        self, inputs: DataFrame, *extra_fact_sets: Mapping[str, str]
    ) -> tuple[DataFrame, list[dict[str, Inference]]]:
        """Evaluate all rule bases in one pass, on normalized ``inputs`` alone and with each of ``extra_fact_sets``.

        Each set maps additional initial facts to nullable SQL expressions. Values with the same name are
        merged by taking the maximum. Returns the scored table and each evaluation's inferences by rule base name.
        """
        degrees = defaultdict(
            list, {name: [column] for name, column in INPUT_COLUMNS.items()}
        )
        for fuzzy_set in self.sets:
            degrees[fuzzy_set.name].append(
                fuzzy_set.degree(INPUT_COLUMNS[fuzzy_set.input_name])
            )
        fact_cols = {
            name: f"_fact{index}"
            for index, name in enumerate(self.names)
            if name in degrees
        }
        df = extend(
            inputs,
            **{column: fuzzy_or(*degrees[name]) for name, column in fact_cols.items()},
        )
        evaluations = []
        for extra_facts in ({}, *extra_fact_sets):
            facts = fact_cols | {
                name: fuzzy_or(fact_cols.get(name, "0D"), sql)
                for name, sql in extra_facts.items()
            }
            evaluations.append(
                {name: Inference(base, facts) for name, base in self.bases.items()}
            )
        inferences = (
            inference for evaluation in evaluations for inference in evaluation.values()
        )
        return forward_chain(df, *inferences), evaluations

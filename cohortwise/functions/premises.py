"""Rule premises, parsed from strings such as ``AND(a, NOT(b))`` or built from column functions."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.errors import RuleBaseError
from cohortwise.functions.fuzzy import fuzzy_and, fuzzy_not, fuzzy_or
from cohortwise.functions.numbers import clip_unit

# Spark resolves expressions recursively, so deeper nesting is split into separately computed subexpressions.
MAX_NESTING = 40

_CONNECTIVES = {"AND": fuzzy_and, "OR": fuzzy_or, "NOT": fuzzy_not}
_FACT_NAME = re.compile(r"[A-Za-z0-9_]++(?! *\()")
_INNERMOST_CALL = re.compile(r"(AND|OR|NOT(?=\(#[0-9]+\)))\((#[0-9]+(?:,#[0-9]+)*)\)")


@dataclass(frozen=True)
class Premise:
    """The facts that a rule references, and a function mapping their SQL expressions to a degree in [0, 1].

    A deeply nested premise has ``inner_parts``: SQL templates that must be evaluated first, in order.
    Each references the facts and earlier parts by index, and ``degree`` receives all of them.
    """

    names: tuple[str, ...]
    degree: Callable[[Sequence[str]], Column]
    inner_parts: tuple[str, ...] = ()


def written(premise: str) -> Premise:
    """Parse a premise of fact names nested in AND, OR and NOT. The facts must not be null."""
    names = tuple(dict.fromkeys(_FACT_NAME.findall(premise)))
    subexprs: dict[str, tuple[str, int]] = {}
    inner_parts: list[str] = []

    def add_placeholder(sql: str, depth: int = 0) -> str:
        if depth == MAX_NESTING:
            inner_parts.append(sql)
            sql = f"{{{len(names) + len(inner_parts) - 1}}}"
            depth = 0
        subexprs[placeholder := f"#{len(subexprs)}"] = (sql, depth)
        return placeholder

    def reduce_call(call: re.Match) -> str:
        operands, depths = zip(
            *(subexprs[placeholder] for placeholder in call[2].split(","))
        )
        return add_placeholder(_CONNECTIVES[call[1]](*operands), max(depths) + 1)

    # Replace names with placeholders, then calls, innermost first. A valid premise reduces to one placeholder.
    reduced = _FACT_NAME.sub(
        lambda match: add_placeholder(f"{{{names.index(match[0])}}}"), premise
    )
    reduced = "" if "#" in premise else reduced.replace(" ", "")
    while _INNERMOST_CALL.search(reduced):
        reduced = _INNERMOST_CALL.sub(reduce_call, reduced)
    if reduced not in subexprs:
        raise RuleBaseError("bad_rule", f"The premise {premise!r} is malformed.")
    template = clip_unit(subexprs[reduced][0])
    return Premise(
        names, lambda facts: F.expr(template.format(*facts)), tuple(inner_parts)
    )


def premise_from_function(function: Callable[..., Column], *names: str) -> Premise:
    """Build a premise from any function of the named facts, including a pandas UDF.

    The function receives one double column per name. If a fact is null, or the result is null or
    NaN, the degree is 0 and the rule does not fire.
    """

    def degree(facts: Sequence[str]) -> Column:
        all_not_null = " AND ".join(f"isnotnull({fact})" for fact in facts) or "true"
        value = F.when(
            F.expr(all_not_null),
            function(*(F.expr(f"double({fact})") for fact in facts)),
        )
        zero = F.lit(0.0)
        return F.least(F.greatest(F.nanvl(value, zero), zero), F.lit(1.0))

    return Premise(names, degree)

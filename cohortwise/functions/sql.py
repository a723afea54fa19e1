"""Helpers for building Spark SQL expressions as strings.

Rule bases and feature encodings expand to hundreds of operations. A SQL string reaches the JVM
in a single call, whereas the ``Column`` API makes several calls per operation.
"""

import math
import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _,;./()-]*")


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a double literal. A bare ``0.85`` would be parsed as a decimal and round differently."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return a string literal, hex-encoded if it has special characters so parser settings cannot affect it."""
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def string_array_literal(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def total(terms: Iterable[str]) -> str:
    return _join_balanced("+", list(terms) or ["0"])


def any_of(conditions: Iterable[str]) -> str:
    return _join_balanced("OR", list(conditions) or ["false"])


def _join_balanced(operator: str, terms: Sequence[str]) -> str:
    """Join ``terms`` with ``operator``, parenthesized as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_join_balanced(operator, terms[:middle])} {operator} {_join_balanced(operator, terms[middle:])})"


def count_true(conditions: Iterable[str]) -> str:
    return total(f"int({condition})" for condition in conditions)


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def extend(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def explode_rows(
    frame: DataFrame,
    id_columns: Sequence[str],
    rows: Iterable[Mapping[str, str]],
    schema_if_empty: str | None = None,
) -> DataFrame:
    """Expand each input row into one row per mapping in ``rows``. All mappings must have the same column names."""
    rows = list(rows)
    if not rows:
        element_type = StructType.fromDDL(schema_if_empty).simpleString()
        return frame.selectExpr(
            *id_columns, f"inline(CAST(NULL AS ARRAY<{element_type}>))"
        )
    # UNPIVOT compiles to plain projections, whereas generators such as ``stack`` box every value.
    aliased_rows = [
        {f"_{name}{i}": row[name] for name in rows[0]} for i, row in enumerate(rows)
    ]
    wide_df = frame.selectExpr(
        *id_columns,
        *(f"{sql} AS {name}" for row in aliased_rows for name, sql in row.items()),
    )
    column_groups = ", ".join(f"({', '.join(row)})" for row in aliased_rows)
    unpivot = (
        f"UNPIVOT INCLUDE NULLS (({', '.join(rows[0])}) FOR _row IN ({column_groups}))"
    )
    return frame.sparkSession.sql(
        f"SELECT * EXCEPT (_row) FROM {{wide}} {unpivot}", wide=wide_df
    )


def add_pushdown_barrier(frame: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the same rows, blocking predicate pushdown for downstream filters on ``columns``.

    Spark pushes a filter below a projection by inlining the expressions it references, once per
    reference, so the filter grows exponentially over a chain of projections. Pushdown stops at an
    unpivot, even a single-row one. Filters on other columns still reach the scan, and unused
    columns are still pruned.
    """
    other_columns = [identifier(name) for name in frame.columns if name not in columns]
    return (
        explode_rows(frame, other_columns, [{name: name for name in columns}])
        if columns
        else frame
    )

"""Exact column profiles, computed from value counts.

A single scan reduces a table to per-column value counts using map-side partial aggregation.
Every statistic, including quartiles, is derived from those counts, so input rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cohortwise.functions.numbers import to_finite_double
from cohortwise.functions.sql import (
    extend,
    identifier,
    aliased_columns,
    string_array_literal,
)
from cohortwise.operators.groups import OrderedGroups
from cohortwise.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TEXT_STATISTICS = ("distinct_values", "top", "freq")
NUMBER_STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")
STATISTICS = ("non_null", *TEXT_STATISTICS, *NUMBER_STATISTICS)

_IS_MISSING = "number IS NULL AND text IS NULL"

# Aggregates over value counts. Ties for the mode go to the lowest value in code point order.
TEXT_AGGREGATES = {
    "distinct_values": "count(text)",
    "top": "min_by(text, struct(-n, text)) FILTER (WHERE text IS NOT NULL)",
    "freq": "max(n) FILTER (WHERE text IS NOT NULL)",
}


@dataclass(frozen=True)
class ColumnLayout:
    """A table's ordered column names and their numeric subset. All other columns are treated as text."""

    columns: tuple[str, ...]
    numeric: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, without: Collection[str] = ()) -> ColumnLayout:
        excluded = {name.lower() for name in without}
        fields = [field for field in df.schema if field.name.lower() not in excluded]
        numeric_fields = [
            field for field in fields if isinstance(field.dataType, NumericType)
        ]
        return cls(
            tuple(field.name for field in fields),
            tuple(field.name for field in numeric_fields),
        )

    @property
    def text(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.numeric)

    def number_values(self, df: DataFrame) -> list[str]:
        """Build SQL expressions that cast the numeric columns of ``df`` to finite doubles."""
        types = {field.name.lower(): field.dataType for field in df.schema}
        return [
            to_finite_double(identifier(name), types[name.lower()])
            for name in self.numeric
        ]

    def text_values(self) -> list[str]:
        return [f"string({identifier(name)})" for name in self.text]

    def records(self, df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Pack the columns into ``numbers`` and ``texts`` arrays, alongside the ``passthrough`` columns."""
        return df.selectExpr(
            *passthrough,
            f"CAST(array({', '.join(self.number_values(df))}) AS ARRAY<DOUBLE>) AS numbers",
            f"CAST(array({', '.join(self.text_values())}) AS ARRAY<STRING>) AS texts",
        )

    @property
    def column_name(self) -> str:
        """The SQL expression for the source column name of a ``value_counts`` row."""
        names = string_array_literal((*self.numeric, *self.text))
        return f"get({names}, source + if(is_text, {len(self.numeric)}, 0))"


def value_counts(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count occurrences (``n``) of each ``number`` or ``text`` per group and column, including nulls.

    A column is identified by ``is_text`` and by ``source``, its index in the corresponding array.
    """

    def count_values(array_column: str, value_column: str) -> DataFrame:
        exploded = records.selectExpr(
            *keys, f"posexplode({array_column}) AS (source, {value_column})"
        )
        return exploded.groupBy(*keys, "source", value_column).agg(
            *aliased_columns(n="count(*)")
        )

    numeric_counts = extend(count_values("numbers", "number"), is_text="false")
    text_counts = extend(count_values("texts", "text"), is_text="true")
    return numeric_counts.unionByName(text_counts, allowMissingColumns=True)


def with_ranks(
    counts: OrderedGroups, value_column: str = "number", **totals: str
) -> OrderedGroups:
    """Add the rank columns for ``quantile_expr``, and any extra ``totals``, to counts ordered by ``value_column``."""
    weight = f"if({value_column} IS NULL, 0, n)"
    return counts.totals(number_count=f"sum({weight})", **totals).running(
        rank_after=weight
    )


def quantile_expr(q: float, value_column: str = "number") -> str:
    """Build a SQL aggregate over ``with_ranks`` rows for the exact, linearly interpolated quantile.

    Each value spans a range of ranks and is weighted by that range's overlap with the unit-length
    interval starting at the quantile's position. At most two values overlap this interval.
    """
    start = f"{q}D * (number_count - 1)"
    overlap = f"least(rank_after, {start} + 1) - greatest(rank_after - n, {start})"
    return f"sum({value_column} * greatest({overlap}, 0D))"


def _clamped_mean_expr(total: str, count: str) -> str:
    """Build a SQL expression for the mean, clamped to [``lowest``, ``highest``] so it is exact for constant columns."""
    return f"least(greatest(try_divide({total}, {count}), lowest), highest)"


def summarize(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS``, ``null_count`` and ``number_count`` per group from materialized value counts."""
    groups = OrderedGroups.of(counts, keys, ["number", "text"])
    ranked = with_ranks(
        groups,
        number_sum="sum(number * n)",
        lowest="min(number)",
        highest="max(number)",
    )
    ranked = ranked.extend(centre=_clamped_mean_expr("number_sum", "number_count"))
    sum_of_squares = "sum(n * (number - centre) * (number - centre))"
    statistics = aliased_columns(
        null_count=f"sum(if({_IS_MISSING}, n, 0))",
        non_null=f"sum(if({_IS_MISSING}, 0, n))",
        **TEXT_AGGREGATES,
        mean="max(centre)",
        std=f"sqrt(try_divide({sum_of_squares}, max(number_count) - 1))",
        min_value="min(number)",
        **{name: quantile_expr(q) for name, q in QUARTILES.items()},
        max_value="max(number)",
        number_count="max(number_count)",
    )
    return ranked.rows().groupBy(*keys).agg(*statistics)


def describe(
    df: DataFrame,
    layout: ColumnLayout,
    keys: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group and column, with the column's name, position, ``null_count`` and ``STATISTICS``.

    Pass precomputed ``value_counts`` as ``counts`` to avoid rescanning ``df``.
    """
    counts = value_counts(layout.records(df, keys), keys) if counts is None else counts
    if not keys:
        counts = counts.unionByName(
            _build_zero_counts(df, layout), allowMissingColumns=True
        )
    profile = extend(
        summarize(materialize(counts), [*keys, "is_text", "source"]),
        column_name=layout.column_name,
        column_no=f"int(array_position({string_array_literal(layout.columns)}, {layout.column_name}))",
        distinct_values="if(is_text, distinct_values, NULL)",
    )
    return profile.select(*keys, "column_name", "column_no", "null_count", *STATISTICS)


def _build_zero_counts(df: DataFrame, layout: ColumnLayout) -> DataFrame:
    """Build a zero-count row per column so that an empty table's columns still appear in its profile."""
    num_numeric = len(layout.numeric)
    return df.sparkSession.range(0, len(layout.columns), numPartitions=1).selectExpr(
        f"id >= {num_numeric} AS is_text",
        f"int(if(id >= {num_numeric}, id - {num_numeric}, id)) AS source",
        "0L AS n",
    )


def compute_profile_drift(
    cohort: DataFrame, intake: DataFrame, layout: ColumnLayout
) -> DataFrame:
    """Compute per-column drift of ``intake`` relative to the baseline ``cohort``.

    For numeric columns, ``shift`` is the change in mean in cohort standard deviations and ``unseen_share`` is
    the fraction of intake values outside the cohort's range. For text columns, they are the total variation
    distance and the fraction of intake values absent from the cohort.
    """
    column_keys = ["is_text", "source"]
    records = layout.records(cohort, ["false AS is_new"])
    records = records.union(layout.records(intake, ["true AS is_new"]))
    counts = value_counts(records, ["is_new"]).groupBy(*column_keys, "number", "text")
    counts = counts.agg(
        *aliased_columns(
            old_rows="sum(if(is_new, 0, n))", new_rows="sum(if(is_new, n, 0))"
        )
    )
    comparison = (
        OrderedGroups.of(materialize(counts), column_keys, ["number", "text"])
        .extend(
            old=f"if({_IS_MISSING}, 0, old_rows)", new=f"if({_IS_MISSING}, 0, new_rows)"
        )
        .totals(
            old_count="sum(old)",
            new_count="sum(new)",
            old_sum="sum(old * number)",
            lowest="min(if(old > 0, number, NULL))",
            highest="max(if(old > 0, number, NULL))",
        )
        .extend(
            old_share="try_divide(old, old_count)",
            new_share="try_divide(new, new_count)",
            gap=f"number - {_clamped_mean_expr('old_sum', 'old_count')}",
            unseen="if(is_text, old = 0, number NOT BETWEEN lowest AND highest)",
        )
    )
    baseline_std = "coalesce(nullif(sqrt(sum(old_share * gap * gap)), 0D), 1D)"
    drift_metrics = aliased_columns(
        column_name=layout.column_name,
        cohort_null_share="try_divide(sum(old_rows - old), sum(old_rows))",
        intake_null_share="try_divide(sum(new_rows - new), sum(new_rows))",
        shift=f"""if(is_text, sum(abs(new_share - old_share)) / 2,
                     sum(new_share * gap) / {baseline_std})""",
        unseen_share="if(sum(old) > 0, try_divide(sum(if(unseen, new, 0)), sum(new)), NULL)",
    )
    return (
        comparison.rows().groupBy(*column_keys).agg(*drift_metrics).drop(*column_keys)
    )

"""Skew-resistant windows and joins, for data where one key holds a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, NumericType

from cohortwise.functions.sql import extend, identifier, aliased_columns, total
from cohortwise.limits import BROADCAST_BYTES, GROUP_ROWS
from cohortwise.workspace import materialize

# The sample is capped at about MAX_SLICE_BOUNDARIES * SAMPLE_PER_SLICE rows regardless of table size.
# This bounds the slice boundaries and per-slice summaries, the only data that slicing broadcasts.
MAX_SLICE_BOUNDARIES = 16_384
SAMPLE_PER_SLICE = 32
# Approximate minimum number of slices for a group that is large enough to split.
MIN_SLICES = 8

# Target and maximum keys per 64-bit Bloom filter word. Above the maximum, the false positive rate is too high.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
_BLOOM_WORDS_PER_ROW = 64

_WHOLE_TABLE = "_whole_table"
_SLICE = "_slice"
_IS_CUT = "_is_cut"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group, with large groups split into slices.

    A slice is a contiguous range of one group's ordered rows. Windows run per slice and are combined
    with a summary of the preceding slices, so results are exact. The slice boundaries (``cuts``) affect
    only load balancing. If no group is large, ``cuts`` is None and the plan is a plain window or join.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, treating the whole table as one group if there are none.

        ``order`` holds SQL expressions that sort ascending, nulls first, and uniquely identify a row
        within its group. ``like`` is a proxy table with similar keys and order that is cheaper to sample.
        """
        like = df if like is None else like
        if not keys:
            # Always zero, but not a literal, which Spark would constant-fold into a join without a key.
            constant_key = {_WHOLE_TABLE: f"hash({order[0]}) & 0"}
            df = extend(df, **constant_key)
            like = extend(like, **constant_key)
            keys = [_WHOLE_TABLE]
        return cls(df, tuple(keys), tuple(order))._cut_like(like)

    def rows(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal helper columns."""
        return self.frame.drop(_WHOLE_TABLE, _SLICE, _IS_CUT)

    def extend(self, **expressions: str) -> OrderedGroups:
        return replace(self, frame=extend(self.frame, **expressions))

    def where(self, condition: str) -> OrderedGroups:
        return replace(self, frame=self.frame.where(condition))

    def computed_once(self) -> OrderedGroups:
        """Materialize expensive rows if any group is split, because each window then reads them twice."""
        return (
            self if self.cuts is None else replace(self, frame=materialize(self.frame))
        )

    def join(
        self, right: DataFrame, how: str = "left", null_safe: bool = False
    ) -> OrderedGroups:
        """Join ``right`` on the group keys, replicating its rows to every slice of a split group."""
        join_keys = list(self.keys)
        if self.cuts is not None:
            right = join_null_safe(right, F.broadcast(self.cuts), join_keys, "left")
            slice_ids_expr = "explode(sequence(0, coalesce(array_size(_cuts), 0)))"
            right = extend(right, **{_SLICE: slice_ids_expr}).drop("_cuts")
            join_keys.append(_SLICE)
        if null_safe:
            return replace(
                self, frame=join_null_safe(self.frame, right, join_keys, how)
            )
        return replace(self, frame=self.frame.join(right, join_keys, how))

    def totals(self, **aggregates: str) -> OrderedGroups:
        """Add group-level aggregates to each row."""
        if self.cuts is None:
            window = f"OVER (PARTITION BY {', '.join(self.keys)})"
            return self.extend(
                **{name: f"{sql} {window}" for name, sql in aggregates.items()}
            )
        return self.join(
            self.frame.groupBy(*self.keys).agg(*aliased_columns(**aggregates)),
            null_safe=True,
        )

    def running(self, **amounts: str) -> OrderedGroups:
        """Add the running sum of each non-null amount within the group, including the current row."""
        return self._scan(
            amounts,
            within=lambda amount: f"sum({amount})",
            summary=lambda amount: f"sum({amount})",
            merge="{own} + coalesce({carried}, 0)",
            last_row="CURRENT ROW",
        )

    def preceding(self, **values: str) -> OrderedGroups:
        """Add the previous non-null value of each expression within the group."""
        return self._nearest(values, "max_by", "ASC")

    def following(self, **values: str) -> OrderedGroups:
        """Add the next non-null value of each expression within the group."""
        return self._nearest(values, "min_by", "DESC")

    def _nearest(
        self, values: Mapping[str, str], agg_func: str, direction: str
    ) -> OrderedGroups:
        return self._scan(
            values,
            within=lambda value: f"last({value}, true)",
            summary=lambda value: f"{agg_func}({value}, if(isnull({value}), NULL, {self._position}))",
            merge="coalesce({own}, {carried})",
            last_row="1 PRECEDING",
            direction=direction,
        )

    def _scan(
        self,
        values: Mapping[str, str],
        within: Callable[[str], str],
        summary: Callable[[str], str],
        merge: str,
        last_row: str,
        direction: str = "ASC",
    ) -> OrderedGroups:
        def build_over_clause(
            partition_by: Sequence[str], order_by: Sequence[str], frame_end: str
        ) -> str:
            ordering = ", ".join(f"{term} {direction}" for term in order_by)
            window_frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
            return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {ordering} {window_frame})"

        partition_by = self.keys if self.cuts is None else (*self.keys, _SLICE, _IS_CUT)
        window = build_over_clause(partition_by, self.order, last_row)
        windowed = self.extend(
            **{name: f"{within(sql)} {window}" for name, sql in values.items()}
        )
        if self.cuts is None:
            return windowed

        carry_cols = {name: f"_carried_{name}" for name in values}
        prior_slices_window = build_over_clause(self.keys, [_SLICE], "1 PRECEDING")
        slices = self.frame.where(_IS_CUT).groupBy(*self.keys, _SLICE)
        slices = slices.agg(
            *aliased_columns(
                **{carry_cols[name]: summary(sql) for name, sql in values.items()}
            )
        )
        slices = extend(
            slices,
            **{
                name: f"{within(name)} {prior_slices_window}"
                for name in carry_cols.values()
            },
        )
        joined = join_null_safe(
            windowed.frame, F.broadcast(slices), [*self.keys, _SLICE], "left"
        )
        merge_exprs = {
            name: merge.format(own=name, carried=carry_cols[name]) for name in values
        }
        return replace(
            self, frame=extend(joined, **merge_exprs).drop(*carry_cols.values())
        )

    @property
    def _position(self) -> str:
        fields = ", ".join(
            f"'_{index}', {term}" for index, term in enumerate(self.order)
        )
        return f"named_struct({fields})"

    def _cut_like(self, like: DataFrame) -> OrderedGroups:
        spark = like.sparkSession
        row_count = like.count()
        max_group_rows = GROUP_ROWS.get(spark)
        if row_count <= max_group_rows:
            return self
        rows_per_slice = math.ceil(
            max(max_group_rows / MIN_SLICES, row_count / MAX_SLICE_BOUNDARIES)
        )
        stride = min(SAMPLE_PER_SLICE, rows_per_slice)
        sample = like.selectExpr(*self.keys, f"{self._position} AS _cut").sample(
            stride / rows_per_slice, seed=0
        )
        row_number_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _cut)"
        )
        boundaries = extend(sample, _place=row_number_expr).where(
            f"_place % {stride} = 0"
        )
        boundaries = boundaries.groupBy(*self.keys).agg(
            *aliased_columns(_cuts="sort_array(collect_set(_cut))")
        )
        boundaries = boundaries.where(
            f"size(_cuts) >= {max_group_rows // rows_per_slice}"
        )
        # Collect once so that all tasks, including retries, see the same boundaries.
        collected = boundaries.toArrow()
        if collected.num_rows == 0:
            return self

        fixed_boundaries = spark.createDataFrame(collected, boundaries.schema)
        df = join_null_safe(
            self.frame, F.broadcast(fixed_boundaries), self.keys, "left"
        )
        df = extend(df, **{_SLICE: "0", _IS_CUT: "isnotnull(_cuts)"})
        # Binary search for the number of boundaries at or before the row, one bit per projection.
        for bit in reversed(range(max(map(len, collected["_cuts"])).bit_length())):
            boundary_reached = (
                f"get(_cuts, {_SLICE} + {2**bit - 1}) <= {self._position}"
            )
            df = extend(
                df, **{_SLICE: f"{_SLICE} + if({boundary_reached}, {2**bit}, 0)"}
            )
        return replace(self, frame=df.drop("_cuts"), cuts=fixed_boundaries)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join two large tables, salting the hot keys of ``left`` by ``row_id``."""
    return OrderedGroups.of(left, keys, [row_id], like).join(right, how).rows()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table that is usually small, using null-safe equality.

    ``lookup_df`` is scanned first to estimate its size, so it should be materialized or cheap to compute.
    It is broadcast if small enough, and otherwise shuffled, with the hot keys of ``df`` salted by ``row_id``.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return (
        OrderedGroups.of(df, keys, [row_id], like)
        .join(lookup_df, how, null_safe=True)
        .rows()
    )


def build_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-filter for large tables that will be joined with ``batch`` on ``key``.

    If the batch's keys fit in a broadcast, non-matching rows are dropped during the scan, so the shuffle
    scales with the batch size. Larger key sets are broadcast as a Bloom filter, which allows some
    false positives. If the Bloom filter would also be too large, no rows are filtered out.
    """
    keys_df = batch.select(key)
    if fits_broadcast(keys_df):
        return lambda df: df.join(F.broadcast(keys_df), key, "left_semi")
    num_keys = keys_df.selectExpr(f"approx_count_distinct({key})").first()[0]
    num_words = min(
        num_keys // _KEYS_PER_WORD + _BLOOM_WORDS_PER_ROW,
        BROADCAST_BYTES.get(batch.sparkSession) // 8,
    )
    if num_words < max(_BLOOM_WORDS_PER_ROW, num_keys / _MOST_KEYS_PER_WORD):
        return lambda df: df
    return _build_bloom_filter(keys_df, key, num_words // _BLOOM_WORDS_PER_ROW)


def _build_bloom_filter(
    keys_df: DataFrame, key: str, num_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter stored as ``num_rows`` rows of words. Each key sets four bits of one word."""

    def get_hash_input_type(df: DataFrame) -> DataType:
        key_type = df.select(key).schema[0].dataType
        return LongType() if isinstance(key_type, IntegralType) else key_type

    hash_expr = (
        f"xxhash64(CAST({key} AS {get_hash_input_type(keys_df).simpleString()}))"
    )
    position_exprs = {
        "_row": f"shiftrightunsigned({hash_expr}, 32) % {num_rows}",
        "_word": f"int(shiftrightunsigned({hash_expr}, 24) % {_BLOOM_WORDS_PER_ROW})",
        "_bits": " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * bit}) & 63))"
            for bit in range(4)
        ),
    }
    words = (
        keys_df.select(*aliased_columns(**position_exprs))
        .groupBy("_row", "_word")
        .agg(*aliased_columns(_bits="bit_or(_bits)"))
    )
    words = words.groupBy("_row").agg(
        *aliased_columns(_set="map_from_entries(collect_list(struct(_word, _bits)))")
    )
    dense_words_expr = f"transform(sequence(0, {_BLOOM_WORDS_PER_ROW - 1}), word -> coalesce(_set[word], 0L))"
    words = materialize(
        words.select(*aliased_columns(_filter_row="_row", _words=dense_words_expr))
    )
    may_match = F.expr("_row = _filter_row AND (_words[_word] & _bits) = _bits")

    def apply_filter(df: DataFrame) -> DataFrame:
        # Keys of different types can compare equal but hash differently.
        if get_hash_input_type(df) != get_hash_input_type(keys_df):
            return df
        return (
            extend(df, **position_exprs)
            .join(F.broadcast(words), may_match, "left_semi")
            .drop(*position_exprs)
        )

    return apply_filter


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within ``BROADCAST_BYTES``."""
    length_exprs = [
        f"coalesce(octet_length(string({identifier(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = total([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
        0
    ] <= BROADCAST_BYTES.get(df.sparkSession)

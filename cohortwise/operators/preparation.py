"""Preprocess mixed-type records for clustering: impute, standardize and one-hot encode."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from cohortwise.functions.encoding import (
    ENCODED_FEATURE_SCHEMA,
    EncodedFeature,
    fit_feature_encoding,
)
from cohortwise.functions.sql import (
    count_true,
    double,
    extend,
    explode_rows,
    identifier,
    aliased_columns,
    text,
    string_array_literal,
)
from cohortwise.limits import collect_if_small
from cohortwise.operators.groups import OrderedGroups, lookup_join
from cohortwise.operators.profile import ColumnLayout, summarize, value_counts
from cohortwise.workspace import create_local_df, materialize

# The final grade is an outcome variable, so it is used to profile segments but excluded from clustering.
NOT_FEATURES = ("student_id", "g3")
# Maximum number of categories per column to inline in the query plan as a lookup.
INLINE_CATEGORIES = 128
# Up to this many columns per group are unrolled for code generation; more use an interpreted higher-order function.
WRITTEN_COLUMNS = 40
# Sentinel feature index for a category that was not seen during fitting.
UNSEEN = -1


def get_feature_layout(students: DataFrame) -> ColumnLayout:
    return ColumnLayout.of(students, without=NOT_FEATURES)


def _standardize_expr(value: str, mean: str, deviation: str) -> str:
    # Halve before subtracting to avoid overflow on very large values; other results are unaffected.
    return f"({value} / 2 - {mean} / 2) / coalesce(nullif({deviation}, 0D), 1D) * 2"


def _fit_column_parameters(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute imputation values, scaling parameters and cardinality per group and column, skipping all-null columns."""
    column_keys = [*keys, "is_text", "source"]
    # Dividing by a power of two is lossless and prevents overflow when squaring very large values.
    unit_expr = "pow(2D, greatest(floor(log2(max(abs(number)))) - 1, -1000))"
    units = materialize(
        counts.groupBy(*column_keys).agg(*aliased_columns(unit=unit_expr))
    )
    rescaled = extend(
        lookup_join(counts, units, column_keys, "hash(number, text)"),
        number="number / unit",
    )
    profile = summarize(rescaled, [*column_keys, "unit"]).where("non_null > 0")

    # Imputation adds null_count copies of the median to values with a known mean and standard deviation.
    null_fraction = "null_count / (non_null + null_count)"
    within_variance = (
        "coalesce(std * std, 0) * (non_null - 1) / (non_null + null_count)"
    )
    between_variance = (
        f"(p50 - mean) * (p50 - mean) * {null_fraction} * (1 - {null_fraction})"
    )
    scaling_params = aliased_columns(
        fill_number="p50 * unit",
        mean=f"(mean + (p50 - mean) * {null_fraction}) * unit",
        deviation=f"sqrt({within_variance} + {between_variance}) * unit",
    )
    return profile.select(*column_keys, *scaling_params, "top", "distinct_values")


def fit_positions_distributed(counts: DataFrame) -> DataFrame:
    """Distributed version of ``fit_feature_encoding`` for value counts too large to collect to the driver."""
    counts = materialize(counts)
    column_keys = ["is_text", "source"]
    column_params = materialize(_fit_column_parameters(counts, []))
    categories = (
        OrderedGroups.of(counts.where("text IS NOT NULL"), column_keys, ["text"])
        .join(column_params.select(*column_keys, "top"))
        .rows()
        .select(
            *column_keys,
            *aliased_columns(category="text", is_fill="text = top", category_count="n"),
        )
    )
    features = column_params.where("NOT is_text").unionByName(
        categories, allowMissingColumns=True
    )
    indexed = OrderedGroups.of(features, [], [*column_keys, "category"]).running(no="1")
    return extend(indexed.rows(), feature_no="int(no - 1)").select(
        *EncodedFeature._fields
    )


def prepare_groups(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Impute ``numbers`` and ``texts`` and standardize ``numbers`` using per-``cohort`` statistics.

    Returns the records with their cohort's ``size`` and ``width``, a table of those dimensions per cohort, and a
    table with one (cohort, is_text, source, category) row per feature.
    """
    counts = materialize(value_counts(records, ["cohort"]))
    features = counts.where("NOT is_text OR text IS NOT NULL").withColumnRenamed(
        "text", "category"
    )
    features = features.select("cohort", "is_text", "source", "category").distinct()
    params_by_cohort = _fit_column_parameters(counts, ["cohort"]).groupBy("cohort")
    scale_entry = "struct(source, struct(fill_number, mean, deviation))"
    param_aggs = aliased_columns(
        width="sum(if(is_text, distinct_values, 1))",
        scales=f"map_from_entries(collect_list({scale_entry}) FILTER (WHERE NOT is_text))",
        fills="map_from_entries(collect_list(struct(source, top)) FILTER (WHERE is_text))",
    )
    shape_aggs = aliased_columns(
        size="count(*)",
        number_count="max(size(numbers))",
        text_count="max(size(texts))",
    )
    cohort_params = extend(
        records.groupBy("cohort")
        .agg(*shape_aggs)
        .join(params_by_cohort.agg(*param_aggs), "cohort", "left"),
        width="coalesce(width, 0)",
        scales="transform(array_repeat(0, number_count), (unused, source) -> scales[source])",
        fills="transform(array_repeat(0, text_count), (unused, source) -> fills[source])",
    )
    cohort_params = materialize(cohort_params.drop("number_count", "text_count"))
    max_numeric_columns, max_text_columns = cohort_params.selectExpr(
        "nvl(max(size(scales)), 0)", "nvl(max(size(fills)), 0)"
    ).first()
    prepared = extend(
        lookup_join(records, cohort_params, ["cohort"], "key", "inner"),
        numbers=_zip_arrays_expr(
            "numbers", "scales", max_numeric_columns, _impute_and_scale_expr
        ),
        texts=_zip_arrays_expr(
            "texts", "fills", max_text_columns, "coalesce({}, {})".format
        ),
    )
    return (
        prepared.drop("scales", "fills"),
        cohort_params.select("cohort", "size", "width"),
        features,
    )


def _impute_and_scale_expr(number: str, scale: str) -> str:
    imputed = f"coalesce({number}, {scale}.fill_number)"
    return f"coalesce({_standardize_expr(imputed, f'{scale}.mean', f'{scale}.deviation')}, 0D)"


def _zip_arrays_expr(
    values: str, fitted: str, max_length: int, combine: Callable[[str, str], str]
) -> str:
    """Build a SQL expression that combines two arrays element-wise. ``fitted`` must be at least as long as ``values``."""
    if not 0 < max_length <= WRITTEN_COLUMNS:
        return (
            f"zip_with({values}, {fitted}, (value, fit) -> {combine('value', 'fit')})"
        )
    elements = (
        combine(f"get({values}, {index})", f"get({fitted}, {index})")
        for index in range(max_length)
    )
    return f"slice(array({', '.join(elements)}), 1, size({fitted}))"


@dataclass(frozen=True)
class Preparation:
    """A cohort's fitted preprocessing model, applied with native Spark SQL expressions.

    ``positions`` is the full model: one row per feature index, labelled by ``column_name``. Only its
    ``numeric`` rows and each text column's most frequent ``categories`` are kept on the driver; the rest
    are looked up with a join, so columns may have any cardinality.
    """

    positions: DataFrame
    numeric: dict[str, Row]
    categories: dict[str, list[Row]]

    @classmethod
    def fit(
        cls, students: DataFrame, layout: ColumnLayout | None = None
    ) -> Preparation:
        layout = layout or get_feature_layout(students)
        return cls._from_counts(value_counts(layout.records(students)), layout)

    @classmethod
    def from_profile_counts(
        cls, counts: DataFrame, layout: ColumnLayout
    ) -> Preparation:
        """Fit from the ``value_counts`` of a ``layout``, ignoring any non-feature columns."""
        is_feature = f"NOT array_contains({string_array_literal(NOT_FEATURES)}, lower({layout.column_name}))"
        return cls._from_counts(counts.where(is_feature), layout)

    @classmethod
    def _from_counts(cls, counts: DataFrame, layout: ColumnLayout) -> Preparation:
        if (rows := collect_if_small(counts)) is None:
            positions = materialize(fit_positions_distributed(counts))
        else:
            positions = create_local_df(
                counts.sparkSession, fit_feature_encoding(rows), ENCODED_FEATURE_SCHEMA
            )
        param_columns = EncodedFeature._fields[
            EncodedFeature._fields.index("fill_number") :
        ]
        name_expr = f"{layout.column_name} AS column_name"
        return cls.from_positions(
            positions.selectExpr("feature_no", name_expr, *param_columns)
        )

    @classmethod
    def from_positions(cls, positions: DataFrame) -> Preparation:
        # Keep one category beyond the inline limit to detect high-cardinality columns.
        max_categories = INLINE_CATEGORIES + 1
        if (rows := collect_if_small(positions)) is None:
            ranked = OrderedGroups.of(
                positions, ["column_name"], ["-category_count", "feature_no"]
            )
            rows = (
                ranked.running(place="1")
                .rows()
                .where(f"place <= {max_categories}")
                .collect()
            )
        numeric, categories = {}, defaultdict(list)
        for row in sorted(rows, key=lambda row: row.feature_no):
            if row.category is None:
                numeric[row.column_name] = row
            else:
                categories[row.column_name].append(row)
        top_categories = {
            name: sorted(rows, key=lambda row: -row.category_count)[:max_categories]
            for name, rows in categories.items()
        }
        return cls(positions, numeric, top_categories)

    @property
    def layout(self) -> ColumnLayout:
        """The columns that had at least one non-null value during fitting."""
        return ColumnLayout((*self.numeric, *self.categories), tuple(self.numeric))

    @property
    def slots(self) -> dict[str, str]:
        """The name of the feature index column that ``encode`` adds for each text column."""
        return {name: f"_slot{index}" for index, name in enumerate(self.categories)}

    def is_wide(self, name: str) -> bool:
        """Return whether a text column has too many categories to inline."""
        return len(self.categories[name]) > INLINE_CATEGORIES

    def impute(self, frame: DataFrame) -> DataFrame:
        """Impute missing values with the median (numeric) or mode (text), and count them in ``filled_count``."""
        values = [*self.layout.number_values(frame), *self.layout.text_values()]
        null_count = count_true(f"isnull({value})" for value in values)
        return extend(frame, **{"filled_count": null_count} | self._filled(frame))

    def _filled(self, frame: DataFrame) -> dict[str, str]:
        layout = self.layout
        values = [*layout.number_values(frame), *layout.text_values()]
        fill_values = [double(row.fill_number) for row in self.numeric.values()]
        fill_values += [text(rows[0].category) for rows in self.categories.values()]
        return {
            name: f"coalesce({value}, {fill_value})"
            for name, value, fill_value in zip(layout.columns, values, fill_values)
        }

    def scaled(self, name: str, value: str | None = None) -> str:
        """Build a SQL expression that standardizes an imputed numeric column, or ``value`` with that column's statistics."""
        row = self.numeric[name]
        return _standardize_expr(
            value or identifier(name), double(row.mean), double(row.deviation)
        )

    def encode(self, frame: DataFrame, row_id: str) -> DataFrame:
        """Impute missing values and add each category's feature index, or UNSEEN, in the ``slots`` columns."""
        return self.impute(self._with_slots(frame, row_id))

    def _with_slots(self, frame: DataFrame, row_id: str) -> DataFrame:
        imputed, inline_lookups = self._filled(frame), {}
        for name, index_column in self.slots.items():
            if not self.is_wide(name):
                entries = ", ".join(
                    f"{text(row.category)}, {row.feature_no}"
                    for row in self.categories[name]
                )
                inline_lookups[index_column] = (
                    f"coalesce(map({entries})[{imputed[name]}], {UNSEEN})"
                )
        indexed = extend(frame, **inline_lookups)
        for name in filter(self.is_wide, self.categories):
            vocabulary = self.positions.where(f"column_name = {text(name)}")
            vocabulary = vocabulary.selectExpr(
                "category AS _category", "feature_no AS _found"
            )
            # Any category may be a skewed join key in this DataFrame, even if it was rare or unseen during fitting.
            keyed, skew_reference = (
                extend(df, _category=imputed[name]) for df in (indexed, frame)
            )
            joined = lookup_join(
                keyed, vocabulary, ["_category"], row_id, like=skew_reference
            )
            indexed = extend(
                joined, **{self.slots[name]: f"coalesce(_found, {UNSEEN})"}
            ).drop("_category", "_found")
        return indexed

    def vectors(
        self,
        frame: DataFrame,
        row_id: str,
        passthrough: Sequence[str] = (),
        outsiders: bool = False,
    ) -> DataFrame:
        """Select ``row_id``, the ``passthrough`` columns, the standardized ``numbers`` and the imputed ``texts``.

        Set ``outsiders`` for rows outside the training data, so that their unseen categories become null.
        """
        imputed = self._filled(frame)
        numeric_exprs = [self.scaled(name, imputed[name]) for name in self.numeric]
        text_exprs = [imputed[name] for name in self.categories]
        if outsiders:
            frame = self._with_slots(frame, row_id)
            text_exprs = [
                f"if({index_column} = {UNSEEN}, NULL, {imputed[name]})"
                for name, index_column in self.slots.items()
            ]
        return frame.selectExpr(
            row_id,
            *passthrough,
            f"CAST(array({', '.join(numeric_exprs)}) AS ARRAY<DOUBLE>) AS numbers",
            f"CAST(array({', '.join(text_exprs)}) AS ARRAY<STRING>) AS texts",
        )

    def value_at(self, feature_no: int) -> str:
        """Build a SQL expression for one feature of ``vectors``, or 0 if the feature index does not exist."""
        if feature_no < len(self.numeric):
            return f"numbers[{feature_no}]"
        if (
            feature := self.positions.where(f"feature_no = {feature_no}").first()
        ) is None:
            return "0D"
        return f"double(texts[{list(self.categories).index(feature.column_name)}] <=> {text(feature.category)})"

    def cells(self, encoded: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        """Return the sparse matrix in long format, one row per record and column. Unseen categories have value 0."""
        numeric_cells = [
            (name, str(row.feature_no), self.scaled(name))
            for name, row in self.numeric.items()
        ]
        text_cells = [
            (
                name,
                f"if({index_column} = {UNSEEN}, NULL, {index_column})",
                f"double({index_column} != {UNSEEN})",
            )
            for name, index_column in self.slots.items()
        ]
        rows = [
            {
                "column_name": text(name),
                "feature_no": feature_index,
                "feature_value": value,
            }
            for name, feature_index, value in numeric_cells + text_cells
        ]
        schema = "column_name string, feature_no int, feature_value double"
        return explode_rows(encoded, passthrough, rows, schema_if_empty=schema)

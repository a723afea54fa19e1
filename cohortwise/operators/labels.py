"""Nearest-centroid assignment and per-cluster sums of prepared vectors, using native Spark expressions.

Centroids are rows of (cohort, cluster, source, category, value), where a null category marks a numeric feature.
"""

from pyspark.sql import DataFrame

from cohortwise.functions.sql import (
    count_true,
    double,
    extend,
    case_when,
    aliased_columns,
    total,
)
from cohortwise.functions.vectors import ROUNDING_TOLERANCE
from cohortwise.operators.groups import lookup_join
from cohortwise.operators.preparation import INLINE_CATEGORIES
from cohortwise.workspace import materialize

CELL_KEY = ["cohort", "cluster", "source", "category"]
# Maximum (column, cluster) terms to unroll for codegen. Above this a loop is used, which Spark interprets.
WRITTEN_TERMS = 512

_COLUMN = ["cohort", "is_text", "source"]
_LOOPED_NORM = "aggregate(numbers, double(size(array_compact(texts))), (sum, number) -> sum + number * number)"


def assign_nearest_centres(
    vectors: DataFrame, centres: DataFrame, max_clusters: int
) -> DataFrame:
    """Add each vector's ``cluster`` and ``squared_distance``, resolving ties to the first centroid.

    Each cohort's centroids are joined as a single record, so the vectors need not be shuffled. Only
    high-cardinality text columns need a separate lookup join. Rows of a cohort without centroids are dropped.
    """

    def build_cluster_array(template: str) -> str:
        return f"array({', '.join(template.format(cluster) for cluster in range(max_clusters))})"

    features = centres.groupBy("cohort", "source", "category")
    features = features.agg(
        *aliased_columns(
            means=build_cluster_array("sum(value) FILTER (WHERE cluster = {0})")
        )
    )
    features = inline_features = materialize(
        extend(features, is_text="isnotnull(category)")
    )
    cardinalities = features.groupBy(*_COLUMN).count()
    is_high_cardinality = f"count > {INLINE_CATEGORIES}"
    column_count_exprs = [
        f"nvl(max(source + 1) FILTER (WHERE {condition}), 0)"
        for condition in ("NOT is_text", "is_text")
    ]
    num_numeric, num_text, has_high_cardinality = cardinalities.selectExpr(
        *column_count_exprs, f"bool_or({is_high_cardinality})"
    ).first()
    # A centroid missing from a cohort has a null norm, so every distance to it is also null.
    models = features.groupBy("cohort").agg(
        *aliased_columns(norms=build_cluster_array("sum(means[{0}] * means[{0}])"))
    )
    if has_high_cardinality:
        inline_features = lookup_join(
            features,
            materialize(cardinalities.where(is_high_cardinality).drop("count")),
            _COLUMN,
            "category",
            "left_anti",
        )
    means_by_category = _map_agg_expr(
        "coalesce(category, '')", build_cluster_array("coalesce(means[{0}], 0D)")
    )
    column_means = inline_features.groupBy(*_COLUMN).agg(
        *aliased_columns(means=means_by_category)
    )
    map_aggs = aliased_columns(
        by_number=_map_agg_expr("source", "means['']", "NOT is_text"),
        by_text=_map_agg_expr("source", "means", "is_text"),
    )
    models = materialize(
        models.join(column_means.groupBy("cohort").agg(*map_aggs), "cohort")
    )

    df = lookup_join(vectors, models, ["cohort"], "key", "inner")
    zeros = lookup_products = f"array_repeat(0D, {max_clusters})"
    if has_high_cardinality:
        df = extend(
            df,
            joined="transform(texts, (text, source) -> if(by_text[source] IS NULL, text, NULL))",
        )
        lookup_keys = (
            df.select("cohort", "joined")
            .distinct()
            .selectExpr("*", "posexplode(joined) AS (source, category)")
        )
        lookup_keys = materialize(lookup_keys.where("category IS NOT NULL"))
        matched = lookup_join(
            lookup_keys,
            features,
            ["cohort", "source", "category"],
            "hash(joined)",
            "inner",
        )
        matched = matched.groupBy("cohort", "joined").agg(
            *aliased_columns(
                fetched=build_cluster_array("coalesce(sum(means[{0}]), 0D)")
            )
        )
        df = lookup_join(df, materialize(matched), ["cohort", "joined"], "key")
        lookup_products = f"coalesce(fetched, {zeros})"

    if (num_numeric + num_text) * max_clusters <= WRITTEN_TERMS:
        df = _with_unrolled_dot_products(
            df, lookup_products, num_numeric, num_text, max_clusters
        )
    else:
        df = _with_looped_dot_products(df, lookup_products)
    tolerance = f"{double(ROUNDING_TOLERANCE)} * (1 + norm)"
    df = extend(
        df, distances=build_cluster_array("norm + norms[{0}] - 2 * products[{0}]")
    )
    df = extend(
        extend(df, _least="array_min(distances)"),
        cluster=case_when(
            (f"distances[{cluster}] <= _least + {tolerance}", str(cluster))
            for cluster in range(max_clusters)
        ),
        squared_distance=f"if(_least < {tolerance}, 0D, _least)",
    )
    temp_cols = [
        "norms",
        "by_number",
        "by_text",
        "joined",
        "fetched",
        "products",
        "norm",
        "distances",
        "_least",
    ]
    return df.drop(*temp_cols)


def _with_unrolled_dot_products(
    df: DataFrame, fetched: str, numbers: int, texts: int, clusters: int
) -> DataFrame:
    """Add each vector's squared ``norm`` and centroid dot ``products``, including the partial sums in ``fetched``."""
    means = {f"_number{source}": f"by_number[{source}]" for source in range(numbers)}
    means |= {
        f"_text{source}": f"by_text[{source}][get(texts, {source})]"
        for source in range(texts)
    }
    means = {
        name: f"coalesce({lookup_expr}, array_repeat(0D, {clusters}))"
        for name, lookup_expr in means.items()
    }
    values = {
        f"_value{source}": f"coalesce(get(numbers, {source}), 0D)"
        for source in range(numbers)
    }
    terms = (
        [f"{value} * {mean}" for value, mean in zip(values, means)]
        + [*means][numbers:]
        + [fetched]
    )
    products = ", ".join(
        total(f"{term}[{cluster}]" for term in terms) for cluster in range(clusters)
    )
    projected = df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in (means | values).items())
    )
    non_null_text_count = count_true(
        f"isnotnull(get(texts, {source}))" for source in range(texts)
    )
    norm = total(
        [f"double({non_null_text_count})", *(f"{value} * {value}" for value in values)]
    )
    # A vector may have trailing columns in which every centroid is 0. They still count towards its norm.
    norm = f"if(size(numbers) <= {numbers} AND size(texts) <= {texts}, {norm}, {_LOOPED_NORM})"
    return extend(projected, norm=norm, products=f"array({products})").drop(
        *means, *values
    )


def _with_looped_dot_products(df: DataFrame, fetched: str) -> DataFrame:
    """Add ``norm`` and ``products`` with higher-order functions, so expression size is independent of column count."""
    numeric_terms = "transform(numbers, (number, source) -> transform(by_number[source], mean -> mean * number))"
    text_terms = "transform(texts, (text, source) -> by_text[source][text])"
    merge_func = "(sums, term) -> if(term IS NULL, sums, zip_with(sums, term, (sum, more) -> sum + more))"
    return extend(
        df,
        norm=_LOOPED_NORM,
        products=f"aggregate(concat({numeric_terms}, {text_terms}), {fetched}, {merge_func})",
    )


def _map_agg_expr(key: str, value: str, condition: str = "true") -> str:
    return f"map_from_entries(collect_list(struct({key}, {value})) FILTER (WHERE {condition}))"


def sum_vectors_by_cluster(labelled: DataFrame) -> DataFrame:
    """Sum the vectors in each ``cluster``, returning rows in the centroid schema."""
    numeric_cells = "transform(numbers, (value, source) -> struct(source, string(NULL) AS category, value))"
    text_cells = (
        "transform(texts, (category, source) -> struct(source, category, 1D AS value))"
    )
    sentinel = "array(struct(-1 AS source, string(NULL) AS category, 0D AS value))"
    cells = f"inline(concat({sentinel}, {numeric_cells}, filter({text_cells}, cell -> cell.category IS NOT NULL)))"
    return (
        labelled.selectExpr("cohort", "cluster", cells)
        .groupBy(*CELL_KEY)
        .agg(*aliased_columns(value="sum(value)"))
    )

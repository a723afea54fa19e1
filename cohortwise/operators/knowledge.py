"""Validation of staff-reported facts and their propagation through the concept hierarchy."""

from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql import extend, aliased_columns
from cohortwise.limits import SUMMARY_ROWS, collect_if_small
from cohortwise.operators.groups import lookup_join
from cohortwise.workspace import create_local_df, materialize

# A valid fact has a student, a concept and a degree between 0 and 1.
VALID_FACT_CONDITION = (
    "student_id IS NOT NULL AND concept IS NOT NULL AND degree BETWEEN 0 AND 1"
)

_ANCESTRY_SCHEMA = "concept string, ancestor string, distance int"


def get_distinct_valid_facts(facts: DataFrame) -> DataFrame:
    """Return the valid facts, deduplicating any that were delivered more than once."""
    return (
        facts.where(VALID_FACT_CONDITION)
        .select("fact_id", "student_id", "concept", "degree")
        .distinct()
    )


def propagate_facts_to_ancestors(facts: DataFrame, concepts: DataFrame) -> DataFrame:
    """Roll up facts per student and concept into max degree, fact counts, degree sum and min distance.

    A fact counts once for its own concept, even if missing from ``concepts``, and once for each ancestor.
    """
    propagated = extend(
        _with_ancestors(facts, concepts),
        concept="coalesce(ancestor, concept)",
        distance="coalesce(distance, 0)",
    )
    return propagated.groupBy("student_id", "concept").agg(
        *aliased_columns(
            degree="max(degree)",
            fact_count="count(*)",
            distance="min(distance)",
            direct_count="count_if(distance = 0)",
            degree_sum="sum(degree)",
        )
    )


def _with_ancestors(facts: DataFrame, concepts: DataFrame) -> DataFrame:
    spark = concepts.sparkSession
    edges = collect_if_small(concepts.select("concept", "parent"))
    if edges is not None:
        max_rows = SUMMARY_ROWS.get(spark)
        pairs = list(islice(_iter_ancestors(dict(edges)), max_rows + 1))
        if len(pairs) <= max_rows:
            return facts.join(
                F.broadcast(create_local_df(spark, pairs, _ANCESTRY_SCHEMA)),
                "concept",
                "left",
            )
    return lookup_join(facts, build_ancestor_closure(concepts), ["concept"], "fact_id")


def _iter_ancestors(
    parents: Mapping[str, str | None],
) -> Iterator[tuple[str, str, int]]:
    for concept in parents:
        visited, ancestor = set(), concept
        while ancestor is not None and ancestor not in visited:
            yield concept, ancestor, len(visited)
            visited.add(ancestor)
            ancestor = parents.get(ancestor)


def build_ancestor_closure(concepts: DataFrame) -> DataFrame:
    """Build the transitive closure: each concept paired with itself and its ancestors at the shortest distance.

    Used for hierarchies too large to traverse on the driver. Each iteration extends from the farthest known
    ancestor, doubling the depth covered. Cycles terminate because a shorter path is already known.
    """
    pairs = concepts.selectExpr(
        "concept", "posexplode(array(concept, parent)) AS (distance, ancestor)"
    )
    pairs = pairs.where("ancestor IS NOT NULL")
    depth = 1
    while True:
        closure = pairs.groupBy("concept", "ancestor").agg(
            *aliased_columns(distance="min(distance)")
        )
        closure = materialize(closure)
        frontier = closure.where(f"distance = {depth}").selectExpr(
            "concept", "ancestor AS via"
        )
        if frontier.isEmpty():
            return closure
        path_extensions = closure.selectExpr(
            "concept AS via", "ancestor", f"distance + {depth} AS distance"
        )
        new_pairs = lookup_join(
            frontier, path_extensions, ["via"], "concept", "inner"
        ).drop("via")
        pairs = closure.unionByName(new_pairs)
        depth = 2 * depth

"""Jobs that aggregate staff-recorded facts and propagate them up the concept hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.fuzzy import fuzzy_not, union_aggregate
from cohortwise.functions.sql import extend, aliased_columns
from cohortwise.operators.groups import lookup_join
from cohortwise.operators.knowledge import (
    VALID_FACT_CONDITION,
    propagate_facts_to_ancestors,
    get_distinct_valid_facts,
)
from cohortwise.plans.inputs import load_advised_cohort
from cohortwise.sources.tables import read_table


def fuzzy_connectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts per student and concept using fuzzy AND, OR and NOT."""
    facts = get_distinct_valid_facts(read_table(spark, data_dir, "student_facts"))
    return facts.groupBy("student_id", "concept").agg(
        *aliased_columns(
            fact_count="count(*)",
            and_degree="min(degree)",
            or_degree="max(degree)",
            not_degree=fuzzy_not("max(degree)"),
        )
    )


def evidence_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each student's concept degrees using the maximum and the probabilistic union."""
    # Duplicates do not affect the maximum, so there is no need to deduplicate first.
    facts = read_table(spark, data_dir, "student_facts").where(VALID_FACT_CONDITION)
    concept_degrees = facts.groupBy("student_id", "concept").agg(
        *aliased_columns(degree="max(degree)")
    )
    return concept_degrees.groupBy("student_id").agg(
        *aliased_columns(
            concept_count="count(*)",
            maximum_method="max(degree)",
            top_concept="min_by(concept, struct(-degree, concept))",
            union_method=union_aggregate("degree"),
        )
    )


def fact_concept_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fact with its concept's parent and relation, keeping facts with no matching concept."""
    columns = ["fact_id", "student_id", "concept"]
    facts = read_table(spark, data_dir, "student_facts").select(*columns).distinct()
    concepts = extend(read_table(spark, data_dir, "concepts"), listed="true")
    enriched = lookup_join(facts, concepts, ["concept"], "fact_id")
    return enriched.selectExpr(
        *columns, "listed IS TRUE AS listed", "parent", "relation"
    )


def fact_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate facts to ancestor concepts, taking the maximum degree per student and concept."""
    facts = get_distinct_valid_facts(read_table(spark, data_dir, "student_facts"))
    inherited = propagate_facts_to_ancestors(
        facts, read_table(spark, data_dir, "concepts")
    )
    return inherited.select("student_id", "concept", "degree", "fact_count", "distance")


def concept_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts of facts, students and urgent students for every concept in the ``concepts`` table."""
    concepts = read_table(spark, data_dir, "concepts")
    inherited = propagate_facts_to_ancestors(
        get_distinct_valid_facts(read_table(spark, data_dir, "student_facts")), concepts
    )
    urgent = (
        load_advised_cohort(spark, data_dir)
        .where("outcome = 'urgent'")
        .select("student_id", "has_evidence")
    )
    # Facts are already aggregated to one row per student and concept, so count(*) counts distinct students.
    totals = inherited.join(urgent, "student_id", "left").groupBy("concept")
    totals = totals.agg(
        *aliased_columns(
            direct_facts="sum(direct_count)",
            total_facts="sum(fact_count)",
            mean_degree="sum(degree_sum) / sum(fact_count)",
            student_count="count(*)",
            urgent_students="count(has_evidence)",
        )
    )
    count_columns = ["direct_facts", "total_facts", "student_count", "urgent_students"]
    return (
        concepts.select("concept")
        .join(totals, "concept", "left")
        .fillna(0, count_columns)
    )

"""Streaming aggregation of evidence from staff-reported facts."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.fuzzy import union_aggregate
from cohortwise.functions.sql import aliased_columns
from cohortwise.operators.knowledge import VALID_FACT_CONDITION
from cohortwise.sources.stored import KeyedTable
from cohortwise.sources.tables import read_table_stream
from cohortwise.streaming import sinks
from cohortwise.streaming.repeats import deduplicate_stream
from cohortwise.workspace import resolve_output_dir


def stream_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate staff-reported facts per student and month using the maximum and union methods.

    Facts are deduplicated first, because double counting would inflate the probabilistic union.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    facts_df = read_table_stream(spark, data_dir, "student_facts")
    facts_df = facts_df.where(
        f"{VALID_FACT_CONDITION} AND observed_at IS NOT NULL"
    ).selectExpr(
        "fact_id",
        "student_id",
        "trunc(date(observed_at), 'MONTH') AS month_start",
        "degree",
    )
    keys = ["student_id", "month_start"]
    evidence_aggs = aliased_columns(
        maximum_method="max(degree)", union_method=union_aggregate("degree")
    )
    grouped_facts = deduplicate_stream(facts_df, "fact_id").groupBy(*keys)
    evidence_df = grouped_facts.agg(
        *aliased_columns(fact_count="count(*)"), *evidence_aggs
    )
    table = KeyedTable(spark, f"{base_dir}/monthly_evidence", keys)
    return sinks.upsert_into(
        evidence_df, table, f"{base_dir}/monthly_evidence_checkpoint"
    )

"""CSV exports of the result tables, as standalone jobs or a full pipeline run for one cohort."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortwise import standard
from cohortwise.functions.delimited import COMMON_MISSING_TOKENS
from cohortwise.functions.sql import aliased_columns, text
from cohortwise.operators.advice import (
    advise,
    unpivot_memberships,
    unpivot_columns,
    build_rule_trace,
)
from cohortwise.operators.features import FEATURES, INPUT_COLUMNS, fit_statistics
from cohortwise.operators.preparation import Preparation
from cohortwise.operators.profile import ColumnLayout, describe, value_counts
from cohortwise.plans.segmentation import segment_students
from cohortwise.sources.cohort import read_cohort
from cohortwise.sources.exports import export_csv_tables
from cohortwise.sources.tables import read_table, table_path
from cohortwise.workspace import (
    create_local_df,
    materialize,
    resolve_output_dir,
    run_concurrently,
    spread,
)

logger = logging.getLogger(__name__)


def advice_tables(advised: DataFrame) -> dict[str, DataFrame]:
    """Build the export tables of each student's inputs, memberships, rule trace and final metrics."""
    key_columns = ["student_id"]
    metrics = standard.EXPORTED_METRICS
    return {
        "selected_student": advised.select(*key_columns, *INPUT_COLUMNS.values()),
        "fuzzy_memberships": unpivot_memberships(advised, key_columns),
        "expert_system_rule_trace": build_rule_trace(advised, key_columns),
        "final_aggregation": unpivot_columns(
            advised, key_columns, metrics, "metric", "metric_value"
        ),
    }


def knowledge_tables(advised: DataFrame) -> dict[str, DataFrame]:
    """Build the export tables of student inputs (object-attribute-value triples) and the standard concept tree."""
    id_columns = ["student_id", "'Student' AS object_name"]
    attributes = standard.EXPORTED_ATTRIBUTES
    edges = [
        (*edge, standard.CONCEPT_RELATION) for edge in standard.CONCEPT_PARENTS.items()
    ]
    concept_tree = create_local_df(
        advised.sparkSession, edges, "concept string, parent string, relation string"
    )
    return {
        "knowledge_oav": unpivot_columns(
            advised, id_columns, attributes, "attribute", "fact_value"
        ),
        "knowledge_semantic_network": concept_tree.coalesce(1),
    }


def _export_advice_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    build_tables: Callable[[DataFrame], dict[str, DataFrame]],
) -> dict[str, DataFrame]:
    students = read_table(spark, data_dir, "students")
    advised = advise(spread(students, "student_id"), fit_statistics(students))
    return export_csv_tables(
        build_tables(advised), resolve_output_dir(spark, output_dir), students.count()
    )


def advice_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write inputs, memberships, rule trace and final metrics as CSV, and read the metrics back."""
    return _export_advice_tables(spark, data_dir, output_dir, advice_tables)[
        "final_aggregation"
    ]


def knowledge_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the students' triples and the concept tree as CSV, and read the triples back."""
    return _export_advice_tables(spark, data_dir, output_dir, knowledge_tables)[
        "knowledge_oav"
    ]


@dataclass(frozen=True)
class CohortRunResult:
    """Summary metrics of a full run and its ten result tables, read back from the exported files."""

    student_count: int
    column_count: int
    matrix_columns: int
    k: int
    tables: dict[str, DataFrame]

    def __str__(self) -> str:
        return (
            f"{self.student_count} students, {self.column_count} columns, "
            f"matrix {self.student_count} x {self.matrix_columns}, k = {self.k}"
        )

    def overview(self) -> DataFrame:
        """Join the exported clusters, fired rule counts and final metrics into one row per student."""
        metric_exprs = {
            column: f"max(metric_value) FILTER (WHERE metric = {text(metric)})"
            for metric, column in standard.EXPORTED_METRICS.items()
        }
        metrics = (
            self.tables["final_aggregation"]
            .groupBy("student_id")
            .agg(*aliased_columns(**metric_exprs))
        )
        trace = self.tables["expert_system_rule_trace"].groupBy("student_id")
        fired_counts = trace.agg(*aliased_columns(rules_fired="int(count_if(fired))"))
        # Force sort-merge joins: Spark's estimates use file size, so it could broadcast millions of compressed rows.
        students = self.tables["students_with_clusters"].join(
            fired_counts.hint("merge"), "student_id"
        )
        students = students.join(metrics.hint("merge"), "student_id")
        advice_columns = ["urgent_cv", "normal_cv", "rules_fired"]
        return students.select(
            "student_id", *FEATURES, *advice_columns, "cluster", "interpretation"
        )


def run_cohort(
    spark: SparkSession,
    source: str,
    output_dir: str,
    missing_tokens: Sequence[str] = COMMON_MISSING_TOKENS,
) -> CohortRunResult:
    """Validate, advise, segment and profile the cohort at ``source``, and write ten CSV tables.

    Nothing is written until every model is fitted, and each table is fully overwritten. The run is
    deterministic, so it is safe to rerun after an interruption.
    """
    students = read_cohort(spark, source, missing_tokens)
    # Compute value counts once and reuse them for profiling and preprocessing.
    layout = ColumnLayout.of(students, without=["student_id"])
    statistics, counts = run_concurrently(
        spark,
        lambda: fit_statistics(students),
        lambda: materialize(value_counts(layout.records(students))),
    )
    segmented, description = run_concurrently(
        spark,
        lambda: segment_students(
            students, None, statistics, Preparation.from_profile_counts(counts, layout)
        ),
        lambda: materialize(
            describe(students, layout, counts=counts).drop("null_count")
        ),
    )
    advised = advise(spread(students, "student_id"), statistics)
    tables = {
        **advice_tables(advised),
        **knowledge_tables(advised),
        **segmented.tables(),
        "dataset_description": description.repartition(1).sortWithinPartitions(
            "column_no"
        ),
    }
    k = segmented.model.segmentation.k
    feature_count = segmented.model.preparation.positions.count()
    exported_tables = export_csv_tables(tables, output_dir, segmented.size)
    result = CohortRunResult(
        segmented.size, len(students.columns) - 1, feature_count, k, exported_tables
    )
    logger.info("Wrote the results to %s: %s", output_dir, result)
    return result


def cohort_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full cohort pipeline, write the ten result tables, and return one row per student."""
    source = table_path(data_dir, "students")
    return run_cohort(spark, source, resolve_output_dir(spark, output_dir)).overview()

"""Streaming ingestion of class roster files, line by line."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import extend, aliased_columns
from cohortwise.operators import rosters
from cohortwise.operators.advice import OUTCOME, OUTCOME_COUNTS
from cohortwise.operators.features import SCORING_COLUMNS
from cohortwise.operators.groups import lookup_join
from cohortwise.sources.stored import BatchLog, BucketedLog, KeyedTable
from cohortwise.sources.tables import read_table_stream
from cohortwise.streaming import sinks
from cohortwise.workspace import materialize, resolve_output_dir

_REPORT_SCHEMA = """file_id bigint, status string, loaded_count bigint, rejected_count bigint,
    urgent_count bigint, normal_count bigint, no_evidence_count bigint, version bigint"""


class RosterInbox:
    """Stores ingested roster lines, the advice for their students and a report per file.

    A late line can contain a file's header or change its statistics, so each batch fully reprocesses
    only the files it has lines for. The report tracks the current version of each file's advice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._lines = BucketedLog(spark, f"{path}/lines", "file_id")
        self._advice = BatchLog(spark, f"{path}/advice")
        self._report = KeyedTable(spark, f"{path}/report", ["file_id"])

    def receive(self, batch_df: DataFrame, version: int) -> None:
        self._lines.append(version, batch_df)
        lines_df = batch_df
        if version > 1:
            file_ids_df = materialize(batch_df.select("file_id").distinct())
            history_df = lookup_join(
                self._lines.around(file_ids_df, version - 1),
                file_ids_df,
                ["file_id"],
                "byte_offset",
                "left_semi",
            )
            lines_df = materialize(batch_df.unionByName(history_df))
        headers_df = materialize(rosters.parse_file_headers(lines_df))
        columns = ["file_id", "student_number", "is_loaded", "reason", *SCORING_COLUMNS]
        parsed_df = materialize(
            rosters.parse_lines(lines_df, headers_df).select(*columns)
        )
        self._advice.append(
            version, rosters.advise_files(parsed_df.where("is_loaded"))[0]
        )

        line_count_aggs = aliased_columns(
            loaded_count="count_if(is_loaded)", rejected_count="count(reason)"
        )
        outcomes_df = extend(self._advice.read([version]), outcome=OUTCOME)
        report_df = (
            headers_df.select("file_id", "status")
            .join(parsed_df.groupBy("file_id").agg(*line_count_aggs), "file_id", "left")
            .join(
                outcomes_df.groupBy("file_id").agg(*aliased_columns(**OUTCOME_COUNTS)),
                "file_id",
                "left",
            )
        )
        self._report.upsert(version, extend(report_df.fillna(0), version=f"{version}L"))

    def report(self) -> DataFrame:
        return self._report.read(_REPORT_SCHEMA).drop("version")

    def advice(self) -> DataFrame:
        """Return the current advice for the students in every ingested file."""
        current_versions_df = self._report.read(_REPORT_SCHEMA).selectExpr(
            "file_id", "version AS batch"
        )
        advice_df = lookup_join(
            self._advice.read(),
            current_versions_df,
            ["file_id", "batch"],
            "student_number",
            "inner",
        )
        return advice_df.drop("batch")


def stream_roster_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and score each roster file as its lines arrive, and maintain a report per file."""
    base_dir = resolve_output_dir(spark, output_dir)
    inbox = RosterInbox(spark, f"{base_dir}/inbox")
    lines_df = read_table_stream(spark, data_dir, "roster_lines")
    sinks.for_each_batch(lines_df, inbox.receive, f"{base_dir}/inbox_checkpoint")
    return inbox.report()

"""Jobs that validate, load, profile, score and segment the roster files delivered by schools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.delimited import COMMON_MISSING_TOKENS
from cohortwise.functions.sql import extend, case_when
from cohortwise.operators import rosters
from cohortwise.operators.changes import split_by_arrival_time
from cohortwise.operators.features import SCORING_COLUMNS
from cohortwise.operators.groups import OrderedGroups
from cohortwise.operators.profile import STATISTICS
from cohortwise.operators.rosters import QUARANTINE_COLUMNS, TYPED_COLUMNS
from cohortwise.operators.segmentation import segment_groups
from cohortwise.sources.deliveries import DeliveryStore
from cohortwise.sources.exports import replace_table
from cohortwise.sources.tables import read_table
from cohortwise.workspace import materialize, resolve_output_dir, run_concurrently

# Common null markers, plus the placeholders school staff enter for missing numeric values.
SCHOOL_NULL_MARKERS = (*COMMON_MISSING_TOKENS, "absent", "exempt", "?", "-")

_STUDENT_KEY = ("file_id", "student_number")


def _load_lines_and_headers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "roster_lines")
    return lines, materialize(rosters.parse_file_headers(lines))


def roster_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered or logged file has data lines, a valid header and the required columns."""
    logged_files = read_table(spark, data_dir, "roster_files").selectExpr(
        "file_id", "true AS logged"
    )
    headers = rosters.parse_file_headers(read_table(spark, data_dir, "roster_lines"))
    return headers.join(logged_files, "file_id", "full").selectExpr(
        "file_id",
        "coalesce(status, 'not_found') AS status",
        "missing_columns",
        "coalesce(data_lines, 0) AS data_lines",
        "column_count",
        "logged IS TRUE AS logged",
    )


def roster_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the roster files into one typed table and quarantine rejected lines.

    The stored table also retains each line's ``fields`` as strings; their names are in ``roster_headers``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    lines, headers = _load_lines_and_headers(spark, data_dir)
    columns = [*_STUDENT_KEY, "byte_offset", *TYPED_COLUMNS, "fields"]
    quarantine_exprs = [
        "line_no",
        "reason",
        "if(is_loaded, NULL, line_text) AS line_text",
    ]
    parsed = materialize(
        rosters.parse_lines(lines, headers).selectExpr(
            *columns, "is_loaded", *quarantine_exprs
        )
    )
    loaded, *_ = run_concurrently(
        spark,
        lambda: replace_table(
            parsed.where("is_loaded").select(*columns), f"{output_path}/roster"
        ),
        lambda: replace_table(
            headers.select("file_id", "status", "names"),
            f"{output_path}/roster_headers",
        ),
        lambda: _write_quarantine(parsed, output_path),
    )
    return loaded.drop("fields")


def roster_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rejected data line with its rejection reason, for the schools to correct."""
    parsed = rosters.parse_lines(read_table(spark, data_dir, "roster_lines"))
    return _write_quarantine(parsed, resolve_output_dir(spark, output_dir))


def _write_quarantine(parsed: DataFrame, output_path: str) -> DataFrame:
    rejected = parsed.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
    return replace_table(rejected, f"{output_path}/roster_quarantine")


def roster_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive 1-based row numbers to the loaded rows of all files, in delivery order.

    Only the files are sorted globally. Each row number is the file's offset plus the row's number within it.
    """
    lines = read_table(spark, data_dir, "roster_lines")
    loaded = rosters.parse_lines(lines).where("is_loaded")
    loaded = materialize(loaded.select(*_STUDENT_KEY, "byte_offset"))
    logged_files = read_table(spark, data_dir, "roster_files").select(
        "file_id", "received_at"
    )
    file_counts = materialize(
        loaded.groupBy("file_id").count().join(logged_files, "file_id", "left")
    )
    delivery_order = ["isnull(received_at)", "received_at", "file_id"]
    offsets = (
        OrderedGroups.of(file_counts, [], delivery_order)
        .running(through="count")
        .rows()
    )
    offsets = offsets.selectExpr("file_id", "through - count AS earlier")
    with_offsets = (
        OrderedGroups.of(loaded, ["file_id"], ["byte_offset"])
        .join(offsets, "inner")
        .rows()
    )
    return with_offsets.selectExpr(
        "file_id", "byte_offset", "earlier + student_number AS cohort_number"
    )


def roster_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and each column's feature role for clustering."""
    types = rosters.infer_types(*_load_lines_and_headers(spark, data_dir))
    columns = ["column_name", "column_no", "null_count", "data_type", "feature_role"]
    return types.select("file_id", *columns)


def roster_typed_fields(
    spark: SparkSession,
    data_dir: str,
    missing_words: Sequence[str] = SCHOOL_NULL_MARKERS,
) -> DataFrame:
    """Cast each file's fields to their inferred column types, preserving integer precision.

    Values in ``missing_words`` are treated as null, so they never cause a numeric column to be inferred as string.
    """
    return rosters.parse_typed_fields(
        *_load_lines_and_headers(spark, data_dir), missing_words
    )


def roster_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every file by its inferred type."""
    profile = rosters.describe_files(*_load_lines_and_headers(spark, data_dir))
    return profile.select("file_id", "column_name", *STATISTICS)


def roster_advise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate student advice, treating each file as a separate cohort, and report unscored files."""
    output_path = resolve_output_dir(spark, output_dir)
    lines, headers = _load_lines_and_headers(spark, data_dir)
    loaded = rosters.parse_lines(lines, headers).where("is_loaded")
    advice, statistics = rosters.advise_files(
        materialize(loaded.select(*_STUDENT_KEY, *SCORING_COLUMNS))
    )
    reason_expr = case_when(
        [
            ("status != 'ok'", "status"),
            ("empty_features IS NULL", "'no_loadable_lines'"),
            ("empty_features != ''", "'empty_feature'"),
        ]
    )
    files = extend(headers.join(statistics, "file_id", "left"), reason=reason_expr)
    detail_expr = "coalesce(missing_columns, empty_features) AS detail"
    unscored_files = files.where("reason IS NOT NULL").selectExpr(
        "file_id", "reason", detail_expr
    )
    saved_advice, _ = run_concurrently(
        spark,
        lambda: replace_table(advice, f"{output_path}/roster_advice"),
        lambda: replace_table(unscored_files, f"{output_path}/files_not_scored"),
    )
    return saved_advice


def roster_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster each file independently, with its own features, preprocessing and best k.

    Also writes the inertia and silhouette score of each candidate k, and the files that were skipped.
    """
    output_path = resolve_output_dir(spark, output_dir)
    lines, headers = _load_lines_and_headers(spark, data_dir)
    records = materialize(rosters.build_clustering_records(lines, headers))
    labelled = materialize(segment_groups(records, "file_id", "student_number"))
    labelled = extend(labelled, best="filter(scores, score -> score.chosen)[0]")

    file_results = labelled.where("student_number = 1")
    scores = (
        file_results.selectExpr("file_id", "inline(scores)")
        .where("occupied = k")
        .drop("occupied")
    )
    reason_expr = case_when(
        [
            ("status != 'ok'", "status"),
            ("best IS NULL", "'too_few_rows'"),
            ("best.occupied < 2", "'too_few_distinct_rows'"),
        ]
    )
    skipped_files = extend(
        headers.join(file_results, "file_id", "left"), reason=reason_expr
    )
    skipped_files = skipped_files.where("reason IS NOT NULL").select(
        "file_id", "reason"
    )
    run_concurrently(
        spark,
        lambda: replace_table(scores, f"{output_path}/roster_model_selection"),
        lambda: replace_table(skipped_files, f"{output_path}/files_not_segmented"),
    )
    best_model_columns = ["best.k", "best.inertia", "best.silhouette_score"]
    return labelled.where("best.occupied >= 2").select(
        *_STUDENT_KEY, "cluster", "feature_count", *best_model_columns
    )


def roster_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally load new deliveries into a table holding the latest version of each file name.

    The backlog is split by arrival time into ``runs`` batches, each committed separately.
    """
    store = DeliveryStore(spark, f"{resolve_output_dir(spark, output_dir)}/deliveries")
    lines = read_table(spark, data_dir, "roster_lines")
    for batch_files in split_by_arrival_time(
        read_table(spark, data_dir, "roster_files"), runs
    ):
        store.load(batch_files, lines)
    return store.read()

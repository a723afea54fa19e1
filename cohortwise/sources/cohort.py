"""Reader for a single cohort stored as a Parquet table or as semicolon-delimited files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import EmptyCohortError, MissingInputError
from cohortwise.functions.delimited import COMMON_MISSING_TOKENS, null_if_missing
from cohortwise.functions.numbers import lossless_type
from cohortwise.functions.sql import extend, identifier, aliased_columns
from cohortwise.operators.features import require_scoring_columns
from cohortwise.operators.groups import OrderedGroups, lookup_join
from cohortwise.session import apply_plan_settings
from cohortwise.sources.exports import replace_table
from cohortwise.sources.files import JsonDirectory
from cohortwise.sources.text_tables import SOURCE_POSITION_COLUMNS, read_text_table
from cohortwise.workspace import materialize, resolve_output_dir

_STORAGE_TYPES = {
    "empty": "double",
    "integer": "bigint",
    "double": "double",
    "string": "string",
}


def read_cohort(
    spark: SparkSession, path: str, null_markers: Sequence[str] = COMMON_MISSING_TOKENS
) -> DataFrame:
    """Read and validate a cohort from a file or directory, as Parquet if named ``*.parquet``, otherwise as text.

    In text input, empty fields and ``null_markers`` are read as null. Integer columns are cast to bigint and
    other numeric columns to double. If there is no ``student_id`` column, ids are assigned from 1 in order of
    file name and row position. Input that needed parsing or generated ids is staged as Parquet in the shared
    directory, so later scans benefit from column pruning.

    Raises ``MissingInputError``, ``MalformedInputError``, ``EmptyCohortError`` or
    ``MissingColumnsError``, checked in that order.
    """
    if not JsonDirectory(spark, path).exists():
        raise MissingInputError(f"There is no cohort at {path}.")
    input_paths = [
        path.rstrip("/"),
        *apply_plan_settings(spark).read.text(path).inputFiles(),
    ]
    is_parquet = any(input_path.endswith(".parquet") for input_path in input_paths)
    raw_df = spark.read.parquet(path) if is_parquet else read_text_table(spark, path)
    if raw_df.isEmpty():
        raise EmptyCohortError(f"The cohort at {path} has no students.")
    require_scoring_columns(raw_df)

    cohort = raw_df
    if "student_id" not in map(str.lower, raw_df.columns):
        cohort = _add_row_numbers(
            extend(raw_df, **SOURCE_POSITION_COLUMNS) if is_parquet else raw_df
        )
    if not is_parquet:
        cohort = _infer_and_cast_types(
            cohort.drop(*SOURCE_POSITION_COLUMNS), null_markers
        )
    return (
        raw_df
        if cohort is raw_df
        else replace_table(cohort, resolve_output_dir(spark, None))
    )


def _add_row_numbers(df: DataFrame) -> DataFrame:
    """Add a sequential ``student_id`` from per-split row numbers and offsets, avoiding a global sort of the rows."""
    split_keys = ["_file", "_block"]
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(split_keys)} ORDER BY _place)"
    )
    numbered = materialize(extend(df, _place=row_number_expr))
    splits = materialize(
        numbered.groupBy(*split_keys).agg(*aliased_columns(size="count(*)"))
    )
    splits = OrderedGroups.of(splits, [], split_keys).running(last_number="size").rows()
    with_offsets = lookup_join(
        numbered,
        splits.selectExpr(*split_keys, "last_number - size AS _shift"),
        split_keys,
        "_place",
    )
    columns = (
        identifier(name) for name in df.columns if name not in SOURCE_POSITION_COLUMNS
    )
    return with_offsets.selectExpr("_place + _shift AS student_id", *columns)


def _infer_and_cast_types(raw_df: DataFrame, null_markers: Sequence[str]) -> DataFrame:
    columns = {
        name: identifier(name)
        for name in raw_df.columns
        if name.lower() != "student_id"
    }
    value_exprs = {
        name: null_if_missing(column, null_markers) for name, column in columns.items()
    }
    cohort = extend(raw_df, student_id="bigint(student_id)", **value_exprs)
    dtypes = (
        _STORAGE_TYPES[dtype]
        for dtype in cohort.selectExpr(*map(lossless_type, columns.values())).first()
    )
    return extend(
        cohort,
        **{
            name: f"{dtype}({column})"
            for (name, column), dtype in zip(columns.items(), dtypes)
        },
    )

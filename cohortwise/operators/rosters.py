"""Parse class roster files, given as rows of ``file_id``, ``byte_offset`` and ``line_text``.

Files are never reassembled. Headers are found by aggregation and joined back to the lines, and
lines are numbered slice by slice, so a single large file can be processed by many tasks in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.delimited import (
    COMMON_MISSING_TOKENS,
    MISSING_TOKENS,
    field_value,
    is_blank,
    split_fields,
    null_if_missing,
    strip_bom_and_cr,
)
from cohortwise.functions.numbers import lossless_type, parse_number
from cohortwise.functions.sql import (
    extend,
    case_when,
    aliased_columns,
    text,
    string_array_literal,
)
from cohortwise.operators.advice import ADVICE_COLUMNS, advise
from cohortwise.operators.features import (
    FEATURES,
    SCORING_COLUMNS,
    fit_group_statistics,
    cast_scoring_columns,
)
from cohortwise.operators.groups import OrderedGroups, lookup_join
from cohortwise.operators.profile import NUMBER_STATISTICS, TEXT_STATISTICS, summarize
from cohortwise.workspace import materialize

# Header names that every file must contain, matched exactly.
REQUIRED_HEADERS = ("studytime", "absences", "G1", "G2", "G3")
FINAL_GRADE_HEADER = "G3"
TYPED_COLUMNS = ("school", *SCORING_COLUMNS)
QUARANTINE_COLUMNS = ("file_id", "byte_offset", "line_no", "reason", "line_text")

_TYPED_HEADERS = dict(zip(TYPED_COLUMNS, ("school", *REQUIRED_HEADERS)))
_UNWRAPPED_LINE = strip_bom_and_cr("line_text")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, ``status``, ``missing_columns``, ``data_lines`` and ``column_count``.

    For duplicate header names, the first occurrence is kept; ``column_nos`` lists the kept positions.
    """
    non_blank_filter = f"FILTER (WHERE NOT {is_blank('line')})"
    files = extend(lines, line=_UNWRAPPED_LINE).groupBy("file_id")
    aggregates = aliased_columns(
        header_offset=f"min(byte_offset) {non_blank_filter}",
        data_lines=f"greatest(count(*) {non_blank_filter} - 1, 0)",
    )
    files = materialize(files.agg(*aggregates))
    # Look up the header text separately so the aggregation above stays numeric and avoids sorting the lines.
    header_offsets = files.selectExpr("file_id", "header_offset AS byte_offset")
    header_lines = lookup_join(
        lines, header_offsets, ["file_id", "byte_offset"], "byte_offset", "left_semi"
    )
    headers = header_lines.groupBy("file_id").agg(
        *aliased_columns(header=f"min({_UNWRAPPED_LINE})")
    )
    files = extend(files.join(headers, "file_id", "left"), names=split_fields("header"))
    missing_headers = f"array_except({string_array_literal(REQUIRED_HEADERS)}, names)"
    status_cases = [
        ("data_lines = 0", "'empty'"),
        ("names IS NULL", "'bad_header'"),
        (f"size({missing_headers}) > 0", "'missing_columns'"),
    ]
    return extend(
        files,
        status=case_when(status_cases, "'ok'"),
        missing_columns=f"if(data_lines > 0, nullif(array_join({missing_headers}, ','), ''), NULL)",
        column_count="array_size(names)",
        column_nos="transform(array_distinct(names), name -> int(array_position(names, name)))",
        **{
            f"{column}_no": f"int(array_position(names, {text(name)}))"
            for column, name in _TYPED_HEADERS.items()
        },
    )


def _classify_lines(lines: DataFrame, headers: DataFrame) -> OrderedGroups:
    """Join each line to its header and add ``fields``, ``is_loaded`` and any rejection ``reason``."""
    is_data = f"byte_offset > header_offset AND NOT {is_blank('line')}"
    rejection_cases = [
        (f"NOT ({is_data})", "NULL"),
        ("status != 'ok'", "'rejected_file'"),
        ("fields IS NULL", "'bad_quoting'"),
        ("size(fields) > column_count", "'too_many_fields'"),
    ]
    return (
        OrderedGroups.of(lines, ["file_id"], ["byte_offset"])
        .join(headers, "inner")
        .extend(line=_UNWRAPPED_LINE)
        .extend(fields=split_fields("line"))
        .extend(reason=case_when(rejection_cases))
        .extend(is_loaded=f"{is_data} AND reason IS NULL")
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame | None = None, **extra_columns: str
) -> DataFrame:
    """Return every line with ``line_no``, ``is_loaded``, ``reason`` and, if loaded, its student record.

    The record consists of ``student_number``, ``TYPED_COLUMNS`` and the ``extra_columns`` expressions,
    which may reference ``fields`` and the header. Values are extracted before the lines are sorted for numbering.
    """
    field_exprs = {
        column: field_value("fields", f"{column}_no") for column in TYPED_COLUMNS
    }
    classified = _classify_lines(
        lines, parse_file_headers(lines) if headers is None else headers
    )
    numbered = classified.extend(**field_exprs, **extra_columns).running(
        line_no="1", student_number="int(is_loaded)"
    )
    return cast_scoring_columns(numbered.rows())


def advise_files(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return advice and per-file statistics for materialized, loaded rows, treating each file as a cohort.

    Files with an all-null feature produce no advice; ``empty_features`` lists those features.
    """
    empty_feature_exprs = ", ".join(
        f"if(median_{name} IS NULL, '{name}', NULL)" for name in FEATURES
    )
    statistics = fit_group_statistics(rows, ["file_id"])
    statistics = extend(
        statistics, empty_features=f"concat_ws(',', {empty_feature_exprs})"
    )
    complete_statistics = statistics.where("empty_features = ''").drop("empty_features")
    advice = advise(
        lookup_join(rows, complete_statistics, ["file_id"], "student_number", "inner")
    )
    return advice.select("file_id", "student_number", *ADVICE_COLUMNS), statistics


def count_field_values(
    lines: DataFrame, headers: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Count each ``text`` value per file and column in the loaded lines, and add its parsed ``number``."""
    classified = _classify_lines(lines, headers).rows()
    cells = classified.selectExpr(
        "file_id", "fields", "explode(if(is_loaded, column_nos, NULL)) AS column_no"
    )
    cells = cells.selectExpr(
        "file_id", "column_no", "get(fields, column_no - 1) AS field"
    )
    counts = cells.groupBy("file_id", "column_no", "field").agg(
        *aliased_columns(n="count(*)")
    )
    # Parse after aggregating so it runs once per distinct value instead of once per cell.
    counts = extend(counts, text=null_if_missing("field", missing_tokens))
    return extend(counts, number=parse_number("text")).drop("field")


def _with_column_names(columns: DataFrame, headers: DataFrame) -> DataFrame:
    names = headers.selectExpr(
        "file_id", "posexplode(names) AS (position, column_name)"
    )
    names = names.selectExpr("file_id", "position + 1 AS column_no", "column_name")
    return columns.join(names, ["file_id", "column_no"])


def infer_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the ``null_count``, inferred ``data_type`` and clustering ``feature_role`` per file and column."""
    type_cases = [
        ("count(text) = 0", "'empty'"),
        ("count(number) < count(text)", "'string'"),
        ("bool_or(text RLIKE '[.eE]')", "'double'"),
    ]
    columns = count_field_values(lines, headers).groupBy("file_id", "column_no")
    columns = columns.agg(
        *aliased_columns(
            null_count="sum(if(text IS NULL, n, 0))",
            data_type=case_when(type_cases, "'integer'"),
        )
    )
    role_cases = [
        (
            f"data_type = 'empty' OR column_name = {text(FINAL_GRADE_HEADER)}",
            "'dropped'",
        ),
        ("data_type = 'string'", "'categorical'"),
    ]
    return extend(
        _with_column_names(columns, headers),
        feature_role=case_when(role_cases, "'numeric'"),
    )


def parse_typed_fields(
    lines: DataFrame,
    headers: DataFrame,
    missing_tokens: Sequence[str] = COMMON_MISSING_TOKENS,
) -> DataFrame:
    """Return one row per loaded line and ``column_name``, with the column's ``data_type`` inferred per file.

    The value is in ``integer_value``, ``double_value`` or ``text_value``. All three are null if it is
    absent, empty or one of the ``missing_tokens``. Lines are exploded into fields only after the last shuffle.
    """
    columns = count_field_values(lines, headers, missing_tokens).groupBy(
        "file_id", "column_no"
    )
    columns = _with_column_names(
        columns.agg(*aliased_columns(data_type=lossless_type("text"))), headers
    )
    file_schemas = columns.groupBy("file_id").agg(
        *aliased_columns(
            layout="collect_list(struct(column_no, column_name, data_type))"
        )
    )
    rows = (
        parse_lines(lines, headers)
        .where("is_loaded")
        .select("file_id", "byte_offset", "student_number", "fields")
    )
    rows = lookup_join(
        rows, materialize(file_schemas), ["file_id"], "byte_offset", "inner", like=lines
    )
    cells = rows.selectExpr("file_id", "student_number", "fields", "inline(layout)")
    return extend(
        cells, field=field_value("fields", "column_no", missing_tokens)
    ).selectExpr(
        "file_id",
        "student_number",
        "column_name",
        "data_type",
        "if(data_type = 'integer', try_cast(field AS BIGINT), NULL) AS integer_value",
        "if(data_type = 'double', try_cast(field AS DOUBLE), NULL) AS double_value",
        "if(data_type = 'string', field, NULL) AS text_value",
    )


def describe_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Profile each file's columns, as numeric if every non-null value is a number and as text otherwise."""
    profile = summarize(
        materialize(count_field_values(lines, headers)), ["file_id", "column_no"]
    )
    is_text = "number_count < non_null"
    return extend(
        _with_column_names(profile, headers),
        **{name: f"if({is_text}, {name}, NULL)" for name in TEXT_STATISTICS},
        **{name: f"if({is_text}, NULL, {name})" for name in NUMBER_STATISTICS},
    )


def build_clustering_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the loaded rows with each file's numeric features in ``numbers`` and categorical ones in ``texts``."""

    def column_positions_expr(role: str) -> str:
        return f"sort_array(collect_list(column_no) FILTER (WHERE feature_role = '{role}'))"

    def field_values_expr(positions_column: str) -> str:
        return f"transform({positions_column}, no -> {field_value('fields', 'no')})"

    feature_positions = infer_types(lines, headers).groupBy("file_id")
    feature_positions = feature_positions.agg(
        *aliased_columns(
            number_nos=column_positions_expr("numeric"),
            text_nos=column_positions_expr("categorical"),
        )
    )
    rows = parse_lines(
        lines,
        materialize(headers.join(feature_positions, "file_id")),
        numbers=f"transform({field_values_expr('number_nos')}, typed -> try_cast(typed AS DOUBLE))",
        texts=field_values_expr("text_nos"),
    )
    return rows.where("is_loaded").select(
        "file_id", "student_number", "numbers", "texts"
    )

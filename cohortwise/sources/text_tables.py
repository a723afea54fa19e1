"""Lossless reader for semicolon-delimited files with a header.

Spark's CSV reader consumes the rest of a file after an unclosed quote, drops extra fields, and reads each
file in a single task in multiline mode. This reader processes every file in splits, line by line. Records
are reassembled only for files that contain multiline fields, and malformed input raises an error.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import MalformedInputError
from cohortwise.functions.delimited import is_blank, split_record, strip_bom_and_cr
from cohortwise.functions.sql import (
    extend,
    case_when,
    identifier,
    aliased_columns,
    text,
)
from cohortwise.operators.groups import OrderedGroups, lookup_join
from cohortwise.workspace import materialize

# A row's source file, split offset, and a row ID that increases within the split.
SOURCE_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_block": "_metadata.file_block_start",
    "_place": "monotonically_increasing_id()",
}

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|(?!")[^;]*+)'
_COMPLETE_RECORD_PATTERN = text(rf"\A(?:{_FIELD_PATTERN};)*+{_FIELD_PATTERN}\z")
_UNCLOSED_QUOTE_PATTERN = text(rf"\A(?:{_FIELD_PATTERN};)*+{_QUOTED_PREFIX_PATTERN}\z")
_QUOTE = text('"')


def read_text_table(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read all fields as strings, along with ``SOURCE_POSITION_COLUMNS``.

    Short records are padded with nulls and blank lines are skipped. A quote is special only at the start
    of a field. Raises ``MalformedInputError`` if such a quote does not close at the end of a field, a record
    has more fields than the header, or headers differ between files.
    """
    raw_df = spark.read.text(path, lineSep=line_sep)
    lines_df = extend(
        raw_df,
        **SOURCE_POSITION_COLUMNS,
        stays_open=_ends_inside_quotes(strip_bom_and_cr("value")),
    )
    records_df = lines_df = materialize(lines_df)
    multiline_files_df = materialize(
        lines_df.where("stays_open IS NOT FALSE").select("_file").distinct()
    )
    if line_sep == "\n" and _has_cr_line_endings(lines_df):
        return read_text_table(spark, path, "\r")
    if not multiline_files_df.isEmpty():
        single_line_df, multiline_df = (
            lookup_join(lines_df, multiline_files_df, ["_file"], "_place", how)
            for how in ("left_anti", "left_semi")
        )
        records_df = single_line_df.drop("stays_open").unionByName(
            _merge_multiline_records(multiline_df, line_sep)
        )
    records_df = extend(records_df, value=strip_bom_and_cr("value")).where(
        f"NOT {is_blank('value')}"
    )
    records_df = extend(records_df, fields=split_record("value"))

    split_starts_df = records_df.groupBy("_file", "_block").agg(
        *aliased_columns(_place="min(_place)")
    )
    header_ids_df = materialize(
        split_starts_df.groupBy("_file")
        .agg(*aliased_columns(_place="min_by(_place, _block)"))
        .drop("_file")
    )
    headers_df, data_df = (
        lookup_join(records_df, header_ids_df, ["_place"], "_place", how)
        for how in ("left_semi", "left_anti")
    )
    distinct_headers_df = headers_df.groupBy(
        *aliased_columns(same="transform(fields, name -> lower(name))")
    ).agg(*aliased_columns(names="min(fields)"))
    headers = distinct_headers_df.take(2)
    if len(headers) > 1:
        raise MalformedInputError(
            f"The files at {path} have different headers: {headers[0].names}, {headers[1].names}."
        )
    names = _deduplicate_column_names(headers[0].names if headers else [])
    _raise_if_malformed(
        data_df.where(f"size(fields) > {len(names)}"),
        f"more than the {len(names)} fields that the header names",
    )
    return data_df.selectExpr(
        *(
            f"get(fields, {index}) AS {identifier(name)}"
            for index, name in enumerate(names)
        ),
        *SOURCE_POSITION_COLUMNS,
    )


def _has_cr_line_endings(lines_df: DataFrame) -> bool:
    """Return whether every file was read as a single line and at least one has an embedded carriage return."""
    lf_files_df = lines_df.groupBy("_file").count().where("count > 1")
    return (
        lf_files_df.isEmpty()
        and not lines_df.where(
            f"contains({strip_bom_and_cr('value')}, {text('\r')})"
        ).isEmpty()
    )


def _ends_inside_quotes(line: str) -> str:
    """Build a SQL predicate for whether a line starting at a field boundary ends inside quotes; null if malformed."""
    return case_when(
        [
            (
                f"NOT contains({line}, {_QUOTE}) OR {line} RLIKE {_COMPLETE_RECORD_PATTERN}",
                "false",
            ),
            (f"{line} RLIKE {_UNCLOSED_QUOTE_PATTERN}", "true"),
        ]
    )


def _merge_multiline_records(lines_df: DataFrame, line_sep: str) -> DataFrame:
    """Merge lines into one row per record, for files whose quoted fields may span lines.

    Each line either resets the quote state to a fixed value, preserves it, or toggles it. The state at the
    start of a line can therefore be derived from the last reset and the number of toggles since.
    """
    lines_df = extend(
        lines_df,
        stays_within=_ends_inside_quotes(f"({_QUOTE} || {strip_bom_and_cr('value')})"),
    )
    open_if_unquoted = "(stays_open IS TRUE)"
    open_if_quoted = "(stays_within IS TRUE)"
    file_groups = (
        OrderedGroups.of(materialize(lines_df), ["_file"], ["_block", "_place"])
        .extend(flips=f"int({open_if_unquoted} AND NOT {open_if_quoted})")
        .running(flipped="flips")
        .preceding(
            settled=f"if({open_if_unquoted} = {open_if_quoted}, int({open_if_unquoted}) + flipped, NULL)"
        )
        .extend(continues="(coalesce(settled, 0) + flipped - flips) % 2 = 1")
        .extend(ends_open="if(continues, stays_within, stays_open)")
        .computed_once()
        .running(record="int(NOT continues)")
    )
    annotated_df = materialize(file_groups.rows())
    _raise_if_malformed(
        annotated_df.where("ends_open IS NULL"),
        "text after a closing quote, or an earlier quote left open",
    )
    eof_aggs = aliased_columns(
        record="max(record)", unclosed="count_if(ends_open) > count_if(continues)"
    )
    unclosed_df = materialize(
        annotated_df.groupBy("_file").agg(*eof_aggs).where("unclosed")
    )
    _raise_if_malformed(
        annotated_df.where("NOT continues").join(unclosed_df, ["_file", "record"]),
        "a quote that never closes",
    )
    record_aggs = aliased_columns(
        parts="sort_array(collect_list(struct(_block, _place, value)))"
    )
    record_text = f"array_join(parts.value, {text(line_sep)})"
    columns = aliased_columns(
        _block="parts[0]._block", _place="parts[0]._place", value=record_text
    )
    return materialize(
        annotated_df.groupBy("_file", "record")
        .agg(*record_aggs)
        .select("_file", *columns)
    )


def _raise_if_malformed(malformed_df: DataFrame, reason: str) -> None:
    if (
        first_row := malformed_df.orderBy(*SOURCE_POSITION_COLUMNS)
        .selectExpr("_file", "left(value, 200) AS excerpt")
        .first()
    ):
        raise MalformedInputError(
            f"{first_row._file} has {reason}, at: {first_row.excerpt}"
        )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Replace empty names with ``column<position>`` and add a numeric suffix to duplicates."""
    names, counts = [], Counter()
    for position, name in enumerate(header, start=1):
        name = name or f"column{position}"
        counts[name.lower()] += 1
        names.append(
            name if counts[name.lower()] == 1 else f"{name}_{counts[name.lower()]}"
        )
    return names

"""SQL expressions for parsing semicolon-delimited lines.

Spark's CSV reader silently repairs malformed quoting and expects the same header in every file. Each
class file has its own header and malformed lines must be reported, so lines are parsed here instead.
"""

from collections.abc import Sequence

from cohortwise.functions.sql import case_when, text

SEPARATOR = ";"
# Tokens treated as null in every class file.
MISSING_TOKENS = ("NA", "N/A", "NaN", "NULL", "null")
# Missing-value tokens commonly written by spreadsheets and statistical software.
COMMON_MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "NULL",
    "null",
    "None",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^";]*+'
_SIMPLE_FIELD = r'"[^";]*+"|[^";]*+'
_FIELD_CONTENT = r'\G"?+((?<=")(?:[^"]++|"")*+|[^";]*+)"?;'
_RAW_FIELD = r'\G("(?:[^"]++|"")*+"|[^;]*+);'
_BOM_OR_TRAILING_CR = r"\A\ufeff|\r\z"
_QUOTE = text('"')


def strip_bom_and_cr(line: str) -> str:
    """Remove a leading byte-order mark and a trailing carriage return from the line."""
    bom, carriage_return = text("\ufeff"), text("\r")
    needs_strip = f"startswith({line}, {bom}) OR endswith({line}, {carriage_return})"
    return f"if({needs_strip}, regexp_replace({line}, {text(_BOM_OR_TRAILING_CR)}, ''), {line})"


def is_blank(line: str) -> str:
    return f"(trim({line}) = '')"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed. Simple lines use fast paths."""
    separator = text(SEPARATOR)
    contents = f"regexp_extract_all({line} || {separator}, {text(_FIELD_CONTENT)})"
    unescaped = f"transform({contents}, field -> replace(field, {_QUOTE} || {_QUOTE}, {_QUOTE}))"
    return case_when(
        [
            (f"NOT contains({line}, {_QUOTE})", f"split({line}, {separator})"),
            (
                _all_fields_match(line, _SIMPLE_FIELD),
                f"split(replace({line}, {_QUOTE}), {separator})",
            ),
            (_all_fields_match(line, _FIELD), unescaped),
        ]
    )


def split_record(record: str) -> str:
    """Split a record known to be valid. Unlike ``split_fields``, treat a quote in an unquoted field as literal text."""
    unquoted = (
        f"replace(substr(field, 2, length(field) - 2), {_QUOTE} || {_QUOTE}, {_QUOTE})"
    )
    raw_fields = (
        f"regexp_extract_all({record} || {text(SEPARATOR)}, {text(_RAW_FIELD)})"
    )
    lenient_fields = f"transform({raw_fields}, field -> if(startswith(field, {_QUOTE}), {unquoted}, field))"
    return f"coalesce({split_fields(record)}, {lenient_fields})"


def _all_fields_match(line: str, field_pattern: str) -> str:
    line_pattern = rf"\A(?:{field_pattern})(?:;(?:{field_pattern}))*+\z"
    return f"{line} RLIKE {text(line_pattern)}"


def null_if_missing(field: str, missing_tokens: Sequence[str]) -> str:
    """Return the field, or null if it is empty or exactly matches one of ``missing_tokens``."""
    return (
        f"if({field} IN ({', '.join(map(text, ['', *missing_tokens]))}), NULL, {field})"
    )


def field_value(
    fields: str, position: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> str:
    """Return the field at a 1-based position, or null if it is absent, empty or a missing-value token."""
    return null_if_missing(f"get({fields}, {position} - 1)", missing_tokens)

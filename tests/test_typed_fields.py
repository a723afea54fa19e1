"""Tests for parsing roster fields into their inferred types, using synthetic files."""

import pytest

from cohortwise.functions.numbers import lossless_type
from cohortwise.plans.rosters import roster_typed_fields
from tests.odd_tables import roster_lines
from tests.support import write_tables

# Column name -> (two raw fields, expected type, expected parsed values).
COLUMNS = {
    "studytime": ([" +2 ", "007"], "integer", [2, 7]),
    "absences": (["absent", "4"], "integer", [None, 4]),
    "G1": (["#N/A N/A", "1e1"], "double", [None, 10.0]),
    "G2": (["12.", "3"], "double", [12.0, 3.0]),
    "G3": (['"?"', "-"], "empty", [None, None]),
    "card": ([str(2**53 + 1), str(-(2**63))], "integer", [2**53 + 1, -(2**63)]),
    "serial": ([str(2**63), "1"], "double", [2.0**63, 1.0]),
    "note": (["Absent", " 5"], "string", ["Absent", " 5"]),
    "Note": (["NA ", "1e999"], "string", ["NA ", "1e999"]),
}
VALUE_COLUMNS = {
    "integer": "integer_value",
    "double": "double_value",
    "string": "text_value",
}


@pytest.fixture
def class_file(tmp_path) -> str:
    lines = [COLUMNS, *zip(*(fields for fields, _, _ in COLUMNS.values()))]
    return write_tables(
        tmp_path, roster_lines=roster_lines({1: list(map(";".join, lines))})
    )


def test_field_populates_only_value_column_for_inferred_type(spark, class_file):
    rows = roster_typed_fields(spark, class_file).collect()
    assert len(rows) == 2 * len(COLUMNS)
    for row in rows:
        _, expected_type, expected_values = COLUMNS[row.column_name]
        assert row.data_type == expected_type
        for value_type, column in VALUE_COLUMNS.items():
            assert row[column] == (
                expected_values[row.student_number - 1]
                if value_type == expected_type
                else None
            )


def test_custom_missing_value_tokens_override_defaults(spark, class_file):
    fields_df = roster_typed_fields(spark, class_file, missing_words=["Absent"])
    types = dict(fields_df.select("column_name", "data_type").collect())
    assert [types[name] for name in ("note", "absences", "G1", "G3")] == [
        "integer",
        "string",
        "string",
        "string",
    ]


def test_type_inference_avoids_failing_casts(spark):
    """A failing ``try_cast`` costs an exception per field, so substitute ``cast`` to make any failure abort the query."""
    fields_df = spark.range(3).selectExpr(
        "'school ' || id AS a", "id || '.5' AS b", "' +' || id AS c"
    )
    strict_exprs = (
        lossless_type(name).replace("try_cast", "cast") for name in fields_df.columns
    )
    assert fields_df.selectExpr(*strict_exprs).first() == (
        "string",
        "double",
        "integer",
    )

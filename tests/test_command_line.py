"""End-to-end tests for the CLI and CSV ingestion. All student data is synthetic."""

import random

import pandas as pd
import pytest

from cohortwise import catalog
from cohortwise.cli import main
from cohortwise.errors import (
    EmptyCohortError,
    MalformedInputError,
    MissingColumnsError,
    MissingInputError,
)
from cohortwise.plans.exports import cohort_full_run
from cohortwise.sources.cohort import read_cohort
from tests.odd_tables import HEADER, roster_lines
from tests.support import assert_same_rows, read_rows


@pytest.fixture
def class_folder(tmp_path):
    """Create a folder with two CSV files of 20 students each, with ``absences`` counting up from 1."""
    rng = random.Random(3)
    folder = tmp_path / "classes"
    folder.mkdir()
    for file_name, student_ids in (("a.csv", range(1, 21)), ("b.csv", range(21, 41))):
        lines = [
            f'"N;{n % 2}";{"NA" if n == 5 else n % 4 + 1};{n};"{rng.randint(0, 20)}";9;10;"a ""b"""'
            for n in student_ids
        ]
        (folder / file_name).write_text("\n".join([HEADER, *lines, ""]))
    return folder


def test_read_cohort_infers_types_and_assigns_student_ids(spark, class_folder):
    cohort = read_cohort(spark, str(class_folder))
    assert [dtype for _, dtype in cohort.dtypes] == [
        "bigint",
        "string",
        *["bigint"] * 5,
        "string",
    ]
    assert all(row.student_id == row.absences for row in cohort.collect())
    assert cohort.where("studytime IS NULL").select("school", "note").collect() == [
        ("N;1", 'a "b"')
    ]


def test_student_ids_are_sequential_across_file_splits(spark, class_folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        rows = (
            read_cohort(spark, str(class_folder))
            .select("student_id", "absences")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == [(n, n) for n in range(1, 41)]


def test_parses_multiline_fields_and_pads_short_rows_with_nulls(spark, tmp_path):
    (tmp_path / "class.csv").write_text(
        f'\ufeff{HEADER}\nN;1;2;3;4;5;"two\nlines"\nS;2;0\n'
    )
    assert sorted(read_cohort(spark, f"{tmp_path}/class.csv").collect()) == [
        (1, "N", 1, 2, 3, 4, 5, "two\nlines"),
        (2, "S", 2, 0, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, MissingInputError),
        ("", EmptyCohortError),
        ("G1", EmptyCohortError),
        ("G1\n1", MissingColumnsError),
        (f"{HEADER}\nN;1;2;3;4;5;x;extra", MalformedInputError),
    ],
)
def test_invalid_inputs_raise_specific_errors(spark, tmp_path, content, error):
    if content is not None:
        (tmp_path / "class.csv").write_text(content)
    with pytest.raises(error):
        read_cohort(spark, f"{tmp_path}/class.csv")


TORN = 'N;1;2;3;4;5;"torn'
LONG = "N;1;2;3;4;5;x;extra"
STRAY = 'N;1;2;3;4;5;O"Neil'
SPANNING = 'N;1;2;3;4;5;"a\nb"'


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        ([TORN], "never closes"),
        ([TORN, LONG], "never closes"),
        ([LONG, TORN], "never closes"),
        ([TORN, TORN], "left open"),
        ([STRAY, LONG], "more than the 7 fields"),
        ([SPANNING, LONG], "more than the 7 fields"),
        ([f"{SPANNING};extra"], "more than the 7 fields"),
    ],
)
def test_malformed_rows_raise_instead_of_dropping_data(spark, tmp_path, lines, message):
    # The malformed lines are synthetic.
    valid_lines = "S;1;2;3;4;5;x\n" * 9
    (tmp_path / "class.csv").write_text(
        f"{HEADER}\n{valid_lines}" + "".join(f"{line}\n{valid_lines}" for line in lines)
    )
    with pytest.raises(MalformedInputError, match=message):
        read_cohort(spark, f"{tmp_path}/class.csv")


def test_rejects_files_with_mismatched_headers(spark, class_folder):
    (class_folder / "c.csv").write_text(f"{HEADER};more\nN;1;2;3;4;5;x;y\n")
    with pytest.raises(MalformedInputError, match="different headers"):
        read_cohort(spark, str(class_folder))


@pytest.mark.parametrize("line_end", ["\r\n", "\r"])
def test_parses_multiline_fields_across_splits_and_slices(
    spark, class_folder, as_if_large, line_end
):
    notes = (
        ["a\n\nb", '\n"\n;', "x\r\ny", "\n", '";"\n";"', "plain"] * 5
        if "\n" in line_end
        else ["a\rb", "c"]
    )
    quoted = ['"' + note.replace('"', '""') + '"' for note in notes]
    lines = [
        f"{note};1;{absences};3;4;5;{note}"
        for absences, note in enumerate([*quoted, 'O"Neil'], start=41)
    ]
    (class_folder / "c.csv").write_bytes(line_end.join([HEADER, *lines, ""]).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        cohort = sorted(
            read_cohort(
                spark, str(class_folder if "\n" in line_end else class_folder / "c.csv")
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.absences - row.student_id for row in cohort] == [
        0 if "\n" in line_end else 40
    ] * len(cohort)
    assert [(row.school, row.note) for row in cohort if row.absences > 40] == [
        (n, n) for n in [*notes, 'O"Neil']
    ]


def test_integers_keep_precision_and_null_markers_are_configurable(
    spark, tmp_path, capsys
):
    (tmp_path / "class.csv").write_text(
        f"{HEADER}\nN;1;2;3.5;n/a;5;{2**53 + 1}\nN;1;?;4;7;{10**19};\n"
    )
    default_rows = sorted(
        read_cohort(spark, f"{tmp_path}/class.csv")
        .select("G1", "absences", "G2", "G3", "note")
        .collect()
    )
    assert default_rows == [(3.5, "2", None, 5.0, 2**53 + 1), (4.0, "?", 7, 1e19, None)]
    custom_nulls_df = (
        read_cohort(spark, f"{tmp_path}/class.csv", ["?"])
        .orderBy("G1")
        .select("absences", "G2")
    )
    assert custom_nulls_df.collect() == [(2, "n/a"), (None, "7")]
    with pytest.raises(SystemExit, match="1"):
        main(["explain", "--input", f"{tmp_path}/class.csv", "--missing", "1", "2"])
    assert "No student has a value for: workload" in capsys.readouterr().err


def test_explain_reports_known_and_unknown_students(spark, class_folder, capsys):
    main(["explain", "--input", str(class_folder), "40", "41"])
    known_report, unknown_report = capsys.readouterr().out.strip().split("\n\n")
    assert (
        known_report.startswith("Student 40\n") and "attendance 40.000" in known_report
    )
    assert unknown_report == "Student 41 is not in the cohort."


def test_input_error_exits_with_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["explain", "--input", f"{tmp_path}/nothing", "1"])
    assert "There is no cohort" in capsys.readouterr().err


def test_import_files_writes_input_tables_for_roster_jobs(
    spark, class_folder, tmp_path
):
    (class_folder / "nothing.csv").write_text("\r\n")
    main(["import-files", "--input", str(class_folder), "--data", f"{tmp_path}/data"])
    import_log = read_rows(f"{tmp_path}/data", "roster_files").to_pylist()
    contents = {
        row["file_id"]: (class_folder / row["file_name"].split("/")[-1]).read_bytes()
        for row in import_log
    }
    expected_lines = roster_lines(
        {file_id: raw.decode().split("\n")[:-1] for file_id, raw in contents.items()}
    )
    assert_same_rows(read_rows(f"{tmp_path}/data", "roster_lines"), expected_lines)

    main(
        [
            "job",
            "roster_validate",
            "--data",
            f"{tmp_path}/data",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    statuses = read_rows(f"{tmp_path}/out", "roster_validate")["status"]
    assert sorted(statuses.to_pylist()) == ["empty", "ok", "ok"]


def test_job_applies_valid_options_and_rejects_unknown_options(
    spark, sample_dir, tmp_path, capsys
):
    command = [
        "job",
        "school_worklists",
        "--data",
        sample_dir,
        "--output",
        str(tmp_path),
        "--option",
    ]
    main([*command, "length=2"])
    assert set(read_rows(tmp_path, "school_worklists")["list_rank"].to_pylist()) == {
        1,
        2,
    }
    with pytest.raises(SystemExit, match="1"):
        main([*command, "k=2"])
    assert "length=25" in capsys.readouterr().err


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(catalog.discover_jobs()) and all(
        line.endswith(".") for line in lines
    )

"""Advise and segment student cohorts on Spark."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortwise import catalog
from cohortwise.errors import InputError
from cohortwise.functions.delimited import COMMON_MISSING_TOKENS
from cohortwise.limits import TRIGGER_SECONDS
from cohortwise.operators.advice import advise, student_report_expr
from cohortwise.operators.features import fit_statistics
from cohortwise.plans.exports import run_cohort
from cohortwise.session import build_session
from cohortwise.sources.class_files import read_class_files
from cohortwise.sources.cohort import read_cohort
from cohortwise.sources.exports import replace_table
from cohortwise.sources.tables import table_path


def _add_cohort_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="a Parquet table, or semicolon-separated files with a header",
    )
    help_suffix = (
        "may be repeated, and replaces the usual ones, such as NA, n/a and None"
    )
    parser.add_argument(
        "--missing",
        action="append",
        metavar="WORD",
        help=f"text for a missing value; {help_suffix}",
    )


def _get_missing_tokens(options: argparse.Namespace) -> Sequence[str]:
    return options.missing or COMMON_MISSING_TOKENS


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        run_cohort(spark, options.input, options.output, _get_missing_tokens(options))
    )


def _explain_command(spark: SparkSession, options: argparse.Namespace) -> None:
    cohort_df = read_cohort(spark, options.input, _get_missing_tokens(options))
    advice_df = advise(
        cohort_df.where(cohort_df["student_id"].isin(options.numbers)),
        fit_statistics(cohort_df),
    )
    reports = dict(
        advice_df.selectExpr("student_id", student_report_expr()).take(
            len(options.numbers)
        )
    )
    for student_id in options.numbers:
        print(
            reports.get(student_id, f"Student {student_id} is not in the cohort."),
            end="\n\n",
        )


def _import_files_command(spark: SparkSession, options: argparse.Namespace) -> None:
    for name, df in zip(
        ("roster_files", "roster_lines"), read_class_files(spark, options.input)
    ):
        replace_table(df, table_path(options.data, name))


def _job_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[options.name]
    job_dirs = (
        [options.data, options.output] if catalog.writes_tables(job) else [options.data]
    )
    if options.follow:
        spark.conf.set(TRIGGER_SECONDS.setting, options.follow)
    path = table_path(options.output, options.name)
    replace_table(
        job(spark, *job_dirs, **_parse_job_options(job, options.option)), path
    )
    print(f"Wrote {path}")


def _parse_job_options(
    job: catalog.Job, assignments: Sequence[str]
) -> dict[str, int | float]:
    defaults = catalog.get_default_options(job)
    overrides = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        try:
            overrides[name] = type(defaults[name])(value)
        except (KeyError, ValueError):
            supported = (
                ", ".join(f"{option}={default}" for option, default in defaults.items())
                or "none"
            )
            raise InputError(
                f"Cannot set {assignment}. This job's options and defaults: {supported}."
            ) from None
    return overrides


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="advise, segment and profile a cohort into ten CSV tables"
    )
    _add_cohort_options(run_parser)
    run_parser.add_argument("--output", required=True, help="the folder for the tables")
    run_parser.set_defaults(action=_run_command)

    explain_parser = subparsers.add_parser(
        "explain", help="print the reasoning for some students"
    )
    _add_cohort_options(explain_parser)
    explain_parser.add_argument(
        "numbers", type=int, nargs="+", metavar="student_number"
    )
    explain_parser.set_defaults(action=_explain_command)

    import_parser = subparsers.add_parser(
        "import-files", help="turn class files into the two roster tables"
    )
    import_parser.add_argument(
        "--input", required=True, help="the folder of class files"
    )
    import_parser.add_argument(
        "--data", required=True, help="the folder of input tables to write them to"
    )
    import_parser.set_defaults(action=_import_files_command)

    job_parser = subparsers.add_parser(
        "job", help="run one job and write its result as Parquet"
    )
    job_parser.add_argument("name", choices=catalog.discover_jobs(), metavar="name")
    job_parser.add_argument("--data", required=True, help="the folder of input tables")
    job_parser.add_argument(
        "--output", required=True, help="the folder for the result and the job's tables"
    )
    job_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as k=6",
    )
    job_parser.add_argument(
        "--follow",
        type=int,
        metavar="SECONDS",
        help="keep a stream running, at this interval",
    )
    job_parser.set_defaults(action=_job_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in sorted(catalog.discover_jobs().items()):
            print(f"{name:28}{catalog.get_job_description(job)}")
        return
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except InputError as error:
        parser.exit(1, f"{error}\n")

"""Command-line interface. Run with ``python -m cuadre`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cuadre.catalog import SHEETS
from cuadre.ingest.deliveries import IncompleteFetchError
from cuadre.ingest.extraction import Extraction
from cuadre.ingest.refresh import store_raw
from cuadre.plans.backfill import Backfill
from cuadre.plans.daily import run_daily
from cuadre.plans.dashboard import release_dashboard
from cuadre.plans.serving import dashboard_marts, publish
from cuadre.policy import CLOSING_DATE
from cuadre.quality.checks import ChecksFailedError
from cuadre.quality.queries import declared_tests_run
from cuadre.quality.suites import ERROR
from cuadre.registry import QUERIES
from cuadre.session import create_session
from cuadre.sources.files import NotWrittenError
from cuadre.sources.inputs import MissingColumnsError, read_input, read_single_workbook
from cuadre.sources.parquet import write_parquet
from cuadre.sources.releases import current_release
from cuadre.sources.settings import SettingsError, read_sheets
from cuadre.staging.extracted import register_staged_views, stage_extracted
from cuadre.staging.ledger import read_ledger
from cuadre.staging.views import register_views

_INPUT_ERRORS = (
    AnalysisException,
    ChecksFailedError,
    IncompleteFetchError,
    MissingColumnsError,
    NotWrittenError,
    SettingsError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on an input error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if options.command == "query":
        accepted_params = inspect.signature(QUERIES[options.name]).parameters
        for name in _get_query_arguments(options).keys() - accepted_params:
            parser.error(f"{options.name} takes no --{name.replace('_', '-')}")
    try:
        options.run(spark or create_session(), options)
    except _INPUT_ERRORS as error:
        print(f"cuadre: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cuadre", description="Bookkeeping analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    query_parser = add_command("query", _run_query_command)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output", help="where a job keeps its own tables, and resumes from"
    )
    query_parser.add_argument(
        "--as-of", help="the day the books are read at", **date_kwargs
    )
    query_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable amount"
    )

    sql_parser = add_command("sql", _run_sql_command)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--staged", action="store_true", help="the input is the output of stage"
    )
    for report_parser in (query_parser, sql_parser):
        report_parser.add_argument(
            "--save", help="write the whole result here rather than preview it"
        )

    adopt_parser = add_command("adopt", _run_adopt_command)
    adopt_parser.add_argument(
        "--workbook", required=True, type=int, help="the id to give the workbook"
    )
    adopt_parser.add_argument(
        "--output", required=True, help="folder for the raw tables"
    )

    extract_parser = add_command("extract", _run_extract_command)
    extract_parser.add_argument(
        "--output", required=True, help="folder of the extracted store"
    )
    extract_parser.add_argument(
        "--sheets", help="YAML file of sheet names and header rows"
    )

    stage_parser = add_command("stage", _run_stage_command)
    stage_parser.add_argument(
        "--output", required=True, help="folder for the staged sheets"
    )

    test_parser = add_command("test", _run_test_command)
    test_parser.add_argument(
        "--output", required=True, help="folder for the verdicts and offences"
    )
    test_parser.add_argument(
        "--suite", help="YAML file of tests to run instead of the standard ones"
    )

    for job_parser in (
        add_command("daily", _run_daily_command),
        add_command("dashboard", _run_dashboard_command),
    ):
        job_parser.add_argument("--lake", required=True, help="folder of the layers")
        job_parser.add_argument(
            "--build-on",
            help="an earlier run in the lake to continue from",
            **date_kwargs,
        )

    backfill_parser = add_command("backfill", _run_backfill_command)
    backfill_parser.add_argument(
        "--output", required=True, help="folder of the results and progress"
    )

    publish_parser = add_command("publish", _run_publish_command)
    publish_parser.add_argument(
        "--serving", required=True, help="folder that the dashboard reads"
    )
    publish_parser.add_argument(
        "--as-of", default=CLOSING_DATE, help="the version's date", **date_kwargs
    )
    return parser


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query."""
    _save_or_show(
        QUERIES[options.name](spark, options.input, **_get_query_arguments(options)),
        options,
    )


def _run_sql_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the staging and union views."""
    if options.staged:
        register_staged_views(current_release(spark, options.input))
    else:
        register_views(spark, options.input)
    _save_or_show(spark.sql(options.statement), options)


def _run_adopt_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make raw tables of one workbook's sheets, saved as Parquet under their own headers."""
    sheets = read_single_workbook(spark, options.input, options.workbook)
    print(f"use --input {store_raw(sheets, options.output).folder}")


def _run_extract_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store every named column of the configured sheets' good fetches."""
    sheets = read_sheets(options.sheets) if options.sheets else SHEETS
    extraction = Extraction(spark, options.output, sheets)
    _count_statuses(extraction.run(read_input(spark, options.input, "sheet_rows")))


def _run_stage_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage the latest fetches of an extracted store."""
    release = stage_extracted(Extraction(spark, options.input), options.output)
    print(
        f"staged {release.folder}, refusing {release.read('refused_sheets').count()} sheets"
    )


def _run_test_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run data tests on every workbook. Only those of severity error can fail the command."""
    test_results = declared_tests_run(
        spark, options.input, options.output, options.suite
    )
    if ERROR in _count_statuses(test_results):
        raise ChecksFailedError(
            f"data tests failed; see {options.output}", test_results
        )


def _run_dashboard_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh, test and publish all six dashboard marts with the run summary."""
    release = release_dashboard(
        spark, options.input, options.lake, build_on=options.build_on
    )
    print(f"published {release.folder}")


def _run_daily_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh, build, test and publish."""
    release = run_daily(spark, options.input, options.lake, build_on=options.build_on)
    print(f"published {release.folder}")


def _run_backfill_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay the run dates that are not finished yet."""
    backfill = Backfill(spark, options.input, options.output)
    backfill.run()
    print(f"{len(backfill.books.days())} dates finished in {backfill.books.root}")


def _run_publish_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the six dashboard marts."""
    campaigns = read_input(spark, options.input, "campaigns")
    marts = dashboard_marts(read_ledger(spark, options.input), campaigns, options.as_of)
    print(f"published {publish(marts, options.serving, options.as_of).folder}")


def _count_statuses(df: DataFrame) -> dict[str, int]:
    counts = dict(df.groupBy("status").count().orderBy("status").collect())
    print(", ".join(f"{count} {status}" for status, count in counts.items()))
    return counts


def _get_query_arguments(options: argparse.Namespace) -> dict[str, object]:
    query_args = {
        name: getattr(options, name) for name in ("output", "as_of", "strict")
    }
    return {name: value for name, value in query_args.items() if value}


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        write_parquet(df, options.save)
    else:
        df.show(truncate=40)

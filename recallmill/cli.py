"""Run the recall jobs and queries from the command line."""

import csv
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallmill.jobs.bi_extract import build_bi_extract
from recallmill.jobs.clean import build_fact_table, read_fact_table
from recallmill.jobs.dashboard import build_payload
from recallmill.jobs.events import build_event_table, read_event_table
from recallmill.jobs.extract import LandingZone
from recallmill.jobs.load import load_pages
from recallmill.jobs.refresh import refresh_outputs
from recallmill.plans import raw_profile
from recallmill.plans.paging import recorded_source
from recallmill.plans.selections import create_selection
from recallmill.plans.validation import run_publishing_checks
from recallmill.queries.catalog import QUERIES
from recallmill.queries.exploring import combined_drilldown
from recallmill.session import get_session
from recallmill.sources.lookups import Lookups
from recallmill.sources.pulls import FolderPullSource, TablePullSource, Pulls
from recallmill.sources.service import RecallService
from recallmill.sources.starter_lookups import write_starter_lookups
from recallmill.sources.tables import read_validated_table, table_path
from recallmill.sources.versions import resolve_current_folder, publish_table
from recallmill.vocabulary import PULL_YEARS, SIZE_BUCKETS

FOLDER_OPTION_HELP = {
    "data": "folder of input tables",
    "lookups": "folder of the lookup tables",
    "raw": "folder with raw_recalls, or the output of load",
    "facts": "the output of clean",
    "events": "the output of events",
    "output": "where to publish the result",
}


def init_lookups(spark: SparkSession, args: Namespace) -> None:
    """Write starter rules, state codes, missing-value tokens and date corrections."""
    write_starter_lookups(spark, args.output)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Pull the service, live or from recorded responses, and land its pages."""
    landing = LandingZone(spark, args.output)
    years = range(args.first_year, args.last_year + 1)
    if args.url:
        landing.pull(RecallService(args.url, years, args.open_ended), args.run_id)
        failed = landing.failed_ranges().where(F.col("run_id") == args.run_id)
    else:
        source = args.source or recorded_source(
            table_path(args.recorded, "api_responses")
        )
        landing.land(
            read_validated_table(spark, args.recorded, "api_responses"), source, years
        )
        failed = landing.failed_ranges()
    if not failed.isEmpty():
        report = _publish(failed, f"{args.output}/failed", "failed_ranges")
        raise SystemExit(
            f"Runs with incomplete years got no manifest. Those years: {report}"
        )


def load(spark: SparkSession, args: Namespace) -> None:
    """Flatten landed pages into the raw table."""
    print(load_pages(_pulls(spark, args).files(), args.output))


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a raw table without changing it, as CSV on the screen or with --output as a table."""
    report = raw_profile.profile_records(_read_raw_recalls(spark, args))
    if args.output:
        print(_publish(report, args.output, "profile"))
        return
    lines = csv.writer(sys.stdout, quoting=csv.QUOTE_NOTNULL)
    lines.writerow(report.columns)
    lines.writerows(
        report.orderBy("section", "column_name", F.desc("n")).toLocalIterator()
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw table into the fact table."""
    print(build_fact_table(spark, args.raw, Lookups(spark, args.lookups), args.output))


def events(spark: SparkSession, args: Namespace) -> None:
    """Roll the fact table up into the event table."""
    print(
        build_event_table(spark, args.facts, Lookups(spark, args.lookups), args.output)
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Check the built tables against known totals, and show what the charts leave out."""
    tables = read_fact_table(spark, args.facts), read_event_table(spark, args.events)
    checks = run_publishing_checks(
        _read_raw_recalls(spark, args), *tables, Lookups(spark, args.lookups)
    )
    publish_table(checks, args.output, "checks").show(truncate=False)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Summarise both tables into the dashboard's JSON payload."""
    print(
        build_payload(
            args.facts, args.events, _pulls(spark, args).manifests(), args.output
        )
    )


def bi_extract(spark: SparkSession, args: Namespace) -> None:
    """Publish both tables together for BI tools."""
    lookups = Lookups(spark, args.lookups)
    print(build_bi_extract(spark, args.facts, args.events, lookups, args.output))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load, clean, roll up and summarise in one run that resumes after a stop."""
    pulls = _pulls(spark, args)
    lookups = Lookups(spark, args.lookups)
    print(
        refresh_outputs(spark, pulls, lookups, args.output, resume=not args.start_over)
    )


def drilldown(spark: SparkSession, args: Namespace) -> None:
    """Publish the recalls behind any states, causes, dates and event sizes, newest first."""
    chosen = create_selection(
        spark, args.states, args.causes, (args.date_from, args.date_to)
    )
    recalls = combined_drilldown(spark, args.data, chosen, [args.buckets]).drop(
        "selection_id"
    )
    print(_publish(recalls, args.output, "drilldown"))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows; with --output, publish all of them."""
    function = QUERIES[args.name]
    if args.output and "output_dir" in inspect.signature(function).parameters:
        result = function(spark, args.data, output_dir=args.output)
    else:
        result = function(spark, args.data)
    if args.output:
        result = publish_table(result, f"{args.output}/result", args.name)
    result.show(args.rows, truncate=60)


def _publish(rows: DataFrame, location: str, name: str) -> str:
    """Publish all of ``rows``, and say how many they are and where."""
    count = publish_table(rows, location, name).count()
    return f"{count} rows in {table_path(resolve_current_folder(rows.sparkSession, location), name)}"


def _read_raw_recalls(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_validated_table(
        spark, resolve_current_folder(spark, args.raw), "raw_recalls"
    )


def _pulls(spark: SparkSession, args: Namespace) -> Pulls:
    if args.page_files:
        return FolderPullSource(spark, args.page_files)
    if args.page_tables:
        return TablePullSource(spark, args.page_tables)
    landing = LandingZone(spark, args.landing)
    if not landing.exists():
        raise SystemExit(f"Nothing has been extracted to {args.landing}")
    return landing


def build_parser() -> ArgumentParser:
    """The parser of all commands; each sets ``run`` to the function that carries it out."""
    parser = ArgumentParser(prog="recallmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *folders: str, from_pulls: bool = False) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        if from_pulls:
            pulls = options.add_mutually_exclusive_group(required=True)
            pulls.add_argument("--landing", help="the output of extract")
            pulls.add_argument(
                "--page-files", help="folders of JSON pages with a manifest.json"
            )
            pulls.add_argument(
                "--page-tables", help="folder with raw_pages and pull_manifests"
            )
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, help=FOLDER_OPTION_HELP[folder]
            )
        return options

    command(init_lookups, "output")

    options = command(extract, "output")
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="address of the live service")
    source.add_argument("--recorded", help="folder with api_responses")
    options.add_argument(
        "--source", help="the endpoint of all recorded runs, if they share one"
    )
    options.add_argument(
        "--run-id", type=int, help="names a live pull; repeat it to resume one"
    )
    options.add_argument("--first-year", type=int, default=PULL_YEARS[0])
    options.add_argument("--last-year", type=int, default=PULL_YEARS[-1])
    options.add_argument(
        "--open-ended", action="store_true", help="also fetch years beyond these"
    )

    command(load, "output", from_pulls=True)
    command(profile, "raw").add_argument("--output", help=FOLDER_OPTION_HELP["output"])
    command(clean, "raw", "lookups", "output")
    command(events, "facts", "lookups", "output")
    command(check, "raw", "facts", "events", "lookups", "output")
    command(dashboard, "facts", "events", "output", from_pulls=True)
    command(bi_extract, "facts", "events", "lookups", "output")

    options = command(refresh, "lookups", "output", from_pulls=True)
    options.add_argument(
        "--start-over", action="store_true", help="do not resume a stopped run"
    )

    options = command(drilldown, "data", "output")
    options.add_argument("--states", nargs="+", default=[], help="postal codes")
    options.add_argument("--causes", nargs="+", default=[])
    options.add_argument("--buckets", nargs="+", default=[], choices=SIZE_BUCKETS)
    options.add_argument("--date-from", type=date.fromisoformat)
    options.add_argument("--date-to", type=date.fromisoformat)

    options = command(query, "data")
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    options.add_argument("--output", help=FOLDER_OPTION_HELP["output"])
    options.add_argument("--rows", type=int, default=50, help="how many rows to show")

    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:30} {function.__doc__}")
        return
    if args.command == "extract" and args.url and args.run_id is None:
        parser.error("a live pull needs --run-id")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("recallmill").setLevel(logging.INFO)
    args.run(get_session(), args)

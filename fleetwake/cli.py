"""Command-line interface: ``python -m fleetwake <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics.series import STATISTICS
from fleetwake.catalog import BUILT_IN_CATALOG
from fleetwake.functions.times import EARLIEST_EVENT_TIME
from fleetwake.jobs.archive import archive_uploads, close_label
from fleetwake.jobs.assessment import assess_fleets
from fleetwake.jobs.ingest import ingest_traces
from fleetwake.jobs.inquiry import Inquiry
from fleetwake.jobs.reports import write_reports
from fleetwake.plans import all_queries
from fleetwake.session import build_session
from fleetwake.sources.store import ARCHIVED_FILES, ReportStore
from fleetwake.streaming.ingest import TraceIngestStream

_DATA_DIR_HELP = "the folder that holds raw_events.parquet and the other tables"
_OUTPUT_HELP = "a new folder to write the result to, in place of showing its first rows"

_INQUIRY_METHODS = (
    "vehicles",
    "series",
    "resample",
    "statistic",
    "count",
    "brackets",
    "trace",
    "endpoints",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        options.action(build_session(options.master), options)
    except (AnalysisException, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ReportStore(spark, options.root, options.label)
    if options.archive and store.has(ARCHIVED_FILES):
        close_label(spark, options.root, store.label)
        print(f"label {store.label} was complete already; new files need a new label")
        return

    result = ingest_traces(spark, options.root, store.label, by_date=options.by_date)
    print(
        f"{result.loaded} lines loaded, {result.rejected} rejected, {result.unknown_name} of unknown names"
    )
    if options.command == "run":
        write_reports(spark, options.root, store.label)
    if options.archive:
        close_label(spark, options.root, store.label, result.uploads)
    print(f"tables are in {store.folder}")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    print(f"tables are in {write_reports(spark, options.root, options.label).folder}")


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = TraceIngestStream(spark, options.store)
    if reused_path_count := stream.catch_up(options.root, options.archive).count():
        print(
            f"{reused_path_count} files were left in the inbox, because their paths have been loaded before"
        )
    print(f"the signals in {stream.folder} are at version {stream.table.version}")


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    print(f"{archive_uploads(spark, options.root).count()} files moved")


def _run_assess(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        f"tables are in {assess_fleets(spark, options.data_dir, options.label, options.output_root).folder}"
    )


def _run_ask(spark: SparkSession, options: argparse.Namespace) -> None:
    inquiry = Inquiry(
        spark, options.root, options.label, options.vehicle, options.begin, options.end
    )
    method = getattr(inquiry, options.question)
    _write_or_show(
        method(
            *(getattr(options, name) for name in inspect.signature(method).parameters)
        ),
        options,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetwake", description="Fleet telemetry analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    parsers = {}
    for name, action, help_text in (
        (
            "ingest",
            _run_ingest,
            "load the waiting trace files into the signal tables of a label",
        ),
        ("report", _run_report, "build Trips and Stops from the signals of a label"),
        ("run", _run_ingest, "ingest and report under one label"),
        (
            "catch-up",
            _run_catch_up,
            "append the trace files that no earlier catch-up took to a running store",
        ),
        ("archive", _run_archive, "move all waiting trace files to digested/"),
    ):
        parsers[name] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        parsers[name].add_argument(
            "root", help="the folder that holds ingest/<vehicle>/*.gz"
        )
        parsers[name].set_defaults(action=action)
    for name in ("ingest", "run"):
        parsers[name].add_argument(
            "--label", help="the report label; by default the current UTC minute"
        )
        parsers[name].add_argument(
            "--by-date",
            action="store_true",
            help="also partition each signal's table by date",
        )
    for name in ("ingest", "run", "catch-up"):
        parsers[name].add_argument(
            "--archive",
            action="store_true",
            help="move the files to digested/ afterwards",
        )
    parsers["report"].add_argument(
        "--label", required=True, help="the label of an earlier ingest"
    )
    parsers["catch-up"].add_argument(
        "store", help="the folder for the tables and the saved progress"
    )

    assess_parser = subparsers.add_parser(
        "assess",
        help="store each fleet's findings from a folder of tables under a label",
    )
    assess_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    assess_parser.add_argument(
        "--label", help="the report label; by default the current UTC minute"
    )
    assess_parser.add_argument(
        "--output-root",
        help="where the label's folder goes; by default beside the tables",
    )
    assess_parser.set_defaults(action=_run_assess)
    _add_inquiry_subcommands(
        subparsers.add_parser(
            "ask", help="answer a question from the signals of a label"
        )
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="as shown by the list command",
    )
    query_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    query_parser.set_defaults(action=_run_query)
    subparsers.add_parser("list", help="show the ready-made queries")
    return parser


def _add_inquiry_subcommands(ask_parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per ``Inquiry`` method. Parameters with defaults become optional flags."""
    ask_parser.add_argument("root", help="the folder of an earlier ingest")
    ask_parser.add_argument("label", help="the label of that ingest")
    ask_parser.set_defaults(action=_run_ask)
    argument_specs = {
        "signal": {"choices": [signal.name for signal in BUILT_IN_CATALOG]},
        "name": {"choices": list(STATISTICS)},
        "order": {"choices": ["ASC", "DESC"]},
        "seconds": {"type": int},
        "value": {"type": _parse_label_or_number},
    }
    subparsers = ask_parser.add_subparsers(dest="question", required=True)
    for name in _INQUIRY_METHODS:
        method = getattr(Inquiry, name)
        subparser = subparsers.add_parser(name, help=inspect.getdoc(method))
        for param in list(inspect.signature(method).parameters.values())[1:]:
            arg_name = param.name if param.default is param.empty else f"--{param.name}"
            subparser.add_argument(
                arg_name, default=param.default, **argument_specs[param.name]
            )
        subparser.add_argument(
            "--vehicle",
            action="append",
            help="a vehicle's id; may be repeated; by default all",
        )
        subparser.add_argument(
            "--begin",
            default=EARLIEST_EVENT_TIME,
            help="an ISO date or time, in UTC by default",
        )
        subparser.add_argument("--end", help="likewise, and inclusive")
        subparser.add_argument("--output", help=_OUTPUT_HELP)


def _parse_label_or_number(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text

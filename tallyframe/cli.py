"""Count CSV records by their columns; report, remember and save the results."""

from __future__ import annotations

import inspect
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyframe.categories import format_calculated_sets, format_categories
from tallyframe.jobs.curation import curate_report
from tallyframe.jobs.loading import load_with_quarantine
from tallyframe.jobs.report import REPORT_TABLE, write_csv_report
from tallyframe.jobs.saving import save_all
from tallyframe.jobs.service import LOG_TABLE, CountService, read_reply
from tallyframe.queries import all_queries
from tallyframe.sources.csv_files import CsvDataset
from tallyframe.sources.filesystem import Location
from tallyframe.sources.jdbc import SETTINGS_PREFIX, Database
from tallyframe.sources.versions import VersionedFolder
from tallyframe.store.counts import CountStore
from tallyframe.store.history import CountHistory
from tallyframe.streaming.exports import (
    COUNTS_TABLE,
    start_csv_counts,
    watch_csv_folder,
)

RESULT_TABLE = "result"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM only interprets larger methods, and rows of two dozen columns come close to this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the call site of every expression takes about half the time of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARGUMENTS = {
    "source": {"help": "a CSV file, or a folder of files that share one header"},
    "--by": {
        "nargs": "+",
        "required": True,
        "metavar": "CATEGORY",
        "help": "one or two header names",
    },
    "--store": {
        "required": True,
        "help": "the folder that remembers this source's counts",
    },
    "--output": {"required": True, "help": "the folder to publish the result in"},
    "--commands": {"required": True, "help": "a Parquet table of commands"},
    "--refresh": {
        "action": "store_true",
        "help": "count again even if the result is remembered",
    },
    "--save": {
        "action": "store_true",
        "help": "then save every remembered result to SQL",
    },
    "--interval": {
        "help": "keep running, and look for new files this often, such as '1 minute'"
    },
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day such as 2017-02-28",
    },
    "command_id": {"type": int, "help": "a command of the log"},
    "name": {"help": "the query, as listed by 'queries'"},
    "data_dir": {"help": "the folder of the crime tables"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A request that is refused gives exit status 2, and its reason on standard error."""
    args = _build_parser().parse_args(argv)
    settings = SESSION_DEFAULTS | dict(args.conf)
    spark = (
        SparkSession.builder.appName("tallyframe").config(map=settings).getOrCreate()
    )
    try:
        args.run(spark, args)
    except (ValueError, FileNotFoundError, AnalysisException) as refusal:
        print(refusal, file=sys.stderr)
        return 2
    except BrokenPipeError:
        # The reader, such as head, has seen enough. Python would complain again when it flushes at exit.
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
    return 0


def categories(spark: SparkSession, args: Namespace) -> None:
    """List the columns that a source can be counted by."""
    print(format_categories(CsvDataset.from_path(spark, args.source).header))


def count(spark: SparkSession, args: Namespace) -> None:
    """Print a titled report, and remember its counts."""
    service = _create_service(
        spark, args, _create_database(spark) if args.save else None
    )
    _print_rows(service.count(args.by, args.refresh).orderBy("pos").select("line"))
    if args.save:
        _print_rows(service.save().select("receipt"))


def calculated(spark: SparkSession, args: Namespace) -> None:
    """List the remembered counts."""
    print(format_calculated_sets(CountStore(spark, args.store).sets()))


def save(spark: SparkSession, args: Namespace) -> None:
    """Replace one SQL table per remembered result."""
    _print_rows(
        save_all(CountStore(spark, args.store), _create_database(spark)).select(
            "receipt"
        )
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Write a report of any length as text files, and print their folder."""
    print(write_csv_report(spark, args.source, args.by, args.output))


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a source into Parquet, quarantine its broken lines, and print the lines per status."""
    export = CsvDataset.numbered(spark, args.source)
    account = load_with_quarantine(
        export.lines, export.header, VersionedFolder(spark, args.output)
    )
    _print_rows(account.groupBy("status").sum("n_lines").orderBy("status"))


def sessions(spark: SparkSession, args: Namespace) -> None:
    """Run a log of users' commands, publish what each did beside the reports, and print where that log is."""
    service = _create_service(spark, args, Database.from_settings(spark))
    folder = VersionedFolder(spark, args.output)
    service.publish_sessions(spark.read.parquet(args.commands), folder)
    print(*folder.latest().folders(LOG_TABLE))


def reply(spark: SparkSession, args: Namespace) -> None:
    """Print one command's whole reply from the output of 'sessions'."""
    _print_rows(
        read_reply(VersionedFolder(spark, args.output), args.command_id)
        .orderBy("pos")
        .select("line")
    )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Write a report that counts each id once and merges spellings, and print its folder."""
    curate_report(CsvDataset.numbered(spark, args.source), args.by, args.output)
    print(*VersionedFolder(spark, args.output).latest().folders(REPORT_TABLE))


def history(spark: SparkSession, args: Namespace) -> None:
    """Print a report as it stood on a past day, from a stored history."""
    past = CountHistory(VersionedFolder(spark, args.store), args.by).report(args.day)
    _print_rows(past.orderBy("pos").select("line"))


def watch(spark: SparkSession, args: Namespace) -> None:
    """Add a folder's new files to a running count, and print where that is."""
    header = CsvDataset.from_path(spark, args.source).header
    folder = VersionedFolder(spark, args.output)
    start_csv_counts(
        watch_csv_folder(spark, args.source), header, args.by, folder, args.interval
    ).awaitTermination()
    print(*folder.latest().folders(COUNTS_TABLE))


def queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made analyses of the crime tables."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function)}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of those analyses and write its result. What it stores is kept in 'store' below the output."""
    known = all_queries()
    if args.name not in known:
        raise ValueError(f"there is no query named {args.name!r}")
    stores = "folder" in inspect.signature(known[args.name]).parameters
    options = {"folder": f"{args.output}/store"} if stores else {}
    _publish(known[args.name](spark, args.data_dir, **options), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyframe", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(title="commands", required=True)

    def add(run: Callable[[SparkSession, Namespace], None], *arguments: str) -> None:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in arguments:
            command.add_argument(name, **_ARGUMENTS[name])

    add(categories, "source")
    add(count, "source", "--by", "--store", "--refresh", "--save")
    add(calculated, "--store")
    add(save, "--store")
    add(report, "source", "--by", "--output")
    add(load, "source", "--output")
    add(sessions, "source", "--commands", "--store", "--output")
    add(reply, "command_id", "--output")
    add(curate, "source", "--by", "--output")
    add(history, "--by", "--store", "--day")
    add(watch, "source", "--by", "--output", "--interval")
    add(queries)
    add(query, "name", "data_dir", "--output")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _create_service(
    spark: SparkSession, args: Namespace, database: Database | None
) -> CountService:
    store = CountStore(
        spark, args.store, source=Location(spark, args.source).absolute()
    )
    return CountService(CsvDataset.from_path(spark, args.source), store, database)


def _create_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise ValueError(f"saving needs a database; set {SETTINGS_PREFIX}url")
    return database


def _print_rows(rows: DataFrame) -> None:
    for row in rows.toLocalIterator():
        print(*row)


def _publish(result: DataFrame, output: str) -> None:
    folder = VersionedFolder(result.sparkSession, output)
    folder.replace(RESULT_TABLE, result)
    print(*folder.latest().folders(RESULT_TABLE))

"""Shared CLI options and helpers for opening the resources they refer to."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.paths import DEFAULT_SCHEMA
from wakeline.operators.cleaning import Export
from wakeline.plans.mirror import Mirror
from wakeline.plans.raw_log import RawLog
from wakeline.sources.csv_files import read_export
from wakeline.sources.store import TableStore

Handler = Callable[[SparkSession, Namespace], int | None]

MAX_DISPLAY_ROWS = 100


def add_command(
    subparsers, handler: Handler, *shared_options: Callable[[ArgumentParser], None]
) -> ArgumentParser:
    """Register a subcommand named after its handler, using the handler's docstring as help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in shared_options:
        add_options(parser)
    return parser


def csv_dir(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--csv-dir", required=True, help="folder with one CSV export per table"
    )
    parser.add_argument(
        "--single-line-cells",
        dest="line_breaks",
        action="store_false",
        help="no cell holds a line break, so that a large file can be read in parallel",
    )


def open_export(spark: SparkSession, args: Namespace) -> Export:
    return read_export(spark, args.csv_dir, line_breaks=args.line_breaks)


def out_dir(parser: ArgumentParser) -> None:
    parser.add_argument("--out-dir", required=True, help="folder to write to")


def source(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder of the source tables")


def target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="folder of the raw log and the mirror"
    )


def open_mirror(spark: SparkSession, args: Namespace) -> Mirror:
    """Open the mirror at ``--target``, or exit if it has no raw log yet."""
    store = TableStore(spark, args.target)
    if not store.latest_version():
        raise SystemExit(f"{args.target} holds no raw log; run load or sync first")
    return Mirror(RawLog(store))


def schema(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema",
        default=DEFAULT_SCHEMA,
        help="the folder above the table folders of the change files (default: %(default)s)",
    )


def landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder below which change files land"
    )
    schema(parser)


def strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable number, not quarantine it",
    )


def interval(default: timedelta) -> Callable[[ArgumentParser], None]:
    """Return a function that adds ``--interval`` and ``--once`` to a streaming command."""

    def minutes(value: str) -> timedelta:
        if float(value) <= 0:
            raise ValueError(value)
        return timedelta(minutes=float(value))

    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--interval",
            type=minutes,
            default=default,
            help=f"minutes from run to run (default: {default / timedelta(minutes=1):g})",
        )
        parser.add_argument("--once", action="store_true", help="catch up, then exit")

    return add_options


def run_streaming_query(
    args: Namespace, start_query: Callable[[timedelta | None], StreamingQuery]
) -> None:
    start_query(None if args.once else args.interval).awaitTermination()


def show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=60)

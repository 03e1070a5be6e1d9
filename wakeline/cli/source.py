"""Source-side commands, from loading a CSV export to writing change files."""

import os
from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from wakeline.cli import options
from wakeline.functions.clock import utc_now
from wakeline.functions.paths import INCLUDE_ALL_RULES
from wakeline.plans import order_changes
from wakeline.plans import prepare as preparation
from wakeline.plans import replay as replaying
from wakeline.plans.capture import ChangeCapture
from wakeline.plans.chain import run_pipeline
from wakeline.plans.mirror_checks import count_live_rows
from wakeline.plans.prepare import SplitConfig
from wakeline.plans.source_tables import SourceTables
from wakeline.session import materialize
from wakeline.sources.batch_files import read_batch_files
from wakeline.sources.database import Database
from wakeline.streaming.capture import CAPTURE_INTERVAL, follow_database, follow_source
from wakeline.streaming.replay import REPLAY_INTERVAL, replay_steadily


def add_commands(subparsers) -> None:
    split_parsers = [
        options.add_command(
            subparsers, prepare, options.csv_dir, options.source, options.out_dir
        ),
        options.add_command(subparsers, chain, options.csv_dir, options.out_dir),
    ]
    for parser in split_parsers:
        parser.add_argument("--initial-pct", type=int, default=SplitConfig.initial_pct)
        parser.add_argument("--batch-size", type=int, default=SplitConfig.batch_size)

    parser = options.add_command(subparsers, subset, options.csv_dir, options.out_dir)
    parser.add_argument(
        "--orders", type=int, required=True, help="how many to keep; 0 keeps all"
    )
    parser.add_argument("--seed", type=int, default=42)

    parser = options.add_command(subparsers, replay, options.source)
    parser.add_argument(
        "--batch-dir", help="default: the batches of the latest prepare"
    )
    parser.add_argument("--max-batches", type=int, help="default: all that are ready")
    options.add_command(
        subparsers, trickle, options.source, options.interval(REPLAY_INTERVAL)
    )

    for handler in (demo_deliver, demo_delete, add_payments):
        options.add_command(subparsers, handler, options.source)

    database_help = (
        "database to {}, as user $WAKELINE_DB_USER with $WAKELINE_DB_PASSWORD"
    )
    parser = options.add_command(subparsers, bulk_load, options.source)
    parser.add_argument("--jdbc-url", required=True, help=database_help.format("fill"))

    shared_options = (
        options.source,
        options.landing,
        options.interval(CAPTURE_INTERVAL),
    )
    parser = options.add_command(subparsers, capture, *shared_options)
    parser.add_argument(
        "--jdbc-url", help=database_help.format("capture through --source")
    )
    parser.add_argument("--full-load", action="store_true", help="send all rows again")
    parser.add_argument(
        "--include",
        nargs=2,
        action="append",
        metavar=("SCHEMA", "TABLE"),
        help="capture only tables that match such a rule, in which %% stands for any text",
    )


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Load the oldest orders from a CSV export and write the rest as replay batches."""
    source = SourceTables(spark, args.source)
    split_config = SplitConfig(args.initial_pct, args.batch_size)
    result = preparation.prepare_from_csv(
        source, args.csv_dir, args.out_dir, split_config, args.line_breaks
    )
    dropped_df = source.store.snapshot().read(preparation.DROPPED_LINES_TABLE)
    options.show("Rows loaded", source.read().groupBy("src_table").count())
    options.show(
        "Lines dropped", dropped_df.groupBy("src_table", "reason").sum("line_count")
    )
    print(f"{result.batches} batches are in {result.batch_folder}")


def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from a CSV export to the mirror in <out-dir>/warehouse."""
    split_config = SplitConfig(args.initial_pct, args.batch_size)
    result = run_pipeline(
        spark, options.open_export(spark, args), args.out_dir, split_config
    )
    options.show("Mirror rows", count_live_rows(result.mirror.rows(columns=[])))


def subset(spark: SparkSession, args: Namespace) -> None:
    """Write a sample of the orders in a CSV export, along with their related rows."""
    csv_export = options.open_export(spark, args)
    subset_df = preparation.write_practice_subset(
        csv_export, args.out_dir, args.orders, args.seed
    )
    options.show("Rows kept", subset_df.groupBy("src_table").count())


def replay(spark: SparkSession, args: Namespace) -> None:
    """Apply the replay batches that follow the stored cursor."""
    batch_files = read_batch_files(spark, args.batch_dir) if args.batch_dir else None
    result = replaying.replay(
        SourceTables(spark, args.source), batch_files, args.max_batches
    )
    print(f"{result.status}: the last applied batch is {result.last_batch}")


def trickle(spark: SparkSession, args: Namespace) -> None:
    """Continuously apply one replay batch per interval."""
    options.run_streaming_query(
        args, partial(replay_steadily, SourceTables(spark, args.source))
    )


def demo_deliver(spark: SparkSession, args: Namespace) -> None:
    """Mark all undelivered demo orders as delivered."""
    updated_df = order_changes.deliver_demo_orders(
        SourceTables(spark, args.source), utc_now()
    )
    print(f"{updated_df.count()} demo orders delivered")


def demo_delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the newest demo order with its items and payments."""
    order_id, _ = order_changes.delete_newest_demo_order(
        SourceTables(spark, args.source)
    )
    print("no demo order found" if order_id is None else f"deleted {order_id}")


def add_payments(spark: SparkSession, args: Namespace) -> None:
    """Insert a card payment for the total of each order that has items but no payment."""
    inserted_df = order_changes.create_missing_payments(
        SourceTables(spark, args.source)
    )
    print(f"{inserted_df.count()} payments added")


def bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Bulk load the source tables into empty database tables."""
    _database_from_args(args).insert(
        materialize(SourceTables(spark, args.source).read())
    )


def capture(spark: SparkSession, args: Namespace) -> None:
    """Write a full load followed by incremental changes as change files."""
    source = SourceTables(spark, args.source)
    change_capture = ChangeCapture(
        source, args.landing, args.schema, args.include or INCLUDE_ALL_RULES
    )
    if args.jdbc_url:
        start_query = partial(
            follow_database, change_capture, _database_from_args(args)
        )
    else:
        start_query = partial(follow_source, change_capture)
    if args.full_load and source.store.latest_version():
        change_capture.full_load()
    options.run_streaming_query(args, start_query)


def _database_from_args(args: Namespace) -> Database:
    env_vars = {"user": "WAKELINE_DB_USER", "password": "WAKELINE_DB_PASSWORD"}
    credentials = {
        name: os.environ[key] for name, key in env_vars.items() if key in os.environ
    }
    return Database(args.jdbc_url, credentials)

"""Command for maintaining a streaming view over the raw log."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from wakeline.cli import options
from wakeline.plans.raw_log import LOAD_INTERVAL
from wakeline.sources.store import TableStore
from wakeline.streaming import monitors
from wakeline.streaming.mirrors import CommitOrderMirror, PerLoadMirror
from wakeline.tables import ITEMS, ORDERS

VIEWS = {
    "change-rates": monitors.ChangeRateMonitor,
    "feed-sessions": monitors.FeedSessionMonitor,
    "first-copies": monitors.DeduplicatedChanges,
    "seller-totals": monitors.SellerTotals,
    "unpaid-orders": monitors.UnpaidOrders,
    "processing-stays": monitors.ProcessingIntervals,
    "orders-by-load": partial(PerLoadMirror, table=ORDERS),
    "items-by-commit": partial(CommitOrderMirror, table=ITEMS),
}


def add_commands(subparsers) -> None:
    shared_options = (options.target, options.out_dir, options.interval(LOAD_INTERVAL))
    options.add_command(subparsers, watch, *shared_options).add_argument(
        "view", choices=VIEWS
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view over the raw log in its own folder; with --once, show it."""
    view = VIEWS[args.view](TableStore(spark, args.out_dir))
    options.run_streaming_query(
        args, partial(view.follow_log, options.open_mirror(spark, args).log)
    )
    options.show(args.view, view.read())

"""Commands that load and maintain the raw log and the mirror."""

from argparse import Namespace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from wakeline.cli import options
from wakeline.functions.clock import utc_now
from wakeline.plans import evolution, mirror_upkeep
from wakeline.plans.mirror import Mirror
from wakeline.plans.mirror_checks import count_events, count_live_rows
from wakeline.plans.publication import MirrorPublisher
from wakeline.plans.raw_log import LOAD_INTERVAL, RETENTION, PendingEventsError, RawLog
from wakeline.plans.release import release_quarantine
from wakeline.plans.run_history import LOAD_TASK, SUCCEEDED
from wakeline.sources.folder import Folder
from wakeline.sources.store import TableStore
from wakeline.sources.topic import TOPIC_PREFIX, subscribe
from wakeline.streaming import sync as syncing
from wakeline.streaming.topic import follow_topics
from wakeline.tables import ColumnType, TableSpec


def add_commands(subparsers) -> None:
    streaming_options = (
        options.target,
        options.strict,
        options.interval(LOAD_INTERVAL),
    )
    options.add_command(subparsers, sync, options.landing, *streaming_options)
    parser = options.add_command(subparsers, sync_topics, *streaming_options)
    parser.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    parser.add_argument(
        "--prefix", default=TOPIC_PREFIX, help="of the tables' topic names"
    )

    parser = options.add_command(subparsers, load, options.landing, options.target)
    parser.add_argument(
        "--again", action="store_true", help="empty the log and load every file"
    )

    parser = options.add_command(subparsers, merge, options.target, options.strict)
    parser.add_argument(
        "--loaded-before", type=datetime.fromisoformat, help="a time in UTC"
    )
    parser.add_argument(
        "--per-load", action="store_true", help="one run per load, not one for all"
    )

    for handler in (expire, archive):
        parser = options.add_command(subparsers, handler, options.target)
        parser.add_argument(
            "--days", type=float, default=RETENTION.days, help="days to keep"
        )
    options.add_command(subparsers, repair, options.target, options.csv_dir)
    parser = options.add_command(subparsers, rebuild, options.target)
    parser.add_argument(
        "--force", action="store_true", help="lose the rows whose events expired"
    )
    for handler in (evolve, release):
        options.add_command(subparsers, handler, options.target)

    parser = options.add_command(subparsers, add_table, options.target)
    parser.add_argument("name")
    parser.add_argument(
        "--key", nargs="+", required=True, help="the columns of the primary key"
    )
    parser.add_argument(
        "--column",
        nargs=2,
        action="append",
        required=True,
        metavar=("NAME", "KIND"),
        help="once per column; the kinds are text, int, money and time",
    )
    parser = options.add_command(subparsers, publish, options.target, options.out_dir)
    parser.add_argument("--database", default="mirror", help="default: %(default)s")


def sync(spark: SparkSession, args: Namespace) -> None:
    """Continuously load new change files and merge them into the mirror."""
    raw_log = RawLog(TableStore(spark, args.target), args.schema, args.interval)
    feed = syncing.create_landing_feed(raw_log, Folder(spark, args.landing))
    options.run_streaming_query(
        args, partial(syncing.sync, Mirror(raw_log), feed, strict=args.strict)
    )


def sync_topics(spark: SparkSession, args: Namespace) -> None:
    """Continuously load change events from Kafka topics and merge them into the mirror."""
    mirror = Mirror(RawLog(TableStore(spark, args.target)))
    messages_df = subscribe(spark, args.servers, args.prefix)
    merge_pending = partial(syncing.merge_with_retries, mirror, args.strict)
    start_query = partial(
        follow_topics,
        mirror.log,
        messages_df,
        prefix=args.prefix,
        after_load=merge_pending,
    )
    options.run_streaming_query(args, start_query)


def load(spark: SparkSession, args: Namespace) -> None:
    """Append the change files that have not been loaded yet to the raw log."""
    raw_log = RawLog(TableStore(spark, args.target), args.schema)
    landing = Folder(spark, args.landing)
    mirror = Mirror(raw_log)
    started_at = utc_now()
    previous_event_id = raw_log.last_event_id()
    mirror.create()
    with mirror.history.recording_failure(LOAD_TASK, started_at):
        if args.again:
            raw_log.reload_folder(landing)
        else:
            raw_log.load_folder(landing)
    mirror.history.record(LOAD_TASK, SUCCEEDED, [started_at])
    options.show("Events loaded", count_events(raw_log.events(after=previous_event_id)))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Atomically merge the pending events into all mirror tables."""
    run_time = None if args.per_load else utc_now()
    print(
        options.open_mirror(spark, args)
        .merge(run_time, args.loaded_before, args.strict)
        .state
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the mirror from the raw log in a single run."""
    mirror = options.open_mirror(spark, args)
    mirror.rebuild(utc_now(), args.force)
    options.show("Mirror rows", count_live_rows(mirror.rows(columns=[])))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete expired events from the raw log; abort if any of them have not been merged."""
    mirror = options.open_mirror(spark, args)
    mirror.create()
    try:
        options.show("Events", mirror.log.expire(utc_now(), timedelta(args.days)))
    except PendingEventsError as error:
        raise SystemExit(str(error)) from error


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move soft-deleted rows past the retention period from the mirror to an archive table."""
    cutoff = utc_now() - timedelta(days=args.days)
    archived_df = mirror_upkeep.archive_deleted(
        options.open_mirror(spark, args), cutoff
    )
    options.show("Rows in the archive", archived_df.groupBy("src_table").count())


def repair(spark: SparkSession, args: Namespace) -> None:
    """Update the mirror's live rows to match a full CSV export of the source."""
    mirror = options.open_mirror(spark, args)
    csv_export = options.open_export(spark, args)
    actions_df = mirror_upkeep.repair_mirror(mirror, csv_export, utc_now())
    options.show("Rows", actions_df.groupBy("src_table", "action").count())


def evolve(spark: SparkSession, args: Namespace) -> None:
    """Add the source's new columns to the mirror, and backfill them from the raw log."""
    for table, columns in evolution.evolve_schema(
        options.open_mirror(spark, args)
    ).items():
        for name, column_type in columns.items():
            print(f"added {table}.{name} {column_type.value}")


def add_table(spark: SparkSession, args: Namespace) -> None:
    """Add a table from the feed to the mirror and backfill it from already merged events."""
    columns = {name: ColumnType[type_name.upper()] for name, type_name in args.column}
    table = TableSpec(args.name, tuple(args.key), columns)
    options.open_mirror(spark, args).add_table(table, utc_now())


def release(spark: SparkSession, args: Namespace) -> None:
    """Merge the quarantined events, treating unparseable numbers as null."""
    outcomes_df = release_quarantine(options.open_mirror(spark, args), utc_now())
    options.show("Events", outcomes_df.groupBy("src_table", "outcome").count())


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish or refresh the mirror as ordinary tables in the session's catalog."""
    MirrorPublisher(spark, args.database, args.out_dir).refresh(
        options.open_mirror(spark, args)
    )

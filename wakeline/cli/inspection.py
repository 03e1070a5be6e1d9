"""Read-only commands: checks, SQL, exports and predefined queries."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.cli import options
from wakeline.functions.clock import utc_now
from wakeline.functions.sql import text
from wakeline.operators.cleaning import clean_export
from wakeline.operators.rows import filter_by_tables
from wakeline.plans import export_checks, mirror_checks
from wakeline.plans.capture import ChangeCapture
from wakeline.plans.order_changes import DEMO_PREFIX
from wakeline.plans.prepare import OBSOLETE_BATCH_FOLDERS_KEY
from wakeline.plans.raw_log import LOADED_FILES_TABLE, RETENTION
from wakeline.plans.reclaim import list_landed_files, with_expiry_outcome
from wakeline.plans.run_history import find_failing_tasks, get_recent_task_runs
from wakeline.plans.source_tables import SourceTables
from wakeline.queries.catalog import discover_queries
from wakeline.session import materialize
from wakeline.sources.csv_files import format_csv_rows, write_export
from wakeline.sources.folder import Folder
from wakeline.tables import ALL_TABLES, ITEMS, ORDERS, PAYMENTS


def add_commands(subparsers) -> None:
    options.add_command(subparsers, check, options.target)
    options.add_command(subparsers, check_export, options.csv_dir)
    options.add_command(subparsers, export, options.target, options.out_dir)

    sql_parser = options.add_command(subparsers, sql, options.target)
    sql_parser.add_argument("statement")
    query_parser = options.add_command(subparsers, query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder of the dataset's Parquet tables"
    )
    obsolete_parser = options.add_command(
        subparsers, obsolete, options.target, options.landing
    )
    obsolete_parser.add_argument(
        "--source", help="folder of the source tables, if they feed the landing"
    )
    obsolete_parser.add_argument(
        "--days", type=float, default=RETENTION.days, help="to keep landed files"
    )
    for parser in (sql_parser, query_parser, obsolete_parser):
        parser.add_argument(
            "--out-dir", help="write all rows to this new folder, as Parquet"
        )


def check(spark: SparkSession, args: Namespace) -> int:
    """Summarise the raw log and the mirror; fail if any task's latest run failed."""
    mirror = options.open_mirror(spark, args)
    snapshot = mirror.store.snapshot()
    events_df = mirror.log.events(at=snapshot)
    orders_df = mirror.table(ORDERS.name, at=snapshot)
    runs_df = mirror.history.read()
    options.show("Events received", mirror_checks.count_events(events_df))
    options.show(
        "Events pending", mirror.pending(at=snapshot).groupBy("src_table").count()
    )
    options.show("Freshness", mirror_checks.compute_freshness(events_df, utc_now()))
    options.show(
        "Quarantine", mirror.quarantine().groupBy("src_table", "reason").count()
    )
    options.show(
        "Mirror rows",
        mirror_checks.count_live_rows(mirror.rows(at=snapshot, columns=[])),
    )
    options.show(
        "Live orders",
        mirror_checks.count_orders_by_status(orders_df.where("NOT _deleted")),
    )
    options.show("Demo orders", mirror_checks.get_recent_orders(orders_df, DEMO_PREFIX))
    options.show("Latest runs", get_recent_task_runs(runs_df))
    return 0 if find_failing_tasks(runs_df).isEmpty() else 1


def check_export(spark: SparkSession, args: Namespace) -> int:
    """Validate a CSV export against the source constraints; fail on any violation."""
    csv_export = options.open_export(spark, args)
    cleaned_df = materialize(clean_export(csv_export))
    violations = {
        "Duplicate keys": export_checks.find_duplicate_keys(csv_export),
        "Missing parents": export_checks.find_orphan_keys(csv_export),
        "Bad cells": export_checks.count_column_violations(csv_export).where(
            "violations > 0"
        ),
        "Unbalanced orders": export_checks.find_unbalanced_orders(
            filter_by_tables(cleaned_df, [ITEMS, PAYMENTS])
        ),
        "Status against dates": export_checks.find_status_conflicts(
            filter_by_tables(cleaned_df, [ORDERS])
        ),
    }
    total = 0
    for title, violations_df in violations.items():
        materialized_df = materialize(violations_df)
        count = materialized_df.count()
        options.show(f"{title}: {count}", materialized_df)
        total += count
    return int(total > 0)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the mirror's live rows as a CSV export that prepare can read."""
    mirror = options.open_mirror(spark, args)
    snapshot = mirror.store.snapshot()
    live_dfs = {
        table: mirror.table(table.name, at=snapshot).where("NOT _deleted")
        for table in ALL_TABLES
    }
    write_export(
        spark,
        {table: format_csv_rows(live_dfs[table], table) for table in live_dfs},
        args.out_dir,
    )


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the files and folders that are no longer needed, for a lifecycle rule to remove."""
    mirror = options.open_mirror(spark, args)
    obsolete_paths = mirror.store.obsolete_folders()
    if args.source:
        source = SourceTables(spark, args.source)
        obsolete_paths += source.store.snapshot().properties.get(
            OBSOLETE_BATCH_FOLDERS_KEY, []
        )
        obsolete_paths += ChangeCapture(
            source, args.landing, args.schema
        ).obsolete_files()
    loaded_files_df = mirror.store.snapshot().read(LOADED_FILES_TABLE)
    cutoff = utc_now() - timedelta(args.days)
    landing = Folder(spark, args.landing)
    files_df = with_expiry_outcome(
        list_landed_files(landing), loaded_files_df, cutoff, args.schema
    )
    path_expr = f"{text(landing.path)} || '/' || file_path AS path"
    expired_df = files_df.where("outcome <> 'kept'").selectExpr(path_expr, "outcome")
    replaced_df = spark.createDataFrame(
        [(path, "replaced") for path in obsolete_paths], expired_df.schema
    )
    _write_or_show(expired_df.union(replaced_df), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the mirror tables, raw_events, quarantine and task_runs."""
    options.open_mirror(spark, args).register_views()
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a dataset."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out_dir:
        df.write.parquet(args.out_dir)
    else:
        options.show("Result", df)

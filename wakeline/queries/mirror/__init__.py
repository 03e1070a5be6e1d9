"""Queries that build and maintain the mirror tables."""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.clock import moment
from wakeline.operators.changes import get_live_rows
from wakeline.operators.rows import row_key, union_by_name
from wakeline.plans import evolution, mirror_upkeep
from wakeline.plans.chain import run_pipeline
from wakeline.plans.mirror import Mirror
from wakeline.plans.prepare import SplitConfig
from wakeline.plans.publication import MirrorPublisher
from wakeline.plans.raw_log import LOAD_INTERVAL, RETENTION
from wakeline.plans.release import release_quarantine
from wakeline.queries import EXPORT_TIME, FULL_LOAD_END, LOG_END
from wakeline.queries.stores import create_scratch_store, create_raw_log
from wakeline.session import create_scratch_folder
from wakeline.sources.csv_files import format_csv_rows, read_csv, write_csv
from wakeline.sources.dataset import Dataset
from wakeline.streaming.mirrors import CommitOrderMirror, PerLoadMirror
from wakeline.streaming.sync import Feed, sync
from wakeline.tables import (
    ALL_TABLES,
    ROW_KEY_COLUMNS,
    ITEMS,
    ORDER_TABLES,
    ORDERS,
    REVIEWS,
    ROW_ID_COLUMNS,
    get_column_types,
)

STRICT_RUN_TIMES = (FULL_LOAD_END, EXPORT_TIME, datetime(2024, 3, 12), LOG_END)


def merge_all_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge at ``FULL_LOAD_END``, ``EXPORT_TIME`` and ``LOG_END``, then return all mirror rows."""
    mirror = Mirror(create_raw_log(Dataset(spark, data_dir)))
    for run_time in (FULL_LOAD_END, EXPORT_TIME):
        mirror.merge(run_time, loaded_before=run_time)
    mirror.merge(LOG_END)
    return mirror.rows()


def rebuild_mirrors_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mirrors from the whole log in a single run and return all rows."""
    mirror = Mirror(create_raw_log(Dataset(spark, data_dir)))
    mirror.rebuild(LOG_END)
    return mirror.rows()


def sync_mirrors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the log, merge once per load of staged files and return all mirror rows."""
    dataset = Dataset(spark, data_dir)
    mirror = Mirror(create_raw_log(dataset))
    mirror.merge(LOG_END - LOAD_INTERVAL)
    sync(mirror, Feed("staged", dataset.stream("staged_changes")))
    return mirror.rows()


def csv_to_mirror_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the order tables' mirror rows with their batch numbers."""
    export = Dataset(spark, data_dir).export(ORDER_TABLES)
    pipeline = run_pipeline(
        spark, export, create_scratch_folder(spark, "chain"), SplitConfig(batch_size=50)
    )
    batches_df = pipeline.preparation.rows(pipeline.source, columns=[])
    mirror_df = pipeline.mirror.rows().join(batches_df, ROW_KEY_COLUMNS, "left")
    return mirror_df.select(
        *ROW_ID_COLUMNS, "batch_no", *get_column_types(ORDER_TABLES), "_deleted"
    )


def merge_orders_every_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders mirror by streaming the log with one merge run per load."""
    mirror = PerLoadMirror(create_scratch_store(spark), ORDERS)
    mirror.follow(Dataset(spark, data_dir).events(streaming=True))
    return mirror.read()


def merge_items_commit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the items mirror by streaming the log and applying changes in source commit order."""
    mirror = CommitOrderMirror(create_scratch_store(spark), ITEMS)
    mirror.follow(Dataset(spark, data_dir).events(streaming=True))
    return mirror.read()


def merge_strict_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four strict merges; return each status with event and resulting row counts per table."""
    mirror = Mirror(create_raw_log(Dataset(spark, data_dir)))
    return mirror_upkeep.merge_strictly(mirror, STRICT_RUN_TIMES)


def repair_mirror_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the orders mirror as of export time to match the export; return the action per row."""
    dataset = Dataset(spark, data_dir)
    mirror = Mirror(create_raw_log(dataset), [ORDERS])
    mirror.merge(loaded_before=EXPORT_TIME)
    return mirror_upkeep.repair_mirror(
        mirror, dataset.export([ORDERS]), EXPORT_TIME
    ).drop(*ROW_ID_COLUMNS)


def evolve_mirror_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new payload fields to the mirrors and return each row's values for the added columns."""
    mirror = Mirror(create_raw_log(Dataset(spark, data_dir)))
    mirror.merge()
    return evolution.get_added_column_values(mirror, evolution.evolve_schema(mirror))


def archive_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows soft-deleted over a week ago from the mirrors to the archive and return them."""
    mirror = Mirror(create_raw_log(Dataset(spark, data_dir)))
    mirror.merge()
    archived_df = mirror_upkeep.archive_deleted(
        mirror, deleted_before=LOG_END - RETENTION
    )
    return archived_df.selectExpr(*ROW_ID_COLUMNS, "_synced_at AS deleted_at")


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live orders as CSV files in the export format and read them back."""
    orders_df = get_live_rows(Dataset(spark, data_dir).events(), [ORDERS])
    path = f"{create_scratch_folder(spark, 'csv')}/{ORDERS.name}.csv"
    write_csv(format_csv_rows(orders_df, ORDERS, whole_seconds=True), path)
    return read_csv(spark, path, ORDERS).fillna("")


def publish_mirror_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mirrors as catalog tables at export time and log end, then read them back."""
    mirror = Mirror(create_raw_log(Dataset(spark, data_dir)))
    publisher = MirrorPublisher(
        spark, f"mirror_{uuid4().hex}", create_scratch_folder(spark, "published")
    )
    for loaded_before in (EXPORT_TIME, None):
        mirror.merge(loaded_before=loaded_before)
        publisher.refresh(mirror)
    names = [table.name for table in ALL_TABLES]
    published_df = union_by_name(
        publisher.table(name).withColumn("src_table", F.lit(name)) for name in names
    )
    keyed_df = published_df.selectExpr("*", f"{row_key(ALL_TABLES)} AS row_key")
    return keyed_df.select(
        *ROW_ID_COLUMNS, *get_column_types(ALL_TABLES), "_synced_at", "_deleted"
    )


def add_table_to_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reviews mirror after the log is consumed; return it once staged files are merged."""
    dataset = Dataset(spark, data_dir)
    log = create_raw_log(dataset)
    Mirror(log).merge(LOG_END - LOAD_INTERVAL)
    Mirror(log).add_table(REVIEWS, LOG_END - LOAD_INTERVAL)
    # Ingest all files in one load so that the file path is the only tiebreaker between them.
    run_time = LOG_END + timedelta(hours=2)
    arrived_at = F.expr(moment(run_time - LOAD_INTERVAL))
    with log.store.transaction() as txn:
        log.load(
            txn, dataset.read("staged_changes").withColumn("arrived_at", arrived_at)
        )
    restarted_mirror = Mirror(log)
    restarted_mirror.merge(run_time)
    return restarted_mirror.table(REVIEWS.name)


def release_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log and release quarantined events; return each outcome and its key's live row."""
    mirror = Mirror(create_raw_log(Dataset(spark, data_dir)))
    mirror.merge()
    return release_quarantine(mirror, LOG_END)

"""Ingestion, validation, compaction and retention for the raw log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changes import parse_changes
from wakeline.operators.rows import filter_by_tables
from wakeline.plans import raw_log
from wakeline.plans.reclaim import with_expiry_outcome
from wakeline.queries import LOG_END
from wakeline.queries.stores import create_scratch_store, create_raw_log
from wakeline.sources.dataset import Dataset
from wakeline.streaming.sync import Feed, load_files
from wakeline.tables import ALL_TABLES, ROW_ID_COLUMNS, get_column_types

RECLAIM_TIME = datetime(2024, 3, 22, 1)


def load_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each new staged file into the log exactly once and return the appended events."""
    dataset = Dataset(spark, data_dir)
    log = create_raw_log(dataset)
    previous_max_id = log.last_event_id()
    load_files(log, Feed("staged", dataset.stream("staged_changes")))
    appended_df = log.events(after=previous_max_id)
    return appended_df.select(
        "src_file", "row_no", "src_table", "op", "payload", "loaded_at"
    )


def reload_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the log with all staged files and count events per file and op.

    ``loaded_before`` flags the files that had been loaded before the reload.
    """
    dataset = Dataset(spark, data_dir)
    log = create_raw_log(dataset)
    previous_files_df = (
        log.store.snapshot()
        .read(raw_log.LOADED_FILES_TABLE)
        .select("src_file", "loader")
    )
    log.reload([dataset.read("staged_changes")])
    counts_df = log.events().groupBy("src_file", "op", "src_table").count()
    return counts_df.join(previous_files_df, "src_file", "left").selectExpr(
        "src_file",
        "op",
        "src_table",
        "count AS row_count",
        "loader IS NOT NULL AS loaded_before",
    )


def expire_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention as of ``LOG_END`` and summarize expired and retained events per table."""
    return create_raw_log(Dataset(spark, data_dir)).expire(LOG_END)


def extract_typed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse events from replicated tables into typed rows, listing any unparseable columns."""
    changes_df = parse_changes(
        filter_by_tables(Dataset(spark, data_dir).events(), ALL_TABLES), ALL_TABLES
    )
    return changes_df.select(
        "event_id",
        "src_table",
        "op",
        "commit_ts",
        *get_column_types(ALL_TABLES),
        "unreadable_columns"
    )


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unmergeable events and return each with its reason and invalid columns."""
    snapshot = raw_log.validate_events(
        Dataset(spark, data_dir).events(), create_scratch_store(spark)
    )
    quarantine_df = snapshot.read(raw_log.QUARANTINE_TABLE)
    return quarantine_df.select(
        "event_id", "src_table", "src_file", "reason", "columns_at_fault"
    )


def compact_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the events per key needed to rebuild the mirrors and read them back."""
    compacted_df = raw_log.compact_events(Dataset(spark, data_dir).events())
    published_df = create_scratch_store(spark).publish(
        raw_log.EVENTS_TABLE, compacted_df
    )
    return published_df.select(
        "event_id", *ROW_ID_COLUMNS, "op", "payload", "loaded_at"
    )


def audit_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected load outcome of each staged file."""
    dataset = Dataset(spark, data_dir)
    return raw_log.audit_files(
        dataset.read("staged_changes"), dataset.read("cdc_events")
    )


def plan_storage_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged files have expired by ``RECLAIM_TIME`` and whether they were loaded."""
    dataset = Dataset(spark, data_dir)
    by_file = dataset.read("staged_changes").groupBy("file_path")
    files_df = by_file.agg(
        F.min("arrived_at").alias("arrived_at"), F.count("*").alias("row_count")
    )
    return with_expiry_outcome(
        files_df, dataset.read("cdc_events"), RECLAIM_TIME - raw_log.RETENTION
    )

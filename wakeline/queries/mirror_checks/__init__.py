"""Checks on the mirror built by merging the log one load at a time, and on its merge runs."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import moment
from wakeline.operators.changes import (
    get_last_applied_changes,
    get_live_rows,
    deduplicate_per_load,
    get_valid_changes,
)
from wakeline.operators.cleaning import clean_export
from wakeline.operators.merge import merge_loads
from wakeline.plans import merge_audits, mirror_checks, run_history
from wakeline.plans.order_changes import DEMO_PREFIX
from wakeline.plans.raw_log import RETENTION
from wakeline.queries import EXPORT_TIME, LOG_END
from wakeline.session import materialize
from wakeline.sources.dataset import Dataset
from wakeline.tables import (
    ALL_TABLES,
    ROW_KEY_COLUMNS,
    ORDERS,
    ROW_ID_COLUMNS,
    get_foreign_keys,
)

MERGE_INTERVALS_IN_MINUTES = (10, 60, 360, 1440)


def check_events_by_table_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events received per table and op."""
    return mirror_checks.count_events(Dataset(spark, data_dir).read("cdc_events"))


def check_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live and soft-deleted rows per mirror table."""
    changes_df = get_valid_changes(
        Dataset(spark, data_dir).events(), ALL_TABLES, columns=[]
    )
    return mirror_checks.count_live_rows(
        merge_loads(deduplicate_per_load(changes_df), ROW_KEY_COLUMNS, values=[])
    )


def check_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live orders per status, most frequent first."""
    orders_df = get_live_rows(
        Dataset(spark, data_dir).events(), [ORDERS], ["order_status"]
    )
    return mirror_checks.count_orders_by_status(orders_df)


def check_demo_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirror's demo orders, including soft-deleted ones, most recently synced first."""
    columns = ["order_id", "order_status"]
    changes_df = get_valid_changes(Dataset(spark, data_dir).events(), [ORDERS], columns)
    deduplicated_df = deduplicate_per_load(changes_df, keys=["order_id"])
    orders_df = merge_loads(deduplicated_df, ["order_id"], ["order_status"])
    return mirror_checks.get_recent_orders(orders_df, DEMO_PREFIX)


def check_task_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load and merge runs among the scheduler's 20 most recent task runs."""
    return run_history.get_recent_task_runs(Dataset(spark, data_dir).read("task_runs"))


def merge_outage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each period of consecutive merge failures and the resulting event backlog."""
    dataset = Dataset(spark, data_dir)
    return run_history.find_outages(
        dataset.read("task_runs"), dataset.read("cdc_events")
    )


def merge_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event outcomes per table for each load's merge run."""
    return merge_audits.compute_run_metrics(Dataset(spark, data_dir).events())


def mirror_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes of live rows since export time."""
    return merge_audits.compute_net_changes(
        Dataset(spark, data_dir).events(), since=EXPORT_TIME
    )


def check_mirror_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live rows whose parent row was deleted or never arrived."""
    foreign_keys = get_foreign_keys(ALL_TABLES)
    latest_df = get_last_applied_changes(
        Dataset(spark, data_dir).events(), ALL_TABLES, foreign_keys
    )
    return mirror_checks.find_orphan_rows(
        materialize(latest_df.select(*ROW_ID_COLUMNS, "op", *foreign_keys))
    )


def reconcile_mirror_with_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the export and the mirror as of export time."""
    dataset = Dataset(spark, data_dir)
    return mirror_checks.find_export_mismatches(
        _get_live_rows_at_export(dataset), clean_export(dataset.export())
    )


def compare_mirror_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mirror with the export using key-range checksums to avoid transferring rows."""
    dataset = Dataset(spark, data_dir)
    return mirror_checks.compare_checksums(
        _get_live_rows_at_export(dataset), clean_export(dataset.export())
    )


def audit_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live rows that a rebuild from the log would change."""
    return merge_audits.find_rebuild_drift(Dataset(spark, data_dir).events())


def daily_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day live row counts per table, with daily additions and removals."""
    return merge_audits.count_daily_live_rows(Dataset(spark, data_dir).events())


def check_mirror_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each table lags behind the source at the end of the log."""
    return mirror_checks.compute_freshness(
        Dataset(spark, data_dir).events(), now=LOG_END
    )


def audit_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are stale because their latest change was quarantined."""
    return merge_audits.find_stale_rows(Dataset(spark, data_dir).events())


def audit_retention_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live rows that a rebuild would lose after the retention policy is applied."""
    return merge_audits.compute_retention_loss(
        Dataset(spark, data_dir).events(), LOG_END - RETENTION
    )


def audit_early_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often child rows reached the mirror before their parent rows."""
    return merge_audits.summarize_early_arriving_children(
        Dataset(spark, data_dir).events()
    )


def compare_merge_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the run count, row writes and latency that each merge interval would produce."""
    events_df = Dataset(spark, data_dir).events()
    return merge_audits.compute_merge_interval_costs(
        events_df, MERGE_INTERVALS_IN_MINUTES
    )


def _get_live_rows_at_export(dataset: Dataset) -> DataFrame:
    return get_live_rows(
        dataset.events().where(f"loaded_at < {moment(EXPORT_TIME)}"), ALL_TABLES
    )

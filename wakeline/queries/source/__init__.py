"""Queries that prepare source data, replay batches and modify the source tables."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import moment
from wakeline.operators.cleaning import parse_export_lines
from wakeline.operators.rows import union_by_name
from wakeline.operators.sampling import sample_keys
from wakeline.plans import order_changes
from wakeline.plans.prepare import write_practice_subset
from wakeline.plans.replay import build_order_change_feed, replay
from wakeline.queries import EXPORT_TIME
from wakeline.queries.stores import create_scratch_store, create_source_tables
from wakeline.session import create_scratch_folder
from wakeline.sources.batch_files import explode_batch_entries, find_invalid_files
from wakeline.sources.dataset import Dataset
from wakeline.streaming.replay import LEDGER, start_batch_replay
from wakeline.tables import (
    CUSTOMERS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    ROW_ID_COLUMNS,
    get_column_types,
)

logger = logging.getLogger(__name__)

SEED = 42
DELIVERY_TIME = EXPORT_TIME + timedelta(hours=12)


def prepare_practice_subset(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = SEED
) -> DataFrame:
    """Subset the export to a deterministic sample of orders and their related rows."""
    export = Dataset(spark, data_dir).export()
    return write_practice_subset(
        export, create_scratch_folder(spark, "csv"), size, seed
    ).select(*ROW_ID_COLUMNS)


def sample_random_ids(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the seeded random samples of customer and product IDs used to generate orders."""
    sample_dfs = []
    for table, raw_df in Dataset(spark, data_dir).export([CUSTOMERS, PRODUCTS]).items():
        ids_df = (
            parse_export_lines({table: raw_df}, columns=[])
            .select("row_key")
            .dropna()
            .distinct()
        )
        sampled_df = sample_keys(ids_df, order_changes.POOL_SIZE, seed)
        sample_dfs.append(sampled_df.selectExpr(f"'{table.name}' AS src_table", "*"))
    return union_by_name(sample_dfs)


def flatten_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the batch files into one typed row per entry and report invalid files."""
    files_df = Dataset(spark, data_dir).batch_files()
    store = create_scratch_store(spark)
    if invalid_count := store.publish(
        "unusable_files", find_invalid_files(files_df)
    ).count():
        logger.warning(
            "%d files are no readable batch; see %s", invalid_count, store.folder.path
        )
    return explode_batch_entries(files_df).select(
        "batch_no",
        "src_table",
        "entry_no",
        *get_column_types(ORDER_TABLES),
        "has_bad_number",
    )


def replay_batches_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ready batches and return the resulting source orders, items and payments."""
    dataset = Dataset(spark, data_dir)
    source = create_source_tables(dataset, ORDER_TABLES)
    logger.info("%s", replay(source, dataset.batch_files()))
    return source.read()


def replay_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batch files as a stream and return the ledger of order outcomes per batch."""
    dataset = Dataset(spark, data_dir)
    source = create_source_tables(dataset, [ORDERS])
    start_batch_replay(source, dataset.batch_files(streaming=True))
    return source.store.snapshot().read(LEDGER)


def replay_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert and subsequent update that the replay emits for each order."""
    return build_order_change_feed(Dataset(spark, data_dir).batch_files())


def deliver_demo_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark undelivered demo orders as delivered and return all source orders."""
    source = create_source_tables(Dataset(spark, data_dir), [ORDERS])
    updated_df = order_changes.deliver_demo_orders(source, DELIVERY_TIME)
    logger.info("demo orders delivered: %d", updated_df.count())
    was_updated_expr = f"commit_ts > {moment(EXPORT_TIME)} AS was_updated"
    return source.read_with_last_change().selectExpr(*ORDERS.columns, was_updated_expr)


def delete_newest_demo_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the latest demo order from the source tables and return all deleted rows."""
    source = create_source_tables(Dataset(spark, data_dir), ORDER_TABLES)
    order_id, deleted_df = order_changes.delete_newest_demo_order(source)
    logger.info("demo order deleted: %s", order_id or "none found")
    return deleted_df.select(*ROW_ID_COLUMNS)


def create_missing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return card payments for source orders that have items but no payment."""
    source = create_source_tables(Dataset(spark, data_dir), ORDER_TABLES)
    return order_changes.create_missing_payments(source).select(*PAYMENTS.columns)


def cascade_delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade the log's customer deletes through the stored export and return the deleted rows."""
    dataset = Dataset(spark, data_dir)
    source = create_source_tables(dataset, [CUSTOMERS, *ORDER_TABLES])
    deleted_keys_df = order_changes.get_deleted_keys(dataset.events(), CUSTOMERS)
    deleted_df = order_changes.delete_rows(source, CUSTOMERS, deleted_keys_df)
    return deleted_df.selectExpr(*ROW_ID_COLUMNS, "cause AS gone_customer_id")

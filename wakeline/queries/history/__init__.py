"""Historical and point-in-time queries over the raw log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.changes import get_live_rows
from wakeline.plans import history
from wakeline.queries.stores import create_scratch_store
from wakeline.sources.dataset import Dataset
from wakeline.tables import ORDERS

RESTORE_POINT = datetime(2024, 3, 10, 12)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of the orders table and read it back."""
    history_df = history.build_scd2_history(Dataset(spark, data_dir).events(), ORDERS)
    return create_scratch_store(spark).publish("order_history", history_df)


def orders_as_of(
    spark: SparkSession, data_dir: str, time: datetime = RESTORE_POINT
) -> DataFrame:
    """Return the source orders table as of the given time."""
    return history.get_table_as_of(Dataset(spark, data_dir).events(), ORDERS, time)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and report the time spent in the previous status."""
    return history.count_status_transitions(Dataset(spark, data_dir).events())


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual value changes per column, since every update contains the full row image."""
    return history.count_column_changes(Dataset(spark, data_dir).events())


def orders_with_customer_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live order to its customer's address as of the purchase time."""
    events_df = Dataset(spark, data_dir).events()
    orders_df = get_live_rows(
        events_df, [ORDERS], ["order_id", "customer_id", "order_purchase_timestamp"]
    )
    return history.with_address_at_purchase(orders_df, events_df)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared person IDs."""
    return history.group_linked_accounts(Dataset(spark, data_dir).events())

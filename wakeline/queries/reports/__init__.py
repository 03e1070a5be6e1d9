"""Analytics reports over the mirror's live rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.changes import get_live_rows
from wakeline.plans import forecasts, reports
from wakeline.queries import EXPORT_TIME
from wakeline.queries.stores import create_scratch_store
from wakeline.session import materialize
from wakeline.sources.dataset import Dataset
from wakeline.tables import (
    CUSTOMERS,
    ITEMS,
    ORDER_TABLES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    TableSpec,
)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a fact table with one row per live order, including customer and totals."""
    live_df = _materialize_live_rows(
        spark, data_dir, [CUSTOMERS, *ORDER_TABLES], reports.ORDER_FACT_INPUTS
    )
    return create_scratch_store(spark).publish(
        "order_facts", reports.order_facts(live_df)
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per product category."""
    live_df = _materialize_live_rows(
        spark, data_dir, [PRODUCTS, TRANSLATIONS, ORDERS, ITEMS], reports.REVENUE_INPUTS
    )
    return reports.revenue_by_category(live_df)


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late shipments and late deliveries per seller."""
    live_df = _materialize_live_rows(
        spark, data_dir, [SELLERS, ORDERS, ITEMS], reports.DELIVERY_INPUTS
    )
    return reports.compute_seller_delivery_stats(live_df)


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to delivery for live orders that were not delivered before the export."""
    orders_df = get_live_rows(
        Dataset(spark, data_dir).events(), [ORDERS], forecasts.DELIVERY_INPUTS
    )
    return forecasts.predict_delivery_days(orders_df, trained_before=EXPORT_TIME)


def _materialize_live_rows(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[TableSpec],
    columns: Sequence[str],
) -> DataFrame:
    """Compute the tables' live rows in one log scan and materialize them for downstream joins."""
    return materialize(
        get_live_rows(Dataset(spark, data_dir).events(), tables, columns)
    )

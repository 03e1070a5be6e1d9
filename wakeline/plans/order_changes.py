"""DML operations on the source tables. Each runs in one transaction and returns the changed rows.

Demo orders, whose ids start with ``demo``, show how an insert, an update and a delete are
replicated to the mirror.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment
from wakeline.functions.sql import text
from wakeline.operators.changes import get_last_applied_changes
from wakeline.operators.dml import delete_cascade, update_where
from wakeline.operators.rows import row_key
from wakeline.plans.source_tables import SourceTables
from wakeline.session import create_literal_df, materialize
from wakeline.sources.store import Transaction
from wakeline.tables import MONEY, ORDER_TABLES, ORDERS, PAYMENTS, TableSpec

DEMO_PREFIX = "demo"

# String comparisons in the source database are ASCII case-insensitive.
_IS_DEMO = f"order_id RLIKE '(?i)^{DEMO_PREFIX}'"
_IS_DELIVERED = "order_status RLIKE " + text(r"(?i)^delivered\z")

ITEM_AMOUNT = "coalesce(price, 0BD) + coalesce(freight_value, 0BD)"
POOL_SIZE = 50


def deliver_demo_orders(source: SourceTables, now: datetime) -> DataFrame:
    """Mark undelivered demo orders as delivered to both the carrier and the customer at ``now``."""
    delivered_at_expr = moment(now.replace(microsecond=0))
    assignments = {
        "order_status": "'delivered'",
        "order_delivered_carrier_date": delivered_at_expr,
        "order_delivered_customer_date": delivered_at_expr,
    }
    with source.store.transaction() as txn:
        orders = source.read(ORDERS, at=txn)
        undelivered_condition = f"{_IS_DEMO} AND NOT {_IS_DELIVERED}"
        return source.apply(
            txn, update_where(orders, undelivered_condition, assignments)
        )


def delete_newest_demo_order(source: SourceTables) -> tuple[str | None, DataFrame]:
    """Delete the most recently purchased demo order along with its items and payments.

    Return the order id (None if there is no demo order) and the deleted rows.
    """
    with source.store.transaction() as txn:
        demo_orders = source.read(ORDERS, at=txn).where(_IS_DEMO)
        sort_order = [F.desc_nulls_last("order_purchase_timestamp"), "order_id"]
        latest_rows = demo_orders.orderBy(*sort_order).select("row_key").take(1)
        keys = create_literal_df(source.spark, {"row_key": "string"}, latest_rows)
        return latest_rows[0].row_key if latest_rows else None, _apply_cascade_delete(
            source, txn, ORDERS, keys
        )


def delete_rows(source: SourceTables, table: TableSpec, keys: DataFrame) -> DataFrame:
    """Delete the rows with the given distinct ``row_key`` values, cascading to dependent rows."""
    with source.store.transaction() as txn:
        return _apply_cascade_delete(source, txn, table, materialize(keys))


def get_deleted_keys(events: DataFrame, table: TableSpec) -> DataFrame:
    """Return the ``row_key`` of each row whose last change in the raw log is a delete."""
    return (
        get_last_applied_changes(events, [table], columns=[])
        .where("op = 'D'")
        .select("row_key")
    )


def create_missing_payments(source: SourceTables) -> DataFrame:
    """Insert one credit card payment for the total of each order that has items but no payment."""
    with source.store.transaction() as txn:
        return source.apply(
            txn, _build_missing_payments(source.read(*ORDER_TABLES, at=txn))
        )


def _build_missing_payments(order_rows: DataFrame) -> DataFrame:
    """Build the missing payments in a single aggregation over orders, items and payments.

    Orders whose total overflows the payment column are skipped.
    """
    order_totals = order_rows.groupBy("order_id").agg(
        F.expr(f"try_cast(sum({ITEM_AMOUNT}) AS {MONEY.value}) AS payment_value"),
        *(
            F.expr(f"bool_or(src_table = '{t.name}') AS in_{t.name}")
            for t in ORDER_TABLES
        ),
    )
    unpaid_orders = order_totals.where(
        "in_orders AND in_order_items AND NOT in_order_payments AND payment_value IS NOT NULL"
    )
    return unpaid_orders.selectExpr(
        f"'{PAYMENTS.name}' AS src_table",
        "'I' AS op",
        "order_id",
        "1 AS payment_sequential",
        "'credit_card' AS payment_type",
        "1 AS payment_installments",
        "payment_value",
    ).selectExpr("*", f"{row_key([PAYMENTS])} AS row_key")


def _apply_cascade_delete(
    source: SourceTables, txn: Transaction, table: TableSpec, keys: DataFrame
) -> DataFrame:
    deleted_rows = delete_cascade(
        lambda t: source.read(t, at=txn), source.tables, table, keys
    )
    return source.apply(txn, deleted_rows)

"""Business reports over the mirror's live rows, passed as stored: all tables in one DataFrame.

Child tables are aggregated before being joined to their parents. Many-to-one joins are salted to
handle skew, since one customer, order, product or seller can account for a large share of the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.operators.rows import filter_by_tables
from wakeline.plans.export_checks import TOTAL_DECIMAL_TYPE
from wakeline.plans.order_changes import ITEM_AMOUNT
from wakeline.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
)

# The source columns that each report reads.
ORDER_FACT_INPUTS = (
    *("order_id", "order_status", "order_purchase_timestamp"),
    *("customer_id", "customer_unique_id", "customer_state"),
    *("seller_id", "price", "freight_value", "payment_value"),
)
REVENUE_INPUTS = (
    *("order_id", "order_status", "order_purchase_timestamp", "price"),
    *("product_id", "product_category_name", "product_category_name_english"),
)
DELIVERY_INPUTS = (
    *("order_id", "order_status", "seller_id", "seller_state", "shipping_limit_date"),
    *("order_delivered_carrier_date", "order_delivered_customer_date"),
    "order_estimated_delivery_date",
)


def order_facts(live_rows: DataFrame) -> DataFrame:
    """Return one row per order with its customer attributes, item totals and payment totals."""
    order_columns = ["order_id", "order_status", "order_purchase_timestamp"]
    customer_columns = ["customer_unique_id", "customer_state"]
    orders = join_with_salting(
        filter_by_tables(live_rows, [ORDERS]).select(*order_columns, "customer_id"),
        filter_by_tables(live_rows, [CUSTOMERS]).select(
            "customer_id", *customer_columns
        ),
        "customer_id",
        "left",
        spread_by=["order_id"],
    )
    aggregations = {
        "item_count": f"count_if(src_table = '{ITEMS.name}')",
        "seller_count": "count(DISTINCT seller_id)",
        "item_total": f"CAST(sum({ITEM_AMOUNT}) AS {TOTAL_DECIMAL_TYPE})",
        "payment_count": f"count_if(src_table = '{PAYMENTS.name}')",
        "paid_total": f"CAST(sum(payment_value) AS {TOTAL_DECIMAL_TYPE})",
    }
    order_totals = (
        filter_by_tables(live_rows, [ITEMS, PAYMENTS])
        .groupBy("order_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
    )
    return orders.join(order_totals, "order_id", "left").selectExpr(
        *order_columns,
        *customer_columns,
        *(f"coalesce({name}, 0) AS {name}" for name in aggregations),
    )


def revenue_by_category(live_rows: DataFrame) -> DataFrame:
    """Return revenue by month and category (in English if available), excluding canceled orders."""
    category_column, english_column = TRANSLATIONS.columns
    categories = join_with_salting(
        filter_by_tables(live_rows, [PRODUCTS]).select("product_id", category_column),
        filter_by_tables(live_rows, [TRANSLATIONS]).select(
            category_column, english_column
        ),
        category_column,
        "left",
        spread_by=["product_id"],
    ).selectExpr(
        "product_id", f"coalesce({english_column}, {category_column}) AS category"
    )
    month_expr = (
        "trunc(CAST(order_purchase_timestamp AS DATE), 'month') AS purchase_month"
    )
    non_canceled_orders = filter_by_tables(live_rows, [ORDERS]).where(
        "NOT (order_status <=> 'canceled')"
    )
    items = filter_by_tables(live_rows, [ITEMS]).select(
        "row_key", "order_id", "product_id", "price"
    )
    sales = join_with_salting(
        items,
        non_canceled_orders.selectExpr("order_id", month_expr),
        "order_id",
        "inner",
    )
    sales = join_with_salting(
        sales,
        categories,
        "product_id",
        "left",
        hot=detect_hot_keys(items, "product_id"),
    )
    return sales.groupBy("category", "purchase_month").agg(
        F.expr("count(*) AS item_count"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        F.expr(f"CAST(coalesce(sum(price), 0) AS {TOTAL_DECIMAL_TYPE}) AS revenue"),
    )


def compute_seller_delivery_stats(live_rows: DataFrame) -> DataFrame:
    """Return per-seller counts of delivered orders, late carrier handovers and late deliveries."""
    late_expr = "date(order_delivered_customer_date) > date(order_estimated_delivery_date) AS late"
    delivered_orders = filter_by_tables(live_rows, [ORDERS]).where(
        "order_status = 'delivered'"
    )
    items = filter_by_tables(live_rows, [ITEMS]).where("seller_id IS NOT NULL")
    shipments = join_with_salting(
        items.select("row_key", "order_id", "seller_id", "shipping_limit_date"),
        delivered_orders.selectExpr(
            "order_id", "order_delivered_carrier_date AS handed_over_at", late_expr
        ),
        "order_id",
        "inner",
    )
    seller_orders = shipments.groupBy("seller_id", "order_id").agg(
        F.expr("bool_or(handed_over_at > shipping_limit_date) AS late_handover"),
        F.expr("bool_or(late) AS late"),
    )
    seller_stats = seller_orders.groupBy("seller_id").agg(
        F.expr("count(*) AS delivered_orders"),
        F.expr("count_if(late_handover) AS late_handovers"),
        F.expr("count_if(late) AS late_deliveries"),
    )
    sellers = filter_by_tables(live_rows, [SELLERS]).select("seller_id", "seller_state")
    return seller_stats.join(sellers, "seller_id", "left").selectExpr(
        *sellers.columns,
        *seller_stats.columns[1:],
        "late_deliveries / delivered_orders AS late_share",
    )

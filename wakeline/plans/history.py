"""Row history that the mirror does not retain, rebuilt from the raw log in source commit order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment, seconds_between
from wakeline.functions.sql import case_by_table, quoted, struct_of
from wakeline.operators.asof import join_as_of
from wakeline.operators.changes import COMMIT_ORDER, get_valid_changes
from wakeline.operators.components import find_connected_components
from wakeline.operators.joins import join_with_salting
from wakeline.operators.latest import last_per_key
from wakeline.operators.timeline import Timeline, lead_value, lag_value, running_sum
from wakeline.session import create_literal_df, materialize
from wakeline.tables import (
    ALL_TABLES,
    ROW_KEY_COLUMNS,
    CUSTOMERS,
    ORDERS,
    ROW_ID_COLUMNS,
    TableSpec,
)

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def build_scd2_history(events: DataFrame, table: TableSpec) -> DataFrame:
    """Build SCD Type 2 row versions, each valid from its commit to the next version or delete."""
    changes = get_valid_changes(events, [table], dated=True)
    row_images = last_per_key(
        changes, ["row_key", "commit_ts"], COMMIT_ORDER
    ).selectExpr(
        "row_key",
        "commit_ts",
        f"IF(op = 'D', NULL, {struct_of(table.columns)}) AS image",
    )
    versions = (
        Timeline.of(row_images, ["row_key"], ["commit_ts"])
        .measure(earlier=lag_value("image"))
        .where("NOT (image <=> earlier)")
        .measure(
            number=running_sum("int(image IS NOT NULL)"),
            valid_to=lead_value("commit_ts"),
        )
    )
    return versions.rows.where("image IS NOT NULL").selectExpr(
        "image.*",
        "CAST(number AS INT) AS version_no",
        "commit_ts AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def get_table_as_of(events: DataFrame, table: TableSpec, as_of: datetime) -> DataFrame:
    """Return a snapshot of the source table at ``as_of``, regardless of when changes were loaded."""
    committed_changes = get_valid_changes(events, [table], dated=True).where(
        f"commit_ts <= {moment(as_of)}"
    )
    latest_changes = last_per_key(committed_changes, ["row_key"], COMMIT_ORDER)
    return latest_changes.where("op <> 'D'").select(*table.columns, "commit_ts")


def count_status_transitions(events: DataFrame) -> DataFrame:
    """Count order status transitions, with the average and maximum time in the previous status."""
    statuses = (
        get_valid_changes(events, [ORDERS], ["order_status"], dated=True)
        .where("op <> 'D' AND order_status IS NOT NULL")
        .selectExpr("row_key", *COMMIT_ORDER, "order_status AS to_status")
    )
    transitions = (
        Timeline.of(statuses, ["row_key"], COMMIT_ORDER)
        .measure(from_status=lag_value("to_status"))
        .where("NOT (to_status <=> from_status)")
        .measure(since=lag_value("commit_ts"))
    )
    duration_expr = seconds_between("since", "commit_ts")
    return (
        transitions.rows.where("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr(f"double(sum({duration_expr})) / count(*) AS avg_seconds"),
            F.expr(f"double(max({duration_expr})) AS max_seconds"),
        )
    )


def count_column_changes(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count how often each non-key column was filled, cleared or replaced between row images."""

    def build_values_expr(table: TableSpec) -> str:
        return f"array({', '.join(f'string({quoted(name)})' for name in table.values)})"

    row_images = get_valid_changes(events, tables, dated=True).selectExpr(
        *ROW_ID_COLUMNS,
        *COMMIT_ORDER,
        f"IF(op = 'D', NULL, {case_by_table(tables, build_values_expr)}) AS new",
    )
    image_pairs = (
        Timeline.of(row_images, ROW_KEY_COLUMNS, COMMIT_ORDER)
        .measure(old=lag_value("new"))
        .rows
    )
    change_types_expr = """zip_with(old, new, (was, now) ->
                   CASE WHEN was <=> now THEN NULL WHEN was IS NULL THEN 'filled'
                        WHEN now IS NULL THEN 'cleared' ELSE 'replaced' END)"""
    change_counts = (
        image_pairs.selectExpr(
            *ROW_ID_COLUMNS, f"posexplode({change_types_expr}) AS (place, move)"
        )
        .groupBy("src_table", "place")
        .agg(
            F.expr("count(*) AS compared"),
            F.expr("count_if(move = 'filled') AS filled"),
            F.expr("count_if(move = 'cleared') AS cleared"),
            F.expr("count_if(move = 'replaced') AS replaced"),
            F.expr("count(DISTINCT IF(move IS NULL, NULL, row_key)) AS keys_changed"),
        )
    )
    declared_columns = create_literal_df(
        events.sparkSession,
        {"src_table": "string", "place": "int", "column_name": "string"},
        [
            (table.name, *column)
            for table in tables
            for column in enumerate(table.values)
        ],
    )
    return (
        declared_columns.join(change_counts, ["src_table", "place"], "left")
        .fillna(0)
        .drop("place")
    )


def with_address_at_purchase(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Join each order to its customer's latest committed address as of purchase time, if any."""
    customer_changes = get_valid_changes(events, [CUSTOMERS], dated=True)
    enriched_orders = join_as_of(
        orders.select("order_id", "customer_id", "order_purchase_timestamp"),
        customer_changes.select("customer_id", *COMMIT_ORDER, "op", *ADDRESS_COLUMNS),
        key="customer_id",
        probe_time="order_purchase_timestamp",
        probe_id="order_id",
        history_order=COMMIT_ORDER,
    )
    return enriched_orders.withColumn(
        "found", F.expr("IF(found.op = 'D', NULL, found)")
    ).selectExpr(
        "* EXCEPT (found)",
        *(f"found.{name}" for name in ADDRESS_COLUMNS),
        "found.commit_ts AS customer_commit_ts",
    )


def group_linked_accounts(events: DataFrame) -> DataFrame:
    """Group customer accounts linked transitively by any current or past ``customer_unique_id``."""
    customer_changes = get_valid_changes(
        events, [CUSTOMERS], ["customer_id", "customer_unique_id"]
    )
    id_pairs = customer_changes.selectExpr(
        "customer_id", "nullif(customer_unique_id, '') AS person"
    )
    id_pairs = materialize(id_pairs.distinct())
    # Linking each account to its person's lowest account ID gives the same components as all pairs.
    valid_pairs = id_pairs.where("person IS NOT NULL")
    min_account_ids = valid_pairs.groupBy("person").agg(
        F.min("customer_id").alias("first")
    )
    edges = join_with_salting(
        valid_pairs, min_account_ids, "person", "inner", spread_by=["customer_id"]
    )
    components = find_connected_components(
        edges.selectExpr("customer_id AS a", "first AS b")
    )

    members = components.selectExpr("node AS customer_id", "root AS group_id")
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    linked_accounts = join_with_salting(
        members, group_sizes, "group_id", "inner", spread_by=["customer_id"]
    )
    linked_accounts = linked_accounts.unionByName(
        group_sizes.selectExpr("*", "group_id AS customer_id")
    )
    accounts = id_pairs.select("customer_id").distinct()
    return accounts.join(linked_accounts, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )

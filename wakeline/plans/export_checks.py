"""Data quality checks of a CSV export against constraints the source database enforces or assumes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.sql import names_where, quoted, text
from wakeline.functions.values import normalise_csv_null, parse_as
from wakeline.operators.cleaning import Export, parse_export_lines
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.operators.rows import filter_by_tables, union_by_name, select_table_rows
from wakeline.plans.order_changes import ITEM_AMOUNT
from wakeline.session import create_literal_df
from wakeline.sources.store import Snapshot, TableStore
from wakeline.tables import (
    ITEMS,
    MAX_TEXT_LENGTH,
    PAYMENTS,
    ROW_ID_COLUMNS,
    ColumnType,
    TableSpec,
    get_column_types,
    get_sql_types,
)

REJECTED_ROWS_TABLE = "rejected_rows"
TOTAL_DECIMAL_TYPE = "decimal(38,2)"
# 2^14 HyperLogLog registers give a distinct count with a standard error below one percent.
SKETCH_BITS = 14

STATUS_RULES = {
    "canceled_but_approved": "order_status <=> 'canceled' AND order_approved_at IS NOT NULL",
    "carrier_date_unexpected": (
        "order_delivered_carrier_date IS NOT NULL"
        " AND (order_status IN ('shipped', 'delivered')) IS NOT TRUE"
    ),
    "delivery_date_unexpected": (
        "order_delivered_customer_date IS NOT NULL AND NOT (order_status <=> 'delivered')"
    ),
}


def find_duplicate_keys(export: Export) -> DataFrame:
    """Find keys that occur in more than one row; ``distinct_rows`` is 1 for exact duplicates."""
    keyed_df = parse_export_lines(export).where("row_key IS NOT NULL")
    row_counts_df = keyed_df.groupBy(*ROW_ID_COLUMNS, *get_column_types(export)).count()
    key_counts_df = row_counts_df.groupBy(*ROW_ID_COLUMNS).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts_df.where("row_count > 1")


def find_orphan_keys(export: Export) -> DataFrame:
    """Find foreign key values missing from their parent table, each with its ``child_rows`` count."""
    foreign_key_dfs, parent_key_dfs = [], []
    parent_names = {parent for table in export for parent in table.parents.values()}
    for table, raw_df in export.items():
        if table.name in parent_names:
            key_expr = normalise_csv_null(quoted(table.keys[0]))
            parent_key_dfs.append(
                raw_df.selectExpr(
                    f"'{table.name}' AS parent", f"{key_expr} AS missing_value"
                )
            )
        if table.parents:
            stack_args = ", ".join(
                f"'{table.name}', '{column}', '{parent}', {normalise_csv_null(quoted(column))}"
                for column, parent in table.parents.items()
            )
            aliases = "(src_table, column_name, parent, missing_value)"
            foreign_key_dfs.append(
                raw_df.selectExpr(
                    f"stack({len(table.parents)}, {stack_args}) AS {aliases}"
                )
            )
    grouped_keys = (
        union_by_name(foreign_key_dfs)
        .dropna()
        .groupBy("src_table", "column_name", "parent", "missing_value")
    )
    orphans_df = grouped_keys.count().join(
        union_by_name(parent_key_dfs).distinct(),
        ["parent", "missing_value"],
        "left_anti",
    )
    return orphans_df.selectExpr(
        "src_table", "column_name", "missing_value", "count AS child_rows"
    )


def count_column_violations(export: Export) -> DataFrame:
    """Count null, unparseable and over-length values per column, and total the constraint violations."""
    counts_df = _aggregate_per_column(
        export,
        row_count="count(*)",
        null_cells="count_if(cell IS NULL)",
        unreadable_cells="count_if(cell IS NOT NULL AND fingerprint IS NULL)",
        too_long_cells=f"count_if(kind = '{ColumnType.TEXT.name}' AND length(cell) > {MAX_TEXT_LENGTH})",
    )
    violations_expr = (
        "unreadable_cells + too_long_cells + IF(required, null_cells, 0) AS violations"
    )
    return counts_df.selectExpr("*", violations_expr)


def compute_column_profile(export: Export) -> DataFrame:
    """Compute the null count and approximate distinct count of each column's parsed values."""
    return _aggregate_per_column(
        export,
        row_count="count(*)",
        null_values="count_if(fingerprint IS NULL)",
        distinct_values=f"hll_sketch_estimate(hll_sketch_agg(fingerprint, {SKETCH_BITS}))",
    ).drop("required")


def find_unbalanced_orders(df: DataFrame) -> DataFrame:
    """Find orders whose payment total differs from their item total, given stacked items and payments."""
    is_item = f"src_table = '{ITEMS.name}'"
    is_payment = f"src_table = '{PAYMENTS.name}'"
    totals_df = df.groupBy("order_id").agg(
        F.expr(f"sum({ITEM_AMOUNT}) FILTER (WHERE {is_item}) AS owed"),
        F.expr(
            f"sum(coalesce(payment_value, 0BD)) FILTER (WHERE {is_payment}) AS paid"
        ),
    )
    return totals_df.where("NOT (owed <=> paid)").selectExpr(
        "order_id",
        f"CAST(owed AS {TOTAL_DECIMAL_TYPE}) AS item_total",
        f"CAST(paid AS {TOTAL_DECIMAL_TYPE}) AS paid_total",
        f"CAST(nvl(paid, 0) - nvl(owed, 0) AS {TOTAL_DECIMAL_TYPE}) AS difference",
        "CASE WHEN owed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'"
        " WHEN paid > owed THEN 'overpaid' ELSE 'underpaid' END AS finding",
    )


def find_status_conflicts(orders_df: DataFrame) -> DataFrame:
    """Return one row per order and violated rule in ``STATUS_RULES``."""
    violations_expr = f"explode({names_where(STATUS_RULES)}) AS rule_name"
    return orders_df.selectExpr("order_id", violations_expr, "order_status")


def with_failed_foreign_keys(df: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Add a sorted ``failed_columns`` array to materialized stacked rows; it is empty for valid rows.

    A foreign key fails if it references no valid row, or is required but null. ``tables`` must
    list parents first, so that rejections cascade to child rows.
    """
    validated_dfs: dict[str, DataFrame] = {}
    for table in tables:
        joined_df = table_df = select_table_rows(df, table)
        failure_conditions = {}
        for column, parent in table.parents.items():
            valid_parents_df = validated_dfs[parent].where("size(failed_columns) = 0")
            parent_keys_df = valid_parents_df.selectExpr(
                f"row_key AS {column}", f"true AS _has_{column}"
            )
            joined_df = join_with_salting(
                joined_df,
                parent_keys_df,
                column,
                "left",
                hot=detect_hot_keys(table_df, column),
            )
            needs_parent = (
                "true" if column in table.required else f"{column} IS NOT NULL"
            )
            failure_conditions[column] = f"({needs_parent} AND _has_{column} IS NULL)"
        failed_columns_expr = f"{names_where(failure_conditions)} AS failed_columns"
        validated_dfs[table.name] = joined_df.selectExpr(
            *table_df.columns, failed_columns_expr
        )
    return union_by_name(validated_dfs.values())


def enforce_foreign_keys(
    df: DataFrame, tables: Sequence[TableSpec], store: TableStore
) -> Snapshot:
    """Write valid rows to typed tables and invalid rows to ``rejected_rows`` in one transaction."""
    validated_df = with_failed_foreign_keys(filter_by_tables(df, tables), tables)
    schemas = {table.name: get_sql_types([table]) for table in tables}
    schemas[REJECTED_ROWS_TABLE] = {
        **get_sql_types(tables),
        "failed_columns": "array<string>",
    }
    with store.transaction() as txn:
        target_table_expr = (
            f"IF(size(failed_columns) = 0, src_table, '{REJECTED_ROWS_TABLE}')"
        )
        txn.overwrite_routed(validated_df, target_table_expr, schemas)
    return txn


def _aggregate_per_column(export: Export, **aggregates: str) -> DataFrame:
    """Aggregate each column's values, returning zeros for the columns of an empty table.

    The aggregates can reference ``kind`` (the column type), ``cell`` (the raw value) and
    ``fingerprint`` (a hash of the parsed value).
    """

    def unpivot(table: TableSpec, raw_df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{text(c)}, '{dtype.name}', {quoted(c)}"
            for c, dtype in table.columns.items()
        )
        unpivot_expr = (
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, kind, cell)"
        )
        return raw_df.selectExpr(f"{text(table.name)} AS src_table", unpivot_expr)

    hash_cases = " ".join(
        f"WHEN '{dtype.name}' THEN xxhash64({parse_as(dtype, 'cell')})"
        for dtype in ColumnType
    )
    metrics_df = (
        reduce(
            DataFrame.union,
            (unpivot(table, raw_df) for table, raw_df in export.items()),
        )
        .withColumn("cell", F.expr(normalise_csv_null("cell")))
        .selectExpr(
            "*", f"nullif(CASE kind {hash_cases} END, xxhash64(NULL)) AS fingerprint"
        )
        .groupBy("src_table", "column_name")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
    )
    declared_columns_df = _get_declared_columns(metrics_df.sparkSession, list(export))
    return declared_columns_df.join(
        metrics_df, ["src_table", "column_name"], "left"
    ).fillna(0, list(aggregates))


def _get_declared_columns(
    spark: SparkSession, tables: Sequence[TableSpec]
) -> DataFrame:
    return create_literal_df(
        spark,
        {"src_table": "string", "column_name": "string", "required": "boolean"},
        [
            (table.name, name, name in table.required)
            for table in tables
            for name in table.columns
        ],
    )

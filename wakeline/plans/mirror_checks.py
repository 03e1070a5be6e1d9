"""Data quality checks for the mirror: row counts, freshness and reconciliation with the source."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment, seconds_between
from wakeline.functions.documents import row_to_json
from wakeline.operators.changes import with_commit_time
from wakeline.operators.diff import changed_columns_expr, join_snapshots
from wakeline.operators.joins import join_with_salting
from wakeline.operators.rows import (
    select_parent_keys,
    explode_foreign_keys,
    filter_by_tables,
    fill_missing_tables,
    union_by_name,
)
from wakeline.tables import ALL_TABLES, ROW_ID_COLUMNS, TableSpec, get_column_types


def count_events(events: DataFrame) -> DataFrame:
    """Count raw events per table and operation."""
    counts = events.groupBy("src_table", "op").agg(F.count("*").alias("rows_cnt"))
    return counts.orderBy("src_table", "op")


def count_live_rows(
    mirror_rows: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count live and soft-deleted rows per table, including empty tables."""
    counts = mirror_rows.groupBy("src_table").agg(
        F.expr("count_if(NOT _deleted) AS live_rows"),
        F.expr("count_if(_deleted) AS deleted_rows"),
    )
    return fill_missing_tables(counts, tables).fillna(0)


def count_orders_by_status(live_orders: DataFrame) -> DataFrame:
    counts = live_orders.groupBy("order_status").agg(F.count("*").alias("order_count"))
    return counts.orderBy(F.desc("order_count"), "order_status")


def get_recent_orders(mirror_orders: DataFrame, id_prefix: str) -> DataFrame:
    """Return orders matching ``id_prefix``, including deleted ones, most recently synced first."""
    matching_df = mirror_orders.where(F.col("order_id").startswith(id_prefix))
    selected_df = matching_df.select(
        "order_id", "order_status", "_deleted", "_synced_at"
    )
    return selected_df.orderBy(F.desc("_synced_at"), "order_id")


def compute_freshness(
    events: DataFrame, now: datetime, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Compute the time since each table's latest load and latest commit.

    Commit timestamps later than their load time indicate clock skew and are ignored. A load is
    timestamped with the end of its interval, so the table's idle time is zero until then.
    """
    idle_seconds_expr = seconds_between(
        "last_loaded_at", f"greatest(last_loaded_at, {moment(now)})"
    )
    latest_df = (
        with_commit_time(filter_by_tables(events, tables))
        .groupBy("src_table")
        .agg(
            F.expr("max(loaded_at) AS last_loaded_at"),
            F.expr(
                "max(commit_ts) FILTER (WHERE commit_ts <= loaded_at) AS last_commit_ts"
            ),
        )
    )
    return fill_missing_tables(latest_df, tables).selectExpr(
        "*",
        f"double({idle_seconds_expr}) AS idle_seconds",
        f"double({seconds_between('last_commit_ts', moment(now))}) AS behind_seconds",
    )


def find_orphan_rows(
    last_changes: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Find live rows whose parent is ``deleted`` or ``unknown``.

    ``last_changes`` holds the last change per key and should be materialized.
    """
    child_rows = explode_foreign_keys(last_changes.where("op <> 'D'"), tables)
    parent_states = select_parent_keys(last_changes, tables, "op = 'D' AS gone")
    return (
        join_with_salting(child_rows, parent_states, "parent", "left")
        .where("gone IS NOT FALSE")
        .selectExpr(
            "* EXCEPT (parent, gone)", "IF(gone, 'deleted', 'unknown') AS parent_state"
        )
    )


def find_export_mismatches(
    live_rows: DataFrame,
    exported_rows: DataFrame,
    tables: Sequence[TableSpec] = ALL_TABLES,
) -> DataFrame:
    """Find the keys of rows that are missing, extra or different in the mirror versus an export."""
    return (
        join_snapshots(live_rows, exported_rows, tables)
        .where("op IS NOT NULL")
        .selectExpr(
            *ROW_ID_COLUMNS,
            "decode(op, 'I', 'missing_in_mirror', 'D', 'extra_in_mirror', 'different') AS finding",
            f"{changed_columns_expr(get_column_types(tables))} AS differing_columns",
        )
    )


def compare_checksums(
    live_rows: DataFrame,
    exported_rows: DataFrame,
    tables: Sequence[TableSpec] = ALL_TABLES,
    prefix_length: int = 2,
) -> DataFrame:
    """Compare mirror and export checksums per table and hex prefix of the key's MD5 hash.

    Each side is aggregated map-side to a count and a checksum. Unlike ``find_export_mismatches``,
    this shuffles no data rows, so it is cheap enough to run frequently as a first check.
    """
    row_hashes = union_by_name(
        df.selectExpr(
            "src_table",
            f"left(md5(row_key), {prefix_length}) AS key_range",
            f"xxhash64({row_to_json(tables)}) AS digest",
            f"{is_mirror} AS mirrored",
        )
        for df, is_mirror in [(live_rows, True), (exported_rows, False)]
    )
    # Keys are unique on each side, so the XOR only cancels rows that are present on both sides.
    return row_hashes.groupBy("src_table", "key_range").agg(
        F.expr("count_if(mirrored) AS mirror_rows"),
        F.expr("count_if(NOT mirrored) AS export_rows"),
        F.expr("bit_xor(digest) = 0 AS agrees"),
    )

"""Audits of incremental merges from the raw log, compared with full rebuilds and other schedules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import EPOCH, moment, seconds_between
from wakeline.functions.sql import struct_of, string_array
from wakeline.operators.changes import (
    COMMIT_ORDER,
    LOAD_ORDER,
    get_last_applied_changes,
    parse_changes,
    get_valid_changes,
)
from wakeline.operators.diff import DIFF_OP_EXPR, changed_columns_expr
from wakeline.operators.latest import last_per_key, sort_key_expr
from wakeline.operators.rows import (
    IS_VALID_ROW,
    select_parent_keys,
    explode_foreign_keys,
    filter_by_tables,
    fill_missing_tables,
)
from wakeline.operators.timeline import Timeline, lag_value, running_sum
from wakeline.session import materialize
from wakeline.tables import (
    ALL_TABLES,
    ROW_KEY_COLUMNS,
    ROW_ID_COLUMNS,
    TableSpec,
    get_column_types,
    get_table_names,
    get_foreign_keys,
)


def compute_net_changes(
    events: DataFrame, since: datetime, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return the net inserts, updates and deletes from loads at or after ``since``."""
    changes = get_valid_changes(events, tables).selectExpr(
        *ROW_ID_COLUMNS,
        f"{_live_image_expr(tables)} AS image",
        f"{sort_key_expr(LOAD_ORDER)} AS rank",
        f"loaded_at >= {moment(since)} AS recent",
    )
    image_pairs = changes.groupBy(*ROW_KEY_COLUMNS).agg(
        F.expr("max_by(image, rank) FILTER (WHERE NOT recent) AS old"),
        F.expr("max_by(image, rank) FILTER (WHERE recent) AS new"),
        F.expr("bool_or(recent) AS touched"),
    )
    net_changes = image_pairs.where("touched AND NOT (old <=> new)").selectExpr(
        "*", f"{DIFF_OP_EXPR} AS op"
    )
    return net_changes.selectExpr(
        *ROW_ID_COLUMNS,
        "decode(op, 'I', 'insert', 'D', 'delete', 'update') AS change_type",
        f"{changed_columns_expr(get_column_types(tables))} AS changed_columns",
    )


def find_rebuild_drift(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Find keys whose live row differs between incremental merges and a full rebuild."""
    changes = get_valid_changes(events, tables).selectExpr(
        "*", f"struct(event_id, {_live_image_expr(tables)} AS image) AS outcome"
    )
    latest_changes = changes.groupBy(*ROW_KEY_COLUMNS).agg(
        F.expr(f"max_by(outcome, {sort_key_expr(LOAD_ORDER)}) AS running"),
        F.expr(f"max_by(outcome, {sort_key_expr(COMMIT_ORDER)}) AS rebuild"),
    )
    return latest_changes.where("NOT (running.image <=> rebuild.image)").selectExpr(
        *ROW_ID_COLUMNS,
        "CASE WHEN rebuild.image IS NULL THEN 'only_running'"
        " WHEN running.image IS NULL THEN 'only_rebuild' ELSE 'values_differ' END AS finding",
        "running.event_id AS running_event_id",
        "rebuild.event_id AS rebuild_event_id",
    )


def count_daily_live_rows(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count end-of-day live rows, and rows added and removed, per table and load date."""
    load_date_expr = "CAST(loaded_at AS DATE) AS load_date"
    changes = get_valid_changes(events, tables, columns=[]).selectExpr(
        "*", load_date_expr
    )
    # Deduplication leaves at most one row per key and day, so a plain window is safe from skew.
    was_live_expr = "lag(op <> 'D', 1, false) OVER (PARTITION BY row_key, src_table ORDER BY load_date)"
    daily_deltas = (
        last_per_key(changes, [*ROW_KEY_COLUMNS, "load_date"], LOAD_ORDER)
        .selectExpr(
            "src_table",
            "load_date",
            "op <> 'D' AS live",
            f"{was_live_expr} AS was_live",
        )
        .groupBy("src_table", "load_date")
        .agg(
            F.expr("count_if(live AND NOT was_live) AS gained"),
            F.expr("count_if(was_live AND NOT live) AS lost"),
        )
    )
    table_names_expr = f"explode({string_array(get_table_names(tables))}) AS src_table"
    date_spine = (
        events.selectExpr(load_date_expr)
        .distinct()
        .selectExpr(table_names_expr, "load_date")
    )
    live_rows_expr = "sum(gained - lost) OVER (PARTITION BY src_table ORDER BY load_date) AS live_rows"
    filled_deltas = date_spine.join(
        daily_deltas, ["src_table", "load_date"], "left"
    ).fillna(0)
    return filled_deltas.selectExpr(
        "src_table", "load_date", live_rows_expr, "gained", "lost"
    )


def compute_run_metrics(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count events by merge outcome per load and table, assuming one merge run per load.

    The outcome counts sum to the ``events`` column.
    """
    changes = parse_changes(events, tables, columns=[]).withColumn(
        "row_key", F.expr(f"IF({IS_VALID_ROW}, row_key, NULL)")
    )
    # Skipped events are aggregated into a single null-key row per load and table.
    latest_per_load = changes.groupBy(*ROW_KEY_COLUMNS, "loaded_at").agg(
        F.expr("count(*) AS events"),
        F.expr(
            f"max_by(op <> 'D', {sort_key_expr(['commit_ts', 'event_id'])}) AS stores"
        ),
    )
    timeline = Timeline.of(latest_per_load, ROW_KEY_COLUMNS, ["loaded_at"]).measure(
        times_stored=running_sum("int(stores)"), was_live=lag_value("stores")
    )
    outcomes = timeline.rows.selectExpr(
        "*",
        """CASE WHEN row_key IS NULL THEN NULL
                WHEN NOT stores THEN IF(times_stored > 0, 'deleted', 'ignored')
                WHEN times_stored = 1 THEN 'inserted'
                ELSE IF(was_live, 'updated', 'revived') END AS effect""",
    )
    return outcomes.groupBy("loaded_at", "src_table").agg(
        F.expr("sum(events) AS events"),
        F.expr("sum(IF(row_key IS NULL, events, 0)) AS skipped"),
        F.expr("sum(IF(row_key IS NULL, 0, events - 1)) AS superseded"),
        *(
            F.expr(f"count_if(effect = '{outcome}') AS {outcome}")
            for outcome in ("inserted", "updated", "revived", "deleted", "ignored")
        ),
    )


def find_stale_rows(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Find keys that are stale in the mirror because their latest change was quarantined.

    Most quarantined events are soon superseded; these have not been and need manual review.
    ``merged_event_id`` identifies the latest change that was merged instead, if any.
    """
    tables = [table for table in tables if table.numbers] or tables
    changes = parse_changes(filter_by_tables(events, tables), tables, columns=[])
    event_struct = struct_of(
        ["event_id", "op", "loaded_at", "has_bad_number", "columns_at_fault"]
    )
    sort_key = sort_key_expr(LOAD_ORDER)
    latest_changes = (
        changes.where("row_key IS NOT NULL")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.expr(f"max_by({event_struct}, {sort_key}) AS newest"),
            F.expr(
                f"max_by(event_id, {sort_key}) FILTER (WHERE NOT has_bad_number) AS merged_event_id"
            ),
        )
    )
    return latest_changes.where("newest.has_bad_number").selectExpr(
        *ROW_ID_COLUMNS,
        "newest.event_id AS skipped_event_id",
        "newest.op",
        "newest.loaded_at",
        "newest.columns_at_fault",
        "merged_event_id",
    )


def compute_retention_loss(
    events: DataFrame,
    retention_cutoff: datetime,
    tables: Sequence[TableSpec] = ALL_TABLES,
) -> DataFrame:
    """Count live rows per table that cannot be rebuilt once events before the cutoff expire."""
    live_rows = get_last_applied_changes(events, tables, columns=[]).where("op <> 'D'")
    counts = live_rows.groupBy("src_table").agg(
        F.expr("count(*) AS live_rows"),
        F.expr(
            f"count_if(loaded_at < {moment(retention_cutoff)}) AS unrecoverable_rows"
        ),
        F.expr("min(loaded_at) AS oldest_needed"),
    )
    return fill_missing_tables(counts, tables).fillna(0)


def summarize_early_arriving_children(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Report how often and how long child rows were loaded before their parents, per foreign key.

    Each table has its own change files, so an inner join on the mirror temporarily drops these
    rows. A *link* is a distinct pair of a child row and a parent it has ever referenced.
    """
    changes = get_valid_changes(events, tables, get_foreign_keys(tables)).where(
        "op <> 'D'"
    )
    upserts = materialize(
        changes.select(*ROW_KEY_COLUMNS, "loaded_at", *get_foreign_keys(tables))
    )
    link_columns = ["parent", "src_table", "column_name"]
    # Pre-aggregate by load so that a parent with many children contributes few rows to the join.
    link_counts = (
        explode_foreign_keys(upserts, tables, "loaded_at")
        .groupBy("row_key", *link_columns)
        .agg(F.min("loaded_at").alias("child_at"))
        .groupBy(*link_columns, "child_at")
        .count()
    )
    parent_keys = select_parent_keys(upserts, tables, "loaded_at")
    parent_arrivals = parent_keys.groupBy("parent").agg(
        F.min("loaded_at").alias("parent_at")
    )
    wait_expr = seconds_between("child_at", "parent_at")
    return (
        link_counts.join(parent_arrivals, "parent", "left")
        .groupBy("src_table", "column_name")
        .agg(
            F.expr("sum(count) AS links"),
            F.expr("sum(IF(parent_at > child_at, count, 0)) AS early_links"),
            F.expr("sum(IF(parent_at IS NULL, count, 0)) AS parentless_links"),
            F.expr(
                f"double(max({wait_expr}) FILTER (WHERE parent_at > child_at)) AS max_wait_seconds"
            ),
        )
    )


def compute_merge_interval_costs(
    events: DataFrame,
    interval_minutes: Sequence[int],
    tables: Sequence[TableSpec] = ALL_TABLES,
) -> DataFrame:
    """Compute the run count, row writes and average wait per table and candidate merge interval.

    A run writes each changed key once, so longer intervals save the most writes on tables whose
    rows change frequently.
    """
    wait_expr = f"pmod(-{seconds_between(EPOCH, 'loaded_at')}, 60 * interval_minutes)"
    row_writes = (
        get_valid_changes(events, tables, columns=[])
        .withColumn("interval_minutes", F.explode(F.lit(list(interval_minutes))))
        .selectExpr(
            "*",
            f"{wait_expr} AS wait",
            "loaded_at + make_dt_interval(0, 0, 0, wait) AS run_at",
        )
        .groupBy(*ROW_KEY_COLUMNS, "interval_minutes", "run_at")
        .agg(F.expr("count(*) AS events"), F.expr("sum(wait) AS wait"))
    )
    return row_writes.groupBy("src_table", "interval_minutes").agg(
        F.expr("count(DISTINCT run_at) AS runs"),
        F.expr("sum(events) AS events"),
        F.expr("count(*) AS row_writes"),
        F.expr("double(sum(wait)) / sum(events) AS avg_wait_seconds"),
    )


def _live_image_expr(tables: Sequence[TableSpec]) -> str:
    return f"IF(op = 'D', NULL, {struct_of(get_column_types(tables))})"

"""Replay batch files into the source tables as inserts followed by updates.

Step n inserts batch n with its orders in ``processing`` status, and updates the orders of batch n-1
to their final status and dates. Orders in the last batch therefore remain in ``processing``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.dml import assign, insert_if_absent, update_by_key
from wakeline.operators.latest import first_per_key, last_per_key
from wakeline.operators.rows import (
    REJECTION_REASON_EXPR,
    IS_VALID_ROW,
    filter_by_tables,
    union_by_name,
)
from wakeline.plans.prepare import BATCH_FOLDER_KEY
from wakeline.plans.source_tables import REPLAY_CURSOR_KEY, SourceTables
from wakeline.session import create_literal_df, materialize
from wakeline.sources.batch_files import (
    BATCH_NO,
    explode_batch_entries,
    parse_batches,
    read_batch_files,
)
from wakeline.sources.keyed import append_rows
from wakeline.sources.store import Transaction
from wakeline.tables import ROW_KEY_COLUMNS, ORDERS, ROW_ID_COLUMNS, get_column_types

SKIPPED_ENTRIES_TABLE = "skipped_entries"

# Initial values for a new order, and the columns that the next step updates from its entry.
_NEW_ORDER_OVERRIDES = {
    "order_status": "IF(src_table = 'orders', 'processing', NULL)",
    "order_delivered_carrier_date": "CAST(NULL AS TIMESTAMP_NTZ)",
    "order_delivered_customer_date": "CAST(NULL AS TIMESTAMP_NTZ)",
}
_FINAL_UPDATE_COLUMNS = [*_NEW_ORDER_OVERRIDES, "order_approved_at"]
_ENTRY_ORDER = ["batch_no", "entry_no"]


@dataclass(frozen=True)
class ReplayRun:
    """Replay result: ``status`` (``ok`` or ``no_more_batches``) and the cursor after the run."""

    status: str
    last_batch: int


@dataclass(frozen=True)
class AppliedBatches:
    """The entries read and the rows inserted; only valid until their transaction ends."""

    entries: DataFrame
    inserted: DataFrame


def find_last_ready_batch(
    files: DataFrame, cursor: int, max_batches: int | None = None
) -> int:
    """Return the last consecutive readable batch number after ``cursor``, or ``cursor`` if none."""
    pending_files = files.where(f"{BATCH_NO} > {cursor}")
    if max_batches is not None:
        pending_files = pending_files.where(f"{BATCH_NO} <= {cursor + max_batches}")
    ready_batches = (
        parse_batches(pending_files)
        .where("content IS NOT NULL")
        .selectExpr("batch_no AS n")
    )
    # The first gap is the lowest batch number that follows a ready batch but is not ready itself.
    candidates = ready_batches.union(
        create_literal_df(files.sparkSession, {"n": "bigint"}, [[cursor]])
    ).selectExpr("stack(2, n, true, n + 1, false) AS (n, ready)")
    gaps = candidates.groupBy("n").agg(F.max("ready").alias("ready")).where("NOT ready")
    return gaps.agg(F.min("n")).first()[0] - 1


def apply_batches(
    source: SourceTables, txn: Transaction, files: DataFrame, last_batch: int
) -> AppliedBatches:
    """Apply all steps from the cursor through ``last_batch`` in one pass and advance the cursor.

    Only a key's first entry can be inserted and only an order's last update takes effect, so the
    steps need not run sequentially. Invalid entries are written to ``skipped_entries``.
    """
    cursor = txn.properties[REPLAY_CURSOR_KEY]
    tables = source.order_tables
    batch_files = files.where(f"{BATCH_NO} BETWEEN {cursor} AND {last_batch}")
    entries = materialize(
        explode_batch_entries(batch_files, tables, keep_unusable_text=True)
    )
    valid_entries = entries.where(IS_VALID_ROW).select(
        *_ENTRY_ORDER, *ROW_ID_COLUMNS, *get_column_types(tables)
    )
    existing_rows = source.read_near(valid_entries, *tables, at=txn)

    first_entries = first_per_key(
        valid_entries.where(f"batch_no > {cursor}"), ROW_KEY_COLUMNS, _ENTRY_ORDER
    )
    inserted = materialize(
        insert_if_absent(existing_rows, assign(first_entries, _NEW_ORDER_OVERRIDES))
    )

    orders_to_update = filter_by_tables(valid_entries, [ORDERS]).where(
        f"batch_no < {last_batch}"
    )
    latest_updates = last_per_key(
        orders_to_update, ROW_KEY_COLUMNS, _ENTRY_ORDER
    ).selectExpr(*ROW_ID_COLUMNS, *_FINAL_UPDATE_COLUMNS, "batch_no + 1 AS due_at")
    orders = filter_by_tables(union_by_name([existing_rows, inserted]), [ORDERS])
    # Skip the update for an order deleted before it was due, even if a later batch reinserts it.
    updated = update_by_key(orders, latest_updates).where(
        "batch_no IS NULL OR batch_no <= due_at"
    )

    changes = union_by_name(
        [
            inserted.selectExpr("*", f"2 * (batch_no - {cursor + 1}) AS step"),
            updated.selectExpr("*", f"2 * (due_at - {cursor + 1}) + 1 AS step"),
        ]
    )
    source.apply(txn, changes, steps=2 * (last_batch - cursor))
    skipped = entries.where(f"batch_no > {cursor} AND NOT {IS_VALID_ROW}").selectExpr(
        *_ENTRY_ORDER,
        "src_table",
        f"{REJECTION_REASON_EXPR} AS reason",
        "columns_at_fault",
        "payload",
    )
    append_rows(txn, SKIPPED_ENTRIES_TABLE, skipped)
    txn.properties[REPLAY_CURSOR_KEY] = last_batch
    return AppliedBatches(entries, inserted)


def replay(
    source: SourceTables, files: DataFrame | None = None, max_batches: int | None = None
) -> ReplayRun:
    """Apply the batches after the stored cursor, stopping at the first missing or unreadable one.

    ``files`` defaults to the most recently prepared batches. The tables and the cursor are
    committed atomically.
    """
    with source.store.transaction() as txn:
        if files is None:
            files = read_batch_files(source.spark, txn.properties[BATCH_FOLDER_KEY])
        cursor = txn.properties[REPLAY_CURSOR_KEY]
        last_batch = find_last_ready_batch(files, cursor, max_batches)
        if last_batch == cursor:
            return ReplayRun("no_more_batches", cursor)
        apply_batches(source, txn, files, last_batch)
    return ReplayRun("ok", last_batch)


def build_order_change_feed(files: DataFrame) -> DataFrame:
    """Return change events, with ``step`` and ``op``, from replaying each order's first entry."""
    last_batch = find_last_ready_batch(files, cursor=0)
    entries = explode_batch_entries(
        files.where(f"{BATCH_NO} <= {last_batch}"), [ORDERS]
    ).where(IS_VALID_ROW)
    events = first_per_key(entries, ROW_KEY_COLUMNS, _ENTRY_ORDER).selectExpr(
        "*", "stack(2, batch_no, 'I', batch_no + 1, 'U') AS (step, op)"
    )
    column_exprs = [
        (
            f"IF(op = 'I', {_NEW_ORDER_OVERRIDES[name]}, {name}) AS {name}"
            if name in _NEW_ORDER_OVERRIDES
            else name
        )
        for name in ORDERS.columns
    ]
    return events.where(f"step <= {last_batch}").selectExpr("step", "op", *column_exprs)

"""Run the replay on a schedule, or from batch files that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.rows import filter_by_tables, union_by_name
from wakeline.plans.replay import (
    AppliedBatches,
    apply_batches,
    find_last_ready_batch,
    replay,
)
from wakeline.plans.source_tables import REPLAY_CURSOR_KEY, SourceTables
from wakeline.sources.batch_files import BATCH_NO
from wakeline.sources.keyed import append_rows
from wakeline.sources.store import Transaction
from wakeline.streaming.runner import follow, schedule_job
from wakeline.tables import ORDERS

REPLAY_INTERVAL = timedelta(minutes=5)
PENDING_BATCHES = "held_batches"
LEDGER = "replay_ledger"
_LEDGER_COUNTS = ("listed", "skipped", "inserted", "ignored", "finalised")


def replay_steadily(
    source: SourceTables, every: timedelta | None = REPLAY_INTERVAL, batches: int = 1
) -> StreamingQuery:
    """Apply up to ``batches`` prepared batches on each trigger to generate CDC traffic."""
    return schedule_job(
        source.store, "clock", lambda: replay(source, max_batches=batches), every
    )


def start_batch_replay(
    source: SourceTables, files: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Apply a stream of ``(file_name, body)`` rows in batch number order.

    A batch is buffered in ``held_batches`` until its predecessor is applied, and retained until
    its successor has finalised its orders. The tables, the cursor, the pending batches and one
    ``replay_ledger`` row per applied batch are committed atomically.
    """
    with source.store.transaction() as txn:
        txn.declare(PENDING_BATCHES, {"file_name": "string", "body": "string"})
        txn.declare(LEDGER, dict.fromkeys(("batch_no", *_LEDGER_COUNTS), "bigint"))

    def apply_ready_batches(txn: Transaction, new_files: DataFrame) -> None:
        cursor = txn.properties[REPLAY_CURSOR_KEY]
        append_rows(txn, PENDING_BATCHES, new_files.where(f"{BATCH_NO} >= {cursor}"))
        pending_batches = txn.read(PENDING_BATCHES)
        last_batch_no = find_last_ready_batch(pending_batches, cursor)
        if last_batch_no > cursor:
            applied = apply_batches(source, txn, pending_batches, last_batch_no)
            append_rows(txn, LEDGER, _build_ledger(applied, cursor, last_batch_no))
            txn.overwrite(
                PENDING_BATCHES, pending_batches.where(f"{BATCH_NO} >= {last_batch_no}")
            )

    return follow(files, source.store, "replay", apply_ready_batches, every)


def _build_ledger(
    applied: AppliedBatches, cursor: int, last_batch_no: int
) -> DataFrame:
    """Count order entries by outcome for each applied batch after ``cursor``."""
    entry_counts = (
        filter_by_tables(applied.entries, [ORDERS])
        .groupBy("batch_no")
        .agg(
            F.expr("count(*) AS listed"),
            F.expr("count_if(row_key IS NULL) AS skipped"),
            F.expr("count(DISTINCT row_key) AS orders"),
        )
    )
    counts = union_by_name(
        [
            entry_counts.sparkSession.range(cursor + 1, last_batch_no + 1).toDF(
                "batch_no"
            ),
            entry_counts.drop("orders"),
            entry_counts.selectExpr("batch_no + 1 AS batch_no", "orders AS finalised"),
            filter_by_tables(applied.inserted, [ORDERS]).selectExpr(
                "batch_no", "1L AS inserted"
            ),
        ]
    )
    counts = counts.where(
        f"batch_no > {cursor} AND batch_no <= {last_batch_no}"
    ).fillna(0)
    return (
        counts.selectExpr("*", "listed - skipped - inserted AS ignored")
        .groupBy("batch_no")
        .agg(*(F.sum(name).alias(name) for name in _LEDGER_COUNTS))
    )

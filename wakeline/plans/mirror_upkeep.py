"""Mirror maintenance: strict merges, repair from an export, and archiving."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment
from wakeline.operators.cleaning import (
    Export,
    drop_conflicting_rows,
    deduplicate_by_key,
    parse_export_lines,
)
from wakeline.operators.diff import join_snapshots
from wakeline.operators.rows import union_by_name
from wakeline.plans import savepoints
from wakeline.plans.mirror import STORAGE, EventCount, Mirror, InvalidNumberError
from wakeline.plans.run_history import FAILED, SUCCEEDED
from wakeline.session import create_literal_df, materialize
from wakeline.sources.keyed import append_part
from wakeline.tables import (
    ROW_KEY_COLUMNS,
    ROW_ID_COLUMNS,
    get_table_names,
    get_sql_types,
)

ARCHIVED_ROWS_TABLE = "archived_rows"

_STRICT_RUN_COLUMNS = {
    "run_no": "int",
    "src_table": "string",
    "state": "string",
    "taken_events": "bigint",
    "bad_events": "bigint",
}


def merge_strictly(mirror: Mirror, run_times: Sequence[datetime]) -> DataFrame:
    """Attempt a strict merge at each run time, covering the events loaded before it.

    Return a report with one row per run and table, including the row counts after that run.
    """
    results, snapshots_by_version = [], {}
    for run_no, run_time in enumerate(run_times, start=1):
        try:
            status, event_counts = (
                SUCCEEDED,
                mirror.merge(run_time, run_time, strict=True).events,
            )
        except InvalidNumberError as error:
            status, event_counts = FAILED, error.events
        post_run_snapshot = mirror.store.snapshot()
        snapshots_by_version[post_run_snapshot.version] = post_run_snapshot
        for table in mirror.tables(post_run_snapshot):
            count = event_counts.get(table.name, EventCount(0, 0))
            results.append(
                (
                    post_run_snapshot.version,
                    run_no,
                    table.name,
                    status,
                    count.taken,
                    count.bad,
                )
            )

    rows = union_by_name(
        mirror.rows(at=snapshot, columns=[]).withColumn("version", F.lit(version))
        for version, snapshot in snapshots_by_version.items()
    )
    row_counts = rows.groupBy("version", "src_table").agg(
        F.expr("count_if(NOT _deleted) AS live_rows"),
        F.expr("count_if(_deleted) AS deleted_rows"),
    )
    runs = create_literal_df(
        rows.sparkSession, {"version": "int", **_STRICT_RUN_COLUMNS}, results
    )
    report = runs.join(row_counts, ["version", "src_table"], "left").fillna(0)
    return report.select(*_STRICT_RUN_COLUMNS, "live_rows", "deleted_rows")


def repair_mirror(mirror: Mirror, export: Export, run_time: datetime) -> DataFrame:
    """Reconcile the live rows with a full export in one commit and return each row's ``action``.

    Rows missing from the export are soft-deleted. If the export has unusable lines with a row's
    key, the row still exists in the source, so it is left unchanged and reported as ``held``.
    """
    tables = list(export)
    lines = parse_export_lines(export)
    snapshot = mirror.store.snapshot()
    live_rows = mirror.rows(*get_table_names(tables), at=snapshot).where("NOT _deleted")
    export_keys = (
        lines.select(*ROW_ID_COLUMNS).distinct().selectExpr("*", "true AS mentioned")
    )
    diff_df = join_snapshots(
        live_rows, drop_conflicting_rows(deduplicate_by_key(lines, tables)), tables
    )
    repair_plan = diff_df.join(export_keys, ROW_KEY_COLUMNS, "left").selectExpr(
        *ROW_ID_COLUMNS,
        "op",
        "inline(array(coalesce(new, old)))",
        "decode(op, 'I', 'inserted', 'U', 'updated', 'D', IF(mentioned, 'held', 'deleted'),"
        " 'unchanged') AS action",
    )
    repair_plan = materialize(repair_plan)
    with mirror.store.transaction(based_on=snapshot) as txn:
        mirror.apply(
            txn, repair_plan.where("action NOT IN ('held', 'unchanged')"), run_time
        )
    return repair_plan.selectExpr(
        "* EXCEPT (op, action)", "action = 'deleted' AS _deleted", "action"
    )


def archive_deleted(mirror: Mirror, deleted_before: datetime) -> DataFrame:
    """Move rows soft-deleted before ``deleted_before`` to ``archived_rows`` and return that table.

    Merges never hard-delete rows, so without archiving every read scans all past deletes.
    """
    archive_condition = f"_deleted AND _synced_at < {moment(deleted_before)}"
    with mirror.store.transaction() as txn:
        savepoints.seal(txn)
        tables = mirror.tables(txn)
        rows = STORAGE.read(txn, *get_table_names(tables))
        parts = txn.write_routed(
            rows, f"IF({archive_condition}, '{ARCHIVED_ROWS_TABLE}', src_table)"
        )
        txn.declare(
            ARCHIVED_ROWS_TABLE,
            {**get_sql_types(tables), "_synced_at": "timestamp_ntz"},
        )
        if ARCHIVED_ROWS_TABLE in parts:
            append_part(txn, ARCHIVED_ROWS_TABLE, parts.pop(ARCHIVED_ROWS_TABLE))
        for name in get_table_names(tables):
            txn.replace(name, [])
        STORAGE.add_parts(txn, parts, combined=True)
    return txn.read(ARCHIVED_ROWS_TABLE)

"""Release quarantined events into the mirror, treating unparseable numbers as null."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment
from wakeline.functions.sql import struct_of
from wakeline.operators.changes import LOAD_ORDER, get_keyed_changes, parse_changes
from wakeline.operators.joins import join_with_salting
from wakeline.operators.latest import last_per_key, sort_key_expr
from wakeline.plans.mirror import Mirror
from wakeline.plans.raw_log import EXPIRED_BEFORE_KEY, QUARANTINE_TABLE
from wakeline.session import materialize
from wakeline.sources.store import Snapshot
from wakeline.tables import (
    ROW_KEY_COLUMNS,
    ROW_ID_COLUMNS,
    TableSpec,
    get_column_types,
    get_table_names,
)

_ROW_IDENTITY_EXPR = "row_key || '|' || src_table AS identity"


def release_quarantine(mirror: Mirror, run_time: datetime) -> DataFrame:
    """Apply each key's latest quarantined event unless superseded, and return every ``outcome``.

    Events with a null key are ``held`` in quarantine. All others are removed from it in the same
    commit and marked ``superseded``, ``inserted``, ``updated``, ``deleted`` or ``ignored`` (a no-op
    delete). Each result includes the key's live row after the release, if there is one.
    """
    snapshot = mirror.store.snapshot()
    tables = mirror.tables(snapshot)
    quarantine = snapshot.read(QUARANTINE_TABLE)
    released_expr = f"{struct_of(get_column_types(tables))} AS released"
    parsed = parse_changes(quarantine, tables)
    events = materialize(
        parsed.selectExpr(*ROW_ID_COLUMNS, *LOAD_ORDER, "op", released_expr)
    )
    outcomes = materialize(
        _resolve_release_outcomes(
            mirror, snapshot, tables, events.where("row_key IS NOT NULL")
        )
    )
    if not outcomes.isEmpty():
        events_to_apply = outcomes.where(
            "outcome IN ('inserted', 'updated', 'deleted')"
        )
        changes = events_to_apply.selectExpr(
            *ROW_ID_COLUMNS, "op", "event_id AS _event_id", "released.*"
        )
        null_key_events = quarantine.join(
            events.where("row_key IS NULL"), "event_id", "left_semi"
        )
        with mirror.store.transaction(based_on=snapshot) as txn:
            mirror.apply(txn, changes, run_time)
            txn.replace(QUARANTINE_TABLE, [txn.write(null_key_events)])

    outcomes_by_key = outcomes.selectExpr(
        _ROW_IDENTITY_EXPR, "event_id AS last_id", "outcome", "afterwards"
    )
    keyed_events = events.selectExpr("*", _ROW_IDENTITY_EXPR)
    joined = join_with_salting(
        keyed_events, outcomes_by_key, "identity", "left", ["event_id"]
    )
    outcome_expr = (
        "IF(row_key IS NULL, 'held', IF(event_id = last_id, outcome, 'superseded'))"
    )
    return joined.selectExpr(
        "event_id", *ROW_ID_COLUMNS, f"{outcome_expr} AS outcome", "afterwards.*"
    )


def _resolve_release_outcomes(
    mirror: Mirror, snapshot: Snapshot, tables: Sequence[TableSpec], events: DataFrame
) -> DataFrame:
    """Return each key's latest quarantined event with its ``outcome`` and resulting live row.

    Newer events are looked up in the log, because deleting an unknown key leaves no tombstone in
    the mirror. If they may have expired, a row synced since the event was loaded supersedes it.
    """
    sort_key = sort_key_expr(LOAD_ORDER)
    position = mirror.position(snapshot)
    numeric_tables = [table for table in tables if table.numbers] or tables
    log_events = mirror.log.events(at=snapshot, tables=get_table_names(numeric_tables))
    consumed = get_keyed_changes(log_events.where(position.condition()), numeric_tables)
    latest_consumed = consumed.groupBy(*ROW_KEY_COLUMNS).agg(
        F.expr(f"max({sort_key}) AS newest")
    )
    live_row_expr = f"IF(_deleted, NULL, {struct_of(get_column_types(tables))}) AS live"
    mirror_rows = mirror.rows(at=snapshot).selectExpr(
        *ROW_ID_COLUMNS, live_row_expr, "_synced_at"
    )
    is_superseded = f"newest > {sort_key}"
    if EXPIRED_BEFORE_KEY in snapshot.properties:
        cutoff = moment(datetime.fromisoformat(snapshot.properties[EXPIRED_BEFORE_KEY]))
        is_superseded += f" OR loaded_at < {cutoff} AND _synced_at >= loaded_at"
    outcome_expr = f"""CASE WHEN {is_superseded} THEN 'superseded'
        WHEN op = 'D' THEN IF(live IS NULL, 'ignored', 'deleted')
        ELSE IF(live IS NULL, 'inserted', 'updated') END AS outcome"""
    after_image_expr = (
        "IF(outcome = 'superseded', live, IF(op = 'D', NULL, released)) AS afterwards"
    )
    latest_quarantined = last_per_key(events, ROW_KEY_COLUMNS, LOAD_ORDER)
    joined = latest_quarantined.join(latest_consumed, ROW_KEY_COLUMNS, "left").join(
        mirror_rows, ROW_KEY_COLUMNS, "left"
    )
    return joined.selectExpr(
        *ROW_ID_COLUMNS, "event_id", "op", "released", outcome_expr, after_image_expr
    )

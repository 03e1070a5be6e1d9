"""Mirror tables built from the raw log: source rows plus ``_deleted`` and ``_synced_at``."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment, utc_now
from wakeline.operators.changes import COMMIT_FIELD, screened_changes, parse_changes
from wakeline.operators.latest import last_per_key
from wakeline.operators.merge import (
    NEVER_STORED,
    add_version_columns,
    merge_versions,
    overlay_versions,
    version_columns,
)
from wakeline.plans import savepoints
from wakeline.plans.raw_log import (
    EVENTS_TABLE,
    EXPIRED_BEFORE_KEY,
    LAST_EVENT_ID_KEY,
    MIRROR_POSITION_KEY,
    QUARANTINE_TABLE,
    QUARANTINE_COLUMNS,
    LogPosition,
    RawLog,
)
from wakeline.plans.run_history import MERGE_TASK, SKIPPED, SUCCEEDED, RunHistory
from wakeline.session import run_in_parallel
from wakeline.sources.keyed import KeyedTables, append_part
from wakeline.sources.store import Part, Snapshot, Transaction
from wakeline.tables import (
    ALL_TABLES,
    ROW_KEY_COLUMNS,
    ROW_ID_COLUMNS,
    ColumnType,
    TableSpec,
    get_column_types,
    get_table_names,
    get_sql_types,
)

# Store property mapping each dynamically added table to its key columns.
_ADDED_TABLES_KEY = "mirror.added_tables"

COLUMN_NAME_PATTERN = re.compile("[A-Za-z][A-Za-z0-9_]*")
# Column names that the merge uses internally alongside the source columns.
RESERVED_COLUMNS = {
    *ROW_ID_COLUMNS,
    *QUARANTINE_COLUMNS,
    *(
        "row_no",
        "commit_ts",
        "has_bad_number",
        "unreadable_columns",
        "stored_table",
        COMMIT_FIELD,
    ),
}

# ``_event_id`` identifies the event that supplied the row's values.
_METADATA_COLUMNS = {
    "_synced_at": "timestamp_ntz",
    "_event_id": "bigint",
    **version_columns("struct<version: bigint, run_time: timestamp_ntz>"),
}
_REJECTED_EVENT_COLUMNS = {
    name: type_
    for name, type_ in QUARANTINE_COLUMNS.items()
    if name not in ROW_ID_COLUMNS
}
# Commit order. Break ties by change file position, since ids also depend on how a load was split.
_RUN_ORDER = ("commit_ts", "loaded_at", "_file", "row_no", "event_id")
STORAGE = KeyedTables(
    ROW_KEY_COLUMNS,
    partial(merge_versions, keys=ROW_KEY_COLUMNS, stamps=["_synced_at"]),
    removed=NEVER_STORED,
    overlay=partial(overlay_versions, stamps=["_synced_at"]),
)


@dataclass(frozen=True)
class EventCount:
    taken: int
    bad: int


@dataclass(frozen=True)
class MergeRun:
    """The status of a merge and, in strict mode, its event counts per table."""

    state: str
    events: Mapping[str, EventCount] = field(default_factory=dict)


class InvalidNumberError(ValueError):
    """Raised when a strict run finds events with unparseable numbers. Nothing is merged."""

    def __init__(self, events: Mapping[str, EventCount]):
        summary = ", ".join(
            f"{n.bad} in {table}" for table, n in sorted(events.items()) if n.bad
        )
        super().__init__(f"events with an unreadable number: {summary}")
        self.events = events


class Mirror:
    """Mirror tables that share a store with their raw log.

    A run deduplicates the pending events, processing high-volume tables in parallel and the rest
    in one pass, and upserts the latest records into the affected buckets. The tables, the
    quarantine and the log position are committed atomically.
    """

    def __init__(self, log: RawLog, tables: Sequence[TableSpec] = ALL_TABLES):
        self.log = log
        self.store = log.store
        self.history = RunHistory(log.store)
        self._declared = tuple(tables)

    def create(self) -> None:
        """Create the mirror tables, the log and the quarantine if they do not exist."""
        with self.store.transaction() as txn:
            self._create(txn)

    def tables(self, at: Snapshot) -> list[TableSpec]:
        """Return the declared tables, plus any tables and columns added later."""

        def get_source_columns(table: TableSpec) -> dict[str, ColumnType]:
            schema = at.schemas.get(table.name, {})
            return {
                c: ColumnType(t)
                for c, t in schema.items()
                if c not in (*ROW_ID_COLUMNS, *_METADATA_COLUMNS)
            }

        added_tables = [
            TableSpec(name, tuple(keys), {})
            for name, keys in at.properties.get(_ADDED_TABLES_KEY, {}).items()
            if name not in get_table_names(self._declared)
        ]
        return [
            table.with_columns(get_source_columns(table))
            for table in (*self._declared, *added_tables)
        ]

    def add_table(self, table: TableSpec, run_time: datetime) -> None:
        """Add a table to the mirror and backfill it in one run from the events already consumed.

        Other tables and the log position are unaffected. This operation is idempotent.
        """
        self.create()

        def backfill(txn: Transaction) -> None:
            existing_tables = self.tables(txn)
            if any(
                _get_table_signature(t) == _get_table_signature(table)
                for t in existing_tables
            ):
                return
            _validate_table_schema(table, existing_tables, txn)
            savepoints.seal(txn)
            txn.declare(table.name, {**get_sql_types([table]), **_METADATA_COLUMNS})
            txn.properties.setdefault(_ADDED_TABLES_KEY, {})[table.name] = table.keys
            events = self.log.events(at=txn, tables=[table.name])
            consumed_events = events.where(self.position(txn).condition())
            self._merge(txn, {(table,): consumed_events}, run_time, one_run=True)

        self.store.retrying(backfill)

    def rows(
        self,
        *names: str,
        at: Snapshot | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the union of the named tables (default: all) at the given or latest snapshot.

        ``columns`` limits which source columns are read.
        """
        snapshot = at or self.store.snapshot()
        names = names or get_table_names(self.tables(snapshot))
        if columns is None:
            columns = list(
                get_column_types(t for t in self.tables(snapshot) if t.name in names)
            )
        return STORAGE.read(snapshot, *names).select(
            *ROW_ID_COLUMNS, *columns, "_deleted", "_synced_at"
        )

    def table(self, name: str, at: Snapshot | None = None) -> DataFrame:
        """Return one mirror table with its source columns, ``_deleted`` and ``_synced_at``."""
        return self.rows(name, at=at).drop(*ROW_ID_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the quarantined events with their ``reason`` and ``columns_at_fault``."""
        return self.store.snapshot().read(QUARANTINE_TABLE)

    def register_views(self, prefix: str = "") -> None:
        """Register the current tables, log, quarantine and run history as temporary views."""
        snapshot = self.store.snapshot()
        views = {
            name: self.table(name, at=snapshot)
            for name in get_table_names(self.tables(snapshot))
        }
        views |= {
            name: snapshot.read(name) for name in (EVENTS_TABLE, QUARANTINE_TABLE)
        }
        for name, df in {**views, "task_runs": self.history.read()}.items():
            df.createOrReplaceTempView(prefix + name)

    def position(self, at: Snapshot | None = None) -> LogPosition:
        return LogPosition(
            **(at or self.store.snapshot()).properties.get(MIRROR_POSITION_KEY, {})
        )

    def pending(self, at: Snapshot | None = None) -> DataFrame:
        """Return the events that have not been consumed yet."""
        snapshot = at or self.store.snapshot()
        return self.log.beyond(self.position(snapshot), snapshot)

    def merge(
        self,
        run_time: datetime | None = None,
        loaded_before: datetime | None = None,
        strict: bool = False,
    ) -> MergeRun:
        """Merge the pending events, optionally only those loaded before ``loaded_before``.

        With ``run_time``, the events form a single run that applies only the last event per key in
        commit order. Without it, each load is a separate run timestamped with its load time; a
        backlog of loads still takes a single pass. In both cases later runs override earlier ones.
        If late events arrive for a merged load, that load and all later ones are reprocessed.

        Events with a null key or an unparseable number are quarantined. For unparseable numbers, a
        ``strict`` run raises ``InvalidNumberError`` instead and leaves all its events pending.
        """
        started_at = run_time or utc_now()
        self.create()
        with self.history.recording_failure(MERGE_TASK, started_at):
            with self.store.transaction() as txn:
                run, new_events = self._consume(txn, run_time, loaded_before, strict)
        if run_time or new_events is None:
            self.history.record(MERGE_TASK, run.state, [started_at])
        else:
            self.history.record_loads(MERGE_TASK, new_events, started_at)
        return run

    def close_loads(self) -> None:
        """Mark the merged loads as complete so that they are never reprocessed.

        Events that arrive later in the same interval form a subsequent run. This suits a new full
        load, which is newer than everything before it.
        """
        self.store.retrying(savepoints.seal)

    def rebuild(self, run_time: datetime, force: bool = False) -> None:
        """Rebuild all tables in a single run over the whole log, and mark the log as consumed.

        If events have expired, this loses every row unchanged since then and requires ``force``.
        """
        with self.store.transaction() as txn:
            if EXPIRED_BEFORE_KEY in txn.properties and not force:
                raise ValueError(
                    "a rebuild would lose the rows of expired events; it needs force"
                )
            self._create(txn)
            savepoints.seal(txn)
            for name in self._stored_names(txn):
                txn.replace(name, [])
            txn.properties[MIRROR_POSITION_KEY] = asdict(LogPosition())
            self._advance(
                txn, LogPosition(txn.properties.get(LAST_EVENT_ID_KEY)), run_time
            )

    def apply(self, txn: Transaction, changes: DataFrame, run_time: datetime) -> None:
        """Merge multi-table changes that bypass the log. Expects one row per key with an ``op``."""
        savepoints.seal(txn)
        timestamped_df = changes.selectExpr("*", f"{moment(run_time)} AS _synced_at")
        versions = add_version_columns(timestamped_df, _rank(txn))
        target_columns = txn.columns(*get_table_names(self.tables(txn)))
        versions = versions.select(
            *(name for name in versions.columns if name in target_columns)
        )
        STORAGE.add_parts(txn, txn.write_routed(versions, "src_table"), combined=True)

    def _stored_names(self, state: Snapshot) -> list[str]:
        return [*get_table_names(self.tables(state)), QUARANTINE_TABLE]

    def _create(self, txn: Transaction) -> None:
        self.log.create(txn)
        txn.declare(QUARANTINE_TABLE, QUARANTINE_COLUMNS)
        txn.properties.setdefault(MIRROR_POSITION_KEY, asdict(LogPosition()))
        for table in self._declared:
            txn.declare(table.name, {**get_sql_types([table]), **_METADATA_COLUMNS})

    def _consume(
        self,
        txn: Transaction,
        run_time: datetime | None,
        loaded_before: datetime | None,
        strict: bool,
    ) -> tuple[MergeRun, DataFrame | None]:
        """Merge the eligible events. Return the result and the newly consumed events, if any."""
        new_position = self._next_position(txn, loaded_before)
        if new_position == self.position(txn):
            return MergeRun(SKIPPED), None
        new_events = self.pending(txn).where(new_position.condition())
        tables = self.tables(txn)
        counts = (
            _validate_numbers(self._due(txn, new_position, tables), tables)
            if strict
            else {}
        )
        if run_time:
            savepoints.seal(txn)
            self._advance(txn, new_position, run_time)
        else:
            self._advance_by_load(
                txn, new_position, new_events, takes_all=loaded_before is None
            )
        return MergeRun(SUCCEEDED, counts), new_events

    def _advance_by_load(
        self,
        txn: Transaction,
        new_position: LogPosition,
        new_events: DataFrame,
        takes_all: bool,
    ) -> None:
        min_loaded_at, max_loaded_at = new_events.selectExpr(
            "min(loaded_at)", "max(loaded_at)"
        ).first()
        if min_loaded_at is None:
            txn.properties[MIRROR_POSITION_KEY] = asdict(new_position)
            return
        names = self._stored_names(txn)
        rolled_back_through = savepoints.roll_back_merges(
            self.store, txn, min_loaded_at
        )
        # Create a separate savepoint for loads that are probably complete. Otherwise a feed that
        # is always merged mid-load would roll back further on every run.
        incomplete_from = max_loaded_at if max_loaded_at > utc_now() else min_loaded_at
        if takes_all and (rolled_back_through or min_loaded_at < incomplete_from):
            current_position = self.position(txn)
            complete_position = self._next_position(txn, incomplete_from)
            if complete_position != current_position:
                cutoff = max(
                    incomplete_from,
                    datetime.fromisoformat(
                        current_position.before or incomplete_from.isoformat()
                    ),
                )
                savepoints.save(txn, names, cutoff - datetime.resolution)
                self._advance(txn, complete_position, one_run=False)
        savepoints.save(
            txn, names, max(max_loaded_at, rolled_back_through or max_loaded_at)
        )
        self._advance(
            txn,
            new_position,
            one_run=min_loaded_at == max_loaded_at and not rolled_back_through,
        )

    def _due(
        self, state: Snapshot, new_position: LogPosition, tables: Sequence[TableSpec]
    ) -> DataFrame:
        """Return the tables' events between the current position and ``new_position``."""
        pending_events = self.log.beyond(
            self.position(state), state, get_table_names(tables)
        )
        return pending_events.where(new_position.condition())

    def _advance(
        self,
        txn: Transaction,
        new_position: LogPosition,
        run_time: datetime | None = None,
        one_run: bool = True,
    ) -> None:
        table_groups = self.log.passes(self.position(txn), txn, self.tables(txn))
        events_by_group = {
            tables: self._due(txn, new_position, tables) for tables in table_groups
        }
        self._merge(txn, events_by_group, run_time, one_run)
        txn.properties[MIRROR_POSITION_KEY] = asdict(new_position)

    def _next_position(
        self, state: Snapshot, loaded_before: datetime | None
    ) -> LogPosition:
        """Return the position after consuming events loaded before the cutoff (all if None)."""
        current_position = self.position(state)
        if loaded_before is None:
            return LogPosition(state.properties.get(LAST_EVENT_ID_KEY))
        cutoff = max(loaded_before.isoformat(), current_position.before or "")
        last_eligible_id, first_deferred_id = self.log.ids_around(
            datetime.fromisoformat(cutoff), state
        )
        if last_eligible_id is None or (
            current_position.through is not None
            and last_eligible_id <= current_position.through
        ):
            return current_position
        if first_deferred_id is None or first_deferred_id > last_eligible_id:
            return LogPosition(last_eligible_id)
        through_id = (
            first_deferred_id - 1
            if current_position.through is None
            else max(first_deferred_id - 1, current_position.through)
        )
        return LogPosition(through_id, last_eligible_id, cutoff)

    def _merge(
        self,
        txn: Transaction,
        events_by_group: Mapping[tuple[TableSpec, ...], DataFrame],
        run_time: datetime | None,
        one_run: bool,
    ) -> None:
        """Merge the events for each group of tables. All groups share the quarantine table."""

        def merge_group(tables: tuple[TableSpec, ...]) -> Part | None:
            versions = _deduplicate_events(
                events_by_group[tables], tables, _rank(txn), run_time, one_run
            )
            parts = txn.write_routed(
                versions, f"IF(reason IS NULL, src_table, '{QUARANTINE_TABLE}')"
            )
            quarantine_part = parts.pop(QUARANTINE_TABLE, None)
            STORAGE.add_parts(txn, parts, combined=True)
            return quarantine_part

        for part in filter(
            None, run_in_parallel(self.store.spark, list(events_by_group), merge_group)
        ):
            append_part(txn, QUARANTINE_TABLE, part)


def _deduplicate_events(
    events: DataFrame,
    tables: Sequence[TableSpec],
    rank_expr: str,
    run_time: datetime | None,
    one_run: bool,
) -> DataFrame:
    """Return one row version per key, plus every rejected event with its ``reason``."""
    # Each rejected event keeps its payload and gets a unique grouping key, so it is quarantined
    # in the same pass. Valid events drop their payload before the shuffle.
    changes = screened_changes(events, tables).selectExpr(
        "* EXCEPT (payload, src_file)",
        "IF(row_no IS NULL, NULL, src_file) AS _file",
        "IF(reason IS NULL, NULL, payload) AS payload",
        "IF(reason IS NULL, NULL, src_file) AS src_file",
        "IF(reason IS NULL, NULL, event_id) AS _alone",
    )
    # Add the run time last so that all runs reuse the generated code for type casting.
    run_keys = [] if run_time else ["loaded_at"]
    latest_df = last_per_key(
        changes, [*ROW_KEY_COLUMNS, *run_keys, "_alone"], _RUN_ORDER
    ).selectExpr(
        "* EXCEPT (commit_ts, _file, row_no)",
        f"{moment(run_time) if run_time else 'loaded_at'} AS _synced_at",
        "event_id AS _event_id",
    )
    versions = add_version_columns(latest_df, rank_expr)
    if not one_run:
        versions = merge_versions(
            versions,
            [*ROW_KEY_COLUMNS, "_alone"],
            ["_synced_at", *_REJECTED_EVENT_COLUMNS],
        )
    return versions.drop("_alone")


def _get_table_signature(table: TableSpec) -> tuple:
    return table.name, table.keys, dict(table.columns)


def _validate_table_schema(
    table: TableSpec, existing_tables: Sequence[TableSpec], state: Snapshot
) -> None:
    """Raise unless the table has valid names and keys and can be unioned with existing tables."""
    if table.name.lower() in map(str.lower, state.schemas):
        raise ValueError(f"the store already holds another table named {table.name}")
    if not table.keys or not set(table.keys) <= set(table.columns):
        raise ValueError(f"the key of {table.name} must consist of its columns")
    columns = [name.lower() for name in get_column_types([*existing_tables, table])]
    for name in (table.name, *table.columns):
        has_collision = (
            name.lower() in RESERVED_COLUMNS or columns.count(name.lower()) > 1
        )
        if has_collision or not COLUMN_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name} cannot be used as a name in the mirror")


def _validate_numbers(
    events: DataFrame, tables: Sequence[TableSpec]
) -> dict[str, EventCount]:
    """Return event counts per table, raising if any event has an unparseable number."""
    tables_to_parse = [table for table in tables if table.numbers] or tables
    changes = parse_changes(events, tables_to_parse, columns=[])
    counts_df = changes.groupBy("src_table").agg(
        F.count("*"), F.count_if("has_bad_number")
    )
    counts = {
        table: EventCount(total, invalid)
        for table, total, invalid in counts_df.collect()
    }
    if any(count.bad for count in counts.values()):
        raise InvalidNumberError(counts)
    return counts


def _rank(txn: Transaction) -> str:
    """Build a SQL expression that orders a key's versions by commit version, then run time."""
    return f"named_struct('version', {txn.version}L, 'run_time', _synced_at)"

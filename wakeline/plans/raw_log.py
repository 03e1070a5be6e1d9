"""The raw log: every record of every change file, loaded once and kept as it came."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import interval_end, moment
from wakeline.functions.paths import DEFAULT_SCHEMA, is_loadable, table_from_path
from wakeline.functions.sql import is_in, text
from wakeline.operators.changes import (
    deduplicate_per_load,
    screened_changes,
    get_valid_changes,
)
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.operators.timeline import Timeline, running_sum
from wakeline.session import materialize, repartition_if_small
from wakeline.sources.change_files import (
    list_change_files,
    read_change_files,
    with_payload_op,
)
from wakeline.sources.folder import Folder
from wakeline.sources.keyed import append_rows
from wakeline.sources.store import Part, Snapshot, TableStore, Transaction
from wakeline.tables import ALL_TABLES, ROW_KEY_COLUMNS, TableSpec, get_table_names

LOAD_INTERVAL = timedelta(minutes=10)
RETENTION = timedelta(days=7)
# From this size, a table's pending events repay a job of their own.
SEPARATE_PASS_BYTES = 16 << 20

EVENTS_TABLE = "raw_events"
LOADED_FILES_TABLE = "loaded_files"
QUARANTINE_TABLE = "quarantine"
PASSED_EVENTS_TABLE = "passed_events"
LAST_EVENT_ID_KEY = "log.last_event_id"
# No event with a higher id has left the log.
REMOVED_THROUGH_KEY = "log.removed_through"
EXPIRED_BEFORE_KEY = "log.expired_before"
MIRROR_POSITION_KEY = "mirror.position"

# The part of a load for the events of tables whose name is unfit for a folder.
_DEFAULT_PARTITION = "-"
_PARTITION_NAME_PATTERN = re.compile("[a-z0-9_]{1,100}")

EVENT_COLUMNS = {
    "event_id": "bigint",
    "src_table": "string",
    "op": "string",
    "payload": "string",
    "src_file": "string",
    "loaded_at": "timestamp_ntz",
}
_FILE_COLUMNS = {
    "src_file": "string",
    "loader": "string",
    "first_event_id": "bigint",
    "last_event_id": "bigint",
    "first_loaded_at": "timestamp_ntz",
    "last_loaded_at": "timestamp_ntz",
}
QUARANTINE_COLUMNS = {
    **EVENT_COLUMNS,
    "reason": "string",
    "columns_at_fault": "array<string>",
}


@dataclass(frozen=True)
class LogPosition:
    """The consumed events: all up to ``through``, and up to ``seen`` those loaded ``before``.

    The last two are only needed where a run stopped at a time that the ids do not divide at.
    """

    through: int | None = None
    seen: int | None = None
    before: str | None = None

    def condition(self) -> str:
        whole = "false" if self.through is None else f"event_id <= {self.through}"
        if self.seen is None:
            return whole
        limit = moment(datetime.fromisoformat(self.before))
        return f"({whole} OR (event_id <= {self.seen} AND loaded_at < {limit}))"


class PendingEventsError(RuntimeError):
    """Events that the mirror has not merged yet would be lost; nothing was changed."""


class RawLog:
    """The tables ``raw_events`` and ``loaded_files`` of a store.

    Event ids rise from load to load, and within a load by file path and row. A reader's position
    is therefore a single id. A load stores a part per table, which notes its table, its last id and
    its load times. So reading one table or the newest events opens no other parts.
    """

    def __init__(
        self,
        store: TableStore,
        schema: str = DEFAULT_SCHEMA,
        interval: timedelta = LOAD_INTERVAL,
    ):
        self.store = store
        self.schema = schema
        self.interval = interval

    def events(
        self,
        after: int | None = None,
        at: Snapshot | None = None,
        tables: Sequence[str] | None = None,
    ) -> DataFrame:
        """The stored events, or just those with an id above ``after`` or of the named tables."""
        state = at or self.store.snapshot()
        parts, wanted = state.parts[EVENTS_TABLE], ["true"]
        if after is not None:
            parts = [part for part in parts if part.notes["last_event_id"] > after]
            wanted.append(f"event_id > {after}")
        if tables is not None:
            homes = {
                name if _PARTITION_NAME_PATTERN.fullmatch(name) else _DEFAULT_PARTITION
                for name in tables
            }
            parts = [
                part for part in parts if part.notes.get("table") in (None, *homes)
            ]
            wanted.append(is_in("src_table", tables))
        events = state.scan(state.columns(EVENTS_TABLE), parts).where(
            " AND ".join(wanted)
        )
        return repartition_if_small(
            events, sum(part.size for part in parts), by="event_id"
        )

    def beyond(
        self, position: LogPosition, at: Snapshot, tables: Sequence[str] | None = None
    ) -> DataFrame:
        """The events that a reader at that position has not consumed."""
        return self.events(position.through, at, tables).where(
            f"NOT {position.condition()}"
        )

    def passes(
        self, position: LogPosition, at: Snapshot, tables: Sequence[TableSpec]
    ) -> list[tuple[TableSpec, ...]]:
        """Group the tables for working off the events ``beyond`` a position.

        A table with many events goes alone, so that its rows need not carry the columns of all
        others. Where the tables share a part they stay together, and that part is read once.
        """
        sizes = Counter()
        for part in at.parts[EVENTS_TABLE]:
            if (
                position.through is None
                or part.notes["last_event_id"] > position.through
            ):
                sizes[part.notes.get("table")] += part.size
        large = (
            []
            if None in sizes
            else [t for t in tables if sizes[t.name] >= SEPARATE_PASS_BYTES]
        )
        others = tuple(table for table in tables if table not in large)
        return [(table,) for table in large] + ([others] if others else [])

    def last_event_id(self) -> int | None:
        return self.store.snapshot().properties.get(LAST_EVENT_ID_KEY)

    def ids_around(self, time: datetime, at: Snapshot) -> tuple[int | None, int | None]:
        """An upper limit for the ids loaded before the time, and a lower limit for all others.

        Parquet cannot skip row groups by a zone-free timestamp, but it can by these ids.
        """
        limits = at.read(LOADED_FILES_TABLE).selectExpr(
            f"max(last_event_id) FILTER (WHERE first_loaded_at < {moment(time)})",
            f"min(first_event_id) FILTER (WHERE last_loaded_at >= {moment(time)})",
        )
        return tuple(limits.first())

    def adopt(self, path: str) -> "RawLog":
        """Start from an existing log in Parquet, which is neither copied nor ever changed."""
        with self.store.transaction() as change:
            self.create(change)
            if LAST_EVENT_ID_KEY in change.properties:
                raise ValueError("only an empty log can adopt another")
            part = change.link(path)
            files = (
                change.scan(EVENT_COLUMNS, [part])
                .groupBy("src_file")
                .agg(
                    F.expr("'adopted' AS loader"),
                    F.expr("min(event_id) AS first_event_id"),
                    F.expr("max(event_id) AS last_event_id"),
                    F.expr("min(loaded_at) AS first_loaded_at"),
                    F.expr("max(loaded_at) AS last_loaded_at"),
                )
            )
            if notes := _build_part_metadata(
                append_rows(change, LOADED_FILES_TABLE, files)
            ):
                self._append(change, part.noting(**notes))
        return self

    def create(self, change: Transaction) -> None:
        change.declare(EVENTS_TABLE, {**EVENT_COLUMNS, "row_no": "bigint"})
        change.declare(LOADED_FILES_TABLE, _FILE_COLUMNS)

    def unseen(
        self, state: Snapshot, files: DataFrame, loader: str | None = None
    ) -> DataFrame:
        """Of the rows, one per ``src_file``, those whose file is still to be loaded.

        A stream names itself as ``loader``. It never repeats a record but may bring the rest of
        a file in a later micro-batch, so the files that it began itself stay open to it.
        """
        loaded = state.read(LOADED_FILES_TABLE)
        if loader is not None:
            loaded = loaded.where(f"NOT (loader <=> {text(loader)})")
        return files.join(loaded.select("src_file"), "src_file", "left_anti")

    def load(
        self, change: Transaction, records: DataFrame, loader: str | None = None
    ) -> None:
        """Append the records ``(file_path, row_no, arrived_at, payload)`` of unseen change files.

        A record belongs to the load at the first clock mark after its arrival, whenever that load
        actually runs, so stops and restarts do not show in the log.
        """
        events = (
            with_payload_op(records)
            .where(is_loadable("file_path", self.schema))
            .withColumn("src_table", table_from_path("file_path", self.schema))
            .selectExpr(
                "src_table",
                "coalesce(stated_op, 'I') AS op",
                "payload",
                "file_path AS src_file",
                f"{interval_end('arrived_at', self.interval)} AS loaded_at",
                "row_no",
            )
        )
        self.append(change, events, loader)

    def load_folder(self, landing: Folder) -> None:
        """Load the change files below the folder that have not been loaded before."""
        with self.store.transaction() as change:
            self.create(change)
            files = self.unseen(change, list_change_files(landing, self.schema))
            for records in read_change_files(files, landing, self.schema):
                self.load(change, records)

    def append(
        self, change: Transaction, events: DataFrame, loader: str | None = None
    ) -> None:
        """Give ids to the events, which have a ``row_no`` instead, and store those of unseen files.

        Each file is granted a range of ids, so the events themselves need no sorting.
        """
        self.create(change)
        files = events.groupBy("src_file").agg(
            F.expr("max(row_no) AS last_row"),
            F.expr("max(row_no) - min(row_no) + 1 AS id_count"),
            F.expr("min(loaded_at) AS first_loaded_at"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )
        unseen = materialize(self.unseen(change, files, loader))
        file_count = unseen.count()
        if not file_count:
            return
        by_path = Timeline.of(unseen, [], ["src_file"], size=file_count)
        numbered = by_path.measure(ids_so_far=running_sum("id_count")).rows.selectExpr(
            "* EXCEPT (ids_so_far, id_count)",
            f"string({'NULL' if loader is None else text(loader)}) AS loader",
            f"ids_so_far + {change.properties.get(LAST_EVENT_ID_KEY, 0)} AS last_event_id",
            "last_event_id - id_count + 1 AS first_event_id",
        )
        files = append_rows(change, LOADED_FILES_TABLE, numbered)
        id_ranges = files.selectExpr("src_file", "last_event_id - last_row AS base")
        hot = detect_hot_keys(unseen, "src_file", counted_as="id_count")
        with_ids = join_with_salting(
            events, id_ranges, "src_file", "inner", ["row_no"], hot
        )
        stored = with_ids.selectExpr("base + row_no AS event_id", *events.columns)
        has_own_folder = "src_table RLIKE " + text(
            rf"^{_PARTITION_NAME_PATTERN.pattern}\z"
        )
        parts = change.write_routed(
            stored, f"IF({has_own_folder}, src_table, '{_DEFAULT_PARTITION}')"
        )
        notes = _build_part_metadata(files)
        for table, part in parts.items():
            self._append(change, part.noting(**notes, table=table))

    def reload(self, instalments: Iterable[DataFrame]) -> None:
        """Empty the log, forget its files and load the records afresh, all in one commit.

        The new events get ids above all earlier ones, which makes them pending for every reader.
        """
        with self.store.transaction() as change:
            self.create(change)
            change.replace(EVENTS_TABLE, [])
            change.replace(LOADED_FILES_TABLE, [])
            change.properties[REMOVED_THROUGH_KEY] = change.properties.get(
                LAST_EVENT_ID_KEY
            )
            change.properties.pop(EXPIRED_BEFORE_KEY, None)
            for records in instalments:
                self.load(change, records)

    def reload_folder(self, landing: Folder) -> None:
        """``reload`` from all the change files below the folder, loaded before or not."""
        files = list_change_files(landing, self.schema)
        self.reload(read_change_files(files, landing, self.schema))

    def expire(self, now: datetime, retention: timedelta = RETENTION) -> DataFrame:
        """Drop the events loaded more than ``retention`` ago; report what went and what stayed.

        Only parts that straddle the limit are rewritten. Expired files still count as loaded. If
        the log feeds a mirror that has yet to merge some of those events, ``PendingEventsError`` is
        raised instead. Loads and merges can go on meanwhile.
        """
        limit = now - retention
        before = self.store.retrying(lambda change: self._expire(change, limit))
        return _build_expiry_report(before, limit)

    def _expire(self, change: Transaction, limit: datetime) -> DataFrame:
        """Drop the events loaded before the limit, and return the log as it was."""
        before = change.read(EVENTS_TABLE)
        is_expired = f"loaded_at < {moment(limit)}"
        if MIRROR_POSITION_KEY in change.properties:
            pending = self.beyond(
                LogPosition(**change.properties[MIRROR_POSITION_KEY]), change
            )
            if not pending.where(is_expired).isEmpty():
                raise PendingEventsError(
                    "some of those events are still pending; merge first"
                )
        kept, last_ids = [], []
        for part in change.parts[EVENTS_TABLE]:
            if datetime.fromisoformat(part.notes["first_loaded_at"]) >= limit:
                kept.append(part)
                continue
            last_ids.append(part.notes["last_event_id"])
            if datetime.fromisoformat(part.notes["last_loaded_at"]) >= limit:
                rest = change.scan(change.columns(EVENTS_TABLE), [part]).where(
                    f"NOT {is_expired}"
                )
                notes = {**part.notes, "first_loaded_at": limit.isoformat()}
                kept.append(change.write(rest).noting(**notes))
        if last_ids:
            change.replace(EVENTS_TABLE, kept)
            marks = {
                REMOVED_THROUGH_KEY: max(last_ids),
                EXPIRED_BEFORE_KEY: limit.isoformat(),
            }
            for name, mark in marks.items():
                earlier = change.properties.get(name)
                change.properties[name] = (
                    mark if earlier is None else max(mark, earlier)
                )
        return before

    def _append(self, change: Transaction, part: Part) -> None:
        change.append(EVENTS_TABLE, part)
        change.properties[LAST_EVENT_ID_KEY] = part.notes["last_event_id"]


def _build_part_metadata(files: DataFrame) -> dict[str, int | str]:
    """What to note about the part that holds these files' events; nothing if there are none."""
    last_id, first, last = files.selectExpr(
        "max(last_event_id)", "min(first_loaded_at)", "max(last_loaded_at)"
    ).first()
    if last_id is None:
        return {}
    return {
        "last_event_id": last_id,
        "first_loaded_at": first.isoformat(),
        "last_loaded_at": last.isoformat(),
    }


def _build_expiry_report(events: DataFrame, limit: datetime) -> DataFrame:
    expired = f"loaded_at < {moment(limit)}"
    return events.groupBy("src_table").agg(
        F.expr(f"count_if({expired}) AS expired_events"),
        F.expr(f"count_if(NOT {expired}) AS kept_events"),
        F.expr(f"count(DISTINCT IF({expired}, src_file, NULL)) AS expired_files"),
        F.expr(f"min(IF({expired}, NULL, loaded_at)) AS oldest_kept"),
    )


def validate_events(
    events: DataFrame, store: TableStore, tables: Sequence[TableSpec] = ALL_TABLES
) -> Snapshot:
    """Divide the events between the tables ``quarantine`` and ``passed_events``, in one pass."""
    screened = screened_changes(events, tables, columns=[]).select(*QUARANTINE_COLUMNS)
    with store.transaction() as change:
        route = f"IF(reason IS NULL, '{PASSED_EVENTS_TABLE}', '{QUARANTINE_TABLE}')"
        schemas = {
            PASSED_EVENTS_TABLE: EVENT_COLUMNS,
            QUARANTINE_TABLE: QUARANTINE_COLUMNS,
        }
        change.overwrite_routed(screened, route, schemas)
    return change


def compact_events(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """The one or two events per key, with ``row_key``, that merge into the same mirrors as all.

    They are the last load winner that stored values and, if it is a delete, the very last winner.
    They are chosen without their payloads, which are fetched at the end.
    """
    winners = deduplicate_per_load(get_valid_changes(events, tables, columns=[]))
    needed = winners.groupBy(*ROW_KEY_COLUMNS).agg(
        F.expr("max_by(event_id, IF(op = 'D', NULL, loaded_at)) AS image"),
        F.expr("max_by(event_id, loaded_at) AS last"),
    )
    kept = needed.where("image IS NOT NULL").selectExpr(
        "row_key", "explode(array_distinct(array(image, last))) AS event_id"
    )
    return events.join(kept, "event_id")


def audit_files(
    records: DataFrame,
    events: DataFrame,
    tables: Sequence[TableSpec] = ALL_TABLES,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Each landed file's ``outcome``: ignored, already_loaded, unrouted (no mirror) or merged."""
    files = records.groupBy("file_path").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(arrived_at) AS arrived_at"),
        table_from_path("file_path", schema).alias("src_table"),
    )
    loaded = (
        events.selectExpr("src_file AS file_path")
        .distinct()
        .selectExpr("*", "true AS loaded")
    )
    outcome = (
        F.when(~is_loadable("file_path", schema), "ignored")
        .when(F.col("loaded"), "already_loaded")
        .when(F.expr(is_in("src_table", get_table_names(tables))), "merged")
        .otherwise("unrouted")
    )
    return (
        files.join(loaded, "file_path", "left")
        .withColumn("outcome", outcome)
        .drop("loaded")
    )

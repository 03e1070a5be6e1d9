"""Typed source tables with primary keys, hard deletes and a change log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import moment, utc_now
from wakeline.operators.diff import diff_snapshots
from wakeline.operators.latest import last_per_key
from wakeline.operators.merge import overlay_rows
from wakeline.sources.keyed import KeyedTables
from wakeline.sources.store import Part, Snapshot, TableStore, Transaction
from wakeline.tables import (
    ALL_TABLES,
    ROW_KEY_COLUMNS,
    ORDER_TABLES,
    TableSpec,
    get_table_names,
    get_sql_types,
)

LOADED_VERSION_KEY = "source.loaded_version"
LAST_COMMIT_TIME_KEY = "source.last_commit_time"
REPLAY_CURSOR_KEY = "replay.cursor"

# ``cause`` is the key whose delete cascaded to this row.
_CHANGE_COLUMNS = {"op": "string", "commit_ts": "timestamp_ntz", "cause": "string"}
_STORAGE = KeyedTables(
    ROW_KEY_COLUMNS,
    lambda df: last_per_key(df, ROW_KEY_COLUMNS, ["commit_ts"]),
    removed="op = 'D'",
    overlay=overlay_rows,
)


class SourceTables:
    """Tables that receive an initial load followed by inserts, updates and deletes.

    Each change is stored with its op and a strictly increasing commit timestamp, which change
    data capture (CDC) uses to track the tables.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Sequence[TableSpec] = ALL_TABLES
    ):
        self.spark = spark
        self.store = TableStore(spark, path)
        self.tables = tuple(tables)
        self.order_tables = [table for table in tables if table in ORDER_TABLES]

    def read(self, *tables: TableSpec, at: Snapshot | None = None) -> DataFrame:
        """Return the union of the given tables, or of all tables by default."""
        return self.read_with_last_change(*tables, at=at).drop(*_CHANGE_COLUMNS)

    def read_near(
        self, keys_df: DataFrame, *tables: TableSpec, at: Snapshot
    ) -> DataFrame:
        """Return the rows whose key is in ``keys_df``; other rows may also be included."""
        return _STORAGE.read(at, *get_table_names(tables), near=keys_df).drop(
            *_CHANGE_COLUMNS
        )

    def read_with_last_change(
        self, *tables: TableSpec, at: Snapshot | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``op`` and ``commit_ts`` of each row's latest change."""
        return _STORAGE.read(
            at or self.store.snapshot(), *get_table_names(tables or self.tables)
        )

    def changes(self, commits: Sequence[Snapshot], *tables: TableSpec) -> DataFrame:
        """Return the changes made by the given commits, with ``op`` and ``commit_ts``."""
        names = get_table_names(tables or self.tables)
        parts = [
            part for c in commits for name in names for part in c.appended.get(name, [])
        ]
        return commits[-1].scan(commits[-1].columns(*names), parts)

    def load(
        self, df: DataFrame, commit_time: datetime | None = None
    ) -> "SourceTables":
        """Run ``replace_all`` in its own transaction."""
        with self.store.transaction() as txn:
            self.replace_all(txn, df, commit_time)
        return self

    def replace_all(
        self, txn: Transaction, df: DataFrame, commit_time: datetime | None = None
    ) -> None:
        """Create the tables if needed, overwrite them with ``df`` and reset the replay cursor."""
        self._declare(txn)
        parts = self._write(txn, df.selectExpr("*", "'I' AS op"), commit_time, steps=1)
        for name in get_table_names(self.tables):
            txn.replace(name, [parts[name]] if name in parts else [])
        txn.properties.update({LOADED_VERSION_KEY: txn.version, REPLAY_CURSOR_KEY: 0})

    def apply(
        self,
        txn: Transaction,
        changes_df: DataFrame,
        commit_time: datetime | None = None,
        steps: int = 1,
    ) -> DataFrame:
        """Write full row images with an ``op`` column and return them as read from storage.

        With multiple ``steps``, the ``step`` column is zero-based and a key may change once per step.
        """
        _STORAGE.add_parts(
            txn, self._write(txn, changes_df, commit_time, steps), steps == 1
        )
        return self.changes([txn])

    def sync_to(
        self, snapshot_df: DataFrame, commit_time: datetime | None = None
    ) -> None:
        """Sync the tables to a database snapshot, with an initial load or by applying the diff."""
        with self.store.transaction() as txn:
            if LOADED_VERSION_KEY in txn.properties:
                self._declare(txn)
                diff_df = diff_snapshots(self.read(at=txn), snapshot_df, self.tables)
                self.apply(txn, diff_df, commit_time)
            else:
                self.replace_all(txn, snapshot_df, commit_time)

    def _declare(self, txn: Transaction) -> None:
        for table in self.tables:
            txn.declare(table.name, {**get_sql_types([table]), **_CHANGE_COLUMNS})

    def _write(
        self,
        txn: Transaction,
        changes_df: DataFrame,
        commit_time: datetime | None,
        steps: int,
    ) -> dict[str, Part]:
        tick = timedelta(microseconds=1)
        start_time = commit_time or utc_now()
        if LAST_COMMIT_TIME_KEY in txn.properties:
            start_time = max(
                start_time,
                datetime.fromisoformat(txn.properties[LAST_COMMIT_TIME_KEY]) + tick,
            )
        commit_ts = f"timestampadd(MICROSECOND, {'step' if steps > 1 else 0}, {moment(start_time)})"
        allowed_columns = {*get_sql_types(self.tables), "op", "cause"}
        columns = [name for name in changes_df.columns if name in allowed_columns]
        timestamped_df = changes_df.selectExpr(*columns, f"{commit_ts} AS commit_ts")
        parts = txn.write_routed(timestamped_df, "src_table")
        if parts or LAST_COMMIT_TIME_KEY not in txn.properties:
            txn.properties[LAST_COMMIT_TIME_KEY] = (
                start_time + (steps - 1) * tick
            ).isoformat()
        return parts

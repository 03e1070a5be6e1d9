"""Change data capture (CDC) from source tables to files: a full load, then incremental changes."""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment
from wakeline.functions.paths import (
    DEFAULT_SCHEMA,
    INCLUDE_ALL_RULES,
    FULL_LOAD_PREFIX,
    SelectionRules,
    is_full_load,
    is_included,
    is_loadable,
    matches_rules,
    table_folder,
    table_from_path,
)
from wakeline.functions.sql import case_by_table, schema_ddl, text
from wakeline.operators.changes import COMMIT_FIELD, OP_FIELD, get_valid_changes
from wakeline.operators.latest import last_per_key
from wakeline.operators.rows import row_key
from wakeline.plans.source_tables import (
    LAST_COMMIT_TIME_KEY,
    LOADED_VERSION_KEY,
    SourceTables,
)
from wakeline.sources.change_files import write_change_files
from wakeline.sources.folder import Folder, literal_path
from wakeline.sources.store import TableStore
from wakeline.tables import ROW_KEY_COLUMNS, ROW_ID_COLUMNS, TableSpec, get_column_types

# Each file is read by one task, so split a full load into files that spread evenly across cores.
FULL_LOAD_FILE_ROWS = 100_000

# Per-table checkpoint: the latest full load's sequence number and the last captured source version.
_TABLE_PROGRESS_KEY = "capture.tables"
_LAST_FILE_NUMBER_KEY = "capture.last_number"
_CHANGES_PREFIX = "CDC"
_FILE_NUMBER_PATTERN = re.compile(rf"(?:{FULL_LOAD_PREFIX}|{_CHANGES_PREFIX})(\d+)-")


class ChangeCapture:
    """Writes the change feed for source tables matching the include rules, and checkpoints progress.

    The landing folder path is fixed, so one sync can consume it across any number of full loads.
    File names carry each write's sequence number, and a table's feed starts at its latest full load.
    """

    def __init__(
        self,
        source: SourceTables,
        landing: str,
        schema: str = DEFAULT_SCHEMA,
        rules: SelectionRules = INCLUDE_ALL_RULES,
    ):
        self.source = source
        self.schema = schema
        self.tables = [
            table for table in source.tables if is_included(schema, table.name, rules)
        ]
        if not self.tables:
            raise ValueError(
                f"the rules {rules} select no table of the schema {schema}"
            )
        self.landing = Folder(source.spark, landing)
        self.store = TableStore(source.spark, f"{self.landing.path}/_capture")

    def start(self) -> None:
        """Run the initial full load for any selected tables that have not had one."""
        progress = self.store.snapshot().properties.get(_TABLE_PROGRESS_KEY, {})
        if new_tables := [table for table in self.tables if table.name not in progress]:
            self.full_load(new_tables)

    def full_load(self, tables: Sequence[TableSpec] | None = None) -> Folder:
        """Write every row of the selected tables as an insert, as of the source's last commit.

        Their earlier files become ``obsolete_files``. The files of other tables stay in the feed.
        """
        file_number = self._next_number()
        snapshot = self.source.store.snapshot()
        as_of = moment(
            datetime.fromisoformat(snapshot.properties[LAST_COMMIT_TIME_KEY])
        )
        inserts = {
            table: self.source.read(table, at=snapshot).selectExpr(
                "*", "'I' op", f"{as_of} commit_ts"
            )
            for table in tables or self.tables
        }
        prefix = f"{FULL_LOAD_PREFIX}{file_number:08d}"
        write_change_files(
            inserts, self.landing, self.schema, prefix, FULL_LOAD_FILE_ROWS
        )
        with self.store.transaction() as txn:
            progress = txn.properties.setdefault(_TABLE_PROGRESS_KEY, {})
            for table in inserts:
                progress[table.name] = {
                    "load": file_number,
                    "version": snapshot.version,
                }
        return self.landing

    def poll(self) -> int:
        """Write the source changes committed since the last poll and return the number of commits.

        Only changed rows are read. All changes to a key go into one file, so a load cannot ingest
        a later change without the earlier ones. Retrying a partially failed poll redelivers some
        changes with the same commit timestamps, which leaves a mirror unaffected.
        """
        progress = self.store.snapshot().properties[_TABLE_PROGRESS_KEY]
        captured_versions = {
            table: progress[table.name]["version"] for table in self.tables
        }
        pending_versions = range(
            min(captured_versions.values()) + 1, self.source.store.latest_version() + 1
        )
        commits = [self.source.store.snapshot(version) for version in pending_versions]
        if not commits:
            return 0
        if commits[-1].properties[LOADED_VERSION_KEY] in pending_versions:
            raise RuntimeError(
                "the source was reloaded; the capture needs a new full load"
            )
        changes = {
            table: self.source.changes(table_commits, table).repartition("row_key")
            for table, version in captured_versions.items()
            if (
                table_commits := [
                    c
                    for c in commits
                    if c.version > version and table.name in c.appended
                ]
            )
        }
        prefix = f"{_CHANGES_PREFIX}{self._next_number():08d}"
        write_change_files(changes, self.landing, self.schema, prefix)
        with self.store.transaction() as txn:
            for table in self.tables:
                txn.properties[_TABLE_PROGRESS_KEY][table.name]["version"] = (
                    pending_versions[-1]
                )
        return len(commits)

    def obsolete_files(self) -> Iterator[str]:
        """Yield the files that predate their table's latest full load, for a lifecycle rule to delete."""
        for table_name, progress in (
            self.store.snapshot().properties.get(_TABLE_PROGRESS_KEY, {}).items()
        ):
            folder = self.landing / table_folder(self.schema, table_name)
            for file_name in folder.names():
                if (match := _FILE_NUMBER_PATTERN.match(file_name)) and int(
                    match[1]
                ) < progress["load"]:
                    yield f"{folder.path}/{file_name}"

    def _next_number(self) -> int:
        """Commit the next sequence number before use, so a failed write's number is never reused."""
        with self.store.transaction() as txn:
            txn.properties[_LAST_FILE_NUMBER_KEY] = (
                txn.properties.get(_LAST_FILE_NUMBER_KEY, 0) + 1
            )
        return txn.properties[_LAST_FILE_NUMBER_KEY]

    def read_feed(self) -> DataFrame:
        """Read the change feed as stacked rows with ``folder``, ``op`` and ``commit_ts``."""
        tables = self.tables
        progress = self.store.snapshot().properties[_TABLE_PROGRESS_KEY]
        column_types = {
            name: dtype.value for name, dtype in get_column_types(tables).items()
        }
        schema = schema_ddl(
            {OP_FIELD: "string", COMMIT_FIELD: "timestamp_ntz", **column_types}
        )
        folders = [
            f"{self.landing.path}/{table_folder(self.schema, t.name)}" for t in tables
        ]
        records_df = self.source.spark.read.schema(schema).parquet(
            *map(literal_path, folders)
        )
        file_number_expr = f"try_cast(regexp_extract(file_path, {text(f'/{_FILE_NUMBER_PATTERN.pattern}')}) AS BIGINT)"
        return (
            records_df.selectExpr(
                "*", "substring_index(_metadata.file_path, '/', -4) AS file_path"
            )
            .withColumn("src_table", table_from_path("file_path", self.schema))
            .where(
                f"{file_number_expr} >= {case_by_table(tables, lambda table: progress[table.name]['load'])}"
            )
            .selectExpr(
                "src_table",
                f"{row_key(tables)} AS row_key",
                "substring_index(file_path, '/', 3) AS folder",
                f"{OP_FIELD} AS op",
                f"{COMMIT_FIELD} AS commit_ts",
                *column_types,
            )
        )


def build_full_load_snapshot(
    events_df: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Rebuild the tables from a raw log's full load, keeping the last ingested valid event per key."""
    full_load_df = get_valid_changes(events_df.where(is_full_load("src_file")), tables)
    return last_per_key(full_load_df, ROW_KEY_COLUMNS, ["event_id"]).select(
        *ROW_ID_COLUMNS, *get_column_types(tables)
    )


def audit_replicated_tables(
    records_df: DataFrame, rules: SelectionRules, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Compare the include ``rules`` with the loadable row count for each landed schema and table.

    A table that is included but has no loadable rows is captured but never reaches a mirror.
    """
    file_counts_df = (
        records_df.groupBy("file_path")
        .count()
        .selectExpr("*", "split(file_path, '/') AS pieces")
    )
    table_files_df = file_counts_df.withColumn(
        "loadable", is_loadable("file_path", schema)
    ).selectExpr(
        "IF(size(pieces) >= 4, pieces[1], NULL) AS schema_name",
        "IF(size(pieces) >= 4, pieces[2], NULL) AS table_name",
        "count",
        "loadable",
    )
    return table_files_df.groupBy("schema_name", "table_name").agg(
        matches_rules("schema_name", "table_name", rules).alias("included"),
        F.expr("count(*) AS file_count"),
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(loadable, count, 0)) AS loadable_rows"),
    )

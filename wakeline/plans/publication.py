"""Publish the mirror as standard catalog tables that can be queried without this library."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import quoted, schema_ddl, text
from wakeline.plans.mirror import Mirror
from wakeline.session import run_in_parallel
from wakeline.sources.store import Snapshot, TableStore
from wakeline.tables import TableSpec

# Store property mapping each published table to the mirror parts it was built from.
_SOURCE_VERSION_KEY = "publication.made_from"


class MirrorPublisher:
    """Publishes external Parquet tables in ``database``, named after the source tables.

    A refresh reads a single snapshot of the mirror, so it never blocks a sync. It writes new files
    for all changed tables before updating any table's location.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self.store = TableStore(spark, folder)

    def refresh(self, mirror: Mirror) -> None:
        """Publish the current mirror snapshot. On failure, all tables keep their previous state."""
        mirror_snapshot = mirror.store.snapshot()
        previous_snapshot = self.store.snapshot()
        database_ddl = f"{quoted(self.database)} LOCATION {text(f'{self.store.folder.path}/database')}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database_ddl}")
        tables = mirror.tables(mirror_snapshot)
        for table in tables:
            if self._is_foreign(table.name):
                raise ValueError(
                    f"{self._name(table.name)} exists and is not of this publication"
                )

        with self.store.transaction(based_on=previous_snapshot) as txn:
            source_paths_by_table = txn.properties.setdefault(_SOURCE_VERSION_KEY, {})

            def write_if_changed(table: TableSpec) -> None:
                source_paths = [part.path for part in mirror_snapshot.parts[table.name]]
                if source_paths_by_table.get(table.name) != source_paths:
                    columns = [*table.columns, "_synced_at", "_deleted"]
                    txn.overwrite(
                        table.name,
                        mirror.table(table.name, mirror_snapshot).select(*columns),
                    )
                    source_paths_by_table[table.name] = source_paths

            run_in_parallel(self.spark, tables, write_if_changed)
            try:
                self._point_at(txn)
            except BaseException:
                for name in txn.schemas.keys() - previous_snapshot.schemas.keys():
                    self.spark.sql(f"DROP TABLE IF EXISTS {self._name(name)}")
                self._point_at(previous_snapshot)
                raise

    def table(self, name: str) -> DataFrame:
        """Read a published table from the catalog."""
        return self.spark.table(self._name(name))

    def _name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"

    def _is_foreign(self, name: str) -> bool:
        if not self.spark.catalog.tableExists(self._name(name)):
            return False
        owner = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._name(name)} ('publication')"
        ).first()
        return owner.value != self.store.folder.path

    def _point_at(self, snapshot: Snapshot) -> None:
        for name, columns in snapshot.schemas.items():
            (part,) = snapshot.parts[name]
            self._point(name, columns, text(part.location(self.store.folder.path)))

    def _point(self, name: str, columns: Mapping[str, str], location: str) -> None:
        """Set the table's location, creating or recreating it if it is missing or its schema changed.

        The tables are external, so dropping one does not delete its data files.
        """
        qualified_name = self._name(name)
        if self.spark.catalog.tableExists(qualified_name) and self.table(
            name
        ).dtypes == [*columns.items()]:
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({schema_ddl(columns)}) USING parquet LOCATION {location}"
                f" TBLPROPERTIES (publication = {text(self.store.folder.path)})"
            )
        self.spark.catalog.refreshTable(qualified_name)

"""Read pipeline inputs from a folder of Parquet tables named ``<table>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import schema_ddl
from wakeline.session import SMALL_INPUT_BYTES, repartition_if_small
from wakeline.sources.folder import ALL_FILES_OPTIONS, Folder, literal_path
from wakeline.tables import ALL_TABLES, TableSpec

SCHEMAS = {
    "cdc_events": {
        "event_id": "bigint",
        "src_table": "string",
        "op": "string",
        "payload": "string",
        "src_file": "string",
        "loaded_at": "timestamp_ntz",
    },
    "staged_changes": {
        "file_path": "string",
        "row_no": "bigint",
        "arrived_at": "timestamp_ntz",
        "payload": "string",
    },
    "replay_files": {"file_name": "string", "body": "string"},
    "topic_messages": {
        "topic_name": "string",
        "partition_no": "int",
        "offset_no": "bigint",
        "message_ts": "timestamp_ntz",
        "message_key": "string",
        "message_value": "string",
    },
    "task_runs": {
        "run_id": "bigint",
        "task_name": "string",
        "state": "string",
        "scheduled_time": "timestamp_ntz",
        "completed_time": "timestamp_ntz",
        "error_message": "string",
    },
    **{
        f"csv_{table.name}": dict.fromkeys(table.columns, "string")
        for table in ALL_TABLES
    },
}


@dataclass(frozen=True)
class Dataset:
    """Input tables, each a single file or a folder of files, with the columns in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schema_ddl(SCHEMAS[name]))
        return reader.parquet(literal_path(self.path(name)))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table, discovering new files recursively regardless of their age."""
        reader = self.spark.readStream.schema(schema_ddl(SCHEMAS[name])).options(
            **ALL_FILES_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        return reader.parquet(f"{literal_path(str(self.folder))}/{{{name}.parquet}}")

    def events(self, streaming: bool = False) -> DataFrame:
        """Read the raw CDC log, repartitioned if needed for payload parsing."""
        return self._for_parsing("cdc_events", streaming, "event_id")

    def messages(self, streaming: bool = False) -> DataFrame:
        """Read the CDC topic messages."""
        return self._for_parsing("topic_messages", streaming, "offset_no")

    def batch_files(self, streaming: bool = False) -> DataFrame:
        """Read the replay files. Each is one long row, so even a large table can be one row group."""
        return self._for_parsing("replay_files", streaming, "file_name", limit=1 << 30)

    def export(
        self, tables: Sequence[TableSpec] = ALL_TABLES
    ) -> dict[TableSpec, DataFrame]:
        """Read each table's CSV export with all columns as strings."""
        return {table: self.read(f"csv_{table.name}") for table in tables}

    def _for_parsing(
        self,
        name: str,
        streaming: bool,
        partition_col: str,
        limit: int = SMALL_INPUT_BYTES,
    ) -> DataFrame:
        df = self.stream(name) if streaming else self.read(name)
        size_bytes = Folder(self.spark, self.folder).file_size(f"{name}.parquet")
        return (
            df
            if size_bytes is None
            else repartition_if_small(df, size_bytes, partition_col, limit)
        )

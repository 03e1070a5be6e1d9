"""Read and write CSV exports: UTF-8 with a header row, and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import format_timestamp_seconds
from wakeline.functions.sql import quoted, schema_ddl
from wakeline.operators.cleaning import Export
from wakeline.session import run_in_parallel
from wakeline.sources.folder import Folder, literal_path
from wakeline.tables import ALL_TABLES, ColumnType, TableSpec

_BYTES_PER_TASK = 64 << 20
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, table: TableSpec, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or folder with all columns as strings and empty fields as null.

    The header must match the table's columns. ``line_breaks`` enables multiline fields, which makes
    files unsplittable, so large files are repartitioned before type conversion.
    """
    reader = spark.read.schema(schema_ddl(dict.fromkeys(table.columns, "string")))
    options = {**_CSV_OPTIONS, "multiLine": line_breaks, "enforceSchema": False}
    df = reader.options(**options).csv(literal_path(path))
    size_bytes = Folder(spark, path).size() if line_breaks else 0
    num_tasks = size_bytes // _BYTES_PER_TASK
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and num_tasks > 2 * len(df.inputFiles())
        else df
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder. Nulls and empty strings both become empty fields."""
    df.write.options(**_CSV_OPTIONS, nullValue="", emptyValue="", lineSep="\n").csv(
        path
    )


def format_csv_rows(
    df: DataFrame, table: TableSpec, whole_seconds: bool = False
) -> DataFrame:
    """Cast columns to strings that round-trip, unless ``whole_seconds`` truncates timestamps."""

    def format_column(name: str, dtype: ColumnType) -> str:
        if whole_seconds and dtype is ColumnType.TIME:
            return f"{format_timestamp_seconds(quoted(name))} AS {quoted(name)}"
        return f"CAST({quoted(name)} AS STRING) AS {quoted(name)}"

    return df.selectExpr(
        *(format_column(name, dtype) for name, dtype in table.columns.items())
    )


def read_export(
    spark: SparkSession,
    folder: str,
    tables: Sequence[TableSpec] = ALL_TABLES,
    line_breaks: bool = True,
) -> Export:
    """Read each table from ``<table>.csv`` or ``<prefix>_<table>_dataset.csv`` in the folder."""
    file_names = Folder(spark, folder).names()
    export = {}
    for table in tables:
        exact_name, suffix = f"{table.name}.csv", f"_{table.name}_dataset.csv"
        matches = [
            name for name in file_names if name == exact_name or name.endswith(suffix)
        ]
        if len(matches) != 1:
            raise FileNotFoundError(
                f"{folder} must hold one export of {table.name}, not {matches}"
            )
        export[table] = read_csv(spark, f"{folder}/{matches[0]}", table, line_breaks)
    return export


def write_export(spark: SparkSession, export: Export, folder: str) -> None:
    """Write the tables in the layout expected by ``read_export``."""
    run_in_parallel(
        spark, list(export), lambda t: write_csv(export[t], f"{folder}/{t.name}.csv")
    )

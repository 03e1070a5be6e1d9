"""Read and write CDC change files, stored as Parquet under ``<landing>/raw/<schema>/<table>/``.

Each record contains an op, a commit timestamp and the full source row. Full loads and incremental
changes use the same layout.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import from_micros
from wakeline.functions.documents import extract_field_text
from wakeline.functions.paths import is_loadable, table_folder, table_from_path
from wakeline.functions.sql import quoted
from wakeline.operators.changes import COMMIT_FIELD, OP_FIELD
from wakeline.session import run_in_parallel
from wakeline.sources.folder import (
    ALL_FILES_OPTIONS,
    Folder,
    ManagedFolder,
    literal_path,
)
from wakeline.tables import TableSpec

# The Parquet reader needs an explicit list of file paths; this limits the size of that list.
FILES_PER_READ = 10_000

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timeZone', 'UTC',"
    f" 'timestampFormat', '{_TIME_FORMAT}', 'timestampNTZFormat', '{_TIME_FORMAT}')"
)


def write_change_files(
    changes: Mapping[TableSpec, DataFrame],
    landing: Folder,
    schema: str,
    prefix: str,
    rows_per_file: int = 0,
) -> None:
    """Write each table's changes, with ``op`` and ``commit_ts``, to its folder as ``<prefix>-*``.

    Files are staged first, so nothing is published unless every table is written successfully.
    Without ``rows_per_file``, each partition produces one file.
    """
    staging = ManagedFolder(landing, "_staging")

    def stage_files(table: TableSpec) -> None:
        metadata_exprs = [f"op AS {OP_FIELD}", f"commit_ts AS {COMMIT_FIELD}"]
        records_df = changes[table].selectExpr(*metadata_exprs, *table.columns)
        writer = records_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{staging.path}/{table.name}")

    def publish_files(table: TableSpec) -> None:
        target = landing / table_folder(schema, table.name)
        target.create()
        for name in staging.names(table.name):
            staging.hand_over(f"{table.name}/{name}", target, f"{prefix}-{name}")

    try:
        for step in (stage_files, publish_files):
            run_in_parallel(landing.spark, list(changes), step)
    finally:
        staging.remove()


def list_change_files(
    landing: Folder, schema: str, streaming: bool = False
) -> DataFrame:
    """Recursively list loadable files without reading their contents.

    ``path`` is the full path and ``src_file`` is relative to the landing folder.
    """
    reader = landing.spark.readStream if streaming else landing.spark.read
    files_df = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(**ALL_FILES_OPTIONS, pathGlobFilter="*.parquet")
        .load(literal_path(landing.path))
        .selectExpr("path", f"{_relative_path_expr(landing, 'path')} AS src_file")
    )
    return files_df.where(is_loadable("src_file", schema))


def read_change_files(
    files_df: DataFrame, landing: Folder, schema: str
) -> Iterator[DataFrame]:
    """Read the listed files in batches, yielding ``(file_path, row_no, arrived_at, payload)``.

    The payload contains the full record, so undeclared columns are preserved in the raw log. Each
    record also includes ``stated_op``.
    """
    spark = landing.spark
    file_iter = (
        files_df.select(table_from_path("src_file", schema), "path")
        .orderBy("path")
        .toLocalIterator()
    )
    while batch := list(islice(file_iter, FILES_PER_READ)):
        paths_by_table = defaultdict(list)
        for table, path in batch:
            paths_by_table[table].append(literal_path(path))
        scans = run_in_parallel(
            spark,
            list(paths_by_table.values()),
            lambda paths: _scan_files(spark, paths),
        )
        yield reduce(
            DataFrame.union,
            (_to_change_records(df, landing) for dfs in scans for df in dfs),
        )


def with_payload_op(df: DataFrame) -> DataFrame:
    """Extract the op from the payload as ``stated_op``, unless that column already exists."""
    if "stated_op" in df.columns:
        return df
    return df.selectExpr("*", f"{extract_field_text('payload', OP_FIELD)} AS stated_op")


def _scan_files(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read files with schema merging, recursively splitting the list on column type conflicts."""
    try:
        return [spark.read.option("mergeSchema", True).parquet(*paths)]
    except (PySparkException, Py4JJavaError) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    sorted_paths, mid = sorted(paths), len(paths) // 2
    return _scan_files(spark, sorted_paths[:mid]) + _scan_files(
        spark, sorted_paths[mid:]
    )


def _to_change_records(df: DataFrame, landing: Folder) -> DataFrame:
    # URL-decode only when needed: this runs per record, and most paths contain no escapes.
    uri = "_metadata.file_path"
    path = f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    fields = [
        (
            f"{_plain_decimal_expr(name)} AS {name}"
            if dtype in ("float", "double")
            else name
        )
        for name, dtype in ((quoted(name), dtype) for name, dtype in df.dtypes)
    ]
    # The op only needs to be parsed from the payload when its column has a non-string type.
    op = {"string": OP_FIELD, None: "string(NULL)"}.get(dict(df.dtypes).get(OP_FIELD))
    records_df = df.selectExpr(
        f"{_relative_path_expr(landing, path)} AS file_path",
        "_metadata.row_index + 1 AS row_no",
        f"{from_micros('unix_micros(_metadata.file_modification_time)')} AS arrived_at",
        f"to_json(struct({', '.join(fields)}), {_JSON_OPTIONS}) AS payload",
        *([f"make_valid_utf8({op}) AS stated_op"] if op else []),
    )
    return with_payload_op(records_df)


def _plain_decimal_expr(column: str) -> str:
    """Cast a float to avoid scientific notation in JSON, if it fits in a decimal without loss."""
    as_string = f"string({column})"
    abs_value = f"abs({column})"
    return (
        f"CASE WHEN {abs_value} >= 1e-21 AND {abs_value} < 1 THEN {as_string}::decimal(38, 38)::variant"
        f" WHEN {abs_value} = 0 OR {abs_value} BETWEEN 1 AND 1e21 THEN {as_string}::decimal(38, 16)::variant"
        f" ELSE {as_string}::variant END"
    )


def _relative_path_expr(landing: Folder, path: str) -> str:
    return f"substring({path}, {len(landing.path) + 2})"

"""Replay batches: files named ``batch_00001.json`` and so on.

Each is one JSON object with the arrays ``orders``, ``order_items`` and ``order_payments``. Their
*entries* are rows whose values are strings or null.
"""

import json
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.documents import field_to_text, parse_document, row_to_json
from wakeline.functions.sql import case_by_table, pushdown_barrier, struct_type, text
from wakeline.operators.rows import IS_VALID_ROW, has_column_expr, typed_rows
from wakeline.session import run_in_parallel, get_shuffle_partitions
from wakeline.sources.folder import (
    ALL_FILES_OPTIONS,
    Folder,
    ManagedFolder,
    literal_path,
)
from wakeline.tables import (
    ORDER_TABLES,
    ORDERS,
    TableSpec,
    get_column_types,
    get_table_names,
)

# Batch numbers are positive and zero-padded to five digits, with no extra leading zeros.
_BATCH_NAME_PATTERN = text(r"^batch_(?!00000)(\d{5}|[1-9]\d{5,17})\.json\z")
BATCH_NO = f"try_cast(regexp_extract(file_name, {_BATCH_NAME_PATTERN}, 1) AS BIGINT)"

# The minimal schema needed to check whether a file body can be parsed.
_MINIMAL_TABLE_SPECS = (ORDERS.narrowed([]),)

# Spark adds an open cost of several MB per file, so a split holds only a few dozen small batches.
_SPLITS_PER_TASK = 8
_TASKS_PER_CORE = 2
_RENAMES_PER_ACTION = 100
# Local checksum files would be orphaned by the rename, and cost as much to create as a batch file.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def read_batch_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read each file in the folder as one ``(file_name, body)`` row."""
    reader = spark.readStream.options(**ALL_FILES_OPTIONS) if streaming else spark.read
    files_df = reader.text(literal_path(folder), wholetext=True)
    files_df = files_df.selectExpr("_metadata.file_name AS file_name", "value AS body")
    if streaming:
        return files_df
    min_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return files_df.coalesce(
        max(min_partitions, files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    )


def build_batch_schema(tables: Sequence[TableSpec]) -> dict[str, str]:
    """Return the batch schema: one array of all-string structs per table."""
    return {table.name: f"array<{_build_entry_type(tables)}>" for table in tables}


def _build_entry_type(tables: Sequence[TableSpec]) -> str:
    return struct_type(dict.fromkeys(get_column_types(tables), "string"))


def parse_batches(
    files_df: DataFrame, tables: Sequence[TableSpec] = _MINIMAL_TABLE_SPECS
) -> DataFrame:
    """Parse each file into ``batch_no`` (null if misnamed) and ``content`` (null if malformed).

    A body that does not match the schema is reparsed one nesting level at a time. This is slower,
    but prevents a malformed array or entry from invalidating the rest of the file.
    """
    schema = build_batch_schema(tables)

    def parse_array_expr(name: str) -> str:
        entry = f"from_json(entry, {text(_build_entry_type(tables))})"
        return f"transform(from_json(top.{name}, 'array<string>'), entry -> {entry}) AS {name}"

    arrays = f"IF(top IS NULL, NULL, struct({', '.join(map(parse_array_expr, schema))}, top._end AS _end))"
    raw_fields = parse_document("body", dict.fromkeys(schema, "string"))
    fallback = f"transform(array({raw_fields}), top -> {arrays})[0]"
    content = f"coalesce({parse_document('body', schema)}, {fallback})"
    return files_df.selectExpr(
        "file_name", f"{BATCH_NO} AS batch_no", "body"
    ).selectExpr("file_name", "batch_no", pushdown_barrier({"content": content}))


def find_invalid_files(files_df: DataFrame) -> DataFrame:
    """Return ``(file_name, problem)`` for files with an invalid name or an unparseable body."""
    problem = "IF(batch_no IS NULL, 'not_a_batch', 'not_a_json_object') AS problem"
    parsed_df = parse_batches(files_df)
    return parsed_df.where("batch_no IS NULL OR content IS NULL").selectExpr(
        "file_name", problem
    )


def explode_batch_entries(
    files_df: DataFrame,
    tables: Sequence[TableSpec] = ORDER_TABLES,
    keep_unusable_text: bool = False,
) -> DataFrame:
    """Explode batches into one row per entry, typed by ``typed_rows``.

    Each row includes ``batch_no`` and ``entry_no``, its 1-based position in its array.
    With ``keep_unusable_text``, invalid entries retain their raw values as JSON in ``payload``.
    """
    stack_args = ", ".join(
        f"{text(name)}, content.{name}" for name in get_table_names(tables)
    )
    entries_df = (
        parse_batches(files_df, tables)
        .where("batch_no IS NOT NULL")
        .selectExpr(
            "batch_no", f"stack({len(tables)}, {stack_args}) AS (src_table, entries)"
        )
        .selectExpr("batch_no", "src_table", "posexplode(entries) AS (place, entry)")
        .selectExpr("*", "place + 1 AS entry_no")
    )
    source_exprs = {
        name: f"IF({has_column_expr(name, tables)}, {field_to_text(f'entry.{name}', dtype)}, NULL)"
        for name, dtype in get_column_types(tables).items()
    }
    position_cols = ["batch_no", "src_table", "entry_no"]
    if not keep_unusable_text:
        return typed_rows(entries_df, tables, source_exprs, keep=position_cols)
    parsed_df = typed_rows(
        entries_df, tables, source_exprs, keep=[*position_cols, "entry"]
    )
    payload = f"IF({IS_VALID_ROW}, NULL, to_json(entry)) AS payload"
    return parsed_df.selectExpr("* EXCEPT (entry, unreadable_columns)", payload)


def write_batch_files(
    df: DataFrame, folder: str, tables: Sequence[TableSpec] = ORDER_TABLES
) -> int:
    """Write unioned order, item and payment rows as one file per ``batch_no``; return the file count.

    To avoid collecting a batch in memory, each entry is written as one line, prefixed with the
    part of the JSON template ``{"orders":[],...}`` between it and the previous entry. Spark's
    writers do not support custom file names, so the files are renamed afterwards.
    """
    table_names = get_table_names(tables)
    template = json.dumps(dict.fromkeys(table_names, []), separators=(",", ":"))
    offset = case_by_table(
        tables, lambda table: template.index("]", template.index(f'"{table.name}"'))
    )
    window = "OVER (PARTITION BY batch_no ORDER BY at, row_key)"
    prefix = (
        f"IF(before = at, ',', substring({text(template)}, before + 1, at - before))"
    )
    suffix = f"IF(is_last, substring({text(template)}, at + 1), '')"
    lines_df = (
        df.selectExpr(
            "batch_no", f"{offset} AS at", "row_key", f"{row_to_json(tables)} AS entry"
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "batch_no")
        .selectExpr(
            "*", f"lag(at, 1, 0) {window} before", f"lead(at) {window} IS NULL is_last"
        )
        .selectExpr("batch_no", f"{prefix} || entry || {suffix} AS line")
    )
    target = Folder(df.sparkSession, folder)
    staging = ManagedFolder(target, "_staging")

    def rename_files(partitions: Sequence[str]) -> None:
        for partition in partitions:
            (file,), batch_no = staging.names(partition), int(
                partition.removeprefix("batch_no=")
            )
            staging.hand_over(
                f"{partition}/{file}", target, f"batch_{batch_no:05d}.json"
            )

    try:
        writer = lines_df.write.options(
            **(_WITHOUT_CHECKSUMS if staging.is_local else {})
        )
        writer.option("maxRecordsPerFile", 0).partitionBy("batch_no").text(staging.path)
        partition_dirs = staging.names()
        run_in_parallel(
            df.sparkSession,
            list(batched(partition_dirs, _RENAMES_PER_ACTION)),
            rename_files,
        )
        return len(partition_dirs)
    finally:
        staging.remove()

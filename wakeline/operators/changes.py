"""Parse raw CDC events into typed changes and derive the resulting live rows.

A raw event is ``(event_id, src_table, op, payload, src_file, loaded_at)``; its JSON payload holds
the full source row and its commit timestamp. Op ``D`` is a delete; any other op is an upsert.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wakeline.functions.documents import field_to_text, parse_fields, extract_field_text
from wakeline.functions.sql import pushdown_barrier, is_in, quoted, text
from wakeline.functions.values import read_time
from wakeline.operators.latest import last_per_key
from wakeline.operators.rows import (
    REJECTION_REASON_EXPR,
    IS_VALID_ROW,
    filter_by_tables,
    typed_rows,
)
from wakeline.tables import (
    ROW_KEY_COLUMNS,
    ColumnType,
    TableSpec,
    get_column_types,
    get_table_names,
)

# The two fields that the CDC tool prepends to every row of a change file.
OP_FIELD = "Op"
COMMIT_FIELD = "dms_commit_ts"

# Source commit order, and the order in which changes are applied when merging load by load.
# In both, null commit timestamps sort last.
COMMIT_ORDER = ("commit_ts", "loaded_at", "event_id")
LOAD_ORDER = ("loaded_at", "commit_ts", "event_id")

EVENT_METADATA_COLUMNS = ("event_id", "src_table", "op", "loaded_at")


def parse_changes(
    events: DataFrame,
    tables: Sequence[TableSpec],
    columns: Iterable[str] | None = None,
    keep: Sequence[str] = EVENT_METADATA_COLUMNS,
) -> DataFrame:
    """Parse each payload once into ``commit_ts`` and the output of ``typed_rows``.

    ``columns`` limits parsing to those columns, plus the key and numeric columns needed for
    validation. Events from other tables are retained with all parsed values null.
    """
    if columns is not None:
        selected_cols = list(columns)
        tables = [table.narrowed([*selected_cols, *table.numbers]) for table in tables]
    payload_specs = [
        table.with_columns({COMMIT_FIELD: ColumnType.TIME}) for table in tables
    ]

    # Use one struct per table so that each event only parses its own table's fields.
    def build_payload_expr(spec: TableSpec) -> str:
        fields = parse_fields("payload", spec.columns)
        return f"IF(src_table = {text(spec.name)}, {fields}, NULL) AS _of_{spec.name}"

    def build_source_expr(name: str, col_type: ColumnType) -> str:
        fields = [
            f"_of_{spec.name}.{quoted(name)}"
            for spec in payload_specs
            if name in spec.columns
        ]
        return field_to_text(f"coalesce({', '.join(fields)})", col_type)

    source_exprs = {
        name: build_source_expr(name, col_type)
        for name, col_type in get_column_types(payload_specs).items()
    }
    parsed = events.selectExpr("*", *map(build_payload_expr, payload_specs))
    return typed_rows(
        parsed,
        tables,
        source_exprs,
        keep,
        {"commit_ts": read_time(source_exprs[COMMIT_FIELD])},
    )


def get_valid_changes(
    events: DataFrame,
    tables: Sequence[TableSpec],
    columns: Iterable[str] | None = None,
    dated: bool = False,
) -> DataFrame:
    """Return the valid changes for ``tables``. If ``dated``, also require a commit timestamp."""
    columns = list(get_column_types(tables) if columns is None else columns)
    changes = parse_changes(filter_by_tables(events, tables), tables, columns)
    valid_changes = changes.where(
        f"{IS_VALID_ROW} AND commit_ts IS NOT NULL" if dated else IS_VALID_ROW
    )
    return valid_changes.select(
        *EVENT_METADATA_COLUMNS, "commit_ts", "row_key", *columns
    )


def get_keyed_changes(events: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return the events for ``tables`` that have a ``row_key``, without validating other values."""
    return get_valid_changes(
        events, [table.narrowed([]) for table in tables], columns=[]
    )


def screened_changes(
    events: DataFrame, tables: Sequence[TableSpec], columns: Iterable[str] | None = None
) -> DataFrame:
    """Parse and validate every event, adding a rejection ``reason`` and ``columns_at_fault``.

    The reason is ``unknown_table``, ``bad_number`` or ``null_key``, or null for a valid event.
    """
    is_known_table = is_in("src_table", get_table_names(tables))
    return parse_changes(events, tables, columns, keep=events.columns).selectExpr(
        "* EXCEPT (has_bad_number, unreadable_columns)",
        f"IF({is_known_table}, {REJECTION_REASON_EXPR}, 'unknown_table') AS reason",
    )


def with_commit_time(events: DataFrame) -> DataFrame:
    """Add only ``commit_ts`` to events from any table."""
    with_raw_ts = events.selectExpr(
        "*",
        f"{extract_field_text('payload', COMMIT_FIELD, ColumnType.TIME)} AS _stated",
    )
    return with_raw_ts.selectExpr(
        *events.columns, pushdown_barrier({"commit_ts": read_time("_stated")})
    )


def deduplicate_per_load(
    changes: DataFrame, keys: Sequence[str] = ROW_KEY_COLUMNS
) -> DataFrame:
    """Return the latest change per key within each load."""
    return last_per_key(changes, [*keys, "loaded_at"], ["commit_ts", "event_id"])


def get_last_applied_changes(
    events: DataFrame, tables: Sequence[TableSpec], columns: Iterable[str] | None = None
) -> DataFrame:
    """Return the last valid change per key in load order, including deletes."""
    return last_per_key(
        get_valid_changes(events, tables, columns), ROW_KEY_COLUMNS, LOAD_ORDER
    )


def get_live_rows(
    events: DataFrame, tables: Sequence[TableSpec], columns: Iterable[str] | None = None
) -> DataFrame:
    """Return the live rows of all ``tables`` after applying the events in load order."""
    last_changes = get_last_applied_changes(events, tables, columns)
    return last_changes.where("op <> 'D'").drop(
        "event_id", "op", "loaded_at", "commit_ts"
    )

"""Validate and deduplicate export lines so that they satisfy each table's primary key.

Lines with a null key or an unparseable number are dropped. Lines that are equal after parsing are
deduplicated. Keys with conflicting rows are dropped entirely, since the correct row is unknown.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.documents import to_json_object
from wakeline.functions.sql import quoted, struct_of, text
from wakeline.functions.values import normalise_csv_null
from wakeline.operators.rows import (
    REJECTION_REASON_EXPR,
    IS_VALID_ROW,
    union_by_name,
    typed_rows,
)
from wakeline.tables import ROW_KEY_COLUMNS, ROW_ID_COLUMNS, TableSpec, get_column_types

# The raw lines of each table's CSV export, with every column as a string.
Export = Mapping[TableSpec, DataFrame]


def parse_export_lines(
    export: Export,
    columns: Iterable[str] | None = None,
    keep_unusable_text: bool = False,
) -> DataFrame:
    """Parse all lines with ``typed_rows`` and union them; ``columns`` limits the non-key columns.

    With ``keep_unusable_text``, invalid lines retain their raw values in a JSON ``payload``.
    """
    selected_cols = set(get_column_types(export) if columns is None else columns)

    def parse_table(table: TableSpec, lines: DataFrame) -> DataFrame:
        pruned_spec = table.narrowed(selected_cols)
        normalised = lines.selectExpr(
            f"{text(table.name)} AS src_table",
            f"{struct_of(table.columns)} AS _line",
            *(
                f"{normalise_csv_null(quoted(name))} AS {quoted(name)}"
                for name in pruned_spec.columns
            ),
        )
        source_exprs = {name: quoted(name) for name in pruned_spec.columns}
        if not keep_unusable_text:
            return typed_rows(normalised, [pruned_spec], source_exprs, keep=[])
        payload_expr = f"IF({IS_VALID_ROW}, NULL, {to_json_object(table.columns, within='_line')}) AS payload"
        parsed = typed_rows(normalised, [pruned_spec], source_exprs, keep=["_line"])
        return parsed.selectExpr(
            "* EXCEPT (_line, unreadable_columns, columns_at_fault)", payload_expr
        )

    return union_by_name(parse_table(table, lines) for table, lines in export.items())


def deduplicate_by_key(lines: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Reduce valid lines to one row per key, with a ``line_count`` and a ``conflict`` flag.

    A key's lines are identical if their minimum and maximum row hashes match. This needs a single
    shuffle with partial aggregation, which carries only one representative line.
    """
    hashed = lines.where(IS_VALID_ROW).selectExpr(
        "*", f"{_row_hash_expr(tables)} AS _digest"
    )
    deduplicated = hashed.groupBy(*ROW_KEY_COLUMNS).agg(
        F.expr(f"any_value({struct_of(get_column_types(tables))}) AS _row"),
        F.expr("count(*) AS line_count"),
        F.expr("min(_digest) <> max(_digest) AS conflict"),
    )
    return deduplicated.select(*ROW_ID_COLUMNS, "_row.*", "line_count", "conflict")


def _row_hash_expr(tables: Sequence[TableSpec]) -> str:
    """Build a row hash expression, with explicit null flags because ``xxhash64`` skips nulls.

    Hashes are only compared within a key, so 64 bits suffice.
    """
    hash_args = [
        f"{name} IS NULL, {name}" for name in map(quoted, get_column_types(tables))
    ]
    return f"xxhash64({', '.join(hash_args)})"


def drop_conflicting_rows(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.where("NOT conflict").drop("line_count", "conflict")


def clean_export(export: Export) -> DataFrame:
    """Return the valid, non-conflicting rows of all exported tables, one per key.

    The union comes last so that each table is sorted and shuffled with only its own columns.
    """
    return union_by_name(
        drop_conflicting_rows(
            deduplicate_by_key(parse_export_lines({table: lines}), [table])
        )
        for table, lines in export.items()
    )


def deduplicate_lines(export: Export) -> DataFrame:
    """Return the distinct parsed lines of all exported tables, each with its ``line_count``.

    Invalid lines include a rejection ``reason`` and their raw values in a JSON ``payload``.
    """
    lines = parse_export_lines(export, keep_unusable_text=True).selectExpr(
        "*", f"{REJECTION_REASON_EXPR} AS reason"
    )
    grouped = lines.groupBy(
        *ROW_KEY_COLUMNS, *get_column_types(export), "reason", "payload"
    )
    return grouped.agg(F.expr("count(*) AS line_count"))

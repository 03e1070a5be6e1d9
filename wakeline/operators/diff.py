"""Compare two snapshots of the same tables, each a multi-table DataFrame with one row per key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import names_where, quoted, struct_of
from wakeline.tables import ROW_KEY_COLUMNS, ROW_ID_COLUMNS, TableSpec, get_column_types

# The CDC op that turns the old row into the new one; null if they are equal.
DIFF_OP_EXPR = (
    "CASE WHEN old <=> new THEN NULL WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D'"
    " ELSE 'U' END"
)


def join_snapshots(
    old: DataFrame, new: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Full outer join the snapshots by key, returning ``old`` and ``new`` structs and an ``op``."""
    row_struct = struct_of(get_column_types(tables))
    joined = old.selectExpr(*ROW_ID_COLUMNS, f"{row_struct} AS old").join(
        new.selectExpr(*ROW_ID_COLUMNS, f"{row_struct} AS new"), ROW_KEY_COLUMNS, "full"
    )
    return joined.selectExpr("*", f"{DIFF_OP_EXPR} AS op")


def changed_columns_expr(columns: Iterable[str]) -> str:
    """Build an expression for the sorted names of changed columns; empty except for updates."""
    change_conditions = {
        name: f"NOT (old.{quoted(name)} <=> new.{quoted(name)})" for name in columns
    }
    return f"IF(op = 'U', {names_where(change_conditions)}, array())"


def diff_snapshots(
    old: DataFrame, new: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return the changes that turn ``old`` into ``new``. Deletes include the old row's values."""
    changed = join_snapshots(old, new, tables).where("op IS NOT NULL")
    return changed.selectExpr(
        *ROW_ID_COLUMNS, "op", "inline(array(coalesce(new, old)))"
    )

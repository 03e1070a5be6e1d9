"""Set-based INSERT, UPDATE and DELETE over multi-table DataFrames.

Each operation returns only the affected rows, with all their columns and an ``op``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import join_with_salting
from wakeline.operators.rows import union_by_name
from wakeline.tables import ROW_KEY_COLUMNS, ROW_ID_COLUMNS, TableSpec


def insert_if_absent(target: DataFrame, candidates: DataFrame) -> DataFrame:
    """Insert candidates whose key is not in ``target``. Expects at most one candidate per key."""
    new_rows = candidates.join(
        target.select(*ROW_ID_COLUMNS), ROW_KEY_COLUMNS, "left_anti"
    )
    return new_rows.withColumn("op", F.lit("I"))


def update_by_key(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the columns present in ``updates``, even with nulls. Unmatched keys are ignored."""
    update_cols = [name for name in updates.columns if name not in ROW_ID_COLUMNS]
    return (
        target.drop(*update_cols)
        .join(updates, ROW_KEY_COLUMNS)
        .withColumn("op", F.lit("U"))
    )


def update_where(
    target: DataFrame, condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Apply the column assignments to rows that match ``condition``."""
    return assign(target.where(condition), {**assignments, "op": "'U'"})


def assign(df: DataFrame, assignments: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in assignments.items()})


def delete_cascade(
    read_table: Callable[[TableSpec], DataFrame],
    tables: Sequence[TableSpec],
    root: TableSpec,
    keys: DataFrame,
) -> DataFrame:
    """Delete the given distinct ``row_key`` values from ``root`` and cascade to dependent rows.

    ``read_table`` returns a table's current rows. Rows that reference one of the keys are deleted
    even if ``root`` has no such row. ``cause`` holds the root key that triggered each delete.
    """

    def find_dependent_rows(
        parent: TableSpec, deleted_parents: DataFrame
    ) -> Iterator[DataFrame]:
        for child in tables:
            for foreign_key in (
                c for c, target in child.parents.items() if target == parent.name
            ):
                parent_keys = deleted_parents.selectExpr(
                    f"row_key AS {foreign_key}", "cause"
                )
                deleted_children = join_with_salting(
                    read_table(child), parent_keys, foreign_key, "inner"
                )
                yield deleted_children
                yield from find_dependent_rows(child, deleted_children)

    root_keys = keys.selectExpr("row_key", "row_key AS cause")
    deleted = union_by_name(
        [
            read_table(root).join(root_keys, "row_key"),
            *find_dependent_rows(root, root_keys),
        ]
    )
    return deleted.withColumn("op", F.lit("D"))

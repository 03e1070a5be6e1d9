"""Parse string columns using the table specs, and convert between per-table and stacked rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wakeline.functions.sql import (
    any_of,
    case_by_table,
    pushdown_barrier,
    names_where,
    is_in,
    quoted,
    without_codegen,
)
from wakeline.functions.values import parse_as
from wakeline.session import create_literal_df
from wakeline.tables import (
    ROW_ID_COLUMNS,
    ColumnType,
    TableSpec,
    get_column_types,
    get_table_names,
    get_foreign_keys,
)

# A row can be stored if no key column is null and all its numeric values parsed.
IS_VALID_ROW = "(row_key IS NOT NULL AND NOT has_bad_number)"
REJECTION_REASON_EXPR = "CASE WHEN has_bad_number THEN 'bad_number' WHEN row_key IS NULL THEN 'null_key' END"

# With more timestamp and numeric columns than this, whole-stage codegen approaches the code size
# limit that ``without_codegen`` avoids.
_MAX_FUSED_PARSE_EXPRS = 8


def typed_rows(
    raw_df: DataFrame,
    tables: Sequence[TableSpec],
    source_exprs: Mapping[str, str],
    keep: Sequence[str],
    derived_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse raw string values into typed stacked rows, without dropping any rows.

    ``source_exprs`` maps each column to an expression for its raw string, which is null for tables
    without that column. The result has ``src_table``, the ``keep`` columns, any ``derived_exprs``
    columns, the typed columns, ``row_key`` (null if any key column is null), ``has_bad_number``,
    ``unreadable_columns`` and the ``columns_at_fault`` behind a row's ``REJECTION_REASON_EXPR``.
    """
    column_types = get_column_types(tables)
    keep = list(dict.fromkeys([*keep, "src_table"]))

    # Parse the values, and flag whether each timestamp or numeric column had non-null input.
    value_exprs = {
        **(derived_exprs or {}),
        **{c: parse_as(dtype, source_exprs[c]) for c, dtype in column_types.items()},
    }
    input_flags = {
        c: quoted(f"_given_{c}")
        for c, dtype in column_types.items()
        if dtype is not ColumnType.TEXT
    }
    if len(input_flags) > _MAX_FUSED_PARSE_EXPRS:
        key = tables[0].keys[0]
        value_exprs[key] = without_codegen(value_exprs[key])
    typed_df = raw_df.selectExpr(
        *keep,
        *(f"{expr} AS {quoted(name)}" for name, expr in value_exprs.items()),
        *(
            f"{source_exprs[name]} IS NOT NULL AS {flag}"
            for name, flag in input_flags.items()
        ),
    )

    # Validate the results. A non-null input that parsed to null is a parse failure.
    parse_failures = {
        c: f"({flag} AND {quoted(c)} IS NULL)" for c, flag in input_flags.items()
    }
    numeric_failures = {
        c: condition
        for c, condition in parse_failures.items()
        if column_types[c].is_number
    }
    output_exprs = {name: quoted(name) for name in value_exprs}
    output_exprs |= {
        "row_key": row_key(tables),
        "has_bad_number": any_of(numeric_failures.values()),
    }
    invalid_columns_expr = f"IF(has_bad_number, {names_where(numeric_failures)}, {names_where(_null_key_exprs(tables))})"
    return typed_df.selectExpr(
        *keep, *input_flags.values(), pushdown_barrier(output_exprs)
    ).selectExpr(
        *map(quoted, [*keep, *output_exprs]),
        f"{names_where(parse_failures)} AS unreadable_columns",
        f"{invalid_columns_expr} AS columns_at_fault",
    )


def row_key(tables: Sequence[TableSpec]) -> str:
    """Build SQL that concatenates a stacked row's typed key columns with ``|``; null if any is null."""

    def concat_keys(table: TableSpec) -> str:
        return " || '|' || ".join(
            f"CAST({quoted(key)} AS STRING)" for key in table.keys
        )

    return case_by_table(tables, concat_keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    column_types: dict[str, str] = {}
    for df in dfs:
        for field in df.schema:
            column_types.setdefault(field.name, field.dataType.simpleString())

    def align_schema(df: DataFrame) -> DataFrame:
        existing_columns = df.columns
        if existing_columns == list(column_types):
            return df
        return df.selectExpr(
            *(
                (
                    quoted(name)
                    if name in existing_columns
                    else f"CAST(NULL AS {dtype}) AS {quoted(name)}"
                )
                for name, dtype in column_types.items()
            )
        )

    return reduce(DataFrame.union, map(align_schema, dfs))


def filter_by_tables(df: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Filter stacked rows or events to the given tables."""
    return df.where(is_in("src_table", get_table_names(tables)))


def select_table_rows(
    df: DataFrame, table: TableSpec, *extra_columns: str
) -> DataFrame:
    """Select one table's rows, with ``ROW_ID_COLUMNS``, its own columns and any ``extra_columns``."""
    return filter_by_tables(df, [table]).select(
        *ROW_ID_COLUMNS, *table.columns, *extra_columns
    )


def fill_missing_tables(
    metrics_df: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return the metrics by ``src_table``, with a row of nulls for each table that has none."""
    table_names_df = create_literal_df(
        metrics_df.sparkSession, {"src_table": "string"}, [[t.name] for t in tables]
    )
    return table_names_df.join(metrics_df, "src_table", "left")


def explode_foreign_keys(
    df: DataFrame, tables: Sequence[TableSpec], *extra_columns: str
) -> DataFrame:
    """Return one row per non-null foreign key: ``ROW_ID_COLUMNS``, ``column_name`` and ``parent_key``.

    The ``parent`` column is the join key to ``select_parent_keys``, so one join covers all foreign keys.
    """
    stack_args = [
        f"'{column}', '{parent}', IF(src_table = '{parent}', NULL, {column})"
        for column, parent in get_foreign_keys(tables).items()
    ]
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, parent_table, parent_key)"
    return (
        filter_by_tables(df, [table for table in tables if table.parents])
        .selectExpr(*ROW_ID_COLUMNS, unpivot_expr, *extra_columns)
        .where("parent_key IS NOT NULL")
        .selectExpr(
            "* EXCEPT (parent_table)", "parent_key || '|' || parent_table AS parent"
        )
    )


def select_parent_keys(
    df: DataFrame, tables: Sequence[TableSpec], *extra_columns: str
) -> DataFrame:
    """Select the rows that foreign keys can reference, identified by the ``parent`` join key."""
    parent_tables = [
        table for table in tables if table.name in get_foreign_keys(tables).values()
    ]
    return filter_by_tables(df, parent_tables).selectExpr(
        "row_key || '|' || src_table AS parent", *extra_columns
    )


def has_column_expr(column: str, tables: Sequence[TableSpec]) -> str:
    """Build a predicate that checks whether a stacked row's source table has the column."""
    return is_in(
        "src_table", [table.name for table in tables if column in table.columns]
    )


def _null_key_exprs(tables: Sequence[TableSpec]) -> dict[str, str]:
    """Build a null check for each key column, limited to the tables whose key includes it."""
    conditions = {}
    for key in {key for table in tables for key in table.keys}:
        table_filter = is_in(
            "src_table", [table.name for table in tables if key in table.keys]
        )
        conditions[key] = f"({table_filter} AND {quoted(key)} IS NULL)"
    return conditions

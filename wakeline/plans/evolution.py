"""Schema evolution for columns added to the source.

A new source column reaches the raw log immediately, since payloads are stored in full, but a mirror
ignores it until the column is added here.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.documents import parse_all_fields, field_to_text, parse_fields
from wakeline.functions.sql import case_by_table, is_in, quoted, text, string_array
from wakeline.functions.values import parse_as, read_int, read_money, read_time
from wakeline.operators.changes import COMMIT_FIELD, OP_FIELD
from wakeline.operators.rows import filter_by_tables, union_by_name
from wakeline.plans import savepoints
from wakeline.plans.mirror import COLUMN_NAME_PATTERN, RESERVED_COLUMNS, STORAGE, Mirror
from wakeline.session import (
    run_in_parallel,
    create_literal_df,
    materialize,
    scratch_scope,
)
from wakeline.sources.store import Part
from wakeline.tables import ROW_ID_COLUMNS, ColumnType, TableSpec, get_column_types

# Maps each table name to its new columns and their types.
ColumnAdditions = Mapping[str, Mapping[str, ColumnType]]

REJECTED_FIELDS_TABLE = "refused_fields"

_EXACT_MONEY_PATTERN = text(r"^-?(?:0|[1-9]\d*)(?:\.\d\d?)?\z")
# Predicates that check whether ``value`` parses losslessly as each type, narrowest type first.
_TYPE_CHECKS = {
    ColumnType.INT: f"CAST({read_int('value')} AS STRING) = value",
    ColumnType.MONEY: f"value RLIKE {_EXACT_MONEY_PATTERN} AND {read_money('value')} IS NOT NULL",
    ColumnType.TIME: f"contains(value, '-') AND {read_time('value')} IS NOT NULL",
}


def evolve_schema(mirror: Mirror) -> ColumnAdditions:
    """Add the log's new columns (see ``infer_new_columns``) to the mirror, and return them.

    Overwrites the ``refused_fields`` table with the rejected fields and the reason for each.
    """
    snapshot = mirror.store.snapshot()
    with scratch_scope(snapshot.spark):
        fields_df = materialize(
            _validate_new_fields(
                mirror.log.events(at=snapshot), mirror.tables(snapshot)
            )
        )
        additions = _collect_column_additions(fields_df)
        mirror.store.publish(
            REJECTED_FIELDS_TABLE, fields_df.where("reason IS NOT NULL").drop("kind")
        )
    add_columns(mirror, additions)
    return additions


def infer_new_columns(
    events_df: DataFrame, tables: Sequence[TableSpec]
) -> ColumnAdditions:
    """Infer each table's new columns and their types from undeclared payload fields.

    A field is numeric or a timestamp only if all its values are. Fields are skipped if they conflict
    with an existing column in letter case or type, or if their name is not a valid column name.
    """
    return _collect_column_additions(_validate_new_fields(events_df, tables))


def _collect_column_additions(fields_df: DataFrame) -> ColumnAdditions:
    additions: dict[str, dict[str, ColumnType]] = {}
    for field in fields_df.where("reason IS NULL").orderBy("name").collect():
        additions.setdefault(field.src_table, {})[field.name] = ColumnType[field.kind]
    return additions


def _validate_new_fields(
    events_df: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return the type (``kind``) and any rejection ``reason`` for each table's undeclared fields.

    Stacked rows have one column per name, so all tables must agree on its casing and type.
    """
    declared_types = get_column_types(tables)
    name_mapping = ", ".join(
        f"{text(name.lower())}, {text(name)}" for name in declared_types
    )
    type_mapping = ", ".join(
        f"{text(name)}, '{dtype.name}'" for name, dtype in declared_types.items()
    )
    preferred_name = "min_by(name, struct(name <> lower(name), name)) OVER (PARTITION BY lower(name))"
    name_window = "OVER (PARTITION BY lower(name), name)"
    type_cases = " ".join(
        f"WHEN bool_and(fits_{dtype.name}) {name_window} THEN '{dtype.name}'"
        for dtype in _TYPE_CHECKS
    )
    type_check_mapping = ", ".join(
        f"'{dtype.name}', fits_{dtype.name}" for dtype in _TYPE_CHECKS
    )
    is_valid_name = "name RLIKE " + text(rf"^{COLUMN_NAME_PATTERN.pattern}\z")
    inferred_df = _profile_undeclared_fields(events_df, tables).selectExpr(
        "*",
        f"coalesce(decode(lower(name), {name_mapping}), {preferred_name}) AS spelling",
        f"coalesce(decode(name, {type_mapping}), CASE {type_cases} ELSE '{ColumnType.TEXT.name}' END) AS kind",
    )
    reason_expr = f"""CASE WHEN NOT {is_valid_name} THEN 'unfit_name'
        WHEN {is_in('lower(name)', sorted(RESERVED_COLUMNS))} THEN 'reserved_name'
        WHEN name <> spelling THEN 'other_case'
        WHEN NOT decode(kind, {type_check_mapping}, true) THEN 'other_type' END"""
    return inferred_df.selectExpr(
        "src_table", "name", "kind", f"{reason_expr} AS reason"
    )


def add_columns(mirror: Mirror, additions: ColumnAdditions) -> None:
    """Add columns to the mirror tables in one commit; later merges keep them populated.

    Each row is backfilled from the same event that supplied its other values, so it still matches
    an actual source state. If that event has expired from the log, the new columns are null.
    """
    with mirror.store.transaction() as txn:

        def backfill_table(table_name: str) -> Part:
            events_df = mirror.log.events(at=txn, tables=[table_name])
            backfill_df = _parse_payload_columns(events_df, additions[table_name])
            return txn.write(
                STORAGE.read(txn, table_name).join(backfill_df, "_event_id", "left")
            )

        table_names = list(additions)
        for table_name, part in zip(
            table_names, run_in_parallel(txn.spark, table_names, backfill_table)
        ):
            txn.declare(
                table_name,
                {
                    column: dtype.value
                    for column, dtype in additions[table_name].items()
                },
            )
            txn.replace(table_name, [part])
            savepoints.seal(txn)


def get_added_column_values(mirror: Mirror, additions: ColumnAdditions) -> DataFrame:
    """Return one row per mirror row and added column, with the column's type and its value as a string."""
    schema = dict.fromkeys(
        [*ROW_ID_COLUMNS, "column_name", "column_type", "value"], "string"
    )
    value_dfs = [
        create_literal_df(mirror.store.spark, {**schema, "_deleted": "boolean"}, [])
    ]
    for table_name, columns in additions.items():
        stack_args = [
            f"{text(c)}, '{dtype.value}', string({quoted(c)})"
            for c, dtype in columns.items()
        ]
        unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, column_type, value)"
        value_dfs.append(
            mirror.rows(table_name).selectExpr(
                *ROW_ID_COLUMNS, unpivot_expr, "_deleted"
            )
        )
    return union_by_name(value_dfs)


def _profile_undeclared_fields(
    events_df: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """For each table and undeclared field ``name``, flag the types that all its values parse as."""

    def declared_fields_expr(table: TableSpec) -> str:
        return string_array([*table.columns, OP_FIELD, COMMIT_FIELD])

    declared_fields = case_by_table(tables, declared_fields_expr)
    values_df = (
        filter_by_tables(events_df, tables)
        .where(f"size(array_except(json_object_keys(payload), {declared_fields})) > 0")
        .selectExpr(
            "src_table", f"explode({parse_all_fields('payload')}) AS (name, field)"
        )
        .where(f"NOT array_contains({declared_fields}, name)")
        .selectExpr("src_table", "name", f"{field_to_text('field')} AS value")
    )
    return values_df.groupBy("src_table", "name").agg(
        *(
            F.expr(
                f"count(value) > 0 AND count_if({type_check}) = count(value) AS fits_{dtype.name}"
            )
            for dtype, type_check in _TYPE_CHECKS.items()
        )
    )


def _parse_payload_columns(
    events_df: DataFrame, columns: Mapping[str, ColumnType]
) -> DataFrame:
    def parse_column(name: str, dtype: ColumnType) -> str:
        text_expr = field_to_text(f"fields.{quoted(name)}", dtype)
        return f"{parse_as(dtype, text_expr)} AS {quoted(name)}"

    parsed_df = events_df.selectExpr(
        "*", f"{parse_fields('payload', columns)} AS fields"
    )
    return parsed_df.selectExpr(
        "event_id AS _event_id", *map(parse_column, columns, columns.values())
    )

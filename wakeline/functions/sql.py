"""Helpers for safely building Spark SQL expression strings."""

from collections.abc import Callable, Iterable, Mapping

from wakeline.tables import TableSpec


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a SQL string literal, escaping ``${`` to prevent Spark's variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text, values))})"


def is_in(value: str, choices: Iterable[str]) -> str:
    return f"{value} IN ({', '.join(map(text, choices))})"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def case_by_table(
    tables: Iterable[TableSpec], value: Callable[[TableSpec], str]
) -> str:
    """Build a CASE expression that selects ``value(table)`` based on each row's ``src_table``."""
    cases = " ".join(f"WHEN {text(table.name)} THEN {value(table)}" for table in tables)
    return f"CASE src_table {cases} END"


def struct_of(names: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, names))})"


def schema_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


def struct_type(types: Mapping[str, str]) -> str:
    return f"struct<{schema_ddl(types)}>"


def names_where(conditions: Mapping[str, str]) -> str:
    """Return a sorted array of names whose condition is true, built only for rows with a match."""
    empty_array = "CAST(array() AS array<string>)"
    if not conditions:
        return empty_array
    elements = ", ".join(
        f"IF({conditions[name]}, {text(name)}, NULL)" for name in sorted(conditions)
    )
    return f"IF({any_of(conditions.values())}, array_compact(array({elements})), {empty_array})"


def pushdown_barrier(columns: Mapping[str, str]) -> str:
    """Build a select expression for ``columns`` (name to expression) that blocks predicate pushdown.

    Pushing a filter through a projection inlines each expression it references, which would parse
    a document once per reference. Spark cannot push a filter below the generator it depends on.
    """
    fields = ", ".join(f"{text(name)}, {value}" for name, value in columns.items())
    return f"inline(array(named_struct({fields})))"


def without_codegen(value: str) -> str:
    """Wrap ``value`` in an identity lambda to exclude its projection from whole-stage codegen.

    Whole-stage codegen turns a projection over dozens of columns into one method that is too large
    to JIT-compile and runs half as fast. It does not support lambdas, so Spark splits the generated
    code into small methods instead.
    """
    return f"transform(array({value}), same -> same)[0]"

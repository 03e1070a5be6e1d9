"""SQL expressions for parsing JSON documents and serialising rows to JSON.

A document must be a single strict JSON object, of any size, with no trailing content. String fields
yield their content; other fields yield their JSON text, with number literals preserved verbatim.
"""

import secrets
from collections.abc import Iterable, Mapping, Sequence

from wakeline.functions.sql import any_of, case_by_table, quoted, struct_type, text
from wakeline.tables import ColumnType, TableSpec

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# The marker is random to avoid collisions with document content.
_NUMBER_MARKER = f"~{secrets.token_hex(8)}~"

# Spark would parse these numbers as doubles, losing precision and reformatting them.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])|-0)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
)
# A quote after any of these is escaped or opens a string. Any other quote before a colon ends a key.
_NON_KEY_QUOTE_PREFIX = r"[\\\s{\[,:]"
_LOSSY_FIELD_PATTERN = rf'"(?=\s*+:\s*+[-\d])(?<!{_NON_KEY_QUOTE_PREFIX}")\s*+:\s*+({_LOSSY_NUMBER_PATTERN})'


def parse_document(document: str, types: Mapping[str, str]) -> str:
    """Parse a document into a struct, or null if it is not a JSON object matching ``types``.

    Numbers that Spark would alter are read as marked strings, so string fields in the result
    must be passed through ``field_to_text``.
    """
    return _parse(_mark_lossy_numbers(document), types)


def parse_fields(document: str, fields: Mapping[str, ColumnType]) -> str:
    """Like ``parse_document``, for top-level fields of the given types, matched by exact name.

    Marking numbers costs an extra pass over the text, and usually only money fields need it.
    Without money fields, a document is marked and reparsed only if a value looks reformatted.
    """
    types = dict.fromkeys(fields, "string")
    fields_to_check = [
        f"plain.{quoted(name)}"
        for name, column_type in fields.items()
        if column_type is not ColumnType.TIME
    ]
    if ColumnType.MONEY in fields.values():
        return parse_document(document, types)
    if not fields_to_check:
        return _parse(document, types)
    needs_reparse = any_of(
        f"contains({f}, '.') OR contains({f}, 'Inf') OR {f} = '0'"
        for f in fields_to_check
    )
    parsed = _parse(f"IF(again, {_mark_lossy_numbers(document)}, {document})", types)
    parse_step = f"(plain, again) -> IF(NOT again OR {needs_reparse}, {parsed}, plain)"
    return f"aggregate(array(false, true), CAST(NULL AS {_schema_with_end_marker(types)}), {parse_step})"


def parse_all_fields(document: str) -> str:
    """Like ``parse_fields``, but return a map of all top-level fields."""
    return f"IF({is_json_object(document)}, from_json({_mark_lossy_numbers(document)}, 'map<string, string>'), NULL)"


def field_to_text(field: str, column_type: ColumnType = ColumnType.TEXT) -> str:
    """Return a parsed field as text to convert to ``column_type``; null if missing or null."""
    if column_type is ColumnType.TIME:
        return field
    if column_type.is_number:
        return f"replace({field}, '{_NUMBER_MARKER}')"
    unmarked = f"""regexp_replace({field}, '^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', '$1')"""
    return f"IF(contains({field}, '{_NUMBER_MARKER}'), {unmarked}, {field})"


def extract_field_text(
    document: str, name: str, column_type: ColumnType = ColumnType.TEXT
) -> str:
    """Extract one top-level field from a document as text to convert to ``column_type``."""
    field = f"{parse_fields(document, {name: column_type})}.{quoted(name)}"
    return (
        f"transform(array({field}), field -> {field_to_text('field', column_type)})[0]"
    )


def is_json_object(document: str) -> str:
    return f"({_parse(document, {})} IS NOT NULL)"


def to_json_object(names: Iterable[str], within: str | None = None) -> str:
    """Serialise columns, or fields of the struct ``within``, to a JSON object of strings and nulls."""
    prefix = f"{within}." if within else ""
    fields = ", ".join(
        f"{text(name)}, CAST({prefix}{quoted(name)} AS STRING)" for name in names
    )
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"


def row_to_json(tables: Sequence[TableSpec]) -> str:
    """Serialise a row with ``to_json_object``, including only the columns of its ``src_table``."""
    return case_by_table(tables, lambda table: to_json_object(table.columns))


def _mark_lossy_numbers(document: str) -> str:
    return f"""regexp_replace({document}, {text(_LOSSY_FIELD_PATTERN)}, '":"{_NUMBER_MARKER}$1"')"""


def _schema_with_end_marker(types: Mapping[str, str]) -> str:
    return struct_type({**types, "_end": "string"})


def _parse(document: str, types: Mapping[str, str]) -> str:
    """Parse a single JSON object, returning null if it is malformed or has trailing content.

    Spark stops parsing after the first value, so the document is wrapped in an array with an end
    marker. The marker is the second element only if the document is exactly one value.
    """
    wrapper_schema = struct_type(
        {"pair": f"array<{_schema_with_end_marker(types)}>", "misfit": "string"}
    )
    wrapped = (
        f"""concat('{{"pair":[', {document}, ',{{"_end":"{_NUMBER_MARKER}"}}]}}')"""
    )
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'misfit')"
    is_valid = f"it.misfit IS NULL AND size(it.pair) = 2 AND get(it.pair, 1)._end = '{_NUMBER_MARKER}'"
    parsed = f"from_json({wrapped}, {text(wrapper_schema)}, {options})"
    return f"transform(array({parsed}), it -> IF({is_valid}, it.pair[0], NULL))[0]"

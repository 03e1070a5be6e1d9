"""SQL expressions that parse text from CSV cells and JSON fields into typed values.

These expressions never raise: unparseable text becomes null. Input is validated with a regex first
because Spark's casts are much more lenient (surrounding whitespace, exponents, year-only dates).
"""

from wakeline.functions.clock import from_micros
from wakeline.functions.sql import is_in, text
from wakeline.tables import ColumnType

# Strings that represent null in CSV exports.
CSV_NULLS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z?"
_ISO_TIMESTAMP_PATTERN = text(
    rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY_PATTERN})?\z"
)
_EPOCH_TIMESTAMP_PATTERN = text(r"^(?:\d{10}|\d{13}|\d{16})\z")
_NUMBER_PATTERN = text(r"^-?\d+(?:\.\d+)?\z")


def normalise_csv_null(cell: str) -> str:
    """Return null if the cell matches one of ``CSV_NULLS``, otherwise its text."""
    return f"IF({is_in(cell, CSV_NULLS)}, NULL, {cell})"


def read_time(value: str) -> str:
    """Parse an ISO date or timestamp, or Unix epoch seconds, milliseconds or microseconds."""
    micros = f"try_cast(rpad({value}, 16, '0') AS BIGINT)"
    return (
        f"CASE WHEN {value} RLIKE {_ISO_TIMESTAMP_PATTERN} THEN try_cast({value} AS TIMESTAMP_NTZ)"
        f" WHEN {value} RLIKE {_EPOCH_TIMESTAMP_PATTERN} THEN {from_micros(micros)} END"
    )


def read_int(value: str) -> str:
    """Parse a plain decimal string as a 32-bit integer, rounding half away from zero."""
    return f"IF({value} RLIKE {_NUMBER_PATTERN}, try_cast(try_cast({value} AS DECIMAL(10,0)) AS INT), NULL)"


def read_money(value: str) -> str:
    """Parse a plain decimal string as an amount, rounding half away from zero to cents."""
    return f"IF({value} RLIKE {_NUMBER_PATTERN}, try_cast({value} AS {ColumnType.MONEY.value}), NULL)"


def parse_as(column_type: ColumnType, value: str) -> str:
    parsers = {
        ColumnType.TEXT: str,
        ColumnType.INT: read_int,
        ColumnType.MONEY: read_money,
        ColumnType.TIME: read_time,
    }
    return parsers[column_type](value)

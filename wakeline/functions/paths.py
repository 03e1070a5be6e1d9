"""Helpers for parsing and filtering change file paths: ``raw/<schema>/<table>/<name>.parquet``."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCHEMA = "public"
FULL_LOAD_PREFIX = "LOAD"

# Include rules are (schema, table) patterns, in which ``%`` is the only wildcard.
SelectionRules = Sequence[tuple[str, str]]
INCLUDE_ALL_RULES: SelectionRules = (("%", "%"),)


def table_folder(schema: str, table: str) -> str:
    return f"raw/{schema}/{table}"


def is_loadable(path_col: str, schema: str) -> Column:
    """Check whether ``path_col`` points to a Parquet file under the schema folder."""
    return F.col(path_col).contains(f"{schema}/") & F.col(path_col).endswith(".parquet")


def is_full_load(path_col: str) -> Column:
    """Check whether the file follows the full-load naming convention of replication services."""
    return F.col(path_col).contains(f"/{FULL_LOAD_PREFIX}")


def table_from_path(path_col: str, schema: str) -> Column:
    """Extract the table name (the folder directly under the schema folder), or null if missing."""
    table_name = F.regexp_extract(path_col, f"{re.escape(schema)}/([^/]+)/", 1)
    return F.nullif(table_name, F.lit(""))


def is_included(schema: str, table: str, rules: SelectionRules) -> bool:
    def like(name: str, pattern: str) -> bool:
        return bool(
            re.fullmatch(".*".join(map(re.escape, pattern.split("%"))), name, re.DOTALL)
        )

    return any(like(schema, rule[0]) and like(table, rule[1]) for rule in rules)


def matches_rules(schema: str, table: str, rules: SelectionRules) -> Column:
    """Apply the ``is_included`` check to the columns named by ``schema`` and ``table``."""

    def like(column: str, pattern: str) -> Column:
        return F.col(column).like(pattern.replace("\\", "\\\\").replace("_", "\\_"))

    conditions = [like(schema, rule[0]) & like(table, rule[1]) for rule in rules]
    return F.coalesce(
        reduce(lambda left, right: left | right, conditions, F.lit(False)), F.lit(False)
    )

"""The first or last row of every key.

A filter on ``row_number() = 1`` is planned as a group limit on both sides of the shuffle, so each
task sends at most one row per key, however many it read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's last row by ``order``, in which nulls come last and therefore win."""
    return _get_top_row_per_key(
        rows, keys, [f"{term} DESC NULLS FIRST" for term in order]
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's first row by ``order``, in which nulls come last."""
    return _get_top_row_per_key(
        rows, keys, [f"{term} ASC NULLS LAST" for term in order]
    )


def sort_key_expr(order: Sequence[str]) -> str:
    """A struct that compares as ``order`` does in ``last_per_key``, for use with ``max_by``."""
    return f"struct({', '.join(f'{term} IS NULL, {term}' for term in order)})"


def _get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    place = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return rows.selectExpr("*", f"{place} AS _place").where("_place = 1").drop("_place")

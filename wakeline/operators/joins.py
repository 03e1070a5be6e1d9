"""Null-safe joins, and salted joins for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import create_literal_df, get_shuffle_partitions

HotKeys = dict[str | int | None, int]

ROWS_PER_SALT = 20_000
SAMPLES_PER_SALT = 100
# Only the most frequent keys are salted. Any key beyond this limit has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping the keys from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def detect_hot_keys(df: DataFrame, key: str, counted_as: str | None = None) -> HotKeys:
    """Map the hot keys of a string or integer column, including null, to their salt counts.

    Frequencies are estimated from a sample, unless ``df`` has one row per key with its count in
    the column ``counted_as``. The estimate only affects partitioning, never the join result.
    """
    if counted_as:
        counts, rows_per_salt = (
            df.select(key, F.col(counted_as).alias("count")),
            ROWS_PER_SALT,
        )
    else:
        sample = df.select(key).sample(
            min(1.0, SAMPLES_PER_SALT / ROWS_PER_SALT), seed=0
        )
        counts, rows_per_salt = sample.groupBy(key).count(), SAMPLES_PER_SALT
    hot_key_counts = (
        counts.where(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    max_salts = get_shuffle_partitions(df.sparkSession) * 4
    return {
        value: min(max_salts, math.ceil(count / rows_per_salt))
        for value, count in hot_key_counts
    }


def join_with_salting(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str] = ("row_key",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a many-to-one join of ``children`` to ``parents``, salting hot keys to reduce skew.

    ``how`` is ``inner`` or any left join. Child rows of a hot key are salted by a hash of their
    ``spread_by`` columns, which is deterministic across task retries, and the parent is replicated
    for each salt. Detecting hot keys takes an extra scan of ``children`` unless ``hot`` is given.
    """
    hot = detect_hot_keys(children, key) if hot is None else hot
    if not hot:
        return children.join(parents, key, how)
    salt_col, count_col = (
        _get_unique_column_name(name, children, parents) for name in ("_salt", "_salts")
    )
    schema = {key: dict(children.dtypes)[key], count_col: "bigint"}
    salt_counts = F.broadcast(
        create_literal_df(children.sparkSession, schema, hot.items())
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(salt_counts, key, "left").selectExpr(
            f"* EXCEPT ({count_col})", f"{salt_expr} AS {salt_col}"
        )

    # Null keys never match a parent, so those rows can go to any partition.
    hash_expr = f"xxhash64({', '.join(spread_by)})"
    salted_children = add_salt(
        children,
        f"IF({key} IS NULL, {hash_expr}, pmod({hash_expr}, coalesce({count_col}, 1L)))",
    )
    replicated_parents = add_salt(
        parents, f"explode(sequence(0L, coalesce({count_col}, 1L) - 1))"
    )
    return salted_children.join(replicated_parents, [key, salt_col], how).drop(salt_col)


def _get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

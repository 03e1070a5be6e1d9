"""Building blocks for Column expressions."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace the columns that ``derive_columns`` builds from an expensive expression.

    The expression is wrapped in ``explode`` so predicate pushdown cannot duplicate it.
    """
    temp_col = temp_column_name()
    computed_df = df.withColumn(temp_col, F.explode(F.array(expr)))
    return computed_df.withColumns(dict(derive_columns(F.col(temp_col)))).drop(temp_col)


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Extract the named struct fields into top-level columns using ``with_derived_columns``."""
    return with_derived_columns(
        df, struct, lambda value: {name: value[name] for name in names}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Appending to an array copies it, so this makes log n passes with a doubling stride instead.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, apply_step)

    return let(values, scan)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)

"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.rows import union_by_name
from wakeline.operators.timeline import Timeline, running_max, running_sum


def compute_exact_percentiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return a column per percentile for each group: the value at rank ``ceil(n * percent / 100)``.

    ``counts`` must be materialized and have one row per group and non-null value, with its
    ``count``. Spark's built-in exact percentile would hold a whole group in one task's memory.
    """
    # Include each group's total as an extra row with a null value, so that it sorts first.
    totals = counts.groupBy(*group_cols).agg(F.sum("count").alias("_total"))
    timeline = Timeline.of(
        union_by_name([counts, totals]), group_cols, [value_col], size=counts.count()
    )
    cumulative_counts = timeline.measure(
        place=running_sum("count"), total=running_max("_total")
    ).rows
    return cumulative_counts.groupBy(*group_cols).agg(
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE place * 100 >= total * {percent}) AS {name}"
            )
            for name, percent in percentiles.items()
        )
    )

"""Exact-size random sampling that does not depend on row order or partitioning."""

from pyspark.sql import DataFrame

from wakeline.functions.sql import text
from wakeline.operators.timeline import Timeline, running_sum

# Up to this sample size, each task computes a local top-k and a single task merges the results.
MAX_TOP_K = 10_000


def sample_keys(keys: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` of the distinct ``row_key`` values (all, if fewer), numbered by ``draw_no``.

    Keys are ranked by the MD5 digest of ``<seed>:<key>``, so any engine can reproduce the
    sample, and a larger sample contains every smaller one.
    """
    if sample_size < 0:
        raise ValueError("the sample size cannot be negative")
    hashed_df = keys.selectExpr("row_key", f"md5({text(f'{seed}:')} || row_key) AS lot")
    if sample_size <= MAX_TOP_K:
        top_k_df = hashed_df.orderBy("lot", "row_key").limit(sample_size)
        return (
            top_k_df.selectExpr(
                "sort_array(collect_list(struct(lot, row_key))) AS drawn"
            )
            .selectExpr("posexplode(drawn.row_key) AS (place, row_key)")
            .selectExpr("row_key", "place + 1 AS draw_no")
        )
    ranked_df = (
        Timeline.of(hashed_df, [], ["lot", "row_key"])
        .measure(place=running_sum("1"))
        .rows
    )
    return ranked_df.where(f"place <= {sample_size}").selectExpr(
        "row_key", "CAST(place AS INT) AS draw_no"
    )

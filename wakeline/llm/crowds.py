"""Split oversized LSH band buckets by prefix filtering on each document's rarest shingles.

Unrelated texts that share a long passage collide in the same band buckets. With shingles sorted by
ascending frequency, two sets with at least k in common must share one before the last k - 1 of
each (Chaudhuri, Ganti and Kaushik, 2006). The shared passage falls in that frequent suffix, so
unrelated texts are no longer candidate pairs, while every similar pair is retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.sketches import Sketcher
from wakeline.llm.tasks import map_texts
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.session import materialize


def bucket_by_rare_shingles(docs_df: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Map ``(doc_id, text)`` rows to ``(doc_id, bucket)`` so every similar pair shares a bucket.

    A text gets no bucket if it is null, has no words or has too many shingles that occur nowhere
    else in the input. Rows with the same id get the union of their buckets. Ties in shingle
    frequency are broken by hash.
    """
    hashes = map_texts(F.col("text"), sketcher.hashed_sets, "array<bigint>").alias(
        "hashes"
    )
    shingle_sets_df = materialize(
        docs_df.select("doc_id", F.xxhash64("text").alias("variant"), hashes)
    )
    min_overlap_expr = f"({sketcher.percent}L * size(hashes) + 99) div 100 AS overlap"
    shingles_df = shingle_sets_df.selectExpr(
        "doc_id", "variant", min_overlap_expr, "hashes"
    ).selectExpr("* EXCEPT (hashes)", "explode(hashes) AS bucket")
    counts_df = materialize(shingles_df.groupBy("bucket").count().where("count > 1"))
    hot_keys = detect_hot_keys(counts_df, "bucket", counted_as="count")
    return (
        join_with_salting(
            shingles_df, counts_df, "bucket", "inner", ["doc_id"], hot_keys
        )
        .groupBy("doc_id", "variant", "overlap")
        .agg(F.sort_array(F.collect_set(F.struct("count", "bucket"))).alias("shared"))
        .where("size(shared) >= overlap")
        .selectExpr(
            "doc_id",
            "slice(shared.bucket, 1, int(size(shared) - overlap) + 1) AS rarest",
        )
        .select("doc_id", F.explode("rarest").alias("bucket"))
    )

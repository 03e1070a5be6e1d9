"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact set verification.

Candidate pairs are never materialized, regardless of cluster size:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents in hot LSH buckets are rebucketed by their rarest shingles (see ``crowds``).
3. Each document that shares a bucket takes the best-connected document in its buckets as its
   ``centre``. Those with the same centre form a cluster (``party``), split into bounded *blocks*.
4. A large cluster is compared with its centre first. The matches (``core``) form a separate
   cluster and do not need to be compared with each other.
5. Each document is compared with the blocks of every cluster it shares a bucket with. The
   comparisons between two blocks form a *tile*, for which a task returns only a spanning forest.

The cost is therefore linear for near duplicates of one original, and for documents that only share
a passage. It is quadratic only for documents that share rare shingles but match no common centre.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.sql import quoted, struct_type
from wakeline.llm.columns import with_struct_fields
from wakeline.llm.crowds import bucket_by_rare_shingles
from wakeline.llm.sketches import SKETCH_FIELDS, Sketcher
from wakeline.llm.tasks import map_texts
from wakeline.llm.tiles import compare_tiles
from wakeline.operators.components import find_connected_components
from wakeline.operators.joins import HotKeys, detect_hot_keys, join_with_salting
from wakeline.session import materialize

BLOCK_SHINGLES = 250_000
HOT_BUCKET_SIZE = 1000

# Fixed cost added to each document's shingle count, to limit the number of documents per block.
_DOCUMENT_OVERHEAD = 100
_CHUNK_BYTES = 2 << 20


def find_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    block_shingles: int = BLOCK_SHINGLES,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row ``(doc_id, text)``.

    Texts are compared as sets of shingles after ASCII lowercasing; a text shorter than a shingle
    counts as one shingle. The sketcher's similarity threshold is inclusive. A component's id is
    its smallest document id, and that document is ``kept``.

    A text that is null or has no words has an empty set and no matches. Texts are never truncated.
    Rows that share an id are one document, which can match on any of its texts. A row with a null
    id has no matches and no component, and is kept. Other columns are ignored.

    ``block_shingles`` and ``crowd_size`` (the hot bucket threshold) only affect partitioning.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketch = map_texts(
        F.col("text"), sketcher.sketch, struct_type(SKETCH_FIELDS), _CHUNK_BYTES
    )
    sketches = materialize(
        with_struct_fields(docs, sketch, *SKETCH_FIELDS).drop("text")
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    representative_ids = materialize(
        valid_sketches.groupBy("set_digest").agg(F.min("doc_id").alias("doc_id"))
    )
    exact_edges = join_with_salting(
        valid_sketches.selectExpr("set_digest", "doc_id AS a"),
        representative_ids.selectExpr("set_digest", "doc_id AS b"),
        "set_digest",
        "inner",
        ["a"],
    )
    representatives = valid_sketches.join(
        representative_ids, ["doc_id", "set_digest"], "left_semi"
    )
    doc_buckets = _assign_buckets(docs, representatives, sketcher, crowd_size)
    similarity_edges = _find_similarity_edges(
        docs, representatives, doc_buckets, sketcher, block_shingles
    )
    roots = find_connected_components(
        exact_edges.select("a", "b").unionByName(similarity_edges)
    )
    return sketches.join(roots, sketches["doc_id"] == roots["node"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows are also deduplicated on id and text. Only rows with a duplicate or null id go through
    that step, and they are salted by text.
    """
    dropped_ids = (
        find_near_duplicates(docs, sketcher).where("NOT kept").select("doc_id")
    )
    duplicate_ids = materialize(docs.groupBy("doc_id").count().where("count > 1"))
    hot_keys = detect_hot_keys(duplicate_ids, "doc_id", counted_as="count")

    def filter_by_id(ids: DataFrame, how: str, df: DataFrame = docs) -> DataFrame:
        joined = join_with_salting(
            df, ids.select("doc_id"), "doc_id", how, ["text"], hot_keys
        )
        return joined.select(*map(quoted, docs.columns))

    if duplicate_ids.isEmpty():
        return filter_by_id(dropped_ids, "left_anti")
    unique_id_docs = filter_by_id(
        dropped_ids.union(duplicate_ids.select("doc_id")), "left_anti"
    )
    docs_to_dedupe = filter_by_id(duplicate_ids, "left_semi").union(
        docs.where("doc_id IS NULL")
    )
    deduplicated = filter_by_id(
        dropped_ids, "left_anti", docs_to_dedupe.dropDuplicates(["doc_id", "text"])
    )
    return unique_id_docs.where("doc_id IS NOT NULL").union(deduplicated)


def _find_similarity_edges(
    docs: DataFrame,
    sketches: DataFrame,
    doc_buckets: DataFrame,
    sketcher: Sketcher,
    block_shingles: int,
) -> DataFrame:
    """Return enough edges ``(a, b)`` to preserve the similarity graph's connected components."""
    hot_buckets = detect_hot_keys(doc_buckets, "bucket")
    with_centres = _assign_centres(doc_buckets, hot_buckets).join(
        sketches.drop("set_digest"), "doc_id"
    )
    candidates = materialize(with_centres.join(docs, "doc_id"))
    load = F.sum(F.col("n_shingles") + _DOCUMENT_OVERHEAD).alias("load")
    members = candidates.groupBy("doc_id", "centre").agg(load)

    def find_edges(doc_tiles: DataFrame) -> DataFrame:
        return compare_tiles(doc_tiles.join(candidates, "doc_id"), sketcher)

    clusters = _assign_blocks(
        members.selectExpr("*", "centre AS party"), block_shingles
    )
    large_clusters = clusters.where("blocks > 1")
    if large_clusters.isEmpty():
        return find_edges(
            _assign_tiles(
                doc_buckets, clusters.selectExpr("*", "false AS core"), hot_buckets
            )
        )

    core_edges = materialize(find_edges(_assign_centre_tiles(large_clusters)))
    core_members = core_edges.selectExpr(
        "explode(array(a, b)) AS doc_id", "a AS centre", "true AS core"
    )
    split_clusters = members.join(
        core_members.distinct(), ["doc_id", "centre"], "left"
    ).selectExpr(
        "doc_id",
        "load",
        "core IS NOT NULL AS core",
        "concat_ws(':', centre, core) AS party",
    )
    doc_tiles = _assign_tiles(
        doc_buckets, _assign_blocks(split_clusters, block_shingles), hot_buckets
    )
    return core_edges.unionByName(find_edges(doc_tiles))


def _assign_buckets(
    docs: DataFrame, sketches: DataFrame, sketcher: Sketcher, crowd_size: int
) -> DataFrame:
    """Return ``(bucket, doc_id, size)``; similar documents with a matching band share a bucket."""
    band_buckets = _drop_singleton_buckets(
        sketches.select("doc_id", F.explode("bands").alias("bucket"))
    )
    is_hot = F.col("size") > crowd_size
    if band_buckets.where(is_hot).isEmpty():
        return band_buckets
    ids = materialize(band_buckets.where(is_hot).select("doc_id").distinct())
    rebucketed = materialize(
        bucket_by_rare_shingles(docs.join(ids, "doc_id", "left_semi"), sketcher)
    )
    return band_buckets.where(~is_hot).unionByName(_drop_singleton_buckets(rebucketed))


def _drop_singleton_buckets(doc_buckets: DataFrame) -> DataFrame:
    """Drop buckets with only one row and add the bucket ``size`` to the remaining rows."""
    sizes = materialize(
        doc_buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    hot_buckets = detect_hot_keys(sizes, "bucket", counted_as="size")
    return materialize(
        join_with_salting(
            doc_buckets, sizes, "bucket", "inner", ["doc_id"], hot_buckets
        )
    )


def _assign_centres(doc_buckets: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Pick each document's ``centre``: the member of its buckets with the largest total bucket size."""
    weights = doc_buckets.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    leaders = (
        doc_buckets.join(weights, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", "doc_id")).alias("leader"))
    )
    with_leaders = join_with_salting(
        doc_buckets, leaders, "bucket", "inner", ["doc_id"], hot_buckets
    )
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("centre"))


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add the number of ``blocks`` in each cluster and hash each member to a ``block``."""
    block_counts = members.groupBy("party").agg(
        F.ceil(F.sum("load") / block_shingles).alias("blocks")
    )
    joined = join_with_salting(members, block_counts, "party", "inner", ["doc_id"])
    return materialize(
        joined.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    )


def _assign_centre_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with a cluster's centre on the left and one of its blocks on the right."""
    tile_expr = "concat_ws('/', centre, block) AS tile"
    centres = members.selectExpr(tile_expr, "centre AS doc_id").distinct()
    non_centres = members.where("doc_id <> centre").selectExpr(tile_expr, "doc_id")
    return centres.selectExpr("*", "true AS on_left", "false AS on_right").unionByName(
        non_centres.selectExpr("*", "false AS on_left", "true AS on_right")
    )


def _assign_tiles(
    doc_buckets: DataFrame, members: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Return each member's tiles and its side in each (both when a block is paired with itself)."""
    bucket_members = doc_buckets.select("bucket", "doc_id").join(members, "doc_id")
    bucket_clusters = bucket_members.selectExpr(
        "bucket", "party AS host", "blocks AS host_blocks"
    ).distinct()
    comparisons = join_with_salting(
        bucket_members, bucket_clusters, "bucket", "inner", ["doc_id"], hot_buckets
    )
    pending_comparisons = (
        comparisons.where("NOT (core AND party = host)").drop("bucket").distinct()
    )
    return pending_comparisons.selectExpr(
        "doc_id",
        "concat_ws('/', party, block) AS own",
        "explode(transform(sequence(0, host_blocks - 1), n -> concat_ws('/', host, n))) AS other",
    ).selectExpr(
        "concat_ws(' ', least(own, other), greatest(own, other)) AS tile",
        "doc_id",
        "own <= other AS on_left",
        "own >= other AS on_right",
    )

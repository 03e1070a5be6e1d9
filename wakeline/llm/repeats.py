"""Exact substring deduplication with suffix arrays.

The goal is that of Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
A single suffix array would be several times the size of the corpus. Instead, fixed-length byte
*windows* are sharded by anchor, so identical windows always land in the same shard:

1. Segments whose anchor is unique in the corpus cannot have duplicates and are skipped.
2. Each shard sorts the suffixes of its segments (``suffix_array``). Identical windows become
   adjacent, and the earliest in each run is the *first occurrence*.
3. Candidate windows that are not first occurrences are removed from their documents.

Since shards report only first occurrences, some later duplicates can be dropped early: those of a
whole text or segment, and those of a window whose anchor is too frequent for one shard.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm import anchors
from wakeline.llm.arrays import sizes_to_offsets, concat_ranges, find_true_runs
from wakeline.llm.columns import let, with_struct_fields
from wakeline.llm.suffix_array import SuffixSorter, mark_prefix_changes
from wakeline.llm.tasks import (
    iter_text_chunks,
    ship_library,
    to_struct_array,
    to_utf8_bytes,
)
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.session import materialize

SHARD_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# ``variant`` distinguishes different texts with the same id, and is odd if the input id was null.
_DOCUMENT_KEY = ["doc_id", "variant"]
_WINDOWS_SCHEMA = "doc_id bigint, variant bigint, start int, windows int"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte window that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Windows are matched
    against the original input, may overlap and never span documents. Each input row yields one row
    ``(doc_id, n_bytes, removed, kept)``: the maximal removed spans as ``(start, end)`` UTF-8 byte
    offsets, and the remaining bytes, which may begin or end mid-character.

    A null text is treated as empty, and texts are never truncated. Duplicate rows count as one
    document and share its result. Null ids sort first, and different texts with the same id are
    ordered by hash. Other columns are ignored.
    """
    if not anchors.MIN_WINDOW_BYTES <= length <= anchors.MAX_WINDOW_BYTES:
        raise ValueError(
            f"length must be {anchors.MIN_WINDOW_BYTES} to {anchors.MAX_WINDOW_BYTES}"
        )
    spark = docs.sparkSession
    ship_library(spark)
    texts = _with_document_keys(docs)
    with _eager_shuffle_cleanup(spark):
        candidates = materialize(_find_candidate_segments(texts, length))

    segments = _extract_segment_bytes(texts, candidates, length, shard_bytes)
    total_bytes = candidates.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )

    def find_first_occurrences(shard: pa.Table) -> pa.Table:
        return _find_first_occurrence_runs(shard, length)

    first_occurrences = (
        segments.withColumn("anchor", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
        .groupBy("anchor")
        .applyInArrow(find_first_occurrences, _WINDOWS_SCHEMA)
    )
    runs = candidates.selectExpr(
        *_DOCUMENT_KEY, "start", "windows", "false AS original"
    ).unionByName(first_occurrences.selectExpr("*", "true AS original"))
    doc_runs = runs.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(
            F.array("start", "windows", F.col("original").cast("int"))
        ).alias("claims")
    )

    @F.arrow_udf(
        "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
    )
    def remove_spans(data: pa.Array, window_runs: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(data, window_runs, length)

    # Most texts have no candidates; pass null to the UDF so that their bytes stay in the JVM.
    window_runs, data = F.col("claims"), F.col("data")
    result = remove_spans(F.when(window_runs.isNotNull(), data), window_runs)
    deduped = with_struct_fields(
        texts.join(doc_runs, _DOCUMENT_KEY, "left"), result, "removed", "kept"
    )
    return deduped.select(
        F.when(F.col("variant") % 2 == 0, F.col("doc_id")).alias("doc_id"),
        F.length(data).cast("bigint").alias("n_bytes"),
        "removed",
        F.coalesce("kept", data).alias("kept"),
    )


def _with_document_keys(docs: DataFrame) -> DataFrame:
    """Return the texts as binary ``data`` with non-null keys, so all joins share one shuffle."""
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("bigint")
    variant = doc_id.isNull().cast("bigint")
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        variant += F.shiftleft(F.xxhash64(data), 1)
    keys = [
        F.coalesce(doc_id, F.lit(-(2**63))).alias("doc_id"),
        variant.alias("variant"),
    ]
    return docs.select(*keys, data.alias("data"))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action in the block finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, without their bytes."""
    # The ``lot`` salt depends on batch contents, so sort to give a retried task the same batches.
    segments = texts.sortWithinPartitions(*_DOCUMENT_KEY).mapInArrow(
        partial(_list_segments, length=length),
        f"{_WINDOWS_SCHEMA}, anchor bigint, lot int, known_to_repeat boolean",
    )
    has_duplicate_anchor = F.count("*").over(Window.partitionBy("anchor", "lot")) > 1
    flagged = segments.withColumn(
        "suspect", F.col("known_to_repeat") | has_duplicate_anchor
    )
    return flagged.where("suspect").select(*_DOCUMENT_KEY, "start", "windows", "anchor")


def _list_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments, salted with ``lot`` so that a hot anchor cannot overload a task.

    In each batch, only the first segment per anchor gets salt 0 and is matched against other
    batches. The rest are already known to repeat and are spread across partitions.
    """
    for batch in batches:
        parts, row_offset = [], 0
        for chunk in iter_text_chunks(batch["data"]):
            part = pd.DataFrame(
                anchors.split_into_segments(to_utf8_bytes(chunk), length)
            )
            parts.append(part.assign(text=part["text"] + row_offset))
            row_offset += len(chunk)
        segments = pd.concat(parts, ignore_index=True)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(segments["text"].to_numpy())
                    for name in _DOCUMENT_KEY
                },
                **{name: segments[name] for name in ("start", "windows", "anchor")},
                "lot": np.where(
                    segments["anchor"].duplicated(), segments.index, 0
                ).astype(np.int32),
                "known_to_repeat": segments["periodic"]
                | segments["anchor"].duplicated(keep=False),
            }
        )


def _extract_segment_bytes(
    texts: DataFrame, candidates: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the candidates' bytes as ``(doc_id, variant, start, anchor, data)``, limiting skew.

    If an anchor would overflow a shard, each of its distinct windows becomes a separate segment.
    """
    first_texts = _keep_first_occurrence(
        texts, F.sha2("data", 256).alias("digest"), _DOCUMENT_KEY
    ).drop("digest")
    skewed_anchors = materialize(
        candidates.groupBy("anchor")
        .agg(
            F.sum(F.col("windows") + length).alias("size"),
            F.count("*").alias("segments"),
        )
        .where(F.col("size") > shard_bytes)
    )

    def extract_bytes(segments: DataFrame) -> DataFrame:
        doc_segments = segments.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "windows", "anchor")).alias("wanted")
        )
        doc_segments = doc_segments.join(first_texts, _DOCUMENT_KEY)

        def slice_segment(data: Column, seg: Column) -> Column:
            content = F.substring(data, seg["start"] + 1, seg["windows"] + length - 1)
            return F.struct(
                *(seg[c].alias(c) for c in ("start", "anchor")), content.alias("data")
            )

        slices = let(
            F.col("data"),
            lambda data: F.transform("wanted", lambda s: slice_segment(data, s)),
        )
        return texts.join(doc_segments, _DOCUMENT_KEY).select(
            *_DOCUMENT_KEY, F.inline(slices)
        )

    if skewed_anchors.isEmpty():
        return extract_bytes(candidates)
    hot_keys = detect_hot_keys(skewed_anchors, "anchor", counted_as="segments")
    regular_segments, skewed_segments = (
        extract_bytes(
            join_with_salting(
                candidates,
                skewed_anchors,
                "anchor",
                how,
                [*_DOCUMENT_KEY, "start"],
                hot_keys,
            )
        )
        for how in ("left_anti", "left_semi")
    )
    order_by = [*_DOCUMENT_KEY, "start"]
    exploded = _keep_first_occurrence(
        skewed_segments, F.col("data"), order_by
    ).withColumn("shift", F.explode(F.sequence(F.lit(0), F.length("data") - length)))
    windows = exploded.selectExpr(
        *_DOCUMENT_KEY,
        "start + shift AS start",
        f"substring(data, shift + 1, {length}) AS data",
    )
    distinct_windows = _keep_first_occurrence(
        windows, F.col("data"), order_by
    ).withColumn("anchor", F.xxhash64("data"))
    return regular_segments.unionByName(distinct_windows)


def _keep_first_occurrence(
    df: DataFrame, dedup_key: Column, order_by: list[str]
) -> DataFrame:
    first_rows = df.groupBy(dedup_key).agg(F.min(F.struct(*order_by)).alias("first"))
    return first_rows.select("*", "first.*").drop("first")


def _find_first_occurrence_runs(shard: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows in a shard's segments that have no earlier duplicate."""
    shard = shard.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    content_ids = shard["data"].combine_chunks().dictionary_encode().indices.to_numpy()
    shard = shard.take(np.unique(content_ids, return_index=True)[1])
    segments = shard["data"].to_pylist()
    text = b"".join(segments)
    sizes = np.array([len(segment) for segment in segments])
    offsets = sizes_to_offsets(sizes)
    starts = concat_ranges(offsets[:-1], sizes - length + 1)
    suffixes = np.concatenate(list(SuffixSorter(text, depth=length).buckets(starts)))

    is_new_prefix = mark_prefix_changes(text, suffixes, length)
    is_first_occurrence = np.zeros(len(text), bool)
    is_first_occurrence[
        np.minimum.reduceat(suffixes, np.flatnonzero(is_new_prefix))
    ] = True

    run_starts, run_ends = find_true_runs(is_first_occurrence)
    segment_idx = np.searchsorted(offsets, run_starts, side="right") - 1
    return pa.table(
        {
            **{name: shard[name].take(segment_idx) for name in _DOCUMENT_KEY},
            "start": (
                shard["start"].to_numpy()[segment_idx]
                + run_starts
                - offsets[segment_idx]
            ).astype("i4"),
            "windows": (run_ends - run_starts).astype("i4"),
        }
    )


def _remove_duplicate_spans(
    texts: pa.Array, window_runs: pa.Array, length: int
) -> pa.StructArray:
    """Remove each text's candidate windows, except those that are first occurrences.

    Each window run is ``[start, window count, is first occurrence]``. A null text stays null.
    """
    flat_runs = window_runs.flatten().flatten().to_numpy().reshape(-1, 3)
    runs_per_text = np.split(
        flat_runs,
        sizes_to_offsets(window_runs.value_lengths().fill_null(0).to_numpy())[1:-1],
    )
    removed_spans, kept_bytes = [], []
    for data, runs in zip(texts.to_pylist(), runs_per_text, strict=True):
        if data is None:
            removed_spans.append([])
            kept_bytes.append(None)
            continue
        is_duplicate = np.zeros(len(data), bool)
        for is_first_occurrence in (False, True):
            starts, window_counts, _ = runs[runs[:, 2] == is_first_occurrence].T
            is_duplicate[concat_ranges(starts, window_counts)] = not is_first_occurrence
        starts, ends = find_true_runs(is_duplicate)
        is_duplicate[concat_ranges(ends, np.full(len(ends), length - 1))] = True
        removed_spans.append(list(zip(*find_true_runs(is_duplicate), strict=True)))
        kept_bytes.append(np.frombuffer(data, np.uint8)[~is_duplicate].tobytes())
    return to_struct_array(
        removed=pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
        kept=pa.array(kept_bytes, pa.binary()),
    )

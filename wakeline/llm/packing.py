"""Pack document chunks into as few training sequences as possible, without splitting them further.

The packing plan is computed from the length histogram alone. Slots and chunks are both numbered in
order of length, and chunk n is assigned to slot n.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import sizes_to_offsets
from wakeline.llm.columns import temp_column_name, with_struct_fields
from wakeline.llm.packing_plan import Pattern, plan_sequences
from wakeline.llm.tasks import ship_library, to_struct_array
from wakeline.session import materialize, get_shuffle_partitions

_CHUNK_KEY = ("doc_id", "piece")
_BUCKETS_PER_PARTITION = 4


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows ``(doc_id, piece, length)``.

    A sequence's chunks are contiguous from offset 0 and total at most ``capacity`` tokens. Chunks
    of equal length are assigned slots in an order determined by their ids. Every row gets its own
    slot, including duplicates and rows with a null id; empty input gives empty output. A length
    that is null or outside 1 to ``capacity`` raises ``ValueError``; ``tokenize_and_chunk`` never
    produces one. Existing output columns are overwritten; other columns are preserved.
    """
    spark = chunks.sparkSession
    ship_library(spark)
    chunks = materialize(chunks)
    length = F.col("length").cast("int")
    histogram = _compute_histogram(
        chunks, F.when(length.between(1, capacity), length), capacity + 1
    )
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # Salt frequent lengths into buckets whose rows are numbered independently, to avoid skew.
    bucket_size = math.ceil(
        (histogram.sum() + 1) / (_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
    )
    n_buckets = -(-histogram // bucket_size)
    bucket = _lookup(sizes_to_offsets(n_buckets), length) + F.pmod(
        F.xxhash64(*_CHUNK_KEY), _lookup(n_buckets, length)
    )
    bucket_offsets = sizes_to_offsets(
        _compute_histogram(chunks, bucket, n_buckets.sum())
    )
    broadcast_plan = spark.sparkContext.broadcast(
        (bucket_offsets, Slots.of(plan_sequences(histogram)))
    )

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def get_slot(bucket_ids: pa.Array, ranks: pa.Array) -> pa.Array:
        offsets, slots = broadcast_plan.value
        return slots.at(offsets[bucket_ids.to_numpy()] + ranks.to_numpy() - 1)

    bucket_col = temp_column_name()
    rank_col = temp_column_name()
    ranked = chunks.withColumn(bucket_col, bucket).withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(bucket_col).orderBy(*_CHUNK_KEY)),
    )
    return with_struct_fields(
        ranked, get_slot(bucket_col, rank_col), "sequence_id", "offset"
    ).drop(bucket_col, rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class Slots:
    """A plan's slots, sorted by length and run-length encoded with one run per (pattern, length).

    Row i of ``runs`` is ``(length, slots per sequence, first sequence, first offset)`` and covers
    the slots starting at ``bounds[i]``.
    """

    runs: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Pattern]) -> "Slots":
        runs, sequence_id = [], 0
        for pattern, repeats in plan.items():
            offset = 0
            for length, count in Counter(pattern).items():
                runs.append((length, count, sequence_id, offset, count * repeats))
                offset += length * count
            sequence_id += repeats
        table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        return cls(table[:, :4], sizes_to_offsets(table[:, 4]))

    def at(self, slot_indices: np.ndarray) -> pa.StructArray:
        run = np.searchsorted(self.bounds, slot_indices, side="right") - 1
        length, count, sequence_id, offset = self.runs[run].T
        repeat, position = np.divmod(slot_indices - self.bounds[run], count)
        return to_struct_array(
            sequence_id=sequence_id + repeat, offset=offset + position * length
        )


def _compute_histogram(df: DataFrame, column: Column, size: int) -> np.ndarray:
    """Count rows per value of ``column``, which must be below ``size``; null is treated as 0."""
    counts = np.zeros(size, np.int64)
    for value, count in df.groupBy(F.coalesce(column, F.lit(0))).count().collect():
        counts[value] = count
    return counts


def _lookup(table: np.ndarray, index: Column) -> Column:
    return F.from_json(F.lit(str(table.tolist())), "array<bigint>")[index]

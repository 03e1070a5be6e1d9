"""Copy-on-write tables with one row per key, readable with a plain scan.

Tables are bucketed by the hash of their first key column, with one part per bucket. Changes are
merged into the affected buckets before commit. The bucket count doubles as the table grows, so an
upsert rewrites at most one bucket per key, regardless of the length of the table's history.

An initial load, or an upsert comparable in size to the table, is stored as written. The next
smaller upsert buckets the table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.functions.sql import text
from wakeline.operators.joins import join_null_safe
from wakeline.sources.store import Part, Snapshot, Transaction

BUCKET_BYTES = 64 << 20
# Capped because every commit lists all parts. Beyond this, buckets grow and span multiple files.
MAX_BUCKETS = 1 << 14
MAX_PARTS = 16
# An upsert of at least this fraction of the table's size in bytes is treated as a bulk load.
BULK_WRITE_RATIO = 0.5


@dataclass(frozen=True)
class KeyedTables:
    """Read and upsert tables that share the same key columns and merge logic.

    ``combine`` reduces rows to one per key and preserves their columns. It must be associative:
    combining its output with more rows must equal combining all rows at once. Combined rows that
    match the ``removed`` predicate are tombstones. Rows of tables updated together are unioned.

    If incoming rows always take precedence over existing ones, ``overlay(existing, updates, keys)``
    can replace ``combine`` and needs only one pass over the existing rows.
    """

    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    removed: str = "false"
    overlay: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] | None = None

    def read(
        self, snapshot: Snapshot, *names: str, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows of one table, or the union of several.

        With ``near``, prune the scan to buckets that may contain its first key column's values.
        """
        parts = [part for name in names for part in snapshot.parts[name]]
        parts = parts if near is None else self._touched(parts, near)
        return snapshot.scan(snapshot.columns(*names), parts).where(
            f"NOT ({self.removed})"
        )

    def lookup(self, snapshot: Snapshot, name: str, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching ``keys_df``, the distinct values of the first key column."""
        return self.read(snapshot, name, near=keys_df).join(
            keys_df, self.keys[0], "left_semi"
        )

    def add(self, txn: Transaction, name: str, updates_df: DataFrame) -> DataFrame:
        """Upsert rows that are already unique by key, and return them read back from storage."""
        columns = txn.columns(name)
        part = txn.write(updates_df.select(*columns))
        self.add_parts(txn, {name: part}, combined=True)
        return txn.scan(columns, [part])

    def add_parts(
        self, txn: Transaction, parts: Mapping[str, Part], combined: bool
    ) -> None:
        """Merge a written part into each table. Set ``combined`` only if its keys are unique."""
        bucket_counts, parts_to_rewrite = {}, []
        for name, part in parts.items():
            existing_parts = list(txn.parts[name])
            txn.append(name, part)
            if combined and not existing_parts:
                continue
            target_buckets = min(
                MAX_BUCKETS,
                1 << (_size([*existing_parts, part]) // BUCKET_BYTES).bit_length(),
            )
            if (
                combined
                and target_buckets > 1
                and self._is_bulk(txn, name, part, existing_parts)
            ):
                txn.replace(
                    name, [self._remainder(txn, name, part, existing_parts), part]
                )
                continue
            bucket_counts[name] = max(
                [target_buckets, *map(_get_bucket_count, existing_parts)]
            )
            affected_parts = existing_parts
            if all(_get_bucket_count(p) == bucket_counts[name] for p in existing_parts):
                affected_parts = self._touched(
                    existing_parts, txn.scan(txn.columns(name), [part])
                )
            affected_paths = {p.path for p in affected_parts}
            txn.replace(
                name, [p for p in existing_parts if p.path not in affected_paths]
            )
            parts_to_rewrite += affected_parts
        if bucket_counts:
            columns = txn.columns(*bucket_counts)
            updates_df = txn.scan(columns, [parts[name] for name in bucket_counts])
            merged_df = self._fold(
                txn.scan(columns, parts_to_rewrite), updates_df, combined
            )
            self._write(txn, merged_df.where(f"NOT ({self.removed})"), bucket_counts)

    def _is_bulk(
        self, txn: Transaction, name: str, part: Part, existing_parts: Sequence[Part]
    ) -> bool:
        """Return whether the part has no tombstones and is too large to be worth rewriting."""
        if not self.overlay or part.size < BULK_WRITE_RATIO * _size(existing_parts):
            return False
        return not txn.scan(txn.columns(name), [part]).where(self.removed).count()

    def _remainder(
        self, txn: Transaction, name: str, part: Part, existing_parts: Sequence[Part]
    ) -> Part:
        """Write the existing rows that the new part does not replace."""
        columns = txn.columns(name)
        existing_df = txn.scan(columns, existing_parts).selectExpr(
            "*", "true AS _was_stored"
        )
        updates_df = txn.scan(columns, [part]).selectExpr("*", "false AS _was_stored")
        retained_df = self.overlay(existing_df, updates_df, self.keys).where(
            f"_was_stored AND NOT ({self.removed})"
        )
        return txn.write(retained_df.drop("_was_stored"))

    def _fold(
        self, existing_df: DataFrame, updates_df: DataFrame, combined: bool
    ) -> DataFrame:
        """Merge updates, combining only rows with updated keys. Spark broadcasts small key sets."""
        if self.overlay:
            return self.overlay(
                existing_df,
                updates_df if combined else self.combine(updates_df),
                self.keys,
            )
        keys_df = (
            updates_df.select(*self.keys)
            if combined
            else updates_df.select(*self.keys).distinct()
        )
        matched_df, unmatched_df = (
            join_null_safe(existing_df, keys_df, self.keys, how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self.combine(matched_df.unionByName(updates_df))
        )

    def _write(
        self, txn: Transaction, df: DataFrame, bucket_counts: Mapping[str, int]
    ) -> None:
        exprs = {
            name: f"{text(name)} || '.' || {self._bucket(n)}"
            for name, n in bucket_counts.items()
        }
        cases = " ".join(
            f"WHEN {text(name)} THEN {expr}" for name, expr in exprs.items()
        )
        partition_expr = (
            f"CASE src_table {cases} END"
            if len(exprs) > 1
            else next(iter(exprs.values()))
        )
        for partition, part in txn.write_routed(
            df, partition_expr, max(bucket_counts.values()) > 1
        ).items():
            name, _, bucket = partition.rpartition(".")
            txn.parts[name].append(
                part.noting(bucket=int(bucket), buckets=bucket_counts[name])
            )

    def _bucket(self, num_buckets: int) -> str:
        return (
            f"pmod(xxhash64({self.keys[0]}), {num_buckets})" if num_buckets > 1 else "0"
        )

    def _touched(self, parts: Sequence[Part], df: DataFrame) -> list[Part]:
        bucket_counts = set(map(_get_bucket_count, parts))
        if bucket_counts <= {1}:
            return list(parts)
        bucket_ids = (
            df.selectExpr(self._bucket(max(bucket_counts))).distinct().collect()
        )
        affected_buckets = {
            (n, bucket % n) for n in bucket_counts for (bucket,) in bucket_ids
        }
        return [
            p
            for p in parts
            if (_get_bucket_count(p), p.notes.get("bucket", 0)) in affected_buckets
        ]


def append_rows(txn: Transaction, name: str, df: DataFrame) -> DataFrame:
    """Append rows to an unkeyed table, creating it if needed; return them read back from storage."""
    columns = dict(df.dtypes)
    txn.declare(name, columns)
    part = txn.write(df)
    append_part(txn, name, part)
    return txn.scan(columns, [part])


def append_part(txn: Transaction, name: str, part: Part) -> None:
    """Append a part to an unkeyed table, compacting small parts once it exceeds ``MAX_PARTS``."""
    txn.append(name, part)
    parts = txn.parts[name]
    if len(parts) > MAX_PARTS:
        num_retained = _count_large_leading_parts(parts)
        compacted = txn.write(
            txn.scan(txn.columns(name), parts[num_retained:]).hint("rebalance")
        )
        txn.replace(name, [*parts[:num_retained], compacted])


def _count_large_leading_parts(parts: Sequence[Part]) -> int:
    """Count the oldest parts to skip in compaction, each larger than all later parts combined."""
    count = 0
    while count < MAX_PARTS // 2 and parts[count].size > _size(parts[count + 1 :]):
        count += 1
    return count


def _get_bucket_count(part: Part) -> int:
    """Return the part's bucket count. Unbucketed data counts as one bucket until it is rewritten."""
    return part.notes.get("buckets", 1)


def _size(parts: Sequence[Part]) -> int:
    return sum(part.size for part in parts)

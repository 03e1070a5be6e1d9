"""Merge changes into a mirror table with soft deletes.

A delete sets ``_deleted`` on an existing row and keeps its values. A delete of an unknown key is a
no-op. Any other change upserts its values, including nulls, and clears the flag.

A mirror row therefore combines its key's latest *image* (the values of the latest upsert) with the
delete flag and audit columns of its latest change of any kind. Both are maxima, so the merge is an
aggregation: it is partially aggregated before the shuffle, handles any number of runs in one pass,
and can be applied incrementally in any order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.sql import quoted, struct_of
from wakeline.operators.joins import join_null_safe

# A key with only delete events has no row image and does not appear in the mirror.
NEVER_STORED = "_image_rank IS NULL"


def version_columns(rank_type: str) -> dict[str, str]:
    """Return the SQL types of the columns added by ``add_version_columns``."""
    return {"_deleted": "boolean", "_rank": rank_type, "_image_rank": rank_type}


def add_version_columns(changes: DataFrame, rank_expr: str) -> DataFrame:
    """Add the delete flag and rank columns for merging; ``rank_expr`` orders each key's changes."""
    return changes.selectExpr(
        "*",
        "op = 'D' AS _deleted",
        f"{rank_expr} AS _rank",
        f"IF(op = 'D', NULL, {rank_expr}) AS _image_rank",
    )


def merge_versions(
    versions: DataFrame, keys: Sequence[str], stamps: Sequence[str]
) -> DataFrame:
    """Reduce versions to one per key.

    The audit columns in ``stamps`` come from the latest change, including deletes. Other values
    come from the latest upsert.
    """
    metadata_cols = ["_deleted", *stamps]
    value_cols = [
        c
        for c in versions.columns
        if c not in (*keys, *metadata_cols, "_rank", "_image_rank")
    ]
    merged = versions.groupBy(*keys).agg(
        F.expr(
            f"max_by({struct_of([*value_cols, '_image_rank'])}, _image_rank) AS _image"
        ),
        F.expr(f"max({struct_of(['_rank', *metadata_cols])}) AS _last"),
    )
    return merged.select(*keys, "_image.*", "_last.*").selectExpr(
        *map(quoted, versions.columns)
    )


def overlay_versions(
    stored: DataFrame, newer: DataFrame, keys: Sequence[str], stamps: Sequence[str]
) -> DataFrame:
    """Merge two DataFrames with one version per key, where ``newer`` always ranks higher.

    No aggregation is needed: a row image replaces the stored row, and a delete without an image
    only updates its metadata. The join therefore needs only the keys and metadata of ``newer``.
    Deletes of unknown keys are dropped.
    """
    metadata_cols = ["_deleted", *stamps, "_rank"]
    newer_metadata = newer.selectExpr(
        *keys, f"{struct_of([*metadata_cols, '_image_rank'])} AS _newer"
    )
    retained = join_null_safe(stored, newer_metadata, keys, "left").where(
        "_newer._image_rank IS NULL"
    )
    metadata_exprs = {
        c: f"IF(_newer IS NULL, {c}, _newer.{c}) AS {c}"
        for c in map(quoted, metadata_cols)
    }
    select_exprs = [metadata_exprs.get(c, c) for c in map(quoted, stored.columns)]
    return retained.selectExpr(*select_exprs).unionByName(
        newer.where(f"NOT ({NEVER_STORED})")
    )


def overlay_rows(stored: DataFrame, newer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``newer`` into ``stored``, replacing all rows with matching keys."""
    return join_null_safe(stored, newer.select(*keys), keys, "anti").unionByName(newer)


def to_mirror_rows(versions: DataFrame) -> DataFrame:
    """Convert merged versions to mirror rows by dropping delete-only keys and the rank columns."""
    return versions.where(f"NOT ({NEVER_STORED})").drop("_rank", "_image_rank")


def merge_loads(
    latest_changes: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Build the mirror from scratch, as if merging each load's deduplicated changes in order."""
    versions = add_version_columns(latest_changes, "loaded_at").selectExpr(
        *keys, *values, "_deleted", "loaded_at AS _synced_at", "_rank", "_image_rank"
    )
    return to_mirror_rows(merge_versions(versions, keys, ["_synced_at"]))

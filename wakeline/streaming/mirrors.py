"""Single-table mirrors maintained incrementally from a CDC stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.sql import struct_of
from wakeline.operators.changes import COMMIT_ORDER, screened_changes, get_valid_changes
from wakeline.operators.latest import last_per_key
from wakeline.operators.merge import (
    add_version_columns,
    merge_loads,
    merge_versions,
    to_mirror_rows,
)
from wakeline.operators.rows import filter_by_tables
from wakeline.plans.raw_log import QUARANTINE_TABLE, QUARANTINE_COLUMNS
from wakeline.session import materialize
from wakeline.sources.keyed import KeyedTables, append_rows
from wakeline.sources.store import TableStore, Transaction
from wakeline.sources.topic import TOPIC_PREFIX, parse_table_changes
from wakeline.streaming.views import DerivedView, IncrementalView
from wakeline.tables import TableSpec


class PerLoadMirror(DerivedView):
    """A mirror equivalent to running one merge per load, where later loads take precedence.

    A load can span micro-batches, so a later batch can supersede the load's latest change for a
    key and restore values that change had overwritten. The latest change per key and load is
    therefore stored, and the mirror rows are derived from those changes.
    """

    result_key = "row_key"
    storage = KeyedTables(
        ["row_key", "loaded_at"],
        lambda changes: last_per_key(changes, ["row_key", "loaded_at"], COMMIT_ORDER),
    )

    def __init__(self, store: TableStore, table: TableSpec):
        super().__init__(store)
        self.table = table
        self.name = f"{table.name}_load_winners"
        self.result_name = f"{table.name}_by_load"

    def facts(self, stream: DataFrame) -> DataFrame:
        return get_valid_changes(stream, [self.table]).drop("src_table")

    def derive(self, facts: DataFrame) -> DataFrame:
        return merge_loads(facts, [self.result_key], list(self.table.columns))

    def read(self) -> DataFrame:
        return super().read().drop("row_key")


class _CommitOrderedMirror(IncrementalView):
    """A mirror merged in commit order, so late or duplicate changes never overwrite newer data.

    A delete that arrives before its row's insert is stored but hidden until the insert arrives.
    """

    def __init__(self, store: TableStore, table: TableSpec, name: str):
        super().__init__(store)
        self.table = table
        self.name = name
        self.storage = KeyedTables(
            table.keys,
            lambda versions: merge_versions(versions, table.keys, ["_commit_ts"]),
        )

    def _versions(
        self, changes: DataFrame, rank_expr: str, *extra_columns: str
    ) -> DataFrame:
        versions = add_version_columns(changes, rank_expr).withColumn(
            "_commit_ts", F.col("commit_ts")
        )
        return versions.select(
            *self.table.columns,
            "_deleted",
            "_commit_ts",
            "_rank",
            "_image_rank",
            *extra_columns,
        )

    def read(self) -> DataFrame:
        return to_mirror_rows(super().read())


class CommitOrderMirror(_CommitOrderedMirror):
    """A mirror fed by the raw log. Invalid events and those with no commit time are quarantined."""

    def __init__(self, store: TableStore, table: TableSpec):
        super().__init__(store, table, f"{table.name}_by_commit")

    def facts(self, stream: DataFrame) -> DataFrame:
        changes = screened_changes(
            filter_by_tables(stream, [self.table]), [self.table]
        ).withColumn(
            "reason",
            F.expr("coalesce(reason, IF(commit_ts IS NULL, 'no_commit_time', NULL))"),
        )
        rejected_expr = (
            f"IF(reason IS NULL, NULL, {struct_of(QUARANTINE_COLUMNS)}) AS _rejected"
        )
        flagged_changes = changes.selectExpr("*", rejected_expr)
        return self._versions(flagged_changes, struct_of(COMMIT_ORDER), "_rejected")

    def declare(self, txn: Transaction, facts: DataFrame) -> None:
        super().declare(txn, facts.drop("_rejected"))
        txn.declare(QUARANTINE_TABLE, QUARANTINE_COLUMNS)

    def apply(self, txn: Transaction, facts: DataFrame) -> DataFrame:
        facts = materialize(facts)
        append_rows(
            txn,
            QUARANTINE_TABLE,
            facts.where("_rejected IS NOT NULL").select("_rejected.*"),
        )
        return super().apply(txn, facts.where("_rejected IS NULL").drop("_rejected"))


class TopicMirror(_CommitOrderedMirror):
    """A mirror fed by a table's CDC topic. Reprocessing a message is idempotent."""

    def __init__(self, store: TableStore, table: TableSpec, prefix: str = TOPIC_PREFIX):
        super().__init__(store, table, f"{table.name}_from_topic")
        self.prefix = prefix

    def facts(self, stream: DataFrame) -> DataFrame:
        changes = parse_table_changes(stream, self.table, self.prefix).select(
            "*", "image.*"
        )
        timestamped_changes = changes.where("commit_ts IS NOT NULL")
        return self._versions(
            timestamped_changes, "struct(commit_ts, partition_no, offset_no)"
        )

"""Materialized views maintained incrementally from a stream.

Change files can arrive days late, so no watermark would be both safe and useful. Instead, these
views produce the same result regardless of arrival order and micro-batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.latest import last_per_key
from wakeline.operators.merge import overlay_rows
from wakeline.plans.raw_log import EVENT_COLUMNS, LAST_EVENT_ID_KEY, RawLog
from wakeline.sources.keyed import KeyedTables
from wakeline.sources.store import TableStore, Transaction
from wakeline.streaming.runner import follow, stream_commits


def create_upsert_tables(keys: Sequence[str], removed: str = "false") -> KeyedTables:
    """Create upsert storage that keeps the row with the latest ``_version`` for each key."""
    return KeyedTables(
        keys, lambda df: last_per_key(df, keys, ["_version"]), removed, overlay_rows
    )


class IncrementalView(ABC):
    """A materialized view that combines all facts from its input stream by key.

    Each micro-batch is pre-aggregated and then merged into the buckets that contain its keys.
    """

    name: str
    storage: KeyedTables
    output_mode = "append"

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def facts(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into rows of the stored table."""

    def follow(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Update the view every ``trigger_interval``; if None, process available data and stop."""
        facts = self.facts(stream)
        with self.store.transaction() as txn:
            self.declare(txn, facts)
        return follow(
            facts, self.store, self.name, self.apply, trigger_interval, self.output_mode
        )

    def follow_log(
        self, log: RawLog, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Like ``follow``, but consume the existing and future events of a stored raw log.

        Streaming the log's data files would also pick up failed loads and rewrites. Its commits are
        streamed instead, and each micro-batch scans the events after the last processed event ID.
        """
        cursor_key = f"view.{self.name}.last_event_id"

        def apply_new_events(txn: Transaction, commits: DataFrame) -> None:
            snapshot = log.store.snapshot()
            last_event_id = txn.properties.get(cursor_key)
            if snapshot.properties.get(LAST_EVENT_ID_KEY) != last_event_id:
                self.absorb(txn, log.events(after=last_event_id, at=snapshot))
                txn.properties[cursor_key] = snapshot.properties[LAST_EVENT_ID_KEY]

        with self.store.transaction() as txn:
            self.declare(txn, self.facts(txn.scan(EVENT_COLUMNS, [])))
        return follow(
            stream_commits(log.store),
            self.store,
            self.name,
            apply_new_events,
            trigger_interval,
        )

    def absorb(self, txn: Transaction, events: DataFrame) -> None:
        """Update the view from a static DataFrame of events."""
        self.apply(txn, self.facts(events))

    def declare(self, txn: Transaction, facts: DataFrame) -> None:
        txn.declare(self.name, dict(facts.dtypes))

    def apply(self, txn: Transaction, facts: DataFrame) -> DataFrame:
        """Merge a micro-batch into storage and return its facts combined by key."""
        return self.storage.add(txn, self.name, self.storage.combine(facts))

    def read(self) -> DataFrame:
        return self.storage.read(self.store.snapshot(), self.name)


class AggregatedView(IncrementalView):
    """A view whose ``facts`` are a streaming aggregation, with few enough groups to keep as state.

    Spark emits the groups updated by each micro-batch, which are upserted into the stored table.
    Metrics are summed unless ``extremes`` maps them to another aggregate function.
    """

    output_mode = "update"
    keys: Sequence[str]
    extremes: Mapping[str, str] = {}

    @property
    def storage(self) -> KeyedTables:
        return create_upsert_tables(self.keys)

    def absorb(self, txn: Transaction, events: DataFrame) -> None:
        facts = self.facts(events)
        all_facts = facts.unionByName(
            self.storage.read(txn, self.name).drop("_version")
        )
        metric_columns = [name for name in facts.columns if name not in self.keys]
        agg_exprs = [
            F.expr(f"{self.extremes.get(name, 'sum')}({name}) AS {name}")
            for name in metric_columns
        ]
        self.apply(txn, all_facts.groupBy(*self.keys).agg(*agg_exprs))

    def declare(self, txn: Transaction, facts: DataFrame) -> None:
        txn.declare(self.name, {**dict(facts.dtypes), "_version": "bigint"})

    def apply(self, txn: Transaction, facts: DataFrame) -> DataFrame:
        versioned_facts = facts.selectExpr("*", f"{txn.version}L AS _version")
        return self.storage.add(txn, self.name, versioned_facts)

    def read(self) -> DataFrame:
        return super().read().drop("_version")


class DerivedView(IncrementalView):
    """A view whose result rows can be inserted, updated or deleted by late-arriving facts.

    The combined facts are stored in a separate table. Each micro-batch recomputes the result for
    only the affected result keys, and both tables are committed atomically.
    """

    result_name: str
    result_key: str

    @abstractmethod
    def derive(self, facts: DataFrame) -> DataFrame:
        """Compute at most one row per result key from all the combined facts for that key."""

    @property
    def _results(self) -> KeyedTables:
        return create_upsert_tables([self.result_key], removed="_present IS NULL")

    def declare(self, txn: Transaction, facts: DataFrame) -> None:
        super().declare(txn, facts)
        schema = dict(self.derive(txn.scan(txn.columns(self.name), [])).dtypes)
        txn.declare(
            self.result_name, {**schema, "_present": "boolean", "_version": "bigint"}
        )

    def apply(self, txn: Transaction, facts: DataFrame) -> DataFrame:
        is_initial_load = not txn.parts[self.name]
        batch_facts = super().apply(txn, facts)
        if is_initial_load:
            results = self.derive(batch_facts).selectExpr("*", "true AS _present")
        else:
            affected_keys = batch_facts.select(self.result_key).distinct()
            recomputed = self.derive(self.storage.lookup(txn, self.name, affected_keys))
            upserts = recomputed.selectExpr("*", "true AS _present")
            results = affected_keys.join(upserts, self.result_key, "left")
        versioned_results = results.selectExpr("*", f"{txn.version}L AS _version")
        self._results.add(txn, self.result_name, versioned_results)
        return batch_facts

    def read(self) -> DataFrame:
        results = self._results.read(self.store.snapshot(), self.result_name)
        return results.drop("_present", "_version")

"""Streaming views over raw events for monitoring the CDC feed and its orders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    interval_start,
    moment,
    seconds_between,
    interval_literal,
)
from wakeline.functions.sql import struct_of
from wakeline.operators.changes import (
    COMMIT_ORDER,
    LOAD_ORDER,
    parse_changes,
    get_valid_changes,
    with_commit_time,
)
from wakeline.operators.joins import join_null_safe, join_with_salting
from wakeline.operators.latest import last_per_key
from wakeline.operators.rows import filter_by_tables
from wakeline.plans.export_checks import TOTAL_DECIMAL_TYPE
from wakeline.plans.raw_log import EVENT_COLUMNS
from wakeline.sources.keyed import KeyedTables, append_rows
from wakeline.sources.store import TableStore, Transaction
from wakeline.streaming.views import AggregatedView, DerivedView, IncrementalView
from wakeline.tables import ITEMS, ORDERS, PAYMENTS


class ChangeRateMonitor(AggregatedView):
    """Counts of changes and late-arriving events per table and commit-time window."""

    name = "change_rates"
    keys = ["src_table", "window_start"]

    def __init__(
        self,
        store: TableStore,
        window: timedelta = timedelta(minutes=10),
        late_after: timedelta = timedelta(hours=1),
    ):
        super().__init__(store)
        self.window = window
        self.late_after = late_after

    def facts(self, stream: DataFrame) -> DataFrame:
        window = F.window("commit_ts", f"{int(self.window.total_seconds())} seconds")
        windowed = with_commit_time(stream).select(
            "src_table", "op", "loaded_at", window
        )
        return windowed.groupBy(
            "src_table", F.col("window.start").alias("window_start")
        ).agg(
            F.expr("count_if(op = 'I') AS inserts"),
            F.expr("count_if(op = 'U') AS updates"),
            F.expr("count_if(op = 'D') AS deletes"),
            F.expr("count_if(op NOT IN ('I', 'U', 'D')) AS other_ops"),
            F.expr(
                f"count_if(loaded_at > window.end + {interval_literal(self.late_after)}) AS late_events"
            ),
        )


class FeedSessionMonitor(AggregatedView):
    """Ingestion sessions per table, separated by periods of inactivity longer than ``gap``.

    A session window would shuffle all of a table's events to one task. Instead, events are
    pre-aggregated into time slots of length ``gap``, which cannot contain a session break, and
    the much smaller set of slots is then sessionized.
    """

    name = "feed_slots"
    keys = ["src_table", "slot"]
    extremes = {"first_loaded_at": "min", "last_loaded_at": "max"}

    def __init__(self, store: TableStore, gap: timedelta = timedelta(minutes=30)):
        super().__init__(store)
        self.gap = gap

    def facts(self, stream: DataFrame) -> DataFrame:
        slot = F.expr(f"{interval_start('loaded_at', self.gap)} AS slot")
        return stream.groupBy("src_table", slot).agg(
            F.expr("min(loaded_at) AS first_loaded_at"),
            F.expr("max(loaded_at) AS last_loaded_at"),
            F.expr("count(*) AS events"),
        )

    def read(self) -> DataFrame:
        over_clause = "OVER (PARTITION BY src_table ORDER BY slot)"
        gap_expr = seconds_between(
            f"lag(last_loaded_at) {over_clause}", "first_loaded_at"
        )
        slots = (
            super()
            .read()
            .selectExpr("*", f"{gap_expr} AS pause")
            .selectExpr(
                "*", f"IF(pause > {self.gap.total_seconds()}, pause, NULL) AS silence"
            )
            .selectExpr("*", f"count(silence) {over_clause} AS period")
        )
        sessions = slots.groupBy("src_table", "period").agg(
            F.expr("min(first_loaded_at) AS first_loaded_at"),
            F.expr("max(last_loaded_at) AS last_loaded_at"),
            F.expr("sum(events) AS events"),
            F.expr("bigint(floor(max(silence))) AS silent_seconds_before"),
        )
        return sessions.drop("period")


def _deduplicate_changes(copies: DataFrame) -> DataFrame:
    event_struct = struct_of(["loaded_at", "event_id", "op", "src_file"])
    changes = copies.groupBy("digest", "src_table").agg(
        F.expr(f"min({event_struct}) AS first"), F.expr("sum(copies) AS copies")
    )
    return changes.select("*", "first.*").select(*copies.columns)


class DeduplicatedChanges(IncrementalView):
    """The first occurrence of each CDC event, with its occurrence count in ``copies``.

    Events are duplicates if their table and payload text match, regardless of load time. Each
    payload is written once, when its digest is first seen. Counts are stored in a separate table,
    so updating them never reads or rewrites stored payloads.
    """

    name = "first_copies"
    payloads_name = "first_payloads"
    storage = KeyedTables(["digest", "src_table"], _deduplicate_changes)

    def facts(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            *EVENT_COLUMNS, "1L AS copies", "unhex(sha2(payload, 256)) digest"
        )

    def declare(self, txn: Transaction, facts: DataFrame) -> None:
        super().declare(txn, facts.drop("payload"))
        txn.declare(
            self.payloads_name, dict(facts.select(*self.storage.keys, "payload").dtypes)
        )

    def apply(self, txn: Transaction, facts: DataFrame) -> DataFrame:
        previous_snapshot = self.store.snapshot(txn.version - 1)
        keys = self.storage.keys
        batch_facts = super().apply(txn, facts.drop("payload"))
        existing_keys = self.storage.read(
            previous_snapshot, self.name, near=batch_facts
        ).select(*keys)
        new_payloads = join_null_safe(
            facts.select(*keys, "payload").distinct(), existing_keys, keys, "anti"
        )
        append_rows(txn, self.payloads_name, new_payloads)
        return batch_facts

    def read(self) -> DataFrame:
        return super().read().drop("digest")

    def with_payloads(self) -> DataFrame:
        snapshot = self.store.snapshot()
        events = self.storage.read(snapshot, self.name)
        payloads = snapshot.read(self.payloads_name)
        joined = join_null_safe(events, payloads, self.storage.keys, "inner")
        return joined.select(*EVENT_COLUMNS, "copies")


def _sum_by_seller(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("seller_id").agg(
        F.expr("sum(live_items) AS live_items"),
        F.expr(f"CAST(sum(price_total) AS {TOTAL_DECIMAL_TYPE}) AS price_total"),
        F.expr(f"CAST(sum(freight_total) AS {TOTAL_DECIMAL_TYPE}) AS freight_total"),
    )


def _signed_item_amounts(items: DataFrame, sign: int) -> DataFrame:
    return items.where("op <> 'D'").selectExpr(
        "seller_id",
        f"{sign}L AS live_items",
        f"{sign} * coalesce(price, 0BD) AS price_total",
        f"{sign} * coalesce(freight_value, 0BD) AS freight_total",
    )


class SellerTotals(IncrementalView):
    """Item count, total price and total freight per seller, excluding deleted items.

    The latest state of each item is stored alongside the totals. For each item in a micro-batch,
    the previous state is subtracted from the totals and the new state is added.
    """

    name = "item_states"
    totals_name = "seller_totals"
    storage = KeyedTables(
        ["row_key"], lambda items: last_per_key(items, ["row_key"], LOAD_ORDER)
    )
    totals = KeyedTables(["seller_id"], _sum_by_seller, removed="live_items = 0")

    def facts(self, stream: DataFrame) -> DataFrame:
        columns = ["seller_id", "price", "freight_value"]
        return get_valid_changes(stream, [ITEMS], columns).drop("src_table")

    def declare(self, txn: Transaction, facts: DataFrame) -> None:
        super().declare(txn, facts)
        txn.declare(
            self.totals_name,
            dict(_sum_by_seller(_signed_item_amounts(facts, 1)).dtypes),
        )

    def apply(self, txn: Transaction, facts: DataFrame) -> DataFrame:
        previous_snapshot = self.store.snapshot(txn.version - 1)
        batch_facts = super().apply(txn, facts)
        deltas = _signed_item_amounts(batch_facts, 1)
        if previous_snapshot.parts[self.name]:
            old_items = self.storage.lookup(
                previous_snapshot, self.name, batch_facts.select("row_key")
            )
            new_items = self.storage.combine(old_items.unionByName(batch_facts))
            deltas = _signed_item_amounts(new_items, 1).union(
                _signed_item_amounts(old_items, -1)
            )
        self.totals.add(txn, self.totals_name, _sum_by_seller(deltas))
        return batch_facts

    def read(self) -> DataFrame:
        return self.totals.read(self.store.snapshot(), self.totals_name)


def _aggregate_by_order_slot(moments: DataFrame) -> DataFrame:
    return moments.groupBy("order_id", "slot").agg(
        F.expr("min(created_at) AS created_at"),
        F.expr("min(first_paid) AS first_paid"),
        F.expr("max(last_paid) AS last_paid"),
    )


class UnpaidOrders(DerivedView):
    """New orders with no payment committed within ``tolerance`` before or after their creation.

    Only the first and last payment times are stored per time slot of that length. A slot is
    shorter than the accepted time range, so if any of its payments is in range, the first or the
    last one is too.
    """

    name = "order_and_payment_times"
    result_name = "unpaid_orders"
    result_key = "order_id"
    storage = KeyedTables(["order_id", "slot"], _aggregate_by_order_slot)

    def __init__(self, store: TableStore, tolerance: timedelta = timedelta(minutes=10)):
        super().__init__(store)
        self.patience = tolerance

    def facts(self, stream: DataFrame) -> DataFrame:
        inserts = filter_by_tables(stream, [ORDERS, PAYMENTS]).where("op = 'I'")
        paid_at_expr = f"IF(src_table = '{PAYMENTS.name}', commit_ts, NULL)"
        return (
            parse_changes(inserts, [ORDERS, PAYMENTS], columns=[])
            .where("order_id IS NOT NULL AND commit_ts IS NOT NULL")
            .selectExpr(
                "order_id",
                f"{interval_start('commit_ts', self.patience)} AS slot",
                f"IF(src_table = '{ORDERS.name}', commit_ts, NULL) AS created_at",
                f"{paid_at_expr} AS first_paid",
                f"{paid_at_expr} AS last_paid",
            )
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        interval = interval_literal(self.patience)
        orders = facts.groupBy("order_id").agg(
            F.expr("min(created_at) AS created_at"),
            F.expr("min(first_paid) AS first_payment_at"),
        )
        slot = interval_start("created_at", self.patience)
        candidate_slots = orders.where("created_at IS NOT NULL").selectExpr(
            "*",
            f"explode(array({slot} - {interval}, {slot}, {slot} + {interval})) AS slot",
        )
        in_range = f"BETWEEN created_at - {interval} AND created_at + {interval}"
        is_paid = F.expr(
            f"bool_or(first_paid {in_range} OR last_paid {in_range}) AS paid"
        )
        joined = candidate_slots.join(
            facts.drop("created_at"), ["order_id", "slot"], "left"
        )
        return (
            joined.groupBy(*orders.columns)
            .agg(is_paid)
            .where("paid IS NOT TRUE")
            .drop("paid")
        )


class ProcessingIntervals(DerivedView):
    """The start and, if it has ended, the end of each order's first ``processing`` interval."""

    name = "order_status_events"
    result_name = "processing_stays"
    result_key = "order_id"
    # Retain all events, because a late event can move the interval's start before any of them.
    storage = KeyedTables(["order_id", "event_id"], lambda events: events)

    def facts(self, stream: DataFrame) -> DataFrame:
        changes = get_valid_changes(
            stream, [ORDERS], ["order_id", "order_status"], dated=True
        )
        is_processing = "op <> 'D' AND order_status <=> 'processing' AS waiting"
        return changes.selectExpr("order_id", *COMMIT_ORDER, is_processing)

    def derive(self, facts: DataFrame) -> DataFrame:
        rank_expr = struct_of(COMMIT_ORDER)
        starts = (
            facts.where("waiting")
            .groupBy("order_id")
            .agg(F.expr(f"min({rank_expr}) AS entry"))
        )
        non_processing = join_with_salting(
            facts.where("NOT waiting"), starts, "order_id", "inner", ["event_id"]
        )
        end_candidates = non_processing.where(f"{rank_expr} > entry")
        ends = end_candidates.groupBy("order_id").agg(
            F.expr("min(commit_ts) AS left_at")
        )
        intervals = starts.join(ends, "order_id", "left")
        return intervals.selectExpr(
            "order_id", "entry.commit_ts AS entered_at", "left_at"
        )

    def stuck(
        self, now: datetime, threshold: timedelta = timedelta(hours=24)
    ) -> DataFrame:
        """Return intervals longer than ``threshold``, measuring open intervals up to ``now``."""
        return self.read().where(
            f"coalesce(left_at, {moment(now)}) > entered_at + {interval_literal(threshold)}"
        )

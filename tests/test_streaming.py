"""Tests for streaming queries across micro-batches, stops, crashes and restarts."""

import json
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tests.support import to_multiset, frame, select
from wakeline.plans.raw_log import QUARANTINE_TABLE
from wakeline.queries.catalog import discover_queries
from wakeline.sources.dataset import SCHEMAS
from wakeline.sources.topic import from_kafka_records
from wakeline.streaming import monitors
from wakeline.streaming.mirrors import CommitOrderMirror, PerLoadMirror, TopicMirror
from wakeline.streaming.sync import create_landing_feed, sync
from wakeline.tables import ITEMS, ORDERS

QUERIES = discover_queries()
# Maps each query name to its view factory and the view's source table.
VIEWS = {
    "merge_orders_every_load": (partial(PerLoadMirror, table=ORDERS), "cdc_events"),
    "merge_items_commit_order": (partial(CommitOrderMirror, table=ITEMS), "cdc_events"),
    "stream_topic_mirror": (partial(TopicMirror, table=ORDERS), "topic_messages"),
    "stream_change_rates": (monitors.ChangeRateMonitor, "cdc_events"),
    "stream_drop_redeliveries": (monitors.DeduplicatedChanges, "cdc_events"),
    "stream_feed_sessions": (monitors.FeedSessionMonitor, "cdc_events"),
    "stream_seller_totals": (monitors.SellerTotals, "cdc_events"),
    "stream_stuck_orders": (monitors.ProcessingIntervals, "cdc_events"),
    "stream_unpaid_orders": (monitors.UnpaidOrders, "cdc_events"),
}


def test_converts_kafka_records_to_topic_messages(spark):
    schema = "topic string, partition int, offset bigint, key binary, value binary"
    records_df = frame(spark, schema, [("t", 1, 2, "é".encode(), None)])
    messages_df = from_kafka_records(
        records_df.selectExpr("*", "timestamp_seconds(60) AS timestamp")
    )
    assert dict(messages_df.dtypes) == SCHEMAS["topic_messages"]
    assert to_multiset(messages_df) == to_multiset(
        [("t", 1, 2, datetime(1970, 1, 1, 0, 1), "é", None)]
    )

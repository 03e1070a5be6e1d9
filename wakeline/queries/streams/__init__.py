"""Streaming views that process all available data in the dataset and return the result."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.raw_log import RawLog
from wakeline.queries import LOG_END
from wakeline.queries.stores import create_scratch_store
from wakeline.sources.dataset import Dataset
from wakeline.streaming import monitors
from wakeline.streaming.mirrors import TopicMirror
from wakeline.streaming.topic import DECODED_MESSAGES, follow_topics
from wakeline.tables import ORDERS


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all changes and those over an hour late, per table and 10-minute commit-time window."""
    monitor = monitors.ChangeRateMonitor(create_scratch_store(spark))
    monitor.follow(Dataset(spark, data_dir).events(streaming=True))
    return monitor.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes, returning the first occurrence of each with its delivery count."""
    deduplicator = monitors.DeduplicatedChanges(create_scratch_store(spark))
    deduplicator.follow(Dataset(spark, data_dir).stream("cdc_events"))
    return deduplicator.read().select(
        "event_id", "src_table", "op", "loaded_at", "copies"
    )


def stream_seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total price and total freight of live items per seller."""
    monitor = monitors.SellerTotals(create_scratch_store(spark))
    monitor.follow(Dataset(spark, data_dir).events(streaming=True))
    return monitor.read()


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new orders that received no payment within 10 minutes."""
    monitor = monitors.UnpaidOrders(create_scratch_store(spark))
    monitor.follow(Dataset(spark, data_dir).events(streaming=True))
    return monitor.read()


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that spent over a day in processing, measuring open intervals to ``LOG_END``."""
    monitor = monitors.ProcessingIntervals(create_scratch_store(spark))
    monitor.follow(Dataset(spark, data_dir).events(streaming=True))
    return monitor.stuck(now=LOG_END)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize event arrivals per table and report the inactivity gap before each session."""
    monitor = monitors.FeedSessionMonitor(create_scratch_store(spark))
    monitor.follow(Dataset(spark, data_dir).stream("cdc_events"))
    return monitor.read()


def stream_topic_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an orders mirror with soft deletes directly from the orders topic."""
    mirror = TopicMirror(create_scratch_store(spark), ORDERS)
    mirror.follow(Dataset(spark, data_dir).messages(streaming=True))
    return mirror.read()


def stream_decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change topics into a raw log and return the outcome of each message."""
    log = RawLog(create_scratch_store(spark))
    follow_topics(log, Dataset(spark, data_dir).messages(streaming=True))
    return log.store.snapshot().read(DECODED_MESSAGES)

"""Data quality, lag and volume metrics for the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans import feed_audits
from wakeline.plans.forecasts import forecast_hourly_changes
from wakeline.queries import FULL_LOAD_END, LOG_END
from wakeline.sources.dataset import Dataset
from wakeline.tables import ORDERS

FIRST_FORECAST_DAY = date(2024, 3, 12)


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payload fields with the mirrors' declared schemas."""
    return feed_audits.compute_schema_drift(Dataset(spark, data_dir).events())


def check_op_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose op is invalid after the previous event for the same key."""
    return feed_audits.find_invalid_op_sequences(Dataset(spark, data_dir).events())


def audit_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were loaded after a newer change to the same row."""
    return feed_audits.find_late_changes(Dataset(spark, data_dir).events())


def check_topic_image_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders topic messages whose before image does not match the previous after image."""
    return feed_audits.find_before_image_mismatches(
        Dataset(spark, data_dir).messages(), ORDERS
    )


def replication_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact commit-to-load lag with the expected lag, per table and day."""
    return feed_audits.compute_daily_lag(Dataset(spark, data_dir).events())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-load lag percentiles per table."""
    return feed_audits.approx_lag_percentiles(Dataset(spark, data_dir).events())


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys per table, by day and over the whole log."""
    return feed_audits.approx_count_changed_keys(Dataset(spark, data_dir).events())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for at least 0.1% of all events."""
    return feed_audits.estimated_hot_keys(Dataset(spark, data_dir).events())


def forecast_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly change counts per table for the log's last three days."""
    events_df = Dataset(spark, data_dir).events()
    return forecast_hourly_changes(
        events_df, FULL_LOAD_END.date(), FIRST_FORECAST_DAY, LOG_END.date()
    )

"""Data quality checks to run on the CSV export before loading it."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.cleaning import clean_export
from wakeline.plans import export_checks
from wakeline.queries.stores import create_scratch_store
from wakeline.session import materialize
from wakeline.sources.dataset import Dataset
from wakeline.tables import (
    ALL_TABLES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    ROW_ID_COLUMNS,
    TRANSLATIONS,
)

_LINKED_TABLES = [table for table in ALL_TABLES if table is not TRANSLATIONS]


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    return export_checks.find_duplicate_keys(Dataset(spark, data_dir).export())


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row."""
    return export_checks.find_orphan_keys(
        Dataset(spark, data_dir).export(_LINKED_TABLES)
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that are missing, unparseable or too long."""
    return export_checks.count_column_violations(Dataset(spark, data_dir).export())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count for each column."""
    return export_checks.compute_column_profile(Dataset(spark, data_dir).export())


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from their total item price plus freight."""
    cleaned_df = clean_export(Dataset(spark, data_dir).export([ITEMS, PAYMENTS]))
    return export_checks.find_unbalanced_orders(cleaned_df)


def check_status_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status is inconsistent with their dates."""
    return export_checks.find_status_conflicts(
        clean_export(Dataset(spark, data_dir).export([ORDERS]))
    )


def enforce_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that satisfy the foreign key constraints and return the rejected rows."""
    cleaned_df = materialize(
        clean_export(Dataset(spark, data_dir).export(_LINKED_TABLES))
    )
    snapshot = export_checks.enforce_foreign_keys(
        cleaned_df, _LINKED_TABLES, create_scratch_store(spark)
    )
    return snapshot.read(export_checks.REJECTED_ROWS_TABLE).select(
        *ROW_ID_COLUMNS, "failed_columns"
    )

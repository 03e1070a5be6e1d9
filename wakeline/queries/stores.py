"""Factories for the stores used by queries, each in its own scratch directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.operators.cleaning import clean_export
from wakeline.plans.raw_log import RawLog
from wakeline.plans.source_tables import SourceTables
from wakeline.queries import EXPORT_TIME
from wakeline.session import create_scratch_folder
from wakeline.sources.dataset import Dataset
from wakeline.sources.store import TableStore
from wakeline.tables import TableSpec


def create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, create_scratch_folder(spark, "store"))


def create_raw_log(dataset: Dataset) -> RawLog:
    """Create a raw log initialized with the dataset's events."""
    return RawLog(create_scratch_store(dataset.spark)).adopt(dataset.path("cdc_events"))


def create_source_tables(dataset: Dataset, tables: Sequence[TableSpec]) -> SourceTables:
    """Create source tables loaded from the cleaned CSV export."""
    source = SourceTables(
        dataset.spark, create_scratch_folder(dataset.spark, "source"), tables
    )
    return source.load(clean_export(dataset.export(tables)), EXPORT_TIME)

"""Identify the landed files that a lifecycle rule may delete. This module deletes nothing."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import from_micros, moment
from wakeline.functions.paths import DEFAULT_SCHEMA, is_loadable
from wakeline.sources.folder import Folder, literal_path


def list_landed_files(landing: Folder) -> DataFrame:
    """Recursively list files as ``(file_path, arrived_at, bytes)`` without opening them."""
    reader = landing.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(literal_path(landing.path)).selectExpr(
        f"substring(path, {len(landing.path) + 2}) AS file_path",
        f"{from_micros('unix_micros(modificationTime)')} AS arrived_at",
        "length AS bytes",
    )


def with_expiry_outcome(
    files: DataFrame,
    loaded_files: DataFrame,
    landed_before: datetime,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Add the ``outcome`` each file would have if files older than ``landed_before`` expired.

    ``loaded_files`` lists the loaded paths in ``src_file``. The outcome is ``kept``,
    ``expired_loaded``, ``expired_ignored`` or, if changes would be lost, ``expired_unloaded``.
    """
    loaded_paths = loaded_files.selectExpr(
        "src_file AS file_path", "true AS loaded"
    ).distinct()
    outcome = (
        F.when(F.expr(f"arrived_at >= {moment(landed_before)}"), "kept")
        .when(F.col("loaded"), "expired_loaded")
        .when(is_loadable("file_path", schema), "expired_unloaded")
        .otherwise("expired_ignored")
    )
    return (
        files.join(loaded_paths, "file_path", "left")
        .withColumn("outcome", outcome)
        .drop("loaded")
    )

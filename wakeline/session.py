"""Spark session setup, shared scratch storage and job utilities."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import struct_type, text
from wakeline.sources.folder import Folder, ManagedFolder, literal_path

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark reads a file below this size in one or two tasks, regardless of the cost of parsing it.
SMALL_INPUT_BYTES = 16 << 20
_REPARTITION_BYTES_PER_TASK = 768 << 10
_MAX_PARALLEL_ACTIONS = 8

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("wakeline").config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(
    df: DataFrame, size_bytes: int, by: str, limit: int = SMALL_INPUT_BYTES
) -> DataFrame:
    """Repartition a small input to use idle cores. Larger inputs already have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _REPARTITION_BYTES_PER_TASK)
    return df.repartition(num_tasks, by) if num_tasks > 1 and size_bytes < limit else df


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    scope = _scope.get()
    return (
        ManagedFolder(scope, label) if scope else create_app_scoped_folder(spark, label)
    ).path


def create_app_scoped_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = ManagedFolder(_get_scratch_root(spark), label)
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    folder = ManagedFolder(_get_scratch_root(spark), "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in shared scratch storage and read it back.

    This truncates the lineage and survives executor loss. Unlike caching, it also gives
    downstream steps accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def create_literal_df(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Iterable[Sequence[object]],
) -> DataFrame:
    """Build a small DataFrame of literals, e.g. one row per table, without Python workers."""

    def to_sql_literal(value: object) -> str:
        return "NULL" if value is None else text(str(value))

    structs = ", ".join(
        f"struct({', '.join(map(to_sql_literal, row))})" for row in rows
    )
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline(CAST(array({structs}) AS array<{struct_type(column_types)}>))"
    )


def run_in_parallel(
    spark: SparkSession, items: Sequence[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, such as one write per table."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]

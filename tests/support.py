"""Helpers for building small test inputs and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from wakeline.functions.sql import schema_ddl
from wakeline.plans.source_tables import SourceTables
from wakeline.queries.expected import load_expected_sql, with_views
from wakeline.sources.dataset import SCHEMAS
from wakeline.sources.folder import Folder


class Event(NamedTuple):
    event_id: int
    src_table: str | None
    op: str
    payload: str
    src_file: str
    loaded_at: datetime


def day(day_of_month: float) -> datetime:
    """Return a timestamp in March 2024; ``day(1.5)`` is noon on March 1."""
    return datetime(2024, 2, 29) + timedelta(days=day_of_month)


def make_event(
    event_id: int,
    table: str,
    op: str,
    load_day: float = 2,
    commit_day: float | None = 1,
    **fields,
) -> Event:
    commit_ts = None if commit_day is None else str(day(commit_day))
    payload = json.dumps({"Op": op, "dms_commit_ts": commit_ts, **fields})
    return Event(
        event_id,
        table,
        op,
        payload,
        f"raw/public/{table}/{load_day}.parquet",
        day(load_day),
    )


def write_change_file(
    landing: Folder,
    table: str,
    name: str,
    records: list[dict],
    arrived_at: datetime | None = None,
) -> None:
    """Write a change file to the landing folder, with ``arrived_at`` (UTC) or now as its mtime."""
    path = local_path(landing.path) / "raw" / "public" / table / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_suffix(".draft")
    pq.write_table(pa.Table.from_pylist(records), temp_path)
    if arrived_at:
        os.utime(temp_path, (arrived_at.replace(tzinfo=UTC).timestamp(),) * 2)
    temp_path.rename(path)


def insert_demo_orders(source: SourceTables, count: int) -> None:
    """Insert approved orders ``demo0``, ``demo1``, etc., each with one item."""
    orders_and_items_df = source.spark.range(count).selectExpr(
        "'demo' || id AS order_id",
        "stack(2, 'orders', '', 'approved', NULL, 'order_items', '|1', NULL, 1)"
        " AS (src_table, suffix, order_status, order_item_id)",
    )
    with source.store.transaction() as txn:
        source.apply(
            txn,
            orders_and_items_df.selectExpr(
                "*", "order_id || suffix AS row_key", "'I' AS op"
            ),
        )


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the rows spread across several partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named dataset table."""
    return frame(spark, schema_ddl(SCHEMAS[table_name]), rows)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in collected_rows
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement with the shared query views available and return its rows."""
    return run_sql(data_dir, with_views(statement))[1]


def assert_equals_sql(result_df: DataFrame, query: Callable, data_dir: str) -> int:
    """Assert that columns and rows match the query's reference SQL and return the row count."""
    columns, rows = run_sql(data_dir, load_expected_sql(query))
    assert result_df.columns == columns, (result_df.columns, columns)
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    extra = _sort_rows(actual - expected)
    missing = _sort_rows(expected - actual)
    missing_with_tolerance = [tuple(map(_approx_if_float, row)) for row in missing]
    assert (
        extra == missing_with_tolerance
    ), f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"
    return len(rows)


def lower_size_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower thresholds so small inputs trigger key salting, timeline slicing and bucketing."""
    monkeypatch.setattr("wakeline.sources.keyed.BUCKET_BYTES", 4000)
    monkeypatch.setattr("wakeline.sources.keyed.MAX_BUCKETS", 4)
    monkeypatch.setattr("wakeline.operators.joins.ROWS_PER_SALT", 3)
    monkeypatch.setattr("wakeline.operators.joins.SAMPLES_PER_SALT", 3)
    monkeypatch.setattr("wakeline.operators.timeline.MIN_SLICE_ROWS", 4)
    monkeypatch.setattr("wakeline.operators.timeline.MAX_SLICE_ROWS", 4)


def fail_once(monkeypatch: pytest.MonkeyPatch, target: object, attr_name: str) -> None:
    """Patch a function so its next call completes and then raises, simulating a crash."""
    original = getattr(target, attr_name)

    def call_then_raise(*args, **kwargs):
        monkeypatch.setattr(target, attr_name, original)
        original(*args, **kwargs)
        raise OSError("made-up crash")

    monkeypatch.setattr(target, attr_name, call_then_raise)


def _sort_rows(rows: Counter) -> list[tuple]:
    return sorted(
        rows.elements(), key=lambda row: [repr(v) for v in row if type(v) is not float]
    )


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-13) if isinstance(value, float) else value

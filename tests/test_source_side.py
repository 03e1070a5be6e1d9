"""Tests for source table preparation, batch replay, mutations and change data capture."""

import json
import math
import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import (
    assert_equals_sql,
    to_multiset,
    day,
    fail_once,
    frame,
    insert_demo_orders,
    local_path,
    select,
)
from wakeline.operators.cleaning import clean_export
from wakeline.operators.rows import filter_by_tables
from wakeline.plans import order_changes
from wakeline.plans.capture import ChangeCapture
from wakeline.plans.export_checks import REJECTED_ROWS_TABLE, enforce_foreign_keys
from wakeline.plans.prepare import (
    DROPPED_LINES_TABLE,
    OBSOLETE_BATCH_FOLDERS_KEY,
    SplitConfig,
    prepare,
    write_practice_subset,
)
from wakeline.plans.replay import SKIPPED_ENTRIES_TABLE, ReplayRun, replay
from wakeline.plans.source_tables import REPLAY_CURSOR_KEY, SourceTables
from wakeline.queries.source import replay_batches_to_source, replay_run_ledger
from wakeline.queries.stores import create_source_tables
from wakeline.sources.batch_files import read_batch_files
from wakeline.sources.csv_files import read_export
from wakeline.sources.dataset import Dataset
from wakeline.streaming.replay import LEDGER, start_batch_replay
from wakeline.tables import ALL_TABLES, CUSTOMERS, ORDER_TABLES, ORDERS, SELLERS


@pytest.fixture
def data(spark: SparkSession, datasets: dict[str, str]) -> Dataset:
    return Dataset(spark, datasets["odd"])


def test_every_exported_line_is_kept_or_dropped_with_a_reason(spark, data, tmp_path):
    source = SourceTables(spark, f"{tmp_path}/source")
    valid_df = prepare(
        source, data.export(), f"{tmp_path}/out", SplitConfig(50, 4)
    ).rows(source)
    dropped_lines = source.store.snapshot().read(DROPPED_LINES_TABLE).collect()
    total_lines = sum(df.count() for df in data.export().values())
    assert (
        valid_df.count() + sum(line.line_count for line in dropped_lines) == total_lines
    )
    expected_reasons = {"null_key", "bad_number", "repeat", "conflict", "no_order"}
    assert {line.reason for line in dropped_lines} == expected_reasons
    columns = {table.name: list(table.columns) for table in ALL_TABLES}
    assert all(
        list(json.loads(line.payload)) == columns[line.src_table]
        for line in dropped_lines
    )


def test_rerunning_prepare_resets_tables_batches_and_cursor(spark, data, tmp_path):
    source = SourceTables(spark, f"{tmp_path}/source", [ORDERS])
    export = data.export([ORDERS])
    first_run = prepare(source, export, f"{tmp_path}/out", SplitConfig(0, 5))
    assert source.read().isEmpty()
    assert replay(source) == ReplayRun("ok", first_run.batches)
    total_rows = source.read().count()
    assert first_run.batches == math.ceil(total_rows / 5)

    second_run = prepare(source, export, f"{tmp_path}/out", SplitConfig(90, 100))
    assert source.read().count() == total_rows * 90 // 100
    assert os.listdir(local_path(second_run.batch_folder)) == ["batch_00001.json"]
    assert source.store.snapshot().properties[OBSOLETE_BATCH_FOLDERS_KEY] == [
        first_run.batch_folder
    ]
    assert replay(source) == ReplayRun("ok", 1)


@pytest.mark.parametrize("initial_pct, batch_size", [(-1, 5), (101, 5), (70, 0)])
def test_invalid_split_config_raises(initial_pct, batch_size):
    with pytest.raises(ValueError):
        SplitConfig(initial_pct, batch_size)


@pytest.mark.parametrize("size", [0, 5])
def test_practice_subset_is_a_valid_export(spark, data, tmp_path, size):
    subset_df = write_practice_subset(data.export(), str(tmp_path), size, seed=3)
    assert to_multiset(clean_export(read_export(spark, str(tmp_path)))) == to_multiset(
        subset_df
    )
    if size:
        assert filter_by_tables(subset_df, [ORDERS]).count() == size
    else:
        assert to_multiset(subset_df) == to_multiset(clean_export(data.export()))


def test_incremental_replay_with_crash_recovery_matches_single_pass(data, monkeypatch):
    source = create_source_tables(data, ORDER_TABLES)
    files_df = data.read("replay_files")
    assert replay(source, files_df, max_batches=1) == ReplayRun("ok", 1)
    fail_once(monkeypatch, SourceTables, "apply")
    with pytest.raises(OSError):
        replay(source, files_df)
    assert replay(source, files_df, max_batches=3) == ReplayRun("ok", 4)
    assert replay(source, files_df) == ReplayRun("ok", 6)

    version = source.store.latest_version()
    assert replay(source, files_df) == ReplayRun("no_more_batches", 6)
    assert source.store.latest_version() == version
    assert_equals_sql(source.read(), replay_batches_to_source, data.folder)
    skipped_df = source.store.snapshot().read(SKIPPED_ENTRIES_TABLE)
    invalid_entries_sql = "SELECT batch_no, entry_no FROM batch_entries WHERE batch_no <= 6 AND NOT usable"
    assert to_multiset(skipped_df.select("batch_no", "entry_no")) == to_multiset(
        select(data.folder, invalid_entries_sql)
    )


def test_out_of_order_batches_are_replayed_in_sequence(spark, data, tmp_path):
    source = create_source_tables(data, [ORDERS])
    file_contents = dict(data.read("replay_files").collect())
    for new_batches, expected_cursor in [([2, 5], 0), ([1], 2), ([7, 8, 6, 4, 3], 6)]:
        for name in (f"batch_{batch_no:05d}.json" for batch_no in new_batches):
            (tmp_path / name).write_text(file_contents[name])
        start_batch_replay(
            source, read_batch_files(spark, str(tmp_path), streaming=True)
        )
        assert source.store.snapshot().properties[REPLAY_CURSOR_KEY] == expected_cursor
    assert_equals_sql(
        source.store.snapshot().read(LEDGER), replay_run_ledger, data.folder
    )


def test_source_changes_are_persisted_and_idempotent(spark, data):
    source = create_source_tables(data, [CUSTOMERS, *ORDER_TABLES])
    jobs = [
        lambda: order_changes.deliver_demo_orders(source, day(9)),
        lambda: order_changes.create_missing_payments(source),
        lambda: order_changes.delete_rows(source, CUSTOMERS, guest_key_df),
    ]
    guest_key_df = frame(spark, "row_key string", [("guest",)])
    columns = source.read().columns
    expected = {row[:2]: tuple(row) for row in source.read().collect()}
    for job in jobs:
        changed_rows = job().select(*columns, "op").collect()
        assert changed_rows and job().isEmpty()
        expected |= {
            row[:2]: None if row.op == "D" else row[:-1] for row in changed_rows
        }
        assert to_multiset(source.read()) == to_multiset(
            filter(None, expected.values())
        )


def test_demo_orders_are_deleted_one_by_one_with_their_items(spark, data, tmp_path):
    source = SourceTables(spark, str(tmp_path)).load(
        clean_export(data.export([SELLERS]))
    )
    insert_demo_orders(source, 2)
    deleted_ids = [order_changes.delete_newest_demo_order(source)[0] for _ in range(3)]
    assert deleted_ids == ["demo0", "demo1", None]
    assert source.read(*ORDER_TABLES).isEmpty()


def test_source_reload_requires_new_full_load_that_replaces_feed(data, tmp_path):
    source = create_source_tables(data, [SELLERS])
    capture = ChangeCapture(source, str(tmp_path))
    full_load_df = data.spark.read.parquet(
        f"{capture.full_load().path}/raw/public/sellers/*.parquet"
    )
    assert full_load_df.count() == source.read().count()
    assert full_load_df.columns == ["Op", "dms_commit_ts", *SELLERS.columns]
    initial_files = full_load_df.inputFiles()

    source.load(source.read().orderBy("row_key").limit(1))
    with pytest.raises(RuntimeError, match="new full load"):
        capture.poll()
    capture.full_load()
    assert capture.read_feed().count() == 1
    assert set(map(local_path, capture.obsolete_files())) == set(
        map(local_path, initial_files)
    )


def test_include_rules_filter_captured_tables(data, tmp_path):
    source = create_source_tables(data, [SELLERS, *ORDER_TABLES])
    rules = [
        ("public", "order_%"),
        ("%", "sellers"),
        ("other", "%"),
        ("Public", "orders"),
    ]
    capture = ChangeCapture(source, str(tmp_path), rules=rules)
    capture.start()
    insert_demo_orders(source, 1)
    capture.poll()
    assert capture.landing.names("raw/public") == [
        "order_items",
        "order_payments",
        "sellers",
    ]

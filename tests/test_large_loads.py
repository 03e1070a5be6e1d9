"""Tests for the per-row and per-file overhead that dominates large loads, using synthetic data."""

import json

import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaMember

from tests.support import to_multiset
from wakeline.operators.timeline import Timeline, running_sum
from wakeline.sources.batch_files import read_batch_files, write_batch_files
from wakeline.tables import ORDERS


def test_write_batch_files_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    jvm_calls, original_call = [], JavaMember.__call__

    def jvm_call_spy(member, *args):
        jvm_calls.append(member.name)
        return original_call(member, *args)

    def count_jvm_calls(num_batches: int) -> int:
        df = spark.range(1, num_batches + 1).selectExpr(
            "id AS batch_no",
            "'orders' AS src_table",
            "string(id) AS row_key",
            "row_key order_id",
        )
        jvm_calls.clear()
        assert (
            write_batch_files(df, f"{tmp_path}/{num_batches}", [ORDERS.narrowed([])])
            == num_batches
        )
        return len(jvm_calls)

    monkeypatch.setattr(JavaMember, "__call__", jvm_call_spy)
    assert count_jvm_calls(2) + 100 > count_jvm_calls(202)
    files = read_batch_files(spark, f"{tmp_path}/202").collect()
    assert {name: json.loads(body) for name, body in files} == {
        f"batch_{n:05d}.json": {"orders": [{"order_id": str(n)}]} for n in range(1, 203)
    }


def test_slice_lookup_is_logarithmic_in_slice_count(spark, tiny_tasks, capsys):
    numbered_df = (
        Timeline.of(spark.range(200), [], ["id"]).measure(place=running_sum("1")).rows
    )
    numbered_df.explain("formatted")
    assert 0 < capsys.readouterr().out.count("<=") <= 24
    assert to_multiset(numbered_df) == to_multiset((n, n + 1) for n in range(200))

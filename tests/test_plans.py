"""Tests for physical plan properties that determine performance at scale."""

import re
from collections.abc import Callable

import pytest

from wakeline.queries.catalog import discover_queries

QUERIES = discover_queries()
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(spark, datasets, capsys) -> Callable[..., str]:
    def explain(name: str, mode: str = "formatted") -> str:
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", False)
        QUERIES[name](session, datasets["sample"]).explain(mode)
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting at the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_event_count_prunes_payload_column(plan_of):
    assert "ReadSchema: struct<src_table:string,op:string>" in plan_of(
        "check_events_by_table_op"
    )


def test_table_filter_is_pushed_down_and_payload_is_parsed_once(plan_of):
    plan = plan_of("orders_as_of")
    assert re.search(r"PushedFilters: .*EqualTo\(src_table,orders\)", plan)
    assert plan.count("from_json(") == 1


def test_window_group_limit_runs_before_single_shuffle(plan_of):
    nodes = operators(plan_of("orders_as_of"))
    assert nodes.count("Exchange") == 1
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("extract_typed_changes", 0),
        ("mirror_net_changes", 1),
        ("audit_rebuild_drift", 1),
    ],
)
def test_all_tables_are_processed_in_single_log_scan(plan_of, name, shuffles):
    nodes = operators(plan_of(name))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "capture_snapshot_diff",
        "check_live_counts",
        "extract_typed_changes",
        "flatten_replay_files",
        "mirror_net_changes",
        "orders_as_of",
        "reconcile_mirror_with_export",
    ],
)
def test_codegen_for_wide_rows_stays_within_jit_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= JIT_LIMIT


@pytest.mark.parametrize(
    "name", ["merge_outage_backlog", "orders_with_customer_at_purchase"]
)
def test_temporal_matching_uses_no_join_or_cartesian_product(plan_of, name):
    assert not [
        node for node in operators(plan_of(name)) if "Join" in node or "Product" in node
    ]

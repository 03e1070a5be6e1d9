"""Test each query against its DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_equals_sql, lower_size_thresholds
from wakeline.queries.catalog import discover_queries
from wakeline.queries.expected import get_sql_path

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
# Queries whose joins or windows have special handling for hot keys or large tables.
SKEW_AWARE_QUERIES = [
    "audit_late_changes",
    "cascade_delete_customers",
    "check_mirror_orphans",
    "check_op_sequences",
    "check_topic_image_chain",
    "column_change_counts",
    "csv_to_mirror_end_to_end",
    "customer_identity_groups",
    "enforce_foreign_keys",
    "merge_all_mirrors",
    "merge_outage_backlog",
    "merge_run_metrics",
    "order_facts",
    "order_status_transitions",
    "order_version_history",
    "orders_with_customer_at_purchase",
    "replay_batches_to_source",
    "replication_lag_by_day",
    "revenue_by_category",
    "seller_delivery_performance",
    "stream_stuck_orders",
    "sync_mirrors_stream",
]


@pytest.fixture(scope="class")
def comparisons(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the class's selected cases concurrently, since one small job leaves most cores idle."""

    def compare(name: str, dataset: str) -> int:
        query, data_dir = QUERIES[name], datasets[dataset]
        return assert_equals_sql(query(spark, data_dir), query, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
        if request.cls is TestLargeKeys:
            lower_size_thresholds(monkeypatch)
        yield {
            (case["name"], case["dataset"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


class TestResults:
    @pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, comparisons, name, dataset):
        row_count = comparisons[name, dataset].result()
        assert row_count or dataset == "empty"


class TestLargeKeys:
    @pytest.mark.parametrize("dataset", ["odd"])
    @pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
    def test_salting_and_slicing_preserve_results(self, comparisons, name, dataset):
        assert comparisons[name, dataset].result()


def test_only_estimates_and_schema_evolution_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_changed_keys",
        "approx_column_profile",
        "approx_hot_keys",
        "approx_lag_quantiles",
        "evolve_mirror_schema",
        "forecast_feed_volume",
        "predict_delivery_days",
    }

"""Test approximate queries against exact results, and models against baselines on holdout data."""

import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from statistics import mean, median

import pytest

from tests.support import to_multiset, day, select
from wakeline.functions.clock import moment
from wakeline.operators.changes import get_live_rows, with_commit_time
from wakeline.plans.forecasts import forecast_hourly_changes, predict_delivery_days
from wakeline.queries.catalog import discover_queries
from wakeline.sources.dataset import Dataset
from wakeline.tables import ORDERS

QUERIES = discover_queries()


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, samples: Path, datasets: dict[str, str]) -> str:
    return datasets.get(request.param, str(samples / "sf0.1"))


def approx_count(count: int) -> object:
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_changed_key_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT src_table, CAST(loaded_at AS DATE) AS day, count(*), count(DISTINCT row_key)
               FROM typed_events WHERE row_key IS NOT NULL GROUP BY src_table, ROLLUP (day)"""
    estimated = QUERIES["approx_changed_keys"](spark, data_dir).collect()
    expected = {row[:3]: approx_count(row[3]) for row in select(data_dir, exact_sql)}
    assert {row[:3]: row.changed_keys for row in estimated} == expected


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT src_table, column_name, count(cells) AS n, n - count(v), count(DISTINCT v)
               FROM (SELECT *, to_json(whole_row) ->> column_name AS v
                     FROM source_columns LEFT JOIN csv_lines USING (src_table))
               GROUP BY ALL"""
    estimated = QUERIES["approx_column_profile"](spark, data_dir).collect()
    expected = {row[:4]: approx_count(row[4]) for row in select(data_dir, exact_sql)}
    assert {row[:4]: row.distinct_values for row in estimated} == expected


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """SELECT src_table, list_sort(list(epoch(loaded_at - commit_ts)))
               FROM typed_events WHERE commit_ts IS NOT NULL GROUP BY ALL"""
    lags = dict(select(data_dir, exact_sql))
    estimated = QUERIES["approx_lag_quantiles"](spark, data_dir).collect()
    assert to_multiset(row[:2] for row in estimated) == to_multiset(
        (t, p) for t in lags for p in (50, 90, 95, 99)
    )
    for table, percentile, count, lag in estimated:
        min_rank = max(1, math.floor(count * (percentile - 0.5) / 100))
        max_rank = min(count, math.ceil(count * (percentile + 0.5) / 100))
        assert count == len(lags[table])
        assert (
            lags[table][min_rank - 1] - 1e-6 <= lag <= lags[table][max_rank - 1] + 1e-6
        )


def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, data_dir):
    exact_sql = """SELECT src_table, row_key, count(*) FROM typed_events
               WHERE row_key IS NOT NULL GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in select(data_dir, exact_sql)}
    total = sum(counts.values())
    estimates = {
        row[:2]: row.events
        for row in QUERIES["approx_hot_keys"](spark, data_dir).collect()
    }
    assert {key for key, count in counts.items() if count >= total * 0.001} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= total * 0.0005 >= abs(estimate - counts[key])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_volume_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, samples, size
):
    data_dir = str(samples / size)
    exact_sql = """SELECT src_table, date_trunc('hour', commit_ts), count(*)
               FROM typed_events GROUP BY ALL"""
    counts = defaultdict(int, {row[:2]: row[2] for row in select(data_dir, exact_sql)})
    forecast = QUERIES["forecast_feed_volume"](spark, data_dir).collect()
    assert len({row[:2] for row in forecast}) == len(forecast) == 7 * 72

    error = baseline_error = 0
    for table, hour, actual, predicted in forecast:
        assert actual == counts[table, hour] and predicted >= 0
        baseline = mean(
            counts[table, hour.replace(day=day_no)] for day_no in range(2, 12)
        )
        error = error + abs(predicted - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert error <= 1.1 * baseline_error


def test_volume_forecast_has_no_data_leakage(spark, datasets):
    events_df = with_commit_time(Dataset(spark, datasets["sample"]).events())
    date_bounds = [day(day_no).date() for day_no in (2, 12, 15)]
    forecasts = [
        to_multiset(
            forecast_hourly_changes(input_df.drop("commit_ts"), *date_bounds).drop(
                "actual_events"
            )
        )
        for input_df in (events_df, events_df.where(f"commit_ts < {moment(day(12))}"))
    ]
    assert forecasts[0] == forecasts[1]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_delivery_prediction_error_is_within_tolerance_of_median_baseline(
    spark, samples, size
):
    data_dir = str(samples / size)
    orders_sql = """SELECT
                   order_id,
                   epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400,
                   date_diff('day', order_purchase_timestamp, order_estimated_delivery_date),
                   order_delivered_customer_date < TIMESTAMP '2024-03-08'
               FROM live_rows WHERE order_purchase_timestamp IS NOT NULL"""
    training, holdout = defaultdict(list), {}
    for order_id, days, promised_days, is_training in select(data_dir, orders_sql):
        if is_training:
            training[promised_days].append(days)
        else:
            holdout[order_id] = (days, promised_days)
    medians = {promised_days: median(days) for promised_days, days in training.items()}
    global_median = median(days for group in training.values() for days in group)

    predictions = QUERIES["predict_delivery_days"](spark, data_dir).collect()
    assert sorted(row.order_id for row in predictions) == sorted(holdout)
    error = baseline_error = 0
    for order_id, actual, predicted in predictions:
        days, promised_days = holdout[order_id]
        assert actual == pytest.approx(days) and 0 <= predicted < math.inf
        if days is not None:
            error += abs(predicted - days)
            baseline_error += abs(medians.get(promised_days, global_median) - days)
    assert error <= 1.1 * baseline_error


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_predictions_are_finite_on_edge_case_and_empty_data(spark, datasets, dataset):
    for name in ("forecast_feed_volume", "predict_delivery_days"):
        rows = QUERIES[name](spark, datasets[dataset]).collect()
        assert all(0 <= row[-1] < math.inf for row in rows)


def test_delivery_predictions_are_null_without_training_data(spark, datasets):
    orders_df = get_live_rows(Dataset(spark, datasets["sample"]).events(), [ORDERS])
    predictions = predict_delivery_days(
        orders_df, trained_before=datetime(1900, 1, 1)
    ).collect()
    assert predictions and {row.predicted_days for row in predictions} == {None}

"""Simple, outlier-resistant forecasting models, trained and scored with aggregations and joins."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import moment, seconds_between
from wakeline.functions.sql import string_array
from wakeline.operators.changes import with_commit_time
from wakeline.operators.joins import join_with_salting
from wakeline.operators.rows import filter_by_tables
from wakeline.session import materialize
from wakeline.tables import ALL_TABLES, TableSpec, get_table_names

# A group's median outweighs the prior once the group has more than this many orders.
PRIOR_WEIGHT = 5
DELIVERY_INPUTS = (
    "order_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def forecast_hourly_changes(
    events: DataFrame,
    train_from: date,
    forecast_from: date,
    forecast_until: date,
    tables: Sequence[TableSpec] = ALL_TABLES,
) -> DataFrame:
    """Return actual and expected change counts per table and commit hour in the forecast period.

    The expected count is the interquartile mean of the training counts for the same hour of day,
    so a spike or outage during the training period does not distort the baseline.
    Training ends at ``forecast_from`` and the forecast at ``forecast_until``, both exclusive.
    """
    if not train_from < forecast_from <= forecast_until:
        raise ValueError("the forecast must follow at least one training day")
    start_ts = moment(datetime.combine(train_from, time()))
    training_days = (forecast_from - train_from).days
    total_days = (forecast_until - train_from).days
    hour_index_expr = f"24L * datediff(date(commit_ts), date({start_ts})) + hour(commit_ts) AS hour_no"
    hourly_counts = (
        with_commit_time(filter_by_tables(events, tables))
        .selectExpr("src_table", hour_index_expr)
        .where(f"hour_no >= 0 AND hour_no < {24 * total_days}")
        .groupBy("src_table", "hour_no")
        .count()
    )
    hour_spine = events.sparkSession.range(0, 24 * total_days, 1, 1).selectExpr(
        f"explode({string_array(get_table_names(tables))}) AS src_table",
        "id AS hour_no",
    )
    is_training = f"hour_no < {24 * training_days}"
    hour_window = "OVER (PARTITION BY src_table, hour_no % 24)"
    history_expr = f"sort_array(collect_list(IF({is_training}, count, NULL)) {hour_window}) AS history"
    trim_count = training_days // 4
    sample_size = training_days - 2 * trim_count
    trimmed_sum_expr = f"aggregate(slice(history, {trim_count + 1}, {sample_size}), 0L, (sum, n) -> sum + n)"
    return (
        hour_spine.join(hourly_counts, ["src_table", "hour_no"], "left")
        .fillna(0)
        .selectExpr("*", history_expr)
        .where(f"NOT {is_training}")
        .selectExpr(
            "src_table",
            f"timestampadd(HOUR, hour_no, {start_ts}) AS hour_start",
            "count AS actual_events",
            f"{trimmed_sum_expr} / {sample_size} AS expected_events",
        )
    )


def predict_delivery_days(orders: DataFrame, trained_before: datetime) -> DataFrame:
    """Predict the number of days from purchase to delivery.

    Trains on orders delivered before ``trained_before`` and scores the rest. The prior is based on
    the median ratio of actual to promised days. It is blended with the median of orders with the
    same promised days, which gains weight as that group grows. Features are limited to what is
    known at purchase time.
    """
    delivery_seconds_expr = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    promised_days_expr = (
        "datediff(date(order_estimated_delivery_date), date(order_purchase_timestamp))"
    )
    samples = orders.where("order_purchase_timestamp IS NOT NULL").selectExpr(
        "order_id",
        f"double({delivery_seconds_expr}) / 86400 AS actual_days",
        f"{promised_days_expr} AS promised_days",
        f"coalesce(string({promised_days_expr}), 'none') AS promise",
        f"(order_delivered_customer_date < {moment(trained_before)}) IS TRUE AS training",
    )
    samples = materialize(samples)
    training_set = samples.where("training")
    global_median, median_ratio = training_set.selectExpr(
        "percentile_approx(actual_days, 0.5)",
        "percentile_approx(IF(promised_days > 0, actual_days / promised_days, NULL), 0.5)",
    ).first()
    group_stats = training_set.groupBy("promise").agg(
        F.expr("count(*) AS size"),
        F.expr("percentile_approx(actual_days, 0.5) AS median"),
    )
    ratio_estimate = F.when(
        F.col("promised_days") > 0, F.col("promised_days") * F.lit(median_ratio)
    )
    prediction_expr = f"(nvl(size * median, 0) + {PRIOR_WEIGHT} * prior) / (nvl(size, 0) + {PRIOR_WEIGHT})"
    return (
        join_with_salting(
            samples.where("NOT training"),
            group_stats,
            "promise",
            "left",
            spread_by=["order_id"],
        )
        .withColumn(
            "prior", F.coalesce(ratio_estimate, F.lit(global_median)).cast("double")
        )
        .selectExpr(
            "order_id",
            "actual_days",
            f"IF({prediction_expr} < 0, 0D, {prediction_expr}) AS predicted_days",
        )
    )

"""Change feed audits: schema drift, missing or late-arriving changes, ingestion lag and key skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import seconds_between
from wakeline.functions.documents import is_json_object
from wakeline.functions.sql import is_in
from wakeline.operators.changes import (
    COMMIT_FIELD,
    COMMIT_ORDER,
    LOAD_ORDER,
    OP_FIELD,
    get_keyed_changes,
    get_valid_changes,
    with_commit_time,
)
from wakeline.operators.joins import join_null_safe
from wakeline.operators.quantiles import compute_exact_percentiles
from wakeline.operators.rows import filter_by_tables, union_by_name
from wakeline.operators.timeline import Timeline, lead_value, lag_value, running_max
from wakeline.plans.export_checks import SKETCH_BITS
from wakeline.session import create_literal_df, materialize
from wakeline.sources.topic import TOPIC_PREFIX, parse_table_changes
from wakeline.tables import ALL_TABLES, ROW_KEY_COLUMNS, ROW_ID_COLUMNS, TableSpec

# Up to one minute for CDC to write a file, plus up to ten minutes until the next load.
EXPECTED_LAG = timedelta(minutes=11)

_LOAD_DATE = "CAST(loaded_at AS DATE) AS load_date"
_LAG = f"{seconds_between('commit_ts', 'loaded_at')} AS lag"
_TASKS_PER_SKETCH = 256


def compute_schema_drift(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return event counts and first/last load times per table and declared or observed field."""
    load_range_aggs = [
        F.expr("min(first_loaded_at) AS first_loaded_at"),
        F.expr("max(last_loaded_at) AS last_loaded_at"),
    ]
    field_names_expr = (
        f"IF({is_json_object('payload')}, json_object_keys(payload), array())"
    )
    # There are few distinct payload schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        filter_by_tables(events, tables)
        .selectExpr("*", "loaded_at AS first_loaded_at", "loaded_at AS last_loaded_at")
        .groupBy("src_table", F.expr(f"{field_names_expr} AS fields"))
        .agg(F.expr("count(*) AS events"), *load_range_aggs)
    )
    # A null field name is a sentinel for the table's total event count.
    observed_fields = schema_counts.selectExpr(
        "* EXCEPT (fields)",
        "explode(array_union(fields, array(string(NULL)))) AS field_name",
    )
    declared_fields = create_literal_df(
        events.sparkSession,
        {"src_table": "string", "field_name": "string", "declared": "boolean"},
        [(table.name, name, True) for table in tables for name in table.columns],
    )
    field_stats = (
        union_by_name([observed_fields, declared_fields])
        .groupBy("src_table", "field_name")
        .agg(
            F.expr("count(declared) > 0 AS declared"),
            F.expr("coalesce(sum(events), 0) AS events_with"),
            *load_range_aggs,
        )
    )
    missing_count_expr = (
        "max(events_with) OVER (PARTITION BY src_table) - events_with AS events_without"
    )
    return field_stats.selectExpr(
        "* EXCEPT (first_loaded_at, last_loaded_at)",
        missing_count_expr,
        "first_loaded_at",
        "last_loaded_at",
    ).where(f"NOT {is_in('field_name', [OP_FIELD, COMMIT_FIELD])}")


def find_invalid_op_sequences(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Find events whose operation is unknown or invalid given the key's previous event.

    An invalid sequence suggests that changes were lost or redelivered.
    """
    changes = get_valid_changes(events, tables, columns=[], dated=True)
    timeline = Timeline.of(changes, ROW_KEY_COLUMNS, COMMIT_ORDER).measure(
        present=lag_value("op <> 'D'"), previous_event_id=lag_value("event_id")
    )
    finding_expr = """CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
                      WHEN present THEN IF(op = 'I', 'insert_of_present', NULL)
                      WHEN op = 'U' THEN 'update_of_absent'
                      WHEN op = 'D' THEN 'delete_of_absent' END AS finding"""
    findings = timeline.rows.selectExpr(
        "event_id", *ROW_ID_COLUMNS, finding_expr, "previous_event_id"
    )
    return findings.where("finding IS NOT NULL")


def find_late_changes(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Find changes loaded after a more recently committed change to the same row.

    ``still_last`` flags those that are last in load order and so overwrite the newer change.
    """
    changes = get_valid_changes(events, tables, columns=[], dated=True).drop("op")
    # Each load is ordered by commit time, so a greater running max must come from an earlier load.
    timeline = Timeline.of(changes, ROW_KEY_COLUMNS, LOAD_ORDER).measure(
        newer_commit_ts=running_max("commit_ts"), next_event_id=lead_value("event_id")
    )
    return timeline.rows.where("newer_commit_ts > commit_ts").selectExpr(
        "event_id",
        *ROW_ID_COLUMNS,
        "commit_ts",
        "newer_commit_ts",
        "next_event_id IS NULL AS still_last",
    )


def find_before_image_mismatches(
    messages: DataFrame, table: TableSpec, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Find a topic's updates and deletes whose before image is not the previous after image."""
    changes = parse_table_changes(messages, table, prefix).drop("commit_ts").distinct()
    keyed_changes = changes.selectExpr("*", *(f"image.{key}" for key in table.keys))
    timeline = Timeline.of(
        keyed_changes, ["partition_no", *table.keys], ["offset_no"]
    ).measure(earlier=lag_value("struct(offset_no, op, image)"))
    finding_expr = """CASE WHEN earlier IS NULL THEN 'no_predecessor'
                      WHEN earlier.op = 'D' THEN 'after_delete'
                      WHEN earlier.image <> before THEN 'image_mismatch' END AS finding"""
    findings = timeline.rows.where("op <> 'I'").selectExpr(
        "partition_no",
        "offset_no",
        *table.keys,
        finding_expr,
        "earlier.offset_no AS previous_offset_no",
    )
    return findings.where("finding IS NOT NULL")


def compute_daily_lag(
    events: DataFrame, lag_threshold: timedelta = EXPECTED_LAG
) -> DataFrame:
    """Compute exact percentiles of commit-to-load lag per table and load date."""
    group_keys = ["src_table", "load_date"]
    lags = with_commit_time(events).selectExpr("src_table", _LOAD_DATE, _LAG)
    lag_counts = materialize(lags.groupBy(*group_keys, "lag").count())
    totals = lag_counts.groupBy(*group_keys).agg(
        F.expr("sum(count) AS events"),
        F.expr("sum(IF(lag IS NULL, count, 0)) AS undated"),
        F.expr(
            f"sum(IF(lag > {lag_threshold.total_seconds()}, count, 0)) AS over_limit"
        ),
    )
    percents = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    percentiles = compute_exact_percentiles(
        lag_counts.where("lag IS NOT NULL"), group_keys, "lag", percents
    )
    return join_null_safe(totals, percentiles, group_keys, "left").selectExpr(
        *totals.columns, *(f"double({name}) AS {name}" for name in percents)
    )


def approx_lag_percentiles(
    events: DataFrame, percents: Sequence[int] = (50, 90, 95, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of commit-to-load lag per table in a single pass.

    The relative rank error is at most 1/``accuracy``.
    """
    lags = (
        with_commit_time(events)
        .where("commit_ts IS NOT NULL")
        .selectExpr("src_table", _LAG)
    )
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    percentiles = lags.groupBy("src_table").agg(
        F.expr("count(*) AS events"),
        F.expr(
            f"percentile_approx(double(lag), array({fractions}), {accuracy}) AS lags"
        ),
    )
    stack_args = ", ".join(
        f"{percent}, events, lags[{i}]" for i, percent in enumerate(percents)
    )
    return percentiles.selectExpr(
        "src_table",
        f"stack({len(percents)}, {stack_args}) AS (pct, events, lag_seconds)",
    )


def approx_count_changed_keys(
    events: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Estimate distinct changed keys per table and load date; a null date rolls up all dates."""
    changes = get_keyed_changes(events, tables).selectExpr(*ROW_ID_COLUMNS, _LOAD_DATE)
    daily_sketches = changes.groupBy("src_table", "load_date").agg(
        F.expr("count(*) AS events"),
        F.expr(f"hll_sketch_agg(xxhash64(row_key), {SKETCH_BITS}) AS sketch"),
    )
    rollup_input = daily_sketches.withColumn(
        "load_date", F.expr("explode(array(load_date, NULL))")
    )
    return rollup_input.groupBy("src_table", "load_date").agg(
        F.expr("sum(events) AS events"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS changed_keys"),
    )


def estimated_hot_keys(
    events: DataFrame,
    tables: Sequence[TableSpec] = ALL_TABLES,
    min_share: float = 0.001,
) -> DataFrame:
    """Return every key with at least ``min_share`` of the events, and none below half that share.

    Runs in a single pass with one frequent-items sketch per task group, so only the sketches are
    shuffled. The error in the summed counts is under ``min_share / 4`` of the total event count.
    """
    threshold = 0.75 * min_share
    max_items_tracked = int(16 / min_share)
    keys = get_keyed_changes(events, tables).selectExpr(
        "src_table || '|' || row_key AS key",
        f"spark_partition_id() DIV {_TASKS_PER_SKETCH} AS task_group",
    )
    sketches = keys.groupBy("task_group").agg(
        F.expr(
            f"approx_top_k(key, {max_items_tracked}, {max_items_tracked}) AS frequent"
        ),
        F.expr("struct(string(NULL) AS item, count(*) AS count) AS all_keys"),
    )
    # The total is stored under a null key. It is the largest count, so the limit always keeps it.
    top_counts = (
        sketches.selectExpr("inline(frequent || array(all_keys))")
        .groupBy("item")
        .agg(F.expr("sum(count) AS events"))
        .orderBy(F.desc("events"))
        .limit(int(2 / min_share))
        .selectExpr(
            "max(events) AS total", "collect_list(struct(item, events)) AS counts"
        )
    )
    return (
        top_counts.selectExpr("total", "inline(counts)")
        .where(f"item IS NOT NULL AND events >= total * {threshold}D")
        .selectExpr("split(item, '[|]', 2) AS key", "events")
        .selectExpr("key[0] AS src_table", "key[1] AS row_key", "events")
    )

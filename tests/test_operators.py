"""Test generic operators against plain Python on skewed data (one key has at least 1/3 of rows)."""

import hashlib
import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import to_multiset, frame
from wakeline.operators.asof import join_as_of
from wakeline.operators.components import find_connected_components
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.operators.latest import first_per_key, last_per_key
from wakeline.operators.merge import (
    NEVER_STORED,
    add_version_columns,
    merge_versions,
    to_mirror_rows,
    overlay_rows,
    overlay_versions,
)
from wakeline.operators.quantiles import compute_exact_percentiles
from wakeline.operators.rows import union_by_name
from wakeline.operators.sampling import sample_keys
from wakeline.operators.timeline import (
    Timeline,
    lead_value,
    lag_value,
    running_max,
    running_sum,
)
from wakeline.session import materialize


def generate_skewed_keys(rng: random.Random, count: int) -> list[str | None]:
    return [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]) for _ in range(count)
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_timeline_window_functions_match_python_reference(spark, request, sliced):
    if sliced:
        request.getfixturevalue("tiny_tasks")
    rng = random.Random(1)
    rows = [
        (
            key,
            rng.choice([None, 1, 2, 3]),
            index,
            rng.choice([None, rng.randrange(500)]),
        )
        for index, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] or 0, row[2]),
        )
        values = [row[3] for row in key_rows]
        sums = accumulate(value or 0 for value in values)
        maxima = accumulate(
            values, lambda acc, x: x if acc is None else max(acc, x or 0)
        )
        lag_and_lead = [None, *values], [*values[1:], None]
        expected += [
            (*row, *measures)
            for row, *measures in zip(key_rows, *lag_and_lead, sums, maxima)
        ]

    timeline = Timeline.of(
        frame(spark, "k string, t int, n int, v int", rows), ["k"], ["t", "n"]
    )
    result = timeline.measure(
        before=lag_value("v"),
        after=lead_value("v"),
        total=running_sum("v"),
        high=running_max("v"),
    )
    assert timeline.is_cut == sliced
    assert to_multiset(result.rows) == to_multiset(expected)


def test_timeline_slices_only_hot_keys(spark):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, -1, id) AS k", "id")
    sliced_df = Timeline.of(df, ["k"], ["id"], size=600_000).frame.where(
        "_slice IS NOT NULL"
    )
    slice_counts = sliced_df.groupBy("k", "_slice").count().collect()
    assert {row.k for row in slice_counts} == {-1}
    assert sum(row["count"] for row in slice_counts) == 200_000
    assert max(row["count"] for row in slice_counts) < 100_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_tasks, how):
    keys = [*generate_skewed_keys(random.Random(2), 200), *["hot orphan"] * 20]
    child_df = frame(spark, "row_key int, k string", list(enumerate(keys)))
    parent_df = frame(
        spark, "k string, v int", [("hot", 0), (None, 1), ("k1", 2), ("childless", 3)]
    )
    assert detect_hot_keys(child_df, "k")["hot"] > 8
    assert to_multiset(join_with_salting(child_df, parent_df, "k", how)) == to_multiset(
        child_df.join(parent_df, "k", how)
    )


@pytest.mark.parametrize("hot_key", ["'7'", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    key_expr = f"IF(id % 3 = 0, {hot_key}, string(id % 1000)) AS k"
    child_df = session.range(1_200_000).selectExpr("id AS row_key", key_expr)
    joined_df = join_with_salting(
        child_df, session.range(1000).selectExpr("string(id) AS k"), "k", "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) < 300_000


def test_first_and_last_per_key_sort_nulls_last(spark):
    df = frame(
        spark,
        "k string, t int",
        [("a", 1), ("a", None), ("a", 2), (None, 5), (None, 4)],
    )
    assert to_multiset(last_per_key(df, ["k"], ["t"])) == to_multiset(
        [("a", None), (None, 5)]
    )
    assert to_multiset(first_per_key(df, ["k"], ["t"])) == to_multiset(
        [("a", 1), (None, 4)]
    )


def test_as_of_join_returns_latest_state_at_or_before_probe_time(spark, tiny_tasks):
    rng = random.Random(3)

    def generate_rows(count: int) -> list[tuple]:
        times = [None, *range(15)]
        return [
            (key, rng.choice(times), n)
            for n, key in enumerate(generate_skewed_keys(rng, count))
        ]

    def get_state_as_of(key: str | None, time: int | None) -> int | None:
        states = [
            (t, n) for k, t, n in history if None not in (k, t, time) and k == key
        ]
        return max((state for state in states if state[0] <= time), default=(0, None))[
            1
        ]

    probes = generate_rows(120)
    history = generate_rows(150)
    joined_df = join_as_of(
        frame(spark, "k string, asked int, probe int", probes),
        frame(spark, "k string, t int, n int", history),
        key="k",
        probe_time="asked",
        probe_id="probe",
        history_order=["t", "n"],
    )
    expected = [
        (probe_id, get_state_as_of(key, time)) for key, time, probe_id in probes
    ]
    assert to_multiset(joined_df.select("probe", "found.n")) == to_multiset(expected)


def test_exact_percentiles_use_nearest_rank(spark, tiny_tasks):
    rng = random.Random(4)
    rows = [(key, rng.randrange(-20, 60)) for key in generate_skewed_keys(rng, 400)]
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for k, value in rows if k == key)
        expected.append(
            (key, *(values[math.ceil(len(values) * p / 100) - 1] for p in (50, 95)))
        )
    counts_df = materialize(
        frame(spark, "k string, v int", rows).groupBy("k", "v").count()
    )
    assert to_multiset(
        compute_exact_percentiles(counts_df, ["k"], "v", {"p50": 50, "p95": 95})
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark, tiny_tasks):
    nodes = [f"n{node_id:03d}" for node_id in random.Random(5).sample(range(250), 250)]
    chain = nodes[:150]
    star = nodes[150:240]
    ring = nodes[240:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), n) for n in star),
        *zip(ring, ring[1:] + ring),
    ]
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert to_multiset(
        find_connected_components(frame(spark, "a string, b string", edges * 2))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "size, top_k_limit", [(0, 10), (7, 10), (40, 10), (500, 10), (500, 500)]
)
def test_sample_keys_selects_smallest_hashes(
    spark, monkeypatch, tiny_tasks, size, top_k_limit
):
    monkeypatch.setattr("wakeline.operators.sampling.MAX_TOP_K", top_k_limit)
    keys = [f"é{number}" for number in range(100)]
    sorted_keys = sorted(
        keys, key=lambda key: hashlib.md5(f"9:{key}".encode()).hexdigest()
    )
    sampled_df = sample_keys(
        frame(spark, "row_key string", [(key,) for key in keys]), size, seed=9
    )
    assert to_multiset(sampled_df) == to_multiset(zip(sorted_keys, range(1, size + 1)))


def test_merge_versions_is_commutative_and_associative(spark):
    rng = random.Random(6)
    changes = [
        (key, rng.choice("UDD"), n, n, n)
        for n, key in enumerate(generate_skewed_keys(rng, 200))
    ]
    expected = {}
    for key, op, value, timestamp, _ in changes:
        if op != "D":
            expected[key] = (key, value, timestamp, False)
        elif key in expected:
            expected[key] = (key, expected[key][1], timestamp, True)

    def merge(versions_df: DataFrame) -> DataFrame:
        return merge_versions(versions_df, ["k"], ["stamp"])

    rng.shuffle(changes)
    schema = "k string, op string, v int, stamp int, n int"
    partial_dfs = [
        merge(add_version_columns(frame(spark, schema, changes[n::3]), "n"))
        for n in range(3)
    ]
    mirror_df = to_mirror_rows(merge(union_by_name(partial_dfs))).select(
        "k", "v", "stamp", "_deleted"
    )
    assert to_multiset(mirror_df) == to_multiset(expected.values())


def test_overlay_versions_matches_merge_without_shuffling_stored_rows(spark, capsys):
    def generate_versions(sequence_numbers: range) -> DataFrame:
        changes = [
            (rng.choice(keys), rng.choice("UD"), n % 3 or None, n, n)
            for n in sequence_numbers
        ]
        changes_df = frame(
            spark, "k string, op string, v int, stamp int, n int", changes
        )
        return materialize(
            merge_versions(add_version_columns(changes_df, "n"), ["k"], ["stamp"])
        )

    rng = random.Random(7)
    keys = [None, *map(str, range(80))]
    exists_filter = f"NOT ({NEVER_STORED})"
    stored_df = generate_versions(range(150)).where(exists_filter)
    updates_df = generate_versions(range(150, 250))
    result_df = overlay_versions(stored_df, updates_df, ["k"], ["stamp"])
    assert to_multiset(result_df) == to_multiset(
        merge_versions(stored_df.union(updates_df), ["k"], ["stamp"]).where(
            exists_filter
        )
    )
    result_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_overlay_rows_upserts_with_null_safe_keys(spark):
    stored_df = frame(spark, "k string, v int", [("a", 1), ("b", 1), (None, 1)])
    updates = [("a", None), ("c", 2), (None, 2)]
    result_df = overlay_rows(stored_df, frame(spark, "k string, v int", updates), ["k"])
    assert to_multiset(result_df) == to_multiset([("b", 1), *updates])

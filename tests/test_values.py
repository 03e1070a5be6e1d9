"""Tests for parsing CSV cells and payload fields. The malformed values are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Row, SparkSession

from tests.support import Event, day, frame, create_table_df
from wakeline.functions import clock
from wakeline.functions.paths import matches_rules
from wakeline.functions.sql import text
from wakeline.functions.values import CSV_NULLS, normalise_csv_null, parse_as
from wakeline.operators.changes import parse_changes
from wakeline.tables import ALL_TABLES, INT, MONEY, TIME

TIMESTAMP_CASES = {
    "2024-03-05 10:20:30": datetime(2024, 3, 5, 10, 20, 30),
    "2024-03-05T10:20:30.5Z": datetime(2024, 3, 5, 10, 20, 30, 500000),
    "2024-03-05 10:20:30.000001": datetime(2024, 3, 5, 10, 20, 30, 1),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29": datetime(2024, 2, 29),
    "0001-01-02": datetime(1, 1, 2),
    "9999-12-30 23:59:59": datetime(9999, 12, 30, 23, 59, 59),
    "1709634030": datetime(2024, 3, 5, 10, 20, 30),
    "1710037800123": datetime(2024, 3, 10, 2, 30, 0, 123000),
    "1709634030123456": datetime(2024, 3, 5, 10, 20, 30, 123456),
    "0000000001": datetime(1970, 1, 1, 0, 0, 1),
    **dict.fromkeys(
        ["2023-02-29", "2024-13-01", "0000-01-01", "2024-3-5", "2024", "", "now"]
    ),
    **dict.fromkeys(["2024-03-05 24:00:00", "2024-03-05 10:20:60", "2024-03-05 10:20"]),
    **dict.fromkeys(
        ["2024-03-05 10:20:30.", "2024-03-05 10:20:30.1234567", "2024-03-05Z"]
    ),
    **dict.fromkeys(
        ["2024-03-05 10:20:30+01:00", " 2024-03-05", "2024-03-05\n", "17096340301"]
    ),
}
INVALID_NUMBER_CASES = dict.fromkeys(
    ["", " 1", "1\n", "+1", "1e3", ".5", "5.", "1,5", "--1", "NaN", "١"]
)
INT_CASES = {
    **{
        "02": 2,
        "2.5": 3,
        "-2.5": -3,
        "-0.4": 0,
        "2.4" + "9" * 45: 2,
        "0" * 45 + "7": 7,
    },
    **{"2147483647.4": 2147483647, "-2147483648": -2147483648},
    **{
        "2147483647.5": None,
        "-2147483648.5": None,
        "9" * 45: None,
        **INVALID_NUMBER_CASES,
    },
}
AMOUNT_CASES = {
    **{
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "7": Decimal(7),
        "-0.001": 0,
    },
    **{
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        **INVALID_NUMBER_CASES,
    },
}


def evaluate(
    spark: SparkSession, data_type: str, values: Iterable, expression: str
) -> dict:
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.selectExpr("value", expression).collect())


def parse_payloads(spark: SparkSession, table: str, *payloads: str) -> list[Row]:
    events = [
        Event(n, table, "U", payload, "f", day(1)) for n, payload in enumerate(payloads)
    ]
    changes_df = parse_changes(create_table_df(spark, "cdc_events", events), ALL_TABLES)
    return sorted(changes_df.collect(), key=lambda change: change.event_id)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "kind, cases", [(TIME, TIMESTAMP_CASES), (INT, INT_CASES), (MONEY, AMOUNT_CASES)]
)
def test_parse_as_returns_typed_value_or_null(spark, ansi, kind, cases):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate(session, "string", cases, parse_as(kind, "value")) == cases


def test_csv_null_markers_require_exact_match(spark):
    non_null_cases = {value: value for value in ("na", " NA", "Null", " ", "0")}
    cases = {**dict.fromkeys(CSV_NULLS), **non_null_cases}
    assert evaluate(spark, "string", cases, normalise_csv_null("value")) == cases


def test_json_numbers_parse_without_precision_loss(spark):
    prices = {
        "12345678.9": Decimal("12345678.90"),
        "0.0005": Decimal(0),
        "1.004999999999999999999": Decimal(1),
        '"-2.345"': Decimal("-2.35"),
        '"\\u0037"': Decimal(7),
    }
    changes = parse_payloads(
        spark, "order_items", *(f'{{"price": {price}}}' for price in prices)
    )
    assert [change.price for change in changes] == list(prices.values())
    assert not any(change.has_bad_number for change in changes)


def test_flags_unparseable_numbers_but_not_json_null(spark):
    values = ["null", '"null"', '""', '"\\"1\\""', '"1.5E7"', "true", "[1]", '{"a": 1}']
    changes = parse_payloads(
        spark, "order_items", *(f'{{"price": {value}}}' for value in values)
    )
    assert [change.has_bad_number for change in changes] == [False] + [True] * 7
    assert {change.price for change in changes} == {None}


def test_fields_match_source_table_columns_by_exact_name(spark):
    payload = '{"order_id": 12, "Order_Status": "x", "price": "ten", "order_approved_at": "soon"}'
    (change,) = parse_payloads(spark, "orders", payload)
    assert (change.row_key, change.order_status, change.price) == ("12", None, None)
    assert (change.has_bad_number, change.unreadable_columns) == (
        False,
        ["order_approved_at"],
    )


def test_malformed_json_is_not_partially_parsed(spark):
    valid = '{"order_id": "a", "order_item_id": 1, "price": 2.5, "seller_id": "abc", "x": [1]}'
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [f"[{valid}]", valid.replace('"', "'"), valid.replace("2.5", "NaN")]
    assert {
        change.order_id for change in parse_payloads(spark, "order_items", *malformed)
    } == {None}


def test_invalid_number_takes_precedence_over_null_key(spark):
    changes = parse_payloads(
        spark, "order_items", '{"order_item_id": "x", "price": "y"}', '{"price": 1}'
    )
    assert [change.columns_at_fault for change in changes] == [
        ["order_item_id", "price"],
        ["order_id", "order_item_id"],
    ]


def test_string_literals_preserve_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "\\u0041",
        "${spark.app.name}",
        "100\\%",
        "a\nb",
        "`",
    ]
    assert list(spark.range(1).selectExpr(*map(text, values)).first()) == values


def test_interval_end_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 3, 10, 1, 59, 59, 999999): datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2): datetime(2024, 3, 10, 2, 10),
        datetime(1969, 12, 31, 23, 51): datetime(1970, 1, 1),
    }
    end_expr = clock.interval_end("value", timedelta(minutes=10))
    assert evaluate(spark, "timestamp_ntz", cases, end_expr) == cases


def test_include_rules_support_only_percent_wildcard(spark):
    names = [
        ("shop", "order_items"),
        ("shop", "orderXitems"),
        ("Shop", "order_a"),
        (None, None),
    ]
    matches = matches_rules("s", "t", [("sh%", "order_%")])
    rows = frame(spark, "s string, t string", names).select(matches).collect()
    assert [row[0] for row in rows] == [True, False, False, False]

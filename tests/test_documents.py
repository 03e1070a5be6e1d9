"""Tests that all JSON readers use the same strict parsing. Malformed documents are synthetic."""

import json
from decimal import Decimal

from tests.support import to_multiset, day, create_table_df
from wakeline.operators.changes import parse_changes
from wakeline.plans.feed_audits import compute_schema_drift
from wakeline.plans.replay import find_last_ready_batch
from wakeline.sources.batch_files import explode_batch_entries
from wakeline.sources.topic import TOPIC_PREFIX, decode_messages
from wakeline.tables import ITEMS, ORDERS, SELLERS


def make_malformed_variants(valid_json: str) -> list[str]:
    suffixes = [
        " junk",
        valid_json,
        f",{valid_json}",
        "}",
        "]}",
        ',"x":1',
        ",",
        ',{"_end":""}]}',
    ]
    invalid_number_variants = [
        f'{valid_json[:-1]}, "n": {number}}}'
        for number in ("01.5", "1.", "1.5.5", "1e")
    ]
    return [
        *(valid_json + suffix for suffix in suffixes),
        valid_json.replace('"', "'"),
        *invalid_number_variants,
    ]


def events(spark, table: str, payloads: list[str]):
    rows = [
        (n, table, "I", payload, "file", day(1)) for n, payload in enumerate(payloads)
    ]
    return create_table_df(spark, "cdc_events", rows)


def test_payload_must_be_exactly_one_json_object(spark):
    valid_json = '{"order_id": "a"}'
    events_df = events(
        spark, "orders", [f" {valid_json}\n", *make_malformed_variants(valid_json)]
    )
    parsed_df = parse_changes(events_df, [ORDERS]).where("order_id IS NOT NULL")
    assert to_multiset(parsed_df.select("event_id")) == to_multiset([(0,)])
    assert (
        compute_schema_drift(events_df, [ORDERS])
        .where("field_name = 'order_id'")
        .first()
        .events_with
        == 1
    )


def test_batch_files_and_topic_messages_use_strict_json_parsing(spark):
    body = '{"order_items": [{"price": 12345678.90, "order_id": 1.50}]}'
    files = [
        ("batch_00001.json", body),
        *(("batch_00002.json", b) for b in make_malformed_variants(body)),
    ]
    batches_df = create_table_df(spark, "replay_files", files)
    assert find_last_ready_batch(batches_df, 0) == 1
    entries_df = explode_batch_entries(batches_df).select("order_id", "price")
    assert to_multiset(entries_df) == to_multiset([("1.50", Decimal("12345678.90"))])

    after_image = '{"price":12345678.90,"note":"a\\":1.0"}'
    envelope = f'{{"op": "c", "after": {after_image}}}'
    values = [
        envelope,
        f'{{"payload": {envelope}}}',
        *make_malformed_variants(envelope),
    ]
    messages = [
        (f"{TOPIC_PREFIX}orders", 0, n, None, None, v) for n, v in enumerate(values)
    ]
    decoded_df = decode_messages(
        create_table_df(spark, "topic_messages", messages)
    ).where("status = 'ok'")
    assert to_multiset(decoded_df.select("offset_no", "image")) == to_multiset(
        [(0, after_image), (1, after_image)]
    )


def test_quoted_and_unquoted_numbers_preserve_literal_text(spark):
    expected_prices = {
        "1.50": Decimal("1.5"),
        "-0": Decimal(0),
        "1.5E1": None,
        "1e2": None,
        "1e999": None,
    }
    expected_prices |= {'{"a":[{"b":1.10}]}': None, ":1.50,": None}
    cases = [(json.dumps(text), text) for text in expected_prices] + [
        (t, t) for t in list(expected_prices)[:-1]
    ]
    payloads = [f'{{"seller_id" : {value}, "price":{value}}}' for value, _ in cases]
    items_df = parse_changes(events(spark, "order_items", payloads), [ITEMS])
    assert to_multiset(
        items_df.select("seller_id", "price", "has_bad_number")
    ) == to_multiset(
        (text, expected_prices[text], expected_prices[text] is None)
        for _, text in cases
    )
    sellers_df = parse_changes(events(spark, "sellers", payloads), [SELLERS])
    assert to_multiset(sellers_df.select("seller_id")) == to_multiset(
        (text,) for _, text in cases
    )

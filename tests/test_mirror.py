"""Tests for merge semantics, merge transactions and mirror maintenance."""

import json
import re

import pytest

from tests.support import make_event, select, create_table_df
from wakeline.plans.evolution import evolve_schema, infer_new_columns
from wakeline.plans.mirror_upkeep import archive_deleted, repair_mirror
from wakeline.plans.run_history import get_recent_task_runs
from wakeline.queries.mirror import evolve_mirror_schema
from wakeline.tables import ALL_TABLES, INT, MONEY, TEXT, TIME


def order(
    event_id: int, op: str, key: str | None, status: str | None = None, **timestamps
):
    return make_event(
        event_id, "orders", op, **timestamps, order_id=key, order_status=status
    )


def make_item_event(event_id: int, price: object, **timestamps):
    return make_event(
        event_id,
        "order_items",
        "U",
        **timestamps,
        order_id="a",
        order_item_id=1,
        price=price
    )


def test_infers_narrowest_lossless_type_for_new_columns(spark):
    fields = {
        "stars": ([1, "2", None], INT),
        "fee": ([1, 2.5], MONEY),
        "rate": ([1, 0.125], TEXT),
        "zip": (["01234", "56789"], TEXT),
        "seen_at": (["2024-03-01", "2024-03-02 10:00:00"], TIME),
        "unused": ([None], TEXT),
    }
    invalid_fields = {
        "Order_Status": "x",
        "two words": 1,
        "row_key": "x",
        "price": "not a number",
    }
    payloads = [
        {name: value} for name, (values, _) in fields.items() for value in values
    ]
    events = [
        make_event(1, "orders", "U", **payload)
        for payload in [*payloads, invalid_fields]
    ]
    inferred = infer_new_columns(
        create_table_df(spark, "cdc_events", events), ALL_TABLES
    )
    assert inferred == {
        "orders": {name: column_type for name, (_, column_type) in fields.items()}
    }


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_backfilled_values_match_source_event_payload(spark, datasets, dataset):
    def extract_field(payload: str, name: str) -> str | None:
        value = json.loads(payload).get(name)
        return value if value is None or isinstance(value, str) else json.dumps(value)

    cells = evolve_mirror_schema(spark, datasets[dataset]).collect()
    mirror_rows = select(
        datasets[dataset], "SELECT src_table, row_key, payload FROM per_load_mirror"
    )
    added_columns = {(cell.src_table, cell.column_name) for cell in cells}
    assert bool(added_columns) == bool(mirror_rows)
    assert {
        (cell.src_table, cell.row_key, cell.column_name): cell.value for cell in cells
    } == {
        (table, key, column): extract_field(payload, column)
        for table, key, payload in mirror_rows
        for evolved_table, column in added_columns
        if evolved_table == table
    }

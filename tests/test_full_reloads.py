"""Tests for full reloads of existing tables, using synthetic data."""

import re
from datetime import timedelta
from functools import partial

from tests.support import assert_equals_sql, to_multiset, frame, create_table_df
from wakeline.operators.cleaning import clean_export
from wakeline.operators.latest import last_per_key
from wakeline.operators.merge import overlay_rows
from wakeline.plans import mirror
from wakeline.plans.raw_log import RawLog
from wakeline.queries import capture
from wakeline.sources.keyed import KeyedTables
from wakeline.tables import ROW_ID_COLUMNS, SELLERS, TRANSLATIONS, get_column_types

COLUMNS = {"k": "string", "n": "int", "v": "string"}
OVERLAY_TABLES = KeyedTables(
    ["k"], lambda df: last_per_key(df, ["k"], ["n"]), "v IS NULL", overlay_rows
)


def test_two_full_loads_in_one_interval_are_each_parsed_once(
    spark, datasets, tiny_tasks, monkeypatch
):
    parsed_events = []
    original_screened_changes = mirror.screened_changes

    def screened_changes_spy(events, tables):
        parsed_events.extend(events.select("event_id", "row_no").collect())
        return original_screened_changes(events, tables)

    monkeypatch.setattr(mirror, "screened_changes", screened_changes_spy)
    monkeypatch.setattr(
        capture, "RawLog", partial(RawLog, interval=timedelta(days=3650))
    )
    monkeypatch.setattr("wakeline.plans.capture.FULL_LOAD_FILE_ROWS", 10, raising=False)
    query = capture.recapture_selected_tables
    assert assert_equals_sql(query(spark, datasets["odd"]), query, datasets["odd"])
    assert set(to_multiset(parsed_events).values()) == {1}
    assert max(event.row_no for event in parsed_events) == 10


def test_clean_export_shuffles_each_table_with_only_its_own_columns(spark, capsys):
    rows_by_table = {
        SELLERS: [
            ("a", "1", "x", "X"),
            ("a", "1", "x", "X"),
            ("b", "1", "x", "X"),
            ("b",) * 4,
        ],
        TRANSLATIONS: [("a", "one"), ("b", "two"), (None, "three")],
    }
    cleaned_df = clean_export(
        {
            t: create_table_df(spark, f"csv_{t.name}", rows)
            for t, rows in rows_by_table.items()
        }
    )
    cleaned_df.explain("formatted")
    partial_aggs = re.findall(
        r"partial_(?:any_value|first)\(.*", capsys.readouterr().out
    )
    assert partial_aggs and not any(
        "seller_city" in agg and "_english" in agg for agg in partial_aggs
    )
    assert cleaned_df.columns == [*ROW_ID_COLUMNS, *get_column_types(rows_by_table)]
    assert to_multiset(cleaned_df.select(*ROW_ID_COLUMNS)) == to_multiset(
        [(SELLERS.name, "a"), (TRANSLATIONS.name, "a"), (TRANSLATIONS.name, "b")]
    )

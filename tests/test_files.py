"""Tests for CSV exports, batch files and change files, using synthetic edge-case data."""

import csv
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.shop import EDGE_CASE_TEXTS
from tests.support import to_multiset, frame, create_table_df
from wakeline.functions.sql import schema_ddl
from wakeline.operators.rows import union_by_name
from wakeline.sources.batch_files import (
    explode_batch_entries,
    find_invalid_files,
    write_batch_files,
)
from wakeline.sources.change_files import list_change_files, read_change_files
from wakeline.sources.csv_files import read_csv, read_export, write_csv
from wakeline.sources.folder import Folder
from wakeline.tables import ORDER_TABLES, PAYMENTS, TRANSLATIONS, get_sql_types

TRANSLATIONS_CSV_TABLE = f"csv_{TRANSLATIONS.name}"


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    values = [
        *EDGE_CASE_TEXTS,
        None,
        "\r",
        "\r\n",
        "﻿marked",
        "nul\0",
        '""',
        '"a" b',
        "'",
        "\\N",
    ]
    rows = [(left, right) for left in values for right in values]
    write_csv(create_table_df(spark, TRANSLATIONS_CSV_TABLE, rows), f"{tmp_path}/out")
    expected = [(left or None, right or None) for left, right in rows]
    assert to_multiset(read_csv(spark, f"{tmp_path}/out", TRANSLATIONS)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_reads_externally_written_export(spark, tmp_path, line_end, encoding):
    rows = [("a", 'say "hi", twice'), ("two\nlines", " padded "), ("007", "back\\")]
    path = tmp_path / f"shop_{TRANSLATIONS.name}_dataset.csv"
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [TRANSLATIONS.columns, *rows]
        )
    assert to_multiset(
        read_export(spark, str(tmp_path), [TRANSLATIONS])[TRANSLATIONS]
    ) == to_multiset(rows)


def test_missing_file_or_mismatched_header_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=TRANSLATIONS.name):
        read_export(spark, str(tmp_path), [TRANSLATIONS])
    (tmp_path / "swapped.csv").write_text(
        ",".join(reversed(TRANSLATIONS.columns)) + "\na,b\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/swapped.csv", TRANSLATIONS).collect()


def test_each_batch_is_one_json_document_with_all_three_arrays(spark, tmp_path):
    columns = {"batch_no": "bigint", **get_sql_types(ORDER_TABLES)}
    rows = [
        {"batch_no": 1, "src_table": "orders", "row_key": 'a"\n', "order_id": 'a"\n'},
        {"batch_no": 1, "src_table": "orders", "row_key": "b", "order_id": "b"},
        {
            "batch_no": 1,
            "src_table": "order_payments",
            "payment_value": Decimal("2.50"),
        },
        {"batch_no": 123456, "src_table": "order_items", "order_item_id": 3},
    ]
    entries_df = frame(
        spark, schema_ddl(columns), [tuple(map(row.get, columns)) for row in rows]
    )
    output_dir = tmp_path / "two words"
    assert write_batch_files(entries_df, str(output_dir)) == 2

    batches = {path.name: json.loads(path.read_text()) for path in output_dir.iterdir()}
    first = batches.pop("batch_00001.json")
    last = batches.pop("batch_123456.json")
    assert not batches
    assert [order["order_id"] for order in first["orders"]] == ['a"\n', "b"]
    assert first["order_payments"] == [
        {**dict.fromkeys(PAYMENTS.columns), "payment_value": "2.50"}
    ]
    assert first["order_items"] == last["orders"] == last["order_payments"] == []


def test_malformed_array_or_entry_does_not_affect_other_entries(spark):
    body = {
        "orders": [7, {"order_id": "a"}],
        "order_items": "x",
        "order_payments": [{}],
    }
    files_df = create_table_df(
        spark, "replay_files", [("batch_00001.json", json.dumps(body))]
    )
    assert to_multiset(
        explode_batch_entries(files_df).select("src_table", "entry_no", "order_id")
    ) == to_multiset(
        [("orders", 1, None), ("orders", 2, "a"), ("order_payments", 1, None)]
    )


def test_invalid_batch_files_are_reported(spark):
    files = [
        ("batch_00001.json", "{}"),
        ("batch_1.json", "{}"),
        ("batch_00002.json", '{"orders"'),
    ]
    assert to_multiset(
        find_invalid_files(create_table_df(spark, "replay_files", files))
    ) == to_multiset(
        [("batch_1.json", "not_a_batch"), ("batch_00002.json", "not_a_json_object")]
    )


def test_reads_change_files_regardless_of_path_depth_name_or_schema(spark, tmp_path):
    files = {
        "raw/public/orders/a b+c%20.parquet": [
            {"id": "a", "n": 1},
            {"id": "b", "n": 2},
        ],
        "raw/public/orders/day=1/[b].parquet": [{"order_id": "c", "n": "now text"}],
        "raw/public/reviews/c.parquet": [{"odd name.": None, "score": 2.5}],
    }
    ignored_files = {
        "raw/ops/state/d.parquet": [{"id": 1}],
        "raw/public/orders/e.tmp": [{"id": 1}],
    }
    landing_dir = tmp_path / "public" / "the landing"
    for name, records in (files | ignored_files).items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(records), landing_dir / name)

    folder = Folder(spark, str(landing_dir))
    rows = union_by_name(
        read_change_files(list_change_files(folder, "public"), folder, "public")
    ).collect()
    assert {(row.file_path, row.row_no): json.loads(row.payload) for row in rows} == {
        (name, row_no): record
        for name, records in files.items()
        for row_no, record in enumerate(records, start=1)
    }

"""Tests for JDBC reads and writes, with Spark's JDBC reader and writer mocked in memory."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession

from tests.support import to_multiset, frame
from wakeline.functions.sql import schema_ddl
from wakeline.operators.cleaning import clean_export
from wakeline.operators.rows import filter_by_tables, union_by_name
from wakeline.plans.capture import ChangeCapture
from wakeline.plans.source_tables import SourceTables
from wakeline.session import materialize
from wakeline.sources.database import Database, build_partition_predicates
from wakeline.sources.dataset import Dataset
from wakeline.streaming.capture import follow_database
from wakeline.tables import ALL_TABLES, ITEMS, TRANSLATIONS, get_table_names

# The JDBC URL and password are dummy values for testing.
DATABASE = Database(
    "jdbc:example://nowhere/shop", {"password": "made-up"}, connections=3
)


@pytest.fixture
def held(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> dict[str, list[tuple]]:
    """Mock JDBC and return the in-memory rows by table name. All columns are read as strings."""
    tables: dict[str, list[tuple]] = {}
    schemas = {
        t.name: schema_ddl(dict.fromkeys(t.columns, "string")) for t in ALL_TABLES
    }

    def mock_jdbc_read(reader, url, table, predicates, properties):
        return union_by_name(
            frame(spark, schemas[table], tables[table]).where(p) for p in predicates
        )

    def mock_jdbc_write(writer, url, table, mode, properties):
        tables[table] = [tuple(row) for row in writer._df.collect()]

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_jdbc_write)
    return tables


@pytest.mark.parametrize("count", [1, 2, 7, 16])
def test_each_key_matches_exactly_one_partition_predicate(spark, count):
    keys = [
        "",
        " ",
        "0",
        "0000",
        "7fff",
        "8",
        "8000",
        "80001",
        "demo1",
        "Z",
        "ffff",
        "é",
    ]
    match_count_expr = " + ".join(
        f"int({predicate})" for predicate in build_partition_predicates("id", count)
    )
    assert to_multiset(
        frame(spark, "id string", [(key,) for key in keys]).selectExpr(match_count_expr)
    ) == {(1,): 12}


def test_inserts_parent_tables_first_and_repr_hides_credentials(spark, datasets, held):
    cleaned_df = materialize(clean_export(Dataset(spark, datasets["odd"]).export()))
    DATABASE.insert(cleaned_df)
    assert list(held) == get_table_names(ALL_TABLES)
    assert to_multiset(held["order_items"]) == to_multiset(
        filter_by_tables(cleaned_df, [ITEMS]).select(*ITEMS.columns)
    )
    assert "made-up" not in repr(DATABASE)


def test_database_capture_emits_full_load_then_net_changes(spark, tmp_path, held):
    capture = ChangeCapture(
        SourceTables(spark, f"{tmp_path}/copy", [TRANSLATIONS]), f"{tmp_path}/feed"
    )
    snapshots = [
        [("0 same", "a"), ("art", "a"), ("gone", "a")],
        [("0 same", "a"), ("art", None), ("new", "b")],
        [("0 same", "a"), ("art", None), ("new", "b")],
    ]
    for rows in snapshots:
        held[TRANSLATIONS.name] = rows
        follow_database(capture, DATABASE, every=None)
    full_load = [("I", *row) for row in snapshots[0]]
    changes = [("U", "art", None), ("I", "new", "b"), ("D", "gone", "a")]
    assert to_multiset(
        capture.read_feed().select("op", *TRANSLATIONS.columns)
    ) == to_multiset(full_load + changes)

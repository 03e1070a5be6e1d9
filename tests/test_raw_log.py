"""Tests for raw log ingestion, reloads, retention, validation and compaction."""

import json

import pytest
from pyspark.sql import DataFrame

from tests.support import to_multiset, select
from wakeline.operators.changes import deduplicate_per_load, get_valid_changes
from wakeline.operators.merge import merge_loads
from wakeline.plans.raw_log import (
    QUARANTINE_TABLE,
    compact_events,
    validate_events,
)
from wakeline.session import materialize
from wakeline.sources.dataset import Dataset
from wakeline.tables import ALL_TABLES, ROW_KEY_COLUMNS, get_column_types


def get_payload_order_ids(events_df: DataFrame) -> list[str]:
    return [
        json.loads(row.payload)["order_id"]
        for row in events_df.orderBy("event_id").collect()
    ]


def test_compaction_preserves_mirror_and_is_idempotent(spark, datasets):
    def build_mirror(events_df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_per_load(get_valid_changes(events_df, ALL_TABLES))
        return merge_loads(
            deduplicated_df, ROW_KEY_COLUMNS, list(get_column_types(ALL_TABLES))
        )

    events_df = Dataset(spark, datasets["odd"]).events()
    compacted_df = materialize(compact_events(events_df).select(*events_df.columns))
    assert compacted_df.count() < events_df.count() / 2
    assert to_multiset(build_mirror(compacted_df)) == to_multiset(
        build_mirror(events_df)
    )
    assert to_multiset(
        compact_events(compacted_df).select(*events_df.columns)
    ) == to_multiset(compacted_df)

"""Tests for multi-table transactions and scratch storage."""

import random
import shutil

import pytest

from tests.support import frame, local_path
from wakeline.operators.latest import last_per_key
from wakeline.session import materialize, scratch_scope
from wakeline.sources.keyed import KeyedTables

LATEST_PER_KEY_TABLES = KeyedTables(
    ["k"], lambda df: last_per_key(df, ["k"], ["n"]), removed="v IS NULL"
)
KEYED_COLUMNS = {"k": "string", "n": "int", "v": "string"}


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = local_path(materialize(spark.range(3)).inputFiles()[0]).resolve()
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()

"""Tests for suffix sorting and substring deduplication against reference implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset
from wakeline.llm.repeats import remove_duplicate_substrings
from wakeline.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter

_BYTE_FRAGMENTS = st.sampled_from(
    [b"\0", b"a", b"\xff", b"ab" * 40, b"\0" * 70, b"a" * 130]
)


def reference_result(texts: list[str | None], length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data, removed_offsets = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_offsets.update(range(start, start + length))
            seen.add(window)
        starts = sorted(
            offset for offset in removed_offsets if offset - 1 not in removed_offsets
        )
        ends = sorted(
            offset + 1
            for offset in removed_offsets
            if offset + 1 not in removed_offsets
        )
        retained_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        rows.append((doc_id, len(data), list(zip(starts, ends)), retained_bytes))
    return rows


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [None, 100])
@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(_BYTE_FRAGMENTS, max_size=12).map(b"".join), st.sampled_from([3, 50, 5000])
)
def test_concatenated_buckets_form_suffix_array(depth, text, bucket_size):
    buckets = SuffixSorter(text, depth, bucket_size).buckets(np.arange(len(text)))
    suffix_array = [start for bucket in buckets for start in bucket]
    assert sorted(suffix_array) == list(range(len(text)))
    assert [text[n:][:depth] for n in suffix_array] == sorted(
        text[n:][:depth] for n in suffix_array
    )


@pytest.mark.parametrize(
    "length, shard_bytes", [(100, 1 << 20), (100, 3000), (9, 3000)]
)
def test_removed_bytes_match_reference_implementation(
    spark, tiny_tasks, length, shard_bytes
):
    rng = random.Random(1)
    passage = generate_text(60, "passage", "fr")
    long_text = generate_text(8000, "long")
    base_text = generate_text(100, "exact")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a" * length,
        "b" * (length + 1),
        "\0" * 3000,
        "ha " * 900,
    ]
    texts += [
        base_text,
        f"#{base_text[: length - 1]}#",
        f"<{base_text[200 : 200 + length]}>",
        "é" * length,
    ]
    texts += [
        passage[:70],
        passage[70:],
        long_text,
        apply_random_edits(long_text, 30, 0),
        long_text,
        f"{base_text[300:]}|" * 2,
    ]
    texts += [
        f"{generate_text(9, n)} {passage[: rng.randrange(300)]} {generate_text(9, -n)}"
        for n in range(120)
    ]
    docs = with_conflicting_columns(
        create_texts_df(spark, list(enumerate(texts))[::-1]), "data", "kept", "start"
    )
    assert to_multiset(
        remove_duplicate_substrings(docs, length, shard_bytes)
    ) == to_multiset(reference_result(texts, length))


def test_null_and_duplicate_ids_are_ordered_deterministically(spark):
    text_a, text_b, text_c = (generate_text(40, n) for n in range(3))
    rows = [
        (-5, text_a),
        (None, text_a),
        (1, text_b),
        (1, text_b),
        (2, f"{text_c}!"),
        (2, f"{text_c}?"),
    ]
    lengths_df = remove_duplicate_substrings(create_texts_df(spark, rows)).selectExpr(
        "doc_id", "length(kept)"
    )
    expected = [
        (-5, 0),
        (None, len(text_a)),
        *[(1, len(text_b))] * 2,
        (2, len(text_c) + 1),
        (2, 1),
    ]
    assert to_multiset(lengths_df) == to_multiset(expected)


def test_texts_are_shuffled_only_once(spark, samples, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = session.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    remove_duplicate_substrings(docs, shard_bytes=600).explain()
    # Expect two scans: one feeds the shuffle and the other only hashes the texts.
    assert (
        len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", capsys.readouterr().out))
        == 2
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(create_texts_df(spark, [])).isEmpty()

"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    split_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame
from wakeline.llm import near_duplicates
from wakeline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wakeline.llm.sketches import Sketcher
from wakeline.llm.tiles import compare_tiles


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_groups(texts: list[str | None], sketcher: Sketcher) -> list[tuple]:
    shingle_sets = [shingle_set(text, sketcher.width) for text in texts]
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= sketcher.percent * len(left | right):
            min_group, max_group = sorted((groups[i], groups[j]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate copies at varying edit distances, a transitive chain and borderline pairs.

    The borderline pairs fall on either side of the similarity threshold.
    """
    original = generate_text(200, "original")
    chain = [generate_text(200, "chain")]
    for step in range(10):
        chain.append(apply_random_edits(chain[-1], 3, step))
    distinct_words = [f"w{n}" for n in range(102)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(original, n % 14, n) for n in range(160)),
        *reversed(chain),
        *(" ".join(distinct_words[:count]) for count in (102, 87)),
        *(" x".join(distinct_words[:count]) for count in (102, 86)),
        *("TWO\nwords", "É b c", "é b c", "two words two"),
        *(
            apply_random_edits(generate_text(30_000, "long"), edits, 0)
            for edits in (0, 300)
        ),
    ]


@pytest.mark.parametrize(
    "sketcher, block", [(Sketcher(3, 85), 6000), (Sketcher(), 250_000)]
)
def test_groups_match_brute_force_reference(spark, tiny_tasks, sketcher, block):
    texts = generate_near_duplicate_texts()
    docs = with_conflicting_columns(
        create_texts_df(spark, enumerate(texts)), "kept", "bands", "n_shingles"
    )
    assert to_multiset(find_near_duplicates(docs, sketcher, block)) == to_multiset(
        reference_groups(texts, sketcher)
    )


def test_large_cluster_is_compared_only_with_its_original(spark, monkeypatch):
    candidate_counts = []

    def spy_compare_tiles(candidates_df, sketcher):
        candidate_counts.append(candidates_df.count())
        return compare_tiles(candidates_df, sketcher)

    monkeypatch.setattr(near_duplicates, "compare_tiles", spy_compare_tiles)
    original = generate_text(200, "original")
    texts = [*(apply_random_edits(original, 4, n) for n in range(600)), original]
    groups_df = find_near_duplicates(
        create_texts_df(spark, enumerate(texts)), Sketcher(3, 85), 6000
    )
    assert to_multiset(groups_df.select("component_id")) == {(0,): len(texts)}
    assert sum(candidate_counts) < 1.2 * len(texts)


def test_odd_sketches_estimate_high_similarities_accurately():
    sketcher = Sketcher(3, 85)
    original = generate_text(1000, 1)
    texts = [apply_random_edits(original, edits, edits) for edits in range(100)]
    parity = np.array(
        sketcher.sketch(pa.array(texts)).field("parity").to_pylist()
    ).view(np.uint64)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    exact = np.array(
        [
            len(shingle_sets[0] & shingles) / len(shingle_sets[0] | shingles)
            for shingles in shingle_sets
        ]
    )
    estimates = sketcher.similarity(parity[0], parity)
    assert np.abs(estimates - exact)[exact >= 0.85].max() < 0.06
    assert (
        estimates[exact < 0.6].max()
        < sketcher.min_estimate
        < estimates[exact >= 0.85].min()
    )


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(100, 1)
    text_b = generate_text(100, 2)
    expected_rows = [(1, text_a), (None, text_a), (5, None), (6, "")]
    duplicate_rows = [
        (1, text_a),
        (2, apply_random_edits(text_a, 1, 0)),
        (2, text_b),
        (3, text_b),
        (5, None),
    ]
    docs = with_conflicting_columns(
        create_texts_df(spark, expected_rows + duplicate_rows), "kept", "component_id"
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert to_multiset(result_df.select("doc_id", "text", "kept")) == to_multiset(
        (*row, "given") for row in expected_rows
    )


def test_deduplication_handles_skewed_ids(spark, tiny_tasks, monkeypatch):
    keep_flags_df = frame(
        spark, "doc_id bigint, kept boolean", [(7, True), (8, False), (8, False)]
    )
    monkeypatch.setattr(
        near_duplicates, "find_near_duplicates", lambda docs, sketcher: keep_flags_df
    )
    skewed_rows = [
        (doc_id, generate_text(20, (doc_id, n)))
        for doc_id in (None, 7)
        for n in range(60)
    ]
    unique_rows = [(1, generate_text(20, 1)), (9, None)]
    duplicate_rows = [(8, text) for _, text in skewed_rows[-10:]]
    docs = create_texts_df(
        spark, [*skewed_rows, *skewed_rows, *unique_rows, *duplicate_rows]
    ).select("text", "doc_id")
    result_df = drop_near_duplicates(with_conflicting_columns(docs, "count", "_salt"))
    assert result_df.columns[:4] == ["text", "doc_id", "count", "_salt"]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        skewed_rows + unique_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_texts_df(spark, [])).isEmpty()

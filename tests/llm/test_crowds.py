"""Tests for handling oversized LSH band buckets. All texts are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    split_words,
    create_texts_df,
)
from wakeline.llm import near_duplicates
from wakeline.llm.crowds import bucket_by_rare_shingles
from wakeline.llm.sketches import Sketcher
from wakeline.llm.tiles import compare_tiles


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_all_similar_texts_share_a_bucket(spark, tiny_tasks, percent):
    rng = random.Random(percent)
    rows = [
        (n, " ".join(rng.sample("abcdefghijkl", rng.randint(1, 10))))
        for n in range(200)
    ]
    rows += [rows[0], rows[0], (1, rows[2][1]), *enumerate(EDGE_CASE_TEXTS * 2, 300)]
    buckets_by_doc = defaultdict(set)
    for row in bucket_by_rare_shingles(
        create_texts_df(spark, rows), Sketcher(1, percent)
    ).collect():
        buckets_by_doc[row.doc_id].add(row.bucket)
    word_sets = [(n, set(split_words(text))) for n, text in rows if split_words(text)]
    pairs = combinations(word_sets, 2)
    similar_pairs = [
        (m, n) for (m, a), (n, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert similar_pairs and all(
        buckets_by_doc[m] & buckets_by_doc[n] for m, n in similar_pairs
    )
    assert not any(buckets_by_doc[n] for n, text in rows if not split_words(text))


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    compared_ids = set()

    def spy_compare_tiles(candidates_df, sketcher):
        compared_ids.update(
            row.doc_id for row in candidates_df.select("doc_id").collect()
        )
        return compare_tiles(candidates_df, sketcher)

    monkeypatch.setattr(near_duplicates, "compare_tiles", spy_compare_tiles)
    texts = [
        f"{generate_text(150, 'passage')} {generate_text(50, n)}" for n in range(600)
    ]
    source_by_duplicate = {600 + n: n for n in range(5)} | {
        n: 7 for n in range(605, 660)
    }
    texts += [
        apply_random_edits(texts[source_id], 1, n)
        for n, source_id in source_by_duplicate.items()
    ]
    docs = create_texts_df(spark, list(enumerate(texts)))
    result_rows = near_duplicates.find_near_duplicates(
        docs, Sketcher(3, 85), crowd_size=20
    ).collect()
    assert {
        row.doc_id: row.component_id for row in result_rows if not row.kept
    } == source_by_duplicate
    assert len(compared_ids) < len(texts) / 3

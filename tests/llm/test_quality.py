"""Tests for per-document quality statistics and per-host boilerplate removal."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame
from wakeline.llm.quality import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    word_stats = (len(words), sum(map(len, words)))
    return (
        *word_stats,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        generate_text(49, 1),
        generate_text(50, 1),
        generate_text(300_000, 2),
    ]
    texts += [f"{'z ' * count}{generate_text(30, 3)}" for count in (30, 31)]
    texts += [
        "".join(rng.choices("ab é|\n\r  ", k=rng.randrange(300))) for _ in range(200)
    ]
    rows = [(n, f"host {n}", text) for n, text in enumerate(texts)] + [
        (None, None, None)
    ] * 2
    docs = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, rows), "kept", "n_words", "host", "line", "document"
    )
    result_df = apply_quality_rules(docs).select(
        "doc_id", "line", *STATISTIC_COLUMNS, "base_failed"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, "given", *reference_statistics(text)) for n, _, text in rows
    )


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(
    spark, tiny_tasks
):
    boilerplate = generate_text(70, "notice")
    rare_line = "A line in three documents"
    bodies = {n: generate_text(100 if n else 20, n) for n in range(40)}
    boilerplate_rows = [
        (n, "a", f"Page {n}0 of 99!\n{bodies[n]}\n\n---\n{boilerplate.upper()}")
        for n in range(2)
    ]
    boilerplate_rows += [
        (n, "a", f"page {n} OF 7\n{bodies[n]}\n\n---\n{boilerplate}")
        for n in range(2, 4)
    ]
    unchanged_rows = [
        (n, "a", f"{bodies[n]}\n{rare_line}\n{rare_line}") for n in range(4, 7)
    ]
    unchanged_rows += [(7, "b", f"{bodies[7]}\n{boilerplate}")]
    unchanged_rows += [(n, None, bodies[8]) for n in (8, 8, 9, 10, 11)]
    unchanged_rows += [
        (n, "large", bodies[n] + f"\n{rare_line}" * (n < 24)) for n in range(20, 40)
    ]
    docs = frame(spark, DOCS_SCHEMA, boilerplate_rows + unchanged_rows)
    result_df = apply_quality_rules(docs, limits=QualityThresholds(max_host_share=0.2))
    assert to_multiset(
        result_df.select("doc_id", "clean_text", "n_removed_lines", "kept")
    ) == to_multiset(
        [(n, f"{bodies[n]}\n\n---", 2, n > 0) for n in range(4)]
        + [(n, text, 0, True) for n, _, text in unchanged_rows]
    )


def test_large_duplicate_group_is_spread_across_partitions(spark, tiny_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    bodies = {n: generate_text(80, min(n, 10)) for n in range(400)}
    rows = [(n, "a", f"{text}\nAll rights reserved") for n, text in bodies.items()]
    docs = with_conflicting_columns(
        frame(session, DOCS_SCHEMA, rows), "_salt", "_salts", "copies"
    )
    result_df = apply_quality_rules(docs)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    cleaned_rows = result_df.selectExpr(
        "doc_id", "clean_text", "_salt", "spark_partition_id()"
    ).collect()
    assert to_multiset(row[:3] for row in cleaned_rows) == to_multiset(
        (n, text, "given") for n, text in bodies.items()
    )
    assert max(Counter(row[3] for row in cleaned_rows).values()) < len(rows) / 3


def test_empty_input_returns_empty_result(spark):
    assert apply_quality_rules(frame(spark, DOCS_SCHEMA, [])).isEmpty()

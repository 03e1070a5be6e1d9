"""Tests for rank-order language profiles against a reference implementation and held-out labels."""

import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame
from wakeline.llm import language
from wakeline.llm.language import (
    count_ngrams,
    identify_language,
    train_language_profiles,
)
from wakeline.llm.queries import predicted_languages, read_table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def rank_ngrams(text: str | None, top_k: int) -> list[str]:
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text or "")
    padded = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def reference_prediction(
    text: str | None, profiles: dict[str, list], profile_size: int, top_k: int
) -> tuple:
    if not (ngrams := rank_ngrams(text, top_k)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(g) - rank) if g in profile else profile_size
                for rank, g in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (profile_size * len(ngrams))


def test_predictions_match_reference_out_of_place_distance(spark):
    labelled = [
        (n, generate_text(200, n, lang), lang) for lang in SYLLABLES for n in range(3)
    ]
    labelled += [(None, None, "xx"), (9, "unlabelled", None), (10, "123", "yy")]
    profiles = train_language_profiles(
        frame(spark, LABELLED_SCHEMA, labelled), size=150
    )
    reference_profiles = {
        lang: rank_ngrams(
            " ".join(text for _, text, label in labelled if label == lang), 150
        )
        for lang in SYLLABLES
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "漢字",
        *(generate_text(n * n, n, lang) for lang in SYLLABLES for n in range(1, 9)),
    ]
    rows = [*enumerate(texts), (None, "the"), (None, "the")]
    docs = with_conflicting_columns(create_texts_df(spark, rows), "score", "lang_pred")
    predictions_df = identify_language(docs, profiles, top=60).select(
        "doc_id", "lang_pred", "score"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (n, *reference_prediction(text, reference_profiles, 150, 60))
        for n, text in rows
    )


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    text = generate_text(300, 1, "fr")
    expected = [part.tolist() for part in count_ngrams(text)]
    monkeypatch.setattr(language, "_WINDOW", 7)
    assert [part.tolist() for part in count_ngrams(text)] == expected


def test_held_out_accuracy_meets_threshold(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = predicted_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    profiles = train_language_profiles(frame(spark, LABELLED_SCHEMA, []))
    assert identify_language(create_texts_df(spark, []), profiles).isEmpty()
    predictions_df = identify_language(create_texts_df(spark, [(1, "text")]), profiles)
    assert to_multiset(predictions_df) == to_multiset([(1, "text", "und", 0.0)])
    with pytest.raises(ValueError, match="languages"):
        train_language_profiles(
            frame(spark, LABELLED_SCHEMA, [(n, "a", str(n)) for n in range(400)])
        )

"""Tests for domain posteriors and the sampling rates used to reach target mixture weights."""

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame
from wakeline.llm.domains import train_domain_model, predict_domains
from wakeline.llm.mixing import Mixture, mix_to_weights
from wakeline.llm.queries import DOMAIN_WEIGHTS, mixing_rates

SCORED_SCHEMA = "doc_id bigint, n_tokens bigint, posteriors array<double>"


def generate_scored_rows(count: int = 3000) -> list[tuple]:
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([1.2, 0.4, 0.2], count).tolist()
    return list(zip(range(count), rng.integers(1, 500, count).tolist(), posteriors))


def totals(mixture: Mixture, weight_column: str) -> np.ndarray:
    rows = mixture.rows.dropna(subset=["n_tokens", "posteriors"]).collect()
    return sum(
        row[weight_column] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_classifies_unseen_texts_and_splits_posteriors_for_mixed_texts(spark):
    labelled = [
        (generate_text(300, n, lang), lang) for lang in SYLLABLES for n in range(5)
    ]
    labelled += [
        (None, "en"),
        ("text", None),
        ("", "empty"),
        ("not asked for", "other"),
    ]
    training_df = frame(spark, "text string, domain string", labelled)
    model = train_domain_model(training_df, [*SYLLABLES, "empty"])
    assert model.domains == ("de", "en", "fr")

    texts = [
        generate_text(100_000 if lang == "de" else 40, "new", lang)
        for lang in model.domains
    ]
    texts += [None, "", f"{generate_text(100, 7, 'de')} {generate_text(100, 7, 'fr')}"]
    docs = with_conflicting_columns(
        create_texts_df(spark, enumerate(texts)), "posteriors"
    )
    rows = predict_domains(docs, model).orderBy("doc_id").collect()
    assert np.array([row.posteriors for row in rows[:3]]) == pytest.approx(
        np.eye(3), abs=0.01
    )
    assert [(row.n_tokens, row.posteriors) for row in rows[3:5]] == [
        (1, [1 / 3] * 3)
    ] * 2
    assert (
        min(rows[5].posteriors[0], rows[5].posteriors[2]) > 100 * rows[5].posteriors[1]
    )


def test_expected_and_sampled_token_totals_match_targets(spark):
    rows = [
        *generate_scored_rows(),
        (None, None, None),
        (None, 5, [0.0, 0.0, 1.0]),
        generate_scored_rows(1)[0],
    ]
    scored_df = with_conflicting_columns(
        frame(spark, SCORED_SCHEMA, rows), "rate", "copies"
    )
    mixture = mix_to_weights(scored_df, [4, 3, 3], total_tokens=400_000)
    assert mixture.targets == pytest.approx([160_000, 120_000, 120_000])
    assert totals(mixture, "rate") == pytest.approx(mixture.targets, rel=0.005)
    assert totals(mixture, "copies") == pytest.approx(mixture.targets, rel=0.05)
    min_rate, max_rate, total_copies = mixture.rows.selectExpr(
        "min(rate)", "max(rate)", "sum(copies)"
    ).first()
    assert (
        min_rate == 0 and 1 < max_rate <= 4 and mixture.sample().count() == total_copies
    )


def test_infeasible_target_is_capped_at_max_rate(spark):
    rows = [(n, 10, [1.0, 0.0] if n else [0.0, 1.0]) for n in range(101)]
    mixture = mix_to_weights(
        frame(spark, SCORED_SCHEMA, rows), [1, 1], total_tokens=1000, max_rate=2
    )
    assert mixture.expected == pytest.approx([500, 20], rel=0.005)
    default_budget_mixture = mix_to_weights(
        frame(spark, SCORED_SCHEMA, rows), [1, 1], max_rate=1
    )
    assert default_budget_mixture.expected == pytest.approx([9.5, 9.5], rel=0.005)


def test_skips_reweighting_without_rows_or_domains(spark):
    assert mix_to_weights(frame(spark, SCORED_SCHEMA, []), [1, 2]).sample().isEmpty()
    model = train_domain_model(frame(spark, "text string, domain string", []), ["en"])
    scored_df = predict_domains(create_texts_df(spark, [(1, "a")]), model)
    assert to_multiset(
        mix_to_weights(scored_df, []).rows.select("rate", "copies")
    ) == to_multiset([(1.0, 1)])


def test_sample_corpus_mixture_matches_production_weights(spark, samples):
    rates_df = mixing_rates(spark, str(samples / "sf0.01"))
    share_exprs = [
        f"sum(p_{name} * rate * n_tokens) / sum(rate * n_tokens)"
        for name in DOMAIN_WEIGHTS
    ]
    assert list(rates_df.selectExpr(*share_exprs).first()) == pytest.approx(
        list(DOMAIN_WEIGHTS.values()), abs=0.002
    )

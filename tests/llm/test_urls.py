"""Tests for URL allow/block rules and the URL classifier. All sites are fictitious."""

import pytest

from tests.llm.corpus import with_conflicting_columns, generate_words
from tests.support import to_multiset, frame
from wakeline.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_classifier

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "a.org"),
    Rule(ALLOW, "org", "/x/"),
]


def generate_labelled_urls(count: int, seed: str) -> list[tuple[str, bool]]:
    topics = [("casino", True), ("library", False), ("pills", True), ("garden", False)]
    names = enumerate(generate_words(count, seed))
    return [
        (
            (
                f"https://{name}.example/{topic}/{n}"
                if n % 3
                else f"http://{topic}{name}.test"
            ),
            label,
        )
        for n, name in names
        for topic, label in [topics[n % 4]]
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(200, "train"),
        (None, True),
        ("http://a.test", None),
    ]
    return train_url_classifier(frame(spark, LABELLED_SCHEMA, rows).coalesce(1))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "a.net/": ("", "", None, ALLOW),
        "http://A.NET/É?q#f": ("a.net", "/É", "net/", BLOCK),
        "http://É.net": ("É.net", "", None, ALLOW),
        "http://a.net?to=http://b.net/": ("a.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "\n://net/\n": ("net", "/\n", "net/", BLOCK),
        "x://m.example.net/en/1#a?b": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "x://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "x://a.org/x/": ("a.org", "/x/", "a.org/", BLOCK),
    }
    classified_df = classify_urls(
        frame(spark, "url string", [(url,) for url in expected]), None, RULES
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset((url, *row) for url, row in expected.items())


def test_classifier_accuracy_on_held_out_urls(spark, model):
    predictions = classify_urls(
        frame(spark, LABELLED_SCHEMA, generate_labelled_urls(200, "test")), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 196


def test_rules_override_model_and_edge_cases_are_handled(spark, model):
    expected = [
        ("http://casino.example.net/en/casino", ALLOW),
        (None, ALLOW),
        (None, ALLOW),
    ]
    expected += [(f"http://x.test/{'7' * 100_000}/casino/pills", BLOCK)]
    pages_df = frame(spark, "url string", [row[:1] for row in expected])
    pages_df = with_conflicting_columns(
        pages_df, "features", "probability", "prediction", "host", "verdict"
    )
    classified_df = classify_urls(pages_df, model, RULES).select(
        "url", "verdict", "features"
    )
    assert to_multiset(classified_df) == to_multiset(
        (*row, "given") for row in expected
    )
    assert classify_urls(frame(spark, "url string", []), model).isEmpty()


def test_single_class_training_data_returns_no_model(spark):
    assert (
        train_url_classifier(frame(spark, LABELLED_SCHEMA, [("http://a.test", True)]))
        is None
    )

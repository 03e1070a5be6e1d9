"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_texts_df, with_conflicting_columns
from tests.support import to_multiset
from wakeline.llm.pii import detect_pii
from wakeline.llm.queries import personal_data_report

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[-1] == kind for span in spans) for kind in REFERENCE_RULES]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_report_matches_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.c",
        "x.y+z@mail.example.org",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "😀",
        "é",
        "\n",
        "7",
    ]
    fragments += [
        "10.0.0.1",
        "256",
        "0000000000000000000001",
        "+1 (555) 010-9999",
        CARD_NUMBER,
        "0" * 14,
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1 " * 50_000,
        "é a@b.c " * 5000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)]
    create_texts_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = personal_data_report(spark, str(tmp_path)).drop("spans")
    assert to_multiset(report_df) == to_multiset(
        (n, *reference_report(text)) for n, text in enumerate(texts)
    )


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    texts = [*REDACTION_CASES, "version 1.2.3.4", "x 1.2.3.4", "server 1.2.3.4"]
    pii_df = detect_pii(create_texts_df(spark, enumerate(texts)))
    return {row.text: row for row in pii_df.collect()}


REDACTION_CASES = {
    "😀 a@b.c, é 10.0.0.1!": "😀 [EMAIL], é [IP]!",
    "1.2.3.4@host.example": "[EMAIL]",
    "to DE89 3704 0044 0532 0130 00.": "to [IBAN].",
    "BE68 5390 0754 7034 BIC": "[IBAN] BIC",
    "to DE88 3704 0044 0532 0130 00.": None,
    f"card {CARD_NUMBER} 12 25": "card [EMBEDDED_CARD] 12 25",
    "4111 1111 1111 1112": None,
    "call (555) 010-9999": "call [LOCAL_PHONE]",
    "sizes 555 010 9999": None,
    "call +1 (555) 010-9999": "call [PHONE]",
    "it is 219-09-9999": "it is [SSN]",
    "order 219-09-9999": None,
    "ssn 666-09-9999": None,
    "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IPV6] at 12:30:45",
    'token = "0123456789abcdef01234567"': 'token = "[SECRET]"',
    "see 0123456789abcdef01234567": None,
}


@pytest.mark.parametrize("text", REDACTION_CASES)
def test_redaction_respects_validators_and_context(judged, text):
    assert judged[text].redacted_text == (REDACTION_CASES[text] or text)


def test_context_adjusts_score_without_suppressing_base_pii_types(judged):
    scores = [
        judged[f"{word} 1.2.3.4"].pii_spans[0].score
        for word in ("version", "x", "server")
    ]
    assert scores == [0.25, 0.6, 0.95]
    assert [span.kind for span in judged["call +1 (555) 010-9999"].pii_spans] == [
        "phone"
    ]


def test_long_runs_avoid_deep_recursion_and_quadratic_time(spark):
    runs = ["1" * 200_000, "a" * 200_000 + "@", "1-" * 100_000 + "x"]
    docs = create_texts_df(spark, [(1, f"{run} x@y{'.z' * 50_000}") for run in runs])
    redacted_df = detect_pii(docs).select("redacted_text")
    assert to_multiset(redacted_df) == to_multiset((f"{run} [EMAIL]",) for run in runs)


def test_handles_edge_case_rows_without_shuffle_or_python_udf(spark, capsys):
    docs = create_texts_df(spark, [(None, None), (1, ""), (2, "a@b.c"), (2, "a@b.c")])
    pii_df = detect_pii(
        with_conflicting_columns(docs, "pii_spans", "redacted_text", "start")
    )
    assert to_multiset(
        pii_df.select("doc_id", "redacted_text", "start")
    ) == to_multiset(
        [(None, None, "given"), (1, "", "given"), *[(2, "[EMAIL]", "given")] * 2]
    )
    assert pii_df.limit(0).isEmpty()
    pii_df.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)

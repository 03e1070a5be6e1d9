"""Tests for quartile-bucket fuzzy hash digests and their distance score."""

from itertools import combinations, product

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    create_texts_df,
)
from tests.support import to_multiset, frame
from wakeline.llm.arrays import hash_multipliers
from wakeline.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    fingerprint,
    digest_similarity,
)


def compute_digests(spark, texts: list[str | None]) -> list[str]:
    digests_df = create_texts_df(spark, enumerate(texts)).select(
        "doc_id", fingerprint(F.col("text"))
    )
    return [digest for _, digest in sorted(digests_df.collect())]


def codes_in(digest: str) -> list[int]:
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[4:]
        for shift in (6, 4, 2, 0)
    ]


def plain_codes(text: str | None) -> list[int]:
    data = (text or "").encode() + bytes(4)
    counts = [0] * 256
    for (a, b), multiplier in zip(
        combinations(range(1, 5), 2), hash_multipliers(6).tolist()
    ):
        for i in range(len(data) - 4):
            triplet = data[i] | data[i + a] << 8 * a | data[i + b] << 8 * b
            counts[triplet * multiplier % 2**64 >> 56] += 1
    return [
        sum(count > sorted(counts)[rank] for rank in (63, 127, 191)) for count in counts
    ]


def reference_distance(left: str, right: str) -> int:
    checksum_diff, *diffs = (
        abs(a - b) for a, b in zip(bytes.fromhex(left[:8]), bytes.fromhex(right[:8]))
    )
    header_distance = bool(checksum_diff) + sum(
        diff if diff <= 1 else 12 * (diff - 1) for diff in diffs
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)] for a, b in zip(codes_in(left), codes_in(right))
    )
    return min(header_distance + body_distance, MAX_DISTANCE)


def test_digests_and_distances_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(4000, 1),
        generate_text(300, 2),
        generate_text(300, 2),
        generate_text(300, 3, "de"),
    ]
    digests = compute_digests(spark, texts)
    assert list(map(codes_in, digests)) == list(map(plain_codes, texts))
    assert digests[0] == digests[1] and digests[-2] == digests[-3]

    pairs = list(product(digests, repeat=2))
    pairs_df = frame(spark, "a string, b string", [*pairs, (None, digests[0])])
    assert to_multiset(
        pairs_df.select("*", digest_distance(F.col("a"), F.col("b")))
    ) == to_multiset(
        [
            *((a, b, reference_distance(a, b)) for a, b in pairs),
            (None, digests[0], None),
        ]
    )


def test_similarity_decreases_with_more_edits(spark):
    original = generate_text(400, 1)
    texts = [
        *(apply_random_edits(original, n, n) for n in (0, 2, 20, 100)),
        generate_text(400, 1, "fr"),
    ]
    digests = compute_digests(spark, texts)
    scores_df = spark.range(1).select(
        *(digest_similarity(F.lit(digests[0]), F.lit(d)) for d in digests)
    )
    scores = list(scores_df.first())
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.85 and 0 <= scores[-1] < 0.2


def test_long_text_is_not_truncated_and_empty_input_returns_no_digests(spark):
    prefix = generate_text(200_000, 1)
    left, right = compute_digests(
        spark,
        [prefix + generate_text(20_000, 2), prefix + generate_text(20_000, 2, "fr")],
    )
    assert codes_in(left) != codes_in(right)
    assert compute_digests(spark, []) == []

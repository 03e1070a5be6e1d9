"""Fixed-size locality-sensitive digests for fuzzy text matching.

Based on Oliver et al., "TLSH - A Locality Sensitive Hash" (2013). Triplets from each five-byte
sliding window are hashed into buckets, and each bucket's count is quantized to its quartile.
"""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.arrays import sliding_word_view, hash_multipliers
from wakeline.llm.columns import let
from wakeline.llm.tasks import map_texts, to_utf8_bytes

BUCKETS = 256
# Expected total bucket distance between two digests with independent quartiles.
MAX_DISTANCE = BUCKETS * 13 // 8

# Select a window's first byte and two of the next four, so no triplet is counted twice.
_TRIPLET_MASKS = np.array(
    [[0xFF | 0xFF << 8 * a | 0xFF << 8 * b] for a, b in combinations(range(1, 5), 2)],
    np.uint64,
)
_MULTIPLIERS = hash_multipliers(len(_TRIPLET_MASKS))[:, None]
_BLOCK_BYTES = 1 << 13
_HEADER_DIGITS = 8
_HEADER_PENALTY = 12
_LOW_BITS_MASK = 0x55555555


def fingerprint(text: Column) -> Column:
    """Return the digest of the full text's UTF-8 bytes as 72 hex digits.

    The digest has one byte each for a checksum, the log of the length and the quartile ratios
    Q1/Q3 and Q2/Q3, followed by two bits per bucket. A count on a quartile boundary goes in the
    lower quartile. Equal texts have equal digests, any length is supported, and null is treated as
    empty text. The result is a Column expression that does not read or modify other columns.
    """
    return map_texts(text, _compute_digests, "string")


def digest_distance(left: Column, right: Column) -> Column:
    """Return the digest distance: 0 if equal, at most ``MAX_DISTANCE``, null if either is null."""

    def diff_header_byte(index: int) -> Column:
        return F.abs(
            _parse_hex_field(left, 2 * index, 2) - _parse_hex_field(right, 2 * index, 2)
        )

    def apply_penalty(diff: Column) -> Column:
        """Penalize differences above 1; a difference of 1 may be due to rounding."""
        return F.when(diff <= 1, diff).otherwise((diff - 1) * _HEADER_PENALTY)

    def add_word_distance(acc: Column, start: Column) -> Column:
        words = F.array(
            _parse_hex_field(left, start, 8), _parse_hex_field(right, start, 8)
        )
        return acc + let(words, lambda pair: _bucket_distance(pair[0], pair[1]))

    checksum_distance = (diff_header_byte(0) != 0).cast("bigint")
    header_distance = checksum_distance + sum(
        let(diff_header_byte(i), apply_penalty) for i in (1, 2, 3)
    )
    word_offsets = F.lit(list(range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 2, 8)))
    distance = F.least(
        F.aggregate(word_offsets, header_distance, add_word_distance),
        F.lit(MAX_DISTANCE),
    )
    return F.when(left.isNotNull() & right.isNotNull(), distance)


def digest_similarity(left: Column, right: Column) -> Column:
    """Convert ``digest_distance`` to a similarity score from 0 (unrelated) to 1 (equal)."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _parse_hex_field(digest: Column, start: Column | int, digits: int) -> Column:
    return F.conv(F.substring(digest, start + 1, digits), 16, 10).cast("bigint")


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the absolute quartile differences over 16 buckets, scoring a difference of 3 as 6."""
    diff_bits = left.bitwiseXOR(right)
    low, high = (
        F.shiftright(diff_bits, bit).bitwiseAND(_LOW_BITS_MASK) for bit in (0, 1)
    )
    both = low.bitwiseAND(high)
    inner = both.bitwiseAND(left.bitwiseXOR(F.shiftright(left, 1)))
    # Quartiles 0 and 3 differ in both bits, but so do 1 and 2, which must score only 1.
    counts = [F.bit_count(bits) for bits in (low, high, both, inner)]
    return counts[0] + 2 * counts[1] + 3 * counts[2] - 5 * counts[3]


def _compute_digests(texts: pa.Array) -> pa.Array:
    encoded_texts = to_utf8_bytes(texts)
    counts = np.array([_count_triplets(text) for text in encoded_texts]).reshape(
        -1, BUCKETS
    )
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = sum((counts > quartiles[:, [n]]).astype(np.uint8) for n in range(3))
    digests = np.column_stack(
        [
            [zlib.crc32(text) & 0xFF for text in encoded_texts],
            [((len(text) + 1) ** 2).bit_length() - 1 for text in encoded_texts],
            16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
            sum(codes[:, n::4] << 6 - 2 * n for n in range(4)),
        ]
    )
    return pa.array(
        [row.tobytes().hex() for row in digests.astype(np.uint8)], pa.string()
    )


def _count_triplets(data: bytes) -> np.ndarray:
    windows = sliding_word_view(data + bytes(8), len(data))
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _BLOCK_BYTES):
        buckets = windows[start : start + _BLOCK_BYTES].copy() & _TRIPLET_MASKS
        buckets *= _MULTIPLIERS
        buckets >>= 56
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=BUCKETS)
    return counts

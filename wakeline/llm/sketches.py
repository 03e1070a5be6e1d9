"""MinHash LSH bands for finding candidate pairs, and odd sketches for estimating their similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two texts cancel in the XOR of their sketches, so its population count measures only the samples
that differ. The estimate is most accurate for highly similar texts.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wakeline.llm.arrays import sizes_to_offsets, hash_multipliers, splitmix64_mix
from wakeline.llm.tasks import to_struct_array
from wakeline.llm.words import Shingles, Words

SKETCH_FIELDS = {
    "n_shingles": "bigint",
    "set_digest": "string",
    "bands": "array<bigint>",
    "parity": "array<bigint>",
}

_BLOCK_SHINGLES = 256
_SCREEN_DEVIATIONS = 5


@dataclass(frozen=True)
class Sketcher:
    """Sketches ``width``-word shingle sets to find pairs with Jaccard similarity >= ``percent``.

    A pair exactly at the threshold shares no band with probability at most ``miss_rate``, and fails
    the odd-sketch prefilter about as rarely. Both false negative rates drop quickly above it.
    """

    width: int = 5
    percent: int = 80
    samples: int = 384
    bits: int = 1024
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 10 <= self.percent <= 100 or self.bits % 64:
            raise ValueError(
                "needs a positive width, 10 to 100 percent and whole 64-bit words"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and band size, using the largest size that satisfies ``miss_rate``."""
        for band_size in range(self.samples, 0, -1):
            band_miss_rate = 1 - (self.percent / 100) ** band_size
            for n_bands in range(1, self.samples // band_size + 1):
                if band_miss_rate**n_bands <= self.miss_rate:
                    return n_bands, band_size
        raise ValueError("too few samples for this miss rate")

    @cached_property
    def min_estimate(self) -> float:
        """The prefilter cutoff for estimates: five standard deviations below the threshold."""
        threshold = self.percent / 100
        load = 8 * self.samples * (1 - threshold) / self.bits
        sampling_variance = threshold * (1 - threshold) / self.samples
        collision_variance = (
            self.bits * (math.exp(load) - 1 - load) / (16 * self.samples**2)
        )
        margin = _SCREEN_DEVIATIONS * math.sqrt(sampling_variance + collision_variance)
        # The errors are symmetric in the population count, not in its logarithm.
        scale = self.bits / (4 * self.samples)
        return (
            threshold + scale * math.log1p(-margin / scale) if margin < scale else 0.0
        )

    def similarity(self, parity: np.ndarray, other_parities: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one odd sketch and each of the others."""
        odd_bits = np.bitwise_count(parity ^ other_parities).sum(axis=1)
        even_excess = np.maximum(1 - 2 * odd_bits / self.bits, 1 / self.bits)
        return np.maximum(1 + self.bits * np.log(even_excess) / (4 * self.samples), 0)

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles(Words.of(pc.ascii_lower(texts)), self.width)

    def hashed_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of each text's distinct shingles."""
        shingles = self.shingles(texts)
        sets = shingles.sets(shingles.hashes())
        offsets = sizes_to_offsets([len(hashes) for hashes in sets])
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``SKETCH_FIELDS``. Identical shingle sets have the same digest."""
        shingles = self.shingles(texts)
        sets = shingles.sets(shingles.hashes())
        salts = hash_multipliers(self.samples)
        multipliers = salts.astype(np.uint32)
        minhashes = np.array(
            [_compute_minhashes(hashes, multipliers) for hashes in sets], np.uint64
        )
        salted = splitmix64_mix(minhashes + salts)
        n_bands, band_size = self.banding
        bands = (
            salted[:, : n_bands * band_size].reshape(-1, n_bands, band_size).sum(axis=2)
        )
        bit_idx = (salted % self.bits).astype(int) + np.arange(len(sets))[
            :, None
        ] * self.bits
        parity = np.packbits(
            np.bincount(bit_idx.ravel(), minlength=len(sets) * self.bits) & 1
        )
        return to_struct_array(
            n_shingles=np.array([len(hashes) for hashes in sets]),
            set_digest=pa.array(
                [xxhash.xxh3_128_hexdigest(hashes.tobytes()) for hashes in sets]
            ),
            bands=_to_list_array(bands.ravel().view(np.int64), n_bands),
            parity=_to_list_array(parity.view(np.int64), self.bits // 64),
        )


def _compute_minhashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation (a multiplication by an odd number)."""
    values = (hashes.astype(np.uint32) | 1)[:, None]
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _BLOCK_SHINGLES):
        permuted = values[start : start + _BLOCK_SHINGLES] * multipliers
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


def _to_list_array(values: np.ndarray, list_size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, list_size), values)

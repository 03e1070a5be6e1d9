"""Window anchors: minimizer hashes always shared by equal text windows, and often by adjacent ones.

A window's anchor is the minimum hash of its k-grams (Schleimer et al., "Winnowing", 2003).
Consecutive windows with the same anchor form a *segment*.
"""

import numpy as np

from wakeline.llm.arrays import (
    sliding_word_view,
    changes,
    hash_multipliers,
    concat_ranges,
)

MIN_WINDOW_BYTES = 8
MAX_SEGMENT_WINDOWS = 1024

_POSITION_BITS = 16
_BLOCK_WINDOWS = 1 << 14
MAX_WINDOW_BYTES = (1 << _POSITION_BITS) - _BLOCK_WINDOWS

_POSITIONS = np.arange(1 << _POSITION_BITS, dtype=np.uint64)
_MULTIPLIERS = hash_multipliers(3)


def split_into_segments(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Group each text's sliding windows of ``length`` bytes into segments.

    Each segment has a ``text`` index, an ``anchor``, the ``start`` offset of its first window and
    a count of ``windows``. It is ``periodic`` if it contains its anchor more than once; only
    periodic segments can contain duplicate windows.
    """
    blocks = [
        (
            text_index,
            start,
            _compute_minimizers(
                text[start : start + _BLOCK_WINDOWS + length - 1], length
            ),
        )
        for text_index, text in enumerate(texts)
        for start in range(0, len(text) - length + 1, _BLOCK_WINDOWS)
    ]
    text_indices, starts, hashes = zip(
        *blocks, (0, 0, np.empty(0, np.uint64)), strict=True
    )
    block_offsets = np.cumsum([0, *map(len, hashes)])[:-1]
    minimizers = np.concatenate(hashes)

    is_segment_start = changes(minimizers >> _POSITION_BITS)
    is_segment_start[block_offsets[:-1]] = True
    offsets = np.flatnonzero(is_segment_start)
    sizes = np.diff(offsets, append=len(minimizers))
    is_periodic = minimizers[offsets] != minimizers[offsets + sizes - 1]

    n_splits = -(-sizes // MAX_SEGMENT_WINDOWS)
    offsets = (
        np.repeat(offsets, n_splits)
        + concat_ranges(np.zeros_like(n_splits), n_splits) * MAX_SEGMENT_WINDOWS
    )
    block_ids = np.searchsorted(block_offsets, offsets, side="right") - 1
    return {
        "text": np.array(text_indices)[block_ids],
        "anchor": (minimizers[offsets] >> _POSITION_BITS).astype(np.int64),
        "start": (
            np.array(starts)[block_ids] + offsets - block_offsets[block_ids]
        ).astype(np.int32),
        "windows": np.diff(offsets, append=len(minimizers)).astype(np.int32),
        "periodic": np.repeat(is_periodic, n_splits),
    }


def _compute_minimizers(data: bytes, length: int) -> np.ndarray:
    """Return each window's anchor, with the anchor's leftmost position packed into the low bits.

    The k-grams are at most 32 bytes, and at most a third of the window if it is long enough.
    Shorter k-grams would repeat by chance, and longer ones would produce more segments.
    """
    hashes = sliding_word_view(data, len(data) - 7) * _MULTIPLIERS[0]
    kgram_bytes = 8
    for multiplier in _MULTIPLIERS[1:]:
        if 6 * kgram_bytes <= length:
            hashes ^= hashes >> 32
            hashes = (
                hashes[:-kgram_bytes] * multiplier + hashes[kgram_bytes:]
            ) * multiplier
            kgram_bytes *= 2
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | _POSITIONS[: len(hashes)]
    covered = 1
    kgrams_per_window = length - kgram_bytes + 1
    while step := min(covered, kgrams_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return minimizers

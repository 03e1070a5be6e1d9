"""Plan which chunk lengths are packed into each sequence, using only the length histogram.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Its cost depends on the sequence capacity, not on the number of chunks.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

TRIPLES_PER_LENGTH = 12
FIT_STEPS = 250


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count per pattern of lengths, such that every chunk has exactly one slot.

    ``histogram[n]`` is the number of chunks of length n, for n up to the sequence capacity.
    """
    available, plan = histogram.copy(), Counter()
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_pattern_counts(patterns, histogram)
    # An optimum exists with no more patterns than lengths, and fewer patterns reduce rounding loss.
    patterns = patterns[
        np.argsort(-repeats, kind="stable")[: np.count_nonzero(histogram)]
    ]
    for lengths, fitted_count in zip(
        patterns.tolist(), fit_pattern_counts(patterns, histogram), strict=True
    ):
        _allocate_pattern(
            tuple(filter(None, lengths)), round(fitted_count), available, plan
        )
    while available.any():
        _allocate_pattern(
            _best_fit_pattern(available), int(available.max()), available, plan
        )
    return plan


def find_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return zero-padded rows of up to three observed lengths that fill a sequence exactly.

    There are over a million triples for 4096 tokens, and most are interchangeable. Only a few are
    sampled per longest length, spaced evenly over the ways to split the remaining space.
    """
    capacity = len(histogram) - 1
    patterns = []
    for longest in np.flatnonzero(histogram).tolist():
        free_space = capacity - longest
        if free_space == 0 or (free_space <= longest and histogram[free_space]):
            patterns.append((longest, free_space, 0))
        mid_lengths = _find_exact_fit_pairs(histogram, free_space)
        mid_lengths = mid_lengths[mid_lengths <= longest]
        stride = len(mid_lengths) // TRIPLES_PER_LENGTH + 1
        patterns += [
            (longest, m, free_space - m)
            for m in mid_lengths[longest % stride :: stride].tolist()
        ]
    return np.array(patterns, np.int64).reshape(-1, 3)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts by sparse non-negative least squares (accelerated projected gradient).

    Residuals are measured in tokens, since short chunks are easy to place.
    """
    slot_lengths = np.ascontiguousarray(patterns.T)
    weights = np.arange(len(histogram), dtype=float) ** 2

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        used = np.bincount(
            slot_lengths.ravel(), np.tile(repeats, len(slot_lengths)), len(histogram)
        )
        return (weights * (used - target))[slot_lengths].sum(axis=0)

    step_size = 1 / gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(FIT_STEPS):
        previous, repeats = repeats, np.maximum(
            lookahead - step_size * gradient(lookahead, histogram), 0
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def _allocate_pattern(
    pattern: Pattern, max_repeats: int, available: np.ndarray, plan: Counter[Pattern]
) -> None:
    """Add the pattern to ``plan`` up to ``max_repeats`` times, consuming ``available`` in place."""
    required = Counter(pattern)
    if repeats := min(
        max_repeats, *(int(available[length]) // n for length, n in required.items())
    ):
        plan[pattern] += repeats
        for length, count in required.items():
            available[length] -= repeats * count


def _best_fit_pattern(available: np.ndarray) -> Pattern:
    """Greedily pick the longest chunks that fit, finishing as soon as a pair fits exactly."""
    remaining = available.copy()
    free_space = len(available) - 1
    pattern = []
    while (candidates := np.flatnonzero(remaining[: free_space + 1])).size:
        longest = int(candidates[-1])
        if (
            pattern
            and longest < free_space
            and (mid_lengths := _find_exact_fit_pairs(remaining, free_space)).size
        ):
            return (*pattern, int(mid_lengths[0]), free_space - int(mid_lengths[0]))
        count = min(int(remaining[longest]), max(1, free_space // longest - 2))
        pattern += [longest] * count
        remaining[longest] -= count
        free_space -= longest * count
    return tuple(pattern)


def _find_exact_fit_pairs(available: np.ndarray, free_space: int) -> np.ndarray:
    """Return the longer length of each chunk pair summing to ``free_space``, most balanced first."""
    longer = np.arange((free_space + 1) // 2, free_space)
    return longer[
        (available[longer] > (2 * longer == free_space))
        & (available[free_space - longer] > 0)
    ]

"""Blockwise suffix sorting with a difference cover, for one shard of text inside a task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). A
sample of about one suffix in seven is ranked first. For any two positions, there is a common offset
below ``PERIOD`` that takes both to sampled suffixes. Two suffixes that share their first ``PERIOD``
bytes can therefore be ordered by comparing two ranks, however long their common prefix is, and each
bucket of suffixes can be sorted independently.
"""

from collections.abc import Callable, Iterator

import numpy as np

from wakeline.llm.arrays import sliding_word_view, changes

PERIOD = 64
# Every remainder modulo PERIOD is a difference of two of these.
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)
BUCKET_SIZE = 1 << 14

_PHASE_MASK = PERIOD - 1
_COVER_INDEX = np.array(
    [DIFFERENCE_COVER.index(n) if n in DIFFERENCE_COVER else -1 for n in range(PERIOD)]
)
_IS_SAMPLED = _COVER_INDEX[np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD] >= 0
_STEP_TO_SAMPLES = (_IS_SAMPLED[:, None] & _IS_SAMPLED[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts any subset of a text's suffixes, holding the sample ranks and one bucket's sort keys.

    If ``depth`` is set, suffixes that share their first ``depth`` bytes may be left in any order.
    """

    def __init__(
        self, text: bytes, depth: int | None = None, bucket_size: int = BUCKET_SIZE
    ):
        self._size = len(text)
        self._bucket_size = bucket_size
        padded = text + bytes(PERIOD + 8)
        self._words = sliding_word_view(padded, len(text) + PERIOD, ">u8")
        self._prefixes = sliding_word_view(padded, len(text), f"S{PERIOD}")
        self._rank_sample(depth or len(text), has_zeros=0 in text)

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start offsets, one bucket at a time."""
        for bucket, is_run_start in self._by_prefix(starts):
            ties = _TiedRuns(bucket, is_run_start)
            # Three-way quicksort of all tied runs at once; suffixes equal to their pivot are final.
            while len(ties.places):
                suffixes = bucket[ties.places]
                pivots = bucket[ties.firsts + ties.sizes // 2]
                offset = _STEP_TO_SAMPLES[suffixes & _PHASE_MASK, pivots & _PHASE_MASK]
                signs = np.sign(
                    self._rank(suffixes + offset) - self._rank(pivots + offset)
                )
                ties.sort_by(signs, settled=signs == 0)
            yield bucket

    def _by_prefix(
        self, starts: np.ndarray, prefix_len: int = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield buckets sorted by the first ``PERIOD`` bytes, each with a mask of prefix changes.

        All suffixes share their first ``prefix_len`` bytes. Buckets are split on the next eight
        bytes, and split recursively if still too large.
        """
        if prefix_len == PERIOD:
            yield starts, np.arange(len(starts)) == 0
            return
        words = self._words[starts + prefix_len].astype(np.uint64)
        order = np.argsort(words)
        starts, words = starts[order], words[order]
        cursor = 0
        while cursor < len(starts):
            limit = cursor + self._bucket_size
            end = (
                np.searchsorted(words, words[limit])
                if limit < len(starts)
                else len(starts)
            )
            if end == cursor:
                end = np.searchsorted(words, words[cursor], side="right")
                yield from self._by_prefix(starts[cursor:end], prefix_len + 8)
            else:
                bucket = starts[cursor:end]
                bucket = bucket[np.argsort(self._prefixes[bucket], kind="stable")]
                yield bucket, _mark_row_changes(self._prefixes[bucket])
            cursor = end

    def _rank_sample(self, depth: int, has_zeros: bool) -> None:
        """Rank the sampled suffixes by prefix, then break ties by prefix doubling."""
        starts = np.add.outer(
            np.arange(0, self._size + 1, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(starts), np.int32)
        buckets = list(self._by_prefix(starts[starts < self._size]))
        if not buckets:
            return
        sample, is_run_start = map(np.concatenate, zip(*buckets, strict=True))

        def update_ranks(indices: np.ndarray, run_starts: np.ndarray) -> None:
            self._ranks[_sample_index(sample[indices])] = run_starts

        ties = _TiedRuns(sample, is_run_start, update_ranks)
        prefix_len = PERIOD
        if has_zeros:
            # The zero padding after the end of the text must sort before real zero bytes.
            ties.sort_by(np.minimum(self._size - sample[ties.places], PERIOD))
        while len(ties.places) and prefix_len < depth:
            ties.sort_by(self._rank(sample[ties.places] + prefix_len))
            prefix_len *= 2

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        """Return sampled suffix ranks. Past the end they decrease, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(starts), mode="clip")
        return np.where(starts < self._size, ranks, self._size - 1 - starts)


def mark_prefix_changes(text: bytes, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of suffixes that differ from the previous one in the first ``length`` bytes."""
    width = -(-length // PERIOD) * PERIOD
    windows = sliding_word_view(text + bytes(width), len(text), f"S{width}")
    mask = np.ones(len(suffixes), bool)
    batch_size = BUCKET_SIZE * PERIOD // width
    for start in range(1, len(suffixes), batch_size):
        rows = windows[suffixes[start - 1 : start + batch_size]]
        rows.view(np.uint8).reshape(-1, width)[:, length:] = 0
        mask[start : start + batch_size] = _mark_row_changes(rows)[1:]
    return mask


def _mark_row_changes(rows: np.ndarray) -> np.ndarray:
    """Like ``changes``, but compare 64-bit words. String width must be a multiple of 64 bytes."""
    words = rows.view(np.uint64).reshape(len(rows), -1)
    return np.append(True, (words[1:] != words[:-1]).view(np.uint64).any(axis=1))


def _sample_index(starts: np.ndarray) -> np.ndarray:
    return (starts >> _PHASE_MASK.bit_length()) * len(DIFFERENCE_COVER) + _COVER_INDEX[
        starts & _PHASE_MASK
    ]


class _TiedRuns:
    """Tracks the runs of still-tied suffixes in an array, given a mask of run starts.

    ``places`` holds the index of each tied suffix; ``firsts`` and ``sizes`` hold its run's start
    and length. ``on_regroup`` is called with the regrouped indices and their new run starts.
    """

    def __init__(
        self,
        suffixes: np.ndarray,
        is_run_start: np.ndarray,
        on_regroup: Callable | None = None,
    ):
        self._suffixes = suffixes
        self._record = on_regroup
        self.places = np.arange(len(suffixes))
        self._regroup(is_run_start)

    def sort_by(self, keys: np.ndarray, settled: np.ndarray | None = None) -> None:
        """Sort every run in place. Suffixes with equal keys stay tied unless marked ``settled``."""
        keys = (self.firsts << 32) + keys
        order = np.argsort(keys, kind="stable")
        self._suffixes[self.places] = self._suffixes[self.places[order]]
        is_run_start = changes(keys[order])
        self._regroup(
            is_run_start if settled is None else is_run_start | settled[order]
        )

    def _regroup(self, is_run_start: np.ndarray) -> None:
        boundaries = np.flatnonzero(np.append(is_run_start, True))
        sizes = boundaries[1:] - boundaries[:-1]
        run_starts = np.repeat(self.places[boundaries[:-1]], sizes)
        sizes = np.repeat(sizes, sizes)
        if self._record:
            self._record(self.places, run_starts)
        tied = np.flatnonzero(sizes > 1)
        self.places, self.firsts, self.sizes = (
            self.places[tied],
            run_starts[tied],
            sizes[tied],
        )

"""Comparison of the left and right documents of a tile, a block of pairs that fits in one task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.arrays import sizes_to_offsets, changes
from wakeline.llm.sketches import Sketcher
from wakeline.llm.tasks import CHUNK_BYTES
from wakeline.session import get_shuffle_partitions

_SLICE_ROWS = 64


def compare_tiles(tile_docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return left-to-right edges ``(a, b)`` that form a spanning forest of each tile's matches.

    Input rows are ``(tile, on_left, on_right, doc_id, bands, parity, text)``.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            pairs = np.array(
                list(_TileComparison(batch, sketcher).links()), int
            ).reshape(-1, 2)
            a, b = batch["doc_id"].to_numpy()[pairs.T]
            yield pa.record_batch({"a": a, "b": b})

    return (
        tile_docs.select(
            "tile", "on_left", "on_right", "doc_id", "bands", "parity", "text"
        )
        .repartition(get_shuffle_partitions(tile_docs.sparkSession), "tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches that end on a tile boundary. Most tiles are just a pair."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            rows = batch.slice(start, _SLICE_ROWS)
            if buffer_bytes >= CHUNK_BYTES:
                tile_end = (
                    rows["tile"].to_pylist().count(buffer[-1]["tile"][-1].as_py())
                )
                if tile_end < len(rows):
                    yield pa.concat_batches([*buffer, rows.slice(0, tile_end)])
                    buffer = []
                    buffer_bytes = 0
                    rows = rows.slice(tile_end)
            buffer.append(rows)
            buffer_bytes += rows.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


class _TileComparison:
    """Finds near-duplicate pairs in a batch of whole tiles, identifying documents by row index."""

    def __init__(self, batch: pa.RecordBatch, sketcher: Sketcher):
        def to_matrix(name: str) -> np.ndarray:
            return (
                batch[name].flatten().to_numpy().reshape(len(batch), -1).view(np.uint64)
            )

        self._sketcher = sketcher
        self._bands = to_matrix("bands")
        self._parity = to_matrix("parity")
        self._tiles, self._on_left, self._on_right = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "on_left", "on_right")
        )
        shingles = sketcher.shingles(batch["text"])
        shingle_ids = shingles.ids()
        self._sets = shingles.sets(shingle_ids)
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._marks = np.zeros(len(shingle_ids), bool)

    def links(self) -> Iterator[tuple[int, int]]:
        for start, end in pairwise(
            [*np.flatnonzero(changes(self._tiles)), len(self._tiles)]
        ):
            rows = np.arange(start, end)
            components = np.arange(len(rows))
            unvisited = self._on_right[rows] & (self._sizes[rows] > 0)
            for row in rows[self._on_left[rows]].tolist():
                unvisited[row - start] = False
                candidates = rows[unvisited & (components != components[row - start])]
                for neighbour in self._partners(
                    row, candidates, components[candidates - start]
                ):
                    components[components == components[neighbour - start]] = (
                        components[row - start]
                    )
                    yield row, neighbour

    def _partners(
        self, row: int, candidates: np.ndarray, components: np.ndarray
    ) -> Iterator[int]:
        """Yield one verified match for ``row`` from each connected component that has any."""
        if not candidates.size:
            return
        shares_band = (self._bands[candidates] == self._bands[row]).any(axis=1)
        candidates = candidates[shares_band]
        components = components[shares_band]
        estimates = self._sketcher.similarity(
            self._parity[row], self._parity[candidates]
        )
        order = np.argsort(-estimates, kind="stable")
        prefiltered = order[
            : np.count_nonzero(estimates >= self._sketcher.min_estimate)
        ]
        candidates = candidates[prefiltered]
        components = components[prefiltered]
        # Verify each component's top candidate first: it usually matches, so the rest are skipped.
        is_top = np.zeros(len(candidates), bool)
        is_top[np.unique(components, return_index=True)[1]] = True
        is_match = self._confirm(row, candidates, is_top)
        is_match |= self._confirm(
            row, candidates, ~is_top & ~np.isin(components, components[is_match])
        )
        yield from candidates[is_match][
            np.unique(components[is_match], return_index=True)[1]
        ].tolist()

    def _confirm(
        self, row: int, candidates: np.ndarray, to_verify: np.ndarray
    ) -> np.ndarray:
        """Flag the ``to_verify`` candidates whose exact Jaccard similarity meets the threshold."""
        is_match, candidates = to_verify.copy(), candidates[to_verify]
        if candidates.size:
            self._marks[self._sets[row]] = True
            hits = self._marks[
                np.concatenate([self._sets[candidate] for candidate in candidates])
            ]
            self._marks[self._sets[row]] = False
            intersection = np.add.reduceat(
                hits, sizes_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
            )
            union = self._sizes[row] + self._sizes[candidates] - intersection
            is_match[to_verify] = 100 * intersection >= self._sketcher.percent * union
        return is_match

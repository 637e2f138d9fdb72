"""An incremental suffix-array index using the logarithmic method (Bentley and Saxe, 1980)."""

from typing import NamedTuple

import numpy as np

from cohortrisk.llm.arrays import run_offsets


class Level(NamedTuple):
    """A suffix array and the number of batches merged into it (always a power of two)."""

    batches: int
    suffixes: np.ndarray


class SuffixLevels:
    """Indexes suffixes of a byte buffer by their first ``depth`` bytes, batch by batch.

    After n batches there is one level per set bit of n, and each suffix has been merged at most
    log2(n) times. Suffixes are deduplicated on that prefix, keeping the first one inserted.
    """

    def __init__(self, data: np.ndarray, depth: int):
        # Overlapping views of the buffer: element i is the prefix of the suffix at offset i.
        self._heads = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
        self.levels: list[Level] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return the position of each one's earliest indexed match."""
        order = self._suffix_order(positions)
        runs = run_offsets(self._heads[positions[order]])
        earliest = positions[order[runs[:-1]]]
        unmatched = np.arange(len(earliest))
        for level in self.levels:
            matched_idx, matches = self._scan(level.suffixes, earliest[unmatched])
            earliest[unmatched[matched_idx]] = matches
            unmatched = np.delete(unmatched, matched_idx)
        self._push(Level(1, earliest[unmatched]))
        result = np.empty_like(positions)
        result[order] = np.repeat(earliest, np.diff(runs))
        return result

    def _suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """Return a batch's stable argsort. An integer presort on leading bytes does most of the work."""
        index_mask = np.uint64(2 ** len(positions).bit_length() - 1)
        indices = np.arange(len(positions), dtype=np.uint64)
        keys = self._heads[positions].astype("S8").view(">u8") & ~index_mask | indices
        presorted = (np.sort(keys) & index_mask).astype(np.int64)
        return presorted[np.argsort(self._heads[positions[presorted]], kind="stable")]

    def _merge_order(self, older: np.ndarray, newer: np.ndarray) -> np.ndarray:
        # A stable sort of two sorted runs is one galloping merge, with the older run first on ties.
        return np.argsort(self._heads[np.concatenate([older, newer])], kind="stable")

    def _scan(
        self, level: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan two suffix arrays, returning the matched ``batch`` indices and their matches."""
        from_batch = self._merge_order(level, batch) >= len(level)
        insertion_points = np.flatnonzero(from_batch) - np.arange(len(batch))
        indices = np.flatnonzero(insertion_points)
        predecessors = level[insertion_points[indices] - 1]
        is_match = self._heads[predecessors] == self._heads[batch[indices]]
        return indices[is_match], predecessors[is_match]

    def _push(self, level: Level) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            pair = self.levels.pop().suffixes, level.suffixes
            level = Level(
                2 * level.batches, np.concatenate(pair)[self._merge_order(*pair)]
            )
        self.levels.append(level)

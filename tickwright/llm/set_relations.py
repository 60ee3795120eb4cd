"""Set similarity join of one bounded tile, using both skipping methods of Wang, Qin, Lin, Zhang and Chang (VLDB 2017).

Sets are arrays sorted by a global token order. Two sets match if their Jaccard similarity is at least `threshold_pct`
percent. All bounds use integer arithmetic, so a pair exactly at the threshold is never lost to rounding.
"""

from collections.abc import Iterator

import numpy as np

from tickwright.llm.words import expand_ranges


def min_candidate_size(size, threshold_pct: int):
    """Return the size of the smallest set that can match a set of the given size."""
    return -(-size * threshold_pct // 100)


def max_candidate_size(size, position, threshold_pct: int):
    """Return the size of the largest set that can match a set whose first shared token is at `position`."""
    return (size - position) * (100 + threshold_pct) // threshold_pct - size


def required_overlap(size, other_size, threshold_pct: int):
    """Return the minimum intersection size needed for sets of the given sizes to match."""
    return -(-(size + other_size) * threshold_pct // (100 + threshold_pct))


def prefix_length(size, threshold_pct: int):
    """Return the length of the prefix that must contain a set's first shared token with any matching set."""
    return size - min_candidate_size(size, threshold_pct) + 1


class Tile:
    """Sets sorted by size, with an inverted index of their tokens. Only `indexed` sets are returned as candidates."""

    def __init__(self, sets: list[np.ndarray], indexed: np.ndarray, threshold_pct: int):
        self._percent = threshold_pct
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._stride = self.sizes.max() + 1
        positions, set_ids = expand_ranges(np.zeros_like(self.sizes), self.sizes)

        hashes = np.concatenate(sets)
        order = hashes.argsort(kind="stable")
        is_new_token = np.concatenate([[True], np.diff(hashes[order]) != 0])
        tokens = np.empty(len(hashes), np.int64)
        tokens[order] = np.cumsum(is_new_token) - 1
        self._sets = np.split(tokens, np.cumsum(self.sizes)[:-1])
        self._holders = set_ids[order]
        self._list_starts = np.append(np.flatnonzero(is_new_token), len(order))

        sizes = self.sizes[set_ids]
        in_index = indexed[set_ids] & (
            max_candidate_size(sizes, positions, threshold_pct) >= sizes
        )
        self._block_keys, blocks = np.unique(
            tokens[in_index] * self._stride + sizes[in_index], return_inverse=True
        )
        entry_keys = blocks * self._stride + positions[in_index]
        order = entry_keys.argsort()
        self._entry_keys = entry_keys[order]
        self._entry_sets = set_ids[in_index][order]

    def candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the earlier sets that may match `probe`, and the position in `probe` of each one's first index hit.

        Each posting list is grouped into blocks by set size, and each block is sorted by position. Blocks outside the
        size bounds are never read, and a block scan stops at the first entry whose position leaves too few tokens.
        """
        size = self.sizes[probe]
        threshold_pct = self._percent
        positions = np.arange(prefix_length(size, threshold_pct))
        base_keys = self._sets[probe][positions] * self._stride
        max_sizes = np.minimum(max_candidate_size(size, positions, threshold_pct), size)
        blocks, block_positions = expand_ranges(
            self._block_keys.searchsorted(
                base_keys + min_candidate_size(size, threshold_pct)
            ),
            self._block_keys.searchsorted(base_keys + max_sizes, side="right"),
        )
        block_sizes = self._block_keys[blocks] % self._stride
        last_position = block_sizes - required_overlap(size, block_sizes, threshold_pct)
        entries, entry_blocks = expand_ranges(
            self._entry_keys.searchsorted(blocks * self._stride),
            self._entry_keys.searchsorted(
                blocks * self._stride + last_position, side="right"
            ),
        )
        first_positions = np.full(len(self.sizes), size)
        np.minimum.at(
            first_positions, self._entry_sets[entries], block_positions[entry_blocks]
        )
        candidate_ids = np.flatnonzero(first_positions[:probe] < size)
        return candidate_ids, first_positions[candidate_ids]

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with `tokens`."""
        entries, _ = expand_ranges(
            self._list_starts[tokens], self._list_starts[tokens + 1]
        )
        return np.bincount(self._holders[entries], minlength=len(self.sizes))

    def _linked(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        min_overlaps = required_overlap(
            self.sizes[probe], self.sizes[candidates], self._percent
        )
        return candidates[overlaps[candidates] >= min_overlaps]

    def answers(
        self, candidates: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Verify the candidates and yield each probe set with its matches.

        Only pivots scan the posting lists of all their tokens. A set similar to a pivot reuses the pivot's overlap
        counts, and updates them from the posting lists of the few tokens in which the two differ.
        """
        pending = np.zeros(len(self.sizes), bool)
        pending[list(candidates)] = True
        for pivot in sorted(candidates, key=lambda probe: -len(candidates[probe])):
            if not pending[pivot]:
                continue
            pending[pivot] = False
            pivot_overlaps = self._overlaps(self._sets[pivot])
            yield pivot, self._linked(pivot, candidates[pivot], pivot_overlaps)
            symmetric_diff_sizes = self.sizes + self.sizes[pivot] - 2 * pivot_overlaps
            for probe in np.flatnonzero(
                pending & (symmetric_diff_sizes < self.sizes)
            ).tolist():
                pending[probe] = False
                added_tokens = np.setdiff1d(
                    self._sets[probe], self._sets[pivot], assume_unique=True
                )
                removed_tokens = np.setdiff1d(
                    self._sets[pivot], self._sets[probe], assume_unique=True
                )
                probe_overlaps = (
                    pivot_overlaps
                    + self._overlaps(added_tokens)
                    - self._overlaps(removed_tokens)
                )
                yield probe, self._linked(probe, candidates[probe], probe_overlaps)

"""T-occurrence search among the shingle sets of one bounded tile (DivideSkip: Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from doselens.functions.arrays import concat_ranges, find_run_starts, splitmix64

# Coefficient from the paper that controls how much of the overlap the long lists may account for.
_LONG_LIST_COST = 0.0085

_PARITY_BITS_PER_SHINGLE = 8


class InvertedIndex:
    """An index from each shared shingle to a sorted posting list of the sets that contain it.

    Shingles that occur in exactly the same sets, such as those of a shared passage, share one posting list
    weighted by their count. ``set_ids`` and ``shingles`` must form distinct pairs, sorted by shingle.
    """

    def __init__(
        self,
        set_ids: np.ndarray,
        shingles: np.ndarray,
        n_sets: int,
        threshold: Fraction,
    ):
        starts = find_run_starts(shingles)
        lengths = np.diff(starts, append=len(shingles))
        shared_runs = np.flatnonzero(lengths > 1)
        signatures = np.add.reduceat(splitmix64(set_ids + 1), starts)[shared_runs]
        _, first_indices, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        shortest_first = np.argsort(lengths[shared_runs[first_indices]], kind="stable")
        unique_runs = shared_runs[first_indices[shortest_first]]
        weights = weights[shortest_first]

        postings = set_ids[concat_ranges(starts[unique_runs], lengths[unique_runs])]
        list_ids = np.repeat(np.arange(len(unique_runs)), lengths[unique_runs])
        self._lists = _group_by_key(postings, list_ids, len(unique_runs))
        self._lists_of = _group_by_key(list_ids, postings, n_sets)
        self._weights = weights.tolist()
        self._sizes = np.bincount(set_ids, minlength=n_sets)
        self._shared = np.bincount(postings, weights[list_ids], n_sets)
        self._share = threshold / (1 + threshold)
        self._parities = _parities(set_ids, shingles, n_sets)

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield every pair of sets that meets the threshold, with its Jaccard similarity."""
        for query in range(len(self._sizes)):
            for match, overlap in self._search(query, np.arange(len(self._sizes))):
                yield query, match, overlap / (
                    self._sizes[query] + self._sizes[match] - overlap
                )

    def merged(self, groups: np.ndarray) -> np.ndarray:
        """Return the smallest group id reachable from each set. Sets that are already connected are not compared."""
        groups = groups.copy()
        for query in range(len(groups)):
            for match, _ in self._search(query, groups):
                min_group, max_group = sorted((groups[query], groups[match]))
                groups[groups == max_group] = min_group
        return groups

    def _search(self, query: int, groups: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield later sets outside the query's group that have enough overlap. ``groups`` may change between yields."""
        required_overlaps = -(
            -(self._sizes + self._sizes[query])
            * self._share.numerator
            // self._share.denominator
        )
        is_candidate = (
            required_overlaps <= np.minimum(self._shared, self._shared[query])
        ) & (groups != groups[query])
        candidates = np.flatnonzero(is_candidate[query + 1 :]) + query + 1
        hamming_distances = np.bitwise_count(
            self._parities[candidates] ^ self._parities[query]
        ).sum(axis=1, dtype=int)
        candidates = candidates[
            2 * required_overlaps[candidates]
            <= self._sizes[candidates] + self._sizes[query] - hamming_distances
        ]
        if not len(candidates) or not self._lists_of[query]:
            return
        min_overlap = int(required_overlaps[candidates].min())
        short_lists, long_lists, long_weight = self._divided(query, min_overlap)
        unmerged_candidates = (
            candidate
            for candidate in candidates.tolist()
            if groups[candidate] != groups[query]
        )
        for candidate, weight in merge_skip(
            short_lists, min_overlap - long_weight, unmerged_candidates
        ):
            overlap = weight + long_weight
            required_overlap = int(required_overlaps[candidate])
            for postings, list_weight in long_lists:
                if overlap < required_overlap:
                    break
                pos = bisect_left(postings, candidate)
                if pos == len(postings) or postings[pos] != candidate:
                    overlap -= list_weight
            if overlap >= required_overlap:
                yield candidate, overlap

    def _divided(self, query: int, min_overlap: int) -> tuple[list, list, int]:
        """Return the query's short lists, its long lists and their weight, which is always below ``min_overlap``."""
        posting_lists = [
            (self._lists[list_id], self._weights[list_id])
            for list_id in self._lists_of[query]
        ]
        max_long_weight = min(
            min_overlap / (_LONG_LIST_COST * math.log2(len(posting_lists[-1][0])) + 1),
            min_overlap - 1,
        )
        split_idx, long_weight = len(posting_lists), 0
        while long_weight + posting_lists[split_idx - 1][1] <= max_long_weight:
            split_idx -= 1
            long_weight += posting_lists[split_idx][1]
        return posting_lists[:split_idx], posting_lists[split_idx:], long_weight


def merge_skip(
    posting_lists: Sequence[tuple[Sequence[int], int]],
    min_weight: int,
    candidates: Iterator[int],
) -> Iterator[tuple[int, int]]:
    """Yield (id, weight) for each of the ascending ``candidates`` whose posting lists total at least ``min_weight``.

    A heap holds the head of every list. Lists whose combined weight is too low to qualify an id
    skip ahead to the next head by binary search.
    """
    heap = sorted(
        (postings[0], list_id) for list_id, (postings, _) in enumerate(posting_lists)
    )
    target = next(candidates, math.inf)
    while heap and target < math.inf:
        popped, weight = [], 0
        if heap[0][0] == target:
            while heap and heap[0][0] == target:
                popped.append(heapq.heappop(heap)[1])
                weight += posting_lists[popped[-1]][1]
            if weight >= min_weight:
                yield target, weight
            target = next(candidates, math.inf)
        while heap and (
            heap[0][0] < target or weight + posting_lists[heap[0][1]][1] < min_weight
        ):
            popped.append(heapq.heappop(heap)[1])
            weight += posting_lists[popped[-1]][1]
        while weight < min_weight and target < (heap[0][0] if heap else math.inf):
            target = next(candidates, math.inf)
        for list_id in popped:
            postings = posting_lists[list_id][0]
            if (pos := bisect_left(postings, target)) < len(postings):
                heapq.heappush(heap, (postings[pos], list_id))


def _parities(set_ids: np.ndarray, shingles: np.ndarray, n_sets: int) -> np.ndarray:
    """Build a bitmap per set in which each shingle flips one bit (Sandes, Teodoro and Melo's bitmap filter, 2020).

    The Hamming distance between two bitmaps is a lower bound on the number of shingles in which the sets differ.
    This lets the search prune large groups of near-duplicates that all fall just below the threshold.
    """
    n_words = len(shingles) * _PARITY_BITS_PER_SHINGLE // 64 // n_sets + 1
    word_idx, bit_idx = np.divmod(
        (shingles >> np.uint64(32)).astype(int) % (64 * n_words), 64
    )
    bitmaps = np.zeros(n_sets * n_words, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        set_ids.astype(int) * n_words + word_idx,
        np.uint64(1) << bit_idx.astype(np.uint64),
    )
    return bitmaps.reshape(n_sets, n_words)


def _group_by_key(values: np.ndarray, keys: np.ndarray, n_keys: int) -> list[list[int]]:
    """Return the sorted values for each key in ``range(n_keys)``."""
    sorted_values = (
        np.sort(keys.astype(np.int64) << 32 | values) & 0xFFFFFFFF
    ).tolist()
    ends = np.cumsum(np.bincount(keys, minlength=n_keys)).tolist()
    return [sorted_values[start:end] for start, end in pairwise([0, *ends])]

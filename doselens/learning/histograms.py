"""Histogram aggregation by node, feature and bin, and best-split search over those histograms.

Every target and weight is a multiple of a power of two, so sums are exact. The histograms, and
therefore the trees, do not depend on summation order or on how rows are partitioned across tasks.
"""

from typing import NamedTuple

import numpy as np

from doselens.functions.arrays import take_unchecked

_QUANTIZATION_SCALE = 2.0**24
_EPSILON = 1e-9
_MIN_REGULARIZATION = 1e-12
_CACHE_CHUNK_CELLS = 20_000
_COUNT_BITS = 32


class SplitParams(NamedTuple):
    """Constraints on a split, and the L2 penalty on its children's values."""

    min_child_weight: float
    min_child_rows: int = 0
    l2: float = 0
    min_gain: float = 0


class Splits(NamedTuple):
    """Best split per node: node totals, candidate feature index, last left bin, gain (0 if no split) and left totals."""

    target: np.ndarray
    weight: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left_target: np.ndarray
    left_weight: np.ndarray


class Entries(NamedTuple):
    """Sample-to-node assignments for one tree level, with the target and weight each sample contributes."""

    sample: np.ndarray
    node: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    def at(self, nodes: np.ndarray, level_size: int) -> "Entries":
        """Filter the entries to the given nodes, reindexing those nodes from 0."""
        if len(nodes) == level_size:
            return self
        new_index = np.full(level_size, -1)
        new_index[nodes] = np.arange(len(nodes))
        node = new_index[self.node]
        selected = np.flatnonzero(node >= 0)
        return Entries(
            self.sample[selected],
            node[selected],
            self.target[selected],
            self.weight[selected],
        )

    def below(
        self, feature: np.ndarray, split_bin: np.ndarray, bins: np.ndarray
    ) -> "Entries":
        """Apply this level's splits and return the next level's entries. ``bins`` has shape (features, samples)."""
        parents = np.flatnonzero(feature >= 0)
        entries = self.at(parents, len(feature))
        sample_bin = bins.take(
            (feature[parents] * bins.shape[1])[entries.node] + entries.sample
        )
        return entries._replace(
            node=2 * entries.node + (sample_bin > split_bin[parents][entries.node])
        )

    def sums(
        self, bins: np.ndarray, features: np.ndarray, n_nodes: int, n_bins: int
    ) -> np.ndarray:
        """Compute cumulative target and weight histograms by node, candidate feature and bin.

        ``features`` holds the candidate features, either per node (2-D) or shared by all nodes (1-D).
        Features are processed in chunks that fit in the CPU cache.
        """
        if features.ndim == 2:
            bins = take_unchecked(
                bins,
                take_unchecked(features.T * bins.shape[1], self.node, axis=1)
                + self.sample,
            )
        elif len(self.node) > 2 * n_nodes * n_bins**2:
            return self._sums_in_pairs(bins, features, n_nodes, n_bins)
        else:
            bins = take_unchecked(
                bins if len(features) == len(bins) else bins[features],
                self.sample,
                axis=1,
            )
        chunk_size = min(
            len(bins), max(1, _CACHE_CHUNK_CELLS // max(len(self.node), 1))
        )
        offsets = (np.arange(chunk_size)[:, None] * n_nodes + self.node) * n_bins
        stats = np.tile([self.target, self.weight], chunk_size)
        sums = np.empty((2, n_nodes, len(bins), n_bins))
        for start in range(0, len(bins), chunk_size):
            chunk = bins[start : start + chunk_size]
            flat_idx = (offsets[: len(chunk)] + chunk).ravel()
            for stat, out in zip(
                stats, sums[:, :, start : start + chunk_size], strict=True
            ):
                histogram = np.bincount(
                    flat_idx, stat[: len(flat_idx)], out.size
                ).reshape(len(chunk), n_nodes, n_bins)
                histogram.cumsum(axis=2, out=out.swapaxes(0, 1))
        return sums

    def _sums_in_pairs(
        self, bins: np.ndarray, features: np.ndarray, n_nodes: int, n_bins: int
    ) -> np.ndarray:
        """Compute ``sums`` from the marginals of two-feature joint histograms, which is faster with many entries."""
        sums = np.empty((2, n_nodes, len(features), n_bins))
        offsets = self.node * n_bins**2
        for i in range(0, len(features), 2):
            j = min(i + 1, len(features) - 1)
            flat_idx = offsets + take_unchecked(
                bins[features[i]] * np.uint16(n_bins) + bins[features[j]], self.sample
            )
            for stat, out in zip((self.target, self.weight), sums, strict=True):
                joint = np.bincount(flat_idx, stat, n_nodes * n_bins**2).reshape(
                    n_nodes, n_bins, n_bins
                )
                out[:, i], out[:, j] = joint.sum(axis=2), joint.sum(axis=1)
        return sums.cumsum(axis=3)

    def counts(self) -> np.ndarray:
        """Bit-pack each entry's target and weight into one int64. Both must be whole numbers, as in a forest."""
        return self.target.astype(np.int64) << _COUNT_BITS | self.weight.astype(
            np.int64
        )


def quantize(values: np.ndarray) -> np.ndarray:
    """Quantize values of magnitude up to about 1 so that half a billion of them can be summed exactly."""
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def find_best_splits(
    sums: np.ndarray, n_rows: np.ndarray, params: SplitParams
) -> Splits:
    """Find each node's best split from the histograms of all its ``n_rows``. For 0/1 targets this uses Gini gain."""
    (target, weight), n_bins = sums[:, :, 0, -1], sums.shape[3]
    min_weight = (
        np.maximum(
            params.min_child_weight,
            params.min_child_rows * weight / np.maximum(n_rows, 1),
        )
        - _EPSILON
    )
    left_sums = sums.reshape(2, len(target), -1)
    best = np.zeros(len(target), int)
    gain = np.zeros(len(target))
    chunk_size = max(1, _CACHE_CHUNK_CELLS // left_sums.shape[2])
    l2 = max(params.l2, _MIN_REGULARIZATION)
    for start in range(0, len(best), chunk_size):
        chunk = slice(start, start + chunk_size)
        left, left_weight = left_sums[:, chunk]
        right = left[:, -1:] - left
        right_weight = left_weight[:, -1:] - left_weight
        score = left * left / (left_weight + l2) + right * right / (right_weight + l2)
        parent_score = score[:, -1].copy()
        score *= np.minimum(left_weight, right_weight) >= np.maximum(
            min_weight[chunk, None], _EPSILON
        )
        best[chunk] = score.argmax(axis=1)
        gain[chunk] = score[np.arange(len(score)), best[chunk]] - parent_score
    gain[gain <= max(params.min_gain, _EPSILON)] = 0
    return Splits(
        target,
        weight,
        best // n_bins,
        best % n_bins,
        gain,
        *left_sums[:, np.arange(len(best)), best],
    )


def find_best_splits_from_counts(counts: np.ndarray, min_child_weight: float) -> Splits:
    """Find a forest's best splits from non-cumulative histograms of ``Entries.counts`` by candidate, node and bin.

    Unlike ``find_best_splits``, this skips empty bins, because most nodes of a deep tree hold only a few rows.
    """
    n_candidates, n_nodes, n_bins = counts.shape
    bin_mask = counts != 0
    bin_mask[0, :, -1] = True
    flat_idx = np.flatnonzero(bin_mask)
    hist_idx = flat_idx // n_bins
    totals = counts[0].sum(axis=1)
    node = take_unchecked(np.tile(np.arange(n_nodes), n_candidates), hist_idx)
    hist_totals = np.tile(totals, n_candidates)
    left_counts = take_unchecked(counts, flat_idx).cumsum() - take_unchecked(
        hist_totals.cumsum() - hist_totals, hist_idx
    )
    (left, left_weight), (right, right_weight) = _unpack_counts(
        left_counts
    ), _unpack_counts(take_unchecked(totals, node) - left_counts)
    score = left * left / (left_weight + _MIN_REGULARIZATION) + right * right / (
        right_weight + _MIN_REGULARIZATION
    )
    score *= np.minimum(left_weight, right_weight) >= max(
        min_child_weight - _EPSILON, _EPSILON
    )

    best_score = np.zeros(n_nodes)
    best = np.full(n_nodes, len(flat_idx))
    np.maximum.at(best_score, node, score)
    tied = np.flatnonzero(score == take_unchecked(best_score, node))
    np.minimum.at(best, node[tied], tied)
    target, weight = _unpack_counts(totals)
    gain = best_score - target * target / (weight + _MIN_REGULARIZATION)
    gain[gain <= _EPSILON] = 0
    return Splits(
        target,
        weight,
        hist_idx[best] // n_nodes,
        flat_idx[best] % n_bins,
        gain,
        left[best],
        left_weight[best],
    )


def _unpack_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (counts >> _COUNT_BITS).astype(float), (
        counts & ((1 << _COUNT_BITS) - 1)
    ).astype(float)

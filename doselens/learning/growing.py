"""Level-wise tree growth for forests and boosters. Splits are chosen from aggregated histograms, never from rows.

All randomness is derived by hashing the seed with the relevant tree, node or sample.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

from doselens.functions.arrays import splitmix64
from doselens.learning.histograms import Splits, Entries, SplitParams, quantize
from doselens.learning.settings import Boosting, Forest, Settings, get_effective_depth
from doselens.learning.trees import Trees

EARLY_STOPPING_ROUNDS = 10

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])


class Level(NamedTuple):
    """The nodes at one depth. Node 1 is a tree's root, and node k has children 2k and 2k + 1."""

    tree: np.ndarray
    node: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_leaves(cls, tree: np.ndarray, node: np.ndarray, sums: np.ndarray) -> "Level":
        return cls(
            tree,
            node,
            *sums,
            np.full(len(tree), -1),
            np.zeros(len(tree), int),
            np.zeros(len(tree))
        )


class TreeGrower:
    """Base class for growing trees or subtrees. ``open`` indexes the nodes of the last level that need histograms."""

    def __init__(
        self,
        settings: Settings,
        split_params: SplitParams,
        seed: int,
        width: int,
        trees: np.ndarray,
        nodes: np.ndarray,
    ):
        self.settings = settings
        self.rule = split_params
        self._seed = seed
        self._width = width
        self.levels = [Level.of_leaves(trees, nodes, np.zeros((2, len(trees))))]
        self.open = np.arange(len(trees))

    def candidates(self) -> np.ndarray:
        """Return the candidate split features of the open nodes: one row per node, or a 1-D array shared by all."""
        raise NotImplementedError

    def split(self, splits: Splits, candidates: np.ndarray) -> None:
        """Apply each open node's best split among its candidates, and open the children that can be split further."""
        level = self.levels[-1]
        level.target[self.open], level.weight[self.open] = splits.target, splits.weight
        accepted = np.flatnonzero((splits.gain > 0) & self._may_split(level)[self.open])
        parents = self.open[accepted]
        columns = splits.column[accepted]
        level.feature[parents] = (
            candidates[accepted, columns]
            if candidates.ndim == 2
            else candidates[columns]
        )
        level.cut[parents], level.gain[parents] = (
            splits.cut[accepted],
            splits.gain[accepted],
        )
        sums = np.empty((2, 2 * len(accepted)))
        sums[:, ::2] = splits.left_target[accepted], splits.left_weight[accepted]
        sums[:, 1::2] = (splits.target[accepted], splits.weight[accepted]) - sums[
            :, ::2
        ]
        children = (2 * level.node[parents, None] + np.arange(2)).ravel()
        self.levels.append(
            Level.of_leaves(np.repeat(level.tree[parents], 2), children, sums)
        )
        self.open = np.flatnonzero(self._may_split(self.levels[-1]))

    def trees(self) -> Trees:
        """Return the nodes grown so far. Their thresholds are still bin indices."""
        tree, node, target, weight, feature, split_bin, gain = map(
            np.concatenate, zip(*self.levels, strict=True)
        )
        left = len(self.levels[0].tree) + 2 * np.cumsum(feature >= 0) - 2
        value = target / np.maximum(weight + self.rule.l2, 1e-9)
        return Trees(
            tree, node, feature, split_bin, left, left + 1, value, weight, gain
        )

    def _may_split(self, level: Level) -> np.ndarray:
        return (level.node < 1 << get_effective_depth(self.settings)) & (
            level.weight >= 2 * self.rule.min_child_weight - 2e-9
        )


class ForestGrower(TreeGrower):
    """Grows the given trees of a forest independently, starting from their roots or from ``nodes``."""

    def __init__(
        self,
        settings: Forest,
        seed: int,
        width: int,
        trees: np.ndarray,
        nodes: np.ndarray | None = None,
    ):
        nodes = np.ones(len(trees), int) if nodes is None else nodes
        super().__init__(
            settings, SplitParams(settings.min_leaf), seed, width, trees, nodes
        )
        strides = np.arange(min(width, 1024))
        self._strides = strides[np.gcd(strides, width) == 1]

    def entries(self, labels: np.ndarray, sample_keys: np.ndarray) -> Entries:
        """Assign samples to the root nodes, weighted by their bootstrap count in each tree."""
        counts = np.ones((len(self.levels[0].tree), len(labels)))
        if self.settings.bootstrap:
            counts = bootstrap_counts(self._seed, self.levels[0].tree, sample_keys)
        tree, sample = np.nonzero(counts)
        weight = counts[tree, sample].astype(float)
        return Entries(sample, tree, weight * labels[sample], weight)

    def candidates(self) -> np.ndarray:
        level = self.levels[-1]
        hashes = splitmix64(
            _hash_tree_keys(self._seed, level.tree[self.open])
            + level.node[self.open].astype(np.uint64)
        )
        node_keys = (hashes >> np.uint64(1)).astype(np.int64)
        stride = self._strides[(node_keys >> 32) % len(self._strides)]
        return (
            (node_keys % self._width)[:, None]
            + stride[:, None] * np.arange(math.isqrt(self._width))
        ) % self._width

    def _may_split(self, level: Level) -> np.ndarray:
        is_impure = (level.target > 0) & (level.target < level.weight)
        return (
            super()._may_split(level)
            & is_impure
            & (level.weight >= self.settings.min_split)
        )


class BoostedTreeGrower(TreeGrower):
    """Grows one tree of a booster as a Newton step on the logistic loss, using the tree's sampled features."""

    def __init__(self, settings: Boosting, seed: int, width: int, tree_id: int):
        split_params = SplitParams(
            settings.min_weight, settings.min_leaf, settings.l2, settings.min_gain
        )
        super().__init__(
            settings, split_params, seed, width, np.array([tree_id]), np.ones(1, int)
        )
        self._number = tree_id
        self._ceilings = np.array([np.inf])
        self._reached = []
        self.features = self._some_of(np.arange(width), settings.tree_features, 0)

    def entries(
        self, labels: np.ndarray, sample_keys: np.ndarray, margin: np.ndarray
    ) -> Entries:
        """Return this tree's subsample, with the negative gradient and the Hessian of the loss at each margin."""
        sample = np.flatnonzero(
            _hash_to_uniform(self._seed, self.levels[0].tree, sample_keys)[0]
            < self.settings.subsample
        )
        prob = 0.5 + 0.5 * np.tanh(margin[sample] / 2)
        return Entries(
            sample,
            np.zeros_like(sample),
            quantize(labels[sample] - prob),
            quantize(prob * (1 - prob)),
        )

    def candidates(self) -> np.ndarray:
        return self._some_of(
            self.features, self.settings.level_features, len(self.levels)
        )

    def split(self, splits: Splits, candidates: np.ndarray) -> None:
        """Apply the splits and close nodes that best-first growth cannot reach, as it ranks by minimum path gain."""
        super().split(splits, candidates)
        if self.settings.max_leaves:
            parent_level = self.levels[-2]
            min_path_gains = np.minimum(self._ceilings, parent_level.gain)[
                parent_level.feature >= 0
            ]
            self._reached = heapq.nlargest(
                self.settings.max_leaves, [*self._reached, *min_path_gains]
            )
            self._ceilings = np.repeat(min_path_gains, 2)
            self.open = self.open[
                self._ceilings[self.open] >= min(self._reached, default=0)
            ]

    def trees(self) -> Trees:
        tree = super().trees()
        if self.settings.max_leaves:
            tree = _prune_best_first(tree, self.settings.max_leaves)
        return tree._replace(value=tree.value * self.settings.learning_rate)

    def _some_of(self, features: np.ndarray, fraction: float, salt: int) -> np.ndarray:
        if fraction >= 1:
            return features
        rng = np.random.default_rng([self._seed, self._number, salt])
        return np.sort(
            rng.choice(features, max(1, int(len(features) * fraction)), replace=False)
        )


def bootstrap_counts(
    seed: int, trees: np.ndarray, sample_keys: np.ndarray
) -> np.ndarray:
    """Return Poisson bootstrap counts per tree and sample, determined only by the seed, tree id and sample key."""
    return np.searchsorted(_POISSON_CDF, _hash_to_uniform(seed, trees, sample_keys))


def total_loss(labels: np.ndarray, margin: np.ndarray) -> float:
    """Return the total logistic loss of the samples, quantised so that it sums exactly across blocks."""
    return quantize(np.logaddexp(0, margin) - labels * margin).sum()


def should_stop_early(mean_losses: list[float], settings: Boosting) -> bool:
    """Return whether boosting can stop early, given the mean training loss before each tree."""
    recent = mean_losses[-EARLY_STOPPING_ROUNDS - 1 :]
    return (
        bool(settings.tolerance)
        and len(recent) > EARLY_STOPPING_ROUNDS
        and recent[0] - recent[-1] < settings.tolerance
    )


def _prune_best_first(tree: Trees, max_leaves: int) -> Trees:
    """Prune a tree to the nodes that best-first growth, which always splits the highest-gain leaf, would produce."""
    retained_nodes = [0]
    is_split = np.zeros(len(tree.tree), bool)
    leaf_heap = [(-tree.gain[0], 0)]
    while len(leaf_heap) < max_leaves and leaf_heap[0][0] < 0:
        node = heapq.heappop(leaf_heap)[1]
        is_split[node] = True
        for child in (tree.left_node[node], tree.right_node[node]):
            retained_nodes.append(child)
            heapq.heappush(leaf_heap, (-tree.gain[child], child))
    retained_nodes.sort()
    left = np.searchsorted(retained_nodes, tree.left_node)
    pruned = tree._replace(
        feature=np.where(is_split, tree.feature, -1),
        gain=tree.gain * is_split,
        left_node=left,
        right_node=left + 1,
    )
    return Trees(*(column[retained_nodes] for column in pruned))


def _hash_to_uniform(
    seed: int, trees: np.ndarray, sample_keys: np.ndarray
) -> np.ndarray:
    return (
        splitmix64(_hash_tree_keys(seed, trees)[:, None] ^ sample_keys.view(np.uint64))
        >> np.uint64(11)
    ) / 2.0**53


def _hash_tree_keys(seed: int, trees: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(trees + 1) ^ np.uint64(seed))

"""The shortcut for a training set of one block, whose histograms need no adding up and so no job per level.

It grows exactly the trees that ``many_blocks`` would.
"""

import math
from collections.abc import Iterator

import numpy as np

from doselens.functions.arrays import take_unchecked
from doselens.learning.binning import compute_bins_and_edges
from doselens.learning.growing import (
    BoostedTreeGrower,
    ForestGrower,
    TreeGrower,
    should_stop_early,
    total_loss,
)
from doselens.learning.histograms import (
    Entries,
    find_best_splits_from_counts,
    find_best_splits,
)
from doselens.learning.settings import Boosting, Forest
from doselens.learning.trees import Trees

_CELLS_PER_BATCH = 200_000

# A forest is passed on in parts of about so many trees times rows, which bounds the nodes in memory.
_WORK_PER_PART = 1_000_000

# A booster is passed on whenever it has grown so many more nodes.
_NODES_PER_PART = 20_000


def grow_forest(
    values: np.ndarray,
    labels: np.ndarray,
    sample_keys: np.ndarray,
    settings: Forest,
    numbers: np.ndarray,
    seed: int,
) -> Trees:
    """Grow the numbered trees of a forest."""
    return Trees.concatenate(
        list(iter_forest_parts(values, labels, sample_keys, settings, numbers, seed))
    )


def iter_forest_parts(
    values: np.ndarray,
    labels: np.ndarray,
    sample_keys: np.ndarray,
    settings: Forest,
    numbers: np.ndarray,
    seed: int,
) -> Iterator[Trees]:
    """``grow_forest``, a few trees at a time."""
    bins, edges = compute_bins_and_edges(values, settings.bins)
    for part in _split_into_batches(numbers, len(values) / _WORK_PER_PART):
        grown = []
        for batch in _split_into_batches(
            part, len(values) * math.isqrt(len(bins)) / _CELLS_PER_BATCH
        ):
            growth = ForestGrower(settings, seed, len(bins), batch)
            grown.append(
                finish_forest(growth, growth.entries(labels, sample_keys), bins)
            )
        yield _resolve_thresholds(Trees.concatenate(grown), edges)


def finish_forest(growth: ForestGrower, entries: Entries, bins: np.ndarray) -> Trees:
    """Grow to the end from all entries of the first level."""
    entries = entries.at(growth.open, len(growth.levels[-1].tree))
    n_bins = growth.settings.bins
    sample = entries.sample
    node = entries.node
    amount = entries.counts()
    while len(growth.open):
        opened = growth.open
        level = growth.levels[-1]
        candidates = growth.candidates()
        counts = np.zeros((candidates.shape[1], len(opened), n_bins), np.int64)
        first_cell = node * n_bins
        for starts, into in zip(candidates.T * bins.shape[1], counts, strict=True):
            np.add.at(
                into.ravel(),
                first_cell
                + take_unchecked(bins, take_unchecked(starts, node) + sample),
                amount,
            )
        growth.split(
            find_best_splits_from_counts(counts, growth.rule.min_child_weight),
            candidates,
        )

        # Each side of a node leads to a place among the nodes that are open now, or nowhere.
        feature = level.feature[opened]
        leads_to = np.full(2 * len(opened), -1)
        leads_to[
            2 * np.flatnonzero(feature >= 0)[growth.open // 2] + growth.open % 2
        ] = np.arange(len(growth.open))
        own_bin = take_unchecked(
            bins, take_unchecked(np.maximum(feature, 0) * bins.shape[1], node) + sample
        )
        node = take_unchecked(
            leads_to,
            2 * node
            + (own_bin > take_unchecked(level.cut[opened].astype(np.uint8), node)),
        )
        kept = np.flatnonzero(node >= 0)
        if len(kept) < len(node):
            sample = take_unchecked(sample, kept)
            node = take_unchecked(node, kept)
            amount = take_unchecked(amount, kept)
    return growth.trees()


def grow_boosted(
    values: np.ndarray,
    labels: np.ndarray,
    sample_keys: np.ndarray,
    settings: Boosting,
    seed: int,
) -> Trees:
    """Boost from a margin of 0."""
    return Trees.concatenate(
        list(iter_boosted_parts(values, labels, sample_keys, settings, seed))
    )


def iter_boosted_parts(
    values: np.ndarray,
    labels: np.ndarray,
    sample_keys: np.ndarray,
    settings: Boosting,
    seed: int,
) -> Iterator[Trees]:
    """``grow_boosted``, a few trees at a time. Later rounds need only the margins that earlier ones left."""
    bins, edges = compute_bins_and_edges(values, settings.bins)
    margin = np.zeros(len(values))
    losses = []
    grown = []
    n_nodes = 0
    for number in range(settings.max_rounds):
        losses.append(total_loss(labels, margin) / len(labels))
        if should_stop_early(losses, settings):
            break
        growth = BoostedTreeGrower(settings, seed, len(bins), number)
        grown.append(
            _resolve_thresholds(
                _finish_boosted(
                    growth, growth.entries(labels, sample_keys, margin), bins
                ),
                edges,
            )
        )
        margin += grown[-1].predict(np.zeros(1, int), values)[0]
        n_nodes += len(grown[-1].tree)
        if n_nodes >= _NODES_PER_PART:
            yield Trees.concatenate(grown)
            grown, n_nodes = [], 0
    if grown:
        yield Trees.concatenate(grown)


def _finish_boosted(
    growth: BoostedTreeGrower, entries: Entries, bins: np.ndarray
) -> Trees:
    """Only the smaller of two siblings is summed; the other is their parent minus it."""
    features = growth.features
    n_bins = growth.settings.bins
    sums = entries.sums(bins, features, 1, n_bins)
    while True:
        opened = growth.open
        candidates = growth.candidates()
        tried = (
            sums
            if len(candidates) == len(features)
            else sums.take(np.searchsorted(features, candidates), axis=2)
        )
        entries = _split_nodes(
            growth,
            entries.at(opened, len(growth.levels[-1].tree)),
            candidates,
            tried,
            bins,
        )
        if not len(growth.open):
            return growth.trees()
        size = len(growth.levels[-1].tree)
        counts = np.bincount(entries.node, minlength=size)
        pairs = np.unique(growth.open // 2)
        smaller = 2 * pairs + (counts[2 * pairs + 1] < counts[2 * pairs])
        summed = entries.at(smaller, size).sums(bins, features, len(pairs), n_bins)
        pair_of = np.searchsorted(pairs, growth.open // 2)
        larger = np.flatnonzero(smaller[pair_of] != growth.open)
        parents = np.flatnonzero(growth.levels[-2].feature[opened] >= 0)[
            growth.open[larger] // 2
        ]
        above = sums.take(parents, axis=1)
        sums = summed.take(pair_of, axis=1)
        sums[:, larger] = above - sums[:, larger]


def _split_nodes(
    growth: TreeGrower,
    inside: Entries,
    candidates: np.ndarray,
    sums: np.ndarray,
    bins: np.ndarray,
) -> Entries:
    """Cut the open nodes, and move their entries to the next level."""
    opened, level = growth.open, growth.levels[-1]
    growth.split(
        find_best_splits(
            sums, np.bincount(inside.node, minlength=len(opened)), growth.rule
        ),
        candidates,
    )
    return inside.below(level.feature[opened], level.cut[opened], bins)


def _resolve_thresholds(trees: Trees, edges: np.ndarray) -> Trees:
    return trees._replace(
        threshold=np.where(trees.feature >= 0, edges[trees.threshold, trees.feature], 0)
    )


def _split_into_batches(trees: np.ndarray, share_of_one: float) -> list[np.ndarray]:
    return np.array_split(trees, min(math.ceil(len(trees) * share_of_one), len(trees)))

"""Test single-task tree training against brute-force reference implementations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from doselens.learning.growing import ForestGrower, bootstrap_counts
from doselens.learning.histograms import Entries, find_best_splits, quantize
from doselens.learning.scoring import ScoringSpec, compute_tree_votes
from doselens.learning.settings import Boosting, Forest, get_effective_depth
from doselens.learning.single_block import finish_forest, grow_boosted, grow_forest
from doselens.learning.trees import Trees


@pytest.fixture(scope="module")
def data():
    """Return feature values, labels and sample keys.

    The features have low cardinality, so the bins cover every possible split. The last feature is constant.
    """
    rng = np.random.default_rng(11)
    values = rng.integers(6, size=(400, 5)).astype(np.float32)
    values[:, -1] = 3
    labels = (
        values[:, 0] - values[:, 1] * (values[:, 2] > 2) + rng.normal(size=400) > 1
    ).astype(int)
    return values, labels, rng.integers(-(2**62), 2**62, size=400)


def group_samples_by_node(trees, root, values):
    samples_by_node = {}
    stack = [(root, np.arange(len(values)), 0)]
    while stack:
        node, indices, depth = stack.pop()
        samples_by_node[node] = indices, depth
        if trees.feature[node] >= 0:
            left_mask = values[indices, trees.feature[node]] <= trees.threshold[node]
            stack.append((trees.left_node[node], indices[left_mask], depth + 1))
            stack.append((trees.right_node[node], indices[~left_mask], depth + 1))
    return samples_by_node


def compute_best_gain(values, gradient, hessian):
    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    splits = [column <= value for column in values.T for value in np.unique(column)]
    valid_splits = [
        left for left in splits if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    return max(
        (
            score_node(left) + score_node(~left) - score_node(left | ~left)
            for left in valid_splits
        ),
        default=0,
    )


def test_boosted_nodes_use_best_split_and_newton_step(data):
    values, labels, keys = data
    trees = grow_boosted(
        values, labels, keys, Boosting(max_rounds=3, max_depth=4), seed=1
    )
    margin = np.zeros(len(labels))
    for root in trees.roots():
        probability = 1 / (1 + np.exp(-margin))
        gradient = quantize(labels - probability)
        hessian = quantize(probability * (1 - probability))
        for node, (indices, depth) in group_samples_by_node(
            trees, root, values
        ).items():
            gain = (
                compute_best_gain(values[indices], gradient[indices], hessian[indices])
                if depth < 4
                else 0
            )
            assert trees.gain[node] == pytest.approx(max(gain, 0), abs=1e-8)
            assert trees.value[node] == pytest.approx(
                0.3 * gradient[indices].sum() / (hessian[indices].sum() + 1)
            )
            if trees.feature[node] < 0:
                margin[indices] += trees.value[node]
    np.testing.assert_allclose(trees.predict(trees.roots(), values).sum(axis=0), margin)
    assert 4 not in trees.feature


def test_max_leaves_keeps_highest_gain_splits(data):
    values, labels, keys = data
    full_tree = grow_boosted(values, labels, keys, Boosting(max_rounds=1), seed=1)
    limited_tree = grow_boosted(
        values, labels, keys, Boosting(max_rounds=1, max_leaves=3), seed=1
    )
    assert (limited_tree.feature < 0).sum() == 3
    assert limited_tree.gain.sum() == pytest.approx(
        full_tree.gain[0] + full_tree.gain[1:3].max()
    )
    assert len(group_samples_by_node(limited_tree, 0, values)) == len(limited_tree.tree)


@pytest.mark.parametrize("max_leaves", [2, 5, 12, 30])
def test_max_leaves_matches_best_first_growth(data, max_leaves):
    values, labels, keys = data
    unlimited_params = Boosting(max_rounds=1, max_depth=None, l2=0.0, min_weight=0.1)
    full_tree = grow_boosted(values, labels, keys, unlimited_params, seed=1)
    leaves, expected_gain = {0}, 0
    for _ in range(max_leaves - 1):
        node = max(leaves, key=lambda leaf: full_tree.gain[leaf])
        leaves = leaves - {node} | {
            full_tree.left_node[node],
            full_tree.right_node[node],
        }
        expected_gain += full_tree.gain[node]
    limited_tree = grow_boosted(
        values, labels, keys, replace(unlimited_params, max_leaves=max_leaves), seed=1
    )
    assert limited_tree.gain.sum() == pytest.approx(expected_gain)


def test_boosting_stops_early_when_loss_plateaus(data):
    assert (
        10
        < len(
            grow_boosted(
                *data, Boosting(max_rounds=2000, tolerance=0.005), seed=1
            ).roots()
        )
        < 500
    )


def test_forest_nodes_use_bootstrap_weights_and_respect_growth_limits(data):
    values, labels, keys = data
    tree_ids = np.arange(4)
    trees = grow_forest(
        values,
        labels,
        keys,
        Forest(max_depth=5, min_leaf=4, min_split=12),
        tree_ids,
        seed=2,
    )
    for root, counts in zip(
        trees.roots(), bootstrap_counts(2, tree_ids, keys), strict=True
    ):
        for node, (indices, depth) in group_samples_by_node(
            trees, root, values
        ).items():
            assert trees.cover[node] == counts[indices].sum() >= 4
            assert trees.value[node] == pytest.approx(
                np.average(labels[indices], weights=counts[indices])
            )
            assert trees.feature[node] < 0 or (depth < 5 and trees.cover[node] >= 12)


def test_deep_forest_truncated_at_prediction_matches_shallow_forest(data):
    values, labels, keys = data
    deep = grow_forest(values, labels, keys, Forest(), np.arange(12), seed=2)
    shallow = grow_forest(
        values,
        labels,
        keys,
        Forest(max_depth=4, min_split=30),
        np.array([3, 7]),
        seed=2,
    )
    np.testing.assert_array_equal(
        deep.predict(deep.roots()[[3, 7]], values, max_depth=4, min_cover=30),
        shallow.predict(shallow.roots(), values),
    )


def test_bootstrap_counts_are_poisson(data):
    counts = bootstrap_counts(5, np.arange(500), data[2])
    np.testing.assert_allclose(
        [counts.mean(), counts.var(), (counts == 0).mean()],
        [1, 1, np.exp(-1)],
        atol=0.02,
    )


def test_trees_round_trip_through_node_table_in_any_row_order(data):
    values, labels, keys = data
    trees = grow_forest(values, labels, keys, Forest(), np.array([2, 5, 9]), seed=3)
    permuted_table = pa.table(trees.columns()).take(
        np.random.default_rng(0).permutation(len(trees.tree))
    )
    restored = Trees.from_table(permuted_table)
    np.testing.assert_array_equal(
        restored.predict(restored.roots(), values), trees.predict(trees.roots(), values)
    )


@pytest.mark.parametrize("size", [1, 2, 9])
def test_single_class_and_constant_feature_produce_single_leaf_trees(size):
    values = np.ones((size, 1), np.float32)
    labels = np.ones(size, int)
    forest = grow_forest(
        values, labels, np.arange(size), Forest(), np.arange(20), seed=1
    )
    boosted = grow_boosted(
        values, labels, np.arange(size), Boosting(max_rounds=20, subsample=0.5), seed=1
    )
    assert len(forest.tree) == len(boosted.tree) == 20
    assert boosted.value.sum() > 0


def test_split_gain_must_exceed_min_gain(data):
    baseline, constrained = (
        grow_boosted(*data, Boosting(max_rounds=5, min_gain=gain), seed=1)
        for gain in (0, 3)
    )
    assert (
        baseline.gain[baseline.feature >= 0].min()
        < 3
        < constrained.gain[constrained.feature >= 0].min()
    )


def test_features_are_subsampled_per_tree_and_per_level(data):
    values, labels, keys = data
    trees = grow_boosted(
        values,
        labels,
        keys,
        Boosting(max_rounds=30, tree_features=0.6, level_features=0.4),
        seed=1,
    )
    for root in trees.roots():
        samples_by_node = group_samples_by_node(trees, root, values)
        depth_feature_pairs = {
            (depth, trees.feature[node])
            for node, (_, depth) in samples_by_node.items()
            if trees.feature[node] >= 0
        }
        assert len({feature for _, feature in depth_feature_pairs}) <= 3
        assert len({depth for depth, _ in depth_feature_pairs}) == len(
            depth_feature_pairs
        )
    assert set(trees.feature) == {-1, 0, 1, 2, 3}


@pytest.mark.parametrize(
    "forest", [Forest(), Forest(min_leaf=2, min_split=5, bootstrap=False)]
)
def test_sparse_and_dense_histograms_produce_same_forest(forest, monkeypatch):
    rng = np.random.default_rng(5)
    bins = rng.integers(32, size=(100, 900), dtype=np.uint8)
    labels = rng.integers(2, size=900)
    dense_grower, sparse_grower = (
        ForestGrower(forest, 1, len(bins), np.arange(8)) for _ in range(2)
    )
    entries = root_entries = dense_grower.entries(labels, np.arange(900))
    while len(dense_grower.open):
        level = dense_grower.levels[-1]
        candidate_features = dense_grower.candidates()
        n_open = len(dense_grower.open)
        histograms = entries.at(dense_grower.open, len(level.tree)).sums(
            bins, candidate_features, n_open, forest.bins
        )
        dense_grower.split(
            find_best_splits(histograms, np.ones(n_open), dense_grower.rule),
            candidate_features,
        )
        entries = entries.below(level.feature, level.cut, bins)
    monkeypatch.delattr(Entries, "sums")
    np.testing.assert_array_equal(
        finish_forest(sparse_grower, root_entries, bins), dense_grower.trees()
    )


@pytest.mark.parametrize(("n_bins", "size"), [(4, 500), (256, 270_000)])
def test_paired_feature_histograms_match_per_feature_histograms(n_bins, size):
    rng = np.random.default_rng(6)
    bins = rng.integers(n_bins, size=(4, size), dtype=np.uint8)
    features = np.array([0, 2, 3])
    entries = Entries(
        rng.permutation(size),
        rng.integers(2, size=size),
        *quantize(rng.random((2, size))),
    )
    per_feature_histograms = entries.sums(bins, np.tile(features, (2, 1)), 2, n_bins)
    np.testing.assert_array_equal(
        entries.sums(bins, features, 2, n_bins), per_feature_histograms
    )


def test_all_candidates_are_scored_in_one_traversal_per_tree(data, monkeypatch):
    values, labels, keys = data
    trees = grow_forest(values, labels, keys, Forest(), np.arange(12), seed=2)
    forests = [
        Forest(12, max_depth=2),
        Forest(5, min_split=30),
        Forest(9, max_depth=5, min_split=8),
        Forest(3),
    ]
    separate_predictions = [
        trees.predict(
            trees.roots()[: forest.n_trees],
            values,
            get_effective_depth(forest),
            forest.min_split,
        )
        for forest in forests
    ]
    traversed_roots = []
    original_reached = Trees.reached
    monkeypatch.setattr(
        Trees,
        "reached",
        lambda self, roots, *args: traversed_roots.extend(roots)
        or original_reached(self, roots, *args),
    )
    samples = pa.table(
        {
            "lab_id": keys.astype(str),
            "true_label": labels,
            "sample_key": keys,
            "vector": list(values),
        }
    )
    votes = compute_tree_votes(trees, samples, ScoringSpec(dict(enumerate(forests))))
    expected = np.concatenate(
        [predictions.mean(axis=0) for predictions in separate_predictions]
    )
    np.testing.assert_allclose(
        votes["total"] / votes["voters"] / 2**36, expected, atol=1e-10
    )
    assert traversed_roots == list(trees.roots())

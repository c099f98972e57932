"""Tests that tasks keep peak memory low relative to their input without changing their results."""

import numpy as np
import pyarrow as pa

from doselens.functions.arrays import to_blobs, to_lists
from doselens.learning import scoring, training
from doselens.learning.binned_problems import compute_block_bins
from doselens.learning.binning import assign_bins, compute_bin_edges
from doselens.learning.fits import Problem, plan_fits
from doselens.learning.settings import Boosting, Forest
from doselens.learning.single_block import grow_boosted, grow_forest
from doselens.learning.trees import NODE_SCHEMA
from doselens.operators import clustering
from doselens.operators.blocks import SampleBlocks
from tests.helpers import measure_peak_memory


def generate_random_samples(num_samples, num_features):
    """Return random features, random labels and sample keys. Fitting this noise produces large trees."""
    rng = np.random.default_rng(5)
    return (
        rng.random((num_samples, num_features), np.float32),
        rng.integers(2, size=num_samples, dtype=np.int32),
        np.arange(num_samples),
    )


def make_sample_table(features, labels, sample_keys):
    lab_ids = pa.array(sample_keys).cast(pa.string())
    return pa.table(
        {
            "lab_id": lab_ids,
            "sample_key": sample_keys,
            "true_label": labels,
            "vector": to_lists(features),
        }
    )


def test_scoring_task_receives_packed_trees_and_unpacks_them_incrementally(
    spark, monkeypatch
):
    samples = generate_random_samples(3000, 4)
    settings = Forest(64)
    calls = []
    original_map = SampleBlocks.map
    forest = grow_forest(*samples, settings, np.arange(64), seed=1)
    nodes = pa.table(forest.columns())
    block = make_sample_table(*samples)[:50]
    dfs = spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(block)
    trees_df, test_df = (df.selectExpr("*", "0 AS fit", "1 AS parts") for df in dfs)
    monkeypatch.setattr(
        SampleBlocks, "map", lambda *args: calls.append(args) or original_map(*args)
    )
    scores = scoring.score_in_parts(
        trees_df, test_df, [], [scoring.ScoringSpec({0: settings})]
    ).collect()
    actual = [row.pred_prob for row in sorted(scores, key=lambda row: int(row.lab_id))]
    np.testing.assert_allclose(
        actual, forest.predict(forest.roots(), samples[0][:50]).mean(axis=0), atol=1e-10
    )

    [(_, score_block, _, side_input_df)] = calls
    packed_trees = side_input_df.toArrow()
    assert (
        measure_peak_memory(lambda: score_block(block, packed_trees))[1]
        < nodes.nbytes / 3
    )
    assert len(packed_trees) <= 16


def test_boosting_task_holds_single_copy_of_binned_training_data():
    (features, labels, keys), settings, arrow_bytes = (
        generate_random_samples(60_000, 400),
        Boosting(max_rounds=2, max_depth=1),
        [],
    )
    bins = (features * 32).astype(np.uint8)
    vectors = to_blobs(bins.ravel(), np.arange(len(bins) + 1) * bins.shape[1])
    table = pa.table(
        {
            "sample_key": keys,
            "true_label": labels,
            "is_test": keys < 1500,
            "vector": vectors,
        }
    )

    def generate_batches():
        for batch in table.to_batches(1000):
            arrow_bytes.append(pa.total_allocated_bytes())
            yield batch

    def run_task():
        train_samples, test_table = training._split_train_test(
            generate_batches(), len(bins) - 1500
        )
        assert test_table == table[:1500]
        return grow_boosted(*train_samples, settings, seed=1)

    trees, peak_bytes = measure_peak_memory(run_task)
    assert peak_bytes + max(arrow_bytes) - arrow_bytes[0] < 1.5 * bins.nbytes
    np.testing.assert_array_equal(
        trees, grow_boosted(bins[1500:], labels[1500:], keys[1500:], settings, seed=1)
    )


def test_block_binning_peak_memory_is_close_to_output_size():
    features = generate_random_samples(10_001, 400)[0]
    edges = compute_bin_edges(features, 8)
    block = pa.table({"vector": to_lists(features)})
    edges_table = pa.table(
        {"feature": np.arange(400)[::-1], "edges": to_lists(edges.T[::-1])}
    )
    bins, peak_bytes = measure_peak_memory(
        lambda: compute_block_bins(
            pa.Table.from_batches(block.to_batches(999)), edges_table
        )
    )
    assert peak_bytes < 1.5 * bins.nbytes
    np.testing.assert_array_equal(bins, assign_bins(features, edges))


def test_bin_edges_avoid_sorted_copy_of_full_training_set():
    features = generate_random_samples(100_000, 31)[0]
    edges, peak_bytes = measure_peak_memory(lambda: compute_bin_edges(features, 4))
    assert peak_bytes < features.nbytes / 4
    expected = np.quantile(
        features.astype(float),
        [0.25, 0.5, 0.75],
        axis=0,
        method="averaged_inverted_cdf",
    )
    np.testing.assert_array_equal(edges, expected)


def test_assigning_large_block_to_pivots_uses_bounded_memory():
    features, labels, keys = generate_random_samples(15_000, 10)
    pivot_points = features[: clustering.DEFAULT_PIVOTS].astype(float)
    expected_leaves = keys % clustering.DEFAULT_PIVOTS
    block = make_sample_table(
        pivot_points[expected_leaves] + features / 1000, labels, keys
    ).append_column("ticket", pa.array(keys))
    pivots = pa.table(
        {"leaf": np.arange(len(pivot_points)), "vector": to_lists(pivot_points)}
    )
    actual, peak_bytes = measure_peak_memory(
        lambda: clustering._assign_to_pivots(block, pivots)
    )
    assert peak_bytes < 8 * 2**20
    np.testing.assert_array_equal(actual["leaf"], expected_leaves)


def test_large_boosted_model_is_scored_in_bounded_chunks():
    samples = generate_random_samples(3000, 2)
    candidates = [Boosting(rounds, 0.01, 20, min_weight=0.1) for rounds in (15, 30)]
    [fit] = plan_fits(Problem(("a",), 3000, 2, True), candidates, 1, False)
    chunks = list(training._grow_trees(fit, range(30), samples))
    full_model = grow_boosted(*samples, fit.grown, fit.readout.seed)
    assert max(len(chunk.tree) for chunk in chunks) < 23_000 < len(full_model.tree)
    test_table = make_sample_table(*samples)
    [votes] = training._emit_votes(fit, range(30), samples, test_table)
    assert pa.table(votes) == pa.table(
        scoring.compute_tree_votes(full_model, test_table, fit.readout)
    )

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doselens.functions.linkage import average_linkage
from doselens.operators import clustering
from doselens.operators.neighbours import find_nearest_neighbours, assign_cells
from doselens.plans import heatmaps
from doselens.plans.heatmaps_sql import SCALED_MATRIX
from doselens.session import TASK_ROWS
from tests.helpers import assert_same_rows, run_duckdb, session_settings


def compute_pairwise_distances(points):
    points = np.asarray(points, float)
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def naive_linkage(distances):
    """Run brute-force average linkage and return the (left, right, height, size) merges and the leaf order."""
    clusters = {item: [item] for item in range(len(distances))}
    merges = []
    while len(clusters) > 1:
        height, left, right = min(
            (round(distances[np.ix_(clusters[a], clusters[b])].mean(), 9), a, b)
            for a, b in itertools.combinations(clusters, 2)
        )
        clusters[left] += clusters.pop(right)
        merges.append((left, right, height, len(clusters[left])))
    return merges, clusters[0]


def load_scaled_matrices(data_dir):
    scaled_pdf = run_duckdb(data_dir, SCALED_MATRIX).to_pandas().dropna()
    return {
        drug: group.pivot(index="lab_id", columns="gene", values="scaled")
        for drug, group in scaled_pdf.groupby("drug")
    }


def make_samples(spark, points):
    ids = [f"s{i:05d}" for i in range(len(points))]
    pdf = pd.DataFrame(
        {
            "drug": "d",
            "lab_id": ids,
            "label": np.arange(len(ids)) % 2,
            "vector": list(points),
        }
    )
    df = spark.createDataFrame(
        pdf, "drug string, lab_id string, label int, vector array<double>"
    )
    return df.checkpoint(), pd.DataFrame(points, index=ids)


def assert_local_optimum(assignments, points):
    assignments = assignments.set_index("lab_id").sort_index()
    assert list(assignments.index) == list(points.index)
    assert assignments.cluster_no.iloc[0] == 0
    centroid_distances = np.array(
        [
            np.linalg.norm(points - points[assignments.cluster_no == k].mean(), axis=1)
            for k in (0, 1)
        ]
    )
    np.testing.assert_allclose(
        assignments.distance,
        centroid_distances[assignments.cluster_no, np.arange(len(assignments))],
        atol=1e-12,
    )
    assert (
        assignments.distance <= centroid_distances.min(axis=0) + 1e-12
    ).mean() >= 0.99


def assert_good_neighbours(neighbours, points):
    distances = compute_pairwise_distances(points)
    np.fill_diagonal(distances, np.inf)
    k = min(5, len(points) - 1)
    neighbours = neighbours.sort_values(["lab_id", "distance", "neighbour_id"])
    assert list(neighbours.neighbour_rank) == list(range(1, k + 1)) * len(points)
    assert not neighbours.duplicated(["lab_id", "neighbour_id"]).any()
    sample_idx = points.index.get_indexer(neighbours.lab_id)
    neighbour_idx = points.index.get_indexer(neighbours.neighbour_id)
    np.testing.assert_allclose(
        neighbours.distance, distances[sample_idx, neighbour_idx], atol=1e-12
    )
    assert (
        neighbours.distance <= np.sort(distances)[sample_idx, k - 1] + 1e-12
    ).mean() >= 0.9


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=10)
)
def test_linkage_tie_breaking_matches_naive_linkage(points):
    distances = compute_pairwise_distances(points)
    np.testing.assert_allclose(
        average_linkage(distances), naive_linkage(distances)[0], atol=1e-8
    )


def test_gene_dendrogram_matches_naive_linkage(spark, data_dir):
    with session_settings(spark, {TASK_ROWS: "7"}):
        actual = (
            heatmaps.gene_dendrogram(spark, data_dir)
            .toPandas()
            .sort_values(["drug", "step"], ignore_index=True)
        )
    expected = [
        (drug, step, points.columns[left], points.columns[right], height, size)
        for drug, points in load_scaled_matrices(data_dir).items()
        for step, (left, right, height, size) in enumerate(
            naive_linkage(compute_pairwise_distances(points.T))[0], 1
        )
    ]
    pd.testing.assert_frame_equal(
        actual,
        pd.DataFrame(expected, columns=actual.columns),
        check_dtype=False,
        rtol=1e-8,
    )


def test_small_heatmap_order_matches_naive_linkage_on_both_axes(spark, data_dir):
    order = (
        heatmaps.clustered_heatmap_order(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    expected = {
        (drug, axis): list(
            items.index[naive_linkage(compute_pairwise_distances(items))[1]]
        )
        for drug, points in load_scaled_matrices(data_dir).items()
        for axis, items in (("sample", points), ("gene", points.T))
    }
    assert dict(order.groupby(["drug", "axis"]).item.agg(list)) == expected


def test_partitioned_ordering_keeps_clusters_contiguous_with_duplicate_points(spark):
    rng = np.random.default_rng(8)
    cluster_ids = rng.integers(3, size=300)
    samples_df, points = make_samples(
        spark,
        10 * np.eye(3)[cluster_ids]
        + rng.normal(0, 0.3, (300, 3)) * (cluster_ids > 0)[:, None],
    )
    positions_df = clustering.order_samples(samples_df, pivots=25)
    with session_settings(spark, {TASK_ROWS: "40"}):
        assert_same_rows(
            clustering.order_samples(samples_df.repartition(5), pivots=25), positions_df
        )
    order = positions_df.toPandas().sort_values("position")
    assert list(order.position) == list(range(300))
    assert (
        np.count_nonzero(np.diff(cluster_ids[points.index.get_indexer(order.lab_id)]))
        == 2
    )


def test_sample_clusters_are_a_local_optimum(spark, data_dir):
    actual = heatmaps.sample_clusters(spark, data_dir).toPandas()
    for drug, points in load_scaled_matrices(data_dir).items():
        assert_local_optimum(actual[actual.drug == drug], points)


@pytest.mark.parametrize("outliers", [1, 400])
def test_two_means_converges_on_full_data_from_small_initial_sample(spark, outliers):
    values = np.zeros((400, 2))
    values[:outliers] = np.random.default_rng(9).normal(size=(outliers, 2)) * (3, 1)
    samples_df, points = make_samples(spark, values)
    with session_settings(spark, {TASK_ROWS: "10"}):
        assert_local_optimum(
            clustering.cluster_two_means(samples_df).toPandas(), points
        )


def test_sample_neighbours_approximate_brute_force_search(spark, data_dir):
    actual = heatmaps.sample_neighbours(spark, data_dir).toPandas()
    for drug, points in load_scaled_matrices(data_dir).items():
        assert_good_neighbours(actual[actual.drug == drug], points)


def test_candidate_pair_fraction_decreases_with_cohort_size(spark):
    pair_fractions = []
    for size in (400, 3000, 20_000):
        cells = (
            assign_cells(
                make_samples(spark, np.random.default_rng(size).random((size, 6)))[0]
            )
            .toPandas()
            .cells
        )
        cell_sizes = np.bincount(cells.str[0], minlength=size)
        pair_fractions.append(cell_sizes[np.concatenate(cells)].sum() / size**2)
    assert pair_fractions[0] > 1.5 * pair_fractions[1] > 1.5**2 * pair_fractions[2]


def test_nearest_neighbours_with_many_cells_and_duplicate_points(spark):
    values = np.random.default_rng(10).random((4500, 12))
    values[::3] = 0.5
    values[1] = 40
    samples_df, points = make_samples(spark, values)
    with session_settings(spark, {TASK_ROWS: "500"}):
        actual = find_nearest_neighbours(samples_df).toPandas()
    assert_good_neighbours(actual, points)
    assert list(actual.query("lab_id == 's00300'").neighbour_id.sort_values()) == list(
        points.index[:15:3]
    )
    sample_label, neighbour_label = (
        ids.str[-1].astype(int) % 2 for ids in (actual.lab_id, actual.neighbour_id)
    )
    assert (actual.same_label == (sample_label == neighbour_label)).all()

from math import inf, nan

import numpy as np
import pytest

from doselens.llm.vector_search import (
    BLOCK_CELLS,
    CollisionIndex,
    LshParams,
    find_nearest_neighbours,
)
from tests.llm.brute_force import nearest
from tests.llm.made_up import documents

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(
    "block_cells", [BLOCK_CELLS, 10_000], ids=["one_block", "many_blocks"]
)
def test_recall_on_unclustered_vectors_with_duplicates(spark, block_cells):
    vectors = np.random.default_rng(14).normal(size=(1500, 64)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, block_cells=block_cells
    ).toPandas()
    ground_truth = nearest(
        np.arange(1500), vectors.astype(float), range(0, 1500, 20), 5
    )
    expected_scores = {
        (query_id, vec_id): score
        for query_id, neighbours in ground_truth.items()
        for vec_id, score in neighbours
    }

    result_df = result_df.sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True]
    )
    assert list(result_df["rank"]) == [1, 2, 3, 4, 5] * len(ground_truth)
    hits = [
        row
        for row in result_df.itertuples()
        if (row.query_id, row.vec_id) in expected_scores
    ]
    assert len(hits) >= 0.9 * len(expected_scores)
    assert all(
        row.score == pytest.approx(expected_scores[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )
    assert list(result_df[result_df.query_id == 0].vec_id) == [3, 6, 9, 12, 15]


def test_search_verifies_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(15)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + rng.normal(
        0, 0.3, (4000, 32)
    )
    index = CollisionIndex(np.arange(4000), vectors, LshParams())
    for query_id in range(0, 4000, 400):
        neighbour_ids, _, num_verified = index.search(query_id, vectors[query_id], 5)
        assert set(neighbour_ids // 20) == {query_id // 20}
        assert num_verified < 100


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [nan, 1]),
        (15, [inf, 1]),
        (None, [1, 0]),
    ]
    valid_rows = [
        (1, [1e30, 0]),
        (2, [0, 1e-30]),
        (3, [-1, 0]),
        (3, [-1, 0]),
        (4, [0, -2]),
        (5, [1, 2, 3]),
    ]
    df = documents(spark, invalid_rows + valid_rows, VECTORS_SCHEMA)
    results = find_nearest_neighbours(df, df).collect()
    assert (
        {row.query_id for row in results}
        == {row.vec_id for row in results}
        == {1, 2, 3, 4}
    )
    assert sorted(row[1:] for row in results if row.query_id == 1) == [
        (1, 2, 0.0),
        (2, 4, 0.0),
        (3, 3, -1.0),
    ]
    assert len(results) == 12
    assert (
        find_nearest_neighbours(df, df.limit(0)).count()
        == find_nearest_neighbours(df.limit(0), df).count()
        == 0
    )

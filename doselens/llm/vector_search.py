"""Approximate nearest neighbour search by cosine similarity, using query-aware LSH (QALSH: Huang et al., VLDB 2015).

Each vector is indexed in one bounded-size block, which stores one sorted array per random projection.
A query collides with the vectors inside a window around its own projection. Virtual rehashing widens
the windows as the search radius grows, and vectors that reach the collision threshold are scored exactly.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.functions.arrays import to_matrix
from doselens.operators.blocks import apply_kernel
from doselens.operators.ordering import top_per_group

BLOCK_CELLS = 4_000_000

# Window half-width as a multiple of the search radius, in units of a standard normal projection.
_BUCKET_HALF_WIDTH = 1.2
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH_FACTOR = 2.0


@dataclass(frozen=True)
class LshParams:
    """LSH settings. More ``projections`` mean fewer candidates to verify; ``miss_rate`` bounds the false negative rate."""

    projections: int = 128
    miss_rate: float = 0.03
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count that a vector at exactly the search radius reaches with probability ``1 - miss_rate``."""
        p_collision = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
        n_trials = self.projections
        pmf = (
            math.comb(n_trials, hits)
            * p_collision**hits
            * (1 - p_collision) ** (n_trials - hits)
            for hits in range(n_trials)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    hashing: LshParams = LshParams(),
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its
    own ID, and ties are broken by the smaller ID. Rows with a null ID are dropped, as are vectors that
    are null, all zero or contain a null or non-finite value. Only vectors of the same dimension are
    compared. Duplicate IDs are deduplicated by keeping the highest score. Each task holds about
    ``block_cells`` values from each input.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    n_query_blocks, n_vector_blocks = (
        _count_blocks(df, hashing, block_cells) for df in (queries, vectors)
    )
    candidates_df = apply_kernel(
        _dealt(vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks),
        ["width", "vector_block", "query_block"],
        partial(_search_block, k, hashing),
        "query_id bigint, vec_id bigint, score double",
        side=_dealt(
            queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
        ),
    )
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_per_group(
        deduplicated_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class CollisionIndex:
    """An index of sorted random projections for one block of vectors. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshParams):
        self._ids = ids
        self._vectors = _l2_normalise(vectors)
        self._threshold = hashing.threshold
        self._directions = np.random.default_rng(hashing.seed).standard_normal(
            (hashing.projections, vectors.shape[1])
        )
        projected = self._directions @ self._vectors.T
        order = np.argsort(projected, axis=1)
        # Offset the sorted arrays into disjoint ranges and concatenate them, so one binary search covers them all.
        self._reach = np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = 3 * self._reach * np.arange(hashing.projections)
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._members = order.ravel()

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the IDs and cosine similarities of the nearest vectors found, and the number of vectors verified.

        The radius grows until it contains ``k`` verified vectors, capped at the distance to the k-th nearest.
        """
        query = _l2_normalise(query[None])[0]
        centres = self._directions @ query
        low = high = np.searchsorted(self._sorted, centres + self._shifts)
        collisions = np.zeros(len(self._ids), np.int64)
        scores = np.full(len(self._ids), np.nan)
        unverified = self._ids != query_id
        radius = _INITIAL_RADIUS
        while True:
            bounds = np.clip(
                centres + _BUCKET_HALF_WIDTH * radius * np.array([[-1], [1]]),
                -self._reach,
                self._reach,
            )
            new_low, new_high = np.searchsorted(self._sorted, bounds + self._shifts)
            collisions += self._count(
                [*new_low.tolist(), *high.tolist()], [*low.tolist(), *new_high.tolist()]
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            scores[candidates] = np.einsum("ij,j->i", self._vectors[candidates], query)
            unverified[candidates] = False
            top_k = self._best(scores, k)
            kth_distance = (
                math.sqrt(max(2 - 2 * scores[top_k[-1]], 0))
                if len(top_k) == k
                else math.inf
            )
            if kth_distance <= radius or not unverified.any():
                return self._ids[top_k], scores[top_k], int(np.isfinite(scores).sum())
            radius = min(radius * _RADIUS_GROWTH_FACTOR, kth_distance)

    def _count(self, starts: list[int], stops: list[int]) -> np.ndarray:
        colliding_rows = np.concatenate(
            [
                self._members[start:stop]
                for start, stop in zip(starts, stops, strict=True)
            ]
        )
        return np.bincount(colliding_rows, minlength=len(self._ids))

    def _best(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Return the row indices of the top ``k`` verified vectors with distinct IDs, by descending score."""
        verified = np.flatnonzero(np.isfinite(scores))
        top_k = []
        while len(verified) and len(top_k) < k:
            top_k.append(verified[scores[verified].argmax()])
            verified = verified[self._ids[verified] != self._ids[top_k[-1]]]
        return np.array(top_k, int)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width"
    )


def _count_blocks(df: DataFrame, hashing: LshParams, block_cells: int) -> int:
    total_cells = df.selectExpr(f"sum(width + {2 * hashing.projections}L)").first()[0]
    return math.ceil((total_cells or 1) / block_cells)


def _dealt(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash-partition rows into blocks by ID and replicate them to every block of the other input.

    Partitioning by ID spreads duplicate vectors across blocks.
    """
    partitioned_df = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
    )
    return partitioned_df.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def _search_block(
    k: int, hashing: LshParams, block: pa.Table, queries: pa.Table
) -> dict:
    block = block.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    index = CollisionIndex(
        block["vec_id"].to_numpy(), to_matrix(block["embedding"]), hashing
    )
    ids, scores, _ = zip(
        *map(partial(index.search, k=k), query_ids, to_matrix(queries["embedding"])),
        strict=True,
    )
    return {
        "query_id": np.repeat(query_ids, list(map(len, ids))),
        "vec_id": np.concatenate(ids),
        "score": np.concatenate(scores),
    }


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, first scaling by the largest component to avoid overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

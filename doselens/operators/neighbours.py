"""Approximate nearest-neighbour search among samples of the same drug, using an inverted file (IVF) index.

Each sample is assigned to the nearest of about sqrt(n) centroids and probes only its nearest cells.
The number of cells to probe (n_probe) is calibrated from the data: a single pass finds the exact
neighbours of a few hundred queries, and n_probe is set to reach the target recall on those.
The fraction of all pairs that is compared therefore falls as a cohort grows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doselens.functions.arrays import iter_squared_distances, to_lists, to_matrix
from doselens.functions.linkage import k_means
from doselens.operators.blocks import SampleBlocks, apply_kernel, max_rows_per_block
from doselens.operators.frames import aggregate, join_summary, stage
from doselens.operators.ordering import top_per_group
from doselens.operators.sampling import SEED

DEFAULT_NEIGHBOURS = 5
DEFAULT_RECALL = 0.97

_MIN_CELL_SIZE = 16
_SAMPLES_PER_CENTROID = 32
_KMEANS_ITERATIONS = 10
_CALIBRATION_QUERIES = 400
_TILE_SIZE = 20_000


def find_nearest_neighbours(
    samples: DataFrame,
    count: int = DEFAULT_NEIGHBOURS,
    recall: float = DEFAULT_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Return neighbour_rank, neighbour_id, exact distance and same_label for staged (drug, lab_id, label, vector) rows."""
    assigned = assign_cells(samples, count, recall, seed)
    max_block_rows = max_rows_per_block(
        samples, samples.selectExpr("max(size(vector))").first()[0] or 1
    )
    sample_cols = ("drug", "lab_id", "label", "vector")
    queries = assigned.selectExpr(*sample_cols, "explode(cells) AS cell")
    # Ties go to the smaller id, so only the first count + 1 duplicates of a vector can be neighbours.
    candidates = top_per_group(
        assigned, ["drug", "vector"], ["lab_id"], count + 1, "copy_no"
    )
    matches = _search_cells(
        queries,
        stage(candidates.selectExpr(*sample_cols, "cells[0] AS cell")),
        count,
        max_block_rows,
    )
    ranked = top_per_group(
        matches,
        ["drug", "lab_id"],
        ["distance", "neighbour_id"],
        count,
        "neighbour_rank",
    )
    return ranked.select(
        "drug", "lab_id", "neighbour_rank", "neighbour_id", "distance", "same_label"
    )


def assign_cells(
    samples: DataFrame,
    count: int = DEFAULT_NEIGHBOURS,
    recall: float = DEFAULT_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Add the ``cells`` each sample probes and stage the result. A sample is indexed in its first cell."""
    blocks = SampleBlocks(samples, ["drug"])
    training_samples = blocks.draw(
        f"least({_SAMPLES_PER_CENTROID} * sqrt(_n), {blocks.capacity})", seed
    )
    centres = stage(
        apply_kernel(
            training_samples,
            ["drug"],
            _fit_centroids,
            "cell int, vector array<double>, known int",
        )
    )
    n_probe = _estimate_n_probe(blocks, centres, count, recall, seed)
    schema = "lab_id string, label int, vector array<double>, cells array<int>"
    return stage(
        blocks.map(
            partial(_select_probe_cells, count), schema, centres.join(n_probe, "drug")
        ).drop("block")
    )


def _estimate_n_probe(
    blocks: SampleBlocks, centres: DataFrame, count: int, recall: float, seed: int
) -> DataFrame:
    """Estimate, per drug, how many cells a query must probe (``reach``) to achieve the target recall."""
    queries = blocks.draw(str(_CALIBRATION_QUERIES), seed + 1).select(
        "drug", "lab_id", "vector"
    )
    side_input = centres.unionByName(queries, allowMissingColumns=True)
    schema = "lab_id string, neighbour_id string, distance double, reach int"
    matches = blocks.map(
        partial(_search_calibration_queries, count), schema, side_input
    )
    exact_neighbours = top_per_group(
        matches,
        ["drug", "lab_id"],
        ["distance", "neighbour_id"],
        count,
        "neighbour_rank",
    )
    return aggregate(
        exact_neighbours,
        ["drug"],
        f"int(percentile_disc({recall}D) WITHIN GROUP (ORDER BY reach)) AS reach",
    )


def _search_cells(
    seekers: DataFrame, residents: DataFrame, count: int, max_block_rows: int
) -> DataFrame:
    """Compare each cell's queries (``seekers``) with its candidates (``residents``), tiling both for large cells."""
    cell_keys = ["drug", "cell"]
    tile_size = min(_TILE_SIZE, max_block_rows)
    tile_counts = aggregate(
        seekers,
        cell_keys,
        "count(*) AS n",
        f"ceil(count(*) / {tile_size}) AS tile_rows",
    ).join(
        aggregate(
            residents, cell_keys, f"ceil(count(*) / {tile_size}) AS tile_columns"
        ),
        cell_keys,
    )
    tile_counts = stage(tile_counts)

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return join_summary(df, tile_counts, cell_keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64(lab_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )

    return apply_kernel(
        assign_tiles(seekers, "tile_row", "tile_column"),
        [*cell_keys, "tile_row", "tile_column"],
        partial(_search_tile, count),
        "lab_id string, neighbour_id string, distance double, same_label boolean",
        assign_tiles(residents, "tile_column", "tile_row"),
    )


def _fit_centroids(drawn: pa.Table) -> dict:
    """Fit k-means centroids; ``known`` is the number of training samples assigned to each."""
    points = to_matrix(drawn.sort_by("lab_id")["vector"])
    n_samples = drawn["_n"][0].as_py()
    n_centres = min(
        math.ceil(n_samples / max(_MIN_CELL_SIZE, math.sqrt(n_samples))), len(points)
    )
    initial_centres = np.unique(
        points[np.arange(n_centres) * len(points) // n_centres], axis=0
    )
    centres, _ = k_means(points, initial_centres, _KMEANS_ITERATIONS)
    cell_sizes = np.bincount(
        _find_nearest_centroids(points, centres), minlength=len(centres)
    )
    return {
        "cell": np.arange(len(centres)),
        "vector": to_lists(centres),
        "known": cell_sizes,
    }


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in iter_squared_distances(points, centres)
        ]
    )


def _find_exact_neighbours(
    seekers: pa.Table, residents: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and exact distances of each query's neighbours, excluding itself. Ties go to the earlier row."""
    query_vectors = to_matrix(seekers["vector"])
    candidate_vectors = to_matrix(residents["vector"])
    nearest = []
    for distances in iter_squared_distances(query_vectors, candidate_vectors):
        top_k = np.empty((len(distances), min(count + 1, len(candidate_vectors))), int)
        for column in top_k.T:
            column[:] = distances.argmin(axis=1)
            distances[np.arange(len(distances)), column] = np.inf
        nearest.append(top_k)
    nearest = np.vstack(nearest)
    self_idx = (
        pc.index_in(seekers["lab_id"], residents["lab_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    is_not_self = nearest != self_idx[:, None]
    query_idx, rank_idx = np.nonzero(
        is_not_self & (is_not_self.cumsum(axis=1) <= count)
    )
    neighbour_idx = nearest[query_idx, rank_idx]
    return (
        query_idx,
        neighbour_idx,
        np.linalg.norm(
            query_vectors[query_idx] - candidate_vectors[neighbour_idx], axis=1
        ),
    )


def _search_calibration_queries(count: int, block: pa.Table, side: pa.Table) -> dict:
    block = block.sort_by("lab_id")
    queries = side.filter(side["cell"].is_null())
    centres = to_matrix(side.filter(side["cell"].is_valid()).sort_by("cell")["vector"])
    query_idx, neighbour_idx, distances = _find_exact_neighbours(queries, block, count)
    centre_distances = np.vstack(
        list(iter_squared_distances(to_matrix(queries["vector"]), centres))
    )
    cell_ranks = centre_distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
    return {
        "lab_id": queries["lab_id"].take(query_idx),
        "neighbour_id": block["lab_id"].take(neighbour_idx),
        "distance": distances,
        "reach": (
            cell_ranks[
                query_idx,
                _find_nearest_centroids(
                    to_matrix(block["vector"])[neighbour_idx], centres
                ),
            ]
            if len(query_idx)
            else query_idx
        ),
    }


def _select_probe_cells(count: int, block: pa.Table, centres: pa.Table) -> dict:
    """Select each sample's n_probe nearest cells in distance order, or more if those might hold too few samples."""
    centres = centres.sort_by("cell")
    n_probe = centres["reach"][0].as_py()
    cell_sizes = centres["known"].to_numpy()
    cells = []
    for distances in iter_squared_distances(
        to_matrix(block["vector"]), to_matrix(centres["vector"])
    ):
        order = distances.argsort(axis=1, kind="stable")
        is_probed = (np.arange(len(cell_sizes)) < n_probe) | (
            cell_sizes[order].cumsum(axis=1) - cell_sizes[order] <= count
        )
        cells.append(
            pa.ListArray.from_arrays(
                np.append(0, is_probed.sum(axis=1).cumsum()), order[is_probed]
            )
        )
    return {
        **{name: block[name] for name in ("lab_id", "label", "vector")},
        "cells": pa.chunked_array(cells),
    }


def _search_tile(count: int, seekers: pa.Table, residents: pa.Table) -> dict:
    residents = residents.sort_by("lab_id")
    query_idx, neighbour_idx, distances = _find_exact_neighbours(
        seekers, residents, count
    )
    return {
        "lab_id": seekers["lab_id"].take(query_idx),
        "neighbour_id": residents["lab_id"].take(neighbour_idx),
        "distance": distances,
        "same_label": seekers["label"].to_numpy()[query_idx]
        == residents["label"].to_numpy()[neighbour_idx],
    }

"""Per-drug clustering of genes and samples. Sample inputs are checkpointed DataFrames of drug, lab_id and vector."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doselens.functions.arrays import iter_squared_distances, to_lists, to_matrix
from doselens.functions.linkage import average_linkage, k_means, leaf_order
from doselens.operators.blocks import SampleBlocks, apply_kernel
from doselens.operators.frames import (
    aggregate,
    broadcast_if_small,
    scratch_tables,
    stage,
    union_all,
)
from doselens.operators.ordering import with_row_position, top_per_group
from doselens.operators.sampling import SEED, seeded_hash
from doselens.session import task_cells

# Number of samples per branch that are clustered directly; the rest are assigned to their nearest pivot.
DEFAULT_PIVOTS = 256

_INIT_SAMPLE_SIZE = 20_000
_RESTARTS = 4
_MAX_STEPS = 200

# Tie-breaking needs several working copies of the pivot distance matrix.
_MAX_PIVOT_DISTANCES_PER_CHUNK = 100_000


def build_gene_dendrograms(samples_df: DataFrame, genes_df: DataFrame) -> DataFrame:
    """Return each drug's exact average-linkage gene ``merges`` and ordered ``leaves``, using all its samples.

    ``genes_df`` holds each drug's ``genes`` array in vector order. Squared distances are summed
    blockwise, so only the number of genes is limited.
    """
    blocks = SampleBlocks(samples_df.select("drug", "lab_id", "vector"), ["drug"])
    if blocks.width**2 > task_cells(samples_df.sparkSession):
        raise ValueError(f"a list of {blocks.width} genes is too long to cluster")
    ddl = "squares array<double>"
    partials_df = blocks.merge(
        blocks.map(_compute_gene_squared_distances, ddl),
        _sum_squared_distances,
        ddl,
        blocks.width**2,
    )
    merges_type = "array<struct<left_gene: string, right_gene: string, height: double, n_genes: int>>"
    return apply_kernel(
        partials_df,
        ["drug"],
        _build_gene_linkage,
        f"merges {merges_type}, leaves array<string>",
        genes_df,
    )


def order_samples(
    samples_df: DataFrame, pivots: int = DEFAULT_PIVOTS, seed: int = SEED
) -> DataFrame:
    """Return each sample's ``position`` in its drug's dendrogram, using the same algorithm for any cohort size.

    Up to ``pivots`` samples are selected from each branch and ordered by average linkage. The remaining samples
    are placed after their nearest pivot, forming a sub-branch that is ordered recursively.
    """
    if pivots < 2:
        raise ValueError("a set can only be divided by two or more pivots")
    keys = ["drug", "branch"]
    sample_cols = ["lab_id", "ticket", "vector"]
    output_ddl = "lab_id string, ticket bigint, vector array<double>, leaf int"
    child_branch_sql = f"concat(branch, lpad(leaf, {len(str(pivots))}, '0')) AS branch"
    pending_df = samples_df.selectExpr("drug", "'' AS branch", "lab_id", "vector")
    ordered_dfs = []
    with scratch_tables(samples_df.sparkSession) as materialize:
        while True:
            hashed_df = pending_df.withColumn(
                "ticket", seeded_hash(seed, "pivot", *keys, "lab_id")
            ).select(*keys, *sample_cols)
            pivots_df = top_per_group(
                hashed_df, keys, ["ticket", "lab_id"], pivots, "place"
            )
            leaves_df = materialize(
                apply_kernel(pivots_df, keys, _order_samples_by_linkage, output_ddl)
            )
            ordered_dfs.append(leaves_df.selectExpr("drug", child_branch_sql, "lab_id"))
            non_pivot_blocks = SampleBlocks(
                materialize(hashed_df.join(leaves_df, ["drug", "lab_id"], "left_anti")),
                keys,
            )
            if not non_pivot_blocks.groups:
                return stage(
                    with_row_position(
                        union_all(ordered_dfs), ["drug"], ["branch"]
                    ).select("drug", "lab_id", "position")
                )
            pending_df = materialize(
                non_pivot_blocks.map(
                    _assign_to_pivots, output_ddl, leaves_df
                ).selectExpr("drug", child_branch_sql, *sample_cols)
            )


def cluster_two_means(
    samples_df: DataFrame, tolerance: float = 0.005, seed: int = SEED
) -> DataFrame:
    """Run k-means (k=2) per drug, adding ``cluster_no`` and centroid ``distance``. Cluster 0 holds the smallest lab_id.

    Centroids are initialised from a bounded subsample, then updated over all samples until at most a ``tolerance``
    fraction of a drug's samples are closer to the other centroid. Each drug needs at least two distinct vectors.
    """
    blocks = SampleBlocks(samples_df, ["drug"])
    sampled_df = blocks.draw(str(min(_INIT_SAMPLE_SIZE, blocks.capacity)), seed).select(
        "drug", "vector"
    )
    extremes_df = aggregate(
        samples_df, ["drug"], "explode(array(min(vector), max(vector))) AS vector"
    )
    output_ddl = "centres array<array<double>>"
    centroids_df = stage(
        apply_kernel(
            sampled_df.unionByName(extremes_df),
            ["drug"],
            partial(_init_centroids, seed),
            output_ddl,
        )
    )

    with scratch_tables(samples_df.sparkSession) as materialize:
        for _ in range(_MAX_STEPS):
            assigned_df = _with_centroid_distances(samples_df, centroids_df).selectExpr(
                *samples_df.columns, "int(to[1] < to[0]) AS side"
            )
            new_centroids_df = stage(_compute_centroids(assigned_df))
            distances_df = _with_centroid_distances(assigned_df, new_centroids_df)
            unconverged_sql = (
                f"count_if(to[1 - side] < to[side]) > {tolerance} * count(*) AS moving"
            )
            convergence_df = stage(
                aggregate(
                    distances_df,
                    ["drug"],
                    unconverged_sql,
                    "min_by(side, lab_id) AS first_side",
                )
            )
            unconverged_df = convergence_df.filter("moving")
            if unconverged_df.isEmpty():
                output_exprs = (
                    "int(side != first_side) AS cluster_no",
                    "to[side] AS distance",
                )
                return stage(
                    distances_df.join(
                        broadcast_if_small(convergence_df), "drug"
                    ).selectExpr(*samples_df.columns, *output_exprs)
                )
            updated_df, converged_df = new_centroids_df.join(
                unconverged_df, "drug", "left_semi"
            ), centroids_df.join(unconverged_df, "drug", "left_anti")
            centroids_df = materialize(updated_df.unionByName(converged_df))
    raise RuntimeError(f"the clusters did not settle in {_MAX_STEPS} passes")


def _with_centroid_distances(
    samples_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Add ``to``, an array of the Euclidean distances to both centroids."""
    squared_diffs_sql = "zip_with(vector, centre, (x, c) -> (x - c) * (x - c))"
    distances_sql = f"transform(centres, centre -> sqrt(aggregate({squared_diffs_sql}, 0D, (a, b) -> a + b)))"
    return samples_df.join(broadcast_if_small(centroids_df), "drug").selectExpr(
        *samples_df.columns, f"{distances_sql} AS to"
    )


def _compute_centroids(assigned_df: DataFrame) -> DataFrame:
    cells_df = assigned_df.selectExpr(
        "drug", "side", "posexplode(vector) AS (position, value)"
    )
    means_df = aggregate(
        cells_df,
        ["drug", "position"],
        *(f"avg(if(side = {s}, value, NULL)) AS mean_{s}" for s in (0, 1)),
    )
    mean_arrays_df = aggregate(
        means_df,
        ["drug"],
        "sort_array(collect_list(struct(position, mean_0, mean_1))) AS means",
    )
    return mean_arrays_df.selectExpr(
        "drug", "array(means.mean_0, means.mean_1) AS centres"
    )


def _init_centroids(seed: int, drawn: pa.Table) -> dict:
    points = to_matrix(drawn["vector"])
    points = points[np.lexsort(points.T)]
    rng = np.random.default_rng(seed)
    runs = []
    for first_centroid in points[rng.integers(len(points), size=_RESTARTS)]:
        squared_distances = ((points - first_centroid) ** 2).sum(axis=1)
        second_centroid = points[
            rng.choice(len(points), p=squared_distances / squared_distances.sum())
        ]
        runs.append(
            k_means(points, np.array([first_centroid, second_centroid]), _MAX_STEPS)
        )
    return {"centres": [min(runs, key=lambda run: run[1])[0].tolist()]}


def _compute_gene_squared_distances(block: pa.Table) -> dict:
    gene_vectors = np.ascontiguousarray(to_matrix(block.sort_by("lab_id")["vector"]).T)
    squared_distances = np.array(
        [((gene_vectors - vector) ** 2).sum(axis=1) for vector in gene_vectors]
    )
    return {"squares": to_lists(squared_distances.reshape(1, -1))}


def _sum_squared_distances(parts: pa.Table) -> dict:
    return {"squares": to_lists(to_matrix(parts["squares"]).sum(axis=0, keepdims=True))}


def _build_gene_linkage(parts: pa.Table, listed: pa.Table) -> dict:
    genes = listed["genes"][0].as_py()
    merges = average_linkage(
        np.sqrt(to_matrix(parts["squares"]).sum(axis=0)).reshape(len(genes), -1)
    )
    heights = np.maximum.accumulate([merge.height for merge in merges])
    merge_records = [
        {
            "left_gene": genes[merge.left],
            "right_gene": genes[merge.right],
            "height": height,
            "n_genes": merge.size,
        }
        for merge, height in zip(merges, heights, strict=True)
    ]
    return {
        "merges": [merge_records],
        "leaves": [[genes[index] for index in leaf_order(merges)]],
    }


def _order_samples_by_linkage(rows: pa.Table) -> dict:
    rows = rows.sort_by("lab_id")
    points = to_matrix(rows["vector"])
    distances = np.sqrt(np.vstack(list(iter_squared_distances(points, points))))
    ordered_rows = rows.take(
        leaf_order(average_linkage(np.maximum(distances, distances.T)))
    )
    return {**_get_sample_columns(ordered_rows), "leaf": np.arange(len(rows))}


def _assign_to_pivots(block: pa.Table, pivots: pa.Table) -> dict:
    """Assign each sample to its nearest pivot, breaking ties by the ``ticket`` hash so identical samples still split."""
    points = to_matrix(block["vector"])
    pivot_points = to_matrix(pivots.sort_by("leaf")["vector"])
    tie_breakers = block["ticket"].to_numpy()
    leaves = []
    for chunk in iter_squared_distances(
        points, pivot_points, _MAX_PIVOT_DISTANCES_PER_CHUNK
    ):
        tie_counts = (chunk == chunk.min(axis=1, keepdims=True)).cumsum(axis=1)
        leaves.append(
            (tie_counts > tie_breakers[: len(chunk), None] % tie_counts[:, -1:]).argmax(
                axis=1
            )
        )
        tie_breakers = tie_breakers[len(chunk) :]
    return {**_get_sample_columns(block), "leaf": np.concatenate(leaves)}


def _get_sample_columns(rows: pa.Table) -> dict:
    return {name: rows[name] for name in ("lab_id", "ticket", "vector")}

"""Quantile binning. Each bin edge is the mean of the two values around an exact quantile of all training rows."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doselens.functions.arrays import find_run_starts, to_lists, to_matrix
from doselens.operators.blocks import apply_kernel
from doselens.operators.frames import aggregate
from doselens.operators.ordering import range_partitioned_totals
from doselens.session import get_parallelism, task_cells

_SORT_CHUNK_CELLS = 250_000


def compute_problem_edges(
    train_df: DataFrame, n_bins: int, shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the same edges as ``compute_edge_table`` per ``_problem`` id, given each (rows, features) shape.

    If one feature's values fit in a task, they are shuffled as a few arrays instead of one row per value.
    """
    spark = train_df.sparkSession
    keys = ["_problem", "feature"]
    if max(n_rows for n_rows, _ in shapes) > task_cells(spark):
        return compute_edge_table(train_df, keys[:1], n_bins)

    def compute_feature_edges(chunks: pa.Table) -> dict:
        values = (
            chunks["piece"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        return {"edges": to_lists(compute_bin_edges(values[:, None], n_bins).T)}

    schema = f"_problem int, feature int, piece {train_df.schema['vector'].dataType.simpleString()}"
    chunks_df = train_df.select("_problem", "vector").mapInArrow(
        _transpose_by_feature, schema
    )
    n_partitions = max(
        get_parallelism(spark),
        math.ceil(sum(map(math.prod, shapes)) / task_cells(spark)),
    )
    return apply_kernel(
        chunks_df.repartition(n_partitions, *keys),
        keys,
        compute_feature_edges,
        "edges array<double>",
        partitioned=True,
    )


def compute_edge_table(
    train_df: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute ascending bin ``edges`` per problem and ``feature``, without loading a whole feature into one task."""
    group_cols = [*keys, "feature"]
    values_df = train_df.selectExpr(*keys, "posexplode(vector) AS (feature, value)")
    ranked_df = range_partitioned_totals(
        aggregate(values_df, [*group_cols, "value"], "count(*) AS n"),
        group_cols,
        ["value"],
        {"n": "n"},
    )
    candidates_df = ranked_df.filter(
        f"cum_n = n OR (cum_n - n - 1) * {n_bins} div total_n < (cum_n + 1) * {n_bins} div total_n"
    )
    sides_df = candidates_df.selectExpr(
        "*", f"explode(sequence(2, {2 * n_bins - 1})) AS side"
    )
    rank_sql = f"greatest((side div 2) * total_n div {n_bins} - side % 2, 0)"
    boundary_df = sides_df.filter(
        f"{rank_sql} BETWEEN cum_n - n AND cum_n - 1"
    ).selectExpr("*", "side div 2 AS cut")
    edges_df = aggregate(boundary_df, [*group_cols, "cut"], "sum(value) / 2 AS edge")
    return aggregate(edges_df, group_cols, "sort_array(collect_list(edge)) AS edges")


def compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges of shape (n_bins - 1, features) from in-memory training rows, sorting features in chunks."""
    upper_ranks = np.arange(1, n_bins) * len(values) // n_bins
    edges = np.empty((len(upper_ranks), values.shape[1]))
    chunk_size = max(1, _SORT_CHUNK_CELLS // len(values))
    for start in range(0, values.shape[1], chunk_size):
        sorted_values = np.sort(values[:, start : start + chunk_size], axis=0)
        edges[:, start : start + chunk_size] = (
            sorted_values[np.maximum(upper_ranks - 1, 0)].astype(float)
            + sorted_values[upper_ranks]
        ) / 2
    return edges


def assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map values of shape (samples, features) to uint8 bin indices of shape (features, samples)."""
    bins = np.zeros_like(values, np.uint8)
    for edge in edges:
        bins += values > edge
    return np.ascontiguousarray(bins.T)


def compute_bins_and_edges(
    values: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin indices and bin edges. uint8 input is already binned, so its edges are the bin indices."""
    if values.dtype == np.uint8:
        return (
            np.ascontiguousarray(values.T),
            np.indices((n_bins - 1, values.shape[1]), float)[0],
        )
    edges = compute_bin_edges(values, n_bins)
    return assign_bins(values, edges), edges


def _transpose_by_feature(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        table = pa.table(batch).sort_by("_problem")
        problem_ids = table["_problem"].to_numpy()
        starts = find_run_starts(problem_ids)
        for start, end in zip(starts, [*starts[1:], len(table)], strict=True):
            feature_values = to_matrix(table["vector"][start:end]).T
            features = np.arange(len(feature_values), dtype=np.int32)
            problem_column = np.full_like(features, problem_ids[start])
            yield pa.record_batch(
                {
                    "_problem": problem_column,
                    "feature": features,
                    "piece": to_lists(feature_values),
                }
            )

"""Block-wise binning for problems whose feature values do not fit in a single task."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doselens.functions.arrays import to_blobs, to_matrix
from doselens.learning.binning import assign_bins, compute_problem_edges
from doselens.learning.fits import Fit
from doselens.operators.blocks import SampleBlocks
from doselens.operators.frames import broadcast_if_small, create_local_df, stage

SAMPLE_COLUMNS = ("lab_id", "sample_key", "true_label", "is_test")

_BINNING_CHUNK_CELLS = 250_000


class BinnedProblems:
    """The ``rows`` of the fits' problems, keyed by ``_problem`` id, and staged bin ``edges`` from the training rows."""

    def __init__(
        self,
        examples: DataFrame,
        keys: Sequence[str],
        fits: Mapping[int, Fit],
        n_bins: int,
    ):
        problems = sorted(
            {fit.problem for fit in fits.values()}, key=lambda problem: problem.name
        )
        self.numbers = {
            problem: problem_id for problem_id, problem in enumerate(problems)
        }
        self._keys, lookup_rows = list(keys), (
            (*problem.name, problem_id) for problem, problem_id in self.numbers.items()
        )
        schema = StructType([examples.schema[key] for key in keys]).add(
            "_problem", "integer"
        )
        self._names = F.broadcast(
            create_local_df(examples.sparkSession, lookup_rows, schema)
        )
        self.rows = examples.join(self._names, self._keys).select(
            "_problem", *SAMPLE_COLUMNS, "vector"
        )
        shapes = [(problem.n_train, problem.width) for problem in problems]
        self.edges = stage(
            compute_problem_edges(self.rows.filter("NOT is_test"), n_bins, shapes)
        )

    def examples(self) -> DataFrame:
        """Return the rows with their key columns and ``vector`` binned to one byte per feature."""
        schema = f"{self.rows.select(*SAMPLE_COLUMNS).schema.toNullable().toDDL()}, vector binary"
        return (
            SampleBlocks(self.rows, ["_problem"])
            .map(_bin_rows, schema, self.edges)
            .join(self._names, "_problem")
        )

    def with_thresholds(self, nodes: DataFrame) -> DataFrame:
        """Replace each node's bin index with the matching bin edge. ``nodes`` must include the problem key columns."""
        keyed_df = nodes.join(self._names, self._keys)
        joined_df = keyed_df.join(
            broadcast_if_small(self.edges), ["_problem", "feature"], "left"
        )
        return joined_df.withColumn(
            "threshold", F.expr("zeroifnull(get(edges, int(threshold)))")
        ).select(*nodes.columns)


def compute_block_bins(block: pa.Table, edges: pa.Table) -> np.ndarray:
    """Return a block's bin indices with shape (features, samples), given the ``edges`` rows of its problem."""
    edge_matrix = np.ascontiguousarray(to_matrix(edges.sort_by("feature")["edges"]).T)
    bins = np.empty((len(edges), len(block)), np.uint8)
    chunk_size = max(1, _BINNING_CHUNK_CELLS // len(edges))
    for start in range(0, len(block), chunk_size):
        bins[:, start : start + chunk_size] = assign_bins(
            to_matrix(block["vector"][start : start + chunk_size]), edge_matrix
        )
    return bins


def _bin_rows(block: pa.Table, edges: pa.Table) -> dict:
    bins = compute_block_bins(block, edges)
    vectors = to_blobs(bins.T.ravel(), np.arange(len(block) + 1) * len(bins))
    return {**{name: block[name] for name in SAMPLE_COLUMNS}, "vector": vectors}

"""Distributed scoring: evaluate each ensemble partition on each block of samples, then aggregate the votes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doselens.functions.arrays import to_matrix
from doselens.functions.labels import predicted_class
from doselens.learning.growing import bootstrap_counts
from doselens.learning.settings import Boosting, Settings, get_effective_depth
from doselens.learning.trees import Trees
from doselens.operators.blocks import SampleBlocks, apply_kernel
from doselens.operators.frames import aggregate, broadcast_catalogue
from doselens.session import task_cells

VOTE_SCHEMA = "candidate int, boosted boolean, lab_id string, true_label int, total bigint, voters bigint"

# Votes are summed as fixed-point integers, so the result does not depend on task order.
_FIXED_POINT_SCALE = 2**36
_MAX_VOTES_PER_CHUNK = 30_000
_CELLS_PER_NODE = 16
_PACKS_PER_PART = 16


@dataclass(frozen=True)
class ScoringSpec:
    """The candidate settings, keyed by ID, to evaluate from a single trained ensemble."""

    candidates: Mapping[int, Settings]
    seed: int = 0
    out_of_bag: bool = False


def with_sample_key(samples: DataFrame) -> DataFrame:
    """Add ``sample_key``, the hash of ``lab_id`` used for deterministic per-tree row sampling."""
    return samples.withColumn("sample_key", F.xxhash64("lab_id"))


def max_nodes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of tree nodes that one task may hold."""
    return max(1, task_cells(spark) // _CELLS_PER_NODE)


def score(
    trees: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    specs: Sequence[ScoringSpec],
) -> DataFrame:
    """Score each problem's samples with its stored trees; ``specs`` is indexed by the trees' ``fit`` column."""
    part_counts = aggregate(
        trees,
        [*keys, "fit"],
        f"ceil(count(*) / {max_nodes_per_task(trees.sparkSession)}) AS parts",
    )
    fits = broadcast_catalogue(part_counts, "fits")
    test_samples = samples.select(*keys, "lab_id", "true_label", "vector")
    return score_in_parts(
        trees.join(fits, [*keys, "fit"]),
        test_samples.join(fits, list(keys)),
        keys,
        specs,
    )


def score_in_parts(
    trees: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    specs: Sequence[ScoringSpec],
) -> DataFrame:
    """Like ``score``, for trees and samples that already have ``fit`` and ``parts`` (partition count) columns.

    Each partition's trees are sorted once and serialized into a few packs, which tasks deserialize one at a time.
    """

    def serialize_trees(nodes: pa.Table) -> dict:
        return {"trees": [Trees.from_table(nodes).packed()]}

    def score_block(block: pa.Table, packs: pa.Table) -> dict:
        tree_batches = (Trees.unpacked(packed.as_py()) for packed in packs["trees"])
        return sum_tree_votes(tree_batches, block, specs[packs["fit"][0].as_py()])

    part_keys = [*keys, "fit", "part"]
    bucketed_trees = trees.selectExpr(
        "*", "tree % parts AS part", f"(tree div parts) % {_PACKS_PER_PART} AS pack"
    )
    packs = apply_kernel(
        bucketed_trees, [*part_keys, "pack"], serialize_trees, "trees binary"
    )
    replicated_samples = with_sample_key(samples).withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    return aggregate_votes(
        SampleBlocks(replicated_samples, part_keys, full=True).map(
            score_block, VOTE_SCHEMA, packs
        ),
        keys,
    )


def aggregate_votes(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate votes into predictions, using the mean for forests and the sigmoid of the sum for boosters."""
    group_keys = [*keys, "candidate", "lab_id", "true_label"]
    sums = aggregate(
        votes,
        [*group_keys, "boosted"],
        f"sum(total) / {_FIXED_POINT_SCALE} AS total",
        "sum(voters) AS voters",
    )
    prob_expr = "if(boosted, 1 / (1 + exp(-total)), coalesce(try_divide(total, voters), 0.5D)) AS pred_prob"
    return sums.selectExpr(*group_keys, prob_expr).withColumn(
        "pred", predicted_class("pred_prob")
    )


def compute_tree_votes(trees: Trees, samples: pa.Table, spec: ScoringSpec) -> dict:
    """Compute the given trees' partial vote totals for each candidate and sample."""
    return sum_tree_votes([trees], samples, spec)


def sum_tree_votes(
    tree_batches: Iterable[Trees], samples: pa.Table, spec: ScoringSpec
) -> dict:
    """Like ``compute_tree_votes``, but stream over batches of trees without retaining them in memory."""
    values = to_matrix(samples["vector"])
    sample_keys = samples["sample_key"].to_numpy()
    totals, vote_counts = sums = np.zeros(
        (2, len(spec.candidates), len(values)), np.int64
    )
    for trees in tree_batches:
        _accumulate_votes(sums, trees, values, sample_keys, spec)

    repeated = samples.select(["lab_id", "true_label"]).take(
        np.tile(np.arange(len(values)), len(totals))
    )
    return {
        "candidate": np.repeat(list(spec.candidates), len(values)),
        "boosted": np.repeat(
            [isinstance(settings, Boosting) for settings in spec.candidates.values()],
            len(values),
        ),
        "lab_id": repeated["lab_id"],
        "true_label": repeated["true_label"],
        "total": totals.ravel(),
        "voters": vote_counts.ravel(),
    }


def _accumulate_votes(
    sums: np.ndarray,
    trees: Trees,
    values: np.ndarray,
    sample_keys: np.ndarray,
    spec: ScoringSpec,
) -> None:
    (totals, vote_counts), roots = sums, trees.roots()
    tree_counts, limits = zip(
        *map(_get_tree_limits, spec.candidates.values()), strict=True
    )

    # Traverse each tree once, as deep as any candidate needs; stricter candidates use an ancestor node's value.
    loosest_limit = max(depth for depth, _ in limits), min(cover for _, cover in limits)
    node_values = {
        limit: (
            trees.value
            if limit == loosest_limit
            else trees.stopped_values(roots, *limit)
        )
        for limit in set(limits)
    }
    chunk_size = max(1, _MAX_VOTES_PER_CHUNK // max(len(values), 1))
    for start in range(0, len(roots), chunk_size):
        chunk_roots = roots[start : start + chunk_size]
        terminal_nodes = trees.reached(chunk_roots, values, *loosest_limit)
        vote_mask = np.broadcast_to(
            trees.cover[chunk_roots, None] > 0, terminal_nodes.shape
        )
        if spec.out_of_bag:
            vote_mask = vote_mask & (
                bootstrap_counts(spec.seed, trees.tree[chunk_roots], sample_keys) == 0
            )
        for row, (n_trees, limit) in enumerate(zip(tree_counts, limits, strict=True)):
            if n_used := np.searchsorted(trees.tree[chunk_roots], n_trees):
                votes = np.rint(
                    node_values[limit].take(terminal_nodes[:n_used])
                    * _FIXED_POINT_SCALE
                ).astype(np.int64)
                totals[row] += (votes * vote_mask[:n_used]).sum(axis=0)
                vote_counts[row] += vote_mask[:n_used].sum(axis=0)


def _get_tree_limits(settings: Settings) -> tuple[int, tuple[int, int]]:
    """Return a candidate's tree count and its traversal limits as (maximum depth, minimum cover)."""
    if isinstance(settings, Boosting):
        return settings.max_rounds, (get_effective_depth(settings), 0)
    return settings.n_trees, (get_effective_depth(settings), settings.min_split)

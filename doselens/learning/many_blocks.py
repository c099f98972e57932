"""Train ensembles on multi-block training sets using distributed histogram aggregation.

Rows are binned and partitioned once. Each pass grows one level of every unfinished tree, across all
problems and settings: per-block histograms are shuffled by node, and only the best splits are collected
to the driver. Once a forest node has few enough rows, those rows are sent to a single task, which
grows the remaining subtree locally with the same split criteria.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doselens.functions.arrays import from_blobs, to_blobs
from doselens.learning.binned_problems import BinnedProblems, compute_block_bins
from doselens.learning.fits import Fit
from doselens.learning.growing import (
    BoostedTreeGrower,
    ForestGrower,
    TreeGrower,
    should_stop_early,
    total_loss,
)
from doselens.learning.histograms import Splits, Entries, SplitParams, find_best_splits
from doselens.learning.settings import Boosting
from doselens.learning.single_block import finish_forest
from doselens.learning.trees import NODE_SCHEMA, Trees
from doselens.operators.blocks import SampleBlocks, apply_kernel
from doselens.operators.frames import stage

# Boosting rounds between updates of the stored margins. In between, each pass reapplies the newer trees.
_MARGIN_UPDATE_INTERVAL = 16
_MAX_SUMS_PER_MESSAGE = 250_000
_MAX_BUFFERED_SUMS = 16_000_000
_MAX_FOREST_CELLS_PER_PASS = 128_000_000
_BINS_PER_TASK = 256_000_000

_BLOCK_SCHEMA = (
    "bins binary, labels binary, sample_keys binary, margins map<int, binary>"
)
_HISTOGRAM_SCHEMA = "work int, first int, loss double, n_rows binary, sums binary"
_SPLIT_SCHEMA = (
    "work int, place int, loss double, target double, weight double, column bigint, cut bigint, gain double, "
    "left_target double, left_weight double"
)
_SUBTREE_INPUT_SCHEMA = "fit int, unit bigint, tree int, node int, bins binary, targets binary, weights binary"

Batches = Iterable[pa.RecordBatch]


@dataclass
class _WorkItem:
    """Training state for a batch of forest trees, or for a booster's current tree.

    Attributes:
        recent: Completed boosted trees that are not yet included in the stored margins.
        handed_over: Forest nodes deferred to single-task subtree training, keyed by depth.
    """

    fit: int
    problem: int
    growth: TreeGrower
    recent: list[Trees] = field(default_factory=list)
    handed_over: dict[int, np.ndarray] = field(default_factory=dict)


class _Block(NamedTuple):
    """A block of one problem's training rows, with bins of shape (features, samples) and stored margins per booster."""

    bins: np.ndarray
    labels: np.ndarray
    sample_keys: np.ndarray
    margins: dict[int, bytes]

    def margin(self, work: _WorkItem) -> np.ndarray:
        margin = np.frombuffer(self.margins.get(work.fit, bytes(8 * len(self.labels))))
        bins_by_sample = np.ascontiguousarray(self.bins.T) if work.recent else None
        for tree in work.recent:
            margin = margin + tree.predict(np.zeros(1, int), bins_by_sample)[0]
        return margin

    def entries(self, grower: TreeGrower, *margin: np.ndarray) -> Iterator[Entries]:
        """Yield the block's entries for each tree level, starting at the root."""
        entries = grower.entries(self.labels, self.sample_keys, *margin)
        for level in grower.levels:
            yield entries
            entries = entries.below(level.feature, level.cut, self.bins)


def grow_across_blocks(problems: BinnedProblems, fits: Mapping[int, Fit]) -> DataFrame:
    """Train the given fits and return their tree nodes with a ``fit`` ID column. Thresholds are still bin indices."""
    spark = problems.rows.sparkSession
    layout = SampleBlocks(problems.rows, ["_problem"], full=True)
    # Each pass shuffles full histograms per task and problem, so use few partitions with few problems in each.
    n_cells = sum(problem.n_train * problem.width for problem in problems.numbers)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_cells / (n_cores * _BINS_PER_TASK))
    binned = stage(layout.map(_bin_block, _BLOCK_SCHEMA, problems.edges))
    blocks = stage(
        binned.repartitionByRange(n_partitions, "_problem", "block").drop("block")
    )

    works = [
        _WorkItem(fit_id, problems.numbers[fit.problem], grower)
        for fit_id, fit in fits.items()
        for grower in _create_initial_growers(fit, layout.capacity)
    ]
    upper_nodes = pa.Table.from_batches(
        list(_grow_level_wise(blocks, works, fits, layout.capacity))
    )
    nodes = spark.createDataFrame(upper_nodes, f"fit int, {NODE_SCHEMA}")
    if forests := [work for work in works if work.handed_over]:
        subtree_inputs = blocks.mapInArrow(
            partial(_emit_subtree_inputs, forests, layout.capacity),
            _SUBTREE_INPUT_SCHEMA,
        )
        subtrees = apply_kernel(
            subtree_inputs,
            ["fit", "unit"],
            partial(_finish_subtrees, fits),
            NODE_SCHEMA,
        )
        nodes = nodes.unionByName(subtrees.drop("unit"))
    return nodes


def _create_initial_growers(fit: Fit, capacity: int) -> list[TreeGrower]:
    seed = fit.readout.seed
    n_features = fit.problem.width
    if isinstance(fit.grown, Boosting):
        return [BoostedTreeGrower(fit.grown, seed, n_features, 0)]
    n_trees = fit.grown.n_trees
    n_batches = min(
        n_trees,
        math.ceil(
            n_trees * capacity * max(n_features, 64) / _MAX_FOREST_CELLS_PER_PASS
        ),
    )
    return [
        ForestGrower(fit.grown, seed, n_features, trees)
        for trees in np.array_split(np.arange(n_trees), n_batches)
    ]


def _grow_level_wise(
    blocks: DataFrame, works: list[_WorkItem], fits: Mapping[int, Fit], capacity: int
) -> Batches:
    """Grow all work items level by level and yield their nodes on completion, excluding deferred subtrees."""
    blocks = blocks.persist()
    losses = defaultdict(list)
    while works := [work for work in works if len(work.growth.open)]:
        if max(len(work.recent) for work in works) >= _MARGIN_UPDATE_INTERVAL:
            blocks, stale_blocks = (
                stage(
                    blocks.mapInArrow(partial(_update_margins, works), blocks.schema)
                ).persist(),
                blocks,
            )
            stale_blocks.unpersist()
            for work in works:
                work.recent = []
        for work, (splits, loss) in zip(works, _find_cuts(blocks, works), strict=True):
            fit, grower = fits[work.fit], work.growth
            if not _is_boosting(work):
                yield from _advance_forest(work, splits, capacity)
                continue
            if len(grower.levels) == 1:
                losses[work.fit].append(loss / fit.problem.n_train)
            if should_stop_early(losses[work.fit], fit.grown):
                grower.open = grower.open[:0]
            else:
                yield from _advance_booster(
                    work, splits, fit, next_tree=len(losses[work.fit])
                )
    blocks.unpersist()


def _advance_booster(
    work: _WorkItem, splits: Splits, fit: Fit, next_tree: int
) -> Batches:
    work.growth.split(splits, work.growth.candidates())
    if not len(work.growth.open):
        work.recent.append(work.growth.trees())
        yield _trees_to_batch(work.fit, work.recent[-1])
        if next_tree < fit.grown.max_rounds:
            work.growth = BoostedTreeGrower(
                fit.grown, fit.readout.seed, fit.problem.width, next_tree
            )


def _advance_forest(work: _WorkItem, splits: Splits, capacity: int) -> Batches:
    grower = work.growth
    grower.split(splits, grower.candidates())
    is_small = grower.levels[-1].weight[grower.open] <= capacity
    work.handed_over[len(grower.levels) - 1], grower.open = (
        grower.open[is_small],
        grower.open[~is_small],
    )
    if not len(grower.open):
        levels = enumerate(grower.levels)
        keep_masks = [
            ~np.isin(np.arange(len(level.tree)), work.handed_over.get(depth, ()))
            for depth, level in levels
        ]
        yield _trees_to_batch(work.fit, grower.trees()).filter(
            np.concatenate(keep_masks)
        )


def _find_cuts(
    blocks: DataFrame, works: Sequence[_WorkItem]
) -> Iterator[tuple[Splits, float]]:
    """Run one pass and return, per work item, the best splits of its open nodes and its total loss (boosters only)."""
    split_configs = [(work.growth.rule, work.growth.settings.bins) for work in works]

    def choose_group_splits(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        work, first = (scalar.as_py() for scalar in key)
        yield _choose_splits(work, first, *split_configs[work], batches)

    histograms = blocks.mapInArrow(
        partial(_aggregate_histograms, works), _HISTOGRAM_SCHEMA
    )
    best_splits = (
        histograms.groupBy("work", "first")
        .applyInArrow(choose_group_splits, _SPLIT_SCHEMA)
        .toArrow()
    )
    best_splits = best_splits.sort_by([("work", "ascending"), ("place", "ascending")])
    offsets = np.cumsum([len(work.growth.open) for work in works])[:-1]
    columns = [
        np.split(best_splits[name].to_numpy(), offsets)
        for name in (*Splits._fields, "loss")
    ]
    return (
        (Splits(*split_fields), loss[0])
        for *split_fields, loss in zip(*columns, strict=True)
    )


def _aggregate_histograms(works: Sequence[_WorkItem], batches: Batches) -> Batches:
    """Pre-aggregate a partition's histograms before the shuffle, flushing whenever the buffer exceeds its limit."""
    buffer, buffer_size = {}, 0
    for problem, block in _iter_blocks(batches):
        for work_id, work in enumerate(works):
            for first, *stats in (
                _compute_histograms(block, work) if work.problem == problem else ()
            ):
                if (work_id, first) in buffer:
                    stats = list(map(np.add, stats, buffer[work_id, first]))
                else:
                    buffer_size += stats[-1].size
                buffer[work_id, first] = stats
                if buffer_size > _MAX_BUFFERED_SUMS:
                    yield _histograms_to_batch(buffer)
                    buffer, buffer_size = {}, 0
    if buffer:
        yield _histograms_to_batch(buffer)


def _compute_histograms(
    block: _Block, work: _WorkItem
) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """Yield (start offset, block loss, row counts, histograms) for each chunk of open nodes."""
    grower = work.growth
    n_bins = work.growth.settings.bins
    margin = [block.margin(work)] if _is_boosting(work) else []
    *_, entries = block.entries(grower, *margin)
    loss = total_loss(block.labels, *margin) if margin else 0.0
    candidates = grower.candidates()
    chunk_size = max(1, _MAX_SUMS_PER_MESSAGE // (2 * candidates.shape[-1] * n_bins))
    for first in range(0, len(grower.open), chunk_size):
        nodes = grower.open[first : first + chunk_size]
        node_entries = entries.at(nodes, len(grower.levels[-1].tree))
        features = (
            candidates[first : first + chunk_size]
            if candidates.ndim == 2
            else candidates
        )
        n_rows = np.bincount(node_entries.node, minlength=len(nodes))
        yield first, loss, n_rows, node_entries.sums(
            block.bins, features, len(nodes), n_bins
        )


def _histograms_to_batch(
    histograms: Mapping[tuple[int, int], Sequence],
) -> pa.RecordBatch:
    rows = (
        (*key, loss, n_rows.tobytes(), sums.tobytes())
        for key, (loss, n_rows, sums) in histograms.items()
    )
    work, first, loss, n_rows, sums = map(list, zip(*rows, strict=True))
    key_columns = {"work": np.array(work, np.int32), "first": np.array(first, np.int32)}
    return pa.record_batch(
        {**key_columns, "loss": loss, "n_rows": n_rows, "sums": sums}
    )


def _choose_splits(
    work: int, first: int, params: SplitParams, n_bins: int, batches: Batches
) -> pa.RecordBatch:
    loss = n_rows = sums = 0
    for batch in batches:
        loss += batch["loss"].to_numpy().sum()
        n_rows += (
            from_blobs(batch["n_rows"], np.int64).reshape(len(batch), -1).sum(axis=0)
        )
        sums += from_blobs(batch["sums"], float).reshape(len(batch), -1).sum(axis=0)
    splits = find_best_splits(sums.reshape(2, len(n_rows), -1, n_bins), n_rows, params)
    node_idx = np.arange(len(n_rows), dtype="i4")
    metadata = {
        "work": np.full_like(node_idx, work),
        "place": first + node_idx,
        "loss": np.full(len(node_idx), loss),
    }
    return pa.record_batch({**metadata, **splits._asdict()})


def _update_margins(works: Sequence[_WorkItem], batches: Batches) -> Batches:
    for batch in batches:
        margins = [
            [
                (work.fit, block.margin(work).tobytes())
                for work in works
                if work.problem == problem and _is_boosting(work)
            ]
            for problem, block in _iter_blocks([batch])
        ]
        yield batch.drop_columns("margins").append_column(
            "margins", pa.array(margins, batch["margins"].type)
        )


def _is_boosting(work: _WorkItem) -> bool:
    return isinstance(work.growth, BoostedTreeGrower)


def _emit_subtree_inputs(
    works: Sequence[_WorkItem], capacity: int, batches: Batches
) -> Batches:
    """Yield each block's rows per deferred node. Adjacent nodes share a ``unit`` key until they reach task capacity."""
    for problem, block in _iter_blocks(batches):
        for work_id, work in enumerate(works):
            for depth, entries in enumerate(
                block.entries(work.growth) if work.problem == problem else ()
            ):
                level = work.growth.levels[depth]
                nodes = work.handed_over.get(depth, np.arange(0))
                node_entries = entries.at(nodes, len(level.tree))
                order = np.argsort(node_entries.node)
                present, starts = np.unique(node_entries.node[order], return_index=True)
                offsets = np.append(starts, len(order))
                buckets = np.cumsum(level.weight[nodes]) // capacity
                yield pa.record_batch(
                    {
                        "fit": np.full(len(present), work.fit, np.int32),
                        "unit": (work_id << 37 | depth << 32)
                        + buckets[present].astype(np.int64),
                        "tree": level.tree[nodes[present]].astype(np.int32),
                        "node": level.node[nodes[present]].astype(np.int32),
                        "bins": to_blobs(
                            block.bins.T[node_entries.sample[order]].ravel(),
                            offsets * len(block.bins),
                        ),
                        "targets": to_blobs(node_entries.target[order], offsets),
                        "weights": to_blobs(node_entries.weight[order], offsets),
                    }
                )


def _finish_subtrees(fits: Mapping[int, Fit], unit: pa.Table) -> dict:
    fit = fits[unit["fit"][0].as_py()]
    roots, root_idx = np.unique(
        [unit["tree"].to_numpy(), unit["node"].to_numpy()], axis=1, return_inverse=True
    )
    targets = from_blobs(unit["targets"], float)
    weights = from_blobs(unit["weights"], float)
    sizes = [len(blob) // weights.itemsize for blob in unit["weights"].to_pylist()]
    entries = Entries(
        np.arange(len(weights)), np.repeat(root_idx, sizes), targets, weights
    )
    bins = np.ascontiguousarray(
        from_blobs(unit["bins"], np.uint8).reshape(len(weights), -1).T
    )
    grower = ForestGrower(fit.grown, fit.readout.seed, len(bins), *roots.astype(int))
    return finish_forest(grower, entries, bins).columns()


def _bin_block(block: pa.Table, edges: pa.Table) -> dict:
    return {
        "bins": [compute_block_bins(block, edges).tobytes()],
        "labels": [block["true_label"].to_numpy().astype(np.int8).tobytes()],
        "sample_keys": [block["sample_key"].to_numpy().tobytes()],
        "margins": pa.array([[]], pa.map_(pa.int32(), pa.binary())),
    }


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, _Block]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            labels = np.frombuffer(row["labels"], np.int8)
            sample_keys = np.frombuffer(row["sample_keys"], np.int64)
            bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels))
            yield row["_problem"], _Block(
                bins, labels, sample_keys, dict(row["margins"])
            )


def _trees_to_batch(fit: int, trees: Trees) -> pa.RecordBatch:
    return pa.record_batch({"fit": np.full(len(trees.tree), fit), **trees.columns()})

"""Train and score models for many problems in one batch.

A problem is one training set, identified by key columns such as drug, split and selector. The examples
DataFrame contains the key columns, lab_id, true_label, vector and is_test.

Each task receives at most one bounded block of a problem, and models do not depend on how the rows are
partitioned. Multi-block problems are trained from histograms aggregated by Spark. Single-block problems,
such as the hundreds of fits in a hyperparameter search, skip the aggregation and grow the same trees in parallel.
A binned value uses an eighth of the memory of a raw cell, so a problem of a few blocks may fit in one after binning.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doselens.functions.arrays import to_matrix
from doselens.functions.labels import POSITIVE_LABEL, to_training_label
from doselens.learning.binned_problems import SAMPLE_COLUMNS, BinnedProblems
from doselens.learning.fits import Fit, Problem, plan_bundles, plan_fits
from doselens.learning.many_blocks import grow_across_blocks
from doselens.learning.scoring import (
    VOTE_SCHEMA,
    aggregate_votes,
    score,
    sum_tree_votes,
    with_sample_key,
)
from doselens.learning.settings import Boosting, Settings
from doselens.learning.single_block import iter_boosted_parts, iter_forest_parts
from doselens.learning.trees import NODE_SCHEMA, Trees
from doselens.operators.blocks import max_rows_per_block
from doselens.operators.expression import vector_length_sql
from doselens.operators.frames import (
    aggregate,
    collect_catalogue,
    create_local_df,
    stage,
    union_all,
)

_TASKS_PER_CORE = 12
_BINS_PER_CELL = 8

Candidates = Sequence[Settings] | Callable[[Row], Sequence[Settings]]

# The feature matrix, labels and sample keys of a training set.
Samples = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_training_examples(
    samples: DataFrame, positive_label: int = POSITIVE_LABEL
) -> DataFrame:
    """Add true_label to labelled samples and cast their vectors to float. If is_test is missing, set it to false."""
    float_vector = (
        F.col("vector")
        .cast("array<float>")
        .alias("vector", metadata=samples.schema["vector"].metadata)
    )
    true_label = to_training_label("label", positive_label).alias("true_label")
    examples = samples.select(F.expr("* EXCEPT (vector)"), float_vector, true_label)
    return (
        examples
        if "is_test" in samples.columns
        else examples.withColumn("is_test", F.lit(False))
    )


class TrainingPlan:
    """Plan and run the fits needed to evaluate candidate settings on every problem in the staged examples.

    ``candidates`` is a list of settings, or a function that maps a problem's row to such a list. Candidates
    that differ only in size share one ensemble. With ``out_of_bag``, a forest scores each sample using only
    the trees that did not train on it.
    """

    def __init__(
        self,
        examples: DataFrame,
        keys: Sequence[str],
        candidates: Candidates,
        seed: int,
        out_of_bag: bool = False,
    ):
        self._examples = with_sample_key(examples)
        self._keys = list(keys)

        width_sql = vector_length_sql(examples)
        agg_exprs = (
            "count_if(NOT is_test) AS n_train",
            "count_if(is_test) AS n_test",
            f"max({width_sql}) AS width",
        )
        trainable_df = aggregate(examples, keys, *agg_exprs).where(
            "n_train > 0 AND width > 0"
        )
        problem_stats = sorted(collect_catalogue(trainable_df, "training sets"))
        capacity = {
            width: max_rows_per_block(examples, width)
            for width in {row.width for row in problem_stats}
        }
        self._binned_capacity = {
            width: max_rows_per_block(examples, math.ceil(width / _BINS_PER_CELL))
            for width in capacity
        }
        self._capacity = capacity
        self._n_test = {
            tuple(row[key] for key in keys): row.n_test for row in problem_stats
        }

        fits = []
        for row in problem_stats:
            problem_key = tuple(row[key] for key in keys)
            is_small = row.n_train <= capacity[row.width]
            settings = candidates(row) if callable(candidates) else candidates
            fits += plan_fits(
                Problem(problem_key, row.n_train, row.width, is_small),
                settings,
                seed,
                out_of_bag,
            )
        self._fits = fits

    def trees(self) -> DataFrame:
        """Train all ensembles and stage their nodes, along with the key columns and the ``fit`` id."""
        return self._trees(dict(enumerate(self._fits)))

    def predictions(self) -> DataFrame:
        """Score the test rows, returning the key columns, candidate, lab_id, true_label, pred_prob and pred.

        Training and test sets that each fit in one block go to the same task, so their trees are never materialised.
        """
        small_fits, large_fits = _partition_fits(
            dict(enumerate(self._fits)), partial(self._is_within, self._capacity)
        )
        single_block, multi_block = _partition_fits(
            large_fits, partial(self._is_within, self._binned_capacity)
        )
        vote_dfs = [
            self._run_bundles(self._examples, small_fits, _emit_votes, VOTE_SCHEMA)
        ]
        for fit_group, problems in self._binned(self._examples, single_block):
            vote_dfs.append(
                self._run_bundles(
                    problems.examples(), fit_group, _emit_votes, VOTE_SCHEMA
                )
            )
        scores_df = aggregate_votes(union_all(vote_dfs), self._keys)
        return (
            scores_df.unionByName(self.score(self._trees(multi_block)))
            if multi_block
            else scores_df
        )

    def score(self, trees: DataFrame) -> DataFrame:
        """Score the test rows using the output of ``trees``. The result matches ``predictions``."""
        return score(
            trees,
            self._examples.where("is_test"),
            self._keys,
            [fit.readout for fit in self._fits],
        )

    def _is_within(self, capacity: Mapping[int, int], problem: Problem) -> bool:
        return (
            max(problem.n_train, self._n_test[problem.name]) <= capacity[problem.width]
        )

    def _trees(self, fits: Mapping[int, Fit]) -> DataFrame:
        train_df = self._examples.where("NOT is_test")
        small_fits, large_fits = _partition_fits(fits, lambda problem: problem.is_small)
        node_dfs = [self._run_bundles(train_df, small_fits, _emit_nodes, NODE_SCHEMA)]
        single_block, multi_block = _partition_fits(
            large_fits,
            lambda problem: problem.n_train <= self._binned_capacity[problem.width],
        )
        for fit_group, problems in self._binned(train_df, single_block):
            node_dfs.append(
                problems.with_thresholds(
                    self._run_bundles(
                        problems.examples(), fit_group, _emit_nodes, NODE_SCHEMA
                    )
                )
            )
        for fit_group, problems in self._binned(train_df, multi_block):
            nodes_df = grow_across_blocks(problems, fit_group).join(
                self._names(fit_group, "fit"), "fit"
            )
            node_dfs.append(problems.with_thresholds(nodes_df))
        return stage(union_all(node_dfs))

    def _binned(
        self, df: DataFrame, fits: Mapping[int, Fit]
    ) -> Iterator[tuple[dict[int, Fit], BinnedProblems]]:
        """Group the fits by bin count and yield each group with its binned problems."""
        for n_bins in {fit.grown.bins for fit in fits.values()}:
            fit_group = {
                fit_id: fit for fit_id, fit in fits.items() if fit.grown.bins == n_bins
            }
            yield fit_group, BinnedProblems(df, self._keys, fit_group, n_bins)

    def _names(self, fits: Mapping[int, Fit], id_col: str) -> DataFrame:
        """Build a broadcast lookup table of each fit's id and problem keys."""
        schema = StructType([self._examples.schema[key] for key in self._keys]).add(
            id_col, "integer"
        )
        rows = ((*fit.problem.name, fit_id) for fit_id, fit in fits.items())
        return F.broadcast(create_local_df(self._examples.sparkSession, rows, schema))

    def _run_bundles(
        self, df: DataFrame, fits: Mapping[int, Fit], kernel: Callable, output_ddl: str
    ) -> DataFrame:
        """Replicate each problem's rows to its bundles, spread the bundles evenly across tasks and run the kernel."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        schema = StructType.fromDDL(f"fit int, {output_ddl}")
        bundles = plan_bundles(fits, n_cores)
        arrow_schema = to_arrow_schema(schema)

        def run_bundle(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bundle = bundles[key[0].as_py()]
            samples, test_table = _split_train_test(
                batches, fits[min(bundle)].problem.n_train
            )
            for fit_id, tree_ids in bundle.items():
                for table in map(
                    pa.table, kernel(fits[fit_id], tree_ids, samples, test_table)
                ):
                    table = table.append_column("fit", pa.repeat(fit_id, len(table)))
                    yield from table.select(arrow_schema.names).cast(
                        arrow_schema
                    ).to_batches()

        bundles_df = self._names(
            {bundle_id: fits[min(bundle)] for bundle_id, bundle in enumerate(bundles)},
            "unit",
        )
        replicated_df = df.join(bundles_df, self._keys).select(
            "unit", *SAMPLE_COLUMNS, "vector"
        )
        partitioned_df = replicated_df.repartitionById(
            max(min(len(bundles), _TASKS_PER_CORE * n_cores), 1), "unit"
        )
        results_df = partitioned_df.groupBy("unit").applyInArrow(run_bundle, schema)
        return results_df.join(self._names(fits, "fit"), "fit").select(
            *self._keys, *schema.names
        )


def _partition_fits(
    fits: Mapping[int, Fit], predicate: Callable[[Problem], bool]
) -> tuple[dict[int, Fit], dict[int, Fit]]:
    """Split the fits into those whose problem satisfies the predicate and the rest."""
    matching = {fit_id: fit for fit_id, fit in fits.items() if predicate(fit.problem)}
    return matching, {
        fit_id: fit for fit_id, fit in fits.items() if fit_id not in matching
    }


def _split_train_test(
    batches: Iterator[pa.RecordBatch], n_train: int
) -> tuple[Samples, pa.Table]:
    """Split batches into training arrays and a test table.

    Training values are written directly in the column-major order that trees read, which avoids a second copy.
    """
    values = None
    n_filled = 0
    metadata_tables = []
    test_tables = []
    for batch in map(pa.table, batches):
        test_tables.append(batch.filter(batch["is_test"]))
        train_table = batch.filter(pc.invert(batch["is_test"]))
        if not train_table.num_rows:
            continue
        chunk = to_matrix(train_table["vector"])
        if values is None:
            values = np.empty((n_train, chunk.shape[1]), chunk.dtype, order="F")
        values[n_filled : n_filled + len(chunk)] = chunk
        n_filled += len(chunk)
        metadata_tables.append(train_table.select(["true_label", "sample_key"]))
    labels, sample_keys = (
        column.to_numpy() for column in pa.concat_tables(metadata_tables).columns
    )
    return (values[:n_filled], labels, sample_keys), pa.concat_tables(test_tables)


def _grow_trees(fit: Fit, trees: range, samples: Samples) -> Iterator[Trees]:
    if isinstance(fit.grown, Boosting):
        yield from iter_boosted_parts(*samples, fit.grown, fit.readout.seed)
    else:
        yield from iter_forest_parts(
            *samples, fit.grown, np.array(trees), fit.readout.seed
        )


def _emit_nodes(
    fit: Fit, trees: range, samples: Samples, _: pa.Table
) -> Iterator[dict]:
    return map(Trees.columns, _grow_trees(fit, trees, samples))


def _emit_votes(
    fit: Fit, trees: range, samples: Samples, tested: pa.Table
) -> Iterator[dict]:
    if tested.num_rows:
        yield sum_tree_votes(_grow_trees(fit, trees, samples), tested, fit.readout)

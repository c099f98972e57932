import itertools
import math
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from doselens.learning import many_blocks
from doselens.learning.binning import (
    compute_edge_table,
    compute_bin_edges,
    compute_problem_edges,
)
from doselens.learning.settings import CLASSIFIERS, Boosting, Forest
from doselens.learning.training import TrainingPlan
from doselens.session import TASK_CELLS, TASK_ROWS
from tests.helpers import (
    assert_same_rows,
    pairwise_auc,
    get_physical_plan,
    session_settings,
)

GROUP_KEYS = ["problem"]
SMALL_BOOSTER = Boosting(max_rounds=4, max_depth=3)


@pytest.fixture(scope="module")
def examples(spark):
    """Return two problems with opposite labeling rules, so that leakage between them is detectable."""
    rng = np.random.default_rng(12)
    values = rng.normal(size=(900, 4))
    sign = np.where(np.arange(900) < 600, 1, -1)
    examples_pdf = pd.DataFrame(
        {
            "problem": np.where(sign > 0, "rising", "falling"),
            "lab_id": [f"s{i:03d}" for i in range(900)],
            "true_label": (
                sign * (values[:, 0] + values[:, 1]) + rng.normal(0, 0.4, 900) > 0
            ).astype(int),
            "is_test": np.arange(900) % 4 == 0,
            "vector": list(values.astype(np.float32)),
        }
    )
    schema = "problem string, lab_id string, true_label int, is_test boolean, vector array<float>"
    return spark.createDataFrame(examples_pdf, schema).checkpoint()


def assert_learned(predictions_df, models):
    groups = predictions_df.toPandas().groupby([*GROUP_KEYS, "candidate"])
    assert sorted(groups.size()) == [75] * models + [150] * models
    for _, group_pdf in groups:
        assert pairwise_auc(group_pdf.true_label, group_pdf.pred_prob) > 0.88
        assert group_pdf.pred_prob.between(0, 1).all()
        assert (group_pdf.pred == (group_pdf.pred_prob > 0.5)).all()


def test_every_classifier_learns_each_problem(examples):
    assert_learned(
        TrainingPlan(
            examples, GROUP_KEYS, list(CLASSIFIERS.values()), seed=1
        ).predictions(),
        models=3,
    )


def test_multi_block_training_matches_single_block_trees(spark, examples):
    candidates = [
        Forest(12),
        Forest(5, max_depth=3, min_leaf=4, min_split=30, bootstrap=False),
        Boosting(
            max_rounds=18,
            max_depth=2,
            subsample=0.7,
            tree_features=0.75,
            level_features=0.7,
        ),
        Boosting(
            max_rounds=5,
            max_depth=None,
            max_leaves=6,
            min_leaf=20,
            min_weight=1e-3,
            l2=0.0,
        ),
        Boosting(max_rounds=500, max_depth=1, tolerance=0.25),
    ]
    expected = TrainingPlan(examples, GROUP_KEYS, candidates, seed=1).trees()
    with session_settings(spark, {TASK_ROWS: "100"}):
        assert_same_rows(
            TrainingPlan(
                examples.repartition(7), GROUP_KEYS, candidates, seed=1
            ).trees(),
            expected,
            tolerance=0,
        )


def test_mixed_small_and_large_problems_match_single_block_scores(spark, examples):
    candidates = [Forest(20, bins=7), Boosting(max_rounds=2, max_depth=2, bins=200)]
    expected = (
        TrainingPlan(examples, GROUP_KEYS, candidates, seed=1).predictions().toArrow()
    )
    with session_settings(spark, {TASK_ROWS: "449"}):
        assert_same_rows(
            TrainingPlan(examples, GROUP_KEYS, candidates, seed=1).predictions(),
            expected,
            tolerance=0,
        )


def test_multi_block_trees_train_on_all_samples(spark, examples):
    with session_settings(spark, {TASK_ROWS: "50"}):
        nodes_pdf = (
            TrainingPlan(examples, GROUP_KEYS, [Forest(2, bootstrap=False)], seed=1)
            .trees()
            .toPandas()
        )
    cover_by_tree = (
        nodes_pdf.query("feature < 0").groupby([*GROUP_KEYS, "tree"]).cover.sum()
    )
    assert dict(cover_by_tree) == {
        ("rising", 0): 450,
        ("rising", 1): 450,
        ("falling", 0): 225,
        ("falling", 1): 225,
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_distributed_bin_edges_match_in_memory_bin_edges(spark):
    rng = np.random.default_rng(4)
    values_by_size = {
        n: rng.normal(size=(n, 2)).round(n % 3).astype(np.float32)
        for n in (1, 2, 8, 9, 64, 301)
    }
    rows = [
        (size, vector.tolist())
        for size, values in values_by_size.items()
        for vector in values
    ]
    edges_pdf = compute_edge_table(
        spark.createDataFrame(rows, "size int, vector array<float>"), ["size"], 8
    ).toPandas()
    for size, values in values_by_size.items():
        actual = edges_pdf[edges_pdf["size"] == size].sort_values("feature").edges
        np.testing.assert_array_equal(
            np.column_stack(actual), compute_bin_edges(values, 8)
        )


def test_rejects_more_than_256_bins():
    with pytest.raises(ValueError, match="bins"):
        Boosting(bins=257)


def test_ensemble_exceeding_task_limit_is_scored_in_chunks(spark, examples):
    plan = TrainingPlan(examples, GROUP_KEYS, [Forest(10), SMALL_BOOSTER], seed=1)
    with session_settings(spark, {TASK_CELLS: "800"}):
        assert_same_rows(plan.score(plan.trees()), plan.predictions(), tolerance=0)


def test_stored_trees_match_direct_scores_regardless_of_partitioning(examples):
    candidates = [Forest(30, min_leaf=3), Boosting(max_rounds=10, subsample=0.7)]
    repartitioned_plan = TrainingPlan(
        examples.repartition(7), GROUP_KEYS, candidates, seed=1
    )
    direct_df = TrainingPlan(examples, GROUP_KEYS, candidates, seed=1).predictions()
    assert_same_rows(
        repartitioned_plan.score(repartitioned_plan.trees()), direct_df, tolerance=0
    )
    assert not direct_df.exceptAll(
        TrainingPlan(examples, GROUP_KEYS, candidates, seed=2).predictions()
    ).isEmpty()


def test_candidates_sharing_an_ensemble_match_separately_trained_scores(examples):
    small_candidates = [Forest(10, max_depth=3, min_split=40), SMALL_BOOSTER]
    combined_df = TrainingPlan(
        examples,
        GROUP_KEYS,
        [*small_candidates, Forest(700), Boosting(9, max_depth=3)],
        seed=1,
    ).predictions()
    assert_same_rows(
        combined_df.where("candidate < 2"),
        TrainingPlan(examples, GROUP_KEYS, small_candidates, seed=1).predictions(),
        0,
    )


def test_scores_are_independent_of_test_set_labels(examples):
    flipped_df = examples.withColumn(
        "true_label", F.expr("if(is_test, 1 - true_label, true_label)")
    )
    before_df, after_df = (
        TrainingPlan(df, GROUP_KEYS, [Forest(20), SMALL_BOOSTER], 1).predictions()
        for df in (examples, flipped_df)
    )
    assert_same_rows(
        before_df.drop("true_label"), after_df.drop("true_label"), tolerance=0
    )


@pytest.mark.parametrize("task_rows", ["1000", "200"])
def test_out_of_bag_score_is_independent_of_own_label(spark, examples, task_rows):
    def compute_oob_scores(label_expr):
        df = examples.withColumns(
            {
                "true_label": F.expr(label_expr),
                "is_test": F.explode(F.lit([True, False])),
            }
        )
        predictions_df = TrainingPlan(
            df, GROUP_KEYS, [Forest(60)], seed=1, out_of_bag=True
        ).predictions()
        return predictions_df.toPandas().set_index("lab_id").pred_prob.sort_index()

    with session_settings(spark, {TASK_ROWS: task_rows}):
        before = compute_oob_scores("true_label")
        after = compute_oob_scores("if(lab_id = 's007', 1 - true_label, true_label)")
    assert before["s007"] == after["s007"]
    assert (before != after).any()


def test_bin_edges_explode_vectors_only_when_feature_exceeds_task_limit(
    spark, examples
):
    df = examples.selectExpr("int(problem = 'rising') AS _problem", "vector")
    shapes = [(300, 4), (600, 4)]
    array_edges_df = compute_problem_edges(df, 8, shapes)
    assert "Generate" not in get_physical_plan(array_edges_df)
    with session_settings(spark, {TASK_CELLS: "599"}):
        exploded_edges_df = compute_problem_edges(df, 8, shapes)
    assert "Arrow" not in get_physical_plan(exploded_edges_df)
    assert sorted(array_edges_df.collect()) == sorted(exploded_edges_df.collect())


def test_skips_multi_block_training_when_binned_data_fits_one_task(
    spark, examples, monkeypatch
):
    candidates = [Forest(8), SMALL_BOOSTER, Boosting(max_rounds=2, bins=256)]
    expected = TrainingPlan(examples, GROUP_KEYS, candidates, seed=1).trees()
    monkeypatch.delattr("doselens.learning.training.grow_across_blocks")
    with session_settings(spark, {TASK_CELLS: "800"}):
        assert_same_rows(
            TrainingPlan(examples, GROUP_KEYS, candidates, seed=1).trees(),
            expected,
            tolerance=0,
        )


def test_out_of_bag_scoring_skips_staging_trees_when_binned_data_fits_one_task(
    spark, examples, monkeypatch
):
    df = examples.withColumn("is_test", F.explode(F.lit([True, False])))
    expected = (
        TrainingPlan(df, GROUP_KEYS, [Forest(30)], seed=1, out_of_bag=True)
        .predictions()
        .toArrow()
    )
    monkeypatch.delattr("doselens.learning.training.stage")
    with session_settings(spark, {TASK_CELLS: "1600"}):
        assert_same_rows(
            TrainingPlan(
                df, GROUP_KEYS, [Forest(30)], seed=1, out_of_bag=True
            ).predictions(),
            expected,
            0,
        )


def test_histograms_use_one_partition_per_core_with_few_problems_each(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(
        many_blocks,
        "_find_cuts",
        find_cuts_spy := Mock(side_effect=many_blocks._find_cuts),
    )
    with session_settings(spark, {TASK_ROWS: "20"}):
        TrainingPlan(
            examples, GROUP_KEYS, [Boosting(max_rounds=1, max_depth=1)], seed=1
        ).trees()
    problem_partitions_df = (
        find_cuts_spy.call_args.args[0]
        .select("_problem", F.spark_partition_id())
        .distinct()
    )
    assert problem_partitions_df.count() <= spark.sparkContext.defaultParallelism + 1

"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from doselens.operators.expression import Panel, build_dense_vectors
from doselens.operators.frames import broadcast_if_small
from doselens.operators.groups import Groups
from doselens.plans import evaluation, families, gene_lists, screen
from doselens.plans.inputs import load_readings
from doselens.session import TASK_ROWS
from tests.helpers import get_physical_plan, session_settings


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        evaluation.holdout_metrics,
        evaluation.best_fold_pick,
        evaluation.cv_precision_recall_curves,
        screen.response_labels,
        screen.response_summary_by_sample,
        screen.inhibitor_response_boxes,
    ],
)
def test_unskewed_groups_use_single_shuffle(spark, small_dir, job):
    assert count_shuffles(job(spark, small_dir)) == 1


def test_dense_vectors_use_single_shuffle_and_column_pruning(spark, small_dir):
    readings_df = load_readings(spark, small_dir)
    vectors_df = build_dense_vectors(readings_df, Panel.of(readings_df))
    assert count_shuffles(vectors_df) == 1
    assert (
        "ReadSchema: struct<lab_id:string,gene:string,cpm:double>"
        in get_physical_plan(vectors_df)
    )


def test_array_elements_count_towards_broadcast_threshold(spark):
    with session_settings(spark, {TASK_ROWS: "10"}):
        small_df, large_df = (
            spark.range(2).selectExpr(f"array(sequence(1, {size})) AS items")
            for size in (4, 5)
        )
        assert broadcast_if_small(small_df) is not small_df
        assert broadcast_if_small(large_df) is large_df


def test_response_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(screen.response_summary_by_inhibitor(spark, small_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(counts,300\).*LessThan\(auc,Infinity\)", plan
    )
    assert "ReadSchema: struct<inhibitor:string,auc:double,counts:int>" in plan


def test_small_panel_filter_is_pushed_down_to_scan(spark, planted_dir):
    readings_df = load_readings(spark, planted_dir)
    panel = Panel.of(readings_df.where("gene < 'G02'"))
    assert "PushedFilters: [In(gene, [G00,G01])]" in get_physical_plan(
        panel.restrict(readings_df)
    )


@pytest.mark.parametrize(
    "job",
    [
        gene_lists.gene_counter_with_zeros,
        gene_lists.drug_gene_overlap,
        families.family_drug_sets,
        evaluation.roc_threshold_grid,
    ],
)
def test_grid_jobs_avoid_cartesian_product(spark, small_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(job(spark, small_dir))
    )


def test_partition_count_for_unskewed_groups_scales_with_row_count(spark):
    groups = Groups.of(spark.range(3_000_000).selectExpr("id div 100 AS run"), ["run"])
    partition_sizes = (
        groups.ordinary.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()
    )
    assert partition_sizes["count"].sum() == 3_000_000
    assert partition_sizes["count"].max() < 300_000

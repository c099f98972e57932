"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from doselens.operators.metrics import compute_approx_auc
from doselens.plans.evaluation import approx_pooled_auc
from doselens.plans.evaluation_sql import EXACT_POOLED_AUCS
from doselens.plans.screen import approx_response_quartiles
from doselens.plans.shared_sql import VALID_RESPONSES
from tests.helpers import assert_same_rows, run_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_rank_error(values, estimate, level):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    return np.abs(ranks - level * len(values)).min()


def test_approx_response_quartiles_are_within_rank_error_bound(spark, data_dir):
    actual = approx_response_quartiles(spark, data_dir).toPandas().set_index("drug")
    aucs_by_drug = (
        run_duckdb(data_dir, f"WITH {VALID_RESPONSES} FROM usable")
        .to_pandas()
        .groupby("drug")
        .auc
    )
    assert len(actual) == len(aucs_by_drug)
    for drug, aucs in aucs_by_drug:
        n, q1, q3, n_low, n_high = actual.loc[drug]
        assert (
            max(compute_rank_error(aucs, q1, 0.25), compute_rank_error(aucs, q3, 0.75))
            <= 0.001 * n + 1
        )
        assert (n, n_low, n_high) == (
            len(aucs),
            ((aucs <= q1) & (aucs < q3)).sum(),
            (aucs >= q3).sum(),
        )


def test_approx_pooled_auc_is_within_tolerance(spark, data_dir):
    assert_same_rows(
        approx_pooled_auc(spark, data_dir),
        run_duckdb(data_dir, EXACT_POOLED_AUCS),
        tolerance=0.0025,
    )


def test_approx_auc_handles_tightly_clustered_scores(spark):
    rng = np.random.default_rng(6)
    labels = rng.integers(2, size=60_000)
    scores = pd.Series(0.5 + 1e-9 * (rng.normal(size=len(labels)) + labels).clip(0))
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    exact_auc = (
        scores.rank()[labels == 1].mean() - (num_positives + 1) / 2
    ) / num_negatives
    df = spark.createDataFrame(
        pd.DataFrame({"key": 1, "true_label": labels, "pred_prob": scores})
    ).repartition(9)
    assert compute_approx_auc(df, ["key"], 0.005).first().roc_auc == pytest.approx(
        exact_auc, abs=0.005
    )

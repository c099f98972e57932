import math

import pandas as pd
import pytest

from doselens.operators import sampling
from doselens.plans import cohorts
from doselens.sources.output import get_latest_output
from tests.helpers import assert_same_rows, load_cohorts_and_matrix

CLASS_SIZES = {"large": (41, 62), "even": (4, 4), "pair": (1, 1), "one_class": (0, 3)}


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        (drug, f"{label}-{i}", label)
        for drug, sizes in CLASS_SIZES.items()
        for label, size in enumerate(sizes)
        for i in range(size)
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows), "drug string, lab_id string, label int"
    )


@pytest.mark.usefixtures("any_task_size")
def test_holdout_is_a_quarter_and_folds_are_stratified(members):
    splits = sampling.holdout_then_folds(members).toPandas()
    for drug, rows in splits.groupby("drug"):
        assert len(rows) == sum(CLASS_SIZES[drug])
        assert (rows.split_name == "hold_out").sum() == math.ceil(len(rows) / 4)
        for _, class_rows in rows.groupby("label"):
            fold_sizes = [
                (class_rows.split_name == str(fold)).sum() for fold in range(5)
            ]
            assert max(fold_sizes) - min(fold_sizes) <= 1


def test_holdout_size_rounds_up_without_floating_point_error(spark):
    df = spark.range(100).selectExpr("'d' AS drug", "string(id) AS lab_id")
    assert sampling.assign_test_set(df, ["drug"], 0.07, 1).where("is_test").count() == 7


def test_repeated_holdout_splits_are_independent_and_uniform(members):
    splits = sampling.build_repeated_holdout_splits(
        members.where("drug = 'large'"), range(200)
    ).toPandas()
    assert set(splits.groupby("iteration").is_test.sum()) == {26}
    assert splits.groupby("lab_id").is_test.mean().between(0.13, 0.38).all()
    assert splits.query("is_test").groupby("iteration").lab_id.agg(frozenset).is_unique


@pytest.mark.usefixtures("any_task_size")
def test_balance_undersamples_to_minority_class_size(members):
    for (drug, _), rows in (
        sampling.balance(members).toPandas().groupby(["drug", "label"])
    ):
        assert {rows.kept.sum(), *rows.n_kept} == {min(CLASS_SIZES[drug])}


@pytest.mark.usefixtures("any_task_size")
@pytest.mark.parametrize("target", [None, 110])
def test_oversampled_copies_are_numbered_low_class_first_and_keep_source_label(
    members, target
):
    oversampled = sampling.oversample(members, target).toPandas()
    assert set(oversampled.drug) == {"large", "even", "pair"}
    for drug, rows in oversampled.groupby("drug"):
        cohort_size = sum(CLASS_SIZES[drug])
        num_copies = target - cohort_size if target else math.ceil(cohort_size / 2)
        copies = rows[rows.is_copy].set_index("sample_id")
        assert len(rows) == cohort_size + num_copies
        assert dict(copies.label) == {
            f"simulated_sample_{i}": int(i >= num_copies / 2) for i in range(num_copies)
        }
        assert list(rows.set_index("sample_id").label[copies.source_lab_id]) == list(
            copies.label
        )


def test_oversample_rejects_target_below_cohort_size(members):
    with pytest.raises(ValueError, match="below the 103 samples of 'large'"):
        sampling.oversample(members, 50)


@pytest.mark.parametrize(
    "draw", [sampling.holdout_then_folds, sampling.balance, sampling.oversample]
)
def test_sampling_depends_on_seed_but_not_on_row_order_or_other_drugs(members, draw):
    baseline_df = draw(members, seed=1).where("drug = 'large'")
    assert_same_rows(
        baseline_df, draw(members.where("drug = 'large'").repartition(7), seed=1)
    )
    assert not baseline_df.exceptAll(draw(members, seed=2)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        cohorts.holdout_and_folds,
        cohorts.repeated_holdout_splits,
        cohorts.balance_cohort,
    ],
)
def test_split_jobs_cover_every_cohort(spark, small_dir, job):
    columns = ["drug", "lab_id", "label"]
    expected = load_cohorts_and_matrix(small_dir)[0][columns]
    assert set(job(spark, small_dir).select(*columns).collect()) == set(
        expected.itertuples(index=False)
    )


def test_oversampled_copies_are_written_with_source_counts(
    spark, planted_dir, tmp_path
):
    copies = (
        cohorts.oversample_cohort(spark, planted_dir, str(tmp_path))
        .toPandas()
        .query("sample_id != source_lab_id")
    )
    folder = get_latest_output(spark, tmp_path, "oversample_cohort")
    copy_counts = (
        pd.read_parquet(f"{folder}/copy_counts")
        .set_index(["drug", "sample_id"])
        .sort_index()
    )
    gene_order = pd.read_parquet(f"{folder}/gene_order").sort_values("position").gene
    cpm_matrix = pd.DataFrame(list(copy_counts.cpms), copy_counts.index, gene_order)
    source_ids = copies.set_index(["drug", "sample_id"]).source_lab_id.sort_index()
    assert (
        cpm_matrix.to_numpy()
        == load_cohorts_and_matrix(planted_dir)[1].loc[source_ids].to_numpy()
    ).all()

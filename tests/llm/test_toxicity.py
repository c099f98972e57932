"""Tests for the toxicity model. The insults are synthetic placeholder words."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from doselens.llm.chain_crf import forward_backward
from doselens.llm.jobs import toxicity_scores
from doselens.llm.toxicity import ToxicityModel
from tests.helpers import assert_same_rows, pairwise_auc
from tests.llm.made_up import to_multiset, documents, odd_rows, generate_text

INSULTS = (
    "grumbo",
    "snarfle",
    "ößnik",
    *(f"blorg{suffix}" for suffix in ("o", "ish", "ed", "ette", "est", "ian")),
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(rng, insults):
    words = generate_text(rng, 80, 300).split() + list(insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with 40 near-duplicates of a toxic text, which contain a benign word found nowhere else."""
    rng = random.Random(10)
    rows = [
        (i, generate_toxic_text(rng, rng.choices(INSULTS, k=3) * (i % 5 == 0)))
        for i in range(400)
    ]
    duplicated_text = generate_toxic_text(rng, ["grumbo", "snarfle", "teapot"])
    rows += [(1000 + 5 * i, f"{duplicated_text} copy{i}") for i in range(40)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 0),
        (5, 1),
        (9999, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, [*rows, (None, None)]), documents(spark, labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("length", range(1, 10))
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    linked_to_previous = np.append(False, rng.random(length - 1) < 0.7)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * linked_to_previous
    weights = np.exp(tag_sequences @ scores + 1.5 * pairs.sum(axis=1))
    expected_outputs = (
        weights @ tag_sequences / weights.sum(),
        weights @ pairs / weights.sum(),
        np.log(weights.sum()),
    )
    for actual, expected in zip(
        forward_backward(scores, 1.5, linked_to_previous), expected_outputs, strict=True
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_forward_backward_is_numerically_stable_on_long_chain_of_extreme_scores():
    scores = np.random.default_rng(0).choice([-40.0, 40.0], 300_000)
    marginals, _, _ = forward_backward(scores, 8.0, np.arange(len(scores)) > 0)
    np.testing.assert_allclose(marginals, scores > 0, atol=1e-6)


def test_spans_locate_insults_in_any_case_and_unseen_variants(spark, model):
    filler = generate_text(random.Random(11), 40, 300)
    texts = [
        f"🙂 “ÖßNIK” {filler}, blorgward… Grumbo!",
        f"teapot {filler} teapot teapot",
    ]
    toxic_row, benign_row = sorted(
        model.score(documents(spark, enumerate(texts))).collect()
    )
    assert [texts[0][span.start : span.end] for span in toxic_row.spans] == [
        "ÖßNIK",
        "blorgward… Grumbo",
    ]
    assert toxic_row.score > 0.9
    assert (benign_row.score < 0.1, benign_row.spans) == (True, [])


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    df = documents(
        spark, [*odd_rows(), (None, odd_rows()[3][1] + " grumbo snarfle grumbo")]
    )
    non_toxic_df = model.drop_toxic(df, 0.7)
    assert non_toxic_df.columns == df.columns
    assert to_multiset(non_toxic_df.select("doc_id", "text")) == to_multiset(odd_rows())
    assert model.score(df).where("score BETWEEN 0 AND 1").count() == len(odd_rows()) + 1
    assert model.score(documents(spark, [])).count() == 0


def test_fit_spans_learns_context_dependent_toxicity():
    rng, examples = random.Random(12), []
    for _ in range(60):
        filler = generate_text(rng, 10)
        examples += [
            (f"é soggy biscuit {filler}", [(2, 15)]),
            (f"a biscuit {filler}", []),
            (f"{filler} biscuit", []),
        ]
    predictions = ToxicityModel.fit_spans(examples)._judge(
        [b"you soggy biscuit", b"have a biscuit"]
    )
    assert predictions["spans"] == [[(4, 17)], []]


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (6, 1)]], ids=["no_labels", "one_class"]
)
def test_scores_are_zero_when_labels_lack_a_class(spark, labels):
    df = documents(spark, odd_rows())
    scored_df = ToxicityModel.fit(df, documents(spark, labels, LABELS_SCHEMA)).score(df)
    assert {row.score for row in scored_df.collect()} == {0}


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = toxicity_scores(spark, medium_dir).toArrow()
    labels_df = pd.read_parquet(f"{medium_dir}/labels.parquet")
    held_out_df = scores.to_pandas().merge(labels_df).query("held_out")
    assert pairwise_auc(held_out_df.toxic, held_out_df.score) > 0.9
    assert (held_out_df.predicted == held_out_df.toxic).mean() > 0.95

    labels_df.loc[labels_df.doc_id.isin(held_out_df.doc_id), "toxic"] ^= 1
    labels_df.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)).drop("spans"),
        scores.drop_columns("spans"),
        tolerance=0,
    )

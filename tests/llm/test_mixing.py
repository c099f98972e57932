import random
import re
from collections import Counter

import pytest

from doselens.llm.mixing import SourceMix
from tests.helpers import get_physical_plan
from tests.llm.brute_force import allocate_by_water_filling, words_of
from tests.llm.made_up import to_multiset, documents, odd_rows, generate_text

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: one source has half the documents, and two are too small to fill their weighted share."""
    rng = random.Random(7)
    sources = ["hot"] * 10 + ["B", "a", "a", "a", "é", "😀", "～", "～", None, None]
    return [
        (doc_id, generate_text(rng, rng.randrange(1, 20)), rng.choice(sources))
        for doc_id in range(2000)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return SourceMix(
        documents(spark, rows, SCHEMA), (3, 1, 2), budget=1.5, max_epochs=2
    )


def test_sampling_meets_water_filling_targets(rows, mix):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words_of(text))
    weights = dict(
        zip(
            ["B", "a", "hot", "é", "～", "😀", None], [3, 1, 2, 3, 1, 2, 3], strict=True
        )
    )
    targets = allocate_by_water_filling(
        {source: 2 * size for source, size in source_sizes.items()},
        weights,
        1.5 * source_sizes.total(),
    )

    usage = mix.usage().collect()
    sampled_sizes = Counter()
    assert len(usage) == len(rows)
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) < 60 for source, target in targets.items()
    )
    assert abs(sampled_sizes.total() - 1.5 * source_sizes.total()) <= 10


def test_sources_are_interleaved_evenly_and_epochs_do_not_overlap(mix):
    sampled_df = mix.documents().toPandas()
    sampled_df["n_words"] = sampled_df.text.str.split().str.len()
    shares = sampled_df.pivot_table(
        "n_words", sampled_df.index * 4 // len(sampled_df), "source", "sum"
    ).apply(lambda counts: counts / counts.sum())
    assert ((shares - 0.25).abs() < 0.03).all(axis=None)
    assert (
        sampled_df.doc_id.duplicated()
        .groupby(sampled_df.source)
        .is_monotonic_increasing.all()
    )
    assert not sampled_df.doc_id[sampled_df.source == "hot"].is_monotonic_increasing
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mix.documents()))


@pytest.mark.usefixtures("tiny_tasks")
def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, mix):
    reordered_mix = SourceMix(
        documents(spark, rows[::-1], SCHEMA).repartition(7),
        (3, 1, 2),
        budget=1.5,
        max_epochs=2,
    )
    assert to_multiset(reordered_mix.schedule) == to_multiset(mix.schedule)


def test_handles_edge_cases_with_named_weights_and_budget_exceeding_available_data(
    spark,
):
    rows = [(*row, None) for row in odd_rows()] + [
        (30, "unlisted source", "other"),
        (31, "", "wordless"),
    ]
    df = documents(spark, rows, SCHEMA)
    mix = SourceMix(df, {None: 0.5, "wordless": 1, "absent": 9}, budget=5)
    expected_rows = {row for row in rows if words_of(row[1]) and row[2] is None}
    assert mix.documents().columns == df.columns
    assert to_multiset(
        mix.documents().select("doc_id", "text", "source")
    ) == to_multiset(expected_rows)
    expected_usage = (
        (row[0], len(words_of(row[1])) * (row in expected_rows)) for row in set(rows)
    )
    assert to_multiset(mix.usage().select("doc_id", "taken")) == to_multiset(
        expected_usage
    )


def test_empty_input_returns_empty_mix_and_negative_weights_raise(spark):
    mix = SourceMix(documents(spark, [], SCHEMA), (1,))
    assert mix.usage().count() == mix.documents().count() == 0
    with pytest.raises(ValueError, match="weights"):
        SourceMix(documents(spark, [], SCHEMA), (1, -1))

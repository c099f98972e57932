import random
from collections import Counter
from fractions import Fraction
from unittest.mock import create_autospec

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doselens.llm.components import connected_components
from doselens.llm.divide_skip import InvertedIndex, merge_skip
from doselens.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from doselens.llm.prefix_blocks import build_shingle_sets
from doselens.operators.frames import create_local_df
from tests.llm.brute_force import components, find_jaccard_pairs, shingle_set
from tests.llm.made_up import (
    to_multiset,
    documents,
    apply_random_edits,
    odd_rows,
    generate_text,
)

deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def generate_near_duplicate_texts(seed, count):
    """Generate edited texts with similarities above and below the threshold; about a third derive from one base text."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, 120)]
    while len(texts) < count:
        base_variant = apply_random_edits(rng, texts[0], rng.randrange(6))
        derived = apply_random_edits(rng, rng.choice(texts), 2)
        with_passage = f"{passage} {generate_text(rng, rng.randrange(25))}"
        unrelated = generate_text(rng, rng.randrange(90))
        texts.append(
            rng.choice(
                [base_variant, base_variant, derived, derived, with_passage, unrelated]
            )
        )
    return list(zip(rng.sample(range(-count, 9 * count), count), texts, strict=True))


@deterministic_settings
@given(st.lists(st.text("abAÉé\x00\t \n", max_size=60), max_size=6), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    doc_indices, shingle_hashes = build_shingle_sets(
        [text.encode() for text in texts], width
    )
    hashed_sets = [set(shingle_hashes[doc_indices == i]) for i in range(len(texts))]
    expected_sets = [shingle_set(text, width) for text in texts]
    assert len(doc_indices) == sum(map(len, expected_sets))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 15), min_size=1).map(sorted), st.integers(1, 4)
        ),
        max_size=8,
    ),
    st.integers(1, 12),
    st.sets(st.integers(0, 15)).map(sorted),
)
def test_merge_skip_matches_brute_force_counts(posting_lists, min_weight, candidates):
    weights = {
        candidate: sum(
            weight for postings, weight in posting_lists if candidate in postings
        )
        for candidate in candidates
    }
    assert list(merge_skip(posting_lists, min_weight, iter(candidates))) == [
        item for item in weights.items() if item[1] >= min_weight
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_inverted_index_search_matches_brute_force(threshold):
    texts = [text for _, text in generate_near_duplicate_texts(4, 250)]
    index = InvertedIndex(
        *build_shingle_sets([text.encode() for text in texts], 5), len(texts), threshold
    )
    expected_pairs = find_jaccard_pairs(
        dict(enumerate(map(shingle_set, texts))), threshold
    )
    assert {(a, b): jaccard for a, b, jaccard in index.links()} == expected_pairs
    assert dict(enumerate(index.merged(np.arange(len(texts))))) == components(
        range(len(texts)), expected_pairs
    )


@pytest.mark.parametrize(
    "task_bytes", [6 << 20, 30_000], ids=["whole_blocks", "tiled_blocks"]
)
def test_components_classes_and_links_match_brute_force(spark, task_bytes):
    rows = generate_near_duplicate_texts(5, 300)
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    join = JaccardJoin(documents(spark, rows), task_bytes=task_bytes)
    roots = components(shingle_sets, find_jaccard_pairs(shingle_sets))
    assert to_multiset(join.components()) == to_multiset(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )

    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    assert to_multiset(join.classes()) == to_multiset(
        (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    )
    expected_pairs = find_jaccard_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    )
    assert to_multiset(join.links()) == to_multiset(
        (*pair, jaccard) for pair, jaccard in expected_pairs.items()
    )


def test_variants_similar_only_to_original_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(18)
    original = generate_text(rng, 100).split()
    edit_positions = [
        rng.sample(range(100), rng.randint(2, 4)) for _ in range(1500)
    ] + [[]]
    variants = (
        [
            f"v{doc_id}" if pos in positions else word
            for pos, word in enumerate(original)
        ]
        for doc_id, positions in enumerate(edit_positions)
    )
    rows = list(enumerate(map(" ".join, variants)))
    search_spy = create_autospec(JaccardJoin._search, side_effect=JaccardJoin._search)
    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    component_ids = (
        JaccardJoin(documents(spark, rows))
        .components()
        .toPandas()
        .set_index("doc_id")
        .component_id
    )

    shingle_sets = [shingle_set(text) for _, text in rows]
    similar_ids = [
        doc_id
        for doc_id, shingles in enumerate(shingle_sets)
        if len(shingles & shingle_sets[-1]) >= 0.75 * len(shingles | shingle_sets[-1])
    ]
    assert sorted(component_ids.index[component_ids == similar_ids[0]]) == similar_ids
    assert sum(call.args[1].count() for call in search_spy.call_args_list) < 6 * len(
        rows
    )


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    boundary_rows = [
        (20, "a b c d e f g"),
        (21, "A b\tc d\ne f g h"),
        (22, "a b c d e f"),
        (23, "one two"),
        (24, " ONE  two"),
    ]
    docs_df = documents(spark, boundary_rows + odd_rows())
    component_rows = JaccardJoin(docs_df).components().collect()
    assert {
        row.doc_id: row.component_id
        for row in component_rows
        if row.doc_id != row.component_id
    } == {21: 20, 24: 23, 5: 4}
    assert {row.doc_id for row in component_rows if row.n_shingles == 0} == {1, 2, 3}
    assert len(component_rows) == 14

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row.component_id for row in component_rows}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 800)),
        (7, 7),
    ]
    component_rows = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert Counter(row.root for row in component_rows) == {0: 199, 500: 300}

import random
import re

import pytest

from doselens.llm.decontamination import BenchmarkOverlap
from tests.helpers import get_physical_plan
from tests.llm.brute_force import find_contamination
from tests.llm.made_up import to_multiset, documents, odd_rows, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def collect_hit_positions(report_df):
    for row in report_df.collect():
        positions = [pos for span in row.spans for pos in range(span.start, span.end)]
        assert row.n_hit == len(positions)
        yield row.doc_id, row.n_words, positions, row.item_ids


def test_report_matches_hand_computed_hits(spark):
    items_df = documents(spark, [(10, TWELVE_WORDS), (9, "Étude: no. 5")], ITEMS_SCHEMA)
    rows = [
        (1, f"Start. {TWELVE_WORDS.upper().replace(' ', '_')}! End"),
        (2, "one two three four five six seven eight nine, and then ten eleven twelve"),
        (3, "étude no 5 or Étude NO 5"),
    ]
    assert sorted(
        BenchmarkOverlap(documents(spark, rows), items_df).report().collect()
    ) == [
        (1, 14, 12, [(1, 13)], [10]),
        (2, 14, 0, [], []),
        (3, 7, 3, [(4, 7)], [9]),
    ]


@pytest.mark.usefixtures("any_task_size")
def test_matches_brute_force_on_small_vocabulary_and_edge_cases(spark):
    rng = random.Random(8)
    items = [(i, generate_text(rng, rng.randrange(5, 18), 3)) for i in range(25)]
    items += [
        (30, None),
        (31, "?!"),
        (32, "naïve"),
        (33, "ÉMILE naïve 漢字"),
        (None, TWELVE_WORDS),
        *items[:2],
    ]
    items += [(34, odd_rows()[5][1]), (35, odd_rows()[3][1][-200:]), (36, "more")]
    rows = [(100 + i, generate_text(rng, rng.randrange(60), 3)) for i in range(150)]
    rows += [*odd_rows(), (99, TWELVE_WORDS)]
    docs_df = documents(spark, rows)
    expected = list(find_contamination(rows, items))
    overlap = BenchmarkOverlap(docs_df, documents(spark, items, ITEMS_SCHEMA))
    assert to_multiset(collect_hit_positions(overlap.report())) == to_multiset(expected)
    assert overlap.clean().columns == docs_df.columns
    expected_clean = [
        row
        for row, (_, _, hit_positions, _) in zip(rows, expected, strict=True)
        if not hit_positions
    ]
    assert to_multiset(overlap.clean().select("doc_id", "text")) == to_multiset(
        expected_clean
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(overlap.report()))


def test_lower_containment_threshold_detects_passages_with_substituted_words(spark):
    words = TWELVE_WORDS.split()[:10]
    substitutions = {1: (0,), 2: (3, 9), 3: (0, 4, 8)}
    rows = [
        (
            doc_id,
            " ".join(
                "other" if pos in substitutions[doc_id] else word
                for pos, word in enumerate(words)
            ),
        )
        for doc_id in substitutions
    ]
    items_df = documents(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    overlap = BenchmarkOverlap(
        documents(spark, rows), items_df, shingle_words=1, containment=0.8
    )
    assert [row.doc_id for row in overlap.clean().collect()] == [3]


def test_handles_empty_inputs(spark):
    empty_items_df, single_item_df = (
        documents(spark, items, ITEMS_SCHEMA) for items in ([], [(1, TWELVE_WORDS)])
    )
    assert BenchmarkOverlap(
        documents(spark, [(1, TWELVE_WORDS)]), empty_items_df
    ).report().collect() == [(1, 12, 0, [], [])]
    assert BenchmarkOverlap(documents(spark, []), single_item_df).report().count() == 0

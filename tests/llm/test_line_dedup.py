import random

import numpy as np
import pytest

from doselens.llm.line_dedup import (
    MAX_FILTER_BYTES,
    _build_filter_slice,
    _get_bloom_positions,
    drop_repeated_lines,
)
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.made_up import to_multiset, documents, odd_rows, generate_text


def test_keeps_duplicate_line_in_lowest_doc_id_ignoring_padding_and_case(spark):
    rows = [
        (
            2,
            "\t SHARED line one\r\nshort one\nown line, twice\nown line, twice\nÉÉÉÉÉÉÉÉÉÉ\n🙂🙂🙂\nshared line one",
        ),
        (1, "shared line one\nshort one\nshared line one\néééééééééé\n🙂🙂🙂\n"),
        (3, "éééééééééé"),
    ]
    assert sorted(drop_repeated_lines(documents(spark, rows)).collect()) == [
        (1, rows[1][1], 6, 0),
        (2, "short one\nown line, twice\nown line, twice\nÉÉÉÉÉÉÉÉÉÉ\n🙂🙂🙂", 7, 2),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize(
    "filter_bytes", [MAX_FILTER_BYTES, 8], ids=["roomy_filter", "saturated_filter"]
)
def test_matches_brute_force_on_edge_cases_and_skewed_lines(spark, filter_bytes):
    rng = random.Random(2)
    lines = [generate_text(rng, 3) for _ in range(900)]
    rows = [
        (10 + i, "\n".join(rng.choices(lines, k=3) + ["the hot line"] * (i % 3 == 0)))
        for i in range(600)
    ]
    rows += odd_rows()
    result_df = drop_repeated_lines(
        documents(spark, rows), max_filter_bytes=filter_bytes
    )
    assert to_multiset(result_df) == to_multiset(remove_duplicate_lines(rows))


def test_bloom_filter_flags_all_duplicates_with_few_false_positives():
    hashes = np.random.default_rng(3).integers(2**64, size=60_000, dtype=np.uint64)
    batches = [hashes[:30_000], np.concatenate([hashes[29_000:], hashes[59_000:]])]
    _, word_indices, bit_masks = _get_bloom_positions(hashes, 1, 1 << 14)
    is_candidate = (
        _build_filter_slice(batches, 1, 1 << 14)[word_indices] & bit_masks == bit_masks
    )
    assert is_candidate[29_000:30_000].all()
    assert is_candidate[59_000:].all()
    assert is_candidate.sum() < 2000 + 0.005 * len(hashes)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0

"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

import os
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doselens.llm.packing import (
    END_OF_TEXT,
    _Encoder,
    pack_best_fit,
    to_id_matrix,
    pack_sequences,
    write_sequences,
)
from doselens.llm.token_counts import TokenCounter, count_tokens
from doselens.llm.vocabulary import Vocabulary
from tests.llm.made_up import to_multiset, documents, odd_rows, generate_text

deterministic_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0    　|'.é1",
    "  ",
    "the",
    " the",
    "'s",
    "'ll",
    "aaaa",
    "| |",
    "漢",
]


def texts_strategy(fragments):
    fragment_strategy = st.one_of(
        st.sampled_from(fragments),
        st.sampled_from(fragments),
        st.characters(codec="utf-8"),
    )
    return st.lists(
        st.lists(fragment_strategy, max_size=12).map("".join), min_size=1, max_size=4
    )


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return _Encoder(vocabulary, vocabulary.special[END_OF_TEXT])


@deterministic_settings
@given(texts=texts_strategy([*TEXT_FRAGMENTS, END_OF_TEXT]))
def test_token_counts_match_reference_tokenizer(counter, tokenizer, texts):
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert list(counter([text.encode() for text in texts])["n_tokens"]) == expected


@deterministic_settings
@given(texts=texts_strategy(TEXT_FRAGMENTS))
def test_token_ids_match_reference_tokenizer(encoder, tokenizer, texts):
    expected = [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text + END_OF_TEXT).ids
    ]
    assert list(encoder.encode([text.encode() for text in texts])[0]) == expected


def test_long_word_and_whitespace_run_avoid_quadratic_time(counter, encoder, tokenizer):
    text = "a " + "x" * 200_000 + " " * 300_000 + "b c"
    expected_ids = tokenizer.encode(text).ids
    assert counter([text.encode()])["n_tokens"][0] == len(expected_ids)
    assert encoder.encode([text.encode()])[0][:-1].tolist() == expected_ids


def test_counts_edge_case_rows_without_truncation(spark, vocabulary, tokenizer):
    rows = [(doc_id, text or "") for doc_id, text in odd_rows()]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(documents(spark, odd_rows()), vocabulary)
    ) == to_multiset(expected)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@deterministic_settings
@given(st.lists(st.integers(1, 16)), st.integers(16, 20))
def test_best_fit_assigns_each_item_to_fullest_bin_that_fits(sizes, capacity):
    free_space = []
    for size, bin_index in zip(sizes, pack_best_fit(sizes, capacity), strict=True):
        if candidate_spaces := [space for space in free_space if space >= size]:
            assert free_space[bin_index] == min(candidate_spaces)
        else:
            assert bin_index == len(free_space)
            free_space.append(capacity)
        free_space[bin_index] -= size


@pytest.mark.parametrize(
    "shard_tokens", [4_000_000, 3000], ids=["one_shard", "many_shards"]
)
def test_written_sequences_round_trip_to_documents(
    spark, vocabulary, tokenizer, tmp_path, shard_tokens
):
    rng = random.Random(9)
    eot_id = vocabulary.special[END_OF_TEXT]
    rows = [
        (100 + i, generate_text(rng, rng.randrange(70))) for i in range(800)
    ] + odd_rows()
    packed_df = pack_sequences(
        documents(spark, rows), vocabulary, 128, shard_tokens=shard_tokens
    )
    written = write_sequences(packed_df, str(tmp_path / "packed")).toArrow()
    input_ids, position_ids = (
        to_id_matrix(written[name], vocabulary)
        for name in ("input_ids", "position_ids")
    )
    assert (
        input_ids.shape
        == position_ids.shape
        == (written.group_by(["shard", "sequence"]).aggregate([]).num_rows, 128)
    )
    assert written["n_tokens"].to_numpy().mean() > 0.98 * 128

    segments = []
    for row_index, row in enumerate(written.to_pylist()):
        assert row["cu_seqlens"][-1] == row["n_tokens"]
        assert (input_ids[row_index, row["n_tokens"] :] == eot_id).all()
        assert list(position_ids[row_index]) == [
            position
            for size in np.diff([*row["cu_seqlens"], 128])
            for position in range(size)
        ]
        for *segment_key, (start, stop) in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        ):
            segments.append((*segment_key, input_ids[row_index, start:stop].tolist()))
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, eot_id]) for doc_id, text in rows
    ]
    assert to_multiset(segments) == to_multiset(
        (doc_id, offset, ids[offset : offset + 128])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), 128)
    )


def test_special_token_inside_text_is_packed_as_plain_text(
    spark, vocabulary, tokenizer
):
    text = f"before {END_OF_TEXT} after"
    ids_by_offset = defaultdict(list)
    for row in pack_sequences(documents(spark, [(1, text)]), vocabulary, 4).collect():
        ids_by_offset[row.doc_offsets[0]] = np.frombuffer(
            row.input_ids, vocabulary.id_type
        )[: row.n_tokens].tolist()
    *ids, last_id = (
        token_id
        for offset in sorted(ids_by_offset)
        for token_id in ids_by_offset[offset]
    )
    assert last_id not in ids
    assert tokenizer.decode(ids) == text


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = documents(spark, [])
    assert (
        count_tokens(empty_df, vocabulary).count()
        == pack_sequences(empty_df, vocabulary).count()
        == 0
    )

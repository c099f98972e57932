"""Deduplicate lines across documents, prefiltered by a seen-once and a seen-twice Bloom filter.

The filters are partitioned into slices by hash, so no task builds more than one slice. Only the
seen-twice filter is needed afterwards. It has no false negatives, so only the text of the candidate
duplicates it flags has to be shuffled and compared.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doselens.functions.arrays import from_blobs, to_blobs
from doselens.llm.batches import split_batches_by_size, to_utf8_bytes
from doselens.llm.keys import row_key, with_salted_aggregates
from doselens.operators.frames import stage
from doselens.session import get_parallelism

MAX_FILTER_BYTES = 128 << 20

_BITS_PER_LINE = 16
_N_BLOOM_HASHES = 4
_LINES_PER_SLICE = 4_000_000
_HASHING_BATCH_BYTES = 16 << 20


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 10, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return doc_id, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` for each row.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key of at
    least ``min_chars`` code points appears in two or more documents, only the document with the
    smallest id keeps it, including any repeats within that document.

    The broadcast filter never exceeds ``max_filter_bytes``. If the corpus has enough duplicates to
    saturate it, more candidates are shuffled, but the result is still exact.

    A null or empty text counts as one empty line. Rows with the same id count as one document, and each
    is returned. Rows with a null id are skipped and keep all their lines. Other columns are ignored.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        row_key().alias("row"), to_utf8_bytes("text").alias("text")
    )
    seen_twice = documents.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(texts, min_chars, max_filter_bytes)
    )
    schema = StructType(
        [texts.schema["row"], *StructType.fromDDL("line_no int, line binary")]
    ).toNullable()
    candidates = stage(
        texts.mapInArrow(
            partial(_find_duplicate_candidates, seen_twice, min_chars), schema
        )
    )

    duplicates = with_salted_aggregates(
        candidates, "line", "row", owner=(F.min, "row.doc_id")
    ).filter("row.doc_id > owner")
    dropped_lines = duplicates.groupBy("row").agg(
        F.collect_set("line_no").alias("dropped")
    )
    keyed_texts = documents.select(
        row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        keyed_texts.join(dropped_lines, "row", "left")
        .selectExpr(
            "row.doc_id",
            r"split(text, '\n', -1) AS lines",
            "coalesce(dropped, array()) AS dropped",
        )
        .selectExpr(
            "doc_id",
            r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
        )
    )


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int, max_bytes: int
) -> np.ndarray:
    """Build the seen-twice Bloom filter as a matrix of 64-bit words with one row per slice."""
    line_count_df = texts.selectExpr(
        r"sum(octet_length(text) - octet_length(replace(string(text), '\n')) + 1)"
    )
    n_lines = line_count_df.first()[0] or 1
    slices = min(
        max(get_parallelism(texts.sparkSession), math.ceil(n_lines / _LINES_PER_SLICE)),
        max(max_bytes // 8, 1),
    )
    n_build_words = 1 << (n_lines * _BITS_PER_LINE // 64 // slices).bit_length()
    n_folded_words = min(
        n_build_words, 1 << max(max_bytes // 8 // slices, 1).bit_length() - 1
    )

    hashes = texts.select("text").mapInArrow(
        partial(_emit_hashes_by_slice, slices, min_chars), "slice int, hashes binary"
    )

    def build_slice(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_twice = _build_filter_slice(
            (from_blobs(batch["hashes"], np.uint64) for batch in batches),
            slices,
            n_build_words,
        )
        folded = np.bitwise_or.reduce(seen_twice.reshape(-1, n_folded_words))
        yield pa.record_batch(
            {"slice": pa.repeat(key[0], 1), "words": [folded.tobytes()]}
        )

    bloom_filter = np.zeros((slices, n_folded_words), np.uint64)
    for row in (
        hashes.groupBy("slice")
        .applyInArrow(build_slice, "slice int, words binary")
        .collect()
    ):
        bloom_filter[row.slice] = np.frombuffer(row.words, np.uint64)
    return bloom_filter


def _emit_hashes_by_slice(
    slices: int, min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield line hashes grouped by slice, each at most twice per batch so that frequent lines cause no skew."""
    for batch in split_batches_by_size(batches, "text", _HASHING_BATCH_BYTES):
        unique_hashes, counts = np.unique(
            _hash_keys(_keys(batch["text"], min_chars)), return_counts=True
        )
        hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
        hashes = hashes[np.argsort(_get_bloom_positions(hashes, slices, 1)[0])]
        slice_ids, starts = np.unique(
            _get_bloom_positions(hashes, slices, 1)[0], return_index=True
        )
        blobs = to_blobs(hashes, np.append(starts, len(hashes)))
        yield pa.record_batch({"slice": slice_ids.astype(np.int32), "hashes": blobs})


def _build_filter_slice(
    batches: Iterable[np.ndarray], slices: int, n_words: int
) -> np.ndarray:
    """Build one seen-twice slice from the hashes that repeat within a batch or are already in the seen-once filter."""
    seen_once, seen_twice = np.zeros((2, n_words), np.uint64)
    for hashes in batches:
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        _, word_idx, masks = _get_bloom_positions(unique_hashes, slices, n_words)
        is_repeat = (counts > 1) | (seen_once[word_idx] & masks == masks)
        np.bitwise_or.at(seen_twice, word_idx[is_repeat], masks[is_repeat])
        np.bitwise_or.at(seen_once, word_idx, masks)
    return seen_twice


def _find_duplicate_candidates(
    seen_twice: Broadcast, min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        keys = _keys(batch["text"], min_chars)
        slice_ids, word_idx, masks = _get_bloom_positions(
            _hash_keys(keys), *seen_twice.value.shape
        )
        if candidates := [
            keys[i]
            for i in np.flatnonzero(
                seen_twice.value[slice_ids, word_idx] & masks == masks
            )
        ]:
            row_indices, line_numbers, lines = map(list, zip(*candidates, strict=True))
            yield pa.record_batch(
                {
                    "row": batch["row"].take(row_indices),
                    "line_no": pa.array(line_numbers, pa.int32()),
                    "line": lines,
                }
            )


def _keys(texts: pa.Array, min_chars: int) -> list[tuple[int, int, bytes]]:
    """Return (row index, line number, key) for each long enough line. A code point is at most four bytes."""
    return [
        (row_idx, line_no, key)
        for row_idx, text in enumerate(texts.to_pylist())
        for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
    ]


def _hash_keys(keys: list[tuple[int, int, bytes]]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(key) for _, _, key in keys), np.uint64, len(keys)
    )


def _get_bloom_positions(
    hashes: np.ndarray, slices: int, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hash's slice id, word index and bitmask. Its bits share one word, so a filter can be OR-folded in half."""
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * probe & 63) for probe in range(_N_BLOOM_HASHES)]
    )
    word_idx, slice_ids = np.divmod(
        (hashes >> 6 * _N_BLOOM_HASHES).astype(np.int64), slices
    )
    return slice_ids, word_idx % n_words, masks

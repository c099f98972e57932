"""Tokenise documents and pack them into fixed-length training sequences using best-fit decreasing.

A document is split only if it is longer than a sequence, and no tokens are dropped (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Each task packs consecutive shards of its own partition,
so there is no shuffle and a mixed corpus keeps its order across shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from doselens.functions.arrays import concat_ranges, from_blobs, to_blobs
from doselens.llm.batches import split_batches_by_size, to_utf8_bytes
from doselens.llm.vocabulary import SPLIT_PATTERN, Chunks, Vocabulary

END_OF_TEXT = "<|endoftext|>"
SHARD_TOKENS = 4_000_000

_SEQUENCE_SCHEMA = (
    "shard bigint, sequence int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)
_TOKENS_PER_OUTPUT_BATCH = 500_000

# No chunk contains a space after a non-space character, so this safely delimits chunks in a single encoder call.
_CHUNK_SEPARATOR = "| |"

# tiktoken is faster but quadratic on long words, so larger chunks fall back to Hugging Face tokenizers.
_LONG_CHUNK_BYTES = 2000


def pack_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    end_token: str = END_OF_TEXT,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return one row per packed sequence of ``length`` token ids, keyed by ``shard`` and ``sequence`` number.

    - ``input_ids``: token ids as ``vocabulary.id_type``, padded with the end token after the first ``n_tokens``.
    - ``position_ids``: positions in the same dtype, reset to 0 at the start of each segment and of the padding.
    - ``cu_seqlens``: cumulative segment lengths starting at 0, in the format attention kernels expect.
    - ``doc_ids`` and ``doc_offsets``: each segment's document id and its token offset within that document.

    The end token is appended to every document, so a null or empty text yields only that token. Special
    token strings in a text are encoded as ordinary text. Every row is packed, even with a null or duplicate
    id. Other columns are ignored. Each task buffers about ``shard_tokens`` token ids at a time.
    """
    if not 0 < length <= np.iinfo(vocabulary.id_type).max + 1:
        raise ValueError(
            "the length must be positive, and its positions must fit the type of the ids"
        )
    texts = documents.select(
        documents["doc_id"].cast("long"), to_utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(
        partial(
            _pack_partition,
            vocabulary,
            length,
            vocabulary.special[end_token],
            shard_tokens,
        ),
        _SEQUENCE_SCHEMA,
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads them back."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def to_id_matrix(
    column: pa.Array | pa.ChunkedArray, vocabulary: Vocabulary
) -> np.ndarray:
    """Convert the ``input_ids`` or ``position_ids`` of one or more stored sequences to a matrix for a data loader."""
    return from_blobs(column, vocabulary.id_type).reshape(len(column), -1)


def pack_best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in input order, to the fullest bin it fits in, and return each item's bin id."""
    capacity_index = _FreeCapacityIndex(capacity)
    new_bin_ids = count()
    assignments = []
    for size in sizes:
        free_capacity = capacity_index.least_from(size)
        assignments.append(
            capacity_index.take(free_capacity) if free_capacity else next(new_bin_ids)
        )
        capacity_index.put((free_capacity or capacity) - size, assignments[-1])
    return assignments


class _FreeCapacityIndex:
    """Open bins indexed by free capacity. A segment tree stores the maximum free capacity in each range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def least_from(self, size: int) -> int:
        """Return the smallest free capacity of at least ``size``, or 0 if there is none."""
        if self._largest[1] < size:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        return node - self._leaves

    def take(self, free_capacity: int) -> int:
        bin_id = self._bins[free_capacity].pop()
        self._refresh(free_capacity)
        return bin_id

    def put(self, free_capacity: int, bin_id: int) -> None:
        self._bins.setdefault(free_capacity, []).append(bin_id)
        self._refresh(free_capacity)

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._largest[node] = free_capacity if self._bins[free_capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class _Encoder:
    """Encodes texts as token ids, running BPE once per distinct chunk in a batch."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        merge_ids = [token_id for _, _, token_id in vocabulary.merges]
        if merge_ids != sorted(merge_ids):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        self._border_id = max(vocabulary.ids.values()) + 1
        self._end_id = end_id
        self._type = vocabulary.id_type
        self._source = vocabulary.source
        self._fast = tiktoken.Encoding(
            "chunks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ids,
            special_tokens={_CHUNK_SEPARATOR: self._border_id},
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an end token after each text, and each text's token count."""
        chunks = Chunks(texts)
        runs = groupby(chunks.distinct, lambda chunk: len(chunk) > _LONG_CHUNK_BYTES)
        chunk_tokens = np.concatenate(
            [
                np.empty(0, np.uint32),
                *(self._bordered_ids(run, is_long) for is_long, run in runs),
            ]
        )
        chunk_ends = np.flatnonzero(chunk_tokens == self._border_id)
        chunk_sizes = np.diff(chunk_ends, prepend=-1) - 1
        token_ids = chunk_tokens.astype(self._type)[
            concat_ranges(
                (chunk_ends - chunk_sizes)[chunks.order], chunk_sizes[chunks.order]
            )
        ]
        token_counts = chunks.totals(chunk_sizes)
        return (
            np.insert(token_ids, np.cumsum(token_counts), self._end_id),
            token_counts + 1,
        )

    def _bordered_ids(self, chunks: Iterable[bytes], is_long: bool) -> np.ndarray:
        """Encode the chunks, appending the separator id after each one."""
        if is_long:
            encodings = (
                self._steady.encode(
                    chunk.decode(errors="replace"), add_special_tokens=False
                )
                for chunk in chunks
            )
            return np.array(
                [
                    token_id
                    for encoding in encodings
                    for token_id in (*encoding.ids, self._border_id)
                ],
                np.uint32,
            )
        joined = _CHUNK_SEPARATOR.encode().join([*chunks, b""]).decode(errors="replace")
        return self._fast.encode_to_numpy(joined, allowed_special="all")

    @cached_property
    def _steady(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


def _pack_partition(
    vocabulary: Vocabulary,
    length: int,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = _iter_shards(
        _Encoder(vocabulary, end_id),
        split_batches_by_size(batches, "text", shard_tokens),
        shard_tokens,
    )
    for shard_id, (doc_ids, token_ids, token_counts) in enumerate(
        shards, TaskContext.get().partitionId() << 32
    ):
        segments = _assign_segments(doc_ids, token_counts, length)
        sequence_ids = segments["sequence"].to_numpy()
        sequences_per_batch = max(1, _TOKENS_PER_OUTPUT_BATCH // length)
        for first_id in range(0, sequence_ids[-1] + 1, sequences_per_batch):
            start, stop = np.searchsorted(
                sequence_ids, [first_id, first_id + sequences_per_batch]
            )
            yield _build_sequences(
                shard_id, segments[start:stop], token_ids, length, end_id
            )


def _iter_shards(
    encoder: _Encoder, batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Group consecutive documents into shards and yield each shard's document ids, token ids and token counts."""
    buffer = []
    for batch in batches:
        buffer.append(
            (
                np.array(batch["doc_id"].to_pylist(), object),
                *encoder.encode(batch["text"].to_pylist()),
            )
        )
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= shard_tokens:
            yield list(map(np.concatenate, zip(*buffer, strict=True)))
            buffer = []
    if buffer:
        yield list(map(np.concatenate, zip(*buffer, strict=True)))


def _assign_segments(
    doc_ids: np.ndarray, token_counts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Split documents into segments, assign them to sequences longest first, and return them sorted by sequence."""
    segment_counts = -(-token_counts // length)
    doc_idx = np.repeat(np.arange(len(token_counts)), segment_counts)
    offsets = length * concat_ranges(np.zeros_like(segment_counts), segment_counts)
    segments = pa.record_batch(
        {
            "doc_id": pa.array(doc_ids[doc_idx], pa.int64()),
            "offset": offsets,
            "start": (np.cumsum(token_counts) - token_counts)[doc_idx] + offsets,
            "size": np.minimum(token_counts[doc_idx] - offsets, length),
        }
    ).sort_by([("size", "descending")])
    assigned = segments.append_column(
        "sequence",
        pa.array(pack_best_fit(segments["size"].to_pylist(), length), pa.int32()),
    )
    return assigned.sort_by("sequence")


def _build_sequences(
    shard_id: int,
    segments: pa.RecordBatch,
    token_ids: np.ndarray,
    length: int,
    end_id: int,
) -> pa.RecordBatch:
    sequence_ids, first_segment_idx = np.unique(
        segments["sequence"].to_numpy(), return_index=True
    )
    list_offsets = np.append(first_segment_idx, len(segments)).astype(np.int32)
    sizes = segments["size"].to_numpy()
    n_tokens = np.add.reduceat(sizes, first_segment_idx)
    token_mask = np.arange(length) < n_tokens[:, None]
    input_ids = np.full(token_mask.shape, end_id, token_ids.dtype)
    input_ids[token_mask] = token_ids[
        concat_ranges(segments["start"].to_numpy(), sizes)
    ]
    position_ids = (np.arange(length) - n_tokens[:, None]).astype(token_ids.dtype)
    position_ids[token_mask] = concat_ranges(np.zeros_like(sizes), sizes)

    segment_ends = np.cumsum(sizes) - np.repeat(
        np.cumsum(n_tokens) - n_tokens, np.diff(list_offsets)
    )
    row_idx = np.arange(len(list_offsets), dtype=np.int32)
    return pa.record_batch(
        {
            "shard": np.full(len(sequence_ids), shard_id),
            "sequence": sequence_ids,
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": to_blobs(input_ids.ravel(), row_idx * length),
            "position_ids": to_blobs(position_ids.ravel(), row_idx * length),
            "cu_seqlens": pa.ListArray.from_arrays(
                list_offsets + row_idx,
                np.insert(segment_ends, first_segment_idx, 0).astype(np.int32),
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, segments["doc_id"]),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, segments["offset"]),
        }
    )

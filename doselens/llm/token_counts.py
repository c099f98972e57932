"""Count BPE tokens without materialising them: a word's token count is its byte length minus its merge count."""

import re
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from doselens.llm.batches import map_texts
from doselens.llm.vocabulary import SPLIT_PATTERN, Chunks, Vocabulary

_MAX_CACHED_CHUNKS = 700_000
_MAX_CACHED_CHUNK_BYTES = 48
_TOMBSTONE = -1


def count_tokens(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, matching the ``tokenizers`` library.

    No special tokens are added, but one that appears in the text counts as a single token. Null text
    is treated as empty. Rows are counted independently, regardless of ID. Other columns are ignored.
    """
    return map_texts(
        documents_df,
        "text",
        ["doc_id"],
        TokenCounter(vocabulary),
        "n_bytes bigint, n_tokens bigint",
    )


class TokenCounter:
    """Counts tokens in batches of texts, keeping a bounded cache of chunk counts across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = [vocabulary.ids[bytes([byte])] for byte in range(256)]
        self._merges = vocabulary.merges
        self._ranks = {
            left << 32 | right: rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        # Use the library's pre-tokeniser, since regex engines disagree on which newer Unicode characters are letters.
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: list[bytes]) -> dict:
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        chunks = Chunks(texts)
        get_cached = self._known.get
        counts = np.array(
            [
                get_cached(chunk) or self._count_chunk(chunk)
                for chunk in chunks.distinct
            ],
            np.int64,
        )
        return {"n_bytes": list(map(len, texts)), "n_tokens": chunks.totals(counts)}

    def _count_chunk(self, chunk: bytes) -> int:
        if chunk.removeprefix(b" ").isalpha():
            return self._count_piece(chunk)
        segments = self._special.split(chunk.decode(errors="replace"))
        count = len(segments) - 1
        for segment in segments:
            for text, _ in self._splitter.pre_tokenize_str(segment):
                count += self._known.get(piece := text.encode()) or self._count_piece(
                    piece
                )
        return self._remembered(chunk, count)

    def _count_piece(self, piece: bytes) -> int:
        return self._remembered(piece, len(piece) - self._count_merges(piece))

    def _remembered(self, chunk: bytes, count: int) -> int:
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            self._known[chunk] = count
        return count

    def _count_merges(self, piece: bytes) -> int:
        """Count BPE merges by repeatedly merging the lowest-ranked pair, leftmost first, until none remains.

        Symbols are stored in a doubly linked list and candidate pairs in a heap of (rank, position).
        Stale heap entries, whose symbols have changed since they were pushed, are skipped.
        """
        get_rank, merges = self._ranks.get, self._merges
        symbols = [*map(self._byte_ids.__getitem__, piece), _TOMBSTONE]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        heap = [
            (rank, pos)
            for pos in range(len(piece) - 1)
            if (rank := get_rank(symbols[pos] << 32 | symbols[pos + 1])) is not None
        ]
        heapify(heap)
        count = 0
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            if symbols[pos] != left or symbols[right_pos := next_pos[pos]] != right:
                continue
            count += 1
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := get_rank(symbols[prev_pos[pos]] << 32 | merged)) is not None:
                heappush(heap, (rank, prev_pos[pos]))
            if (rank := get_rank(merged << 32 | symbols[successor])) is not None:
                heappush(heap, (rank, pos))
        return count

"""Represent the words of a batch of UTF-8 texts as arrays, so that kernels can process them with vectorised operations."""

import string
from collections.abc import Sequence

import numpy as np

from doselens.functions.arrays import concat_ranges, splitmix64

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and replaces the separators with spaces."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


# Two tokenisation modes: whitespace-delimited words, and runs of letters, digits and non-ASCII characters.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())
)


class Words:
    """The words of a batch of texts, in order.

    Attributes:
        starts: The byte offset of each word in the concatenated texts.
        lengths: The length of each word in bytes.
        origins: The byte offset of each text in the concatenated texts.
        bounds: Word offsets; text ``i`` covers words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._bytes = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = self._bytes != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each byte range into a 64-bit integer."""
        sliding_windows = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = splitmix64(
            self.packed(self.starts, self.lengths)
        ) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = splitmix64(
            self.packed(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(tail_hashes + offsets.astype(np.uint64)),
            np.cumsum(n_tail_chunks) - n_tail_chunks,
        )
        return splitmix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word shingle. Shorter non-empty texts yield one shingle."""
        word_counts = np.diff(self.bounds)
        padded_starts = self.bounds[:-1] + (width - 1) * np.arange(len(word_counts))
        padded_hashes = np.zeros(
            len(self.starts) + (width - 1) * (len(word_counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, word_counts)] = self.hashes()
        rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        return (
            np.repeat(np.arange(len(word_counts), dtype=np.int32), shingle_counts),
            rolling_hashes[concat_ranges(padded_starts, shingle_counts)],
        )

"""Extract word features for sequence tagging, and derive training tags from annotated spans or document labels."""

import re
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pandas as pd

from doselens.functions.arrays import splitmix64
from doselens.llm.words import ALPHANUMERIC_TABLE, Words

# Features are the whole word and its proper prefixes of these byte lengths, which cover inflections and compounds.
_PREFIX_LENGTHS = range(4, 11)

# UTF-8 encodings of Latin-1 and general punctuation, such as curly quotes and dashes.
_MULTIBYTE_PUNCTUATION = (
    (re.compile(rb"\xc2[\xa0-\xbf]"), b"  "),
    (re.compile(rb"\xe2\x80[\x80-\xbf]"), b"   "),
)

# Assumed ratio of a toxic word's frequency in flagged texts to its frequency in other texts.
_LIFT = 50
_COPY_SHINGLE_WORDS = 3

Span = tuple[int, int]


class TaggableWords:
    """The words of a batch of texts, with their features for tagging.

    Attributes:
        kinds: The vocabulary index of each word.
        features: 64-bit feature keys, indexed by (vocabulary index, slot); 0 means no feature.
        owners: The index of the text containing each word.
        joined: Whether each word follows another word in the same text.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self._words = words = Words(
            list(map(_normalise_non_ascii, texts)), ALPHANUMERIC_TABLE
        )
        self.kinds, unique_hashes = pd.factorize(words.hashes())
        example_indices = np.empty(len(unique_hashes), np.int64)
        example_indices[self.kinds] = np.arange(len(self.kinds))
        starts = words.starts[example_indices]
        lengths = words.lengths[example_indices]
        self.features = np.zeros(
            (len(unique_hashes), 1 + len(_PREFIX_LENGTHS)), np.uint64
        )
        self.features[:, 0] = unique_hashes
        for slot, prefix_length in enumerate(_PREFIX_LENGTHS, 1):
            longer_words = np.flatnonzero(lengths > prefix_length)
            head, tail = (
                words.packed(starts[longer_words] + offset, prefix_length)
                for offset in (0, max(prefix_length - 8, 0))
            )
            self.features[longer_words, slot] = (
                splitmix64(head + np.uint64(prefix_length << 56)) + tail
            )
        self.owners = words.owners()
        self.joined = np.diff(self.owners, prepend=-1) == 0

    def tags_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Tag the words that overlap their text's spans, given as half-open code point ranges."""
        tags = np.zeros(len(self.kinds), bool)
        words = self._words
        ends = words.starts + words.lengths
        for text, text_offset, text_spans in zip(
            self.texts, words.origins, spans, strict=False
        ):
            for span in text_spans:
                start, end = (
                    text_offset + len(text.decode(errors="replace")[:pos].encode())
                    for pos in span
                )
                tags[
                    np.searchsorted(ends, start, "right") : np.searchsorted(
                        words.starts, end
                    )
                ] = True
        return tags

    def spans_of(self, tags: np.ndarray) -> list[list[Span]]:
        """Return each text's runs of consecutive tagged words as half-open code point ranges."""
        words = self._words
        continues_span = tags & np.roll(tags, 1) & self.joined
        first_words = np.flatnonzero(tags & ~continues_span)
        last_words = np.flatnonzero(tags & ~np.roll(continues_span, -1))
        text_indices = self.owners[first_words]
        byte_spans = np.column_stack(
            [
                words.starts[first_words],
                words.starts[last_words] + words.lengths[last_words],
            ]
        )
        spans = [[] for _ in self.texts]
        for text_index in np.unique(text_indices):
            char_offsets = np.flatnonzero(
                np.frombuffer(self.texts[text_index], np.uint8) & 0xC0 != 0x80
            )
            relative_spans = (
                byte_spans[
                    slice(*np.searchsorted(text_indices, [text_index, text_index + 1]))
                ]
                - words.origins[text_index]
            )
            spans[text_index] = list(
                map(tuple, np.searchsorted(char_offsets, relative_spans).tolist())
            )
        return spans


def without_copies(texts: Sequence[bytes]) -> list[bytes]:
    """Drop texts whose shingles mostly occur in earlier texts, so near-duplicates don't count as independent evidence."""
    text_indices, shingles = Words(texts, ALPHANUMERIC_TABLE).shingles(
        _COPY_SHINGLE_WORDS
    )
    _, first_indices, shingle_ids = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    duplicate_counts = np.bincount(
        text_indices,
        text_indices[first_indices][shingle_ids] < text_indices,
        len(texts),
    )
    return list(
        compress(
            texts,
            2 * duplicate_counts <= np.bincount(text_indices, minlength=len(texts)),
        )
    )


def infer_word_labels(words: TaggableWords, is_flagged: np.ndarray) -> np.ndarray:
    """Tag the words in flagged texts that have a feature significantly overrepresented in those texts.

    Each distinct word counts once per text. To correct for multiple comparisons, a feature's
    likelihood ratio must exceed the number of features that are at least as frequent.
    """
    word_ids, text_indices = np.divmod(
        pd.unique(words.kinds * len(is_flagged) + words.owners), max(len(is_flagged), 1)
    )
    if is_flagged[text_indices].all() or not is_flagged[text_indices].any():
        return np.zeros(len(words.kinds), bool)
    log_normaliser = np.log(1 + (_LIFT - 1) * is_flagged[text_indices].mean())
    is_toxic_word = np.zeros(len(words.features), bool)
    for keys in words.features.T:
        feature_ids = pd.factorize(keys)[0]
        occurrences = feature_ids[word_ids]
        counts = np.bincount(occurrences)
        flagged_counts = np.bincount(occurrences, is_flagged[text_indices])
        example_text = np.zeros(len(counts), int)
        example_text[occurrences] = text_indices
        in_multiple_texts = (
            np.bincount(occurrences, text_indices != example_text[occurrences]) > 0
        )
        n_comparisons = len(counts) - np.searchsorted(np.sort(counts), counts)
        is_significant = flagged_counts * np.log(
            _LIFT
        ) - counts * log_normaliser > np.log(n_comparisons)
        is_toxic_word |= (is_significant & in_multiple_texts)[feature_ids] & (keys != 0)
    return is_toxic_word[words.kinds] & is_flagged[words.owners]


def _normalise_non_ascii(text: bytes) -> bytes:
    """Lowercase non-ASCII text and replace multibyte punctuation with spaces, preserving byte offsets."""
    if text.isascii():
        return text
    for pattern, spaces in _MULTIBYTE_PUNCTUATION:
        text = pattern.sub(spaces, text)
    lowercased = text.decode(errors="replace").lower().encode()
    return lowercased if len(lowercased) == len(text) else text

"""A byte-level BPE vocabulary, and the cuts at which texts can be tokenised piece by piece."""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from doselens.functions.arrays import to_blobs

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Every non-ASCII white space character has one of these as its last byte but one.
_IS_SPACE_END_CANDIDATE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """A tokenizer file's content.

    Attributes:
        ids: The ids of the ordinary tokens.
        merges: By rank, the ids of the left part, the right part and their merger.
        special: The ids of the special tokens.
        source: The file's own text.
    """

    ids: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    source: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file, by default ``DEFAULT_FILE`` in the folder that TOKENIZER_DIR names.

        Only the session's own machine needs the file.
        """
        source = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        ).read_text("utf-8")
        spec = json.loads(source)
        model = spec["model"]
        splitter = spec.get("pre_tokenizer") or {}
        special = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        plain = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not spec.get("normalizer")
        )
        if (
            not plain
            or splitter.get("add_prefix_space")
            or any(text.split() != [text] for text in special)
        ):
            raise ValueError(
                "only plain byte-level BPE is supported: no normaliser, prefix space or spaced tokens"
            )
        byte_of = _build_byte_decoder()
        spelled = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                bytes(map(byte_of.get, token)): number
                for token, number in spelled.items()
                if token not in special
            },
            [
                (spelled[left], spelled[right], spelled[left + right])
                for left, right in pairs
            ],
            special,
            source,
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian unsigned type that holds every id."""
        return np.dtype(
            "<u2"
            if max([*self.ids.values(), *self.special.values()]) < 1 << 16
            else "<u4"
        )


class Chunks:
    """Some texts, cut wherever white space follows other characters. No token crosses such a cut.

    Attributes:
        distinct: The different chunks, each of which is tokenised once.
        order: For every chunk of the texts, its place in ``distinct``.
        bounds: Text ``i`` has the chunks from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        joined = np.frombuffer(b"".join(texts), np.uint8)
        origins = np.cumsum([0, *map(len, texts)])
        spaces = (
            np.flatnonzero((joined[1:] == ord(" ")) | (joined[1:] == ord("\n"))) + 1
        )
        before = joined[spaces - 1]
        is_cut = np.zeros(len(joined) + 1, bool)
        is_cut[spaces] = (before > ord(" ")) & ~(
            (before >= 0x80) & _IS_SPACE_END_CANDIDATE[joined[spaces - 2]]
        )
        is_cut[origins] = True
        cuts = np.flatnonzero(is_cut)
        encoded = to_blobs(joined, cuts).dictionary_encode()
        self.distinct: list[bytes] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.order = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(cuts, origins)

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Per text, the sum of an amount that is given for each distinct chunk."""
        return np.diff(
            np.append(0, np.cumsum(amounts[self.order], dtype=np.int64))[self.bounds]
        )


def _build_byte_decoder() -> dict[str, int]:
    """Visible bytes are spelled as themselves, and the others by the letters from 256 on."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + place): byte for place, byte in enumerate(hidden)
    }

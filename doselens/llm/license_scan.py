"""Detect licence statements: logistic regression on word n-grams predicts a family, and template matching confirms it."""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from doselens.functions.arrays import find_run_starts, splitmix64
from doselens.llm.batches import map_texts
from doselens.llm.fitting import cross_entropy, log_softmax, minimise, sample_texts
from doselens.llm.license_texts import (
    CLAUSES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    NOTICE_TEMPLATES,
    OTHER_LICENSE_NAMES,
    VERSIONS,
)
from doselens.llm.words import ALPHANUMERIC_TABLE, Words

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *LICENSE_NAMES)
SAMPLE_DOCUMENTS = 150
SAMPLE_BYTES = 1 << 20

_RESULT_SCHEMA = (
    "family string, probability double, findings array<struct<"
    "paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"
)
_EXAMPLES_PER_FAMILY = 150
_MIN_SIMILARITY = 0.8
_MIN_FRAGMENT_WORDS = 8
_WORD_PATTERN = re.compile(r"[^\W_]+")

Example = tuple[str, str]


@dataclass(frozen=True)
class LicenseClassifier:
    """Logistic regression over a vocabulary of unigram and bigram hashes, with per-family ``weights`` and ``bias``."""

    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def for_corpus(
        cls,
        documents: DataFrame,
        max_documents: int = SAMPLE_DOCUMENTS,
        max_bytes: int = SAMPLE_BYTES,
        seed: int = 0,
    ) -> "LicenseClassifier":
        """Train on the licence templates, using prose from a bounded sample of documents as negative examples.

        A third of the prose and of the other licence names is held out, so the unknown class is
        calibrated on unseen data.
        """
        texts = (
            text.decode(errors="replace")
            for text in sample_texts(documents, "text", max_documents, max_bytes)
        )
        templates, rng = _Templates(), random.Random(seed)
        prose = [
            line
            for text in texts
            for line in text.split("\n")
            if line.strip() and not templates.match_any(line)
        ]
        rng.shuffle(prose)
        train, held_out = (
            _examples(
                _select_split(prose, is_holdout),
                _select_split(OTHER_LICENSE_NAMES, is_holdout),
                rng,
            )
            for is_holdout in (False, True)
        )
        return cls.fit(train).calibrated(held_out)

    @classmethod
    def fit(cls, examples: Sequence[Example], l2: float = 0.1) -> "LicenseClassifier":
        """Train on (paragraph, family) pairs. The vocabulary is limited to n-grams from templates and notices."""
        phrases = [
            *HARD_NEGATIVES,
            *(clause for clauses in CLAUSES.values() for clause in clauses),
        ]
        phrases += [
            notice.format(name)
            for names in LICENSE_NAMES.values()
            for name in names
            for notice in NOTICE_TEMPLATES
        ]
        words = Words([phrase.encode() for phrase in phrases], ALPHANUMERIC_TABLE)
        ngrams = np.unique(
            _hash_ngrams(words.owners(), np.arange(len(words.starts)), words.hashes())[
                1
            ]
        )
        paragraph_ids, feature_ids = _build_sparse_features(
            ngrams, [text.encode() for text, _ in examples]
        )
        labels = _classes(examples)

        def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, logit_grad = cross_entropy(
                _segment_sum(paragraph_ids, params[feature_ids], len(labels))
                + params[-1],
                labels,
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(feature_ids, class_grad[paragraph_ids], len(ngrams))
                    for class_grad in logit_grad.T
                ]
            )
            return loss, np.vstack([weight_grad, logit_grad.sum(axis=0)])

        params = minimise(loss_fn, np.zeros((len(ngrams) + 1, len(FAMILIES))), l2)
        return cls(ngrams, params[:-1], params[-1])

    def calibrated(self, held_out: Sequence[Example]) -> "LicenseClassifier":
        """Return a copy calibrated on held-out examples with temperature scaling and an offset for the unknown class."""
        logits = self.scores([text.encode() for text, _ in held_out])
        labels = _classes(held_out)
        is_unknown = np.array(FAMILIES) == UNKNOWN

        def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, logit_grad = cross_entropy(
                params[0] * logits + params[1] * is_unknown, labels
            )
            return loss, np.array(
                [np.vdot(logit_grad, logits), logit_grad[:, is_unknown].sum()]
            )

        scale, offset = minimise(loss_fn, np.array([1.0, 0.0]), l2=1.0)
        return replace(
            self,
            weights=scale * self.weights,
            bias=scale * self.bias + offset * is_unknown,
        )

    def scores(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        """Return logits indexed by paragraph and family."""
        paragraph_ids, feature_ids = _build_sparse_features(self.grams, paragraphs)
        return (
            _segment_sum(paragraph_ids, self.weights[feature_ids], len(paragraphs))
            + self.bias
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, most probable confirmed ``family``, its ``probability`` and all ``findings``.

        Each line is treated as a paragraph. A finding is a paragraph (zero-indexed) classified as a known
        family, with its similarity to that family's templates and whether this confirms the prediction. With
        no confirmed finding, as for a null or empty text, the family is 'unknown' and the probability is null.
        Ties go to the earlier paragraph. Each row is scanned independently, and other columns are ignored.
        """
        templates = _Templates()
        return map_texts(
            documents,
            "text",
            ["doc_id"],
            lambda texts: self._scan(texts, templates),
            _RESULT_SCHEMA,
        )

    def _scan(self, texts: list[bytes], templates: "_Templates") -> dict:
        paragraphs = b"\n".join(texts).split(b"\n")
        row_offsets = np.cumsum([0, *(text.count(b"\n") + 1 for text in texts)])
        non_empty_indices = np.flatnonzero(list(map(len, paragraphs)))
        probs = np.exp(
            log_softmax(self.scores([paragraphs[i] for i in non_empty_indices]))
        )
        is_candidate = probs.argmax(axis=1) != FAMILIES.index(UNKNOWN)
        findings = [[] for _ in texts]
        for i, class_probs in zip(
            non_empty_indices[is_candidate], probs[is_candidate], strict=True
        ):
            row, family = (
                np.searchsorted(row_offsets, i, "right") - 1,
                FAMILIES[class_probs.argmax()],
            )
            similarity = templates.similarity(
                paragraphs[i].decode(errors="replace"), family
            )
            findings[row].append(
                (
                    i - row_offsets[row],
                    family,
                    class_probs.max(),
                    similarity,
                    similarity >= _MIN_SIMILARITY,
                )
            )
        confirmed = (
            [
                (family, prob)
                for _, family, prob, _, is_confirmed in row_findings
                if is_confirmed
            ]
            for row_findings in findings
        )
        best = [
            max(row_findings, key=lambda finding: finding[1], default=(UNKNOWN, None))
            for row_findings in confirmed
        ]
        return {
            "family": [name for name, _ in best],
            "probability": [p for _, p in best],
            "findings": findings,
        }


class _Templates:
    """Match paragraphs against each family's names and clauses, stored as sets of unigrams and bigrams."""

    def __init__(self):
        self._sets = {
            family: list(map(self._set, names + CLAUSES.get(family, ())))
            for family, names in LICENSE_NAMES.items()
        }

    def similarity(self, paragraph: str, family: str) -> float:
        """Return the highest n-gram containment of a template in the paragraph, or the reverse if the paragraph is long enough."""
        return self._containment(self._set(paragraph), family)

    def match_any(self, paragraph: str) -> bool:
        ngrams = self._set(paragraph)
        return any(
            self._containment(ngrams, family) >= _MIN_SIMILARITY
            for family in LICENSE_NAMES
        )

    def _containment(self, ngrams: set, family: str) -> float:
        size = max(len(ngrams), 2 * _MIN_FRAGMENT_WORDS - 1)
        return max(
            len(ngrams & template) / min(len(template), size)
            for template in self._sets[family]
        )

    @staticmethod
    def _set(text: str) -> set:
        words = _WORD_PATTERN.findall(text.lower())
        return {*words, *pairwise(words)}


def _examples(
    prose: Sequence[str], other_names: Sequence[str], rng: random.Random
) -> list[Example]:
    """Generate notices and clause fragments for every family, some prefixed with prose, plus negative examples."""

    def generate_statement(names: Sequence[str], clauses: Sequence[str]) -> str:
        text = rng.choice(NOTICE_TEMPLATES).format(
            rng.choice(names) + rng.choice(VERSIONS)
        )
        if clauses and rng.random() < 0.4:
            words = rng.choice(clauses).split()
            start = rng.randint(0, max(len(words) - _MIN_FRAGMENT_WORDS, 0))
            text = " ".join(words[start : start + rng.randint(_MIN_FRAGMENT_WORDS, 40)])
        return f"{rng.choice(prose)} {text}" if prose and rng.random() < 0.3 else text

    family_specs = [
        (family, names, CLAUSES.get(family, ()))
        for family, names in LICENSE_NAMES.items()
    ]
    family_specs += [(UNKNOWN, other_names, HARD_NEGATIVES)] * 3
    statements = [
        (generate_statement(*texts), family)
        for family, *texts in family_specs
        for _ in range(_EXAMPLES_PER_FAMILY)
    ]
    return statements + [(line, UNKNOWN) for line in prose]


def _select_split(items: Sequence[str], held_out: bool) -> list[str]:
    return [item for i, item in enumerate(items) if (i % 3 == 0) == held_out]


def _classes(examples: Sequence[Example]) -> np.ndarray:
    return np.array([FAMILIES.index(family) for _, family in examples])


def _hash_ngrams(
    paragraph_ids: np.ndarray, positions: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph ids and hashes of the given unigrams and of the bigrams formed by adjacent ones."""
    bigram_starts = np.flatnonzero(
        (np.diff(positions) == 1) & (np.diff(paragraph_ids) == 0)
    )
    return np.append(paragraph_ids, paragraph_ids[bigram_starts]), np.append(
        hashes, splitmix64(hashes[bigram_starts]) + hashes[bigram_starts + 1]
    )


def _build_sparse_features(
    ngrams: np.ndarray, paragraphs: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the binary paragraph-by-n-gram feature matrix as sparse (COO) coordinates, sorted by paragraph."""
    words = Words(paragraphs, ALPHANUMERIC_TABLE)
    vocabulary = pd.Index(ngrams)
    hashes = words.hashes()
    positions = np.flatnonzero(vocabulary.get_indexer(hashes) >= 0)
    paragraph_ids, ngram_hashes = _hash_ngrams(
        words.owners()[positions], positions, hashes[positions]
    )
    feature_ids = vocabulary.get_indexer(ngram_hashes)
    flat_indices = np.sort(
        (paragraph_ids * len(ngrams) + feature_ids)[feature_ids >= 0]
    )
    return np.divmod(flat_indices[find_run_starts(flat_indices)], len(ngrams))


def _segment_sum(
    segment_ids: np.ndarray, values: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum the rows of ``values`` by segment. ``segment_ids`` must be sorted in ascending order."""
    sums = np.zeros((n_segments, values.shape[1]))
    starts = find_run_starts(segment_ids)
    sums[segment_ids[starts]] = np.add.reduceat(values, starts)
    return sums

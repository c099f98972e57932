"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.llm.batches import map_texts
from doselens.llm.chain_crf import ChainCrf, forward_backward
from doselens.llm.fitting import minimise, sample_texts
from doselens.llm.word_tags import (
    Span,
    TaggableWords,
    infer_word_labels,
    without_copies,
)
from doselens.operators.frames import stage, union_all

SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 6 << 20

_RESULT_SCHEMA = "score double, spans array<struct<start: int, end: int>>"
_CONTEXT_WORDS = 8
_TEXTS_PER_BATCH = 200
_L2_PENALTY = 0.05

# Words with a lower marginal are treated as non-toxic, so they cannot inflate the score of a long or repetitive text.
_TAG_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: known feature ``keys``, a CRF ``tagger`` and logistic regression weights for scoring."""

    keys: np.ndarray
    tagger: ChainCrf
    evidence_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        max_documents: int = SAMPLE_DOCUMENTS,
        max_bytes: int = SAMPLE_BYTES,
    ) -> "ToxicityModel":
        """Train on (doc_id, toxic) labels, sampling whole documents up to ``max_documents`` and ``max_bytes`` per class.

        Word tags are inferred from the document labels. Null labels and empty texts are skipped, and an
        ID with both labels is treated as toxic. If either class is missing, the model flags nothing as toxic.
        """
        valid_labels_df = (
            labels_df.where("toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        matched_labels_df = stage(
            valid_labels_df.join(documents_df.select("doc_id"), "doc_id", "left_semi")
        )
        class_dfs = (
            matched_labels_df.where(f"toxic = {label}").orderBy(F.xxhash64("doc_id"))
            for label in (0, 1)
        )
        sampled_labels_df = union_all(df.limit(max_documents) for df in class_dfs)
        sample_df = stage(
            documents_df.select("doc_id", "text").join(
                F.broadcast(sampled_labels_df), "doc_id"
            )
        )
        texts_by_class = (
            sample_texts(
                sample_df.where(f"toxic = {label}"), "text", max_documents, max_bytes
            )
            for label in (0, 1)
        )
        clean_texts, toxic_texts = map(without_copies, texts_by_class)
        words = TaggableWords(clean_texts + toxic_texts)
        is_toxic = np.repeat([False, True], [len(clean_texts), len(toxic_texts)])
        return cls._from_tags(words, infer_word_labels(words, is_toxic), is_toxic)

    @classmethod
    def fit_spans(
        cls, examples: Sequence[tuple[str, Sequence[Span]]]
    ) -> "ToxicityModel":
        """Train on texts with manually annotated toxic spans, given as half-open code point ranges."""
        words = TaggableWords([text.encode() for text, _ in examples])
        spans = [spans for _, spans in examples]
        return cls._from_tags(
            words, words.tags_of(spans), np.array(list(map(bool, spans)))
        )

    @classmethod
    def _from_tags(
        cls, words: TaggableWords, tags: np.ndarray, is_toxic: np.ndarray
    ) -> "ToxicityModel":
        """Fit the tagger and the document scorer from word tags.

        Only features of tagged words get weights. Words without those features are indistinguishable,
        so the tagger trains only on the context windows around words with a known feature.
        """
        keys = np.trim_zeros(np.unique(words.features[words.kinds[tags]]))
        model = cls(
            keys,
            ChainCrf(np.zeros(len(keys) + 1), -np.inf, 0.0),
            np.array([-np.inf, 0, 0]),
        )
        if not tags.any():
            return model
        features = model._numbered(words)
        is_known = (features >= 0).any(axis=1)[words.kinds]
        in_context = (
            np.convolve(is_known, np.ones(2 * _CONTEXT_WORDS + 1))[
                _CONTEXT_WORDS:-_CONTEXT_WORDS
            ]
            > 0
        )
        has_previous = (words.joined & np.roll(in_context, 1))[in_context]
        model = replace(
            model,
            tagger=ChainCrf.fit(
                features[words.kinds[in_context]],
                tags[in_context],
                has_previous,
                len(keys),
                _L2_PENALTY,
            ),
        )
        batch_starts = range(0, len(is_toxic), _TEXTS_PER_BATCH)
        batches = (
            TaggableWords(words.texts[start : start + _TEXTS_PER_BATCH])
            for start in batch_starts
        )
        doc_features = np.vstack(
            [
                _build_document_features(batch, model._marginals(batch))
                for batch in batches
            ]
        )

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = doc_features @ weights
            return (np.logaddexp(0, logits) - is_toxic * logits).sum(), (
                _sigmoid(logits) - is_toxic
            ) @ doc_features

        return replace(
            model,
            evidence_weights=minimise(
                loss, np.zeros(doc_features.shape[1]), _L2_PENALTY
            ),
        )

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and toxic ``spans`` as (start, end) code point ranges per row.

        The full text is the only model input. Null or empty text scores the same as text with no tagged
        words. Rows are scored independently, regardless of ID. Other columns are ignored.
        """
        return map_texts(documents_df, "text", ["doc_id"], self._judge, _RESULT_SCHEMA)

    def drop_toxic(self, documents_df: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns. Does not trigger a shuffle."""
        rows_df = documents_df.select(F.struct("*").alias("row"))
        scored_df = map_texts(rows_df, "row.text", ["row"], self._judge, _RESULT_SCHEMA)
        return scored_df.where(F.col("score") < threshold).select("row.*")

    def _judge(self, texts: list[bytes]) -> dict:
        words = TaggableWords(texts)
        marginals = self._marginals(words)
        scores = _sigmoid(
            _build_document_features(words, marginals) @ self.evidence_weights
        )
        return {"score": scores, "spans": words.spans_of(marginals >= _TAG_THRESHOLD)}

    def _marginals(self, words: TaggableWords) -> np.ndarray:
        scores = self.tagger.scores(self._numbered(words))[words.kinds]
        return forward_backward(scores, self.tagger.coupling, words.joined)[0]

    def _numbered(self, words: TaggableWords) -> np.ndarray:
        return (
            pd.Index(self.keys)
            .get_indexer(words.features.ravel())
            .reshape(words.features.shape)
        )


def _build_document_features(words: TaggableWords, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, log1p of the tagged words' marginal sum, and sqrt of that sum per word."""
    expected_counts = np.bincount(
        words.owners, marginals * (marginals >= _TAG_THRESHOLD), len(words.texts)
    )
    toxic_ratio = expected_counts / np.maximum(
        np.bincount(words.owners, minlength=len(words.texts)), 1
    )
    return np.column_stack(
        [np.ones(len(words.texts)), np.log1p(expected_counts), np.sqrt(toxic_ratio)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

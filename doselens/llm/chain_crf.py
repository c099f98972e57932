"""A binary linear-chain conditional random field (CRF), vectorised over all words of many texts.

With two tags, and every text padded with untagged words, the four transition weights reduce to a
bias and one coupling between adjacent tagged words. Each message is then a single odds ratio, and each
step of the forward or backward pass is a linear fractional transformation. These compose, so a pass
runs as a prefix scan in a logarithmic number of array operations, however long the texts are.
"""

from dataclasses import dataclass

import numpy as np

from doselens.llm.fitting import minimise

_MAX_SCORE = 40.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters. ``weights`` has one entry per feature, plus a trailing 0 for feature index -1 (no feature)."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        has_previous: np.ndarray,
        n_features: int,
        l2: float,
    ) -> "ChainCrf":
        """Fit the model by maximising the conditional likelihood of the tags.

        ``features`` holds feature indices by word and slot. ``has_previous`` marks the words that belong
        to the same text as the preceding word.
        """
        word_idx, slot_idx = np.nonzero(features >= 0)
        feature_ids = features[word_idx, slot_idx]
        n_tagged_pairs = (tags & np.roll(tags, 1) & has_previous).sum()

        def from_params(params: np.ndarray) -> ChainCrf:
            return cls(np.append(params[:-2], 0), params[-2], params[-1])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = from_params(params).scores(features)
            marginals, pair_marginals, log_partition = forward_backward(
                scores, params[-1], has_previous
            )
            residuals = marginals - tags
            gradient = [
                *np.bincount(feature_ids, residuals[word_idx], n_features),
                residuals.sum(),
                pair_marginals.sum() - n_tagged_pairs,
            ]
            return log_partition - scores[tags].sum() - _clip_scores(
                params[-1]
            ) * n_tagged_pairs, np.array(gradient)

        return from_params(minimise(loss_and_gradient, np.zeros(n_features + 2), l2))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each word's unary score: its log-odds of being tagged, ignoring its neighbours."""
        return _clip_scores(self.weights[features].sum(axis=1) + self.bias)


def forward_backward(
    scores: np.ndarray, coupling: float, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return P(word is tagged), P(word and its predecessor are both tagged) and the log partition function."""
    odds = np.exp(scores)
    transition = np.where(has_previous, np.exp(_clip_scores(coupling)), 1.0)
    forward = _compute_messages(odds, transition)
    backward = _compute_messages(odds[::-1], np.roll(transition, -1)[::-1])[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    previous_odds = np.roll(forward, 1) * transition
    return (
        marginals,
        has_previous * marginals * previous_odds / (1 + previous_odds),
        np.log1p(forward).sum(),
    )


def _compute_messages(odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Compute the messages m[t] = odds[t] * (transition[t] * m[t - 1] + 1) / (m[t - 1] + 1)."""
    ones = np.broadcast_to(1.0, odds.shape)
    return _scan_recurrence(odds * transition, odds, ones)


def _scan_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate m[t] = (a[t] * m[t - 1] + b[t]) / (c[t] * m[t - 1] + 1) from an initial 0, composing steps pairwise."""
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _scan_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def _clip_scores(scores: np.ndarray | float) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)

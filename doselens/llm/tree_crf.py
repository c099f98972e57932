"""Tree-structured conditional random field with exact inference by sum-product message passing.

Each node is labelled as an article wrapper, article content or clutter. Its features determine the
pairwise potential between its state and its parent's. Message passing is vectorised by tree depth.
"""

from collections.abc import Sequence

import numpy as np

from doselens.llm.fitting import minimise

WRAPPER, CONTENT, CLUTTER = range(3)

# Indexed by (parent state, child state): content cannot contain a wrapper, and clutter can only contain clutter.
_TRANSITION_MASK = np.where(np.tri(3, k=-1, dtype=bool), -np.inf, 0)


def sum_product(
    potentials: np.ndarray, parent: np.ndarray, levels: Sequence[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return the joint marginals, indexed by (node, parent state, node state), and the log partition function.

    ``potentials`` are log-potentials with the same layout. Roots are children of a virtual wrapper node at index -1.
    """
    incoming = np.zeros((len(parent) + 1, 3))
    conditionals = np.empty_like(potentials)
    for level in reversed(levels):
        scores = potentials[level] + incoming[level, None, :]
        max_score = np.maximum(
            np.maximum(scores[..., 0], scores[..., 1]), scores[..., 2]
        )
        weights = np.exp(scores - max_score[..., None])
        total = weights[..., 0] + weights[..., 1] + weights[..., 2]
        conditionals[level] = weights / total[..., None]
        for state, messages in enumerate((max_score + np.log(total)).T):
            np.add.at(incoming[:, state], parent[level], messages)

    marginals = np.zeros_like(incoming)
    marginals[-1, WRAPPER] = 1
    for level in levels:
        marginals[level] = np.einsum(
            "np,nps->ns", marginals[parent[level]], conditionals[level]
        )
    return marginals[parent, :, None] * conditionals, incoming[-1, WRAPPER]


def build_potentials(scores: np.ndarray, is_leaf: np.ndarray) -> np.ndarray:
    """Return log-potentials with invalid state transitions masked out. A leaf cannot be a wrapper."""
    potentials = scores + _TRANSITION_MASK
    potentials[is_leaf, :, WRAPPER] = -np.inf
    return potentials


def fit_weights(
    features: np.ndarray,
    n_features: int,
    states: np.ndarray,
    is_leaf: np.ndarray,
    parent: np.ndarray,
    levels: Sequence[np.ndarray],
    l2: float = 0.3,
) -> np.ndarray:
    """Fit weights, indexed by (feature, parent state, node state), by L2-regularised maximum likelihood."""
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
    design_matrix = np.zeros((len(patterns), n_features))
    np.put_along_axis(design_matrix, patterns, 1, axis=1)
    observed = (np.arange(len(states)), np.append(states, WRAPPER)[parent], states)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = build_potentials(
            (design_matrix @ weights)[pattern_ids].reshape(-1, 3, 3), is_leaf
        )
        residuals, log_partition = sum_product(potentials, parent, levels)
        residuals[observed] -= 1
        pattern_residuals = np.column_stack(
            [np.bincount(pattern_ids, column) for column in residuals.reshape(-1, 9).T]
        )
        return (
            log_partition - potentials[observed].sum(),
            design_matrix.T @ pattern_residuals,
        )

    return minimise(loss, np.zeros((n_features, 9)), l2).reshape(-1, 3, 3)

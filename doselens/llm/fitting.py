"""Shared training utilities for the small models: bounded text sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.llm.batches import to_utf8_bytes

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


def sample_texts(
    df: DataFrame, column: str, max_rows: int, max_bytes: int
) -> list[bytes]:
    """Sample distinct, untruncated texts in hash order up to the row or byte limit, regardless of row order."""
    texts = df.select(to_utf8_bytes(column).alias("text")).filter(
        f"length(text) BETWEEN 1 AND {max_bytes}"
    )
    hashed = texts.withColumn("draw", F.xxhash64("text"))
    candidates = (
        hashed.select("draw", F.length("text").alias("size"))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    sampled_hashes = [
        row.draw
        for row, total in zip(candidates, cumulative_bytes, strict=True)
        if total <= max_bytes
    ]
    if not sampled_hashes:
        return []
    return sorted(
        bytes(row.text)
        for row in hashed.filter(F.col("draw") <= sampled_hashes[-1])
        .distinct()
        .collect()
    )


def minimise(
    loss_fn: LossFunction, initial_params: np.ndarray, l2: float, max_steps: int = 100
) -> np.ndarray:
    """Minimise a convex loss with L2 regularisation using L-BFGS. ``loss_fn`` returns the loss and its gradient."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(params)
        return loss + l2 / 2 * np.vdot(params, params), gradient + l2 * params

    params, (loss, gradient), history = (
        initial_params,
        objective(initial_params),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    for _ in range(max_steps):
        step = -_compute_lbfgs_direction(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        if np.vdot(step, trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        converged = loss - trial[0] <= _TOLERANCE * abs(loss)
        params, (loss, gradient) = params + step, trial
        if converged:
            break
    return params


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient with respect to the (example, class) logits."""
    log_probs = log_softmax(logits)
    target_indices = (np.arange(len(labels)), labels)
    gradient = np.exp(log_probs)
    gradient[target_indices] -= 1
    return -log_probs[target_indices].sum(), gradient


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= np.vdot(*history[-1]) / np.vdot(history[-1][1], history[-1][1])
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction

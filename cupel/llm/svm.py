"""Linear support vector machine (SVM) training on a bounded sample."""

import numpy as np

_MAX_NEWTON_STEPS = 20
_MAX_CG_STEPS = 25
_TOLERANCE = 1e-4


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights that minimize ``|w|**2 / 2 + cost * sum(max(0, 1 - labels * (features @ w))**2)``.

    Labels are -1 or +1. Only margin violations contribute to a Newton step, so later steps are cheap (Keerthi and
    DeCoste, "A modified finite Newton method for fast solution of large scale linear SVMs", 2005).
    """
    weights, scores = np.zeros(features.shape[1], features.dtype), np.zeros(
        len(labels), features.dtype
    )

    def compute_loss(trial_weights: np.ndarray, trial_scores: np.ndarray) -> float:
        return (
            trial_weights @ trial_weights / 2
            + cost * np.square(np.maximum(1 - labels * trial_scores, 0)).sum()
        )

    for _ in range(_MAX_NEWTON_STEPS):
        violates_margin = labels * scores < 1
        support_vectors = (
            features if violates_margin.all() else features[violates_margin]
        )
        step = _solve_newton_step(
            support_vectors,
            -weights
            - 2 * cost * ((scores - labels)[violates_margin] @ support_vectors),
            cost,
        )
        score_delta, previous_loss = features @ step, compute_loss(weights, scores)
        loss, step_size = min(
            (compute_loss(weights + step / 2**n, scores + score_delta / 2**n), 1 / 2**n)
            for n in range(10)
        )
        weights, scores = weights + step_size * step, scores + step_size * score_delta
        if previous_loss - loss <= _TOLERANCE * previous_loss:
            break
    return weights


def _solve_newton_step(
    support_vectors: np.ndarray, neg_gradient: np.ndarray, cost: float
) -> np.ndarray:
    """Solve ``Hessian @ step = neg_gradient`` with the conjugate gradient method."""
    step = np.zeros_like(neg_gradient)
    residual = neg_gradient
    direction = neg_gradient
    for _ in range(_MAX_CG_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= _TOLERANCE * (neg_gradient @ neg_gradient):
            break
        hessian_product = direction + 2 * cost * (
            (support_vectors @ direction) @ support_vectors
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step

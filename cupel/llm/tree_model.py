"""A tree-structured conditional random field (CRF) with exact sum-product inference and gradient-based training."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_EDGE_KINDS = 3


class Trees(NamedTuple):
    """A batch of trees: each node's parent, edge kind and features, and the non-root nodes grouped by depth."""

    parents: np.ndarray
    levels: list[np.ndarray]
    edge_kinds: np.ndarray
    features: np.ndarray


class Potentials(NamedTuple):
    """Log-potentials: ``nodes`` is indexed by (feature, state), and ``edges`` by (kind, parent state, child state)."""

    nodes: np.ndarray
    edges: np.ndarray


def compute_marginals(
    trees: Trees, potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and the edge marginals over (parent state, child state).

    The upward pass sends each parent a message scoring the child's subtree for each parent state. The downward
    pass multiplies the child's conditional distribution by the parent's marginal, which covers the whole tree.
    """
    subtree_scores = trees.features @ potentials.nodes
    edge_marginals = np.zeros((len(subtree_scores), *potentials.edges.shape[1:]))
    for level in reversed(trees.levels):
        edge_marginals[level], messages = _normalized(
            potentials.edges[trees.edge_kinds[level]] + subtree_scores[level, None, :]
        )
        np.add.at(subtree_scores, trees.parents[level], messages)
    node_marginals, _ = _normalized(subtree_scores)
    for level in trees.levels:
        edge_marginals[level] *= node_marginals[trees.parents[level], :, None]
        node_marginals[level] = edge_marginals[level].sum(axis=1)
    return node_marginals, edge_marginals


def fit_potentials(
    batches: Sequence[tuple[Trees, np.ndarray]],
    num_states: int,
    steps: int = 500,
    l2_penalty: float = 1e-5,
) -> Potentials:
    """Fit the potentials by maximizing the likelihood of the labels with Adam, cycling through the batches."""
    num_features = batches[0][0].features.shape[1]
    potentials = Potentials(
        np.zeros((num_features, num_states)),
        np.zeros((NUM_EDGE_KINDS, num_states, num_states)),
    )
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in potentials
    ]
    for step in range(steps):
        gradients = compute_log_likelihood_gradient(
            *batches[step % len(batches)], potentials
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            potentials, gradients, moments, strict=True
        ):
            gradient -= l2_penalty * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights += (
                0.15
                * (1 - step / steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return potentials


def compute_log_likelihood_gradient(
    trees: Trees, labels: np.ndarray, potentials: Potentials
) -> Potentials:
    """Return the log-likelihood gradient averaged over nodes: observed minus expected feature and state-pair counts."""
    node_marginals, edge_marginals = compute_marginals(trees, potentials)
    nodes = np.arange(len(labels))
    node_marginals[nodes, labels] -= 1
    edge_marginals[nodes, labels[trees.parents], labels] -= trees.parents != nodes
    residuals_by_kind = np.tensordot(
        np.eye(NUM_EDGE_KINDS)[trees.edge_kinds].T, edge_marginals, 1
    )
    return Potentials(
        -trees.features.T @ node_marginals / len(labels),
        -residuals_by_kind / len(labels),
    )


def _normalized(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``scores`` over the last axis."""
    max_scores = scores.max(axis=-1, keepdims=True)
    weights = np.exp(scores - max_scores)
    totals = weights.sum(axis=-1, keepdims=True)
    return weights / totals, (max_scores + np.log(totals))[..., 0]

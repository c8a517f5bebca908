"""Exact inference and training for binary conditional random fields (CRFs) on chains and trees.

Sum-product passes a message from each node up to its parent, then propagates marginals back down.
On a chain, where each node's parent is its predecessor, these are the backward and forward passes.
Computation is vectorised over all nodes at the same depth, across all chains or trees.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leadledger.llm.arrays import concat_ranges, run_offsets


class Forest:
    """A batch of trees, stored as each node's parent (-1 for a root) and parent edge kind."""

    def __init__(
        self, parents: np.ndarray, depths: np.ndarray, edge_kinds: np.ndarray
    ) -> None:
        self.parents = parents
        self.edge_kinds = edge_kinds
        order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(order, run_offsets(depths[order])[1:-1])
        self.children = order[len(self.roots) :]

    @classmethod
    def of_chains(cls, lengths: np.ndarray) -> Forest:
        """Build a forest of consecutive linear chains with the given lengths."""
        depths = concat_ranges(0, lengths)
        parents = np.where(depths > 0, np.arange(len(depths)) - 1, -1)
        return cls(parents, depths, np.zeros_like(depths))


class Beliefs(NamedTuple):
    """Per-node P(label = 1) and P(label = 1 | parent label), and the log partition function."""

    marginals: np.ndarray
    given_parent: np.ndarray
    log_partition: float


def sum_product(forest: Forest, scores: np.ndarray, pairwise: np.ndarray) -> Beliefs:
    """Run sum-product belief propagation with an upward and a downward pass.

    Args:
        scores: Unary log potential of label 1 for each node. Label 0 is fixed at zero.
        pairwise: Log potentials indexed by edge kind, parent label and child label.
    """
    upward = scores.astype(float)
    edge_potentials = pairwise[forest.edge_kinds]
    log_partition = 0.0
    for nodes in reversed(forest.levels):
        messages = np.logaddexp(
            edge_potentials[nodes, :, 0],
            edge_potentials[nodes, :, 1] + upward[nodes, None],
        )
        np.add.at(upward, forest.parents[nodes], messages[:, 1] - messages[:, 0])
        log_partition += messages[:, 0].sum()
    log_partition += np.logaddexp(0, upward[forest.roots]).sum()

    conditionals = _sigmoid(
        edge_potentials[:, :, 1] - edge_potentials[:, :, 0] + upward[:, None]
    )
    marginals = _sigmoid(upward)
    for nodes in forest.levels:
        parent_probs = marginals[forest.parents[nodes]]
        marginals[nodes] = (1 - parent_probs) * conditionals[
            nodes, 0
        ] + parent_probs * conditionals[nodes, 1]
    return Beliefs(marginals, conditionals, log_partition)


@dataclass(frozen=True)
class RandomField:
    """CRF parameters: node feature weights and the pairwise log potentials for ``sum_product``."""

    weights: np.ndarray
    pairwise: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each node."""
        scores = np.einsum("ij,j->i", features, self.weights)
        return sum_product(forest, scores, self.pairwise).marginals

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        edge_kinds: int,
        ridge: float,
    ) -> RandomField:
        """Maximise the L2-regularised conditional likelihood. With no labels, weights are zero."""
        n_features = features.shape[1]
        labels = labels.astype(int)
        children = forest.children
        parents = forest.parents[children]
        kinds = forest.edge_kinds[children]
        kind_one_hot = np.eye(edge_kinds)[kinds].T
        pair_counts = kind_one_hot @ np.eye(4)[2 * labels[parents] + labels[children]]
        observed = np.append(labels @ features, pair_counts)

        def build_model(params: np.ndarray) -> RandomField:
            return cls(
                params[:n_features], params[n_features:].reshape(edge_kinds, 2, 2)
            )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            scores = features @ model.weights
            marginals, conditionals, log_partition = sum_product(
                forest, scores, model.pairwise
            )
            parent_probs = np.column_stack([1 - marginals[parents], marginals[parents]])
            pair_probs = np.stack(
                [
                    parent_probs * (1 - conditionals[children]),
                    parent_probs * conditionals[children],
                ],
                axis=2,
            )
            expected = np.append(
                marginals @ features, kind_one_hot @ pair_probs.reshape(-1, 4)
            )
            loss = log_partition - params @ observed + ridge * params @ params / 2
            return loss, expected - observed + ridge * params

        return build_model(_minimize(loss_and_gradient, np.zeros(len(observed))))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search.

    ``objective`` must return both the loss and its gradient.
    """
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction + 1e-9:
            direction /= 2
        x = x + direction
        if loss - trial[0] <= 1e-5 * max(loss, 1):
            break
        history.append((direction, trial[1] - gradient))
        loss, gradient = trial
    return x

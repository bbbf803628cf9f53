"""Logistic regression and boosted trees, fitted on a bounded feature matrix computed by Spark."""

from dataclasses import dataclass

import numpy as np

BINS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    pull: float,
    shares: np.ndarray | float = 1.0,
):
    """Fit a logistic regression with L2 regularization toward ``prior`` and return its weights.

    ``pull`` is the regularization strength and ``shares`` holds the sample weights.
    """

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        penalty = pull / 2 * np.sum((weights - prior) ** 2)
        return np.sum(shares * (np.logaddexp(0, margins) - labels * margins)) + penalty

    weights, weighted_features = np.array(prior, np.float64), features.T * shares
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = weighted_features @ (probs - labels) + pull * (weights - prior)
        hessian = (weighted_features * probs * (1 - probs)) @ features + pull * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 4**exponent for exponent in range(6)), key=loss)
        if np.abs(step).max() < 1e-7:
            break
    return weights


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees for binary classification (Friedman, Annals of Statistics 2001).

    Each tree is complete and stored in heap order: node n has children 2n and 2n + 1, and a row
    goes right if its feature ``columns[tree, n]`` exceeds the threshold ``cuts[tree, n]``.
    """

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees=40,
        depth=5,
        learning_rate=0.5,
    ):
        # Bin on quantiles of each feature's distinct values so that a split can isolate a rare one.
        quantiles = np.arange(BINS) / (BINS - 1)
        edges = np.array(
            [np.quantile(np.unique(x), quantiles, method="lower") for x in features.T]
        )
        bins = np.column_stack(
            [np.searchsorted(e, x) for e, x in zip(edges, features.T)]
        )
        edges[:, -1] = np.inf
        shape = (num_trees, 1 << depth)
        model = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        rows = np.arange(len(labels))
        margins = np.zeros(len(labels))
        for columns, thresholds, leaves in zip(model.columns, model.cuts, model.leaves):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.int64)
            for width in 1 << np.arange(depth):
                column, split_bin = _best_splits(
                    bins, nodes, width, residuals, hessians
                )
                columns[width : 2 * width], thresholds[width : 2 * width] = (
                    column,
                    edges[column, split_bin],
                )
                nodes = 2 * nodes + (bins[rows, column[nodes]] > split_bin[nodes])
            leaf_sums = [
                np.bincount(nodes, stat, len(leaves)) for stat in (residuals, hessians)
            ]
            leaves[:] = learning_rate * leaf_sums[0] / (leaf_sums[1] + 1)
            margins += leaves[nodes]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        rows = np.arange(len(features))
        margins = np.zeros(len(features))
        for columns, thresholds, leaves in zip(self.columns, self.cuts, self.leaves):
            nodes = np.ones(len(features), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (features[rows, columns[nodes]] > thresholds[nodes])
            margins += leaves[nodes - len(leaves)]
        return margins


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature and the left child's last bin."""
    num_features = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * BINS + bins
    ).ravel()
    left_resid, left_hess = (
        np.bincount(
            flat_indices, stat.repeat(num_features), num_nodes * num_features * BINS
        )
        .reshape(num_nodes, num_features, BINS)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    gain = left_resid**2 / (left_hess + 1) + right_resid**2 / (right_hess + 1)
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), BINS)

"""Gradient-boosted trees for binary classification, with monotonic constraints.

Splits are chosen from gradient histograms, following Chen and Guestrin, "XGBoost: a scalable tree
boosting system" (2016). A split on a constrained feature must order its child weights in the
constraint's direction, and the midpoint of those weights bounds both subtrees. This makes each
tree, and therefore the ensemble, monotonic in that feature for all inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_N_QUANTILE_EDGES = 64
_N_UNIFORM_EDGES = 64
_N_BINS = _N_QUANTILE_EDGES + _N_UNIFORM_EDGES + 1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 0.1


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. Both children of a leaf point to the leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    """Left (value <= threshold) and right (value > threshold) child indices for each node."""
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row, traversing all trees in one batch, level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.children[nodes, (values > self.threshold[nodes]).astype(int)]
        return self.bias + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.margins(features))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a boosted ensemble by minimising log loss.

    Each feature's constraint is 1 (non-decreasing), -1 (non-increasing) or 0 (unconstrained).
    With no training rows, the model predicts a probability of 0.5 for every input.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(monotone_constraints), params)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(params.trees if len(labels) else 0):
        probs = _sigmoid(margins)
        roots.append(builder.add_tree(probs - labels, probs * (1 - probs), margins))
    feature, threshold, left, right, value = (
        np.array(builder.nodes, float).reshape(-1, 5).T
    )
    children = np.column_stack([left, right]).astype(int)
    return Forest(
        feature.astype(int),
        threshold,
        children,
        value,
        np.array(roots, int),
        params.depth,
        bias,
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges for dense ranges with uniform edges for gaps near outliers."""
    if not len(values):
        return values
    quantiles = np.quantile(values, np.linspace(0, 1, _N_QUANTILE_EDGES))
    return np.union1d(
        quantiles, np.linspace(values.min(), values.max(), _N_UNIFORM_EDGES)
    )


class _TreeBuilder:
    """Builds trees in a shared node list: (feature, threshold, left child, right child, value)."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        params: BoostingParams,
    ):
        self.nodes = []
        self._directions = monotone_constraints
        self._settings = params
        self._edges = [_compute_bin_edges(column) for column in features.T]
        self._bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self._edges, features.T)]
        )

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, margins: np.ndarray
    ) -> int:
        """Fit one tree, add its predictions to ``margins`` in place and return its root index."""

        def build_node(
            rows: np.ndarray, depth: int, min_weight: float, max_weight: float
        ) -> int:
            g, h = gradients[rows], hessians[rows]
            split = (
                self._best_split(rows, g, h, min_weight, max_weight) if depth else None
            )
            if split is None:
                weight = self._weights(g.sum(), h.sum(), min_weight, max_weight)
                margins[rows] += (value := self._settings.learning_rate * weight)
                self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), value))
            else:
                feature, edge, mid = split
                full = (min_weight, max_weight)
                lower = (min_weight, mid)
                upper = (mid, max_weight)
                bounds = {0: (full, full), 1: (lower, upper), -1: (upper, lower)}
                left_bounds, right_bounds = bounds[self._directions[feature]]
                left_mask = self._bins[feature, rows] <= edge
                left = build_node(rows[left_mask], depth - 1, *left_bounds)
                right = build_node(rows[~left_mask], depth - 1, *right_bounds)
                self.nodes.append(
                    (feature, self._edges[feature][edge], left, right, 0.0)
                )
            return len(self.nodes) - 1

        return build_node(
            np.arange(len(gradients)), self._settings.depth, -np.inf, np.inf
        )

    def _weights(self, g, h, min_weight: float, max_weight: float):
        return np.clip(-g / (h + self._settings.l2), min_weight, max_weight)

    def _best_split(
        self,
        rows: np.ndarray,
        g: np.ndarray,
        h: np.ndarray,
        min_weight: float,
        max_weight: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin edge and mean child weight of the highest-gain split, if any."""

        def compute_weight_and_loss(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weight = self._weights(sums[0], sums[1], min_weight, max_weight)
            return (
                weight,
                sums[0] * weight + (sums[1] + self._settings.l2) * weight**2 / 2,
            )

        binned = self._bins[:, rows]
        histograms = [
            [np.bincount(bins, w, _N_BINS) for bins in binned] for w in (g, h, None)
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        right = total - left
        (left_weight, left_loss), (right_weight, right_loss) = map(
            compute_weight_and_loss, (left, right)
        )
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions[:, None] * (right_weight - left_weight) >= 0
        gains = np.where(
            is_valid,
            compute_weight_and_loss(total)[1] - left_loss - right_loss,
            -np.inf,
        )
        if gains.max() < self._settings.min_gain:
            return None
        feature = int(gains.max(axis=1).argmax())
        tied_edges = np.flatnonzero(gains[feature] == gains.max())
        edge = int(tied_edges[len(tied_edges) // 2])
        return (
            feature,
            edge,
            (left_weight[feature, edge] + right_weight[feature, edge]) / 2,
        )

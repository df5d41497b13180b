"""A linear-chain conditional random field (CRF) with binary labels.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (2001). The score of a label
sequence is the sum of the feature weights at positions labelled 1, plus a transition weight for
each adjacent label pair that depends on the edge kind. Sequences are concatenated and processed as
a batch, so the loops run once per time step of the longest sequence.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from shelfhouse.llm.arrays import run_ids_from_lengths

L2_PENALTY = 0.3

_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated variable-length sequences."""

    features: Sequence[Sequence[str]]
    """Feature names at each position."""
    edges: np.ndarray
    """Edge kind between each position and the previous one. Ignored at the start of a sequence."""
    lengths: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return position indices grouped by time step, starting from the second step."""
        starts = np.cumsum(self.lengths) - self.lengths
        offsets = (
            np.arange(len(self.edges)) - starts[run_ids_from_lengths(self.lengths)]
        )
        return np.split(
            np.argsort(offsets, kind="stable"), np.cumsum(np.bincount(offsets))
        )[1:-1]

    def ends(self) -> np.ndarray:
        """Return the last position of each non-empty sequence."""
        return np.cumsum(self.lengths)[self.lengths > 0] - 1


@dataclass(frozen=True)
class Crf:
    """CRF feature weights, and transition weights indexed by (edge kind, previous label, label)."""

    weights: dict[str, float]
    transitions: np.ndarray

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Unknown features are ignored."""
        scores = np.zeros((len(batch.edges), 2))
        scores[:, 1] = [
            sum(map(self.weights.get, names, repeat(0.0))) for names in batch.features
        ]
        backpointers = np.zeros(scores.shape, int)
        steps = batch.steps()
        for pos in steps:
            path_scores = scores[pos - 1, :, None] + self.transitions[batch.edges[pos]]
            backpointers[pos] = path_scores.argmax(axis=1)
            scores[pos] += path_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for pos in reversed(steps):
            labels[pos - 1] = backpointers[pos, labels[pos]]
        return labels


def fit_crf(
    batch: SequenceBatch, labels: np.ndarray, n_edge_kinds: int, l2: float = L2_PENALTY
) -> Crf:
    """Fit a CRF by maximising log likelihood minus ``l2 / 2`` times the sum of squared weights."""
    names = sorted({name for active in batch.features for name in active})
    feature_index = {name: index for index, name in enumerate(names)}
    rows = run_ids_from_lengths(
        np.array([len(active) for active in batch.features], int)
    )
    columns = np.array(
        [feature_index[n] for active in batch.features for n in sorted(active)], int
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[: len(names)]
        transitions = parameters[len(names) :].reshape(-1, 2, 2)
        scores = np.bincount(rows, weights[columns], len(labels))
        loss, score_grad, transition_grad = negative_log_likelihood(
            batch, labels, scores, transitions
        )
        gradient = np.append(
            np.bincount(columns, score_grad[rows], len(names)), transition_grad
        )
        return loss + l2 / 2 * parameters @ parameters, gradient + l2 * parameters

    fitted = _minimise_lbfgs(loss_and_gradient, np.zeros(len(names) + 4 * n_edge_kinds))
    return Crf(
        dict(zip(names, fitted.tolist())), fitted[len(names) :].reshape(-1, 2, 2)
    )


def negative_log_likelihood(
    batch: SequenceBatch,
    labels: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to ``scores`` and ``transitions``."""
    steps = batch.steps()
    emissions = np.column_stack([np.zeros(len(scores)), scores])
    potentials = transitions[batch.edges] + emissions[:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for pos in steps:
        path_scores = forward[pos - 1, :, None] + potentials[pos]
        forward[pos] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for pos in reversed(steps):
        path_scores = potentials[pos] + backward[pos, None, :]
        backward[pos - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    marginal_scores = forward + backward
    log_z = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])

    pos = np.concatenate([np.zeros(0, int), *steps])
    observed = batch.edges[pos], labels[pos - 1], labels[pos]
    pair_log_probs = (
        forward[pos - 1, :, None]
        + potentials[pos]
        + backward[pos, None, :]
        - log_z[pos, None, None]
    )
    transition_grad = np.zeros_like(transitions)
    np.add.at(transition_grad, batch.edges[pos], np.exp(pair_log_probs))
    np.subtract.at(transition_grad, observed, 1)
    loss = log_z[batch.ends()].sum() - scores @ labels - transitions[observed].sum()
    return loss, np.exp(marginal_scores[:, 1] - log_z) - labels, transition_grad


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS until the objective value converges."""
    (value, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if value - trial[0] <= _TOLERANCE * max(value, 1):
            return point + step
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result

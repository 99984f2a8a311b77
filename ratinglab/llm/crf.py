"""A binary linear-chain conditional random field (Lafferty et al., ICML 2001).

The score of a label sequence is the sum of the feature weights at each position labelled 1, plus a
transition weight for each pair of adjacent labels that depends on the type of edge between them.
Every chain starts from an implicit label 0.
"""

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ratinglab.llm.hashing import Ragged, places

MAX_STEPS = 100

_MAX_SEGMENT_LENGTH = 512
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class Chain(NamedTuple):
    """An input sequence: the ``features`` and the incoming edge type at each position."""

    features: list[list[str]]
    edges: list[str]


def transition_features(edge: str) -> list[str]:
    """Return an edge type's feature names for the label transitions 00, 01, 10 and 11."""
    return [
        f"{edge}: {prev_label} to {label}" for prev_label in (0, 1) for label in (0, 1)
    ]


def viterbi(chain: Chain, weights: Mapping[str, float]) -> list[bool]:
    """Return the highest-scoring labels. Unknown features have zero weight; ties resolve to 1."""
    transitions = {
        edge: [weights.get(key, 0.0) for key in transition_features(edge)]
        for edge in {*chain.edges}
    }
    score_0, score_1, backpointers = 0.0, -np.inf, []
    for features, edge in zip(*chain):
        w00, w01, w10, w11 = transitions[edge]
        backpointers.append(
            (score_1 + w10 >= score_0 + w00, score_1 + w11 >= score_0 + w01)
        )
        emission = sum([weights.get(feature, 0.0) for feature in features])
        score_0, score_1 = (
            max(score_0 + w00, score_1 + w10),
            max(score_0 + w01, score_1 + w11) + emission,
        )
    labels = [score_1 >= score_0]
    for best_prev in reversed(backpointers):
        labels.append(best_prev[labels[-1]])
    return labels[-2::-1]


def train(
    chains: Sequence[Chain], labels: Sequence[Sequence[bool]], penalty: float
) -> dict[str, float]:
    """Fit weights by maximum likelihood with the L2 regularisation term ``penalty * |w|^2 / 2``."""
    if not any(labels):
        return {}
    likelihood = _Likelihood(chains, labels)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = likelihood.negative_log(weights)
        return value + penalty * (weights @ weights) / 2, gradient + penalty * weights

    return dict(
        zip(
            likelihood.names,
            _minimise_lbfgs(loss, np.zeros(len(likelihood.names))).tolist(),
        )
    )


class _Likelihood:
    """Labelled chains encoded as arrays for a forward-backward pass vectorised across chains.

    Very long chains are split into segments, each conditioned on the preceding true label.
    """

    def __init__(self, chains: Sequence[Chain], labels: Sequence[Sequence[bool]]):
        self.names: dict[str, int] = {}

        def encode_features(feature_lists: list[list[str]]) -> np.ndarray:
            names = self.names
            return np.array(
                [
                    names.setdefault(key, len(names))
                    for keys in feature_lists
                    for key in keys
                ]
            )

        features = [keys for chain in chains for keys in chain.features]
        self._features = Ragged(
            encode_features(features), np.array([len(keys) for keys in features])
        )
        edges = [transition_features(edge) for chain in chains for edge in chain.edges]
        self._moves = encode_features(edges).reshape(-1, 2, 2)

        flat_labels = np.concatenate(labels).astype(int)
        positions = places(np.array([len(chain_labels) for chain_labels in labels]))
        self._before = np.where(positions == 0, 0, np.roll(flat_labels, 1))
        self._seen = np.eye(4)[2 * self._before + flat_labels].reshape(-1, 2, 2)
        timesteps = positions % _MAX_SEGMENT_LENGTH
        order = np.argsort(timesteps, kind="stable")
        bounds = np.cumsum(np.bincount(timesteps))
        self._firsts = order[: bounds[0]]
        self._later_steps = [order[start:end] for start, end in pairwise(bounds)]

    def negative_log(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient."""
        scores = weights[self._moves]
        emissions = Ragged(weights[self._features.values], self._features.sizes).sums()
        scores[:, :, 1] += emissions[:, None]

        log_alpha = np.where(np.eye(2, dtype=bool)[self._before], 0.0, -np.inf)
        log_beta = np.zeros_like(log_alpha)
        for positions in self._later_steps:
            path_scores = log_alpha[positions - 1, :, None] + scores[positions - 1]
            log_alpha[positions] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for positions in reversed(self._later_steps):
            path_scores = scores[positions] + log_beta[positions, None, :]
            log_beta[positions - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )

        pair_scores = log_alpha[:, :, None] + scores + log_beta[:, None, :]
        log_z = np.logaddexp.reduce(pair_scores.reshape(-1, 4), axis=1)
        residuals = np.exp(pair_scores - log_z[:, None, None]) - self._seen
        feature_residuals = np.repeat(
            residuals[:, :, 1].sum(axis=1), self._features.sizes
        )
        gradient = np.bincount(self._features.values, feature_residuals, len(weights))
        gradient += np.bincount(self._moves.ravel(), residuals.ravel(), len(weights))
        return log_z[self._firsts].sum() - (scores * self._seen).sum(), gradient


def _minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss by L-BFGS (Nocedal, 1980) with backtracking line search."""
    value, gradient = loss(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            step = step / (1 + np.linalg.norm(step))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        while (trial := loss(point + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        improvement, point, (value, gradient) = value - trial[0], point + step, trial
        if improvement <= _TOLERANCE * value:
            break
    return point

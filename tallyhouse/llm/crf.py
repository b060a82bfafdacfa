"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.optimize import minimize


class Chain(NamedTuple):
    """The features and incoming transition type of each position. The first position's transition is ignored."""

    features: list[list[str]]
    steps: list[int]


@dataclass(frozen=True)
class Crf:
    """A binary linear-chain CRF model.

    The score of a label sequence is the sum of the feature ``weights`` at positions labelled true, plus
    ``transitions[step][from][to]`` for each transition.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        n_steps: int,
        penalty: float = 1.0,
    ) -> Self:
        """Fit the model by maximizing the conditional log-likelihood with L2 regularization."""
        likelihood = ChainLikelihood(chains, labels, n_steps)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = likelihood.loss(parameters)
            return (
                loss + penalty * (parameters @ parameters) / 2,
                gradient + penalty * parameters,
            )

        fitted = minimize(
            objective, np.zeros(4 * n_steps + len(likelihood.names)), steps=120
        )
        transitions, weights = np.split(fitted, [4 * n_steps])
        return cls(
            dict(zip(likelihood.names, weights.tolist())),
            transitions.reshape(-1, 2, 2).tolist(),
        )

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to false."""
        emissions = [
            sum(map(self.weights.get, features, repeat(0.0)))
            for features in chain.features
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission, step in zip(emissions[1:], chain.steps[1:]):
            (t00, t01), (t10, t11) = self.transitions[step]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = max(score_0 + t00, score_1 + t10), emission + max(
                score_0 + t01, score_1 + t11
            )
        labels = [score_1 > score_0]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


class ChainLikelihood:
    """CRF likelihood via the forward-backward algorithm, vectorized across all labelled chains at each position."""

    def __init__(
        self, chains: Sequence[Chain], labels: Sequence[Sequence[bool]], n_steps: int
    ):
        features = [sorted(names) for chain in chains for names in chain.features]
        self.names = sorted({name for names in features for name in names})
        feature_index = {name: index for index, name in enumerate(self.names)}
        self._rows = np.repeat(
            np.arange(len(features)),
            np.array([len(names) for names in features], np.int64),
        )
        self._columns = np.array(
            [feature_index[name] for names in features for name in names], np.int64
        )
        self._labels = np.array(
            [label for chain_labels in labels for label in chain_labels], np.int64
        )
        self._steps = np.array(
            [step for chain in chains for step in chain.steps], np.int64
        )
        self._n_steps = n_steps
        lengths = np.array(
            [len(chain_labels) for chain_labels in labels if len(chain_labels)],
            np.int64,
        )
        positions = concat_ranges(0, lengths)
        self._ends = lengths_to_offsets(lengths)[1:] - 1
        self._lengths = lengths
        self._later = np.flatnonzero(positions)
        order = np.argsort(positions, kind="stable")
        self._layers = [
            order[start:end]
            for start, end in pairwise(lengths_to_offsets(np.bincount(positions))[1:])
        ]

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient. ``parameters`` holds transitions followed by weights."""
        transitions, weights = np.split(parameters, [4 * self._n_steps])
        n_positions, dst = len(self._labels), self._later
        emissions = np.column_stack(
            [
                np.zeros(n_positions),
                np.bincount(self._rows, weights[self._columns], n_positions),
            ]
        )
        log_potentials = (
            transitions.reshape(-1, 2, 2)[self._steps] + emissions[:, None, :]
        )
        forward = emissions.copy()
        backward = np.zeros((n_positions, 2))
        for layer in self._layers:
            path_scores = forward[layer - 1, :, None] + log_potentials[layer]
            forward[layer] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for layer in reversed(self._layers):
            path_scores = log_potentials[layer] + backward[layer, None, :]
            backward[layer - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )

        log_partition = np.logaddexp(*forward[self._ends].T)
        backward -= np.repeat(log_partition, self._lengths)[:, None]
        edge_marginals = np.exp(
            forward[dst - 1, :, None] + log_potentials[dst] + backward[dst, None, :]
        ).ravel()
        offsets = 4 * self._steps[dst]
        observed = np.bincount(
            offsets + 2 * self._labels[dst - 1] + self._labels[dst],
            minlength=len(transitions),
        )
        transition_grad = (
            np.bincount(
                (offsets[:, None] + np.arange(4)).ravel(),
                edge_marginals,
                len(transitions),
            )
            - observed
        )
        residuals = np.exp(forward[:, 1] + backward[:, 1]) - self._labels
        weight_grad = np.bincount(self._columns, residuals[self._rows], len(weights))
        loss = (
            log_partition.sum()
            - emissions[:, 1] @ self._labels
            - transitions @ observed
        )
        return loss, np.concatenate([transition_grad, weight_grad])

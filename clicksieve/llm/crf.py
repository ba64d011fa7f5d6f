"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clicksieve.llm.batches import enumerate_members
from clicksieve.llm.training import Adam, softmax

_DECAY, _RATE = 3.0, 0.3

# Limits the step size along low-variance feature directions.
_MIN_VARIANCE = 0.01


class Chains:
    """Concatenated sequences. Each item has a row in ``features`` and its incoming transition type in ``links``."""

    def __init__(self, features: np.ndarray, links: np.ndarray, lengths: list[int]):
        self.features = features.astype(float)
        self.links = links
        _, positions = enumerate_members(np.array(lengths, np.int64))
        self.followers = np.flatnonzero(positions)
        # Item indices grouped by time step, starting from the second item of each sequence.
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]


def _normalise(probs: np.ndarray) -> np.ndarray:
    return probs / probs.sum(axis=tuple(range(1, probs.ndim)), keepdims=True)


@dataclass(frozen=True)
class Crf:
    """CRF weights, indexed as ``emission[feature, label]`` and ``transition[type, previous label, label]``."""

    emission: np.ndarray
    transition: np.ndarray

    def viterbi(self, chains: Chains) -> np.ndarray:
        """Return the most likely labelling of each sequence."""
        scores = chains.features @ self.emission
        backpointers = np.zeros(scores.shape, np.int64)
        for items in chains.steps:
            path_scores = (
                scores[items - 1, :, None] + self.transition[chains.links[items]]
            )
            backpointers[items] = path_scores.argmax(axis=1)
            scores[items] += path_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for items in reversed(chains.steps):
            labels[items - 1] = backpointers[items, labels[items]]
        return labels

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item and pairwise label marginals with the forward-backward algorithm."""
        emission_probs = softmax(chains.features @ self.emission)
        potentials = np.exp(self.transition)[chains.links] * emission_probs[:, None, :]
        forward = emission_probs.copy()
        backward = np.ones_like(emission_probs)
        for items in chains.steps:
            forward[items] = _normalise(
                np.einsum("ni,nij->nj", forward[items - 1], potentials[items])
            )
        for items in reversed(chains.steps):
            backward[items - 1] = _normalise(
                np.einsum("nij,nj->ni", potentials[items], backward[items])
            )
        items = chains.followers
        pair_scores = (
            forward[items - 1, :, None] * potentials[items] * backward[items, None, :]
        )
        return _normalise(forward * backward), _normalise(pair_scores)

    @classmethod
    def fit(
        cls,
        chains: Chains,
        labels: np.ndarray,
        n_labels: int,
        n_links: int,
        steps: int = 100,
    ) -> Crf:
        """Fit the model by maximising the label likelihood with a Gaussian prior on the weights.

        Gradient steps are taken in a whitened feature basis to speed up convergence.
        """
        model = cls(
            np.zeros((chains.features.shape[1], n_labels)),
            np.zeros((n_links, n_labels, n_labels)),
        )
        observed = np.eye(n_labels)[labels]
        observed_pairs = (
            observed[chains.followers - 1, :, None]
            * observed[chains.followers, None, :]
        )
        link_one_hot = np.eye(n_links)[chains.links[chains.followers]].T
        eigenvalues, eigenvectors = np.linalg.eigh(
            chains.features.T @ chains.features / len(labels)
        )
        basis = eigenvectors / np.sqrt(eigenvalues + _MIN_VARIANCE)
        whitened_weights = np.zeros_like(model.emission)
        optimiser = Adam([whitened_weights, model.transition], _RATE, steps)
        for _ in range(steps):
            expected, expected_pairs = model.marginals(chains)
            emission_grad = (
                chains.features.T @ (expected - observed) + _DECAY * model.emission
            )
            transition_grad = np.tensordot(
                link_one_hot, expected_pairs - observed_pairs, 1
            )
            optimiser.step(
                [basis.T @ emission_grad, transition_grad + _DECAY * model.transition]
            )
            model.emission[:] = basis @ whitened_weights
        return model

"""A generative label model for noisy voters, based on data programming (Ratner et al., NeurIPS 2016).

Each voter (labelling function) either fires or abstains. Given a document's latent label, each vote depends on at most
one other: the voters form the tree that maximises mutual information (Chow and Liu, 1968). This keeps correlated
voters from being counted as independent evidence. The model is fitted by expectation maximisation on pairwise
sufficient statistics, which can be summed across partitions and whose size depends only on the number of voters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from cratewise.llm.arrays import sigmoid

_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """``mass[label, i, j, a, b]`` counts the documents of that label where ``i`` voted ``a`` and ``j`` voted ``b``.

    ``parents`` holds each voter's parent in the dependency tree; the root is its own parent.
    """

    mass: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        log_probs = np.zeros((2, len(votes)))
        for voter, parent in enumerate(self.parents):
            pair_mass = self.mass[:, voter, parent]
            log_probs += np.log(pair_mass[:, votes[:, voter], votes[:, parent]])
            if voter != parent:
                log_probs -= np.log(pair_mass.sum(axis=1)[:, votes[:, parent]])
        return sigmoid(log_probs[1] - log_probs[0])

    def accuracies(self) -> np.ndarray:
        """Return each voter's accuracy on the documents where it fires."""
        fired_mass = np.einsum("lii->li", self.mass[..., 1, 1])
        return fired_mass[1] / fired_mass.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, conditional on each label."""
        mass = self.mass
        scaled_covariance = (
            mass[..., 0, 0] * mass[..., 1, 1] - mass[..., 0, 1] * mass[..., 1, 0]
        )
        return scaled_covariance / np.sqrt(
            mass.sum(axis=3).prod(axis=3) * mass.sum(axis=4).prod(axis=3)
        )


def compute_pair_masses(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, model: LabelModel | None
) -> np.ndarray:
    """Compute the contribution to ``mass`` of vote patterns weighted by their ``counts`` (the E-step).

    Known ``labels`` stay fixed. Unknown ones are NaN and are estimated by ``model``, or initially from the votes alone.
    """
    probs = np.where(
        np.isnan(labels),
        model.posterior(votes) if model else 1 - 0.5 ** votes.sum(axis=1),
        labels,
    )
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * votes.shape[1])
        .astype(float)
    )
    mass = np.array(
        [
            one_hot.T * (counts * label_prob) @ one_hot
            for label_prob in (1 - probs, probs)
        ]
    )
    return mass.reshape(2, votes.shape[1], 2, votes.shape[1], 2).swapaxes(2, 3)


def fit_label_model(
    aggregate_masses: Callable[[LabelModel | None], np.ndarray], iterations: int = 30
) -> LabelModel:
    """Fit the model by EM. Given a model, ``aggregate_masses`` sums ``compute_pair_masses`` over all documents."""
    model = None
    for _ in range(iterations):
        mass = aggregate_masses(model) + _PSEUDO_COUNT
        model = LabelModel(
            mass, _maximum_spanning_tree(_conditional_mutual_information(mass))
        )
    return model


def _conditional_mutual_information(mass: np.ndarray) -> np.ndarray:
    """Return the mutual information of each pair of voters given the label, scaled by the number of documents."""
    expected = (
        mass.sum(axis=3, keepdims=True)
        * mass.sum(axis=4, keepdims=True)
        / mass.sum(axis=(3, 4), keepdims=True)
    )
    return (mass * np.log(mass / expected)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, voter = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[voter], in_tree[voter] = parent, True
    return parents

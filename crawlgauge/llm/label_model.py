"""Generative weak supervision model that infers a latent label from labelling function (LF) votes.

The label is drawn first. Each LF then fires with a probability conditioned on the label and on the
vote of one other LF, its parent. The first dependency models the LF's accuracy; the second models
correlation, which prevents redundant LFs from being double-counted. The parents form the tree that
maximises conditional mutual information (Chow and Liu, 1968). The tree and the probabilities are
estimated by expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np

from crawlgauge.llm.network import sigmoid

MAX_ROUNDS = 100
TOLERANCE = 1e-6

# Additive smoothing for the per-label pairwise vote counts, to avoid zero probabilities.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Chow-Liu label model. ``joint[label, i, j, a, b]`` is P(label, vote i = a, vote j = b)."""

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        n_unlabelled: np.ndarray,
        n_neg: np.ndarray,
        n_pos: np.ndarray,
    ) -> "LabelModel":
        """Fit on distinct vote patterns and their unlabelled, negative and positive text counts.

        EM is initialised so that the probability of label 1 grows with the number of LFs that fire.
        """
        posterior = 1 - 0.25 ** votes.sum(axis=1)
        for _ in range(MAX_ROUNDS):
            weights = [
                n_neg + n_unlabelled * (1 - posterior),
                n_pos + n_unlabelled * posterior,
            ]
            joint = _pair_counts(votes, weights) + PSEUDO_COUNT
            joint /= joint.sum(axis=(0, 3, 4), keepdims=True)
            model = cls(joint, _maximum_spanning_tree(_conditional_information(joint)))
            posterior, prev_posterior = model.posterior(votes), posterior
            if np.allclose(posterior, prev_posterior, rtol=0, atol=TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        return sigmoid(self.log_odds(votes))

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of votes."""
        votes = votes.astype(int)
        log_joint = np.log(self.joint[:, 0, 0].sum(axis=2))[:, votes[:, 0]]
        for child, parent in enumerate(self.parents[1:], start=1):
            pair_joint = self.joint[:, child, parent]
            conditional = pair_joint / pair_joint.sum(axis=1, keepdims=True)
            log_joint += np.log(conditional)[:, votes[:, child], votes[:, parent]]
        return log_joint[1] - log_joint[0]

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of label 1 given that it fires."""
        firing_probs = self.joint[:, :, 0, 1].sum(axis=2)
        return firing_probs[1] / firing_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise partial correlations between LFs, controlling for the label."""
        priors = self.joint.sum(axis=(3, 4))
        p_i = self.joint[..., 1, :].sum(axis=3)
        p_j = self.joint[..., 1].sum(axis=3)
        covariances = (self.joint[..., 1, 1] - p_i * p_j / priors).sum(axis=0)
        std_devs = np.sqrt((p_i - p_i**2 / priors).sum(axis=0)[:, 0])
        return covariances / np.outer(std_devs, std_devs)


def _pair_counts(votes: np.ndarray, label_weights: list[np.ndarray]) -> np.ndarray:
    n_rows, n_lfs = votes.shape
    one_hot = np.stack([~votes, votes], axis=2).reshape(n_rows, 2 * n_lfs).astype(float)
    counts = np.array([(one_hot.T * weights) @ one_hot for weights in label_weights])
    return counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)


def _conditional_information(joint: np.ndarray) -> np.ndarray:
    p_i = joint.sum(axis=4, keepdims=True)
    p_j = joint.sum(axis=3, keepdims=True)
    independent_joint = p_i * p_j / joint.sum(axis=(3, 4), keepdims=True)
    return (joint * np.log(joint / independent_joint)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents

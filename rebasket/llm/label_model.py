"""Generative label model for weak supervision, fitted to noisy labelling functions (LFs) without requiring true labels.

Conditioned on the true label, the votes form a forest: each LF depends on the label and on at most one other, strongly
correlated LF (Chow and Liu, 1968). Redundant LFs are therefore counted roughly once. The dependency structure,
accuracies and class prior are all estimated by expectation maximisation (EM). The model only needs the count of each
vote combination, so its input size is bounded by the number of LFs rather than by the corpus size.
"""

from dataclasses import dataclass

import numpy as np

NEGATIVE, ABSTAIN, POSITIVE = range(3)

# Prior vote distribution of an LF given a negative or positive label, weighted as one pseudo-observation per class.
_INITIAL_VOTE_PROBABILITIES = np.array([[0.90, 0.08, 0.02], [0.50, 0.15, 0.35]])

# Minimum normalised conditional mutual information for a dependency between two LFs. Connecting all LFs would let
# the dependencies explain away the agreement needed to infer the label.
_MIN_DEPENDENCE = 0.15


@dataclass(frozen=True)
class LabelModel:
    """Fitted model with conditional probabilities ``tables[lf, label, parent_vote, vote]``. Root LFs have parent -1.

    ``accuracies`` holds each LF's accuracy excluding abstentions, and ``correlations`` holds the pairwise
    mutual information between LFs given the label, normalised to [0, 1].
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a positive label and the log-likelihood ratios by LF, parent vote and vote."""
        return float(np.log(self.prior[1] / self.prior[0])), np.log(
            self.tables[:, 1] / self.tables[:, 0]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of votes."""
        prior, log_ratios = self.log_odds()
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        return (
            1
            + np.tanh(
                (
                    prior
                    + log_ratios[np.arange(len(self.parents)), parent_votes, votes].sum(
                        axis=1
                    )
                )
                / 2
            )
        ) / 2


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        parent, child = np.unravel_index(
            np.where(visited[:, None] & ~visited, weights, -np.inf).argmax(),
            weights.shape,
        )
        parents[child], visited[child] = parent, True
    return parents


def _run_m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model from ``weights[label]``, the expected count of each vote combination under each label."""
    n_lfs = votes.shape[1]
    one_hot = np.eye(3)[votes].reshape(len(votes), 3 * votes.shape[1])
    pair_counts = np.stack(
        [(one_hot.T * weight) @ one_hot for weight in weights]
    ).reshape(2, n_lfs, 3, n_lfs, 3)
    counts = np.einsum("yiaia->yia", pair_counts) + _INITIAL_VOTE_PROBABILITIES[:, None]
    totals = weights.sum(axis=1) + 1
    marginal = counts / totals[:, None, None]

    expected = np.einsum("yia,yjb->yiajb", counts, marginal)
    mutual_info = (pair_counts * np.log((pair_counts + 1e-9) / expected)).sum(
        axis=(0, 2, 4)
    )
    # Smooth the denominator: a near-constant LF has too little entropy for the ratio to be meaningful.
    correlations = mutual_info / np.sqrt(
        np.outer(np.diag(mutual_info) + 20, np.diag(mutual_info) + 20)
    )
    parents = _maximum_spanning_tree(correlations)
    parents[correlations[np.arange(n_lfs), parents] < _MIN_DEPENDENCE] = -1
    tables = np.stack(
        [
            pair_counts[:, parent, :, lf] * (parent >= 0) + marginal[:, lf, None]
            for lf, parent in enumerate(parents)
        ]
    )
    correct = counts[0, :, NEGATIVE] + counts[1, :, POSITIVE]
    wrong = counts[1, :, NEGATIVE] + counts[0, :, POSITIVE]
    return LabelModel(
        prior=totals / totals.sum(),
        parents=parents,
        tables=tables / tables.sum(axis=3, keepdims=True),
        accuracies=correct / (correct + wrong),
        correlations=correlations,
    )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    trust: float = 0,
    max_steps: int = 200,
) -> LabelModel:
    """Fit the model by EM on rows of ``votes`` weighted by ``counts``. Labels are 0, 1, or NaN if unknown.

    Votes alone cannot distinguish an LF's noise from true positives that only that LF detects. For such specialised
    LFs, ``trust`` is the weight of a baseline (above-average positive vote count) blended into the posterior.
    """
    n_positive = (votes == POSITIVE).sum(axis=1)
    baseline_labels = n_positive * counts.sum() > n_positive @ counts
    # Initialise with soft labels, or some votes would have zero count under a label and EM could not recover.
    soft_labels = np.where(
        np.isnan(labels), np.where(baseline_labels, 0.9, 0.02), labels
    )
    for _ in range(max_steps):
        model = _run_m_step(votes, np.stack([1 - soft_labels, soft_labels]) * counts)
        inferred = (1 - trust) * model.posterior(votes) + trust * baseline_labels
        soft_labels, previous = (
            np.where(np.isnan(labels), inferred, labels),
            soft_labels,
        )
        if np.allclose(soft_labels, previous, atol=1e-4):
            break
    return model

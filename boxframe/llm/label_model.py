"""A generative label model for weak supervision that learns the accuracies and correlations of labelling functions.

Given the latent label, each labelling function (LF) depends on at most one other, so the dependencies form a forest
(Chow and Liu, 1968). This avoids double-counting redundant LFs. The forest and all rates are fitted by expectation
maximisation (EM).
"""

from typing import NamedTuple

import numpy as np

UNLABELLED = -1

_PSEUDO_COUNT = 0.5
_STEPS_PER_FOREST = 15
_N_FORESTS = 3


class LabelModel(NamedTuple):
    """Fitted parameters, where ``rates[label, lf, parent_vote]`` is the probability that an LF fires.

    A parent of -1 marks a root, whose parent vote is always 0.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of a boolean vote matrix."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf_idx, parent_votes in enumerate(_parent_votes(votes, self.parents).T):
            rates = self.rates[:, lf_idx, parent_votes.astype(int)]
            likelihoods = np.where(votes[:, lf_idx], rates, 1 - rates)
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return sigmoid(log_odds)

    def firing_rates(self) -> np.ndarray:
        """Return each LF's marginal firing rate per label: false positive rate in row 0 and recall in row 1."""
        marginals = np.zeros((2, len(self.parents)))
        for _ in self.parents:
            parent_rates = np.where(self.parents >= 0, marginals[:, self.parents], 0)
            marginals = (1 - parent_rates) * self.rates[
                ..., 0
            ] + parent_rates * self.rates[..., 1]
        return marginals


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    is_positive_lf: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, given their ``counts`` and ``labels`` (0, 1 or ``UNLABELLED``).

    ``is_positive_lf`` marks the LFs that vote for label 1 and is used only for initialisation. Rows need not be
    labelled. If some are, the total weight of the unlabelled rows is capped at that of the labelled rows.
    """
    is_labelled = labels != UNLABELLED
    weights = counts.astype(float)
    if is_labelled.any() and not is_labelled.all():
        weights[~is_labelled] *= min(
            1, weights[is_labelled].sum() / weights[~is_labelled].sum()
        )
    posteriors = np.where(
        is_labelled, labels, 1 - 0.5 ** votes[:, is_positive_lf].sum(axis=1)
    )
    parents = np.full(votes.shape[1], -1)
    for forest_idx in range(_N_FORESTS):
        if forest_idx:
            parents = _fit_dependency_forest(
                votes, weights * [1 - posteriors, posteriors]
            )
        for _ in range(_STEPS_PER_FOREST):
            model = _maximisation_step(
                votes, weights * [1 - posteriors, posteriors], parents
            )
            posteriors = np.where(is_labelled, labels, model.posterior(votes))
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _maximisation_step(
    votes: np.ndarray, soft_counts: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Run the M-step, where ``soft_counts[label, row]`` is the expected count of a row's examples with that label.

    Rates are smoothed towards the LF's pooled rate over both labels, so an LF that has rarely fired is uninformative.
    """
    parent_votes = _parent_votes(votes, parents)
    n_total = np.stack(
        [soft_counts @ ~parent_votes, soft_counts @ parent_votes], axis=-1
    )
    n_fired = np.stack(
        [soft_counts @ (votes & ~parent_votes), soft_counts @ (votes & parent_votes)],
        axis=-1,
    )
    pooled_rates = (n_fired.sum(axis=0) + _PSEUDO_COUNT) / (
        n_total.sum(axis=0) + 2 * _PSEUDO_COUNT
    )
    prior = (soft_counts[1].sum() + _PSEUDO_COUNT) / (
        soft_counts.sum() + 2 * _PSEUDO_COUNT
    )
    return LabelModel(
        prior,
        parents,
        (n_fired + _PSEUDO_COUNT * pooled_rates) / (n_total + _PSEUDO_COUNT),
    )


def _fit_dependency_forest(votes: np.ndarray, soft_counts: np.ndarray) -> np.ndarray:
    """Find the maximum-likelihood spanning forest, keeping only edges whose gain exceeds their complexity penalty."""
    n_lfs = votes.shape[1]
    outcomes = np.hstack([votes, ~votes]).astype(np.float32)
    gains = np.full((n_lfs, n_lfs), -np.log1p(soft_counts.sum()))
    for label_counts in soft_counts:
        joint_counts = (outcomes.T * label_counts) @ outcomes
        independent_counts = np.outer(
            joint_counts.diagonal(), joint_counts.diagonal()
        ) / max(label_counts.sum(), 1e-9)
        mutual_info = joint_counts * np.log(
            (joint_counts + 1e-9) / (independent_counts + 1e-9)
        )
        gains += mutual_info.reshape(2, n_lfs, 2, n_lfs).sum(axis=(0, 2))

    parents = np.full(n_lfs, -1)
    best_gains = np.zeros(n_lfs)
    unvisited = np.ones(n_lfs, bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents

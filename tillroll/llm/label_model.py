"""Generative label model for weak supervision (data programming; Ratner et al., 2016), fitted to vote pattern counts.

Each labelling function (LF) fires at its own rate given the latent class. LFs that remain correlated within a class are
linked in a dependency forest (Chow and Liu, 1968), where an LF's rate also depends on its parent's vote, so that
correlated votes are not counted as independent evidence. Rates, correlations and the forest are estimated jointly by
expectation-maximisation (EM).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_WEIGHT = 10
MIN_CORRELATION = 0.3

_INITIAL_PRECISION = 0.9
_FOREST_STEPS, _MAX_STEPS = 100, 1000
_TOLERANCE = 1e-7
_NO_PARENT = -1


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    `rates[c, v, p]` is the probability that LF `v` fires in class `c` given its parent's vote `p` (`p` is 0 for an LF
    with no parent). `accuracies[v]` is the fraction of documents on which the LF is correct, `precisions[v]` is that
    fraction among the documents where it fires, and `correlations[v, w]` is the within-class correlation of two LFs.
    `converged` is false if EM reached the iteration limit first.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray
    converged: bool = False

    def posterior(self, vote_mask: Column) -> Column:
        """Return the posterior probability of class 1 given a bitmask of votes."""
        log_odds = F.lit(_logit(self.prior))
        for lf_index, (parent, weights) in enumerate(
            zip(self.parents.tolist(), self._weights())
        ):
            parent_vote = (
                F.lit(0)
                if parent == _NO_PARENT
                else F.bit_get(vote_mask, F.lit(parent))
            )
            log_odds += F.lit(weights.ravel().tolist())[
                2 * parent_vote + F.bit_get(vote_mask, F.lit(lf_index))
            ]
        return 1 / (1 + F.exp(-log_odds))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of a vote matrix."""
        weights = self._weights()[
            np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents), votes
        ]
        return sigmoid(_logit(self.prior) + weights.sum(axis=1))

    def _weights(self) -> np.ndarray:
        """Return the log-likelihood ratios, indexed by LF, parent's vote and the LF's own vote."""
        clean_log_probs, toxic_log_probs = np.log(
            np.stack([1 - self.rates, self.rates], axis=-1)
        )
        return toxic_log_probs - clean_log_probs


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    vote_counts: Sequence[tuple[int, int | None, int]], num_lfs: int
) -> LabelModel:
    """Fit the model to (vote bitmask, label or None, document count) tuples. Labels are optional.

    A labelled document has its class fixed and is weighted by `LABEL_WEIGHT`, which aligns the latent class with the
    labels. With no documents, every vote pattern gets a low probability.
    """
    rows = sorted(
        (vote_mask, -1 if label is None else label, count)
        for vote_mask, label, count in vote_counts
    )
    vote_masks, labels, counts = np.array(rows, np.int64).reshape(-1, 3).T
    votes = vote_masks[:, None] >> np.arange(num_lfs) & 1
    is_labelled = labels >= 0
    weights = counts * np.where(is_labelled, LABEL_WEIGHT, 1.0)
    posteriors = np.where(
        is_labelled, labels, 1 - (1 - _INITIAL_PRECISION) ** votes.sum(axis=1)
    )
    parents = None
    for iteration in range(_MAX_STEPS):
        model = _estimate_parameters(
            votes, np.stack([weights * (1 - posteriors), weights * posteriors]), parents
        )
        prev_posteriors = posteriors
        posteriors = np.where(is_labelled, labels, model.posteriors(votes))
        if weights @ np.abs(posteriors - prev_posteriors) <= _TOLERANCE * weights.sum():
            return model._replace(converged=True)
        # Freeze the forest, since an edge with a correlation right at the threshold could oscillate indefinitely.
        if iteration == _FOREST_STEPS:
            parents = model.parents
    return model


def _estimate_parameters(
    votes: np.ndarray, soft_counts: np.ndarray, parents: np.ndarray | None
) -> LabelModel:
    """Run the M-step, where `soft_counts[c, b]` is the weighted count of class `c` documents with vote pattern `b`.

    Uses the forest in `parents`, or learns the best one if it is None. Each rate is smoothed with one pseudo-document
    at the corpus-wide rate, and the prior with a few clean pseudo-documents.
    """
    class_sizes = soft_counts.sum(axis=1)
    fire_counts = soft_counts @ votes
    base_rates = (fire_counts.sum(axis=0) + 0.5) / (class_sizes.sum() + 1)
    deviations = [
        votes - hits / max(size, 1e-12) for hits, size in zip(fire_counts, class_sizes)
    ]
    scatter = sum(
        (deviation * weights[:, None]).T @ deviation
        for deviation, weights in zip(deviations, soft_counts)
    )
    scale = np.sqrt(np.diag(scatter) + 1)
    correlations = scatter / np.outer(scale, scale)
    if parents is None:
        parents = _maximum_spanning_forest(
            np.where(np.abs(correlations) >= MIN_CORRELATION, np.abs(correlations), 0)
        )
    parent_votes = _get_parent_votes(votes, parents)
    rates = [
        (soft_counts @ (votes * (parent_votes == vote)) + base_rates)
        / (soft_counts @ (parent_votes == vote) + 1)
        for vote in (0, 1)
    ]
    return LabelModel(
        prior=float((class_sizes[1] + 0.5) / (class_sizes.sum() + 5)),
        parents=parents,
        rates=np.stack(rates, axis=-1),
        accuracies=(fire_counts[1] + class_sizes[0] - fire_counts[0] + 0.5)
        / (class_sizes.sum() + 1),
        precisions=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
        correlations=correlations,
    )


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the positive-weight edges, using Prim's algorithm."""
    parents = np.full(len(edge_weights), _NO_PARENT)
    best_weights = np.zeros(len(edge_weights))
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == _NO_PARENT, 0, votes[:, parents])


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))

"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are the sum of an intercept and one lookup table entry per feature and per selected
feature pair. The tables are trained by cyclic gradient boosting of shallow trees, one term at a time.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

_FEATURE_BINS = 256
_PAIR_BINS = 16
_TREE_DEPTH = 2
# A low learning rate spreads the effect across correlated features, regardless of their order in a cycle.
_LEARNING_RATE = 0.05
# Added to each leaf's Hessian to shrink the values of leaves with few samples.
_L2_PENALTY = 1.0
# Minimum deviance reduction for a split. The best split of pure noise rarely reaches it.
_MIN_GAIN = 4.0


class AdditiveTerm(NamedTuple):
    """A lookup ``table`` of log odds with one axis for each of its ``features``, binned at ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model, whose size is independent of the number of training rows."""

    intercept: float
    terms: list[AdditiveTerm]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the intercept plus the sum of each row's table entries."""
        return sum(
            (term.table.take(term.cells(rows)) for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return sigmoid(self.log_odds(rows))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, pairs: int = 6, cycles: int = 60
) -> AdditiveModel:
    """Fit main effects to 0/1 labels, then fit the top ``pairs`` interactions to the residuals.

    If the training set is empty, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    features = range(rows.shape[1])
    feature_edges, pair_edges = (
        [_bin_edges(values, num_bins) for values in rows.T]
        for num_bins in (_FEATURE_BINS, _PAIR_BINS)
    )

    main_effects = [_init_term((feature,), feature_edges) for feature in features]
    log_odds = _boost(
        main_effects, rows, labels, np.full(len(labels), intercept), cycles
    )

    def score_interaction(term: AdditiveTerm) -> float:
        gradient, hessian = _gradient_histograms(
            term, term.cells(rows), labels, log_odds
        )
        return (
            gradient * _fit_tree(gradient, hessian, _TREE_DEPTH, looks_ahead=True)
        ).sum()

    interactions = sorted(
        (_init_term(pair, pair_edges) for pair in combinations(features, 2)),
        key=score_interaction,
        reverse=True,
    )
    _boost(interactions[:pairs], rows, labels, log_odds, cycles)
    return AdditiveModel(intercept, main_effects + interactions[:pairs])


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each midway between two adjacent distinct values."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile = np.cumsum(counts) * num_bins // len(values)
    is_bin_end = np.diff(quantile, prepend=0) > 0
    is_edge = is_bin_end[:-1] | (counts[1:] * num_bins >= len(values))
    return ((unique_values[:-1] + unique_values[1:]) / 2)[is_edge]


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> AdditiveTerm:
    term_edges = tuple(edges[feature] for feature in features)
    return AdditiveTerm(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    terms: list[AdditiveTerm],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
) -> np.ndarray:
    """Add one tree per cycle to each term's table in place, and return the updated log odds."""
    cells_per_term = [term.cells(rows) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_per_term):
            gradient, hessian = _gradient_histograms(term, cells, labels, log_odds)
            step = _LEARNING_RATE * _fit_tree(
                gradient, hessian, _TREE_DEPTH, looks_ahead=gradient.ndim > 1
            )
            term.table[...] += step
            log_odds = log_odds + step.take(cells)
    return log_odds


def _gradient_histograms(
    term: AdditiveTerm, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negated Hessian of the log likelihood in each cell of the term's table."""
    probabilities = sigmoid(log_odds)
    row_derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in row_derivatives
    ]


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, looks_ahead: bool = False
) -> np.ndarray:
    """Fit a regression tree over the cells and return its Newton step as a table.

    A pure interaction has no marginal effect on either axis, so ``looks_ahead`` scores the first split
    jointly with the best subsequent splits on the other axis.
    """
    best_gain, best_split = _MIN_GAIN, None
    for axis in range(gradient.ndim):
        prefix_sums = (
            np.moveaxis(np.stack([gradient, hessian]), axis + 1, 1)
            .reshape(2, gradient.shape[axis], -1)
            .cumsum(axis=1)
        )
        sides = (prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1])
        gains = sum(_best_split_gain(side, looks_ahead) for side in sides) - _leaf_gain(
            gradient.sum(), hessian.sum()
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if not depth or best_split is None:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the deviance reduction from a leaf's Newton step."""
    return gradient**2 / (hessian + _L2_PENALTY)


def _best_split_gain(histograms: np.ndarray, allow_split: bool) -> np.ndarray:
    """Return each histogram's ``_leaf_gain`` as one leaf or, with ``allow_split``, as the best two leaves."""
    prefix_sums = histograms.cumsum(axis=2)
    return (
        (
            _leaf_gain(*prefix_sums)
            + _leaf_gain(*(prefix_sums[..., -1:] - prefix_sums))
        ).max(axis=1)
        if allow_split
        else _leaf_gain(*prefix_sums[..., -1])
    )

"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are an intercept plus one lookup table per feature and per selected feature pair. Cyclic boosting
updates the tables round-robin, each time adding a shallow tree fitted to a gradient histogram.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from kerbflow.llm.arrays import logistic

Term = tuple[int, ...]


class BoostingConfig(NamedTuple):
    """Boosting hyperparameters. `least_gain` is the minimum split gain, which limits overfitting to label noise."""

    bins: int = 64
    pairs: int = 6
    cycles: int = 60
    depth: int = 2
    learning_rate: float = 0.05
    ridge: float = 1.0
    least_gain: float = 4.0


class AdditiveModel(NamedTuple):
    """A fitted model. `tables` maps one or two feature indices to log odds per bin; `edges` holds the bin edges."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects to 0/1 labels, then fit the highest-gain pairwise interactions to the residuals."""
    edges = [_compute_bin_edges(column, config.bins) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def build_grid(term: Term) -> tuple[np.ndarray, list[int]]:
        shape = [len(edges[feature]) + 1 for feature in term]
        return np.ravel_multi_index([bins[feature] for feature in term], shape), shape

    def fit_next_tree(cells: np.ndarray, shape: list[int]) -> tuple[np.ndarray, float]:
        predicted = logistic(log_odds)
        derivatives = (labels - predicted, predicted * (1 - predicted))
        histograms = (
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        )
        return _fit_tree(*histograms, config.depth, config)

    def boost(terms: Sequence[Term]) -> dict[Term, np.ndarray]:
        grids = {term: build_grid(term) for term in terms}
        tables = {term: np.zeros(shape) for term, (_, shape) in grids.items()}
        for _ in range(config.cycles):
            for term, (cells, shape) in grids.items():
                step = config.learning_rate * fit_next_tree(cells, shape)[0]
                tables[term] += step
                log_odds[:] += step.ravel()[cells]
        return tables

    main_effects = boost([(feature,) for feature in range(len(edges))])
    pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -fit_next_tree(*build_grid(pair))[1],
    )
    return AdditiveModel(intercept, edges, main_effects | boost(pairs[: config.pairs]))


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, config: BoostingConfig
) -> tuple[np.ndarray, float]:
    """Fit a tree and return its Newton step per histogram cell and its gain over a single leaf."""
    leaf = np.full(gradient.shape, gradient.sum() / (hessian.sum() + config.ridge))
    axes = [axis for axis, size in enumerate(gradient.shape) if size > 1]
    if not depth or not axes:
        return leaf, 0.0
    # An interaction may have no marginal effect on either feature, so score the first split with its child splits.
    look_ahead = depth > 1 and len(axes) == 2
    scores = {
        axis: _split_scores(gradient, hessian, axis, look_ahead, config.ridge)
        for axis in axes
    }
    axis = max(axes, key=lambda candidate: scores[candidate].max())
    split_at = [scores[axis].argmax() + 1]
    children = list(
        zip(np.split(gradient, split_at, axis), np.split(hessian, split_at, axis))
    )
    steps, gains = zip(*(_fit_tree(*child, depth - 1, config) for child in children))
    split_score = sum(
        _leaf_score(grad.sum(), hess.sum(), config.ridge) for grad, hess in children
    )
    gain = (
        split_score
        - _leaf_score(gradient.sum(), hessian.sum(), config.ridge)
        + sum(gains)
        - config.least_gain
    )
    return (np.concatenate(steps, axis), gain) if gain > 0 else (leaf, 0.0)


def _split_scores(
    gradient: np.ndarray, hessian: np.ndarray, axis: int, look_ahead: bool, ridge: float
) -> np.ndarray:
    """Score each split along `axis`. With `look_ahead`, include each child's best split on the other axis."""
    sums = (
        np.stack([gradient, hessian])
        .swapaxes(1, axis + 1)
        .reshape(2, gradient.shape[axis], -1)
    )
    prefix_sums = (
        (sums if look_ahead else sums.sum(axis=2, keepdims=True))
        .cumsum(axis=1)
        .cumsum(axis=2)
    )
    left_sums = prefix_sums[:, :-1]
    return sum(
        (
            _leaf_score(*child, ridge) + _leaf_score(*(child[:, :, -1:] - child), ridge)
        ).max(axis=1)
        for child in (left_sums, prefix_sums[:, -1:] - left_sums)
    )


def _leaf_score(gradient: np.ndarray, hessian: np.ndarray, ridge: float) -> np.ndarray:
    return gradient**2 / (hessian + ridge)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place about one edge per quantile, each in the widest nearby gap, so distinct clusters get their own bins."""
    values = np.sort(values)
    gaps = np.diff(values)
    chunks = (
        chunk
        for chunk in np.array_split(np.arange(len(gaps)), num_bins - 1)
        if gaps[chunk].any()
    )
    max_gap_indices = np.array([chunk[gaps[chunk].argmax()] for chunk in chunks], int)
    return values[max_gap_indices] + gaps[max_gap_indices] / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, features.T)
    ]

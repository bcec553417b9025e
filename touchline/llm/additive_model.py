"""A generalised additive model with pairwise interactions (Lou et al. 2012 and 2013).

A row's log-odds are a sum of table lookups: one per feature and one per selected feature pair.
Cyclic gradient boosting updates each table in turn with a shallow tree fitted on its bins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_NUM_BINS = 256
_PAIR_SHIFT = 4
_TREE_DEPTH = 2
_LEAF_PENALTY = 1.0

Term = tuple[int, ...]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class AdditiveModel:
    """A classifier with bin ``edges`` per feature and a log-odds table per feature or selected pair."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 100,
        max_interactions: int = 8,
        learning_rate: float = 0.1,
    ) -> "AdditiveModel":
        """Boost the main effects, then the pairwise interactions that best explain the residuals.

        With no training rows, every probability is 0.5. With one class, predictions are near it.
        """
        edges = [_compute_bin_edges(values) for values in features.T]
        bins = _bin_features(features, edges)
        intercept = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        log_odds = np.full(len(labels), intercept)
        tables: dict[Term, np.ndarray] = {}

        def fit_tree(term: Term) -> tuple[np.ndarray, float]:
            shape = _term_shape(term)
            probabilities = sigmoid(log_odds)
            cells = np.ravel_multi_index(_cells(bins, term), shape)
            gradient, hessian = (
                np.bincount(cells, weights, np.prod(shape)).reshape(shape)
                for weights in (
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                )
            )
            values = _grow_tree(gradient, hessian, _TREE_DEPTH)
            return values, float((gradient * values).sum())

        def boost(terms: Sequence[Term]) -> None:
            for term in [*terms] * num_rounds:
                step = learning_rate * fit_tree(term)[0]
                tables[term] = tables.get(term, 0) + step
                log_odds[:] += step[_cells(bins, term)]

        boost([(feature,) for feature in range(len(edges))])
        boost(
            sorted(
                combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1]
            )[:max_interactions]
        )
        return cls(edges, intercept, tables)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Out-of-range values use the outermost bins."""
        bins = _bin_features(features, self.edges)
        contributions = (
            table[_cells(bins, term)] for term, table in self.tables.items()
        )
        return sigmoid(sum(contributions, np.full(len(features), self.intercept)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return half quantile and half uniform edges, so that gaps between classes also get edges."""
    if not len(values):
        return np.zeros(_NUM_BINS - 1)
    quantile_edges = np.quantile(values, np.linspace(0, 1, _NUM_BINS // 2 + 2)[1:-1])
    uniform_edges = np.linspace(values.min(), values.max(), _NUM_BINS // 2 + 1)[1:-1]
    return np.sort(np.concatenate([quantile_edges, uniform_edges]))


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T, strict=True)
    ]


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_NUM_BINS,) if len(term) == 1 else (_NUM_BINS >> _PAIR_SHIFT,) * 2


def _cells(bins: Sequence[np.ndarray], term: Term) -> tuple[np.ndarray, ...]:
    return tuple(bins[feature] >> _PAIR_SHIFT * (len(term) - 1) for feature in term)


def _grow_tree(gradient: np.ndarray, hessian: np.ndarray, max_depth: int) -> np.ndarray:
    """Grow a tree up to ``max_depth`` and return the Newton step for each cell.

    Each split is scored together with the best split on the other axis, so that interactions are
    found even when neither feature has a main effect.
    """
    if max_depth == 0 or gradient.size == 1:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _LEAF_PENALTY))
    _, axis, split_index = max(
        _find_best_split(gradient, hessian, axis, look_across=max_depth > 1)
        for axis, length in enumerate(gradient.shape)
        if length > 1
    )
    children = zip(
        np.split(gradient, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    return np.concatenate(
        [_grow_tree(*child, max_depth - 1) for child in children], axis
    )


def _find_best_split(
    gradient: np.ndarray, hessian: np.ndarray, axis: int, look_across: bool
) -> tuple[float, int, int]:
    """Return (gain, axis, split index). Ties use the middle split to maximize the margin."""
    sums = (
        np.stack([gradient, hessian])
        .swapaxes(1, axis + 1)
        .reshape(2, gradient.shape[axis], -1)
    )
    prefix_sums = (
        (sums if look_across else sums.sum(2, keepdims=True)).cumsum(1).cumsum(2)
    )
    gains = 0
    for child_sums in (prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1]):
        quadrants = (child_sums, child_sums[:, :, -1:] - child_sums)
        gains = gains + sum(g**2 / (h + _LEAF_PENALTY) for g, h in quadrants).max(
            axis=1
        )
    best_splits = np.flatnonzero(gains == gains.max())
    return gains.max(), axis, best_splits[len(best_splits) // 2] + 1

"""A linear-chain conditional random field with two tags, 0 and 1.

A tagging scores the weights of the features of all tokens tagged 1, plus a ``coupling`` for each
two neighbours that both are; with two tags, any transition matrix comes down to that. Many chains
lie end to end in one array, and ``opens`` marks the first token of each.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

_MAX_LOG_ODDS = 30.0


class Marginals(NamedTuple):
    """For each token, the probability of tag 1, and that it and the token before both have it."""

    tagged: np.ndarray
    with_previous: np.ndarray


def forward_backward(
    scores: np.ndarray, coupling: float, opens: np.ndarray
) -> Marginals:
    """Exact marginals for chains of any length."""
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pull = np.exp(coupling)

    def sweep(odds: np.ndarray, opens: np.ndarray) -> np.ndarray:
        linked = (~opens).astype(float)
        return _solve_forward_recurrence(pull * odds * linked, odds, linked)

    forward = sweep(odds, opens)
    backward = sweep(odds[::-1], np.roll(opens, -1)[::-1])[::-1]
    both_ways = forward * backward
    before = np.roll(forward, 1) * ~opens
    paired = pull * before * backward
    return Marginals(
        both_ways / (odds + both_ways), paired / (1 + before + backward + paired)
    )


def _solve_forward_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` from ``x[-1] = 0``.

    That is the forward recursion in odds. Two steps compose to one of the same form, so halving
    the sequence again and again takes the place of a loop over tokens.
    """
    if len(a) <= 1:
        return b
    first = slice(0, len(a) - 1, 2)
    second = slice(1, None, 2)
    scale = 1 / (c[second] * b[first] + 1)
    x = np.empty_like(a)
    x[0] = b[0]
    x[second] = _solve_forward_recurrence(
        (a[second] * a[first] + b[second] * c[first]) * scale,
        (a[second] * b[first] + b[second]) * scale,
        (c[second] * a[first] + c[first]) * scale,
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


@dataclass(frozen=True)
class ChainModel:
    """Weights for the ``known`` values of each feature; the last weight is for all others."""

    known: list[pd.Index]
    weights: list[np.ndarray]
    bias: float
    coupling: float

    def marginals(
        self, features: Iterable[np.ndarray], opens: np.ndarray
    ) -> np.ndarray:
        """Each token's probability of tag 1. ``features`` has one array of hashes per feature."""
        scores = np.full(len(opens), self.bias)
        for known, weights, values in zip(
            self.known, self.weights, features, strict=True
        ):
            scores += weights[known.get_indexer(values)]
        return forward_backward(scores, self.coupling, opens).tagged


def fit_chain(
    known: list[pd.Index],
    numbers: list[np.ndarray],
    tags: np.ndarray,
    opens: np.ndarray,
    steps: int = 150,
    tokens_per_step: int = 1 << 14,
    penalty: float = 0.3,
    learning_rate: float = 1.0,
) -> ChainModel:
    """Maximise the tags' likelihood less an L2 ``penalty``, by AdaGrad on stretches of tokens.

    ``numbers[f][t]`` is the place of token t's value in ``known[f]``, or -1 for any other.
    """
    sizes = np.array([len(values) + 1 for values in known])
    offsets = np.cumsum(sizes) - sizes
    weights = np.zeros(sizes.sum() + 2)
    squares = np.full(sizes.sum() + 2, 0.01)
    weights[-2] = np.log((tags.sum() + 0.1) / (len(tags) - tags.sum() + 100))
    stretches = range(0, len(tags), tokens_per_step)
    passes = -(-steps // len(stretches)) if stretches else 0
    for start in np.random.default_rng(0).permutation([*stretches] * passes):
        part = slice(start, start + tokens_per_step)
        active = (
            np.stack([own[part] for own in numbers]) % sizes[:, None] + offsets[:, None]
        )
        tagged = tags[part]
        first = np.append(True, opens[part][1:])
        expected = forward_backward(
            weights[active].sum(0) + weights[-2], weights[-1], first
        )
        errors = tagged - expected.tagged
        gradient = np.bincount(
            active.ravel(), np.tile(errors, len(active)), len(weights)
        )
        gradient[-1] = (
            tagged & np.roll(tagged, 1) & ~first
        ).sum() - expected.with_previous.sum()
        gradient -= penalty / len(stretches) * weights
        gradient[-2] = errors.sum()
        squares += gradient**2
        weights += learning_rate * gradient / np.sqrt(squares)
    return ChainModel(
        known, np.split(weights[:-2], offsets[1:]), weights[-2], weights[-1]
    )

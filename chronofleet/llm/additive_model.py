"""A generalised additive model with pairwise interactions, stored as lookup tables.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions", 2013.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np

from chronofleet.llm.training import sigmoid

Term = tuple[int, ...]

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 32
    cycles: int = 50
    learning_rate: float = 0.05
    tree_depth: int = 2
    interactions: int = 6


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are the intercept plus one entry per lookup table.

    Each table represents a term (a feature or a feature pair) and is indexed by feature bin.
    """

    cuts: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._log_odds(self._bins(features)))

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Boost the main effects, then the feature pairs that best explain the residuals."""
        edges = [_compute_bin_edges(values, config.bins) for values in features.T]
        model = cls(
            edges, float(np.log((labels.sum() + 1) / ((~labels).sum() + 1))), {}
        )
        bins = model._bins(features)
        model._boost(
            [(feature,) for feature in range(len(edges))], bins, labels, config
        )
        probs = sigmoid(model._log_odds(bins))

        def compute_gain(pair: Term) -> float:
            gradients, hessians = model._histograms(
                pair, model._cells(pair, bins), labels, probs
            )
            return (_fit_interaction_tree(gradients, hessians) * gradients).sum()

        pairs = sorted(
            combinations(range(len(edges)), 2), key=compute_gain, reverse=True
        )
        model._boost(pairs[: config.interactions], bins, labels, config)
        return model

    def _boost(
        self,
        terms: list[Term],
        bins: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        """Run cyclic boosting, adding one shallow tree with shrinkage per term and cycle."""
        log_odds = self._log_odds(bins)
        cells = {term: self._cells(term, bins) for term in terms}
        self.tables.update({term: np.zeros(self._shape(term)) for term in terms})
        for term in terms * config.cycles:
            gradients, hessians = self._histograms(
                term, cells[term], labels, sigmoid(log_odds)
            )
            fit_tree = (
                partial(_fit_feature_tree, depth=config.tree_depth)
                if len(term) == 1
                else _fit_interaction_tree
            )
            step = config.learning_rate * fit_tree(gradients, hessians)
            self.tables[term] += step
            log_odds += step.take(cells[term])

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(*pair) for pair in zip(self.cuts, features.T)])

    def _shape(self, term: Term) -> tuple[int, ...]:
        return tuple(len(self.cuts[feature]) + 1 for feature in term)

    def _cells(self, term: Term, bins: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(bins[list(term)], self._shape(term))

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        entries = (
            table.take(self._cells(term, bins)) for term, table in self.tables.items()
        )
        return sum(entries, np.full(bins.shape[1], self.intercept))

    def _histograms(
        self, term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
    ) -> list[np.ndarray]:
        """Sum the log-likelihood gradient and negative Hessian per cell of a term's table."""
        shape = self._shape(term)
        return [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        ]


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges: half quantiles, half evenly spaced so that some fall in data gaps."""
    if not len(values):
        return np.zeros(0)
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _fit_feature_tree(
    slopes: np.ndarray, curvatures: np.ndarray, depth: int
) -> np.ndarray:
    """Greedily fit a tree to one feature's histograms and return the leaf value for each bin."""
    grad, hess = slopes.sum(), curvatures.sum()
    left_grad = np.cumsum(slopes)[:-1]
    left_hess = np.cumsum(curvatures)[:-1]
    gains = left_grad**2 / (left_hess + _L2_PENALTY) + (grad - left_grad) ** 2 / (
        hess - left_hess + _L2_PENALTY
    )
    if not depth or gains.max(initial=0) <= grad**2 / (hess + _L2_PENALTY) + 1e-9:
        return np.full(len(slopes), grad / (hess + _L2_PENALTY))
    # Empty bins produce tied gains; split at the middle one to leave a margin on both sides.
    best_splits = np.flatnonzero(gains == gains.max())
    split = [best_splits[len(best_splits) // 2] + 1]
    children = zip(np.split(slopes, split), np.split(curvatures, split))
    return np.concatenate([_fit_feature_tree(*child, depth - 1) for child in children])


def _fit_interaction_tree(slopes: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features; return each cell's leaf value.

    The splits are searched jointly, since in a pure interaction neither has any gain on its own.
    """

    def sum_quadrants(hist: np.ndarray) -> np.ndarray:
        corner = hist.cumsum(axis=0).cumsum(axis=1)
        top, left = corner[:, -1:], corner[-1:]
        return np.array(
            [corner, top - corner, left - corner, hist.sum() - top - left + corner]
        )

    values = sum_quadrants(slopes) / (sum_quadrants(curvatures) + _L2_PENALTY)
    row, col = np.unravel_index(
        (values * sum_quadrants(slopes)).sum(axis=0).argmax(), slopes.shape
    )
    rows, cols = np.indices(slopes.shape)
    return values[2 * (rows > row) + (cols > col), row, col]

"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log-odds are an intercept plus one lookup table per feature and a few tables over feature pairs.
Shallow trees are fitted round-robin, each on a single feature or pair, and accumulated into the tables, so
no trees are stored and scoring takes a few array lookups. Each table can be read as the effect of its feature
(Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from tiffin.llm.training import prior_logit, sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with little training data."""

    bins: int = 32
    rounds: int = 60
    pairs: int = 6
    pair_rounds: int = 30
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier. ``tables`` maps feature indices to the log-odds contribution of each bin or bin pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        config: BoostingConfig,
    ) -> Self:
        """Fit the model to a feature matrix of shape ``(n_features, n_samples)`` and 0/1 labels."""
        model = cls(
            prior_logit(labels, sample_weights),
            [_compute_bin_edges(values, config.bins) for values in features],
            {},
        )
        bins = model._bins(features)
        logits = np.full(len(labels), model.intercept)

        def build_histograms(term: tuple[int, ...]) -> np.ndarray:
            """Sum the weighted residuals and Hessians in each cell of a term's table."""
            shape = tuple(len(model.edges[feature]) + 1 for feature in term)
            cell_indices = np.ravel_multi_index(tuple(bins[list(term)]), shape)
            probs = sigmoid(logits)
            sample_stats = sample_weights * (labels - probs), sample_weights * probs * (
                1 - probs
            )
            return np.stack(
                [
                    np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
                    for values in sample_stats
                ]
            )

        def boost(
            terms: list[tuple[int, ...]], rounds: int, fit_tree: Callable
        ) -> None:
            for term in terms * rounds:
                tree = (
                    config.learning_rate
                    * fit_tree(build_histograms(term), config.ridge)[1]
                )
                model.tables[term] = model.tables.get(term, 0) + tree
                logits[:] += tree[tuple(bins[list(term)])]

        boost(
            list(combinations(range(len(features)), 1)),
            config.rounds,
            _fit_interval_tree,
        )
        pairs = list(combinations(range(len(features)), 2))
        pairs.sort(
            key=lambda pair: -_fit_quadrant_tree(build_histograms(pair), config.ridge)[
                0
            ]
        )
        boost(pairs[: config.pairs], config.pair_rounds, _fit_quadrant_tree)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        return sigmoid(
            self.intercept
            + sum(table[tuple(bins[list(term)])] for term, table in self.tables.items())
        )

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features)
            ]
        )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
    )
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(unique_values) - 1],
        np.argsort(np.diff(unique_values))[-(num_bins // 8) :],
    )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _fit_interval_tree(
    histograms: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best three-leaf tree on one feature."""
    cumsum = histograms.cumsum(axis=1)
    low, high = np.triu_indices(histograms.shape[1])
    gain, best_split, leaf_values = _find_best_split(
        [
            cumsum[:, low],
            cumsum[:, high] - cumsum[:, low],
            cumsum[:, -1:] - cumsum[:, high],
        ],
        ridge,
    )
    return (
        gain,
        leaf_values[
            np.searchsorted(
                [low[best_split], high[best_split]], np.arange(histograms.shape[1])
            )
        ],
    )


def _fit_quadrant_tree(
    histograms: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with one split on each of two features."""
    top_left = histograms.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    gain, best_split, leaf_values = _find_best_split(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        ridge,
    )
    split_row, split_column = np.unravel_index(best_split, histograms.shape[1:])
    rows, columns = np.indices(histograms.shape[1:])
    return gain, leaf_values[2 * (rows > split_row) + (columns > split_column)]


def _find_best_split(
    leaf_sums: list[np.ndarray], ridge: float
) -> tuple[float, int, np.ndarray]:
    """Return the best split's gain, index and Newton steps, given each leaf's sums for every candidate split."""
    residuals, hessians = np.stack(leaf_sums, axis=1).reshape(2, len(leaf_sums), -1)
    newton_steps = residuals / (hessians + ridge)
    gains = (residuals * newton_steps).sum(axis=0)
    best_split = int(gains.argmax())
    return gains[best_split], best_split, newton_steps[:, best_split]

"""One-versus-one linear support vector machines (SVMs) for sparse, unit-norm feature vectors."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tiffin.llm.training import SparseRows, minimize, sigmoid

# The SVM C parameter: the penalty for margin violations relative to the weight norm.
COST = 1.0

# Training stops when every sample's optimality violation is below this threshold.
TOLERANCE = 0.02


@dataclass(frozen=True)
class OneVersusOne:
    """One binary SVM per pair of ``size`` classes, calibrated so its margin is the log-odds of the first class."""

    size: int
    weights: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, n_classes: int, n_features: int
    ) -> "OneVersusOne":
        weights = {}
        for pos_class, neg_class in combinations(range(n_classes), 2):
            pair_indices = np.flatnonzero((labels == pos_class) | (labels == neg_class))
            pair_features = features.take(pair_indices)
            signs = np.where(labels[pair_indices] == pos_class, 1.0, -1.0)
            coef = _fit_hyperplane(pair_features, signs, n_features)
            weights[pos_class, neg_class] = (
                coef * _fit_platt_scale(signs * pair_features.dot(coef))
            ).astype(np.float32)
        return cls(n_classes, weights)

    def predict(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most likely class and its probability. Ties resolve to the lowest class index.

        Uses the pairwise coupling from Price et al., "Pairwise neural network classifiers with
        probabilistic outputs", 1995.
        """
        odds_against = np.zeros((self.size, features.height))
        for (pos_class, neg_class), coef in self.weights.items():
            odds = np.exp(np.clip(features.dot(coef).astype(float), -50, 50))
            odds_against[pos_class] += 1 / odds
            odds_against[neg_class] += odds
        scores = 1 / (1 + odds_against)
        return scores.argmax(axis=0), scores.max(axis=0) / scores.sum(axis=0)


def _fit_hyperplane(
    features: SparseRows, signs: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss, balanced class weights and no intercept.

    Uses dual coordinate descent: Hsieh et al., "A dual coordinate descent method for large-scale linear SVM", 2008.
    """
    columns = np.split(features.columns.astype(np.intp), features.offsets[1:-1])
    values = np.split(features.values.astype(float), features.offsets[1:-1])
    diagonal = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0)) / COST
    curvature = features.row_sums(features.values**2) + diagonal
    coef = np.zeros(n_features)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    while True:
        max_violation = 0.0
        for row in rng.permutation(len(signs)).tolist():
            gradient = (
                signs[row] * (coef[columns[row]] @ values[row])
                - 1
                + diagonal[row] * duals[row]
            )
            if step := max(-gradient / curvature[row], -duals[row]):
                duals[row] += step
                coef[columns[row]] += step * signs[row] * values[row]
                max_violation = max(max_violation, abs(step) * curvature[row])
        if max_violation < TOLERANCE:
            return coef


def _fit_platt_scale(margins: np.ndarray) -> float:
    """Fit Platt scaling without an intercept and return the factor that converts margins to log-odds."""
    target = (len(margins) + 1) / (len(margins) + 2)

    def loss(scale: np.ndarray) -> tuple[float, np.ndarray]:
        logits = scale * margins
        gradient = np.mean((sigmoid(logits) - target) * margins, keepdims=True)
        return np.mean(np.logaddexp(0, logits) - target * logits), gradient

    return float(minimize(loss, np.ones(1))[0])

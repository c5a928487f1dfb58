"""Multinomial logistic regression on sparse features, with calibration. Class 0 is the background (negative) class."""

from dataclasses import dataclass

import numpy as np

from tiffin.llm.arrays import offsets_to_segment_ids
from tiffin.llm.training import SparseRows, minimize

# L2 regularization strength, per training row.
PENALTY = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model. ``weights`` has one row per class, with the intercept in the last column."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        num_features: int,
        labels: np.ndarray,
        num_classes: int,
    ) -> "LogisticModel":
        row_ids = offsets_to_segment_ids(features.offsets)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = _cross_entropy(cls(weights)._logits(features), labels)
            coef_grads = [
                np.bincount(
                    features.columns, err[row_ids] * features.values, num_features
                )
                for err in errors
            ]
            gradient = np.column_stack([coef_grads, errors.sum(axis=1)])
            return (
                loss + PENALTY / 2 * np.vdot(weights, weights),
                gradient + PENALTY * weights,
            )

        return cls(
            minimize(
                objective, np.zeros((num_classes, num_features + 1)), tolerance=1e-3
            )
        )

    def calibrated(self, features: SparseRows, labels: np.ndarray) -> "LogisticModel":
        """Return a copy calibrated on holdout data by temperature scaling and shifting the class 0 intercept."""
        logits = self._logits(features)
        initial_params = np.array([1.0, 0.0])
        is_background = (np.arange(len(logits)) == 0)[:, None]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = _cross_entropy(
                params[0] * logits + params[1] * is_background, labels
            )
            delta = params - initial_params
            gradient = np.array([np.vdot(errors, logits), errors[0].sum()])
            return loss + delta @ delta / (2 * len(labels)), gradient + delta / len(
                labels
            )

        scale, shift = minimize(objective, initial_params)
        weights = scale * self.weights
        weights[0, -1] += shift
        return LogisticModel(weights)

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return class probabilities with shape ``(num_classes, num_rows)``."""
        return np.exp(_log_softmax(self._logits(features)))

    def _logits(self, features: SparseRows) -> np.ndarray:
        return np.stack(
            [features.dot(weights) + weights[-1] for weights in self.weights]
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient with respect to the logits."""
    log_probs = _log_softmax(logits)
    label_indices = (labels, np.arange(len(labels)))
    errors = np.exp(log_probs)
    errors[label_indices] -= 1
    return -log_probs[label_indices].mean(), errors / len(labels)

"""A second-order factorization machine for binary classification (Rendle, "Factorization machines", 2010).

Each term has a linear weight and a latent vector. Each pair of terms in a row adds the dot product of their
vectors to the log-odds, so an interaction can matter when neither term does alone, even if the pair never
appeared in training.
"""

from dataclasses import dataclass

import numpy as np

from tiffin.llm.training import SparseRows, prior_logit, sigmoid


@dataclass(frozen=True)
class SGDConfig:
    """Stochastic gradient descent hyperparameters. Both penalties are L2 and apply per training row."""

    rank: int = 8
    steps: int = 600
    batch_rows: int = 128
    learning_rate: float = 0.3
    weight_penalty: float = 1e-4
    factor_penalty: float = 3e-3


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier. ``factors`` has one row per latent dimension and one column per term."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        num_features: int,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        config: SGDConfig = SGDConfig(),
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with AdaGrad, sampling mini-batches with a fixed seed."""
        rng = np.random.default_rng(0)
        model = cls(
            np.float32([prior_logit(labels, sample_weights)]),
            np.zeros(num_features, np.float32),
            rng.normal(0, 0.01, (config.rank, num_features)).astype(np.float32),
        )
        parameters = model.bias, model.weights, model.factors
        squared_grad_sums = [np.full_like(parameter, 1e-4) for parameter in parameters]
        for _ in range(config.steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=config.batch_rows)
            gradients = model._gradients(
                features.take(batch).dense(num_features),
                labels[batch],
                sample_weights[batch],
                config,
            )
            for parameter, squared_grad_sum, gradient in zip(
                parameters, squared_grad_sums, gradients
            ):
                squared_grad_sum += gradient**2
                parameter -= config.learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the positive-class probability of each row.

        Pairwise interactions are computed in linear time as ``(square of sum - sum of squares) / 2``.
        """
        sum_of_squares = features._replace(values=features.values**2).dot(
            (self.factors**2).sum(axis=0)
        )
        interactions = (
            sum(features.dot(factor) ** 2 for factor in self.factors) - sum_of_squares
        ) / 2
        return sigmoid(
            (self.bias + features.dot(self.weights) + interactions).astype(float)
        )

    def _gradients(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        config: SGDConfig,
    ) -> tuple:
        factor_sums = features @ self.factors.T
        squared_features = features**2
        interactions = (
            (factor_sums**2).sum(axis=1)
            - squared_features @ (self.factors**2).sum(axis=0)
        ) / 2
        errors = sigmoid(self.bias + features @ self.weights + interactions) - labels
        errors = (errors * sample_weights / len(labels)).astype(np.float32)
        return (
            errors.sum(),
            errors @ features + config.weight_penalty * self.weights,
            (errors * factor_sums.T) @ features
            + (config.factor_penalty - errors @ squared_features) * self.factors,
        )

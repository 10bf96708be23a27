"""A factorization machine (Rendle, 2010) for binary classification on binary features.

Each feature has a linear weight and a low-rank vector of latent factors. The logit of a row is the bias,
plus the weights of its active features, plus the dot product of the factors of every pair of them. This
lets the model estimate a pairwise interaction even if the pair never occurred in training.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256
_LEARNING_RATE = 0.1
_INIT_STDDEV = 0.01
# Adam's beta1 and beta2: the decay rates of the first and second moment estimates.
_MOMENTUM, _MEMORY = 0.9, 0.999


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a linear weight and a row of latent factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, row_indices: np.ndarray, feature_indices: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Return P(label = 1) per row for sparse input, where row ``row_indices[i]`` has feature ``feature_indices[i]``."""

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, values[feature_indices], row_count)

        # The sum of pairwise interactions equals (square of the sum - sum of squares) / 2.
        interactions = sum(
            sum_by_row(factor) ** 2 for factor in self.factors.T
        ) - sum_by_row((self.factors**2).sum(axis=1))
        return _sigmoid(self.bias + sum_by_row(self.weights) + interactions / 2)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: the number of latent factors per feature. Rank 0 reduces the model to logistic regression.
        steps: the number of mini-batches.
        weight_penalty: L1 regularisation strength for the weights, relative to the loss summed over all rows.
        factor_penalty: L2 strength for the factors. It is scaled by sqrt(row count), as spurious interactions grow at that rate.
    """

    rank: int = 8
    steps: int = 600
    weight_penalty: float = 1.0
    factor_penalty: float = 1.0
    seed: int = 0


def fit_factorization_machine(
    packed_features: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Minimise the regularised logistic loss with Adam. With no training rows, every probability is about 0.5.

    ``packed_features`` has one bit-packed row per label. Each weight is learnt in units of its
    feature's entry in ``scales``, so features with a larger scale are regularised less.
    """
    rng = np.random.default_rng(config.seed)
    scales = scales.astype(np.float32)
    # Row 0 holds the bias. In the other rows, column 0 is the weight and the rest are the factors.
    params = np.zeros((len(scales) + 1, config.rank + 1), np.float32)
    params[1:, 1:] = rng.normal(0, _INIT_STDDEV, (len(scales), config.rank))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1 if len(labels) else 0):
        batch = rng.choice(len(labels), min(_BATCH_SIZE, len(labels)), replace=False)
        features = np.unpackbits(
            packed_features[batch], axis=1, count=len(scales)
        ).astype(np.float32)
        gradient = np.zeros_like(params)
        gradient[0, 0], gradient[1:, 0], gradient[1:, 1:] = loss_gradient(
            _model_from_params(params, scales), features, labels[batch]
        )
        gradient[1:, 0] *= scales
        gradient[1:, 1:] += config.factor_penalty / len(labels) ** 0.5 * params[1:, 1:]

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        step_sizes = (
            _LEARNING_RATE
            * (1 - (step - 1) / config.steps)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-4)
        )
        params -= step_sizes * first_moment / (1 - _MOMENTUM**step)
        l1_threshold = step_sizes[1:, 0] * config.weight_penalty / len(labels)
        params[1:, 0] -= params[1:, 0].clip(-l1_threshold, l1_threshold)
    return _model_from_params(params, scales)


def loss_gradient(
    model: FactorizationMachine, features: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return the bias, weight and factor gradients of the mean logistic loss on a dense 0/1 feature matrix."""
    factor_sums = features @ model.factors
    linear_terms = model.weights - (model.factors**2).sum(axis=1) / 2
    probabilities = _sigmoid(
        model.bias + features @ linear_terms + (factor_sums**2).sum(axis=1) / 2
    )
    errors = ((probabilities - labels) / len(labels)).astype(features.dtype)
    weight_grad = errors @ features
    return (
        errors.sum(),
        weight_grad,
        ((factor_sums.T * errors) @ features).T - model.factors * weight_grad[:, None],
    )


def _model_from_params(params: np.ndarray, scales: np.ndarray) -> FactorizationMachine:
    return FactorizationMachine(
        float(params[0, 0]), params[1:, 0] * scales, params[1:, 1:]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

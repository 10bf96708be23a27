"""Train a classifier from the votes of noisy labelers using expectation-maximisation (Raykar et al., 2010).

A logistic model over an item's features (traits) gives the prior for its true class. Each labeler either
abstains or votes for that class with its own probability, its reliability. No ground-truth labels are used.
"""

from typing import NamedTuple

import numpy as np

from watchmill.llm.additive_model import sigmoid

# Prior on each labeler's reliability, and the prior's strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Without clipping, labelers that always agree would converge to 1, and an outvoted one would get a negative weight.
_RELIABILITY_RANGE = (0.5, 0.98)
# The L2 penalty on a feature weight scales with the number of items that have the feature, plus a pseudo-count. The
# weight thus grows only if most of those items get the same vote, at any frequency, and never outweighs several votes.
_TRAIT_PENALTY, _PRIOR_ITEMS = 0.25, 16
_TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """Fitted classifier with log odds ``features @ trait_weights + votes @ vote_weights``."""

    reliabilities: np.ndarray
    trait_weights: np.ndarray

    @property
    def vote_weights(self) -> np.ndarray:
        """The log-odds contribution of each labeler's vote."""
        return np.log(self.reliabilities / (1 - self.reliabilities))

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each item."""
        return sigmoid(features @ self.trait_weights + votes @ self.vote_weights)


def fit_label_model(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to distinct items weighted by ``counts``. Votes are 1, -1 or 0 (abstain); features are 0 or 1.

    The E-step computes each item's posterior probability. The M-step sets each reliability to the
    labeler's expected accuracy and updates the feature weights towards those soft labels. Each step
    increases the penalised likelihood, and iteration stops when the probabilities converge.
    """
    penalties = _TRAIT_PENALTY * (counts @ features + _PRIOR_ITEMS)
    # Upper bound on the Hessian of the logistic loss, so a step cannot overshoot (Böhning and Lindsay, 1988).
    hessian_bound = features.T @ (features * counts[:, None]) / 4 + np.diag(penalties)
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_RELIABILITY), np.zeros(features.shape[1])
    )
    soft_labels = model.probabilities(votes, features)
    while True:
        expected_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        reliabilities = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        residuals = soft_labels - sigmoid(features @ model.trait_weights)
        step = np.linalg.solve(
            hessian_bound,
            (counts * residuals) @ features - penalties * model.trait_weights,
        )
        model = LabelModel(
            reliabilities.clip(*_RELIABILITY_RANGE), model.trait_weights + step
        )

        previous_labels = soft_labels
        soft_labels = model.probabilities(votes, features)
        if np.abs(soft_labels - previous_labels).max(initial=0) < _TOLERANCE:
            return model

"""Cumulative-link (proportional odds) ordinal regression on sparse binary features (McCullagh, 1980).

All classes share one weight vector: P(label > k) = sigmoid(weights . x - thresholds[k]).
"""

import numpy as np

# Regularization strength: a scalar for all features, or one value per feature.
Penalty = float | np.ndarray

NUM_ITERATIONS = 600

_INITIAL_LEARNING_RATE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


def fit_ordinal(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    lasso: Penalty,
    ridge: Penalty,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by maximizing the penalized likelihood with Adam.

    Example `row_ids[i]` has feature `feature_ids[i]` (COO format). `labels` must cover consecutive
    integers from 0, with at least two classes. To keep the thresholds ordered, they are parameterized
    as the first threshold and the logarithms of the gaps.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [
            np.zeros(num_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights = parameters[:num_features]
    spacing = parameters[num_features:]
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, NUM_ITERATIONS + 1):
        latent = np.bincount(row_ids, weights[feature_ids], len(labels))
        grad_latent, grad_thresholds = loss_gradients(
            latent, _spacing_to_thresholds(spacing), labels
        )
        grad_weights = (
            np.bincount(feature_ids, grad_latent[row_ids], num_features)
            + lasso
            + ridge * weights
        )
        grad_spacing = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        gradient = np.concatenate([grad_weights, grad_spacing])

        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _SCALE_MEMORY) * (gradient**2 - moment2)
        update = (
            moment1
            / (1 - _MOMENTUM**step)
            / (np.sqrt(moment2 / (1 - _SCALE_MEMORY**step)) + 1e-9)
        )
        parameters -= (
            _INITIAL_LEARNING_RATE * (1 - step / (NUM_ITERATIONS + 1)) * update
        )
        np.maximum(weights, 0, out=weights)
    return weights, _spacing_to_thresholds(spacing)


def loss_gradients(
    latent: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the latent scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[labels], bounds[labels + 1]
    # A label's probability is sigmoid(upper - latent) * sigmoid(latent - lower) * (1 - exp(lower - upper)).
    p_above = _sigmoid(latent - upper)
    p_below = _sigmoid(lower - latent)
    gap_term = -np.exp(lower - upper) / np.expm1(lower - upper)
    grad_bounds = np.bincount(labels, p_below + gap_term, len(bounds))
    grad_bounds -= np.bincount(labels + 1, p_above + gap_term, len(bounds))
    return p_above - p_below, grad_bounds[1:-1]


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

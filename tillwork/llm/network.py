"""Two-layer MLP binary classifier, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np

_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999

# Stop training when the loss improves by less than the tolerance over this many steps.
_EARLY_STOPPING_PATIENCE = 25
_TOLERANCE = 1e-4

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 401)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (np.logaddexp(0, logits) - targets * logits).mean(axis=-1)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one hidden ``tanh`` layer and a logit output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1 for each row."""
        w_hidden, b_hidden, w_out, b_out = self.weights
        inputs = (features.astype(float) - self.centre) / self.scale
        return np.tanh(inputs @ w_hidden + b_hidden) @ w_out + b_out

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def _train(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, seed: int
) -> MLPClassifier:
    """Minimise the L2-regularised log loss with Adam until it converges."""
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    # Smooth the scale so that standardisation doesn't amplify near-constant features.
    scale = std + (std.mean() or np.float32(1))
    inputs = (features - mean) / scale
    num_features = features.shape[1]
    rng = np.random.default_rng(seed)
    weights = [
        rng.standard_normal((num_features, hidden_size), np.float32)
        / num_features**0.5,
        np.zeros(hidden_size, np.float32),
        rng.standard_normal(hidden_size, np.float32) / hidden_size**0.5,
        np.zeros(1, np.float32),
    ]
    w_hidden, b_hidden, w_out, b_out = weights
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    prev_loss = np.inf
    for step in count(1):
        activations = np.tanh(inputs @ w_hidden + b_hidden)
        logits = activations @ w_out + b_out
        if step % _EARLY_STOPPING_PATIENCE == 0:
            l2_penalty = _WEIGHT_DECAY / 2 * (np.sum(w_hidden**2) + np.sum(w_out**2))
            loss = _log_loss(logits, labels) + l2_penalty
            if not prev_loss - loss >= _TOLERANCE:
                return MLPClassifier(mean, scale, weights)
            prev_loss = loss
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, w_out) * (1 - activations**2)
        gradients = [
            inputs.T @ grad_hidden + _WEIGHT_DECAY * w_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations + _WEIGHT_DECAY * w_out,
            grad_logits.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE * (1 - _SCALE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
        )
        for param, grad, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SCALE_MEMORY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the log loss.

    Labels are smoothed using the class counts, as in Platt scaling. Otherwise a perfectly
    classified set would push every probability to 0 or 1.
    """
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    return float(min(_TEMPERATURES, key=lambda t: _log_loss(logits / t, targets)))


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int = 32, seed: int = 0
) -> MLPClassifier:
    """Train and calibrate a classifier using a stratified 80/20 split.

    If either class is too small to hold out examples, the temperature stays at 1. If only one class
    is present, the model always predicts it; with no examples, it predicts label 1.
    """
    features, labels = features.astype(np.float32), labels.astype(np.float32)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        num_features = features.shape[1]
        bias = -np.inf if len(class_indices[0]) else np.inf
        weights = [
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.array([bias]),
        ]
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), weights)
    holdout_indices = [
        idx[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE] for idx in class_indices
    ]
    if not all(map(len, holdout_indices)):
        return _train(features, labels, hidden_size, seed)
    is_holdout = np.isin(np.arange(len(labels)), np.concatenate(holdout_indices))
    model = _train(features[~is_holdout], labels[~is_holdout], hidden_size, seed)
    temperature = fit_temperature(
        model.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(model, temperature=temperature)

"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 600
_BATCH_ROWS = 512
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """Binary classifier with input standardisation, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train a network, holding out every fifth row for calibration. With no rows, predict 0.5."""
    n_features = features.shape[1]
    if not len(labels):
        return Network(
            np.zeros(n_features), np.ones(n_features), _initial_weights(n_features)
        )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    holdout = np.arange(1, len(labels) + 1) % _CALIBRATE_EVERY == 0
    network = Network(
        mean, std, _train((features[~holdout] - mean) / std, labels[~holdout])
    )
    temperature = fit_temperature(network.logits(features[holdout]), labels[holdout])
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy. Return 1 for empty input.

    Labels are smoothed with one pseudocount per class, so that a small sample that happens to be
    perfectly separable doesn't make the network overconfident.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[losses.argmin()])


def _train(inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    weights = _initial_weights(inputs.shape[1])
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(weights, inputs[batch_indices], labels[batch_indices])
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(weights, gradients, moments):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            weight -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return weights


def _initial_weights(n_features: int) -> tuple[np.ndarray, ...]:
    w1 = np.random.default_rng(0).normal(
        0, n_features**-0.5, (n_features, _HIDDEN_UNITS)
    )
    return w1, np.zeros(_HIDDEN_UNITS), np.zeros(_HIDDEN_UNITS), np.zeros(1)


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    w1, _, w2, _ = weights
    hidden, logits = _forward(weights, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    return (
        inputs.T @ grad_hidden + _WEIGHT_DECAY * w1,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + _WEIGHT_DECAY * w2,
        grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

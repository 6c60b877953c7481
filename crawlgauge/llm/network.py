"""A small two-layer network in numpy, with probabilities calibrated by temperature scaling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

N_HIDDEN = 32
N_STEPS = 2000
BATCH_ROWS = 256
WEIGHT_DECAY = 1e-3

# Every n-th example is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 101)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def smoothed_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Optimise the parameters in place with Adam, decaying the learning rate linearly to 0."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, n_steps + 1):
        step_size = (
            rate * (1 - step / n_steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-9)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train on labels in [0, 1]. If all are equal, the model predicts their smoothed mean."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        network = cls(
            centre=np.zeros(n_features),
            spread=np.ones(n_features),
            hidden_weights=rng.normal(0, 1 / n_features, (n_features, N_HIDDEN)),
            hidden_bias=np.zeros(N_HIDDEN),
            output_weights=np.zeros(N_HIDDEN),
            output_bias=np.array([smoothed_log_odds(labels)]),
        )
        if len(np.unique(labels)) < 2:
            return network

        network = replace(
            network, centre=features.mean(axis=0), spread=features.std(axis=0) + 0.01
        )
        # Striding over the examples in label order gives a stratified train/calibration split.
        holdout = np.argsort(labels, kind="stable")[
            CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
        ]
        network._train(
            np.delete(features, holdout, axis=0), np.delete(labels, holdout), rng
        )
        temperature = fit_temperature(
            network.logits(features[holdout]), labels[holdout]
        )
        return replace(network, temperature=temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(labels), size=BATCH_ROWS)
            inputs, hidden, logits = self._layers(features[batch])
            errors = (sigmoid(logits) - labels[batch]) / BATCH_ROWS
            hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
            return [
                inputs.T @ hidden_errors + WEIGHT_DECAY * self.hidden_weights,
                hidden_errors.sum(axis=0),
                hidden.T @ errors + WEIGHT_DECAY * self.output_weights,
                errors.sum(keepdims=True),
            ]

        parameters = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        minimise(parameters, compute_gradients, N_STEPS, rate=0.01)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 with fewer than two distinct labels.

    Platt's smoothed targets keep it from collapsing to 0 when the classes are perfectly separated.
    """
    if len(np.unique(labels)) < 2:
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            np.argmin((np.logaddexp(0, scaled) - targets * scaled).sum(axis=1))
        ]
    )

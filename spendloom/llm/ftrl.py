"""FTRL (follow-the-regularised-leader) for sparse softmax regression, and temperature scaling."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(1 / 32, 32, 241)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser (McMahan et al., 2013) with elastic-net penalties `l1` and `l2`.

    The per-weight learning rate is `rate / (smoothing + sqrt(sum of squared gradients))`. The state
    holds two accumulators per feature and class: the adjusted gradient sum and the sum of squared
    gradients.
    """

    rate: float = 0.5
    smoothing: float = 0.02
    l1: float = 0.002
    l2: float = 0.01

    @staticmethod
    def start(num_features: int, num_classes: int) -> np.ndarray:
        """Return the zero-initialised optimiser state."""
        return np.zeros((2, num_features, num_classes), np.float32)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative loss.

        A weight is exactly 0 while the magnitude of its adjusted gradient sum is at most `l1`.
        """
        grad_sums, sq_grad_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Update `state` in place with one online pass over sparse examples, in input order."""
        for label, start, stop in zip(labels, offsets, offsets[1:]):
            active_state = state.take(features[start:stop], axis=1)
            weights = self.weights(active_state)
            error = softmax(values[start:stop] @ weights)
            error[label] -= 1
            gradient = np.outer(values[start:stop], error)
            grad_sums, sq_grad_sums = active_state
            prev_norm = np.sqrt(sq_grad_sums)
            sq_grad_sums += gradient * gradient
            grad_sums += (
                gradient - (np.sqrt(sq_grad_sums) - prev_norm) / self.rate * weights
            )
            state[:, features[start:stop]] = active_state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy on held-out logits.

    Labels are smoothed with a pseudocount of one, as in Platt scaling. Otherwise a perfectly
    classified sample would drive the temperature to 0.
    """
    num_examples, num_classes = logits.shape
    targets = np.full(logits.shape, 1 / (num_examples + num_classes))
    targets[np.arange(num_examples), labels] *= num_examples + 1
    shifted = logits - logits.max(axis=1, keepdims=True)
    target_sum = (targets * shifted).sum()

    def loss(temperature: float) -> float:
        return (
            np.log(np.exp(shifted / temperature).sum(axis=1)).sum()
            - target_sum / temperature
        )

    return float(min(_TEMPERATURES, key=loss))

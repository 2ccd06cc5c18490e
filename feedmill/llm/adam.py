"""The Adam optimizer (Kingma and Ba, 2015) for a flat vector of weights."""

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8
# Keeps the moments of unused weights from decaying into subnormal numbers, which are very slow.
_MIN_GRADIENT = 1e-15


class Adam:
    """Adam optimizer that updates ``weights`` in place from the supplied gradients."""

    def __init__(self, weights: np.ndarray) -> None:
        self._vector, self._steps = weights, 0
        # Unnormalized moment estimates. The (1 - decay) factors scale the learning rate instead.
        self._sum = np.zeros_like(weights)
        self._square_sum = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update, changing each weight by roughly ``learning_rate``."""
        self._steps += 1
        buffer = gradient + _MIN_GRADIENT
        self._sum *= _MEAN_DECAY
        self._sum += buffer
        self._square_sum *= _SQUARE_DECAY
        self._square_sum += np.square(buffer, out=buffer)

        mean_scale = 1 - _MEAN_DECAY
        rms_scale = (1 - _SQUARE_DECAY) ** 0.5
        bias_correction = (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        np.sqrt(self._square_sum, out=buffer)
        buffer += _EPSILON / rms_scale
        np.divide(self._sum, buffer, out=buffer)
        buffer *= learning_rate * bias_correction * mean_scale / rms_scale
        self._vector -= buffer

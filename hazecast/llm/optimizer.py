"""Gradient-based optimizer for the small NumPy networks."""

import numpy as np


class Adam:
    """Adam (Kingma and Ba, 2015) with one step size per row, so that updates preserve the gradient's direction."""

    def __init__(
        self,
        parameters: list[np.ndarray],
        learning_rate: float,
        beta1: float = 0.9,
        beta2: float = 0.99,
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.momentum = beta1
        self.memory = beta2
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter[..., :1]) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> list[np.ndarray]:
        """Update the parameters in place, and return the step size of each row."""
        self._steps += 1
        step_sizes = []
        for parameter, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self._means, self._squares
        ):
            first_moment += (1 - self.momentum) * (gradient - first_moment)
            row_mean_squares = (
                np.einsum("...i,...i->...", gradient, gradient)[..., None]
                / gradient.shape[-1]
            )
            second_moment += (1 - self.memory) * (row_mean_squares - second_moment)
            step_sizes.append(
                self.rate
                / (np.sqrt(second_moment / (1 - self.memory**self._steps)) + 1e-9)
            )
            parameter -= (
                step_sizes[-1] / (1 - self.momentum**self._steps) * first_moment
            )
        return step_sizes

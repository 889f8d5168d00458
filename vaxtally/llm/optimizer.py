"""Gradient descent for the two models that are trained on a bounded sample."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam (Kingma and Ba, 2015), with linear learning rate decay to zero over ``total_steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, total_steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = total_steps
        self.means = [np.zeros(parameter.shape) for parameter in parameters]
        self.squares = [np.zeros(parameter.shape) for parameter in parameters]
        self.taken = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step, updating the parameters in place."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= np.sqrt(1 - 0.999**self.taken) / (1 - 0.9**self.taken)
        for parameter, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

"""AdaGrad optimizer for training the graphical models."""

import numpy as np


class AdaGrad:
    """In-place gradient ascent on a matrix, with per-weight learning rates that decay as squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights, self.rate = weights, learning_rate
        self.squares = np.ones_like(weights)

    def ascend(
        self, gradient: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient step to ``columns`` (all by default), which must not contain duplicates."""
        self.squares[:, columns] += gradient**2
        self.weights[:, columns] += (
            self.rate * gradient / np.sqrt(self.squares[:, columns])
        )

    def ascend_columns(self, columns: np.ndarray, gradient_terms: np.ndarray) -> None:
        """Sum the gradient terms by column index and apply one sparse update."""
        unique_columns, inverse = np.unique(columns, return_inverse=True)
        self.ascend(
            np.stack([np.bincount(inverse, row) for row in gradient_terms]),
            unique_columns,
        )

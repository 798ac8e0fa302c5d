"""Loss functions for boosted trees. Raw scores and targets are arrays indexed by output and row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert raw scores to class probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


# Functions that map raw scores to predictions, keyed by the name saved with the model.
RESPONSE_FUNCTIONS = {"softmax": softmax, "exp": np.exp}


class ClassLoss(NamedTuple):
    """Weighted multiclass log loss. The single target is the class label."""

    class_weights: tuple[float, ...]
    response = "softmax"

    def derivatives(
        self, scores: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and hessian of the loss with respect to each raw score."""
        labels = targets[0].astype(np.uint8)
        probs = softmax(scores)
        weights = np.array(self.class_weights, scores.dtype).take(labels)
        one_hot = labels == np.arange(len(scores), dtype=np.uint8)[:, None]
        return weights * (probs - one_hot), weights * (probs * (1 - probs))


class PoissonLoss(NamedTuple):
    """Poisson deviance, with one independent count per output."""

    response = "exp"

    def derivatives(
        self, scores: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and hessian of the loss with respect to each raw score."""
        means = np.exp(scores)
        return means - targets, means


Loss = ClassLoss | PoissonLoss

"""A parameter-free classifier for testing the serving path end to end, from stored bytes to predictions."""

import numpy as np

from boxframe.operators.rendering import Model


def load_quadrant_model() -> Model:
    return predict_yellowest_quadrant


def predict_yellowest_quadrant(inputs: np.ndarray) -> np.ndarray:
    """Return the softmax of each quadrant's mean red + green - blue, in row-major order."""
    n_images, height, width, _ = inputs.shape
    half_means = inputs.reshape(n_images, 2, height // 2, -1).mean(
        axis=2, dtype=np.float64
    )
    logits = half_means.reshape(n_images, 4, width // 2, 3).mean(axis=2) @ np.array(
        [1.0, 1.0, -1.0]
    )
    exp_logits = np.exp(logits)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

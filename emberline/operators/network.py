"""Classifier weights and the forward pass used for batch inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BATCH_NORM_EPSILON = 1e-3
TRAINABLE_TENSORS = ("kernel", "bias", "gamma", "beta")
FROZEN_TENSORS = ("moving_mean", "moving_var")

# Rows are processed in fixed-size blocks that fit in the CPU cache. Every row goes through the same
# floating-point operations, so its result never depends on the other rows in the batch.
_BLOCK_ROWS = 256


@dataclass(frozen=True, eq=False)
class Layer:
    """A dense layer. Hidden layers also use batch normalization and a ReLU activation."""

    name: str
    kernel: np.ndarray
    bias: np.ndarray
    gamma: np.ndarray | None = None
    beta: np.ndarray | None = None
    moving_mean: np.ndarray | None = None
    moving_var: np.ndarray | None = None

    @property
    def inputs(self) -> int:
        return self.kernel.shape[0]

    @property
    def units(self) -> int:
        return self.kernel.shape[1]

    def tensors(
        self, names: Sequence[str] = TRAINABLE_TENSORS + FROZEN_TENSORS
    ) -> dict[str, np.ndarray]:
        """Return the requested tensors by name, skipping any this layer does not have."""
        return {
            name: getattr(self, name)
            for name in names
            if getattr(self, name) is not None
        }

    def affine(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the kernel and bias as float64, with batch normalization folded in."""
        kernel = self.kernel.astype(np.float64)
        bias = self.bias.astype(np.float64)
        if self.gamma is None:
            return kernel, bias
        scale = self.gamma / np.sqrt(
            self.moving_var.astype(np.float64) + BATCH_NORM_EPSILON
        )
        return kernel * scale, (bias - self.moving_mean) * scale + self.beta


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable row-wise softmax."""
    # Rows are short, so computing their maxima is much faster in column-major order.
    exp_logits = np.exp(logits - np.asfortranarray(logits).max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def class_probabilities(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Return class probabilities for each row of standardized `inputs`, in the same dtype."""
    *hidden_layers, (output_kernel, output_bias) = (
        [tensor.astype(inputs.dtype) for tensor in layer.affine()] for layer in layers
    )
    num_rows = len(inputs)
    padded = np.pad(inputs, ((0, -num_rows % _BLOCK_ROWS), (0, 0)))
    logits = np.empty((len(padded), layers[-1].units), inputs.dtype)
    # Reuse these buffers across blocks. For ReLU, np.maximum is much faster with an array of zeros than a scalar.
    outputs, zeros = (
        [np.zeros((_BLOCK_ROWS, len(bias)), inputs.dtype) for _, bias in hidden_layers]
        for _ in range(2)
    )
    for start in range(0, num_rows, _BLOCK_ROWS):
        activations = padded[start : start + _BLOCK_ROWS]
        for (kernel, bias), output, zero in zip(hidden_layers, outputs, zeros):
            activations = np.matmul(activations, kernel, out=output)
            activations += bias
            np.maximum(activations, zero, out=activations)
        logits[start : start + _BLOCK_ROWS] = activations @ output_kernel
    return softmax(logits[:num_rows] + output_bias)

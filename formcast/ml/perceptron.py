"""NumPy kernels for ReLU regression networks, run by each task on its own rows.

MLlib's multilayer perceptron only supports classification. ``sizes`` lists the number of inputs
followed by the units per layer. All weights and biases are stored in one flat vector, which is
what tasks exchange.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

Layers = list[tuple[np.ndarray, np.ndarray]]

CHUNK_ROWS = 512
# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8
# Weights, first moments and second moments below these magnitudes affect no prediction or update.
_FLUSH_THRESHOLDS = np.array([[1e-10], [1e-20], [1e-30]], np.float32)
_CACHE_LINE_BYTES = 64
# An Adam update makes many passes over its arrays, so it runs in chunks that fit in the CPU cache.
_UPDATE_CHUNK_SIZE = 24_576
# OpenBLAS skips copying the operands when a matrix multiplication is small enough.
_MATMUL_BLOCK_OPS = 2**19


def aligned_zeros(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Allocate zeros with cache-line-aligned rows, so no SIMD instruction spans two cache lines."""
    *outer_dims, width = shape
    line_items = _CACHE_LINE_BYTES // np.dtype(dtype).itemsize
    padded_shape = (*outer_dims, math.ceil(width / line_items) * line_items)
    buffer = np.zeros(math.prod(padded_shape) + line_items, dtype)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + math.prod(padded_shape)].reshape(padded_shape)[
        ..., :width
    ]


def get_layer_views(sizes: Sequence[int], parameters: np.ndarray) -> Layers:
    """Return views of each layer's weights, with shape (inputs, units), and biases."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(sizes):
        block = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        offset += block.size
    return layers


def init_parameters(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Initialize each layer's weights and biases uniformly within +/- 1 / sqrt(fan_in)."""
    rng = np.random.default_rng(seed)
    blocks = [
        rng.uniform(-1, 1, (n + 1) * units) / np.sqrt(n) for n, units in pairwise(sizes)
    ]
    return np.concatenate(blocks).astype(np.float32)


class Dropout:
    """Generates masks that drop a unit wherever ``rng.random(shape, np.float32) < rate``.

    Comparing the generator's raw bits is twice as fast as converting them to floats first.
    This consumes the generator, so it should not be reused.
    """

    def __init__(self, rate: float, rng: np.random.Generator):
        self.bits = rng.bit_generator
        self.boost = np.float32(1 / (1 - rate))
        # A float32 uses the top 24 bits of a half-word, and an earlier draw may have buffered one.
        self.least = math.ceil(float(np.float32(rate)) * 2**24) << 8
        state = self.bits.state
        self.left = np.full(state["has_uint32"], state["uinteger"] >= self.least)

    def mask(self, n_rows: int, n_units: int) -> np.ndarray:
        size = n_rows * n_units
        words = self.bits.random_raw((size - len(self.left) + 1) // 2).astype(
            "<u8", copy=False
        )
        keep_flags = np.concatenate([self.left, words.view("<u4") >= self.least])
        mask, self.left = keep_flags[:size].astype(np.float32), keep_flags[size:]
        mask *= self.boost
        return mask.reshape(n_rows, n_units)


def _blocked_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    """Write ``left @ right`` to ``out``, splitting large products into equal row blocks."""
    block_rows = _MATMUL_BLOCK_OPS // right.size
    if 1 < block_rows < len(left) and len(left) % block_rows == 0:
        left, out = (
            matrix.reshape(-1, block_rows, matrix.shape[1]) for matrix in (left, out)
        )
    np.matmul(left, right, out=out)


class Workspace:
    """Preallocated forward and backward pass buffers, reused across batches of the same size."""

    def __init__(self, layers: Layers, batch_size: int, dtype: np.dtype):
        self.layers, self.height = layers, batch_size
        buffer_dtype = np.result_type(layers[0][0], dtype)
        widths = [len(b) for _, b in layers[:-1]]
        self.units, self.gates, self.blames = (
            [
                aligned_zeros([batch_size * width], buffer_dtype).reshape(
                    batch_size, width
                )
                for width in widths
            ]
            for _ in range(3)
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        for (weights, biases), activations in zip(self.layers, self.units):
            inputs = np.matmul(inputs, weights, out=activations)
            activations += biases
            # NumPy vectorizes the maximum of two arrays, but not of an array and a scalar.
            np.maximum(activations, np.zeros_like(activations[0]), out=activations)
        return self._outputs(inputs)

    def backpropagate(
        self,
        gradients: Layers,
        inputs: np.ndarray,
        labels: np.ndarray,
        masks: Sequence[np.ndarray],
    ) -> float:
        """See ``backpropagate``. One gate per unit applies ReLU and dropout in both passes."""
        layer_inputs = [inputs, *self.units]
        for i, (activations, gate) in enumerate(zip(self.units, self.gates)):
            weights, biases = self.layers[i]
            _blocked_matmul(layer_inputs[i], weights, activations)
            activations += biases
            gate[:] = activations > 0
            if i < len(masks):
                gate *= masks[i]
            activations *= gate
        errors = self._outputs(layer_inputs[-1]) - labels
        delta = errors[:, None] * (2 / len(errors))
        for i in reversed(range(len(self.layers))):
            _blocked_matmul(layer_inputs[i].T, delta, gradients[i][0])
            np.add.reduce(delta, out=gradients[i][1])
            if i:
                weights = self.layers[i][0]
                prev_delta = self.blames[i - 1]
                # ``dot`` zeroes its output first, but ``matmul`` is slow on a single column.
                matmul_fn = np.dot if delta.shape[1] == 1 else np.matmul
                delta = matmul_fn(
                    delta.astype(prev_delta.dtype, copy=False),
                    weights.T,
                    out=prev_delta,
                )
                delta *= self.gates[i - 1]
        return float(errors @ errors)

    def _outputs(self, activations: np.ndarray) -> np.ndarray:
        weights, biases = self.layers[-1]
        return np.einsum("ij,j->i", activations, weights[:, 0]) + biases


def predict(layers: Layers, inputs: np.ndarray) -> np.ndarray:
    """Predict in fixed-size chunks, which fit in cache and give equal rows bit-identical results."""
    padded = np.pad(inputs, ((0, CHUNK_ROWS - len(inputs) % CHUNK_ROWS), (0, 0)))
    chunks = np.split(padded, len(padded) // CHUNK_ROWS)
    workspace = Workspace(layers, CHUNK_ROWS, inputs.dtype)
    return np.concatenate([workspace.predict(chunk) for chunk in chunks])[: len(inputs)]


def backpropagate(
    layers: Layers,
    gradients: Layers,
    inputs: np.ndarray,
    labels: np.ndarray,
    masks: Sequence[np.ndarray] = (),
) -> float:
    """Write the batch's MSE gradient to ``gradients`` and return the sum of squared errors.

    ``masks`` are dropout masks, applied to the leading hidden layers.
    """
    return Workspace(layers, len(inputs), inputs.dtype).backpropagate(
        gradients, inputs, labels, masks
    )


@dataclass
class Adam:
    """Adam optimizer. The rows of ``state`` are the parameters, first moments and second moments."""

    state: np.ndarray
    steps: int = 0

    @classmethod
    def starting_at(cls, parameters: np.ndarray) -> "Adam":
        return cls(
            np.stack([parameters, np.zeros_like(parameters), np.zeros_like(parameters)])
        )

    @property
    def parameters(self) -> np.ndarray:
        return self.state[0]

    def step(self, gradient: np.ndarray, rate: float, weight_decay: float) -> None:
        """Apply one update in place. ``gradient`` is overwritten as scratch space."""
        self.steps += 1
        sqrt_bias_correction = (1 - _BETA_2**self.steps) ** 0.5
        for start in range(0, len(gradient), _UPDATE_CHUNK_SIZE):
            chunk = slice(start, start + _UPDATE_CHUNK_SIZE)
            grad = gradient[chunk]
            state = self.state[:, chunk]
            parameters = state[0]
            first_moment = state[1]
            second_moment = state[2]
            grad += weight_decay * parameters
            grad *= 1 - _BETA_1
            first_moment *= _BETA_1
            first_moment += grad
            np.square(grad, out=grad)
            grad *= (1 - _BETA_2) / (1 - _BETA_1) ** 2
            second_moment *= _BETA_2
            second_moment += grad
            update = np.sqrt(second_moment, out=grad)
            update += _EPSILON * sqrt_bias_correction
            np.divide(first_moment, update, out=update)
            update *= rate * sqrt_bias_correction / (1 - _BETA_1**self.steps)
            parameters -= update

    def flush(self) -> None:
        """Flush negligible values to zero before they become subnormal and slow down every step."""
        self.state *= np.abs(self.state) >= _FLUSH_THRESHOLDS

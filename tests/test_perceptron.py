"""Tests that check training step computations against reference implementations."""

import numpy as np
import pytest

from formcast.ml import perceptron
from formcast.ml.training import Learner

LAYER_SIZES = (11, 128, 256, 128, 1)


def reference_gradient(layers, inputs, labels, masks):
    activations = [inputs]
    masks = [*masks, 1]
    grads = []
    for (weights, biases), mask in zip(layers, masks):
        activations.append(np.maximum(activations[-1] @ weights + biases, 0) * mask)
    delta = (
        2
        * (activations[-1] @ layers[-1][0] + layers[-1][1] - labels[:, None])
        / len(labels)
    )
    for (weights, _), layer_input, mask in reversed(
        list(zip(layers, activations, [1, *masks]))
    ):
        grads = [(layer_input.T @ delta).ravel(), delta.sum(0), *grads]
        delta = delta @ weights.T * (layer_input > 0) * mask
    return np.concatenate(grads)


@pytest.mark.parametrize("height", [64, 61])
def test_workspace_reused_across_batches_matches_reference_gradient(height):
    rng = np.random.default_rng(2)
    parameters = perceptron.init_parameters(LAYER_SIZES, 1).astype(float)
    gradient = np.empty_like(parameters)
    layers, layer_grads = (
        perceptron.get_layer_views(LAYER_SIZES, vector)
        for vector in (parameters, gradient)
    )
    workspace = perceptron.Workspace(layers, height, float)
    for _ in range(2):
        inputs = rng.normal(size=(height, 11))
        labels = rng.normal(size=height)
        masks = [(rng.random((height, width)) > 0.3) / 0.7 for width in (128, 256)]
        workspace.backpropagate(layer_grads, inputs, labels, masks)
        expected = reference_gradient(layers, inputs, labels, masks)
        np.testing.assert_allclose(gradient, expected, rtol=0, atol=1e-14)


def test_adam_updates_all_parameters_of_large_aligned_state():
    initial_params = perceptron.init_parameters(LAYER_SIZES, 1)
    adam = perceptron.Adam(
        Learner.starting_at(LAYER_SIZES, initial_params).state_ahead(0.5)
    )
    assert [row.ctypes.data % 64 for row in adam.state] == [0, 0, 0]
    adam.step(np.sign(initial_params), rate=0.01, weight_decay=0.1)
    np.testing.assert_allclose(
        adam.parameters, initial_params - 0.01 * np.sign(initial_params), atol=1e-7
    )


@pytest.mark.parametrize("earlier_draws", [0, 1])
@pytest.mark.parametrize("rate", [0.1, 0.3, 0.5])
def test_dropout_masks_from_raw_bits_match_uniform_float_masks(rate, earlier_draws):
    rng = np.random.default_rng(3)
    reference_rng = np.random.default_rng(3)
    for generator in (rng, reference_rng):
        generator.random(earlier_draws, np.float32)
    dropout = perceptron.Dropout(rate, rng)
    for shape in [(1, 1), (64, 256), (3, 5), (1, 1), (7, 3), (64, 128)]:
        expected = (reference_rng.random(shape, np.float32) >= rate) * np.float32(
            1 / (1 - rate)
        )
        np.testing.assert_array_equal(dropout.mask(*shape), expected, strict=True)

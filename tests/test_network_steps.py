"""Tests for the network's training step on synthetic batches."""

import numpy as np
import pytest

from podsift.models import network
from podsift.models.network import Network
from tests.comparison import measure_peak_bytes

LAYER_WIDTHS = (10, 128, 64, 32, 7)


def make_network_and_gradients() -> tuple[Network, Network]:
    params = Network.random(LAYER_WIDTHS, 0).numbers.astype(np.float32)
    return Network(LAYER_WIDTHS, params), Network(LAYER_WIDTHS, np.zeros_like(params))


def make_random_batches(
    shape: tuple[int, int], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    return rng.normal(size=(*shape, LAYER_WIDTHS[0])).astype(np.float32), rng.integers(
        LAYER_WIDTHS[-1], size=shape
    )


def test_subsequent_steps_reuse_layer_buffers():
    (model, gradient), rng = make_network_and_gradients(), np.random.default_rng(0)
    inputs, labels = make_random_batches((2, 64), rng)
    model.backpropagate(inputs, labels, 0.3, rng, gradient)
    hidden_output_bytes = labels.size * sum(LAYER_WIDTHS[1:-1]) * inputs.itemsize
    assert (
        measure_peak_bytes(
            lambda: model.backpropagate(inputs, labels, 0.3, rng, gradient)
        )
        < hidden_output_bytes
    )


def test_step_is_unaffected_by_stale_buffer_contents():
    model, gradient = make_network_and_gradients()
    steps = [
        ((2, 64), 0.3),
        ((2, 64), 0.3),
        ((1, 1), 0.3),
        ((1, 37), 0.3),
        ((2, 64), 0.0),
        ((2, 64), 0.3),
    ]
    for seed, (shape, dropout) in enumerate(steps):
        batches = make_random_batches(shape, np.random.default_rng(seed))
        fresh_model, (_, expected_gradient) = (
            Network(LAYER_WIDTHS, model.numbers.copy()),
            make_network_and_gradients(),
        )
        loss = model.backpropagate(
            *batches, dropout, np.random.default_rng(seed), gradient
        )
        assert loss == fresh_model.backpropagate(
            *batches, dropout, np.random.default_rng(seed), expected_gradient
        )
        np.testing.assert_array_equal(gradient.numbers, expected_gradient.numbers)
        np.testing.assert_array_equal(model.numbers, fresh_model.numbers)


def test_random_uint16_matches_numpy_generator():
    rng = np.random.default_rng(1)
    reference_rng = np.random.default_rng(1)
    for size in (4, 16_384, 2, 4, 8_192, 12, 7, 8, 1, 64):
        expected = reference_rng.integers(2**16, size=size, dtype=np.uint16)
        np.testing.assert_array_equal(
            network.random_uint16(rng, size), expected, strict=True
        )

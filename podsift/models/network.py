"""Forward and backward passes of the feed-forward network, for one shard or one Arrow batch.

Each hidden layer applies a linear transform, batch normalization and ReLU. Tensor names match the ``saved_network``
table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from podsift.models.base import log_softmax
from podsift.operators.matrices import in_blocks

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1

_NORM_PARTS = ("mean", "var", "gain", "shift")
# Combined views of adjacent tensor pairs that are updated together, keyed by the first tensor of each pair.
_SPANS = {"mean": "running", "gain": "affine"}
_CACHE_LINE_BYTES = 64


def tensor_shapes(widths: Sequence[int]) -> dict[str, tuple[int, ...]]:
    """Return each tensor's shape by name, given the layer widths from input to output."""
    shapes = {}
    for layer, (n_in, n_out) in enumerate(pairwise(widths), start=1):
        shapes |= {
            f"layer{layer}.weight": (n_out, n_in),
            f"layer{layer}.bias": (n_out,),
        }
        if layer < len(widths) - 1:
            shapes |= {f"norm{layer}.{param}": (n_out,) for param in _NORM_PARTS}
    return shapes


@dataclass(frozen=True)
class Network:
    """A network stored as one flat array, so that an optimizer step or an average over shards is a single operation."""

    widths: tuple[int, ...]
    numbers: np.ndarray

    @classmethod
    def from_tensors(
        cls, widths: Sequence[int], tensors: Mapping[str, Sequence[float]]
    ) -> "Network":
        """Build a network from flattened tensors keyed by name."""
        return cls(
            tuple(widths),
            np.concatenate([tensors[name] for name in tensor_shapes(widths)]),
        )

    @classmethod
    def random(cls, widths: Sequence[int], seed: int) -> "Network":
        """Initialize a network with Kaiming-normal hidden weights and Xavier-normal output weights."""
        rng, tensors = np.random.default_rng(seed), {}
        for name, shape in tensor_shapes(widths).items():
            if name.endswith("weight"):
                fan = (
                    sum(shape) if name == f"layer{len(widths) - 1}.weight" else shape[1]
                )
                tensors[name] = rng.normal(0, math.sqrt(2 / fan), math.prod(shape))
            else:
                tensors[name] = np.full(shape, float(name.endswith(("var", "gain"))))
        return cls.from_tensors(widths, tensors)

    @cached_property
    def layers(self) -> list[dict[str, np.ndarray]]:
        """Each layer's tensors and ``_SPANS`` pairs, keyed by short name, as views into ``numbers``."""
        layers, start = [], 0
        for name, shape in tensor_shapes(self.widths).items():
            param = name.partition(".")[2]
            end = start + math.prod(shape)
            if param == "weight":
                layers.append({})
            if param in _SPANS:
                layers[-1][_SPANS[param]] = self.numbers[
                    start : 2 * end - start
                ].reshape(2, 1, -1)
            layers[-1][param], start = self.numbers[start:end].reshape(shape), end
        return layers

    def tensor_rows(self) -> list[tuple[str, list[int], list[float]]]:
        """Return a (name, shape, flattened values) row for each tensor."""
        tensors = (
            tensor
            for layer in self.layers
            for param, tensor in layer.items()
            if param not in _SPANS.values()
        )
        return [
            (name, list(t.shape), t.ravel().tolist())
            for name, t in zip(tensor_shapes(self.widths), tensors)
        ]

    def log_probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return log probabilities without dropout. Batch norm is linear at inference, so it is fused into its layer."""
        *hidden, output = self.layers
        gains = [
            layer["gain"] / np.sqrt(layer["var"] + NORM_EPSILON) for layer in hidden
        ]
        fused = [
            (t["weight"].T * gain, (t["bias"] - t["mean"]) * gain + t["shift"])
            for t, gain in zip(hidden, gains)
        ]

        def compute_logits(activations: np.ndarray) -> np.ndarray:
            for weight, bias in fused:
                activations = activations @ weight
                activations += bias
                np.maximum(activations, 0, out=activations)
            return activations @ output["weight"].T + output["bias"]

        return log_softmax(
            in_blocks(
                compute_logits, inputs.astype(self.numbers.dtype, copy=False)
            ).astype(np.float64)
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the softmax class probabilities for each row."""
        return np.exp(self.log_probabilities(inputs))

    def backpropagate(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
        gradient: "Network",
    ) -> float:
        """Return the total loss over stacked mini-batches and write the gradient of the mean loss to ``gradient``.

        Each mini-batch is normalized with its own statistics. Dropout is applied after all hidden layers but the last.
        """
        *tensors, output = self.layers
        if (key := (labels.shape, dropout)) not in self._in_training:
            self._in_training[key] = [
                _Hidden(t, labels.shape, 0.0 if t is tensors[-1] else dropout)
                for t in tensors
            ]
        hidden = self._in_training[key]
        activations = [inputs.reshape(labels.size, -1)]
        for layer in hidden:
            activations.append(layer.forward(activations[-1], rng))

        log_probs = log_softmax(activations[-1] @ output["weight"].T + output["bias"])
        target_indices = np.arange(0, log_probs.size, self.widths[-1]) + labels.ravel()
        delta = np.exp(log_probs)
        delta.ravel()[target_indices] -= 1
        delta /= labels.size

        *hidden_grads, grads = gradient.layers
        np.matmul(delta.T, activations[-1], out=grads["weight"])
        np.add.reduce(delta, out=grads["bias"])
        next_layer = output
        for layer, grads, layer_inputs in reversed(
            list(zip(hidden, hidden_grads, activations))
        ):
            delta = layer.backward(layer_inputs, delta, next_layer["weight"], grads)
            next_layer = layer.tensors
        return -float(log_probs.take(target_indices).sum())

    @cached_property
    def _in_training(self) -> dict[tuple, list["_Hidden"]]:
        """Cache of training-mode hidden layers, keyed by mini-batch stack shape and dropout rate."""
        return {}


class _Hidden:
    """A training-mode hidden layer for stacked mini-batches of a fixed shape.

    Steps are too short to amortize array allocation, so they reuse a few buffers, which stay in the CPU cache.
    """

    def __init__(
        self, tensors: dict[str, np.ndarray], shape: tuple[int, int], dropout: float
    ):
        (n_batches, n_rows), n_units, dtype = (
            shape,
            len(tensors["bias"]),
            tensors["bias"].dtype,
        )
        self.tensors = tensors
        self.dropout = dropout
        self.n_rows = n_rows
        buffers = _empty_aligned((3, *shape, n_units), dtype)
        self.normal, self.gate, self.output = buffers
        self.normal_rows, _, self.output_rows = buffers.reshape(3, -1, n_units)
        self.gate_and_output = buffers[1:]
        self.is_active = _empty_aligned(self.gate.shape, np.dtype(bool))
        self.means_by_batch = np.empty((n_batches, 2, 1, n_units), dtype)
        self.means = self.means_by_batch.swapaxes(0, 1)
        self.precision = np.empty((n_batches, 1, n_units), dtype)
        self.averager = np.full((1, n_rows), 1 / n_rows, dtype)

    def forward(self, inputs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Compute the layer's output and update its running mean and variance."""
        tensors = self.tensors
        normalized = self.normal
        mask = self.gate
        output = self.output
        np.matmul(inputs, tensors["weight"].T, out=self.normal_rows)
        mean = np.matmul(self.averager, normalized, out=self.means[0])
        normalized -= mean
        variance = np.matmul(
            self.averager, np.square(normalized, out=output), out=self.precision
        )
        if self.n_rows > 1:
            mean += tensors["bias"]
            self.means[1] = variance * (self.n_rows / (self.n_rows - 1))
            for batch_idx in range(len(normalized)):
                tensors["running"] += NORM_MOMENTUM * (
                    self.means_by_batch[batch_idx] - tensors["running"]
                )
        normalized *= np.reciprocal(
            np.sqrt(variance + NORM_EPSILON), out=self.precision
        )
        np.multiply(normalized, tensors["gain"], out=output)
        output += tensors["shift"]
        is_active = np.greater(output, 0, out=self.is_active)
        if self.dropout:
            is_active &= random_uint16(rng, normalized.size).reshape(
                normalized.shape
            ) >= int(self.dropout * 2**16)
        mask[...] = is_active.view(np.uint8)
        if self.dropout:
            mask *= 1 / (1 - self.dropout)
        output *= mask
        return self.output_rows

    def backward(
        self,
        inputs: np.ndarray,
        next_delta: np.ndarray,
        next_weight: np.ndarray,
        grads: dict[str, np.ndarray],
    ) -> np.ndarray:
        """Fill ``grads`` and return the gradient at the linear output. Overwrites the output and gate buffers."""
        np.matmul(next_delta, next_weight, out=self.output_rows)
        delta = np.multiply(self.output, self.gate, out=self.output)
        products = np.multiply(delta, self.normal, out=self.gate)
        means = np.matmul(self.averager, self.gate_and_output, out=self.means)
        mean_gain_grad = means[0]
        mean_shift_grad = means[1]
        np.multiply(
            np.add.reduce(self.means_by_batch), self.n_rows, out=grads["affine"]
        )
        delta -= mean_shift_grad
        delta -= np.multiply(self.normal, mean_gain_grad, out=products)
        delta *= self.tensors["gain"] * self.precision
        np.matmul(self.output_rows.T, inputs, out=grads["weight"])
        return self.output_rows


def random_uint16(rng: np.random.Generator, size: int) -> np.ndarray:
    """Return the same values as ``rng.integers(2**16, size=size, dtype=np.uint16)`` by splitting raw words in bulk."""
    if size % 4:
        return rng.integers(2**16, size=size, dtype=np.uint16)
    raw_uint32 = rng.bit_generator.random_raw(size // 4).view(np.uint32)
    # If the generator has a uint32 buffered from an earlier call, emit it first and buffer the last one in its place.
    if (state := rng.bit_generator.state)["has_uint32"]:
        rng.bit_generator.state = state | {"uinteger": int(raw_uint32[-1])}
        raw_uint32[1:] = raw_uint32[:-1]
        raw_uint32[0] = state["uinteger"]
    return raw_uint32.view(np.uint16)


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses avoid crossing cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)

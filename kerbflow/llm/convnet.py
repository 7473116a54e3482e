"""A small character-level CNN in NumPy that classifies a text span given its left and right context.

Character embeddings pass through a convolution and a ReLU. The activations are mean-pooled separately over the left
context, the value and the right context, and a hidden layer maps the three pooled vectors to log odds. Examples are
concatenated into one array, so they need no padding to a common length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbflow.llm.arrays import logistic

# All non-ASCII characters map to the last symbol.
SYMBOLS = 129
EMBEDDING = 8
KERNEL = 5
FILTERS = 24
HIDDEN = 16
_PADDING = "\0" * (KERNEL - 1)


class Example(NamedTuple):
    before: str
    value: str
    after: str


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ForwardPass(NamedTuple):
    symbols: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    log_odds: np.ndarray


def init_network(rng: np.random.Generator) -> Network:
    """Initialise the weights randomly, giving characters of the same class similar embeddings."""

    def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *output_dims))

    char_classes = (
        str.islower,
        str.isupper,
        str.isdigit,
        str.isspace,
        "aeiouAEIOU".__contains__,
    )
    embedding = rng.normal(0, 0.2, (SYMBOLS, EMBEDDING))
    embedding[:, : len(char_classes)] += [
        [test(chr(symbol)) for test in char_classes] for symbol in range(SYMBOLS)
    ]
    return Network(
        embedding,
        init_weights(KERNEL * EMBEDDING, FILTERS),
        np.zeros(FILTERS),
        init_weights(3 * FILTERS, HIDDEN),
        np.zeros(HIDDEN),
        init_weights(HIDDEN),
        np.zeros(1),
    )


def log_odds(network: Network, examples: Sequence[Example]) -> np.ndarray:
    """Return each example's positive-class log odds, independent of the other examples in the batch."""
    return _forward(network, examples).log_odds


def compute_gradient(
    network: Network, examples: Sequence[Example], labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean cross-entropy loss by backpropagation."""
    state = _forward(network, examples)
    grad_output = (logistic(state.log_odds) - labels) / len(labels)
    grad_hidden = np.outer(grad_output, network.output) * (state.hidden > 0)
    grad_pooled = (grad_hidden @ network.hidden.T).reshape(-1, FILTERS) / state.lengths[
        :, None
    ]
    grad_conv = grad_pooled.repeat(state.lengths, axis=0) * (state.responses > 0)
    grad_windows = (grad_conv @ network.filters.T).reshape(-1, KERNEL, EMBEDDING)
    grad_embedded = np.zeros((len(state.symbols), EMBEDDING))
    for shift in range(KERNEL):
        grad_embedded[shift : shift + len(grad_windows)] += grad_windows[:, shift]
    return Network(
        np.column_stack(
            [np.bincount(state.symbols, column, SYMBOLS) for column in grad_embedded.T]
        ),
        state.windows.T @ grad_conv,
        grad_conv.sum(axis=0),
        state.pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        state.hidden.T @ grad_output,
        grad_output.sum(keepdims=True),
    )


def train(
    network: Network,
    batches: Iterable[tuple[Sequence[Example], np.ndarray]],
    lr: float = 0.01,
) -> Network:
    """Train the network in place with one Adam step per batch."""
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step, (examples, labels) in enumerate(batches, start=1):
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            network, compute_gradient(network, examples, labels), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _forward(network: Network, examples: Sequence[Example]) -> _ForwardPass:
    # Left-pad each segment so that no window spans two segments and empty segments still have windows.
    segments = [_PADDING + segment for example in examples for segment in example]
    lengths = np.array([len(segment) for segment in segments])
    symbols = np.frombuffer(
        ("".join(segments) + _PADDING).encode("utf-32-le"), "<u4"
    ).clip(max=SYMBOLS - 1)
    embedded = network.embedding[symbols].ravel()
    windows = np.ascontiguousarray(
        sliding_window_view(embedded, KERNEL * EMBEDDING)[::EMBEDDING]
    )
    activations = np.maximum(windows @ network.filters + network.filter_bias, 0)
    pooled = (
        np.add.reduceat(activations, lengths.cumsum() - lengths) / lengths[:, None]
    ).reshape(len(examples), -1)
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return _ForwardPass(
        symbols,
        lengths,
        windows,
        activations,
        pooled,
        hidden,
        hidden @ network.output + network.output_bias,
    )

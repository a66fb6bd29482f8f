"""A small byte-level CNN text classifier, with backpropagation and a training loop.

Each text is split into overlapping chunks so that every filter-width byte n-gram is seen. Filters are convolved
over the byte embeddings and max-pooled per chunk, a hidden layer scores the chunk, and the mean over all chunks
gives one logit. A single outlier chunk therefore cannot dominate the score of a long document.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crashworks.llm.arrays import expand_ranges, lengths_to_segment_ids, sigmoid
from crashworks.llm.texts import Texts

FILTER_BYTES, CHUNK_POSITIONS = 5, 64
CHUNK_BYTES = CHUNK_POSITIONS + FILTER_BYTES - 1

# Padding token for texts shorter than one chunk.
_PADDING = 256
_CHUNKS_PER_BATCH = 192


class Chunks:
    """Overlapping chunks of a batch of texts. The last chunk is aligned to the text's end; empty text has one chunk."""

    def __init__(self, texts: Texts):
        self._offsets = texts.offsets
        self._lengths = texts.lengths
        self._last_starts = np.maximum(self._lengths - CHUNK_BYTES, 0)
        self._windows = sliding_window_view(
            np.pad(texts.data, (0, CHUNK_BYTES)), CHUNK_BYTES
        )
        self.counts = 1 - (-self._last_starts // CHUNK_POSITIONS)

    def take(self, text_ids: np.ndarray, chunk_ids: np.ndarray) -> np.ndarray:
        """Return one row of tokens for each pair of text index and chunk index within that text."""
        starts = self._offsets[text_ids] + np.minimum(
            chunk_ids * CHUNK_POSITIONS, self._last_starts[text_ids]
        )
        return np.where(
            np.arange(CHUNK_BYTES) < self._lengths[text_ids, None],
            self._windows[starts],
            np.int16(_PADDING),
        )


class ByteCNN(NamedTuple):
    """Model weights. Row ``k * embedding_dim + d`` of ``filters`` weights dimension ``d`` of a window's byte ``k``."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        seed: int = 0,
        embedding_dim: int = 8,
        num_filters: int = 32,
        hidden_dim: int = 32,
    ) -> "ByteCNN":
        """Return a randomly initialised model that predicts 0.5 for every text."""
        rng = np.random.default_rng(seed)

        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        fan_in = FILTER_BYTES * embedding_dim
        return cls(
            embedding=sample_normal(1, _PADDING + 1, embedding_dim),
            filters=sample_normal(fan_in**-0.5, fan_in, num_filters),
            # A chunk's max-pooled activation is about 2 at initialisation.
            filter_bias=np.full(num_filters, -2, np.float32),
            hidden=sample_normal(num_filters**-0.5, num_filters, hidden_dim),
            hidden_bias=np.zeros(hidden_dim, np.float32),
            output=np.zeros(hidden_dim, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks = Chunks(texts)
        text_ids = lengths_to_segment_ids(chunks.counts)
        chunk_ids = expand_ranges(0, chunks.counts)
        sums = np.zeros(len(texts))
        for batch in _batch_slices(len(text_ids)):
            pooled = reduce(
                np.maximum,
                self._responses(chunks.take(text_ids[batch], chunk_ids[batch])),
            )
            np.add.at(
                sums,
                text_ids[batch],
                self._rate(pooled + self.filter_bias) @ self.output,
            )
        return sigmoid(sums / chunks.counts + self.output_bias)

    def gradient(
        self, chunks: np.ndarray, text_ids: np.ndarray, labels: np.ndarray
    ) -> "ByteCNN":
        """Compute the gradient of a batch's mean log loss, given its chunks and the text index of each chunk.

        Max pooling backpropagates only to the argmax window.
        """
        pooled_batches = [
            self._winners(chunks[batch]) for batch in _batch_slices(len(chunks))
        ]
        features, windows = map(np.concatenate, zip(*pooled_batches))
        activations = self._rate(features)
        chunk_weights = 1 / np.bincount(text_ids)[text_ids]
        logits = (
            np.bincount(text_ids, chunk_weights * (activations @ self.output))
            + self.output_bias
        )

        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_scores = grad_logits[text_ids] * chunk_weights
        grad_hidden = np.outer(grad_scores, self.output) * (activations > 0)
        grad_features = grad_hidden @ self.hidden.T
        vocab_size = len(self.embedding)
        num_filters = len(self.filter_bias)
        bins = (
            windows[..., offset] * np.int64(num_filters) + np.arange(num_filters)
            for offset in range(FILTER_BYTES)
        )
        grad_bytes = np.stack(
            [
                np.bincount(b.ravel(), grad_features.ravel(), vocab_size * num_filters)
                for b in bins
            ]
        )
        grad_bytes = grad_bytes.reshape(FILTER_BYTES, vocab_size, num_filters)
        return ByteCNN(
            embedding=np.einsum(
                "ksf,kdf->sd",
                grad_bytes,
                self.filters.reshape(FILTER_BYTES, -1, num_filters),
            ),
            filters=(self.embedding.T @ grad_bytes).reshape(self.filters.shape),
            filter_bias=grad_features.sum(axis=0),
            hidden=features.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_scores @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for every chunk and filter, one position at a time."""
        embedded = self.embedding.take(chunks, axis=0)
        for position in range(CHUNK_POSITIONS):
            yield embedded[:, position : position + FILTER_BYTES].reshape(
                len(chunks), -1
            ) @ self.filters

    def _winners(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled feature and its argmax byte window for each chunk and filter."""
        conv_outputs = np.stack(list(self._responses(chunks)))
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        argmax_windows = windows[
            np.arange(len(chunks))[:, None], conv_outputs.argmax(axis=0)
        ]
        return conv_outputs.max(axis=0) + self.filter_bias, argmax_windows

    def _rate(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)


def train(
    texts: Texts,
    labels: np.ndarray,
    steps: int,
    batch_size: int = 32,
    max_chunks: int = 16,
    lr: float = 0.02,
) -> ByteCNN:
    """Train with Adam and class-balanced sampling. The result is deterministic for a given input.

    Each step estimates a sampled text's mean score from up to ``max_chunks`` evenly spaced chunks with a
    random offset, so the cost per step is bounded regardless of text length.
    """
    model = ByteCNN.untrained()
    rng = np.random.default_rng(0)
    chunks = Chunks(texts)
    if not len(labels):
        return model
    sample_weights = 1 / np.bincount(labels)[labels]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        counts = np.minimum(chunks.counts[batch], max_chunks)
        text_ids = lengths_to_segment_ids(counts)
        positions = (expand_ranges(0, counts) + rng.random(batch_size)[text_ids]) * (
            chunks.counts[batch] / counts
        )[text_ids]
        gradients = model.gradient(
            chunks.take(batch[text_ids], positions.astype(np.int64)),
            text_ids,
            labels[batch],
        )
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _batch_slices(num_chunks: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, num_chunks, _CHUNKS_PER_BATCH)
    )

"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Each byte maps to a learned embedding, plus a flag for
whether the 8-gram starting there occurred earlier in the chunk. A 1D convolution over these inputs
yields a peak activation and an activation density per filter and chunk. Both are max-pooled across
chunks, and a logistic output layer turns them into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyframe.llm.batches import (
    GOLDEN_RATIO_64,
    sliding_uint64_windows,
    flatten_bytes,
    expand_counts,
    run_boundaries,
)

CHUNK_BITS = 9
CHUNK, STRIDE = 1 << CHUNK_BITS, 448
N_INPUTS, FILTER_WIDTH, N_FILTERS = 8, 4, 16
# Density is a filter's total activation per this many bytes, so its scale is similar to the peaks.
DENSITY_BYTES = 8
# Minimum chunk length used to normalize densities, since estimates from a few bytes are unreliable.
MIN_DENSITY_LENGTH = 64
# Score chunks in fixed-size batches so memory use is independent of text length.
CHUNKS_PER_STEP = 32

BATCH_TEXTS = 16
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.1


class ChunkLayout(NamedTuple):
    """Chunk byte ranges for a batch of texts. Every text has at least one chunk, even if empty."""

    windows: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ChunkLayout:
        """Build the layout. Final chunks are end-aligned, so only short texts have short chunks."""
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        last_start = np.maximum(sizes - CHUNK, 0)
        text_idx, chunk_idx = expand_counts(1 - last_start // -STRIDE)
        starts = offsets[text_idx] + np.minimum(
            chunk_idx * STRIDE, last_start[text_idx]
        )
        windows = sliding_window_view(np.pad(data, (0, CHUNK + 8)), CHUNK + 8)
        return cls(windows, text_idx, starts, np.minimum(sizes, CHUNK)[text_idx])

    def symbols(self, chunk_slice: slice) -> np.ndarray:
        """Return a zero-padded row of bytes per chunk, adding 256 where a repeated 8-gram starts."""
        in_bounds = np.arange(CHUNK + 8) < self.lengths[chunk_slice, None]
        rows = self.windows[self.starts[chunk_slice]] * in_bounds
        ngrams = sliding_uint64_windows(rows.ravel()).reshape(rows.shape)[:, :CHUNK]
        hashes = (ngrams * GOLDEN_RATIO_64 >> np.uint64(32 + CHUNK_BITS)).astype(
            np.uint32
        )
        keys = np.sort(hashes << CHUNK_BITS | np.arange(CHUNK, dtype=np.uint32))
        row_idx, prev_idx = np.nonzero((keys[:, 1:] ^ keys[:, :-1]) < CHUNK)
        symbols = rows.astype(np.intp)
        symbols[row_idx, keys[row_idx, prev_idx + 1] % CHUNK] += 256
        return symbols * in_bounds


class ByteCnn(NamedTuple):
    """The network weights, a few thousand parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteCnn:
        """Initialize with random filters and a zeroed output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.3, (256, N_INPUTS - 1)),
            rng.normal(0, 0.2, (N_FILTERS, FILTER_WIDTH * N_INPUTS)),
            np.zeros(N_FILTERS),
            np.zeros(2 * N_FILTERS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int = 0
    ) -> ByteCnn:
        """Train on 0/1 labels, minimizing cross-entropy with Adam and learning rate decay."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step in range(1, n_steps + 1 if len(texts) else 0):
            batch_idx = rng.integers(len(texts), size=BATCH_TEXTS)
            learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
            gradients = model.gradients(texts.take(batch_idx), labels[batch_idx])
            for param, gradient, m, v in zip(
                model, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-6
                param -= learning_rate * (
                    m / (1 - 0.9**step) / denom + WEIGHT_DECAY * param
                )
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        chunks = ChunkLayout.of(texts)
        features = np.zeros((len(texts), len(self.output)), self.output.dtype)
        for start in range(0, len(chunks.starts), CHUNKS_PER_STEP):
            chunk_slice = slice(start, start + CHUNKS_PER_STEP)
            lengths = chunks.lengths[chunk_slice]
            activations = self._responses(
                self._inputs(chunks.symbols(chunk_slice)), lengths
            )
            np.maximum.at(
                features,
                chunks.owners[chunk_slice],
                _pool_activations(activations, lengths),
            )
        return self._combined(features)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> ByteCnn:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        chunks = ChunkLayout.of(texts)
        symbols = chunks.symbols(slice(None))
        first_chunk_idx = run_boundaries(chunks.owners)[:-1]
        inputs = self._inputs(symbols)
        activations = self._responses(inputs, chunks.lengths)
        pooled = _pool_activations(activations, chunks.lengths)
        features = np.maximum.reduceat(pooled, first_chunk_idx)
        grad_logit = ((self._combined(features) - labels) / len(labels)).astype(
            features.dtype
        )

        is_max = (pooled == features[chunks.owners]).astype(pooled.dtype)
        grad_feature = np.outer(grad_logit, self.output) / np.add.reduceat(
            is_max, first_chunk_idx
        )
        grad_peak, grad_density = np.split((is_max * grad_feature[chunks.owners]).T, 2)
        grad_activation = np.repeat(
            (grad_density * _density_scale(chunks.lengths))[..., None], CHUNK, 2
        )
        grad_activation[
            (*np.indices(grad_peak.shape), activations.argmax(2))
        ] += grad_peak
        grad_activation = (grad_activation * (activations > 0)).reshape(N_FILTERS, -1)

        grad_window = (self.filters.T @ grad_activation).reshape(
            FILTER_WIDTH, N_INPUTS, -1, CHUNK
        )
        grad_input = np.zeros((N_INPUTS, *symbols.shape), grad_window.dtype)
        for offset in range(FILTER_WIDTH):
            grad_input[..., offset : offset + CHUNK] += grad_window[offset]
        byte_values = symbols.ravel() & 255
        grad_embedding = [
            np.bincount(byte_values, channel.ravel(), 256)
            for channel in grad_input[:-1]
        ]
        return ByteCnn(
            np.column_stack(grad_embedding),
            grad_activation @ inputs,
            grad_activation.sum(1),
            grad_logit @ features,
            grad_logit.sum(keepdims=True),
        )

    def _inputs(self, symbols: np.ndarray) -> np.ndarray:
        """Return the flattened window of input vectors at each position of each chunk (im2col)."""
        repeat_flags = np.repeat(np.array([0, 1], self.embedding.dtype), 256)
        lookup_table = np.column_stack([np.tile(self.embedding, (2, 1)), repeat_flags])
        windows = sliding_window_view(symbols, FILTER_WIDTH, axis=1)[:, :CHUNK]
        return lookup_table.take(windows, axis=0).reshape(-1, FILTER_WIDTH * N_INPUTS)

    def _responses(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return ReLU activations indexed by filter, chunk and position."""
        activations = (self.filters @ inputs.T).reshape(N_FILTERS, -1, CHUNK)
        activations += self.filter_bias[:, None, None]
        for chunk_idx in np.flatnonzero(lengths < CHUNK):
            activations[:, chunk_idx, lengths[chunk_idx] :] = 0
        return activations.clip(0, np.inf, out=activations)

    def _combined(self, features: np.ndarray) -> np.ndarray:
        logits = (features.astype(float) * self.output).sum(1) + self.output_bias
        return 0.5 + 0.5 * np.tanh(logits / 2)


def _density_scale(lengths: np.ndarray) -> np.ndarray:
    return (DENSITY_BYTES / np.maximum(lengths, MIN_DENSITY_LENGTH)).astype(np.float32)


def _pool_activations(activations: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row per chunk: each filter's peak activation, then each filter's density."""
    densities = np.einsum("fcp->fc", activations) * _density_scale(lengths)
    return np.concatenate([activations.max(2), densities]).T

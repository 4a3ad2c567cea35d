"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of four hashed rows: two for the word and two for its stem. Related words therefore
share parameters, and a hash collision on one row affects only part of the embedding.

Max pooling propagates the gradient to a single position per filter, so a network trained from scratch rarely finds
the few informative words in a long text. Training therefore starts with soft pooling (log-mean-exp), which
propagates a gradient to every word.

A single maximum cannot distinguish one spurious match from repeated matches, so each filter keeps its top k
activations (k-max pooling; Kalchbrenner et al., 2014).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.ragged import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

FILTER_WIDTHS = (1, 2, 3)

_FILTERS_PER_WIDTH = 8
_POOL_TOP_K = 3
_CHANNELS = 4
_EMBEDDING_BITS = 20
_STEM_BYTES = 6
_CHUNK_WORDS = 8192
_BATCH, _LEAST_STEPS = 32, 300
# (filter, embedding) learning rates. Soft pooling mainly finds informative words; k-max pooling learns their weights.
_SOFT_RATES = (0.002, 0.3)
_HARD_RATES = (0.02, 0.01)
# Adagrad's accumulator starts at the square of this value, so a small first gradient cannot cause a large update.
_GRADIENT_FLOOR = 0.1
# Document frequency at which an embedding is shrunk by half after the soft pooling phase.
_HALF_SATURATION_TEXTS = 12


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return one array per text, with a (word hash, stem hash) row per lowercased word. Null texts have no words."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    byte_masks = np.array(
        [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
    )
    block_counts = (stops - starts + 7) // 8
    block_idx = concat_ranges(np.zeros_like(block_counts), block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * block_idx
    block_hashes = splitmix64(
        uint64_view[block_starts]
        & byte_masks.take(np.repeat(stops, block_counts) - block_starts, mode="clip")
    )
    word_hashes = np.add.reduceat(
        block_hashes * (2 * block_idx + 1).astype(np.uint64),
        lengths_to_offsets(block_counts)[:-1],
    )
    stem_hashes = splitmix64(
        ~(
            uint64_view[starts]
            & byte_masks.take(np.minimum(stops - starts, _STEM_BYTES))
        )
    )
    return np.split(
        np.stack([word_hashes, stem_hashes], axis=1),
        np.searchsorted(starts, offsets[1:]),
    )[:-1]


class _PooledActivations(NamedTuple):
    """Each filter's top k activations after ReLU (``heights``), their positions (``places``) and input windows."""

    heights: np.ndarray
    places: np.ndarray
    inputs: np.ndarray


class Gradients(NamedTuple):
    """Log loss gradients for each array in ``TextCnn.weights`` and for the embedding of each entry in ``words``."""

    weights: list[np.ndarray]
    words: np.ndarray
    embeddings: np.ndarray


class TextCnn:
    """A text CNN with hashed embeddings, filters of several widths, global k-max pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        # Filters are padded to the maximum width; this mask keeps the padding weights at zero.
        self._used = (
            np.arange(max(FILTER_WIDTHS) * _CHANNELS) < widths[:, None] * _CHANNELS
        )
        # Offsets at which a filter's windows overlap, used to stop one word contributing to two pooled activations.
        self._overlaps = np.array(
            [
                np.arange(1 - widths.max(), widths.max()).clip(1 - w, w - 1)
                for w in widths
            ]
        )
        self.filters = (
            self._random.normal(0, 0.5, self._used.shape) * self._used
        ).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        # Must be nonzero, or no gradient would reach the embeddings.
        self.output = np.full((len(widths), _POOL_TOP_K), 0.05, np.float32)
        self.intercept = np.zeros(1, np.float32)
        self.embeddings = np.zeros((1 << _EMBEDDING_BITS, _CHANNELS), np.float32)
        self.share = 0.0

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.biases, self.output, self.intercept]

    def score(self, hashes: np.ndarray) -> float:
        """Return the probability that a text is positive, or the positive rate if training saw only one class."""
        if self.share in (0.0, 1.0):
            return self.share
        return self._probability(self._pool(hashes).heights)

    def embed(self, hashes: np.ndarray) -> np.ndarray:
        return self.embeddings.take(_embedding_indices(hashes), axis=0).sum(axis=0)

    def fit(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int
    ) -> "TextCnn":
        """Minimise the log loss for ``epochs`` with soft pooling, then for another ``epochs`` with k-max pooling."""
        self.share = float(labels.mean()) if len(labels) else 0.0
        if self.share not in (0.0, 1.0):
            self.intercept[:] = np.log(self.share / (1 - self.share))
            grad_sq_sums = np.full(len(self.embeddings), _GRADIENT_FLOOR**2, np.float32)
            steps = max(_LEAST_STEPS, epochs * len(texts) // _BATCH)
            examples = list(zip(texts, labels.tolist(), strict=True))
            self._descend(
                lambda i: self.soft_gradients(*examples[i]),
                len(texts),
                steps,
                _SOFT_RATES,
                grad_sq_sums,
            )
            self._discount_rare_words(texts)
            self._start_between_classes(texts, labels)
            self._descend(
                lambda i: self.gradients(*examples[i]),
                len(texts),
                steps,
                _HARD_RATES,
                grad_sq_sums,
            )
        return self

    def _discount_rare_words(self, texts: Sequence[np.ndarray]) -> None:
        """Shrink the embeddings of rare words, which may have overfitted to the labels of a few texts."""
        doc_freq = np.zeros((len(self.embeddings), 1), np.float32)
        for hashes in texts:
            doc_freq[_embedding_indices(hashes)] += 1
        self.embeddings *= doc_freq / (doc_freq + _HALF_SATURATION_TEXTS)

    def _start_between_classes(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Set each filter's ReLU threshold midway between the two classes' mean maximum activations.

        Otherwise weak activations would count, and texts longer than any in training accumulate many by chance.
        """
        maxima = np.array([self._pool(hashes).heights[:, 0] for hashes in texts])
        self.biases -= (
            maxima[labels == 0].mean(axis=0) + maxima[labels == 1].mean(axis=0)
        ) / 2

    def _descend(
        self,
        grad_fn: Callable[[int], Gradients],
        num_examples: int,
        steps: int,
        learning_rates: Sequence[float],
        grad_sq_sums: np.ndarray,
    ) -> None:
        """Train the dense weights with Adam and the embeddings with sparse Adagrad (state in ``grad_sq_sums``)."""
        moments = [np.zeros((2, *param.shape)) for param in self.weights()]
        filter_lr, embedding_lr = learning_rates
        order = np.concatenate(
            [
                self._random.permutation(num_examples)
                for _ in range(steps * _BATCH // num_examples + 1)
            ]
        )
        for step, batch in enumerate(order[: steps * _BATCH].reshape(steps, _BATCH), 1):
            dense_grads, word_hashes, embedding_grads = zip(*map(grad_fn, batch))
            lr = (
                filter_lr
                * min(1.0, 2 * (1 - step / steps))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, (exp_avg, exp_avg_sq), example_grads in zip(
                self.weights(), moments, zip(*dense_grads)
            ):
                grad = sum(example_grads) / _BATCH
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            # Keep output weights non-negative so that no amount of benign text can cancel out a match.
            self.output.clip(min=0, out=self.output)
            indices = _embedding_indices(np.concatenate(word_hashes))
            rows, inverse = np.unique(indices, return_inverse=True)
            channel_grads = np.tile(np.concatenate(embedding_grads).T, len(indices))
            row_grads = np.stack(
                [np.bincount(inverse.ravel(), channel) for channel in channel_grads],
                axis=1,
            )
            grad_sq_sums[rows] += (row_grads**2).sum(axis=1)
            self.embeddings[rows] -= (
                embedding_lr * row_grads / np.sqrt(grad_sq_sums[rows, None])
            )

    def gradients(self, hashes: np.ndarray, label: int) -> Gradients:
        """Compute the gradients for one text. Only words in the pooled windows receive an embedding gradient."""
        pooled, positions, windows = self._pool(hashes)
        error = self._probability(pooled) - label
        pooled_grads = error * self.output * (pooled > 0)
        word_positions = positions[..., None] + np.arange(max(FILTER_WIDTHS))
        in_bounds = word_positions < len(hashes)
        word_grads = (pooled_grads[..., None] * self.filters[:, None]).reshape(
            *word_positions.shape, _CHANNELS
        )[in_bounds]
        filter_grads = (pooled_grads[..., None] * windows).sum(axis=1) * self._used
        weight_grads = [
            filter_grads,
            pooled_grads.sum(axis=1),
            error * pooled,
            np.array([error]),
        ]
        return Gradients(
            weight_grads, hashes.take(word_positions[in_bounds], axis=0), word_grads
        )

    def soft_gradients(self, hashes: np.ndarray, label: int) -> Gradients:
        """Compute ``gradients`` with each pooled value replaced by the log-mean-exp of the filter's activations."""
        windows = self._windows(hashes, max(len(hashes), 1))
        activations = self.filters @ windows.T
        maxima = activations.max(axis=1, keepdims=True)
        window_weights = np.exp(activations - maxima)
        exp_sums = window_weights.sum(axis=1, keepdims=True)
        pooled = np.repeat(
            maxima + np.log(exp_sums / len(windows)), _POOL_TOP_K, axis=1
        )
        error = self._probability(pooled) - label
        window_weights *= error * self.output.sum(axis=1, keepdims=True) / exp_sums
        word_grads, *shifted_grads = np.split(
            window_weights.T @ self.filters, max(FILTER_WIDTHS), axis=1
        )
        for shift, grad in enumerate(shifted_grads, 1):
            word_grads[shift:] += grad[:-shift]
        weight_grads = [
            window_weights @ windows * self._used,
            np.zeros_like(self.biases),
            error * pooled,
            np.array([error]),
        ]
        return Gradients(weight_grads, hashes, word_grads[: len(hashes)])

    def _probability(self, pooled: np.ndarray) -> float:
        return float(
            0.5
            + 0.5
            * np.tanh(0.5 * float(np.vdot(pooled, self.output) + self.intercept[0]))
        )

    def _pool(self, hashes: np.ndarray) -> _PooledActivations:
        """Apply k-max pooling to a whole text by merging the top activations of its chunks."""
        pooled = self._peaks(hashes, 0)
        for start in range(_CHUNK_WORDS, len(hashes), _CHUNK_WORDS):
            merged = _PooledActivations(
                *map(np.hstack, zip(pooled, self._peaks(hashes, start)))
            )
            top_k = (
                np.arange(len(self.filters))[:, None],
                np.argsort(-merged.heights, kind="stable")[:, :_POOL_TOP_K],
            )
            pooled = _PooledActivations(*(values[top_k] for values in merged))
        return pooled

    def _peaks(self, hashes: np.ndarray, start: int) -> _PooledActivations:
        """Return the top k non-overlapping activations for windows that begin in the chunk at word ``start``."""
        filter_idx = np.arange(len(self.filters))
        num_windows = min(max(len(hashes) - start, 1), _CHUNK_WORDS)
        windows = self._windows(hashes[start:], num_windows)
        activations = self.filters @ windows.T
        top_values = np.empty_like(self.output)
        positions = np.empty(self.output.shape, np.int64)
        for rank in range(_POOL_TOP_K):
            positions[:, rank] = max_idx = activations.argmax(axis=1)
            top_values[:, rank] = activations[filter_idx, max_idx]
            activations[
                filter_idx[:, None],
                (max_idx[:, None] + self._overlaps).clip(0, num_windows - 1),
            ] = -np.inf
        return _PooledActivations(
            np.maximum(top_values + self.biases[:, None], 0),
            start + positions,
            windows[positions],
        )

    def _windows(self, hashes: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the first ``num_windows`` sliding windows of embeddings at the maximum filter width, zero-padded."""
        width = max(FILTER_WIDTHS)
        padded = np.zeros((num_windows + width - 1, _CHANNELS), self.embeddings.dtype)
        padded[: len(hashes)] = self.embed(hashes[: len(padded)])
        return np.ndarray(
            (num_windows, width * _CHANNELS),
            padded.dtype,
            padded,
            strides=padded.strides,
        ).copy()


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    """Return a column of four embedding table indices per word, one from each 32-bit half of its two hashes."""
    return (hashes.view(np.uint32).T >> 32 - _EMBEDDING_BITS).astype(
        np.int64, order="C"
    )

"""A small convolutional text classifier in NumPy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP
2014): word embeddings, filters of several widths, global max pooling and a logistic output.
Embeddings use feature hashing, so there is no vocabulary. A word's embedding is the sum of two rows
for the word and one for each of two stems. Inflected forms therefore share parameters, and a hash
collision affects only one of a word's four rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.words import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    expand_ranges,
    split_into_slices,
)

# Number of positions convolved per chunk, which bounds memory use regardless of text length.
STRETCH = 16_384
# Index of the padding embedding that separates texts; its vector is always zero.
BLANK = 0


@dataclass(frozen=True)
class TextCnnConfig:
    """Network architecture and training hyperparameters.

    A batch holds ``batch_texts`` untruncated texts, or fewer once it reaches ``batch_words`` words.
    """

    hash_buckets: int = 1 << 19
    dimensions: int = 8
    stem_lengths: tuple[int, ...] = (4, 6)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_texts: int = 32
    batch_words: int = 50_000
    learning_rate: float = 0.1
    embedding_rate: float = 0.02
    seed: int = 0


class TextCnn:
    """Binary text classifier with scores in [0, 1]. Scores are near 0 until fitted on both classes."""

    def __init__(self, config: TextCnnConfig):
        self.shape = config
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        self._span = max(config.widths)
        # All filters are zero-padded to the maximum width.
        self._taps = (np.arange(self._span)[:, None] < widths)[:, :, None]
        noise = rng.normal(0, 0.1, (self._span, len(widths), config.dimensions))
        self.filters = (noise * self._taps).astype(np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.embeddings = np.zeros((config.hash_buckets, config.dimensions), np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.output_bias = np.full(1, -10, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts.plain(texts)
        vectors = self._embed(self._features(words.distinct))
        vectors = np.vstack([vectors, self.embeddings[BLANK]])
        padded, starts = self._lay_out(
            words.codes, words.lengths, blank=len(words.distinct)
        )
        pooled = np.full((len(self.output), len(texts)), -np.inf, np.float32)
        for begin in range(0, starts[-1], STRETCH):
            end = min(begin + STRETCH, starts[-1])
            feature_maps = self._convolve(
                vectors.take(padded[begin : end + self._span - 1], axis=0)
            )
            text_slice = slice(
                starts.searchsorted(begin, "right") - 1, starts.searchsorted(end)
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[text_slice] - begin, 0), axis=1
            )
            np.maximum(pooled[:, text_slice], chunk_max, out=pooled[:, text_slice])
        return self._classify(pooled.T)[1]

    def fit(self, texts: pa.Array, labels: np.ndarray) -> Self:
        """Train all layers with AdaGrad on class-balanced mini-batches."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return self
        examples = []
        for words in map(TokenizedTexts.plain, split_into_slices(texts)):
            features = self._features(words.distinct)
            examples += [
                (features, codes)
                for codes in np.split(words.codes, words.offsets[1:-1])
            ]

        def get_features(index: int) -> np.ndarray:
            return np.take(*examples[index], axis=0)

        self._start_from_word_counts(map(get_features, range(len(labels))), labels)
        lengths = np.array([len(codes) for _, codes in examples])
        config = self.shape
        rng = np.random.default_rng(self.shape.seed)
        params = [self.filters, self.filter_bias, self.output, self.output_bias]
        accumulators = [np.full_like(param, 1e-4) for param in params]
        embedding_accumulator = np.full(config.hash_buckets, 1e-4, np.float32)
        for _ in range(config.steps):
            pairs = np.stack(
                [
                    rng.choice(indices, config.batch_texts // 2)
                    for indices in class_indices
                ]
            )
            word_offsets = lengths_to_offsets(lengths[pairs].sum(axis=0))[:-1]
            batch = pairs[:, word_offsets < config.batch_words].ravel()
            batch_features = [get_features(index) for index in batch]
            dense_grads, rows, row_grads = self.gradients(batch_features, labels[batch])
            for param, accumulator, grad in zip(params, accumulators, dense_grads):
                accumulator += grad**2
                param -= config.learning_rate * grad / np.sqrt(accumulator)
            embedding_accumulator[rows] += (row_grads**2).sum(axis=1)
            step_size = config.embedding_rate / np.sqrt(
                embedding_accumulator[rows, None]
            )
            self.embeddings[rows] -= step_size * row_grads
            self.embeddings[BLANK] = 0
        return self

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return dense gradients, embedding row indices and row gradients for the mean log loss."""
        features = np.concatenate(texts)
        lengths = np.array([len(text) for text in texts])
        padded, starts = self._lay_out(features, lengths, blank=BLANK)
        vectors = self._embed(padded)
        feature_maps = self._convolve(vectors)
        max_positions = np.stack(
            [lo + feature_maps[:, lo:hi].argmax(axis=1) for lo, hi in pairwise(starts)]
        )
        hidden, scores = self._classify(
            feature_maps[np.arange(len(self.output)), max_positions]
        )

        logit_grads = (scores - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.output * (hidden > 0)
        # Gradients flow only through each filter's argmax window. Axes: text, tap, filter, dimension.
        windows = max_positions[:, None, :] + np.arange(self._span)[:, None]
        upstream_grads = pooled_grads[:, None, :, None]
        dense_grads = [
            (upstream_grads * vectors[windows]).sum(axis=0) * self._taps,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
        rows, inverse_indices = np.unique(padded[windows].ravel(), return_inverse=True)
        position_grads = (upstream_grads * self.filters).reshape(
            -1, self.shape.dimensions
        )
        row_grads = np.zeros((len(rows), self.shape.dimensions))
        np.add.at(
            row_grads,
            inverse_indices,
            np.repeat(position_grads, features.shape[1], axis=0),
        )
        return dense_grads, rows, row_grads

    def _features(self, words: pa.Array) -> np.ndarray:
        """Return the indices of the rows that are summed to form each word's embedding."""
        columns = [word_hashes := hash_strings(words), word_hashes >> 32]
        for length in self.shape.stem_lengths:
            columns.append(
                hash_strings(pc.utf8_slice_codeunits(words, 0, length)) >> length
            )
        return (np.stack(columns, axis=1) % (self.shape.hash_buckets - 1) + 1).astype(
            np.int32
        )

    def _embed(self, features: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(rows, axis=0) for rows in features.T)

    def _lay_out(
        self, words: np.ndarray, lengths: np.ndarray, blank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad texts so that no window spans two. Return the padded sequence and start offsets."""
        starts = lengths_to_offsets(lengths + self._span)
        padded = np.full(
            (starts[-1] + self._span - 1, *words.shape[1:]), blank, words.dtype
        )
        padded[expand_ranges(starts[:-1] + self._span, lengths)] = words
        return padded, starts

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the feature maps, with one row per filter and one column per window."""
        num_windows = len(vectors) - self._span + 1
        return sum(
            tap @ vectors[offset : offset + num_windows].T
            for offset, tap in enumerate(self.filters)
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return hidden, (1 + np.tanh((hidden @ self.output + self.output_bias) / 2)) / 2

    def _start_from_word_counts(
        self, texts: Iterable[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialize the first embedding dimension from each word's log-count ratio for class 1.

        Max pooling propagates a gradient to one window per filter. With random initialization that
        window is rarely informative, so the network overfits. The value used is the log ratio of a
        word's frequencies in the two classes, minus two standard errors.
        """
        counts = np.zeros((2, self.shape.hash_buckets))
        for features, label in zip(texts, labels, strict=True):
            counts[label, features.ravel()] += 1
        totals = counts.sum(axis=1, keepdims=True) + 1
        rates = (counts + totals / totals.sum()) / totals
        adjusted_log_ratio = np.log(rates[1] / rates[0]) - 2 / np.sqrt(counts[1] + 0.5)
        self.embeddings[:, 0] = adjusted_log_ratio.clip(0) / (2 * features.shape[1])
        self.filters[:, :, 0] += self._taps[:, :, 0] / self._taps.sum(axis=(0, 2))
        self.output[:] = 4 / len(self.output)
        self.output_bias[:] = -3

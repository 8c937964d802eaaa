"""A small convolutional text classifier in numpy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification", 2014. A word's embedding is the sum of the
hashed embeddings of the word, its prefixes and its suffix, so no vocabulary is needed and the model generalizes to
unseen forms of a known stem. Filters of several widths are convolved over the whole text, and their max-pooled
activations feed a logistic output layer.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clickweir.llm.batches import lengths_to_offsets, buffers
from clickweir.llm.words import NOT_ALPHANUMERIC, Words, mix64, hash_words

HASH_BITS = 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = EMBEDDING_DIM
PREFIX_BYTES = (4, 6, 7)
SUFFIX_BYTES = 4

FOLDS = 10
EPOCHS = 3
MIN_STEPS = 150
BATCH_SIZE = 64
# Learning rates for the filter taps, filter bias, output weights and output bias, in that order.
LEARNING_RATES = (0.02, 0.1, 0.2, 0.5)
# Embeddings have far more parameters and would overfit to individual texts at the rates above.
EMBEDDING_LEARNING_RATE = 0.005
# Smoothing pseudo-count added to each hash bucket, split according to the overall label distribution.
PRIOR_WORDS = 10

_POSITIONS_AT_ONCE = 1 << 13
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_NUM_FILTERS = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
# Every filter has `_MAX_KERNEL_WIDTH` taps. Taps beyond its own width are masked to zero.
_TAP_MASK = (
    np.arange(_MAX_KERNEL_WIDTH)[:, None, None]
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
).astype(np.float32)


@dataclass(frozen=True)
class HashedTexts:
    """Concatenated texts, encoded as `codes` that index `rows`, the embedding indices of each distinct word.

    Each text is followed by padding (code -1), so filters never span two texts and an empty text still has a position.
    """

    rows: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        words = Words.of(texts, NOT_ALPHANUMERIC)
        codes = np.insert(
            words.codes, np.repeat(words.bounds[1:], _MAX_KERNEL_WIDTH), -1
        )
        return cls(
            _embedding_indices(words.distinct),
            codes,
            words.bounds + _MAX_KERNEL_WIDTH * np.arange(len(words.bounds)),
        )

    def codes_of(self, index: int) -> np.ndarray:
        return self.codes[self.bounds[index] : self.bounds[index + 1]]

    def subset(self, indices: np.ndarray) -> "HashedTexts":
        sequences = [self.codes_of(index) for index in indices]
        used_codes, codes = np.unique(np.concatenate(sequences), return_inverse=True)
        return HashedTexts(
            self.rows[used_codes[1:]],
            codes - 1,
            lengths_to_offsets([len(seq) for seq in sequences]),
        )


@dataclass(frozen=True)
class Fold:
    """One fold of the training data.

    `counts[label, row]` is the number of words that use an embedding row, counting each distinct word once per text.
    """

    texts: HashedTexts
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> "Fold":
        hashed = HashedTexts.of(texts)
        counts = np.zeros((2, 1 << HASH_BITS), np.float32)
        for index, label in enumerate(labels):
            np.add.at(
                counts[label],
                hashed.rows[np.unique(hashed.codes_of(index))[1:]].ravel(),
                np.float32(1),
            )
        return cls(hashed, labels, counts)


@dataclass
class TextCnn:
    """A binary text classifier. `taps[k, f]` holds the weights filter `f` applies to its `k`-th word's embedding."""

    embeddings: np.ndarray
    taps: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> "TextCnn":
        """Train on 0/1 `labels` by backpropagation. If a class is missing, predict the smoothed positive rate."""
        rng = np.random.default_rng(seed)
        positive_rate = (labels.sum() + 0.5) / (len(labels) + 2)
        model = cls(
            rng.standard_normal((1 << HASH_BITS, EMBEDDING_DIM), np.float32) / 100,
            rng.standard_normal(
                (_MAX_KERNEL_WIDTH, _NUM_FILTERS, EMBEDDING_DIM), np.float32
            )
            / 10
            * _TAP_MASK,
            np.zeros(_NUM_FILTERS, np.float32),
            np.zeros(_NUM_FILTERS, np.float32),
            np.log([positive_rate / (1 - positive_rate)], dtype=np.float32),
        )
        if 0 < labels.sum() < len(labels):
            fold_indices = np.array_split(
                rng.permutation(len(labels)), min(FOLDS, len(labels))
            )
            model._train(
                [
                    Fold.of(texts.take(indices), labels[indices])
                    for indices in fold_indices
                ],
                rng,
            )
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        return self._probabilities(self._pooled(HashedTexts.of(texts)))

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (
            np.maximum(pooled + self.filter_bias, 0) @ self.weights.astype(np.float64)
            + self.bias
        )
        return np.exp(-np.logaddexp(0, -logits))

    def _vectors(self, texts: HashedTexts) -> np.ndarray:
        """Return the embedding of each distinct word, followed by a zero vector for padding."""
        word_vectors = sum(self.embeddings.take(rows, axis=0) for rows in texts.rows.T)
        return np.vstack([word_vectors, np.zeros((1, EMBEDDING_DIM), np.float32)])

    def _responses(self, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute each filter's activation at each start position. Padding positions are set to 0."""
        inputs = vectors.take(codes, axis=0).T
        activations = self.taps[0] @ inputs
        for tap in range(1, _MAX_KERNEL_WIDTH):
            active_filters = slice(np.count_nonzero(_TAP_MASK[tap] == 0), None)
            activations[active_filters, :-tap] += (
                self.taps[tap, active_filters] @ inputs[:, tap:]
            )
        activations[:, codes < 0] = 0
        return activations

    def _pooled(self, texts: HashedTexts) -> np.ndarray:
        """Max-pool each filter's activations per text, working in chunks to bound memory use on long texts."""
        vectors = self._vectors(texts)
        starts = texts.bounds[:-1]
        pooled = np.full((len(starts), _NUM_FILTERS), -np.inf, np.float32)
        for offset in range(0, len(texts.codes), _POSITIONS_AT_ONCE):
            end = offset + _POSITIONS_AT_ONCE
            activations = self._responses(
                vectors, texts.codes[offset : end + _MAX_KERNEL_WIDTH]
            )[:, :_POSITIONS_AT_ONCE]
            text_slice = slice(
                np.searchsorted(starts, offset, "right") - 1,
                np.searchsorted(starts, end),
            )
            chunk_max = np.maximum.reduceat(
                activations, np.maximum(starts[text_slice] - offset, 0), axis=1
            )
            np.maximum(pooled[text_slice], chunk_max.T, out=pooled[text_slice])
        return pooled

    def _train(self, folds: list[Fold], rng: np.random.Generator) -> None:
        """Minimize cross-entropy with Adagrad, initializing the embeddings with log-count ratios.

        Max pooling only passes gradients to the words with the highest activations, so random initialization would
        rarely find the few informative words in a long text. Each embedding row therefore stores its log-count ratio
        for label 1 in one dimension, and each unigram filter is initialized to read one dimension. The ratios are
        computed out of fold during training, so the network learns how reliable they are on unseen texts.
        """
        counts = sum(fold.counts for fold in folds)
        log_ratio_indices = (
            np.arange(len(self.embeddings)),
            np.arange(len(self.embeddings)) % EMBEDDING_DIM,
        )
        self.taps[0, :EMBEDDING_DIM] = np.eye(EMBEDDING_DIM)
        self.weights[:EMBEDDING_DIM] = 0.5
        dense_params = [self.taps, self.filter_bias, self.weights, self.bias]
        accumulators = [np.full_like(param, 1e-4) for param in dense_params]
        row_accumulators = np.full(len(self.embeddings), 1e-4, np.float32)
        steps_per_fold = -(-len(folds[0].labels) // BATCH_SIZE)
        out_of_fold_log_ratios = [
            _log_ratio_lower_bound(counts - fold.counts) for fold in folds
        ]
        for _ in range(max(EPOCHS, MIN_STEPS // (steps_per_fold * len(folds)))):
            for fold, log_ratios in zip(folds, out_of_fold_log_ratios):
                self.embeddings[log_ratio_indices] += log_ratios
                for batch in np.array_split(
                    rng.permutation(len(fold.labels)), steps_per_fold
                ):
                    dense_grads, rows, row_grads = self.gradients(
                        fold.texts.subset(batch), fold.labels[batch]
                    )
                    for param, grad, accumulator, rate in zip(
                        dense_params, dense_grads, accumulators, LEARNING_RATES
                    ):
                        accumulator += grad**2
                        param -= rate * grad / np.sqrt(accumulator)
                    np.add.at(row_accumulators, rows, (row_grads**2).mean(axis=1))
                    np.subtract.at(
                        self.embeddings,
                        rows,
                        EMBEDDING_LEARNING_RATE
                        * row_grads
                        / np.sqrt(row_accumulators[rows, None]),
                    )
                self.embeddings[log_ratio_indices] -= log_ratios
        self.embeddings[log_ratio_indices] += _log_ratio_lower_bound(counts)

    def gradients(
        self, texts: HashedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Returns the dense gradients (taps, filter bias, weights, bias), the embedding row indices, and their gradients.
        """
        vectors = self._vectors(texts)
        activations = self._responses(vectors, texts.codes)
        argmax = np.array(
            [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in pairwise(texts.bounds)
            ]
        )
        pooled = activations[np.arange(_NUM_FILTERS), argmax]
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logit_grads = ((self._probabilities(pooled) - labels) / len(labels)).astype(
            np.float32
        )
        pooled_grads = logit_grads[:, None] * self.weights * (hidden > 0)
        word_codes = texts.codes[argmax + np.arange(_MAX_KERNEL_WIDTH)[:, None, None]]
        tap_grads = (
            np.einsum("tf,ktfd->kfd", pooled_grads, vectors[word_codes]) * _TAP_MASK
        )
        word_grads = np.einsum("tf,kfd->ktfd", pooled_grads, self.taps)[word_codes >= 0]
        rows = texts.rows[word_codes[word_codes >= 0]]
        dense_grads = [
            tap_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, rows.ravel(), np.repeat(word_grads, rows.shape[1], axis=0)


def _log_ratio_lower_bound(counts: np.ndarray) -> np.ndarray:
    """Return a lower confidence bound on each row's log-count ratio of label 1 to label 0, clipped at 0."""
    prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    positives = counts[1] + PRIOR_WORDS * prior
    negatives = counts[0] + PRIOR_WORDS * (1 - prior)
    log_ratio = np.log(positives / negatives * (1 - prior) / prior)
    return np.maximum(log_ratio - np.sqrt(1 / positives + 1 / negatives), 0)


def _embedding_indices(words: pa.Array) -> np.ndarray:
    """Hash each word, its prefixes and its suffix to embedding row indices."""
    data, offsets = buffers(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)

    def read_affix(starts: np.ndarray, max_bytes: int) -> np.ndarray:
        return uint64_windows[starts] & (
            (1 << 8 * np.minimum(lengths, max_bytes)) - 1
        ).astype(np.uint64)

    prefixes = [read_affix(offsets[:-1], size) for size in PREFIX_BYTES]
    suffix = read_affix(offsets[1:] - np.minimum(lengths, SUFFIX_BYTES), SUFFIX_BYTES)
    features = np.stack([hash_words(words), *prefixes, suffix], axis=1)
    feature_types = np.arange(features.shape[1], dtype=np.uint64)
    return (mix64(mix64(features) + feature_types) >> np.uint64(64 - HASH_BITS)).astype(
        np.int32
    )

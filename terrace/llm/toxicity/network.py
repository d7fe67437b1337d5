"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, trained in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.common.adam import Adam
from terrace.llm.common.arrays import splitmix64
from terrace.llm.common.words import iter_chunk_slices, hash_words, split_terms

# A word and its stem (a prefix of this length) are each hashed to two buckets.
_STEM_LETTERS = 5

# Convolve long texts in chunks of this many words to bound memory use.
_CHUNK_WORDS = 16_384

# Pseudo-count that shrinks each word's positive rate toward the overall rate.
_SHRINKAGE = 4.0

# Long texts contain many words by chance, so full weight requires at least one occurrence per this many words.
_FULL_WEIGHT_WORDS = 300

# Append negative texts to this fraction of the examples, so that length alone does not raise the score.
_AUGMENTATION_RATE = 1 / 16
_AUGMENTATION_WORDS = 8_000

_STATIC_CHANNELS = 2

# The slope of the leaky ReLU for negative inputs.
_LEAKY_RELU_SLOPE = 0.2

# Keep the learning rate low, so that a word must recur to matter and individual texts are not memorised.
_EMBEDDING_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters.

    There are ``filters`` filters of each width. K-max pooling keeps each filter's top ``maxima``
    activations, so that the network can distinguish an isolated word from repeated occurrences.
    """

    buckets: int = 2**20
    dimensions: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 3
    epochs: int = 3
    least_steps: int = 300
    batch_texts: int = 32
    seed: int = 0


class TextCnn:
    """Classifies text using word embeddings, convolutions of several widths and k-max pooling.

    Each embedding has learned channels and two static ones, which measure how far the positive rate of
    training texts containing the word, or its stem, exceeds the overall rate. Max pooling passes gradients
    to only a few words per text, so the static channels help it select informative words from the start.
    """

    def __init__(self, settings: NetworkSettings = NetworkSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self._span = max(settings.widths)
        channels = _STATIC_CHANNELS + settings.dimensions
        # Store all filters in one matrix, zero-padding the narrower ones.
        widths = np.repeat(settings.widths, settings.filters)
        self._taps = np.repeat(
            np.arange(self._span) < widths[:, None], channels, axis=1
        )
        kernels = rng.normal(0, 0.2, self._taps.shape) * self._taps
        kernels[::2, :_STATIC_CHANNELS] = rng.uniform(
            0.5, 4, kernels[::2, :_STATIC_CHANNELS].shape
        )
        output = np.full((len(widths), settings.maxima), 0.1 / settings.maxima)
        initial_weights = {
            "kernels": kernels,
            "biases": np.zeros((len(widths), 1)),
            "output": output,
            "offset": [-2],
        }
        self.weights = {
            name: np.array(values, np.float32)
            for name, values in initial_weights.items()
        }
        self._vectors = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self._counts = np.zeros((settings.buckets, 2), np.float32)
        self._positive_share = 0.5

    def fit(
        self, texts: pa.Array, labels: np.ndarray, prior_log_odds: float = 0.0
    ) -> TextCnn:
        """Train on texts labelled 0 or 1. ``prior_log_odds`` corrects for any class oversampling."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        buckets, documents = self._split(texts)
        for words, label in zip(documents, labels):
            self._counts[buckets[words], label] += _bucket_weights(buckets[words])
        totals = self._counts.sum(axis=0, dtype=np.float64) + 1
        self._positive_share = float(totals[1] / totals.sum())

        steps = max(
            settings.least_steps,
            settings.epochs * len(documents) // settings.batch_texts,
        )
        optimiser = Adam(self.weights, 0.03, steps)
        # Use leave-one-out counts to avoid target leakage through the static channels.
        static = [
            self._static_channels(buckets[words], label)
            for words, label in zip(documents, labels)
        ]
        examples = _generate_training_examples(
            documents, static, labels, rng, plain=steps * settings.batch_texts // 2
        )
        for _ in range(steps if documents else 0):
            gradients = {name: 1e-4 * values for name, values in self.weights.items()}
            for words, channels, label in islice(examples, settings.batch_texts):
                self._learn(buckets[words], channels, label, gradients)
            optimiser.step(gradients)
        self.weights["offset"] += prior_log_odds
        return self

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncation."""
        terms = split_terms(texts)
        buckets = self._buckets(terms.vocabulary)
        embeddings = np.hstack(
            [self._static_channels(buckets), self._learned_channels(buckets)]
        )
        pooled = np.zeros((len(texts), *self.weights["output"].shape))
        for row, words in enumerate(terms.texts):
            pooled[row] = self._pool(self._padded(embeddings.take(words, axis=0)))[0]
        return self._probability(pooled * _slopes(pooled))

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the word buckets and each text as indices into them, splitting in chunks to limit memory use."""
        buckets, documents = [], []
        for chunk in iter_chunk_slices(texts):
            terms, vocab_offset = split_terms(texts[chunk]), sum(map(len, buckets))
            buckets.append(self._buckets(terms.vocabulary))
            documents.extend(words + vocab_offset for words in terms.texts)
        return np.concatenate(buckets), documents

    def _buckets(self, vocabulary: pa.Array) -> np.ndarray:
        """Hash each word to four buckets: two for the word and two for its stem."""
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LETTERS)
        )
        hashes = np.stack(
            [
                hash_words(vocabulary),
                splitmix64(hash_words(stems.dictionary))[stems.indices.to_numpy()],
            ],
            1,
        )
        return hashes.view(np.uint32) % self.settings.buckets

    def _static_channels(
        self, buckets: np.ndarray, label: int | None = None
    ) -> np.ndarray:
        """Return each word's static channels. For a training text, pass its ``label`` to exclude its own counts."""
        counts = self._counts.take(buckets, axis=0)
        if label is not None:
            counts[:, :, label] -= _bucket_weights(buckets)
        # As in a count-min sketch, the smaller of the two counts is less inflated by hash collisions.
        negative, positive = np.moveaxis(
            np.minimum(counts[:, ::2], counts[:, 1::2]), -1, 0
        )
        excess_positives = positive - self._positive_share * (positive + negative)
        return excess_positives / (
            (positive + negative + _SHRINKAGE) * (1 - self._positive_share)
        )

    def _learned_channels(self, buckets: np.ndarray) -> np.ndarray:
        return sum(self._vectors.take(column, axis=0) for column in buckets.T)

    def _pool(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations in descending order, and the start positions of their windows."""
        filters = np.arange(len(self._taps))
        k = self.settings.maxima
        values = []
        starts = []
        n_windows = len(padded) - self._span + 1
        for start in range(0, n_windows, _CHUNK_WORDS):
            end = min(start + _CHUNK_WORDS, n_windows)
            windows = np.hstack(
                [padded[start + offset : end + offset] for offset in range(self._span)]
            )
            activations = self.weights["kernels"] @ windows.T
            for _ in range(k):
                max_indices = activations.argmax(axis=1)
                values.append(activations[filters, max_indices])
                starts.append(start + max_indices)
                activations[filters, max_indices] = -np.inf
        top_k = np.argsort(np.negative(values), axis=0, kind="stable")[:k], filters
        return (
            np.array(values)[top_k].T + self.weights["biases"],
            np.array(starts)[top_k].T,
        )

    def _padded(self, embedded: np.ndarray) -> np.ndarray:
        """Zero-pad both ends of a text, so that each word reaches every filter offset and pooling has enough inputs."""
        padded = np.zeros(
            (len(embedded) + 2 * self._span + self.settings.maxima, embedded.shape[1]),
            np.float32,
        )
        padded[self._span : self._span + len(embedded)] = embedded
        return padded

    def _probability(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.weights["output"]).sum(axis=(-2, -1)) + self.weights[
            "offset"
        ][0]
        return np.exp(-np.logaddexp(0, -logits))

    def _learn(
        self,
        buckets: np.ndarray,
        static: np.ndarray,
        label: int,
        gradients: dict[str, np.ndarray],
    ) -> None:
        """Accumulate one text's gradients, and apply an SGD step to the embeddings of the words selected by pooling."""
        padded = self._padded(np.hstack([static, self._learned_channels(buckets)]))
        pooled, starts = self._pool(padded)
        slopes = _slopes(pooled)
        error = (self._probability(pooled * slopes) - label) / self.settings.batch_texts
        pooled_grad = error * self.weights["output"] * slopes
        gradients["offset"] += error
        gradients["output"] += error * pooled * slopes
        gradients["biases"] += pooled_grad.sum(axis=1, keepdims=True)

        positions = starts[:, :, None] + np.arange(self._span)
        windows = padded[positions]
        words = positions - self._span
        in_bounds = (words >= 0) & (words < len(buckets))
        gradients["kernels"] += (
            pooled_grad[:, :, None] * windows.reshape(*starts.shape, -1)
        ).sum(axis=1) * self._taps
        word_grad = (
            pooled_grad[:, :, None] * self.weights["kernels"][:, None]
        ).reshape(windows.shape)[in_bounds]
        np.subtract.at(
            self._vectors,
            buckets[words[in_bounds]],
            _EMBEDDING_LEARNING_RATE * word_grad[:, None, _STATIC_CHANNELS:],
        )


def _generate_training_examples(
    documents: list[np.ndarray],
    static: list[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
    plain: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield random (word indices, static channels, label) examples indefinitely.

    The first ``plain`` examples are not augmented, because undertrained filters would miss the informative
    words in longer texts.
    """
    negatives = np.flatnonzero(labels == 0)
    lengths = np.array([len(documents[row]) for row in negatives], np.int64)
    for example_index in count():
        rows = [rng.integers(len(documents))]
        if example_index >= plain and rng.random() < _AUGMENTATION_RATE:
            order = rng.permutation(len(negatives))
            rows.extend(
                negatives[order[lengths[order].cumsum() <= _AUGMENTATION_WORDS]]
            )
        yield *(
            np.concatenate([arrays[row] for row in rows])
            for arrays in (documents, static)
        ), labels[rows[0]]


def _bucket_weights(buckets: np.ndarray) -> np.ndarray:
    """Return a weight in (0, 1] for each of a text's word buckets, based on its frequency in the text."""
    _, inverse, counts = np.unique(buckets, return_inverse=True, return_counts=True)
    return np.minimum(counts * _FULL_WEIGHT_WORDS / max(len(buckets), 1), 1).astype(
        np.float32
    )[inverse]


def _slopes(activations: np.ndarray) -> np.ndarray:
    return np.where(activations > 0, 1.0, _LEAKY_RELU_SLOPE)

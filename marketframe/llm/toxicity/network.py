"""A convolutional text classifier in NumPy (Kim, 2014).

Each word vector is the sum of the hashed embeddings of the word and its stems, so that unseen
inflections are recognised. Convolution filters of several widths are max-pooled over the text and
fed to a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketframe.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from marketframe.llm.text import tokenize_alphanumeric

_STEM_BYTES = (4, 5)
_WINDOW_BATCH_SIZE = 1 << 13

# Embedding table row reserved for padding. It is always zero.
_PADDING_INDEX = 0

# Prior for initialisation: a few words in 10,000 are toxicity markers, and _MARKER_PURITY of the
# texts containing one are toxic. All other words occur in toxic texts at the base rate.
_MARKER_LOG_ODDS = -8
_MARKER_PURITY = 0.95


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    seed: int = 0


def word_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its stems, and the word offsets of each text."""
    words = tokenize_alphanumeric(texts)
    hashes = [
        words.hashes(),
        *(mix64(words.hashes(size) + size) for size in _STEM_BYTES),
    ]
    bucket_ids = [
        1 + ((values >> 32) * (n_buckets - 1) >> 32).astype(np.int32)
        for values in hashes
    ]
    return np.stack(bucket_ids, axis=1), words.offsets


class Network(NamedTuple):
    """CNN parameters.

    ``filters`` has shape (position, filter, dimension); narrower filters are zero-padded at the end.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def compacted(self) -> tuple["Network", np.ndarray]:
        """Prune all-zero embeddings and return the network with its bucket-to-row mapping."""
        is_used = self.embeddings.any(axis=1)
        used_embeddings = self.embeddings[
            np.append(_PADDING_INDEX, np.flatnonzero(is_used))
        ]
        return (
            self._replace(embeddings=used_embeddings),
            np.cumsum(is_used, dtype=np.int32) * is_used,
        )

    def scores(
        self, texts: pa.Array, bucket_to_row: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each full text's toxicity probability. Pass ``bucket_to_row`` if compacted."""
        bucket_to_row = (
            np.arange(len(self.embeddings)) if bucket_to_row is None else bucket_to_row
        )
        bucket_ids, offsets = word_buckets(texts, len(bucket_to_row))
        token_ids, offsets = self._padded(bucket_to_row.take(bucket_ids), offsets)
        pooled = np.full((len(texts), len(self.biases)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, offsets[-1])
            first, last = np.searchsorted(offsets, [start, end - 1], "right") - 1
            feature_maps = self._responses(
                token_ids[start : end + len(self.filters) - 1]
            )
            text_starts = np.maximum(offsets[first : last + 1] - start, 0)
            pooled_view = pooled[first : last + 1]
            np.maximum(
                pooled_view,
                np.maximum.reduceat(feature_maps, text_starts, axis=1).T,
                out=pooled_view,
            )
        return self._output(np.maximum(pooled + self.biases, 0))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, "Network"]:
        """Return the embedding row indices to update and the gradients of the mean log loss.

        Max pooling backpropagates only to each filter's argmax window, so the embedding gradient
        is sparse.
        """
        token_ids, offsets = self._padded(
            np.concatenate(texts), lengths_to_offsets([len(t) for t in texts])
        )
        lookahead = len(self.filters) - 1
        argmax_positions = np.stack(
            [
                start
                + self._responses(token_ids[start : end + lookahead]).argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        rows = token_ids[
            argmax_positions[:, None, :] + np.arange(len(self.filters))[:, None]
        ]
        vectors = self.embeddings[rows].sum(axis=3)
        hidden = np.maximum(
            np.einsum("tpfd,pfd->tf", vectors, self.filters) + self.biases, 0
        )
        grad_logits = (self._output(hidden) - labels) / len(labels)
        grad_pooled = grad_logits[:, None] * self.weights * (hidden > 0)
        return rows, Network(
            embeddings=np.einsum("tf,pfd->tpfd", grad_pooled, self.filters)[
                :, :, :, None, :
            ],
            filters=np.einsum("tf,tpfd->pfd", grad_pooled, vectors),
            biases=grad_pooled.sum(axis=0),
            weights=grad_logits @ hidden,
            intercept=grad_logits.sum(keepdims=True),
        )

    def _padded(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so that it has at least one window and no window spans two texts."""
        pad_width = len(self.filters)
        padded_offsets = offsets + pad_width * np.arange(len(offsets))
        padded = np.full(
            (padded_offsets[-1] + pad_width, token_ids.shape[1]),
            _PADDING_INDEX,
            np.int32,
        )
        padded[concat_ranges(padded_offsets[:-1] + pad_width, np.diff(offsets))] = (
            token_ids
        )
        return padded, padded_offsets

    def _responses(self, token_ids: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(rows, axis=0) for rows in token_ids.T)
        n_windows = len(token_ids) - len(self.filters) + 1
        return sum(
            kernel @ vectors[pos : pos + n_windows].T
            for pos, kernel in enumerate(self.filters)
        )

    def _output(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden.astype(np.float64) @ self.weights + self.intercept
        return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, config: NetworkConfig
) -> Network:
    """Train on texts encoded by ``word_buckets``, using SGD for embeddings and Adam for the rest.

    If either class is missing, return the untrained network, which scores every text near zero.
    """
    rng = np.random.default_rng(config.seed)
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[:, :, None]
    filters = rng.normal(0, 0.2, (widths.max(), len(widths), config.dimensions))
    filters[:, :, 0] = rng.uniform(0.5, 1, filters.shape[:2]) / widths
    network = Network(
        embeddings=np.zeros((config.buckets, config.dimensions), np.float32),
        filters=(filters * filter_mask).astype(np.float32),
        biases=np.full(len(widths), 0.01, np.float32),
        weights=np.full(len(widths), 0.3, np.float32),
        intercept=np.full(1, -4, np.float32),
    )
    if len(np.unique(labels)) < 2:
        return network
    network.embeddings[:, 0] = _marker_probabilities(texts, labels, config.buckets)

    moments = [np.zeros((2, *param.shape)) for param in network[1:]]
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(texts), size=config.batch_size)
        rows, grads = network.gradients(
            [texts[index] for index in batch], labels[batch]
        )
        embedding_grad = np.broadcast_to(
            grads.embeddings, (*rows.shape, config.dimensions)
        )
        np.subtract.at(
            network.embeddings, rows, np.float32(config.embedding_rate * embedding_grad)
        )
        network.embeddings[_PADDING_INDEX] = 0
        dense_grads = grads._replace(filters=grads.filters * filter_mask)[1:]
        for param, grad, (first_moment, second_moment) in zip(
            network[1:], dense_grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            param -= config.learning_rate * first_moment / (1 - 0.9**step) / scale
    return network


def _marker_probabilities(
    texts: Sequence[np.ndarray], labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the posterior probability that each bucket is a toxicity marker.

    This initialises the first embedding dimension. Max pooling backpropagates only to the words
    with the highest activation, so random initialisation would rarely find a single toxic word in
    a long text.
    """
    counts = np.zeros((2, n_buckets), np.float32)
    for bucket_ids, label in zip(texts, labels):
        counts[label, bucket_ids.ravel()] += 1
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    log_likelihood_ratios = np.log(
        [(1 - _MARKER_PURITY) / (1 - base_rate), _MARKER_PURITY / base_rate]
    )
    log_odds = np.float32(log_likelihood_ratios) @ counts + _MARKER_LOG_ODDS
    return np.round(0.5 + 0.5 * np.tanh(log_odds / 2), 2) * (counts[1] > 0)

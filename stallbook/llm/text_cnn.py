"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word vector is the sum of the hashed embeddings of the word and its prefixes, which generalises
to unseen forms of a known stem and limits the impact of a single hash collision. Filters of several
widths are convolved over the whole text, k-max pooling keeps the top activations of each filter,
and a linear layer maps them to a logit. A passage's contribution is thus independent of text length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stallbook.llm.batches import lengths_to_offsets
from stallbook.llm.words import Words

PREFIX_LENGTHS = (None, 3, 4, 5, 7)
NUM_EMBEDDINGS = 1 << 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
# Pooling more than the top activation distinguishes a single spurious match from a pattern.
POOL_TOP_K = 3

BATCH_SIZE = 32
MIN_STEPS = 150
LAYER_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.002
# A feature's association with label 1 is treated as noise up to this many standard deviations.
NOISE_Z_THRESHOLD = 3.0

_PADDING = np.zeros((max(*KERNEL_WIDTHS, POOL_TOP_K), len(PREFIX_LENGTHS)), np.int32)
# Masks out positions beyond each filter's kernel width. Indexed by window position and filter.
_KERNEL_MASK = (
    np.arange(max(KERNEL_WIDTHS))[:, None, None]
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


def compute_embedding_indices(words: Words) -> list[np.ndarray]:
    """Return the embedding indices of each word, one array per text. Index 0 is for padding."""
    hashes = [
        words.hashes(prefix) >> np.uint64(8 * k)
        for k, prefix in enumerate(PREFIX_LENGTHS)
    ]
    indices = np.stack(
        [
            prefix_hashes.astype(np.int32) & NUM_EMBEDDINGS - 1
            for prefix_hashes in hashes
        ],
        axis=1,
    )
    return np.split(np.maximum(indices, 1), words.offsets[1:-1])


class TextCnn(NamedTuple):
    """The weights of the network."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of label 1 for texts encoded by ``compute_embedding_indices``."""
        return self._forward(texts)[-1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding indices selected by pooling and the gradients of the summed log loss.

        The embedding gradient is sparse: it covers only those indices and is zero elsewhere.
        """
        indices, windows, pooled, logits = self._forward(texts)
        logit_grad = (sigmoid(logits) - labels)[:, None, None]
        conv_grad = logit_grad * self.output * (pooled > 0)
        expanded_grad = conv_grad[:, :, None, :, None]
        return indices, [
            expanded_grad * self.filters,
            (expanded_grad * windows).sum(axis=(0, 1)) * _KERNEL_MASK,
            conv_grad.sum(axis=(0, 1)),
            (logit_grad * pooled).sum(axis=0),
            logit_grad.sum(axis=(0, 1)),
        ]

    def _forward(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the top-k windows' embedding indices and vectors, pooled activations and logits.

        The window arrays are indexed by text, rank, window position and filter.
        """
        indices, offsets = _pad_and_concatenate(texts)
        vectors = sum(self.embeddings.take(feature, axis=0) for feature in indices.T)
        shifted = (vectors[k : k + offsets[-1]].T for k in range(max(KERNEL_WIDTHS)))
        feature_maps = np.split(
            sum(map(np.matmul, self.filters, shifted)), offsets[1:-1], axis=1
        )
        top_starts = (
            np.array([_pop_top_k_indices(fmap) for fmap in feature_maps])
            + offsets[:-1, None, None]
        )
        positions = top_starts[:, :, None, :] + np.arange(max(KERNEL_WIDTHS))[:, None]
        windows = vectors[positions]
        pooled = np.maximum(
            (windows * self.filters).sum(axis=(2, 4)) + self.filter_bias, 0
        )
        logits = (pooled * self.output).sum(axis=(1, 2)) + self.output_bias
        return indices[positions], windows, pooled, logits


def train(texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Train a network, using Adam with learning rate decay for layers and SGD for embeddings."""
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    layers = network[1:]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    num_steps = max(MIN_STEPS, len(texts) // BATCH_SIZE) if len(texts) else 0
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(texts), size=BATCH_SIZE)
        indices, (embedding_grad, *layer_grads) = network.gradients(
            [texts[k] for k in batch], labels[batch]
        )
        update = (EMBEDDING_LEARNING_RATE * embedding_grad[..., None, :]).astype(
            np.float32
        )
        np.subtract.at(network.embeddings, indices, update)
        network.embeddings[0] = 0
        step_size = (
            LAYER_LEARNING_RATE
            * (1 - step / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, grad, first_moment, second_moment in zip(
            layers, layer_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _init_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialise the weights, seeding embedding dimension 0 with each feature's label 1 association.

    Max pooling backpropagates to only one window per filter, so random initialisation seldom finds
    a rare predictive word in a long text. Features absent from the training data stay at zero.
    """
    counts = np.zeros((2, NUM_EMBEDDINGS), np.int64)
    label_totals = np.full(2, 1e-9)
    for indices, label in zip(texts, labels):
        distinct_words = indices[np.unique(indices[:, 0], return_index=True)[1]]
        np.add.at(counts[label], distinct_words.ravel(), 1)
        label_totals[label] += len(distinct_words)
    seen = np.flatnonzero(counts.any(axis=0))
    observed = counts[:, seen]
    expected = np.outer(label_totals / label_totals.sum(), observed.sum(axis=0))
    deviance = 2 * (observed * np.log(np.maximum(observed, 1e-9) / expected)).sum(
        axis=0
    )
    significance = np.maximum(np.sqrt(np.abs(deviance)) - NOISE_Z_THRESHOLD, 0)
    purity = np.maximum(observed[1] - expected[1], 0) / expected[0]

    embeddings = np.zeros((NUM_EMBEDDINGS, EMBEDDING_DIM), np.float32)
    embeddings[seen] = rng.normal(0, 0.01, (len(seen), EMBEDDING_DIM))
    embeddings[seen, 0] = np.log1p(significance) * purity**2
    filters = rng.normal(0, 0.1, (*_KERNEL_MASK.shape[:2], EMBEDDING_DIM))
    filters[0, :, 0] += 1
    num_filters = filters.shape[1]
    output = np.full((POOL_TOP_K, num_filters), 1 / (POOL_TOP_K * num_filters))
    layers = filters * _KERNEL_MASK, np.zeros(num_filters), output, np.full(1, -2.0)
    return TextCnn(embeddings, *(layer.astype(np.float32) for layer in layers))


def _pop_top_k_indices(feature_map: np.ndarray) -> list[np.ndarray]:
    """Return each filter's top-k positions, highest first, overwriting them in place with -inf."""
    positions = []
    for _ in range(POOL_TOP_K):
        positions.append(feature_map.argmax(axis=1))
        feature_map[np.arange(len(feature_map)), positions[-1]] = -np.inf
    return positions


def _pad_and_concatenate(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts and their offsets, padded so that no window spans two texts."""
    indices = np.concatenate(
        [*(part for text in texts for part in (_PADDING, text)), _PADDING]
    )
    return indices, lengths_to_offsets([len(_PADDING) + len(text) for text in texts])

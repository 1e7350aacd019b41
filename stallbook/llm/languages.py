"""Language clustering by word frequency, and per-language classifier calibration.

No language labels are required: texts are clustered by their most frequent words. A language may
span several clusters, which is harmless.
"""

from typing import NamedTuple

import numpy as np

from stallbook.llm.text_cnn import sigmoid

PROFILE_BINS = 512
# Prior strength, in examples, that shrinks each language's threshold toward the global one.
LANGUAGE_PRIOR = 1.0
GLOBAL_PRIOR = 0.5


class LogitHistogram(NamedTuple):
    """Counts of held-out texts by language, logit and label, stored as parallel arrays."""

    languages: np.ndarray
    logits: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


class Calibration(NamedTuple):
    """Language centroids and the Platt scaling parameters that map logits to probabilities."""

    centres: np.ndarray
    slope: float
    intercepts: np.ndarray

    def languages(self, profiles: np.ndarray) -> np.ndarray:
        """Return the index of the nearest language centroid for each word profile."""
        return assign_languages(profiles, self.centres)

    def probabilities(self, logits: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(
            self.slope * logits.astype(np.float64) + self.intercepts[languages]
        )

    def thresholds(self, probability: float) -> np.ndarray:
        """Return each language's logit threshold for the given probability."""
        return (np.log(probability / (1 - probability)) - self.intercepts) / self.slope


def compute_word_profiles(texts: list[np.ndarray]) -> np.ndarray:
    """Return mean-centered, L2-normalized hashed word counts for each text.

    Each text is an array of indices from ``compute_embedding_indices``.
    """
    counts = [
        np.bincount(indices[:, 0] % PROFILE_BINS, minlength=PROFILE_BINS)
        for indices in texts
    ]
    counts = np.array(counts, np.float32).reshape(-1, PROFILE_BINS)
    return _l2_normalize(counts - counts.mean(axis=1, keepdims=True))


def assign_languages(profiles: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest language centroid for each word profile."""
    return (profiles @ centroids.T).argmax(axis=1)


def calibrate(centroids: np.ndarray, histogram: LogitHistogram) -> Calibration:
    """Fit Platt scaling on held-out logits, with a shared slope and per-language intercepts.

    As in Platt's paper, labels are smoothed to avoid overconfidence on small samples. When the
    classes are separable, the threshold therefore falls in the gap between them, which leaves a
    margin for longer texts.
    """
    languages, logits, labels, weights = histogram
    smoothing = 1 / (np.bincount(labels, weights, minlength=2) + 2)
    labels = np.where(labels == 1, 1 - smoothing[1], smoothing[0])
    one_hot = np.eye(len(centroids))[languages]
    features = np.column_stack([logits, np.ones(len(logits)), one_hot])
    l2_penalty = np.array(
        [GLOBAL_PRIOR, GLOBAL_PRIOR] + [LANGUAGE_PRIOR] * len(centroids)
    )
    prior_mean = np.eye(len(l2_penalty))[0]

    def loss(params: np.ndarray) -> float:
        log_odds = features @ params
        log_loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return (
            log_loss + l2_penalty @ (params - prior_mean) ** 2 / 2
            if params[0] > 0
            else np.inf
        )

    params, improvement = prior_mean, np.inf
    while improvement > 1e-6:
        probs = sigmoid(features @ params)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * (
            params - prior_mean
        )
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.diag(
            l2_penalty
        )
        step = np.linalg.solve(hessian, gradient)
        best_params = min(
            [params, *(params - step / 2**k for k in range(12))], key=loss
        )
        params, improvement = best_params, loss(params) - loss(best_params)
    return Calibration(centroids, float(params[0]), params[1] + params[2:])


def fit_language_centroids(profiles: np.ndarray, clusters: int) -> np.ndarray:
    """Run spherical k-means, greedily choosing each seed as the text that most improves the fit."""
    if not len(profiles):
        return np.zeros((1, PROFILE_BINS), np.float32)
    candidates = profiles[: 32 * clusters]
    similarity = candidates @ profiles.T
    max_similarity = np.zeros(len(profiles))
    seeds = []
    for _ in range(clusters):
        seeds.append(np.maximum(similarity, max_similarity).sum(axis=1).argmax())
        max_similarity = np.maximum(max_similarity, similarity[seeds[-1]])
    centroids = candidates[np.unique(seeds)]
    score = -np.inf
    while (similarity := profiles @ centroids.T).max(axis=1).mean() > score + 1e-4:
        score = similarity.max(axis=1).mean()
        one_hot = np.eye(len(centroids), dtype=np.float32)[similarity.argmax(axis=1)]
        centroids = _l2_normalize(one_hot.T @ profiles)
    return centroids


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

"""Exact t-SNE for small inputs, and the trustworthiness metric used to compare embeddings."""

import numpy as np


def pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with infinity on the diagonal."""
    distances = sum((axis[:, None] - axis) ** 2 for axis in points.T)
    np.fill_diagonal(distances, np.inf)
    return distances


def exact_affinities(points: np.ndarray, perplexity: float) -> np.ndarray:
    distances = pairwise_squared_distances(points)
    distances -= distances.min(axis=1, keepdims=True)
    low = np.full((len(points), 1), 1e-9)
    high = np.full((len(points), 1), 1e9)
    for _ in range(30):
        beta = np.sqrt(low * high)
        probabilities = np.exp(-beta * distances)
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        entropy = -(probabilities * np.log(probabilities + 1e-300)).sum(
            axis=1, keepdims=True
        )
        exceeds_target = entropy > np.log(perplexity)
        low = np.where(exceeds_target, beta, low)
        high = np.where(exceeds_target, high, beta)
    return (probabilities + probabilities.T) / (2 * len(points))


def exact_tsne(points: np.ndarray, perplexity: float, steps: int = 1000) -> np.ndarray:
    affinities = exact_affinities(points, perplexity).clip(1e-12).astype(np.float32)
    embedding = points @ np.linalg.svd(points, full_matrices=False).Vh[:2].T
    embedding = (embedding * 1e-4 / embedding[:, 0].std()).astype(np.float32)
    velocity = np.zeros_like(embedding)
    gains = np.ones_like(embedding)
    for step in range(steps):
        exaggeration, momentum = (12, 0.5) if step < 250 else (1, 0.8)
        kernel = 1 / (1 + pairwise_squared_distances(embedding))
        pair_weights = (exaggeration * affinities - kernel / kernel.sum()) * kernel
        gradient = 4 * (
            pair_weights.sum(axis=1, keepdims=True) * embedding
            - pair_weights @ embedding
        )
        gains = np.where(gradient * velocity < 0, gains + 0.2, gains * 0.8).clip(0.01)
        velocity = momentum * velocity - max(len(points) / 48, 50) * gains * gradient
        embedding = embedding + velocity
    return embedding


def trustworthiness(points: np.ndarray, embedding: np.ndarray, k: int = 10) -> float:
    """Score how well the ``k`` nearest neighbours are preserved: 1 is perfect, about 0.5 random."""
    n = len(points)
    ranks = (
        pairwise_squared_distances(points)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
        + 1
    )
    embedded_knn = pairwise_squared_distances(embedding).argsort(axis=1, kind="stable")[
        :, :k
    ]
    rank_penalty = (np.take_along_axis(ranks, embedded_knn, axis=1) - k).clip(0).sum()
    return 1 - 2 * rank_penalty / (n * k * (2 * n - 3 * k - 1))

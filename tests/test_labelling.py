"""Tests for the melody and lyrics models, using synthetic clusters and NumPy references."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tunemart.operators import passes
from tunemart.plans.labelling import queries
from tunemart.schemas import AUDIO_FEATURES


@pytest.fixture(scope="module")
def planted(make):
    """Build synthetic tracks where ordinal n has audio cluster n % 4 and lyrics topic n // 4 % 4.

    The last three tracks are edge cases with NaN pitch and null or unusable lyrics.
    """
    rng = Random(0)
    centroids = [
        [20.0 * cluster, *(rng.uniform(0, 60) for _ in range(7))]
        for cluster in range(4)
    ]
    rows = [
        {
            "ordinal": n,
            **{
                name: rng.gauss(mean, 1)
                for name, mean in zip(AUDIO_FEATURES, centroids[n % 4], strict=True)
            },
            "lyrics": " yeah ".join(
                f"theme{n // 4 % 4}_{rng.randrange(12)}" for _ in range(40)
            ),
        }
        for n in range(163)
    ]
    for row, text in zip(
        rows[160:], (None, "[Intro]", "nothing recurring here"), strict=True
    ):
        row.update(lyrics=text, pitch=math.nan)
    return make.table("raw_tracks", rows)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points, k, n_init=20):
    """Return the lowest cost over ``n_init`` runs of Lloyd's algorithm with k-means++ seeding."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(25):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_weighted_samples_are_independent_and_proportional_to_weights(spark):
    df = spark.range(6000, numPartitions=5).selectExpr("id", "xxhash64(id) AS ticket")
    with passes.ArrowBatchCache(df) as cache:
        samples = cache.draw(
            lambda batch: [batch["id"].to_numpy() % 3] * 200, n=5, seed=0
        )
    ids = samples["id"].to_numpy()
    assert len(ids) == 1000 and len(set(ids)) > 800
    assert np.bincount(ids % 3) / 1000 == pytest.approx([0, 1 / 3, 2 / 3], abs=0.05)


def test_sum_merges_partial_results_in_shuffle_above_task_limit(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_UNMERGED_TASKS", 2)
    with passes.ArrowBatchCache(spark.range(100, numPartitions=5)) as cache:
        total = cache.sum(
            lambda batch: np.array([[len(batch), 0, batch["id"].to_numpy().sum()]]),
            (1, 3),
        )
    assert total.tolist() == [[100, 0, 4950]]


def make_sparse_batch(lengths, n_terms):
    rng = np.random.default_rng(0)
    term_ids = [rng.choice(n_terms, length, replace=False) for length in lengths]
    return pa.record_batch(
        {"term_ids": term_ids, "weights": list(map(rng.random, lengths))}
    )

"""Tests for tiled t-SNE affinities and embeddings, checked against exact all-pairs references."""

import numpy as np
import pyarrow as pa
import pytest

from tests.exact_maps import exact_affinities, exact_tsne, trustworthiness
from tunemart.operators import embedding
from tunemart.operators.embedding import (
    GradientDescentConfig,
    embed_points,
    compute_affinities,
)


def make_blobs(n, n_features=8):
    rng = np.random.default_rng(n)
    points = (
        rng.normal(size=(n, n_features))
        + rng.normal(size=(4, n_features))[np.arange(n) % 4]
    )
    return (points - points.mean(axis=0)) / points.std(axis=0)


def make_weighted_points(spark, points, counts):
    columns = {
        "id": np.arange(len(points)),
        "count": counts,
        "coordinates": points.tolist(),
    }
    return spark.createDataFrame(pa.table(columns))


def test_weighted_point_affinities_match_duplicated_points(spark):
    points = make_blobs(11)
    counts = np.array([3, 1, 1, 2, 1, 1, 1, 1, 2, 1, 1])
    membership = np.eye(len(points)).repeat(counts, axis=0)
    expected = (
        membership.T
        @ exact_affinities(membership @ points, 5)
        @ membership
        * counts.sum()
    )
    np.fill_diagonal(expected, 0)
    actual = np.zeros_like(expected)
    for row in compute_affinities(
        make_weighted_points(spark, points, counts), perplexity=5, seed=0
    ).collect():
        actual[row.id, row.others] = row.affinities
    assert np.allclose(actual, expected, atol=1e-4)


def test_tiled_embedding_trustworthiness_is_close_to_exact_tsne(spark):
    points = make_blobs(500)
    points[::10] = points[0]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    columns = dict(
        zip(["x", "y", "id", "count", "tile", "f", "g", "h"], points.T, strict=True)
    )
    df = spark.createDataFrame(pa.table({"key": np.arange(500) - 7, **columns}))
    embedded_df = embed_points(
        df, "key", list(columns), 30, 42, GradientDescentConfig(tile_points=60)
    )
    keys, *axes = embedded_df.toArrow().sort_by("key").columns
    coordinates = np.column_stack(axes)
    assert (
        keys.to_pylist() == list(range(-7, 493))
        and (coordinates[::10] == coordinates[0]).all()
    )
    exact_score = trustworthiness(points, exact_tsne(points, 30))
    assert trustworthiness(points, coordinates) >= exact_score - 0.02
    assert trustworthiness(points, exact_tsne(points, 30, steps=0)) < exact_score - 0.05


def test_neighbour_edges_are_not_exploded_into_rows(spark, monkeypatch, capsys):
    original_as_result = embedding.as_result
    monkeypatch.setattr(
        embedding, "as_result", lambda df: df.explain() or original_as_result(df)
    )
    points_df = spark.createDataFrame(
        pa.table(dict(zip("kab", [np.arange(40), *make_blobs(40, 2).T])))
    )
    assert (
        embed_points(
            points_df, "k", ["a", "b"], 5, 0, GradientDescentConfig(1, tile_points=10)
        ).count()
        == 40
    )
    plans = capsys.readouterr().out
    assert "Exchange" in plans and "Generate" not in plans

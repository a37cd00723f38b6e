"""Check that queries with no exact SQL reference stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows, run_sql
from tunemart.plans.cube import queries as cube
from tunemart.plans.profiling import queries as profiling
from tunemart.plans.profiling.tracks import MEASURED_COLUMNS
from tunemart.schemas import AUDIO_FEATURES
from tunemart.sql_text import load_sql


def load_finite_values(data_dir, features):
    rows = run_sql(
        f"SELECT feature, list(number) FROM ({load_sql('track_numbers')}) GROUP BY 1",
        data_dir,
    )
    return {
        feature: np.array(values) for feature, values in rows if feature in features
    }


def test_kde_error_is_within_half_percent_of_peak(spark, any_dir):
    curves = (
        profiling.audio_feature_density(spark, any_dir).toPandas().sort_values("point")
    )
    non_constant_features = {
        name: values
        for name, values in load_finite_values(any_dir, AUDIO_FEATURES).items()
        if np.ptp(values)
    }
    assert set(curves.feature) == set(non_constant_features)
    for feature, curve in curves.groupby("feature"):
        values = non_constant_features[feature]
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert np.allclose(curve.x, grid) and np.allclose(curve.bandwidth, bandwidth)
        assert np.abs(curve.density - exact).max() <= 0.005 * exact.max()


def test_approx_quantile_rank_error_is_within_one_thousandth(spark, any_dir):
    values = load_finite_values(any_dir, MEASURED_COLUMNS)
    rows = profiling.approx_track_quantiles(spark, any_dir).collect()
    assert {row[:2] for row in rows} == {
        (name, p) for name in values for p in (1, 25, 50, 75, 99)
    }
    for feature, percentile, n, value in rows:
        assert n == len(values[feature]) and value in values[feature]
        assert (values[feature] < value).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values[feature] <= value).sum() >= (percentile / 100 - 0.001) * n - 1


def test_approx_distinct_artists_is_within_five_percent(spark, any_dir):
    exact = run_sql(
        f"""SELECT grouping(year, melody_cat), year, melody_cat, count(*), count(DISTINCT artist_id)
            FROM song_artist JOIN ({load_sql("described_songs")}) USING (song_id)
            GROUP BY CUBE (year, melody_cat)""",
        any_dir,
    )
    estimates = {
        row[:4]: row.artists
        for row in cube.approx_distinct_artists(spark, any_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )


def test_sample_estimates_are_within_a_few_standard_errors(spark, any_dir):
    exact = run_sql(
        f"""SELECT melody_cat, lyrics_cat, count(*), sum(stream_1month), sum(stream_1month ^ 2)
            FROM ({load_sql("described_songs")}) GROUP BY ALL""",
        any_dir,
    )
    expected = {row[:2]: row[2:] for row in exact}
    estimates = {
        row[:2]: row for row in cube.estimate_from_song_sample(spark, any_dir).collect()
    }
    assert {key for key, (n, *_) in expected.items() if n >= 50} <= set(estimates)
    for key, row in estimates.items():
        n, streams, sum_of_squares = expected[key]
        assert abs(row.songs - n) <= 8 * math.sqrt(n)
        assert abs(row.streams - streams) <= 8 * math.sqrt(sum_of_squares)
        assert 0 <= row.streams_error <= math.sqrt(sum_of_squares) / 0.3


def test_collaboration_groups_match_depth_first_search(spark, any_dir):
    artists = [
        artist
        for (artist,) in run_sql("SELECT artist_id FROM dim_artist ORDER BY 1", any_dir)
    ]
    neighbours = defaultdict(set)
    for song, artist in run_sql(
        "SELECT song_id, artist_id FROM song_artist JOIN dim_artist USING (artist_id)",
        any_dir,
    ):
        neighbours[artist].add(f"song {song}")
        neighbours[f"song {song}"].add(artist)
    component_ids = {}
    for artist in artists:
        stack = [artist]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = artist
                stack += neighbours[node]
    sizes = Counter(component_ids[artist] for artist in artists)
    expected = [
        (artist, component_ids[artist], sizes[component_ids[artist]])
        for artist in artists
    ]
    assert_rows(cube.artist_collaboration_groups(spark, any_dir), expected)

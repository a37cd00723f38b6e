"""Profiling queries over the raw tables in a catalog directory."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators import distributions
from tunemart.plans.profiling import artists, tracks
from tunemart.schemas import AUDIO_FEATURES
from tunemart.sources.catalog import Catalog


def track_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric track columns, using rows that have both values."""
    return distributions.compute_correlations(
        Catalog(spark, data_dir)["raw_tracks"], tracks.NUMERIC_COLUMNS
    )


def audio_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram, mean and exact median for each audio feature."""
    bins = distributions.compute_histograms(
        Catalog(spark, data_dir)["raw_tracks"], AUDIO_FEATURES
    )
    return bins.withColumnRenamed("n_values", "n_tracks")


def audio_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed 200-point density curve for each audio feature."""
    return distributions.estimate_densities(
        Catalog(spark, data_dir)["raw_tracks"], AUDIO_FEATURES
    )


def approx_track_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and tail percentiles of audio features, popularity and streams."""
    raw_tracks = Catalog(spark, data_dir)["raw_tracks"]
    return distributions.approx_quantiles(
        raw_tracks, tracks.MEASURED_COLUMNS, (1, 25, 50, 75, 99)
    )


def top_track_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 albums, artists and languages by total streams and by mean popularity."""
    return tracks.top_track_groups(Catalog(spark, data_dir)["raw_tracks"])


def release_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total streams and mean popularity by release year and by calendar month."""
    return tracks.release_period_profile(Catalog(spark, data_dir)["raw_tracks"])


def description_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in artist descriptions."""
    return artists.description_top_words(Catalog(spark, data_dir)["raw_artists"])


def artist_age_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist age statistics and mean career start year, per region and overall."""
    return artists.artist_age_by_region(Catalog(spark, data_dir)["raw_artists"])

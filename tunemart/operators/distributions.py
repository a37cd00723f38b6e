"""Distribution statistics for numeric columns. Null and non-finite values are ignored."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    stddev_pop,
    stddev_samp,
    transform,
    try_divide,
    when,
)

from tunemart.functions.columns import alias_columns
from tunemart.functions.numbers import finite
from tunemart.operators.medians import exact_medians, stack_features
from tunemart.session import run_concurrently
from tunemart.sources.literals import create_small_dataframe

# Values are grouped into bins 1/64 of a bandwidth wide, each represented by its mean, and kernels
# are truncated at 10 bandwidths. The combined density error is under 0.2% of the curve's peak.
_BINS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 10
# One task merges all of a column's quantile sketches, so their number must not grow with the table.
_MAX_SKETCHES = 8192


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Return each column's equal-width histogram, including empty bins, with its mean and median."""
    spark = df.sparkSession
    values = _finite_values(df, columns)
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    aggregates = {
        "low": F.min("value") - padding,
        "high": F.max("value") + padding,
        "mean": avg("value"),
    }
    medians, ranges = run_concurrently(
        spark,
        lambda: exact_medians(values),
        lambda: _summarize_features(values, aggregates),
    )

    low = col("low")
    width = col("high") - col("low")
    bin_index = least(
        floor(try_divide(col("value") - low, width) * bins), lit(bins - 1)
    )
    counts = (
        values.join(ranges, "feature")
        .groupBy("feature", bin_index.alias("bin"))
        .count()
    )
    return (
        ranges.join(
            create_small_dataframe(
                spark, medians.items(), {"feature": "string", "median": "double"}
            ),
            "feature",
        )
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(counts, ["feature", "bin"], "left")
        .select(
            "feature",
            "bin",
            (low + col("bin") * width / bins).alias("bin_start"),
            coalesce("count", lit(0)).alias("n_values"),
            "mean",
            "median",
        )
    )


def estimate_densities(
    df: DataFrame, columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over the range of each non-constant column.

    The bandwidth follows Scott's rule. Values are binned first, so the kernel is evaluated per bin
    rather than per row.
    """
    values = _finite_values(df, columns)
    aggregates = {
        "low": F.min("value"),
        "width": F.max("value") - F.min("value"),
        "bandwidth": stddev_samp("value") * count("*") ** -0.2,
        "n": count("*"),
    }
    value, low, width, bandwidth, n = map(col, ("value", *aggregates))
    grids = _summarize_features(values, aggregates).where(width > 0)
    binned = (
        values.join(grids, "feature")
        .groupBy(*grids.columns, floor((value - low) / bandwidth * _BINS_PER_BANDWIDTH))
        .agg(avg("value").alias("value"), count("*").alias("size"))
    )

    last_point = points - 1
    x = low + col("point") * width / last_point
    grid_position = (value - low) / width * last_point
    radius = _KERNEL_CUTOFF * bandwidth / width * last_point
    points_in_radius = sequence(
        greatest(floor(grid_position - radius), lit(0)),
        least(ceil(grid_position + radius), lit(last_point)),
    )
    kernel_sums = (
        binned.withColumn("point", explode(points_in_radius))
        .groupBy("feature", "point")
        .agg(
            F.sum(col("size") * exp(-(((x - value) / bandwidth) ** 2) / 2)).alias(
                "height"
            )
        )
    )
    density = coalesce("height", lit(0.0)) / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        grids.withColumn("point", explode(sequence(lit(0), lit(last_point))))
        .join(kernel_sums, ["feature", "point"], "left")
        .select("feature", "point", x.alias("x"), "bandwidth", density.alias("density"))
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], accuracy: int = 4000
) -> DataFrame:
    """Approximate percentiles in one pass, with a relative rank error up to about ``1 / accuracy``."""
    percentiles = approx_percentile(
        "value", [percent / 100 for percent in percents], accuracy
    )
    quantiles = inline(arrays_zip(lit(list(percents)), "found")).alias(
        "percent", "value"
    )
    return (
        _finite_values(df, columns)
        .coalesce(_MAX_SKETCHES)
        .groupBy("feature")
        .agg(count("*").alias("n_values"), percentiles.alias("found"))
        .select("feature", "n_values", quantiles)
        .select("feature", "percent", "n_values", "value")
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson's ``r`` for each pair of columns, or null if either is constant.

    Each pair uses only the ``n_rows`` rows in which both values are finite.
    """
    names = sorted(columns)
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = (
        df.select(transform(array(names), finite).alias("values"))
        .select(posexplode_outer("values").alias("a", "x"), "values")
        .select("a", "x", posexplode_outer("values").alias("b", "y"))
        .where((col("a") < col("b")) & isnotnull("x") & isnotnull("y"))
        .groupBy("a", "b")
        .agg(count("*").alias("n_rows"), when(both_vary, finite(r)).alias("r"))
    )
    pairs = [(*first, *second) for first, second in combinations(enumerate(names), 2)]
    schema = {"a": "int", "column_a": "string", "b": "int", "column_b": "string"}
    return (
        create_small_dataframe(df.sparkSession, pairs, schema)
        .join(correlations, ["a", "b"], "left")
        .select("column_a", "column_b", coalesce("n_rows", lit(0)).alias("n_rows"), "r")
    )


def _finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stack_features(df, columns).where(isnotnull(finite("value")))


def _summarize_features(values: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Eagerly aggregate to one row per feature, so that downstream uses share a single scan."""
    summary = values.groupBy("feature").agg(*alias_columns(aggregates))
    return create_small_dataframe(
        values.sparkSession, summary.collect(), dict(summary.dtypes)
    )

"""Per-group mean, standard deviation and exact one-standard-deviation bounds for integers.

All statistics derive from three sums that can be merged across tasks and grouping levels, so no
group is ever collected. The sums are exact, so values exactly on a bound are classified correctly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    rint,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
)

from tunemart.functions.numbers import integer_divide, wide

MOMENTS = ("n", "total", "squares")


def moment_aggregates(value: str) -> list[Column]:
    """Return the :data:`MOMENTS` aggregates of an integer column. Sum them to merge groups."""
    return [
        count(value).alias("n"),
        F.sum(wide(value)).alias("total"),
        F.sum(wide(value) * wide(value)).alias("squares"),
    ]


def with_dispersion(groups: DataFrame) -> DataFrame:
    """Add ``mean``, ``sample_deviation`` (null for a single value) and ``population_deviation``."""
    n, total, sum_squares = map(col, MOMENTS)
    # Centring on the integer part of the mean is exact and avoids catastrophic cancellation.
    remainder = total % n
    centred_squares = sum_squares - integer_divide(total, n) * (total + remainder)
    sum_squared_deviations = (
        centred_squares.cast("double") - remainder.cast("double") ** 2 / n
    )
    return groups.withColumns(
        {
            "mean": total.cast("double") / n,
            "sample_deviation": sqrt(try_divide(sum_squared_deviations, n - 1)),
            "population_deviation": sqrt(sum_squared_deviations / n),
        }
    )


def with_stddev_bounds(
    groups: DataFrame, sample: bool = True, strict: bool = True
) -> DataFrame:
    """Add the dispersion columns and the inclusive integer bounds ``usual_low`` and ``usual_high``.

    A value is outside the bounds if and only if it is more than one standard deviation from the
    mean (at least one if ``strict`` is false). ``sample`` selects the sample rather than the
    population standard deviation.
    """
    mean = col("mean")
    stddev = col("sample_deviation" if sample else "population_deviation")
    n, total, sum_squares = map(col, MOMENTS)
    # Compare (value - mean)^2 with the variance after multiplying out both denominators.
    scaled_variance = try_multiply(
        n, try_multiply(n, sum_squares) - try_multiply(total, total)
    )

    def compute_bound(direction: int) -> Column:
        nearest = rint(mean + direction * stddev).cast("bigint")
        scaled_diff = direction * (wide(nearest) * n - total)
        scaled_squared_diff = try_multiply(
            try_multiply(scaled_diff, F.abs(scaled_diff)), n - int(sample)
        )
        # Fall back to doubles only when the exact products overflow 38 digits.
        excess = coalesce(
            try_subtract(scaled_squared_diff, scaled_variance).cast("double"),
            direction * (nearest - mean) - stddev,
        )
        return nearest - direction * (excess > 0 if strict else excess >= 0).cast("int")

    bounds = {"usual_low": compute_bound(-1), "usual_high": compute_bound(1)}
    return with_dispersion(groups).withColumns(bounds)

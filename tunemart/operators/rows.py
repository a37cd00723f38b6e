"""Deduplicate, rank, split, sample and repartition rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tunemart.functions.columns import ColumnOrName, as_column

_HASH_BITS = 53


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``. Null is a valid key.

    This aggregates instead of ranking, so each task shuffles one row per key regardless of skew.
    """
    return _one_per_key(df, keys, min_by(struct(*df.columns), order))


def last_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: ColumnOrName
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, but keep the row with the highest ``order``."""
    return _one_per_key(df, keys, max_by(struct(*df.columns), order))


def _one_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], agg_expr: Column
) -> DataFrame:
    group_keys = [
        as_column(key).alias(f"_key{index}") for index, key in enumerate(keys)
    ]
    return df.groupBy(group_keys).agg(agg_expr.alias("_row")).select("_row.*")


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the top ``n`` rows, overall or ``per`` group, with their row number in ``position``.

    Spark applies the limit within each task before the shuffle, so large groups are cheap.
    """
    if not per:
        df = df.orderBy(*order).limit(n)
    position = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= n)


def split_rows(
    df: DataFrame, cases: Mapping[str, Column], default: str
) -> dict[str, DataFrame]:
    """Route each row to the first case whose condition is true, else to ``default``."""
    outputs = {}
    for name, condition in cases.items():
        outputs[name] = df.where(condition)
        df = df.where(~condition.eqNullSafe(True))
    return {**outputs, default: df}


def uniform_draw(key: ColumnOrName, seed: int) -> Column:
    """Return a pseudorandom number in (0, 1] that depends only on the key and the seed."""
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _HASH_BITS)
    return (bits + 1) / float(2**_HASH_BITS)


def sample_percent(df: DataFrame, key: str, percent: float, seed: int) -> DataFrame:
    """Sample about ``percent`` percent of the keys, independent of row order and partitioning."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"The percentage must be above 0 and at most 100, not {percent}."
        )
    return df.where(uniform_draw(key, seed) <= percent / 100)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files so that expensive per-row work uses every core.

    Larger inputs already have enough partitions and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= n_cores and len(df.inputFiles()) < n_cores
    return df.repartition(n_cores) if is_small else df

"""Collect conditional row counts as observed metrics during a write, avoiding an extra scan."""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if


class ConditionCounter:
    """Counts the rows that match each named condition.

    The counts are computed in the write tasks. Spark accepts only one attempt of each of those
    tasks, so retries and lost executors cannot cause double counting. This does not hold upstream
    of a shuffle, so write the observed DataFrame without further transformations.
    """

    def __init__(self, conditions: Mapping[Hashable, Column]) -> None:
        self._names = list(conditions)
        self._counts = [
            count_if(condition).alias(f"n{index}")
            for index, condition in enumerate(conditions.values())
        ]
        self._observation: Observation | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation that collects the counts on its first write."""
        self._observation = Observation()
        return df.observe(self._observation, *self._counts)

    def result(self, written_df: DataFrame) -> dict[Hashable, int]:
        """Return the counts after the write, scanning ``written_df`` only if none were observed."""
        observed = self._observation.get.values() if self._observation else None
        return dict(
            zip(
                self._names,
                observed or written_df.agg(*self._counts).first(),
                strict=True,
            )
        )

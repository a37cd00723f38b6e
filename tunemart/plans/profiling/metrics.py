"""Long format for profiles: one ``value`` per ``metric`` and ``item``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tunemart.functions.columns import ColumnOrName, as_column


def unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, ColumnOrName], item_column: str | None = None
) -> DataFrame:
    """Unpivot numeric columns into profile rows, keyed by ``item_column`` or 'all' if omitted."""
    metric_columns = [
        as_column(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    wide_df = df.select(
        (col(item_column) if item_column else lit("all")).alias("item"), *metric_columns
    )
    return wide_df.unpivot("item", list(metrics), "metric", "value").select(
        "metric", "item", "value"
    )

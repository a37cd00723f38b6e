"""Track each record's position in its source file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tunemart.operators.numbering import number_rows_from_runs

POSITION = "file_position"


def file_position() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def assign_file_positions(materialized_df: DataFrame) -> DataFrame:
    """Replace the file position of a reader's unfiltered output with a 1-based ``position`` per file.

    Each record already carries its order within its block, so the records need no sorting.
    """
    file, block, row = (col(POSITION)[field] for field in ("file", "block", "row"))
    numbered_df = number_rows_from_runs(
        materialized_df, file, block, row, long_runs=True
    )
    return numbered_df.select("position", *materialized_df.drop(POSITION).columns)

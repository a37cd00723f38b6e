"""Read file streams and run streaming queries until all available input is processed.

A query's offsets and state are stored in ``checkpoints`` next to its output table, so the two stay
together and an interrupted query resumes without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tunemart.schemas import Schema, to_ddl
from tunemart.sources.folders import exists
from tunemart.sources.literals import create_small_dataframe
from tunemart.sources.store import get_current_folder
from tunemart.streaming.changelog import ChangelogTable

FILES_PER_BATCH = 10_000

# The first foreachBatch call in a process sets up JVM callbacks, which is not thread-safe.
_callback_setup_lock = Lock()


def read_parquet_stream(
    spark: SparkSession, input_path: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream."""
    parent, _, name = get_current_folder(spark, input_path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def append_to_table(
    stream_df: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    """Append a stream's new rows to a table with exactly-once semantics, and return the table."""
    location = f"{output_dir}/{table_name}"
    spark = stream_df.sparkSession
    _run_until_caught_up(
        stream_df.writeStream.format("parquet").option("path", location),
        output_dir,
        table_name,
    )
    if not exists(spark, location):
        return create_small_dataframe(spark, [], dict(stream_df.dtypes))
    return spark.read.schema(stream_df.schema).parquet(location)


def upsert_into_table(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    table_name: str,
    after_batch: Callable[[ChangelogTable, DataFrame], object] | None = None,
    buckets: int = 1,
) -> ChangelogTable:
    """Upsert the results of a streaming aggregation into a table, and return the table.

    ``after_batch`` receives the table and each micro-batch's changed rows; batches may be replayed.
    """
    table = ChangelogTable(
        aggregates_df.sparkSession,
        f"{output_dir}/{table_name}",
        dict(aggregates_df.dtypes),
        keys,
        buckets=buckets,
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changes_df = table.upsert(batch_df)
        if after_batch:
            after_batch(table, changes_df)

    with _callback_setup_lock:
        writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
    _run_until_caught_up(writer, output_dir, table_name)
    return table


def _run_until_caught_up(
    writer: DataStreamWriter, output_dir: str, table_name: str
) -> None:
    writer = writer.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{table_name}"
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

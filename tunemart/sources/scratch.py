"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tunemart.sources.folders import TemporaryFolder

# Run ID for a resumable job that writes to a new scratch location and so has nothing to resume.
SCRATCH_RUN = "scratch"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# By default, Parquet buffers at least 100 rows before its first page size check.
_FREQUENT_PAGE_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_get_session_temp_folder = cache(TemporaryFolder)
# Locations allocated by each active scope, innermost scope first.
_scratch_scopes: ContextVar[tuple[list, ...]] = ContextVar("scopes", default=())


def allocate_scratch_location(spark: SparkSession, for_result: bool = False) -> str:
    """Return an unused location that every executor can access.

    It is deleted when the innermost :func:`scratch_scope` exits, or on application exit if there is
    none. With ``for_result``, the location belongs to the parent scope instead.
    """
    folder = _get_session_temp_folder(spark, _get_shared_folder(spark))
    name = uuid.uuid4().hex
    if scopes := _scratch_scopes.get()[1 if for_result else 0 :]:
        scopes[0].append((folder, name))
    return f"{folder.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch locations allocated in a ``with`` block or decorated function on exit.

    Data that must outlive the scope has to be written to a location chosen outside it, as job
    outputs are, or be materialized with :func:`as_result`. This way, a session that runs jobs
    sequentially stores the intermediate results of only one job at a time.
    """
    allocations: list[tuple[TemporaryFolder, str]] = []
    token = _scratch_scopes.set((allocations, *_scratch_scopes.get()))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for folder, name in allocations:
            folder.remove(name)


def materialize(
    df: DataFrame, location: str = "", large_rows: bool = False
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage.

    Unlike caching, this survives executor loss. Parquet also enables column pruning and gives the
    optimizer accurate size statistics for choosing join strategies. ``location`` defaults to a new
    scratch location. Set ``large_rows`` when individual rows are megabytes in size.
    """
    location = location or allocate_scratch_location(df.sparkSession)
    df.write.options(
        **(_FREQUENT_PAGE_SIZE_CHECK_OPTIONS if large_rows else {})
    ).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def as_result(df: DataFrame) -> DataFrame:
    """:func:`materialize` a DataFrame so that it stays readable after the innermost scope exits."""
    return materialize(df, allocate_scratch_location(df.sparkSession, for_result=True))


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return tempfile.gettempdir()

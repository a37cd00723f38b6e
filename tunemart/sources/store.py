"""Atomically overwrite a storage location using versioned folders.

Each write goes to a new subfolder, such as ``v000003``, and is committed once Spark writes its
``_SUCCESS`` marker. Readers use the latest committed version, or the location itself if there is
none. A job can therefore overwrite its own input, and an interrupted job leaves the previous
version readable. Cleanup of old versions is left to the storage retention policy. Concurrent
writers to the same location are not supported.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tunemart.schemas import Schema, to_ddl
from tunemart.sources.folders import glob

_log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r".*/v(\d{6,})(?:-([^/]+))?")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Version(NamedTuple):
    """A single write to a location. The label is set by the writer and may be empty."""

    number: int
    label: str
    folder: str


def list_committed_versions(spark: SparkSession, location: str) -> list[Version]:
    """List the committed versions of a location, oldest first."""
    return _list_versions(spark, location, holding="/_SUCCESS")


def get_current_folder(spark: SparkSession, location: str) -> str:
    """Return the latest committed version's folder, or the location itself if there is none."""
    versions = list_committed_versions(spark, location)
    return versions[-1].folder if versions else location


def publish(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    options: Mapping[str, str | bool] | None = None,
    label: str = "",
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new version of a location and return that version's folder."""
    if not re.fullmatch(r"[\w.-]*", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    next_version = 1 + max(
        (version.number for version in _list_versions(df.sparkSession, location)),
        default=0,
    )
    folder = f"{location}/v{next_version:06d}" + (f"-{label}" if label else "")
    writer = df.write.format(file_format).partitionBy(*partition_by)
    writer.options(**_SUCCESS_MARKER_OPTIONS, **(options or {})).save(folder)
    _log.info("Wrote %s", folder)
    return folder


def read_table(
    spark: SparkSession, location: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table written by :func:`write_table` or by an external writer."""
    reader = spark.read.schema(to_ddl(schema)) if schema else spark.read
    return reader.parquet(get_current_folder(spark, location))


def write_table(df: DataFrame, location: str, label: str = "") -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    folder = publish(df, location, label=label)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_table_once(
    spark: SparkSession, location: str, run_id: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Build and write a table, unless its current version was already written by ``run_id``.

    This makes jobs resumable: rerun with the same id to skip completed work,
    or with a new id to recompute it.
    """
    if is_written_by_run(spark, location, run_id):
        _log.info("Run %s has already stored %s", run_id, location)
        return read_table(spark, location)
    return write_table(build(), location, run_id)


def is_written_by_run(spark: SparkSession, location: str, run_id: str) -> bool:
    """Return whether the latest committed version of a location is labelled ``run_id``."""
    if not run_id:
        raise ValueError("A resumable run needs an id.")
    versions = list_committed_versions(spark, location)
    return bool(versions) and versions[-1].label == run_id


def _list_versions(
    spark: SparkSession, location: str, holding: str = ""
) -> list[Version]:
    paths = glob(spark, f"{location}/v[0-9]*{holding}")
    matches = (
        _VERSION_FOLDER_PATTERN.fullmatch(path.removesuffix(holding)) for path in paths
    )
    return sorted(
        Version(int(match[1]), match[2] or "", match[0]) for match in matches if match
    )

"""File system helpers built on the Hadoop FileSystem API, supporting any URI Spark can read."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tunemart-{uuid.uuid4().hex}"
        self._file_system, self._folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def remove(self, name: str) -> None:
        """Recursively delete a direct subfolder, if it exists."""
        if not name.isalnum():
            raise ValueError(f"Not the name of a subfolder: {name!r}")
        self._file_system.delete(self._folder.suffix(f"/{name}"), True)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

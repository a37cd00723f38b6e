"""A keyed merge-on-read table that supports batch upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, regexp_extract, xxhash64

from tunemart.schemas import Schema, to_ddl
from tunemart.sources.folders import glob
from tunemart.sources.literals import create_small_dataframe
from tunemart.sources.store import list_committed_versions, publish

_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class ChangelogTable:
    """A changelog of Parquet batches, resolved to the latest row per key on read.

    Upserts are idempotent, so a restarted stream can safely replay a batch. Rows are hashed into
    buckets on ``bucket_by``, which defaults to all keys. A bucket is compacted into a snapshot once
    it has more than ``batches_per_snapshot`` live folders, which limits how many a reader merges.
    """

    spark: SparkSession
    location: str
    schema: Schema
    keys: Sequence[str]
    batches_per_snapshot: int = 16
    buckets: int = 1
    bucket_by: Sequence[str] = ()

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket id."""
        return pmod(xxhash64(*(self.bucket_by or self.keys)), lit(self.buckets))

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Upsert rows, which must have unique keys, and return them as read back from storage."""
        batch_folder = self._publish(changes_df)
        live_folders = self._live_folders().values()
        if to_compact := [
            folders
            for folders in live_folders
            if len(folders) > self.batches_per_snapshot
        ]:
            self._publish(self._merge(to_compact), _SNAPSHOT)
        return self._merge([[batch_folder]])

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally pruned to the buckets of ``matching`` rows."""
        live_folders = self._live_folders()
        if matching is None:
            return self._merge(list(live_folders.values()))
        buckets = matching.select(self.bucket()).distinct().collect()
        return self._merge([live_folders.get(bucket, []) for (bucket,) in buckets])

    def _merge(self, bucket_folders: list[list[str]]) -> DataFrame:
        if not any(bucket_folders):
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(
            *sum(bucket_folders, [])
        )
        if any(len(folders) > 1 for folders in bucket_folders):
            version = regexp_extract("_metadata.file_path", r".*/v(\d+)", 1).cast(
                "bigint"
            )
            latest_values = (
                max_by(name, version).alias(name)
                for name in self.schema
                if name not in self.keys
            )
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.select(*self.schema)

    def _publish(self, df: DataFrame, label: str = "") -> str:
        bucketed_df = df.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        return publish(bucketed_df, self.location, label=label, partition_by=["bucket"])

    def _live_folders(self) -> dict[int, list[str]]:
        """Return each bucket's folders, from its latest snapshot onward."""
        folders_by_bucket: dict[int, list[str]] = {}
        snapshotted_buckets: set[int] = set()
        for version in reversed(list_committed_versions(self.spark, self.location)):
            for path in glob(self.spark, f"{version.folder}/bucket=*"):
                if (bucket := int(path.rpartition("=")[2])) not in snapshotted_buckets:
                    folders_by_bucket.setdefault(bucket, []).append(path)
                    snapshotted_buckets |= (
                        {bucket} if version.label == _SNAPSHOT else set()
                    )
            if len(snapshotted_buckets) == self.buckets:
                break
        return folders_by_bucket

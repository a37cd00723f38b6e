"""Exact k-means over vectors stored as dictionary-encoded subvectors.

The dimensions are split into blocks. Within each shard of rows, a block's distinct subvectors form
its dictionary and each row stores only their codes, so the encoding is lossless. Each iteration
computes the distance from every dictionary entry to every centroid once, then sums a row's
distances by code lookup. A global dictionary would grow with the table and need a join in every
iteration. Per-shard dictionaries are bounded, so an iteration is a scan that shuffles only the
per-centroid sums.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, sha2

from tunemart.llm.documents import rebatch, store
from tunemart.llm.vectors import as_matrix
from tunemart.operators.joins import lookup
from tunemart.sources.literals import create_small_dataframe
from tunemart.sources.scratch import materialize

# A dictionary has at most one entry per shard row, so codes fit in 16 bits.
_MAX_SHARD_ROWS = 2**16
_SHARD_VALUES = 2**21
_SHARD_SCHEMA = "ids binary, dictionaries array<binary>, codes array<binary>"


class ClusteringResult(NamedTuple):
    """Cluster assignments and centroids produced by k-means.

    ``members`` has ``vec_id``, ``cluster`` and the squared ``distance`` for each input row.
    ``centroids`` has ``cluster``, ``centroid``, ``size`` and ``inertia``, including empty clusters.
    """

    members: DataFrame
    centroids: DataFrame


class EncodedShard(NamedTuple):
    """A shard's row ids, plus a subvector dictionary and codes for each block of dimensions."""

    ids: np.ndarray
    dictionaries: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def encode(cls, ids: np.ndarray, vectors: np.ndarray, block_width: int) -> Self:
        """Dictionary-encode each block's subvectors, assigning codes in first-seen order."""
        shard = cls(ids, [], [])
        for block in _split_column_blocks(vectors.astype(np.int32), block_width):
            arrow_type = pa.binary(block[0].nbytes)
            data = pa.py_buffer(block.tobytes())
            encoded = pa.Array.from_buffers(
                arrow_type, len(block), [None, data]
            ).dictionary_encode()
            shape = len(encoded.dictionary), block.shape[1]
            shard.dictionaries.append(
                np.ndarray(shape, np.int32, encoded.dictionary.buffers()[1])
            )
            shard.codes.append(encoded.indices.to_numpy().astype(np.uint16))
        return shard

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid (lowest index on ties) and its squared distance."""
        distances = np.zeros((len(self.ids), len(centroids)), np.int64)
        centroid_blocks = _split_column_blocks(centroids, self.dictionaries[0].shape[1])
        for dictionary, codes, block in zip(
            self.dictionaries, self.codes, centroid_blocks, strict=True
        ):
            entries = dictionary.astype(np.int64)
            distance_table = entries @ (-2 * block.T)
            distance_table += np.einsum("ij,ij->i", entries, entries)[:, None]
            distance_table += (block**2).sum(axis=1)
            distances += distance_table.take(codes, axis=0)
        return distances.argmin(axis=1), distances.min(axis=1)

    def totals(self, clusters: np.ndarray, k: int) -> np.ndarray:
        """Return each cluster's vector sum (computed from code counts), then its row count."""
        sums = [
            np.bincount(
                clusters * len(entries) + codes, minlength=k * len(entries)
            ).reshape(k, -1)
            @ entries
            for entries, codes in zip(self.dictionaries, self.codes, strict=True)
        ]
        return np.column_stack([*sums, np.bincount(clusters, minlength=k)])


def init_centroids_by_hash(vectors_df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Select up to ``k`` initial centroids by the smallest SHA-256 of ``<seed>:<vec_id>``.

    Ties between rows with the same id are broken by vector.
    """
    sort_key = sha2(concat_ws(":", lit(seed), "vec_id"), 256)
    sampled_rows = (
        vectors_df.orderBy(sort_key, "vector").limit(k).select("vector").collect()
    )
    return np.array([vector for (vector,) in sampled_rows], np.int64)


def cluster_vectors(
    vectors_df: DataFrame, start: np.ndarray, iterations: int, block_width: int = 4
) -> ClusteringResult:
    """Run up to ``iterations`` k-means updates from the ``start`` centroids, then assign every row.

    ``vectors_df`` must be in the format produced by :func:`~tunemart.llm.vectors.quantize`, with
    the same dimensionality as the centroids; other columns are ignored. Each row is assigned to the
    nearest centroid (lowest index on ties), and duplicate rows count separately. Each centroid is
    updated to the floored mean of its rows, or left unchanged if its cluster is empty. Empty input
    produces no members.
    """
    centroids = np.asarray(start, np.int64)
    n_dims = centroids.shape[-1]
    shards_df = _encode(vectors_df, n_dims, block_width)
    for _ in range(iterations if len(centroids) else 0):
        previous, centroids = centroids, _update_centroids(
            shards_df, centroids, block_width
        )
        if np.array_equal(previous, centroids):
            break

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _decode_shards(batches, n_dims, block_width):
            clusters, distances = shard.nearest(centroids)
            columns = [shard.ids, clusters.astype(np.int32), distances]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    members_df = store(
        shards_df.mapInArrow(
            assign_partition, "vec_id bigint, cluster int, distance bigint"
        )
    )
    centroids_df = create_small_dataframe(
        vectors_df.sparkSession,
        enumerate(centroids.tolist()),
        {"cluster": "int", "centroid": "array<bigint>"},
    )
    stats_df = members_df.groupBy("cluster").agg(
        count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return ClusteringResult(
        members_df, store(lookup(centroids_df, stats_df, "cluster").fillna(0))
    )


def _encode(vectors_df: DataFrame, n_dims: int, block_width: int) -> DataFrame:
    """Dictionary-encode the vectors and materialize them as one row per shard."""
    rows_per_shard = min(_SHARD_VALUES // (n_dims + 1) + 1, _MAX_SHARD_ROWS)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, rows_per_shard):
            if (
                not n_dims
                or (batch["vector"].value_lengths().to_numpy() != n_dims).any()
            ):
                raise ValueError(
                    "All vectors and centroids need the same number of components."
                )
            matrix = as_matrix(batch["vector"], n_dims)
            ids, *block_fields = EncodedShard.encode(
                batch["vec_id"].to_numpy(), matrix, block_width
            )
            list_columns = [
                [[block.tobytes() for block in field]] for field in block_fields
            ]
            yield pa.record_batch(
                [[ids.tobytes()], *list_columns], EncodedShard._fields
            )

    encoded_df = vectors_df.select("vec_id", "vector").mapInArrow(
        encode_partition, _SHARD_SCHEMA
    )
    return materialize(encoded_df, large_rows=True)


def _decode_shards(
    batches: Iterator[pa.RecordBatch], n_dims: int, block_width: int
) -> Iterator[EncodedShard]:
    widths = [
        min(block_width, n_dims - offset) for offset in range(0, n_dims, block_width)
    ]
    for batch in batches:
        for ids, dictionaries, codes in zip(*batch.columns):
            entries = (np.frombuffer(data, np.int32) for data in dictionaries.as_py())
            yield EncodedShard(
                np.frombuffer(ids.as_py(), np.int64),
                [
                    flat.reshape(-1, width)
                    for flat, width in zip(entries, widths, strict=True)
                ],
                [np.frombuffer(data, np.uint16) for data in codes.as_py()],
            )


def _update_centroids(
    shards_df: DataFrame, centroids: np.ndarray, block_width: int
) -> np.ndarray:
    k, n_dims = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, n_dims + 1), np.int64)
        for shard in _decode_shards(batches, n_dims, block_width):
            totals += shard.totals(shard.nearest(centroids)[0], k)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    totals_df = (
        shards_df.mapInArrow(sum_partition, "cell bigint, total bigint")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.zeros((k, n_dims + 1), np.int64)
    totals.put(*(column.to_numpy() for column in totals_df.toArrow().columns))
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)


def _split_column_blocks(matrix: np.ndarray, block_width: int) -> list[np.ndarray]:
    return np.hsplit(matrix, range(block_width, matrix.shape[1], block_width))

"""Test that k-means on dictionary-encoded vectors matches Lloyd's algorithm on the raw vectors."""

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows, run_sql
from tests.llm.corpora import table
from tunemart.llm import queries
from tunemart.llm.centroids import EncodedShard, cluster_vectors

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDING_TYPES = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def reference_kmeans(vectors, centroids, iterations):
    def find_nearest_centroid(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for vector in vectors:
            clusters[find_nearest_centroid(vector)[0]].append(vector)
        centroids = [
            [sum(column) // len(cluster) for column in zip(*cluster)]
            or previous_centroid
            for cluster, previous_centroid in zip(clusters, centroids)
        ]
    return list(map(find_nearest_centroid, vectors)), centroids


def expected_query_rows(data_dir):
    rows = [
        (vec_id, [math.floor(1024 * x) for x in values])
        for vec_id, values in run_sql(
            "SELECT vec_id, embedding FROM embeddings", data_dir
        )
        if vec_id is not None and len(values or []) == 64
        if all(x is not None and math.isfinite(x) for x in values)
    ]
    rows.sort(key=lambda row: (sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    vectors = [vector for _, vector in rows]
    assignments, centroids = reference_kmeans(vectors, vectors[:8], 10)
    inertias = [
        sum(distance for label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    for (vec_id, _), (cluster, distance) in zip(rows, assignments):
        yield vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[
            cluster
        ]


def test_query_matches_reference(spark, data_dir):
    result_df = queries.centroid_clustering(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_rows(result_df, expected_query_rows(data_dir))


@pytest.mark.parametrize("n_sound", [0, 3, 30])
def test_query_handles_invalid_and_duplicate_embeddings(spark, tmp_path, n_sound):
    rows = list(
        enumerate(
            np.random.default_rng(0).normal(size=(n_sound, 64)).tolist(), start=-2
        )
    )
    rows += rows[:2] + [(100, None), (101, []), (102, [0.5] * 63), (None, [0.5] * 64)]
    rows += [
        (103 + n, [0.5] * 63 + [invalid])
        for n, invalid in enumerate([None, math.nan, math.inf])
    ]
    conflicting_columns = dict.fromkeys(
        ["vector", "cluster", "distance", "inertia"], pa.string()
    )
    pq.write_table(
        table(rows, EMBEDDING_TYPES | conflicting_columns),
        tmp_path / "embeddings.parquet",
    )
    assert_rows(
        queries.centroid_clustering(spark, str(tmp_path)),
        expected_query_rows(str(tmp_path)),
    )


@pytest.mark.parametrize("block_width", [1, 3, 7, 20])
def test_handles_ties_and_empty_clusters_for_any_block_width(make, block_width):
    vectors = (
        np.random.default_rng(1).integers(-3, 2, (200, 7)).tolist() + [[1] * 7] * 100
    )
    initial_centroids = [vectors[0], vectors[0], vectors[1], [10**6] * 7]
    assignments_df, centroids_df = cluster_vectors(
        make(VECTORS_SCHEMA, enumerate(vectors)).repartition(3),
        np.array(initial_centroids),
        3,
        block_width,
    )
    expected_assignments, expected_centroids = reference_kmeans(
        vectors, initial_centroids, 3
    )
    assert_rows(
        assignments_df,
        [
            (vec_id, *assignment)
            for vec_id, assignment in enumerate(expected_assignments)
        ],
    )
    assert_rows(
        centroids_df.select("cluster", "centroid"), enumerate(expected_centroids)
    )
    assert_rows(centroids_df.where("cluster = 3").select("size", "inertia"), [(0, 0)])


def test_dictionary_encoding_deduplicates_subvectors_losslessly():
    vectors = np.random.default_rng(2).choice([-(10**6), 0, 7], (5000, 5))
    shard = EncodedShard.encode(np.arange(5000), vectors, block_width=2)
    assert [entries.shape for entries in shard.dictionaries] == [(9, 2), (9, 2), (3, 1)]
    decoded = [
        entries[codes] for entries, codes in zip(shard.dictionaries, shard.codes)
    ]
    assert np.array_equal(np.hstack(decoded), vectors)


def test_rejects_mismatched_vector_dimensions(make):
    with pytest.raises(PythonException, match="same number of components"):
        cluster_vectors(
            make(VECTORS_SCHEMA, [(1, [1, 2]), (2, [1])]), np.array([[0, 0]]), 1
        )

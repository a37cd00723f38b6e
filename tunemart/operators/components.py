"""Connected components by randomised contraction.

In each iteration, every node merges into the lowest-hash node it is connected to within a single
batch of edges, which covers at least its neighbours. This removes a constant fraction of the nodes
regardless of graph shape, so even a long chain takes a logarithmic number of iterations, each on a
smaller table than the last. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tunemart.operators.joins import lookup
from tunemart.operators.passes import register_pickle_by_value
from tunemart.sources.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return ``node`` and ``component`` for every bigint node that has an edge to another node.

    Each component is labelled with the id of one of its nodes, chosen deterministically.
    """
    edges = _normalize_edges(
        edges.select(col(source).alias("a"), col(target).alias("b"))
    )
    merge_history: list[DataFrame] = []
    while not merge_history or not edges.isEmpty():
        merges = _choose_merges(edges, seed=len(merge_history))
        merge_history.append(merges)
        edges = lookup(edges, merges.toDF("a", "new_a"), "a")
        edges = lookup(edges, merges.toDF("b", "new_b"), "b")
        edges = _normalize_edges(
            edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        resolved = lookup(merges, labels.toDF("component", "final"), "component")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.where(col("a") != col("b")).select(*endpoints).distinct())


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.select(
        "a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    )
    candidates = hashed.mapInArrow(
        partial(map, _propose_component_labels),
        "node bigint, winner bigint, hash bigint",
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("winner", "hash").alias("component"))
    )


def _propose_component_labels(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the lowest-hash node reachable through this batch's edges."""
    a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
    endpoints = np.concatenate([a, b])
    # Hashing a single 64-bit value is collision-free, so the hash uniquely identifies the node.
    hashes, first_indices, ranks = np.unique(
        [hash_a, hash_b], return_index=True, return_inverse=True
    )
    parents = np.arange(len(hashes))
    pairs = ranks.reshape(2, -1)
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        pairs = parents[pairs]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "winner": nodes[parents], "hash": hashes[parents]}
    )

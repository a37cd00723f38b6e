"""Exact top-k maximum inner product search.

Each task scans its vectors in descending norm order and stops for a query once the product of the
norms falls below that query's k-th best score. The remaining pairs get a partial product over their
leading coordinates, after a rotation onto the singular vectors has concentrated most of the energy
there. By Cauchy-Schwarz, the other coordinates add at most the product of the residual norms, so
only pairs that could still reach the top k get a full integer product. See Li et al., "FEXIPRO"
(SIGMOD 2017).

The vectors are never shuffled. Queries are broadcast in blocks of bounded size and run against the
table's highest-norm vectors first. Every task therefore starts on its remaining vectors with global
score thresholds, and the scan filters out vectors whose norm is too small for every query.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    size,
    sqrt,
)

from tunemart.llm.arrays import mark_run_starts
from tunemart.llm.documents import rebatch, store
from tunemart.llm.vectors import as_matrix
from tunemart.operators.joins import union_all
from tunemart.operators.numbering import number_rows
from tunemart.operators.rows import top_rows

# Number of vector components per query block, and per shard of vectors sorted at once.
BLOCK_VALUES = 2**21

# Approximate fraction of vectors, those with the highest norms, that is searched first.
_LEADING_FRACTION = 1 / 64
_TILE_QUERIES, _TILE_VECTORS = 256, 1024
_VERIFY_BATCH_SIZE = 2**14
# Partial products end at one of this many cut points and are extended until only this fraction of
# the pairs remains.
_N_CUTS, _SURVIVING_SHARE = 8, 1 / 64
# Tolerance for floating-point bounds, relative to the product of two norms. It is far larger than
# any rounding error.
_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min + 1
_CANDIDATE_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs use the output schema of :func:`~tunemart.llm.vectors.quantize`; other columns are
    ignored. A query never matches its own id, and ties go to the smaller id. If there are fewer
    than ``k`` candidates, all are returned. Short or empty vectors are zero-padded. Every row of
    ``vectors`` is a candidate, including duplicates, whereas queries are deduplicated. The result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    with_norms = vectors.select("vec_id", "vector", _l2_norm())
    vectors = store(with_norms.sortWithinPartitions(desc("length")))
    distinct_queries = store(
        queries.select(col("vec_id").alias("query_id"), "vector").distinct()
    )
    numbered_queries = number_rows(
        distinct_queries, "query", "query_id", "vector", start=0
    )
    norm_quantile = coalesce(
        percentile_approx("length", 1 - _LEADING_FRACTION), lit(0.0)
    )
    agg_exprs = F.max(size("vector")), count("query_id"), norm_quantile
    max_dim, n_queries, norm_cutoff = (
        union_all([vectors, distinct_queries]).agg(*agg_exprs).first()
    )
    dim = max_dim or 1
    is_high_norm = col("length") > norm_cutoff
    norm_buckets = [vectors.where(is_high_norm), vectors.where(~is_high_norm)]
    rotation = _compute_singular_vectors(vectors, dim)
    n_rows = max(block_values // max(dim, k), 1)
    blocks = (
        numbered_queries.where(col("query").between(offset, offset + n_rows - 1))
        for offset in range(0, max(n_queries, 1), n_rows)
    )
    return union_all(
        [
            _search_query_block(block, norm_buckets, rotation, k, n_rows)
            for block in blocks
        ]
    )


def _l2_norm() -> Column:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return sqrt(squared_norm).alias("length")


def _compute_singular_vectors(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the right singular vectors, by descending singular value, from summed Gram matrices."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = as_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partition_gram, "cell bigint, value double"
    )
    cells, values = partial_grams.groupBy("cell").sum("value").toArrow().columns
    gram = np.bincount(cells.to_numpy(), values.to_numpy(), dim**2).reshape(dim, dim)
    return np.linalg.eigh(gram).eigenvectors[:, ::-1].copy()


def _search_query_block(
    queries: DataFrame,
    norm_buckets: list[DataFrame],
    rotation: np.ndarray,
    k: int,
    shard_rows: int,
) -> DataFrame:
    """Materialise the top ``k`` for one query block, searching buckets in descending norm order."""
    block = (
        queries.select("query", "query_id", "vector", _l2_norm())
        .toArrow()
        .sort_by("query")
    )
    min_scores = np.full(len(block), _NO_SCORE)
    results = []
    for bucket in norm_buckets:
        for top_k in results:
            kth_best = (
                top_k.where(col("position") == k).select("query", "score").toArrow()
            )
            min_scores[np.searchsorted(block["query"], kth_best["query"])] = kth_best[
                "score"
            ]
        min_norm = _min_candidate_norm(min_scores, block["length"].to_numpy())
        eligible_vectors = bucket.where(col("length") >= min_norm).select(
            "vec_id", "vector"
        )
        shared = queries.sparkSession.sparkContext.broadcast((block, min_scores))
        try:
            search_fn = partial(_search_partition, shared, rotation, k, shard_rows)
            candidates = union_all(
                [eligible_vectors.mapInArrow(search_fn, _CANDIDATE_SCHEMA), *results]
            ).drop("position")
            results = [
                store(top_rows(candidates, [desc("score"), "vec_id"], k, per=["query"]))
            ]
        finally:
            shared.destroy()
    return results[0].select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _min_candidate_norm(min_scores: np.ndarray, query_norms: np.ndarray) -> float:
    """Return the norm below which a vector cannot reach any query's minimum score."""
    required_norms = np.divide(
        min_scores, query_norms, out=np.zeros(len(min_scores)), where=min_scores > 0
    )
    return float(required_norms.min(initial=np.inf)) * (1 - _TOLERANCE)


def _search_partition(
    shared: Broadcast,
    rotation: np.ndarray,
    k: int,
    shard_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block, min_scores = shared.value
    query_numbers, ids, query_vectors, _ = (
        column.combine_chunks() for column in block.columns
    )
    search = TopKSearch(
        ids.to_numpy(), as_matrix(query_vectors, len(rotation)), rotation, k, min_scores
    )
    for shard in rebatch(batches, shard_rows):
        search.visit(
            shard["vec_id"].to_numpy(), as_matrix(shard["vector"], len(rotation))
        )
    rows, _ = hits = np.nonzero(search.scores > _NO_SCORE)
    columns = [
        query_numbers.take(rows),
        ids.take(rows),
        search.found[hits],
        search.scores[hits],
    ]
    yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])


class _RotatedVectors(NamedTuple):
    """Vectors in the singular vector basis, with their residual norms after each cut point."""

    coordinates: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, rotation: np.ndarray, cuts: np.ndarray) -> Self:
        coordinates = matrix @ rotation
        residual_mask = np.arange(len(rotation))[:, None] >= cuts
        return cls(coordinates, np.sqrt(coordinates**2 @ residual_mask))


class TopKSearch:
    """Track the running top ``k`` ``scores`` per query, with the matching vector ids in ``found``.

    Scores below a query's minimum, which ``k`` vectors elsewhere are known to reach, are discarded.
    ``n_bounded`` and ``n_verified`` count the pairs evaluated with a partial and a full product.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        rotation: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = _NO_SCORE,
    ) -> None:
        self._ids = ids
        self._queries = queries
        self._rotation = rotation
        self._k = k
        self._floors = np.broadcast_to(min_scores, len(ids))
        self._cuts = np.unique(-(-np.arange(1, _N_CUTS + 1) * len(rotation) // _N_CUTS))
        self._cut = 0
        self._lengths = np.linalg.norm(queries, axis=1)
        self._rotated = _RotatedVectors.of(queries, rotation, self._cuts)
        self.scores = np.full((len(ids), k), _NO_SCORE)
        self.found = np.zeros_like(self.scores)
        self.n_bounded = self.n_verified = 0

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one shard. The first tiles are small because they set the pruning thresholds."""
        order = _sort_and_prune_by_norm(ids, vectors, self._k)
        start = 0
        while start < len(order):
            tile = order[start : start + min(start + self._k + 1, _TILE_VECTORS)]
            upper_bounds = self._lengths * np.linalg.norm(vectors[tile[0]])
            thresholds = (
                np.maximum(self.scores[:, -1], self._floors) - _TOLERANCE * upper_bounds
            )
            active = np.flatnonzero(upper_bounds >= thresholds)
            if not len(active):
                return
            rotated = _RotatedVectors.of(vectors[tile], self._rotation, self._cuts)
            for query_offset in range(0, len(active), _TILE_QUERIES):
                query_indices = active[query_offset : query_offset + _TILE_QUERIES]
                rows, columns = self._promising(
                    query_indices, thresholds[query_indices], rotated
                )
                for pair_offset in range(0, len(rows), _VERIFY_BATCH_SIZE):
                    pairs = slice(pair_offset, pair_offset + _VERIFY_BATCH_SIZE)
                    vector_indices = tile[columns[pairs]]
                    self._verify(
                        query_indices[rows[pairs]],
                        ids[vector_indices],
                        vectors[vector_indices],
                    )
            start += len(tile)

    def _promising(
        self, query_indices: np.ndarray, thresholds: np.ndarray, tile: _RotatedVectors
    ) -> tuple[np.ndarray, ...]:
        """Return pairs whose upper bound meets the threshold, starting at the last sufficient cut."""
        n_pairs = len(query_indices) * len(tile.coordinates)
        max_candidates = _SURVIVING_SHARE * n_pairs + self._k * len(query_indices)
        operands = (
            _RotatedVectors(*(array[query_indices] for array in self._rotated)),
            tile,
        )
        self.n_bounded += n_pairs
        for cut in range(self._cut, len(self._cuts)):
            # Append the residual norms as an extra coordinate so one product gives the full bound.
            left, right = (
                np.column_stack(
                    [
                        operand.coordinates[:, : self._cuts[cut]],
                        operand.residuals[:, cut],
                    ]
                )
                for operand in operands
            )
            is_candidate = left @ right.T >= thresholds[:, None]
            if (n_candidates := np.count_nonzero(is_candidate)) <= max_candidates:
                break
        self._cut = max(cut - 1, 0) if n_candidates < max_candidates / _N_CUTS else cut
        return np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])

    def _verify(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Compute exact inner products and merge qualifying pairs into the top ``k``."""
        self.n_verified += len(query_indices)
        scores = np.einsum("ij,ij->i", self._queries[query_indices], vectors)
        thresholds = np.maximum(
            self.scores[query_indices, -1], self._floors[query_indices]
        )
        qualifies = (scores >= thresholds) & (ids != self._ids[query_indices])
        updated = np.unique(query_indices[qualifies])
        query_keys = np.concatenate(
            [np.repeat(updated, self._k), query_indices[qualifies]]
        )
        scores = np.concatenate([self.scores[updated].ravel(), scores[qualifies]])
        ids = np.concatenate([self.found[updated].ravel(), ids[qualifies]])
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], updated)[:, None] + np.arange(self._k)
        ]
        self.scores[updated], self.found[updated] = scores[top_k], ids[top_k]


def _sort_and_prune_by_norm(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return row indices by descending norm, dropping duplicates that cannot be in the top ``k``.

    Duplicate vectors tie, so only their ``k + 1`` smallest ids matter: one may be the query's own.
    """
    fingerprints = vectors @ np.random.default_rng(0).integers(
        2**62, size=vectors.shape[1]
    )
    order = np.lexsort((ids, fingerprints, -np.einsum("ij,ij->i", vectors, vectors)))
    is_new_vector = mark_run_starts(fingerprints[order])
    hash_matches = np.flatnonzero(~is_new_vector)
    is_new_vector[hash_matches] = (
        vectors[order[hash_matches]] != vectors[order[hash_matches - 1]]
    ).any(axis=1)
    n_ids = np.cumsum(is_new_vector | mark_run_starts(ids[order]))
    return order[n_ids - np.maximum.accumulate(n_ids * is_new_vector) <= k]

"""t-SNE: a 2D embedding that preserves local neighbourhoods (van der Maaten and Hinton, 2008).

A fit takes over a hundred gradient steps, too many to run a Spark job for each. Instead, the
embedding is partitioned into tiles of bounded size, and in one *sweep* each tile runs several steps
independently with all other points held fixed. Attractive forces come from each point's neighbours,
whose positions are joined to the tile. Repulsive forces are exact within the tile and approximated
on a mesh for all other points. Each sweep rotates the tiling so that boundary artefacts do not
persist. Every point is updated in every step, and only the mesh is collected to the driver.

A point has about a hundred edges, so edges are never stored one per row. Each task optimises a
*block* of adjacent tiles and requests each neighbour's position once. Requests and responses are
shuffled as packed binary payloads (``parcel`` columns).

Tiles constrain one another, so the embedding can only expand or contract slowly. It is therefore
initialised at about its final scale, and there is no early exaggeration phase.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, lit, sqrt

from tunemart.operators.joins import lookup, union_all
from tunemart.operators.mesh import Census, Mesh
from tunemart.operators.neighbours import as_rows, nearest_neighbours
from tunemart.operators.parcels import PARCELS, deal, pack, unpack
from tunemart.operators.passes import register_pickle_by_value
from tunemart.operators.scaling import principal_components
from tunemart.session import held_setting
from tunemart.sources.scratch import as_result, materialize, scratch_scope

register_pickle_by_value(__name__)

_NEIGHBOURS_PER_PERPLEXITY = 2
_MOMENTUM = 0.8
_LEAST_GAIN = 0.01
_LONGEST_STEP = 5.0
_MAX_EXTENT_AT_UNIT_RATE = 28
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))
_TILES_PER_DISTRICT = 32
_LINKED_POINTS_PER_TASK = 2**14
# Sized so that the kernel matrix between a batch and the rest of its tile fits in the CPU cache.
_POINTS_PER_BATCH = 128
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PLACE = ("x", "y")
_SPEED = ("speed_x", "speed_y")
_GAIN = ("gain_x", "gain_y")

_DIRECTED_EDGE_DTYPE = np.dtype([("id", "i8"), ("other", "i8"), ("affinity", "f4")])
_EDGE_DTYPE = np.dtype([("other", "i8"), ("affinity", "f4")])
_POSITION_DTYPE = np.dtype([("id", "i8"), ("place", "f4", 2)])


@dataclass(frozen=True)
class GradientDescentConfig:
    """Optimisation settings for the embedding.

    More ``sweeps`` improve the fit, but too many ``steps`` per sweep cause tiles to overshoot.
    A tile has about ``tile_points`` points. Tiles stay compact as long as each mesh cell holds
    fewer than that, so increase ``mesh_side`` for more than a few million distinct points.
    """

    sweeps: int = 8
    steps: int = 15
    tile_points: int = 1024
    mesh_side: int = 256


class _Layout(NamedTuple):
    """The state of the points between sweeps, and their maximum absolute coordinate."""

    points: DataFrame
    extent: float


@scratch_scope()
def embed_points(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    perplexity: float,
    seed: int,
    descent: GradientDescentConfig = GradientDescentConfig(),
) -> DataFrame:
    """Return ``key`` and the t-SNE coordinates ``x`` and ``y`` for each row, initialised with PCA.

    ``key`` must be a unique integer, and the two or more ``columns`` standardised and finite.
    Rows with identical features are fitted as one weighted point, which matches how exact t-SNE
    would move them. If all rows are identical they map to the origin. Empty input gives no rows.
    """
    rows = materialize(rows.select(key, array(*columns).alias("coordinates")))
    points = materialize(
        rows.groupBy("coordinates").agg(
            F.min(key).cast("bigint").alias("id"), count("*").alias("count")
        )
    )
    n_points = points.count()
    if n_points < 2:
        return as_result(rows.select(key, *(lit(0.0).alias(axis) for axis in _PLACE)))
    n_tiles = -(-n_points // descent.tile_points)
    # Allow about one unit of area per point, up to the largest scale the mesh can resolve.
    initial_std = min(math.sqrt(n_points) / 4, descent.mesh_side / 4.5)
    initial_points = _initialize_with_pca(points, len(columns), initial_std)
    # In a larger embedding, points must move further and attractive forces are weaker.
    learning_rate = max(1.0, (initial_std / _MAX_EXTENT_AT_UNIT_RATE) ** 2)

    @scratch_scope()
    def compute_layout(n_sweeps: int) -> _Layout:
        """Run ``n_sweeps`` sweeps, deleting each layout once the next is materialized."""
        if n_sweeps:
            return _run_sweep(
                compute_layout(n_sweeps - 1),
                n_sweeps - 1,
                n_tiles,
                learning_rate,
                descent,
            )
        edges = compute_affinities(points, perplexity, seed).mapInArrow(
            _pack_edges, "id bigint, links binary"
        )
        return _materialize_layout(lookup(initial_points, edges, "id"))

    fitted = compute_layout(descent.sweeps).points.select("id", *_PLACE)
    positions = lookup(points, fitted, "id").select("coordinates", *_PLACE)
    return as_result(lookup(rows, positions, "coordinates").select(key, *_PLACE))


def compute_affinities(points: DataFrame, perplexity: float, seed: int) -> DataFrame:
    """Return an adjacency list for each ``id``: its neighbours (``others``) and ``affinities``.

    Affinities are symmetric. Across all points they sum to the number of input rows, minus the
    affinity between duplicate rows.
    """
    neighbours = nearest_neighbours(
        points, math.ceil(_NEIGHBOURS_PER_PERPLEXITY * perplexity), seed
    )
    n_points = points.count()
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, -(-n_points // _LINKED_POINTS_PER_TASK))
    directed_edges = neighbours.mapInArrow(
        partial(_calibrate_bandwidths, perplexity, n_blocks), PARCELS
    )
    schema = "id bigint, others array<bigint>, affinities array<float>"
    return _group_by_block(directed_edges, n_blocks).applyInArrow(
        _symmetrize_affinities, schema
    )


def _group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group by ``block``, with one partition per block."""
    keyed_df = rows.withColumn("block", col("block").cast("int"))
    return keyed_df.repartitionById(n_blocks, "block").groupBy("block")


def _calibrate_bandwidths(
    perplexity: float, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Binary-search each point's Gaussian bandwidth to match ``perplexity``, counting duplicates."""
    for batch in batches:
        point_counts = batch["count"].to_numpy()
        distances = as_rows(batch["distances"]).astype(float)
        min_distances = np.where(point_counts > 1, 0, distances[:, 0])
        shifted_distances = np.column_stack(
            [np.zeros(len(batch)), distances - min_distances[:, None]]
        )
        neighbour_counts = np.column_stack([point_counts - 1, as_rows(batch["counts"])])
        log_precision = np.zeros((len(batch), 1))
        for step_size in 16 / 2.0 ** np.arange(24):
            exponents = np.exp(log_precision) * shifted_distances
            weights = neighbour_counts * np.exp(-exponents)
            total = weights.sum(axis=1, keepdims=True)
            entropy = (
                np.log(total) + (weights * exponents).sum(axis=1, keepdims=True) / total
            )
            log_precision += np.where(
                entropy > math.log(perplexity), step_size, -step_size
            )
        half_affinities = (weights / total)[:, 1:] * point_counts[:, None] / 2
        sources = batch["id"].to_numpy().repeat(distances.shape[1])
        targets = batch["others"].flatten().to_numpy()
        endpoints = np.append(sources, targets), np.append(targets, sources)
        edges = np.rec.fromarrays(
            [*endpoints, np.append(half_affinities, half_affinities)],
            _DIRECTED_EDGE_DTYPE,
        )
        yield deal(edges, endpoints[0], n_blocks)


def _symmetrize_affinities(parcels: pa.Table) -> pa.Table:
    """Sum the affinities in both directions for each pair, and return adjacency lists by point."""
    edges = unpack(parcels["parcel"], _DIRECTED_EDGE_DTYPE)
    ids, source_indices = np.unique(edges["id"], return_inverse=True)
    neighbour_ids, target_indices = np.unique(edges["other"], return_inverse=True)
    pairs, pair_indices = np.unique(
        source_indices * len(neighbour_ids) + target_indices, return_inverse=True
    )
    affinities = np.bincount(pair_indices, edges["affinity"]).astype(np.float32)
    offsets = np.searchsorted(
        pairs, np.arange(len(ids) + 1) * len(neighbour_ids)
    ).astype(np.int32)
    flat_columns = {
        "others": neighbour_ids[pairs % len(neighbour_ids)],
        "affinities": affinities,
    }
    columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.table({"id": ids, **columns})


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, *list_columns = batch.columns
        edges = np.rec.fromarrays(
            [column.flatten().to_numpy() for column in list_columns], _EDGE_DTYPE
        )
        degrees = list_columns[0].value_lengths().to_numpy()
        yield pa.record_batch({"id": ids, "links": pack(edges, degrees)})


def _initialize_with_pca(points: DataFrame, width: int, target_std: float) -> DataFrame:
    """Initialise points by PCA with zero velocity, scaling the first component to ``target_std``."""
    features = {f"axis{index}": col("coordinates")[index] for index in range(width)}
    weighted = points.withColumns(
        {name: feature * sqrt("count") for name, feature in features.items()}
    )
    components = principal_components(weighted, list(features), len(_PLACE))
    (variance,) = weighted.agg(F.sum(components[0] ** 2) / F.sum("count")).first()
    scale = target_std / math.sqrt(variance or 1)
    return points.withColumns(features).select(
        *("id", "count"),
        *(
            (value * scale).alias(name)
            for name, value in zip(_PLACE, components, strict=True)
        ),
        *(lit(0.0).alias(name) for name in _SPEED),
        *(lit(1.0).alias(name) for name in _GAIN),
    )


def _materialize_layout(points: DataFrame) -> _Layout:
    observation = Observation()
    extent = F.max(greatest(*map(F.abs, _PLACE))).alias("extent")
    # Enable shuffle cleanup so that shuffle files do not accumulate on disk across sweeps.
    with held_setting(points.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return _Layout(
            as_result(points.observe(observation, extent)), observation.get["extent"]
        )


def _run_sweep(
    layout: _Layout,
    number: int,
    n_tiles: int,
    learning_rate: float,
    descent: GradientDescentConfig,
) -> _Layout:
    # Pad the mesh so that the embedding can expand during the sweep.
    mesh = Mesh(descent.mesh_side, 1.25 * layout.extent + 2 * _LONGEST_STEP)
    histogram = Census.take(layout.points, mesh)
    tiled = histogram.with_tiles(layout.points, n_tiles, number * _GOLDEN_ANGLE)
    n_cores = layout.points.sparkSession.sparkContext.defaultParallelism
    n_blocks = min(n_tiles, n_cores * -(-n_tiles // (n_cores * _TILES_PER_DISTRICT)))
    block_id = expr(f"tile * {n_blocks} div {n_tiles}")
    blocks = _group_by_block(tiled.withColumn("block", block_id), n_blocks)
    neighbour_positions = _group_by_block(
        _fetch_neighbour_positions(layout.points, blocks, n_blocks), n_blocks
    )
    broadcast_masses = layout.points.sparkSession.sparkContext.broadcast(
        histogram.masses
    )

    def optimize_block(rows: pa.Table, parcels: pa.Table) -> pa.Table:
        neighbours = unpack(parcels["parcel"], _POSITION_DTYPE)
        return _optimize_partition(
            mesh, broadcast_masses.value, descent.steps, learning_rate, rows, neighbours
        )

    try:
        return _materialize_layout(
            blocks.cogroup(neighbour_positions).applyInArrow(
                optimize_block, layout.points.schema
            )
        )
    finally:
        broadcast_masses.destroy()


def _fetch_neighbour_positions(
    points: DataFrame, blocks: GroupedData, n_blocks: int
) -> DataFrame:
    """Fetch each block's neighbour positions by hash-partitioning requests and positions on id."""

    def build_requests(rows: pa.Table) -> pa.Table:
        neighbour_ids = np.sort(unpack(rows["links"], _EDGE_DTYPE)["other"])
        neighbour_ids = neighbour_ids[
            np.append(True, neighbour_ids[1:] != neighbour_ids[:-1])
        ]
        requests = pa.table(deal(neighbour_ids, neighbour_ids, n_blocks))
        return requests.append_column(
            "asker", pa.repeat(rows["block"][0], len(requests))
        )

    def partition_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            deal(positions, positions["id"], n_blocks)
            for positions in map(_to_position_array, batches)
        )

    def resolve_requests(parcels: pa.Table) -> pa.Table:
        positions = unpack(
            parcels["parcel"].filter(parcels["asker"].is_null()), _POSITION_DTYPE
        )
        positions = positions.take(np.argsort(positions["id"]))
        requests = parcels.drop_null()
        requested_ids = unpack(requests["parcel"], _POSITION_DTYPE["id"])
        matches = positions.take(np.searchsorted(positions["id"], requested_ids))
        sizes = (
            pc.binary_length(requests["parcel"]).to_numpy() // requested_ids.itemsize
        )
        return pa.table(
            {
                "block": requests["asker"].cast(pa.int64()),
                "parcel": pack(matches, sizes),
            }
        )

    requests_df = blocks.applyInArrow(build_requests, f"{PARCELS}, asker int")
    positions_df = points.select("id", *_PLACE).mapInArrow(partition_positions, PARCELS)
    return _group_by_block(
        union_all([requests_df, positions_df]), n_blocks
    ).applyInArrow(resolve_requests, PARCELS)


def _to_position_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays(
        [rows["id"].to_numpy(), _to_matrix(rows, _PLACE)], _POSITION_DTYPE
    )


def _optimize_partition(
    mesh: Mesh,
    masses: np.ndarray,
    steps: int,
    learning_rate: float,
    rows: pa.Table,
    neighbours: np.ndarray,
) -> pa.Table:
    """Optimise each tile in turn, holding other points at their start-of-sweep positions."""
    rows = rows.sort_by([("tile", "ascending"), ("id", "ascending")])
    local_points = _to_position_array(rows)
    edges = unpack(rows["links"], _EDGE_DTYPE)
    ids, positions = (
        np.concatenate([local_points[name], neighbours[name]])
        for name in _POSITION_DTYPE.names
    )
    # index_in returns the first match, so a target within this block resolves to its row index.
    targets = pc.index_in(edges["other"].copy(), pa.array(ids)).to_numpy()
    degrees = pc.binary_length(rows["links"]).to_numpy() // _EDGE_DTYPE.itemsize
    offsets = np.append(0, np.cumsum(degrees))
    counts = rows["count"].to_numpy()
    states = _to_matrix(rows, (*_PLACE, *_SPEED, *_GAIN))
    spectra = mesh.spectra()
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(rows["tile"])) + 1), len(rows)]
    ):
        point_slice = slice(start, end)
        edge_slice = slice(offsets[start], offsets[end])
        edge_weights = edges["affinity"][edge_slice] / counts[point_slice].repeat(
            degrees[point_slice]
        )
        target_positions = positions.take(targets[edge_slice], axis=0)
        attraction = _AttractionEdges(
            degrees[point_slice],
            targets[edge_slice] - start,
            target_positions,
            edge_weights,
        )
        repulsion = _TileRepulsion(
            states[point_slice, :2], counts[point_slice], mesh, masses, spectra
        )
        states[point_slice] = _run_gradient_descent(
            attraction, repulsion, steps, learning_rate, states[point_slice]
        )
    updated_columns = dict(zip((*_PLACE, *_SPEED, *_GAIN), states.T))
    column_names = rows.drop_columns(["tile", "block"]).column_names
    return pa.table(
        {name: updated_columns.get(name, rows[name]) for name in column_names}
    )


class _AttractionEdges:
    """A tile's edges. ``targets`` are relative to its first point and may fall outside the tile."""

    def __init__(
        self,
        degrees: np.ndarray,
        targets: np.ndarray,
        target_positions: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self._degrees = degrees
        self._firsts = np.cumsum(degrees) - degrees
        self._inner = np.flatnonzero((targets >= 0) & (targets < len(degrees)))
        self._inner_targets = targets[self._inner].astype(np.intp)
        self._ends = target_positions.T.copy()
        self._strengths = weights.astype(np.float32)

    def pull(self, positions: np.ndarray) -> np.ndarray:
        """Return the attractive force on each point from its neighbours."""
        coords = positions.T.astype(np.float32, order="C")
        for target_coords, axis_coords in zip(self._ends, coords, strict=True):
            target_coords[self._inner] = axis_coords[self._inner_targets]
        deltas = coords.repeat(self._degrees, axis=1)
        np.subtract(self._ends, deltas, out=deltas)
        denominators = np.einsum("al,al->l", deltas, deltas)
        denominators += 1
        deltas *= np.divide(self._strengths, denominators, out=denominators)
        return np.add.reduceat(deltas, self._firsts, axis=1).T


class _TileRepulsion:
    """Repulsive forces on a tile: exact within it, and mesh-approximated from all other points."""

    def __init__(
        self,
        start: np.ndarray,
        counts: np.ndarray,
        mesh: Mesh,
        masses: np.ndarray,
        spectra: np.ndarray,
    ) -> None:
        self._mesh = mesh
        self._weights = counts.astype(np.float32)
        n_rows = masses.sum()
        self._is_not_later = np.tri(_POINTS_PER_BATCH, dtype=bool)
        external_masses = masses - mesh.spread(start, counts)
        self._field = mesh.repulsion(external_masses, spectra)
        # Repulsion is normalised by Z, the kernel summed over all pairs. Z is computed once here,
        # then assumed to change in proportion to this tile's contribution.
        tile_z = self._repulsion(start)[1]
        external_z = external_masses @ self._field[:, 2] - external_masses.sum()
        cross_z = self._weights @ mesh.read(self._field, start)[:, 2]
        self._strength = n_rows * tile_z / (tile_z + cross_z + max(external_z, 0))

    def push(self, positions: np.ndarray) -> np.ndarray:
        """Return the normalised repulsive force on each point from all other points."""
        forces, kernel_sum = self._repulsion(positions)
        return forces * (self._strength / kernel_sum)

    def _repulsion(self, positions: np.ndarray) -> tuple[np.ndarray, float]:
        centred = (positions - positions.mean(axis=0)).astype(np.float32)
        ones = np.ones_like(self._weights)
        squared_norms = (centred**2).sum(axis=1)
        left = np.column_stack([centred, ones, squared_norms + 1])
        right = np.vstack([-2 * centred.T, squared_norms, ones]).copy(order="C")
        external_field = self._mesh.read(self._field, positions)
        kernel_sum = self._weights @ (self._weights - 1 + external_field[:, 2])
        weighted = left[:, :3] * self._weights[:, None]
        sums = np.zeros_like(weighted)
        # The kernel is symmetric, so compute only the upper triangle and apply it to both points.
        for start in range(0, len(positions), _POINTS_PER_BATCH):
            batch_slice = slice(start, start + _POINTS_PER_BATCH)
            kernel = left[batch_slice] @ right[:, start:]
            n = len(np.reciprocal(kernel, out=kernel))
            np.copyto(kernel[:, :n], 0, where=self._is_not_later[:n, :n])
            kernel_sum += (
                2 * (kernel @ self._weights[start:]) @ self._weights[batch_slice]
            )
            np.square(kernel, out=kernel)
            sums[batch_slice] += kernel @ weighted[start:]
            sums[start:] += kernel.T @ weighted[batch_slice]
        return centred * sums[:, 2:] - sums[:, :2] + external_field[:, :2], kernel_sum


def _run_gradient_descent(
    attraction: _AttractionEdges,
    repulsion: _TileRepulsion,
    steps: int,
    learning_rate: float,
    states: np.ndarray,
) -> np.ndarray:
    """Run gradient descent with momentum; each gain grows while force and velocity share a sign."""
    positions, velocities, gains = np.hsplit(states, 3)
    for _ in range(steps):
        force = learning_rate * (attraction.pull(positions) + repulsion.push(positions))
        gains = np.where(
            force * velocities > 0, gains + 0.2, np.maximum(0.8 * gains, _LEAST_GAIN)
        )
        velocities = (_MOMENTUM * velocities + gains * force).clip(
            -_LONGEST_STEP, _LONGEST_STEP
        )
        positions = positions + velocities
    return np.hstack([positions, velocities, gains])


def _to_matrix(
    rows: pa.Table | pa.RecordBatch, column_names: Sequence[str]
) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in column_names])

"""Exact Jaccard similarity self-join of token sets using adaptive prefix filtering.

With tokens in a global order, rarest first, two sets with a required overlap of t share at least
one token among the first size - t + 1 of each, and at least m among the first size - t + m. Each
set extends its prefix to minimize its estimated cost, and its candidates then need that many more
prefix matches before the full sets are compared. See Wang, Li and Feng, "Can we beat the prefix
filtering? An adaptive framework for similarity join and search" (SIGMOD 2012).

When only connected components are needed, pairs within a component are never enumerated. Each set
is first compared with one leader per prefix token, which connects most of each component. Only
cross-component candidates remain after that, and all of them are verified.

Tokens that occur in exactly the same sets, such as those of a shared passage, are adjacent in the
order and are matched as one run. To handle skew, the join key of a hot token is extended with
subsequent runs for as long as that halves its pair count, and any remaining hot keys are tiled
across tasks. A candidate pair is emitted only if the Hamming distance between its sets' parity
bitmaps is small enough (Sandes et al., 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tunemart.functions.columns import row_sum
from tunemart.llm.documents import store
from tunemart.operators.components import connected_components
from tunemart.operators.joins import anti_join, semi_join, lookup, union_all

# Pairs within components up to this size are filtered out after candidate generation, not during.
_SMALL_COMPONENT_SIZE = 8
_NO_CLUSTER = -1

# Components per token above which the token is split into longer signatures, or else tiled.
_CROWDED, _TILE = 64, 256
_BITMAP_WORDS = 8

_CELL_COLUMNS = ["tile", "size", "position", "crowd"]
_EDGE_COLUMNS = ["node", "other_node"]


def find_similar_components(
    sets: DataFrame, percent: int, max_matches: int
) -> DataFrame:
    """Return ``node`` and ``component`` for sets at least ``percent`` percent similar to another.

    ``sets`` has a unique ``node``, its distinct ``tokens`` and the token count, ``size``.
    """
    prefixes = store(compute_adaptive_prefixes(sets, percent, max_matches))
    postings = _build_postings(prefixes, percent)

    def find_edges(pairs: DataFrame) -> DataFrame:
        return store(_verified(pairs, prefixes, sets, percent).select(*_EDGE_COLUMNS))

    components = connected_components(
        find_edges(_pair_with_leaders(postings, percent)), *_EDGE_COLUMNS
    )
    cross_component_edges = find_edges(
        _cross_component_candidates(
            _with_components(postings, components), prefixes, percent
        )
    )
    if cross_component_edges.isEmpty():
        return components
    return connected_components(cross_component_edges.union(components), *_EDGE_COLUMNS)


def find_similar_pairs(sets: DataFrame, percent: int, max_matches: int) -> DataFrame:
    """Return ``node``, a larger ``other_node`` and their ``similarity`` for every similar pair."""
    prefixes = store(compute_adaptive_prefixes(sets, percent, max_matches))
    return _verified(
        generate_candidate_pairs(prefixes, percent), prefixes, sets, percent
    )


def generate_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return every candidate pair of ``node`` and ``other_node``, possibly with duplicates."""
    singleton_columns = {"component": col("node"), "crowd": lit(_NO_CLUSTER)}
    return _cross_component_candidates(
        _build_postings(prefixes, percent).withColumns(singleton_columns),
        prefixes,
        percent,
    )


def compute_adaptive_prefixes(
    sets: DataFrame, percent: int, max_matches: int
) -> DataFrame:
    """Return ``node``, ``size``, ``unshared``, ``prefix`` and ``matches`` for each candidate set.

    The ``unshared`` tokens, which occur in no other set, sort first and are excluded from
    ``prefix``. The prefix is long enough that any similar set contains ``matches`` of its tokens.
    ``runs`` holds the first ``token`` and ``start`` offset of each run in the full set, followed by
    an end-of-set sentinel. Each shared token flips one bit of ``bitmap``.
    """
    occurrences = sets.select("node", "size", explode("tokens").alias("token"))
    token_stats = occurrences.groupBy("token").agg(
        (count("*") - 1).alias("others"), bit_xor(xxhash64("node")).alias("holders")
    )
    shared_tokens = lookup(
        occurrences, token_stats.where("others > 0"), "token", "drop"
    )
    bitmap_exprs = (
        f"bit_xor(if(bit div 64 = {n}, shiftleft(1L, bit), 0))"
        for n in range(_BITMAP_WORDS)
    )
    token_bits = shared_tokens.withColumn(
        "bit", pmod(F.hash("token"), lit(64 * _BITMAP_WORDS))
    )
    sorted_sets = token_bits.groupBy("node", "size").agg(
        sort_array(collect_list(struct("others", "holders", "token"))).alias("ordered"),
        array(list(map(expr, bitmap_exprs))).alias("bitmap"),
    )
    n_unshared = col("size") - F.size("ordered")
    min_prefix_length = _max_missing_tokens(col("size"), percent) + 1 - n_unshared

    def mark_run_start(entry: Column, index: Column) -> Column:
        starts_run = ~entry["holders"].eqNullSafe(get("ordered", index - 1)["holders"])
        return when(
            starts_run, struct(entry["token"], index + n_unshared).cast(run_schema)
        )

    run_schema = "struct<token bigint, start int>"
    end_sentinel = struct(lit(0), "size").cast(run_schema)
    max_prefixes = sorted_sets.where(min_prefix_length > 0).select(
        "node",
        "size",
        "bitmap",
        array_append(
            array_compact(transform("ordered", mark_run_start)), end_sentinel
        ).alias("runs"),
        n_unshared.alias("unshared"),
        min_prefix_length.alias("shortest"),
        F.slice("ordered", 1, min_prefix_length + max_matches - 1).alias("head"),
    )

    def count_postings(length: Column) -> Column:
        posting_counts = F.slice("head.others", 1, length)
        return aggregate(posting_counts, lit(0.0), lambda acc, x: acc + x)

    def estimate_cost(matches: Column) -> Column:
        # Every candidate needs a prefix comparison. Each one that passes accounts for ``matches``
        # of the probed postings, which bounds the number of full-set comparisons.
        length = col("shortest") + matches - 1
        n_passing = least("candidates", count_postings(length) / matches)
        total_cost = col("candidates") * length + n_passing * col("size")
        return struct(total_cost.alias("total"), matches.alias("matches"))

    match_counts = sequence(lit(1), F.size("head") - col("shortest") + 1)
    max_prefixes = max_prefixes.withColumn(
        "candidates", count_postings(col("shortest"))
    )
    optimized = max_prefixes.withColumn(
        "matches", array_min(transform(match_counts, estimate_cost))["matches"]
    )
    prefix = F.slice("head.token", 1, col("shortest") + col("matches") - 1)
    return optimized.select(
        "node", "size", "unshared", prefix.alias("prefix"), "matches", "runs", "bitmap"
    )


def _build_postings(prefixes: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of the runs that start in each set's minimum prefix.

    ``position`` counts the tokens known to be missing from another set whose first match is this
    run. ``n_passed`` counts the runs up to and including this one.
    """
    probes = F.filter(
        "runs", lambda run: run["start"] <= _max_missing_tokens(col("size"), percent)
    )
    return prefixes.select(
        "node", "size", posexplode(probes).alias("at", "run")
    ).selectExpr(
        "run.token", "node", "size", "run.start AS position", "at + 1 AS n_passed"
    )


def _max_missing_tokens(size: Column, percent: int) -> Column:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return floor(size.cast("bigint") * (100 - percent) / 100).cast("int")


def _min_overlap(percent: int) -> Column:
    combined_size = col("size").cast("bigint") + col("other_size")
    return ceil(combined_size * percent / (100 + percent)).cast("int")


def _passes_positional_filter(percent: int) -> Column:
    """Check that enough tokens remain in both sets, assuming this is their first shared token."""
    return expr("least(size - position, other_size - other_position)") >= _min_overlap(
        percent
    )


def _passes_bitmap_filter(percent: int) -> Column:
    """Check the bitmaps' Hamming distance: each differing bit implies a token in only one set."""
    bit_counts = (
        expr(f"bit_count(bitmap[{n}] ^ other_bitmap[{n}])")
        for n in range(_BITMAP_WORDS)
    )
    max_shared_tokens = expr("size - unshared + other_size - other_unshared") - row_sum(
        bit_counts
    )
    return max_shared_tokens >= 2 * _min_overlap(percent)


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"other_{name}" for name in df.columns)
    )


def _pair_with_leaders(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each posting with its token's leader, the set where its relative position is lowest."""
    sort_key = struct(
        col("position") / col("size"), -col("size"), "node", "size", "position"
    )
    leaders = postings.groupBy("token").agg(F.min(sort_key).alias("leader"))
    leaders = leaders.select("token", "leader.node", "leader.size", "leader.position")
    pairs = lookup(postings, _add_other_prefix(leaders), "token", "drop")
    return pairs.where(
        _passes_positional_filter(percent) & (col("node") != col("other_node"))
    )


def _with_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Add each posting's ``component``, and copy it to ``crowd`` if the component is large."""
    large_components = (
        components.groupBy("component")
        .count()
        .where(col("count") > _SMALL_COMPONENT_SIZE)
    )
    cluster_ids = large_components.select("component", col("component").alias("crowd"))
    labeled = lookup(postings, lookup(components, cluster_ids, "component"), "node")
    labeled = labeled.withColumn("component", coalesce("component", "node"))
    return labeled.fillna(_NO_CLUSTER, "crowd")


def _cross_component_postings(postings: DataFrame) -> DataFrame:
    """Materialize the postings of tokens that span multiple components.

    ``rivals`` is the approximate number of components that contain the token.
    """
    token_stats = postings.groupBy("token").agg(
        (F.min("component") < F.max("component")).alias("mixed"),
        approx_count_distinct("component", 0.15).alias("rivals"),
    )
    return store(
        lookup(postings, token_stats.where("mixed").drop("mixed"), "token", "drop")
    )


def _split_hot_tokens(
    postings: DataFrame, prefixes: DataFrame, percent: int
) -> DataFrame:
    """Replace hot tokens with multi-run signatures where that at least halves the join cost.

    Two sets that match on a signature also match on its extension by their next shared run, or by
    the end sentinel if there is none. Each set emits an extension for every run it can reach
    without exceeding its missing-token limit, so no similar pair is lost.
    """
    remaining_runs = F.slice("runs", col("n_passed") + 1, F.size("runs"))
    next_run_start = get("runs", "n_passed")["start"]
    max_start = (
        next_run_start + _max_missing_tokens(col("size"), percent) - col("position")
    )
    extension_columns = {
        "shorter": col("token"),
        "token": xxhash64("token", "run.token"),
        "position": col("position") + col("run.start") - next_run_start,
        "n_passed": expr("n_passed + at + 1"),
    }
    finalized = []
    columns = postings.drop("rivals").columns
    while not (hot_postings := postings.where(col("rivals") > _CROWDED)).isEmpty():
        with_runs = lookup(
            hot_postings, prefixes.select("node", "runs"), "node"
        ).withColumn(
            "reachable", F.filter(remaining_runs, lambda run: run["start"] <= max_start)
        )
        costs = with_runs.groupBy("token").agg(
            F.sum("rivals").alias("cost"), F.sum(F.size("reachable")).alias("n_longer")
        )
        costs = store(costs.where("n_longer BETWEEN 1 AND cost / 2"))
        extended = _cross_component_postings(
            semi_join(with_runs, costs, "token")
            .select("*", posexplode("reachable").alias("at", "run"))
            .withColumns(extension_columns)
            .select(*columns, "shorter")
        )
        split_costs = extended.groupBy(col("shorter").alias("token")).agg(
            F.sum("rivals").alias("left")
        )
        tokens_to_split = store(
            lookup(costs, split_costs, "token").where(
                "n_longer + coalesce(left, 0) <= cost / 2"
            )
        )
        finalized.append(anti_join(postings, tokens_to_split, "token"))
        split_postings = semi_join(
            extended, tokens_to_split.withColumnRenamed("token", "shorter"), "shorter"
        )
        postings = store(split_postings.drop("shorter"))
    return store(union_all([*finalized, postings])) if finalized else postings


def _cross_component_candidates(
    postings: DataFrame, prefixes: DataFrame, percent: int
) -> DataFrame:
    """Return all candidate pairs whose sets are in different components.

    A token's postings with the same tile, size, position and large component form a cell. Cells are
    joined before their members, so pairs pruned at the cell level are never generated.
    """
    n_tiles = floor(col("rivals") / _TILE) + 1
    tile_hash = xxhash64(
        "size", "position", "crowd", when(col("crowd") < 0, col("node"))
    )
    tiled = _split_hot_tokens(_cross_component_postings(postings), prefixes, percent)
    tiled = tiled.withColumn("tile", pmod(tile_hash, n_tiles))

    cells = tiled.select("token", *_CELL_COLUMNS, n_tiles.alias("n_tiles")).distinct()
    other_cell_columns = [f"other_{name}" for name in _CELL_COLUMNS]
    join_keys = ["token", "tile", "other_tile"]
    left_cells = cells.withColumn(
        "other_tile", expr("explode(sequence(tile, n_tiles - 1))")
    )
    right_cells = _add_other_prefix(cells).withColumn(
        "tile", expr("explode(sequence(0L, other_tile))")
    )
    # This join has small inputs but a large output, so AQE must not coalesce its partitions.
    n_partitions = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_pairs = left_cells.repartition(n_partitions, *join_keys).join(
        right_cells.hint("shuffle_hash"), join_keys
    )
    matched_cells = cell_pairs.where(
        _passes_positional_filter(percent)
        & (array(*_CELL_COLUMNS) <= array(*other_cell_columns))
        & ((col("crowd") != col("other_crowd")) | (col("crowd") < 0))
    )
    tiled = lookup(tiled, prefixes.select("node", "unshared", "bitmap"), "node")
    pairs = tiled.join(matched_cells, ["token", *_CELL_COLUMNS]).join(
        _add_other_prefix(tiled), ["token", *other_cell_columns]
    )
    return pairs.where("component != other_component").where(
        _passes_bitmap_filter(percent)
    )


def _verified(
    pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Filter candidate pairs by prefix overlap, then verify them against the full sets."""

    def join_both_sides(edges: DataFrame, node_attrs: DataFrame) -> DataFrame:
        return lookup(
            lookup(edges, node_attrs, "node", "drop"),
            _add_other_prefix(node_attrs),
            "other_node",
            "drop",
        )

    pairs = (
        pairs.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )
    required_overlap = _min_overlap(percent)
    required_matches = least("matches", "other_matches")

    def trim_prefix(side: str) -> Column:
        length = (
            col(f"{side}size")
            - required_overlap
            + required_matches
            - col(f"{side}unshared")
        )
        return F.slice(f"{side}prefix", 1, greatest(length, lit(0)))

    prefix_intersection = array_intersect(trim_prefix(""), trim_prefix("other_"))
    candidates = join_both_sides(pairs, prefixes).where(
        F.size(prefix_intersection) >= required_matches
    )
    with_tokens = join_both_sides(
        candidates.select(*_EDGE_COLUMNS), sets.select("node", "size", "tokens")
    )
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    similarity = overlap / (col("size") - overlap + col("other_size"))
    return with_tokens.where(overlap >= required_overlap).select(
        *_EDGE_COLUMNS, similarity.alias("similarity")
    )

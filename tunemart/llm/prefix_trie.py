"""Build a prefix trie over conversation turns and compute the tokens saved by prefix sharing.

A node's ID is a chained hash of the turns leading to it, so a single groupBy finds all nodes.
Subtree sums use the Euler tour technique (Tarjan and Vishkin, 1985): every node has an entry arc
and an exit arc, the arcs form one linked list, and a subtree is the sublist between the two arcs of
its root. The number of stages is therefore independent of trie depth, and no stage collects all of
a conversation's turns, a node's conversations or a node's children in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from tunemart.functions.columns import alias_columns
from tunemart.llm.documents import (
    schema_to_ddl,
    freeing_shuffles,
    store,
    append_columns,
)
from tunemart.llm.list_ranking import ITEMS_PER_TASK, rank_lists
from tunemart.operators.joins import anti_join, lookup, union_all
from tunemart.operators.numbering import number_rows, number_rows_within_groups

ROOT = b""

_NODE_ID_BYTES = 16
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TaskSizeLimits:
    """Upper bounds on task size. They do not affect results, except for the IDs of deep nodes.

    Attributes:
        turns: Maximum turns of one conversation that are hash-chained in a single block.
        children: Maximum children that look up their parent under the same join key.
        arcs: Maximum Euler tour arcs that are linked in memory.
    """

    turns: int = 2**12
    children: int = 2**8
    arcs: int = ITEMS_PER_TASK


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Columns of ``nodes``:

    - ``node``, ``parent``, ``depth``: the node's ID, its parent's ID and its depth.
    - ``n_convs``: the number of conversations that share this prefix.
    - ``conv_id``, ``parent_conv_id``: the smallest conversation ID of the node and of its parent.
    - ``n_children``: the number of child nodes.
    - ``n_tokens``: the token count of the node's last turn.
    - ``n_leaves``, ``saved_tokens``: totals over the node's subtree.
    - ``enter``, ``exit``: the Euler tour positions of the node's arcs, which enclose exactly the
      arcs of its descendants.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    grain: TaskSizeLimits = TaskSizeLimits(),
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix and a root at depth 0.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    null role or text is treated as empty, and texts are compared in full. Turns are ordered by
    ``turn``, nulls first, with ties broken by role and text; a duplicate row counts as another
    turn. Rows with a null ``conv_id`` are dropped. IDs in ``conversations`` belong to the root even
    if they have no turns. If there are no conversations, the trie has no nodes.

    Each node saves ``(n_convs - 1) * n_tokens`` tokens. ``n_tokens`` is an expression over ``role``
    and ``text`` that defaults to the text's length in UTF-8 bytes.
    """
    turn_nodes = _assign_turn_nodes(
        turns, octet_length("text") if n_tokens is None else n_tokens, grain.turns
    )
    root_convs = turn_nodes.where("depth = 1").select(
        "conv_id", lit(False).alias("is_end")
    )
    if conversations is not None:
        conv_ids = (
            conversations.select(col("conv_id").cast("bigint")).dropna().distinct()
        )
        empty_convs = anti_join(conv_ids, root_convs, "conv_id").withColumn(
            "is_end", lit(True)
        )
        root_convs = root_convs.union(store(empty_convs))
    zero = lit(0).cast("bigint")
    root_rows = root_convs.withColumns(
        {"node": lit(ROOT), "depth": zero, "n_tokens": zero}
    )
    turn_nodes = union_all([turn_nodes, root_rows])

    nodes = turn_nodes.groupBy("node", "parent", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    tree = _with_tree_links(store(nodes), grain.children)
    tree_with_sums = lookup(tree, _compute_subtree_sums(tree, grain.arcs), "number")
    return PrefixTrie(
        tree_with_sums.drop("number", "first_child", "parent_number", "last_sibling"),
        turn_nodes.where("is_end").select("conv_id", "node"),
    )


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics, without its ID, and a digest of the conversations ending there.

    ``ends_sha256`` hashes the conversation IDs, sorted ascending and joined by commas. To handle
    skewed nodes, the IDs are serialized in chunks across tasks and then hashed incrementally.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    chunks = trie.ends.groupBy("node", shiftright("conv_id", 12).alias("piece")).agg(
        joined_ids.cast("binary").alias("ids")
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    digests = sorted_chunks.mapInArrow(
        _hash_conversation_ids, "node binary, ends_sha256 string"
    )
    return lookup(trie.nodes, digests, "node").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        coalesce("ends_sha256", lit(sha256().hexdigest())).alias("ends_sha256"),
    )


def _assign_turn_nodes(
    turns: DataFrame, n_tokens: Column, turns_per_block: int
) -> DataFrame:
    """Assign each turn its ``depth``, its ``node`` ID and that node's ``parent`` ID.

    Hashes are chained first within each block of turns, then across a conversation's full blocks.
    A node ID concatenates the chained hash of the preceding blocks and the hash within its block.
    """
    text_cols = {name: coalesce(name, lit("")) for name in ("role", "text")}
    normalized = turns.select(
        col("conv_id").cast("bigint"), "turn", *alias_columns(text_cols)
    )
    digest = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    derived_cols = {
        "digest": digest,
        "n_tokens": coalesce(n_tokens.cast("bigint"), lit(0)),
    }
    with freeing_shuffles(turns.sparkSession):
        numbered = number_rows_within_groups(
            normalized.dropna(subset="conv_id"),
            "conv_id",
            ["turn", *text_cols],
            alias_columns(derived_cols),
        )
    steps = numbered.selectExpr(
        *(
            "conv_id",
            *derived_cols,
            "position AS depth",
            "position = group_size AS is_end",
        ),
        f"(position - 1) div {turns_per_block} AS block",
        f"(position - 1) % {turns_per_block} AS step",
    )
    turn_hashes = store(_with_chained_hashes(steps, "conv_id", "block").drop("digest"))

    full_blocks = turn_hashes.where(col("step") == turns_per_block - 1)
    block_steps = full_blocks.selectExpr("conv_id", "block AS step", "after AS digest")
    block_hashes = _with_chained_hashes(block_steps, "conv_id")
    block_prefixes = block_hashes.selectExpr(
        "conv_id",
        "step + 1 AS block",
        "after AS earlier",
        "concat(before, digest) AS entrance",
    )
    prefix_hash, block_parent = (
        coalesce(name, lit(ROOT)) for name in ("earlier", "entrance")
    )
    return lookup(turn_hashes, store(block_prefixes), ["conv_id", "block"]).select(
        *("conv_id", "depth", "n_tokens", "is_end"),
        concat(prefix_hash, "after").alias("node"),
        when(col("step") == 0, block_parent)
        .otherwise(concat(prefix_hash, "before"))
        .alias("parent"),
    )


def _with_chained_hashes(steps: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each group's running hash ``before`` and ``after`` each ``digest``, from ``step`` 0."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_hash = ROOT
        for batch in batches:
            before, after = [], []
            for step, digest in zip(
                batch["step"].to_pylist(), batch["digest"].to_pylist()
            ):
                before.append(running_hash if step else ROOT)
                after.append(
                    running_hash := sha256(before[-1] + digest).digest()[
                        :_NODE_ID_BYTES
                    ]
                )
            yield append_columns(
                batch,
                before=pa.array(before, pa.binary()),
                after=pa.array(after, pa.binary()),
            )

    sorted_steps = steps.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "step"
    )
    return sorted_steps.mapInArrow(
        hash_partition, f"{schema_to_ddl(steps)}, before binary, after binary"
    )


def _with_tree_links(nodes: DataFrame, bucket_size: int) -> DataFrame:
    """Number the nodes so that siblings are consecutive, and add child and parent pointers."""
    with freeing_shuffles(nodes.sparkSession):
        numbered = number_rows(nodes, "number", "parent", "conv_id", start=0)
    child_stats = numbered.groupBy(col("parent").alias("node")).agg(
        F.min("number").alias("first_child"), count("*").alias("n_children")
    )
    tree = store(lookup(numbered, child_stats, "node").fillna({"n_children": 0}))
    # Salt the join: replicate each parent per bucket of children so high fan-out causes no skew.
    last_child = "(first_child + n_children - 1)"
    parents = tree.where("n_children > 0").selectExpr(
        f"explode(sequence(first_child div {bucket_size}, {last_child} div {bucket_size})) AS brood",
        *("node AS parent", "number AS parent_number", "conv_id AS parent_conv_id"),
        f"{last_child} AS last_sibling",
    )
    children = tree.withColumn("brood", expr(f"number div {bucket_size}"))
    return store(lookup(children, parents, ["parent", "brood"]).drop("brood"))


def _compute_subtree_sums(tree: DataFrame, arcs_per_task: int) -> DataFrame:
    """Compute tour positions and subtree sums by list ranking the Euler tour.

    Arc ``2n`` enters node ``n`` and arc ``2n + 1`` exits it.
    """
    entry_arc = {
        "id": "2 * number",
        "next": "coalesce(2 * first_child, 2 * number + 1)",
        "place": "1L",
        "leaves": "if(n_children = 0, 1L, 0L)",
        "saved": "(n_convs - 1) * n_tokens",
    }
    exit_arc = {
        "id": "2 * number + 1",
        "next": "if(number < last_sibling, 2 * (number + 1), 2 * parent_number + 1)",
        "place": "1L",
        "leaves": "0L",
        "saved": "0L",
    }
    arc_structs = [
        struct([expr(value).alias(name) for name, value in arc.items()])
        for arc in (entry_arc, exit_arc)
    ]
    # Nodes with the same minimum conv_id form a path, and the tour also orders siblings by conv_id.
    arcs = tree.orderBy("conv_id", "depth").select(inline(array(arc_structs)))
    prefix_sums = rank_lists(arcs, ["place", "leaves", "saved"], arcs_per_task)
    sign = col("id") % 2 * 2 - 1
    return prefix_sums.groupBy(shiftright("id", 1).alias("number")).agg(
        F.min("place").alias("enter"),
        F.max("place").alias("exit"),
        F.sum(sign * col("leaves")).alias("n_leaves"),
        F.sum(sign * col("saved")).alias("saved_tokens"),
    )


def _hash_conversation_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_chunks(node_chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = sha256(next(node_chunks)[1])
        for _, ids in node_chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (node, hash_chunks(group)) for node, group in groupby(chunks, itemgetter(0))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])

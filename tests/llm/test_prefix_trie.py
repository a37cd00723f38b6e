"""Tests that the prefix trie matches a naive reference. All chat turns here are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import lit, size, split

from tests.compare import assert_rows, run_sql
from tunemart.llm.list_ranking import rank_lists
from tunemart.llm.prefix_trie import TaskSizeLimits, build_prefix_trie, summarize_trie
from tunemart.sources.catalog import Catalog

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONFLICTING_COLUMNS = (
    "node parent depth digest position group_size number step block n_tokens".split()
)


def reference_prefix_trie(rows, turnless=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }
    convs_by_node = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            convs_by_node[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in convs_by_node if node]
    for node, conv_ids in convs_by_node.items():
        subtree = [other for other in convs_by_node if other[: len(node)] == node]
        terminal_conv_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
        )
        yield (
            *(
                conv_ids[0],
                len(node),
                convs_by_node[node[:-1]][0] if node else None,
                len(conv_ids),
            ),
            parents.count(node),
            len(set(subtree).difference(parents)),
            sum(
                (len(convs_by_node[prefix]) - 1) * len(prefix[-1][1].encode())
                for prefix in subtree
                if prefix
            ),
            sha256(terminal_conv_ids.encode()).hexdigest(),
        )


def make_edge_case_turns():
    rng = Random(0)
    rows = [
        (conv_id, turn, rng.choice(["user", "bot"]), rng.choice(["hi", "è🔥"]))
        for conv_id in rng.sample(range(-9000, 9000), 60)
        for turn in range(rng.randint(1, 7))
    ]
    rows += [
        (conv_id, 0, "user", "popular") for conv_id in range(-20_000, 200_000, 7001)
    ]
    rows += [(10_000 + n, 0, "user", f"opening {n}") for n in range(30)]
    rows += [
        (2**63 - n, turn, "bot", "again") for n in (1, 2) for turn in range(20 + 3 * n)
    ]
    rows += [
        (9001, None, None, None),
        (9001, -5, "", ""),
        (9002, 1, None, ""),
        (9002, 1, "", None),
    ]
    rows += [
        (9003, 1, "b", "x"),
        (9003, 1, "a", "y"),
        (9004, 1, "a", "y"),
        (9005, 1, "", "ay"),
    ]
    rows += [(9006 + n, 0, "user", "long " * 100_000 + "xxy"[n]) for n in range(3)]
    rng.shuffle(rows)
    return [*rows, (None, 0, "user", "nobody's")]


@pytest.mark.parametrize(
    "grain", [TaskSizeLimits(), TaskSizeLimits(turns=3, children=4, arcs=64)]
)
def test_matches_reference_on_edge_cases(make, grain):
    rows = make_edge_case_turns()
    turns_df = (
        make(TURNS_SCHEMA, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))
        .repartition(3)
    )
    conv_ids_df = make(
        "conv_id bigint", [(-(2**63),), (77_777,), (77_777,), (9001,), (None,)]
    )
    trie = build_prefix_trie(turns_df, conv_ids_df, grain=grain)
    assert_rows(
        summarize_trie(trie), reference_prefix_trie(rows, turnless=[-(2**63), 77_777])
    )

    nodes = {bytes(row.node): row for row in trie.nodes.collect()}
    tour_positions = sorted(
        position for row in nodes.values() for position in (row.enter, row.exit)
    )
    assert tour_positions == list(range(2 * len(nodes)))
    for row in nodes.values():
        if row.depth:
            assert (
                nodes[bytes(row.parent)].enter
                < row.enter
                < nodes[bytes(row.parent)].exit
            )


def test_saved_tokens_use_custom_token_count(make):
    rows = [(n, 0, "system", "be very brief") for n in range(3)]
    rows += [
        (0, 1, "user", "why so"),
        (1, 1, "user", "why so"),
        (1, 2, "bot", "because"),
    ]
    trie = build_prefix_trie(
        make(TURNS_SCHEMA, rows), n_tokens=size(split("text", " "))
    )
    result_df = trie.nodes.select("depth", "n_convs", "n_leaves", "saved_tokens")
    assert_rows(result_df, [(0, 3, 1, 8), (1, 3, 1, 8), (2, 2, 1, 2), (3, 1, 1, 0)])
    depths_df = trie.ends.join(trie.nodes.drop("conv_id"), "node").select(
        "conv_id", "depth"
    )
    assert_rows(depths_df, [(0, 2), (1, 3), (2, 1)])


def test_matches_reference_on_dataset_conversations(spark, small_dir):
    rows = run_sql("SELECT conv_id, turn, role, text FROM conversations", small_dir)
    trie = build_prefix_trie(Catalog(spark, small_dir)["conversations"])
    assert_rows(summarize_trie(trie), reference_prefix_trie(rows))


def test_empty_input(make):
    assert summarize_trie(build_prefix_trie(make(TURNS_SCHEMA, []))).isEmpty()
    root_only_trie = build_prefix_trie(
        make(TURNS_SCHEMA, []), make("conv_id bigint", [(10,), (9,)])
    )
    assert_rows(
        summarize_trie(root_only_trie), reference_prefix_trie([], turnless=[9, 10])
    )


def test_ranks_linked_lists_across_partitions_in_multiple_rounds(make):
    rng = Random(1)
    ids = rng.sample(range(-(10**12), 10**12), 400)
    rows = []
    expected = []
    for chain in (ids[:350], ids[350:399], ids[399:]):
        weights = [rng.randint(-9, 9) for _ in chain]
        rows += zip(chain, [*chain[1:], None], weights)
        expected += zip(chain, accumulate(weights, initial=0))
    rng.shuffle(rows)
    items_df = make("id bigint, next bigint, weight bigint", rows).repartition(4)
    assert_rows(rank_lists(items_df, ["weight"], task_items=40), expected)

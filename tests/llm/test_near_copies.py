"""Tests that the prefix join finds the same edges and components as an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, size

from tests.compare import assert_rows, run_sql
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    id_order,
    random_text,
    make_edge_case_rows,
    to_utf8,
)
from tunemart.llm import prefix_join, queries
from tunemart.llm.documents import store
from tunemart.llm.near_copies import (
    drop_near_duplicates,
    group_near_duplicates,
    join_near_duplicates,
)
from tunemart.llm.words import TokenizedTexts, hash_words


def build_shingle_sets(rows, width):
    return [
        frozenset(
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
            if words
        )
        for words in (tuple(to_utf8(text).lower().split()) for _, text in rows)
    ]


def meets_jaccard_threshold(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def reference_near_duplicate_groups(rows, width, percent):
    shingle_sets = build_shingle_sets(rows, width)
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if meets_jaccard_threshold(left, right, percent):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), shingles, doc_group in zip(rows, shingle_sets, groups):
        members = (row[0] for row, group in zip(rows, groups) if group == doc_group)
        yield doc_id, len(shingles), min(members, key=id_order)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 100)])
def test_groups_match_reference_on_edge_cases(spark, width, percent):
    rows = make_edge_case_rows(percent, 100)
    result_df = group_near_duplicates(make_documents(spark, rows), width, percent)
    assert_rows(result_df, reference_near_duplicate_groups(rows, width, percent))


def test_finds_edges_between_non_leader_documents(spark):
    rng = Random(1)
    rows = [
        (n, random_text(rng, rng.randint(3, 14), vocabulary=22)) for n in range(400)
    ]
    expected = list(reference_near_duplicate_groups(rows, 1, 66))
    assert 20 < len({component for *_, component in expected}) < 380
    assert_rows(group_near_duplicates(make_documents(spark, rows), 1, 66), expected)


def test_join_returns_all_edges_and_neighbor_counts(spark):
    rows = make_edge_case_rows(3, 100)
    shingle_sets = build_shingle_sets(rows, 5)
    class_ids = {}
    for (doc_id, _), shingles in sorted(
        zip(rows, shingle_sets), key=lambda pair: id_order(pair[0][0])
    ):
        class_ids.setdefault(shingles, doc_id)
    expected_edges = [
        (class_ids[left], class_ids[right], len(left & right) / len(left | right))
        for left, right in combinations(class_ids, 2)
        if meets_jaccard_threshold(left, right, 80)
    ]
    expected_members = [
        (
            (
                doc_id,
                class_ids[shingles],
                sum(
                    meets_jaccard_threshold(shingles, other, 80)
                    for other in shingle_sets
                )
                - 1,
            )
            if shingles
            else (doc_id, doc_id, 0)
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    assert len(expected_edges) > 20

    result = join_near_duplicates(make_documents(spark, rows))
    assert_rows(result.links, expected_edges)
    assert_rows(result.members, expected_members)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, n):
        return " ".join(f"{prefix}{i}" for i in range(n))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
    ]
    rows += [
        (5, make_text("c", 100_000)),
        (6, make_text("c", 85_000)),
        (7, make_text("c", 72_249)),
    ]
    result_df = group_near_duplicates(make_documents(spark, rows), 1, 85).select(
        "doc_id", "component_id"
    )
    assert_rows(result_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(0)
    pair_counts = []
    original_verify = prefix_join._verified
    base_text = random_text(rng, 200)
    rows = list(
        enumerate(
            [base_text, *(apply_random_edits(rng, base_text, 2) for _ in range(600))]
        )
    )

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("node", "other_node").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(prefix_join, "_verified", count_and_verify)
    docs = make_documents(
        spark, [*rows, rows[0], (700, None), (701, ""), (None, "no id")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "id"),
        [(n, "own id") for n in (0, 700, 701, None)],
    )
    assert sum(pair_counts) < 40 * len(rows)


def test_adaptive_prefixes_extend_only_over_low_cost_tokens(make):
    def make_rows(first_node, tokens, n):
        return [(first_node + offset, tokens) for offset in range(n)]

    uniform_tokens = list(range(100, 120))
    skewed_tokens = list(range(200, 220))
    rows = [(1, uniform_tokens), (2, [*skewed_tokens[:16], -1, -2, -3, -4])]
    rows += (
        make_rows(10, uniform_tokens, 3)
        + make_rows(20, skewed_tokens[:1], 1)
        + make_rows(30, skewed_tokens[1:], 50)
    )
    sets_df = make("node bigint, tokens array<bigint>", rows).withColumn(
        "size", size("tokens")
    )
    prefixes = prefix_join.compute_adaptive_prefixes(sets_df, 80, max_matches=4).where(
        "node < 3"
    )
    result_df = prefixes.select("node", "unshared", "prefix", "matches")
    assert_rows(
        result_df, [(1, 0, uniform_tokens[:8], 4), (2, 4, skewed_tokens[:1], 1)]
    )


def test_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in join_near_duplicates(make_documents(spark, [])))


def test_jaccard_join_query_matches_reference(spark, data_dir):
    rows = run_sql("SELECT doc_id, text FROM documents", data_dir)
    assert_rows(
        queries.jaccard_join(spark, data_dir),
        reference_near_duplicate_groups(rows, 4, 85),
    )


def make_shared_block_prefixes(make, n_edited):
    """Return the shingle sets and prefixes of 1,000 texts plus `n_edited` near-duplicates.

    Each text concatenates 6 blocks sampled from a shared pool of 24.
    """
    rng = Random(2)
    blocks = [random_text(rng, 60) for _ in range(24)]
    rows = [(n, " ".join(rng.sample(blocks, 6))) for n in range(1000)]
    rows += [
        (1000 + n, apply_random_edits(rng, rows[n][1], 4)) for n in range(n_edited)
    ]
    shingle_sets = [
        frozenset(map(hash, shingles)) for shingles in build_shingle_sets(rows, 4)
    ]
    set_rows = [
        (node, len(shingles), list(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    sets_df = make("node bigint, size int, tokens array<bigint>", set_rows)
    return shingle_sets, store(prefix_join.compute_adaptive_prefixes(sets_df, 85, 8))


def test_shared_block_texts_yield_few_candidates_with_full_recall(make):
    shingle_sets, prefixes = make_shared_block_prefixes(make, n_edited=40)
    candidates = (
        prefix_join.generate_candidate_pairs(prefixes, 85)
        .select("node", "other_node")
        .collect()
    )
    edges = {
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], 85)
    }
    assert len(edges) > 30 and set(map(frozenset, edges)) <= set(
        map(frozenset, candidates)
    )
    assert len(candidates) < 2 * len(shingle_sets)


def test_splitting_hot_tokens_preserves_all_edges(make):
    shingle_sets, prefixes = make_shared_block_prefixes(make, n_edited=0)
    postings = prefix_join._build_postings(prefixes, 85).withColumn(
        "component", col("node")
    )
    unsplit_postings = prefix_join._cross_component_postings(postings)
    buckets_before, buckets_after = (
        [nodes for _, nodes in df.groupBy("token").agg(collect_list("node")).collect()]
        for df in (
            unsplit_postings,
            prefix_join._split_hot_tokens(unsplit_postings, prefixes, 85),
        )
    )
    assert max(map(len, buckets_after)) < max(map(len, buckets_before)) / 2
    edges = {
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], 85)
    }
    assert edges and edges <= {
        pair for nodes in buckets_after for pair in combinations(sorted(nodes), 2)
    }


def test_unsplittable_hot_token_is_tiled(make, monkeypatch):
    monkeypatch.setattr(prefix_join, "_TILE", 10)
    set_rows = [(node, 21, [*range(20), 100 + node]) for node in range(60)]
    sets_df = make("node bigint, size int, tokens array<bigint>", set_rows)
    prefixes = store(prefix_join.compute_adaptive_prefixes(sets_df, 85, 8))
    pairs = prefix_join.generate_candidate_pairs(prefixes, 85).collect()
    assert len({frozenset((row.node, row.other_node)) for row in pairs}) == 60 * 59 // 2
    assert (
        max(Counter((row.tile, row.other_tile) for row in pairs).values())
        < len(pairs) / 5
    )


def test_hash_words_distinguishes_fast_hash_collisions():
    words = [b"abcdefghijklmnop", b"lpmyjuyxkSltxJ6Y"]
    assert (
        len(set(TokenizedTexts.of(words).hashes())) == 1
        and len(set(hash_words(words)[0])) == 2
    )

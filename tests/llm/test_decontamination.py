"""Test suffix-array benchmark matching against a brute-force n-gram reference."""

import re
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark import Broadcast

from tests.compare import assert_rows, run_sql
from tests.llm.corpora import make_documents, random_text, make_edge_case_rows, to_utf8
from tunemart.llm import decontamination, queries
from tunemart.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    get_longest_matches,
)


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", to_utf8(text).lower()))


def reference_benchmark_matches(rows, items, ngram_size):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[pos : pos + ngram_size], set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in sizes:
            for pos in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[pos : pos + size]):
                    matched_positions.update(range(pos, pos + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_edge_cases_match_reference_for_any_block_size(spark, make, block_bytes):
    rows, rng = make_edge_case_rows(0, 30), Random(0)
    texts = [
        rows[4][1].upper(),
        rows[3][1][40:],
        "la, " * 25,
        "One.",
        "cd ab",
        "?!",
        "",
        None,
    ]
    items = list(
        enumerate(texts + [random_text(rng, 14, vocabulary=2) for _ in range(9)])
    )
    benchmark = make("item_id bigint, text string", [*items, items[0]])
    matches_df = find_benchmark_matches(
        make_documents(spark, rows), benchmark, 6, block_bytes
    )
    item_ids_expr = "sort_array(array_distinct(matches.item_id))"
    assert_rows(
        matches_df.selectExpr("doc_id", "n_words", "n_hit", item_ids_expr),
        reference_benchmark_matches(rows, items, 6),
    )


def test_reports_maximal_matches_with_offsets(spark, make):
    items = [("x", "a b c d e f g"), ("y", "d-e"), (None, "p q r")]
    benchmark = make("item_id string, text string", items)
    rows = [
        (1, "z b c d e z a b"),
        (2, "z " * 500_000 + "A, b; C d e f"),
        (3, "g p q r"),
        (4, "c"),
    ]
    docs = make_documents(spark, rows, partitions=1)
    matches_df = find_benchmark_matches(docs, benchmark, min_words=3)
    expected = [
        (1, 8, [(1, 4, "x", 1), (3, 2, "y", 0)], 4),
        (2, 500_006, [(500_000, 6, "x", 0), (500_003, 2, "y", 0)], 6),
        (3, 4, [(1, 3, None, 0)], 3),
        (4, 1, [], 0),
    ]
    assert_rows(matches_df, expected)
    expected_longest = [("x", 6, 0, 2, 500_000), ("y", 2, 0, 1, 3), (None, 3, 0, 3, 1)]
    assert_rows(get_longest_matches(matches_df), expected_longest)


def test_prunes_block_to_candidate_suffixes_for_shard():
    texts = [random_text(Random(seed), 30).encode() for seed in range(2000)]
    block = decontamination._encode(
        pa.table({"item_id": range(2000), "data": texts}), min_words=10
    )
    assert len(block.suffixes) == 2000 * 21
    assert (
        21 <= len(decontamination._prune_block(block.symbols[:32], block).suffixes) < 30
    )


def test_destroys_each_broadcast_before_encoding_next_block(spark, make, monkeypatch):
    events = []
    encode = decontamination._encode
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        decontamination, "_encode", lambda *args: events.append("made") or encode(*args)
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda self: events.append("released") or destroy(self)
    )
    benchmark = make("item_id int, text string", [(0, "a b c"), (1, "d e f")])
    assert drop_contaminated(
        make_documents(spark, [(1, "d e f")]), benchmark, block_bytes=5
    ).isEmpty()
    assert events == ["made", "released"] * 2


def test_drops_only_contaminated_rows(spark, make):
    rows = [
        (1, "a b"),
        (1, "clean"),
        (None, "a b c"),
        (None, None),
        (2, "b a"),
        (2, "b a"),
    ]
    docs = make_documents(spark, rows)
    clean_df = drop_contaminated(docs, make("item_id int, text string", [(0, "a b")]))
    assert_rows(
        clean_df, docs.where("text IS NULL OR text IN ('clean', 'b a')").collect()
    )


def test_handles_empty_documents_or_benchmark(spark, make):
    empty_benchmark = make("item_id int, text string", [])
    assert_rows(
        find_benchmark_matches(make_documents(spark, [(1, "a b")]), empty_benchmark),
        [(1, 2, [], 0)],
    )
    assert find_benchmark_matches(make_documents(spark, []), empty_benchmark).isEmpty()


def test_query_hashes_matched_item_ids(spark, data_dir):
    rows = run_sql("SELECT doc_id, text FROM documents", data_dir)
    items = run_sql("SELECT CAST(item_id AS text), text FROM benchmark", data_dir)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_benchmark_matches(rows, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.decontamination(spark, data_dir).drop("longest_match"), expected
    )

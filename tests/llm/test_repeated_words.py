"""Tests for word-level deduplication with recompression, checked against a brute-force window scan."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    make_documents,
    id_order,
    random_text,
    find_marked_spans,
    make_edge_case_rows,
    to_utf8,
)
from tunemart.llm import queries, repeated_words
from tunemart.llm.arrays import hash_all
from tunemart.llm.recompression import find_interior_anchors, iter_new_symbols
from tunemart.llm.repeated_words import remove_repeated_words
from tunemart.sql_text import load_sql

TOKENS = st.lists(st.sampled_from([b"a", b"a", b"b", b"c", b"d"]), max_size=60)


def reference_word_dedup(rows, width):
    first_doc_ids = {}
    tokenized = [(doc_id, tuple(to_utf8(text).split())) for doc_id, text in rows]
    for doc_id, words in sorted(tokenized, key=lambda row: id_order(row[0])):
        removed = [False] * len(words)
        for i in range(len(words) - width + 1):
            if first_doc_ids.setdefault(words[i : i + width], doc_id) != doc_id:
                removed[i : i + width] = [True] * width
        deduped = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        yield doc_id, len(words), find_marked_spans(removed), deduped.decode()


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS, TOKENS.filter(len), TOKENS)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    isolated = find_interior_anchors(hash_all(window), len(window))
    in_context = find_interior_anchors(hash_all(prefix + window + suffix), len(window))
    assert (
        in_context.hashes[np.searchsorted(in_context.firsts, len(prefix), "right") - 1]
        == isolated.hashes[0]
    )


def test_recompression_produces_long_symbols_and_sparse_anchors():
    tokens = hash_all(random_text(Random(0), 20_000).encode().split())
    assert (
        max(symbols.length.max(initial=0) for symbols in iter_new_symbols(tokens, 33))
        >= 8
    )
    assert len(find_interior_anchors(tokens, 50).firsts) < len(tokens) / 10


@pytest.mark.parametrize(("width", "n_words"), [(50, 120), (7, 20), (1, 4)])
def test_edge_cases_match_reference(spark, width, n_words):
    rows = make_edge_case_rows(width, n_words)
    assert_rows(
        remove_repeated_words(make_documents(spark, rows), width),
        reference_word_dedup(rows, width),
    )


def test_length_threshold_is_exact_at_large_offsets(spark):
    words = random_text(Random(0), 200_000).split()
    rows = [
        (1, " ".join(words[-50:])),
        (2, " ".join(words[70:119])),
        (3, "\n".join(words)),
    ]
    actual_df = remove_repeated_words(make_documents(spark, rows, partitions=1)).select(
        "doc_id", "spans"
    )
    assert_rows(actual_df, [(1, []), (2, []), (3, [(199_950, 200_000)])])


def test_distinguishes_words_that_collide_under_fast_hash(spark):
    rows = [(1, "a abcdefghijklmnop b"), (2, "a lpmyjuyxkSltxJ6Y b")]
    assert_rows(
        remove_repeated_words(make_documents(spark, rows), 3),
        reference_word_dedup(rows, 3),
    )


def test_hash_collision_is_detected_and_causes_no_false_duplicates(spark, monkeypatch):
    hash_words = repeated_words.hash_words

    def hash_with_collisions(texts, seed):
        return hash_words(
            [text if seed else text.replace(b"cat", b"dog") for text in texts], seed
        )

    monkeypatch.setattr(repeated_words, "hash_words", hash_with_collisions)
    prefix = random_text(Random(0), 300)
    suffix = random_text(Random(1), 4)
    rows = [(1, f"so {prefix} dog {suffix}"), (2, f"{prefix} cat {suffix}")]
    assert_rows(
        remove_repeated_words(make_documents(spark, rows), 5),
        reference_word_dedup(rows, 5),
    )


def test_empty_input_and_null_text(spark):
    assert remove_repeated_words(make_documents(spark, [])).isEmpty()
    assert_rows(
        remove_repeated_words(make_documents(spark, [(1, None)])), [(1, 0, [], "")]
    )


def test_query_matches_reference_sql(spark, small_dir):
    actual_df = queries.substring_dedup(spark, small_dir)
    assert_matches_sql(actual_df, load_sql("substring_dedup"), small_dir)

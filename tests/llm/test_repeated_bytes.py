"""Tests for byte-level deduplication with merged BWTs, checked against brute-force window counts."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows, run_sql
from tests.llm.corpora import (
    make_documents,
    random_text,
    find_marked_spans,
    make_edge_case_rows,
    to_utf8,
)
from tunemart.llm import queries, repeated_bytes, stretches
from tunemart.llm.arrays import hash_all
from tunemart.llm.burrows_wheeler import longest_repeat_lengths, transform
from tunemart.llm.repeated_bytes import remove_repeated_bytes
from tunemart.llm.suffix_arrays import END_SYMBOL, build_suffix_array

STRINGS = st.lists(st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=4)


def reference_byte_dedup(rows, width):
    texts = [to_utf8(text) for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                removed[i : i + width] = True
        deduped = np.frombuffer(text, np.uint8)[~removed].tobytes()
        yield doc_id, len(text), find_marked_spans(removed.tolist()), deduped


def make_shard(strings):
    return np.array([symbol for string in strings for symbol in (*string, END_SYMBOL)])


def list_suffixes(strings):
    return [string[i:] for string in strings for i in range(len(string) + 1)]


@settings(deadline=None, database=None)
@given(STRINGS)
def test_suffix_arrays_are_sorted(strings):
    suffixes = list_suffixes(strings)
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert build_suffix_array(make_shard(strings)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 9))
def test_repeat_lengths_match_pairwise_longest_common_prefixes(shards, limit):
    suffixes = [suffix for strings in shards for suffix in list_suffixes(strings)]
    expected = [
        max(
            [
                0,
                *(
                    len(commonprefix([suffix, other]))
                    for other in suffixes
                    if other is not suffix
                ),
            ]
        )
        for suffix in suffixes
    ]
    transforms = [transform(make_shard(strings)) for strings in shards]
    actual = longest_repeat_lengths(transforms, np.zeros(len(suffixes), bool), limit)
    assert actual.tolist() == np.minimum(expected, limit).tolist()


@pytest.mark.parametrize(("width", "n_words"), [(400, 150), (37, 20), (1, 4)])
def test_edge_cases_match_reference(spark, width, n_words):
    rows = make_edge_case_rows(width, n_words)
    assert_rows(
        remove_repeated_bytes(make_documents(spark, rows), width),
        reference_byte_dedup(rows, width),
    )


def test_skewed_anchor_is_split_without_missing_duplicates(spark, monkeypatch):
    find_repeats = repeated_bytes._find_repeats

    def find_repeats_with_limit(pending, width):
        if max(Counter(stretch.anchor for stretch in pending).values()) > 2:
            raise OverflowError
        return find_repeats(pending, width)

    monkeypatch.setattr(repeated_bytes, "_find_repeats", find_repeats_with_limit)
    rows = make_edge_case_rows(0, 30)
    actual_df = remove_repeated_bytes(make_documents(spark, rows), 64, max_stretches=2)
    assert_rows(actual_df, reference_byte_dedup(rows, 64))


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    def hash_with_collisions(strings, seed):
        return hash_all(strings, seed) * np.uint64(seed > 0)

    monkeypatch.setattr(stretches, "hash_all", hash_with_collisions)
    # Each text is exactly one window, so all stretches have the same length and differ only in content.
    middle = Random(0).randbytes(199).hex()
    rows = list(enumerate(f"{marker}{middle}{marker}" for marker in "!#$%&&"))
    expected = list(reference_byte_dedup(rows, 400))
    assert [len(deduped) for *_, deduped in expected] == [400, 400, 400, 400, 0, 0]
    assert_rows(remove_repeated_bytes(make_documents(spark, rows)), expected)


def test_length_threshold_is_exact_at_large_offsets(spark):
    long_text = random_text(Random(0), 300_000).encode("ascii", "ignore").decode()
    rows = [
        (1, long_text),
        (2, f"#{long_text[-400:]}#"),
        (3, f"#{long_text[5000:5399]}#"),
        (4, "=" * 400),
    ]
    rows += [(5, "-" * 401), (6, long_text[9000:9200]), (7, long_text[9200:9400])]
    expected = {
        1: [(len(long_text) - 400, len(long_text))],
        2: [(1, 401)],
        5: [(0, 401)],
    }
    actual_df = remove_repeated_bytes(make_documents(spark, rows, partitions=1)).select(
        "doc_id", "spans"
    )
    assert_rows(actual_df, [(doc_id, expected.get(doc_id, [])) for doc_id, _ in rows])


def test_empty_input(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).isEmpty()


def test_query_returns_sha256_of_deduplicated_text(spark, small_dir):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in reference_byte_dedup(
            run_sql("SELECT doc_id, text FROM documents", small_dir), 400
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, small_dir), expected)

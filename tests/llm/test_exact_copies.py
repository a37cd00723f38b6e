"""Test that exact deduplication compares full texts and is unaffected by hash collisions."""

import re

import pytest
from pyspark.sql.functions import col, length

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import make_documents, id_order, make_edge_case_rows, to_utf8
from tunemart.llm import exact_copies, queries
from tunemart.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tunemart.sql_text import load_sql

LONG_TEXT = "word " * 300_000
WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "\na b",
    "a\xa0b",
    "A b",
    " ",
]
ROWS = [
    *make_edge_case_rows(0, 10),
    *enumerate(
        [*WHITESPACE_VARIANTS, f"{LONG_TEXT}x", f"{LONG_TEXT}\nx", f"{LONG_TEXT}y"],
        2000,
    ),
]
DIGEST_FUNCTIONS = [sha256, lambda text: length(text) % 40]


def reference_duplicate_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(rb"\s+", b" ", to_utf8(text)), []).append(
            (doc_id, text)
        )
    return [
        sorted(group, key=lambda row: id_order(row[0])) for group in groups.values()
    ]


@pytest.mark.parametrize("digest", DIGEST_FUNCTIONS)
def test_groups_duplicates_despite_hash_collisions(spark, digest):
    expected = [
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in reference_duplicate_groups(ROWS)
        for doc_id, _ in group
    ]
    assert_rows(
        find_exact_duplicates(make_documents(spark, ROWS), digest=digest).drop(
            "digest"
        ),
        expected,
    )


@pytest.mark.parametrize("digest", DIGEST_FUNCTIONS)
def test_keeps_one_full_row_per_duplicate_group(spark, digest):
    expected = make_documents(
        spark, [group[0] for group in reference_duplicate_groups(ROWS)]
    ).collect()
    assert_rows(
        drop_exact_duplicates(make_documents(spark, ROWS), digest=digest), expected
    )


def get_shuffle_row_counts(node):
    """Return the number of rows written by each shuffle of a join-free plan, in execution order."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(node.plan())
    upstream_counts = (
        []
        if node.children().isEmpty()
        else get_shuffle_row_counts(node.children().head())
    )
    records_written = node.metrics().get("shuffleRecordsWritten")
    return (
        [*upstream_counts, records_written.get().value()]
        if records_written.isDefined()
        else upstream_counts
    )


def test_preaggregates_duplicates_per_partition_then_per_salt(spark):
    texts_df = spark.range(6000, numPartitions=6).selectExpr(
        "id", "string(id % 2) AS content"
    )
    groups_df = exact_copies._aggregate_duplicates(
        texts_df.withColumn("digest", sha256(col("content"))), salts=4
    )
    assert {(row.winner, row.group_size) for row in groups_df.collect()} == {
        (0, 3000),
        (1, 3000),
    }
    first_shuffle_rows, second_shuffle_rows = get_shuffle_row_counts(
        groups_df._jdf.queryExecution().executedPlan()
    )
    # Salts in the same task are partially aggregated again before the second shuffle.
    assert first_shuffle_rows == 2 * 6 and second_shuffle_rows <= 2 * 4


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), load_sql("exact_dedup"), data_dir
    )

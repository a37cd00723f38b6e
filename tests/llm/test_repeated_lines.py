"""Tests for line deduplication. Bloom filters only select candidates, so results must be exact."""

from random import Random

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import make_documents, to_utf8
from tunemart.llm import queries
from tunemart.llm.bloom import (
    may_contain,
    build_duplicate_filter,
    split_by_bloom_filter,
)
from tunemart.llm.repeated_lines import remove_repeated_lines
from tunemart.sql_text import load_sql


def reference_line_dedup(rows, min_documents):
    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in to_utf8(text).lower().split(b"\n"):
            doc_ids_by_line.setdefault(line.strip(), set()).add(doc_id)
    repeated = {
        key for key, ids in doc_ids_by_line.items() if key and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = to_utf8(text).split(b"\n")
        dropped = [
            i for i, line in enumerate(lines) if line.lower().strip() in repeated
        ]
        deduped = b"\n".join(
            line for line in lines if line.lower().strip() not in repeated
        )
        yield doc_id, deduped.decode(), len(lines), dropped


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(21_000, numPartitions=7).selectExpr(
        "xxhash64(id % 20000 % 19990) AS hash"
    )
    bloom_filter = build_duplicate_filter(
        df, lambda batch: batch["hash"].to_numpy().view(np.uint64), 21_000, 5000
    )
    hashes, counts = np.unique(df.toArrow()["hash"].to_numpy(), return_counts=True)
    is_candidate = may_contain(bloom_filter, hashes.view(np.uint64))
    assert bloom_filter.nbytes <= 5000
    assert is_candidate[counts > 1].all() and is_candidate[counts == 1].mean() < 0.03


@pytest.mark.parametrize(("max_bytes", "most_suspects"), [(8, 20_000), (2**20, 1010)])
def test_bloom_filter_split_matches_all_keys_and_preserves_rows(
    spark, max_bytes, most_suspects
):
    split_dfs = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), max_bytes
    )
    candidates, non_candidates = (df.toArrow()["id"].to_pylist() for df in split_dfs)
    assert sorted(candidates + non_candidates) == list(range(20_000))
    assert (
        set(range(0, 20_000, 20)) <= set(candidates)
        and len(candidates) <= most_suspects
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 2**20])
def test_edge_cases_match_reference_with_saturated_and_sparse_filters(
    spark, max_filter_bytes
):
    rng = Random(0)
    lines = [f"line {n}" for n in range(150)] + [
        "",
        " ",
        "Menu",
        " MENU\r",
        "É",
        "é",
        "\xa0menu",
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(80)]
    rows += [
        (80, None),
        (None, "menu\n"),
        (None, "menu"),
        *[(81, "only\nonly\nmenu")] * 4,
    ]
    rows += [(82, "\n".join([*map(str, range(100_000)), "menu"]))]
    actual_df = remove_repeated_lines(
        make_documents(spark, rows),
        3,
        keep_first=False,
        max_filter_bytes=max_filter_bytes,
    )
    assert_rows(actual_df, reference_line_dedup(rows, 3))


def test_keeps_first_occurrence_and_lines_below_min_length(spark):
    rows = [(None, "Home"), (5, "éé\nhome\nend"), (2, "x\nHOME\nhome\néé")]
    actual_df = remove_repeated_lines(make_documents(spark, rows), min_length=3).select(
        "doc_id", "text"
    )
    assert_rows(actual_df, [(2, "x\nHOME\néé"), (5, "éé\nend"), (None, "")])


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), load_sql("line_dedup"), data_dir
    )

"""Tests that each stage removes only the rows injected for it. The toxic term is made up."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import struct, to_json, xxhash64

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.corpora import (
    DOCUMENT_TYPES,
    make_documents,
    apply_random_edits,
    random_text,
    write_tables,
)
from tunemart.llm.documents import store


def fail_first_task_attempts(docs):
    """Return the same rows, failing each task's first attempt to simulate executor loss."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_each_stage_removes_only_its_injected_rows_despite_task_failures(
    spark, tmp_path
):
    rng = Random(0)
    benchmark_item = random_text(rng, 30)
    clean_rows = [
        (n, random_text(rng, 150), ["a", "b", None][n % 3]) for n in range(120)
    ]
    clean_rows += [
        (120, None, "a"),
        (None, random_text(rng, 9), "b"),
        (121, "w1 " * 200_000, "a"),
    ]
    toxic_rows = [
        (n, f"{random_text(rng, 150)} grumblewort", "a") for n in range(200, 260)
    ]
    injected_rows = {
        "toxicity": toxic_rows,
        "exact_dedup": [
            clean_rows[0],
            (300, clean_rows[1][1].replace(" ", "\n"), "b"),
            (301, "", None),
        ],
        "jaccard_join": [
            (400 + n, apply_random_edits(rng, f"{clean_rows[n][1]} x", 1), "a")
            for n in range(5)
        ],
        "decontamination": [
            (500, f"{random_text(rng, 50)} {benchmark_item[20:120]}", None)
        ],
    }
    labels = [(row[0], 0) for row in clean_rows[:100]] + [
        (row[0], 1) for row in toxic_rows[:40]
    ]
    input_dir = write_tables(
        tmp_path, labels=labels, items=[(0, benchmark_item), (None, None)]
    )

    docs = make_documents(spark, clean_rows + sum(injected_rows.values(), []))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, fail_first_task_attempts(docs), input_dir))
        del injected_rows[name]
        assert_rows(
            docs,
            make_documents(
                spark, clean_rows + sum(injected_rows.values(), [])
            ).collect(),
        )

    mixed_rows = mix_stage(spark, docs, input_dir).collect()
    assert {tuple(row[:-1]) for row in mixed_rows} <= set(map(tuple, docs.collect()))
    assert [row.copy for row in mixed_rows if row.doc_id is None] == [1, 2]


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [*DOCUMENT_TYPES, "copy"]


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join"])
def test_deduplication_breaks_ties_deterministically(spark, name):
    rows = [(1, "one two three", source) for source in ("a", "b", None, "b")] + [
        (2, "other", "a")
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    tied_df = make_documents(spark, rows[:-1])
    retained_row = tied_df.orderBy(xxhash64(to_json(struct(tied_df.columns)))).first()
    expected = [retained_row, *make_documents(spark, rows[-1:]).collect()]
    assert_rows(stage(spark, make_documents(spark, rows[::-1]), ""), expected)

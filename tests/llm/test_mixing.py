"""Tests that source mixes meet their targets and sample documents with the right probabilities."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows
from tests.llm.corpora import make_documents
from tunemart.llm import mixing, queries
from tunemart.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark, [(1, "", source) for source in ("é", None, "a", "Z", "a", "")]
    )
    expected = [("", 3.0), ("Z", 1.0), ("a", 2.0), ("é", 3.0), (None, 1.0)]
    assert_rows(assign_cyclic_weights(docs, [3, 1, 2]), expected)


def test_redistributes_excess_until_no_target_exceeds_cap(spark, make):
    sizes = {"a": 10, "b": 160, None: 800, "unweighted": 30, "wordless": 0}
    docs = make_documents(
        spark, [(None, "w " * size, source) for source, size in sizes.items()]
    )
    weights = make(WEIGHTS_SCHEMA, [("a", 3), ("b", 1), (None, 2), ("wordless", 5)])
    plan = plan_mix(docs, weights, MixConfig(budget=1.5, max_copies=2))
    # With a 1,500-word budget, source b only exceeds its cap after a's excess is redistributed.
    expected = [("a", 20.0, 2), ("b", 320.0, 2), (None, 1160.0, 1)]
    expected += [("unweighted", 0.0, 0), ("wordless", 0.0, 0)]
    assert_rows(plan.select("source", "target", "copies"), expected)


def test_samples_fixed_count_with_probability_proportional_to_size(spark, make):
    sizes = [1] * 2000 + [3] * 2000 + [200_000]
    docs = make_documents(
        spark, [(n, "w " * size, "s") for n, size in enumerate(sizes)]
    )
    # After one full copy, inclusion probability is 1 for the long text, 0.2 or 0.6 for the rest.
    config = MixConfig(budget=1 + 204_000 / sum(sizes), fixed="documents")
    plan = np.array(
        plan_mix(docs, make(WEIGHTS_SCHEMA, [("s", 1)]), config)[
            "size", "copies"
        ].collect()
    )
    extra_copies = {size: plan[plan[:, 0] == size, 1] - 1 for size in set(sizes)}
    assert (
        extra_copies[200_000] == 1
        and extra_copies[1].sum() + extra_copies[3].sum() == 1600
    )
    assert (extra_copies[1].mean(), extra_copies[3].mean()) == pytest.approx(
        (0.2, 0.6), abs=0.03
    )


def test_mix_matches_plan_regardless_of_partitioning(spark, make):
    rng = Random(0)
    rows = [(n, "w " * rng.randrange(40), rng.choice(["a", None])) for n in range(300)]
    rows += [rows[0], rows[0], (None, "no id", "a"), (301, None, "a")]
    weights = make(WEIGHTS_SCHEMA, [("a", 1), (None, 3)])
    config = MixConfig(budget=1.1)
    docs = make_documents(spark, rows, partitions=2)
    mixed_df = mix_documents(docs, weights, config)
    plan = plan_mix(
        make_documents(spark, rows[::-1], partitions=7), weights, config
    ).collect()
    assert mixed_df.columns == [*docs.columns, "copy"] and len(plan) == len(rows)
    expected = [
        (row.doc_id, "own size", copy + 1) for row in plan for copy in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "size", "copy"), expected)


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).isEmpty()


def test_source_mix_query_is_within_half_a_document_of_each_target(spark, data_dir):
    plan = sorted(
        queries.source_mix(spark, data_dir).collect(), key=lambda row: row.source
    )
    source_groups = [
        list(rows) for _, rows in groupby(plan, key=lambda row: row.source)
    ]
    total_target = sum(rows[0].target for rows in source_groups)
    assert total_target == pytest.approx(1.5 * sum(row.size for row in plan))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    for rows in source_groups:
        assert rows[0].source_size == sum(row.size for row in rows)
        error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert error <= (max(row.size for row in rows) + 1) / 2


def reference_pareto_sample(units, target):
    """Return copies per document for one source by Pareto sampling its (id, size, draw) units."""
    full_copies, remainder = divmod(target, sum(size for _, size, _ in units))
    copies, remaining_units = {doc_id: int(full_copies) for doc_id, *_ in units}, units
    while True:
        scale = remainder / sum(size**2 for _, size, _ in remaining_units)
        if not (
            certainty_units := [
                unit for unit in remaining_units if scale * unit[1] >= 1
            ]
        ):
            break
        remaining_units = [
            unit for unit in remaining_units if unit not in certainty_units
        ]
        remainder -= sum(size for _, size, _ in certainty_units)
        copies |= {doc_id: int(full_copies) + 1 for doc_id, *_ in certainty_units}

    def pareto_rank(unit):
        _, size, draw = unit
        return draw / (1 - draw) / (scale * size / (1 - scale * size))

    for doc_id, size, _ in sorted(remaining_units, key=pareto_rank):
        if size / 2 > round(remainder):
            break
        copies[doc_id], remainder = copies[doc_id] + 1, remainder - size
    return copies


def test_sample_matches_reference_pareto_sampling(spark, make):
    rng = Random(3)
    sizes = [1 + int(rng.paretovariate(1.2) * 5) for _ in range(600)]
    docs = make_documents(
        spark, [(n, "w " * size, "ab"[n % 2]) for n, size in enumerate(sizes)]
    )
    config = MixConfig(budget=1.3, max_copies=9)
    weights = {"a": 3, "b": 1}
    sampling_rows = docs.select("doc_id", *mixing._sampling_columns(config)).collect()
    expected = {}
    for source, weight in weights.items():
        units = [
            (row.doc_id, row.size, row.draw)
            for row in sampling_rows
            if row.source == source
        ]
        expected |= reference_pareto_sample(units, 1.3 * sum(sizes) * weight / 4)
    plan = plan_mix(docs, make(WEIGHTS_SCHEMA, weights.items()), config)
    assert_rows(plan.select("doc_id", "copies"), expected.items())


def test_preserves_existing_copy_column(spark, make):
    docs = make_documents(spark, [(1, "w", "s")]).withColumn("Copy", lit("own"))
    mixed_df = mix_documents(
        docs, make(WEIGHTS_SCHEMA, [("s", 1)]), MixConfig(budget=2)
    )
    assert_rows(mixed_df.select("Copy", "copy_"), [("own", 1), ("own", 2)])

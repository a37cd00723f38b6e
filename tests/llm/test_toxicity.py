"""Tests for the sparse word, n-gram and skip-gram toxicity classifier. All insults are synthetic."""

import math
from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.compare import assert_rows, run_sql
from tests.llm.corpora import make_documents, random_text, write_tables
from tunemart.llm import queries
from tunemart.llm.toxicity import (
    FeatureConfig,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The last two toxic phrases differ from their clean counterparts only in word order.
TOXIC_PHRASES = ["GRUMBLEWORT!", "soggy turnip", "you {} teapot"]
CLEAN_PHRASES = ["", "turnip soggy", "teapot {} you"]


def generate_examples(seed, n):
    rng = Random(seed)
    for doc_id in range(n):
        phrase = rng.choice(TOXIC_PHRASES if doc_id % 2 else CLEAN_PHRASES).format(
            random_text(rng, 1)
        )
        yield doc_id, f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}"


@pytest.fixture(scope="module")
def labels(make):
    return make(
        LABELS_SCHEMA, [*((n, n % 2) for n in range(900)), (0, 0), (1, None), (None, 1)]
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(make_documents(spark, generate_examples(0, 900)), labels)


def test_model_is_sparse_and_classifies_held_out_texts(spark, model):
    scored = score_toxicity(
        make_documents(spark, generate_examples(1, 300)), model
    ).collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored)
    assert len(model.weights) < 200 and model.weights.all()


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = "w1 " * 300_000
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, long_text),
        (3, f"{long_text}grumblewort"),
    ]
    docs_df = make_documents(spark, rows)
    scores = dict(score_toxicity(docs_df, model).select("doc_id", "score").collect())
    assert scores[1] == scores[None] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert_rows(
        drop_toxic(docs_df, model), docs_df.where("doc_id IS DISTINCT FROM 3").collect()
    )


def reference_ftrl(texts, labels, config):
    """Run Algorithm 1 of the FTRL paper, with an unregularised bias initialised to the label log-odds."""
    z = defaultdict(float)
    n = defaultdict(float)
    bias_n = 0.0
    bias = math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))

    def compute_weight(i):
        rate = 1 / ((config.beta + math.sqrt(n[i])) / config.alpha + config.l2)
        return (
            -rate * (z[i] - math.copysign(config.l1, z[i]))
            if abs(z[i]) > config.l1
            else 0
        )

    for text, label in list(zip(texts, labels)) * config.epochs:
        x = {
            i: 0.5 if i % 2 else 1
            for i in FeatureConfig().of(pa.array([text.encode()]))[1].tolist()
        }
        w = {i: compute_weight(i) for i in x}
        error = 1 / (1 + math.exp(-bias - sum(w[i] * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / config.alpha * w[i]
            )
            n[i] += g * g
        bias_n += error**2
        bias -= config.alpha * error / (config.beta + math.sqrt(bias_n))
    return {i: compute_weight(i) for i in z if compute_weight(i)}, bias


def test_model_matches_reference_ftrl(spark, model):
    ordered_rows = (
        make_documents(spark, generate_examples(0, 900))
        .orderBy(xxhash64("doc_id", "text"))
        .collect()
    )
    texts, labels = zip(*((row.text, row.doc_id % 2) for row in ordered_rows))
    weights, bias = reference_ftrl(texts, labels, TrainingConfig())
    assert dict(zip(model.numbers.tolist(), model.weights)) == pytest.approx(
        weights, abs=1e-3
    )
    assert model.bias == pytest.approx(bias, abs=1e-3)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(subdir, held_out_label):
        labels = [
            (n, held_out_label if crc32(b"%d" % n) % 4 == 2 else n % 2)
            for n in range(200)
        ]
        return queries.toxicity(
            spark, write_tables(tmp_path / subdir, generate_examples(0, 200), labels)
        )

    assert_rows(
        compute_scores("all clean", 0), compute_scores("all toxic", 1).collect()
    )


def test_model_is_independent_of_partitioning(spark, labels):
    rows = list(generate_examples(0, 900))
    baseline = fit_toxicity(make_documents(spark, rows, partitions=1), labels)
    sharded = fit_toxicity(
        make_documents(spark, rows[::-1] + rows[:9], partitions=5), labels
    )
    assert np.array_equal(baseline.numbers, sharded.numbers) and np.allclose(
        baseline.weights, sharded.weights
    )
    scored = score_toxicity(
        make_documents(spark, generate_examples(1, 300)), baseline
    ).collect()
    assert np.mean([(row.score > 0.5) == row.doc_id % 2 for row in scored]) > 0.98


def test_learns_word_that_is_rare_in_every_partition(spark, make):
    rows = [(n, "grumblewort" if n < 6 else f"w{n}") for n in range(200)]
    docs_df = make_documents(spark, rows)
    labels = make(LABELS_SCHEMA, [(n, int(n < 6)) for n in range(200)])
    # Exceeding this L1 penalty takes the combined gradient of more than three of the six examples.
    config = TrainingConfig(l1=9, epochs=3)
    baseline = fit_toxicity(docs_df, labels, training=config)
    sharded = fit_toxicity(docs_df.repartition(8), labels, training=config)
    assert len(baseline.numbers) == 2 and np.array_equal(
        sharded.numbers, baseline.numbers
    )
    assert sharded.weights == pytest.approx(baseline.weights, rel=0.1)


def test_single_step_matches_ftrl_update_rule(spark, make):
    config = TrainingConfig(alpha=2, beta=1, l1=0.2, l2=0.25, epochs=1)
    docs_df = make_documents(spark, [(1, "teapot")])
    unigram_config = FeatureConfig(max_gram=1, max_skip=0)
    fitted = fit_toxicity(
        docs_df, make(LABELS_SCHEMA, [(1, 1)]), unigram_config, config
    )
    # The bias starts at log(3), so the gradient is -0.25, whose magnitude exceeds the L1 penalty by 0.05.
    assert fitted.weights == pytest.approx(
        [0.05 / ((1 + 0.25) / 2 + 0.25)] * 2, rel=1e-5
    )


def test_max_examples_limits_training_sample(spark, make):
    docs_df = make_documents(spark, [(n, f"w{n}") for n in range(500)])
    config = TrainingConfig(l1=0, epochs=1, max_examples=7)
    fitted = fit_toxicity(
        docs_df, make(LABELS_SCHEMA, [(n, n % 2) for n in range(500)]), training=config
    )
    assert len(fitted.weights) == 2 * 7


def test_empty_labels_or_documents(spark, make, model):
    docs_df = make_documents(spark, [(1, "grumblewort")])
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, make(LABELS_SCHEMA, [])))
        .first()
        .score
        == 0
    )
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_query_precision_and_recall_on_held_out_split(spark, data_dir):
    large_dir = data_dir.removesuffix("sf0.01") + "sf0.1"
    true_labels = dict(run_sql("SELECT doc_id, toxic FROM labels", large_dir))
    held_out = queries.toxicity(spark, large_dir).where("held_out").collect()
    pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in held_out
        if row.doc_id in true_labels
    ]
    assert np.mean([actual for predicted, actual in pairs if predicted]) > 0.9
    assert np.mean([predicted for predicted, actual in pairs if actual]) > 0.85

"""Score texts for toxicity using logistic regression trained with FTRL-proximal.

Features are hashed word n-grams and skip-grams. Each weight has its own learning rate and stays
exactly zero until its accumulated gradient exceeds the L1 penalty, so the model is sparse: a few
hundred or thousand weights. See McMahan et al., "Ad click prediction: a view from the trenches"
(KDD 2013).

Feature extraction and scoring are distributed. Training is sequential regardless of input size: a
bounded sample of examples streams through a single task, which holds the gradient accumulators and
emits only the nonzero weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    shiftrightunsigned,
    xxhash64,
)

from tunemart.llm.arrays import (
    hash_pairs,
    hash_windows,
    lengths_to_segment_ids,
    mark_run_starts,
    mix64,
)
from tunemart.llm.documents import (
    as_bytes,
    freeing_shuffles,
    map_slices,
    slice_rows_by_bytes,
    store,
    text_bytes,
    append_columns,
)
from tunemart.llm.words import WORD_NORMALIZATION_TABLE, TokenizedTexts
from tunemart.operators.joins import union_all
from tunemart.sources.scratch import scratch_scope

_SLICE_BYTES = 2**18

# Multi-word features are numerous and individually rare, so they get a lower value than unigrams.
_FEATURE_VALUES = np.float32([1, 0.5])
_BIAS_INDEX = -1


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings. Each feature counts once per text, however often it occurs.

    The features are words, their first ``stem_bytes`` bytes (at most eight; shared by inflected
    forms), n-grams of up to ``max_gram`` words, and word pairs that skip up to ``max_skip`` words.
    """

    bits: int = 22
    stem_bytes: int = 5
    max_gram: int = 2
    max_skip: int = 1

    def of(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (row, feature id) pairs, optionally filtered by ``feature_mask``.

        Single-word features have even ids, and multi-word features have odd ids.
        """
        lowercased = (
            text.decode(errors="replace").lower().encode() for text in as_bytes(texts)
        )
        words = TokenizedTexts.of(
            text.translate(WORD_NORMALIZATION_TABLE) for text in lowercased
        )
        row_ids = lengths_to_segment_ids(words.counts)
        entries = []
        for offset, hashes in self._hashes(words):
            feature_ids = (hashes >> 65 - self.bits << 1).view(np.int64) + (offset > 0)
            positions = (
                np.arange(len(feature_ids))
                if feature_mask is None
                else np.flatnonzero(feature_mask[feature_ids])
            )
            positions = positions[row_ids[positions] == row_ids[positions + offset]]
            entries.append(row_ids[positions] << self.bits | feature_ids[positions])
        sorted_entries = np.sort(np.concatenate(entries))
        distinct = sorted_entries[mark_run_starts(sorted_entries)]
        return distinct >> self.bits, (distinct & 2**self.bits - 1).astype(np.int32)

    def _hashes(self, words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per feature type, the offset of its last word and its hash at every position."""
        hashes = words.hashes()
        yield 0, hashes
        yield 0, mix64(words.beginnings(self.stem_bytes))
        for size in range(2, self.max_gram + 1):
            yield size - 1, hash_windows(hashes, size)
        for offset in range(2, self.max_skip + 2):
            yield offset, hash_pairs(
                hashes[:-offset] + np.uint64(offset), hashes[offset:]
            )


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and the training sample size.

    A weight's learning rate is ``alpha / (beta + norm of its gradients)``. At most ``max_examples``
    labelled ids are used: those with the lowest hashes.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    epochs: int = 8
    max_examples: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model storing only nonzero weights: at most ``2**features.bits``, usually far fewer."""

    features: FeatureConfig
    numbers: np.ndarray
    weights: np.ndarray
    bias: float


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the full texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Examples are processed in hash order, so the model does not depend on input partitioning. Labels
    with a null id or value are ignored, multiple labels for one id are averaged, and duplicate
    documents count once. With no training examples, every score is 0.
    """
    sample = broadcast(_bounded_sample(labels, training.max_examples))
    labelled = docs.select("doc_id", text_bytes()).join(sample, "doc_id").distinct()
    examples = store(
        labelled.select("data", "label", xxhash64("doc_id", "data").alias("turn"))
    )
    n_examples, n_toxic = examples.agg(count("*"), F.sum("label")).first()
    if not n_examples:
        return ToxicityModel(features, np.empty(0, np.int32), np.empty(0), -math.inf)
    bias = math.log((n_toxic + 0.5) / (n_examples - n_toxic + 0.5))
    with freeing_shuffles(docs.sparkSession):
        schema = "label double, turn bigint, numbers binary"
        featurized = map_slices(
            examples, partial(_extract_features, features), schema, _SLICE_BYTES
        )
        # Each epoch rereads the same shuffle output, so the task need not hold examples in memory.
        epoch = featurized.repartition(1).sortWithinPartitions("turn")
        all_epochs = union_all([epoch] * training.epochs).coalesce(1)
        train = partial(_train_ftrl, features, training, bias)
        coefficients = all_epochs.mapInArrow(
            train, "number bigint, weight double"
        ).toArrow()
    feature_ids, weights = (
        column.to_numpy() for column in coefficients.sort_by("number").columns
    )
    return ToxicityModel(
        features, feature_ids[1:].astype(np.int32), weights[1:], float(weights[0])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, replacing any existing column of that name.

    The score depends only on the row's full text. Null and empty texts are scored by the bias alone.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(_score_column(docs.sparkSession, model) < threshold)


def _bounded_sample(labels: DataFrame, size: int) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    mean_labels = valid_labels.groupBy("doc_id").agg(
        avg(col("toxic").cast("double")).alias("label")
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    # Pre-filter so the final top-N does not have to merge ``size`` rows from every partition.
    fraction = (2 * size + 100) / max(mean_labels.count(), 1)
    return (
        mean_labels.where(sample_key <= fraction)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )


def _extract_features(
    features: FeatureConfig, examples: pa.RecordBatch
) -> pa.RecordBatch:
    """Replace each text with its packed feature ids."""
    row_ids, feature_ids = features.of(examples["data"])
    ids_per_row = np.split(
        feature_ids, np.searchsorted(row_ids, np.arange(1, len(examples)))
    )
    packed = pa.array([ids.tobytes() for ids in ids_per_row], pa.binary())
    return append_columns(examples.drop_columns("data"), numbers=packed)


def _train_ftrl(
    features: FeatureConfig,
    training: TrainingConfig,
    bias: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply one FTRL update per example, then yield the bias and the nonzero weights."""
    sums, norms = np.zeros((2, 2**features.bits), np.float32)
    bias_sum_squares = 0.0
    for batch in batches:
        for label, packed in zip(batch["label"].to_pylist(), batch["numbers"]):
            feature_ids = np.frombuffer(packed.as_py(), np.int32).astype(np.intp)
            values = _feature_values(feature_ids)
            old_sums = sums[feature_ids]
            old_norms = norms[feature_ids]
            weights = _proximal_weights(training, old_sums, old_norms)
            error = float(_logistic(bias + weights @ values)) - label
            gradients = error * values
            norms[feature_ids] = new_norms = np.sqrt(old_norms**2 + gradients**2)
            proximal_term = (new_norms - old_norms) / training.alpha * weights
            sums[feature_ids] = old_sums + gradients - proximal_term
            bias_sum_squares += error**2
            bias -= (
                training.alpha * error / (training.beta + math.sqrt(bias_sum_squares))
            )
    nonzero_ids = np.flatnonzero(np.abs(sums) > training.l1)
    weights = _proximal_weights(training, sums[nonzero_ids], norms[nonzero_ids]).astype(
        float
    )
    yield pa.record_batch(
        {
            "number": np.append(_BIAS_INDEX, nonzero_ids),
            "weight": np.append(bias, weights),
        }
    )


def _proximal_weights(
    training: TrainingConfig, sums: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    soft_thresholded = np.minimum(np.maximum(sums, -training.l1), training.l1) - sums
    return soft_thresholded / ((training.beta + norms) / training.alpha + training.l2)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_weights = spark.sparkContext.broadcast((model.numbers, model.weights))
    features, bias = model.features, model.bias

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_ids, weights = broadcast_weights.value
        terms = weights * _feature_values(feature_ids)
        has_weight = np.zeros(2**features.bits, bool)
        has_weight[feature_ids] = True

        def compute_margins(texts: pa.Array) -> np.ndarray:
            row_ids, matched_ids = features.of(texts, has_weight)
            return bias + np.bincount(
                row_ids, terms[np.searchsorted(feature_ids, matched_ids)], len(texts)
            )

        for texts in batches:
            slices = (
                texts[row_slice]
                for row_slice in slice_rows_by_bytes(texts, _SLICE_BYTES)
            )
            yield pa.array(
                _logistic(np.concatenate([[], *map(compute_margins, slices)]))
            )

    return toxicity(text_bytes())


def _feature_values(feature_ids: np.ndarray) -> np.ndarray:
    return _FEATURE_VALUES[feature_ids & 1]


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))

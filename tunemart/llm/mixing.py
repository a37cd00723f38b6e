"""Mix data sources to target weights using Pareto order sampling.

Each source's target word count is first filled with full copies of all its documents. For the
remainder, each document gets an inclusion probability proportional to its size, capped at 1.
Documents at the cap are always included. The rest are ranked by their random odds divided by their
inclusion odds, and a fixed-size sample is taken from the lowest ranks. See Rosén, "On sampling with
probability proportional to size" (1997).

Per-source state stays in DataFrames, so there is no limit on the number or size of sources.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tunemart.llm.documents import WHITESPACE, pack_row, store, text_or_empty
from tunemart.operators.joins import lookup
from tunemart.operators.numbering import number_rows


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a data mix.

    The mix targets ``budget`` times the total word count, with at most ``max_copies`` copies of any
    document. ``fixed`` is the unit in which each source's sample size is fixed: ``"words"`` comes
    within half a document of the target; ``"documents"`` samples the expected number of documents
    and meets the target in expectation.
    """

    budget: float = 1.0
    max_copies: int = 4
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    weight_index = (col("place") % len(weight_cycle)).cast("int")
    numbered = number_rows(sources, "place", "is_null", "source", start=0)
    return numbered.select(
        "source", lit(weight_cycle)[weight_index].cast("double").alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``weights`` has one row per ``source`` with its ``weight``; sources without a weight are not
    sampled. Null is treated as a regular source. Sizes are word counts, so null and empty texts
    have size 0 and are never sampled. Rows with the same id and text share a random draw and are
    included or excluded together. Draws are hashed from the id, text and seed, so results are
    deterministic across reruns and task retries.
    """
    doc_stats = store(docs.select("doc_id", *_sampling_columns(config)))
    planned = lookup(
        doc_stats,
        _build_source_plans(doc_stats, weights, config),
        "source",
        match_nulls=True,
    )
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", _copy_count()
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampled rows, each repeated by its copy count from :func:`plan_mix`.

    Copies are numbered from 1 in an appended ``copy`` column. If the input already has a column
    with that name, it is preserved and the new name is suffixed with underscores until unique.
    """
    copy_column = "copy"
    while copy_column in map(str.lower, docs.columns):
        copy_column += "_"
    plans = _build_source_plans(
        store(docs.select(*_sampling_columns(config))), weights, config
    )
    rows = lookup(
        docs.select(pack_row(docs), *_sampling_columns(config)),
        plans,
        "source",
        match_nulls=True,
    )
    sampled = rows.select(
        "row", posexplode(array_repeat(lit(0), _copy_count().cast("int")))
    )
    return sampled.withColumn(
        "row", col("row").withField(copy_column, col("pos") + 1)
    ).select("row.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return ``source``, ``size`` and ``draw``, a uniform value in the open interval (0, 1)."""
    size = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+")).cast("bigint")
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", text_or_empty()), 12
    )
    return [
        col("source"),
        size.alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    ]


def _inclusion_probability() -> Column:
    return least(col("scale") * col("size"), lit(1.0))


def _pareto_rank() -> Column:
    """Return q / (1 + q) for q = random odds / inclusion odds, or 0 if inclusion is certain."""
    numerator = col("draw") * (1 - _inclusion_probability())
    return numerator / (numerator + (1 - col("draw")) * _inclusion_probability())


def _copy_count() -> Column:
    is_sampled = _pareto_rank() <= coalesce("last_rank", lit(0.0))
    copies = col("whole_copies") + is_sampled.cast("bigint")
    return when(col("size") > 0, copies).otherwise(0).alias("copies")


def _build_source_plans(
    doc_stats: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, full copy count, inclusion scale and rank cutoff."""
    size_counts = store(doc_stats.groupBy("source", "size").count())
    sources = size_counts.groupBy("source").agg(
        expr("sum(size * count) AS source_size")
    )
    weighted = lookup(
        sources, weights.select("source", "weight"), "source", match_nulls=True
    )
    targets = _allocate_capped_targets(store(weighted.fillna(0, "weight")), config)
    whole_copies = floor(col("target") / greatest("source_size", lit(1)))
    plans = targets.withColumn("whole_copies", whole_copies)
    scaled = lookup(
        plans, _solve_inclusion_scales(size_counts, plans), "source", match_nulls=True
    )
    plans = store(scaled.fillna(0, "scale"))
    return store(
        lookup(
            plans,
            _find_rank_cutoffs(doc_stats, plans, config),
            "source",
            match_nulls=True,
        )
    )


def _allocate_capped_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap."""
    cap = col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining = config.budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        estimate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if estimate[0] is None or estimate[0] <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = estimate[0]


def _solve_inclusion_scales(size_counts: DataFrame, plans: DataFrame) -> DataFrame:
    """Solve for the ``scale`` at which min(1, scale * size) meets the remainder in expectation.

    Each size threshold gives a candidate scale by assuming that all larger documents are always
    included. Every threshold but the correct one underestimates it, so the maximum is the solution.
    """
    size_groups = lookup(
        size_counts.where("size > 0"), plans, "source", match_nulls=True
    )
    cumulative_window = Window.partitionBy("source").orderBy("size")
    word_count = col("size") * col("count")
    remainder = col("target") - col("whole_copies") * col("source_size")
    guaranteed_words = col("source_size") - F.sum(word_count).over(cumulative_window)
    sum_squares = F.sum(word_count.cast("double") * col("size")).over(cumulative_window)
    candidates = size_groups.select(
        "source", "count", ((remainder - guaranteed_words) / sum_squares).alias("scale")
    )
    return candidates.groupBy("source").agg(
        F.max("scale").alias("scale"), ceil(sqrt(F.sum("count"))).alias("bins")
    )


def _find_rank_cutoffs(
    doc_stats: DataFrame, plans: DataFrame, config: MixConfig
) -> DataFrame:
    """Find ``last_rank``, the rank cutoff at which each source's sample reaches its quota.

    A source with n documents is bucketed by rank into sqrt(n) bins. Cumulative sums over the bins
    locate the one containing the cutoff, so only that bin's documents need to be sorted.
    """
    ranked = lookup(doc_stats, plans, "source", match_nulls=True)
    ranked = ranked.where(
        (_inclusion_probability() > 0) & (_inclusion_probability() < 1)
    ).select(
        "source",
        _pareto_rank().alias("rank"),
        floor(_pareto_rank() * col("bins")).alias("bin"),
        (col("size") if config.fixed == "words" else lit(1)).alias("amount"),
        _inclusion_probability().alias("inclusion"),
    )
    total_amount = F.sum("amount")
    bins = ranked.groupBy("source", "bin").agg(
        total_amount.alias("amount"), expr("sum(amount * inclusion) AS expected")
    )
    source_window = Window.partitionBy("source")
    bins = bins.withColumns(
        {
            "quota": F.round(F.sum("expected").over(source_window)).cast("bigint"),
            "before": total_amount.over(source_window.orderBy("bin")) - col("amount"),
        }
    )
    cutoff_bins = bins.where("before < quota AND quota <= before + amount")
    cutoff_bins = cutoff_bins.select("source", "bin", expr("quota - before AS wanted"))

    candidates = lookup(
        ranked, cutoff_bins, ["source", "bin"], "drop", match_nulls=True
    )
    candidates = candidates.groupBy("source", "rank", "wanted").agg(
        total_amount.alias("amount")
    )
    midpoint = total_amount.over(source_window.orderBy("rank")) - col("amount") / 2
    candidates = candidates.withColumn("gets_nearer", midpoint <= col("wanted"))
    # If no document in the bin brings the sample closer to its quota, cut off just below the first.
    below_min_rank = F.min("rank") * (1 - 2**-52)
    last_rank = coalesce(F.max(when(col("gets_nearer"), col("rank"))), below_min_rank)
    return candidates.groupBy("source").agg(last_rank.alias("last_rank"))

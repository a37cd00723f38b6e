"""Queries that run each operator with production settings on the full tables in a data directory.

Most return one row per page, document or vector. Queries that rewrite text return the SHA-256 of
the remaining text, so two runs can be compared without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tunemart.llm.centroids import cluster_vectors, init_centroids_by_hash
from tunemart.llm.decontamination import find_benchmark_matches
from tunemart.llm.exact_copies import find_exact_duplicates
from tunemart.llm.html_extraction import extract_main_text
from tunemart.llm.inner_products import top_inner_products
from tunemart.llm.licenses import scan_licenses
from tunemart.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from tunemart.llm.near_copies import group_near_duplicates
from tunemart.llm.repeated_bytes import remove_repeated_bytes
from tunemart.llm.repeated_lines import remove_repeated_lines
from tunemart.llm.repeated_words import remove_repeated_words
from tunemart.llm.toxicity import fit_toxicity, score_toxicity
from tunemart.llm.vectors import quantize
from tunemart.operators.joins import attach_totals
from tunemart.sources.catalog import Catalog

SOURCE_WEIGHTS = [3, 1, 2]
TRAINING_MIX = MixConfig(budget=1.5, max_copies=2)
TOXICITY_THRESHOLD = 0.3


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = extract_main_text(Catalog(spark, data_dir)["pages"])
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus."""
    deduped = remove_repeated_bytes(
        Catalog(spark, data_dir)["documents"], min_length=400
    )
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id", "n_bytes", _n_removed(), n_spans, _kept_sha256("kept")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, two copies at most."""
    docs = Catalog(spark, data_dir)["documents"]
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX)
    sampled_words = expr("copies * size AS taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 50-word passages that occur in earlier documents."""
    deduped = remove_repeated_words(Catalog(spark, data_dir)["documents"], min_words=50)
    return deduped.select("doc_id", "n_words", _n_removed(), _kept_sha256("text"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlaps of ten or more consecutive words with benchmark items."""
    tables = Catalog(spark, data_dir)
    matches = find_benchmark_matches(
        tables["documents"], tables["benchmark"], min_words=10
    )
    item_ids = array_compact(col("matches.item_id").cast("array<string>"))
    return matches.withColumn("items", sort_array(array_distinct(item_ids))).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, up to whitespace."""
    duplicates = find_exact_duplicates(Catalog(spark, data_dir)["documents"])
    return duplicates.withColumnRenamed("digest", "text_sha256")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their four-word shingles."""
    return group_near_duplicates(
        Catalog(spark, data_dir)["documents"], shingle_words=4, percent=85
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 25% of the labels held out."""
    tables = Catalog(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(tables["documents"], tables["labels"].where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(tables["documents"], model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that occur in ten or more documents."""
    docs = Catalog(spark, data_dir)["documents"]
    deduped = remove_repeated_lines(docs, min_documents=10, keep_first=False)
    n_dropped = size("dropped").cast("bigint").alias("n_dropped")
    return deduped.select("doc_id", "n_lines", n_dropped, _kept_sha256("text"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the IDs of the matching sentences."""
    return scan_licenses(Catalog(spark, data_dir)["documents"]).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def inner_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product of each embedding with an ID divisible by 50."""
    vectors = quantize(Catalog(spark, data_dir)["embeddings"], scale=256)
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of eight clusters and report their inertia."""
    embeddings = Catalog(spark, data_dir)["embeddings"].where(size("embedding") == 64)
    vectors = quantize(embeddings, scale=1024)
    assignments, centroids = cluster_vectors(
        vectors, init_centroids_by_hash(vectors, k=8, seed=3), iterations=10
    )
    cluster_stats = attach_totals(centroids, {"total": F.sum("inertia")}).select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        col("total").alias("inertia"),
        sha2(concat_ws(",", col("centroid").cast("array<string>")), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched = assignments.join(broadcast(cluster_stats), "cluster")
    return enriched.select(*assignments.columns, *cluster_stats.columns[1:])


def _n_removed() -> Column:
    lengths = transform("spans", lambda span: span["end"] - span["start"])
    return aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
        "n_removed"
    )


def _kept_sha256(column: str) -> Column:
    return sha2(column, 256).alias("kept_sha256")

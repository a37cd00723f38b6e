"""Build a training mix from raw documents: filter toxicity, deduplicate and decontaminate.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages preserve every column regardless of name or nulls, process texts
of any length without truncation, and return empty output for empty input. Null text is treated as
empty, and null ids sort last. Both deduplication stages keep one row among ties or duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tunemart.llm.decontamination import drop_contaminated
from tunemart.llm.documents import store
from tunemart.llm.exact_copies import drop_exact_duplicates
from tunemart.llm.mixing import assign_cyclic_weights, mix_documents
from tunemart.llm.near_copies import drop_near_duplicates
from tunemart.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, TRAINING_MIX
from tunemart.llm.toxicity import drop_toxic, fit_toxicity
from tunemart.session import create_session
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import allocate_scratch_location, scratch_scope
from tunemart.sources.store import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop those scored as toxic; a no-op without labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, Catalog(spark, sf_dir)["labels"]), TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping a single row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by 80% similarity of five-word shingles; keep one smallest-id row per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, Catalog(spark, sf_dir)["benchmark"], min_words=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, numbering repeats in ``copy``; drop rows with no words."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    A stage's scratch tables are deleted when it finishes. Intermediate outputs are deleted at the
    end of the run, leaving only the final corpus.
    """
    docs = Catalog(spark, sf_dir)["documents"]
    final_location = allocate_scratch_location(spark)
    with scratch_scope():
        output_locations = [
            *(allocate_scratch_location(spark) for _ in STAGES[1:]),
            final_location,
        ]
        for (_, stage), location in zip(STAGES, output_locations, strict=True):
            with scratch_scope():
                docs = store(stage(spark, docs, sf_dir), location)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to store the mix")
    options = parser.parse_args()
    write_table(run(create_session(), options.data_dir), options.output)

"""Group near-duplicate documents by word-shingle Jaccard similarity, with no false negatives.

Most documents have no near duplicate, and a subset of their shingles is enough to prove it. A
prefilter therefore counts the shingles in one part of the hash range across all documents, and
prunes any document with more unshared shingles there than the similarity threshold allows. The
remaining documents' full shingle sets are deduplicated and passed to the similarity join in
:mod:`~tunemart.llm.prefix_join`.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from tunemart.llm.arrays import (
    to_list_array,
    hash_all,
    hash_windows,
    lengths_to_offsets,
    mark_run_starts,
)
from tunemart.llm.documents import (
    DOC_KEY,
    as_bytes,
    key_columns,
    to_keyed_bytes,
    map_slices,
    select_kept_rows,
    original_id,
    pack_row,
    store,
    append_columns,
    join_results,
)
from tunemart.llm.prefix_join import find_similar_components, find_similar_pairs
from tunemart.llm.words import hash_words
from tunemart.operators.joins import lookup

# Fraction of the hash range that the prefilter counts, as a multiple of the max Jaccard distance.
_FIRST_COUNT_MARGIN = 1.6


class NearDuplicateJoin(NamedTuple):
    """Each row's equivalence class, and the near-duplicate links between classes."""

    members: DataFrame
    links: DataFrame


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, max_matches: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Its shingle set holds the 64-bit
    hashes of its distinct n-grams of ``shingle_words`` words; a shorter text forms one shingle.
    Two rows are linked if their Jaccard similarity is at least ``percent`` percent, and
    ``component_id`` is the smallest id in the connected component. A text that is null or has no
    words has no shingles and no links. Duplicate rows are linked like any other identical texts,
    but sharing an id does not link rows. ``max_matches`` limits prefix extension and does not
    affect the result.
    """
    return _assign_components(docs, shingle_words, percent, max_matches).select(
        original_id().alias("doc_id"),
        col("size").cast("bigint").alias("n_shingles"),
        original_id("first.").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, max_matches: int = 8
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`group_near_duplicates`.

    All columns are preserved. Ties on the id are broken by hash.
    """
    grouped = _assign_components(docs, shingle_words, percent, max_matches)
    keep_flags = grouped.withColumn("stays", struct(*DOC_KEY) == col("first"))
    return select_kept_rows(docs.select(*key_columns(), pack_row(docs)), keep_flags)


def join_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, max_matches: int = 8
) -> NearDuplicateJoin:
    """Return the links behind :func:`group_near_duplicates`, between classes of identical sets.

    ``members`` has each row's ``doc_id``, its ``class_id`` (the smallest id with the same shingle
    set) and ``n_links``, the number of other rows linked to it, including exact duplicates.
    ``links`` has one row per linked pair of classes, with ``class_id``, ``other_class_id`` (at
    least ``class_id``, nulls last) and ``similarity``. A text that is null or has no words forms a
    singleton class with no links.

    Identical sets are joined only once, but every link between distinct sets produces a row. To
    deduplicate, use :func:`drop_near_duplicates`, which needs only enough links to form the groups.
    """
    members, sets = _build_distinct_sets(docs, shingle_words, percent, max_matches)
    candidates = members.where(isnotnull("digest"))
    classes = lookup(sets, candidates.groupBy("digest").count(), "digest")
    classes = store(classes.select("digest", "node", "first", "count"))
    nodes = classes.drop("digest")
    links = lookup(find_similar_pairs(sets, percent, max_matches), nodes, "node")
    other_nodes = nodes.toDF("other_node", "other_first", "other_count")
    links = store(lookup(links, other_nodes, "other_node"))

    symmetric_links = links.select("node", "other_count").union(
        links.select("other_node", "count")
    )
    neighbor_counts = symmetric_links.groupBy("node").agg(
        F.sum("other_count").alias("partners")
    )
    n_links = expr("count - 1 + coalesce(partners, 0) AS n_links")
    doc_id = original_id()
    class_id = original_id("first.").alias("class_id")
    link_counts = lookup(classes, neighbor_counts, "node").select(
        "digest", class_id, n_links
    )
    classified = lookup(candidates, link_counts, "digest").select(
        doc_id, "class_id", "n_links"
    )
    singletons = members.where(isnull("digest")).select(doc_id, doc_id, lit(0))
    ordered_keys = {
        "low": least("first", "other_first"),
        "high": greatest("first", "other_first"),
    }
    pairs = links.withColumns(ordered_keys).select(
        original_id("low."), original_id("high."), "similarity"
    )
    return NearDuplicateJoin(
        classified.union(singletons).toDF("doc_id", "class_id", "n_links"),
        pairs.toDF("class_id", "other_class_id", "similarity"),
    )


def _build_distinct_sets(
    docs: DataFrame, width: int, percent: int, max_matches: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows, with a null ``digest`` if pruned, and one shingle set per digest."""
    if not 0 < percent <= 100 or width < 1 or max_matches < 1:
        raise ValueError(
            "The percentage must be from 1 to 100, and the counts positive."
        )
    texts = to_keyed_bytes(docs)
    with_counts = join_results(
        texts, _count_unshared_shingles(texts, width, percent)
    ).fillna(0, "unshared")
    schema = "id bigint, variant bigint, size int, digest binary, tokens array<bigint>"
    members = store(
        map_slices(with_counts, partial(_compute_set_features, width, percent), schema)
    )

    candidates = members.where(isnotnull("digest"))
    distinct_sets = candidates.groupBy("digest", "size").agg(
        F.min(struct(*DOC_KEY)).alias("first"), first("tokens").alias("tokens")
    )
    return members, store(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )


def _assign_components(
    docs: DataFrame, width: int, percent: int, max_matches: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``size`` and ``first``, the smallest key in its component."""
    members, sets = _build_distinct_sets(docs, width, percent, max_matches)
    candidates = members.where(isnotnull("digest"))
    components = find_similar_components(sets, percent, max_matches)

    labeled = lookup(sets.select("node", "digest", "first"), components, "node")
    labeled = store(labeled.withColumn("component", coalesce("component", "node")))
    min_keys = labeled.groupBy("component").agg(F.min("first").alias("first"))
    keys_by_digest = lookup(labeled.drop("first"), min_keys, "component").select(
        "digest", "first"
    )
    singletons = members.where(isnull("digest")).withColumn("first", struct(*DOC_KEY))
    grouped = lookup(candidates, keys_by_digest, "digest").unionByName(singletons)
    return grouped.select(*DOC_KEY, "size", "first")


def _count_unshared_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Count the shingles unique to each row in the low end of the hash range, by ``DOC_KEY``."""
    max_hash = min(int(_FIRST_COUNT_MARGIN * (100 - percent) / 100 * 2**64), 2**64 - 1)

    def sample_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sampled = [
            shingles[shingles <= max_hash]
            for shingles in _build_shingle_sets(batch["data"], width)
        ]
        return append_columns(batch.select(DOC_KEY), tokens=_to_token_lists(sampled))

    token_lists = map_slices(
        texts, sample_shingles, "id bigint, variant bigint, tokens array<bigint>"
    )
    by_token = token_lists.select(*DOC_KEY, explode("tokens").alias("token")).groupBy(
        "token"
    )
    token_counts = by_token.agg(
        count("*").alias("n"), *(F.min(name).alias(name) for name in DOC_KEY)
    )
    return store(
        token_counts.where("n = 1").groupBy(*DOC_KEY).agg(count("*").alias("unshared"))
    )


def _compute_set_features(
    width: int, percent: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute each shingle set's size, plus its digest and tokens if it passes the prefilter."""
    sets = _build_shingle_sets(batch["data"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    candidate_mask = (sizes > 0) & (
        100 * batch["unshared"].to_numpy() <= (100 - percent) * sizes
    )
    sets = [
        shingles if is_candidate else shingles[:0]
        for shingles, is_candidate in zip(sets, candidate_mask)
    ]
    return append_columns(
        batch.select(DOC_KEY),
        size=sizes.astype(np.int32),
        digest=pa.array(
            list(map(xxh3_128_digest, sets)), pa.binary(), mask=~candidate_mask
        ),
        tokens=_to_token_lists(sets),
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, word_counts = hash_words(text.lower() for text in as_bytes(texts))
    shingles = hash_windows(word_hashes, width)
    offsets = lengths_to_offsets(word_counts).tolist()

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return hash_all([word_hashes[start:end]] if end > start else [])
        sorted_shingles = np.sort(shingles[start : end - width + 1])
        return sorted_shingles[mark_run_starts(sorted_shingles)]

    return list(map(get_distinct_shingles, offsets, offsets[1:]))


def _to_token_lists(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        np.array([len(shingles) for shingles in sets]),
    )

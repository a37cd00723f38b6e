"""Skew-resistant exact deduplication using only built-in Spark functions.

Identical texts are aggregated in three stages: within each input partition, by salted digest, and
finally across salts. Every stage groups by the full text as well as its digest, so a hash
collision never causes different texts to be treated as duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
)

from tunemart.llm.documents import (
    DOC_KEY,
    WHITESPACE,
    key_columns,
    select_kept_rows,
    pack_row,
    store,
    text_or_empty,
)
from tunemart.operators.joins import anti_join, semi_join, lookup

TextFunction = Callable[[Column], Column]


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # Skip single spaces: they are already correct, and this saves a replacement for most words.
    return regexp_replace(text, rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = collapse_white_space,
    digest: TextFunction = sha256,
    salts: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Among rows whose texts are equal after ``normalize``, the smallest id is kept. Null and empty
    texts form one group. Each occurrence of a duplicate row counts towards ``group_size``, and
    every row with the kept id is marked ``kept``; :func:`drop_exact_duplicates` retains only one.
    """
    content = normalize(text_or_empty()).alias("content")
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), content)
    texts = texts.withColumn("digest", digest(col("content")))
    groups = store(_aggregate_duplicates(texts, salts).drop("content"))

    # Use the digest alone as the join key, except for digests with a hash collision.
    collisions = store(groups.groupBy("digest").count().where("count > 1"))
    if collisions.isEmpty():
        members = lookup(texts.drop("content"), groups, "digest")
    else:
        non_colliding = anti_join(texts.drop("content"), collisions, "digest")
        colliding = semi_join(texts, collisions, "digest")
        resolved = lookup(
            colliding, _aggregate_duplicates(colliding, salts), ["digest", "content"]
        )
        members = lookup(non_colliding, groups, "digest").unionByName(
            resolved.drop("content")
        )
    return members.select(
        col("id").alias("doc_id"),
        col("winner").alias("keep_id"),
        "group_size",
        equal_null("id", "winner").alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = collapse_white_space,
    digest: TextFunction = sha256,
    salts: int = 16,
) -> DataFrame:
    """Deduplicate by text, keeping only the row with the smallest id, with all its columns.

    Ties on the id are broken by a hash of all columns.
    """
    content = normalize(text_or_empty()).alias("content")
    rows = docs.select("doc_id", content, pack_row(docs))
    texts = rows.withColumns({"id": col("doc_id"), "digest": digest(col("content"))})
    key_cols = key_columns(col("content"))
    kept_keys = store(
        _aggregate_duplicates(texts, salts)
        .withColumnRenamed("winner", "doc_id")
        .select(*key_cols)
    )
    keyed_rows = rows.select(*key_cols, "row")
    keep_flags = lookup(
        keyed_rows.select(*DOC_KEY), kept_keys.withColumn("stays", lit(True)), DOC_KEY
    )
    return select_kept_rows(keyed_rows, keep_flags.fillna(False))


def _aggregate_duplicates(texts: DataFrame, salts: int) -> DataFrame:
    """Return ``digest``, ``content``, the smallest id as ``winner``, and ``group_size``."""
    # Spark splits the first aggregation into a partial and a final step around the shuffle. Rows in
    # a partition share a salt, so the partial step combines all duplicates within that partition.
    salted = texts.withColumn("salt", spark_partition_id() % salts)
    salted_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("id").alias("winner"), count("*").alias("group_size")
    )
    return salted_groups.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )

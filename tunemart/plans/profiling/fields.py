"""Profile JSON deliveries whose layout and schema are not known in advance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    struct,
    when,
)

from tunemart.functions.columns import row_sum
from tunemart.operators.flattening import variant_kind
from tunemart.sources.json_files import MALFORMED, read_json_records
from tunemart.sources.positions import POSITION
from tunemart.sources.undeclared import UNDECLARED

_COUNTED_KINDS = {
    "n_null": ["null"],
    "n_number": ["number"],
    "n_text": ["text"],
    "n_other": ["boolean", "list", "object"],
}


def profile_fields(spark: SparkSession, delivery: str) -> DataFrame:
    """Count well-formed records per layout by value type, for every field found in any record.

    ``n_other`` counts booleans, lists and objects. Field names are case-sensitive.
    """
    raw_records = read_json_records(spark, delivery, {}, keep_undeclared=True)
    valid_records = raw_records.where(isnull(MALFORMED)).select(
        f"{POSITION}.layout", UNDECLARED
    )
    field_values = valid_records.select(
        col("layout").alias("found_in"), explode(UNDECLARED)
    )
    kind = variant_kind(col("value")).alias("kind")
    field_counts = field_values.groupBy(
        "found_in", col("key").alias("field"), kind
    ).count()

    record_counts = valid_records.groupBy("layout").agg(count("*").alias("n_records"))
    layouts = record_counts.agg(collect_list(struct("*"))).scalar()
    is_same_layout = col("found_in") == col("layout")
    count_aggregates = (
        F.sum(
            when(is_same_layout & col("kind").isin(kinds), col("count")).otherwise(0)
        ).alias(name)
        for name, kinds in _COUNTED_KINDS.items()
    )
    n_absent = col("n_records") - row_sum(map(col, _COUNTED_KINDS))
    return (
        field_counts.withColumn("layouts", layouts)
        .select(*field_counts.columns, inline("layouts"))
        .groupBy("layout", "field", "n_records")
        .agg(*count_aggregates)
        .select("layout", "field", n_absent.alias("n_absent"), *_COUNTED_KINDS)
    )

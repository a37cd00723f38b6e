"""Flatten nested values into leaf rows. Field names are data, so the plan does not grow with them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    replace,
    schema_of_variant,
    to_json,
    try_element_at,
    when,
)

from tunemart.operators.joins import union_all
from tunemart.sources.scratch import materialize

# JSON value kinds, keyed by the prefix of the variant's type name. All other types are numbers.
_KIND_BY_TYPE_PREFIX = {
    "VOI": "null",
    "STR": "text",
    "BOO": "boolean",
    "ARR": "list",
    "OBJ": "object",
}


def variant_kind(value: Column) -> Column:
    """Classify a variant as 'text', 'number', 'boolean', 'null', 'list' or 'object'."""
    kinds = create_map(
        [lit(item) for pair in _KIND_BY_TYPE_PREFIX.items() for item in pair]
    )
    type_prefix = left(coalesce(schema_of_variant(value), lit("VOID")), lit(3))
    return coalesce(try_element_at(kinds, type_prefix), lit("number"))


def flatten_members(records: DataFrame, key: str, members: Column) -> DataFrame:
    """Return ``key``, ``path``, ``kind`` and ``value`` for every leaf in a map of variants.

    A leaf is a scalar, a null, or an empty list or object; only scalars have a value. The path is
    a JSON Pointer (RFC 6901). Integers are exact up to 38 digits. Each nesting level takes one
    pass over only the values at that depth, and no shuffle is needed.
    """
    top_level = records.select(key, explode(members).alias("name", "node"))
    level = top_level.select(key, _path_segment(col("name")).alias("path"), "node")
    leaves = []
    while True:
        is_container = col("kind").isin("list", "object")
        has_children = when(is_container, length(to_json("node")) > 2).otherwise(False)
        nodes = materialize(
            level.withColumn("kind", variant_kind(col("node"))).select(
                *(key, "path", "kind"),
                when(~is_container, col("node").cast("string")).alias("scalar"),
                when(has_children, col("node")).alias("node"),
            )
        )
        leaves.append(nodes.where(isnull("node")).drop("node"))
        parents = nodes.where(isnotnull("node"))
        if parents.isEmpty():
            return union_all(leaves).withColumnRenamed("scalar", "value")
        children = records.sparkSession.tvf.variant_explode(col("node").outer())
        segment = _path_segment(coalesce("child.key", col("child.pos").cast("string")))
        columns = f"parent.{key}", concat("path", segment), "child.value"
        exploded = parents.alias("parent").lateralJoin(children.alias("child"))
        level = exploded.select(*columns).toDF(key, "path", "node")


def _path_segment(name: Column) -> Column:
    escaped = replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return concat(lit("/"), escaped)

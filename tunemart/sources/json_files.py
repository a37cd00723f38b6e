"""Read JSON records from JSON Lines, a top-level array or a wrapped array; write JSON Lines."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    from_json,
    is_valid_utf8,
    json_object_keys,
    lit,
    make_valid_utf8,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_extract,
    size,
    to_json,
    when,
)

from tunemart.schemas import Schema, to_ddl
from tunemart.sources.boundaries import (
    ARRAY_ELEMENT,
    LINE,
    WRAPPED_ELEMENT,
    JsonBoundaries,
)
from tunemart.sources.positions import POSITION, file_position
from tunemart.sources.scratch import as_result, scratch_scope
from tunemart.sources.splitting import split_records
from tunemart.sources.store import get_current_folder, publish
from tunemart.sources.undeclared import UNDECLARED, build_struct
from tunemart.sources.wide_rows import for_wide_rows

Layout = Literal["detect", "lines", "array", "wrapped"]

MALFORMED = "malformed_record"

_LAYOUTS = {LINE: "lines", ARRAY_ELEMENT: "array", WRAPPED_ELEMENT: "wrapped"}
_QUOTED_NUMBERS = ('"NaN"', '"Infinity"', '"-Infinity"')
_MEMBERS_TYPE = "map<string, variant>"
_READ_OPTIONS = {"columnNameOfCorruptRecord": "flaw", "allowSingleQuotes": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@scratch_scope()
def read_json_records(
    spark: SparkSession,
    location: str,
    schema: Schema,
    layout: Layout = "detect",
    keep_undeclared: bool = False,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Parse and materialize the schema's columns, the file position and ``malformed_record``.

    ``malformed_record`` holds the raw text of a record that is invalid or doesn't match the schema,
    or the tail of a truncated file, and is null otherwise. The position also includes the record's
    ``layout``. Field names must match exactly, and the last value of a duplicate key is used.
    Records that are not valid UTF-8 are malformed. Files of any layout and size are splittable.

    Unless a layout is specified, it is detected per file. A file containing a single object is
    treated as a wrapper if its first array holds objects and either the array has a common key,
    such as ``items``, or it has no sibling ``id`` or declared field. An object with an ``ordinal``
    is always a record. One with both an ``id`` and an array under a common key is ambiguous and is
    rejected. Concatenated pretty-printed objects are also detected, and reported as ``lines``.

    ``convert`` is applied before the records are materialized, so later passes don't recompute it.
    """
    folder = get_current_folder(spark, location)
    if layout == "lines":
        lines = spark.read.text(folder, lineSep="\n").where(
            col("value").rlike(r"[^ \t\r]")
        )
        raw_df = lines.select("value", lit(LINE), file_position())
    else:
        raw_df = split_records(spark, folder, JsonBoundaries(layout, list(schema)))
    records = _parse_records(
        raw_df.toDF("text", "kind", POSITION), schema, keep_undeclared
    )
    with for_wide_rows(spark):
        return as_result(convert(records) if convert else records)


def write_json_records(df: DataFrame, location: str) -> str:
    """Overwrite ``location`` with UTF-8 JSON Lines, keeping null fields; return the output folder.

    Undeclared fields are written after the columns. On an exact name match, the column is used.
    """
    if UNDECLARED not in df.columns:
        return publish(df, location, "json", _WRITE_OPTIONS)
    names = [name for name in df.columns if name != UNDECLARED]
    parts = [
        build_struct(names),
        map_filter(UNDECLARED, lambda name, _: ~name.isin(names)),
    ]
    objects = (to_json(part, _WRITE_OPTIONS) for part in parts)
    members = array([regexp_extract(text, r"(?s)\A\{(.*)\}\z", 1) for text in objects])
    line = concat(lit("{"), concat_ws(",", array_remove(members, "")), lit("}"))
    return publish(df.select(line), location, "text")


def columns_as_undeclared(names: Sequence[str], has_more: bool) -> Column:
    """Pack columns into a map of undeclared JSON fields; ``has_more`` merges in existing ones."""
    packed = from_json(to_json(build_struct(names), _WRITE_OPTIONS), _MEMBERS_TYPE)
    existing = map_filter(UNDECLARED, lambda name, _: ~name.isin(names))
    return coalesce(map_concat(packed, existing), packed) if has_more else packed


def _parse_records(
    raw_df: DataFrame, schema: Schema, keep_undeclared: bool
) -> DataFrame:
    names = lit(list(schema)).cast("array<string>")
    parsed_cols, columns = {}, []
    if schema:
        parsed_cols["declared"] = _parse_text_as(f"struct<{to_ddl(schema)}>")
        columns += [
            _parse_declared_field(name, sql_type) for name, sql_type in schema.items()
        ]
    if keep_undeclared:
        # Listing a record's keys is much cheaper than parsing its values as variants.
        all_declared = size(array_except(json_object_keys("text"), names)).eqNullSafe(0)
        parsed_cols["members"] = when(~all_declared, _parse_text_as(_MEMBERS_TYPE))
        members = _deduplicate_map_keys(col("members.value"))
        undeclared = map_filter(members, lambda name, _: ~name.isin(list(schema)))
        columns.append(when(size(undeclared) > 0, undeclared).alias(UNDECLARED))

    layout_by_kind = create_map(
        [lit(item) for pair in _LAYOUTS.items() for item in pair]
    )
    layout = layout_by_kind[col("kind")]
    is_malformed = layout.isNull() | ~is_valid_utf8("text")
    for parsed in map(col, parsed_cols):
        is_null_record = parsed.isNotNull() & parsed["value"].isNull()
        is_malformed |= parsed["flaw"].isNotNull() | is_null_record
    return raw_df.withColumns(parsed_cols).select(
        *columns,
        when(is_malformed, make_valid_utf8("text")).alias(MALFORMED),
        col(POSITION).withField("layout", layout).alias(POSITION),
    )


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each map key, since Spark's JSON parser retains duplicate keys."""
    keys = map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    deduplicated = map_from_entries(F.filter(map_entries(map_col), is_last_occurrence))
    return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(
        map_col
    )


def _parse_declared_field(name: str, sql_type: str) -> Column:
    """Extract a declared field, stripping the quotes Spark adds to bare NaN or Infinity as text."""
    value = f"declared.value.`{name}`"
    if sql_type == "string":
        was_quoted = rf"""contains(text, replace({value}, '"', r'\"'))"""
        was_unquoted = f"{value} IN {_QUOTED_NUMBERS} AND NOT {was_quoted}"
        value = f"""if({was_unquoted}, btrim({value}, '"'), {value})"""
    return expr(f"{value} AS `{name}`")


def _parse_text_as(sql_type: str) -> Column:
    """Parse ``text`` inside a wrapper object, as Spark ignores content after a top-level record."""
    wrapped = concat(lit('{"value":'), "text", lit("}"))
    return from_json(wrapped, f"value {sql_type}, flaw string", _READ_OPTIONS)

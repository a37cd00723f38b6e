"""Readers and writers for the exchange formats: JSON for tracks and XML for artists.

"First" and "last" rules order records by ``ordinal``. If a delivery has no ordinals, its records
are numbered from 0 in file order. A location that ends in ``.parquet`` is read as a table instead.

Parsing is slow and every job reads its input several times, so parsed records are materialized.
Jobs that pass rows downstream also keep undeclared fields; see :mod:`~tunemart.sources.undeclared`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, left, lit, when

from tunemart.functions.numbers import decimal_comma_to_dot, parse_number, parse_integer
from tunemart.operators.numbering import number_rows
from tunemart.schemas import RAW_ARTISTS, RAW_TRACKS, Schema, conform_to_schema
from tunemart.sources import json_files, xml_files
from tunemart.sources.json_files import (
    MALFORMED,
    Layout,
    read_json_records,
    write_json_records,
)
from tunemart.sources.positions import POSITION
from tunemart.sources.scratch import as_result, scratch_scope
from tunemart.sources.store import get_current_folder, read_table
from tunemart.sources.undeclared import UNDECLARED
from tunemart.sources.wide_rows import for_wide_rows
from tunemart.sources.xml_files import read_xml_rows

# Track column name -> JSON field name, where the two differ.
JSON_FIELD_NAMES = {
    "swear_it": "swear_IT",
    "swear_en": "swear_EN",
    "streams_1month": "streams@1month",
}

_NUMERIC_TYPES = ("int", "bigint", "double")
_NOT_FINITE = ["NaN", "nan", "Infinity", "+Infinity", "-Infinity", "inf", "-inf"]
# Fast path: for these formats a cast gives the same result as the general parsers, much faster.
_PLAIN_WHOLE = r"\A-?[0-9]{1,15}\z"
_PLAIN_DECIMAL = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"
_MAX_EXCERPT_LENGTH = 500
_OPTIONAL_COLUMNS = (MALFORMED, UNDECLARED)


class DeliveryError(ValueError):
    """Raised when a delivery cannot be read without losing or reordering records."""


def scan_tracks(
    spark: SparkSession,
    location: str,
    layout: Layout = "detect",
    schema: Schema = RAW_TRACKS,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Read JSON track records with their file positions, including malformed records.

    Exporters format numbers in many ways, such as ``2020.0``, ``"7"``, ``"3,5"`` or ``true``, so
    measures are read as strings and then cast. Non-numeric values become null.
    """
    measures = {
        name: _parse_measure(name, schema[name])
        for name in schema
        if name != "ordinal" and schema[name] in _NUMERIC_TYPES
    }
    json_schema = {
        JSON_FIELD_NAMES.get(name, name): "string" if name in measures else sql_type
        for name, sql_type in schema.items()
    }

    def rename_and_cast(records: DataFrame) -> DataFrame:
        renamed = records.withColumnsRenamed(
            dict(zip(json_schema, schema, strict=True))
        )
        return renamed.withColumns(measures)

    return read_json_records(
        spark, location, json_schema, layout, keep_undeclared, rename_and_cast
    )


def read_tracks(
    spark: SparkSession,
    location: str,
    layout: Layout = "detect",
    schema: Schema = RAW_TRACKS,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Read tracks with their ordinals, failing on malformed records instead of dropping them."""
    if is_parquet_table(location):
        pack_columns = json_files.columns_as_undeclared if keep_undeclared else None
        return _conform_table(read_table(spark, location), schema, pack_columns)
    return with_ordinals(scan_tracks(spark, location, layout, schema, keep_undeclared))


def write_tracks(tracks: DataFrame, location: str) -> str:
    """Overwrite ``location`` with tracks as JSON Lines and return the output folder."""
    with for_wide_rows(tracks.sparkSession):
        return write_json_records(tracks.withColumnsRenamed(JSON_FIELD_NAMES), location)


def read_written_tracks(tracks: DataFrame, location: str) -> DataFrame:
    """Read back the declared columns of ``tracks`` from the output of :func:`write_tracks`."""
    spark = tracks.sparkSession
    declared_df = tracks.drop(UNDECLARED)
    reader = spark.read.schema(declared_df.withColumnsRenamed(JSON_FIELD_NAMES).schema)
    return reader.json(get_current_folder(spark, location)).toDF(*declared_df.columns)


@scratch_scope()
def scan_artists(
    spark: SparkSession,
    location: str,
    schema: Schema = RAW_ARTISTS,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Read XML artist rows with their file positions."""
    return as_result(
        read_xml_rows(spark, location, schema, keep_undeclared=keep_undeclared)
    )


def read_artists(
    spark: SparkSession,
    location: str,
    schema: Schema = RAW_ARTISTS,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Read artists with their ordinals, failing on malformed rows."""
    if is_parquet_table(location):
        pack_columns = xml_files.columns_as_undeclared if keep_undeclared else None
        return _conform_table(read_table(spark, location), schema, pack_columns)
    return with_ordinals(scan_artists(spark, location, schema, keep_undeclared))


def with_ordinals(records: DataFrame) -> DataFrame:
    """Validate records and number them in file order if none has an ordinal; raise if mixed."""
    records, (n_records, n_with_ordinal) = validate_records(
        records, count("*"), count("ordinal")
    )
    if n_with_ordinal == n_records:
        return records.drop(POSITION)
    if n_with_ordinal:
        raise DeliveryError(
            f"{n_with_ordinal} of {n_records} records have an ordinal; either all must, or none."
        )
    return number_rows(records, "ordinal", POSITION, start=0).drop(POSITION)


def validate_records(records: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
    """Raise if any scanned record is malformed, and compute ``aggregates`` in the same pass.

    The malformed-record column is dropped, as is the undeclared-fields column if it is all null.
    """
    malformed, undeclared = (
        name if name in records.columns else lit(None) for name in _OPTIONAL_COLUMNS
    )
    excerpt = concat(
        col(POSITION)["file"], lit(": "), left(malformed, lit(_MAX_EXCERPT_LENGTH))
    )
    error_sample, n_undeclared, *results = records.agg(
        F.min(excerpt), count(undeclared), *aggregates
    ).first()
    if error_sample:
        raise DeliveryError(f"Malformed record in {error_sample}")
    return (
        records.drop(MALFORMED) if n_undeclared else records.drop(*_OPTIONAL_COLUMNS)
    ), results


def is_parquet_table(location: str) -> bool:
    """Return whether ``location`` refers to a Parquet table rather than raw delivery files."""
    return location.rstrip("/").endswith(".parquet")


def _conform_table(
    df: DataFrame,
    schema: Schema,
    pack_columns: Callable[[Sequence[str], bool], Column] | None,
) -> DataFrame:
    """Conform a table to the schema; ``pack_columns`` keeps extra columns as undeclared fields."""
    known_cols = {name.lower() for name in [*schema, UNDECLARED]}
    if pack_columns and (
        extra_cols := [name for name in df.columns if name.lower() not in known_cols]
    ):
        df = df.withColumn(
            UNDECLARED, pack_columns(extra_cols, UNDECLARED in df.columns)
        )
    return conform_to_schema(
        df,
        schema,
        keep=[UNDECLARED] if pack_columns and UNDECLARED in df.columns else [],
    )


def _parse_measure(name: str, sql_type: str) -> Column:
    text = col(name)
    if sql_type == "double":
        fast_path = when(
            text.rlike(_PLAIN_DECIMAL) | text.isin(_NOT_FINITE), text.try_cast("double")
        )
        return fast_path.otherwise(parse_number(decimal_comma_to_dot(text)))
    plain_integer = when(text.rlike(_PLAIN_WHOLE), text.try_cast("bigint"))
    fast_path = plain_integer.when(
        text.isin("true", "false"), (text == "true").cast("bigint")
    )
    return fast_path.otherwise(parse_integer(decimal_comma_to_dot(text))).try_cast(
        sql_type
    )

"""Validate tracks against the song table's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, isnull, length, size, when

from tunemart.functions.numbers import is_number
from tunemart.functions.text import WAREHOUSE_NULL_TOKENS, clean_text
from tunemart.operators.rows import split_rows
from tunemart.schemas import MAX_ID_LENGTH, MAX_NAME_LENGTH


def validate_tracks(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tracks, unmodified, into valid and rejected rows; rejects also get ``broken_rules``."""
    track_id, title, duration = (
        clean_text(name, WAREHOUSE_NULL_TOKENS)
        for name in ("id", "title", "duration_ms")
    )
    violations = {
        "id_missing": track_id.isNull(),
        "title_missing": title.isNull(),
        "duration_missing": duration.isNull(),
        "streams_missing": isnull("streams_1month"),
        "id_too_long": length(track_id) > MAX_ID_LENGTH,
        "title_too_long": length(title) > MAX_NAME_LENGTH,
        "duration_unreadable": ~is_number(duration),
    }
    failed_rules = array_compact(
        array([when(is_violated, rule) for rule, is_violated in violations.items()])
    )
    checked = tracks.withColumn("broken_rules", failed_rules)
    splits = split_rows(
        checked, {"refused": size("broken_rules") > 0}, default="accepted"
    )
    return splits["accepted"].drop("broken_rules"), splits["refused"]

"""Profile raw artist data. All rows are counted, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, isnotnull, lit, year

from tunemart.functions.columns import alias_columns
from tunemart.functions.dates import age, parse_iso_date
from tunemart.functions.numbers import rounded_percentage
from tunemart.functions.text import ARTIST_NULL_TOKENS, clean_text
from tunemart.operators.joins import union_all
from tunemart.operators.profiling import table_summary, value_counts, word_counts
from tunemart.operators.rows import top_rows
from tunemart.plans.profiling.metrics import unpivot_metrics
from tunemart.schemas import AS_OF_YEAR, text_columns

COUNTED_COLUMNS = ("gender", "region", "country", "nationality")


def profile_artists(
    artists: DataFrame, as_of_year: int = AS_OF_YEAR, top_places: int = 20
) -> DataFrame:
    """Compute missing-value metrics, frequency tables, mean age and the complete timeline count.

    A timeline is complete if both the birth date and the career start date are valid.
    """
    cleaned = clean_text_columns(artists)
    missing_metrics = {
        "missing_count": "n_missing",
        "missing_percent": rounded_percentage("n_missing", "n_rows"),
    }
    birth_date = parse_iso_date("birth_date")
    active_start = parse_iso_date("active_start")
    overall_metrics = {
        "rows": count("*"),
        "mean_age": avg(age(birth_date, as_of_year)),
        "full_timeline": count_if(birth_date.isNotNull() & active_start.isNotNull()),
    }
    has_value = isnotnull("value")
    place_counts = value_counts(cleaned, ["birth_place"]).where(has_value)
    frequencies = union_all(
        [
            value_counts(cleaned, COUNTED_COLUMNS).where(
                has_value | (col("column_name") == "gender")
            ),
            place_counts.orderBy(desc("n_rows"), "value").limit(top_places),
        ]
    )
    return union_all(
        [
            unpivot_metrics(table_summary(cleaned), missing_metrics, "column_name"),
            unpivot_metrics(
                cleaned.agg(*alias_columns(overall_metrics)),
                {name: name for name in overall_metrics},
            ),
            frequencies.toDF("metric", "item", "value"),
        ]
    )


def description_top_words(artists: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words in artist descriptions."""
    counts = word_counts(clean_text_columns(artists), "description")
    return top_rows(counts, [desc("occurrences"), "word"], n).select(
        "position", *counts.columns
    )


def artist_age_by_region(artists: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Compute artist age statistics and mean career start year, per region and overall."""
    careers = clean_text_columns(artists).select(
        "region",
        age(parse_iso_date("birth_date"), as_of_year).alias("age"),
        year(parse_iso_date("active_start")).alias("start_year"),
    )
    measures = {
        "n_artists": count("*"),
        "n_with_age": count("age"),
        "mean_age": avg("age"),
        "min_age": F.min("age"),
        "max_age": F.max("age"),
        "mean_start_year": avg("start_year"),
    }
    by_region = careers.where(isnotnull("region")).groupBy("region")
    return union_all(
        groups.agg(lit(level).alias("level"), *alias_columns(measures))
        for level, groups in (("region", by_region), ("all", careers))
    ).select("level", "region", *measures)


def clean_text_columns(artists: DataFrame) -> DataFrame:
    """Select and trim the text columns, converting blanks and null tokens to null."""
    return artists.select(
        [
            clean_text(name, ARTIST_NULL_TOKENS).alias(name)
            for name in text_columns(artists)
        ]
    )

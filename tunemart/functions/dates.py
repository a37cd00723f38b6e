"""Date and calendar column expressions.

Release dates are often incomplete, so they are encoded as a *date key*: the integer ``yyyymmdd``
with ``00`` for an unknown month or day, or -1 if the year is unknown. A key is not necessarily a
valid date.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    date_format,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    translate,
    try_element_at,
    try_make_timestamp_ntz,
    weekday,
    weekofyear,
    when,
)

from tunemart.functions.columns import ColumnOrName, as_column
from tunemart.functions.numbers import integer_divide

UNKNOWN_DATE_KEY = -1

# Maps each English month name to its season.
MONTH_SEASONS = {
    "January": "Winter",
    "February": "Winter",
    "March": "Spring",
    "April": "Spring",
    "May": "Spring",
    "June": "Summer",
    "July": "Summer",
    "August": "Summer",
    "September": "Autumn",
    "October": "Autumn",
    "November": "Autumn",
    "December": "Winter",
}

_PARTIAL_DATE_PATTERN = r"\A([0-9]{4})(?:([-/])([0-9]{1,2})(?:\2([0-9]{1,2}))?)?\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def make_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date from its parts; null if invalid or outside years 1 to 9999."""
    zero = lit(0)
    in_range = year.between(1, 9999) & month.between(1, 12) & (day > 0)
    timestamp = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(in_range, timestamp.cast("date"))


def parse_partial_date(text: ColumnOrName) -> dict[str, Column]:
    """Parse ``YYYY[-M[-D]]`` or ``YYYY/M[/D]`` into unvalidated date parts; null where missing."""
    groups = {"year": 1, "month": 3, "day": 4}
    return {
        part: nullif(regexp_extract(text, _PARTIAL_DATE_PATTERN, group), lit("")).cast(
            "int"
        )
        for part, group in groups.items()
    }


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in Y-m-d, Y/m/d, d-m-Y or d/m/Y format; return null otherwise."""
    year_first = regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1")
    return translate(
        regexp_substr(year_first, lit(_YEAR_FIRST_PATTERN)), "/", "-"
    ).try_cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format; return null otherwise."""
    return regexp_substr(text, lit(_ISO_DATE_PATTERN)).try_cast("date")


def valid_month(month: Column) -> Column:
    """Return the month if it is between 1 and 12, otherwise null."""
    return when(month.between(1, 12), month)


def month_name(month: Column) -> Column:
    """Return the English month name, or null for an invalid month."""
    return _lookup_month_label(month, list(MONTH_SEASONS))


def season(month: Column) -> Column:
    """Map a month to Winter (December to February), Spring, Summer or Autumn; null if invalid."""
    return _lookup_month_label(month, list(MONTH_SEASONS.values()))


def _lookup_month_label(month: Column, labels: Sequence[str]) -> Column:
    return try_element_at(lit(labels), valid_month(month))


def weekday_name(date: ColumnOrName) -> Column:
    """Return the weekday name, Monday to Sunday."""
    return date_format(date, "EEEE")


def date_key(year: Column, month: Column, day: Column) -> Column:
    """Build a date key from its parts, treating an invalid month or a negative day as unknown."""
    month_digits = coalesce(valid_month(month), lit(0))
    key = year.cast("bigint") * 10000 + month_digits * 100 + greatest(day, lit(0))
    return coalesce(key, lit(UNKNOWN_DATE_KEY))


def year_from_key(key: ColumnOrName) -> Column:
    """Extract the year from a date key; null if the date is unknown."""
    return when(as_column(key) > 0, integer_divide(key, 10000).try_cast("int"))


def month_from_key(key: ColumnOrName) -> Column:
    """Extract the month from a date key; null if the date or month is unknown."""
    return when(
        as_column(key) > 0, valid_month((integer_divide(key, 100) % 100).cast("int"))
    )


def day_from_key(key: ColumnOrName) -> Column:
    """Extract the day digits from a date key without validating them."""
    return (as_column(key) % 100).cast("int")


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a date key to a date; null if it is incomplete or invalid."""
    return make_valid_date(year_from_key(key), month_from_key(key), day_from_key(key))


def calendar_features(year: Column, month: Column, day: Column) -> dict[str, Column]:
    """Derive month features (given a year and valid month) and week features (given a valid date)."""
    known_month = when(year.isNotNull(), valid_month(month))
    date = make_valid_date(year, month, day)
    return {
        "month_name": month_name(known_month),
        "month_hierarchy": year.cast("bigint") * 100 + known_month,
        "quarter": ceil(known_month / 3).cast("int"),
        "the_day": weekday_name(date),
        "week_of_year": weekofyear(date),
    }


def calendar_attributes(year: Column, month: Column, day: Column) -> dict[str, Column]:
    """Return :func:`calendar_features` plus date dimension labels, such as ``Winter 2020``."""
    features = calendar_features(year, month, day)
    return {
        **features,
        "month": valid_month(month),
        "season": season(month),
        "season_year": concat(season(month), lit(" "), year),
        "month_year": concat(features["month_name"], lit(" "), year),
        "day_number": weekday(make_valid_date(year, month, day)) + 1,
    }


def age(birth_date: ColumnOrName, as_of_year: int) -> Column:
    """Return the age reached during ``as_of_year``."""
    return as_of_year - F.year(birth_date)


def age_band(birth_date: ColumnOrName, as_of_year: int) -> Column:
    """Bucket the age reached during ``as_of_year`` into a ten-year band, such as ``30-39``."""
    lower_bound = integer_divide(age(birth_date, as_of_year), 10) * 10
    return concat(
        lower_bound.cast("string"), lit("-"), (lower_bound + 9).cast("string")
    )

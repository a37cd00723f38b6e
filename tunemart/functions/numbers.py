"""Expressions for parsing numbers from dirty text and for exact integer division and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    signum,
    translate,
    try_divide,
    try_mod,
    when,
)

from tunemart.functions.columns import ColumnOrName, as_column

_DECIMAL_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_MAX_EXACT_DOUBLE = 2.0**53


def finite(number: ColumnOrName) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    value = as_column(number).cast("double")
    return when(F.abs(value) < math.inf, value)


def decimal_comma_to_dot(text: ColumnOrName) -> Column:
    """If the text contains a comma, convert it to a decimal point and drop dot group separators."""
    text = as_column(text)
    return when(text.contains(","), translate(text, ",.", ".")).otherwise(text)


def is_number(text: ColumnOrName) -> Column:
    """Return true for a decimal number with optional padding, sign, decimal point and exponent."""
    return as_column(text).rlike(_DECIMAL_NUMBER_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a double, returning null if it fails :func:`is_number` or overflows."""
    return finite(_extract_number_text(text).try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse text as in :func:`parse_number` and truncate to bigint; return null on overflow."""
    number_text = _extract_number_text(text)
    as_double = number_text.try_cast("double")
    as_decimal = number_text.try_cast("decimal(38,18)")
    fits_in_double = F.abs(as_double) < _MAX_EXACT_DOUBLE
    return when(fits_in_double, as_double.try_cast("bigint")).otherwise(
        as_decimal.try_cast("bigint")
    )


def _extract_number_text(text: ColumnOrName) -> Column:
    return nullif(regexp_extract(text, _DECIMAL_NUMBER_PATTERN, 1), lit(""))


def wide(whole_number: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that multiplication stays exact."""
    return as_column(whole_number).cast("decimal(38,0)")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide integers and round half away from zero to two decimals; null if the divisor is 0.

    Uses integer arithmetic because floating-point error can round an exact half the wrong way.
    """
    numerator = wide(dividend)
    denominator = wide(divisor)
    scaled_num = 200 * F.abs(numerator) + F.abs(denominator)
    scaled_denom = 2 * F.abs(denominator)
    hundredths = try_divide(
        scaled_num - try_mod(scaled_num, scaled_denom), scaled_denom
    )
    sign = (signum(numerator) * signum(denominator)).cast("int")
    return (sign * hundredths).cast("double") / 100


def rounded_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(100 * wide(part), total)


def ceiling_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` for counts, rounded up to two decimals (1 of 3 is 33.34)."""
    total = as_column(total)
    return integer_divide(10000 * wide(part) + total - 1, total) / 100

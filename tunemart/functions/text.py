"""Text expressions. Whitespace, letters and digits follow the Unicode definitions."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    create_map,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    try_element_at,
    when,
)

from tunemart.functions.columns import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Placeholder strings treated as null at each pipeline stage.
TRACK_NULL_TOKENS = ("nan", "n/a", "null", "none")
ARTIST_NULL_TOKENS = ("none", "nan")
WAREHOUSE_NULL_TOKENS = ("na", "nan", "n/a", "null", "none")
LOADER_NULL_TOKENS = ("null",)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace; Spark's built-in ``trim`` strips only spaces."""
    return btrim(text, lit(WHITESPACE))


def has_value(text: ColumnOrName, null_tokens: Sequence[str] = ()) -> Column:
    """Return false for blank text or a null token (ignoring case and padding); null for null."""
    token_pattern = "|".join(map(re.escape, null_tokens))
    return regexp_like(text, lit(rf"(?iU)\A(?!\s*+(?:{token_pattern})?\s*+\z)"))


def is_empty(text: ColumnOrName, null_tokens: Sequence[str] = ()) -> Column:
    """Return true if the text is null, blank or a null token. The result is never null."""
    return ~has_value(text, null_tokens).eqNullSafe(True)


def null_if_empty(text: ColumnOrName, null_tokens: Sequence[str] = ()) -> Column:
    """Convert blank text and null tokens to null, leaving other values unchanged."""
    return when(has_value(text, null_tokens), as_column(text))


def clean_text(text: ColumnOrName, null_tokens: Sequence[str] = ()) -> Column:
    """Convert blank text and null tokens to null, and trim other values."""
    return when(has_value(text, null_tokens), trim(text))


def warehouse_text(text: ColumnOrName) -> Column:
    """Trim text for the warehouse, converting blanks and ``WAREHOUSE_NULL_TOKENS`` to null."""
    return clean_text(text, WAREHOUSE_NULL_TOKENS)


def match_key(text: ColumnOrName) -> Column:
    """Normalize a name for matching: trim it, lowercase it and convert blanks to null."""
    return lower(clean_text(text))


def normalize_line_endings(text: ColumnOrName) -> Column:
    """Convert CRLF and lone CR to LF."""
    return regexp_replace(text, "\r\n?", "\n")


def recode(text: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Look up the lowercased text in ``aliases``, leaving unmapped values unchanged."""
    alias_map = create_map(*(lit(item) for pair in aliases.items() for item in pair))
    return coalesce(try_element_at(alias_map, lower(text)), text)


def tokenize_words(text: ColumnOrName) -> Column:
    """Extract lowercased tokens of two or more letters, digits or underscores, in order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct lowercased alphanumeric tokens, sorted."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(transform(tokens, lower)))


def parse_name_list(text: ColumnOrName) -> Column:
    """Parse comma-separated names into an array, removing brackets, quotes and blank entries."""
    names = split(translate(text, "[]'\"", ""), ",")
    return array_remove(transform(names, trim), "")


def text_stats(text: ColumnOrName) -> dict[str, Column]:
    """Compute statistics on whitespace-separated tokens and non-blank lines; null gives zeros."""
    non_null_text = coalesce(text, lit(""))
    tokens = regexp_extract_all(non_null_text, lit(r"(?U)\S+"), 0)
    n_tokens = size(tokens)
    n_lines = regexp_count(non_null_text, lit(r"(?U)\S[^\n]*"))
    n_characters = length(concat_ws("", tokens))
    return {
        "n_tokens": n_tokens,
        "n_sentences": n_lines,
        "char_per_tok": n_characters / greatest(n_tokens, lit(1)),
        "avg_token_per_clause": n_tokens / greatest(n_lines, lit(1)),
    }

"""Detect licences by sentence matching.

Each sentence is normalised and mapped to the identifier of a known licence sentence. Ordered rules
then match the sequences of identifiers that make up a licence. See German, Manabe and Inoue,
"A sentence-matching method for automatic license identification of source code files" (ASE 2010).

The scan is a single projection using built-in Spark functions and requires no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from tunemart.functions.columns import any_of
from tunemart.llm.documents import text_or_empty
from tunemart.llm.license_rules import (
    ADDITIONAL_GRANT_PATTERN,
    GRANT_PATTERN,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    SPDX_ALIASES,
    SYNONYMS,
    LicenseRule,
)

# Identifier for a run of unrecognised sentences.
OTHER_SENTENCE_ID = "other"

# Notices are line-wrapped, so a sentence ends only at punctuation or a blank line. The punctuation
# in "v. 2.0" and "License: MIT" is not a sentence boundary.
_SENTENCE_END_PATTERN = (
    r"(?i)[.!?:](?<!\bv\.|licen[cs]e:|identifier:)[\"')]*\s|\n[^\p{L}\p{N}\n]*+\n"
)
# A tag such as "License: MIT" is a separate sentence, up to the end of the line or a trailing remark.
_LICENSE_TAG_PATTERN = (
    r"(?i)licen[cs]e(?:-identifier:[^\n]++|:[^\n](?:(?! -+ | \((?!or ))[^\n;])*+)"
)
# Match each licence in an SPDX expression such as "(MIT OR GPL-2.0+ WITH Some-exception)".
_SPDX_OPERAND_PATTERN = (
    r"[ \t(]*+(\w(?:[\w.:-]*\w)?(?:\+| or later)?)(?: with [\w.-]+)?[ \t)]*+"
)
_SPDX_LICENSE_PATTERN = (
    rf"(?i)(?:licen[cs]e-identifier:|\G(?!\A)(?:or|and)\b){_SPDX_OPERAND_PATTERN}"
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``licenses`` and ``sentence_ids`` for every row.

    ``licenses`` lists the distinct licences in rule order, and ``sentence_ids`` lists the known
    sentences in text order. Both are empty if the text is null, empty or has no notice. Rows are
    processed independently, and notices are detected anywhere in the text. Every identifier in an
    SPDX tag is reported, known or not, as is each part of a dual licence.
    If ``stems`` is given, only sentences whose lowercase text contains a stem are classified. By
    default, no sentence that could match is skipped.
    """
    if stems is None:
        stems = LEGAL_STEMS if sentence_patterns == SENTENCE_PATTERNS else [""]

    def has_legal_stem(text: Column) -> Column:
        return exists(
            array(lower(text)), lambda lowered: any_of(map(lowered.contains, stems))
        )

    def get_sentence_ids(sentence: Column) -> Column:
        clauses = transform(
            array(_normalise_sentence(lower(sentence))), _split_grant_clauses
        )[0]
        clause_ids = transform(
            clauses, lambda clause: _classify_sentence(clause, sentence_patterns)
        )
        return (
            when(~has_legal_stem(sentence), array(lit(OTHER_SENTENCE_ID)))
            .when(sentence.rlike(_SPDX_LICENSE_PATTERN), _extract_spdx_ids(sentence))
            .otherwise(clause_ids)
        )

    segments = split(
        regexp_replace(text_or_empty(), _LICENSE_TAG_PATTERN, ". $0. "),
        _SENTENCE_END_PATTERN,
    )
    # Drop bullets and clause numbers, which are not sentences.
    sentences = F.filter(segments, lambda sentence: sentence.rlike(r"\p{L}{2}"))
    empty_array = array().cast("array<string>")
    ids = when(
        has_legal_stem(text_or_empty()), flatten(transform(sentences, get_sentence_ids))
    )
    classified_docs = docs.select("doc_id", ids.otherwise(empty_array).alias("ids"))
    sentence_ids = array_remove("ids", OTHER_SENTENCE_ID)
    licenses = when(size(sentence_ids) > 0, _apply_rules(col("ids"), rules))
    return classified_docs.select(
        "doc_id",
        licenses.otherwise(empty_array).alias("licenses"),
        sentence_ids.alias("sentence_ids"),
    )


def _normalise_sentence(sentence: Column) -> Column:
    plus_expanded = regexp_replace(sentence, r"(?<=\d)\+", " or later")
    without_periods = regexp_replace(plus_expanded, r"(?<!\d)\.|\.(?!\d)", " ")
    cleaned = trim(regexp_replace(without_periods, r"[^\p{L}\p{N}.©]+", " "))
    return reduce(
        lambda text, synonym: regexp_replace(text, *synonym), SYNONYMS.items(), cleaned
    )


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    matches = (
        when(sentence.rlike(pattern), name)
        for name, pattern in sentence_patterns.items()
    )
    return coalesce(*matches, lit(OTHER_SENTENCE_ID))


def _split_grant_clauses(sentence: Column) -> Column:
    """Split a normalised sentence into one clause per granted licence."""
    clauses = split(
        regexp_replace(sentence, ADDITIONAL_GRANT_PATTERN, "\nlicensed under "), "\n"
    )
    return when(sentence.rlike(GRANT_PATTERN), clauses).otherwise(array(sentence))


def _extract_spdx_ids(tag: Column) -> Column:
    alias_map = create_map(
        [lit(item) for pair in SPDX_ALIASES.items() for item in pair]
    )

    def to_sentence_id(raw_name: Column) -> Column:
        name = regexp_replace(raw_name, "(?i) or later", "+")
        canonical_name = coalesce(try_element_at(alias_map, lower(name)), name)
        return concat(lit("spdx:"), canonical_name)

    return transform(
        regexp_extract_all(tag, lit(_SPDX_LICENSE_PATTERN), 1), to_sentence_id
    )


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order, each to the sentences not consumed by earlier rules."""

    def make_state(remaining: Column, licenses: Column) -> Column:
        return struct(remaining.alias("left"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = acc["left"]
        licenses = acc["found"]
        pattern = rule[1]
        wildcard_matches = when(
            rule[0] == "*", regexp_extract_all(remaining, pattern, 1)
        )
        updated_licenses = concat(licenses, wildcard_matches.otherwise(array(rule[0])))
        next_state = make_state(
            regexp_replace(remaining, pattern, lit("<>")), updated_licenses
        )
        return when(rlike(remaining, pattern), next_state).otherwise(acc)

    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    sequence = regexp_replace(
        sequence, f"(?:<{OTHER_SENTENCE_ID}>)++", f"<{OTHER_SENTENCE_ID}>"
    )
    initial_state = make_state(sequence, array().cast("array<string>"))
    rule_array = lit([[rule.license, _build_rule_pattern(rule)] for rule in rules])
    return array_distinct(aggregate(rule_array, initial_state, apply_rule)["found"])


def _build_rule_pattern(rule: LicenseRule) -> str:
    subpatterns = (
        f"(?:<{re.escape(name.removesuffix('?'))}>)" + "?" * name.endswith("?")
        for name in rule.sentences.split()
    )
    return "".join(subpatterns).replace(r"\*", "([^>]+)")

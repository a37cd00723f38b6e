"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions matched against a normalised sentence: lowercased,
with punctuation replaced by single spaces (except dots in version numbers) and ``SYNONYMS`` applied.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the identifiers of the consecutive sentences that grant it.

    An identifier ending in ``?`` is optional. One ending in ``*`` matches any identifier with that
    prefix, and a licence of ``*`` then resolves to the matched suffix.
    """

    license: str
    sentences: str


# Prefilter: sentences containing none of these stems are skipped before normalisation. Any wording
# that a pattern below accepts, including via ``SYNONYMS``, must have a stem within one of its words.
LEGAL_STEMS = (
    "licen",
    "under",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "liable",
    "public",
    "software",
    "subject",
    "package",
    "gpl",
)

# Maps equivalent wordings to the canonical form used by the patterns.
SYNONYMS = {
    r"licenc": "licens",
    r"\b(?:released|distributed|published|provided|(?:made )?available) under\b": "licensed under",
    r"\b(?:redistribute|modify) it under\b": "licensed under",
    r"\bunder the terms (?:and conditions )?of\b": "under",
    r"\bunder(?: (?:both|either)(?: of)?)?(?: the| an?)?\b": "under",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"(?<= )mozilla public license\b": "mpl",
    r"(?<= )eclipse public license\b": "epl",
    r"\bserver side public license\b": "sspl",
    r"(?<= )boost software license\b": "bsl",
    r"\bcreative commons\b": "cc",
    r"\battribution\b": "by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:s|atives|ative works)\b": "nd",
    r"(?:(?<=gpl)| )(?:version|ver|v) ?(?=\d)": " ",
}

_GRANT_PREFIX = r"\b(?:licensed under|license identifier|^license) "
_FSF_CLAUSE = r"(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = r"\b.*\b(?:or later|any later version)"
# Suffix required to disambiguate licence names that could also refer to an institution.
_NAME_END = r"(?: licenses?\b| see\b| at your\b|$)"

_GNU_VERSIONS = [
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "2.0"),
    ("LGPL", "3.0"),
]
_GNU_VERSIONS += [("AGPL", "3.0")]
_OTHER_VERSIONS = [
    ("Artistic", "1.0"),
    ("Artistic", "2.0"),
    ("BSL", "1.0"),
    ("EPL", "1.0"),
]
_OTHER_VERSIONS += [("EPL", "2.0"), ("SSPL", "1.0")]
_CC_TERMS = ["BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY"]
_CC_VERSIONS = ["2.0", "3.0", "4.0"]


def _version_pattern(version: str) -> str:
    return version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?") + r"(?![.\d])"


# Patterns for licences that a single sentence can grant by name, keyed by SPDX identifier.
_NAME_PATTERNS = {
    **{
        f"{family}-{version}-{scope}": (
            f"{family.lower()} {_FSF_CLAUSE}{_version_pattern(version)}{suffix}"
        )
        for family, version in _GNU_VERSIONS
        for scope, suffix in (("or-later", _OR_LATER), ("only", ""))
    },
    **{
        f"CC-{terms}-{version}": f"cc {terms.lower().replace('-', ' ')} {_version_pattern(version)}"
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
    "CC0-1.0": r"(?:cc )?(?:cc0|cc zero)\b",
    "Apache-2.0": rf"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
    "MPL-2.0": rf"mpl {_version_pattern('2.0')}",
    **{
        f"{family}-{version}": f"{family.lower()} (?:license )?{_version_pattern(version)}"
        for family, version in _OTHER_VERSIONS
    },
    "MIT-0": r"mit (?:0|no by)\b",
    **{name: rf"{name.lower()}{_NAME_END}" for name in ("MIT", "ISC", "Zlib")},
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "Unlicense": r"unlicense\b",
}

# Opening lines of full licence texts, and sentences unique to one such text.
_FULL_TEXT_PATTERNS = {
    "GPL-2.0-only": r"^gpl 2 june 1991",
    "GPL-3.0-only": r"^gpl 3 29 june 2007",
    "LGPL-2.0-only": r"^lgpl 2 june 1991",
    "LGPL-2.1-only": r"^lgpl 2\.1 february 1999",
    "LGPL-3.0-only": r"^lgpl 3 29 june 2007|^this version of the lgpl incorporates the terms",
    "AGPL-3.0-only": r"^agpl 3 19 november 2007",
    "Apache-2.0": r"^apache license 2\.0 january 2004",
    "Artistic-1.0": r"intent of this document is to state the conditions under which a package may",
    "Artistic-2.0": r"license establishes the terms under which a given free software package may",
    "BSL-1.0": r"^boost software license 1\.0 august 17th 2003",
    "EPL-1.0": r"^eclipse public license 1\.0\b",
    "EPL-2.0": r"^eclipse public license 2\.0\b",
    "MPL-2.0": r"^mozilla public license 2\.0$",
}

_NEGATION_PATTERN = (
    r"(?:\b(?:not|never|no longer|isn t|aren t) (?:be |been )?|^(?:nothing|none|no part) .*)"
    r"(?:licensed under|(?:released |placed )?in(?:to)? the public)"
)

# A sentence that grants a licence is split at each additional licence it names.
GRANT_PATTERN = rf"^(?!.*?{_NEGATION_PATTERN}).*?{_GRANT_PREFIX}"
ADDITIONAL_GRANT_PATTERN = (
    r" (?:or|and|and or)(?: at your option)?(?: under)?(?: the| an?)? "
    rf"(?={'|'.join(_NAME_PATTERNS.values())})"
)

# Known sentences keyed by identifier, worded as in the public licence texts. The first match wins.
SENTENCE_PATTERNS = {
    "denial": _NEGATION_PATTERN,
    **{f"text:{name}": pattern for name, pattern in _FULL_TEXT_PATTERNS.items()},
    **{
        f"names:{name}": _GRANT_PREFIX + pattern
        for name, pattern in _NAME_PATTERNS.items()
    },
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "bsd-permission": r"redistribution and use in source and binary forms with or without "
    r"modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "mpl-subject": r"this source code form is subject to the terms of the mpl 2\.0",
    "unlicense-release": r"this is free and unencumbered software released into the public domain",
    "public-domain": r"\b(?:released|dedicated|placed|is) (?:in|to|into) the public domain",
    "as-is": r"software is provided as is\b|^(?>.*?software is provided by ).+ as is\b",
    "no-liability": r"^(?>.*?\bin no event shall ).+ be liable\b",
    "other-grant": r"^(?>.*?\blicensed under ).+(?:license|gpl)\b|\blicensed under [al]?gpl\b",
    "rights-reserved": r"\ball rights reserved\b",
    "copyright": r"^(?:copyright|©) .*\b(?:19|20)\d\d\b",
}

_BSD_PREFIX = "rights-reserved? bsd-permission bsd-source bsd-binary"

# Rules are applied in order and consume the sentences they match, so longer sequences come first.
# A copyright holder's name such as "Example Inc." may split the endorsement clause in two.
RULES = (
    LicenseRule(
        "BSD-4-Clause", f"{_BSD_PREFIX} bsd-advertising other? bsd-endorsement"
    ),
    LicenseRule("BSD-3-Clause", f"{_BSD_PREFIX} other? bsd-endorsement"),
    LicenseRule("BSD-2-Clause", _BSD_PREFIX),
    LicenseRule("MIT", "mit-permission mit-notice as-is? no-liability?"),
    LicenseRule("MIT-0", "mit-permission as-is no-liability?"),
    LicenseRule("ISC", "isc-permission as-is? no-liability?"),
    LicenseRule("MPL-2.0", "mpl-subject"),
    LicenseRule("Unlicense", "unlicense-release"),
    LicenseRule("Zlib", "zlib-permission zlib-origin"),
    LicenseRule("*", "text:*"),
    *(LicenseRule(name, f"names:{name}") for name in _NAME_PATTERNS),
    LicenseRule("*", "spdx:*"),
    LicenseRule("LicenseRef-Public-Domain", "public-domain"),
    LicenseRule("LicenseRef-Unrecognized", "other-grant"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "rights-reserved"),
)

# Maps lowercase SPDX identifiers, including deprecated ones, to their current canonical form. Any
# other identifier is reported as written.
SPDX_ALIASES = {name.lower(): name for name in _NAME_PATTERNS} | {
    f"{family.lower()}-{version}{plus}": f"{family}-{version}-{scope}"
    for family, version in _GNU_VERSIONS
    for plus, scope in (("", "only"), ("+", "or-later"))
}

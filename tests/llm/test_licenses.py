"""Tests for license detection by ordered sentence matching. All copyright holders are fictional."""

from fnmatch import fnmatchcase

import regex

from tests.compare import assert_rows, run_sql
from tests.llm.corpora import make_documents
from tunemart.llm import license_rules, licenses, queries
from tunemart.llm.license_rules import LicenseRule
from tunemart.llm.licenses import scan_licenses

BSD_PERMISSION = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright\n * notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used to
 * endorse or promote products derived from this software without prior written permission."""
MIT = """# Copyright (c) 2020 Ann Example
#
# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version."""

NOTICES = {
    "\n * ".join(
        [
            "All rights reserved.",
            BSD_PERMISSION,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
        ]
    ): ["BSD-3-Clause"],
    "\n * ".join([BSD_PERMISSION, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE]): [
        "BSD-2-Clause"
    ],
    "\n * ".join([BSD_PERMISSION, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE]): [],
    " ".join(
        [BSD_PERMISSION, BSD_SOURCE_CLAUSE, "Only on Sundays.", BSD_BINARY_CLAUSE]
    ): [],
    MIT: ["MIT"],
    f"{MIT}\n\nReleased under the MIT Licence.": ["MIT"],
    GPL_NOTICE: ["GPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under GPLv2. The pictures are available under CC BY-SA 3.0": [
        "GPL-2.0-only",
        "CC-BY-SA-3.0",
    ],
    "no full stop\nLICENSED UNDER THE APACHE LICENSE,\r\nVERSION 2.0.": ["Apache-2.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 licence.": [
        "CC-BY-NC-4.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main;": ["LGPL-2.1-or-later"],
    "Author: Ann Example\nLicense: MIT\nSome text": ["MIT"],
    "Released under the Example Friendly License.": ["LicenseRef-Unrecognized"],
    "© 2020 Example. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "This is not released under the MIT License.": [],
    "She studied at MIT, and has a driving license.": [],
    "Some words. " * 100_000 + "Released under the MIT License.": ["MIT"],
    "": [],
    None: [],
}


def test_detects_notices_and_handles_edge_cases(spark):
    rows = [*enumerate(NOTICES), (None, MIT), (None, MIT)]
    result_df = scan_licenses(make_documents(spark, rows)).select("doc_id", "licenses")
    assert_rows(result_df, [(doc_id, NOTICES[text]) for doc_id, text in rows])


def test_sentence_ids_preserve_document_order(spark):
    result = scan_licenses(make_documents(spark, [(1, MIT)])).first()
    assert result.sentence_ids == ["copyright", "mit-permission", "mit-notice", "as-is"]


def test_custom_sentence_patterns_and_rules(spark):
    patterns = {"share": "share this", "credit": "credit this"}
    rules = [LicenseRule("Both", "share other? credit"), LicenseRule("Share", "share")]
    texts = ["Share this. Be kind. Be brief. Credit this.", "Credit this! Share this!"]
    result_df = scan_licenses(
        make_documents(spark, enumerate(texts)), patterns, rules, stems=["this"]
    )
    assert_rows(result_df.select("doc_id", "licenses"), [(0, ["Both"]), (1, ["Share"])])


def test_stem_prefilter_does_not_change_results(spark):
    # These notices are synthetic.
    short_notices = {
        "Released under MIT.": ["MIT"],
        "Distributed under the terms of the MPL 2.0.": ["MPL-2.0"],
        "Available under BSD-3-Clause.": ["BSD-3-Clause"],
        "Released under ISC.": ["ISC"],
        "Released under CC\nBY 4.0": ["CC-BY-4.0"],
        "Published\n * under CC Zero.": ["CC0-1.0"],
        "Provided under the simplified BSD terms.": ["BSD-2-Clause"],
        "You may modify it under MIT.": ["MIT"],
        "This Source Code Form is subject to the terms of the MPL 2.0.": ["MPL-2.0"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy. "
        'The software is provided "as is".': ["MIT-0"],
        f"{BSD_PERMISSION} {BSD_SOURCE_CLAUSE} {BSD_BINARY_CLAUSE} No name may be used to endorse or promote products "
        "derived from this software.": ["BSD-3-Clause"],
        "This is not released under MIT.": [],
        "This is not in the public record.": [],
    }
    expected = short_notices | NOTICES
    docs = make_documents(spark, enumerate(expected))
    unfiltered_results = scan_licenses(docs, stems=[""]).orderBy("doc_id").collect()
    assert [row.licenses for row in unfiltered_results] == list(expected.values())
    assert scan_licenses(docs).orderBy("doc_id").collect() == unfiltered_results


def test_custom_patterns_do_not_require_default_stems(spark):
    docs = make_documents(spark, [(1, "Share this.")])
    result_df = scan_licenses(
        docs, {"share": "share this"}, [LicenseRule("Share", "share")]
    )
    assert result_df.first().licenses == ["Share"]


def test_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_license_scan_query_finds_exactly_the_dataset_licenses(spark, data_dir):
    license_by_phrase = {
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "the MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name
                for phrase, name in license_by_phrase.items()
                if phrase.lower() in text
            ),
        )
        for doc_id, text in run_sql(
            r"SELECT doc_id, regexp_replace(lower(text), '\s+', ' ', 'g') FROM documents",
            data_dir,
        )
    ]
    assert_rows(
        queries.license_scan(spark, data_dir).select("doc_id", "licenses"), expected
    )


def test_parses_compound_spdx_expressions_and_plus_suffix(spark):
    # These source file headers are synthetic.
    tag = "// SPDX-License-Identifier:"
    expected = {
        f"{tag} MIT OR Apache-2.0\nfn main() {{}}": {"MIT", "Apache-2.0"},
        f"{tag} (ISC AND MIT) OR CC0-1.0": {"ISC", "MIT", "CC0-1.0"},
        f"{tag} (GPL-2.0 WITH Some-exception) OR BSD-3-Clause": {
            "GPL-2.0-only",
            "BSD-3-Clause",
        },
        f"{tag} GPL-2.0+ OR MIT": {"GPL-2.0-or-later", "MIT"},
        f"{tag} LGPL-2.1 or later": {"LGPL-2.1-or-later"},
        f"{tag} ISC\nHarvard or MIT": {"ISC"},
        "Released under the GPLv3+.": {"GPL-3.0-or-later"},
        "Apache or MIT": set(),
    }
    results = (
        scan_licenses(make_documents(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(expected, (set(row.licenses) for row in results))) == expected


TAG = "SPDX-License-Identifier:"
HOLDERS = "Ann Example and " * 40
ADDITIONAL_NOTICES = {
    f"Author: Ann\nLicense: Apache-2.0 (see {'the file and ' * 30}the site)\nMore": [
        "Apache-2.0"
    ],
    f"Author: Ann\nLicense: Apache-2.0, as {'often and ' * 30}again said\nMore": [
        "Apache-2.0"
    ],
    "Author: Ann\nLicense: MIT (full text below)": ["MIT"],
    f"/* {TAG} EPL-2.0 */": ["EPL-2.0"],
    f"# {TAG} Zlib\n# {TAG} mit-0": ["Zlib", "MIT-0"],
    f"{TAG} MIT AND SSPL-1.0": ["MIT", "SSPL-1.0"],
    f"<!-- {TAG} (Made-Up-1.0 OR LicenseRef-Own)-->": ["Made-Up-1.0", "LicenseRef-Own"],
    "Licensed under the Apache License, Version 2.0 or the MIT License.": [
        "Apache-2.0",
        "MIT",
    ],
    "Available under either MIT or GPLv2, at your option.": ["GPL-2.0-only", "MIT"],
    "This is not licensed under the Apache License 2.0 or the MIT License.": [],
    "Nothing here is in the public domain.": [],
    f"Released under the {HOLDERS} Friends License.": ["LicenseRef-Unrecognized"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
    f'The software is provided by {HOLDERS} friends "as is".': ["MIT-0"],
    "  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n  This version of the GNU "
    "Lesser General Public License incorporates\nthe terms and conditions of version 3 of the GNU "
    "General Public\nLicense, supplemented by the additional permissions listed below.": [
        "LGPL-3.0-only"
    ],
    "The Artistic License 2.0\n\nPreamble\n\n"
    "This license establishes the terms under which a given "
    "free software\nPackage may be copied, modified, distributed, and/or redistributed.": [
        "Artistic-2.0"
    ],
    "The intent of this document is to state the conditions under which a\n"
    "Package may be copied.": ["Artistic-1.0"],
    "Apache License\nVersion 2.0, January 2004\n\nTERMS AND CONDITIONS": ["Apache-2.0"],
    "Mozilla Public License Version 2.0\n=====\n\n1. Definitions": ["MPL-2.0"],
}


def by_plain_matching(text):
    """Detect licenses with a pure-Python reference that uses the same patterns and rules."""
    sentence_ids = []
    delimited_text = regex.sub(licenses._LICENSE_TAG_PATTERN, r". \g<0>. ", text)
    for sentence in regex.split(licenses._SENTENCE_END_PATTERN, delimited_text):
        if spdx_matches := regex.findall(licenses._SPDX_LICENSE_PATTERN, sentence):
            names = (name.replace(" or later", "+") for name in spdx_matches)
            sentence_ids += [
                f"spdx:{license_rules.SPDX_ALIASES.get(name.lower(), name)}"
                for name in names
            ]
        elif regex.search(r"\p{L}{2}", sentence):
            expanded = regex.sub(r"(?<=\d)\+", " or later", sentence.lower())
            normalized = " ".join(
                regex.findall(r"(?:[\p{L}\p{N}©]|(?<=\d)\.(?=\d))+", expanded)
            )
            for synonym in license_rules.SYNONYMS.items():
                normalized = regex.sub(*synonym, normalized)
            if regex.search(license_rules.GRANT_PATTERN, normalized):
                normalized = regex.sub(
                    license_rules.ADDITIONAL_GRANT_PATTERN,
                    "\nlicensed under ",
                    normalized,
                )
            for clause in normalized.split("\n"):
                patterns = license_rules.SENTENCE_PATTERNS.items()
                matching_ids = (
                    name for name, pattern in patterns if regex.search(pattern, clause)
                )
                if (name := next(matching_ids, "other")) != "other" or sentence_ids[
                    -1:
                ] != ["other"]:
                    sentence_ids.append(name)
    detected, sentence_ids = [], [*sentence_ids, ""]
    for name, rule_pattern in license_rules.RULES:
        for start in range(len(sentence_ids)):
            end = start
            for token in rule_pattern.split():
                if fnmatchcase(sentence_ids[end], token.rstrip("?")):
                    end += 1
                elif not token.endswith("?"):
                    break
            else:
                detected.append(
                    sentence_ids[start].partition(":")[2] if name == "*" else name
                )
                sentence_ids[start:end] = [""] * (end - start)
    return list(dict.fromkeys(detected))


def test_detects_long_tags_arbitrary_spdx_ids_dual_licenses_and_full_texts(spark):
    results = (
        scan_licenses(make_documents(spark, enumerate(ADDITIONAL_NOTICES)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(ADDITIONAL_NOTICES, (row.licenses for row in results)))
        == ADDITIONAL_NOTICES
    )


def test_matches_reference_on_concatenated_notices(spark):
    notices = [
        text for text in NOTICES | ADDITIONAL_NOTICES if text and len(text) < 2000
    ]
    texts = [f"{first}\n\n{second}" for first in notices[::4] for second in notices]
    result_df = scan_licenses(make_documents(spark, enumerate(texts))).select(
        "doc_id", "licenses"
    )
    assert_rows(result_df, enumerate(map(by_plain_matching, texts)))

"""Tests for license detection based on sequences of sentence patterns."""

from outskirts.llm import jobs
from outskirts.llm.license_catalog import SENTENCE_PATTERNS, LicenseRule
from outskirts.llm.licenses import scan_licenses
from tests.llm import corpora

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice, and so on.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU {}General Public License as published by the Free Software Foundation; either version {} of the
License, or (at your option) any later version."""

CASES = [
    (
        f"Copyright (c) 2001 Example Inc. All rights reserved.\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_ENDORSEMENT_CLAUSE}",
        ["BSD-3-Clause"],
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"]),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause", "BSD-2-Clause"],
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, []),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + " * Commercial use needs a separate license.\n"
        + BSD_BINARY_CLAUSE,
        [],
    ),
    (GNU_NOTICE_TEMPLATE.format("", "2"), ["GPL-2.0-or-later"]),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU_NOTICE_TEMPLATE.format("Affero ", "3"), ["AGPL-3.0-or-later"]),
    ("Released under the GPLv3", ["GPL-3.0-only"]),
    ("Distributed under the GNU General Public License (GPL).", ["GPL"]),
    (
        "Distributed under the GNU General Public License (GPL), version 2.",
        ["GPL-2.0-only"],
    ),
    ("# SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not",
        ["MPL-2.0"],
    ),
    ("a heading without a mark\nRELEASED UNDER THE MIT LICENCE\nmore text", ["MIT"]),
    (
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        ["CC-BY-NC-SA-4.0"],
    ),
    ("Available under CC BY-SA 3.0. Code is licensed under MIT.", ["MIT", "CC-BY-SA"]),
    ("Some prose. All rights reserved. More prose.", ["All-Rights-Reserved"]),
    ("This is not licensed under the MIT License.", []),
    ("Licensed under the Apache License, Version 2.5.", []),
    ("She lost her driving license at MIT. Er kommt mit.", []),
    (corpora.random_text(1, 50_000) + ". Released under CC0.", ["CC0-1.0"]),
    *((text, []) for text in corpora.EDGE_CASE_TEXTS),
]


def test_detects_notices_and_full_license_texts(spark):
    actual = corpora.collect_by_id(
        scan_licenses(
            corpora.make_documents_from_texts(spark, [text for text, _ in CASES])
        )
    )
    assert [actual[doc_id]["licenses"] for doc_id in range(len(CASES))] == [
        names for _, names in CASES
    ]
    assert actual[4]["license_sentences"] == [
        "bsd_grant",
        "bsd_source",
        "unknown",
        "bsd_binary",
    ]
    assert [actual[doc_id]["license_category"] for doc_id in (0, 3, 15)] == [
        "permissive",
        None,
        "copyleft",
    ]


def test_detects_every_notice_without_license_keyword(spark):
    aliases_by_license = {
        "MIT": ["MIT", "Expat", "_MIT_"],
        "BSD-2-Clause": ["BSD-2-Clause", "2-clause BSD", "Simplified BSD"],
        "BSD-3-Clause": ["BSD 3-Clause", "3-clause BSD", "New BSD"],
        "Apache-2.0": ["Apache-2.0", "Apache2", "Apache Software v2"],
        "BSL-1.0": ["BSL-1.0"],
        "MPL-2.0": ["MPL 2.0", "MPLv2"],
        "EPL-2.0": ["EPL-2.0"],
        "GPL": ["GNU GPL"],
        "GPL-2.0-only": ["GPLv2"],
        "GPL-3.0-only": ["GPL-3.0"],
        "LGPL-2.1-only": ["LGPL 2.1"],
        "LGPL-3.0-only": ["LGPLv3"],
        "AGPL-3.0-only": ["AGPL-3.0"],
        "CC-BY": ["CC BY", "CC_BY", "CC\n * BY", "Creative Commons Attribution"],
        "CC0-1.0": ["CC0", "Creative Commons Zero"],
    }
    prefixes = [
        "Released under",
        "Distributed under the terms\n * of the",
        "Available under a",
        "Subject to",
    ]
    prefixes += ["GOVERNED BY THE"]
    cases = [
        (f"{prefix} {alias}.", [name])
        for name, aliases in aliases_by_license.items()
        for alias in aliases
        for prefix in prefixes
    ]
    actual = corpora.collect_by_id(
        scan_licenses(
            corpora.make_documents_from_texts(spark, [text for text, _ in cases])
        )
    )
    assert [
        (text, actual[doc_id]["licenses"]) for doc_id, (text, _) in enumerate(cases)
    ] == cases
    matched_patterns = {
        name for row in actual.values() for name in row["license_sentences"]
    }
    assert matched_patterns >= {
        name for name in SENTENCE_PATTERNS if name.endswith("_notice")
    }


def test_matches_minimal_disclaimer_and_ignores_ordinary_words(spark):
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose is granted."
    texts = [
        f'{grant} The software is provided "as is".',
        "Er kommt mit. An expat under mitigation. A simple reply.",
    ]
    actual = corpora.collect_by_id(
        scan_licenses(corpora.make_documents_from_texts(spark, texts))
    )
    assert (actual[0]["licenses"], actual[1]["license_sentences"]) == (["0BSD"], [])


def test_supports_custom_catalog(spark):
    rules = [
        LicenseRule("Both", "restricted", "first second+"),
        LicenseRule("One", "permissive", "first"),
    ]
    documents = corpora.make_documents_from_texts(
        spark, ["Clause A. Clause B. Clause B.", "Clause B. Clause A."]
    )
    actual = corpora.collect_by_id(
        scan_licenses(
            documents, {"first": "clause a", "second": "clause b"}, rules, "Clause"
        )
    )
    assert (actual[0]["licenses"], actual[1]["licenses"]) == (["Both"], ["One"])


def test_job_detects_license_lines_without_false_positives(spark):
    license_by_line = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    actual = corpora.collect_by_id(jobs.scan_licenses(spark, corpora.sample_data_dir()))
    for row in corpora.read_sample_rows():
        assert actual[row["doc_id"]]["licenses"] == [
            name for line, name in license_by_line.items() if line in row["text"]
        ]
    assert any(row["licenses"] for row in actual.values())

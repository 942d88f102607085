"""Test licence detection on common notice formats."""

import re

import pyarrow.parquet as pq

from spendloom.llm import jobs
from spendloom.llm.license_catalogue import RULES, SENTENCES, LicenseRule
from spendloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    add_clashing_columns,
    filter_rows_with_ids,
)

# The copyright holders in these notices are fictitious.
BSD = """ * Copyright (c) 2020 Sample Corp. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = """ * 3. The name may not be used to endorse or promote products derived from this
 *    software without specific prior written permission."""
PERMISSION_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
NOTICE_RETENTION_CLAUSE = (
    "The above copyright notice and this permission notice shall be included. "
)
GNU = """# This program is free software; you can redistribute it under the terms of the GNU {}
# General Public License as published by the Free Software Foundation; {}."""

EXPECTED_LICENSES_BY_NOTICE = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    PERMISSION_CLAUSE + NOTICE_RETENTION_CLAUSE: (["MIT"], "permissive"),
    NOTICE_RETENTION_CLAUSE + PERMISSION_CLAUSE: ([], "unknown"),
    GNU.format("", "version 2"): (["GPL-2.0-only"], "copyleft"),
    GNU.format(
        "Lesser", "either version 2.1 of the License, or (at your option) any later one"
    ): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "Released under GPLv3+": (["GPL-3.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0-only"], "copyleft"),
    "subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "© 2021 A. All rights reserved.\nLICENSED, UNDER the Apache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Released under the MIT License. Photos: all rights reserved. Released under MIT licence": (
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    "words\nLicensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "filler. " * 50_000
    + "Dedicated to the public domain": (["Public-Domain"], "public_domain"),
    "Released under MIT.": (["MIT"], "permissive"),
    "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Available under MPL 2.0.": (["MPL-2.0"], "weak_copyleft"),
    "Published under the GFDL.": (["GFDL"], "copyleft"),
    "Shared under CC\nBY-NC 4.0": (["CC-BY-NC-4.0"], "non_commercial"),
    "Never released under MIT.": ([], "unknown"),
    "Ask about the licence.": ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Er kam mit dem Zug, under the bridge.": ([], "none"),
}


def test_rules_reference_only_known_sentence_ids():
    referenced_ids = {
        name for rule in RULES for name in re.findall("[^ +?]+", rule.sentences)
    }
    assert referenced_ids <= set(SENTENCES)


def test_classifies_notices_and_edge_case_rows(spark):
    docs = add_clashing_columns(
        documents(spark, [*enumerate(EXPECTED_LICENSES_BY_NOTICE), *EDGE_CASE_ROWS])
    )
    actual = sorted(scan_licenses(docs).collect())
    expected = [
        (doc_id, *outcome)
        for doc_id, outcome in enumerate(EXPECTED_LICENSES_BY_NOTICE.values())
    ]
    expected += [
        (doc_id, [], "none") for doc_id, _ in filter_rows_with_ids(EDGE_CASE_ROWS)
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    bsd_sentence_ids = [
        "COPYRIGHT",
        "RIGHTS_RESERVED",
        "BSD_PERMISSION",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]
    assert actual[1].sentence_ids == bsd_sentence_ids
    assert scan_licenses(documents(spark, [])).collect() == []


def test_keyword_prefilter_does_not_change_results(spark):
    verbs = (
        "licenced",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
        "shared",
    )
    grants = [f"{verb} under" for verb in verbs] + [
        "under the terms of",
        "subject to the terms of",
    ]
    grants += ["governed by", "not governed by", "SPDX-License-Identifier:", "Licence:"]
    gnu = ("AGPL 3", "LGPL 2.1", "LGPL 3", "GPL 2", "GPL 3")
    names = [
        *gnu,
        *(f"{name}+" for name in gnu),
        "AGPL",
        "LGPL",
        "GPL",
        "Apache v2",
        "MIT",
        "ISC",
    ]
    names += [
        "new BSD",
        "2-clause BSD",
        "BSD",
        "BSL 1.0",
        "zlib",
        "MPL 2",
        "EPL 2",
        "GFDL",
        "CC0",
    ]
    for variant in ("", "-NC", "-ND", "-SA", "-NC-ND", "-NC-SA"):
        names += [f"CC BY{variant} {version}" for version in ("", "3.0", "4.0")]
    texts = [f"{grant} {name}" for grant in grants for name in [*names, "Unlicense"]]
    texts += [
        *(
            BSD,
            NON_ENDORSEMENT_CLAUSE,
            PERMISSION_CLAUSE,
            NOTICE_RETENTION_CLAUSE,
            "© 2020",
            "Placed in the public domain",
        ),
        *(
            "You may obtain a copy of the text",
            "You should have received a copy of the text",
        ),
        *("See the licence for more details", "Without any warranty"),
        "In no event shall the authors be liable",
        "Permission to use, copy, modify and distribute this software for any purpose",
        "Free and unencumbered software released into the public domain",
    ]
    wrapped_texts = [text.replace(" ", "\n * ") for text in texts]
    docs = documents(
        spark, enumerate([*texts, *wrapped_texts, *EXPECTED_LICENSES_BY_NOTICE])
    )
    # Any pattern from outside the catalogue disables the prefilter. This one never matches.
    unfiltered = sorted(scan_licenses(docs, {**SENTENCES, "NOTHING": "(?!)"}).collect())
    assert {name for row in unfiltered for name in row.sentence_ids} >= set(SENTENCES)
    assert sorted(scan_licenses(docs).collect()) == unfiltered


def test_custom_patterns_bypass_keyword_prefilter(spark):
    docs = documents(spark, [(1, "Free for all!")])
    rule = LicenseRule("Own", "permissive", "FREE")
    result_df = scan_licenses(docs, {"FREE": "free for all"}, [rule])
    assert result_df.collect() == [(1, ["Own"], "permissive", ["FREE"])]


def test_detects_licenses_in_sample_data(spark, sample):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": "All-Rights-Reserved",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    expected = {
        doc["doc_id"]: {
            name for phrase, name in license_by_phrase.items() if phrase in doc["text"]
        }
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    actual = {
        row.doc_id: set(row.licenses)
        for row in jobs.license_report(spark, sample).collect()
    }
    assert actual == expected and set().union(*actual.values()) == set(
        license_by_phrase.values()
    )

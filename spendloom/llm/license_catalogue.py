"""Sentence patterns for common licence notices, and the rules that map them to licences.

Sentence patterns are regular expressions over normalised text: lower-case words and version
numbers separated by single spaces. A rule is a sequence of sentence IDs, where a trailing `?`
marks an ID, or a group of IDs joined by `+`, as optional. Patterns and rules are both applied in
order, and each match is consumed so that later entries cannot match it again.
"""

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive on reuse.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# A sentence that matches no pattern is reported as unknown if it contains one of these.
KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "reserved",
        "permission",
        "redistribut",
        "warrant",
        "liab",
    ),
    *("domain", "commons", "gpl", "cc by", "cc-by", "cc0"),
)


class LicenseRule(NamedTuple):
    """A licence (its SPDX identifier, if any) and the sequence of sentences that identifies it."""

    license: str
    category: str
    sentences: str


def _gap_pattern(max_chars: int) -> str:
    return f"[a-z0-9. ]{{0,{max_chars}}}?"


_GRANT = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|shared) under"
    r"|under the terms|subject to the terms|governed by|spdx license identifier|^license)"
    rf"\b{_gap_pattern(40)}"
)
_VERSION = "(?: license)?(?: version)? "
_GNU_LICENSES = (
    ("AGPL", "(?:affero general public license|agpl)", ("3.0",), "copyleft"),
    (
        "LGPL",
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.1", "3.0"),
        "weak_copyleft",
    ),
    ("GPL", "(?:general public license|gpl)", ("2.0", "3.0"), "copyleft"),
)
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"
_CC_BY = "(?:cc by|creative commons attribution)"
# Licences that can be granted by name in a single sentence, as (licence, pattern, category).
_NAMED_LICENSES = (
    ("Apache-2.0", rf"apache(?: software)?{_VERSION}2(?:\.0)?", "permissive"),
    ("MIT", "(?:mit|expat)", "permissive"),
    ("ISC", "isc", "permissive"),
    (
        "BSD-3-Clause",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
        "permissive",
    ),
    ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    ("BSD", "bsd", "permissive"),
    ("BSL-1.0", r"(?:boost software license|bsl 1\.0)", "permissive"),
    ("Zlib", "zlib", "permissive"),
    ("MPL-2.0", rf"(?:mozilla public|mpl){_VERSION}2(?:\.0)?", "weak_copyleft"),
    ("EPL-2.0", rf"(?:eclipse public|epl){_VERSION}2(?:\.0)?", "weak_copyleft"),
    ("GFDL", "(?:free documentation license|gfdl)", "copyleft"),
    ("CC0-1.0", "(?:cc0|creative commons zero)", "public_domain"),
    ("Unlicense", "unlicense", "public_domain"),
)
_CREATIVE_COMMONS = (
    ("CC-BY-NC-ND", f"{_CC_BY} {_NC} {_ND}", "non_commercial"),
    ("CC-BY-NC-SA", f"{_CC_BY} {_NC} {_SA}", "non_commercial"),
    ("CC-BY-NC", f"{_CC_BY} {_NC}", "non_commercial"),
    ("CC-BY-ND", f"{_CC_BY} {_ND}", "no_derivatives"),
    ("CC-BY-SA", f"{_CC_BY} {_SA}", "copyleft"),
    ("CC-BY", _CC_BY, "permissive"),
)


def _iter_named_licenses():
    """Yield (licence, pattern, category) for each licence granted by name, most specific first."""
    for family, pattern, versions, category in _GNU_LICENSES:
        for version in versions:
            version_pattern = version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
            versioned_pattern = (
                f"{pattern}(?:{_gap_pattern(70)} version)? {version_pattern}"
            )
            or_later_pattern = (
                f"{versioned_pattern}{_gap_pattern(20)} or{_gap_pattern(25)} later"
            )
            yield f"{family}-{version}-or-later", or_later_pattern, category
            yield f"{family}-{version}-only", versioned_pattern, category
        yield family, pattern, category
    for family, pattern, category in _CREATIVE_COMMONS:
        for version in ("3", "4"):
            yield f"{family}-{version}.0", rf"{pattern}{_VERSION}{version}\.0", category
        yield family, pattern, category
    yield from _NAMED_LICENSES


SENTENCES = {
    "DENIAL": rf"\b(?:not|never|no longer) (?:be |been )?{_GRANT}",
    "MIT_PERMISSION": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_KEEP_NOTICE": f"above copyright notice and this permission notice{_gap_pattern(40)} shall be",
    "ISC_PERMISSION": "permission to use copy modify and (?:or )?distribute this software for any",
    "BSD_PERMISSION": "redistribution and use in source and binary forms with or without",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright",
    "BSD_NO_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "UNLICENSE_DEDICATION": "free and unencumbered software released into the public domain",
    **{
        f"GRANT_{name.upper()}": rf"{_GRANT}\b{pattern}\b"
        for name, pattern, _ in _iter_named_licenses()
    },
    "DEDICATION": "(?:released into|dedicated to|placed in(?:to)?|work is in) the public domain",
    "WHERE_TO_OBTAIN": "you (?:may obtain|should have received) a copy of the",
    "SEE_LICENSE": "see the [a-z ]{0,40}license for (?:more details|the specific language)",
    "NO_WARRANTY": rf"\bas is\b{_gap_pattern(60)} warrant|without any warranty",
    "NO_LIABILITY": rf"in no event (?:shall|will){_gap_pattern(120)} liable",
    "COPYRIGHT": r"\bcopyright (?:copyright |c )?\d{4}",
    "RIGHTS_RESERVED": "all rights reserved",
}
# Prefilter: any text that matches `SENTENCES` contains one of these before normalisation, so other
# text can be skipped. No cue spans two words, since any spacing or punctuation may separate them.
CUES = (
    *(
        "under",
        "terms",
        "governed",
        "licen",
        "permission",
        "redistribution",
        "endorse",
        "domain",
    ),
    *("obtain", "received", "warrant", "liable", "copyright", "©", "reserved"),
)

# "All rights reserved" between a copyright line and a grant is part of that licence's header.
_HEADER = "COPYRIGHT+RIGHTS_RESERVED?"
_BSD = f"{_HEADER} BSD_PERMISSION BSD_SOURCE BSD_BINARY"

RULES = (
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} BSD_NO_ENDORSEMENT"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", f"{_HEADER} MIT_PERMISSION MIT_KEEP_NOTICE"),
    LicenseRule("MIT-0", "permissive", f"{_HEADER} MIT_PERMISSION NO_WARRANTY"),
    LicenseRule("ISC", "permissive", f"{_HEADER} ISC_PERMISSION NO_WARRANTY"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE_DEDICATION"),
    *(
        LicenseRule(name, category, f"{_HEADER} GRANT_{name.upper()}")
        for name, _, category in _iter_named_licenses()
    ),
    LicenseRule("Public-Domain", "public_domain", "DEDICATION"),
    LicenseRule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
)

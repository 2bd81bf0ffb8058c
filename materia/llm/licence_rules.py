"""Sentence patterns for public licences, and the rules the licence scanner uses to combine them.

Patterns match normalised sentences: lower case, American spelling, and all punctuation replaced by
single spaces, except for the dot in a version number.
"""

from typing import NamedTuple

# A sentence must contain one of these stems to be considered licence-related.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "warrant",
    "liable",
    "redistribut",
    "permission",
    "advertising materials",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!no longer )"
    r"\b(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    r"|governed by|subject to the terms of|license identifier|^license)\b.{0,100}?\b"
)
_OR_LATER_PATTERN = r".{0,150}?\b(?:any|or) later\b"

_GNU_LICENCES = {
    "AGPL": r"(?:affero general public license|agpl)",
    "LGPL": r"(?:(?:lesser|library) general public license|lgpl)",
    "GPL": r"(?:gnu general public license|gpl)",
}
_CC_PATTERN = r"(?:cc|creative commons) (?:by|attribution)"
_CC_TERMS = {
    "NC": r" (?:nc|non ?commercial)",
    "SA": r" (?:sa|share ?alike)",
    "ND": r" (?:nd|no ?deriv\w*)",
}
_CC_CATEGORIES = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "unknown",
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)


def _build_cc_pattern(name: str) -> str:
    terms = "".join(_CC_TERMS[term] for term in name.split("-")[2:])
    return rf"{_CC_PATTERN}{terms}\b(?!(?:{'|'.join(_CC_TERMS.values())})\b)"


# Sentences that grant a licence by name. The first version number after the name is its version.
GRANTS = {
    name: _GRANT_PATTERN + licence_pattern
    for name, licence_pattern in {
        "Apache": r"apache\b",
        "MIT": r"mit\b",
        "ISC": r"isc\b",
        "BSD3": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        "BSD2": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "MPL": r"(?:mozilla public license|mpl\b)",
        "EPL": r"(?:eclipse public license|epl\b)",
        "CC0": r"(?:cc0|creative commons zero)\b",
        **{
            name: f"{pattern}(?!{_OR_LATER_PATTERN})"
            for name, pattern in _GNU_LICENCES.items()
        },
        **{
            f"{name}Later": f"{pattern}(?={_OR_LATER_PATTERN})"
            for name, pattern in _GNU_LICENCES.items()
        },
        **{name: _build_cc_pattern(name) for name in _CC_CATEGORIES},
    }.items()
}

# Licence clauses, each matched by a distinctive phrase.
CLAUSES = {
    "Copyright": r"\bcopyright (?:c |copyright )?\d{4}\b",
    "RightsReserved": r"\ball rights reserved\b",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"copyright notice and this permission notice shall be included in all copies",
    "IscPermission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "BsdPermission": r"redistribution and use in source and binary forms with or without",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features or use",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "UnlicenseRelease": r"free and unencumbered software released into the public domain",
    "PublicDomain": r"\b(?:is|are|placed|dedicated) (?:in|into|to) the public domain",
    "AsIs": r"software is provided (?:by .{0,100})?as is",
    "NoLiability": r"in no event shall .{0,100}be liable",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "ApacheAsIs": r"distributed under the license is distributed on an as is basis",
    "ApacheSee": r"see the license for the specific language governing permissions",
    "GnuNoWarranty": r"in the hope that it will be useful but without any warranty",
    "GnuSee": r"see the gnu .{0,40}license for more details",
    "GnuCopy": r"you should have received a copy of the gnu",
}


class LicenceRule(NamedTuple):
    """A rule that matches a licence by consecutive sentence identifiers; `?` marks an optional one.

    `{}` in the licence name is replaced by the granting sentence's version, if any, such as `-2.0`.
    """

    licence: str
    category: str
    sentences: str


_BSD_BASE_CLAUSES = "RightsReserved? BsdPermission BsdSource BsdBinary"

# Order matters: each rule consumes the sentences it matches. Names follow the SPDX list.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} BsdAdvertising BsdEndorsement",
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} BsdEndorsement"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenceRule("MIT", "permissive", "RightsReserved? MitPermission MitNotice"),
    LicenceRule("ISC", "permissive", "RightsReserved? IscPermission AsIs"),
    LicenceRule("Unlicense", "public-domain", "UnlicenseRelease"),
    LicenceRule("Apache{}", "permissive", "RightsReserved Apache ApacheCopy"),
    LicenceRule("Apache{}", "permissive", "Apache"),
    LicenceRule("MIT", "permissive", "MIT"),
    LicenceRule("ISC", "permissive", "ISC"),
    LicenceRule("BSD-3-Clause", "permissive", "BSD3"),
    LicenceRule("BSD-2-Clause", "permissive", "BSD2"),
    LicenceRule("MPL{}", "copyleft", "MPL"),
    LicenceRule("EPL{}", "copyleft", "EPL"),
    *[
        LicenceRule(name + "{}-or-later", "copyleft", f"{name}Later")
        for name in _GNU_LICENCES
    ],
    *[LicenceRule(name + "{}", "copyleft", name) for name in _GNU_LICENCES],
    *[
        LicenceRule(name + "{}", category, name)
        for name, category in _CC_CATEGORIES.items()
    ],
    LicenceRule("CC0-1.0", "public-domain", "CC0"),
    LicenceRule("LicenseRef-public-domain", "public-domain", "PublicDomain"),
    LicenceRule("LicenseRef-all-rights-reserved", "reserved", "RightsReserved"),
)

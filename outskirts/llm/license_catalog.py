"""Sentence patterns for common licences and notices, and the rules that map sentence sequences to licences."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Character runs that normalisation collapses to a single space.
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"

# Prefilter: only sentences containing one of these keywords are looked up. Licence names must follow a
# phrase such as "under", since "mit", "expat" and "apache" are also ordinary words.
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|warrant|liable|redistribut|advertising"
    r"|domain|commons|gpl|cc[\s-]?(?:by|0)|cc by|endorse or promote"
    r"|(?:provided|distributed)(?: [\p{L}\p{N}]++){0,12} as is(?!\p{L})"
    r"|(?:under|subject to|governed by) (?:the terms of )?(?:the |an? )?"
    r"(?:(?:mit|expat)(?!\p{L})|(?:[23] clause |simplified |new )?bsd|apache|mpl|epl|bsl)"
).replace(" ", _SEPARATOR_PATTERN)

# Regex fragments for non-negated "licensed under" phrases and for the text preceding a version number.
_LICENSED_UNDER = (
    r"(?:(?<!not )(?<!not be )(?<!no longer )(?:licensed|released|distributed|published|available|provided|modify it) "
    r"under|subject to|governed by|license identifier) (?:the terms of )?(?:the |an? )?"
)
_VERSION = r" ?(?:as published by the free software foundation )?(?:either )?(?:version |ver |v ?)?"
_GPL = rf"{_LICENSED_UNDER}(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = rf"{_LICENSED_UNDER}(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
_CC_BY = rf"{_LICENSED_UNDER}(?:cc by|creative commons attribution)"

# Maps each sentence identifier to a regex over normalised text.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "later_version": r"any later version|or later",
    "mit_notice": rf"{_LICENSED_UNDER}(?:mit|expat)",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc_condition": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"to endorse or promote products derived from this software without specific prior",
    "bsd2_notice": rf"{_LICENSED_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_notice": rf"{_LICENSED_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache2_notice": rf"{_LICENSED_UNDER}apache(?: software)?(?: license)?{_VERSION}2(?:\.0)?",
    "apache_condition": r"you may not use this file except in compliance with the license",
    "boost_notice": rf"{_LICENSED_UNDER}(?:boost software license|bsl){_VERSION}1\.0",
    "mpl2_notice": rf"{_LICENSED_UNDER}(?:mozilla public license|mpl){_VERSION}2(?:\.0)?",
    "epl2_notice": rf"{_LICENSED_UNDER}(?:eclipse public license|epl){_VERSION}2(?:\.0)?",
    "gpl_notice": rf"{_GPL}(?!(?: gpl)?{_VERSION}\d)",
    "gpl2_notice": rf"{_GPL}{_VERSION}2(?:\.0)?",
    "gpl3_notice": rf"{_GPL}{_VERSION}3(?:\.0)?",
    "lgpl2_notice": rf"{_LGPL}{_VERSION}2\.1",
    "lgpl3_notice": rf"{_LGPL}{_VERSION}3(?:\.0)?",
    "agpl3_notice": rf"{_LICENSED_UNDER}(?:gnu )?(?:affero general public license|agpl){_VERSION}3(?:\.0)?",
    "cc_by": _CC_BY,
    "cc_noncommercial": r"(?<=cc by |attribution )(?:nc|non ?commercial)",
    "cc_share_alike": r"(?<=cc by |nc |attribution |commercial )(?:sa|share ?alike)",
    "cc_no_derivatives": r"(?<=cc by |nc |attribution |commercial )(?:nd|no ?deriv(?:ative)?s)",
    "version_4": r"4\.0",
    "cc0_notice": rf"{_LICENSED_UNDER}(?:cc0|creative commons (?:cc0|zero))",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "as_is": r"(?:provided|distributed)(?: \w+){0,12} as is",
    "no_warranty": r"without any warranty",
    "no_liability": r"in no event shall(?: \w+){1,12} be liable",
}


@dataclass(frozen=True)
class LicenseRule:
    """A licence and the regular expression over sentence identifiers that detects it."""

    name: str
    category: str
    sequence: str

    def pattern(self) -> str:
        """Return the regex for an identifier sequence serialised as ``<first><second>``."""
        return re.sub(r"\w+", r"(?:<\g<0>>)", self.sequence).replace(" ", "")


def _gnu_rules(name: str, category: str, notice: str) -> tuple[LicenseRule, ...]:
    return (
        LicenseRule(f"{name}-or-later", category, f"{notice} later_version"),
        LicenseRule(f"{name}-only", category, notice),
    )


def _creative_commons_rules(
    name: str, category: str, terms: str
) -> tuple[LicenseRule, ...]:
    return LicenseRule(f"{name}-4.0", category, f"{terms} version_4"), LicenseRule(
        name, category, terms
    )


# Names are SPDX identifiers where the text is unambiguous. A rule must precede any that match part of its sequence.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement | bsd3_notice",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary | bsd2_notice"
    ),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition | mit_notice"),
    LicenseRule("ISC", "permissive", "isc_grant isc_condition"),
    LicenseRule("0BSD", "permissive", "isc_grant as_is"),
    LicenseRule("Apache-2.0", "permissive", "apache2_notice apache_condition?"),
    LicenseRule("BSL-1.0", "permissive", "boost_notice"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl2_notice"),
    LicenseRule("EPL-2.0", "weak_copyleft", "epl2_notice"),
    *_gnu_rules("LGPL-2.1", "weak_copyleft", "lgpl2_notice"),
    *_gnu_rules("LGPL-3.0", "weak_copyleft", "lgpl3_notice"),
    *_gnu_rules("AGPL-3.0", "copyleft", "agpl3_notice"),
    *_gnu_rules("GPL-2.0", "copyleft", "gpl2_notice"),
    *_gnu_rules("GPL-3.0", "copyleft", "gpl3_notice"),
    LicenseRule("GPL", "copyleft", "gpl_notice"),
    *_creative_commons_rules(
        "CC-BY-NC-ND", "restricted", "cc_by cc_noncommercial cc_no_derivatives"
    ),
    *_creative_commons_rules(
        "CC-BY-NC-SA", "restricted", "cc_by cc_noncommercial cc_share_alike"
    ),
    *_creative_commons_rules("CC-BY-NC", "restricted", "cc_by cc_noncommercial"),
    *_creative_commons_rules("CC-BY-ND", "restricted", "cc_by cc_no_derivatives"),
    *_creative_commons_rules("CC-BY-SA", "copyleft", "cc_by cc_share_alike"),
    *_creative_commons_rules("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0-1.0", "public_domain", "cc0_notice"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    # This phrase precedes many open licences, so it only counts if no earlier rule left a "<>" match marker.
    LicenseRule("All-Rights-Reserved", "proprietary", "^ (?!.*<>) .*? rights_reserved"),
)

"""Sentence patterns and sequence rules that identify public licenses and their notices.

Patterns are matched against normalized sentences: lowercased, with "licence" replaced by "license",
and everything except letters, digits and dots in version numbers collapsed to single spaces.
"""

from typing import NamedTuple

CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
"""License categories, ordered from least to most restrictive."""

UNKNOWN_GRANT = "unknown_grant"
"""Identifier for a license grant that matches no known sentence pattern."""

RESERVATION = "rights_reserved"
LONE_RESERVATION = "rights_reserved_alone"
"""Identifiers for "all rights reserved"; the second applies if there is only distant evidence."""


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of sentence identifiers to a license.

    Identifiers are separated by spaces, and alternatives by ``|``. A trailing ``?`` makes an
    element optional, and a trailing ``*`` matches it zero or more times.
    """

    license: str
    category: str
    sentences: str


class LicenseCatalog(NamedTuple):
    """Patterns and rules used for license detection."""

    keywords: str
    """Case-insensitive prefilter regex that every license-related sentence must match."""
    grant: str
    """Regex matching any normalized sentence that grants a license."""
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    """Applied in order. Each rule consumes the sentences it matches."""


_NOT_NEGATED_PATTERN = r"(?<!(?:not|never|no longer) (?:be |been )?)\b"
_GRANT_VERBS = (
    "licensed|released|distributed|available|published|provided|offered|modify it"
    "|licenses this file to you"
)
_GRANT_PATTERN = (
    rf"(?:{_NOT_NEGATED_PATTERN}(?:{_GRANT_VERBS}) under|spdx license identifier"
    "|^license|use of this source code is governed by) "
)
_GRANT_PREFIX_PATTERN = rf"{_GRANT_PATTERN}(?:(?!not )\S+ ){{0,12}}?"
_FILLER_PATTERN = (
    "license|as published by the free software foundation|either|gpl|version|v"
)
_VERSION_PREFIX_PATTERN = f"(?: (?:{_FILLER_PATTERN})){{0,6}} ?v?"


def _short_name_pattern(name: str) -> str:
    """Build a grant regex for an ambiguous license name.

    To avoid false positives, the name must directly follow the grant phrase, appear in a list of
    licenses, or be followed by "license".
    """
    list_item_pattern = (
        rf"(?<=\d |only |later |clause |license |mit |isc )(?:or|and) (?:the )?{name}\b"
    )
    return rf"{_GRANT_PATTERN}(?:the )?{name}\b|{_GRANT_PREFIX_PATTERN}(?:{name} (?:style )?license|{list_item_pattern})"


def _gnu_pattern(abbreviation: str, variant: str, version: str) -> str:
    return rf"{_GRANT_PREFIX_PATTERN}(?:gnu {variant}general public license|{abbreviation}){_VERSION_PREFIX_PATTERN}{version}\b"


def _creative_commons_pattern(elements: str) -> str:
    long_forms = {
        "nc": "non ?commercial",
        "nd": "no ?deriv[a-z]*",
        "sa": "share ?alike",
    }
    required_elements = "".join(
        f" (?:{code}|{long_forms[code]})" for code in elements.split()
    )
    any_element = "|".join((*long_forms, *long_forms.values()))
    return rf"{_GRANT_PREFIX_PATTERN}(?:cc by|creative commons attribution){required_elements}\b(?! (?:{any_element})\b)"


# Distinctive phrases for each sentence, taken from the license texts and their standard notices.
_SENTENCE_PATTERNS = {
    "rights_reserved": r"\ball rights reserved\b",
    "mit_grant": _short_name_pattern("mit")
    + "|^(?:the )?mit license(?: mit)?(?:$| copyright)",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": _short_name_pattern("isc"),
    "isc_permission": "distribute this software for any purpose with or without fee is hereby",
    "bsd2_grant": rf"{_GRANT_PREFIX_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd3_grant": rf"{_GRANT_PREFIX_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    "bsd_grant": rf"{_GRANT_PATTERN}(?:a |the )?bsd (?:style )?license",
    "bsd_opening": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache2_grant": rf"{_GRANT_PREFIX_PATTERN}apache(?: software)?{_VERSION_PREFIX_PATTERN}2\b",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_disclaimer": "software distributed under the license is distributed on an as is basis",
    "mpl2_grant": rf"(?:{_GRANT_PREFIX_PATTERN}|subject to the terms of the )(?:mozilla public|mpl){_VERSION_PREFIX_PATTERN}2\b",
    "epl2_grant": rf"{_GRANT_PREFIX_PATTERN}(?:eclipse public|epl){_VERSION_PREFIX_PATTERN}2\b",
    "gpl2_grant": _gnu_pattern("gpl", "", "2"),
    "gpl3_grant": _gnu_pattern("gpl", "", "3"),
    "lgpl2_grant": _gnu_pattern("lgpl", "lesser ", r"2\.1"),
    "lgpl3_grant": _gnu_pattern("lgpl", "lesser ", "3"),
    "agpl3_grant": _gnu_pattern("agpl", "affero ", "3"),
    "or_later": r"(?<=\d |license )or (?:at your option )?(?:any )?later\b",
    "cc_by_grant": _creative_commons_pattern(""),
    "cc_by_sa_grant": _creative_commons_pattern("sa"),
    "cc_by_nd_grant": _creative_commons_pattern("nd"),
    "cc_by_nc_grant": _creative_commons_pattern("nc"),
    "cc_by_nc_sa_grant": _creative_commons_pattern("nc sa"),
    "cc_by_nc_nd_grant": _creative_commons_pattern("nc nd"),
    "cc0_grant": rf"{_GRANT_PREFIX_PATTERN}(?:cc0|creative commons zero)\b",
    "unlicense_grant": rf"{_GRANT_PREFIX_PATTERN}unlicense\b|this is free and unencumbered software",
    "public_domain": r"(?<!not )\b(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "apache2_title": r"apache license version 2\.0 january 2004",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "lgpl2_title": r"gnu lesser general public license version 2\.1 february 1999",
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3_title": "gnu affero general public license version 3 19 november 2007",
    "mpl2_title": r"^mozilla public license version 2\.0(?:$| 1\b)",
    "gnu_verbatim": "permitted to copy and distribute verbatim copies of this license document",
}

_GNU_LICENSES = (
    ("AGPL-3.0", "copyleft", "agpl3"),
    ("GPL-3.0", "copyleft", "gpl3"),
    ("GPL-2.0", "copyleft", "gpl2"),
    ("LGPL-3.0", "weak_copyleft", "lgpl3"),
    ("LGPL-2.1", "weak_copyleft", "lgpl2"),
)
_BSD_CLAUSES = "bsd_opening bsd_source bsd_binary"
# Full license texts mention grants and later versions in their terms, and end with a sample notice.
_GRANT_TERMS = f"{UNKNOWN_GRANT}|or_later*"
_APACHE_NOTICE = "apache_compliance? apache_copy? apache_disclaimer?"

_GRANT_RULES = (
    (
        "Apache-2.0",
        "permissive",
        f"apache2_title {_GRANT_TERMS} apache2_grant? {_APACHE_NOTICE}",
    ),
    ("MPL-2.0", "weak_copyleft", f"mpl2_title {_GRANT_TERMS} mpl2_grant?"),
    *(
        (
            f"{name}-only",
            category,
            f"{prefix}_title gnu_verbatim {_GRANT_TERMS} {prefix}_grant? or_later?",
        )
        for name, category, prefix in _GNU_LICENSES
    ),
    ("BSD-4-Clause", "permissive", f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement"),
    ("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd_endorsement"),
    ("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    ("BSD-3-Clause", "permissive", "bsd3_grant"),
    ("BSD-2-Clause", "permissive", "bsd2_grant"),
    ("BSD", "permissive", "bsd_grant"),
    ("MIT", "permissive", "mit_grant? rights_reserved? mit_permission mit_notice"),
    ("MIT", "permissive", "mit_grant"),
    ("ISC", "permissive", "isc_permission"),
    ("ISC", "permissive", "isc_grant"),
    ("Apache-2.0", "permissive", f"apache2_grant {_APACHE_NOTICE}"),
    ("MPL-2.0", "weak_copyleft", "mpl2_grant"),
    ("EPL-2.0", "weak_copyleft", "epl2_grant"),
    *(
        (f"{name}-or-later", category, f"{prefix}_grant or_later")
        for name, category, prefix in _GNU_LICENSES
    ),
    *(
        (f"{name}-only", category, f"{prefix}_grant")
        for name, category, prefix in _GNU_LICENSES
    ),
    ("CC-BY", "permissive", "cc_by_grant"),
    ("CC-BY-SA", "copyleft", "cc_by_sa_grant"),
    ("CC-BY-ND", "no_derivatives", "cc_by_nd_grant"),
    ("CC-BY-NC", "non_commercial", "cc_by_nc_grant"),
    ("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa_grant"),
    ("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd_grant"),
    ("CC0-1.0", "public_domain", "cc0_grant"),
    ("Unlicense", "public_domain", "unlicense_grant public_domain?"),
    ("Public-Domain", "public_domain", "public_domain"),
)

_RULES = (
    # "All rights reserved" commonly ends the copyright line before or after a license notice.
    *(
        (*license_info, f"{RESERVATION}? {sentences} {RESERVATION}?")
        for *license_info, sentences in _GRANT_RULES
    ),
    ("All-Rights-Reserved", "proprietary", f"{RESERVATION}|{LONE_RESERVATION}"),
    # Fallbacks for texts that start like a known license but do not match its full rule.
    ("Unknown", "unknown", "bsd_opening"),
    ("Unknown", "unknown", "mit_permission"),
    ("Unknown", "unknown", "apache_compliance"),
    ("Unknown", "unknown", UNKNOWN_GRANT),
)

COMMON_LICENSES = LicenseCatalog(
    keywords=r"licen[cs]|\b(?:rights|permission|redistribut|advertising|endorse|domain|under\b)",
    grant=rf"{_NOT_NEGATED_PATTERN}licensed under\b|{_GRANT_PREFIX_PATTERN}license\b|spdx license",
    sentences=_SENTENCE_PATTERNS,
    rules=tuple(LicenseRule(*rule) for rule in _RULES),
)

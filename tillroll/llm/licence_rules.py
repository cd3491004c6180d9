"""Sentence patterns for licence notices, and rules that map sequences of those sentences to licences.

Patterns are regular expressions without capturing groups. They match normalised text: lower case, single spaces, no
punctuation except decimal points, and the spelling "license". Their wording is taken from the public licence texts.
"""

# Prefilter keywords. Every known sentence contains at least one of these.
KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "advertising",
    "misrepresented",
    "public domain",
    "creative commons",
    "cc0",
    "cc by",
    "cc-by",
    "©",
)

_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided) under|subject to|governed by|covered by"
    r"|spdx license identifier|license)(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_GNU_GRANT_PATTERN = r"redistribute it and or modify it under the terms of the gnu"
_FSF_VERSION_PATTERN = r"general public license(?: as published by the free software foundation)?(?: either)? version"
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL_PATTERN = r"(?:nc|non ?commercial)"
_SHARE_ALIKE_PATTERN = r"(?:sa|share ?alike)"
_NO_DERIVATIVES_PATTERN = r"(?:nd|no ?deriv[a-z]+)"
_GPL_PATTERN = r"(?:gnu )?(?:gpl|general public license(?: gpl)?)"
_LGPL_PATTERN = r"(?:gnu )?(?:lgpl|(?:lesser|library) general public license(?: lgpl)?)"
_AGPL_PATTERN = r"(?:gnu )?(?:agpl|affero general public license(?: agpl)?)"


def _version_pattern(version: str) -> str:
    return rf" ?(?:version |v ?)?{version}(?:\.0)?"


# Maps sentence id to pattern. If two patterns match at the same position, the earlier entry takes precedence.
SENTENCE_PATTERNS = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"the above copyright notice and this permission notice shall be included in all copies",
    "mit_named": rf"{_GRANT_PATTERN} (?:mit|expat)",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_named": rf"{_GRANT_PATTERN} isc",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"to endorse or promote products derived from this software",
    "bsd3_named": rf"{_GRANT_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd2_named": rf"{_GRANT_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "apache2_named": rf"{_GRANT_PATTERN} apache(?: software)?(?: license)?{_version_pattern('2')}",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"software distributed under the license is distributed on an as is basis",
    "apache_see": r"see the license for the specific language governing permissions and limitations",
    "mpl2_named": rf"{_GRANT_PATTERN} (?:mpl|mozilla public license){_version_pattern('2')}",
    "epl2_named": rf"{_GRANT_PATTERN} (?:epl|eclipse public license){_version_pattern('2')}",
    "agpl3_grant": rf"{_GNU_GRANT_PATTERN} affero {_FSF_VERSION_PATTERN} 3",
    "lgpl3_grant": rf"{_GNU_GRANT_PATTERN} lesser {_FSF_VERSION_PATTERN} 3",
    "lgpl21_grant": rf"{_GNU_GRANT_PATTERN} lesser {_FSF_VERSION_PATTERN} 2\.1",
    "gpl3_grant": rf"{_GNU_GRANT_PATTERN} {_FSF_VERSION_PATTERN} 3",
    "gpl2_grant": rf"{_GNU_GRANT_PATTERN} {_FSF_VERSION_PATTERN} 2",
    "agpl3_named": f"{_GRANT_PATTERN} {_AGPL_PATTERN}{_version_pattern('3')}",
    "lgpl3_named": f"{_GRANT_PATTERN} {_LGPL_PATTERN}{_version_pattern('3')}",
    "lgpl21_named": f"{_GRANT_PATTERN} {_LGPL_PATTERN}{_version_pattern('2[.]1')}",
    "gpl3_named": f"{_GRANT_PATTERN} {_GPL_PATTERN}{_version_pattern('3')}",
    "gpl2_named": f"{_GRANT_PATTERN} {_GPL_PATTERN}{_version_pattern('2')}",
    "any_later_version": r"or (?:at your option )?any later version|(?<=[0-9] )or later",
    "gnu_no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gnu_see": r"see the gnu (?:lesser |affero )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu (?:lesser |affero )?general public license",
    "cc_by_nc_nd": f"{_CC_BY_PATTERN} {_NON_COMMERCIAL_PATTERN} {_NO_DERIVATIVES_PATTERN}",
    "cc_by_nc_sa": f"{_CC_BY_PATTERN} {_NON_COMMERCIAL_PATTERN} {_SHARE_ALIKE_PATTERN}",
    "cc_by_nc": f"{_CC_BY_PATTERN} {_NON_COMMERCIAL_PATTERN}",
    "cc_by_nd": f"{_CC_BY_PATTERN} {_NO_DERIVATIVES_PATTERN}",
    "cc_by_sa": f"{_CC_BY_PATTERN} {_SHARE_ALIKE_PATTERN}",
    "cc_by": r"creative commons attribution|cc by(?= [1-4]\.[05]| license)|(?<=under )cc by",
    "cc_version_4": r"(?<=by |nc |nd |sa |attribution |commercial |alike |derivatives )4\.0",
    "cc_version_3": r"(?<=by |nc |nd |sa |attribution |commercial |alike |derivs )3\.0",
    "cc0_named": r"cc0|creative commons zero",
    "unlicense_grant": rf"free and unencumbered software released into the public domain|{_GRANT_PATTERN} unlicense",
    "public_domain": r"(?:is in|released into|dedicated to|placed in) the public domain",
    "as_is": r"software is provided(?: by [a-z ]{1,80})? as is",
    "all_rights_reserved": r"all rights reserved",
    "copyright": r"(?:copyright|©)(?: c| ©)? (?:19|20)[0-9][0-9]",
}

_GNU_LICENCES = {
    "AGPL-3.0": "agpl3",
    "LGPL-3.0": "lgpl3",
    "LGPL-2.1": "lgpl21",
    "GPL-3.0": "gpl3",
    "GPL-2.0": "gpl2",
}
_CC_LICENCES = {
    "CC-BY-NC-ND": ("non_commercial", "cc_by_nc_nd"),
    "CC-BY-NC-SA": ("non_commercial", "cc_by_nc_sa"),
    "CC-BY-NC": ("non_commercial", "cc_by_nc"),
    "CC-BY-ND": ("no_derivatives", "cc_by_nd"),
    "CC-BY-SA": ("copyleft", "cc_by_sa"),
    "CC-BY": ("permissive", "cc_by"),
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Each rule is (licence, category, ordered sentence ids), where "|" separates alternatives and "?" marks an optional id.
# If two rules match at the same position, the earlier rule takes precedence.
_GRANT_RULES = [
    ("MIT", "permissive", "mit_grant mit_condition"),
    ("MIT-0", "permissive", "mit_grant as_is"),
    ("MIT", "permissive", "mit_named"),
    ("ISC", "permissive", "isc_grant|isc_named"),
    (
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    ("BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    ("BSD-3-Clause", "permissive", "bsd3_named"),
    ("BSD-2-Clause", "permissive", "bsd2_named"),
    ("Zlib", "permissive", "zlib_grant zlib_origin"),
    (
        "Apache-2.0",
        "permissive",
        "apache2_named apache_compliance? apache_copy? apache_as_is? apache_see?",
    ),
    ("MPL-2.0", "copyleft", "mpl2_named"),
    ("EPL-2.0", "copyleft", "epl2_named"),
    *(
        (
            name + suffix,
            "copyleft",
            f"{id_prefix}_grant|{id_prefix}_named{or_later_clause}",
        )
        for name, id_prefix in _GNU_LICENCES.items()
        for suffix, or_later_clause in (("-or-later", " any_later_version"), ("", ""))
    ),
    *(
        (name + suffix, category, sentence_id + version)
        for name, (category, sentence_id) in _CC_LICENCES.items()
        for suffix, version in (
            ("-4.0", " cc_version_4"),
            ("-3.0", " cc_version_3"),
            ("", ""),
        )
    ),
    ("CC0-1.0", "public_domain", "public_domain? cc0_named"),
    ("Unlicense", "public_domain", "unlicense_grant"),
    ("Public-Domain", "public_domain", "public_domain"),
]

# "All rights reserved" immediately before a grant is part of that notice's header, not a separate proprietary licence.
RULES = [
    *(
        (name, category, f"all_rights_reserved? {sentence_ids}")
        for name, category, sentence_ids in _GRANT_RULES
    ),
    ("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
]

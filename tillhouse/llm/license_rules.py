"""Reference data for license detection: normalization rules, known sentences and matching rules."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive. "unknown" means license wording was found but no rule fully matched.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "unknown",
    "copyleft",
    "restricted_use",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A license and its ordered sentence IDs. ``a|b`` matches either sentence, and ``a?`` is optional."""

    license: str
    category: str
    sentences: str


# Applied in order to a sentence's lowercase words, joined by single spaces, to remove wording
# differences that do not affect the license. The patterns behave the same in Python and Java.
NORMALIZATION_RULES = (
    (r"^copyright (?:c |\d{4} ).*all rights reserved$", "all rights reserved"),
    (r"licenc", "licens"),
    (r"\b(?:the|a|an|gnu|international|unported) ", ""),
    (r" (?:international|unported)$", ""),
    (r"\bhttps\b", "http"),
    (r"\b(?:version|ver|v) ?(?=\d)|(?<=gpl)v(?=\d)", " "),
    (r"(?<=\d) 0\b", ""),
    (r"^(?:\w+ ){1,4}is free software\b", "free software"),
    (r"^(?:\w+ ){1,4}is distributed in hope\b", "distributed in hope"),
    (
        r"^(?:(?:\w+ ){1,4}(?:is|are) )?(?:licensed|released|distributed|published|provided|(?:made )?available)"
        r" under (?:terms of )?|^spdx license identifier |^license ",
        "under ",
    ),
    (
        r"^(?:neither names? of .+ may|names? of .+ may not) be used\b",
        "no name may be used",
    ),
    (r"provided by .+ as is\b", "provided as is"),
    (r"^in no event (?:shall|will) .+ be (?:held )?liable\b", "in no event liable"),
    (r"\b(?:lesser|library) general public license\b", "lgpl"),
    (r"\baffero general public license\b", "agpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" (?:license|only)\b", ""),
    (r" {2,}", " "),
)

# Non-numeric words that can end a known sentence but do not survive normalization.
REWRITTEN_LAST_WORDS = (
    "licence",
    "license",
    "only",
    "international",
    "unported",
    "unlicence",
)

# Prefilter: text with no case-insensitive match for this pattern cannot contain a known sentence.
KEYWORD_PATTERN = (
    r"licen[sc]|under|reserved|permission|redistribut|warrant|liable|domain|copy"
)

# Licenses that a single sentence can declare: (identifier, category, name used in that sentence).
_NAMED_LICENSES = (
    ("CC0-1.0", "public_domain", "CC0 1.0"),
    ("Unlicense", "public_domain", "Unlicense"),
    ("MIT", "permissive", "MIT License"),
    ("ISC", "permissive", "ISC License"),
    ("Zlib", "permissive", "zlib License"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    ("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    ("CC-BY-3.0", "permissive", "CC BY 3.0"),
    ("CC-BY-4.0", "permissive", "CC BY 4.0"),
    ("CC-BY-SA-3.0", "copyleft", "CC BY-SA 3.0"),
    ("CC-BY-SA-4.0", "copyleft", "CC BY-SA 4.0"),
    ("MPL-2.0", "copyleft", "Mozilla Public License 2.0"),
    ("EPL-2.0", "copyleft", "Eclipse Public License 2.0"),
    ("LGPL-2.1-only", "copyleft", "GNU Lesser General Public License, version 2.1"),
    (
        "LGPL-2.1-or-later",
        "copyleft",
        "GNU Lesser General Public License, version 2.1 or later",
    ),
    ("LGPL-3.0-only", "copyleft", "GNU Lesser General Public License, version 3"),
    (
        "LGPL-3.0-or-later",
        "copyleft",
        "GNU Lesser General Public License, version 3 or later",
    ),
    ("GPL-2.0-only", "copyleft", "GNU General Public License, version 2"),
    ("GPL-2.0-or-later", "copyleft", "GNU General Public License, version 2 or later"),
    ("GPL-3.0-only", "copyleft", "GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "copyleft", "GNU General Public License, version 3 or later"),
    ("AGPL-3.0-only", "copyleft", "GNU Affero General Public License, version 3"),
    (
        "AGPL-3.0-or-later",
        "copyleft",
        "GNU Affero General Public License, version 3 or later",
    ),
    ("CC-BY-ND-4.0", "restricted_use", "CC BY-ND 4.0"),
    ("CC-BY-NC-3.0", "restricted_use", "CC BY-NC 3.0"),
    ("CC-BY-NC-4.0", "restricted_use", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "restricted_use", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "restricted_use", "CC BY-NC-ND 4.0"),
)

# Licenses with a standard "free software" header: (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, {terms}."
)
_GNU_TERMS = {
    "only": "version {version}",
    "or-later": "either version {version} of the License, or (at your option) any later version",
}

# Sentences from the published license texts and headers, keyed by sentence ID.
SENTENCES = {
    **{
        f"names:{identifier}": f"Licensed under the {name}."
        for identifier, _, name in _NAMED_LICENSES
    },
    **{
        f"grants:{identifier}-{scope}": _GNU_GRANT.format(
            name=name, terms=terms.format(version=version)
        )
        for identifier, name, version in _GNU_LICENSES
        for scope, terms in _GNU_TERMS.items()
    },
    "gnu:no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl:extends-gpl": "This version of the GNU Lesser General Public License incorporates the terms and conditions "
    "of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "mit:grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:",
    "mit:keep-notice": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "mit:as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc:grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd:grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "bsd:source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer.",
    "bsd:binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd:no-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "apache:grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License.",
    "apache:foundation-grant": "The ASF licenses this file to You under the Apache License, Version 2.0 (the "
    '"License"); you may not use this file except in compliance with the License.',
    "apache:defines-license": '"License" shall mean the terms and conditions for use, reproduction, and distribution '
    "as defined by Sections 1 through 9 of this document.",
    "apache:defines-licensor": '"Licensor" shall mean the copyright owner or entity authorized by the copyright '
    "owner that is granting the License.",
    "apache:where": "You may obtain a copy of the License at",
    "apache:as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License "
    'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mpl:grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "zlib:as-is": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib:no-liability": "In no event will the authors be held liable for any damages arising from the use of this "
    "software.",
    "zlib:grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense:dedication": "This is free and unencumbered software released into the public domain.",
    "rights-reserved": "All rights reserved.",
    "copying-prohibited": "Unauthorized copying of this file, via any medium, is strictly prohibited.",
}

# Applied in order. A rule consumes the sentences it matches, so a rule that extends another must come first.
# Many license headers follow a copyright line that ends in "All rights reserved", which they override.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd:grant bsd:source bsd:binary bsd:no-endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "rights-reserved? bsd:grant bsd:source bsd:binary"
    ),
    LicenseRule(
        "MIT", "permissive", "rights-reserved? mit:grant mit:keep-notice mit:as-is?"
    ),
    LicenseRule("ISC", "permissive", "rights-reserved? isc:grant"),
    LicenseRule("Zlib", "permissive", "zlib:as-is zlib:no-liability zlib:grant"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "rights-reserved? apache:grant apache:where? apache:as-is?",
    ),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "apache:foundation-grant apache:where? apache:as-is?",
    ),
    LicenseRule(
        "Apache-2.0", "permissive", "apache:defines-license apache:defines-licensor"
    ),
    LicenseRule("LGPL-3.0-only", "copyleft", "lgpl:extends-gpl"),
    LicenseRule("Unlicense", "public_domain", "unlicense:dedication"),
    LicenseRule("MPL-2.0", "copyleft", "rights-reserved? mpl:grant"),
    *(
        LicenseRule(
            f"{identifier}-{scope}",
            "copyleft",
            f"rights-reserved? grants:{identifier}-{scope} gnu:no-warranty?",
        )
        for identifier, _, _ in _GNU_LICENSES
        for scope in _GNU_TERMS
    ),
    *(
        LicenseRule(identifier, category, f"names:{identifier}")
        for identifier, category, _ in _NAMED_LICENSES
    ),
    LicenseRule(
        "All-Rights-Reserved", "proprietary", "rights-reserved|copying-prohibited"
    ),
)

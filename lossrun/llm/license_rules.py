"""Sentence patterns for well-known licence notices, and the sequences that identify each licence.

Patterns match normalised sentences: lower case, American "license", single spaces, and no
punctuation except the dots in version numbers. ``{}`` in an identifier is a placeholder for the
first capture group of its pattern.
"""

# The context before a licence name: a grant, a field such as "License: MIT", or a title.
_UNDER = (
    r"(?:(?:licensed|released|distributed|published|available|provided|covered|governed|shared"
    r"|modify it) (?:\w+ ){0,4}?(?:under|by) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
    r"|^license |^(?:the )?(?=(?:\S+ ){1,5}license(?:$| v| \d| mit| bsd)|cc by|creative commons))"
)
_VERSION = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    r" ?(?:version |v ?)?"
)
_CREATIVE = rf"(?:{_UNDER}(?:cc|creative commons)|creativecommons org licenses) (?:by|attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"

# A sentence gets the identifier of the first pattern that matches it.
SENTENCE_PATTERNS = (
    ("Denial", rf"\b(?:not|never|no longer|isn t|wasn t) (?:be |been )?{_UNDER}"),
    (
        "Agpl-{}.0",
        rf"{_UNDER}(?:gnu )?(?:affero general public license|agpl){_VERSION}(\d)",
    ),
    (
        "Lgpl-{}",
        rf"{_UNDER}(?:gnu )?(?:lesser general public license|lgpl){_VERSION}(2\.1)",
    ),
    (
        "Lgpl-{}.0",
        rf"{_UNDER}(?:gnu )?(?:l\w+ general public license|lgpl){_VERSION}(\d)",
    ),
    ("Gpl-{}.0", rf"{_UNDER}(?:gnu )?(?:general public license|gpl){_VERSION}(\d)"),
    ("Gpl", rf"^(?:this .*?)?{_UNDER}(?:gnu )?(?:general public license|gpl)\b"),
    ("Apache-{}", rf"{_UNDER}apache(?: software)?{_VERSION}(\d\.\d)"),
    ("Apache-{}.0", rf"{_UNDER}apache(?: software)?{_VERSION}(\d)"),
    (
        "Mozilla-{}",
        rf"(?:{_UNDER}|terms of the )(?:mozilla public|mpl){_VERSION}(\d\.\d)",
    ),
    ("Eclipse-{}", rf"{_UNDER}(?:eclipse public|epl){_VERSION}(\d\.\d)"),
    ("Commons-BY-NC-SA-{}", rf"{_CREATIVE}{_NC}{_SA}{_VERSION}(\d\.\d)"),
    ("Commons-BY-NC-ND-{}", rf"{_CREATIVE}{_NC}{_ND}{_VERSION}(\d\.\d)"),
    ("Commons-BY-NC-{}", rf"{_CREATIVE}{_NC}{_VERSION}(\d\.\d)"),
    ("Commons-BY-SA-{}", rf"{_CREATIVE}{_SA}{_VERSION}(\d\.\d)"),
    ("Commons-BY-ND-{}", rf"{_CREATIVE}{_ND}{_VERSION}(\d\.\d)"),
    ("Commons-BY-{}", rf"{_CREATIVE}{_VERSION}(\d\.\d)"),
    (
        "CommonsZero",
        rf"{_UNDER}(?:cc ?0|creative commons (?:zero|cc0))\b|^cc0 1.0 universal",
    ),
    ("BsdNamed-{}", rf"{_UNDER}(?:bsd )?([234]) clause(?: bsd| license|$)"),
    ("MitNamed", rf"{_UNDER}mit(?: license| style license|$)"),
    ("IscNamed", rf"{_UNDER}isc(?: license|$)"),
    ("BoostNamed", rf"{_UNDER}boost software license"),
    (
        "MitGrant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MitNotice",
        "copyright notice and this permission notice .{0,40}shall be included in all",
    ),
    (
        "IscGrant",
        "permission to use copy modify and .{1,80} without fee .{1,40} provided that",
    ),
    (
        "FreeGrant",
        "permission to use copy modify and .{1,80} without fee is hereby granted$",
    ),
    (
        "PythonParties",
        "this license agreement is between the python software foundation",
    ),
    (
        "PythonGrant",
        "psf hereby grants licensee a nonexclusive royalty free world wide license",
    ),
    (
        "BsdGrant",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "BsdSource",
        "redistributions? of source code must retain (?:the )?(?:above )?copyright",
    ),
    (
        "BsdBinary",
        "redistributions? in binary form must reproduce (?:the )?(?:above )?copyright",
    ),
    (
        "BsdAdvertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "BsdEndorsement",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "ZlibGrant",
        "permission is granted to anyone to use this software for any purpose",
    ),
    ("ZlibOrigin", "the origin of this software must not be misrepresented"),
    (
        "Unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "PublicDomain",
        "(?:released into|dedicated to|placed in|placed into) the public domain",
    ),
    ("AsIs", r"software is provided (?:by .{1,80} )?as is"),
    ("RightsReserved", "all rights reserved"),
    ("Copyright", r"^(?:copyright )+(?:c )?\d{4}"),
)
# The suffix appended to a versioned identifier when its sentence also matches this pattern.
LATER_MARK = "+"
LATER = r"any later version|\d or later"

# Each rule pairs a licence with the consecutive sentence identifiers it requires. Rules are applied
# in order, and the first match consumes its sentences. ``$1`` is the rule's first capture group.
_ANY = r"([\w.-]+)"
RULES = (
    ("$1", [r"Spdx-([^ ]+)"]),
    (
        "BSD-4-Clause",
        ["BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"],
    ),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("BSD-$1-Clause", [f"BsdNamed-{_ANY}"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("MIT-0", ["MitGrant", "AsIs"]),
    ("MIT", ["MitNamed"]),
    ("ISC", ["IscGrant", "AsIs"]),
    ("ISC", ["IscNamed"]),
    ("0BSD", ["FreeGrant", "AsIs"]),
    ("PSF-2.0", ["PythonParties", "PythonGrant"]),
    ("Zlib", ["ZlibGrant", "ZlibOrigin"]),
    ("AGPL-$1-or-later", [rf"Agpl-{_ANY}\+"]),
    ("AGPL-$1-only", [f"Agpl-{_ANY}"]),
    ("LGPL-$1-or-later", [rf"Lgpl-{_ANY}\+"]),
    ("LGPL-$1-only", [f"Lgpl-{_ANY}"]),
    ("GPL-$1-or-later", [rf"Gpl-{_ANY}\+"]),
    ("GPL-$1-only", [f"Gpl-{_ANY}"]),
    ("GPL-1.0-or-later", ["Gpl"]),
    ("Apache-$1", [rf"Apache-{_ANY}\+?"]),
    ("MPL-$1", [rf"Mozilla-{_ANY}\+?"]),
    ("EPL-$1", [rf"Eclipse-{_ANY}\+?"]),
    ("CC-$1", [rf"Commons-{_ANY}\+?"]),
    ("CC0-1.0", ["CommonsZero"]),
    ("BSL-1.0", ["BoostNamed"]),
    ("Unlicense", ["Unlicense"]),
    ("LicenseRef-Public-Domain", ["PublicDomain"]),
)
# The fallback for a document that reserves all rights and matches no rule.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Only sentences containing one of these keywords are classified. The lookahead is for performance.
LEGAL_KEYWORD_PATTERN = (
    r"(?=[lLcCrRpPsS©AGMEBI])(?:©"
    r"|(?i:licen[sc]|copyright|rights\W+reserved|permission|redistribut|software|public\W+domain"
    r"|creative\W+commons)|\b(?:[AL]?GPL|MPL|EPL|BSD|MIT|ISC|Apache|CC[ -]?(?:BY|0)))"
)

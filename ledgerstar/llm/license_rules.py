"""Signature rules for licence statements, written over normalised text.

Normalised text is lower-case words joined by single spaces, so the patterns need no
punctuation: ``version 2.0`` reads ``version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple

EXACT, GRANT, MENTION = 3, 2, 1


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


#: Phrases that are always reported, whatever else matches around them.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Every match of a rule or phrase holds one of these, so texts without them are done at once.
GATES = (
    "licen",
    "cc by",
    "cc0",
    "cc zero",
    "creative commons",
    "public domain",
    "rights reserved",
    "copyright",
    "permission is hereby",
    "redistribution and use",
    "without warranty",
    "proprietary",
    "may not be",
    "hereby granted",
    "materials provided with the distribution",
    "without any express or implied",
    "this product includes software",
    "openrail",
    "open rail",
    "x consortium",
)

#: What stands between a GNU licence's name and its version in file headers.
PUBLISHED = r"(?:as published by the free software foundation )?(?:either )?"

#: label: (keywords, of which every spelling starts a word with one; spelled-out names;
#: identifier words)
FAMILIES = {
    "apache-1.1": ("apache", r"apache (?:software )?licen[sc]e (?:version )?1 1", r"apache 1 1"),
    "apache-2.0": ("apache", r"apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?", r"apache 2 0"),
    "mit": ("mit", r"mit licen[sc]e", r"mit"),
    "mit-0": ("mit", r"mit no attribution(?: licen[sc]e)?", r"mit 0"),
    "x11": ("x11", r"x11 licen[sc]e", r"x11"),
    "isc": ("isc", r"isc licen[sc]e", r"isc"),
    "bsd-2-clause": ("bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e", r"bsd 2 clause"),
    "bsd-3-clause": ("bsd", r"(?:new|modified|revised|3 clause|three clause) bsd licen[sc]e", r"bsd 3 clause"),
    "bsd-4-clause": ("bsd", r"(?:original|4 clause|four clause) bsd licen[sc]e", r"bsd 4 clause"),
    "0bsd": ("bsd|0bsd", r"(?:zero clause|0 clause) bsd licen[sc]e", r"0bsd"),
    "gpl-1.0": ("gpl|general public", r"(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public licen[sc]e " + PUBLISHED + r"(?:version |v ?)1(?: 0)?", r"gpl (?:v1|1 0)(?: only| or later)?"),
    "gpl-2.0": ("gpl|general public", r"(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public licen[sc]e " + PUBLISHED + r"(?:version |v ?)2(?: 0)?", r"gpl ?(?:v2|2 0)(?: only| or later)?"),
    "gpl-3.0": ("gpl|general public", r"(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public licen[sc]e " + PUBLISHED + r"(?:version |v ?)3(?: 0)?", r"gpl ?(?:v3|3 0)(?: only| or later)?"),
    "lgpl-2.0": ("lgpl|library general", r"(?:gnu )?library general public licen[sc]e(?: " + PUBLISHED + r"(?:version |v ?)2(?: 0)?)?", r"lgpl ?(?:v2|2 0)(?: only| or later)?"),
    "lgpl-2.1": ("lgpl|lesser general", r"(?:gnu )?lesser general public licen[sc]e " + PUBLISHED + r"(?:version |v ?)2 1", r"lgpl ?(?:v2 1|2 1)(?: only| or later)?"),
    "lgpl-3.0": ("lgpl|lesser general", r"(?:gnu )?lesser general public licen[sc]e " + PUBLISHED + r"(?:version |v ?)3(?: 0)?", r"lgpl ?(?:v3|3 0)(?: only| or later)?"),
    "agpl-3.0": ("agpl|affero", r"(?:gnu )?affero general public licen[sc]e(?: " + PUBLISHED + r"(?:version |v ?)3(?: 0)?)?", r"agpl ?(?:v3|3 0)(?: only| or later)?"),
    "gfdl-1.3": ("gfdl|free documentation", r"(?:gnu )?free documentation licen[sc]e(?: version 1 3)?", r"gfdl 1 3(?: only| or later)?"),
    "mpl-1.1": ("mozilla|mpl", r"mozilla public licen[sc]e (?:version |v ?)?1 1", r"mpl 1 1"),
    "mpl-2.0": ("mozilla|mpl", r"mozilla public licen[sc]e (?:version |v ?)?2(?: 0)?", r"mpl 2 0"),
    "epl-1.0": ("eclipse|epl", r"eclipse public licen[sc]e (?:version |v ?)?1 0", r"epl 1 0"),
    "epl-2.0": ("eclipse|epl", r"eclipse public licen[sc]e (?:version |v ?)?2 0", r"epl 2 0"),
    "eupl-1.2": ("european union|eupl", r"(?:european union public licen[sc]e|eupl)(?: (?:version |v ?)?1 2)?", r"eupl 1 2"),
    "cddl-1.0": ("cddl|common development", r"common development and distribution licen[sc]e(?: version 1 0)?", r"cddl 1 0"),
    "cpl-1.0": ("common public|cpl", r"common public licen[sc]e(?: version 1 0)?", r"cpl 1 0"),
    "artistic-2.0": ("artistic", r"artistic licen[sc]e (?:version |v ?)?2 0", r"artistic 2 0"),
    "artistic-1.0": ("artistic", r"(?:perl )?artistic licen[sc]e(?: 1 0)?", r"artistic 1 0"),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[sc]e", r"zlib"),
    "bsl-1.0": ("boost|bsl", r"boost software licen[sc]e(?: version 1 0)?", r"bsl 1 0"),
    "busl-1.1": ("business source|busl", r"business source licen[sc]e(?: 1 1)?", r"busl 1 1"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", r"unlicense"),
    "wtfpl": ("wtfpl|what the fuck", r"do what the fuck you want to public licen[sc]e", r"wtfpl"),
    "postgresql": ("postgresql", r"postgresql licen[sc]e", r"postgresql"),
    "python-2.0": ("python|psf", r"python software foundation licen[sc]e(?: version 2)?", r"(?:python|psf) 2 0"),
    "ruby": ("ruby", r"ruby licen[sc]e", r"ruby"),
    "openssl": ("openssl", r"openssl licen[sc]e", r"openssl"),
    "ofl-1.1": ("open font|ofl", r"(?:sil )?open font licen[sc]e(?: version 1 1)?", r"ofl 1 1"),
    "odbl-1.0": ("open database|odbl", r"open database licen[sc]e(?: v1 0)?", r"odbl 1 0"),
    "odc-by-1.0": ("open data commons|odc", r"open data commons attribution licen[sc]e", r"odc by 1 0"),
    "sspl-1.0": ("server side public|sspl", r"server side public licen[sc]e", r"sspl 1 0"),
    "elastic-2.0": ("elastic", r"elastic licen[sc]e(?: 2 0)?", r"elastic 2 0"),
    "openrail": ("openrail|open rail|open responsible|responsible ai", r"(?:creativeml )?(?:(?:open )?responsible ai licen[sc]e|open ?rail(?: m)?)", r"openrail(?: m)?"),
    "cc0-1.0": ("cc0|cc zero", r"(?:creative commons zero|cc0|cc zero)(?: 1 0)?(?: universal)?(?: licen[sc]e)?", r"cc0 1 0"),
    "public-domain": ("public domain|pddl", r"(?:(?:released |dedicated |placed )?(?:in|into|to) the public domain|public domain dedication and licen[sc]e)", r"pddl 1 0"),
    "cc-by-any": ("cc by|creative commons", r"(?:cc by|creative commons attribution)(?: [1-4] 0)?(?: international| unported)?(?: licen[sc]e)?", r"cc by [1-4] 0"),
    "cc-by-sa": ("cc by|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] 0)?(?: international| unported)?(?: licen[sc]e)?", r"cc by sa [1-4] 0"),
    "cc-by-nc": ("cc by|creative commons", r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] 0)?(?: international| unported)?(?: licen[sc]e)?", r"cc by nc [1-4] 0"),
    "cc-by-nd": ("cc by|creative commons", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [1-4] 0)?(?: international| unported)?(?: licen[sc]e)?", r"cc by nd [1-4] 0"),
    "cc-by-nc-sa": ("cc by|creative commons", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] 0)?(?: international| unported)?(?: licen[sc]e)?", r"cc by nc sa [1-4] 0"),
    "cc-by-nc-nd": ("cc by|creative commons", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4] 0)?(?: international| unported)?(?: licen[sc]e)?", r"cc by nc nd [1-4] 0"),
}

#: How a licence is stated around its name or identifier: template, priority, confidence.
STATEMENTS = (
    (r"spdx licen[sc]e identifier {ident}", EXACT, 1.0),
    (r"(?:opensource|creativecommons|gnu|apache|spdx) org licen[sc]es {ident}", EXACT, 0.95),
    (r"licen[sc]ed (?:to you )?(?:under|by) (?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?(?:{name}|{ident})", GRANT, 0.9),
    (r"(?:released|distributed|published|available|provided|covered) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{name}", GRANT, 0.9),
    (r"(?:subject to|governed by|in compliance with|accordance with) (?:the )?(?:terms of (?:the )?)?(?:{name}|{ident} licen[sc]e)", GRANT, 0.85),
    (r"(?:see|read|copy of) (?:the )?{name}", MENTION, 0.7),
    (r"{name}", MENTION, 0.6),
)

PERMITTED = r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .{0,300}? to permit persons to whom the software is furnished to do so"
ANY_PURPOSE = r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"
MATERIALS = r"materials provided with the distribution (?:3 )?"

#: The text by which each licence grants its rights, where that names it otherwise or not at all.
HEADERS = tuple(
    Rule(label, (keyword,), pattern, EXACT, 0.95)
    for label, keyword, pattern in (
        ("apache-1.1", "apache software foundation", r"the following acknowledge?ment this product includes software developed by the apache software foundation"),
        ("apache-2.0", "apache license", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
        ("mit", "permission is hereby", PERMITTED + r" subject to the following conditions"),
        ("mit-0", "permission is hereby", PERMITTED + r" the software is provided as is"),
        ("x11", "x consortium", r"the name of the x consortium shall not be used in advertising"),
        ("isc", "permission to use", ANY_PURPOSE + r" provided that the above copyright notice and this permission notice appear in all copies"),
        ("0bsd", "permission to use", ANY_PURPOSE + r" the software is provided as is"),
        ("bsd-2-clause", "materials provided", MATERIALS + r"this software is provided"),
        ("bsd-3-clause", "materials provided", MATERIALS + r"neither the names? of"),
        ("bsd-4-clause", "materials provided", MATERIALS + r"all advertising materials mentioning features or use of this software"),
        ("zlib", "without any express", r"this software is provided as is without any express or implied warranty in no event will the authors? be held liable"),
        ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
        ("postgresql", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
        ("ruby", "ruby is copyrighted", r"ruby is copyrighted free software"),
        ("openssl", "openssl project", r"this product includes software developed by the openssl project"),
        ("cc0-1.0", "to the extent possible", r"to the extent possible under law .{1,100}? waived all copyright and related or neighbou?ring rights"),
    )
)

#: Statements that name no particular licence.
NOTICES = (
    Rule("reserved", ("rights reserved",), r"(?:some|no) rights reserved", MENTION, 0.5),
    Rule("copyright", ("copyright",), r"copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?", MENTION, 0.3),
    Rule("permissive-grant", ("permission is hereby",), r"permission is hereby granted free of charge to any person obtaining a copy", GRANT, 0.9),
    Rule("bsd-style-grant", ("redistribution and use",), r"redistribution and use in source and binary forms with or without modification are permitted", GRANT, 0.9),
    Rule("no-warranty", ("without warranty",), r"(?:provided as is )?without warranty of any kind", MENTION, 0.4),
    Rule("proprietary", ("proprietary",), r"(?:confidential and proprietary|proprietary and confidential)", GRANT, 0.8),
    Rule("no-redistribution", ("may not be",), r"may not be (?:reproduced|copied|redistributed|republished)", GRANT, 0.7),
)


def all_rules() -> list[Rule]:
    """Every rule: one for each licence family and way to state it, then grant texts and notices."""
    stated = [
        Rule(label, tuple(keywords.split("|")), template.format(name=f"(?:{name})", ident=f"(?:{ident})"), priority, confidence)
        for label, (keywords, name, ident) in FAMILIES.items()
        for template, priority, confidence in STATEMENTS
    ]
    return [*stated, *HEADERS, *NOTICES]

from __future__ import annotations

import re

import pytest

from ledgerstar.llm.license_rules import FAMILIES, PHRASES, Rule, all_rules
from ledgerstar.llm.license_scan import scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None,
    "",
    "  ...  ",
    "cc by",
    "CC-BY! cc by/cc BY",
    "É Ü all rights\nreserved é GENERAL public License",
    "Released under the MIT License.",
    "This work is licensed under the GNU General Public License, version 3.",
    "mit der von cc bye",
    "Licensed under CC BY-NC 4.0. All rights reserved " * 300,
]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def places(words):
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]


def test_phrases_equal_a_scan_word_by_word(rows):
    docs = rows("doc_id long, text string, matches int", *[(i, t, 0) for i, t in enumerate(TEXTS)])
    for row in scan_licenses(docs).collect():
        words = WORD.findall(lowered(TEXTS[row.doc_id]))
        assert row.n_words == len(words)
        assert sorted((m["first"], m["label"]) for m in row.matches if m["phrase"]) == places(words)


def labels(rows, text):
    return {m["label"] for m in scan_licenses(rows("doc_id long, text string", (1, text))).first().detections}


@pytest.mark.parametrize(
    "text, label",
    [
        ("Released under the MIT License.", "mit"),
        ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
        ("licensed under the GNU General Public License, version 3.", "gpl-3.0"),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("dedicated to the public domain", "public-domain"),
    ],
)
def test_statement_names_its_license(rows, text, label):
    assert label in labels(rows, text)


def test_contained_match_of_lower_priority_is_suppressed(rows):
    rules = [
        Rule("long", ("alpha",), "alpha beta gamma", 2, 0.9),
        Rule("inner", ("beta",), "beta", 1, 0.5),
        Rule("urgent", ("gamma",), "gamma", 3, 1.0),
        Rule("crossing", ("gamma",), "gamma delta", 1, 0.5),
    ]
    found = scan_licenses(rows("doc_id long, text string", (1, "alpha beta gamma delta")), rules=rules, phrases={}).first()
    assert {m["label"] for m in found.matches} == {"long", "inner", "urgent", "crossing"}
    assert {m["label"] for m in found.detections} == {"long", "urgent", "crossing"}


def test_there_are_hundreds_of_rules_and_an_empty_table_works(rows):
    assert len(all_rules()) > 200
    assert scan_licenses(rows("doc_id long, text string")).count() == 0


GNU = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
BSD = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
CC = "This work is licensed under a Creative Commons {} 4.0 International License."
#: label: (SPDX identifier, how files under the licence state it)
STATED = {
    "apache-1.1": ("Apache-1.1", 'must include the following acknowledgment: "This product includes software developed by the Apache Software Foundation (http://www.apache.org/)."'),
    "apache-2.0": ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    "mit": ("MIT", MIT + ", subject to the following conditions:"),
    "mit-0": ("MIT-0", MIT + '. THE SOFTWARE IS PROVIDED "AS IS"'),
    "x11": ("X11", "Except as contained in this notice, the name of the X Consortium shall not be used in advertising"),
    "isc": ("ISC", ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    "0bsd": ("0BSD", ISC + '. THE SOFTWARE IS PROVIDED "AS IS"'),
    "bsd-2-clause": ("BSD-2-Clause", BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    "bsd-3-clause": ("BSD-3-Clause", BSD + "3. Neither the name of the copyright holder nor the names of its contributors"),
    "bsd-4-clause": ("BSD-4-Clause", BSD + "3. All advertising materials mentioning features or use of this software must display"),
    "gpl-1.0": ("GPL-1.0-or-later", GNU.format("General Public License", "1")),
    "gpl-2.0": ("GPL-2.0-only", GNU.format("General Public License", "2")),
    "gpl-3.0": ("GPL-3.0-or-later", GNU.format("General Public License", "3")),
    "lgpl-2.0": ("LGPL-2.0-only", GNU.format("Library General Public License", "2")),
    "lgpl-2.1": ("LGPL-2.1-or-later", GNU.format("Lesser General Public License", "2.1")),
    "lgpl-3.0": ("LGPL-3.0-only", GNU.format("Lesser General Public License", "3")),
    "agpl-3.0": ("AGPL-3.0-or-later", GNU.format("Affero General Public License", "3")),
    "gfdl-1.3": ("GFDL-1.3-only", "under the terms of the GNU Free Documentation License, Version 1.3 or any later version"),
    "mpl-1.1": ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    "mpl-2.0": ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "epl-1.0": ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    "epl-2.0": ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    "eupl-1.2": ("EUPL-1.2", "Licensed under the EUPL, Version 1.2 or - as soon they will be approved"),
    "cddl-1.0": ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License"),
    "cpl-1.0": ("CPL-1.0", "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS COMMON PUBLIC LICENSE"),
    "artistic-2.0": ("Artistic-2.0", "under the terms of the Artistic License (2.0)"),
    "artistic-1.0": ("Artistic-1.0", 'The "Artistic License" Preamble'),
    "zlib": ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    "bsl-1.0": ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    "busl-1.1": ("BUSL-1.1", "Business Source License 1.1"),
    "unlicense": ("Unlicense", "This is free and unencumbered software released into the public domain."),
    "wtfpl": ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    "postgresql": ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"),
    "python-2.0": ("Python-2.0", "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2"),
    "ruby": ("Ruby", "Ruby is copyrighted free software by Yukihiro Matsumoto"),
    "openssl": ("OpenSSL", "This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit"),
    "ofl-1.1": ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    "odbl-1.0": ("ODbL-1.0", "is made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/"),
    "odc-by-1.0": ("ODC-By-1.0", "is made available under the Open Data Commons Attribution License"),
    "sspl-1.0": ("SSPL-1.0", "under the terms of the Server Side Public License, version 1, as published by MongoDB, Inc."),
    "elastic-2.0": ("Elastic-2.0", "Licensed under the Elastic License 2.0"),
    "openrail": ("OpenRAIL-M", "CreativeML Open RAIL-M"),
    "cc0-1.0": ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    "public-domain": ("PDDL-1.0", "is made available under the Public Domain Dedication and License v1.0"),
    "cc-by-any": ("CC-BY-4.0", CC.format("Attribution")),
    "cc-by-sa": ("CC-BY-SA-4.0", CC.format("Attribution-ShareAlike")),
    "cc-by-nc": ("CC-BY-NC-4.0", CC.format("Attribution-NonCommercial")),
    "cc-by-nd": ("CC-BY-ND-4.0", CC.format("Attribution-NoDerivatives")),
    "cc-by-nc-sa": ("CC-BY-NC-SA-4.0", CC.format("Attribution-NonCommercial-ShareAlike")),
    "cc-by-nc-nd": ("CC-BY-NC-ND-4.0", CC.format("Attribution-NonCommercial-NoDerivatives")),
}


def test_every_license_is_known_by_its_header_and_identifier(rows):
    assert STATED.keys() == FAMILIES.keys()
    texts = [(label, text) for label, (spdx, header) in STATED.items() for text in (f"SPDX-License-Identifier: {spdx}", header)]
    found = scan_licenses(rows("doc_id long, text string", *((i, text) for i, (_, text) in enumerate(texts)))).collect()
    named = {r.doc_id: {m["label"] for m in r.detections if not m["phrase"]} & FAMILIES.keys() for r in found}
    assert [(text, named[i]) for i, (label, text) in enumerate(texts) if named[i] != {label}] == []


def contained(match, others):
    inside = lambda o: o["first"] <= match["first"] and o["end"] >= match["end"] and o["priority"] >= match["priority"]
    return any(o is not match and inside(o) and (o["first"], o["end"], o["priority"]) != (match["first"], match["end"], match["priority"]) for o in others)


def test_suppression_in_a_long_text_equals_comparing_all_matches(rows):
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0, all rights reserved. " * 150
    both = scan_licenses(rows("doc_id long, text string", (1, text), (1, text))).collect()
    assert both[0] == both[1]
    kept = {(m["first"], m["end"]) for m in both[0].detections}
    assert len(both[0].matches) > 600
    assert kept == {(m["first"], m["end"]) for m in both[0].matches if not contained(m, both[0].matches)}


def test_a_text_of_many_statements_takes_no_square_of_the_time(rows):
    found = scan_licenses(rows("doc_id long, text string", (1, "cc by " * 60_000))).first()
    assert found.n_words == 120_000
    assert [m["first"] for m in found.matches if m["phrase"]] == list(range(0, 120_000, 2))

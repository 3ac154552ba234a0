"""License scans against a brute-force comparison, on texts made up for the tests."""

import random
from difflib import SequenceMatcher

import pytest

from topicwire.llm import licenses
from topicwire.llm.license_texts import TEXTS

PROSE = "the of to and a in is software copy under license any use notice for this river stone by or with".split()


def edited(text, edits):
    """``text`` with single words replaced, dropped or added at random places; version numbers stay."""
    words = text.split()
    for _ in range(edits):
        at = random.choice([k for k, word in enumerate(words[:-1]) if k and word.isalpha()])
        words[at:at + 1] = random.choice([["changed"], [], [words[at], "added"]])
    return "\n * ".join(" ".join(words[k:k + 9]) for k in range(0, len(words), 9))


def test_every_edited_copy_is_found_between_prose():
    random.seed(5)
    scanner = licenses.Scanner(licenses.standard_templates())
    for name, text in TEXTS * 4:
        parts, expected = [], []
        for _ in range(3):
            parts.append(" ".join(random.choices(PROSE, k=random.randint(0, 300))) + " . ")
            start = sum(map(len, parts))
            parts.append(edited(text, len(text.split()) // 30))
            expected.append((name, start, start + len(parts[-1].rstrip(".*\n "))))
        found = scanner.scan("".join(parts))
        whole = [(s["license"], s["start"], s["end"]) for s in found if s["end"] - s["start"] > 100]
        assert [w[0] for w in whole] == [name] * 3
        assert all(abs(a[1] - b[1]) < 40 and abs(a[2] - b[2]) < 40 for a, b in zip(whole, expected))


def test_alignment_is_in_order_and_close_to_the_best():
    random.seed(6)
    for name, text in TEXTS:
        words, copy = licenses._words(text), licenses._words(edited(text, 12))
        places = licenses.aligned(words, copy)
        assert all(words[a] == copy[b] for a, b in places)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(places, places[1:]))
        best = sum(m.size for m in SequenceMatcher(None, words, copy, autojunk=False).get_matching_blocks())
        assert len(places) >= 0.98 * best


@pytest.mark.parametrize("text, expected", [
    ("é😀 Released under the MIT License.", [("MIT", 12, 33)]),
    ("under CC BY-NC 4.0. Under CC BY 4.0, under\nCC-BY-NC 4.0", [("CC-BY-NC-4.0", 0, 18), ("CC-BY-4.0", 20, 35), ("CC-BY-NC-4.0", 37, 55)]),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("İ under the GNU General Public License, version 3.", [("GPL-3.0", 2, 49)]),
    ("The MIT license is short.", []),
    ("under the terms of the GNU Lesser General Public License, version 3.0", [("LGPL-3.0", 0, 69)]),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", [("MPL-2.0", 0, 58)]),
    ("under the terms of the Mozilla Public License, v. 1.1.", []),
    ("# SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\n", [("GPL-2.0", 2, 43)]),
    ("/* SPDX-License-Identifier: (mit OR Zlib) */ under the MIT License", [("MIT", 3, 32), ("Zlib", 36, 40), ("MIT", 45, 66)]),
])
def test_notices(text, expected):
    found = licenses.Scanner(licenses.standard_templates()).scan(text)
    assert [(s["license"], s["start"], s["end"]) for s in found] == expected


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
    Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License
    for more details."""


@pytest.mark.parametrize("text, expected", [
    (GNU_HEADER.format("General", 2), ["GPL-2.0"]),
    (GNU_HEADER.format("General", "3.0"), ["GPL-3.0"]),
    (GNU_HEADER.format("General", 4), []),
    (GNU_HEADER.format("Affero General", 3), ["AGPL-3.0"]),
    (GNU_HEADER.format("Affero General", 2), []),
    (GNU_HEADER.format("Lesser General", 3), ["LGPL-3.0"]),
    (GNU_HEADER.format("Lesser General", 2.1), ["LGPL-2.1"]),
    (GNU_HEADER.format("House General", 3), []),
    ("""This Source Code Form is subject to the terms of the Mozilla Public
     * License, v. 2.0. If a copy of the MPL was not distributed with this
     * file, You can obtain one at http://mozilla.org/MPL/2.0/.""", ["MPL-2.0"]),
])
def test_similar_file_headers_are_told_apart(text, expected):
    found = licenses.Scanner(licenses.standard_templates()).scan(text)
    assert [s["license"] for s in found] == expected
    assert all(s["start"] == 0 and text[s["end"]:].strip("/.") == "" for s in found)


def test_columns_of_odd_rows(spark):
    notice = "Released under the MIT License."
    texts = [None, "", " \n", "under", "under the " * 5000, "a" * 5000, notice, notice, "x " * 20000 + notice]
    docs = spark.createDataFrame([(n, t, "old") for n, t in enumerate(texts)], "doc_id long, text string, licenses string")
    rows = {r.doc_id: r for r in licenses.with_licenses(docs).collect()}
    assert [len(rows[n].licenses) for n in range(len(texts))] == [0] * 6 + [1] * 3
    assert rows[8].licenses[0].start == 40009 and rows[6].licenses == rows[7].licenses
    assert licenses.with_licenses(docs.limit(0)).count() == 0
    own = [licenses.template("house", "ask the house before use")]
    assert licenses.with_licenses(docs, own).where("size(licenses) > 0").count() == 0
    with pytest.raises(ValueError):
        licenses.template("none", "one")

"""License notices in texts made for the test."""

from __future__ import annotations

from tenderlens.llm.licenses import license_notices, rules


def found(table, *texts):
    df = table(list(enumerate(texts)), "doc_id long, text string")
    return [r for r in license_notices(df).orderBy("doc_id").collect()]


def test_every_rule_compiles_and_there_are_hundreds(table):
    assert len(rules()) > 200
    assert found(table, " ".join(r.keyword for r in rules()))[0]["n_words"] > 200


def test_places_and_labels(table):
    one, two, three = found(
        table, "Code under the MIT License. mit license, again; Licensed under the Apache License, Version 2.0.",
        "We commit licenses to memory. GNU  General\nPublic License, version 3!", "Summit license and ccby: nothing")
    assert (one["places"], one["base_labels"]) == ([3, 5, 11], ["apache", "mit"])
    assert one["labels"] == ["apache", "apache-2.0", "mit"] and one["score"] == 0.95
    assert (two["places"], two["labels"]) == ([5], ["gpl", "gpl-3.0"])
    assert (three["places"], three["labels"], three["score"]) == ([], [], 0.0)


def test_a_detection_within_another_is_dropped(table):
    row, = found(table, "released under the terms of the Mozilla Public License 2.0")
    assert [(d["label"], d["start"], d["end"]) for d in row["detections"]] == [("mpl-2.0", 0, 11)]


def test_odd_rows(odd_docs, no_docs):
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in license_notices(odd_docs).collect()) == [
        (0, 5), (1, 6), (1, 6), (2, 0), (3, 0), (4, 0), (5, 60_000), (6, 1), (7, 6)]
    assert license_notices(no_docs).count() == 0


def test_standard_headers_and_names_without_a_version(table):
    texts = {
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.": "lgpl-2.1",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License": "gpl-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "released under the GPL": "gpl", "released under the LGPL": "lgpl", "the Mozilla Public License": "mpl",
        "CC BY-SA 2.0": "cc-by-sa-2.0", "CC BY-NC-ND": "cc-by-nc-nd", "EUPL 1.1": "eupl-1.1",
        "Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa-3.0"}
    for text, row in zip(texts, found(table, *texts)):
        assert {d["label"] for d in row["detections"]} == {texts[text]}, text


def test_tags_of_source_files(table):
    names = ["MIT", "ISC", "0BSD", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-only", "MPL-2.0", "BSD-2-Clause",
             "BSD-3-Clause", "BSL-1.0", "EPL-2.0", "EUPL-1.2", "Unlicense", "Zlib", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "OFL-1.1", "PostgreSQL",
             "NCSA", "WTFPL", "MIT-0", "Artistic-2.0", "ODbL-1.0", "MS-PL", "UPL-1.0", "OSL-3.0", "AFL-3.0"]
    for name, row in zip(names, found(table, *[f"// SPDX-License-Identifier: {n}\n#include <a.h>" for n in names])):
        label = name.lower().removesuffix("-only").removesuffix("-or-later")
        assert {d["label"] for d in row["detections"]} == {label}, name
    both, free, zero = found(table, "SPDX-License-Identifier: MIT OR Apache-2.0", "released under 0BSD", "BSD Zero Clause License")
    assert both["labels"] == ["apache-2.0", "mit"]
    assert free["labels"] == zero["labels"] == ["0bsd"]

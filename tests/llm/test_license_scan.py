"""Licence notices against a plain search, and licence expressions against hand-made readings."""

import re

import pytest

from rulelake.llm.license_scan import NOTICES, expression_terms, scan_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("text, labels, restriction", [
    ("MIT", {"mit"}, 0.2),
    ("Apache-2.0 OR GPL-3.0-only", {"apache", "gpl"}, 0.2),
    ("MIT AND GPL-2.0-or-later", {"mit", "gpl"}, 0.7),
    ("MIT OR Apache-2.0 AND GPL-2.0-only", {"mit", "apache", "gpl"}, 0.2),
    ("(MIT OR Apache-2.0) AND GPL-2.0-only", {"mit", "apache", "gpl"}, 0.7),
    ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, 0.5),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND CC-BY-NC-4.0", {"gpl", "cc-by-nc"}, 0.9),
    ("((BSD-3-Clause))", {"bsd"}, 0.2),
    ("(MIT AND (LGPL-2.1-only OR", {"mit", "lgpl"}, 0.5),
    ("MIT */ more words", {"mit"}, 0.2),
    ("LicenseRef-Ours", {"other"}, 1.0),
])
def test_expressions(text, labels, restriction):
    terms = expression_terms(text)
    assert (terms.labels, terms.restriction) == (labels, restriction)


@pytest.mark.parametrize("text", ["", "OR MIT", ")", "*/", "(("])
def test_no_expression(text):
    assert expression_terms(text) is None


TEXTS = {
    1: "Released under the MIT License. The mit-license, MIT\nLICENSE!",
    2: "Licensed under CC BY-NC 4.0, not cc bye or xcc by.",
    3: "GNU General Public License GNU General Public License",
    4: "GNU Lesser General Public License",
    5: None, 6: "", 7: "é MIT Licenseé mit license日 mit license",
    8: "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nGNU General Public License applies.",
    9: "SPDX-License-Identifier",
    10: "word " * 200_000 + "apache license",
    11: "SPDX-License-Identifier: Apache-2.0\n" * 3,
}


def test_notices_equal_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in TEXTS.items()], "doc_id long, text string, labels string, notices string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert set(got) == set(TEXTS)
    for doc_id, text in TEXTS.items():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(low)
        want = {(p, at) for p in NOTICES for at in range(len(words)) if words[at:at + len(p.split())] == p.split()}
        assert got[doc_id].n_words == len(words)
        assert {(n.phrase, n.word) for n in got[doc_id].notices} == want and len(got[doc_id].notices) == len(want)


def test_expression_outweighs_its_notice(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.restriction) for r in scan_licenses(docs).collect()}
    assert got[8] == (["gpl", "mit"], 0.2)
    assert got[3] == (["gpl"], 0.7)
    assert got[9] == ([], 0.0)
    assert got[11] == (["apache"], 0.2)
    assert got[2] == (["cc-by", "cc-by-nc"], 0.9)

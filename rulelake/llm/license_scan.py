"""Licence notices and identifier tags in documents, and how far the terms restrict reuse.

An Aho-Corasick automaton finds the phrases of licence notices and the tag
``SPDX-License-Identifier`` in one pass over a document's words. The licence
expression behind a tag is read with a shunting-yard parser: of licences joined
by OR the reader may choose the freest, all of those joined by AND bind, and an
exception after WITH loosens its licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = "spdx license identifier"

# Words of a licence notice and the licence that they name.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc",
    "cc by nc nd": "cc-by-nc",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
}

# How far each licence restricts reuse: 0 not at all, 1 wholly. Identifiers start with these names.
RESTRICTION = {
    "public-domain": 0.1, "cc0": 0.1, "unlicense": 0.1, "0bsd": 0.1,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.2, "cc-by": 0.2, "bsl": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6,
    "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "proprietary": 1.0, "other": 1.0,
}
# What an exception takes off the restriction of its licence.
EXCEPTION = 0.2

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+:-]+)")
# Everything but the letters a to z, digits and characters beyond ASCII separates words.
_TO_WORDS = bytes(b if b > 127 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 32 for b in range(256))


@dataclass(frozen=True)
class Terms:
    """What a licence expression asks for: the licences it names and how far they restrict reuse."""

    labels: frozenset[str]
    restriction: float


def licence_of(identifier: str) -> str:
    """The licence named by an identifier such as ``Apache-2.0``; ``other`` if it is not known."""
    low = identifier.lower()
    return max((name for name in RESTRICTION if re.match(re.escape(name) + r"(?![a-z])", low)), key=len, default="other")


def _combined(operator: str, left: Terms, right: Terms | str) -> Terms:
    if operator == "WITH":
        return Terms(left.labels, max(0.1, round(left.restriction - EXCEPTION, 3)))
    pick = min if operator == "OR" else max
    return Terms(left.labels | right.labels, pick(left.restriction, right.restriction))


def expression_terms(text: str) -> Terms | None:
    """Evaluate the licence expression that ``text`` starts with; None if it starts with none.

    Reading ends at the first token that cannot go on with the expression, so
    words behind it do no harm. Brackets left open are closed there, and an
    operator without a licence behind it is left out.
    """
    values: list[Terms | str] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        right = values.pop()
        values.append(_combined(operator, values.pop(), right))

    at, expects_value = 0, True
    while found := _TOKEN.match(text, at):
        token = found[1]
        word = token.upper()
        if expects_value:
            if token == "(" and not (operators and operators[-1] == "WITH"):
                operators.append(token)
            elif token in "()" or word in PRECEDENCE:
                break
            else:
                excepted = operators and operators[-1] == "WITH"
                label = licence_of(token)
                values.append(token if excepted else Terms(frozenset([label]), RESTRICTION[label]))
                expects_value = False
        elif word in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                apply()
            operators.append(word)
            expects_value = True
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
        at = found.end()
    while expects_value and operators:  # nothing stands behind the last operator or bracket
        expects_value = operators.pop() == "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Finds whole words only: every phrase has a space on either side."""
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _tagged(text: bytes, folded: bytes, words: list[int]) -> Iterator[str]:
    """What stands behind each tag, up to the end of its line; ``words`` are the tags' places."""
    letters = np.concatenate([np.frombuffer(folded, np.uint8) != 32, [False]])
    ends = np.flatnonzero(letters[:-1] & ~letters[1:]) + 1
    for word in words:
        start = int(ends[word + TAG.count(" ")])
        stop = text.find(b"\n", start)
        yield text[start:stop if stop >= 0 else len(text)].decode("utf-8", "replace").lstrip(": \t'\"")


def scan_text(text: bytes) -> dict:
    """Words, notices (phrase, label and first word, counted from 0), named licences and restriction of a UTF-8 text."""
    folded = text.lower().translate(_TO_WORDS)
    words = folded.split()
    # One byte is one character here, so places in the automaton's text are places in the bytes.
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in _automaton().iter(line)]
    notices, tags = [], []
    if hits:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        for (_, phrase), word in zip(hits, np.searchsorted(spaces, [at for at, _ in hits]).tolist(), strict=True):
            if phrase == TAG:
                tags.append(word)
            else:
                notices.append({"phrase": phrase, "label": NOTICES[phrase], "word": word})
    terms = [t for t in map(expression_terms, _tagged(text, folded, tags)) if t] if tags else []
    declared = frozenset().union(*(t.labels for t in terms))
    # A notice adds nothing where an expression already states the terms of its licence.
    limits = [t.restriction for t in terms] + [RESTRICTION[n["label"]] for n in notices if n["label"] not in declared]
    return {"n_words": len(words), "notices": notices, "labels": sorted(declared | {n["label"] for n in notices}),
            "restriction": max(limits, default=0.0)}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find the licences that documents name.

    Takes doc_id and text, and returns a row for each input row: doc_id,
    n_words, notices (phrase, label and the place of its first word), labels
    (all licences named by notices or tags, sorted) and restriction (0 if none
    is named, up to 1 for terms that forbid reuse). A null text counts as
    empty; other columns are ignored. Texts are read whole, one at a time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    notice = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f["n_words"] for f in found], pa.int64()),
                 pa.array([f["notices"] for f in found], pa.list_(notice)),
                 pa.array([f["labels"] for f in found], pa.list_(pa.string())),
                 pa.array([f["restriction"] for f in found], pa.float64())],
                names=["doc_id", "n_words", "notices", "labels", "restriction"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words long, notices array<struct<phrase:string,label:string,word:long>>, "
              "labels array<string>, restriction double")

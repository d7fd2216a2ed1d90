"""Quality rules on how much a document repeats itself.

A suffix array over the words of a document brings equal beginnings together;
the longest common prefixes of neighbours show, for every word, the longest
run starting there that also stands elsewhere in the document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
_SPACES = re.compile("[\x20\x09-\x0D]+")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the verdict; shares are in hundredths of a document's words."""

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    # Repeats of so many words or more count for the covered share.
    phrase: int = 5
    max_phrase_percent: int = 30
    # Longest run of words that may stand twice in a document.
    longest_repeat: int = 200


def repeat_lengths(words: list[bytes]) -> np.ndarray:
    """For each word the length of the longest run from there that occurs elsewhere in ``words`` too."""
    size = len(words)
    longest = np.zeros(size, np.int64)
    if size < 2:
        return longest
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ranks = np.fromiter(map(numbers.__getitem__, words), np.int64, size)
    levels, step, distinct = [], 1, len(numbers)
    while True:  # ranks order the runs of ``step`` words; doubling them ends with all suffixes apart
        levels.append(np.append(ranks, -1).astype(np.int32))
        if distinct == size:
            break
        follow = np.zeros(size, np.int64)
        follow[:-step] = ranks[step:] + 1
        keys = ranks * (size + 1) + follow
        order = np.argsort(keys, kind="stable")
        changes = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        ranks = np.empty(size, np.int64)
        ranks[order] = changes
        distinct, step = int(changes[-1]) + 1, 2 * step
    suffixes = np.argsort(ranks)
    one, other = suffixes[:-1], suffixes[1:]
    common = np.zeros(size - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        left, right = levels[level][one + common], levels[level][other + common]
        common += ((left == right) & (left >= 0)) * (1 << level)
    longest[one] = common
    longest[other] = np.maximum(longest[other], common)
    return longest


def covered(lengths: np.ndarray, least: int) -> int:
    """Words inside repeated runs of ``least`` words or more: the union of their spans."""
    starts = np.flatnonzero(lengths >= least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + lengths[starts], -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_phrase_words", "longest_repeat")


def measures(text: str, rules: RepetitionRules) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.encode().split()
    lengths = repeat_lengths(words)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif _SPACES.fullmatch(line) is None and line:
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)), repeated_lines,
            covered(lengths, rules.window), covered(lengths, rules.phrase), int(lengths.max(initial=0)))


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Measure and judge every document: doc_id, the MEASURES, base_failed and kept.

    Takes doc_id and text. ``base_failed`` marks documents of too few words or
    with too many words in repeated windows; ``kept`` also needs the share of
    words in repeated phrases and the longest repeat to be within the limits.
    A null text has no words and fails. One row for each input row.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(t, rules) for t in batch.column("text").to_pylist()]
            columns = zip(*rows, strict=True) if rows else [()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]],
                                             names=["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    n_words = F.col("n_words")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
            .withColumn("base_failed", (n_words < rules.min_words)
                        | (100 * F.col("n_repeat_words") > rules.max_window_percent * n_words))
            .withColumn("kept", ~F.col("base_failed")
                        & (100 * F.col("n_phrase_words") <= rules.max_phrase_percent * n_words)
                        & (F.col("longest_repeat") <= rules.longest_repeat)))


def drop_repetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` whose text ``repetition_report`` keeps, with all their columns."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for text in batch.column("text").to_pylist():
                n_words, _, _, _, windows, phrases, longest = measures(text or "", rules)
                keep.append(n_words >= rules.min_words and 100 * windows <= rules.max_window_percent * n_words
                            and 100 * phrases <= rules.max_phrase_percent * n_words
                            and longest <= rules.longest_repeat)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(judge, docs.schema)

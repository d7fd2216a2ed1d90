"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound by multiplying their vectors, each rotated by its place; a text is the
sum of its bound vectors and a language that of all its texts. A document gets
the language whose sum points most nearly the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
_TEXTS = 256
_LETTERS = 1_000_000
_GRAMS = 16_384


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.int32)
    return np.where(np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000), points, 0)


@lru_cache(maxsize=20_000)
def _letter_vector(letter: int) -> np.ndarray:
    return (np.random.default_rng(letter).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.float32)


def _bound(letters: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The vectors of n-grams given as rows of numbers into ``letters``."""
    used, places = np.unique(grams, return_inverse=True)
    places = places.reshape(grams.shape)
    vectors = np.stack([_letter_vector(x) for x in letters[used].tolist()])
    out = vectors[places[:, -1]]
    for back in range(1, grams.shape[1]):
        out *= np.roll(vectors, back, axis=1)[places[:, -1 - back]]
    return out


def trigram_sums(texts: list[str], groups: np.ndarray, size: int) -> np.ndarray:
    """The summed trigram vectors of the texts of each group (``size`` x DIMENSIONS).

    Lower-cased; what lies between letters is one gap, and a trigram has a
    letter in its middle. Trigrams are counted _LETTERS at a time and bound
    _GRAMS at a time, so that long texts and large alphabets need little memory.
    """
    low = [t.lower() for t in texts]
    found = _letters()[np.frombuffer(("\n" + "\n".join(low) + "\n").encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(groups.astype(np.int32), [len(t) + 1 for t in low])
    stays = np.ones(len(found), bool)
    stays[1:] = (found[1:] != 0) | (found[:-1] != 0)
    found, owner = found[stays], np.concatenate([owner[:1], owner])[stays]
    letters = np.unique(found)
    sums = np.zeros((size, DIMENSIONS))
    for first in range(1, len(found) - 1, _LETTERS):
        numbers = np.searchsorted(letters, found[first - 1:first + _LETTERS + 1])
        middle = np.flatnonzero(letters[numbers[1:-1]] != 0) + 1
        keys = (numbers[middle - 1] * len(letters) + numbers[middle]) * len(letters) + numbers[middle + 1]
        pairs, counts = np.unique(keys * size + owner[first - 1:][middle], return_counts=True)
        keys, places = np.unique(pairs // size, return_inverse=True)
        for at in range(0, len(keys), _GRAMS):
            some = keys[at:at + _GRAMS]
            inside = slice(*np.searchsorted(places, [at, at + len(some)]))
            table = np.zeros((size, len(some)), np.float32)
            table[pairs[inside] % size, places[inside] - at] = counts[inside]
            grams = np.stack([some // len(letters) ** 2, some // len(letters) % len(letters), some % len(letters)], axis=1)
            sums += table @ _bound(letters, grams)
    return sums


def _slices(batch: pa.RecordBatch, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of at most _TEXTS rows and about ``size`` characters."""
    first = total = 0
    for at, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        if at > first and (total + length > size or at - first == _TEXTS):
            yield batch.slice(first, at - first)
            first, total = at, 0
        total += length
    if batch.num_rows:
        yield batch.slice(first)


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in ``docs`` (text, lang): unit vectors by language.

    Learns from all rows; those with a null text or lang add nothing. Tasks
    send one sum for each language, and the driver gets one for each language.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _slices(batch):
                names, langs = np.unique(part.column("lang").to_pylist(), return_inverse=True)
                together = trigram_sums(part.column("text").to_pylist(), langs, len(names))
                for name, total in zip(names.tolist(), together, strict=True):
                    sums[name] = sums.get(name, 0) + total
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "sums"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = (known.mapInArrow(bundle, "lang string, sums array<double>")
            .select("lang", F.posexplode("sums").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("sums")).collect())
    profiles = {r.lang: np.array([x.value for x in r.sums]) for r in rows}
    return {name: v / np.linalg.norm(v) for name, v in sorted(profiles.items()) if v.any()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Name the language of every document: doc_id, lang_pred and score, the cosine with its profile (0 to 1).

    Takes doc_id and text, a row for each input row. A text that is null or
    has no letters, and any text if no language was learnt, is ``und`` with
    score 0. Of equally near languages the first by name wins.
    """
    names = np.array([*profiles, UNKNOWN])
    known = np.stack(list(profiles.values())).astype(np.float32) if profiles else np.zeros((1, DIMENSIONS), np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                sums = trigram_sums(part.column("text").to_pylist(), np.arange(part.num_rows), part.num_rows)
                near = sums @ known.T / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
                best = near.argmax(axis=1)
                some = sums.any(axis=1) & bool(profiles)
                score = np.where(some, np.clip(near.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[np.where(some, best, len(names) - 1)].tolist(), pa.string()),
                     pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")

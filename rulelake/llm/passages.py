"""Removing passages that already occurred earlier in the corpus.

Of every window of words at least one short phrase is chosen by its hash, the
same one wherever the window stands. A window that recurs has a phrase that
recurs, so the corpus is searched for recurring phrases first. Each task then
compiles those of its own documents into an Aho-Corasick automaton, streams
the documents through it once, and compares the windows around the places
found with those of the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulelake.llm.storage import saved
from rulelake.llm.tokens import runs_of_texts
from rulelake.llm.words import span_hashes

# Words of a phrase; a window must be longer.
PHRASE = 8


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest (``choose``) of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def chosen_phrases(words: list[bytes], window: int) -> np.ndarray:
    """Hashes of the phrases that are the smallest of some window; each window has one at least."""
    hashes, room = span_hashes(words, PHRASE), window - PHRASE + 1
    if len(hashes) < room:
        return np.empty(0, np.uint64)
    least = _sliding(hashes, room, np.minimum)
    edge = np.zeros(room - 1, np.uint64)
    return hashes[_sliding(np.concatenate([edge, least, edge]), room, np.maximum) == hashes]


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    """Each document's chosen phrases, and a digest of its words if they fill a window."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, digests = [], []
            for text in batch.column("text").to_pylist():
                words = text.split()
                found.append(chosen_phrases(words, window).view(np.int64))
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)) if len(words) >= window else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "phrases"])

    return docs.mapInArrow(choose, "doc_id long, digest binary, phrases array<long>")


def _occurrences(documents: list[list[bytes]], recurring: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each document the places of all recurring phrases of this group of documents."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    coded = [tuple(map(numbers.__getitem__, words)) for words in documents]
    for words, numbered, phrases in zip(documents, coded, recurring, strict=True):
        for at in np.flatnonzero(np.isin(span_hashes(words, PHRASE), phrases)).tolist():
            automaton.add_word(numbered[at:at + PHRASE])
    if not len(automaton):
        yield from (np.empty(0, np.int64) for _ in documents)
        return
    automaton.make_automaton()
    for numbered in coded:
        yield np.fromiter((end for end, _ in automaton.iter(numbered)), np.int64) - PHRASE + 1


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows around recurring phrases: doc_id, start, key (its hash) and known (an earlier copy was seen)."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch.column("doc_id").to_numpy(zero_copy_only=False), kind="stable")
            batch = batch.take(pa.array(order))
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            lists = batch.column("phrases")
            for first, last in runs_of_texts(texts):
                documents = [t.split() for t in texts[first:last]]
                recurring = [lists[i].values.to_numpy().view(np.uint64) for i in range(first, last)]
                keys, starts, owners, before = [], [], [], None
                for doc_id, words, places in zip(ids[first:last], documents,
                                                 _occurrences(documents, recurring), strict=True):
                    if doc_id == before or len(words) < window:  # a repeated row adds no second copy
                        continue
                    before = doc_id
                    near = np.unique((places[:, None] - np.arange(window - PHRASE + 1)).ravel())
                    near = near[(near >= 0) & (near <= len(words) - window)]
                    keys.append(span_hashes(words, window)[near])
                    starts.append(near)
                    owners.append(np.full(len(near), doc_id, np.int64))
                if not keys:
                    continue
                key = np.concatenate(keys)
                known = np.ones(len(key), bool)
                known[np.unique(key, return_index=True)[1]] = False
                owner, start = np.concatenate(owners), np.concatenate(starts)
                # Known copies need no comparison: a key of their own spreads them evenly.
                key = np.where(known, span_hashes([b"x"], 1)[0] ^ (owner.astype(np.uint64) << np.uint64(24)) ^ start.astype(np.uint64), key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array(start.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(known)],
                    names=["doc_id", "start", "key", "known"])

    return docs.mapInArrow(locate, "doc_id long, start int, key long, known boolean")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove the words of every ``window`` consecutive words that also start earlier in the corpus.

    Earlier means in a document with a smaller doc_id or further up in the
    same one. Takes doc_id and text; returns doc_id, n_words, n_removed and
    kept_text: the other words, joined by one space. A null text has no words.
    Rows that repeat a doc_id with the same text count as one document and get
    the same result; rows without a doc_id stay whole.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = texts.where("doc_id is not null")
    chosen = saved(_phrases(known, window), "passages")
    # All windows of a whole copy start earlier in the first one, so only that one is searched.
    firsts = chosen.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = saved(chosen.select("doc_id", "digest").join(firsts.where("n > 1"), "digest").where("doc_id > first")
                   .select("doc_id").distinct(), "passages")
    phrases = chosen.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("phrases").alias("phrase"))
    recurring = phrases.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    lists = phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    windows = _windows(known.join(lists, "doc_id"), window)
    order = Window.partitionBy("key").orderBy("doc_id", "start")
    removed = (windows.withColumn("rank", F.rank().over(order)).where("known or rank > 1")
               .groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
               # A start of -1 stands for the whole document.
               .unionByName(copies.select("doc_id", F.array(F.lit(-1)).alias("starts"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts"), strict=True):
                words = text.split()
                if not starts.is_valid:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                edges, at = np.zeros(len(words) + 1, np.int64), starts.values.to_numpy()
                if at[0] < 0:
                    rows.append((len(words), len(words), b""))
                    continue
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                stays = np.cumsum(edges[:-1]) == 0
                kept = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n_words, n_removed, kept_text = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept_text, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    # Both joins read the same rows, so that the texts are shuffled once.
    others = texts.where("doc_id is null").withColumn("starts", F.lit(None).cast("array<int>"))
    return known.join(removed, "doc_id", "left").unionByName(others).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string")

"""Scoring documents with a stupid-backoff language model of the corpus.

The model is a table of word pairs with their counts. A document is scored by
joining its own pairs with that table and adding up logarithms; a pair that no
other document uses says nothing about the language and backs off to the
word's own frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulelake.llm.storage import saved
from rulelake.llm.words import mixed, span_hashes

BACKOFF = 0.4


def _pairs(texts: DataFrame) -> DataFrame:
    """(doc_id, first, second, n): each document's different word pairs, by the words' 64-bit hashes; 0 begins a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, sizes = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))], [0]
            for text in batch.column("text").to_pylist():
                found = span_hashes(text.encode().split(), 1)
                before = np.concatenate([np.zeros(1, np.uint64), found])[:-1]
                _, at, n = np.unique(mixed(before * np.uint64(31) + found), return_index=True, return_counts=True)
                columns.append((before[at], found[at], n))
                sizes.append(len(at))
            first, second, n = map(np.concatenate, zip(*columns, strict=True))
            rows = pa.StructArray.from_arrays([pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
                                               pa.array(n.astype(np.int32))], names=["first", "second", "n"])
            ends = pa.array(np.cumsum(sizes).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, rows)], names=["doc_id", "pairs"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"doc_id {kind}, pairs array<struct<first long, second long, n int>>")
            .select("doc_id", F.explode_outer("pairs").alias("x")).select("doc_id", "x.*"))


def score_documents(docs: DataFrame) -> DataFrame:
    """The log-probability of every document under the corpus's word pairs.

    Takes doc_id and text. Returns doc_id, n_words, log_score (natural
    logarithm, summed over the words) and mean_log_score. A pair that other
    documents use too scores count(pair) / count(first word); any other scores
    BACKOFF times its word's share of all words. Documents without words have
    log_score 0 and no mean. Rows that share a doc_id are scored as one document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = _pairs(texts)
    counts = saved(pairs.where("second is not null").groupBy("first", "second")
                   .agg(F.sum("n").alias("n"), F.count("*").alias("docs")), "language-model")
    contexts = counts.groupBy("first").agg(F.sum("n").alias("of_first"))
    shares = counts.groupBy("second").agg(F.sum("n").alias("of_second"))
    everything = counts.agg(F.sum("n")).first()[0] or 1
    seen = counts.where("docs > 1").join(contexts, "first").select("first", "second", F.log(F.col("n") / F.col("of_first")).alias("score"))
    alone = (counts.where("docs = 1").join(shares, "second")
             .select("first", "second", F.log(BACKOFF * F.col("of_second") / F.lit(everything)).alias("score")))
    scored = pairs.join(seen.union(alone), ["first", "second"], "left")
    sums = scored.groupBy("doc_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_words"),
                                        F.coalesce(F.sum(F.col("n") * F.col("score")), F.lit(0.0)).alias("log_score"))
    return sums.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))

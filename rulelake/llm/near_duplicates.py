"""Near-duplicate documents by min-hash sketches of their word shingles.

Each document is hashed once: its shingles fall into ``BINS`` bins, the
smallest hash of each bin is kept and empty bins borrow from others. Documents
that agree in a band of the sketch share a bucket; a bucket links its members
to one centre only, so links grow with the documents and not with their pairs.
Links are confirmed on the full shingle sets. Documents whose buckets still
hold several groups are then tied by their rarest shingles as well, and where
that leaves several groups around a shingle, all their documents are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulelake.llm.components import connected_components
from rulelake.llm.storage import saved
from rulelake.llm.words import mixed, span_hashes

BINS = 128
# Chance that two documents just at the threshold share no bucket.
MISSED = 1e-6
# Documents that are compared with each other at a time, about.
TILE = 256


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words, A to Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    return np.unique(span_hashes(words, min(width, len(words)))) if words else np.empty(0, np.uint64)


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bin all bins in an order of its own, itself first: an empty bin borrows from the first full one."""
    random = np.random.default_rng(20)
    orders = random.permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
    at = np.argmax(orders == np.arange(BINS)[:, None], axis=1)
    orders[np.arange(BINS), at] = orders[:, 0]
    orders[:, 0] = np.arange(BINS)
    return orders


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, with empty bins filled; ``shingles`` is sorted and not empty."""
    full, firsts = np.unique((shingles >> np.uint64(57)).astype(np.int64), return_index=True)
    least, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[full], filled[full] = shingles[firsts], True
    orders = _lenders()
    return least[orders[np.arange(BINS), filled[orders].argmax(axis=1)]]


def band_rows(percent: int) -> int:
    """Sketch values in a band: as many as still find a pair at the threshold but for a chance of MISSED."""
    return max((r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (BINS // r) < MISSED), default=1)


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    rows = band_rows(percent)
    used = BINS // rows * rows

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(used // rows, dtype=np.uint64)
        for batch in batches:
            counts, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, width)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    key = salts
                    for column in sketch(shingles)[:used].reshape(-1, rows).T:
                        key = mixed(key * np.uint64(31) + column)
                    bands.append(key.view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        hashed, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _shingles_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingle_set(t, width).view(np.int64) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int64()))],
                                                 names=["doc_id", "shingles"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.join(ids, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shared shingles are at least ``percent`` in a hundred of all their shingles."""
    both = (pairs.join(sets.toDF("b", "of_b"), "b").join(sets.toDF("a", "of_a"), "a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (both.withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
            .select("a", "b"))


def _rare_lists(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The documents of each of their rarest shingles: doc_id, grp and shingle.

    Two sets over the threshold share so much that, with all shingles in one
    order, the first few of each (those that they can afford to lose, and one
    more) have a member in common. Rarest first, documents that were copied
    from each other meet at the changes that only they have.
    """
    each = sets.join(groups, "doc_id").select("doc_id", "grp", F.size("shingles").alias("n"), "shingles")
    flat = each.select("doc_id", F.explode("shingles").alias("shingle"))
    ranked = (flat.join(flat.groupBy("shingle").agg(F.count("*").alias("docs")), "shingle")
              .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("docs", "shingle"))).alias("ranked")))
    spare = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    return (ranked.join(each.select("doc_id", "grp", "n"), "doc_id")
            .select("doc_id", "grp", F.explode(F.slice("ranked", 1, spare)).alias("x"))
            .where("x.docs > 1").select("doc_id", "grp", F.col("x.shingle").alias("shingle")))


def _several_groups(lists: DataFrame) -> DataFrame:
    """The shingles whose documents are of several groups, with the first and the last document."""
    return lists.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("grp").alias("one"),
                                        F.max("grp").alias("other")).where("one < other").select("shingle", "low", "high")


def _pairs_with_ends(lists: DataFrame) -> DataFrame:
    """Each document with the first and the last of its lists that hold several groups."""
    return (lists.join(_several_groups(lists), "shingle").select("doc_id", F.explode(F.array("low", "high")).alias("b"))
            .where("doc_id != b").select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct())


def _joining_links(docs: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) between similar documents that join all groups which any such link joins."""
    shingles = docs.column("shingles").combine_chunks()
    sizes = np.diff(shingles.offsets.to_numpy())
    ids, groups = docs.column("doc_id").to_numpy(), docs.column("grp").to_numpy()
    _, numbers, counts = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(ids)), sizes)[counts[numbers] > 1]
    _, numbers = np.unique(numbers[counts[numbers] > 1], return_inverse=True)
    order = np.argsort(numbers, kind="stable")
    owners, numbers = owners[order], numbers[order]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(numbers[-1]) + 1 if len(numbers) else 0, 4096):
        inside = slice(*np.searchsorted(numbers, [first, first + 4096]))
        table = np.zeros((len(ids), 4096), np.float32)
        table[owners[inside], numbers[inside] - first] = 1
        shared += table @ table.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    one, other = np.nonzero(np.triu(similar & (groups[:, None] != groups[None, :]), 1))
    joined: dict[int, int] = {}

    def find(group: int) -> int:
        while group in joined:
            group = joined[group]
        return group

    links = []
    for x, y in zip(one.tolist(), other.tolist(), strict=True):
        low, high = sorted((find(int(groups[x])), find(int(groups[y]))))
        if low != high:
            joined[high] = low
            links.append((int(ids[x]), int(ids[y])))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_within_families(sets: DataFrame, lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The links that still join groups among documents with a rare shingle in common.

    Lists of several groups that have documents in common make up a family. Its
    documents are dealt into tiles, and each two tiles are compared in a task
    of their own, which returns only links that join groups: they grow with
    the documents, and no task gets a whole family.
    """
    now = lists.drop("grp").join(groups, "doc_id", "left").withColumn("grp", F.coalesce("grp", "doc_id"))
    several = saved(now.join(_several_groups(now), "shingle").select("doc_id", "grp", "low"), "near-duplicates")
    families = connected_components(several.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    members = several.select("doc_id", "grp").distinct().join(families.toDF("doc_id", "family"), "doc_id")
    tiles = members.groupBy("family").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = members.join(tiles, "family").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
    each = dealt.select("doc_id", "grp", "family", "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("with"))
    parts = each.select("doc_id", "grp", "family", F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("other"))
    return (parts.join(sets, "doc_id").groupBy("family", "one", "other")
            .applyInArrow(lambda docs: _joining_links(docs, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` in a hundred or more (Jaccard).

    Takes doc_id and text; other columns are ignored. Returns a row for each
    input row: doc_id, n_shingles, component_id (the smallest doc_id that it
    reaches over links) and kept (whether it is that document). Documents
    without words, or with a null text, are linked with nothing and kept.
    Rows that repeat a doc_id are one document and get the same group; rows
    without a doc_id are kept, with a null component.
    """
    sketches = saved(_sketches(docs, shingle_words, percent), "near-duplicates")
    # Equal sets first: one document stands for all of them, however many there are.
    classes = saved(sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first")),
                    "near-duplicates")
    members = (sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.explode("bands").alias("bucket")).distinct())
    centres = (members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    shared = saved(members.join(centres, "bucket"), "near-duplicates")
    sets = saved(_shingles_of(docs, shared.select("doc_id").distinct(), shingle_words).dropDuplicates(["doc_id"]),
                 "near-duplicates")
    pairs = shared.where("doc_id > centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = saved(_confirmed(pairs, sets, percent), "near-duplicates")
    groups = (shared.select("doc_id", "bucket")
              .join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("doc_id", "bucket", F.coalesce("component", "doc_id").alias("grp")))
    mixed_buckets = groups.groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    unsettled = saved(groups.join(mixed_buckets, "bucket", "left_semi").select("doc_id", "grp").distinct(),
                      "near-duplicates")
    lists = saved(_rare_lists(sets, unsettled, percent), "near-duplicates")
    links = saved(links.union(_confirmed(_pairs_with_ends(lists), sets, percent)), "near-duplicates")
    groups = connected_components(links).toDF("doc_id", "grp")
    links = links.union(_links_within_families(sets, lists, groups, percent))
    found = connected_components(links).withColumnRenamed("node", "first")
    by_class = classes.join(found, "first", "left").select("set_key", F.coalesce("component", "first").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(by_class, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

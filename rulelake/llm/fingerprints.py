"""Document fingerprints: the shingle hashes below a fixed share of the hash range.

Which hashes stay depends on nothing but the shingle, so fingerprints of parts
merge by union, and two of them estimate how much of the smaller text the
other holds, however unequal the texts are. Short texts keep all their hashes;
against a longer text only those below the threshold count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulelake.llm.storage import saved
from rulelake.llm.words import SPACES

SHINGLE_WORDS = 5
# One hash in SCALE stays; texts of up to WHOLE different shingles keep all.
SCALE = 8
WHOLE = 64
THRESHOLD = (1 << 32) // SCALE


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of column ``text``: sorted 32-bit hashes of its runs of SHINGLE_WORDS words.

    Fewer words are one shingle; a text without words, or null, has an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
    starts = F.when(F.size("_words") > 0, F.sequence(F.lit(1), F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1))))
    hashes = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice("_words", i, SHINGLE_WORDS)), 32))
    kept = F.when(F.size("_all") <= WHOLE, F.col("_all")).otherwise(F.filter("_all", lambda h: h < THRESHOLD))
    return (docs.withColumn("_words", words)
            .withColumn("_all", F.coalesce(F.sort_array(F.array_distinct(hashes)), F.array().cast("array<bigint>")))
            .withColumn(name, kept).withColumn(f"{name}_whole", F.size("_all") <= WHOLE).drop("_words", "_all"))


def fingerprint(sketch: str) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(one: str, other: str) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too (0 to 1).

    1 for two equal sketches, also for two empty ones.
    """
    def fair(sketch: str) -> Column:
        both_whole = F.col(f"{one}_whole") & F.col(f"{other}_whole")
        return F.when(both_whole, F.col(sketch)).otherwise(F.filter(sketch, lambda h: h < THRESHOLD))

    smaller = F.least(F.size(fair(one)), F.size(fair(other)))
    return (F.when(F.col(one) == F.col(other), 1.0).when(smaller == 0, 0.0)
            .otherwise(F.size(F.array_intersect(fair(one), fair(other))) / smaller))


def _followers(docs: DataFrame) -> DataFrame:
    """(doc_id, previous_id) over the distinct ids in ascending order; the first follows the last."""
    placed = saved(docs.select("doc_id").where("doc_id is not null").distinct().repartitionByRange("doc_id")
                   .sortWithinPartitions("doc_id").withColumn("place", F.monotonically_increasing_id()), "fingerprints")
    # One row for each file partition.
    shards = {r.shard: r.n for r in placed.groupBy(F.shiftright("place", 33).alias("shard")).agg(F.count("*").alias("n")).collect()}
    total, before, offsets = sum(shards.values()), 0, []
    for shard in sorted(shards):
        offsets.append((shard, before - (shard << 33)))
        before += shards[shard]
    shifts = docs.sparkSession.createDataFrame(offsets, "shard long, shift long")
    ranked = placed.join(F.broadcast(shifts), F.shiftright("place", 33) == F.col("shard")).select(
        "doc_id", (F.col("place") + F.col("shift")).alias("rank"))
    previous = ranked.select(F.col("doc_id").alias("previous_id"), ((F.col("rank") + 1) % F.lit(max(total, 1))).alias("rank"))
    return ranked.join(previous, "rank").select("doc_id", "previous_id")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare it with the copy and the next document.

    Takes doc_id and text (null: empty). The copy's last quarter gives way to
    as many characters from the beginning of the next document in ascending
    doc_id order; the first follows the last. Returns doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited and near_next.
    A repeated row is returned as often as it occurs; rows without a doc_id
    have no next document, and their copy loses its last quarter.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below take the same rows by the same key, so that Spark shuffles the texts once.
    known = texts.where("doc_id is not null")
    lengths = texts.select(F.col("doc_id").alias("previous_id"), F.floor(F.char_length("text") / 4).cast("int").alias("taken")).groupBy("previous_id").agg(F.max("taken").alias("taken"))
    followers = _followers(docs).join(lengths, "previous_id")
    following = (with_sketch(known.join(followers, "doc_id"), "text", "next")
                 .select(F.col("previous_id").alias("doc_id"), F.expr("substring(text, 1, taken)").alias("beginning"),
                         "next", "next_whole").distinct())
    taken = F.floor(F.col("n_chars") / 4).cast("int")
    both = (known.join(following, "doc_id", "left")
            .unionByName(texts.where("doc_id is null"), allowMissingColumns=True).withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited_text", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - taken).cast("int")),
                                                F.coalesce("beginning", F.lit("")))))
    sketched = with_sketch(with_sketch(both, "text", "own"), "edited_text", "edited")
    return sketched.select("doc_id", "n_chars", "edited_text", fingerprint("own").alias("fingerprint"),
                           fingerprint("edited").alias("edited_fingerprint"),
                           likeness("own", "edited").alias("near_edited"),
                           F.coalesce(likeness("own", "next"), F.lit(0.0)).alias("near_next"))

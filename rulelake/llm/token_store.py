"""Token-id files: documents as compressed id arrays with an offset index.

A store is a folder with two Parquet tables. ``dictionary`` has one row: the
zstandard dictionary all documents share. ``blocks`` has rows of up to
``BLOCK_DOCUMENTS`` documents in ascending doc_id order; a block's ``payload``
holds one zstandard frame per document, and its index (doc_ids, sizes, ends)
says where each frame ends, so that one short document is read by fetching
one block and unpacking one frame. Every block names the dictionary by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulelake.llm.tokens import load_definition, runs_of_texts, text_encoder

BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 4_000_000
# The dictionary only changes how small the files are, so it is trained on a
# bounded sample: so many documents, the first so many characters of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 65_536

BLOCKS = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("dictionary_hash", pa.string()), ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary())])
BLOCKS_SQL = ("shard int, shard_start long, first_id long, last_id long, dictionary_hash string, id_bytes int, "
              "doc_ids array<long>, sizes array<long>, ends array<long>, payload binary")


def _shared_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A zstandard dictionary trained on the id arrays of the sampled documents."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = (docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).cast("binary").alias("text"))
            .join(F.broadcast(picked.distinct()), "doc_id", "left_semi")
            .orderBy("doc_id").limit(SAMPLE_DOCUMENTS).collect())
    encoder = text_encoder(definition, end_id)
    arrays = [encoder.encode([bytes(r.text or b"")])[0].astype(encoder.id_type).tobytes() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few documents to train on: their ids serve as they are
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizers file and write a store to the new folder ``path``.

    A null text is an empty one: its only id is ``end_id``, which ends every
    document. Rows that share a doc_id, and rows without one (they come
    first), are stored as separate documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    definition = load_definition(tokenizer)
    shared = _shared_dictionary(docs, definition, end_id)
    name = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(name, shared)], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition, end_id)
        digested = zstandard.ZstdCompressionDict(shared) if shared else None
        if digested:
            digested.precompute_compress(level=3)  # once for all documents of the task
        packer = zstandard.ZstdCompressor(level=3, dict_data=digested)
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        sizes: list[int] = []
        frames: list[bytes] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            row = {"shard": shard, "shard_start": start, "first_id": doc_ids[0], "last_id": doc_ids[-1],
                   "dictionary_hash": name, "id_bytes": encoder.id_type.itemsize, "doc_ids": doc_ids,
                   "sizes": sizes, "ends": np.cumsum([len(f) for f in frames]).tolist(), "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=BLOCKS)

        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for first, last in runs_of_texts(texts):
                tokens, ends = encoder.encode(texts[first:last])
                packed = tokens.astype(encoder.id_type)
                for doc_id, begin, end in zip(ids[first:last], [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    doc_ids.append(doc_id)
                    sizes.append(end - begin)
                    frames.append(packer.compress(packed[begin:end].tobytes()))
                    waiting += len(frames[-1])
                    if len(frames) >= BLOCK_DOCUMENTS or waiting >= BLOCK_BYTES:
                        yield block()
                        start += sum(sizes)
                        doc_ids, sizes, frames, waiting = [], [], [], 0
        if frames:
            yield block()

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(encode, BLOCKS_SQL).write.parquet(f"{path}/blocks"))


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers. With
    ``doc_ids`` only the blocks that can hold them are fetched and only their
    frames unpacked.
    """
    shared = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, name = bytes(shared.dictionary), shared.dictionary_hash
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.schema(BLOCKS_SQL).parquet(f"{path}/blocks")
    # One row per file partition: a list of shard sizes, however many documents there are.
    totals = (blocks.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    if wanted is not None:
        within = F.lit(False)
        for doc_id in wanted:
            within = within | F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.where(within)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != name:
                    raise ValueError(f"block needs dictionary {row['dictionary_hash']}, the store has {name}")
                start, begin, out = row["before"] + row["shard_start"], 0, []
                for doc_id, size, end in zip(row["doc_ids"], row["sizes"], row["ends"], strict=True):
                    if wanted is None or doc_id in wanted:
                        raw = unpacker.decompress(row["payload"][begin:end])
                        ids = np.frombuffer(raw, f"<u{row['id_bytes']}").astype("<u4")
                        out.append((doc_id, start, len(ids), ids.tobytes()))
                    start, begin = start + size, end
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(totals), "shard").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")

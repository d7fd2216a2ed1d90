"""Packing documents into training sequences of a fixed length.

Hierarchical best fit: groups of items are packed on their own, bins that are
nearly full are final, and the others go on as items of the next round, where
they meet the leftovers of other groups. Rounds end when one group held all
leftovers or a round joins next to none of them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulelake.llm.storage import saved
from rulelake.llm.tokens import load_definition, runs_of_texts, text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Items that one task packs at a time, and the free tokens a final bin may have.
GROUP_ITEMS = 16_384
SLACK = 4


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut the token ids of ``docs`` (doc_id, text) into pieces of at most ``capacity`` ids.

    A null text is empty: its one id is ``end_id``, which ends every document.
    """
    definition = load_definition(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition, end_id)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for first, last in runs_of_texts(texts):
                ids, ends = encoder.encode(texts[first:last])
                ids, begin, rows = ids.astype("<u4"), 0, []
                for doc_id, end in zip(doc_ids[first:last], ends.tolist(), strict=True):
                    for piece, at in enumerate(range(begin, end, capacity)):
                        part = ids[at:min(at + capacity, end)]
                        rows.append((doc_id, piece, at - begin, len(part), zlib.crc32(part.tobytes())))
                    begin = end
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin number of each item: largest items first, each into the fullest bin that has room for it."""
    bins = np.empty(len(sizes), np.int64)
    with_room: dict[int, list[int]] = {}  # bins by their free space
    spaces = 0  # bit s is set if some bin has s free
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := spaces >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[free].pop()
            if not with_room[free]:
                spaces ^= 1 << free
        else:
            free, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        if left := free - size:
            with_room.setdefault(left, []).append(chosen)
            spaces |= 1 << left
    return bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a sequence_id and its offset there; sequences have no gaps and at most ``capacity`` tokens.

    ``pieces`` has ``length`` (1 to ``capacity``) and any other columns, which
    are kept (but for a sequence_id or offset of its own); repeated rows are
    packed as often as they occur. No pieces give no rows.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    part = F.struct(F.struct(*columns).alias("piece"), F.lit(0).cast("long").alias("offset"))
    items = saved(pieces.select(F.array(part).alias("parts"), F.col("length").cast("long").alias("total")), "packing")

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        bins: dict[int, list] = defaultdict(list)
        totals: dict[int, int] = defaultdict(int)
        for chosen, parts, total in zip(best_fit(frame["total"].to_numpy(), capacity).tolist(),
                                        frame["parts"], frame["total"].tolist(), strict=True):
            bins[chosen] += [{"piece": p["piece"], "offset": p["offset"] + totals[chosen]} for p in parts]
            totals[chosen] += total
        return pd.DataFrame({"parts": list(bins.values()), "total": list(totals.values())})

    full = F.col("total") >= capacity - SLACK
    final, rest = [items.where(full)], items.where(~full)
    left = rest.count()
    while left:
        groups = -(-left // GROUP_ITEMS)
        # An item's content decides its group, so that a task that runs again deals the same groups.
        dealt = rest.withColumn("group", F.pmod(F.xxhash64("parts", F.lit(left)), F.lit(groups)))
        bins = saved(dealt.groupBy("group").applyInPandas(merge, items.schema), "packing")
        open_bins = bins.where(~full).count()
        if groups == 1 or open_bins > 0.995 * left:
            final.append(bins)
            break
        final.append(bins.where(full))
        rest, left = bins.where(~full), open_bins
    packed = final[0]
    for bins in final[1:]:
        packed = packed.unionByName(bins)
    numbered = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.explode("parts").alias("part")).select(
        "part.piece.*", "sequence_id", "part.offset")

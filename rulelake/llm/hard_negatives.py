"""Hard negatives for contrastive training, mined with cover trees.

For an anchor and one of its nearest rows of the same label, a hard negative is
a row of another label whose inner product with the anchor lies in a window
just below the positive's.

Largest inner products are found as on a sphere: every vector gets one more
component that brings all of them to the same length, which changes no inner
product with an anchor. The rows are dealt into shards, each with a cover tree
of its own. A node of the tree covers its rows within an angle that halves from
level to level, which bounds their inner products with an anchor from both
sides. The descent opens the most promising node first, skips nodes outside all
windows that are still open, and scores the rows that it meets exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulelake.llm.storage import saved

# Rows of one cover tree.
TREE_ROWS = 4096
# Nodes with so few rows are not split further.
LEAF_ROWS = 24
# Rows within so small an angle (in radians) count as one point.
POINT = 1e-6
ANY_SCORE = (-(1 << 62), 1 << 62)


class _Node:
    """Rows of the tree that lie within ``angle`` of the first of them."""

    def __init__(self, rows: np.ndarray, angle: float) -> None:
        self.rows, self.angle = rows, angle
        self.children: list[_Node] = []

    def split(self, points: np.ndarray) -> None:
        """Cover the rows by children of at most half the angle, each around a row that no other child covers."""
        left, lone = self.rows, []
        while len(left):
            cosines = points[left] @ points[left[0]]
            near = cosines >= np.cos(self.angle / 2)
            near[0] = True
            if near.sum() == 1:
                lone.append(left[0])
            else:
                angle = np.arccos(np.clip(cosines[near].min(), -1, 1))
                self.children.append(_Node(left[near], float(angle)))
            left = left[~near]
        self.lone = np.array(lone, np.int64)
        self.centres = np.array([child.rows[0] for child in self.children], np.int64)
        self.angles = np.array([child.angle for child in self.children])


class _Nearest:
    """The first ``k`` rows with a score from ``low`` to ``high``: higher scores first, then smaller ids."""

    def __init__(self, low: int, high: int, k: int) -> None:
        self.low, self.high, self.k = low, high, k
        self.found: list[tuple[int, int]] = []  # a heap with the last one in front

    def floor(self) -> int:
        """No lower score can still get in."""
        return max(self.low, self.found[0][0]) if len(self.found) == self.k else self.low

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = np.flatnonzero((scores >= self.floor()) & (scores <= self.high))
        if len(inside) > self.k:
            inside = inside[np.lexsort((ids[inside], -scores[inside]))[:self.k]]
        for score, row_id in zip(scores[inside].tolist(), ids[inside].tolist(), strict=True):
            if len(self.found) < self.k:
                heapq.heappush(self.found, (score, -row_id))
            else:
                heapq.heappushpop(self.found, (score, -row_id))


class CoverTree:
    """A cover tree over integer vectors with ids and labels; nodes are split when a search first opens them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.whole = ids, labels, vectors
        self.vectors = vectors.astype(np.float64)
        self.largest = float(np.abs(self.vectors).max(initial=0))
        squares = (self.vectors ** 2).sum(axis=1)
        self.length = max(1.0, float(np.sqrt(squares.max(initial=0))))
        filled = np.sqrt(np.maximum(self.length ** 2 - squares, 0))
        self.points = np.column_stack([self.vectors, filled]) / self.length
        self.root = _Node(np.arange(len(ids)), np.pi)

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        # Doubles hold integers below 2**53 exactly, and multiply much faster.
        if self.largest * float(np.abs(anchor).max(initial=0)) * max(1, len(anchor)) < 2 ** 53:
            return (self.vectors[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.whole[rows] @ anchor

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, same_label: bool, wanted: list[_Nearest]) -> None:
        """Offer each of ``wanted`` all rows that it may take: of the anchor's label or of others, never the anchor."""
        reach = float(np.linalg.norm(anchor.astype(np.float64))) * self.length
        slack = 1 + 1e-6 * reach  # covers rounding

        def score(rows: np.ndarray) -> None:
            rows = rows[((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor_id)]
            scores = self._scores(rows, anchor)
            for window in wanted:
                window.offer(self.ids[rows], scores)

        def outside(low: float, high: float) -> bool:
            return all(high < window.floor() or low > window.high for window in wanted)

        waiting = [(-np.inf, 0, -np.inf, self.root)]
        opened = 0
        while waiting:
            high, _, low, node = heapq.heappop(waiting)
            if outside(low, -high):
                continue
            if len(node.rows) <= LEAF_ROWS or node.angle <= POINT:
                score(node.rows)
                continue
            if not node.children and not hasattr(node, "lone"):
                node.split(self.points)
            score(node.lone)
            turn = np.arccos(np.clip(self._scores(node.centres, anchor) / max(reach, 1), -1, 1))
            highs = reach * np.cos(np.maximum(turn - node.angles, 0)) + slack
            lows = reach * np.cos(np.minimum(turn + node.angles, np.pi)) - slack
            for child, child_low, child_high in zip(node.children, lows.tolist(), highs.tolist(), strict=True):
                opened += 1
                heapq.heappush(waiting, (-child_high, opened, child_low, child))


def _search_all(vectors: DataFrame, anchors: DataFrame, trees: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of each tree for every window of every anchor: anchor_id, window, vec_id and score.

    ``anchors`` has the columns of ``vectors`` and windows (window, low, high).
    Anchors pass by one after another while a single tree is held in memory.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, tree = None, [], None
        for batch in batches:
            numbers = batch.column("tree").to_numpy()
            asks = batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            values = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            out: list[tuple] = []
            cuts = np.flatnonzero(np.diff(numbers * 2 + asks)) + 1
            for at in np.split(np.arange(len(ids)), cuts):
                if not len(at):
                    continue
                if numbers[at[0]] != now:
                    now, members, tree = numbers[at[0]], [], None
                if not asks[at[0]]:
                    members.append((ids[at], labels[at], values[at]))
                elif members:
                    tree = tree or CoverTree(*map(np.concatenate, zip(*members, strict=True)))
                    for row in at.tolist():
                        windows = batch.column("windows")[row].as_py()
                        wanted = [_Nearest(w["low"], w["high"], k) for w in windows]
                        tree.search(ids[row], labels[row], values[row], same_label, wanted)
                        out += [(int(ids[row]), w["window"], -negated, score) for w, nearest in zip(windows, wanted, strict=True)
                                for score, negated in nearest.found]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["anchor_id", "window", "vec_id", "score"])

    each = anchors.withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))))
    rows = vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("long"))
    both = rows.unionByName(each, allowMissingColumns=True).select("tree", "vec_id", "label", "vector", "windows")
    # The number of partitions is given because a tree's work is not in its bytes.
    ordered = both.repartition(trees, "tree").sortWithinPartitions("tree", F.col("windows").isNotNull(), "vec_id")
    return ordered.mapInArrow(search, "anchor_id long, window long, vec_id long, score long")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Takes vec_id, embedding and label; ``is_anchor`` picks the anchors by these
    columns. Components x become floor(scale * x), so that scores (inner
    products) are exact integers, which must fit 64 bits. An anchor's positives
    are the first ``positives`` other rows of its label, its negatives for a
    positive the first ``negatives`` rows of other labels that score from
    ``low_percent`` to ``high_percent`` in a hundred of what the positive does.
    Higher scores come first, ties by smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null in vec_id, label or embedding, or with
    a null or non-finite component, take no part. Of rows that repeat a vec_id
    the first by label and vector counts. Shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    clean = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = saved(clean.select(F.col("vec_id").cast("long").alias("vec_id"),
                                 F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
                    .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "hard-negatives")
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    trees, width = -(-size["rows"] // TREE_ROWS) or 1, size["width"] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", zeros))

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = vectors.join(rows.where(is_anchor).select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    everything = window(F.lit(0), *map(F.lit, ANY_SCORE))
    nearest = _search_all(vectors, anchors.withColumn("windows", F.array(everything)), trees, True, positives)
    pairs = saved(_first(nearest, ["anchor_id"], positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "hard-negatives")
    score = F.col("positive_score")
    low, high = (F.ceil(score * low_percent / F.lit(100).cast("decimal(3,0)")),
                 F.floor(score * high_percent / F.lit(100).cast("decimal(3,0)")))
    windows = (pairs.where(low <= high).groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(window(F.col("positive_id"), low, high)).alias("windows")))
    found = _search_all(vectors, anchors.join(windows, "vec_id"), trees, False, negatives)
    return (_first(found.withColumnRenamed("window", "positive_id"), ["anchor_id", "positive_id"], negatives)
            .join(pairs, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))

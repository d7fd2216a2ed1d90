"""Repair of damaged conversations at the least cost.

A conversation should open with an optional system turn and then alternate
between user and assistant, ending with the assistant. Keeping, re-roling,
deleting and inserting turns are arcs of a lattice: its nodes are the turns
read so far and the role written last. The cheapest repair is a shortest path.

The path is found with the auction algorithm. Every node has a price. A path
grows from the start: where an arc costs just the difference of its ends'
prices, the path is extended along it; where none does, the last node's price
rises to its cheapest way on and the path steps back. Once the path reaches the
end, the arcs that cost just the difference of their prices are those of all
cheapest repairs, and the first repair by name is traced along them.

Long conversations are cut into blocks of turns, solved from the last to the
first, each with the costs from its end on.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Role initials that may stand next to each other.
LEGAL = {"su", "ua", "au"}
# The role written last, and for each the next one of the alternation.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40
# What a conversation costs from its end on, by the role written last.
END = (0, NEVER, NEVER, 0)
# Turns solved at a time.
BLOCK = 32

# Each turn is one character: the initial of its role, or this if it is none of the three; upper case if the text is
# cut off; or a mark for a turn that must go.
FOREIGN, MUST_GO = "x", "-"
SPACES = " \t\n\v\f\r"


def _edits(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible at a node (4 * turns read + role written last): name, cost and next node, sorted by name."""
    at, last = divmod(node, 4)
    then = NEXT[last]
    turn = turns[at:at + 1]
    if turn:
        yield DELETE, DELETE_COST, node + 4
    yield INSERT, INSERT_COST, 4 * at + then
    if turn and turn != MUST_GO:
        cut = TRUNCATED_COST if turn.isupper() else 0
        if turn in "sS" and last == START:
            yield KEEP, cut, 4 * at + 4 + SYSTEM
        elif turn in ("uU" if then == USER else "aA"):
            yield KEEP, cut, 4 * at + 4 + then
        yield REROLE, REROLE_COST + cut, 4 * at + 4 + then


def _prices(turns: str, ends: tuple[int, ...], starts: list[int]) -> list[int]:
    """Prices of a block's nodes at which each start's price is what its cheapest way on costs.

    ``ends`` are the costs behind the block by the role written last. Prices
    begin at 0 and only rise; no arc ever costs less than its ends' prices differ.
    """
    last_turn, way_out = 4 * len(turns), 4 * len(turns) + 4
    prices = [0] * (way_out + 1)
    arcs: dict[int, list[tuple[int, int]]] = {}
    for start in starts:
        path = [start]
        while path[-1] != way_out:
            node = path[-1]
            if node not in arcs:
                arcs[node] = [(cost, then) for _, cost, then in _edits(turns, node)]
                if node >= last_turn:
                    arcs[node].append((ends[node - last_turn], way_out))
            least, then = min([(cost + prices[then], then) for cost, then in arcs[node]])
            if least > prices[node]:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(then)
    return prices


@lru_cache(maxsize=100_000)
def _costs(turns: str, ends: tuple[int, ...]) -> tuple[int, ...]:
    """What a block and all behind it cost, by the role written last before it."""
    return tuple(_prices(turns, ends, [START, SYSTEM, USER, ASSISTANT])[:4])


@lru_cache(maxsize=100_000)
def _trace(turns: str, ends: tuple[int, ...], start: int, final: bool) -> tuple[int, str, int]:
    """Cost of a block and all behind it, its first cheapest edits by name, and the role written last.

    Insertions between two blocks belong to the second one.
    """
    prices = _prices(turns, ends, [start])
    last_turn = 4 * len(turns)
    blind: set[int] = set()
    path, names = [start], []
    while True:
        node = path[-1]
        if node >= last_turn and ends[node - last_turn] == prices[node]:
            return prices[start], "".join(names), node - last_turn
        for name, cost, then in _edits(turns, node) if node < last_turn or final else ():
            if cost + prices[then] == prices[node] and then not in blind:
                path.append(then)
                names.append(name)
                break
        else:
            blind.add(path.pop())
            names.pop()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and names of the cheapest edits of a conversation, the first by name if several cost the same."""
    blocks = [turns[at:at + BLOCK] for at in range(0, len(turns), BLOCK)] or [""]
    # Only the differences between the costs behind a block matter to it, so their least is kept apart.
    behind, total = [END], 0
    for block in blocks[:0:-1]:
        costs = _costs(block, behind[-1])
        total += min(costs)
        behind.append(tuple(cost - min(costs) for cost in costs))
    last, names = START, []
    for number, block in enumerate(blocks):
        ends = behind.pop()
        cost, part, last = _trace(block, ends, last, not behind)
        total += cost if number == 0 else 0
        names.append(part)
    return total, "".join(names)


class _Conversation:
    """What is kept of a conversation while its turns pass by: nine bytes for each."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.turns = bytearray()
        self.digests = array("Q")
        self.first = self.last = self.initial = None
        self.distinct = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        shown = text.rstrip(SPACES)
        mark = initial if initial in ("s", "u", "a") else FOREIGN
        self.turns += (MUST_GO if not shown else mark if shown[-1] in ".!?" else mark.upper()).encode()
        self.digests.append(xxhash.xxh3_64_intdigest(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")))

    def report(self) -> tuple:
        marks = np.frombuffer(self.turns, np.uint8).copy()
        blank = marks == ord(MUST_GO)
        again = np.ones(len(marks), bool)
        again[np.unique(np.frombuffer(self.digests, np.uint64), return_index=True)[1]] = False
        again &= ~blank
        marks[again] = ord(MUST_GO)
        turns = marks.tobytes().decode()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, int(blank.sum()), int(again.sum()), sum(turns.count(c) for c in "SUAX"), self.illegal,
                *cheapest_edits(turns))


def _ordered(turns: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """Whole conversations in each partition, sorted by turn, role and text; behind each one's plan if given."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("audit"))
    if plans:
        rows = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")


def _batch(rows: list[tuple], id_type: pa.DataType, fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", id_type), *fields])
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Takes conv_id, turn, role and text; other columns are ignored, and so are
    rows without a conv_id. Null roles and texts count as empty, null turn
    numbers come first, and rows of one turn number are ordered by role and text.
    Returns conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated turns (each turn's first fault
    counts), illegal (neighbours whose roles may not follow each other), cost
    and audit: K(eep), D(elete), I(nsert) or R(erole) for each edit in order.

    Blank and repeated turns must go. Turns are streamed: of even the longest
    conversation only marks and digests are held in memory.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    fields = [*((name, pa.int64()) for name in counts), ("audit", pa.string())]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            id_type = batch.column("conv_id").type
            done = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
                if now is None or conv_id != now.conv_id:
                    if now:
                        done.append(now.report())
                    now = _Conversation(conv_id)
                now.add(turn, role, text)
            yield _batch(done, id_type, fields)
        if now:
            yield _batch([now.report()], id_type, fields)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _ordered(turns).mapInArrow(solve, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, turn (counted from 0), role and text.

    ``reports`` are those of :func:`repair_reports` for the same ``turns``. A
    conversation's turns come together and in order. Inserted turns have an
    empty text.
    """
    fields = [("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, audit, at, place, last = None, "", 0, 0, START
        out: list[tuple] = []

        def insertions() -> None:
            nonlocal at, place, last
            while audit[at:at + 1] == INSERT:
                last = NEXT[last]
                out.append((now, place, ROLES[last], ""))
                at, place = at + 1, place + 1

        for batch in batches:
            id_type = batch.column("conv_id").type
            for conv_id, _, role, text, plan in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                insertions()
                if plan is not None:
                    now, audit, at, place, last = conv_id, plan, 0, 0, START
                    continue
                edit = audit[at]
                at += 1
                if edit != DELETE:
                    last = SYSTEM if edit == KEEP and role[:1] == "s" else NEXT[last]
                    out.append((now, place, role if edit == KEEP else ROLES[last], text))
                    place += 1
            yield _batch(out, id_type, fields)
            out.clear()
        insertions()
        if out:
            yield _batch(out, id_type, fields)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _ordered(turns, reports).mapInArrow(apply, f"conv_id {kind}, turn long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines joined by line feeds: conv_id and sha256.

    ``repaired`` is the result of :func:`repaired_turns` itself, whose turns
    come in order. A conversation without turns has no row.
    """
    fields = [("sha256", pa.string())]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = sha = None
        for batch in batches:
            id_type = batch.column("conv_id").type
            done = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turn == 0:
                    if sha:
                        done.append((now, sha.hexdigest()))
                    now, sha = conv_id, hashlib.sha256()
                sha.update(f"{chr(10) if turn else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield _batch(done, id_type, fields)
        if sha:
            yield _batch([(now, sha.hexdigest())], id_type, fields)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {kind}, sha256 string")

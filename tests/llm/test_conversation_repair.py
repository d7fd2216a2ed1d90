"""Repaired conversations against a search that tries every path, on made-up chat turns."""

import hashlib
import heapq
import random
import re

import pytest

from rulelake.llm import conversation_repair
from rulelake.llm.conversation_repair import cheapest_edits, conversation_digests, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost string"
PATTERN = re.compile("(s?(ua)+)?")


def brute_force(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, list]:
    """Cheapest edits of (role initial, must go, cut off) turns, from all ways to write a legal row of roles."""
    waiting = [(0, "", 0, "", ())]
    done = set()
    while waiting:
        cost, names, at, roles, made = heapq.heappop(waiting)
        if at == len(turns) and PATTERN.fullmatch(roles):
            return cost, names, list(made)
        state = (at, roles[-1:], len(roles) == 1)
        if state in done:
            continue
        done.add(state)

        def go(extra, name, at, role=None, source=None, cost=cost, names=names, roles=roles, made=made):
            grown = roles + (role or "")
            if re.fullmatch("(s?(ua)*u?)?", grown):
                heapq.heappush(waiting, (cost + extra, names + name, at, grown, made + (((role, source),) if role else ())))

        for role in "ua":
            go(3, "I", at, role, -1)
        if at < len(turns):
            initial, must_go, cut = turns[at]
            go(4, "D", at + 1)
            if not must_go:
                if initial in ("s", "u", "a"):
                    go(3 * cut, "K", at + 1, initial, at)
                for role in "ua":
                    go(3 + 3 * cut, "R", at + 1, role, at)
    raise AssertionError("no legal row of roles")


def expected(rows: list[tuple]) -> dict:
    """The report and the repaired turns of one conversation."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, *_ in rows))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        shown = re.findall("[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [t for known, t, _, _ in rows if known]
    cost, audit, made = brute_force(turns)
    names = {"u": "user", "a": "assistant"}
    lines = [f"{names[r] if s < 0 or rows[s][2][:1] != r else rows[s][2]}:{'' if s < 0 else rows[s][3]}" for r, s in made]
    return {**counts, "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False)),
            "cost": cost, "audit": audit, "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest() if made else None}


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations with every fault, among them one of 90 turns and one of nulls only."""
    rng = random.Random(8)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "same.", None]
    made = []
    for conv_id in range(60):
        for turn in range(90 if conv_id == 7 else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "system", "tool", None]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            text = rng.choice(texts) if rng.random() < 0.4 else f"Number {conv_id} {turn}."
            made.append((conv_id, rng.choice([None, turn, turn + 3]) if rng.random() < 0.2 else turn, role, text, "a", "c"))
    made += [(100, None, None, None, None, None), (None, 1, "user", "lost", None, None)]
    return made


@pytest.mark.parametrize("block", [3, conversation_repair.BLOCK])
def test_repairs_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    turns = spark.createDataFrame(rows, SCHEMA)
    reports = repair_reports(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, reports)).collect()}
    got = {r.conv_id: {**r.asDict(), "sha256": digests.get(r.conv_id)} for r in reports.collect()}
    assert set(got) == {r[0] for r in rows} - {None}
    for conv_id, report in got.items():
        del report["conv_id"]
        assert report == expected([r for r in rows if r[0] == conv_id]), conv_id


def test_repaired_turns_alternate(spark):
    # Made-up chat turns: the answer is missing and the last turn repeats the first.
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "user", "Bye."),
                                   (1, 4, "user", "Hello.")], "conv_id long, turn int, role string, text string")
    reports = repair_reports(turns)
    assert [(r.gaps, r.duplicate, r.illegal, r.cost, r.audit) for r in reports.collect()] == [(1, 1, 2, 7, "KKRD")]
    got = [(r.turn, r.role, r.text) for r in repaired_turns(turns, reports).collect()]
    assert got == [(0, "system", "Be kind."), (1, "user", "Hello."), (2, "assistant", "Bye.")]


def test_very_long_conversation():
    assert cheapest_edits("ua" * 20_000 + "u-U") == (10, "K" * 40_001 + "DR")


def test_no_conversations(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []

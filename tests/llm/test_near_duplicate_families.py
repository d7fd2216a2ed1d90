"""Families of texts around the threshold fall into the same groups as when all pairs are compared."""

import random

import numpy as np
import pytest

from rulelake.llm import near_duplicates as module
from rulelake.llm.near_duplicates import near_duplicates, shingle_set


def all_pairs(texts: list[str], width: int, percent: int) -> list[int]:
    """The smallest number that each text reaches over links."""
    sets = [shingle_set(t.encode(), width) for t in texts]
    every, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    table = np.zeros((len(texts), len(every)), np.float32)
    table[np.repeat(np.arange(len(texts)), [len(s) for s in sets]), numbers] = 1
    sizes, shared = table.sum(axis=1), table @ table.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    group = np.arange(len(texts))
    while True:
        least = np.where(linked, group[None, :], len(texts)).min(axis=1)
        if (least == group).all():
            return group.tolist()
        group = least


@pytest.mark.parametrize("texts, tile", [(1500, 256), (300, 20)])
def test_family_of_loose_copies(spark, monkeypatch, texts, tile):
    monkeypatch.setattr(module, "TILE", tile)
    rng = random.Random(11)
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    made = []
    for _ in range(texts):
        words = list(base)
        for at in rng.sample(range(200), 4):
            words[at] = f"x{rng.randrange(10**6)}"
        made.append(" ".join(words))
    want = all_pairs(made, 3, 85)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 85).collect()}
    assert 1 < len(set(want)) < texts
    assert [got[i] for i in range(texts)] == want

"""Letter profiles against sums made letter by letter, and their memory on long texts."""

import random
import tracemalloc

import numpy as np

from rulelake.llm import language_id
from rulelake.llm.language_id import DIMENSIONS, trigram_sums


def plain_sum(text: str) -> np.ndarray:
    letters = [c if c.isalpha() else " " for c in f" {text.lower()} "]
    kept = [c for i, c in enumerate(letters) if c != " " or i == 0 or letters[i - 1] != " "]
    total = np.zeros(DIMENSIONS)
    for a, b, c in zip(kept, kept[1:], kept[2:], strict=False):
        if b != " ":
            vectors = [language_id._letter_vector(0 if x == " " else ord(x)) for x in (a, b, c)]
            total += np.roll(vectors[0], 2) * np.roll(vectors[1], 1) * vectors[2]
    return total


def test_sums_equal_letter_by_letter(monkeypatch):
    texts = ["", "a", "Hello, hello world", "ÀÉ 12 日本語 x-y", "?!", " spaced  out ", "the cat the cat"]
    want = np.stack([plain_sum(t) for t in texts])
    for letters, grams in ((1_000_000, 16_384), (5, 3)):
        monkeypatch.setattr(language_id, "_LETTERS", letters)
        monkeypatch.setattr(language_id, "_GRAMS", grams)
        assert np.array_equal(trigram_sums(texts, np.arange(len(texts)), len(texts)), want)
        both = trigram_sums(texts, np.arange(len(texts)) % 2, 2)
        assert np.array_equal(both, np.stack([want[::2].sum(axis=0), want[1::2].sum(axis=0)]))


def test_long_text_of_many_letters_needs_little_memory():
    rng = random.Random(4)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300_000))
    trigram_sums(["warm up"], np.zeros(1, int), 1)
    tracemalloc.start()
    trigram_sums([text], np.zeros(1, int), 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 700_000_000

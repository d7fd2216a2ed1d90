"""Token ids of texts, with each distinct word encoded once per Python process."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# A word that is put between others to find their ends in one long encoding.
_MARK = "!"

# Rules of tokenizers that ignore case and give runs of letters, single digits and runs of other signs to their model.
_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
# Words that these rules only split: small Latin letters, digits and ASCII signs but the apostrophe.
_LETTERS = "a-zß-öø-ÿ"
_is_plain = re.compile(rf"[{_LETTERS}!-&(-@\[-`{{-~]+").fullmatch
_parts = re.compile(rf"[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+").findall


def default_tokenizer() -> str:
    """The tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_definition(path: str) -> str:
    """A tokenizer file's JSON text: read where the job starts and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Numbers(dict):
    """Numbers words as they are met and lists the new ones."""

    def __init__(self, known):
        super().__init__(known)
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class _PartIds(dict):
    """The ids that a tokenizer's model gives to parts of plain words, as bytes of unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._model = tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}

    def __missing__(self, part: str) -> bytes:
        found = self._model.tokenize(part if part.isascii() else part.translate(self._as_bytes))
        self[part] = ids = array("I", [token.id for token in found]).tobytes()
        return ids


class TextEncoder:
    """Encodes UTF-8 texts and ends each with ``end_id``.

    A tokenizer that drops white space gives a text the ids of its words, one
    after another. Words are then encoded once and looked up afterwards;
    ``keep`` bounds how many are remembered. Other tokenizers get whole texts.
    Where the rules for splitting words are known, most words go to the
    tokenizer's model in parts, without its slower steps before that.
    """

    def __init__(self, definition: str, end_id: int, keep: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id, self._keep = end_id, keep
        self.id_type = np.dtype("<u2" if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        parts = self._whole(["ab", "Cd,", "ab", _MARK])
        self._by_word = self._whole([f" ab\n\tCd,  ab {_MARK}"])[0] == sum(parts, []) and len(parts[3]) == 1
        self._mark_id = parts[3][0] if parts[3] else -1
        letters = " ".join([string.ascii_uppercase, *string.ascii_uppercase])
        self._ignores_case = self._whole([letters]) == self._whole([letters.lower()])
        self._special = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special_bytes = [token.encode() for token in self._special]
        rules = json.loads(definition)
        known = rules.get("normalizer") == _NORMALIZER and rules.get("pre_tokenizer") == _SPLITTER
        self._part_ids = _PartIds(self._tokenizer) if known else None
        # Each word's number, and where its ids are. None stands for the end of a text.
        self._numbers = _Numbers({None: 0})
        self._ids = np.array([end_id], np.uint32)
        self._starts, self._sizes = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: bytes) -> list[bytes]:
        """The words of a text, in lower case where that changes no id: fewer of them are new then."""
        if self._ignores_case:
            lower = text.lower()
            if not any(token in lower for token in self._special_bytes):
                return lower.split()
        return text.split()

    def _forget(self) -> None:
        stay = self._keep // 4
        self._numbers = _Numbers(islice(self._numbers.items(), stay))
        self._starts, self._sizes = self._starts[:stay], self._sizes[:stay]
        self._ids = self._ids[:(self._starts + self._sizes).max()]

    def _way(self, word: str) -> int:
        """How a new word is encoded: 0 in parts, 1 in a run with others, 2 alone."""
        if self._part_ids is not None and _is_plain(word) and not any(token in word for token in self._special):
            return 0
        return 2 if _MARK in word else 1

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: plain ones in parts, others in long runs with a mark between them, or alone if they hold the mark."""
        ways: tuple[list[int], ...] = ([], [], [])
        texts = [word.decode("utf-8", "replace") for word in words]
        for at, text in enumerate(texts):
            ways[self._way(text)].append(at)
        found, sizes = [self._ids], []
        if ways[0]:
            if len(self._part_ids) > self._keep:
                self._part_ids.clear()
            ids_of = self._part_ids.__getitem__
            plain = [ids_of(text) if text.isalpha() else b"".join(map(ids_of, _parts(text))) for text in map(texts.__getitem__, ways[0])]
            found.append(np.frombuffer(b"".join(plain), np.uint32))
            sizes.append(np.fromiter(map(len, plain), np.int64, len(plain)) // 4)
        for first in range(0, len(ways[1]), 500):
            run = f" {_MARK} ".join([texts[at] for at in ways[1][first:first + 500]]) + f" {_MARK}"
            ids = np.array(self._whole([run])[0], np.uint32)
            marks = np.flatnonzero(ids == self._mark_id)
            sizes.append(np.diff(marks, prepend=-1) - 1)
            found.append(np.delete(ids, marks))
        for ids in self._whole([texts[at] for at in ways[2]]):
            found.append(np.array(ids, np.uint32))
            sizes.append(np.array([len(ids)]))
        order, size = sum(ways, []), np.concatenate(sizes)
        starts, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[order], lengths[order] = len(self._ids) + np.cumsum(size) - size, size
        self._ids = np.concatenate(found)
        self._starts, self._sizes = np.concatenate([self._starts, starts]), np.concatenate([self._sizes, lengths])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids end."""
        if not self._by_word:
            lists = [ids + [self._end_id] for ids in self._whole([t.decode("utf-8", "replace") for t in texts])]
            return np.array(sum(lists, []), np.uint32), np.cumsum([len(x) for x in lists], dtype=np.int64)
        words: list[bytes | None] = []
        ends = []
        for text in texts:
            words += self._words(text)
            words.append(None)
            ends.append(len(words))
        if len(self._numbers) > self._keep:
            self._forget()
        picked = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        if self._numbers.new:
            self._learn(self._numbers.new)
            self._numbers.new = []
        sizes = self._sizes[picked]
        after = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._starts[picked] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        return ids, after[np.array(ends, np.int64) - 1] if ends else np.empty(0, np.int64)


@lru_cache(maxsize=2)
def text_encoder(definition: str, end_id: int) -> TextEncoder:
    """The process's encoder, kept from task to task."""
    return TextEncoder(definition, end_id)


def runs_of_texts(texts: list[bytes], size: int = 2_000_000):
    """Cut a list into slices (first, last) of at most about ``size`` bytes, one text at least."""
    first = total = 0
    for at, text in enumerate(texts):
        if total and total + len(text) > size:
            yield first, at
            first, total = at, 0
        total += len(text)
    if texts:
        yield first, len(texts)

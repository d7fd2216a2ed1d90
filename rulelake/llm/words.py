"""Words of a text and stable hashes of word spans.

A word is a run of characters other than the six ASCII white-space characters.
``bytes.split()`` cuts UTF-8 text at exactly those six.
"""

from __future__ import annotations

import numpy as np

# The same word boundary as a regular expression for Spark SQL functions.
SPACES = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# Words hashed at a time: keeps the working arrays small for very long texts.
_BLOCK = 50_000

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(size: int) -> None:
    """Extend the tables of powers of the base and of its inverse (modulo 2**64) to ``size``."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 2 * len(_powers), 1 << 16)
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers, _inverses = tables


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(words: list[bytes], width: int) -> np.ndarray:
    """The 64-bit hash of every run of ``width`` consecutive words, in order.

    Equal word runs have equal hashes in every process. Fewer than ``width``
    words give an empty array.
    """
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    parts = [_block_hashes(words[at:at + _BLOCK + width - 1], width) for at in range(0, count, _BLOCK)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _block_hashes(words: list[bytes], width: int) -> np.ndarray:
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    _grow(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers[:len(text)], out=sums[1:])
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    first, last = starts[:-width], starts[width:]
    return mixed((sums[last] - sums[first]) * _inverses[first])

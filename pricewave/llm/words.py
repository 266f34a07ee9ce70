"""Whole texts as numpy arrays of words and word hashes, for operators that look for repeated wording."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: ASCII white space: space and \x09 to \x0D. Everything between it is a word.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Texts are handled in groups of about this many bytes; a longer text makes a group of its own.
GROUP_BYTES = 1 << 20
#: Words longer than this are hashed one by one.
LONG_WORD = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data``; ``first[i]:first[i + 1]`` are the words of text i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a missing text is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def groups(texts: list[bytes], limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive groups of texts of about ``limit`` bytes, each with the index of its first text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, texts[start:]


def split_words(texts: list[bytes]) -> Words:
    """Words of each text, in order."""
    data = b"\n".join([*texts, b""])
    space = SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    begin = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, begin))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * _ODD
    return values ^ (values >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time for all words together."""
    padded = words.data + bytes(8)
    eights = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    length = words.ends - words.starts
    hashes = mix(length.astype(np.uint64) + _ODD)
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    at, left = np.flatnonzero(length <= LONG_WORD), 0
    while len(at):
        rest = length[at] - left
        hashes[at] = mix((hashes[at] ^ (eights[words.starts[at] + left] & masks[np.minimum(rest, 8)])) * _GRAM)
        left += 8
        at = at[rest > 8]
    for i in np.flatnonzero(length > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(words.data[words.starts[i] : words.ends[i]])
    return hashes


def longer(grams: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words from those of ``size - 1`` words (``hashes`` for one word)."""
    return grams[: max(0, len(hashes) - size + 1)] * _GRAM + hashes[size - 1 :]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    grams = hashes
    for n in range(2, size + 1):
        grams = longer(grams, hashes, n)
    return grams


def inside(first: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` word runs of ``size`` words lie within one text."""
    kept = np.zeros(count + 1, np.int32)
    lower, upper = first[:-1], first[1:] - size + 1
    some = upper > lower
    np.add.at(kept, lower[some], 1)
    np.add.at(kept, upper[some], -1)
    return np.cumsum(kept[:-1]) > 0


def covered(runs: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in one of the marked runs of ``size`` words."""
    steps = np.zeros(count + 1, np.int32)
    at = np.flatnonzero(runs)
    steps[at] += 1
    np.add.at(steps, at + size, -1)
    return np.cumsum(steps[:-1]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]

"""Find every run of symbols (words or bytes) that an earlier place of the corpus holds as well."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pricewave.llm.exchange import NOTHING, Corpus, Known, gathered
from pricewave.llm.words import groups, inside, mix

_BASE = 0x9E3779B97F4A7C15
#: Windows to a stretch of text, on average, as a multiple of the window's size.
STRETCH = 2


class Symbols(NamedTuple):
    """Texts as 64-bit values of their symbols; ``first[i]:first[i + 1]`` are those of text i."""

    values: np.ndarray
    first: np.ndarray


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = (np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Runs:
    """Hashes of any runs of consecutive symbols, from prefix sums."""

    def __init__(self, symbols: Symbols) -> None:
        self.first, self.count = symbols.first, len(symbols.values)
        self._up, down = _powers(1 << max(20, int(self.count + 1).bit_length()))
        self._sum = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols.values * down[: self.count], dtype=np.uint64)))

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sum[ends] - self._sum[starts]) * self._up[starts] + (ends - starts).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Of all runs of one size, whichever texts they touch."""
        count = max(0, self.count - size + 1)
        return mix((self._sum[size : size + count] - self._sum[:count]) * self._up[:count] + np.uint64(size))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest (``np.minimum``) or largest of every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = best(values[: len(values) - step], values[step:]) if len(values) > step else values[:0]
        span += step
    return values


class Windows:
    """The windows of some texts: runs of ``size`` symbols within one text, and what stands for them."""

    def __init__(self, symbols: Symbols, ids: np.ndarray, size: int, phrase: int, seen: Known) -> None:
        self.runs, self.size = Runs(symbols), size
        count = max(0, self.runs.count - size + 1)
        self.valid = inside(symbols.first, size, count)
        self.id = np.repeat(ids, np.diff(symbols.first))[:count]
        starts, ends, keys, owner = self._stretches(ids, phrase)
        self.stretches = keys, owner
        there, at = seen.find(keys)
        old = there.copy()
        old[there] = seen.firsts[at[there]] < owner[there]
        marks = np.zeros(self.runs.count + 1, np.int32)
        np.add.at(marks, starts[old], 1)
        np.add.at(marks, ends[old], -1)
        self.old = (np.cumsum(marks)[:count] > 0) & self.valid

    def _stretches(self, ids: np.ndarray, phrase: int) -> tuple[np.ndarray, ...]:
        """Cut the texts where a phrase says so. A stretch's key covers all windows that start in it."""
        first = self.runs.first
        cut = np.flatnonzero(self.runs.every(phrase) % np.uint64(STRETCH * self.size) == 0)
        starts = np.unique(np.concatenate((first[:-1], cut)))
        text = np.searchsorted(first, starts, side="right") - 1
        last = first[text + 1]
        ends = np.minimum(np.append(starts[1:], self.runs.count), last)
        some = starts + self.size <= last
        starts, ends, last, text = starts[some], ends[some], last[some], text[some]
        return starts, ends, self.runs.keys(starts, np.minimum(ends + self.size - 1, last)), ids[text]

    def fresh(self) -> np.ndarray:
        """Windows of stretches that no earlier document has whole."""
        return np.flatnonzero(self.valid & ~self.old)

    def leads(self, phrase: int) -> np.ndarray:
        """Each window's smallest key of a phrase of this size: equal windows have equal ones."""
        return sliding(np.minimum, self.runs.every(phrase), self.size - phrase + 1)

    def leading(self, phrase: int, at: np.ndarray) -> np.ndarray:
        """Keys of the phrases that lead one of these windows, once for each place where they stand."""
        phrases, width = self.runs.every(phrase), self.size - phrase + 1
        leads = np.zeros(len(self.valid), np.uint64)
        leads[at] = self.leads(phrase)[at]
        most = sliding(np.maximum, np.pad(leads, width - 1), width)
        return phrases[(most == phrases) & (most > 0)] if len(leads) else phrases[:0]

    def keys(self, at: np.ndarray) -> np.ndarray:
        return self.runs.keys(at, at + self.size)


#: Which of the windows at these places hold one of the known phrases of a size.
Locate = Callable[[Windows, Symbols, np.ndarray, int, Known], np.ndarray]


def by_lead(windows: Windows, symbols: Symbols, at: np.ndarray, phrase: int, known: Known) -> np.ndarray:
    return known.find(windows.leads(phrase)[at])[0]


class Repeats:
    """Finds windows that occur earlier in the corpus, in rounds of questions.

    First whole stretches of text, cut by content: most copied text is found here.
    Windows in other stretches are then looked up by one phrase each, the
    smallest in hash order, which equal windows share; with several ``phrases``
    sizes, the longer ones are asked only where a shorter one occurs again. Only
    the windows left are looked up themselves. The earliest document of a window
    always has it in a stretch that is not itself copied, so nothing is missed.
    """

    def __init__(self, symbols: Callable[[list[bytes]], Symbols], size: int, phrases: tuple[int, ...], locate: Locate = by_lead) -> None:
        self.symbols, self.size, self.phrases, self.locate = symbols, size, phrases, locate

    def windows(self, ids: np.ndarray, texts: list[bytes], known: dict[str, Known]):
        for start, part in groups(texts):
            symbols = self.symbols(part)
            yield start, part, symbols, Windows(symbols, ids[start : start + len(part)], self.size, self.phrases[0], known.get("stretches", NOTHING))

    def ask(self, corpus: Corpus) -> DataFrame:
        """What each block must know to mark its windows."""
        def stretches(ids, texts, known):
            return gathered(w.stretches for *_, w in self.windows(ids, texts, known))

        def phrases(size, asked, ids, texts, known):
            found = (w.leading(size, self.candidates(w, s, known, asked)) for *_, s, w in self.windows(ids, texts, known))
            return gathered((keys, np.zeros(len(keys), np.int64)) for keys in found)

        def whole(ids, texts, known):
            return gathered((w.keys(at), w.id[at]) for *_, s, w in self.windows(ids, texts, known) for at in [self.candidates(w, s, known, self.phrases[-1])])

        old = told = corpus.ask("stretches", stretches, earlier=True)
        for size, asked in zip(self.phrases, (None, *self.phrases)):
            told = old.union(corpus.ask(f"phrases of {size}", partial(phrases, size, asked), told))
        return old.union(corpus.ask("windows", whole, told, earlier=True))

    def candidates(self, windows: Windows, symbols: Symbols, known: dict[str, Known], asked: int | None) -> np.ndarray:
        """Fresh windows; if phrases of a size have been asked for, those with one that occurs again."""
        at = windows.fresh()
        return at[self.locate(windows, symbols, at, asked, known.get(f"phrases of {asked}", NOTHING))] if asked else at

    def marked(self, windows: Windows, known: dict[str, Known], within: bool) -> np.ndarray:
        """Windows that an earlier document has, and with ``within`` those that start earlier in their own."""
        result, at = windows.old.copy(), windows.fresh()
        keys = windows.keys(at)
        there, found = known.get("windows", NOTHING).find(keys)
        at, keys, first = at[there], keys[there], known["windows"].firsts[found[there]] if there.any() else keys[:0].astype(np.int64)
        result[at[first < windows.id[at]]] = True
        if within:
            own = first == windows.id[at]
            at, keys = at[own], keys[own]
            later = np.ones(len(at), bool)
            # Rows that share an id are told apart, wherever they lie: none of them is earlier than another.
            row = np.searchsorted(windows.runs.first, at, side="right").astype(np.uint64)
            later[np.unique(np.stack((keys, row)), axis=1, return_index=True)[1]] = False
            result[at[later]] = True
        return result

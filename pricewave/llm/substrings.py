"""Remove repeated wording: words in runs of 20, or bytes in runs of 50, that the corpus has earlier."""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewave.llm.exchange import Corpus, Known
from pricewave.llm.repeats import Repeats, Symbols, Windows
from pricewave.llm.words import covered, split_words, sums, word_hashes

WINDOW_WORDS, PHRASE_WORDS = 20, 8
WINDOW_BYTES, PHRASE_BYTES = 50, (24, 40)

_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def _word_symbols(texts: list[bytes]) -> Symbols:
    words = split_words(texts)
    return Symbols(word_hashes(words), words.first)


def _byte_symbols(texts: list[bytes]) -> Symbols:
    return Symbols(_BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], np.cumsum([0, *map(len, texts)]))


def by_automaton(windows: Windows, symbols: Symbols, at: np.ndarray, phrase: int, phrases: Known) -> np.ndarray:
    """Compile the recurring phrases found here into an Aho-Corasick automaton over words, and stream the texts through it."""
    there, which = phrases.find(windows.runs.every(phrase))
    if not there.any():
        return np.zeros(len(at), bool)
    places = np.flatnonzero(there)
    places = places[np.unique(which[there], return_index=True)[1]]
    numbers = np.unique(symbols.values, return_inverse=True)[1].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for place in places.tolist():
        automaton.add_word(tuple(numbers[place : place + phrase]))
    automaton.make_automaton()
    hits = np.zeros(len(numbers) + 1, np.int64)
    ends = np.fromiter((end for end, _ in automaton.iter(tuple(numbers))), np.int64)
    hits[ends + 1 - phrase] = 1
    before = np.concatenate(([0], np.cumsum(hits)))
    return before[at + windows.size - phrase + 1] > before[at]


def remove_repeated_words(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``id, n_words, n_removed, kept`` (the words left, joined by one space) and its ``kept_sha256``.

    A word goes if it lies in a run of ``window`` words that also starts earlier:
    in a document with a smaller id or before in its own. Runs are judged on the
    input, not on what is left, and end at the document's end. See ``Repeats``
    for how the corpus is searched; recurring phrases are located by a lookup of
    their hashes, and an automaton for each megabyte of text marks the same places.

    A missing or empty text has no words. Documents without an id come last in
    order and are not compared with each other, nor are rows that share an id. An
    empty table gives no rows.
    """
    repeats = Repeats(_word_symbols, window, (min(PHRASE_WORDS, window),), by_automaton)
    fields = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("kept_sha256", pa.string())])

    def cut(ids: np.ndarray, texts: list[bytes], block: int, known: dict[str, Known]) -> pa.Table:
        columns: list[list] = [[], [], [], []]
        for _, part, symbols, windows in repeats.windows(ids, texts, known):
            first = symbols.first
            gone = covered(repeats.marked(windows, known, True), window, first[-1])
            columns[0] += np.diff(first).tolist()
            columns[1] += sums(gone, first).tolist()
            for i, t in enumerate(part):
                words = t.split()
                left = words if not gone[first[i] : first[i + 1]].any() else [words[k] for k in np.flatnonzero(~gone[first[i] : first[i + 1]])]
                columns[2].append(b" ".join(left))
                columns[3].append(hashlib.sha256(columns[2][-1]).hexdigest())
        return pa.table([_ids(ids), *columns[:2], pa.array(columns[2], pa.binary()).cast(pa.string()), columns[3]], schema=fields)

    corpus = Corpus(docs, id, text)
    return corpus.visit(cut, fields, repeats.ask(corpus))


def remove_repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW_BYTES) -> DataFrame:
    """One row per document: ``id, n_bytes, n_removed, n_spans, kept`` (the bytes left) and its ``kept_sha256``.

    A byte goes if it lies in a string of ``window`` bytes that also starts in a
    document with a smaller id. Strings never cross documents, are judged on the
    input, and may begin and end inside a character, so ``kept`` is binary.
    ``n_spans`` counts the maximal removed runs.

    A missing text is empty. Documents without an id come last in order and are
    not compared with each other, nor are rows that share an id. An empty table
    gives no rows.
    """
    repeats = Repeats(_byte_symbols, window, tuple(min(size, window) for size in PHRASE_BYTES))
    fields = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])

    def cut(ids: np.ndarray, texts: list[bytes], block: int, known: dict[str, Known]) -> pa.Table:
        columns: list[list] = [[], [], [], [], []]
        for _, part, symbols, windows in repeats.windows(ids, texts, known):
            gone = covered(repeats.marked(windows, known, False), window, symbols.first[-1])
            for t, a, b in zip(part, symbols.first, symbols.first[1:]):
                own = gone[a:b]
                left = np.frombuffer(t, np.uint8)[~own].tobytes() if own.any() else t
                row = (len(t), len(t) - len(left), int(np.count_nonzero(np.diff(own, prepend=False) & own)), left, hashlib.sha256(left).hexdigest())
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
        return pa.table([_ids(ids), *columns], schema=fields)

    corpus = Corpus(docs, id, text)
    return corpus.visit(cut, fields, repeats.ask(corpus))


def _ids(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, mask=ids == np.iinfo(np.int64).max)

"""Score texts with a log-bilinear language model learned from the corpus itself."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.exchange import Corpus, Known, packed, schema_of, summed, unpacked
from pricewave.llm.lineage import settled
from pricewave.llm.words import groups, split_words, sums, texts_of, word_hashes

#: Frequent words that are predicted by themselves and serve as context; at most 1,021. All others are predicted by class.
FREQUENT = 1000
#: Classes into which the corpus sorts every other word that it holds twice or more.
CLASSES = 64
DIMENSIONS = 32
#: Noise words for each word, as in noise-contrastive estimation.
NOISE = 25
STEPS, RATE = 300, 0.05

#: The token after a text's last word.
END = np.uint64(1024)
FOLDS, HELD_OUT = 7, 2
#: Low bits of a word's key that are kept free, to note a context there.
SPARE = np.uint64(1023)
#: The class of words seen once or never.
NO_CLASS = 255


def held_out(ids: np.ndarray) -> np.ndarray:
    """Which documents the model must not learn from, by a checksum of the id."""
    return np.fromiter((zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids.tolist()), bool, len(ids))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's words in lower case (A to Z) and its end, and where each text begins."""
    words = split_words([text.lower() for text in texts])
    return np.insert(word_hashes(words) & ~SPARE, words.first[1:], END), words.first + np.arange(len(words.first))


def last_frequent(words: np.ndarray, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's number among the frequent ``words`` (their count if it is none), and that of the last frequent one before it.

    At a text's beginning, the latter is the number of words.
    """
    at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
    number = np.where(words[at] == keys, at, len(words))
    seen = np.maximum.accumulate(np.where(number < len(words), np.arange(len(keys)), -1))
    last = np.concatenate(([-1], seen[:-1]))
    known = last >= np.repeat(first[:-1], np.diff(first))
    return number, np.where(known, number[last], len(words))


class Model(NamedTuple):
    """``table[context, outcome]`` has normalised log10 probabilities.

    The outcomes are the frequent ``words``, the classes, and last the words seen
    once or never. ``tokens`` counts each outcome's tokens.
    """

    words: np.ndarray
    table: np.ndarray
    tokens: np.ndarray

    def score(self, keys: np.ndarray, first: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log10 probability of each token after the last frequent word before it."""
        number, context = last_frequent(self.words, keys, first)
        rare, others = self.table.shape[1] - 1, number == len(self.words)
        outcome = np.where(others, np.minimum(len(self.words) + classes, rare), number)
        total = self.tokens[outcome]
        # Each word seen once counts twice and all unseen ones together once, so that they share their outcome.
        within = np.where(outcome == rare, (counts + 1) / (2 * total + 1), np.maximum(counts, 1) / np.maximum(total, 1))
        return self.table[context, outcome].astype(np.float64) + np.where(others, np.log10(within), 0)


def fit_pairs(pairs: np.ndarray, dimensions: int = DIMENSIONS, noise: int = NOISE, steps: int = STEPS) -> np.ndarray:
    """Log10 probabilities of each word (column) after each other (row), learned from counts of pairs.

    A word's score is the product of its vector with the transformed vector of
    the word before it, plus a bias. Noise-contrastive estimation fits it to tell
    the corpus from words drawn by frequency. As all pairs are counted, each step
    takes the whole corpus and the noise's exact expectation.
    """
    rng = np.random.default_rng(0)
    total = pairs.sum()
    share = (pairs.sum(axis=0) + 1) / (total + pairs.shape[1])
    rows = pairs.sum(axis=1, keepdims=True)
    weight = (pairs / max(total, 1)).astype(np.float32)
    drawn = (noise * rows * share / max(total, 1)).astype(np.float32)
    offset = np.log(noise * share).astype(np.float32)
    parts = [rng.normal(0, 0.1, (pairs.shape[0], dimensions)), np.eye(dimensions), rng.normal(0, 0.1, (pairs.shape[1], dimensions)), np.log(share)]
    parts = [part.astype(np.float32) for part in parts]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        context, turn, word, bias = parts
        moved = context @ turn
        true = 1 / (1 + np.exp(np.minimum(offset - moved @ word.T - bias, 80)))
        slope = weight * (1 - true) - drawn * true
        back = slope @ word
        for i, gradient in enumerate((back @ turn.T, context.T @ back, slope.T @ moved, slope.sum(axis=0))):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
            parts[i] = parts[i] + RATE * (1 - step / (steps + 1)) * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-9)
    context, turn, word, bias = parts
    scores = context @ turn @ word.T + bias
    if total:
        # A class without words can't follow; words never seen can.
        scores[:, :-1][:, pairs[:, :-1].sum(axis=0) == 0] = -np.inf
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def _word_counts(rows: DataFrame, shards: int, head: int) -> tuple[int, int, np.ndarray]:
    """Tokens and different words of the training documents; and the most frequent words."""
    parts = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    tops = pa.schema([("tokens", pa.int64()), ("distinct", pa.int64()), ("key", pa.int64()), ("count", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [summed(keys, np.ones(len(keys), np.int64), np.zeros(len(keys), np.int64)) for keys, _ in _training(batch)]
            if found:
                known = summed(*(np.concatenate(column) for column in zip(*found, strict=True)))
                owner = (known.keys >> np.uint64(20)) % np.uint64(shards)
                order = np.argsort(owner, kind="stable")
                pieces = np.split(order, np.searchsorted(owner[order], np.arange(1, shards, dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), *(pa.array([column[at].tobytes() for at in pieces], pa.binary()) for column in known[:2])], schema=parts)

    def top(part: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x, kind) for x in part.column(name).to_pylist()]) for name, kind in (("keys", np.uint64), ("counts", np.int64)))
        known = summed(keys, counts, counts)
        best = np.lexsort((known.keys, -known.counts))[:head]
        totals = np.zeros((2, max(1, len(best))), np.int64)
        totals[:, 0] = known.counts.sum(), len(known.keys)
        return pa.table([*totals, known.keys[best].view(np.int64), known.counts[best]], schema=tops) if len(best) else tops.empty_table()

    found = settled(rows.mapInArrow(count, schema_of(parts)).groupBy("shard").applyInArrow(top, schema_of(tops)))
    sizes = found.agg(F.sum("tokens"), F.sum("distinct")).first()
    best = found.orderBy(F.desc("count"), "key").limit(head).select("key").collect()
    words = np.array([row["key"] for row in best], np.int64).view(np.uint64)
    return sizes[0] or 0, sizes[1] or 0, words


def _training(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    kept = batch.filter(pa.array(~held_out(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False))))
    for _, texts in groups(texts_of(kept.column(1))):
        yield tokens(texts)


_PARTS = pa.schema([("part", pa.int32()), ("places", pa.binary()), ("counts", pa.binary())])


def _parts(pairs: np.ndarray) -> pa.RecordBatch:
    """The table's counts above 0, in 16 parts to be summed up on their own."""
    flat = pairs.ravel()
    at = np.flatnonzero(flat)
    pieces = np.split(at, np.searchsorted(at, np.arange(1, 16) * (len(flat) // 16)))
    return pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), *(pa.array([x.tobytes() for x in column], pa.binary()) for column in (pieces, [flat[x] for x in pieces]))], schema=_PARTS)


def _added(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of all tables that :func:`_parts` has taken apart."""
    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(shape[0] * shape[1], np.int64)
        for table in tables:
            for places, counts in zip(table.column("places").to_pylist(), table.column("counts").to_pylist(), strict=True):
                pairs[np.frombuffer(places, np.int64)] += np.frombuffer(counts, np.int64)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([at.tobytes()], pa.binary()), pa.array([pairs[at].tobytes()], pa.binary())], schema=_PARTS)

    pairs = np.zeros(shape[0] * shape[1], np.int64)
    for row in parts.groupBy("part").applyInArrow(add, schema_of(_PARTS)).toLocalIterator():
        pairs[np.frombuffer(row["places"], np.int64)] += np.frombuffer(row["counts"], np.int64)
    return pairs.reshape(shape)


def _frequent_pairs(rows: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each frequent word, or last any other, follows each context in the training documents."""
    shape = (len(words) + 1, len(words) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for keys, first in _training(batch):
                number, context = last_frequent(words, keys, first)
                pairs += np.bincount(context * shape[1] + number, minlength=len(pairs))
        yield _parts(pairs)

    return _added(rows.mapInArrow(count, schema_of(_PARTS)), shape)


def grouped_contexts(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 20) -> np.ndarray:
    """Deal contexts to groups of those that are followed alike.

    Their distributions' square roots are projected to the main directions and
    clustered by k-means, which starts from the most frequent contexts.
    """
    size = pairs.sum(axis=1)
    points = np.sqrt(pairs / np.maximum(size, 1)[:, None])
    left, scale, _ = np.linalg.svd(points, full_matrices=False)
    points = (left * scale)[:, :DIMENSIONS]
    centres = points[np.argsort(-size, kind="stable")[:classes]]
    for _ in range(rounds):
        group = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        total = np.bincount(group, size, len(centres))
        sums = np.stack([np.bincount(group, size * column, len(centres)) for column in points.T], axis=1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres)
    return group


def classify(keys: np.ndarray, counts: np.ndarray, group: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's class: the group of contexts that it follows most beyond the group's ``share``.

    ``keys`` hold a word and, in their spare bits, a context, in order. Returns
    the words seen twice or more, their classes, and for each key its word's
    class (``NO_CLASS`` for words seen once).
    """
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] >> np.uint64(10) != keys[:-1] >> np.uint64(10))))
    word = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(keys))))
    total = np.add.reduceat(counts, begins)
    pair = word * len(share) + group[(keys & SPARE).astype(np.int64)]
    order = np.argsort(pair, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(pair[order]) != 0)))
    votes, (owner, choice) = np.add.reduceat(counts[order], starts), np.divmod(pair[order][starts], len(share))
    best = np.lexsort((choice, votes - total[owner] * share[choice], owner))
    found = choice[best[np.searchsorted(owner, np.arange(len(begins)), side="right") - 1]]
    found = np.where(total > 1, found, NO_CLASS)
    often = total > 1
    return keys[begins][often] & ~SPARE, found[often], found[word]


def _word_classes(rows: DataFrame, shards: int, words: np.ndarray, group: np.ndarray, share: np.ndarray) -> DataFrame:
    """Every other word's class, found where all its contexts meet, and how often classes follow contexts.

    Rows hold either a shard's words with their classes or parts of its table of pairs.
    """
    sent = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    result = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("classes", pa.binary()), *_PARTS])
    shape = (len(words) + 1, CLASSES + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, first in _training(batch):
                number, context = last_frequent(words, keys, first)
                others = number == len(words)
                noted, counts = np.unique(keys[others] | context[others].astype(np.uint64), return_counts=True)
                owner = (noted >> np.uint64(20)) % np.uint64(shards)
                order = np.argsort(owner, kind="stable")
                pieces = np.split(order, np.searchsorted(owner[order], np.arange(1, shards, dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), *(pa.array([packed(column[at]) for at in pieces], pa.binary()) for column in (noted, counts))], schema=sent)

    def sort(shard: tuple, part: pa.Table) -> pa.Table:
        parts = [(unpacked(keys, len(keys) // 8, np.uint64), unpacked(counts, len(keys) // 8)) for keys, counts in zip(part.column("keys").to_pylist(), part.column("counts").to_pylist(), strict=True)]
        keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        known = summed(keys, counts, counts)
        if not len(known.keys):
            return result.empty_table()
        often, classes, chosen = classify(known.keys, known.counts, group, share)
        places = (known.keys & SPARE).astype(np.int64) * shape[1] + np.minimum(chosen, CLASSES)
        pairs = _parts(np.bincount(places, known.counts, shape[0] * shape[1]).astype(np.int64))
        own = pa.table([[shard[0].as_py()], [packed(often)], [packed(classes)], [None], [None], [None]], schema=result)
        none = pa.nulls(len(pairs))
        return pa.concat_tables([own, pa.table([none.cast(pa.int32()), none.cast(pa.binary()), none.cast(pa.binary()), *pairs.columns], schema=result)])

    return settled(rows.mapInArrow(send, schema_of(sent)).groupBy("shard").applyInArrow(sort, schema_of(result)))


def score_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the log10 probability of the whole text. The model predicts each
    word from the last frequent word before it. The ``frequent`` most frequent
    words are predicted by themselves. Every other word that the corpus holds
    twice or more belongs to a class, by the words that it follows: the model
    predicts the class, and the word's own frequency its share of it. Words seen
    once or never share one more outcome. The vocabulary thus grows with the
    corpus and stays spread over Spark's tasks; the driver gets counts of pairs
    of frequent words and classes alone, and fits the vectors from these. All
    counts come from all documents that are not held out. ``base_score`` has
    the smoothed word frequencies alone.

    A missing or empty text is its end alone. Repeated rows score alike, but count
    each in learning. Rows without an id are learned from. An empty table gives
    no rows.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    corpus = Corpus(docs, id, text)
    train_tokens, distinct, words = _word_counts(rows, corpus.blocks, frequent)
    words = np.unique(np.append(words, END))
    pairs = _frequent_pairs(rows, words)
    group = grouped_contexts(pairs)
    share = np.bincount(group, pairs[:, -1], CLASSES) / max(1, pairs[:, -1].sum())
    classes = _word_classes(rows, corpus.blocks, words, group, share)
    pairs = np.hstack([pairs[:, :-1], _added(classes.where("part IS NOT NULL").select(*_PARTS.names), (len(words) + 1, CLASSES + 1))])
    model = Model(words, fit_pairs(pairs), pairs.sum(axis=0))
    told = classes.where("shard IS NOT NULL").select("shard", "keys", F.col("classes").alias("firsts"))
    fields = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    no_id = np.iinfo(np.int64).max

    def counts(ids: np.ndarray, texts: list[bytes], known: dict[str, Known]) -> Known:
        learned = ~held_out(np.where(ids == no_id, -1, ids))
        found = []
        for start, part in groups(texts):
            keys, first = tokens(part)
            found.append(summed(keys, np.repeat(learned[start : start + len(part)], np.diff(first)).astype(np.int64), np.full(len(keys), NO_CLASS)))
        return summed(*(np.concatenate(column) for column in zip(*found, strict=True)))

    def score(ids: np.ndarray, texts: list[bytes], block: int, known: dict[str, Known]) -> pa.Table:
        columns: list[list] = [[], [], [], []]
        for _, part in groups(texts):
            keys, first = tokens(part)
            at = np.searchsorted(known["counts"].keys, keys)
            count, kind = known["counts"].counts[at], known["counts"].firsts[at]
            for column, values in zip(columns, (np.ones(len(keys), int), count > 0), strict=False):
                column.append(sums(values, first))
            for column, values in zip(columns[2:], (np.log10((count + 1) / (train_tokens + distinct + 1)), model.score(keys, first, count, kind)), strict=True):
                column.append(np.add.reduceat(values, first[:-1]))
        n_tokens, n_known, base, own = (np.concatenate(column) for column in columns)
        return pa.table([pa.array(ids, mask=ids == no_id), held_out(np.where(ids == no_id, -1, ids)), n_tokens, n_known, np.full(len(ids), train_tokens), base, own], schema=fields)

    return corpus.visit(score, fields, corpus.ask("counts", counts, least=0, noted=told))

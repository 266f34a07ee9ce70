"""Near-duplicate documents by 64-bit SimHash fingerprints and an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.components import connected_components
from pricewave.llm.lineage import settled
from pricewave.llm.words import texts_of

#: Spark's own seed for XXH64.
SEED = 42
#: Fingerprints have this many bytes.
BYTES = 8
#: Of any five byte positions, three lie in one of these halves, so they hold one of the eight triples.
HALVES = ((0, 1, 2, 3), (4, 5, 6, 7))
TRIPLES = [tuple(p for p in half if p != left_out) for half in HALVES for left_out in half]
#: Most differing bits for which the triples find every pair: each may spoil another byte.
MAX_DISTANCE = 3
#: Fingerprints that share a posting are compared directly up to this many, else first dealt by a further byte.
DIRECT = 2048
#: Shingles whose bits are counted together.
_COUNTED = 1 << 14


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles: each bit is set if it is set in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[last:])), np.uint64, len(words) - last)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _COUNTED):
        votes += np.unpackbits(hashes[i : i + _COUNTED].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: its id and ``fingerprint`` as a signed 64-bit number.

    Letters A to Z count as lower case, words end at ASCII white space. A text
    of fewer words than a shingle has one shingle, a missing or empty text the
    fingerprint 0.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    return rows.mapInArrow(prints, f"id {dict(rows.dtypes)['id']}, fingerprint long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` and ``component``, the smallest id linked to it.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` (0 to 3) of 64 bits; links chain. Equal fingerprints are one
    entry of the index, so copies cost nothing more.

    The index lists fingerprints by three of their byte values at fixed
    positions. With at most three differing bits at least five of the eight
    bytes agree, and any five positions hold one of the listed triples, so no
    pair is missed. A pair that meets in a list is kept if it shares enough
    positional bytes and its distance is small enough.

    A missing or empty text has fingerprint 0 and is linked like any other. An
    integer id is expected; rows without one are returned without a component,
    and rows that share an id are each linked by their own text. An empty table
    gives an empty result.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    rows = settled(fingerprints(docs, id, text, shingle_words))
    entries = rows.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")).where("node IS NOT NULL")
    groups = connected_components(_index_links(entries, distance))
    found = entries.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return rows.join(found, "fingerprint", "left").select("id", "fingerprint", F.expr("if(id IS NULL, NULL, component)").alias("component"))


def _index_links(entries: DataFrame, distance: int) -> DataFrame:
    """Links between entries (``node``, ``fingerprint``) that connect all those within the distance."""
    def byte(p: int) -> F.Column:
        return F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))

    postings = [sum((F.shiftleft(byte(p), 8 * i) for i, p in enumerate(triple)), F.lit(n << 24)) for n, triple in enumerate(TRIPLES)]
    lists = entries.select(F.explode(F.array(*postings)).alias("posting"), "fingerprint", "node").repartition("posting")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches]
        if parts:
            posting, prints, node = (np.concatenate(columns) for columns in zip(*parts, strict=True))
            a, b = list_links(posting, prints.view(np.uint64), node, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return lists.mapInArrow(link, "a long, b long")


def list_links(posting: np.ndarray, prints: np.ndarray, node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For lists of fingerprints, links from each node to the smallest one that it reaches within these lists."""
    nodes, at = np.unique(node, return_inverse=True)
    forest = Forest(len(nodes))
    order = np.argsort(posting, kind="stable")
    _compare(posting[order], prints[order], at[order], [[p for p in range(BYTES) if p not in t] for t in TRIPLES], distance, forest)
    label = forest.labels()
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _compare(keys: np.ndarray, prints: np.ndarray, at: np.ndarray, free: list[list[int]], distance: int, forest: Forest) -> None:
    """Link fingerprints with equal (sorted) keys; ``free`` has the byte positions that a key leaves open."""
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(bounds)
    for i in np.flatnonzero(sizes > DIRECT):
        part = slice(bounds[i], bounds[i + 1])
        _split(prints[part], at[part], free[int(keys[bounds[i]]) >> 24] if len(free) > 1 else free[0], distance, forest)
    small = np.repeat((sizes > 1) & (sizes <= DIRECT), sizes)
    keys, prints, at = keys[small], prints[small], at[small]
    first = np.arange(len(keys))
    for lag in range(1, min(DIRECT, len(keys))):
        first = first[first + lag < len(keys)]
        first = first[keys[first] == keys[first + lag]]
        if not len(first):
            break
        _link(prints, at, first, first + lag, distance, forest)


def _split(prints: np.ndarray, at: np.ndarray, free: list[int], distance: int, forest: Forest) -> None:
    """Deal one long list by further bytes: of the open ones all but ``distance`` agree, so one of any ``distance + 1`` does."""
    if len(free) <= distance:
        for lag in range(1, len(prints)):
            _link(prints, at, np.arange(len(prints) - lag), np.arange(lag, len(prints)), distance, forest)
        return
    for position in free[: distance + 1]:
        value = (prints >> np.uint64(8 * position)) & np.uint64(255)
        order = np.argsort(value, kind="stable")
        _compare(value[order], prints[order], at[order], [[p for p in free if p != position]], distance, forest)


def _link(prints: np.ndarray, at: np.ndarray, a: np.ndarray, b: np.ndarray, distance: int, forest: Forest) -> None:
    differing = prints[a] ^ prints[b]
    shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    kept = shared >= BYTES - distance
    kept[kept] = np.bitwise_count(differing[kept]) <= distance
    forest.join(at[a[kept]], at[b[kept]])


class Forest:
    """Groups of the numbers 0 to n - 1, joined in bulk; each group is known by its smallest number."""

    def __init__(self, n: int, wait: int = 1 << 20) -> None:
        self._label, self._waiting, self._count, self._wait = np.arange(n), [], 0, wait

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        apart = self._label[a] != self._label[b]
        if apart.any():
            self._waiting.append((a[apart], b[apart]))
            self._count += int(apart.sum())
            if self._count >= self._wait:
                self.labels()

    def labels(self) -> np.ndarray:
        """The smallest number of each number's group."""
        if self._waiting:
            a, b = (np.concatenate(x) for x in zip(*self._waiting, strict=True))
            self._waiting, self._count = [], 0
            label = self._label
            while len(a):
                low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
                np.minimum.at(label, high, low)
                while (label[label] != label).any():
                    label = label[label]
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
            self._label = label
        return self._label

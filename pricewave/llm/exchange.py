"""Ask the whole corpus about 64-bit keys: documents in blocks on one side, keys in shards on the other.

A block holds the documents of one task. It sends each distinct key once to the
shard that owns it, packed in arrays, so a key in very many documents costs its
shard one entry for each block. The shard sums up all entries and tells each
block what it has asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.words import texts_of

#: Text bytes of a block.
BLOCK_BYTES = 6 << 20
_LOW = (1 << 20) - 1

_ASK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("firsts", pa.binary())])
_REPLY = pa.schema([("block", pa.int32()), ("topic", pa.string()), ("keys", pa.binary()), ("counts", pa.binary()), ("firsts", pa.binary())])
_TYPES = {pa.int32(): "int", pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}


class Known(NamedTuple):
    """What is known of keys, in their order: how often each occurs and its smallest document."""

    keys: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, whether it is known and where."""
        there, at = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        if len(self.keys):
            # Most keys are unknown: a small table of low bits rules them out before the search.
            low = np.zeros(_LOW + 1, bool)
            low[self.keys & np.uint64(_LOW)] = True
            maybe = np.flatnonzero(low[keys & np.uint64(_LOW)])
            at[maybe] = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            there[maybe] = self.keys[at[maybe]] == keys[maybe]
        return there, at


NOTHING = Known(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))


def summed(keys: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> Known:
    """One entry per key: counts add up, the smallest document stays."""
    if not len(keys):
        return NOTHING
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return Known(keys[at], np.add.reduceat(counts[order], at), np.minimum.reduceat(firsts[order], at))


def packed(values: np.ndarray) -> bytes:
    """The values' bytes; whole numbers take one, four or eight each, as few as hold them all.

    All first bytes come first, then all second ones: high bytes of sorted keys
    and of ids repeat, so Spark's shuffle compresses them away.
    """
    if values.dtype == np.int64 and len(values) and values.min() >= 0:
        values = values.astype(np.uint8 if values.max() < 1 << 8 else np.uint32 if values.max() < 1 << 32 else np.int64)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(values: bytes, count: int, kind: type = np.int64) -> np.ndarray:
    """What :func:`packed` has packed: ``count`` whole numbers, or values of another kind."""
    stored = {count: np.uint8, 4 * count: np.uint32, 8 * count: kind}[len(values)]
    planes = np.frombuffer(values, np.uint8).reshape(np.dtype(stored).itemsize, count)
    return np.ascontiguousarray(planes.T).view(stored)[:, 0].astype(kind)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count = len(row["keys"]) // 8
    return unpacked(row["keys"], count, np.uint64), unpacked(row["counts"], count), unpacked(row["firsts"], count)


#: Gets ids and texts of a block's documents and what earlier rounds have told, by topic.
Collect = Callable[[np.ndarray, list[bytes], dict[str, Known]], Known]


def schema_of(fields: pa.Schema) -> str:
    return ", ".join(f"{field.name} {_TYPES[field.type]}" for field in fields)


class Corpus:
    """The documents of a table with an integer id, dealt to blocks of bounded size by a hash of the id."""

    def __init__(self, docs: DataFrame, id: str, text: str, block_bytes: int = BLOCK_BYTES) -> None:
        total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.blocks = 1 + total // block_bytes
        # Rows without an id are not compared with each other, so their texts may spread them.
        block = F.pmod(F.coalesce(F.when(F.col(id).isNotNull(), F.xxhash64(id)), F.xxhash64(text)), F.lit(self.blocks)).cast("int")
        self._rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), block.alias("block")).groupBy("block")

    def ask(self, topic: str, collect: Collect, told: DataFrame | None = None, least: int = 2, earlier: bool = False, noted: DataFrame | None = None) -> DataFrame:
        """For each block, what the corpus knows of its keys that occur ``least`` times or more.

        With ``earlier``, a key that occurs once in a block is told to it only if an earlier document has it.
        Counts are told only where every key is (``least`` 0). ``noted`` has further keys of each shard
        (``shard, keys, firsts``, packed) that count nothing, but whose ``firsts`` are told if they are smaller.
        """
        shards = self.blocks

        def asked(ids: np.ndarray, texts: list[bytes], block: int, known: dict[str, Known]) -> pa.Table:
            found = collect(ids, texts, known)
            owner = (found.keys >> np.uint64(20)) % np.uint64(shards)
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(shards + 1, dtype=np.uint64))
            rows = [(s, order[a:b]) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            return pa.table([[s for s, _ in rows], [block] * len(rows), *([packed(column[at]) for _, at in rows] for column in found)], schema=_ASK)

        def answered(asks: pa.Table) -> pa.Table:
            columns = [list(column) for column in zip(*map(_unpacked, asks.to_pylist()), strict=True)]
            known = summed(*(np.concatenate(column) for column in columns))
            often = known.counts >= least
            known = Known(*(column[often] for column in known))
            if least:
                known = known._replace(counts=np.zeros_like(known.counts))
            replies = []
            for block, keys, counts, firsts in zip(asks.column("block").to_pylist(), *columns, strict=True):
                if block < 0:
                    continue
                there, at = known.find(keys)
                if earlier and len(known.keys):
                    there &= (counts > 1) | (known.firsts[at] < firsts)
                if there.any():
                    replies.append((block, topic, *(packed(column[at[there]]) for column in known)))
            return pa.table([list(column) for column in zip(*replies)] or [[]] * len(_REPLY), schema=_REPLY)

        asks = self.visit(asked, _ASK, told)
        if noted is not None:
            # One zero byte for each key: as many as a key has bytes, over eight.
            nothing = F.unhex(F.repeat(F.lit("00"), (F.octet_length("keys") / 8).cast("int")))
            asks = asks.unionByName(noted.select("shard", F.lit(-1).alias("block"), "keys", nothing.alias("counts"), "firsts"))
        return asks.groupBy("shard").applyInArrow(answered, schema_of(_REPLY))

    def visit(self, function: Callable[[np.ndarray, list[bytes], int, dict[str, Known]], pa.Table], fields: pa.Schema, told: DataFrame | None = None) -> DataFrame:
        """Apply a function to each block with what it has been told."""
        def alone(block: tuple, docs: pa.Table) -> pa.Table:
            return both(block, docs, None)

        def both(block: tuple, docs: pa.Table, replies: pa.Table | None) -> pa.Table:
            if not docs.num_rows:
                return fields.empty_table()
            docs = docs.sort_by("id")
            texts = [text for chunk in docs.column("text").chunks for text in texts_of(chunk)]
            ids = docs.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()
            return function(ids, texts, block[0].as_py(), _by_topic(replies))

        if told is None:
            return self._rows.applyInArrow(alone, schema_of(fields))
        return self._rows.cogroup(told.groupBy("block")).applyInArrow(both, schema_of(fields))


def _by_topic(replies: pa.Table | None) -> dict[str, Known]:
    parts: dict[str, list] = {}
    for row in replies.to_pylist() if replies else ():
        parts.setdefault(row["topic"], []).append(_unpacked(row))
    return {topic: summed(*(np.concatenate(column) for column in zip(*rows, strict=True))) for topic, rows in parts.items()}


def gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Known:
    """Keys with the document that each occurs in, summed over parts of a block."""
    found = NOTHING
    waiting, size = [], 0
    for keys, ids in parts:
        waiting.append(summed(keys, np.ones(len(keys), np.int64), ids))
        size += len(waiting[-1].keys)
    if waiting:
        found = summed(*(np.concatenate(column) for column in zip(*waiting, strict=True)))
    return found

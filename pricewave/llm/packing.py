"""Pack tokenized documents into training sequences of fixed length: best fit first, then exchanges between sequences."""

from __future__ import annotations

import heapq
import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.lineage import settled
from pricewave.llm.words import groups, texts_of

SEQUENCE_TOKENS = 2048
#: Pieces that are packed together. Sequences left with room are packed once more, across groups.
GROUP_PIECES = 1 << 13
#: Different words whose ids a Python worker remembers.
CACHED_WORDS = 1_500_000
LEARNED_WORDS = 1 << 14

#: The token after each document. It stands among the words as one that no text has.
_END, _CLOSE = 0, b" "
_PIECES = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


class Runs:
    """Runs of token ids by name, one after the other in one array."""

    def __init__(self) -> None:
        self.numbers: dict = {}
        self._ids, self._ends, self._used = np.empty(1 << 16, np.uint32), np.zeros(1 << 12, np.int64), 0

    def add(self, names: Iterable, ids: np.ndarray, lengths: np.ndarray) -> None:
        known, end = len(self.numbers), self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate((self._ids, np.empty(end, np.uint32)))
        if known + len(lengths) >= len(self._ends):
            self._ends = np.concatenate((self._ends, np.empty(known + len(lengths), np.int64)))
        self._ids[self._used : end] = ids
        self._ends[known + 1 : known + 1 + len(lengths)] = self._used + np.cumsum(lengths)
        self.numbers.update(zip(names, range(known, known + len(lengths))))
        self._used = end

    def joined(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chosen runs, and how many each has."""
        starts = self._ends[chosen]
        lengths = self._ends[chosen + 1] - starts
        ends = np.cumsum(lengths)
        return self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], lengths


class WordIds:
    """Token ids of texts, looked up word by word.

    It suits tokenizers that drop white space, split words by a pattern and mark
    the token that ends each piece. A text's ids are then those of its words, and
    a word's those of its pieces, one after the other, so that each different
    piece is tokenized once, many at a time.
    """

    def __init__(self, path: str, most: int = CACHED_WORDS) -> None:
        from tokenizers import Tokenizer

        self._tokenizer, self._most = Tokenizer.from_file(path), most
        parts = json.loads(self._tokenizer.to_str())
        self._pieces_of = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._closing = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._closing[[number for token, number in parts["model"]["vocab"].items() if token.endswith(parts["model"]["end_of_word_suffix"])]] = True
        self._special = [token["content"] for token in parts["added_tokens"]]
        self._words, self._pieces = Runs(), Runs()
        self._words.add([_CLOSE], np.array([_END], np.uint32), np.array([1]))

    def _learn(self, new: list[bytes]) -> None:
        # White space beyond ASCII, and special tokens, are left to the tokenizer.
        text = b" ".join(new).decode()
        if text.split() != text.split(" ") or any(token in text for token in self._special):
            odd = {word for word in new if word.decode().split() != [word.decode()] or any(token.encode() in word for token in self._special)}
            for word in odd:
                ids = np.array(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids, np.uint32)
                self._words.add([word], ids, np.array([len(ids)]))
            new = [word for word in new if word not in odd]
        beyond, plain = [word for word in new if not word.isascii()], [word for word in new if word.isascii()]
        normal, normalized = self._tokenizer.normalizer.normalize_str, []
        for part in filter(None, (beyond, plain)):
            together = normal(b" ".join(part).decode()).split(" ")
            # Some characters beyond ASCII are white space to the tokenizer only; such words are taken one by one.
            normalized += together if len(together) == len(part) else [normal(word.decode()) for word in part]
        pieces = list(map(self._pieces_of, normalized))
        unknown = list(set().union(*pieces).difference(self._pieces.numbers))
        if unknown:
            (encoded,) = self._tokenizer.encode_batch_fast([" ".join(unknown)], add_special_tokens=False)
            ids = np.array(encoded.ids, np.uint32)
            self._pieces.add(unknown, ids, np.diff(np.flatnonzero(self._closing[ids]), prepend=-1))
        ids, lengths = self._pieces.joined(np.fromiter(map(self._pieces.numbers.__getitem__, chain.from_iterable(pieces)), np.int64))
        ends, tokens = np.cumsum([0, *map(len, pieces)]), np.concatenate(([0], np.cumsum(lengths)))
        self._words.add(beyond + plain, ids, np.diff(tokens[ends]))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each ended by id 0, and where each text begins (one more at the end)."""
        if len(self._pieces.numbers) > self._most:
            self._pieces = Runs()
        if len(self._words.numbers) > self._most:
            self._words = Runs()
            self._words.add([_CLOSE], np.array([_END], np.uint32), np.array([1]))
        words = [[*text.split(), _CLOSE] for text in texts]
        new = list(set().union(*words).difference(self._words.numbers))
        for at in range(0, len(new), LEARNED_WORDS):
            self._learn(new[at : at + LEARNED_WORDS])
        ids, lengths = self._words.joined(np.fromiter(map(self._words.numbers.__getitem__, chain.from_iterable(words)), np.int64))
        return ids, np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *map(len, words)])]


_tokenizers: dict[str, WordIds] = {}


def tokenized_pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``id, piece, start, length, ids``.

    ``tokenizer`` is the file of a word tokenizer (see ``WordIds``) that every
    machine has. Each document ends with token 0. Only documents beyond
    ``capacity`` are cut, into full pieces and a last one with the rest;
    ``start`` counts the document's tokens before a piece. ``ids`` holds
    little-endian unsigned 32-bit numbers.

    A missing or empty text is its end token alone. Repeated rows, and rows
    without an id, give their pieces each. An empty table gives no rows.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, WordIds(tokenizer))
        for batch in batches:
            for first, texts in groups(texts_of(batch.column(1))):
                ids, starts = words.encode(texts)
                counts = np.diff(starts)
                parts = -(-counts // capacity)
                doc = np.repeat(np.arange(len(texts)), parts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                length = np.minimum(counts[doc] - piece * capacity, capacity)
                begin, data = starts[doc] + piece * capacity, ids.astype("<u4").tobytes()
                cut = [data[4 * a : 4 * b] for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(cut, pa.binary())], schema=_PIECES)

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(pieces, "id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of lengths: the longest first, each into the bin that it leaves with the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(length)
        by_room.setdefault(room - length, []).append(chosen)
        rooms |= 1 << (room - length)
    return bins


def exchange(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Fill bins from emptier ones until no exchange helps; bins that lose their last length disappear.

    A bin takes one length for none, one or two of its own, whichever fills it
    most. It takes from bins no fuller than itself, so each exchange raises the
    sum of squared fills, and the search ends.
    """
    full = [b for b in bins if sum(b) == capacity]
    held = [Counter(b) for b in bins if sum(b) < capacity]
    fill = [sum(b.elements()) for b in held]
    improved = True
    while improved:
        improved = False
        order = sorted((i for i in range(len(held)) if 0 < fill[i] < capacity), key=lambda i: -fill[i])
        waiting = set(order)
        holders: dict[int, list[tuple[int, int]]] = {}
        for i in order:
            for length in held[i]:
                holders.setdefault(length, []).append((fill[i], i))
        for heap in holders.values():
            heapq.heapify(heap)
        lengths = sum(1 << length for length in holders)
        for taker in order:
            waiting.discard(taker)
            while 0 < fill[taker] < capacity:
                own = sorted(held[taker])
                given = [(), *((x,) for x in own), *((x, y) for k, x in enumerate(own) for y in own[k:] if x != y or held[taker][x] > 1)]
                best = None
                for some in given:
                    # Only lengths above what is given and within the room are of use.
                    least, most = sum(some) + 1, sum(some) + capacity - fill[taker]
                    found = (lengths & ((1 << (most + 1)) - 1)) >> least
                    while found:
                        length = least + found.bit_length() - 1
                        heap = holders[length]
                        while heap and (heap[0][1] not in waiting or not held[heap[0][1]][length]):
                            heapq.heappop(heap)
                        if heap:
                            if best is None or length - sum(some) > best[0]:
                                best = (length - sum(some), some, length, heap[0][1])
                            break
                        lengths &= ~(1 << length)
                        found &= ~(1 << (length - least))
                    if best and best[0] == capacity - fill[taker]:
                        break
                if best is None:
                    break
                gain, some, length, giver = best
                for own_length in some:
                    held[taker][own_length] -= 1
                    held[giver][own_length] += 1
                    heapq.heappush(holders.setdefault(own_length, []), (fill[giver] - gain, giver))
                    lengths |= 1 << own_length
                held[taker][length] += 1
                held[giver][length] -= 1
                held[taker], held[giver] = +held[taker], +held[giver]
                fill[taker] += gain
                fill[giver] -= gain
                improved = True
    return full + [list(b.elements()) for b in held if b]


def _packer(capacity: int, turn: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs one group of pieces; ``turn`` keeps sequence ids of the two passes apart."""

    def pack(group: tuple, part: pa.Table) -> pa.Table:
        lengths = part.column("length").to_numpy()
        queues: dict[int, list[int]] = {}
        for place, length in enumerate(lengths.tolist()):
            queues.setdefault(length, []).append(place)
        sequence, offset = np.empty((2, len(lengths)), np.int64)
        room = np.zeros(len(lengths), bool)
        for number, own in enumerate(exchange(best_fit(lengths.tolist(), capacity), capacity)):
            places = [queues[length].pop() for length in own]
            sequence[places] = (turn << 62) + (group[0].as_py() << 24) + number
            offset[places] = np.cumsum(own) - own
            room[places] = sum(own) < capacity
        return part.select(["row", "length", "number"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).append_column("room", pa.array(room))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """All columns of ``pieces`` with the ``sequence_id`` each is packed into and its ``offset`` there.

    ``length`` counts a piece's tokens, 1 to ``capacity``. Pieces are dealt at
    random to groups of about ``group_pieces``, and each group is packed by
    ``best_fit`` and ``exchange``. Sequences that are left with room are taken
    apart and packed once more, in groups of the same size, so nearly all
    sequences end up full if the lengths allow it. Offsets of a sequence leave
    no gap. Columns named like the two new ones are replaced. Repeated rows are
    packed each; an empty table gives no rows.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = settled(pieces.select(F.struct(*columns).alias("row"), F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("number")))
    row_type = rows.schema["row"].dataType.simpleString()
    done = []
    for turn in range(2):
        spread = 1 + rows.count() // group_pieces
        packed = rows.withColumn("group", F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(spread))).groupBy("group")
        packed = settled(packed.applyInArrow(_packer(capacity, turn), f"row {row_type}, length long, number long, sequence_id long, offset long, room boolean"))
        done.append(packed if turn else packed.where("NOT room"))
        rows = packed.where("room").select("row", "length", "number")
    return done[0].unionByName(done[1]).select("row.*", "sequence_id", "offset")

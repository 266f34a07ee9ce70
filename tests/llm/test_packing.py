"""Packing into training sequences, on made-up texts and lengths."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewave.llm.packing import best_fit, exchange, pack_pieces, tokenized_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " \n\t ", "é" * 80, "é ́x", "it's Don'T", "a<|endoftext|>b <|startoftext|>", "x\x1cy\x85z　w", "中文 ΑΣ Σ", "word " * 5000, "q" * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["the", "Corn,", "prices", "rose", "17.5%", "naïve"]) for _ in range(rng.randint(1, 900))) for _ in range(150)]
    rows = [(i, text, 1, 2) for i, text in enumerate(ODD + texts)] + [(5, "again", 1, 2), (None, "no id", 1, 2), (None, "no id", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, offset int, sequence_id int").repartition(7).cache()


def test_pieces_have_the_tokenizers_own_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    found: dict = {}
    for row in tokenized_pieces(docs.where("doc_id IS NOT NULL AND text != 'again' OR text IS NULL"), TOKENIZER, capacity=512).collect():
        found.setdefault(row["id"], {})[row["piece"]] = row
    for id, text in docs.where("doc_id IS NOT NULL AND text != 'again' OR text IS NULL").select("doc_id", "text").collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [found[id][n] for n in range(len(found[id]))]
        assert [i for piece in pieces for i in np.frombuffer(piece["ids"], "<u4").tolist()] == ids
        assert [piece["start"] for piece in pieces] == list(range(0, len(ids), 512))
        assert all(piece["length"] == 512 for piece in pieces[:-1]) and 0 < pieces[-1]["length"] <= 512


def _least(lengths: list[int], capacity: int) -> int:
    """Bins that any packing needs: lengths above half share none, and small ones fit only beside them or in further bins."""
    found = 0
    for small in {0, *(x for x in lengths if 2 * x <= capacity)}:
        alone = sum(x > capacity - small for x in lengths)
        large = [x for x in lengths if capacity < 2 * x <= 2 * (capacity - small)]
        rest = sum(x for x in lengths if small <= x and 2 * x <= capacity) - sum(capacity - x for x in large)
        found = max(found, alone + len(large) + max(0, -(-rest // capacity)))
    return found


@pytest.mark.parametrize("group, spare", [(64, 5), (8192, 1)])
def test_sequences_are_gapless_and_nearly_as_few_as_can_be(docs, group, spare):
    pieces = tokenized_pieces(docs, TOKENIZER, capacity=1024).select(F.col("id").alias("doc_id"), "piece", "length", F.crc32("ids").alias("sum"), F.lit(1).alias("offset"))
    rows = pack_pieces(pieces, 1024, group_pieces=group).collect()
    assert sorted((r["doc_id"] or -1, r["piece"], r["length"], r["sum"]) for r in rows) == sorted((r["doc_id"] or -1, r["piece"], r["length"], r["sum"]) for r in pieces.collect())
    sequences: dict = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= _least([r["length"] for r in rows], 1024) + spare
    assert pack_pieces(pieces.limit(0)).count() == 0
    assert zlib.crc32(np.array([0], "<u4").tobytes()) in {r["sum"] for r in rows}


def test_exchanges_empty_bins_that_best_fit_needs():
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6]
    assert len(best_fit(lengths, 60)) == 4 and len(exchange(best_fit(lengths, 60), 60)) == 3


def _fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """By trying every place for every length."""
    best = len(lengths)

    def place(rest: tuple[int, ...], bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + rest[0] <= capacity:
                place(rest[1:], [*bins[:i], bins[i] + rest[0], *bins[i + 1 :]])
        place(rest[1:], [*bins, rest[0]])

    place(tuple(sorted(lengths, reverse=True)), [])
    return best


def test_packing_of_few_lengths_is_within_one_of_the_optimum():
    for lengths in list(combinations_with_replacement((2, 3, 4, 5, 7), 6)) + [(9,), (10, 10), (1,) * 12]:
        start = best_fit(list(lengths), 10)
        found = exchange([list(b) for b in start], 10)
        assert sorted(x for b in found for x in b) == sorted(lengths) and all(0 < sum(b) <= 10 for b in found)
        assert len(found) <= min(len(start), _fewest(lengths, 10) + 1)

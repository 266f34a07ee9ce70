"""The filter audit against a plain count of every order, on made-up documents that arrive in several files."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter
from itertools import permutations

import pytest

from pricewave.llm.filter_audit import filter_counters, filter_interactions

SCHEMA = "doc_id long, text string, lang string, fails string, good int"


def _failed(id, text: str, rows) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 100 else set()
    found |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
    found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    ids = [i for i, t, *_ in rows if (t or "") == text]
    return found | ({"E"} if any(i is not None and (id is None or i < id) for i in ids) else set())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["The", "a", "b#", "LOUD", *map(str, range(200))]) for _ in range(rng.randint(60, 160))) for _ in range(40)]
    texts += ["", None, "A" * 20 + " É", "x" * 30_000]
    rows = [(i, rng.choice(texts), rng.choice(["en", None, "de"]), "clash", 1) for i in range(400)]
    rng.shuffle(rows)
    return [*rows, rows[0], rows[0], rows[1], (None, texts[0], "en", "", 1), (None, texts[0], "en", "", 1), (None, "alone", "fr", "", 1), (None, "alone", "fr", "", 1)]


def test_counts_match_a_plain_count_in_every_order(spark, scratch, rows):
    folder = tempfile.mkdtemp(dir=scratch)
    # Larger ids first: later files bring smaller ids for texts that are already counted.
    ordered = sorted(rows, key=lambda row: -(row[0] or 0))
    for part in range(4):
        spark.createDataFrame(ordered[part * 102 : part * 102 + 102], SCHEMA).coalesce(1).write.parquet(os.path.join(folder, str(part)))
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 400, 2)] + [(0, False, True), (None, True, True)]
    labels = [(i, int(good), int(toxic)) for i, good, toxic in labels]
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    found = filter_interactions(filter_counters(stream, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), buckets=7)).collect()
    good = {i for i, quality, _ in labels if quality and i is not None}
    toxic = {i for i, _, harm in labels if harm and i is not None}
    docs = [(part or "", _failed(id, text or "", rows), id in good, id in toxic) for id, text, part, *_ in rows]
    expected = {}
    for part in {d[0] for d in docs}:
        own, shapley = [d[1:] for d in docs if d[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                failing = [d for d in own if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(d[0] == {name} for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step].append(shapley[name])
    assert len(found) == len(expected)
    for row in found:
        assert list(row)[3:] == expected[tuple(row)[:3]], tuple(row)


def test_an_empty_table_gives_no_rows(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(folder)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(filter_counters(spark.readStream.schema(SCHEMA).parquet(folder), labels)).count() == 0

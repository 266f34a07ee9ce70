"""Hard negatives against plain loops, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from pricewave.llm.hard_negatives import hard_negatives, product

SCHEMA = "vec_id long, embedding array<double>, label int, row string, score int"


def test_products_are_exact():
    rng = np.random.default_rng(2)
    for m, k, n in [(70, 64, 130), (33, 37, 35), (1, 200, 99), (0, 64, 64), (64, 0, 64), (65, 65, 65)]:
        for size in (5, 1 << 20, 1 << 27):
            a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
            assert (product(a, b) == a @ b).all()


def _plain(rows: list[tuple]) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, (anchor, vector, label) in enumerate(usable):
        if anchor is None or anchor % 10:
            continue
        score = [(-sum(x * y for x, y in zip(vector, other)), math.inf if i is None else i, at) for at, (i, other, _) in enumerate(usable)]
        alike = sorted(s for s in score if usable[s[2]][2] == label and s[2] != a)[:5]
        for positive in alike:
            inside = sorted(s for s in score if usable[s[2]][2] != label and -30 * positive[0] <= -100 * s[0] <= -90 * positive[0])[:10]
            found += [(anchor, usable[positive[2]][0], rank, usable[s[2]][0], -positive[0], -s[0]) for rank, s in enumerate(inside, 1)]
    return sorted(found, key=str)


def test_rows_match_plain_loops(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(rng.choice([8, 8, 5]))], rng.randint(0, 3)) for i in range(300)]
    rows += [rows[10], rows[11], (None, [0.7] * 8, 1), (400, None, 1), (410, [0.5, None], 1), (420, [math.nan] * 8, 1), (430, [math.inf] * 8, 1), (440, [0.7] * 8, None), (450, [], 2)]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(5).cache()
    found = [tuple(row) for row in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert found and sorted(found, key=str) == _plain(rows)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0

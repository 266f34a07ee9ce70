"""Pipeline stages keep every column; repeated rows are treated alike at any length. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from pricewave.llm.substrings import remove_repeated_words

CLASHING = ["_row", "_text", "_repetition", "_own", "_plan", "_cuts", "_columns", "_ROW_"]


def test_no_stage_touches_other_columns(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(30)]
    docs = spark.createDataFrame([(i, text, "web") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING))
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path)).checkpoint()
        assert left.columns[: len(docs.columns)] == docs.columns, name
        rows = left.collect()
        assert rows and all(row[column] == f"{column} {row['doc_id']}" for row in rows for column in CLASHING), name
    assert 3 not in {row["doc_id"] for row in rows} and len(rows) >= 29


def test_repeated_rows_lose_the_same_at_any_length(spark):
    rng = random.Random(10)
    texts = [" ".join(f"{n} {rng.random()}" for n in range(size)) for size in (100, 60_000)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[1]), (None, "x " * 15 + "y " * 15), (None, "x " * 15 + "y " * 15), (3, "z " * 30)]
    found = remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["id"] or 9, r["n_removed"]) for r in found.collect()) == [(1, 0), (1, 0), (2, 0), (2, 0), (3, 29), (9, 0), (9, 0)]

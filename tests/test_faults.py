"""Fault injection: exact per-file counts, seeded hashing, partition independence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pricewave.operators import faults
from pricewave.schemas import QUOTE_COLUMNS
from pricewave.sources.readers import read_quotes, table_path
from tests.builders import quotes
from tests.conftest import data_dir
from tests.metrics import shuffled_rows


def _two_hundred(spark):
    return quotes(spark, [(i, 100, 5.0, "2025-05-01", 10) for i in range(200)])


def test_exact_injection_on_two_hundred_rows(spark):
    out = faults.inject_faults_exact(_two_hundred(spark), rate=0.01, seed=42).collect()
    assert len(out) == 201
    prices = sorted(r["price"] for r in out)
    distinct = {tuple(r) for r in out}
    assert len(distinct) == 200
    assert sum(1 for r in distinct if r[3] <= 0) == 2
    assert prices[0] == -1.0 and 0.0 in prices


def test_hashed_injection_keeps_every_row(spark):
    out = faults.inject_faults_hashed(_two_hundred(spark), rate=0.01, seed=42)
    assert out.count() >= 200
    originals = out.groupBy("product_id").count().where(F.col("count") >= 1).count()
    assert originals == 200


def test_hashed_injection_ignores_partitioning(spark):
    q = read_quotes(spark, table_path(data_dir("sf0.01"), "quotes")).select(*QUOTE_COLUMNS)
    one = faults.inject_faults_hashed(q.coalesce(1), rate=0.01, seed=42)
    many = faults.inject_faults_hashed(q.repartition(8, "name"), rate=0.01, seed=42)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_hashed_counts_within_tolerance_per_file(spark):
    q = read_quotes(spark, table_path(data_dir("sf0.01"), "quotes")).select(*QUOTE_COLUMNS)
    out = faults.inject_faults_hashed(q, rate=0.01, seed=42)
    n = {r["source_file"]: r["count"] for r in q.groupBy("source_file").count().collect()}
    total = {r["source_file"]: r["count"] for r in out.groupBy("source_file").count().collect()}
    for f, rows in n.items():
        copies = total[f] - rows
        assert abs(copies - rows * 0.005) <= 3 * math.sqrt(rows * 0.005) + 1


def test_exact_counts_per_file_on_real_quotes(spark):
    raw = spark.read.parquet(table_path(data_dir("sf0.01"), "quotes"))
    out = faults.inject_faults_exact(raw.select(*QUOTE_COLUMNS), rate=0.01, seed=7).cache()
    n = {r["source_file"]: r["count"] for r in raw.groupBy("source_file").count().collect()}
    got = {r["source_file"]: r["count"] for r in out.groupBy("source_file").count().collect()}
    for f, rows in n.items():
        assert got[f] == rows + round(rows * 0.01 / 2)
    # Input rows whose price was replaced: at most k per file (a row already at 0 or -1 may be
    # picked and so look unchanged), and every replaced price is 0 or -1.
    # The extra rows beyond the replaced ones are exactly the appended copies.
    base = raw.select(*QUOTE_COLUMNS)
    lost = base.exceptAll(out.select(*QUOTE_COLUMNS))
    added = out.select(*QUOTE_COLUMNS).exceptAll(base)
    lost_n = {r["source_file"]: r["count"] for r in lost.groupBy("source_file").count().collect()}
    added_bad = {
        r["source_file"]: r["count"]
        for r in added.where(F.col("price").isin(0.0, -1.0)).groupBy("source_file").count().collect()
    }
    added_n = {r["source_file"]: r["count"] for r in added.groupBy("source_file").count().collect()}
    for f, rows in n.items():
        k = max(1, math.floor(rows * 0.01))
        assert lost_n.get(f, 0) <= k
        assert added_n.get(f, 0) - lost_n.get(f, 0) == round(rows * 0.01 / 2)
        assert added_bad.get(f, 0) >= lost_n.get(f, 0)


def test_exact_choice_depends_on_rows_alone(spark, warehouse):
    q = read_quotes(spark, table_path(data_dir("sf0.001"), "quotes")).select(*QUOTE_COLUMNS)
    q.repartition(5, "name").write.parquet(warehouse.path("elsewhere"))
    one = faults.inject_faults_exact(q, rate=0.01, seed=42)
    other = faults.inject_faults_exact(spark.read.parquet(warehouse.path("elsewhere")), rate=0.01, seed=42)
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_exact_injection_reads_the_quotes_once(spark):
    q = read_quotes(spark, table_path(data_dir("sf0.001"), "quotes")).select(*QUOTE_COLUMNS)
    out = faults.inject_faults_exact(q, rate=0.01, seed=42)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_exact_injection_shuffles_the_quotes_once(spark):
    rows = [(i, 100, 5.0, "2025-05-01", 1, f"bronze/2025-0{5 + i % 2}.csv") for i in range(60_000)]
    out = faults.inject_faults_exact(quotes(spark, rows).select(*QUOTE_COLUMNS), rate=0.01, seed=42)
    # Besides the quotes, there are counts of 4,096 buckets for each file and hash.
    assert shuffled_rows(out) < 2.5 * len(rows)


def test_exact_injection_with_a_huge_copy_group(spark):
    # Made-up file where one row is repeated 1,500 times among 500 distinct rows.
    rows = [(1, 100, 5.0, "2025-05-01", 10)] * 1500 + [(i, 100, 5.0 + i, "2025-05-02", 1) for i in range(2, 502)]
    q = quotes(spark, rows).select(*QUOTE_COLUMNS)
    out = faults.inject_faults_exact(q, rate=0.01, seed=3)
    n = len(rows)
    assert out.count() == n + round(n * 0.01 / 2)
    base = q
    lost = base.exceptAll(out).count()
    added = out.exceptAll(base)
    assert lost == max(1, math.floor(n * 0.01))
    assert added.count() - lost == round(n * 0.01 / 2)
    zeros = out.where(F.col("price") == 0.0).count()
    minus = out.where(F.col("price") == -1.0).count()
    k = max(1, math.floor(n * 0.01))
    assert zeros >= k // 2 and minus >= k - k // 2


def test_expand_copies_spreads_a_hot_row(spark):
    df = spark.createDataFrame([("a", 250_001), ("b", 1), ("c", 0)], "k string, c bigint")
    out = faults.expand_copies(df, "c", chunk=100_000)
    counts = {r["k"]: (r["n"], r["lo"], r["hi"]) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("_i").alias("lo"), F.max("_i").alias("hi")).collect()}
    assert counts == {"a": (250_001, 0, 250_000), "b": (1, 0, 0)}


def test_ranks_match_a_sort(spark):
    rows = [(g, i, (i * 7919) % 101, 1 + (i % 4)) for g in (0, 1, None) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, id int, u bigint, w bigint")
    ranked = faults.with_rank(df, df, "g", "u", "w", "before", ("id",)).collect()
    got = {(r["g"], r["id"]): (r["_n"], r["before"]) for r in ranked}
    for g in (0, 1, None):
        members = sorted((u, i, w) for gg, i, u, w in rows if gg == g)
        before = 0
        for _, i, w in members:
            assert got[(g, i)] == (sum(m[2] for m in members), before)
            before += w

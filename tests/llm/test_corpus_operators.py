"""Corpus operators against plain versions on small tables that the tests make up, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewave.llm.components import connected_components
from pricewave.llm.decontaminate import benchmark_leaks, sampling_step
from pricewave.llm.language_model import CLASSES, NO_CLASS, Model, classify, fit_pairs, score_texts
from pricewave.llm.mixing import mix_sources, mixing_exponent, tempered
from pricewave.llm.personal import find_personal_data, learned_spans, pattern_spans, train_tagger
from pricewave.llm.preferences import format_preferences
from pricewave.llm.repetition import with_repetition
from pricewave.llm.shards import assign_shards, with_shards
from pricewave.llm.simhash import fingerprint, list_links, near_duplicates
from pricewave.llm.substrings import remove_repeated_bytes, remove_repeated_words

SCHEMA = "doc_id long, text string, source string, shard string, kept int"


def _words(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("qrstuv") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, shared passages, one long text, one word over and over, empty and missing texts."""
    rng = random.Random(5)
    shared = _words(rng, 45)
    texts = [_words(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " tail", f"{_words(rng, 30)}\n{shared} {_words(rng, 9)}", f"{shared}\t{_words(rng, 50)}", "same " * 70, "same " * 70]
    texts += ["", None, " \n\t ", "é" * 80, "ü" + "é" * 80, _words(rng, 30_000), "x" * 5000]
    return [(i, t, ["big", None, "s"][i % 7 % 3], "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_words_match_a_plain_search(docs, rows, none):
    found, seen = {r["id"]: r for r in remove_repeated_words(docs).collect()}, set()
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            run = tuple(words[s : s + 20])
            if run in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), sum(gone), kept)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert remove_repeated_words(none).count() == 0


def test_repeated_bytes_match_a_plain_search(docs, rows, none):
    found, seen = {r["id"]: r for r in remove_repeated_bytes(docs).collect()}, set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for s in range(len(data) - 49):
            own.add(data[s : s + 50])
            if data[s : s + 50] in seen:
                gone[s : s + 50] = b"\1" * 50
        seen |= own
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], bytes(found[i]["kept"])) == (len(data), sum(gone), spans, kept)
    assert remove_repeated_bytes(none).count() == 0


def test_shards_are_contiguous_and_even(docs, rows, none):
    found = sorted(assign_shards(docs, 4).collect())
    assert [r["id"] for r in found] == list(range(len(rows)))
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(4)]
    assert sum(sizes) == sum(len((t or "").encode()) + 16 for _, t, *_ in rows)
    for s in range(4):
        assert [r["slot"] for r in found if r["shard"] == s] == list(range(sum(r["shard"] == s for r in found)))
    placed = {r["doc_id"]: r["shard"] for r in with_shards(docs, 4).collect()}
    assert placed == {r["id"]: r["shard"] for r in found}
    assert assign_shards(none, 4).count() == 0 and with_shards(none, 4).count() == 0


def test_rows_without_an_id_are_dealt_to_all_shards(spark):
    same = spark.range(0, 400).select(F.lit(None).cast("long").alias("doc_id"), F.lit("text").alias("text"))
    assert {r["count"] for r in assign_shards(same, 4).groupBy("shard").count().collect()} == {100}


def test_near_duplicates_match_all_pairs(docs, rows, none):
    found = {r["id"]: r for r in near_duplicates(docs).collect()}
    prints = {i: found[i]["fingerprint"] % (1 << 64) for i in found}
    assert prints == {i: fingerprint((t or "").encode()) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r["component"] for i, r in found.items()} == group
    assert near_duplicates(none).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    rng = random.Random(12)
    a, b, c, d = (_words(rng, 60) for _ in range(4))
    held = [(5, a), (5, a), (2, b), (7, b), (7, c), (None, a), (None, d), (None, d)]
    docs = spark.createDataFrame(held, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.keep_first_copies(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == sorted([(5, a), (2, b), (7, c), (0, d)])


def test_a_long_list_is_searched_like_a_short_one():
    rng = np.random.default_rng(3)
    prints = np.unique(np.uint64(7) ^ (np.uint64(1) << rng.integers(24, 64, (6000, 5), dtype=np.uint64)).sum(axis=1))[:5000]
    a, b = list_links(np.zeros(len(prints), np.int64), prints, np.arange(len(prints)), 3)
    group = np.arange(len(prints))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 3) for p in prints]
    while True:
        lower = np.array([group[n].min() for n in near])
        if (lower == group).all():
            break
        group = lower
    found = np.arange(len(prints))
    found[a] = b
    assert (found == group).all()


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 400)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys(range(100, 400), 100)}


def test_benchmark_items_are_found_wherever_they_stand(spark, docs, none):
    rng = random.Random(9)
    items = [(i, _words(rng, n)) for i, n in enumerate((3, 14, 37, 59))] + [(9, None), (10, "")]
    held = [(i, f"{_words(rng, i * 7)} {t.upper()}, {_words(rng, 20)}") for i, t in items[:4]] + [(8, items[3][1][4:]), (9, _words(rng, 50)), (10, None)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = {(r["id"], r["item_id"]): r for r in benchmark_leaks(spark.createDataFrame(held, "doc_id long, text string"), bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 3), (8, 3)}
    assert found[(2, 2)]["similarity"] == 1.0 and found[(2, 2)]["place"] == 14
    assert benchmark_leaks(docs, bench).count() == 0 and benchmark_leaks(none, bench).count() == 0
    assert benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert sampling_step(1) == 1 and sampling_step(10) == 5


def test_repeated_rows_and_rows_without_an_id_do_not_hide_benchmark_items(spark, tmp_path):
    rng = random.Random(11)
    item = _words(rng, 40)
    leaks = [f"{_words(rng, 12)} {item} {_words(rng, n)}" for n in (9, 15, 21)]
    clean = _words(rng, 80)
    held = [(1, leaks[0]), (1, leaks[0]), (2, clean), (2, leaks[1]), (None, leaks[2]), (None, leaks[2]), (None, clean)]
    docs = spark.createDataFrame(held, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = benchmark_leaks(docs, bench).collect()
    assert sorted((r["id"] or 0, r["similarity"], r["place"]) for r in found) == [(0, 1.0, 12), (1, 1.0, 12), (2, 1.0, 12)]
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {tuple(r) for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()} == {(2, clean), (None, clean)}


def test_sources_reach_their_weights(spark, none):
    # Made-up sources; one holds most of the words.
    docs = spark.range(0, 6000).select(F.col("id").alias("doc_id"), F.expr("if(id % 10 < 7, 'hot', concat('s', id % 10))").alias("source"), F.lit("one two three four").alias("text"))
    found = mix_sources(docs, evenness=0.95, max_passes=2.0).groupBy("source").agg(F.max("mixing.weight").alias("w"), F.sum(F.col("mixing.tokens") * F.col("mixing.copies")).alias("n")).collect()
    assert abs(sum(r["w"] for r in found) - 1) < 1e-9
    assert all(abs(r["n"] - 24_000 * r["w"]) <= 4 for r in found)
    assert mix_sources(none).count() == 0


def test_mixing_exponent_meets_its_target():
    tokens = [1000, 100, 100, 10]
    weights = tempered(tokens, mixing_exponent(tokens, 1210, 0.9, 100))
    assert abs(-sum(w * math.log(w) for w in weights) / math.log(4) - 0.9) < 1e-6
    weights = tempered(tokens, mixing_exponent(tokens, 1210, 0.9, 3))
    assert abs(max(1210 * w / t for w, t in zip(weights, tokens)) - 3) < 1e-6


def test_repetition_figures(spark, none):
    run = "a b c d e"
    texts = [f"{run} f g {run} h", "é #$\nsame line\nother\nsame line\n\n", None, " ".join(f"w{i}" for i in range(40))]
    found = {r["doc_id"]: r for r in with_repetition(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, repetition int")).collect()}
    got = [tuple(found[i]["repetition"])[:5] for i in range(4)]
    assert got == [(13, 13, 0, 0, 10), (7, 24, 2, 1, 0), (0, 0, 0, 0, 0), (40, 110, 0, 0, 0)]
    assert [found[i]["repetition"]["kept"] for i in range(4)] == [False, False, False, True]
    assert with_repetition(none).count() == 0


def _personal(rng, i):
    """Made-up contact data inside made-up words."""
    kinds = (f"u{i}@mail{i % 5}.example.com", f"{i % 250}.7.{i % 99}.1", f"+1 ({200 + i % 700}) 555-{1000 + i}")
    return f"{_words(rng, 8)} {kinds[i % 3]} {_words(rng, 8)} version {i % 9}. {_words(rng, 5)}"


def test_personal_data_by_patterns_and_by_the_tagger(spark, none):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, _personal(rng, i)) for i in range(900)] + [(1000, None), (1001, "")], "doc_id long, text string")
    assert pattern_spans("a@b.co 4111 1111 1111 1111, 300.1.1.1 +1 (200) 555-1000") == [("email", 0, 6), ("card", 7, 26), ("phone", 38, 55)]
    tagger = train_tagger(docs, "doc_id", "text")
    held_out = [_personal(rng, i) for i in range(5000, 5200)]
    right = sum(found == pattern_spans(t) for t, found in zip(held_out, learned_spans(tagger, held_out)))
    assert right >= 180
    found = {r["id"]: r for r in find_personal_data(docs).collect()}
    assert len(found) == 902 and found[1000]["spans"] == "" and sum(r["n_phone"] for r in found.values()) == 300
    assert find_personal_data(none).count() == 0


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, none):
    rng = random.Random(4)
    follow = {w: [f"w{(w * 7 + k) % 40}" for k in range(3)] for w in range(40)}

    def text():
        w, out = rng.randrange(40), []
        for _ in range(60):
            word = rng.choice(follow[w])
            w = int(word[1:])
            out.append(word)
        return " ".join(out)

    rows = [(i, text()) for i in range(700)] + [(900, None), (901, "never seen")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), frequent=60).collect()
    held = [r for r in found if r["held_out"] and r["n_tokens"] > 3]
    assert len(found) == 702 and held
    assert sum(r["score"] for r in held) > 0.5 * sum(r["base_score"] for r in held)
    assert score_texts(none).count() == 0


def test_token_probabilities_add_up_over_the_whole_vocabulary():
    # Two frequent words, two classes (of two words and one), two words seen once, and one for all unseen words.
    keys = np.arange(1, 9, dtype=np.uint64) << np.uint64(10)
    counts, classes = np.array([9, 7, 3, 2, 4, 1, 1, 0]), np.array([NO_CLASS, NO_CLASS, 0, 0, 5, NO_CLASS, NO_CLASS, NO_CLASS])
    pairs = np.zeros((3, 2 + CLASSES + 1), np.int64)
    pairs[:, [0, 1, 2, 7, -1]] = [[1, 6, 5, 0, 0], [8, 0, 0, 3, 1], [0, 1, 0, 1, 1]]
    model = Model(keys[:2], fit_pairs(pairs), pairs.sum(axis=0))
    for before in ([], [0], [1], [1, 4]):
        texts = [[*keys[before], key] for key in keys]
        ends = np.cumsum([0, *map(len, texts)])
        there = np.searchsorted(keys, np.concatenate(texts))
        scores = model.score(keys[there], ends, counts[there], classes[there])
        assert abs((10.0 ** scores[ends[1:] - 1]).sum() - 1) < 1e-5


def test_words_are_classed_by_what_they_follow():
    # Contexts 0 and 1 are in group 0, context 2 in group 1; the last word is seen once.
    noted = [(1, 0, 2), (1, 1, 2), (1, 2, 3), (2, 2, 2), (3, 0, 1)]
    keys = np.array([word << 10 | context for word, context, _ in noted], np.uint64)
    often, classes, chosen = classify(keys, np.array([n for *_, n in noted]), np.array([0, 0, 1]), np.array([0.5, 0.5]))
    assert (often >> np.uint64(10)).tolist() == [1, 2] and classes.tolist() == [0, 1]
    assert chosen.tolist() == [0, 0, 0, 1, NO_CLASS]


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, "user", "a"), (3, 0, None, None), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "oh"), (2, 0, "user", "a"), (4, 0, "user", "b")]
    schema = "pair_id int, turn int, role string, text string"
    found = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(found) == {1, 2}
    assert found[1]["prompt"] == "<|user|>\nhi<|end|>\n"
    assert [tuple(p) for p in found[1]["chosen"]] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [p["learned"] for p in found[1]["rejected"]] == [False, True, False, False]
    assert found[2]["chosen"] == [] and found[2]["rejected"] == []


def test_stages_keep_columns_and_drop_what_they_should(spark, docs, tmp_path):
    spark.createDataFrame([(1, "never in any of these documents at all")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    ids = {r["doc_id"] for r in left.collect()}
    assert not ids & {60, 61, 65, 66, 67, 68}
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "text", "source", "kept", "shard"]

"""Audit how text filters interact: what each removes in every order, kept current as files arrive.

Texts stream in once. A keyed state holds the smallest id of each text; when a
smaller one arrives, the counters take back what they had for the earlier one.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricewave.sources.warehouse import checkpoint_dir

#: A: few words, B: few different words, C: many capitals, D: symbols, E: copy of an earlier document.
FILTERS = "ABCDE"
SHORT, UNVARIED, LOUD, SYMBOLS, COPY = (1 << i for i in range(5))
#: Keys of the state, each with the texts of one range of checksums.
STATE_BUCKETS = 1 << 14
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10

_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_NO_ID = np.iinfo(np.int64).max
#: The state of a large corpus does not fit in memory: it is kept on disk, without room set aside for each partition.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_TOLD = pa.schema([("id", pa.int64()), ("part", pa.string()), ("text_key", pa.string()), ("fails", pa.int32())])


def failures(text: bytes, code_points: int) -> int:
    """The filters that a text fails by itself, as bits."""
    words = text.split()
    fails = SHORT if len(words) < LEAST_WORDS else 0
    fails |= UNVARIED if 100 * len(set(words)) < LEAST_DISTINCT * len(words) else 0
    fails |= LOUD if 100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS * code_points else 0
    return fails | (SYMBOLS if len(text.translate(None, _SYMBOLS)) < len(text) else 0)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(2), "")
        lengths = pc.utf8_length(texts).to_pylist()
        keys, fails = [], []
        for text, length in zip(texts.cast(pa.large_binary()), lengths):
            data = text.as_py()
            keys.append(hashlib.blake2b(data, digest_size=16).hexdigest())
            fails.append(failures(data, length))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.string()), pa.array(fails, pa.int32())], schema=_TOLD)


def _first_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text and kind of document in a batch: its smallest id, how many rows have it, and how many have a larger one."""
    for rows in batches:
        kind = ["text_key", "fails", "part", "good", "toxic"]
        least = rows.groupby(kind, sort=False)["id"].transform("min")
        rows = rows.assign(first=least, docs=(rows["id"] == least).astype("int64"), later=(rows["id"] != least).astype("int64"))
        yield rows.groupby([*kind, "first"], sort=False, as_index=False)[["docs", "later"]].sum()


class Counts(dict):
    """Changes of the part counters, by (part, fails, good, toxic)."""

    def add(self, kind: tuple, copy: int, docs: int) -> None:
        part, fails, good, toxic = kind
        changed = (part, fails | copy, good, toxic)
        self[changed] = self.get(changed, 0) + docs


def take_in(rows: Iterator[tuple], texts: dict[str, list], counts: Counts) -> None:
    """Count new documents; where one has a smaller id than its text had before, move what that counted to the copies.

    ``texts`` has the smallest id of each text, and the kinds of the documents with that id and how many there are.
    """
    for text_key, fails, part, good, toxic, first, docs, later in rows:
        kind = (part, fails, good, toxic)
        known = texts.get(text_key)
        if later:
            counts.add(kind, COPY, later)
        if known and first > known[0]:
            counts.add(kind, COPY, docs)
            continue
        if known is None or first < known[0]:
            for *earlier, counted in known[1] if known else ():
                counts.add(tuple(earlier), 0, -counted)
                counts.add(tuple(earlier), COPY, counted)
            known = texts[text_key] = [first, []]
        counts.add(kind, 0, docs)
        known[1].append((*kind, docs))


def _retract(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    texts = json.loads(state.get[0]) if state.exists else {}
    counts = Counts()
    for rows in batches:
        columns = (rows[name].tolist() for name in ("text_key", "fails", "part", "good", "toxic", "first", "docs", "later"))
        take_in(zip(*columns), texts, counts)
    state.update((json.dumps(texts),))
    yield pd.DataFrame([(*kind, docs) for kind, docs in counts.items() if docs], columns=["part", "fails", "good", "toxic", "docs"])


def filter_counters(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang", buckets: int = STATE_BUCKETS) -> DataFrame:
    """Documents by ``part, fails, good, toxic``: how many fail just these filters (bits, see ``FILTERS``).

    ``docs`` is a streaming table; what its source holds is taken in, in as many
    micro-batches as the source's options ask for. A document is a copy if a
    smaller id has the same text, wherever and whenever it arrives. Only ids,
    checksums and bits are shuffled, never texts, and copies are put together
    before they meet in one task. The state has ``buckets`` keys; choose about
    one for each few hundred documents. State and counters lie in the checkpoint
    folder; a broken micro-batch is repeated without counting twice.

    ``labels`` has ``quality`` and ``toxic`` by id; a document is good or toxic
    if any of its labels is 1, and neither without a label. A missing text is
    empty and a missing ``part`` the empty string. Documents without an id come
    after all others. Rows with the smallest id of their text are no copies,
    however many there are. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/filters-{uuid.uuid4().hex}"
    told = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.col(text).alias("text"))
    told = told.mapInArrow(_judge, "id long, part string, text_key string, fails int")
    marks = labels.groupBy(F.col(id).cast("long").alias("id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    known = told.join(marks, "id", "left").select(
        F.coalesce("id", F.lit(_NO_ID)).alias("id"), "part", "text_key", "fails", *(F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic"))
    )
    kinds = "part string, fails int, good boolean, toxic boolean"
    changes = (
        known.mapInPandas(_first_ids, f"text_key string, {kinds}, first long, docs long, later long")
        .withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(_retract, f"{kinds}, docs long", "texts string", "append", GroupStateTimeout.NoTimeout)
    )

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "fails", "good", "toxic").agg(F.sum("docs").alias("docs")).write.mode("overwrite").parquet(f"{folder}/counters/batch={number}")

    former = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    for name, value in _STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = changes.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/stream").trigger(availableNow=True).start()
    finally:
        for name, value in former.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    spark.createDataFrame([], f"{kinds}, docs long").write.parquet(f"{folder}/counters/batch=-1")
    counters = spark.read.schema(f"{kinds}, docs long").parquet(f"{folder}/counters")
    return counters.groupBy("part", "fails", "good", "toxic").agg(F.sum("docs").alias("docs")).where("docs > 0")


def filter_interactions(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, from ``filter_counters``.

    ``part, filter_order, step`` and counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (of the removed), and ``shapley``, what the filter removes in
    all orders together. Every part has all 120 orders of five steps.
    """
    spark = counters.sparkSession
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    # What a step does depends on the set of filters before it, not on their order.
    sets = [(sum(bit[name] for name in earlier), own) for own in bit.values() for earlier in _subsets(name for name in FILTERS if bit[name] != own)]
    cases = F.array(*(F.struct(F.lit(earlier).alias("earlier"), F.lit(own).alias("own")) for earlier, own in sets))
    alone = counters.withColumn("case", F.explode(cases)).select("*", "case.*")
    fails, earlier, own = F.col("fails"), F.col("earlier"), F.col("own")
    here = fails.bitwiseAND(own) != 0
    removed = here & (fails.bitwiseAND(earlier) == 0)
    rules = {
        "kept": fails.bitwiseAND(earlier.bitwiseOR(own)) == 0,
        "removed": removed,
        "redundant": here & ~removed,
        "unique_fails": fails == own,
        "good_lost": removed & F.col("good"),
        "toxic_lost": removed & F.col("toxic"),
    }
    figures = alone.groupBy("part", "earlier", "own").agg(*(F.sum(F.when(rule, F.col("docs")).otherwise(0)).alias(name) for name, rule in rules.items()))
    steps = [("".join(order), i + 1, sum(bit[name] for name in order[:i]), bit[order[i]]) for order in permutations(FILTERS) for i in range(len(FILTERS))]
    orders = spark.createDataFrame(steps, "filter_order string, step int, earlier int, own int")
    rows = figures.join(F.broadcast(orders), ["earlier", "own"])
    return rows.select("part", "filter_order", "step", *rules, F.sum("removed").over(W.partitionBy("part", "own")).alias("shapley"))


def _subsets(names: Iterator[str]) -> Iterator[tuple[str, ...]]:
    names = list(names)
    for chosen in range(1 << len(names)):
        yield tuple(name for i, name in enumerate(names) if chosen >> i & 1)

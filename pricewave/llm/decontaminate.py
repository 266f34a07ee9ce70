"""Find benchmark items inside documents: fingerprints of item-sized windows, then exact similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.llm.columns import BROADCAST_ROWS
from pricewave.llm.lineage import settled

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Most differing bits of the 64 between the fingerprints of a window and an item. Texts with a similarity
#: of 0.8 differ in 9 or 10 bits on average; about 1 in 70 of them in over 15, none of 10,000 in over 21.
DISTANCE = 21

_GAP = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), _GAP), lambda word: word != "")


def _shingles(words: Column, size: Column | int, step: int = 1) -> Column:
    """Hash and place of every ``step``-th run of ``size`` words."""
    last = F.size(words) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(F.xxhash64(F.slice(words, i + 1, size)).alias("shingle"), i.alias("place")))


def _looked_at(words: Column, size: int, step: int) -> Column:
    return F.transform(_shingles(words, size, step), lambda s: F.struct(F.lit(size).alias("length"), s.shingle.alias("shingle"), s.place.alias("place")))


def _simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in over half of the hashes."""
    def bit(n: Column) -> Column:
        votes = F.size(F.filter(hashes, lambda h: F.getbit(h, n) == 1))
        return F.when(2 * votes > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), n)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _blocks(print_: Column, distance: int) -> Column:
    """The fingerprint cut into ``distance + 1`` blocks, one of which is equal in any two within that distance."""
    cuts = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def sampling_step(fewest: int, similarity: float = SIMILARITY) -> int:
    """How many shingles may be stepped over so that a similar enough window of ``fewest`` or more still shares one looked at."""
    missing = (1 - similarity) / (1 + similarity)
    return max(step for step in range(1, 9) if all(size // step > missing * size for size in range(max(1, fewest), max(1, fewest) + 200)))


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
    similarity: float = SIMILARITY, distance: int = DISTANCE,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``id, item_id, similarity, place`` (word where it begins).

    Every shingle of five words that a document shares with an item marks a
    window of the item's length. Each window gets a fingerprint of 64 bits,
    which is cut into ``distance + 1`` blocks: fingerprints within the distance
    have an equal block, so joining on blocks finds all items within it. Their
    shingles are then compared exactly, weighted by how often each occurs; the
    best window of a pair counts.

    Words are runs of letters and digits without regard to case. An item shorter
    than a shingle is one shingle. Documents are looked at every few shingles,
    as many as still hit each similar enough window. Missing or empty texts and
    items without a word match nothing; empty tables give no rows. A row is known
    by its id and a hash of its text, so a repeated row counts once. Of different
    texts that share an id, the best window counts; each different text without
    an id has rows of its own. Texts are joined only with the windows marked in
    them, and no step gathers the rows of an item or a source.
    """
    length = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    known = settled(
        items.select(F.col(item_id).alias("item_id"), _words(F.col(item_text)).alias("words")).where(F.size("words") > 0)
        .withColumn("length", length).withColumn("shingles", _shingles(F.col("words"), F.col("length")))
        .select("item_id", "length", F.size("words").alias("window"), "shingles", _simhash(F.col("shingles.shingle")).alias("print"))
    )
    sizes = known.groupBy("length").agg(F.min(F.size("shingles")).alias("fewest")).orderBy("length").collect()
    marks = known.select("length", "window", F.explode("shingles").alias("s")).select("length", "window", F.col("s.shingle").alias("shingle"), F.col("s.place").alias("offset")).distinct()
    rows = docs.select(F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("copy")).alias("doc"), F.col(text).alias("text")).where("text IS NOT NULL")
    looked_at = F.flatten(F.array(*(_looked_at(F.col("words"), r["length"], sampling_step(r["fewest"], similarity)) for r in sizes or [{"length": SHINGLE_WORDS, "fewest": 1}])))
    seen = rows.select("doc", _words(F.col("text")).alias("words")).select("doc", F.size("words").alias("n_words"), F.explode(looked_at).alias("s")).select("doc", "n_words", "s.*")
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.col("n_words") - F.col("window")))
    windows = settled(seen.join(marks, ["length", "shingle"]).select("doc", "length", "window", start.alias("start")).distinct())
    wanted = windows.groupBy("doc").agg(F.collect_set(F.struct("length", "window", "start")).alias("windows"))
    if windows.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    cut = (
        rows.join(wanted, "doc").select("doc", _words(F.col("text")).alias("words"), "windows").select("doc", "words", F.explode("windows").alias("w"))
        .select("doc", "w.*", F.slice("words", F.col("w.start") + 1, F.col("w.window")).alias("words"))
        .select("doc", "length", "window", "start", _shingles(F.col("words"), F.col("length"))["shingle"].alias("shingles"))
        .where(F.size("shingles") > 0)
        .withColumn("print", _simhash(F.col("shingles")))
    )
    cut = settled(cut)
    by_block = ["length", "window", "block", "bits"]
    found = cut.select("doc", "length", "window", "start", "print", F.explode(_blocks(F.col("print"), distance)).alias("b")).select("doc", "length", "window", "start", "print", "b.*")
    sought = known.select("item_id", "length", "window", F.col("print").alias("item_print"), F.explode(_blocks(F.col("print"), distance)).alias("b")).select("item_id", "length", "window", "item_print", "b.*")
    near = found.join(sought, by_block).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= distance).select("doc", "start", "window", "length", "item_id").distinct()
    theirs = known.select("item_id", F.explode("shingles.shingle").alias("shingle")).groupBy("item_id", "shingle").agg(F.count(F.lit(1)).alias("w"))
    ours = near.join(cut, ["doc", "start", "window", "length"]).dropDuplicates(["doc", "start", "window", "length", "item_id"]).select("doc", "start", "item_id", "window", F.explode("shingles").alias("shingle")).groupBy("doc", "start", "item_id", "window", "shingle").agg(F.count(F.lit(1)).alias("v"))
    size = known.select("item_id", F.size("shingles").alias("size"))
    shared = ours.join(theirs, ["item_id", "shingle"], "left").groupBy("doc", "start", "item_id").agg(F.sum("v").alias("v"), F.sum(F.least("v", F.coalesce("w", F.lit(0)))).alias("both"))
    scored = shared.join(size, "item_id").withColumn("similarity", F.col("both") / (F.col("v") + F.col("size") - F.col("both"))).where(F.col("similarity") >= similarity)
    one = F.when(F.col("doc.id").isNull(), F.col("doc.copy")).alias("copy")
    best = scored.groupBy(F.col("doc.id").alias("id"), one, "item_id").agg(F.max_by(F.struct("similarity", "start"), F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select("id", "item_id", F.col("best.similarity").alias("similarity"), F.col("best.start").alias("place"))

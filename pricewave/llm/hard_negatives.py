"""Mine hard negatives: rows of other labels that score almost as high with an anchor as its best rows of the same label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricewave.llm.lineage import settled

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these hundredths of the positive's.
WINDOW = (30, 90)
SCALE = 256
#: Scaled components beyond this size, up or down, could not be multiplied and added in 64 bits.
LARGEST = 1 << 20

ANCHORS_IN_BLOCK = 512
#: Rows that one task compares with a block of anchors, and how many it takes at a time.
MOST_ROWS, LEAST_ROWS, STEP = 1 << 16, 1 << 12, 1 << 10
TASKS = 32
#: Matrices are halved down to this side.
LEAF = 32

_NO_ID = np.iinfo(np.int64).max
_UNUSED = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two matrices of whole numbers by Strassen's seven products of halves.

    Odd sides get a row or column of zeros. Small blocks are multiplied as
    floating-point numbers where every sum is known to stay exact, else as
    integers. Sums may pass 64 bits on the way, as long as the result does not.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        if not a.size or not b.size:
            return np.zeros((m, n), np.int64)
        bound = k * float(np.abs(a).max()) * float(np.abs(b).max())
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if bound < 1 << 53 else a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (m2, k2), n2 = (side // 2 for side in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:m2, :k2], a[:m2, k2:], a[m2:, :k2], a[m2:, k2:]
    b11, b12, b21, b22 = b[:k2, :n2], b[:k2, n2:], b[k2:, :n2], b[k2:, n2:]
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def best(heap: np.ndarray, most: int) -> np.ndarray:
    """Of entries (columns ``slot, score, id, row``), the first ``most`` of each slot: high scores, then small ids."""
    slot, score, id, row = heap
    order = np.lexsort((row, id, -score, slot))
    slot = slot[order]
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    return heap[:, order[np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot)))) < most]]


def _added(heap: np.ndarray, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, rows: np.ndarray, most: int, slots: np.ndarray) -> np.ndarray:
    """Merge into a heap the best wanted columns of each line of scores; columns are in order of ids."""
    width = scores.shape[1]
    keys = np.where(wanted, scores * width - np.arange(width), _UNUSED)
    if width > most:
        keys = np.partition(keys, width - most, axis=1)[:, width - most :]
    line, at = np.nonzero(keys != _UNUSED)
    column = -keys[line, at] % width
    return best(np.concatenate((heap, np.stack((slots[line], scores[line, column], ids[column], rows[column]))), axis=1), most)


def _vectors(table: pa.Table) -> np.ndarray:
    """The rows' vectors as a matrix; shorter ones end in zeros."""
    column = table.column("vector").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _scored(anchors: pa.Table, others: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all anchors with some rows at a time: ids, row numbers, whether labels agree, whether it is another row."""
    others = others.sort_by([("id", "ascending"), ("row", "ascending")])
    left, right = _vectors(anchors), _vectors(others)
    sides = max(left.shape[1], right.shape[1])
    left, right = (np.pad(side, ((0, 0), (0, sides - side.shape[1]))) for side in (left, right))
    own, labels = anchors.column("row").to_numpy(), anchors.column("label").to_numpy()
    ids, rows, other_labels = (others.column(name).to_numpy() for name in ("id", "row", "label"))
    for at in range(0, len(ids), STEP):
        part = slice(at, at + STEP)
        yield product(left, right[part].T), ids[part], rows[part], labels[:, None] == other_labels[part], own[:, None] != rows[part]


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` says which rows are anchors. Components are multiplied by
    ``scale`` and rounded down, and a score is the inner product of these whole
    numbers. An anchor's positives are the ``positives`` highest-scoring other
    rows of its label. Each positive's negatives are the first ``negatives``
    rows of other labels whose score lies in the ``window``, in hundredths of
    the positive's score. Ties go to smaller ids.

    Blocks of anchors meet blocks of rows, each pair in a task of its own that
    passes on only the best rows of each anchor. No anchor or label is too
    frequent for that, as rows are dealt by number.

    Rows take no part if their label or vector is missing, or a component is
    missing, not finite or beyond ``LARGEST`` after scaling. Vectors of unequal
    length are filled up with zeros. Repeated rows take part each, also as
    anchors. Rows without an id come last among ties. Positives without
    negatives, and an empty table, give no rows.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.col(label).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    rows = settled(
        vectors.where(usable).select(
            F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("id"),
            F.xxhash64(label).alias("label"), scaled.cast("array<int>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        )
    )
    sizes = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks = max(-(-sizes["rows"] // MOST_ROWS), min(TASKS, -(-sizes["rows"] // LEAST_ROWS)), 1)
    anchor_blocks = 1 + sizes["anchors"] // ANCHORS_IN_BLOCK
    every_anchor_block, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (anchor_blocks, blocks))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    others = rows.drop("anchor").withColumn("block", dealt(blocks)).withColumn("anchor_block", every_anchor_block).groupBy("anchor_block", "block")

    def with_all(chosen: DataFrame):
        return chosen.withColumn("anchor_block", dealt(anchor_blocks)).withColumn("block", every_block).groupBy("anchor_block", "block").cogroup(others)

    def find_positives(own: pa.Table, table: pa.Table) -> pa.Table:
        heap = np.empty((4, 0), np.int64)
        for scores, ids, numbers, alike, other in _scored(own, table) if own.num_rows else ():
            heap = _added(heap, scores, alike & other, ids, numbers, positives, np.arange(len(scores)))
        return pa.table([pa.array(own.column("row").to_numpy()[heap[0]]), *heap[1:]], names=["anchor", "score", "id", "row"])

    def find_negatives(own: pa.Table, table: pa.Table) -> pa.Table:
        heap = np.empty((4, 0), np.int64)
        least, most = (own.column("positive_score").to_numpy() * share for share in window)
        # An anchor has a line for each of its positives; its scores are computed once.
        lines = np.unique(own.column("row").to_numpy(), return_index=True, return_inverse=True)
        anchors_alone = own.take(lines[1])
        for scores, ids, numbers, alike, _ in _scored(anchors_alone, table) if own.num_rows else ():
            scores, alike = scores[lines[2]], alike[lines[2]]
            inside = ~alike & (100 * scores >= least[:, None]) & (100 * scores <= most[:, None])
            heap = _added(heap, scores, inside, ids, numbers, negatives, np.arange(len(scores)))
        line = own.take(heap[0])
        return pa.table([*(line.column(name) for name in ("row", "place", "id", "positive_id", "positive_score")), *heap[1:]], names=["anchor", "place", "anchor_id", "positive_id", "positive_score", "score", "id", "row"])

    order = [F.desc("score"), "id", "row"]
    chosen = rows.where("anchor").drop("anchor")
    found = with_all(chosen).applyInArrow(find_positives, "anchor long, score long, id long, row long")
    found = found.withColumn("place", F.row_number().over(W.partitionBy("anchor").orderBy(*order))).where(F.col("place") <= positives)
    pairs = chosen.join(found.select(F.col("anchor").alias("row"), "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "row")
    found = with_all(settled(pairs)).applyInArrow(find_negatives, "anchor long, place int, anchor_id long, positive_id long, positive_score long, score long, id long, row long")
    found = found.withColumn("rank", F.row_number().over(W.partitionBy("anchor", "place").orderBy(*order))).where(F.col("rank") <= negatives)
    named = [F.nullif(F.col(name), F.lit(_NO_ID)).alias(name) for name in ("anchor_id", "positive_id")]
    return found.select(*named, "rank", F.nullif(F.col("id"), F.lit(_NO_ID)).alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Anchors meet all rows in blocks of a bounded size. Inside a task a block's scores are an integer
matrix product, cut into tiles; heaps of the best rows of each anchor are merged from tile to
tile, and from task to task by Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.llm.batches import stored

# Python workers may not have this package on their path, so functions are sent by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NONE = np.iinfo(np.int64).min
TILE_ROWS, TILE_COLUMNS, SMALLEST = 1024, 2048, 16


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven products of quarter matrices.

    Odd sizes are padded with zeros. All sums are integers modulo 2**64, so the result is exact
    wherever it fits in 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALLEST:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    c11[:] = c22[:] = multiply(a11 + a22, b11 + b22)
    c21[:] = part = multiply(a21 + a22, b11)
    c22 -= part
    c12[:] = part = multiply(a11, b12 - b22)
    c22 += part
    part = multiply(a22, b21 - b11)
    c11 += part
    c21 += part
    part = multiply(a11 + a12, b22)
    c11 -= part
    c12 += part
    c22 += multiply(a21 - a11, b11 + b12)
    c11 += multiply(a12 - a22, b21 + b22)
    return out[:rows, :columns]


class Heaps:
    """For each of ``n`` lists the best ``size`` pairs of a score and an id seen so far.

    Higher scores come first, ties by smaller id. ``NONE`` fills places that are not taken.
    """

    def __init__(self, n: int, size: int):
        self.scores = np.full((n, size), NONE)
        self.ids = np.full((n, size), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile into the lists ``at``: one row of ``scores`` each, ``ids`` ascending.

        ``scores`` is used up. A score of ``NONE`` takes no part.
        """
        size, own = self.scores.shape[1], np.arange(len(at))
        found = [(self.scores[at], self.ids[at])]
        for _ in range(min(size, len(ids))):
            best = scores.argmax(axis=1)  # the first of equals has the smallest id
            found.append((scores[own, best][:, None], ids[best][:, None]))
            scores[own, best] = NONE
        both, names = (np.concatenate(parts, axis=1) for parts in zip(*found))
        order = np.lexsort((names, ~both), axis=1)[:, :size]  # ~x falls as x rises, without overflow
        self.scores[at] = np.take_along_axis(both, order, axis=1)
        self.ids[at] = np.take_along_axis(names, order, axis=1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list, id and score of every place that is taken."""
        at, place = np.nonzero(self.scores != NONE)
        return at, self.ids[at, place], self.scores[at, place]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows of a matrix; short ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _sides(anchors: pa.Table, rows: pa.Table) -> tuple:
    """Ids, labels and vectors of a block of anchors and of a block of rows (ids ascending)."""
    rows = rows.sort_by("vec_id")
    ids, labels = ([t.column(name).to_numpy() for t in (anchors, rows)] for name in ("vec_id", "label"))
    return ids, labels, _same_width(*(_matrix(t.column("codes")) for t in (anchors, rows)))


def _nearest_alike(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Heaps of the nearest other rows with the anchor's label. Only equal labels are multiplied."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, codes = _sides(anchors, rows)
        heaps = Heaps(len(ids[0]), size)
        for label in np.intersect1d(*labels):
            mine, others = (np.flatnonzero(own == label) for own in labels)
            for i in range(0, len(mine), TILE_ROWS):
                for j in range(0, len(others), TILE_COLUMNS):
                    at, to = mine[i:i + TILE_ROWS], others[j:j + TILE_COLUMNS]
                    scores = multiply(codes[0][at], codes[1][to].T)
                    scores[ids[0][at][:, None] == ids[1][to]] = NONE
                    heaps.add(at, scores, ids[1][to])
        at, found, scores = heaps.rows()
        return pa.table({"anchor_id": ids[0][at], "positive_id": found, "positive_score": scores})

    return search


def _nearest_between(size: int, lowest: int, highest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Heaps of the nearest rows of other labels, one for each positive and its window of scores."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, codes = _sides(anchors, rows)
        positives = anchors.column("positives").combine_chunks()
        count = positives.value_lengths().to_numpy(zero_copy_only=False)
        flat = positives.flatten()
        names, reach = (flat.field(name).to_numpy() for name in ("positive_id", "positive_score"))
        first, heaps = np.cumsum(count) - count, Heaps(len(names), size)
        for i in range(0, len(ids[0]), TILE_ROWS):
            for j in range(0, len(ids[1]), TILE_COLUMNS):
                at, to = slice(i, i + TILE_ROWS), slice(j, j + TILE_COLUMNS)
                scores = multiply(codes[0][at], codes[1][to].T)
                scores[labels[0][at][:, None] == labels[1][to]] = NONE
                for place in range(count[at].max()):
                    own = np.flatnonzero(count[at] > place)
                    lists = first[at][own] + place
                    low, high = -(-lowest * reach[lists] // 100), highest * reach[lists] // 100
                    inside = scores[own]
                    inside[(inside < low[:, None]) | (inside > high[:, None])] = NONE
                    heaps.add(lists, inside, ids[1][to])
        at, found, scores = heaps.rows()
        return pa.table({"anchor_id": np.repeat(ids[0], count)[at], "positive_id": names[at], "positive_score": reach[at],
                         "negative_id": found, "negative_score": scores})

    return search


def _ranked(found: DataFrame, lists: list[str], score: str, other: str, size: int) -> DataFrame:
    """Merge the heaps of all tasks: the best ``size`` rows of each list with their ``rank``.

    Spark cuts each list to ``size`` before it moves the rows, and again afterwards.
    """
    order = Window.partitionBy(*lists).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                   highest: int = 95, scale: int = 256, anchor_block: int = 8192, row_block: int = 4096,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest ``negatives`` rows for each anchor and each of its ``positives`` nearest rows.

    Components become floor(``scale`` * x), and scores are inner products of those integers.
    An anchor's positives are the other rows of its label with the highest scores. The negatives
    of a positive are the rows of other labels with the highest scores from ``lowest`` to
    ``highest`` percent of the positive's. Ties go to the smaller id. ``is_anchor`` is a
    condition on ``vectors``; anchors are compared with all rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or vector, or a null
    or non-finite component, take no part. Of rows that share an id one counts, the greatest by
    label, then vector. Shorter vectors are filled up with zeros. An empty table gives no rows.
    """
    value = F.col(vector_col)
    limit = F.lit(sys.float_info.max)
    finite = F.forall(value, lambda x: F.coalesce(x.cast("double").between(-limit, limit), F.lit(False)))
    codes = F.transform(value, lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & value.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.struct(F.col(label_col).cast("long").alias("label"), codes.alias("codes"), is_anchor.alias("anchor")).alias("row"))
    rows = stored(usable.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"), "vectors")
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    row_parts, anchor_parts = (max(1, -(-n // block)) for n, block in zip(sizes, (row_block, anchor_block)))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def meet(anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Bring each block of anchors together with each block of rows."""
        left = anchors.withColumn("i", part(anchor_parts)).withColumn("j", every(row_parts))
        own = rows.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "codes")])  # new columns, for a join with itself
        right = own.withColumn("j", part(row_parts)).withColumn("i", every(anchor_parts))
        return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(search, schema)

    anchors = rows.where("anchor").drop("anchor")
    alike = meet(anchors, _nearest_alike(positives), "anchor_id long, positive_id long, positive_score long")
    nearest = _ranked(alike, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    between = meet(anchors.join(chosen, "vec_id"), _nearest_between(negatives, lowest, highest),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    found = _ranked(between, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

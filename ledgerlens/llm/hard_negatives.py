"""Hard negatives for anchor vectors, with scores bounded along a spanning tree.

The anchors of a block form a minimum spanning tree by distance.  A row's score
with a child anchor lies within its score with the parent plus or minus the
edge's length times the row's norm.  So the tree is walked from its root, and a
row is scored again only where its bounds reach the scores that the child
anchor still looks for; elsewhere the bounds, widened, are passed on.

Anchors are taken in blocks of about ``BLOCK_ANCHORS``, and every block meets all rows.
Tasks keep the best few rows per anchor, so what they return does not depend on
how many rows share a label or a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.best import FOUND, Best, best_overall
from ledgerlens.session import fresh_folder, materialize

BLOCK_ANCHORS = 2048
STEP_ROWS = 2048
#: Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: A negative's score lies between these hundredths of the positive's.
LEAST, MOST = 30, 90
_LOWEST = np.iinfo(np.int64).min


class Rows(NamedTuple):
    """Whole-number vectors, held as doubles, with their ids, labels and lengths."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


def _rows(batch: pa.RecordBatch, width: int) -> Rows:
    lists = batch["vector"]
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    values = np.floor(np.asarray(lists.flatten()).astype(np.float64) * SCALE)
    vectors = np.zeros((len(batch), width))
    at = np.repeat(np.arange(len(batch)), sizes)
    vectors[at, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return Rows(np.asarray(batch["id"]), np.asarray(batch["label"]), vectors, np.linalg.norm(vectors, axis=1))


def products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors with one anchor."""
    if np.abs(vectors).max(initial=0) * np.abs(anchor).sum() < 2**53:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


class Tree(NamedTuple):
    """Anchors in the order of a walk from the root, each with its parent and their distance."""

    order: list[int]
    parent: list[int]
    edge: list[float]


def spanning_tree(vectors: np.ndarray) -> Tree:
    """Minimum spanning tree: always add the anchor that is nearest to one already in it."""
    n = len(vectors)
    near, parent, edge = np.full(n, np.inf), np.full(n, -1), np.zeros(n)
    left = np.ones(n, dtype=bool)
    order, last = [0], 0
    left[0] = False
    for _ in range(n - 1):
        distance = np.linalg.norm(vectors - vectors[last], axis=1)
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], last
        last = int(np.where(left, near, np.inf).argmin())
        left[last], edge[last] = False, near[last]
        order.append(last)
    return Tree(order, parent.tolist(), edge.tolist())


def search(batches: Iterator[Rows], anchors: Rows, tree: Tree, same_label: bool, size: int, slots: np.ndarray, low: np.ndarray, high: np.ndarray) -> Best:
    """Per slot, the best rows of the same or of another label with a score from ``low`` to ``high``.

    The slots of anchor ``a`` are ``slots[a]:slots[a + 1]``.
    """
    best = Best(slots[-1], size, low)
    slack = 1 + 1e-9
    for rows in batches:
        least, most = np.zeros((len(anchors.ids), len(rows.ids))), np.zeros((len(anchors.ids), len(rows.ids)))
        for a in tree.order:
            mine = slice(slots[a], slots[a + 1])
            wanted = (rows.labels == anchors.labels[a]) == same_label
            if tree.parent[a] < 0:
                need = np.ones(len(rows.ids), dtype=bool)
            else:
                reach = tree.edge[a] * slack * rows.norms + 1e-6
                np.subtract(least[tree.parent[a]], reach, out=least[a])
                np.add(most[tree.parent[a]], reach, out=most[a])
                if mine.start == mine.stop:
                    continue
                need = wanted & (most[a] >= best.floor[mine].min()) & (least[a] <= high[mine].max())
            at = np.flatnonzero(need)
            if not len(at):
                continue
            scores = products(rows.vectors[at], anchors.vectors[a])
            least[a, at] = most[a, at] = scores
            fits = wanted[at] & (rows.ids[at] != anchors.ids[a])
            scores, ids = scores[fits], rows.ids[at][fits]
            for slot in range(mine.start, mine.stop):
                inside = (scores >= best.floor[slot]) & (scores <= high[slot])
                if inside.any():
                    best.add(slot, scores[inside], ids[inside])
    return best


def _searched(rows: DataFrame, width: int, anchors: Rows, tree: Tree, same_label: bool, size: int, slots: np.ndarray, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """The best rows per slot over the whole table."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, tree, slots, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, tree, slots, low, high = shared.value
        parts = (_rows(b.slice(at, STEP_ROWS), width) for b in batches for at in range(0, len(b), STEP_ROWS))
        yield search(parts, anchors, tree, same_label, size, slots, low, high).batch()

    return best_overall(rows.mapInArrow(run, FOUND), size)


def usable(table: DataFrame, vec_id: str, label: Column, vector: str) -> DataFrame:
    """Rows with a label and a vector of finite components only."""
    x = F.col(vector)
    finite: Callable[[Column], Column] = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("id"), label.cast("long").alias("label"), x.alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))


def hard_negatives(
    table: DataFrame, anchor: Column, label: Column | str = "label", vec_id: str = "vec_id", vector: str = "embedding",
    positives: int = 5, negatives: int = 10,
) -> DataFrame:
    """Negatives whose score is close to, but clearly under, that of an anchor's positives.

    ``anchor`` tells which rows are anchors.  An anchor's positives are its
    best ``positives`` other rows of the same label; for each of them come the
    best ``negatives`` rows of other labels with a score between 30 and 90
    hundredths of the positive's.  A score is the inner product of the vectors
    after scaling and rounding down; equal scores go by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or
    a vector, or with a null or non-finite component, take no part.  Identical
    rows count once; of different anchors with one id the one with the smallest
    label and vector counts.  A shorter vector is read as if zeros followed.
    Scores must fit 64 bits.
    """
    spark = table.sparkSession
    label = F.col(label) if isinstance(label, str) else label
    rows = usable(table, vec_id, label, vector)
    anchors = usable(table.where(anchor), vec_id, label, vector).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
    anchors = materialize(anchors.select("id", "a.label", "a.vector"), "anchors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder = fresh_folder(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(folder)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow()
        if not len(block):
            continue
        known = _rows(block.combine_chunks().to_batches()[0], width)
        tree = spanning_tree(known.vectors)
        n = len(known.ids)
        each = np.arange(n + 1)
        top = _searched(rows, width, known, tree, True, positives, each, np.full(n, _LOWEST), np.full(n, np.iinfo(np.int64).max))
        top = top.orderBy("slot", "rank").toArrow()
        pairs, scores = top["slot"].to_numpy(), top["score"].to_numpy()
        if not len(pairs):
            continue
        slots = np.searchsorted(pairs, each)
        found = _searched(rows, width, known, tree, False, negatives, slots, -(-LEAST * scores // 100), MOST * scores // 100)
        sources = spark.createDataFrame(pa.table({
            "slot": np.arange(len(pairs)), "anchor_id": known.ids[pairs], "positive_id": top["id"].to_numpy(), "positive_score": scores,
        }))
        (found.join(F.broadcast(sources), "slot")
         .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
    return spark.read.schema(schema).parquet(folder)

"""The best few rows per slot: kept by every task, then over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "slot long, score long, id long"


class Best:
    """The highest scores per slot, equal ones by smaller id; one id and score counts once."""

    def __init__(self, slots: int, size: int, floor: np.ndarray):
        self.size, self.floor = size, floor.copy()
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * slots

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        held = self.found[slot]
        scores, ids = np.concatenate([held[0], scores]), np.concatenate([held[1], ids])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
        scores, ids = scores[new][: self.size], ids[new][: self.size]
        self.found[slot] = scores, ids
        if len(ids) == self.size:
            self.floor[slot] = max(self.floor[slot], scores[-1])

    def batch(self) -> pa.RecordBatch:
        """What was found, one row each, with the columns of ``FOUND``."""
        none = np.zeros(0, np.int64)
        sizes = [len(ids) for _, ids in self.found]
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(self.found)), sizes)),
            pa.array(np.concatenate([none, *(scores for scores, _ in self.found)])),
            pa.array(np.concatenate([none, *(ids for _, ids in self.found)])),
        ], names=["slot", "score", "id"])


def best_overall(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` of all tasks' rows per slot, with their ``rank`` from 1."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

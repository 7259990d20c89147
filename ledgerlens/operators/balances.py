"""Post long runs of stock requests in parallel, refusals included.

A refused issue leaves the stock as it was, so every balance depends on all
requests before it.  What a run of requests does to the stock is still a plain
function of the stock before it: on each of a few ranges of opening stock the
same requests are accepted, so the closing stock is the opening one plus a
fixed change; and once a count sets the level, it no longer depends on the
opening stock at all.  Such functions can be found for all runs at once:

1. requests are sorted by product and order over many tasks and cut into runs,
   and each run's function is worked out from its last request backwards;
2. the functions of a product are applied one after another, a few numbers per
   run, which gives every run its opening stock;
3. all runs are posted at once, each from its own opening stock.

A product that holds most requests and is never counted is spread like any
other, and no task holds more than one run.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import materialize

ENTRADA, SAIDA, AJUSTE = "entrada", "saida", "ajuste"

#: Requests in a run, and ranges of opening stock in its function; a run ends at either.
RUN_ROWS = 4096
RUN_RANGES = 1 << 15
#: Up to so many ranges, plain lists are faster than arrays.
FEW_RANGES = 100

_RUN_FIELDS = [T.StructField("_run", T.LongType()), T.StructField("_starts", T.ArrayType(T.LongType())),
               T.StructField("_changes", T.ArrayType(T.LongType())), T.StructField("_level", T.LongType())]


def run_summaries(run_rows: int, run_ranges: int):
    """Number the runs of a partition and add a row with each run's function.

    A closure, so that executors need no more than numpy and pyarrow.  Rows
    come by product and order, both descending.  Runs are numbered so that
    later ones have higher numbers.  A function is ``_level`` where that is
    set; else the opening stock plus the entry of ``_changes`` for the last of
    ``_starts`` at or below it.
    """
    receipt, count, arrow, numpy, context = ENTRADA, AJUSTE, pa, np, TaskContext
    lowest, few, left, right = -(1 << 62), FEW_RANGES, bisect_left, bisect_right

    def summarize(batches):
        number = (context.get().partitionId() + 1) << 33
        product, rows, starts, changes, level, opening = None, 0, None, None, None, None
        names, types = None, None
        # Finished runs wait to be sent together: most products have few rows, and a batch for each would cost more than they do.
        finished, ranges = [], 0

        def finish():
            nonlocal ranges
            finished.append({"product_id": product, "opening": opening, "_run": number, "_starts": starts,
                             "_changes": changes, "_level": level})
            ranges += len(starts)

        def taken():
            nonlocal ranges
            batch = arrow.RecordBatch.from_arrays(
                [arrow.array([run.get(n) for run in finished], t) for n, t in zip(names, types)], names=names)
            finished.clear()
            ranges = 0
            return batch

        for batch in batches:
            names = [*batch.schema.names, "_run", "_starts", "_changes", "_level"]
            longs = arrow.list_(arrow.int64())
            types = [*batch.schema.types, arrow.int64(), longs, longs, arrow.int64()]
            runs = []
            for pid, kind, quantity, stock in zip(*(batch[c].to_pylist() for c in ("product_id", "kind", "quantity", "opening"))):
                if pid != product or rows == run_rows or len(starts) > run_ranges:
                    if product is not None:
                        finish()
                        if ranges > run_ranges:
                            yield taken()
                    number -= 1
                    product, rows, level, opening = pid, 0, None, stock
                    starts, changes = [lowest], [0]
                rows += 1
                runs.append(number)
                if level is not None:
                    continue
                if kind == count:
                    level = quantity + int(changes[right(starts, quantity) - 1])
                    starts, changes = starts[:1], changes[:1]
                    continue
                if len(starts) <= few:
                    if not isinstance(starts, list):
                        starts, changes = starts.tolist(), changes.tolist()
                    if kind == receipt:
                        # no opening stock is below both zero and the product's own
                        first = max(right(starts, min(stock, 0) + quantity) - 1, 0)
                        starts = [lowest, *[s - quantity for s in starts[first + 1:]]]
                        changes = [c + quantity for c in changes[first:]]
                    else:
                        below, after = left(starts, quantity), max(right(starts, 0) - 1, 0)
                        starts = [*starts[:below], quantity, *[s + quantity for s in starts[after + 1:]]]
                        changes = [*changes[:below], *[c - quantity for c in changes[after:]]]
                    continue
                # the same with arrays
                starts, changes = numpy.asarray(starts), numpy.asarray(changes)
                if kind == receipt:
                    first = max(numpy.searchsorted(starts, min(stock, 0) + quantity, "right") - 1, 0)
                    starts, changes = starts[first:] - quantity, changes[first:] + quantity
                    starts[0] = lowest
                else:
                    below = numpy.searchsorted(starts, quantity)
                    after = max(numpy.searchsorted(starts, 0, "right") - 1, 0)
                    shifted = starts[after:] + quantity
                    shifted[0] = quantity
                    starts = numpy.concatenate([starts[:below], shifted])
                    changes = numpy.concatenate([changes[:below], changes[after:] - quantity])
            nothing = arrow.nulls(len(batch), longs)
            yield arrow.RecordBatch.from_arrays(
                [*batch.columns, arrow.array(runs, arrow.int64()), nothing, nothing, arrow.nulls(len(batch), arrow.int64())], names=names)
            if finished:
                yield taken()
        if product is not None:
            finish()
            yield taken()

    return summarize


def run_openings():
    """Apply the functions of each product in order; gives every run's opening stock."""
    arrow, numpy = pa, np

    def walk(batches):
        product, stock = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["product_id"] != product:
                    product, stock = row["product_id"], row["opening"]
                out.append(stock)
                if row["_level"] is not None:
                    stock = row["_level"]
                else:
                    stock += row["_changes"][int(numpy.searchsorted(row["_starts"], stock, "right")) - 1]
            yield arrow.RecordBatch.from_arrays([batch["_run"], arrow.array(out, arrow.int64())], names=["_run", "_stock"])

    return walk


def run_posting():
    """Post every run from its opening stock, which its first row tells."""
    receipt, count, arrow = ENTRADA, AJUSTE, pa

    def post(batches):
        balance = None
        for batch in batches:
            before, after, accepted = [], [], []
            for stock, kind, quantity in zip(*(batch[c].to_pylist() for c in ("_stock", "kind", "quantity"))):
                if stock is not None:
                    balance = stock
                before.append(balance)
                taken = stock is None and (kind in (receipt, count) or quantity <= balance)
                if taken:
                    balance = quantity if kind == count else balance + quantity if kind == receipt else balance - quantity
                accepted.append(taken)
                after.append(balance)
            out = arrow.RecordBatch.from_arrays(
                [*batch.columns, arrow.array(accepted, arrow.bool_()), arrow.array(before, arrow.int64()), arrow.array(after, arrow.int64())],
                names=[*batch.schema.names, "accepted", "stock_before", "stock_after"])
            yield out.filter(batch["_stock"].is_null())

    return post


def post_runs(requests: DataFrame, order: list[str], run_rows: int = RUN_ROWS, run_ranges: int = RUN_RANGES) -> DataFrame:
    """Post valid requests for known products, each product's in ``order`` (a total order).

    ``requests`` holds ``product_id``, ``kind``, ``quantity`` and ``opening``,
    the product's stock before all of them.  Adds ``accepted``,
    ``stock_before`` and ``stock_after`` as 64-bit numbers; the two are equal
    where an issue is refused.
    """
    rows = requests.withColumn("opening", F.col("opening").cast("long"))
    nullable = [T.StructField(f.name, f.dataType) for f in rows.schema.fields]
    dealt = (rows.repartitionByRange("product_id", *order)
             .sortWithinPartitions(F.desc("product_id"), *[F.desc(c) for c in order]))
    cut = materialize(dealt.mapInArrow(run_summaries(run_rows, run_ranges), T.StructType(nullable + _RUN_FIELDS)), "posting-runs")

    functions = cut.filter(F.col("_starts").isNotNull()).select("product_id", "opening", *[f.name for f in _RUN_FIELDS])
    openings = (functions.repartition("product_id").sortWithinPartitions("product_id", "_run")
                .mapInArrow(run_openings(), "_run long, _stock long"))

    # The row with a run's opening stock has no order, so it sorts before the run's requests.
    marked = (cut.filter(F.col("_starts").isNull()).select(*rows.columns, "_run")
              .unionByName(openings, allowMissingColumns=True))
    schema = T.StructType(nullable + [
        T.StructField("_run", T.LongType()), T.StructField("_stock", T.LongType()), T.StructField("accepted", T.BooleanType()),
        T.StructField("stock_before", T.LongType()), T.StructField("stock_after", T.LongType())])
    return (marked.repartition("_run").sortWithinPartitions("_run", *[F.asc_nulls_first(c) for c in order])
            .mapInArrow(run_posting(), schema).drop("_run", "_stock"))

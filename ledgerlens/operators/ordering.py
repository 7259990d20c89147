"""Order-dependent steps that stay spread out when one key holds most rows.

Window functions partitioned by a key move every row of that key into one
task.  The helpers here keep the same results with bounded groups:

* ``number_rows`` numbers rows of a sorted result (optionally within a key).
  Rows are range-sorted across many partitions (the sort key includes the
  tie-break, so a hot key is split too), each row takes an id that encodes
  its partition and its place in it, the sorted rows are written once so the
  ids are fixed, and a per-(partition, key) count gives each run's offset.
* ``chunked_lag`` gives each row the previous row of its key.  Rows are cut
  into chunks that are contiguous ranges of the order, the lag runs inside
  each (key, chunk), and the first row of a chunk takes the last row of the
  key's previous chunk from a small per-chunk summary.
* ``page`` keeps a top-N before numbering, so it only numbers offset+limit rows.
* ``broadcast_if_small`` broadcasts a side only after counting it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one cheap aggregate; above the bound the join strategy is
    left to Spark's size estimates and adaptive execution.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                partition_by: list[str] = ()) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order).

    With ``partition_by`` the numbering restarts for every key, like
    ``row_number`` over a partitioned window, without gathering a key's rows.
    """
    keys = list(partition_by)
    ranked = materialize(df.orderBy(*[F.col(k) for k in keys], *order)
                         .withColumn("_row_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    runs = ranked.groupBy(part.alias("_part"), *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_part", *[F.col(k).alias(f"_k_{k}") for k in keys], "_first",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = part == F.col("_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    if not keys:
        # one row per partition: the size is bounded by the partition count
        offsets = F.broadcast(offsets)
    out = ranked.join(offsets, cond).withColumn(
        name, (F.col("_offset") + F.col("_row_id") - F.col("_first") + 1).cast("int"))
    return out.drop("_row_id", "_part", "_first", "_offset", *[f"_k_{k}" for k in keys])


def number_with_totals(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``position`` in ``order`` (a total order) and ``before``, the sum of ``value`` over earlier rows.

    Sums run within each range of the sorted rows; one row per range carries
    them from range to range, so decimals stay exact and no task sees all rows.
    """
    ranked = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()), "totals")
    part = F.shiftright(F.col("_row_id"), _ROW_BITS).alias("_part")
    parts = ranked.groupBy(part).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_total"))
    within = Window.partitionBy("_part").orderBy("_row_id")
    return (ranked.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_rows") + F.row_number().over(within))
            .withColumn("before", F.col("_total") + F.coalesce(
                F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .drop("_part", "_row_id", "_rows", "_total"))


def quantile_cuts(df: DataFrame, col: Column, chunks: int) -> list[float]:
    """``chunks - 1`` approximate quantiles of ``col`` (a sketch; only the cuts reach the driver)."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    cuts = df.select(F.percentile_approx(col.cast("double"), probs, 10000).alias("c")).first()["c"] or []
    return sorted(set(float(c) for c in cuts if c is not None))


def bucket(col: Column, cuts: list[float]) -> Column:
    """The number of cuts below ``col``: a bucket number monotone in ``col``.

    A balanced tree of comparisons (depth log2 of the cut count), which whole
    stage code generation compiles; no per-row array is built.
    """
    x = col.cast("double")

    def tree(lo: int, hi: int) -> Column:
        # cuts[lo:hi] decide; the answer lies in lo..hi
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x > F.lit(cuts[mid]), tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(cuts)) if cuts else F.lit(0)


def quantile_chunk(df: DataFrame, col: Column, chunks: int) -> Column:
    """A bucket number that is monotone in ``col``: its approximate quantile range."""
    return bucket(col, quantile_cuts(df, col, chunks))


def chunked_lag(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                chunk: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` in the previous row of the same key.

    ``chunk`` must be monotone in ``order`` (equal order values share a
    chunk).  Each window group is one (key, chunk), so its size is bounded by
    the chunk, however many rows the key has.
    """
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = d.withColumn("_first", F.row_number().over(w) == 1)
    for c in values:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    tail = F.struct(*[F.col(c) for c in order])
    last = d.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in values]), tail).alias("_last"))
    carry = last.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_chunk").alias("_c_chunk"),
                        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry"))
    cond = F.col("_chunk") == F.col("_c_chunk")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_c_{k}"))
    j = local.join(carry, cond, "left")
    for c in values:
        j = j.withColumn(prefix + c, F.when(F.col("_first"), F.col("_carry")[c])
                         .otherwise(F.col(prefix + c)))
    return j.drop("_chunk", "_first", "_carry", "_c_chunk", *[f"_c_{k}" for k in keys])


def default_chunks(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def page(df: DataFrame, order: list[Column], limit: int, offset: int = 0,
         name: str = "position") -> DataFrame:
    """Rows at positions offset+1 to offset+limit of ``order`` (a total order).

    Only offset+limit rows survive the top-N step, so the final numbering runs
    on a bounded set.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    top = df.orderBy(*order).limit(offset + limit)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.filter(F.col(name) > offset)

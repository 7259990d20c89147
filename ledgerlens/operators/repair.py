"""Repairing the stored ledger: repeated opening loads go and balances are chained anew.

A movement either changes a product's balance or, for a counted level, sets it.
The balance before a row is then the last level set plus all changes since.
This holds for ranges of rows as it does for single rows, so a busy product is
cut into ranges by id and only one row per range passes a balance on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.balances import AJUSTE, ENTRADA, SAIDA
from ledgerlens.operators.ledger import OPENING_ACTOR, OPENING_REASON
from ledgerlens.operators.ordering import default_chunks, quantile_chunk


def _is_opening() -> Column:
    return ((F.col("kind") == ENTRADA) & F.col("reason").eqNullSafe(OPENING_REASON)
            & F.col("actor").eqNullSafe(OPENING_ACTOR) & (F.col("quantity_before") == 0))


def _first_movements(movements: DataFrame) -> DataFrame:
    """Per product: its first movement and the balance that later ones start from."""
    quantity = F.col("quantity").cast("long")
    loaded = F.when(_is_opening(), quantity).otherwise(F.lit(0))
    start = F.struct("id", (F.col("quantity_before") + loaded).alias("start"))
    return (movements.groupBy("product_id").agg(F.min_by(start, "id").alias("first"))
            .select("product_id", F.col("first.id").alias("first_id"), "first.start"))


def repeated_openings(movements: DataFrame) -> DataFrame:
    """Opening rows that are not their product's first movement: left by a repeated load."""
    first = _first_movements(movements).select("product_id", "first_id")
    return (movements.filter(_is_opening()).join(first, "product_id")
            .filter(F.col("id") != F.col("first_id")).select(movements.columns))


def _before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``moved``, the changes before a row, and ``base``, the last level set before it less the changes up to then."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("moved", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
            .withColumn("level", F.col("level") - F.col("moved"))
            .withColumn("base", F.last("level", ignorenulls=True).over(earlier)))


def repair_ledger(movements: DataFrame, chunks: int | None = None) -> DataFrame:
    """The ledger without repeated openings, each balance following from the one before.

    Movements count in order of id from the stored opening balance of a
    product's first one.  Nothing is refused, so balances may fall below zero.
    ``changed`` marks rows whose stored balances differ.
    """
    quantity, kind = F.col("quantity").cast("long"), F.col("kind")
    change = (F.when(_is_opening(), F.lit(0)).when(kind == ENTRADA, quantity)
              .when(kind == SAIDA, -quantity).otherwise(F.lit(0)))
    chunk = quantile_chunk(movements, F.col("id"), chunks or default_chunks(movements))
    rows = _before(movements.withColumns({"chunk": chunk, "opening": _is_opening(), "change": change.cast("long"),
                                          "level": F.when(kind == AJUSTE, quantity)}), ["product_id", "chunk"], "id")
    ranges = rows.groupBy("product_id", "chunk").agg(
        F.sum("change").alias("change"), F.max_by("level", F.when(F.col("level").isNotNull(), F.col("id"))).alias("level"))
    carried = (_before(ranges, ["product_id"], "chunk").join(_first_movements(movements), "product_id")
               .select("product_id", "chunk", "first_id", (F.col("moved") + F.coalesce("base", "start")).alias("carried")))
    is_first = F.col("id") == F.col("first_id")
    before = F.when(is_first, F.col("quantity_before").cast("long")).otherwise(F.col("moved") + F.coalesce("base", "carried"))
    after = (F.when(kind == ENTRADA, F.col("before") + quantity).when(kind == SAIDA, F.col("before") - quantity)
             .when(kind == AJUSTE, quantity).otherwise(F.col("before")))
    kept = (rows.join(carried, ["product_id", "chunk"]).filter(is_first | ~F.col("opening"))
            .withColumn("before", before).withColumn("after", after))
    repaired = {"quantity_before": F.col("before"), "quantity_after": F.col("after")}
    changed = (F.col("before") != F.col("quantity_before")) | (F.col("after") != F.col("quantity_after"))
    return kept.select(*[repaired.get(c, F.col(c)).alias(c) for c in movements.columns], changed.alias("changed"))

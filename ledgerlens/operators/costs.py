"""What issued stock cost, at the unit costs of its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.audit import product_states
from ledgerlens.operators.balances import SAIDA
from ledgerlens.operators.ordering import bucket, default_chunks, quantile_cuts


def _issues_with_logged_cost(issued: DataFrame, audit_log: DataFrame, cost_type: str, chunks: int) -> DataFrame:
    """Each issue with the unit cost that the audit log tells for its moment, null where it tells none.

    Issues and changes of a product are merged by time within ranges of time.
    The state an issue meets was left by the change before it or, failing that,
    found by the change after it; ranges pass on only their last and first state.
    """
    cost = lambda state: F.when(F.col(state).isNotNull(), F.struct(
        F.from_json(F.col(state)["image"], f"preco_custo {cost_type}")["preco_custo"].alias("cost")))
    changes = product_states(audit_log).select(
        F.col("record_id").alias("product_id"), "created_at", F.lit(0).alias("side"), "id",
        cost("left").alias("left"), cost("found").alias("found"), F.lit(None).cast("long").alias("units"))
    issues = issued.select("product_id", "created_at", F.lit(1).alias("side"), "id",
                           F.lit(None).cast(changes.schema["left"].dataType).alias("left"),
                           F.lit(None).cast(changes.schema["found"].dataType).alias("found"), F.col("quantity").cast("long").alias("units"))
    chunk = bucket(F.col("created_at"), quantile_cuts(issued, F.col("created_at"), chunks))
    events = changes.unionByName(issues).withColumn("chunk", chunk)

    keys, place = ["product_id", "chunk"], ["created_at", "side", "id"]
    met = (events.withColumn("before", F.last("left", ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*place)))
           .withColumn("after", F.last("found", ignorenulls=True).over(
               Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in place]))))
    order = F.struct(*place)
    ends = events.groupBy(*keys).agg(
        F.max_by("left", F.when(F.col("left").isNotNull(), order)).alias("left"),
        F.min_by("found", F.when(F.col("found").isNotNull(), order)).alias("found"))
    earlier = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("product_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, F.last("left", ignorenulls=True).over(earlier).alias("carried_before"),
                          F.last("found", ignorenulls=True).over(later).alias("carried_after"))
    state = F.coalesce("before", "carried_before", "after", "carried_after")
    return met.filter(F.col("side") == 1).join(carried, keys).select("product_id", "created_at", "units", state["cost"].alias("cost"))


def cost_of_issues(movements: DataFrame, products: DataFrame, audit_log: DataFrame, chunks: int | None = None) -> DataFrame:
    """Units issued per UTC date and category, with their cost at the time and at today's unit costs.

    A cost that the audit log doesn't tell is today's; a product that is no
    longer stored costs nothing today and has no category.
    """
    issued = movements.filter(F.col("kind") == SAIDA)
    cost_type = products.schema["unit_cost"].dataType.simpleString()
    priced = _issues_with_logged_cost(issued, audit_log, cost_type, chunks or default_chunks(movements))
    total = lambda units, cost: F.coalesce(F.sum(units.cast("decimal(20,0)") * cost), F.lit(0)).cast("decimal(31,2)")
    units, cost = F.col("units"), F.col("cost")
    # one row per product and day before products are joined, so a busy product stays small
    days = priced.groupBy("product_id", F.to_date("created_at").alias("date")).agg(
        F.sum(units).alias("units"), total(units, cost).alias("logged"),
        F.coalesce(F.sum(F.when(cost.isNull(), units)), F.lit(0)).alias("unlogged"))
    today = products.select(F.col("id").alias("product_id"), "category_id", "unit_cost")
    return days.join(today, "product_id", "left").groupBy("date", "category_id").agg(
        F.sum("units").alias("units"),
        (F.sum("logged") + total(F.col("unlogged"), F.col("unit_cost"))).cast("decimal(31,2)").alias("cost_then"),
        total(units, F.col("unit_cost")).alias("cost_now"))

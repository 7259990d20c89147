"""Reports over the stored ledger: details, headline figures, daily stats and pages.

Aggregates are written so that Spark combines them map-side (``count_if``,
``sum``, ``max_by``); the newest-first views use a top-N per product
(``row_number() <= n``), which Spark plans as a window group limit that
trims every map partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import DASH
from ledgerlens.operators.balances import AJUSTE, ENTRADA, SAIDA
from ledgerlens.operators.ledger import newest_movement
from ledgerlens.operators.ordering import number_rows, number_with_totals, page

# Icons shown next to each movement kind.
KIND_ICONS = {ENTRADA: "📥", SAIDA: "📤", AJUSTE: "⚖️"}
# Display labels of the movement kinds.
KIND_LABELS = {ENTRADA: "Entrada", SAIDA: "Saída", AJUSTE: "Ajuste"}
HISTORY_PAGE = 50
MAX_HISTORY_PAGE = 100


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def _lookup(col, mapping: dict[str, str]):
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), col)


def movement_details(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Each movement of a known product with code, name, UTC date and hour, and an icon."""
    prods = products.select(F.col("id").alias("_pid"), "code", "name")
    return (movements.join(prods, movements["product_id"] == prods["_pid"])
            .select("id", "product_id", "code", "name", "kind", "quantity", "quantity_before",
                    "quantity_after", "reason", "actor", "created_at",
                    F.to_date("created_at").alias("date"), F.hour("created_at").alias("hour"),
                    _lookup(F.col("kind"), KIND_ICONS).alias("icon")))


def inventory_kpis(products: DataFrame, movements: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: active products, low-stock products, active stock value, movements in 24 h."""
    active = F.col("active")
    value = F.when(active, F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost"))
    # a filter (not a conditional count) so the time bounds reach the Parquet scan
    moved = (movements.filter((F.col("created_at") >= _ts(as_of - dt.timedelta(hours=24)))
                              & (F.col("created_at") <= _ts(as_of)))
             .agg(F.count(F.lit(1)).alias("n")))
    return products.agg(
        F.count_if(active).alias("active_products"),
        F.count_if(active & (F.col("quantity") <= F.col("min_quantity"))).alias("low_stock"),
        F.coalesce(F.sum(value), F.lit(0).cast("decimal(31,2)")).cast("decimal(31,2)").alias("stock_value"),
    ).select("active_products", "low_stock", "stock_value",
             moved.scalar().alias("movements_24h"), _ts(as_of).alias("as_of"))


def daily_movement_stats(movements: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per date over the last ``days`` + 1 dates: counts by kind, units, day balance, net change.

    The day balance adds receipts and subtracts every other row's quantity
    (an adjustment's level counts as outflow); net_change is the true change.
    """
    last = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    first = last - dt.timedelta(days=days)
    kind = F.col("kind")
    qty = F.col("quantity").cast("bigint")
    zero = F.lit(0).cast("bigint")
    recent = movements.filter((F.col("created_at") <= _ts(as_of))
                              & (F.to_date("created_at") >= F.lit(first))
                              & (F.to_date("created_at") <= F.lit(last)))
    return (recent.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_if(kind == ENTRADA).alias("entradas"),
        F.count_if(kind == SAIDA).alias("saidas"),
        F.count_if(kind == AJUSTE).alias("ajustes"),
        F.coalesce(F.sum(F.when(kind == ENTRADA, qty)), zero).alias("units_in"),
        F.coalesce(F.sum(F.when(kind == SAIDA, qty)), zero).alias("units_out"),
        F.sum(F.when(kind == ENTRADA, qty).otherwise(-qty)).alias("day_balance"),
        F.sum((F.col("quantity_after") - F.col("quantity_before")).cast("bigint")).alias("net_change")))


def _check_page(limit: int, offset: int) -> None:
    if not 1 <= limit <= MAX_HISTORY_PAGE:
        raise ValueError(f"limit must be 1 to {MAX_HISTORY_PAGE}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must be at least 0, got {offset}")


def movement_page_info(movements: DataFrame, products: DataFrame, limit: int = HISTORY_PAGE,
                       offset: int = 0) -> DataFrame:
    """Per active product: movements, history pages and whether a next page exists."""
    _check_page(limit, offset)
    counts = movements.groupBy(F.col("product_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    active = products.filter(F.col("active")).select(F.col("id").alias("product_id"))
    total = F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))
    return (active.join(counts, active["product_id"] == counts["_pid"], "left")
            .select("product_id", total.alias("total"),
                    F.ceil(total / F.lit(limit)).cast("bigint").alias("pages"),
                    (F.lit(offset + limit) < total).alias("has_next")))


def table_census(categories: DataFrame, products: DataFrame, movements: DataFrame) -> DataFrame:
    """Active products, categories and movements after a load, one row each."""
    return (products.agg(F.count_if(F.col("active")).alias("rows"))
            .select(F.lit("products").alias("table_name"), "rows")
            .unionByName(categories.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("categories").alias("table_name"), "rows"))
            .unionByName(movements.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("movements").alias("table_name"), "rows")))


def latest_movement(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Each active product with the time, kind, quantity and actor of its newest movement."""
    last = newest_movement(movements, "created_at", "kind", "quantity", "actor") \
        .withColumnRenamed("product_id", "_pid")
    active = products.filter(F.col("active")).select("id", "code", "name", "quantity")
    return (active.join(last, active["id"] == last["_pid"], "left")
            .select("id", "code", "name", active["quantity"],
                    F.col("created_at").alias("last_at"), F.col("kind").alias("last_kind"),
                    last["quantity"].alias("last_quantity"), F.col("actor").alias("last_actor")))


def movement_history(movements: DataFrame, products: DataFrame, product_id: int,
                     limit: int = HISTORY_PAGE, offset: int = 0) -> DataFrame:
    """One page of an active product's movements, newest first, with code and name."""
    _check_page(limit, offset)
    prod = products.filter(F.col("active") & (F.col("id") == F.lit(product_id))) \
        .select(F.col("id").alias("_pid"), "code", "name")
    own = movements.filter(F.col("product_id") == F.lit(product_id))
    rows = own.join(prod, own["product_id"] == prod["_pid"]).drop("_pid")
    paged = page(rows, [F.col("created_at").desc(), F.col("id").desc()], limit, offset)
    return paged.select("position", "id", "code", "name", "kind", "quantity", "quantity_before",
                        "quantity_after", "reason", "actor", "created_at").orderBy("position")


def movement_feed(movements: DataFrame, products: DataFrame, kind: str | None = ENTRADA,
                  product_id: int | None = None, per_product: int = HISTORY_PAGE) -> DataFrame:
    """The newest ``per_product`` movements of each active product, then filtered by kind.

    The kind filter comes after the per-product cut, so an old receipt hidden
    behind ``per_product`` newer issues stays hidden.
    """
    active = products.filter(F.col("active"))
    if product_id is not None:
        active = active.filter(F.col("id") == F.lit(product_id))
    own = movements.join(active.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    w = Window.partitionBy("product_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    newest = own.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= per_product)
    kept = newest if kind is None else newest.filter(F.col("kind") == F.lit(kind))
    kept = kept.select("id", "product_id", "kind", "quantity", "created_at")
    total = kept.agg(F.count(F.lit(1))).scalar()
    numbered = number_rows(kept, [F.col("created_at").desc(), F.col("id").desc()])
    return numbered.select("position", "id", "product_id", "kind", "quantity", "created_at",
                           total.alias("total"))


def movement_report(movements: DataFrame, products: DataFrame) -> DataFrame:
    """The ledger as display text: signed change, kind label, Brazilian date, dashes."""
    prods = products.select(F.col("id").alias("_pid"), "code", "name")
    kind = F.col("kind")
    change = (F.when(kind == ENTRADA, F.concat(F.lit("+"), F.col("quantity").cast("string")))
              .when(kind == SAIDA, F.concat(F.lit("-"), F.col("quantity").cast("string")))
              .when(kind == AJUSTE, F.concat(F.lit("→"), F.col("quantity_after").cast("string"))))
    label = F.coalesce(_lookup(kind, KIND_LABELS), F.upper(kind))

    def dash(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(DASH)).otherwise(F.col(c))

    return (movements.join(prods, movements["product_id"] == prods["_pid"])
            .select("id", "code", "name", change.alias("change"), label.alias("kind_label"),
                    F.date_format("created_at", "dd/MM/yyyy, HH:mm:ss").alias("when_text"),
                    dash("reason").alias("reason"), dash("actor").alias("actor")))


def stock_cover(products: DataFrame, movements: DataFrame, as_of: dt.datetime,
                days: int = 30) -> DataFrame:
    """Days of stock left per active product at the recent rate of issues.

    units_out sums the ``saida`` quantities of the last ``days`` days (as_of
    minus the period to as_of, both included); avg_daily_out divides it by
    the period; days_of_cover is the stock over that rate, null without issues.
    A map-side aggregate per product, then a join to the active catalog.
    """
    recent = movements.filter((F.col("kind") == SAIDA)
                              & (F.col("created_at") >= _ts(as_of - dt.timedelta(days=days)))
                              & (F.col("created_at") <= _ts(as_of)))
    out = recent.groupBy(F.col("product_id").alias("_pid")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("_out"))
    active = products.filter(F.col("active")).select("id", "code", "quantity")
    units = F.coalesce(F.col("_out"), F.lit(0).cast("bigint"))
    rate = units.cast("double") / F.lit(float(days))
    return (active.join(out, active["id"] == out["_pid"], "left")
            .select(F.col("id").alias("product_id"), "code", "quantity", units.alias("units_out"),
                    rate.alias("avg_daily_out"),
                    F.when(rate > 0, F.col("quantity") / rate).alias("days_of_cover")))


def daily_stock_levels(movements: DataFrame, products: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Stock level and value of every moved product at the end of each day.

    A day without movements repeats the level of the day before, and the first
    day takes over what earlier movements left.  Movements are reduced to one
    row per product and day before their order matters, so a busy product is no
    larger than the number of days.
    """
    newest = F.struct("created_at", "id")
    created = F.to_date("created_at")
    day = F.greatest(created, F.lit(first)).alias("date")
    known = (movements.filter(F.col("created_at") < F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
             .groupBy("product_id", day)
             .agg(F.max_by("quantity_after", newest).alias("quantity"),
                  F.count_if(created >= F.lit(first)).alias("movements")))
    following = F.lead("date").over(Window.partitionBy("product_id").orderBy("date"))
    until = known.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.lit(last)))
    filled = until.withColumn("_day", F.explode(F.sequence("date", "_until")))
    cost = products.select(F.col("id").alias("product_id"), "unit_cost")
    return filled.join(cost, "product_id", "left").select(
        F.col("_day").alias("date"), "product_id",
        F.when(F.col("_day") == F.col("date"), F.col("movements")).otherwise(F.lit(0)).alias("movements"), "quantity",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")).cast("decimal(21,2)").alias("stock_value"))


def abc_classification(products: DataFrame, movements: DataFrame, as_of: dt.datetime, days: int = 30,
                       limits: tuple[str, str] = ("0.8", "0.95")) -> DataFrame:
    """Rank active products by the value issued lately and class them by their share of the total.

    A product is in class A while those ranked before it hold less than the
    first limit of the total value, in B up to the second, and in C after that
    or where nothing was issued at all.
    """
    issued = stock_cover(products, movements, as_of, days).select(F.col("product_id").alias("id"), "code", "units_out")
    cost = products.filter(F.col("active")).select("id", "unit_cost")
    value = (F.col("units_out") * F.col("unit_cost")).cast("decimal(31,2)")
    ranked = number_with_totals(issued.join(cost, "id").select("id", "code", value.alias("issued_value")),
                                [F.col("issued_value").desc(), F.col("id")], "issued_value")
    total = ranked.agg(F.coalesce(F.sum("issued_value"), F.lit(0)).cast("decimal(38,2)")).first()[0]
    before = lambda limit: F.col("before") < F.lit(total * decimal.Decimal(limit))
    share = (F.col("before") + F.col("issued_value")).cast("double") / F.lit(float(total or 1))
    return ranked.select(
        "id", "code", "issued_value", F.col("position").cast("long").alias("position"),
        (share if total else F.lit(None).cast("double")).alias("cumulative_share"),
        F.when(before(limits[0]), "A").when(before(limits[1]), "B").otherwise("C").alias("class"))


def stock_age(products: DataFrame, movements: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The receipts that the stock on hand still comes from, first in, first out, with their age and value.

    What is on hand came in last, so receipts supply it from the newest back.
    Daily sums tell on which day a product's stock is used up; only the receipts
    of that day have to be taken one by one.  Stock without a receipt has a row
    of its own.
    """
    held = products.filter(F.col("active") & (F.col("quantity") > 0)).select(
        F.col("id").alias("product_id"), F.col("quantity").cast("long").alias("stock"), "unit_cost")
    receipts = (movements.filter((F.col("kind") == ENTRADA) & (F.col("quantity") > 0) & (F.col("created_at") <= _ts(as_of)))
                .select("product_id", "id", "created_at", F.col("quantity").cast("long").alias("units"), F.to_date("created_at").alias("day")))
    newer_days = Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = receipts.groupBy("product_id", "day").agg(F.sum("units").alias("day_units")).withColumn(
        "newer", F.coalesce(F.sum("day_units").over(newer_days), F.lit(0)))
    needed = days.join(held, "product_id").filter(F.col("newer") < F.col("stock"))
    newer = (Window.partitionBy("product_id", "day").orderBy(F.desc("created_at"), F.desc("id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.least("units", F.col("stock") - F.col("newer") - F.coalesce(F.sum("units").over(newer), F.lit(0)))
    supplied = (receipts.join(needed, ["product_id", "day"]).withColumn("units_left", left).filter(F.col("units_left") > 0)
                .select("product_id", F.col("id").alias("movement_id"), F.col("created_at").alias("received_at"), "units_left", "unit_cost"))
    known = receipts.groupBy("product_id").agg(F.sum("units").alias("known"))
    rest = F.col("stock") - F.coalesce(F.col("known"), F.lit(0))
    unknown = held.join(known, "product_id", "left").filter(rest > 0).select(
        "product_id", F.lit(None).cast("long").alias("movement_id"), F.lit(None).cast("timestamp").alias("received_at"),
        rest.alias("units_left"), "unit_cost")
    age = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros("received_at")) / F.lit(86_400_000_000)).cast("int")
    return supplied.unionByName(unknown).select(
        "product_id", "movement_id", "received_at", age.alias("age_days"), "units_left",
        (F.col("units_left") * F.col("unit_cost")).cast("decimal(31,2)").alias("stock_value"))


def forecast_demand(products: DataFrame, movements: DataFrame, as_of: dt.datetime, horizon: int = 7, weeks: int = 3) -> DataFrame:
    """Units of each active product expected to be issued in the next ``horizon`` days.

    The rate of the last ``weeks`` weeks is carried on; issues from ``as_of`` on play no part.
    """
    past = movements.filter((F.col("kind") == SAIDA) & (F.col("created_at") < _ts(as_of))
                            & (F.col("created_at") >= _ts(as_of - dt.timedelta(weeks=weeks))))
    issued = past.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    expected = F.coalesce(F.col("units"), F.lit(0)) * F.lit(horizon / (7 * weeks))
    active = products.filter(F.col("active")).select(F.col("id").alias("product_id"))
    return active.join(issued, "product_id", "left").select("product_id", expected.alias("forecast_units"))

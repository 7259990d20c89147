"""The stock ledger: posting movement requests with overdraft refusal.

Requests are deduplicated by ``seq``, validated and matched to active products
with set-based DataFrame operations.  What is left is posted in order by
``balances.post_runs``, the one step that runs Python on executors: a ``saida``
that would take stock below zero is refused whole, so each outcome depends on
the outcomes before it and no window function expresses it.  Everything after
that (accepted rows, refusals, closing snapshot) is DataFrame work again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import DEFAULT_REQUEST_ACTOR, is_valid, movement_rules
from ledgerlens.operators.balances import ENTRADA, post_runs
from ledgerlens.operators.ordering import chunked_lag, default_chunks, quantile_chunk

ACCEPTED, INVALID, NOT_FOUND, INSUFFICIENT = "accepted", "invalid", "not_found", "insufficient_stock"

# What an initial load writes into its receipts.
OPENING_REASON, OPENING_ACTOR = "Estoque inicial", "sistema"

ACCEPTED_COLUMNS = ["id", "product_id", "kind", "quantity", "quantity_before", "quantity_after",
                    "reason", "actor", "created_at"]


def distinct_requests(requests: DataFrame, key: str = "seq") -> DataFrame:
    """One row per request: redelivered copies share their key and are identical rows.

    Because copies are identical, a whole-row ``distinct`` keeps one per key;
    it runs as a hash aggregate with map-side combining, where a keyed
    ``dropDuplicates`` would fall back to a sort-based aggregate.
    """
    return requests.distinct()


def resolve_active_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct seq: whether its product_id names an active product."""
    active_ids = products.filter(F.col("active")).select(F.col("id").alias("_active_id"))
    reqs = distinct_requests(requests).select("seq", "product_id")
    return (reqs.join(active_ids, reqs["product_id"] == active_ids["_active_id"], "left")
            .select("seq", "product_id", F.col("_active_id").isNotNull().alias("found")))


def ledger_outcomes(products: DataFrame, requests: DataFrame, key: str = "seq",
                    order: list[str] | None = None, created: str | None = None) -> DataFrame:
    """Classify every distinct request: accepted, invalid, not_found or insufficient_stock.

    ``created`` may name a column of ``products`` that tells at which value of
    the first ``order`` column a product came to be (null: before all
    requests); earlier requests don't find it.

    Columns: the request's columns, ``outcome``, ``quantity_before`` and
    ``quantity_after``, the stock around the request as 64-bit numbers: equal
    where stock was insufficient, null where the request was invalid or named
    no active product.
    """
    order = order or [key]
    reqs = distinct_requests(requests, key)
    opening = products.filter(F.col("active")).select(
        F.col("id").alias("_active_id"), F.col("quantity").alias("opening"),
        (F.col(created) if created else F.lit(None)).alias("_created"))
    there = F.col("_created").isNull() | (F.col("_created") < F.col(order[0]))
    checked = (reqs.withColumn("_valid", is_valid(movement_rules()))
               .join(opening, (F.col("product_id") == F.col("_active_id")) & there, "left").drop("_created"))
    pre_outcome = (F.when(~F.col("_valid"), F.lit(INVALID))
                   .when(F.col("_active_id").isNull(), F.lit(NOT_FOUND)))
    checked = checked.withColumn("outcome", pre_outcome).drop("_valid", "_active_id")
    nothing = F.lit(None).cast("long")
    refused_early = (checked.filter(F.col("outcome").isNotNull()).drop("opening")
                     .withColumns({"quantity_before": nothing, "quantity_after": nothing}))
    posted = post_runs(checked.filter(F.col("outcome").isNull()).drop("outcome"), order)
    outcome = F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(INSUFFICIENT))
    return refused_early.unionByName(
        posted.select(*reqs.columns, outcome.alias("outcome"), F.col("stock_before").alias("quantity_before"),
                      F.col("stock_after").alias("quantity_after")))


def request_outcomes(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Every distinct request's outcome and the stock of its product around it."""
    return ledger_outcomes(products, requests).select(
        "seq", "product_id", "outcome", "quantity_before", "quantity_after")


def _stored(balance: Column) -> Column:
    """A balance as movement rows hold it, 32 bits wide; null where it exceeds them."""
    return balance.try_cast("int")


def accepted_movements(outcomes: DataFrame, id_col: str = "seq",
                       time_col: str = "created_at") -> DataFrame:
    """Accepted requests as ledger rows: empty reason becomes null, null actor 'web'."""
    return outcomes.filter(F.col("outcome") == ACCEPTED).select(
        F.col(id_col).alias("id"), "product_id", "kind", "quantity",
        _stored(F.col("quantity_before")).alias("quantity_before"),
        _stored(F.col("quantity_after")).alias("quantity_after"), F.nullif(F.col("reason"), F.lit("")).alias("reason"),
        F.coalesce(F.col("actor"), F.lit(DEFAULT_REQUEST_ACTOR)).alias("actor"),
        F.col(time_col).alias("created_at"))


def rejected_movements_from(outcomes: DataFrame, id_col: str = "seq") -> DataFrame:
    """Refused requests with the reason and, for overdrafts, the balance then."""
    return outcomes.filter(F.col("outcome") != ACCEPTED).select(
        F.col(id_col).alias("seq"), "product_id", F.col("outcome").alias("reject_reason"),
        F.when(F.col("outcome") == INSUFFICIENT, _stored(F.col("quantity_before"))).alias("current_quantity"),
        F.col("quantity").alias("requested_quantity"))


def closing_from(products: DataFrame, accepted: DataFrame, as_of: dt.datetime,
                 order: tuple[str, ...] = ("id",)) -> DataFrame:
    """Products after posting: the last accepted balance and ``as_of`` for moved products.

    ``order`` names the columns of ``accepted`` that tell in which order it was posted.
    """
    last = accepted.groupBy(F.col("product_id").alias("_moved_id")).agg(
        F.max_by("quantity_after", F.struct(*order)).alias("_closing"))
    joined = products.join(last, products["id"] == last["_moved_id"], "left")
    moved = F.col("_moved_id").isNotNull()
    cols = []
    for name in products.columns:
        if name == "quantity":
            cols.append(F.when(moved, F.col("_closing")).otherwise(F.col("quantity")).alias(name))
        elif name == "updated_at":
            cols.append(F.when(moved, F.lit(as_of).cast("timestamp"))
                        .otherwise(F.col("updated_at")).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def post_movements(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted movements of a batch, with balances before and after."""
    return accepted_movements(ledger_outcomes(products, requests))


def rejected_movements(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Refused requests of a batch: invalid, not_found or insufficient_stock."""
    return rejected_movements_from(ledger_outcomes(products, requests))


def closing_stock(products: DataFrame, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The product snapshot after a batch of movement requests is posted."""
    return closing_from(products, post_movements(products, requests), as_of)


def opening_movements(products: DataFrame) -> DataFrame:
    """One opening receipt per product holding stock, as an initial load writes."""
    return products.filter(F.col("quantity") > 0).select(
        F.col("id").alias("product_id"), F.lit(ENTRADA).alias("kind"), "quantity",
        F.lit(0).alias("quantity_before"), F.col("quantity").alias("quantity_after"),
        F.lit(OPENING_REASON).alias("reason"), F.lit(OPENING_ACTOR).alias("actor"))


def newest_movement(movements: DataFrame, *fields: str) -> DataFrame:
    """Per product, fields of the movement with the latest created_at, then highest id.

    A ``max_by`` aggregate, so a busy product is reduced map-side before the
    shuffle instead of being gathered into one window partition.
    """
    newest = F.struct(F.col("created_at"), F.col("id"))
    return movements.groupBy("product_id").agg(
        *[F.max_by(F.col(f), newest).alias(f) for f in fields])


def stock_ledger_drift(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Active products whose stock differs from their newest movement's balance."""
    last = newest_movement(movements, "quantity_after")
    active = products.filter(F.col("active")).select(F.col("id").alias("product_id"), "quantity")
    return (active.join(last, "product_id")
            .filter(F.col("quantity") != F.col("quantity_after"))
            .select("product_id", "quantity", F.col("quantity_after").alias("ledger_quantity"),
                    (F.col("quantity") - F.col("quantity_after")).alias("drift")))


def ledger_chain_breaks(movements: DataFrame, chunks: int | None = None) -> DataFrame:
    """Movements whose opening balance differs from the previous movement's closing one.

    Movements of a product are ordered by id.  The predecessor comes from a
    chunked lag over id ranges, so a product with most of the ledger is still
    spread over many tasks.
    """
    rows = movements.select("id", "product_id", "quantity_before", "quantity_after")
    n = chunks or default_chunks(rows)
    prev = chunked_lag(rows, ["product_id"], ["id"], ["id", "quantity_after"],
                       quantile_chunk(rows, F.col("id"), n))
    return (prev.filter(F.col("prev_id").isNotNull()
                        & (F.col("prev_quantity_after") != F.col("quantity_before")))
            .select("id", "product_id", F.col("prev_id").alias("previous_id"),
                    F.col("prev_quantity_after").alias("expected_before"), "quantity_before"))


def seq_boundaries(requests: DataFrame, pieces: int, accuracy: int = 100000) -> list[int]:
    """Cut points splitting the distinct seqs into ``pieces`` ranges of about equal size.

    A bounded-memory quantile sketch; only ``pieces - 1`` numbers reach the driver.
    """
    if pieces <= 1:
        return []
    probs = [i / pieces for i in range(1, pieces)]
    row = (distinct_requests(requests.select("seq"))
           .agg(F.percentile_approx("seq", probs, accuracy).alias("cuts")).first())
    cuts = row["cuts"] or []
    return sorted(set(int(c) for c in cuts))


def seq_range(lower: int | None, upper: int | None) -> Column:
    """Requests with lower < seq <= upper (open ends when None)."""
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col("seq") > F.lit(lower))
    if upper is not None:
        cond = cond & (F.col("seq") <= F.lit(upper))
    return cond

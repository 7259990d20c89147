"""Create products and categories straight from request bodies, in arrival order.

``replay_payloads`` applies a whole archive of bodies at once.  A later body may
name what an earlier one created, so every created record carries its place in
the archive, and a request only finds records from before its own.  Categories
depend on no other table, products on categories and movements on products,
which takes three steps however long the archive is.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import category_rules, error_list, movement_rules, product_rules
from ledgerlens.operators.changes import INSERTED, INVALID, insert_categories, insert_products
from ledgerlens.operators.ledger import ACCEPTED, ledger_outcomes
from ledgerlens.operators.ordering import number_rows
from ledgerlens.session import materialize
from ledgerlens.sources.payloads import ingest_category_payloads, ingest_movement_payloads, ingest_product_payloads

MALFORMED = "malformed"


def _checked(typed: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Typed bodies whose ``errors`` also name the rules that a well-formed body breaks."""
    errors = F.when(F.col("malformed"), F.col("errors")).otherwise(F.array_distinct(F.concat("errors", error_list(rules))))
    return materialize(typed.withColumn("errors", errors), "checked-bodies")


def _created(payloads: DataFrame, checked: DataFrame, insert: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Outcomes by payload: faulty bodies are refused, the others go to ``insert`` numbered by arrival."""
    faulty = F.col("malformed") | (F.size("errors") > 0)
    arrivals = checked.filter(~faulty).join(payloads.select("payload_id", "received_at"), "payload_id")
    numbered = materialize(number_rows(arrivals, [F.col("received_at"), F.col("payload_id")], "seq")
                           .withColumn("seq", F.col("seq").cast("long")), "arrivals")
    refused = checked.filter(faulty).select(
        "payload_id", F.when(F.col("malformed"), MALFORMED).otherwise(INVALID).alias("outcome"))
    return (insert(numbered).join(numbered.select("seq", "payload_id"), "seq").drop("seq")
            .unionByName(refused, allowMissingColumns=True))


def create_products(products: DataFrame, categories: DataFrame, api_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome and stored values of every product body, and the bodies to set aside with their errors."""
    payloads = api_payloads.filter(F.col("entity") == "product").distinct()
    checked = _checked(ingest_product_payloads(payloads), product_rules())
    as_requests = lambda rows: rows.withColumns({"op": F.lit("insert"), "id": F.lit(None).cast("long")})
    created = _created(payloads, checked, lambda rows: insert_products(products, categories, as_requests(rows)))
    columns = ["payload_id", "outcome", "id", "code", "name", "description", "category_id", "unit", "quantity",
               "min_quantity", "unit_cost", "location"]
    named = created.withColumn("name", F.when(F.col("id").isNotNull(), F.col("name")))
    return named.select(columns), quarantined(payloads, checked)


def create_categories(categories: DataFrame, api_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of every category body, and the bodies to set aside with their errors."""
    payloads = api_payloads.filter(F.col("entity") == "category").distinct()
    checked = _checked(ingest_category_payloads(payloads), category_rules())
    created = _created(payloads, checked, lambda rows: insert_categories(categories, rows))
    return created.select("payload_id", "outcome", "id", "name", "color"), quarantined(payloads, checked)


def quarantined(payloads: DataFrame, checked: DataFrame) -> DataFrame:
    faulty = checked.filter(F.col("malformed") | (F.size("errors") > 0))
    return payloads.join(faulty.select("payload_id", "malformed", "errors"), "payload_id")


class Replay(NamedTuple):
    """What an archive of bodies leads to.

    ``outcomes`` has one row per payload; ``categories``, ``products`` and
    ``movements`` the outcomes of each kind's well-formed bodies, and
    ``quarantine`` the others with their errors.
    """

    outcomes: DataFrame
    categories: DataFrame
    products: DataFrame
    movements: DataFrame
    quarantine: DataFrame


def replay_payloads(categories: DataFrame, products: DataFrame, api_payloads: DataFrame) -> Replay:
    """Apply all bodies in the order of ``received_at``, then ``payload_id``, each seeing the earlier ones.

    Identical payloads count once.  ``outcomes`` gives ``payload_id``,
    ``entity``, ``outcome``, ``record_id`` (the created record, or the product
    of an accepted movement) and ``quantity_after`` (that product's stock).
    """
    payloads = api_payloads.distinct()
    arrivals = number_rows(payloads.select("payload_id", "received_at"), [F.col("received_at"), F.col("payload_id")], "seq")
    arrivals = materialize(arrivals.withColumn("seq", F.col("seq").cast("long")), "arrivals")
    kinds = [("category", ingest_category_payloads, category_rules()), ("product", ingest_product_payloads, product_rules()),
             ("movement", ingest_movement_payloads, movement_rules())]
    checked = {kind: _checked(ingest(payloads), rules) for kind, ingest, rules in kinds}
    faulty = F.col("malformed") | (F.size("errors") > 0)
    sound = {kind: rows.filter(~faulty).drop("malformed", "errors").join(arrivals, "payload_id") for kind, rows in checked.items()}

    added = materialize(insert_categories(categories, sound["category"]), "replayed-categories")
    new = added.filter(F.col("outcome") == INSERTED).select("id", F.col("seq").alias("created"))
    known = categories.select("id", F.lit(None).cast("long").alias("created")).unionByName(new)

    as_requests = sound["product"].drop("received_at").withColumns({"op": F.lit("insert"), "id": F.lit(None).cast("long")})
    listed = materialize(insert_products(products, known, as_requests, "created"), "replayed-products")
    stock = (products.select("id", "quantity", "active", F.lit(None).cast("long").alias("created"))
             .unionByName(listed.filter(F.col("outcome") == INSERTED)
                          .select("id", "quantity", F.lit(True).alias("active"), F.col("seq").alias("created"))))
    moved = materialize(ledger_outcomes(stock, sound["movement"], "payload_id", ["seq"], "created"), "replayed-movements")

    nothing = F.lit(None).cast("long")
    accepted = F.col("outcome") == ACCEPTED
    results = (added.select("seq", "outcome", F.col("id").alias("record_id"), nothing.alias("quantity_after"))
               .unionByName(listed.select("seq", "outcome", "id", F.when(F.col("id").isNotNull(), F.col("quantity").cast("long"))).toDF(
                   "seq", "outcome", "record_id", "quantity_after"))
               .unionByName(moved.select("seq", "outcome", F.when(accepted, F.col("product_id")).alias("record_id"),
                                         F.when(accepted, F.col("quantity_after")).alias("quantity_after"))))
    refused = checked["category"].select("payload_id", "malformed", "errors")
    for kind in ("product", "movement"):
        refused = refused.unionByName(checked[kind].select("payload_id", "malformed", "errors"))
    refused = refused.filter(faulty)
    entities = payloads.select("payload_id", "entity")
    outcomes = (results.join(arrivals, "seq").select("payload_id", "outcome", "record_id", "quantity_after")
                .unionByName(refused.select("payload_id", F.when(F.col("malformed"), MALFORMED).otherwise(INVALID).alias("outcome"),
                                            nothing.alias("record_id"), nothing.alias("quantity_after")))
                .join(entities, "payload_id").select("payload_id", "entity", "outcome", "record_id", "quantity_after"))
    return Replay(outcomes, added, listed, moved, payloads.join(refused, "payload_id"))

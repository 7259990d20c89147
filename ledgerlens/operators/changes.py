"""Catalog changes applied as batches of requests ordered by ``seq``.

An online system applies one request at a time under a row lock.  Here a
whole batch is resolved with set operations: a refusal becomes an outcome
row instead of an error, and the effect of earlier requests on later ones
(taken codes, deactivations, superseded updates) is expressed with keyed
aggregates and joins rather than a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import DEFAULT_COLOR, category_rules, is_valid, product_rules
from ledgerlens.operators.ledger import distinct_requests
from ledgerlens.operators.ordering import broadcast_if_small, number_rows
from ledgerlens.operators.quality import product_defaults
from ledgerlens.session import materialize

INSERTED, INVALID, NOT_FOUND = "inserted", "invalid", "not_found"
UPDATED, SUPERSEDED, DEACTIVATED = "updated", "superseded", "deactivated"
UNKNOWN_CATEGORY, DUPLICATE_CODE, DUPLICATE_INACTIVE = (
    "unknown_category", "duplicate_code", "duplicate_inactive_code")
DUPLICATE_NAME = "duplicate_name"

UPDATE_FIELDS = ["name", "description", "category_id", "unit", "min_quantity", "unit_cost",
                 "location"]
INSERT_VALUE_FIELDS = ["code", "category_id", "unit", "quantity", "min_quantity", "unit_cost",
                       "description", "location"]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _ranked_ids(rows: DataFrame, base: DataFrame, flag: str) -> DataFrame:
    """Ids for accepted rows: highest existing id plus the rank among accepted by seq."""
    accepted = number_rows(rows.filter(F.col(flag)).select("seq"), [F.col("seq")], "_rank")
    top = base.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint")).alias("_top")).scalar()
    return accepted.select("seq", (top + F.col("_rank")).cast("bigint").alias("id"))


# -- categories --------------------------------------------------------------------------

def _like_escape_fix(col: Column) -> Column:
    """Keep a backslash with the wildcard or backslash that it escapes; drop any other."""
    return F.regexp_replace(col, r"(\\[%_\\])|\\", "$1")


def _pattern_hits(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Requests whose name, read as a LIKE pattern, matches a stored name.

    A stored name must hold the longest piece that the pattern fixes, so the
    first three letters of that piece lead to the candidates.  Only patterns
    without such a piece are compared with all names.
    """
    pattern = F.lower(_like_escape_fix(F.col("name")))
    pieces = F.split(F.regexp_replace(pattern, r"\\[%_\\]", "%"), "[%_]")
    longest = F.array_max(F.transform(pieces, lambda p: F.struct(F.length(p).alias("n"), p.alias("piece"))))["piece"]
    read = requests.withColumns({"_pattern": pattern, "_gram": F.substring(longest, 1, 3)})
    fixed = F.length("_gram") == 3
    grams = stored.filter(F.length("_stored") >= 3).select("_stored", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("_stored") - 2), lambda i: F.substring(F.col("_stored"), i, 3)))).alias("_held"))
    matches = F.expr("_stored LIKE _pattern")
    return (read.filter(fixed).join(grams, (F.col("_gram") == F.col("_held")) & matches, "left_semi")
            .unionByName(read.filter(~fixed).join(broadcast_if_small(stored), matches, "left_semi"))
            .drop("_pattern", "_gram"))


def insert_categories(categories: DataFrame, category_requests: DataFrame) -> DataFrame:
    """Outcome of each category request: inserted, invalid or duplicate_name.

    A valid name is a duplicate when, read as a case-insensitive LIKE pattern,
    it matches a stored name, or its lower-cased form equals that of an earlier
    inserted request.  Names without wildcards match by an equi-join on the
    lower-cased name; the others are looked up by three letters that they fix.
    """
    reqs = category_requests.select(
        "seq", "name", F.coalesce(F.col("color"), F.lit(DEFAULT_COLOR)).alias("color"),
        is_valid(category_rules()).alias("_valid"))
    stored = categories.select(F.lower(F.col("name")).alias("_stored"))
    valid = reqs.filter(F.col("_valid"))
    wild = F.col("name").contains("%") | F.col("name").contains("_") | F.col("name").contains("\\")
    plain_hits = (valid.filter(~wild)
                  .join(stored.distinct(), F.lower(F.col("name")) == F.col("_stored"), "left_semi"))
    wild_hits = _pattern_hits(valid.filter(wild), stored.distinct())
    taken = plain_hits.unionByName(wild_hits).select(F.col("seq").alias("_taken_seq"))
    fresh = (valid.join(taken, valid["seq"] == taken["_taken_seq"], "left_anti")
             .groupBy(F.lower(F.col("name")).alias("_lname"))
             .agg(F.min("seq").alias("_first_seq")))
    classified = (reqs.join(taken, reqs["seq"] == taken["_taken_seq"], "left")
                  .join(fresh, reqs["seq"] == fresh["_first_seq"], "left")
                  .withColumn("outcome", F.when(~F.col("_valid"), F.lit(INVALID))
                              .when(F.col("_first_seq").isNotNull(), F.lit(INSERTED))
                              .otherwise(F.lit(DUPLICATE_NAME)))
                  .withColumn("_ins", F.col("outcome") == INSERTED))
    ids = _ranked_ids(classified, categories, "_ins").withColumnRenamed("seq", "_id_seq")
    out = classified.join(ids, classified["seq"] == ids["_id_seq"], "left")
    ins = F.col("_ins")
    return out.select("seq", "outcome", "id", F.when(ins, F.col("name")).alias("name"),
                      F.when(ins, F.col("color")).alias("color"))


def category_snapshot_after_insert(categories: DataFrame, outcomes: DataFrame,
                                   as_of: dt.datetime) -> DataFrame:
    """The categories table with the inserted rows appended."""
    new = outcomes.filter(F.col("outcome") == INSERTED).select(
        "id", "name", "color", _ts(as_of).alias("created_at"), _ts(as_of).alias("updated_at"))
    return categories.unionByName(new)


def delete_categories(categories: DataFrame, products: DataFrame, ids: list[int],
                      as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Remove categories; their products lose the category.

    Returns (changed products: id, old_category_id, category_id, updated_at;
    the categories snapshot without the removed rows).
    """
    gone = F.col("category_id").isin(ids)
    changed = products.filter(gone).select(
        "id", F.col("category_id").alias("old_category_id"),
        F.lit(None).cast("bigint").alias("category_id"), _ts(as_of).alias("updated_at"))
    kept = categories.filter(~F.col("id").isin(ids))
    return changed, kept


def products_after_category_delete(products: DataFrame, ids: list[int],
                                   as_of: dt.datetime) -> DataFrame:
    gone = F.col("category_id").isin(ids)
    return products.select(*[
        (F.when(gone, F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "category_id"
         else F.when(gone, _ts(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at"
         else F.col(c)) for c in products.columns])


# -- products ----------------------------------------------------------------------------

def _requests_of(product_requests: DataFrame, op: str) -> DataFrame:
    return distinct_requests(product_requests.filter(F.col("op") == op))


def _stored_values(rows: DataFrame) -> DataFrame:
    d = product_defaults(rows)
    keep = [c for c in rows.columns if c not in d]
    return rows.select(*keep, *[v.alias(k) for k, v in d.items()])


def insert_products(products: DataFrame, categories: DataFrame,
                    product_requests: DataFrame, created: str | None = None) -> DataFrame:
    """Outcome and stored values of each insert request of a batch.

    ``created`` may name a column of ``categories`` that tells at which ``seq``
    a category came to be (null: before all requests); earlier requests don't
    know it.

    Acceptance does not depend on other requests of the batch except earlier
    inserts of the same code, so the outcome is: invalid, unknown_category,
    duplicate_code (an active product or an earlier inserted request holds the
    code), duplicate_inactive_code, else inserted.
    """
    reqs = _stored_values(_requests_of(product_requests, "insert")
                          .withColumn("_valid", is_valid(product_rules())).drop("id"))
    cats = categories.select(F.col("id").alias("_cat"), (F.col(created) if created else F.lit(None)).alias("_created"))
    known = F.col("_created").isNull() | (F.col("_created") < F.col("seq"))
    holders = products.groupBy(F.col("code").alias("_held")).agg(
        F.max(F.col("active").cast("int")).alias("_held_active"))
    j = (reqs.join(cats, (F.col("category_id") == F.col("_cat")) & known, "left")
         .join(holders, reqs["code"] == holders["_held"], "left"))
    unknown = F.col("category_id").isNotNull() & F.col("_cat").isNull()
    eligible = F.col("_valid") & ~unknown & F.col("_held").isNull()
    j = j.withColumn("_eligible", eligible)
    first = (j.filter(F.col("_eligible")).groupBy(F.col("code").alias("_fcode"))
             .agg(F.min("seq").alias("_first_seq")))
    j = j.join(first, j["seq"] == first["_first_seq"], "left")
    outcome = (F.when(~F.col("_valid"), F.lit(INVALID))
               .when(unknown, F.lit(UNKNOWN_CATEGORY))
               .when((F.col("_held_active") == 1) | (F.col("_held").isNull()
                                                     & F.col("_first_seq").isNull()),
                     F.lit(DUPLICATE_CODE))
               .when(F.col("_held").isNotNull(), F.lit(DUPLICATE_INACTIVE))
               .otherwise(F.lit(INSERTED)))
    j = j.withColumn("outcome", outcome).withColumn("_ins", F.col("outcome") == INSERTED)
    ids = _ranked_ids(j, products, "_ins").withColumnRenamed("seq", "_id_seq")
    out = j.join(ids, j["seq"] == ids["_id_seq"], "left")
    return out.select("seq", "outcome", F.col("id"),
                      *[F.when(F.col("_ins"), F.col(c)).alias(c) for c in INSERT_VALUE_FIELDS],
                      "name")


def update_products(products: DataFrame, categories: DataFrame,
                    product_requests: DataFrame) -> DataFrame:
    """Outcome of each update request; the last valid update of a product wins."""
    reqs = _stored_values(_requests_of(product_requests, "update")
                          .withColumn("_valid", is_valid(product_rules()) & F.col("id").isNotNull()))
    active = products.filter(F.col("active")).select(F.col("id").alias("_active_id"))
    cats = categories.select(F.col("id").alias("_cat"))
    j = (reqs.join(active, reqs["id"] == active["_active_id"], "left")
         .join(cats, reqs["category_id"] == cats["_cat"], "left"))
    unknown = F.col("category_id").isNotNull() & F.col("_cat").isNull()
    pre = (F.when(~F.col("_valid"), F.lit(INVALID))
           .when(F.col("_active_id").isNull(), F.lit(NOT_FOUND))
           .when(unknown, F.lit(UNKNOWN_CATEGORY)))
    j = j.withColumn("_pre", pre)
    last = (j.filter(F.col("_pre").isNull()).groupBy(F.col("id").alias("_uid"))
            .agg(F.max("seq").alias("_last_seq")))
    j = j.join(last, j["seq"] == last["_last_seq"], "left")
    outcome = F.coalesce(F.col("_pre"), F.when(F.col("_last_seq").isNotNull(), F.lit(UPDATED))
                         .otherwise(F.lit(SUPERSEDED)))
    j = j.withColumn("outcome", outcome)
    upd = F.col("outcome") == UPDATED
    return j.select("seq", "id", "outcome", *[F.when(upd, F.col(c)).alias(c) for c in UPDATE_FIELDS])


def deactivate_products(products: DataFrame, product_requests: DataFrame) -> DataFrame:
    """Outcome of each delete request: the first delete of an active product deactivates it."""
    reqs = _requests_of(product_requests, "delete").select("seq", "id")
    active = products.filter(F.col("active")).select(F.col("id").alias("_active_id"))
    hits = reqs.join(active, reqs["id"] == active["_active_id"])
    first = hits.groupBy("_active_id").agg(F.min("seq").alias("_first_seq"))
    return (reqs.join(first, reqs["seq"] == first["_first_seq"], "left")
            .select("seq", "id", F.when(F.col("_first_seq").isNotNull(), F.lit(DEACTIVATED))
                    .otherwise(F.lit(NOT_FOUND)).alias("outcome")))


def resolve_product_changes(products: DataFrame, categories: DataFrame, product_requests: DataFrame,
                            insert_outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve a mixed batch of inserts, updates and deletes in seq order.

    Returns (inserted rows with their new ids; every update and delete request
    with its outcome, ``id``, ``action`` and, for updates, the field values).
    A product is alive from its creation (always, for a stored active product;
    the insert's seq for a new one) to its first later delete.  An update or
    delete counts only inside that span; others don't find the product.
    ``insert_outcomes`` may pass the batch's already computed (or written)
    ``insert_products`` result.
    """
    if insert_outcomes is None:
        insert_outcomes = insert_products(products, categories, product_requests)
    inserted = insert_outcomes.filter(F.col("outcome") == INSERTED)
    born = (products.filter(F.col("active")).select("id", F.lit(None).cast("bigint").alias("_born"))
            .unionByName(inserted.select("id", F.col("seq").alias("_born"))))
    after_birth = F.col("_born").isNull() | (F.col("seq") > F.col("_born"))

    deletes = _requests_of(product_requests, "delete").select("seq", "id")
    deaths = (deletes.join(born, "id").filter(after_birth)
              .groupBy("id").agg(F.min("seq").alias("_death")))
    lives = born.join(deaths, "id", "left").withColumnRenamed("id", "_id")

    cats = categories.select(F.col("id").alias("_cat"))
    updates = _stored_values(_requests_of(product_requests, "update")
                             .withColumn("_valid", is_valid(product_rules()) & F.col("id").isNotNull()))
    found = F.col("_id").isNotNull() & after_birth & (F.col("_death").isNull() | (F.col("seq") < F.col("_death")))
    unknown = F.col("category_id").isNotNull() & F.col("_cat").isNull()
    refusal = F.when(~F.col("_valid"), INVALID).when(~found, NOT_FOUND).when(unknown, UNKNOWN_CATEGORY)
    judged = (updates.join(lives, updates["id"] == lives["_id"], "left")
              .join(cats, updates["category_id"] == cats["_cat"], "left")
              .select("seq", "id", F.lit("update").alias("action"), refusal.alias("outcome"), *UPDATE_FIELDS))
    first_delete = deaths.select(F.col("_death").alias("_seq"))
    judged_deletes = deletes.join(first_delete, F.col("seq") == F.col("_seq"), "left").select(
        "seq", "id", F.lit("delete").alias("action"),
        F.when(F.col("_seq").isNotNull(), DEACTIVATED).otherwise(NOT_FOUND).alias("outcome"),
        *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in UPDATE_FIELDS])
    # Several readers plan over the result (snapshot, images, outcomes); cut the
    # lineage once so the request resolution runs once.
    judged = materialize(judged.unionByName(judged_deletes), "product-changes")
    last = (judged.filter(F.col("outcome").isNull()).groupBy(F.col("id").alias("_uid"))
            .agg(F.max("seq").alias("_last")))
    applied = F.when(F.col("seq") == F.col("_last"), UPDATED).otherwise(SUPERSEDED)
    return inserted, (judged.join(last, judged["id"] == last["_uid"], "left")
                      .withColumn("outcome", F.coalesce("outcome", applied)).drop("_uid", "_last"))


def applied_changes(requests: DataFrame) -> DataFrame:
    """The requests of ``resolve_product_changes`` that changed a product, in effect at their seq."""
    return requests.filter(F.col("outcome").isin(UPDATED, SUPERSEDED, DEACTIVATED)).drop("outcome")


def product_change_events(products: DataFrame, categories: DataFrame, product_requests: DataFrame,
                          insert_outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Inserted rows of a mixed batch with their new ids, and its applied updates and deletes."""
    inserted, requests = resolve_product_changes(products, categories, product_requests, insert_outcomes)
    return inserted, applied_changes(requests)


def apply_product_changes(products: DataFrame, categories: DataFrame, product_requests: DataFrame,
                          as_of: dt.datetime, resolved: tuple[DataFrame, DataFrame] | None = None
                          ) -> DataFrame:
    """The products snapshot after a batch of inserts, updates and deletes.

    ``resolved`` may pass the batch's ``product_change_events`` result.
    """
    inserted, events = resolved or product_change_events(products, categories, product_requests)
    new_rows = inserted.select(
        "id", "code", "name", "description", "category_id", "unit", "quantity", "min_quantity",
        "unit_cost", "location", F.lit(True).alias("active"), _ts(as_of).alias("created_at"),
        _ts(as_of).alias("updated_at"))
    base = products.unionByName(new_rows)
    upd = events.filter(F.col("action") == "update")
    last_update = upd.groupBy(F.col("id").alias("_uid")).agg(
        F.max_by(F.struct(*[F.col(c) for c in UPDATE_FIELDS]), F.col("seq")).alias("_u"))
    deleted = events.filter(F.col("action") == "delete").select(F.col("id").alias("_did"))
    j = (base.join(last_update, base["id"] == last_update["_uid"], "left")
         .join(deleted, base["id"] == deleted["_did"], "left"))
    has_upd, has_del = F.col("_uid").isNotNull(), F.col("_did").isNotNull()
    cols = []
    for c in products.columns:
        if c in UPDATE_FIELDS:
            cols.append(F.when(has_upd, F.col("_u")[c]).otherwise(F.col(c)).alias(c))
        elif c == "active":
            cols.append((F.col("active") & ~has_del).alias(c))
        elif c == "updated_at":
            cols.append(F.when(has_upd | has_del, _ts(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def apply_updates(table: DataFrame, changes_df: DataFrame, key: str, as_of: dt.datetime) -> DataFrame:
    """Keyed update of a table: matched rows take the changed columns and ``updated_at = as_of``.

    ``changes_df`` holds the key and any subset of the table's other columns,
    one row per key.  Every matched row is stamped, changed or not, as a
    row-level update stamp does; unmatched rows are unchanged.
    """
    changed_cols = [c for c in changes_df.columns if c != key]
    ch = changes_df.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in changed_cols])
    j = table.join(ch, table[key] == ch["_key"], "left")
    matched = F.col("_key").isNotNull()
    cols = []
    for c in table.columns:
        if c in changed_cols:
            cols.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(matched, _ts(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def stamp_updated_rows(products: DataFrame, product_requests: DataFrame,
                       as_of: dt.datetime) -> DataFrame:
    """Stamp updated_at on every product named by an update or delete request."""
    matched = (product_requests.filter(F.col("op").isin("update", "delete") & F.col("id").isNotNull())
               .select(F.col("id").alias("_mid")).distinct())
    j = products.join(matched, products["id"] == matched["_mid"], "left")
    return j.select("id", "code", "quantity", "active",
                    F.when(F.col("_mid").isNotNull(), _ts(as_of)).otherwise(F.col("updated_at"))
                    .alias("updated_at"))


def purge_products(products: DataFrame, movements: DataFrame, purge_ids: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Hard-delete products in ``purge_ids`` (a one-column DataFrame of ids) and their movements.

    Returns (remaining products, remaining movements).
    """
    ids = purge_ids.select(F.col(purge_ids.columns[0]).alias("_purge_id")).distinct()
    kept_products = products.join(ids, products["id"] == ids["_purge_id"], "left_anti")
    kept_movements = movements.join(ids, movements["product_id"] == ids["_purge_id"], "left_anti")
    return kept_products, kept_movements


def load_if_absent(target: DataFrame, rows: DataFrame, key: str, order: str) -> DataFrame:
    """Rows whose natural ``key`` is not in ``target`` yet, the first by ``order`` per key.

    An anti join and a keyed minimum; appending the result and running the
    load again on its own output appends nothing.
    """
    held = target.select(F.col(key).alias("_held")).distinct()
    fresh = rows.filter(F.col(key).isNotNull()).join(held, F.col(key) == F.col("_held"), "left_anti")
    first = fresh.groupBy(F.col(key).alias("_k")).agg(F.min(order).alias("_first"))
    return fresh.join(first, (F.col(key) == F.col("_k")) & (F.col(order) == F.col("_first"))) \
        .drop("_k", "_first")


def load_products_if_absent(products: DataFrame, product_requests: DataFrame) -> DataFrame:
    """Insert candidates whose code is not in the catalog yet, lowest seq per code."""
    cands = distinct_requests(product_requests).filter(F.col("op") == "insert")
    return load_if_absent(products, cands, "code", "seq").select("seq", "code")


def loaded_products(products: DataFrame, kept: DataFrame, product_requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The ``kept`` rows of a load as product rows: new ids in seq order, defaults for missing values.

    A product without a name takes its code, as every product row has a name.
    """
    rows = _stored_values(_requests_of(product_requests, "insert").drop("id").join(kept.select("seq"), "seq"))
    ids = _ranked_ids(rows.withColumn("_kept", F.lit(True)), products, "_kept")
    return rows.join(ids, "seq").withColumns({
        "name": F.coalesce("name", "code"), "active": F.lit(True), "created_at": _ts(as_of), "updated_at": _ts(as_of),
    }).select(products.columns)

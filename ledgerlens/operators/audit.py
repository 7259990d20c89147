"""Audit records with JSON row images, and readers of the audit log.

Images use the stored column names of the source system (``codigo``,
``quantidade``, ...), so audit rows written here line up with those already
in the log.  Null fields are written as JSON null, not omitted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.changes import (UPDATE_FIELDS, apply_product_changes, insert_categories,
                                          product_change_events)
from ledgerlens.operators.ledger import ledger_outcomes, accepted_movements
from ledgerlens.operators.ordering import chunked_lag, default_chunks, number_rows, quantile_chunk
from ledgerlens.session import materialize

PRODUCTS_TABLE, CATEGORIES_TABLE = "produtos", "categorias"
# Keeps the record ids of stock postings apart from those of product requests with the same seq.
POSTINGS = "movimentos"
# Stored product columns and their names inside audit images.
PRODUCT_IMAGE_KEYS = [("id", "id"), ("code", "codigo"), ("name", "nome"),
                      ("description", "descricao"), ("category_id", "categoria_id"),
                      ("unit", "unidade"), ("quantity", "quantidade"),
                      ("min_quantity", "qtd_minima"), ("unit_cost", "preco_custo"),
                      ("location", "localizacao"), ("active", "ativo"),
                      ("created_at", "criado_em"), ("updated_at", "atualizado_em")]
# Stored category columns and their names inside audit images.
CATEGORY_IMAGE_KEYS = [("id", "id"), ("name", "nome"), ("color", "cor"),
                       ("created_at", "criado_em"), ("updated_at", "atualizado_em")]
AUDIT_COLUMNS = ["id", "table_name", "record_id", "action", "old_data", "new_data", "actor",
                 "ip_address", "user_agent", "created_at"]
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def iso_timestamp(col: Column) -> Column:
    """A timestamp as the log writes it: 2026-03-31T00:00:00.000000+00:00 (UTC)."""
    return F.concat(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def row_image(keys: list[tuple[str, str]], prefix: str = "") -> Column:
    """A JSON object of a row, keys renamed, timestamps in the log's format."""
    fields = []
    for col, key in keys:
        c = F.col(prefix + col)
        if key in ("criado_em", "atualizado_em"):
            c = iso_timestamp(c)
        fields.append(c.alias(key))
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def _audit_id(table: str, record: Column, seq: Column) -> Column:
    return F.xxhash64(F.lit(table), record, seq)


def audit_categories(categories: DataFrame, category_requests: DataFrame, as_of: dt.datetime,
                     actor: str) -> DataFrame:
    """One INSERT record per category inserted by a batch of category requests."""
    inserted = insert_categories(categories, category_requests).filter(
        F.col("outcome") == "inserted").withColumn("created_at", _ts(as_of)) \
        .withColumn("updated_at", _ts(as_of))
    return inserted.select(
        F.lit(CATEGORIES_TABLE).alias("table_name"), F.col("id").alias("record_id"),
        F.lit("INSERT").alias("action"), F.lit(None).cast("string").alias("old_data"),
        row_image(CATEGORY_IMAGE_KEYS).alias("new_data"), F.lit(actor).alias("actor"),
        _ts(as_of).alias("created_at"))


def audit_products(products: DataFrame, categories: DataFrame, product_requests: DataFrame,
                   movement_requests: DataFrame, as_of: dt.datetime, actor: str) -> DataFrame:
    """Audit records for every product change and stock posting of a batch.

    Catalog changes (inserts, updates, deactivations) come first, in seq order,
    then one UPDATE per accepted stock posting.  Postings meet the catalog that
    the changes leave, so every record starts from the image that the product's
    record before it ends with.
    """
    created, applied = product_change_events(products, categories, product_requests)
    resolved = materialize(created, "created-products"), materialize(applied, "applied-changes")
    changed = materialize(apply_product_changes(products, categories, product_requests, as_of, resolved), "changed-products")
    posted = accepted_movements(ledger_outcomes(changed, movement_requests))
    return (audit_product_changes(products, categories, product_requests, as_of, actor, resolved)
            .unionByName(audit_postings(changed, posted, as_of, actor)))


def audit_product_changes(products: DataFrame, categories: DataFrame, product_requests: DataFrame,
                          as_of: dt.datetime, actor: str,
                          resolved: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """INSERT and UPDATE records for the catalog changes of a batch.

    Each UPDATE's old image is the product's previous version (the stored row,
    or the image left by its previous change in the batch), paired with ``lag``
    over the product's events in seq order.
    """
    inserted, events = resolved or product_change_events(products, categories, product_requests)
    stamp = _ts(as_of)
    ins_rows = inserted.select(
        "seq", "id", "code", "name", "description", "category_id", "unit", "quantity",
        "min_quantity", "unit_cost", "location", F.lit(True).alias("active"),
        stamp.alias("created_at"), stamp.alias("updated_at"))
    base = products.unionByName(ins_rows.drop("seq"))
    # A deactivation is a product's last event; it keeps the fields of the
    # product's last update in the batch, if any.
    last_update = (events.filter(F.col("action") == "update").groupBy(F.col("id").alias("_uid"))
                   .agg(F.max_by(F.struct(*[F.col(c) for c in UPDATE_FIELDS]), "seq").alias("_u")))
    ev = (events.alias("e").join(base.alias("b"), F.col("e.id") == F.col("b.id"))
          .join(last_update, F.col("e.id") == F.col("_uid"), "left"))
    state_cols = []
    for col, _ in PRODUCT_IMAGE_KEYS:
        if col in UPDATE_FIELDS:
            c = (F.when(F.col("e.action") == "update", F.col(f"e.{col}"))
                 .when(F.col("_uid").isNotNull(), F.col("_u")[col]).otherwise(F.col(f"b.{col}")))
        elif col == "active":
            c = F.col("e.action") != "delete"
        elif col == "updated_at":
            c = stamp
        elif col == "id":
            c = F.col("b.id")
        else:
            c = F.col(f"b.{col}")
        state_cols.append(c.alias(col))
    states = ev.select(F.col("e.seq").alias("seq"), *state_cols)
    images = (states.select("seq", "id", row_image(PRODUCT_IMAGE_KEYS).alias("_new"),
                            F.lit("UPDATE").alias("action"))
              .unionByName(ins_rows.select("seq", "id", row_image(PRODUCT_IMAGE_KEYS).alias("_new"),
                                           F.lit("INSERT").alias("action"))))
    stored_images = products.select(F.col("id").alias("_sid"),
                                    row_image(PRODUCT_IMAGE_KEYS).alias("_stored"))
    # chunks of the batch's seq range, cut once on the request table
    chunk = quantile_chunk(product_requests, F.col("seq"), default_chunks(product_requests))
    changes = (chunked_lag(images, ["id"], ["seq"], ["_new"], chunk)
               .join(stored_images, F.col("id") == F.col("_sid"), "left")
               .select("seq", "id",
                       F.when(F.col("action") == "UPDATE", F.coalesce("prev__new", "_stored"))
                       .alias("old_data"),
                       F.col("_new").alias("new_data"), "action"))
    return _audit_rows(changes, as_of, actor)


def _posting_images(products: DataFrame, accepted: DataFrame, stamp: Column,
                    order: tuple[str, ...]) -> DataFrame:
    """Old and new product images of each accepted movement: quantity and stamp change.

    Only a product's first movement, in ``order``, finds the stored stamp.
    """
    first = accepted.groupBy(F.col("product_id").alias("_first_of")).agg(F.min(F.struct(*order)).alias("_first"))
    start = products.join(first, products["id"] == first["_first_of"]).alias("p")
    moves = accepted.alias("m").join(start, F.col("m.product_id") == F.col("p.id"))
    is_first = F.struct(*[F.col(f"m.{c}").alias(c) for c in order]) == F.col("p._first")
    before = {"quantity": F.col("m.quantity_before"),
              "updated_at": F.when(is_first, F.col("p.updated_at")).otherwise(stamp)}
    old_cols = [before.get(c, F.col(f"p.{c}")).alias("old_" + c) for c, _ in PRODUCT_IMAGE_KEYS]
    new_cols = [(F.col("m.quantity_after") if c == "quantity"
                 else stamp if c == "updated_at" else F.col(f"p.{c}")).alias("new_" + c)
                for c, _ in PRODUCT_IMAGE_KEYS]
    return (moves.select(F.col("m.id").alias("seq"), F.col("p.id").alias("id"), *old_cols, *new_cols)
            .select("seq", "id", row_image(PRODUCT_IMAGE_KEYS, "old_").alias("old_data"),
                    row_image(PRODUCT_IMAGE_KEYS, "new_").alias("new_data"),
                    F.lit("UPDATE").alias("action")))


def audit_postings(products: DataFrame, accepted: DataFrame, as_of: dt.datetime,
                   actor: str, order: tuple[str, ...] = ("id",)) -> DataFrame:
    """One product UPDATE record per accepted movement, posted in ``order``."""
    rows = _posting_images(products, accepted, _ts(as_of), order)
    return _audit_rows(rows, as_of, actor, POSTINGS)


def _audit_rows(rows: DataFrame, as_of: dt.datetime, actor: str, source: str = PRODUCTS_TABLE) -> DataFrame:
    return rows.select(
        _audit_id(source, F.col("id"), F.col("seq")).alias("id"),
        F.lit(PRODUCTS_TABLE).alias("table_name"), F.col("id").alias("record_id"), "action",
        "old_data", "new_data", F.lit(actor).alias("actor"),
        F.lit(None).cast("string").alias("ip_address"), F.lit(None).cast("string").alias("user_agent"),
        _ts(as_of).alias("created_at"), F.col("seq").alias("request_seq"))


def audit_snapshot_diff(before: DataFrame, after: DataFrame, touched: DataFrame, table_name: str,
                        as_of: dt.datetime, actor: str) -> DataFrame:
    """Audit records for the ``touched`` ids (a one-column DataFrame) between two snapshots.

    A full outer join on id: present only after is an INSERT, only before a
    DELETE, both an UPDATE, which is written even when nothing but the stamp
    changed, as a row-level trigger does.  Images use the stored column names.
    """
    keys = PRODUCT_IMAGE_KEYS if table_name == PRODUCTS_TABLE else CATEGORY_IMAGE_KEYS
    ids = touched.select(F.col(touched.columns[0]).alias("_tid")).distinct()
    b = before.join(ids, before["id"] == ids["_tid"], "left_semi").select(
        F.col("id").alias("_bid"), row_image(keys).alias("old_data"))
    a = after.join(ids, after["id"] == ids["_tid"], "left_semi").select(
        F.col("id").alias("_aid"), row_image(keys).alias("new_data"))
    j = b.join(a, b["_bid"] == a["_aid"], "full_outer")
    record = F.coalesce(F.col("_aid"), F.col("_bid"))
    action = (F.when(F.col("_bid").isNull(), F.lit("INSERT"))
              .when(F.col("_aid").isNull(), F.lit("DELETE")).otherwise(F.lit("UPDATE")))
    return j.select(
        _audit_id(table_name, record, F.lit(0).cast("bigint")).alias("id"),
        F.lit(table_name).alias("table_name"), record.alias("record_id"), action.alias("action"),
        "old_data", "new_data", F.lit(actor).alias("actor"),
        F.lit(None).cast("string").alias("ip_address"), F.lit(None).cast("string").alias("user_agent"),
        _ts(as_of).alias("created_at"))


def audit_changed_fields(audit_log: DataFrame) -> DataFrame:
    """For each UPDATE with both images, the keys whose values changed.

    Values compare as JSON values: numbers by value, text exactly, and a key
    present on one side only counts as changed.  ``noop`` marks records where
    nothing but the update stamp changed.
    """
    upd = audit_log.filter((F.col("action") == "UPDATE") & F.col("old_data").isNotNull()
                           & F.col("new_data").isNotNull())
    o = F.from_json(F.col("old_data"), "map<string,variant>")
    n = F.from_json(F.col("new_data"), "map<string,variant>")
    parsed = upd.select("id", "table_name", "record_id", o.alias("o"), n.alias("n"))
    numeric = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]

    def is_number(v):
        t = F.schema_of_variant(v)
        return t.isin(numeric) | t.startswith("DECIMAL")

    def differs(k):
        ov, nv = F.element_at(F.col("o"), k), F.element_at(F.col("n"), k)
        both_numbers = is_number(ov) & is_number(nv)
        same = F.when(both_numbers, F.try_variant_get(ov, "$", "double")
                      == F.try_variant_get(nv, "$", "double")) \
            .otherwise(F.to_json(ov) == F.to_json(nv))
        present_once = F.map_contains_key(F.col("o"), k) != F.map_contains_key(F.col("n"), k)
        return present_once | ~F.coalesce(same, F.lit(False))

    keys = F.array_union(F.map_keys(F.col("o")), F.map_keys(F.col("n")))
    changed = F.array_sort(F.filter(keys, differs))
    return parsed.select(
        "id", "table_name", "record_id", changed.alias("changed"),
        ((F.size(changed) == 0) | ((F.size(changed) == 1)
                                   & (F.element_at(changed, 1) == "atualizado_em"))).alias("noop"))


def record_history(audit_log: DataFrame, table_name: str, record_id: int) -> DataFrame:
    """Versions of one audited record, numbered by created_at then id."""
    own = audit_log.filter((F.col("table_name") == F.lit(table_name))
                           & (F.col("record_id") == F.lit(record_id)))
    rows = own.select("id", "action", "created_at", "actor",
                      F.get_json_object("new_data", "$.quantidade").try_cast("int").alias("quantity"))
    numbered = number_rows(rows, [F.col("created_at"), F.col("id")], "version")
    return numbered.select("version", "id", "action", "created_at", "actor", "quantity")


def product_states(audit_log: DataFrame) -> DataFrame:
    """Product changes with the state each ``left`` and the one it ``found``.

    A state holds the row image, null where the product was absent; a change
    whose image is missing has no state at all.
    """
    action, new, old = F.col("action"), F.col("new_data"), F.col("old_data")
    left = F.when((action == "DELETE") | new.isNotNull(), F.struct(F.when(action != "DELETE", new).alias("image")))
    found = F.when((action == "INSERT") | old.isNotNull(), F.struct(F.when(action != "INSERT", old).alias("image")))
    return audit_log.filter(F.col("table_name") == PRODUCTS_TABLE).withColumns({"left": left, "found": found})


def restore_products_as_of(audit_log: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The product catalog as it stood at a past moment, read from the log's row images.

    A product stands as its last change up to then left it, or else as its
    first change after then found it; a row whose image is missing tells
    nothing.  A product without any such row stands as it is stored now, if it
    was there by then.  One reduction per product keeps a busy one's images from
    being gathered.
    """
    log = product_states(audit_log)
    order, early = F.struct("created_at", "id"), F.col("created_at") <= _ts(as_of)
    told_before, told_after = early & F.col("left").isNotNull(), ~early & F.col("found").isNotNull()
    states = log.filter(told_before | told_after).groupBy(F.col("record_id").alias("id")).agg(
        F.max_by("left", F.when(told_before, order)).alias("before"),
        F.min_by("found", F.when(told_after, order)).alias("after"))
    image = F.when(F.col("before").isNotNull(), F.col("before.image")).otherwise(F.col("after.image"))

    keys = [(name, key) for name, key in PRODUCT_IMAGE_KEYS if name != "id"]
    fields = ", ".join(f"{key} {products.schema[name].dataType.simpleString()}" for name, key in keys)
    restored = (states.select("id", F.from_json(image, fields).alias("row")).filter(image.isNotNull())
                .select("id", *[F.col("row")[key].alias(name) for name, key in keys]))
    untouched = products.filter(F.col("created_at") <= _ts(as_of)).join(states.select("id"), "id", "left_anti")
    return restored.select(products.columns).unionByName(untouched.select(products.columns))

"""Inventory report, quality, change and audit jobs: each takes (spark, tables_dir).

Defaults mirror the everyday use of each screen or check: the reporting
clock ``AS_OF``, the first page of a product's history, and so on.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import audit, changes, costs, creation, duplicates, quality, reports
from ledgerlens.plans import ledger_jobs
from ledgerlens.plans.ledger_jobs import AS_OF, DB_ROLE
from ledgerlens.session import checkpoint_root, fresh_folder, materialize
from ledgerlens.sources import payloads
from ledgerlens.sources.sinks import (export_movements_json, export_summary, publish,
                                      read_movements_export, write_table)
from ledgerlens.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- reports -----------------------------------------------------------------------------

def movement_details_job(spark, tables_dir):
    return reports.movement_details(_t(spark, tables_dir, "movements"), _t(spark, tables_dir, "products"))


def inventory_kpis_job(spark, tables_dir, as_of: dt.datetime = AS_OF):
    return reports.inventory_kpis(_t(spark, tables_dir, "products"),
                                  _t(spark, tables_dir, "movements"), as_of)


def daily_movement_stats_job(spark, tables_dir, as_of: dt.datetime = AS_OF, days: int = 30):
    return reports.daily_movement_stats(_t(spark, tables_dir, "movements"), as_of, days)


def movement_page_info_job(spark, tables_dir, limit: int = 50, offset: int = 0):
    return reports.movement_page_info(_t(spark, tables_dir, "movements"),
                                      _t(spark, tables_dir, "products"), limit, offset)


def table_census_job(spark, tables_dir):
    return reports.table_census(_t(spark, tables_dir, "categories"), _t(spark, tables_dir, "products"),
                                _t(spark, tables_dir, "movements"))


def latest_movement_job(spark, tables_dir):
    return reports.latest_movement(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "movements"))


def movement_history_job(spark, tables_dir, product_id: int = 1, limit: int = 50, offset: int = 0):
    return reports.movement_history(_t(spark, tables_dir, "movements"),
                                    _t(spark, tables_dir, "products"), product_id, limit, offset)


def movement_feed_job(spark, tables_dir, kind: str | None = "entrada", product_id: int | None = None,
                      per_product: int = 50):
    return reports.movement_feed(_t(spark, tables_dir, "movements"), _t(spark, tables_dir, "products"),
                                 kind, product_id, per_product)


def movement_report_job(spark, tables_dir):
    return reports.movement_report(_t(spark, tables_dir, "movements"), _t(spark, tables_dir, "products"))


def stock_cover_job(spark, tables_dir, as_of: dt.datetime = AS_OF, days: int = 30):
    return reports.stock_cover(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "movements"),
                               as_of, days)


def daily_stock_levels_job(spark, tables_dir, first: dt.date = dt.date(2026, 3, 1), last: dt.date = dt.date(2026, 3, 30)):
    return reports.daily_stock_levels(_t(spark, tables_dir, "movements"), _t(spark, tables_dir, "products"), first, last)


def abc_classification_job(spark, tables_dir, as_of: dt.datetime = AS_OF, days: int = 30):
    return reports.abc_classification(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "movements"), as_of, days)


def stock_age_job(spark, tables_dir, as_of: dt.datetime = AS_OF):
    return reports.stock_age(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "movements"), as_of)


def forecast_demand_job(spark, tables_dir, as_of: dt.datetime = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)):
    return reports.forecast_demand(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "movements"), as_of)


def cost_of_issues_job(spark, tables_dir):
    return costs.cost_of_issues(_t(spark, tables_dir, "movements"), _t(spark, tables_dir, "products"), _t(spark, tables_dir, "audit_log"))


def export_movements_json_job(spark, tables_dir):
    """Export the ledger as dated JSON lines and summarize what was written.

    Every folder of tables has one export, whose dates a later run replaces.
    """
    folder = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    path = f"{checkpoint_root(spark)}/movements-json-{folder}"
    export_movements_json(_t(spark, tables_dir, "movements"), path)
    return export_summary(read_movements_export(spark, path))


# -- raw request bodies --------------------------------------------------------------------

def _quarantine(spark, purpose: str, typed: DataFrame, bodies: DataFrame) -> DataFrame:
    """Write malformed bodies (payload id and raw body) aside and the typed rows for the next step."""
    typed = materialize(typed, f"{purpose}-typed")
    malformed = typed.filter(F.col("malformed")).select("payload_id").join(
        bodies.select("payload_id", "body"), "payload_id")
    write_table(malformed, fresh_folder(spark, f"{purpose}-quarantine"))
    return typed


def ingest_movement_payloads_job(spark, tables_dir):
    bodies = _t(spark, tables_dir, "api_payloads")
    return _quarantine(spark, "movement-payloads", payloads.ingest_movement_payloads(bodies), bodies)


def ingest_product_payloads_job(spark, tables_dir):
    bodies = _t(spark, tables_dir, "api_payloads")
    return _quarantine(spark, "product-payloads", payloads.ingest_product_payloads(bodies), bodies)


def ingest_category_payloads_job(spark, tables_dir):
    bodies = _t(spark, tables_dir, "api_payloads")
    return _quarantine(spark, "category-payloads", payloads.ingest_category_payloads(bodies), bodies)


# -- quality -----------------------------------------------------------------------------

def _set_aside(spark, purpose: str, checked: DataFrame, requests: DataFrame) -> DataFrame:
    """Write invalid requests with their errors aside; return every request's verdict."""
    checked = materialize(checked, f"{purpose}-verdicts")
    invalid = (checked.filter(~F.col("valid")).select("seq", "errors")
               .join(requests.distinct(), "seq"))
    write_table(invalid, fresh_folder(spark, f"{purpose}-invalid"))
    return checked


def validate_products_job(spark, tables_dir):
    reqs = _t(spark, tables_dir, "product_requests")
    return _set_aside(spark, "product-requests", quality.validate_products(reqs), reqs)


def validate_movements_job(spark, tables_dir):
    reqs = _t(spark, tables_dir, "movement_requests")
    return _set_aside(spark, "movement-requests", quality.validate_movements(reqs), reqs)


def validate_categories_job(spark, tables_dir):
    reqs = _t(spark, tables_dir, "category_requests")
    return _set_aside(spark, "category-requests", quality.validate_categories(reqs), reqs)


def apply_defaults_products_job(spark, tables_dir):
    return quality.apply_defaults_products(_t(spark, tables_dir, "product_requests"))


def apply_defaults_movements_job(spark, tables_dir):
    return quality.apply_defaults_movements(_t(spark, tables_dir, "movement_requests"))


def check_constraints_job(spark, tables_dir):
    return quality.check_constraints(_t(spark, tables_dir, "categories"), _t(spark, tables_dir, "products"),
                                     _t(spark, tables_dir, "movements"), _t(spark, tables_dir, "audit_log"))


def check_keys_job(spark, tables_dir):
    return quality.check_keys(_t(spark, tables_dir, "categories"), _t(spark, tables_dir, "products"),
                              _t(spark, tables_dir, "movements"))


def cleanse_records_job(spark, tables_dir):
    return quality.cleanse_records(_t(spark, tables_dir, "product_requests"))


# -- catalog changes ---------------------------------------------------------------------

def insert_categories_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Apply category requests; write the new categories snapshot and INSERT audit rows."""
    cats, reqs = _t(spark, tables_dir, "categories"), _t(spark, tables_dir, "category_requests")
    root = fresh_folder(spark, "insert-categories")
    write_table(changes.insert_categories(cats, reqs), f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    write_table(changes.category_snapshot_after_insert(cats, outcomes, as_of), f"{root}/categories")
    write_table(audit.audit_categories(cats, reqs, as_of, actor), f"{root}/audit")
    return outcomes


def _publish_outputs(spark, purpose: str, **outputs: DataFrame) -> str:
    """Write every output of a batch into a new version folder, then publish it."""
    root = fresh_folder(spark, purpose)
    for name, df in outputs.items():
        write_table(df, f"{root}/v1/{name}")
    publish(spark, root, "v1")
    return f"{root}/v1"


def _inserted_products(outcomes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Inserted rows of an outcome table, as product rows."""
    return outcomes.filter(F.col("outcome") == changes.INSERTED).select(
        "id", "code", "name", "description", "category_id", "unit", "quantity", "min_quantity",
        "unit_cost", "location", F.lit(True).alias("active"), F.lit(as_of).cast("timestamp").alias("created_at"),
        F.lit(as_of).cast("timestamp").alias("updated_at"))


def create_products_from_payloads_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Create products from request bodies: outcomes, quarantine, the new snapshot and INSERT audit rows."""
    prods = _t(spark, tables_dir, "products")
    outcomes, faulty = creation.create_products(prods, _t(spark, tables_dir, "categories"), _t(spark, tables_dir, "api_payloads"))
    outcomes = materialize(outcomes, "created-products")
    new_rows = _inserted_products(outcomes, as_of)
    snapshot = prods.unionByName(new_rows)
    _publish_outputs(spark, "create-products", outcomes=outcomes, quarantine=faulty, products=snapshot,
                     audit=audit.audit_snapshot_diff(prods, snapshot, new_rows.select("id"),
                                                     audit.PRODUCTS_TABLE, as_of, actor))
    return outcomes


def create_categories_from_payloads_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Create categories from request bodies: outcomes, quarantine, the new snapshot and INSERT audit rows."""
    cats = _t(spark, tables_dir, "categories")
    outcomes, faulty = creation.create_categories(cats, _t(spark, tables_dir, "api_payloads"))
    outcomes = materialize(outcomes, "created-categories")
    snapshot = changes.category_snapshot_after_insert(cats, outcomes, as_of)
    inserted = outcomes.filter(F.col("outcome") == changes.INSERTED)
    _publish_outputs(spark, "create-categories", outcomes=outcomes, quarantine=faulty, categories=snapshot,
                     audit=audit.audit_snapshot_diff(cats, snapshot, inserted.select("id"),
                                                     audit.CATEGORIES_TABLE, as_of, actor))
    return outcomes


def replay_api_payloads(spark: SparkSession, categories: DataFrame, products: DataFrame, api_payloads: DataFrame, root: str,
                        version: str, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE) -> str:
    """Apply an archive of request bodies in arrival order and publish all that follows from it.

    ``root/version`` then holds the outcomes by payload (``replayed``), the new
    ``categories`` and ``products``, the ledger tables of a posting batch, the
    ``quarantine`` and ``audit`` rows of every change.  Returns that folder.
    """
    out = f"{root}/{version}"
    replay = creation.replay_payloads(categories, products, api_payloads)
    new_categories = changes.category_snapshot_after_insert(categories, replay.categories, as_of)
    new_rows = _inserted_products(replay.products, as_of)
    stocked = products.unionByName(new_rows)
    write_table(replay.outcomes, f"{out}/replayed")
    write_table(replay.quarantine, f"{out}/quarantine")
    write_table(new_categories, f"{out}/categories")
    ledger_jobs.write_outputs(spark, stocked, replay.movements, out, as_of, actor, "payload_id", "received_at", ("created_at", "id"))
    inserted = replay.categories.filter(F.col("outcome") == changes.INSERTED)
    created = (audit.audit_snapshot_diff(categories, new_categories, inserted.select("id"), audit.CATEGORIES_TABLE, as_of, actor)
               .unionByName(audit.audit_snapshot_diff(products, stocked, new_rows.select("id"), audit.PRODUCTS_TABLE, as_of, actor)))
    write_table(created.withColumn("request_seq", F.lit(None).cast("long")), f"{out}/audit", mode="append")
    publish(spark, root, version)
    return out


def replay_api_payloads_job(spark, tables_dir):
    """Replay the stored archive of request bodies; return the outcome of every payload."""
    folder = replay_api_payloads(spark, _t(spark, tables_dir, "categories"), _t(spark, tables_dir, "products"),
                                 _t(spark, tables_dir, "api_payloads"), fresh_folder(spark, "replay"), "v1")
    return spark.read.parquet(f"{folder}/replayed")


def insert_products_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Apply insert requests: outcomes, the new products snapshot and INSERT audit rows."""
    prods, cats = _t(spark, tables_dir, "products"), _t(spark, tables_dir, "categories")
    root = fresh_folder(spark, "insert-products")
    write_table(changes.insert_products(prods, cats, _t(spark, tables_dir, "product_requests")),
                f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    new_rows = _inserted_products(outcomes, as_of)
    snapshot = prods.unionByName(new_rows)
    _publish_outputs(spark, "insert-products-snapshot", products=snapshot,
                     audit=audit.audit_snapshot_diff(prods, snapshot, new_rows.select("id"),
                                                     audit.PRODUCTS_TABLE, as_of, actor))
    return outcomes.select("seq", "outcome", "id", *changes.INSERT_VALUE_FIELDS)


def update_products_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Apply update requests: outcomes, the stamped snapshot and UPDATE audit rows."""
    prods, cats = _t(spark, tables_dir, "products"), _t(spark, tables_dir, "categories")
    outcomes = materialize(changes.update_products(prods, cats, _t(spark, tables_dir, "product_requests")),
                           "update-outcomes")
    updated = outcomes.filter(F.col("outcome") == changes.UPDATED).select("id", *changes.UPDATE_FIELDS)
    snapshot = changes.apply_updates(prods, updated, "id", as_of)
    _publish_outputs(spark, "update-products", outcomes=outcomes, products=snapshot,
                     audit=audit.audit_snapshot_diff(prods, snapshot, updated.select("id"),
                                                     audit.PRODUCTS_TABLE, as_of, actor))
    return outcomes


def deactivate_products_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Apply delete requests as soft deletes: outcomes, the snapshot and UPDATE audit rows."""
    prods = _t(spark, tables_dir, "products")
    outcomes = materialize(changes.deactivate_products(prods, _t(spark, tables_dir, "product_requests")),
                           "delete-outcomes")
    gone = outcomes.filter(F.col("outcome") == changes.DEACTIVATED).select("id", F.lit(False).alias("active"))
    snapshot = changes.apply_updates(prods, gone, "id", as_of)
    _publish_outputs(spark, "deactivate-products", outcomes=outcomes, products=snapshot,
                     audit=audit.audit_snapshot_diff(prods, snapshot, gone.select("id"),
                                                     audit.PRODUCTS_TABLE, as_of, actor))
    return outcomes


def apply_product_changes_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Apply a product batch: write outcomes, audit rows and the new snapshot, published last."""
    prods, cats = _t(spark, tables_dir, "products"), _t(spark, tables_dir, "categories")
    reqs = _t(spark, tables_dir, "product_requests")
    root = fresh_folder(spark, "product-changes")
    out = f"{root}/v1"
    write_table(changes.insert_products(prods, cats, reqs), f"{out}/insert_outcomes")
    inserted = spark.read.parquet(f"{out}/insert_outcomes")
    created, requests = changes.resolve_product_changes(prods, cats, reqs, inserted)
    resolved = created, changes.applied_changes(requests)
    write_table(changes.apply_product_changes(prods, cats, reqs, as_of, resolved), f"{out}/products")
    outcomes = (inserted.select("seq", F.lit("insert").alias("op"), "id", "outcome")
                .unionByName(requests.select("seq", F.col("action").alias("op"), "id", "outcome")))
    write_table(outcomes, f"{out}/outcomes")
    write_table(audit.audit_product_changes(prods, cats, reqs, as_of, actor, resolved), f"{out}/audit")
    publish(spark, root, "v1")
    return spark.read.parquet(f"{out}/products")


def merge_products_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    """Merge products entered twice: publish the catalog, the ledger and audit rows; return the products of every group."""
    prods, moves = _t(spark, tables_dir, "products"), _t(spark, tables_dir, "movements")
    merged = materialize(duplicates.merged_products(prods), "merged-products")
    after = duplicates.merge_catalog(prods, merged, as_of)
    folder = _publish_outputs(spark, "merge-products", products=after, movements=duplicates.merge_ledger(moves, merged),
                              audit=audit.audit_snapshot_diff(prods, after, merged.select("id"), audit.PRODUCTS_TABLE, as_of, actor))
    counts = spark.read.parquet(f"{folder}/movements").groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("movements"))
    return (merged.join(spark.read.parquet(f"{folder}/products"), "id").join(counts, "id", "left")
            .select("id", "kept_id", "active", F.col("quantity").cast("long").alias("quantity"),
                    F.coalesce("movements", F.lit(0)).alias("movements")))


def stamp_updated_rows_job(spark, tables_dir, as_of: dt.datetime = AS_OF):
    return changes.stamp_updated_rows(_t(spark, tables_dir, "products"),
                                      _t(spark, tables_dir, "product_requests"), as_of)


def delete_categories_job(spark, tables_dir, ids=(12, 15), as_of: dt.datetime = AS_OF,
                          actor: str = DB_ROLE):
    """Remove categories: both snapshots and audit rows; return the products that lost their category."""
    cats, prods = _t(spark, tables_dir, "categories"), _t(spark, tables_dir, "products")
    changed, kept = changes.delete_categories(cats, prods, list(ids), as_of)
    after = changes.products_after_category_delete(prods, list(ids), as_of)
    removed = cats.filter(F.col("id").isin(list(ids))).select("id")
    _publish_outputs(
        spark, "delete-categories", categories=kept, products=after,
        audit=audit.audit_snapshot_diff(cats, kept, removed, audit.CATEGORIES_TABLE, as_of, actor)
        .unionByName(audit.audit_snapshot_diff(prods, after, changed.select("id"),
                                               audit.PRODUCTS_TABLE, as_of, actor)))
    return changed


def purge_products_job(spark, tables_dir):
    """Hard-delete the inactive products and their movements; return remaining movements."""
    prods, moves = _t(spark, tables_dir, "products"), _t(spark, tables_dir, "movements")
    purge = prods.filter(~F.col("active")).select("id")
    kept_products, kept_movements = changes.purge_products(prods, moves, purge)
    root = fresh_folder(spark, "purge-products")
    write_table(kept_products, f"{root}/products")
    write_table(kept_movements, f"{root}/movements")
    return spark.read.parquet(f"{root}/movements").select("id", "product_id", "quantity_after")


def load_products_if_absent_job(spark, tables_dir, as_of: dt.datetime = AS_OF):
    """Bulk-load insert candidates with new codes: publish the catalog with their rows appended."""
    prods, reqs = _t(spark, tables_dir, "products"), _t(spark, tables_dir, "product_requests")
    kept = materialize(changes.load_products_if_absent(prods, reqs), "product-load")
    _publish_outputs(spark, "product-load", products=prods.unionByName(changes.loaded_products(prods, kept, reqs, as_of)))
    return kept


# -- audit -------------------------------------------------------------------------------

def audit_products_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    return audit.audit_products(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "categories"),
                                _t(spark, tables_dir, "product_requests"),
                                _t(spark, tables_dir, "movement_requests"), as_of, actor)


def audit_categories_job(spark, tables_dir, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE):
    return audit.audit_categories(_t(spark, tables_dir, "categories"),
                                  _t(spark, tables_dir, "category_requests"), as_of, actor)


def audit_changed_fields_job(spark, tables_dir):
    return audit.audit_changed_fields(_t(spark, tables_dir, "audit_log"))


def record_history_job(spark, tables_dir, table_name: str = "produtos", record_id: int = 1):
    return audit.record_history(_t(spark, tables_dir, "audit_log"), table_name, record_id)


def restore_products_as_of_job(spark, tables_dir, as_of: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)):
    """Write the catalog as it stood at a past moment to a folder of its own; the current one stays."""
    return materialize(audit.restore_products_as_of(_t(spark, tables_dir, "audit_log"), _t(spark, tables_dir, "products"), as_of),
                       "restored-products")

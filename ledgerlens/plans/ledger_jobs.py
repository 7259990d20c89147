"""Stock-ledger jobs: posting batches, their outputs and incremental posting.

A posting batch computes the outcome of every request once, writes it, and
derives all of its outputs from that written table: accepted movements
(partitioned by date), refused requests with reasons, the closing product
snapshot and one audit row per accepted movement.  The batch's version is
published only after every output is written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ledger, repair
from ledgerlens.operators.audit import audit_postings
from ledgerlens.session import fresh_folder, materialize
from ledgerlens.sources.payloads import ingest_movement_payloads, payload_movement_requests
from ledgerlens.sources.sinks import path_exists, publish, read_current, write_table
from ledgerlens.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
DB_ROLE = "app_rw"


def run_posting_batch(spark: SparkSession, products: DataFrame, requests: DataFrame, root: str,
                      version: str, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE) -> str:
    """Post one batch and publish its outputs under ``root/version``; returns that folder."""
    out = f"{root}/{version}"
    write_outputs(spark, products, ledger.ledger_outcomes(products, requests), out, as_of, actor)
    publish(spark, root, version)
    return out


def write_outputs(spark: SparkSession, products: DataFrame, outcomes: DataFrame, out: str, as_of: dt.datetime,
                  actor: str, id_col: str = "seq", time_col: str = "created_at",
                  order: tuple[str, ...] = ("id",)) -> None:
    """Write the outcomes of a batch, and the tables that follow from them, to the folder ``out``."""
    write_table(outcomes, f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    accepted = ledger.accepted_movements(outcomes, id_col, time_col)
    write_table(accepted.withColumn("date", F.to_date("created_at")), f"{out}/movements",
                partition_by=["date"])
    write_table(ledger.rejected_movements_from(outcomes, id_col), f"{out}/rejected")
    write_table(ledger.closing_from(products, accepted, as_of, order), f"{out}/products")
    write_table(audit_postings(products, accepted, as_of, actor, order), f"{out}/audit")


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.parquet(f"{folder}/movements")
            .select(*ledger.ACCEPTED_COLUMNS))


def post_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post the whole request table as one batch; return the accepted movements."""
    root = fresh_folder(spark, "post-movements")
    folder = run_posting_batch(spark, read_table(spark, tables_dir, "products"),
                               read_table(spark, tables_dir, "movement_requests"), root, "batch-00000")
    return read_accepted(spark, folder)


def rejected_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.rejected_movements(read_table(spark, tables_dir, "products"),
                                     read_table(spark, tables_dir, "movement_requests"))


def hot_product_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post a batch that is almost all for one product; return every request's outcome."""
    return ledger.request_outcomes(read_table(spark, tables_dir, "products"),
                                   read_table(spark, tables_dir, "hot_movement_requests"))


def closing_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.closing_stock(read_table(spark, tables_dir, "products"),
                                read_table(spark, tables_dir, "movement_requests"), AS_OF)


def resolve_active_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.resolve_active_products(read_table(spark, tables_dir, "movement_requests"),
                                          read_table(spark, tables_dir, "products"))


def opening_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening receipts of every product with stock; the ones whose (product, reason)
    the stored ledger lacks are written as the rows an initial load would append."""
    products, movements = read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "movements")
    rows = ledger.opening_movements(products)
    pending = rows.join(movements.select("product_id", "reason"), ["product_id", "reason"], "left_anti")
    write_table(pending, fresh_folder(spark, "opening-append"), mode="append")
    return rows


def append_opening_movements(spark: SparkSession, products: DataFrame, ledger_path: str) -> DataFrame:
    """Append opening receipts whose (product, reason) is not in the ledger yet.

    Returns the rows appended.  Running it again appends nothing.
    """
    opening = ledger.opening_movements(products)
    if path_exists(spark, ledger_path):
        present = spark.read.parquet(ledger_path).select("product_id", "reason")
        opening = opening.join(present, ["product_id", "reason"], "left_anti")
    # Written first: the rows to append must not be recomputed against the
    # ledger after the append has changed it.
    rows = materialize(opening, "opening-rows")
    write_table(rows, ledger_path, mode="append")
    return rows


def stock_ledger_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.stock_ledger_drift(read_table(spark, tables_dir, "products"),
                                     read_table(spark, tables_dir, "movements"))


def ledger_chain_breaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_chain_breaks(read_table(spark, tables_dir, "movements"))


def repair_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the repaired ledger as a new version, with the dropped rows in a table of their own."""
    movements = read_table(spark, tables_dir, "movements")
    root = fresh_folder(spark, "repaired-ledger")
    write_table(repair.repair_ledger(movements), f"{root}/v1/movements")
    write_table(repair.repeated_openings(movements), f"{root}/v1/dropped")
    publish(spark, root, "v1")
    return read_current(spark, root, "movements").select("id", "product_id", "quantity_before", "quantity_after", "changed")


def post_incrementally(spark: SparkSession, products: DataFrame, requests: DataFrame, root: str,
                       boundaries: list[int], as_of: dt.datetime = AS_OF) -> DataFrame:
    """Post consecutive seq ranges as batches, each on the previous closing snapshot.

    ``boundaries`` are the upper seq of every range but the last.  Every attempt
    at a batch writes a folder of its own and starts from the folder that the
    record of the batch before names.  A rerun skips recorded batches and does
    an unrecorded one again from the same start, so it never posts a request
    twice.  Returns the accepted movements of all batches.
    """
    edges = [None] + sorted(boundaries) + [None]
    folders: list[str] = []
    for i in range(len(edges) - 1):
        record = f"{root}/_completed/batch-{i:05d}"
        known = spark.read.schema("version string").json(record).first() if path_exists(spark, record) else None
        if known is None:
            version = f"batch-{i:05d}-{uuid.uuid4().hex[:8]}"
            start = spark.read.parquet(f"{folders[-1]}/products") if folders else products
            batch = requests.filter(ledger.seq_range(edges[i], edges[i + 1]))
            run_posting_batch(spark, start, batch, root, version, as_of)
            spark.createDataFrame([(version,)], "version string").write.mode("overwrite").json(record)
        else:
            version = known["version"]
        folders.append(f"{root}/{version}")
    out = read_accepted(spark, folders[0])
    for folder in folders[1:]:
        out = out.unionByName(read_accepted(spark, folder))
    return out


def post_movements_incremental_job(spark: SparkSession, tables_dir: str, pieces: int = 10) -> DataFrame:
    requests = read_table(spark, tables_dir, "movement_requests")
    cuts = ledger.seq_boundaries(requests, pieces)
    root = fresh_folder(spark, "post-incremental")
    return post_incrementally(spark, read_table(spark, tables_dir, "products"), requests, root, cuts)


def post_payload_movements(spark: SparkSession, products: DataFrame, api_payloads: DataFrame, root: str,
                           version: str, as_of: dt.datetime = AS_OF, actor: str = DB_ROLE) -> str:
    """Post movements straight from JSON bodies in arrival order (received_at, payload_id).

    Publishes the tables of a posting batch under ``root/version``, with the
    bodies that are malformed or hold errors in ``quarantine``; returns that
    folder.
    """
    out = f"{root}/{version}"
    typed = materialize(ingest_movement_payloads(api_payloads), "payloads")
    faulty = typed.filter(F.col("malformed") | (F.size("errors") > 0)).select("payload_id", "malformed", "errors")
    write_table(api_payloads.distinct().join(faulty.distinct(), "payload_id"), f"{out}/quarantine")
    requests = materialize(payload_movement_requests(api_payloads, typed), "payload-requests")
    outcomes = ledger.ledger_outcomes(products, requests, key="payload_id", order=["received_at", "payload_id"])
    write_outputs(spark, products, outcomes, out, as_of, actor, "payload_id", "received_at", ("created_at", "id"))
    publish(spark, root, version)
    return out


def post_payload_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post all stored movement bodies as one batch; return the accepted movements."""
    folder = post_payload_movements(spark, read_table(spark, tables_dir, "products"),
                                    read_table(spark, tables_dir, "api_payloads"),
                                    fresh_folder(spark, "post-payloads"), "batch-00000")
    return read_accepted(spark, folder)

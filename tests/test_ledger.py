"""The stock ledger: sequential posting with overdraft refusal."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import balances, ledger
from ledgerlens.plans import ledger_jobs
from ledgerlens.session import fresh_folder
from ledgerlens.sources.payloads import ingest_movement_payloads, payload_movement_requests
from ledgerlens.sources.schemas import MOVEMENT_REQUESTS, PRODUCTS
from ledgerlens.sources.tables import read_table
from tests.brute import post_in_order, read_rows
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 3, 10, 8, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)


def _products(spark, rows):
    full = [(i, f"TI-{i:03d}", f"item {i}", None, None, "un", q, 5, Decimal("1.00"), None, active,
             T0, T0) for i, q, active in rows]
    return spark.createDataFrame(full, PRODUCTS)


def _requests(spark, rows):
    full = [(seq, pid, kind, qty, reason, actor, T0 + dt.timedelta(minutes=seq))
            for seq, pid, kind, qty, reason, actor in rows]
    return spark.createDataFrame(full, MOVEMENT_REQUESTS)


def test_worked_example(spark):
    """From 10: issue 7, issue 5 (refused), issue 3 to zero, receive 4, count 20, bad count 0."""
    products = _products(spark, [(1, 10, True)])
    requests = _requests(spark, [(1, 1, "saida", 7, "", None), (2, 1, "saida", 5, "r", "ana"),
                                 (3, 1, "saida", 3, None, "bob"), (4, 1, "entrada", 4, None, None),
                                 (5, 1, "ajuste", 20, None, None), (6, 1, "ajuste", 0, None, None)])
    acc = {r["id"]: r for r in (r.asDict() for r in ledger.post_movements(products, requests).collect())}
    assert sorted(acc) == [1, 3, 4, 5]
    assert [(acc[i]["quantity_before"], acc[i]["quantity_after"]) for i in (1, 3, 4, 5)] == \
        [(10, 3), (3, 0), (0, 4), (4, 20)]
    assert acc[1]["reason"] is None and acc[1]["actor"] == "web"
    rej = {r["seq"]: r for r in (r.asDict() for r in ledger.rejected_movements(products, requests).collect())}
    assert rej[2]["reject_reason"] == "insufficient_stock" and rej[2]["current_quantity"] == 3
    assert rej[2]["requested_quantity"] == 5
    assert rej[6]["reject_reason"] == "invalid" and rej[6]["current_quantity"] is None
    closing = ledger.closing_stock(products, requests, AS_OF).collect()[0]
    assert closing["quantity"] == 20 and closing["updated_at"].replace(tzinfo=None) == dt.datetime(2026, 3, 31)


def test_duplicates_unknown_and_inactive(spark):
    products = _products(spark, [(1, 5, True), (2, 50, False)])
    requests = _requests(spark, [(1, 1, "entrada", 5, None, None), (1, 1, "entrada", 5, None, None),
                                 (2, 2, "saida", 1, None, None), (3, 99, "entrada", 1, None, None),
                                 (4, None, "entrada", 1, None, None), (5, 1, "Saida", 1, None, None),
                                 (6, 1, "saida", 10, None, " ")])
    acc = ledger.post_movements(products, requests).collect()
    assert [(r["id"], r["quantity_after"]) for r in acc] == [(1, 10), (6, 0)]
    reasons = {r["seq"]: r["reject_reason"] for r in ledger.rejected_movements(products, requests).collect()}
    assert reasons == {2: "not_found", 3: "not_found", 4: "invalid", 5: "invalid"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run_rows, run_ranges", [(balances.RUN_ROWS, balances.RUN_RANGES), (100, 5), (1, 1)])
def test_matches_sequential_loop(spark, data_root, folder, run_rows, run_ranges, monkeypatch):
    """Long runs, runs cut by length or by the ranges of their function, and single requests."""
    monkeypatch.setattr(ledger, "post_runs", lambda rows, order: balances.post_runs(rows, order, run_rows, run_ranges))
    tables = f"{data_root}/{folder}"
    products = read_rows(f"{tables}/products.parquet")
    requests = read_rows(f"{tables}/movement_requests.parquet")
    accepted, rejected, balance = post_in_order(products, requests)
    p, r = read_table(spark, tables, "products"), read_table(spark, tables, "movement_requests")
    outcomes = ledger.ledger_outcomes(p, r)
    assert_same_rows(ledger.accepted_movements(outcomes), ledger.ACCEPTED_COLUMNS, accepted, "accepted")
    cols = ["seq", "product_id", "reject_reason", "current_quantity", "requested_quantity"]
    assert_same_rows(ledger.rejected_movements_from(outcomes), cols,
                     [dict(zip(cols, x)) for x in rejected], "rejected")
    closing = {row["id"]: row["quantity"] for row in ledger.closing_stock(p, r, AS_OF).collect()}
    for pid, q in balance.items():
        assert closing[pid] == q
    # no saida ever leaves a negative balance, and every distinct seq has one outcome
    assert all(a["quantity_after"] >= 0 for a in accepted if a["kind"] == "saida")
    assert len(accepted) + len(rejected) == len({x["seq"] for x in requests})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_product_matches_sequential_loop(spark, data_root, folder):
    """One product with most requests, posted in parts by many tasks."""
    tables = f"{data_root}/{folder}"
    requests = read_rows(f"{tables}/hot_movement_requests.parquet")
    accepted, rejected, _ = post_in_order(read_rows(f"{tables}/products.parquet"), requests)
    expected = [(a["id"], a["product_id"], "accepted", a["quantity_before"], a["quantity_after"]) for a in accepted]
    expected += [(seq, pid, why, stock, stock) for seq, pid, why, stock, _ in rejected]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so that these small tables are spread as large ones are
    try:
        found = ledger_jobs.hot_product_ledger_job(spark, tables)
        assert_same_rows(found, found.columns, [dict(zip(found.columns, row)) for row in expected])
        hot = read_table(spark, tables, "hot_movement_requests").filter("product_id = 1")
        assert hot.repartitionByRange("product_id", "seq").select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset(coalesce)


def test_functions_of_random_runs(spark):
    """Made-up requests with negative stock, equal quantities and counts; runs end anywhere."""
    pick = random.Random(8)
    stock = [(i, pick.choice([-7, 0, 3, 40]), True) for i in range(1, 9)]
    rows = [(seq, pick.randint(1, 8) if seq % 2 else 1, pick.choices(["saida", "entrada", "ajuste"], [60, 38, 2])[0],
             pick.choice([1, 2, 3, 5, 8, 900]), None, None) for seq in range(3000)]
    requests = _requests(spark, rows)
    loop = [dict(zip(("seq", "product_id", "kind", "quantity", "reason", "actor"), r)) for r in rows]
    accepted, rejected, _ = post_in_order([dict(id=i, quantity=q, active=a) for i, q, a in stock], loop)
    expected = {a["id"]: (a["quantity_before"], a["quantity_after"]) for a in accepted} | {r[0]: (r[3], r[3]) for r in rejected}
    for size, ranges in ((64, 1 << 15), (1000, 12)):
        opening = _products(spark, stock).select(F.col("id").alias("product_id"), F.col("quantity").alias("opening"))
        found = balances.post_runs(requests.join(opening, "product_id"), ["seq"], size, ranges).collect()
        assert {r["seq"]: (r["stock_before"], r["stock_after"]) for r in found} == expected


def test_balances_beyond_32_bits(spark):
    """One product above the range of stored balances doesn't stop the batch."""
    requests = _requests(spark, [(i, 1, "entrada", 999999, None, None) for i in range(2200)] + [(3000, 2, "entrada", 1, None, None)])
    found = ledger.request_outcomes(_products(spark, [(1, 0, True), (2, 0, True)]), requests)
    assert found.agg(F.max("quantity_after")).first()[0] == 2200 * 999999
    stored = ledger.post_movements(_products(spark, [(1, 0, True), (2, 0, True)]), requests)
    assert stored.filter("quantity_after is null").count() == 2200 - (2**31 - 1) // 999999


def test_repartitioning_changes_nothing(spark, sf0001):
    p, r = read_table(spark, sf0001, "products"), read_table(spark, sf0001, "movement_requests")
    one = {tuple(x) for x in ledger.post_movements(p, r).collect()}
    many = {tuple(x) for x in ledger.post_movements(p.repartition(7), r.repartition(13, "seq")).collect()}
    assert one == many


def test_batch_job_publishes_outputs(spark, sf0001):
    accepted = ledger_jobs.post_movements_job(spark, sf0001)
    direct = ledger.post_movements(read_table(spark, sf0001, "products"),
                                   read_table(spark, sf0001, "movement_requests"))
    assert sorted(map(tuple, accepted.collect())) == sorted(map(tuple, direct.select(*ledger.ACCEPTED_COLUMNS).collect()))


def test_incremental_equals_whole_and_reruns(spark, sf0001, tmp_path):
    p, r = read_table(spark, sf0001, "products"), read_table(spark, sf0001, "movement_requests")
    cuts = ledger.seq_boundaries(r, 4)
    assert len(cuts) == 3
    root = str(tmp_path / "inc")
    first = ledger_jobs.post_incrementally(spark, p, r, root, cuts)
    again = ledger_jobs.post_incrementally(spark, p, r, root, cuts)
    whole = sorted(map(tuple, ledger.post_movements(p, r).collect()))
    assert sorted(map(tuple, first.collect())) == whole
    assert sorted(map(tuple, again.collect())) == whole


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_posting_matches_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    products, payloads = read_table(spark, tables, "products"), read_table(spark, tables, "api_payloads")
    out = ledger_jobs.post_payload_movements(spark, products, payloads, fresh_folder(spark, "payloads"), "batch")
    reqs = [x.asDict() for x in payload_movement_requests(payloads).collect()]
    for x in reqs:
        x["created_at"] = x["received_at"]
    accepted, rejected, balances = post_in_order(read_rows(f"{tables}/products.parquet"), reqs, key="payload_id",
                                                 order=("received_at", "payload_id"))
    assert_same_rows(ledger_jobs.read_accepted(spark, out), ledger.ACCEPTED_COLUMNS, accepted, "payload postings")
    read = lambda table: spark.read.parquet(f"{out}/{table}").collect()
    assert sorted(map(tuple, read("rejected"))) == sorted(rejected)
    assert {r["id"]: r["quantity"] for r in read("products") if r["active"]} == balances
    typed = ingest_movement_payloads(payloads).filter("malformed or size(errors) > 0").distinct().collect()
    assert sorted((r["payload_id"], r["malformed"], r["errors"]) for r in read("quarantine")) == sorted(
        (r["payload_id"], r["malformed"], r["errors"]) for r in typed)

    # every audited image starts where the one before it ended
    audit = {r["request_seq"]: r for r in read("audit")}
    assert len(audit) == len(accepted)
    last = {}
    for move in accepted:
        row = audit[move["id"]]
        assert last.get(move["product_id"], row["old_data"]) == row["old_data"]
        last[move["product_id"]] = row["new_data"]


def test_drift_and_chain_breaks(spark):
    products = _products(spark, [(1, 7, True), (2, 3, True), (3, 9, False)])
    from ledgerlens.sources.schemas import MOVEMENTS
    rows = [(10, 1, "entrada", 5, 0, 5, None, "a", T0), (11, 1, "saida", 1, 5, 4, None, "a", T0),
            (12, 2, "entrada", 3, 1, 3, None, "a", T0), (13, 3, "entrada", 9, 0, 9, None, "a", T0),
            (14, 2, "entrada", 3, 0, 3, None, "a", T0 - dt.timedelta(days=1))]
    moves = spark.createDataFrame(rows, MOVEMENTS)
    drift = {r["product_id"]: r["drift"] for r in ledger.stock_ledger_drift(products, moves).collect()}
    assert drift == {1: 3}
    breaks = [tuple(r) for r in ledger.ledger_chain_breaks(moves).collect()]
    assert breaks == [(14, 2, 12, 3, 0)]


def test_posting_resumes_after_a_stop(spark, sf0001, monkeypatch):
    """A run that stops after publishing a batch, before recording it, posts nothing twice."""
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    requests = spark.read.parquet(f"{sf0001}/movement_requests.parquet")
    root, cuts = fresh_folder(spark, "stopped-posting"), ledger.seq_boundaries(requests, 3)
    post = ledger_jobs.run_posting_batch

    def stop_after_second(*args):
        folder = post(*args)
        if "batch-00001" in folder:
            raise InterruptedError("stopped for the test")
        return folder

    monkeypatch.setattr(ledger_jobs, "run_posting_batch", stop_after_second)
    with pytest.raises(InterruptedError):
        ledger_jobs.post_incrementally(spark, products, requests, root, cuts)
    monkeypatch.setattr(ledger_jobs, "run_posting_batch", post)
    resumed = ledger_jobs.post_incrementally(spark, products, requests, root, cuts)
    whole = ledger.post_movements(products, requests)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, whole.select(resumed.columns).collect()), key=str)


def test_runs_of_many_small_products_are_sent_together(monkeypatch):
    """A product costs no batch of its own, and few ranges of stock are told as many are."""
    monkeypatch.setattr(balances, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    pick = random.Random(2)
    rows = [(p, pick.choice(["entrada", "saida", "saida", "saida", "ajuste"]), pick.randint(1, 40), 30) for p in range(500, 0, -1) for _ in range(12)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["product_id", "kind", "quantity", "opening"])
    sent = list(balances.run_summaries(5, 1 << 15)(iter([batch])))
    assert len(sent) <= 3
    monkeypatch.setattr(balances, "FEW_RANGES", 0)
    with_arrays = list(balances.run_summaries(5, 1 << 15)(iter([batch])))
    told = lambda batches: [r for r in pa.Table.from_batches(batches).to_pylist() if r["_starts"]]
    assert len(told(sent)) == 1500
    assert told(sent) == told(with_arrays)

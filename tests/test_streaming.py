"""Streams equal their batch twins, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import http_log, ledger
from ledgerlens.sources.schemas import HTTP_REQUESTS, MOVEMENT_REQUESTS
from ledgerlens.sources.payloads import ingest_movement_payloads
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import ledger_stream, monitoring_stream

PIECES = 5


def _land_in_order(table, landing, pieces=PIECES):
    """Write the table as several files, in stored order, one write per file."""
    rows = table.withColumn("_rid", F.monotonically_increasing_id())
    cuts = rows.approxQuantile("_rid", [i / pieces for i in range(1, pieces)], 0.001)
    edges = [None] + sorted(set(int(c) for c in cuts)) + [None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_rid") > lo)
        if hi is not None:
            cond = cond & (F.col("_rid") <= hi)
        parts.append(rows.filter(cond))
    return parts


def _write(part, landing):
    part.coalesce(1).sortWithinPartitions("_rid").drop("_rid").write.mode("append").parquet(landing)


def _run_twice(parts, landing, start):
    half = len(parts) // 2
    for p in parts[:half]:
        _write(p, landing)
    q = start()
    q.awaitTermination()
    for p in parts[half:]:
        _write(p, landing)
    q = start()
    q.awaitTermination()
    return q


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder, pieces", [("sf0.01", 5), ("odd", 5), ("odd", 2)])
def test_stream_ledger_equals_batch(spark, data_root, folder, pieces, tmp_path):
    """Late and repeated requests, as the odd table has them, change nothing."""
    tables = f"{data_root}/{folder}"
    products = read_table(spark, tables, "products")
    requests = read_table(spark, tables, "movement_requests")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_twice(_land_in_order(requests, landing, pieces), landing,
               lambda: ledger_stream.start_stock_ledger(spark, landing, products, out, ckpt))
    streamed = ledger_stream.read_ledger_output(spark, out, "movements").select(*ledger.ACCEPTED_COLUMNS)
    assert _sorted(streamed) == _sorted(ledger.post_movements(products, requests))
    refused = ledger_stream.read_ledger_output(spark, out, "rejected")
    assert _sorted(refused) == _sorted(ledger.rejected_movements(products, requests))
    alerts = ledger_stream.read_ledger_output(spark, out, "alerts")
    expected = ledger_stream.low_stock_flags(ledger.post_movements(products, requests), products)
    assert _sorted(alerts) == _sorted(expected)


def test_late_requests_post_again_only_what_follows_them(spark, sf0001, tmp_path):
    """Made-up requests of one product: late ones change the outcomes after them, over several micro-batches."""
    products = read_table(spark, sf0001, "products").filter("active").limit(1).withColumn("quantity", F.lit(5)).cache()
    pid, at = products.first()["id"], dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    kinds = {10: ("saida", 4), 20: ("saida", 4), 30: ("entrada", 9), 35: ("saida", 10), 40: ("saida", 1), 50: ("ajuste", 3),
             15: ("entrada", 3), 60: ("saida", 2), 45: ("saida", 6), 37: ("entrada", 2), 70: ("saida", 1)}
    rows = lambda seqs: spark.createDataFrame([(s, pid, *kinds[s], None, None, at) for s in seqs], MOVEMENT_REQUESTS)
    out = str(tmp_path / "out")
    posted = []
    for i, seqs in enumerate([[10, 20, 30, 35, 40, 50], [15, 60], [45, 37], [70]]):
        ledger_stream.post_micro_batch(rows(seqs), i, products, out)
        posted.append(sorted(r["seq"] for r in spark.read.parquet(f"{out}/outcomes/batch={i}").collect()))
        if i == 2:  # a micro-batch replayed after a failure
            ledger_stream.post_micro_batch(rows(seqs), i, products, out)
    assert posted == [[10, 20, 30, 35, 40, 50], [15, 20, 30, 35, 40, 50, 60], [37, 40, 45, 50, 60], [70]]
    streamed = ledger_stream.read_ledger_output(spark, out, "movements").select(*ledger.ACCEPTED_COLUMNS)
    assert _sorted(streamed) == _sorted(ledger.post_movements(products, rows(kinds)))
    assert _sorted(ledger_stream.read_ledger_output(spark, out, "rejected")) == _sorted(ledger.rejected_movements(products, rows(kinds)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_metrics_stream_equals_batch(spark, data_root, folder, tmp_path):
    reqs = read_table(spark, f"{data_root}/{folder}", "http_requests")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_twice(_land_in_order(reqs, landing), landing,
               lambda: monitoring_stream.start_request_metrics(spark, landing, out, ckpt))
    state = monitoring_stream.current_request_metrics(spark, out)
    counts = state.select("instance", "method", "path", "status", "requests")
    expected = reqs.distinct().groupBy("instance", "method", "path", "status").count()
    assert _sorted(counts) == _sorted(expected)
    hist = monitoring_stream.histogram_from_state(state).select("method", "path", "le", "bucket_count", "total")
    batch = http_log.latency_histogram(reqs).select("method", "path", "le", "bucket_count", "total")
    assert _sorted(hist) == _sorted(batch)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_windowed_rates_stream_equals_batch(spark, data_root, folder, tmp_path):
    """Rows that arrive after their window was sent, before and after a restart, still count."""
    reqs = read_table(spark, f"{data_root}/{folder}", "http_requests")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_twice(_land_in_order(reqs, landing), landing,
               lambda: monitoring_stream.start_windowed_rates(spark, landing, out, ckpt))
    assert spark.read.parquet(f"{out}/sent").count() > 0
    monitoring_stream.send_open_windows(spark, out)
    batch = monitoring_stream.windowed_rates(reqs.distinct(), "1 hour", "15 minutes", 3600.0)
    assert _sorted(monitoring_stream.current_windowed_rates(spark, out)) == _sorted(batch)


def test_late_line_corrects_a_sent_window(spark, tmp_path):
    """Made-up lines: a window is sent when it closes, and again for a line that comes a day late."""
    out = str(tmp_path / "out")
    at = lambda hour, minute=0: dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)
    line = lambda ts, status: (ts, "a", "GET", "/x", status, 0.1)
    batches = [[line(at(1, 5), 200)], [line(at(2, 20), 200)], [line(at(1, 30), 500)], []]
    sent = []
    for i, lines in enumerate(batches):
        monitoring_stream.update_windows(spark.createDataFrame(lines, HTTP_REQUESTS), i, out, "1 hour", "1 hour", "15 minutes")
        sent.append([(r["window_start"].hour, r["requests"], r["errors_5xx"]) for r in spark.read.parquet(f"{out}/sent/batch={i}").collect()])
    assert sent == [[], [(1, 1, 0)], [(1, 2, 1)], []]
    monitoring_stream.send_open_windows(spark, out)
    assert sorted((r["window_start"].hour, r["requests"]) for r in monitoring_stream.current_windowed_rates(spark, out).collect()) == [(1, 2), (2, 1)]

"""Time-series operators against plain-Python evaluations of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import timeseries as ts
from ledgerlens.operators.timeseries import Grid
from ledgerlens.plans import monitoring_jobs as mj
from ledgerlens.sources.schemas import SAMPLES
from ledgerlens.sources.tables import read_table
from tests.brute import read_rows
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
E = dt.datetime(2026, 3, 30, tzinfo=UTC)


def _render(labels) -> str:
    return ",".join(f'{k}="{v}"' for k, v in sorted(dict(labels).items()))


def _series(rows, metric):
    out = defaultdict(set)
    for r in rows:
        if r["metric"] == metric and not math.isnan(r["value"]):
            ts_ = r["ts"].astimezone(UTC) if r["ts"].tzinfo else r["ts"].replace(tzinfo=UTC)
            out[_render(r["labels"])].add((ts_, r["value"]))
    return {k: sorted(v) for k, v in out.items()}


def _steps(grid):
    return [grid.start + i * grid.step for i in range(grid.steps + 1)]


def gauge_loop(rows, metric, grid, lookback):
    out = []
    for s, pts in _series(rows, metric).items():
        for t in _steps(grid):
            inside = [p for p in pts if t - lookback <= p[0] <= t]
            if inside:
                out.append({"t": t, "series": s, "value": max(inside)[1]})
    return out


def rate_loop(rows, metric, grid, rng):
    out = []
    w = rng.total_seconds()
    for s, pts in _series(rows, metric).items():
        for t in _steps(grid):
            inside = [p for p in pts if t - rng <= p[0] <= t]
            n = len(inside)
            if n < 2:
                continue
            vals = [v for _, v in inside]
            inc = vals[-1] - vals[0] + sum(a for a, b in zip(vals, vals[1:]) if b < a)
            first_s, last_s = inside[0][0].timestamp(), inside[-1][0].timestamp()
            span = last_s - first_s
            gap = span / (n - 1)
            head, tail = first_s - (t.timestamp() - w), t.timestamp() - last_s
            head = gap / 2 if head >= 1.1 * gap else head
            tail = gap / 2 if tail >= 1.1 * gap else tail
            if inc > 0 and vals[0] >= 0:
                head = min(head, span * vals[0] / inc)
            out.append({"t": t, "series": s, "rate": inc * (span + head + tail) / span / w})
    return out


def test_rate_hand_cases(spark):
    grid = Grid(E, E + dt.timedelta(seconds=60), dt.timedelta(seconds=60))
    pts = [(0, 100), (15, 130), (30, 10), (45, 40), (60, 70)]
    df = spark.createDataFrame([("c", {"job": "x"}, E + dt.timedelta(seconds=s), float(v)) for s, v in pts], SAMPLES)
    r = {x["t"].replace(tzinfo=None): x["rate"] for x in ts.counter_rate(df, "c", grid, dt.timedelta(seconds=60)).collect()}
    assert abs(r[(E + dt.timedelta(seconds=60)).replace(tzinfo=None)] - 100 / 60) < 1e-12
    df2 = spark.createDataFrame([("c", {"job": "x"}, E + dt.timedelta(seconds=s), float(v))
                                 for s, v in [(40, 100), (50, 130)]], SAMPLES)
    r2 = ts.counter_rate(df2, "c", grid, dt.timedelta(seconds=60)).collect()
    assert [round(x["rate"], 12) for x in r2 if x["t"].replace(tzinfo=None) == (E + dt.timedelta(seconds=60)).replace(tzinfo=None)] == [1.25]


def test_restart_changes_example(spark):
    grid = Grid(E, E + dt.timedelta(minutes=5), dt.timedelta(minutes=5))
    df = spark.createDataFrame([("p", {"instance": "a"}, E + dt.timedelta(minutes=i), float(v))
                                for i, v in enumerate([5, 5, 9, 9, 12])], SAMPLES)
    got = ts.restart_count(df, grid, dt.timedelta(minutes=5), "p").collect()
    assert {(x["instance"], x["changes"]) for x in got if x["t"].replace(tzinfo=None) == (E + dt.timedelta(minutes=5)).replace(tzinfo=None)} == {("a", 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gauge_and_rate_match_loops(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = read_rows(f"{tables}/samples.parquet")
    samples = read_table(spark, tables, "samples")
    metric = "app_nodejs_heap_size_used_bytes"
    assert_same_rows(ts.gauge_at_steps(samples, metric, mj.GRID, mj.LOOKBACK).select("t", "series", "value"),
                     ["t", "series", "value"], gauge_loop(rows, metric, mj.GRID, mj.LOOKBACK), "gauge")
    metric = "app_http_requests_total"
    assert_same_rows(ts.counter_rate(samples, metric, mj.GRID, mj.RATE_RANGE).select("t", "series", "rate"),
                     ["t", "series", "rate"], rate_loop(rows, metric, mj.GRID, mj.RATE_RANGE), "rate")


def test_threshold_colors(spark):
    df = spark.createDataFrame([(E, "s", v) for v in [None, 0.5, 1.0, 4.9, 5.0, 70.0]],
                               "t timestamp, series string, value double")
    got = [r["color"] for r in ts.threshold_status(df, "error_percent", F.col("series")).collect()]
    assert got == [None, "green", "yellow", "yellow", "red", "red"]
    share = [r["color"] for r in ts.threshold_status(
        spark.createDataFrame([(E, "j", v) for v in [0.5, 0.75, 1.0]], "t timestamp, series string, value double"),
        "targets_share", F.col("series")).collect()]
    assert share == ["red", "yellow", "green"]


def test_merge_prefers_new_and_is_idempotent(spark):
    old = spark.createDataFrame([("m", {"a": "1"}, E, 1.0), ("m", {"a": "1"}, E, 2.0),
                                 ("m", {"a": "2"}, E, 5.0)], SAMPLES)
    new = spark.createDataFrame([("m", {"a": "1"}, E, 9.0), ("m", {"a": "3"}, E, float("nan"))], SAMPLES)
    merged = {r["series"]: r["value"] for r in ts.merge_samples(old, new).collect()}
    assert merged['a="1"'] == 9.0 and merged['a="2"'] == 5.0 and math.isnan(merged['a="3"'])
    assert {r["series"]: r["value"] for r in ts.merge_samples(old, old).collect()}['a="1"'] == 2.0


def test_series_estimate_exact_when_small(spark, sf001):
    samples = read_table(spark, sf001, "samples")
    exact = {r["metric"]: r["n"] for r in samples.selectExpr(
        "metric", "to_json(labels) AS l").distinct().groupBy("metric").count().withColumnRenamed("count", "n").collect()}
    got = {r["metric"]: r["series_estimate"] for r in ts.active_series_estimate(samples).collect()}
    assert got == exact


def test_latency_quantiles_within_rank_error(spark, sf001):
    from ledgerlens.operators.http_log import request_latency_quantiles
    reqs = read_table(spark, sf001, "http_requests")
    groups = defaultdict(list)
    for r in reqs.distinct().collect():
        groups[(r["method"], r["path"])].append(r["duration_s"])
    for r in request_latency_quantiles(reqs).collect():
        vals = sorted(groups[(r["method"], r["path"])])
        n = len(vals)
        assert r["requests"] == n
        for q, got in ((0.95, r["p95_s"]), (0.99, r["p99_s"])):
            lo = max(1, math.ceil((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            first = vals.index(got) + 1
            last = n - vals[::-1].index(got)
            assert first <= hi and last >= lo


def _labels_of(rows, metric):
    out = {}
    for r in rows:
        if r["metric"] == metric:
            out[_render(r["labels"])] = dict(r["labels"])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_panels_match_loops(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = read_rows(f"{tables}/samples.parquet")
    metric = "app_http_requests_total"
    rates = rate_loop(rows, metric, mj.GRID, mj.RATE_RANGE)
    labels = _labels_of(rows, metric)
    by_status, by_path, errors = defaultdict(float), defaultdict(float), defaultdict(lambda: [0.0, 0.0, 0])
    for x in rates:
        lab = labels[x["series"]]
        by_status[(x["t"], lab.get("status", ""))] += x["rate"]
        by_path[(x["t"], lab.get("path", ""))] += x["rate"]
        e = errors[x["t"]]
        e[1] += x["rate"]
        if len(lab.get("status", "")) == 3 and lab.get("status", "").startswith("5"):
            e[0] += x["rate"]
            e[2] += 1
    samples = read_table(spark, tables, "samples")
    assert_same_rows(ts.request_throughput(samples, mj.GRID, mj.RATE_RANGE, ["status"]), ["t", "status", "rate"],
                     [{"t": t, "status": s, "rate": v} for (t, s), v in by_status.items()], "throughput")
    want_err = [{"t": t, "error_percent": (None if e[1] == 0 else 100.0 * e[0] / e[1])}
                for t, e in errors.items() if e[2] > 0]
    assert_same_rows(ts.error_rate(samples, mj.GRID, mj.RATE_RANGE), ["t", "error_percent"], want_err, "errors")
    top = []
    for t in {t for t, _ in by_path}:
        ranked = sorted(((p, v) for (tt, p), v in by_path.items() if tt == t), key=lambda pv: (-pv[1], pv[0]))
        top += [{"t": t, "rank": i + 1, "path": p, "rate": v} for i, (p, v) in enumerate(ranked[:5])]
    assert_same_rows(ts.top_routes(samples, mj.GRID, mj.RATE_RANGE, 5), ["t", "rank", "path", "rate"], top, "top")

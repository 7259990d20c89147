"""Ledger repair, costs of the time, incidents and latencies from histograms: made-up cases and plain loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators.audit import PRODUCT_IMAGE_KEYS, row_image
from ledgerlens.operators.costs import cost_of_issues
from ledgerlens.operators.incidents import incident_report
from ledgerlens.operators.repair import repair_ledger, repeated_openings
from ledgerlens.operators.timeseries import daily_latency_percentiles
from ledgerlens.plans import inventory_jobs, ledger_jobs
from ledgerlens.sources.schemas import AUDIT_LOG, HTTP_REQUESTS, MOVEMENTS, PRODUCTS, SAMPLES
from ledgerlens.sources.sinks import current_version
from ledgerlens.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 10, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)
LOAD = ("Estoque inicial", "sistema")


def _movements(spark, rows):
    """Rows of (id, product, kind, quantity, before, after, reason, actor)."""
    fields = ["id", "product_id", "kind", "quantity", "quantity_before", "quantity_after", "reason", "actor", "created_at"]
    made = [dict(zip(fields, (*r, T0))) for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in MOVEMENTS.fields) for r in made], MOVEMENTS)


@pytest.mark.parametrize("chunks", [1, 3, 20])
def test_repair_chains_balances_across_ranges(spark, chunks):
    ledger = _movements(spark, [
        (1, 1, "entrada", 10, 0, 10, *LOAD), (2, 1, "saida", 4, 10, 6, None, "web"), (3, 1, "entrada", 10, 0, 10, *LOAD),
        (4, 1, "saida", 9, 10, 1, None, "web"), (5, 1, "ajuste", 7, 1, 7, None, "web"), (6, 1, "entrada", 1, 7, 8, "Estoque inicial", "web"),
        (7, 1, "other", 5, 8, 8, None, "web"), (8, 1, "entrada", 10, 0, 10, *LOAD), (9, 1, "saida", 1, 10, 9, None, "web"),
        (10, 2, "saida", 5, 3, 0, None, "web"), (11, 2, "entrada", 2, 0, 2, *LOAD), (12, 2, "entrada", 2, 0, 2, None, "sistema"),
        (13, 3, "ajuste", 4, 9, 4, None, "web"), (14, 3, "saida", 4, 4, 0, None, "web")])
    found = repair_ledger(ledger, chunks).orderBy("id").collect()
    assert [(r["id"], r["quantity_before"], r["quantity_after"], r["changed"]) for r in found] == [
        (1, 0, 10, False), (2, 10, 6, False), (4, 6, -3, True), (5, -3, 7, True), (6, 7, 8, False), (7, 8, 8, False), (9, 8, 7, True),
        (10, 3, -2, True), (12, -2, 0, True), (13, 9, 4, False), (14, 4, 0, False)]
    assert sorted(r["id"] for r in repeated_openings(ledger).collect()) == [3, 8, 11]
    assert repair_ledger(ledger.limit(0), chunks).count() == 0


def test_repaired_ledger_and_dropped_rows_are_the_stored_ones(spark, odd, monkeypatch):
    roots = []
    folder = ledger_jobs.fresh_folder
    monkeypatch.setattr(ledger_jobs, "fresh_folder", lambda *a: roots.append(folder(*a)) or roots[-1])
    kept = ledger_jobs.repair_ledger_job(spark, odd).count()
    dropped = spark.read.parquet(f"{roots[0]}/v1/dropped").count()
    assert current_version(spark, roots[0]) == "v1"
    assert kept + dropped == read_table(spark, odd, "movements").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audited_images_of_changes_and_postings_form_one_chain(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    stored = {r["id"]: r["image"] for r in read_table(spark, tables, "products").select("id", row_image(PRODUCT_IMAGE_KEYS).alias("image")).collect()}
    rows = inventory_jobs.audit_products_job(spark, tables).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    images, created = defaultdict(Counter), set()
    for r in rows:
        images[r["record_id"]][r["new_data"]] += 1
        if r["action"] == "INSERT":
            created.add(r["record_id"])
        else:
            images[r["record_id"]][r["old_data"]] -= 1
    for record, count in images.items():
        # what one record leaves the next one finds: only the first and the last image remain
        left = {image: n for image, n in count.items() if n}
        start = left.pop(stored[record], None) if record not in created else -1
        assert (start, list(left.values())) in [(-1, [1]), (None, [])], record
    assert created and len(rows) > len(images)


@pytest.mark.parametrize("chunks", [1, 8])
def test_issues_cost_what_the_log_tells(spark, chunks):
    image = lambda cost: f'{{"preco_custo": {cost}}}'
    log = [(1, -2, "UPDATE", image(1), image(2)), (1, 2, "UPDATE", image(2), image(3)), (1, 2, "UPDATE", image(3), image(4)),
           (2, 5, "UPDATE", image(7), None), (2, 6, "UPDATE", image(8), image(9)), (3, 1, "DELETE", image(5), None),
           (4, 3, "INSERT", None, image(6)), (5, 1, "UPDATE", image(5), image("null")), (9, 0, "UPDATE", None, image(2.5))]
    audit = spark.createDataFrame([(n, "produtos", i, a, old, new, "web", None, None, T0 + h * HOUR) for n, (i, h, a, old, new) in enumerate(log)], AUDIT_LOG)
    products = spark.createDataFrame([(i, f"P-{i}", "p", None, i, "un", 1, 1, Decimal("100.00"), None, True, T0, T0) for i in range(1, 7)], PRODUCTS)
    # product, hour of the issue, unit cost then
    cases = [(1, 1, 2), (1, 2, 4), (1, 9, 4), (2, 1, 7), (2, 5, 8), (2, 6, 9), (3, 0, 5), (3, 2, 100), (4, 1, 100), (4, 3, 6), (5, 2, 100), (6, 1, 100), (9, 1, 2.5), (10, 1, 0)]
    for i, hour, cost in cases:
        issue = _movements(spark, [(1, i, "saida", 2, 9, 7, None, "web"), (2, i, "entrada", 2, 9, 11, None, "web")])
        issue = issue.withColumn("created_at", issue["created_at"] + dt.timedelta(hours=hour))
        now, category = (200, i) if i < 7 else (0, None)
        assert [tuple(r) for r in cost_of_issues(issue, products, audit, chunks).collect()] == [(T0.date(), category, 2, 2 * Decimal(cost), now)], (i, hour)
    assert cost_of_issues(_movements(spark, []), products, audit).count() == 0


def test_incidents_of_adjoining_hours(spark):
    def hour(h, good, **bad):
        paths = {"a": "/items/12", "b": "/items/34/", "c": "/items/5", "d": "/zz"}
        rows = [(200, "/ok")] * good + [(503, paths[k]) for k, n in bad.items() for _ in range(n)]
        return [{"ts": T0 + h * HOUR + dt.timedelta(seconds=i), "instance": "i", "method": "GET", "path": p, "status": s, "duration_s": 0.1}
                for i, (s, p) in enumerate(rows)]
    log = hour(0, 19, a=1) + hour(1, 10, c=1, d=2) + hour(2, 20, a=1) + hour(3, 0, d=1, b=1) + hour(5, 1, d=1)
    requests = spark.createDataFrame([tuple(r[f.name] for f in HTTP_REQUESTS.fields) for r in log + log[:30]], HTTP_REQUESTS)
    sample = lambda metric, h, v, job="a": (metric, {"job": job}, T0 + h * HOUR, float(v))
    start = "app_process_start_time_seconds"
    samples = spark.createDataFrame([
        sample(start, -1, 5), sample(start, 0, 6), sample(start, 1, 6), sample(start, 1, "nan"), sample(start, 2, 7), sample(start, 3, 7),
        sample("up", 0, 0), sample("up", 1, 0), sample("up", 1, 0, "b"), sample("up", 1, 1, "b"), sample("up", 2, 0, "c")], SAMPLES)
    found = incident_report(requests, samples).orderBy("started_at").collect()
    hours = lambda t: (t.replace(tzinfo=UTC) - T0) // HOUR
    assert [(hours(r[0]), hours(r[1]), *r[2:4], *r[5:]) for r in found] == [
        (0, 2, 33, 4, "GET /items/:id", 1, 1), (3, 4, 2, 2, "GET /items/:id/", 0, 0), (5, 6, 2, 1, "GET /zz", 0, 0)]
    assert found[0]["peak_percent"] == pytest.approx(300 / 13)
    assert incident_report(requests.limit(0), samples).count() == 0


def _percentiles(rows):
    """The same percentiles, sample by sample."""
    series = defaultdict(dict)
    for r in rows:
        if not math.isnan(r["value"]):
            key = tuple(sorted(r["labels"].items()))
            series[key][r["ts"]] = max(r["value"], series[key].get(r["ts"], -math.inf))
    buckets = defaultdict(lambda: defaultdict(float))
    for key, values in series.items():
        labels, last = dict(key), None
        for ts in sorted(values):
            v = values[ts]
            if "le" in labels:
                growth = 0 if last is None else v if v < last else v - last
                buckets[ts.date(), labels.get("method"), labels.get("path")][float(labels["le"])] += growth
            last = v
    out = {}
    for key, counts in buckets.items():
        total, steps = 0.0, []
        for le in sorted(counts):
            steps.append((le, total := max(total, counts[le])))
        if steps[-1][0] != math.inf or total <= 0:
            continue
        out[key] = [total]
        for q in (0.5, 0.95, 0.99):
            lower = below = 0.0
            for le, n in steps:
                if n >= q * total:
                    out[key].append(lower if le == math.inf else lower + (le - lower) * (q * total - below) / (n - below))
                    break
                lower, below = le, n
    return out


def test_latencies_beyond_the_last_bound(spark):
    metric = "app_http_request_duration_seconds_bucket"
    counts = {"0.1": (0, 4), "0.5": (0, 3), "+Inf": (0, 10), "none": (0, 50)}
    rows = [(metric, {"method": "GET", "le": le}, T0 + i * HOUR, float(v)) for le, vs in counts.items() for i, v in enumerate(vs)]
    found = daily_latency_percentiles(spark.createDataFrame(rows, SAMPLES)).collect()
    assert [tuple(r) for r in found] == [(T0.date(), "GET", None, 10.0, 0.5, 0.5, 0.5)]

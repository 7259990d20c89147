"""Past states and runs: made-up cases, and plain loops over the stored tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import changes, ordering, reports, timeseries
from ledgerlens.operators.audit import restore_products_as_of
from ledgerlens.operators.timeseries import Grid
from ledgerlens.plans import inventory_jobs, monitoring_jobs
from ledgerlens.sources.schemas import AUDIT_LOG, PRODUCTS, SAMPLES
from ledgerlens.sources.sinks import current_version, publish
from ledgerlens.sources.tables import load_tables, read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 10, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


def test_restore_reads_the_nearest_image(spark):
    image = lambda name: f'{{"codigo": "C-1", "nome": "{name}", "descricao": null, "quantidade": 3, "preco_custo": 1.5, "ativo": false}}'
    log = [  # product, hours from the moment asked for, action, image before, image after
        (1, -2, "UPDATE", "a", "b"), (1, -1, "UPDATE", "b", "c"), (1, 1, "UPDATE", "c", "d"),
        (2, -1, "DELETE", "a", None), (3, 1, "INSERT", None, "a"), (4, 1, "UPDATE", "x", "y"), (4, 2, "UPDATE", "y", "z"),
        (5, -2, "UPDATE", "a", "kept"), (5, -1, "UPDATE", "kept", None), (6, 1, "UPDATE", None, "b"), (6, 2, "DELETE", "found", None),
        (7, -1, "UPDATE", "a", None), (8, 0, "UPDATE", "a", "on time"), (9, -1, "UPDATE", "a", "first"), (9, -1, "UPDATE", "a", "second")]
    rows = [(n, "produtos", i, action, old and image(old), new and image(new), "web", None, None, T0 + h * HOUR)
            for n, (i, h, action, old, new) in enumerate(log)]
    rows.append((99, "categorias", 10, "DELETE", image("a"), None, "web", None, None, T0 - HOUR))
    stored = [(i, f"S-{i}", "stored", None, None, "un", 1, 1, Decimal("1.00"), None, True, T0 + h * HOUR, T0)
              for i, h in ((1, -9), (7, -9), (10, -9), (11, 1))]
    found = restore_products_as_of(spark.createDataFrame(rows, AUDIT_LOG), spark.createDataFrame(stored, PRODUCTS), T0)
    assert {r["id"]: r["name"] for r in found.collect()} == {
        1: "c", 4: "x", 5: "kept", 6: "found", 7: "stored", 8: "on time", 9: "second", 10: "stored"}
    assert found.filter("id = 1").select("quantity", "unit_cost", "active", "description", "unit").first() == (3, Decimal("1.50"), False, None, None)


@pytest.mark.parametrize("chunk", [dt.timedelta(days=1), dt.timedelta(minutes=7)])
def test_outages_across_chunk_borders(spark, sf001, chunk):
    states = [0, 0, 1, 0, 1, 1, 0, 0, 0, 0, 1, 0]
    rows = [("up", {"job": "a", "quote": '"x"'}, T0 + i * dt.timedelta(minutes=5), float(v)) for i, v in enumerate(states)]
    rows += [rows[3], ("up", {"job": "a", "quote": '"x"'}, T0, float("nan")), ("up", {"job": "b"}, T0, 1.0)]
    found = timeseries.target_outages(spark.createDataFrame(rows, SAMPLES), chunk=chunk).orderBy("started_at").collect()
    minutes = lambda t: None if t is None else int((t.replace(tzinfo=UTC) - T0).total_seconds() // 300)
    assert [(*map(minutes, r[1:4]), r["down_samples"]) for r in found] == [(0, 1, 2, 2), (3, 3, 4, 1), (6, 9, 10, 4), (11, 11, None, 1)]
    stored = read_table(spark, sf001, "samples")
    assert sorted(map(str, timeseries.target_outages(stored, chunk=chunk).collect())) == sorted(map(str, timeseries.target_outages(stored).collect()))


def test_rates_on_a_fine_grid(spark):
    """A dashboard's 15 second steps with a one hour range, against each window read whole."""
    counts, total = [], 0.0
    for i in range(400):
        total = 3.0 if i in (90, 91, 250) else total + i % 5
        counts.append((T0 + dt.timedelta(seconds=30 * i + i % 7), total))
    samples = spark.createDataFrame([("c", {"job": "a"}, t, v) for t, v in counts], SAMPLES)
    grid = Grid(T0 + HOUR, T0 + 2 * HOUR, dt.timedelta(seconds=15))
    found = {r["t"].replace(tzinfo=UTC): r["rate"] for r in timeseries.counter_rate(samples, "c", grid, HOUR).collect()}
    assert len(found) == grid.steps + 1
    for t, rate in found.items():
        part = [(x.timestamp(), v) for x, v in counts if t - HOUR <= x <= t]
        (first_at, first), (last_at, last) = part[0], part[-1]
        increase = last - first + sum(a for (_, a), (_, b) in zip(part, part[1:]) if b < a)
        gap = (last_at - first_at) / (len(part) - 1)
        head, tail = (x if x < 1.1 * gap else gap / 2 for x in (first_at - t.timestamp() + 3600, t.timestamp() - last_at))
        head = min(head, (last_at - first_at) * first / increase)
        assert rate == pytest.approx(increase * (last_at - first_at + head + tail) / (last_at - first_at) / 3600)
    # two ends per step, however many samples a range holds
    rows = timeseries._series_samples(samples, "c", [], grid, HOUR)
    ends = timeseries._range_ends(rows, grid, HOUR, F.lit(0.0))
    assert ends.count() == grid.steps + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_overview_agrees_with_its_parts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = {r["t"]: r for r in monitoring_jobs.fleet_overview_job(spark, tables).collect()}
    jobs = monitoring_jobs.target_availability_job(spark, tables).collect()
    for t, row in rows.items():
        mine = [r for r in jobs if r["t"] == t]
        assert (row["targets_up"] or 0, row["targets"] or 0) == (sum(r["targets_up"] for r in mine), sum(r["targets"] for r in mine))
        assert row["cpu_percent"] is None or 0 <= row["cpu_percent"] <= 100
    assert rows.keys() >= {r["t"] for r in jobs} and any(r["cpu_percent"] is not None for r in rows.values())


def test_running_totals_over_many_ranges(spark):
    values = [(i, Decimal(i * 7919 % 101)) for i in range(500)]
    found = ordering.number_with_totals(spark.createDataFrame(values, "id long, v decimal(20,2)").repartition(7), [F.col("v").desc(), F.col("id")], "v")
    before = Decimal(0)
    for n, (row, (i, v)) in enumerate(zip(found.orderBy("position").collect(), sorted(values, key=lambda x: (-x[1], x[0])), strict=True), 1):
        assert (row["position"], row["id"], row["before"]) == (n, i, before)
        before += v


def test_nothing_issued_gives_class_c(spark, sf0001):
    products, movements = (read_table(spark, sf0001, n) for n in ("products", "movements"))
    found = reports.abc_classification(products, movements.filter("kind = 'entrada'"), T0)
    assert [tuple(r) for r in found.select("class", "cumulative_share").distinct().collect()] == [("C", None)]


def test_loaded_rows_are_products(spark, sf001):
    products, requests = (read_table(spark, sf001, n) for n in ("products", "product_requests"))
    kept = changes.load_products_if_absent(products, requests)
    rows = changes.loaded_products(products, kept, requests, T0)
    top = products.agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in rows.collect()) == list(range(top + 1, top + 1 + kept.count()))
    needed = [f.name for f in PRODUCTS.fields if not f.nullable]
    assert rows.dropna(subset=needed).count() == kept.count()


def test_exports_replace_and_versions_follow_the_newest(spark, sf0001, tmp_path):
    first = sorted(map(tuple, inventory_jobs.export_movements_json_job(spark, sf0001).collect()))
    assert sorted(map(tuple, inventory_jobs.export_movements_json_job(spark, sf0001).collect())) == first
    assert sum(r[1] for r in first) == read_table(spark, sf0001, "movements").count()
    assert current_version(spark, str(tmp_path)) is None
    for version in ("v2", "v1"):
        publish(spark, str(tmp_path), version)
        assert current_version(spark, str(tmp_path)) == version


def test_load_tables_counts_every_row(spark, sf0001):
    assert {r["table_name"]: r["rows"] for r in load_tables(spark, sf0001).collect()}["products"] == read_table(spark, sf0001, "products").count()


def test_names_as_patterns_without_fixed_letters(spark):
    t0 = T0
    stored = spark.createDataFrame([(1, "Ferramentas", "#000000", t0, t0), (2, "50% off_x", "#000000", t0, t0)],
                                   "id long, name string, color string, created_at timestamp, updated_at timestamp")
    names = ["%ent%", "fe%as", "__", "%x", r"50\% off\_x", r"5_\% of%", "%zzz%", "f_r_a_e%", r"ferra\%"]
    requests = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "seq long, name string, color string")
    taken = {r["seq"] for r in changes.insert_categories(stored, requests).filter("outcome = 'duplicate_name'").collect()}
    assert taken == {0, 1, 3, 4, 5, 7}


def test_forecast_beats_guessing_nothing_and_ignores_the_future(spark, sf001):
    products, movements = (read_table(spark, sf001, n) for n in ("products", "movements"))
    as_of = dt.datetime(2026, 3, 24, tzinfo=UTC)
    found = {r["product_id"]: r["forecast_units"] for r in reports.forecast_demand(products, movements, as_of).collect()}
    past = movements.filter(F.col("created_at") < F.lit(as_of))
    assert found == {r["product_id"]: r["forecast_units"] for r in reports.forecast_demand(products, past, as_of).collect()}
    week = movements.filter((F.col("kind") == "saida") & (F.col("created_at") >= F.lit(as_of)) & (F.col("created_at") < F.lit(as_of + dt.timedelta(days=7))))
    actual = {r["product_id"]: r["n"] for r in week.groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}
    assert found.keys() == {r["id"] for r in products.filter("active").collect()} and min(found.values()) == 0
    assert sum(abs(v - actual.get(i, 0)) for i, v in found.items()) < sum(actual.get(i, 0) for i in found)

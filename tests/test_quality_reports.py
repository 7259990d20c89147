"""Validation, defaults, cleansing, reports and audit readers on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerlens.operators import audit, quality, reports
from ledgerlens.sources.schemas import (AUDIT_LOG, CATEGORIES, CATEGORY_REQUESTS, MOVEMENTS,
                                        PRODUCT_REQUESTS, PRODUCTS)

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 31, 9, tzinfo=UTC)
AS_OF = dt.datetime(2026, 3, 31, tzinfo=UTC)


def _requests(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_REQUESTS)


def test_product_rules_report_every_error(spark):
    reqs = _requests(spark, [
        (1, "insert", None, "ab", "x", None, None, None, -1, None, None, None),
        (2, "insert", None, "AB-12\n", "ok", "", 0, "un", 0, 0, Decimal("0.00"), ""),
        (3, "insert", None, None, None, "d" * 501, None, "UN", 1000000, -1, Decimal("1000000.00"), "l" * 51),
        (3, "insert", None, None, None, "d" * 501, None, "UN", 1000000, -1, Decimal("1000000.00"), "l" * 51)])
    out = {r["seq"]: (r["valid"], r["errors"]) for r in quality.validate_products(reqs).collect()}
    assert out[1] == (False, ["code:pattern", "name:length", "quantity:range"])
    assert out[2] == (False, ["code:pattern"])
    assert out[3] == (False, ["code:required", "name:required", "description:max", "unit:invalid",
                              "quantity:range", "min_quantity:min", "unit_cost:range", "location:max"])
    assert len(out) == 3


def test_defaults_and_cleansing(spark):
    reqs = _requests(spark, [(1, "insert", None, " ab_12-x ", "\t Name  ", "", 0, None, None, 0, None, ""),
                             (2, "update", 5, None, None, None, None, None, 7, None, None, "  ")])
    d = {r["seq"]: r.asDict() for r in quality.apply_defaults_products(reqs).collect()}
    assert (d[1]["min_quantity"], d[1]["category_id"], d[1]["location"], d[1]["unit"]) == (5, None, None, "un")
    assert d[1]["quantity"] == 0 and d[1]["unit_cost"] == Decimal("0.00") and d[1]["description"] is None
    assert d[2]["location"] == "  " and d[2]["quantity"] == 7
    c = {r["seq"]: r.asDict() for r in quality.cleanse_records(reqs).collect()}
    assert c[1]["code"] == "AB12-X" and c[1]["name"] == "Name" and c[2]["code"] == "" and c[2]["location"] == ""
    again = quality.cleanse_records(quality.cleanse_records(reqs).selectExpr(
        "seq", "'insert' AS op", "CAST(NULL AS BIGINT) AS id", "code", "name", "description",
        "CAST(NULL AS BIGINT) AS category_id", "CAST(NULL AS STRING) AS unit", "quantity", "min_quantity",
        "unit_cost", "location"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, quality.cleanse_records(reqs).collect()))


def test_category_rules(spark):
    reqs = spark.createDataFrame([(1, None, "#12345"), (2, "ok", "#ABCDEF"), (3, "x", " #abcdef")],
                                 CATEGORY_REQUESTS)
    out = {r["seq"]: r["errors"] for r in quality.validate_categories(reqs).collect()}
    assert out == {1: ["name:required", "color:pattern"], 2: [], 3: ["name:length", "color:pattern"]}


def _moves(spark, rows):
    return spark.createDataFrame(rows, MOVEMENTS)


def test_daily_stats_worked_example(spark):
    day = dt.datetime(2026, 3, 20, 10, tzinfo=UTC)
    rows = [(1, 1, "saida", 7, 10, 3, None, "a", day), (3, 1, "saida", 3, 3, 0, None, "a", day),
            (4, 1, "entrada", 4, 0, 4, None, "a", day), (5, 1, "ajuste", 20, 4, 20, None, "a", day),
            (6, 1, "entrada", 1, 0, 1, None, "a", dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=UTC)),
            (7, 1, "entrada", 1, 0, 1, None, "a", dt.datetime(2026, 3, 1, tzinfo=UTC)),
            (8, 1, "entrada", 1, 0, 1, None, "a", dt.datetime(2026, 3, 31, 0, 0, 1, tzinfo=UTC))]
    out = {r["date"]: r.asDict() for r in reports.daily_movement_stats(_moves(spark, rows), AS_OF, 30).collect()}
    d = out[dt.date(2026, 3, 20)]
    assert (d["movements"], d["units_in"], d["units_out"], d["day_balance"], d["net_change"]) == (4, 4, 10, -26, 10)
    assert sorted(out) == [dt.date(2026, 3, 1), dt.date(2026, 3, 20)]


def test_page_info_feed_and_kpis(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    prods = spark.createDataFrame([(1, "TI-001", "a", None, None, "un", 3, 5, Decimal("2.50"), None, True, t, t)],
                                  PRODUCTS)
    rows = [(i, 1, "saida", 1, 1, 0, None, "a", t + dt.timedelta(minutes=i)) for i in range(1, 101)]
    rows.append((0, 1, "entrada", 1, 0, 1, None, "a", t))
    moves = _moves(spark, rows)
    info = reports.movement_page_info(moves, prods, 50, 50).collect()[0]
    assert (info["total"], info["pages"], info["has_next"]) == (101, 3, True)
    assert reports.movement_page_info(moves, prods, 50, 100).collect()[0]["has_next"] is False
    assert reports.movement_feed(moves, prods, "entrada", None, 50).count() == 0
    assert reports.movement_feed(moves, prods, "entrada", None, 101).count() == 1
    empty = reports.inventory_kpis(prods.limit(0), moves.limit(0), AS_OF).collect()[0]
    assert (empty["active_products"], empty["low_stock"], empty["movements_24h"]) == (0, 0, 0)
    assert empty["stock_value"] == Decimal("0.00")
    k = reports.inventory_kpis(prods, moves, AS_OF).collect()[0]
    assert (k["active_products"], k["low_stock"], k["stock_value"]) == (1, 1, Decimal("7.50"))


def test_audit_readers(spark):
    old = {"id": 1, "codigo": "A", "quantidade": 5, "preco_custo": 1.5, "atualizado_em": "x"}
    rows = [(1, "produtos", 1, "UPDATE", json.dumps(old), json.dumps({**old, "atualizado_em": "y"}),
             "app", None, None, T0),
            (2, "produtos", 1, "UPDATE", json.dumps(old),
             json.dumps({**old, "quantidade": 7, "preco_custo": 1.50, "novo": None}), "app", None, None,
             T0 + dt.timedelta(seconds=1)),
            (3, "produtos", 1, "INSERT", None, json.dumps(old), "app", None, None, T0 - dt.timedelta(days=1)),
            (4, "categorias", 1, "UPDATE", json.dumps({"a": "1", "b": 2, "c": {"x": 1, "y": None}}),
             json.dumps({"a": 1, "b": 2.0, "c": {"y": None, "x": 1}}), "app", None, None, T0)]
    log = spark.createDataFrame(rows, AUDIT_LOG)
    ch = {r["id"]: (r["changed"], r["noop"]) for r in audit.audit_changed_fields(log).collect()}
    assert ch[1] == (["atualizado_em"], True)
    assert ch[2] == (["novo", "quantidade"], False)
    assert ch[4] == (["a"], False)  # text "1" is not the number 1; 2 equals 2.0
    hist = [(r["version"], r["id"], r["quantity"]) for r in
            audit.record_history(log, "produtos", 1).orderBy("version").collect()]
    assert hist == [(1, 3, 5), (2, 1, 5), (3, 2, 7)]


def test_category_audit_images(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    cats = spark.createDataFrame([(7, "Tools", "#000000", t, t)], CATEGORIES)
    reqs = spark.createDataFrame([(1, "Garden", None), (2, "tools", None)], CATEGORY_REQUESTS)
    rows = audit.audit_categories(cats, reqs, AS_OF, "app_rw").collect()
    assert len(rows) == 1 and rows[0]["record_id"] == 8 and rows[0]["old_data"] is None
    assert json.loads(rows[0]["new_data"]) == {"id": 8, "nome": "Garden", "cor": "#6366f1",
                                               "criado_em": "2026-03-31T00:00:00.000000+00:00",
                                               "atualizado_em": "2026-03-31T00:00:00.000000+00:00"}


def test_snapshot_diff_classifies_changes(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    before = spark.createDataFrame([(1, "A", "#000000", t, t), (2, "B", "#000000", t, t),
                                    (3, "C", "#000000", t, t)], CATEGORIES)
    after = spark.createDataFrame([(1, "A", "#000000", t, AS_OF), (3, "C", "#000000", t, t),
                                   (4, "D", "#000000", AS_OF, AS_OF)], CATEGORIES)
    touched = spark.createDataFrame([(1,), (2,), (4,)], "id long")
    rows = {r["record_id"]: r.asDict() for r in
            audit.audit_snapshot_diff(before, after, touched, "categorias", AS_OF, "app_rw").collect()}
    assert {k: v["action"] for k, v in rows.items()} == {1: "UPDATE", 2: "DELETE", 4: "INSERT"}
    assert rows[2]["new_data"] is None and rows[4]["old_data"] is None
    assert json.loads(rows[1]["new_data"])["atualizado_em"] == "2026-03-31T00:00:00.000000+00:00"

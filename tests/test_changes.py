"""Catalog change batches against requests applied one at a time."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from ledgerlens.operators import changes
from ledgerlens.plans import inventory_jobs
from ledgerlens.sources.schemas import CATEGORIES, CATEGORY_REQUESTS
from ledgerlens.sources.tables import read_table
from tests.brute import read_rows
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 31, tzinfo=UTC)
UNITS = {"un", "cx", "rolo", "kg", "lt", "m"}


def product_valid(r) -> bool:
    def n(x):
        return 0 if x is None else len(x)
    return (r["code"] is not None and re.fullmatch(r"[A-Z0-9-]{4,20}", r["code"]) is not None
            and r["name"] is not None and 2 <= len(r["name"]) <= 100 and n(r["description"]) <= 500
            and (r["unit"] is None or r["unit"] in UNITS)
            and (r["quantity"] is None or 0 <= r["quantity"] <= 999999)
            and (r["min_quantity"] is None or r["min_quantity"] >= 0)
            and (r["unit_cost"] is None or Decimal(0) <= r["unit_cost"] <= Decimal("999999.99"))
            and n(r["location"]) <= 50)


def stored(r) -> dict:
    return {"unit": r["unit"] or "un", "quantity": 0 if r["quantity"] is None else r["quantity"],
            "min_quantity": 5 if not r["min_quantity"] else r["min_quantity"],
            "unit_cost": Decimal("0.00") if r["unit_cost"] is None else r["unit_cost"],
            "category_id": None if r["category_id"] == 0 else r["category_id"],
            "description": None if r["description"] == "" else r["description"],
            "location": None if r["location"] == "" else r["location"]}


def apply_one_by_one(products, categories, requests):
    cats = {c["id"] for c in categories}
    rows = {p["id"]: dict(p) for p in products}
    top = max(rows) if rows else 0
    seen = set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if r["op"] == "insert":
            v = stored(r)
            if not product_valid(r) or (v["category_id"] is not None and v["category_id"] not in cats):
                continue
            if any(p["code"] == r["code"] for p in rows.values()):
                continue
            top += 1
            rows[top] = {"id": top, "code": r["code"], "name": r["name"], **v, "active": True,
                         "created_at": AS_OF, "updated_at": AS_OF}
        elif r["op"] == "update":
            p = rows.get(r["id"])
            v = stored(r)
            if (not product_valid(r) or p is None or not p["active"]
                    or (v["category_id"] is not None and v["category_id"] not in cats)):
                continue
            p.update({"name": r["name"], **{k: v[k] for k in changes.UPDATE_FIELDS if k != "name"},
                      "updated_at": AS_OF})
        elif r["op"] == "delete":
            p = rows.get(r["id"])
            if p is not None and p["active"]:
                p.update({"active": False, "updated_at": AS_OF})
    return list(rows.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_equals_requests_one_by_one(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = apply_one_by_one(read_rows(f"{tables}/products.parquet"),
                                read_rows(f"{tables}/categories.parquet"),
                                read_rows(f"{tables}/product_requests.parquet"))
    got = changes.apply_product_changes(read_table(spark, tables, "products"),
                                        read_table(spark, tables, "categories"),
                                        read_table(spark, tables, "product_requests"), AS_OF)
    assert_same_rows(got, got.columns, expected, "snapshot")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_outcomes_equal_requests_one_by_one(spark, data_root, folder, monkeypatch):
    """Each update and delete is judged by what the requests before it left."""
    tables = f"{data_root}/{folder}"
    products, categories, requests = (read_rows(f"{tables}/{n}.parquet") for n in ("products", "categories", "product_requests"))
    inserts = insert_outcomes_loop(products, categories, requests)
    known, alive = {c["id"] for c in categories}, {p["id"] for p in products if p["active"]}
    want, last = {}, {}
    for seq, r in sorted({r["seq"]: r for r in requests}.items()):
        if r["op"] == "insert":
            want[seq] = inserts[seq][0]
            alive |= {inserts[seq][1]} - {None}
        elif r["op"] == "delete":
            want[seq] = "deactivated" if r["id"] in alive else "not_found"
            alive -= {r["id"]}
        elif not product_valid(r) or r["id"] is None:
            want[seq] = "invalid"
        elif r["id"] not in alive:
            want[seq] = "not_found"
        elif stored(r)["category_id"] not in known | {None}:
            want[seq] = "unknown_category"
        else:
            want[seq], last[r["id"]] = "superseded", seq
    want |= dict.fromkeys(last.values(), "updated")
    folders = []
    monkeypatch.setattr(inventory_jobs, "publish", lambda spark, root, version: folders.append(f"{root}/{version}"))
    inventory_jobs.apply_product_changes_job(spark, tables)
    rows = spark.read.parquet(f"{folders[0]}/outcomes").collect()
    assert len(rows) == len(want) and {r["seq"]: r["outcome"] for r in rows} == want


def test_insert_outcomes(spark, sf001):
    out = changes.insert_products(read_table(spark, sf001, "products"), read_table(spark, sf001, "categories"),
                                  read_table(spark, sf001, "product_requests")).collect()
    inserted = sorted((r["seq"], r["id"]) for r in out if r["outcome"] == "inserted")
    top = read_table(spark, sf001, "products").agg({"id": "max"}).first()[0]
    assert [i for _, i in inserted] == list(range(top + 1, top + 1 + len(inserted)))
    assert {r["outcome"] for r in out} <= {"inserted", "invalid", "unknown_category", "duplicate_code",
                                           "duplicate_inactive_code"}
    assert all(r["code"] is None for r in out if r["outcome"] != "inserted")


def test_update_last_valid_wins(spark, sf001):
    out = changes.update_products(read_table(spark, sf001, "products"), read_table(spark, sf001, "categories"),
                                  read_table(spark, sf001, "product_requests")).collect()
    by_id = {}
    for r in out:
        if r["outcome"] in ("updated", "superseded"):
            by_id.setdefault(r["id"], []).append((r["seq"], r["outcome"]))
    for rows in by_id.values():
        rows.sort()
        assert rows[-1][1] == "updated" and all(o == "superseded" for _, o in rows[:-1])


def test_category_names_as_patterns(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    cats = spark.createDataFrame([(1, "Tools", "#000000", t0, t0), (2, "Peças 100%", "#000000", t0, t0)],
                                 CATEGORIES)
    reqs = spark.createDataFrame([(1, "TOOLS", None), (2, "T_ols", None), (3, "Toys", "#ABCDEF"),
                                  (4, "toys", None), (5, "x", None), (6, "Nice", "#12345"),
                                  (7, "peças%", None), (8, "P%", "#abcdef")], CATEGORY_REQUESTS)
    out = {r["seq"]: (r["outcome"], r["id"], r["color"])
           for r in changes.insert_categories(cats, reqs).collect()}
    assert out == {1: ("duplicate_name", None, None), 2: ("duplicate_name", None, None),
                   3: ("inserted", 3, "#ABCDEF"), 4: ("duplicate_name", None, None),
                   5: ("invalid", None, None), 6: ("invalid", None, None),
                   7: ("duplicate_name", None, None), 8: ("duplicate_name", None, None)}


def test_loads_are_idempotent(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from ledgerlens.plans.ledger_jobs import append_opening_movements
    products = read_table(spark, sf001, "products")
    reqs = read_table(spark, sf001, "product_requests")
    kept = changes.load_products_if_absent(products, reqs)
    codes = [r["code"] for r in kept.collect()]
    assert len(codes) == len(set(codes))
    grown = products.select("code").unionByName(kept.select("code"))
    assert changes.load_products_if_absent(grown, reqs).count() == 0
    ledger_path = str(tmp_path / "ledger")
    first = append_opening_movements(spark, products, ledger_path).count()
    assert first == products.filter(F.col("quantity") > 0).count()
    assert append_opening_movements(spark, products, ledger_path).count() == 0
    assert spark.read.parquet(ledger_path).count() == first


def test_json_export_keeps_nulls_and_replaces_dates(spark, sf0001, tmp_path):
    import json as _json
    import os

    from ledgerlens.sources.sinks import export_movements_json, export_summary, read_movements_export
    moves = read_table(spark, sf0001, "movements")
    path = str(tmp_path / "export")
    export_movements_json(moves, path)
    export_movements_json(moves, path)
    back = read_movements_export(spark, path)
    assert back.count() == moves.count()
    summary = {r["date"]: r["rows"] for r in export_summary(back).collect()}
    assert sum(summary.values()) == moves.count()
    some_dir = sorted(d for d in os.listdir(path) if d.startswith("date="))[0]
    some_file = next(f for f in os.listdir(os.path.join(path, some_dir)) if f.endswith(".json"))
    with open(os.path.join(path, some_dir, some_file), encoding="utf-8") as fh:
        record = _json.loads(fh.readline())
    assert "reason" in record and len(record) == 9


def insert_outcomes_loop(products, categories, requests):
    cats = {c["id"] for c in categories}
    active_codes = {p["code"] for p in products if p["active"]}
    inactive_codes = {p["code"] for p in products if not p["active"]}
    top = max((p["id"] for p in products), default=0)
    out, seen, taken = {}, set(), set()
    for r in sorted((r for r in requests if r["op"] == "insert"), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        v = stored(r)
        if not product_valid(r):
            out[r["seq"]] = ("invalid", None)
        elif v["category_id"] is not None and v["category_id"] not in cats:
            out[r["seq"]] = ("unknown_category", None)
        elif r["code"] in active_codes or r["code"] in taken:
            out[r["seq"]] = ("duplicate_code", None)
        elif r["code"] in inactive_codes:
            out[r["seq"]] = ("duplicate_inactive_code", None)
        else:
            top += 1
            taken.add(r["code"])
            out[r["seq"]] = ("inserted", top)
    return out


def update_outcomes_loop(products, categories, requests):
    cats = {c["id"] for c in categories}
    active = {p["id"] for p in products if p["active"]}
    out, seen, last = {}, set(), {}
    for r in sorted((r for r in requests if r["op"] == "update"), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        v = stored(r)
        if not product_valid(r) or r["id"] is None:
            out[r["seq"]] = "invalid"
        elif r["id"] not in active:
            out[r["seq"]] = "not_found"
        elif v["category_id"] is not None and v["category_id"] not in cats:
            out[r["seq"]] = "unknown_category"
        else:
            out[r["seq"]] = "superseded"
            last[r["id"]] = r["seq"]
    for seq in last.values():
        out[seq] = "updated"
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insert_and_update_outcomes_match_loops(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    products = read_rows(f"{tables}/products.parquet")
    categories = read_rows(f"{tables}/categories.parquet")
    requests = read_rows(f"{tables}/product_requests.parquet")
    p, c, r = (read_table(spark, tables, n) for n in ("products", "categories", "product_requests"))
    got = {x["seq"]: (x["outcome"], x["id"]) for x in changes.insert_products(p, c, r).collect()}
    assert got == insert_outcomes_loop(products, categories, requests)
    got = {x["seq"]: x["outcome"] for x in changes.update_products(p, c, r).collect()}
    assert got == update_outcomes_loop(products, categories, requests)


def category_outcomes_loop(categories, requests):
    def like(pattern, text):
        rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.lower())
        return re.fullmatch(rx, text.lower(), flags=re.S) is not None

    stored_names = [c["name"] for c in categories]
    top = max((c["id"] for c in categories), default=0)
    out, inserted = {}, set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        name, color = r["name"], r["color"]
        ok = (name is not None and 2 <= len(name) <= 50
              and (color is None or re.fullmatch(r"#[0-9a-fA-F]{6}", color) is not None))
        if not ok:
            out[r["seq"]] = ("invalid", None, None, None)
        elif any(like(name, s) for s in stored_names) or name.lower() in inserted:
            out[r["seq"]] = ("duplicate_name", None, None, None)
        else:
            top += 1
            inserted.add(name.lower())
            out[r["seq"]] = ("inserted", top, name, color or "#6366f1")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_category_outcomes_match_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = category_outcomes_loop(read_rows(f"{tables}/categories.parquet"),
                                  read_rows(f"{tables}/category_requests.parquet"))
    got = {x["seq"]: (x["outcome"], x["id"], x["name"], x["color"]) for x in changes.insert_categories(
        read_table(spark, tables, "categories"), read_table(spark, tables, "category_requests")).collect()}
    assert got == want


def test_apply_updates_stamps_every_match(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    cats = spark.createDataFrame([(1, "A", "#000000", t0, t0), (2, "B", "#111111", t0, t0)], CATEGORIES)
    ch = spark.createDataFrame([(1, "A", "#222222"), (3, "C", "#333333")], "id long, name string, color string")
    out = {r["id"]: r.asDict() for r in changes.apply_updates(cats, ch, "id", AS_OF).collect()}
    assert out[1]["color"] == "#222222" and out[1]["updated_at"].replace(tzinfo=None) == dt.datetime(2026, 3, 31)
    assert out[2]["color"] == "#111111" and out[2]["updated_at"].replace(tzinfo=None) == dt.datetime(2026, 1, 1)
    assert sorted(out) == [1, 2]

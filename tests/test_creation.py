"""Creation from request bodies equals inserting them one at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import inventory_jobs
from ledgerlens.sources.payloads import ingest_category_payloads, ingest_movement_payloads, ingest_product_payloads
from ledgerlens.sources.schemas import API_PAYLOADS
from ledgerlens.sources.tables import read_table
from tests.brute import post_in_order, read_rows
from tests.test_changes import category_outcomes_loop, insert_outcomes_loop, product_valid, stored


def _in_order(payloads, typed):
    """Typed bodies as requests numbered by arrival; bodies with type errors apart."""
    times = {r["payload_id"]: r["received_at"] for r in payloads.collect()}
    rows = {r["payload_id"]: r.asDict() for r in typed.collect()}
    refused = {i: "malformed" if r["malformed"] else "invalid" for i, r in rows.items() if r["malformed"] or r["errors"]}
    ranked = sorted(rows.keys() - refused.keys(), key=lambda i: (times[i], i))
    return [rows[i] | {"seq": n, "op": "insert"} for n, i in enumerate(ranked)], refused, ranked


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_creation_matches_loops(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    payloads = read_table(spark, tables, "api_payloads")
    products, categories = (read_rows(f"{tables}/{n}.parquet") for n in ("products", "categories"))

    requests, refused, ranked = _in_order(payloads, ingest_product_payloads(payloads))
    want = {ranked[n]: v for n, v in insert_outcomes_loop(products, categories, requests).items()}
    rows = inventory_jobs.create_products_from_payloads_job(spark, tables).collect()
    assert len(rows) == len(want) + len(refused)
    assert {r["payload_id"]: (r["outcome"], r["id"]) for r in rows} == want | {i: (o, None) for i, o in refused.items()}
    assert all((r["outcome"] == "inserted") == (r["name"] is not None) for r in rows)

    requests, refused, ranked = _in_order(payloads, ingest_category_payloads(payloads))
    want = {ranked[n]: v for n, v in category_outcomes_loop(categories, requests).items()}
    rows = inventory_jobs.create_categories_from_payloads_job(spark, tables).collect()
    assert len(rows) == len(want) + len(refused)
    assert {r["payload_id"]: (r["outcome"], r["id"], r["name"], r["color"]) for r in rows} == want | {
        i: (o, None, None, None) for i, o in refused.items()}


def replay_loop(categories, products, payloads, typed):
    """Apply one body after another to plain dictionaries."""
    names, taken = categories, set()
    known = {c["id"] for c in categories}
    codes = {p["code"]: any(q["active"] for q in products if q["code"] == p["code"]) for p in products}
    stock = {p["id"]: p["quantity"] for p in products if p["active"]}
    top_category, top_product = max(known, default=0), max((p["id"] for p in products), default=0)
    out = {}
    for _, i, entity in sorted({(p["received_at"], p["payload_id"], p["entity"]) for p in payloads}):
        row = typed[i]
        result = ("malformed" if row["malformed"] else "invalid" if row["errors"] else None, None, None)
        if result[0]:
            pass
        elif entity == "category":
            outcome, _, name, _ = category_outcomes_loop(names, [row | {"seq": 0}])[0]
            if outcome == "inserted" and name.lower() in taken:
                outcome = "duplicate_name"
            if outcome == "inserted":
                top_category += 1
                taken.add(name.lower())
                known.add(top_category)
            result = (outcome, top_category if outcome == "inserted" else None, None)
        elif entity == "product":
            value = stored(row)
            if not product_valid(row):
                result = ("invalid", None, None)
            elif value["category_id"] is not None and value["category_id"] not in known:
                result = ("unknown_category", None, None)
            elif row["code"] in codes:
                result = ("duplicate_code" if codes[row["code"]] else "duplicate_inactive_code", None, None)
            else:
                top_product += 1
                codes[row["code"]], stock[top_product] = True, value["quantity"]
                result = ("inserted", top_product, value["quantity"])
        else:
            product = [{"id": k, "quantity": stock[k], "active": True} for k in [row["product_id"]] if k in stock]
            accepted, rejected, balance = post_in_order(product, [row | {"seq": 0}])
            stock |= balance
            result = ("accepted", row["product_id"], accepted[0]["quantity_after"]) if accepted else (rejected[0][2], None, None)
        out[i] = (entity, *result)
    return out


def _typed_bodies(payloads):
    return {r["payload_id"]: r.asDict() for ingest in (ingest_category_payloads, ingest_product_payloads, ingest_movement_payloads)
            for r in ingest(payloads).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    payloads = read_table(spark, tables, "api_payloads")
    want = replay_loop(*(read_rows(f"{tables}/{n}.parquet") for n in ("categories", "products")),
                       [r.asDict() for r in payloads.collect()], _typed_bodies(payloads))
    rows = inventory_jobs.replay_api_payloads_job(spark, tables).collect()
    assert len(rows) == len(want)
    assert {r["payload_id"]: tuple(r)[1:] for r in rows} == want


def test_replay_finds_only_what_came_before(spark, sf0001, tmp_path):
    """Made-up bodies that name a category and a product before and after their creation."""
    categories, products = (read_table(spark, sf0001, n) for n in ("categories", "products"))
    category, product = (t.agg({"id": "max"}).first()[0] + 1 for t in (categories, products))
    item = '{"codigo": "NEW-%d", "nome": "Novo", "categoria_id": %d, "quantidade": 5}'
    move = '{"produto_id": %d, "tipo": "saida", "quantidade": %d}'
    bodies = [("product", item % (1, category)), ("category", '{"nome": "Feita agora"}'), ("movement", move % (product, 1)),
              ("product", item % (1, category)), ("movement", move % (product, 4)), ("movement", move % (product, 2)),
              ("movement", '{"produto_id": 1'), ("product", item % (1, category))]
    at = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    payloads = spark.createDataFrame([(100 - n, e, at + dt.timedelta(seconds=n), b) for n, (e, b) in enumerate(bodies)], API_PAYLOADS)
    folder = inventory_jobs.replay_api_payloads(spark, categories, products, payloads.union(payloads), str(tmp_path / "replay"), "v1")
    read = lambda table: spark.read.parquet(f"{folder}/{table}")
    found = {100 - r["payload_id"]: (r["outcome"], r["record_id"], r["quantity_after"]) for r in read("replayed").collect()}
    assert found == {
        0: ("unknown_category", None, None), 1: ("inserted", category, None), 2: ("not_found", None, None), 3: ("inserted", product, 5),
        4: ("accepted", product, 1), 5: ("insufficient_stock", None, None), 6: ("malformed", None, None), 7: ("duplicate_code", None, None)}
    assert read("products").filter(f"id = {product}").first()["quantity"] == 1
    assert read("categories").count() == categories.count() + 1
    assert read("quarantine").count() == 1 and read("movements").count() == 1 and read("rejected").count() == 2
    assert sorted((r["table_name"], r["action"]) for r in read("audit").collect()) == [
        ("categorias", "INSERT"), ("produtos", "INSERT"), ("produtos", "UPDATE")]

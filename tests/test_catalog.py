"""Catalog helpers: prefixes, similarity, search, codes, text formats."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.similarity import similarity
from ledgerlens.operators import catalog, duplicates, search
from ledgerlens.sources.schemas import CATEGORIES, PRODUCT_REQUESTS, PRODUCTS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _cats(spark, names):
    return spark.createDataFrame([(i + 1, n, "#6366f1", T0, T0) for i, n in enumerate(names)], CATEGORIES)


def _prods(spark, rows):
    """rows: (id, code, name, description, category_id, quantity, min, active)."""
    return spark.createDataFrame(
        [(i, c, n, d, cat, "un", q, m, Decimal("1234.50"), None, a, T0, T0)
         for i, c, n, d, cat, q, m, a in rows], PRODUCTS)


def test_category_prefixes(spark):
    names = ["ELÉTRICO", "Móveis", "4x4", "123", "LIMPEZA ", "Informática", "escritório", "M"]
    out = {r["name"]: r["prefix"] for r in catalog.category_prefixes(_cats(spark, names)).collect()}
    assert out == {"ELÉTRICO": "EL", "Móveis": "MV", "4x4": "X", "123": "PR", "LIMPEZA ": "LI",
                   "Informática": "TI", "escritório": "ES", "M": "M"}


def test_trigram_similarity(spark):
    df = spark.createDataFrame([("red widget", "widget"), ("word", "two words"), (None, "x"),
                                ("!!", "abc")], "a string, b string")
    got = [r[0] for r in df.select(similarity(F.col("a"), F.col("b"))).collect()]
    assert abs(got[0] - 7 / 11) < 1e-12 and abs(got[1] - 4 / 11) < 1e-12
    assert got[2] == 0.0 and got[3] == 0.0


def test_search_ranks_only_matches(spark):
    prods = _prods(spark, [(1, "TI-001", "red widget", None, 1, 5, 1, True),
                           (2, "TI-002", "widget", "blue", 1, 5, 1, True),
                           (3, "TI-003", "gadget", "has widget inside", None, 5, 1, True),
                           (4, "TI-004", "widget", None, 1, 5, 1, False),
                           (5, "TI-005", "red widgte", None, 1, 5, 1, True)])
    cats = _cats(spark, ["Tools"])
    rows = search.search_products(prods, cats, "  widget ").collect()
    assert [r["id"] for r in rows] == [2, 1, 3]
    assert [r["position"] for r in rows] == [1, 2, 3] and {r["total"] for r in rows} == {3}
    assert abs(rows[1]["relevance"] - 7 / 11) < 1e-12
    assert search.search_products(prods, cats, None).count() == 0
    page2 = search.search_products(prods, cats, "widget", limit=1, offset=1).collect()
    assert [(r["position"], r["id"], r["total"]) for r in page2] == [(2, 1, 3)]
    assert search.search_products(prods, cats, "   ").count() == 4  # blank browses


def test_text_filter_wildcards_and_blanks(spark):
    prods = _prods(spark, [(1, "AB-1", "Cabo 100%", None, 1, 5, 1, True),
                           (2, "AB-2", "cabo_x", None, 1, 5, 1, True),
                           (3, "XY-3", "CABOX", None, 1, 5, 1, False)])
    ids = lambda t: sorted(r["id"] for r in catalog.filter_products_by_text(prods, t).collect())
    assert ids("CABO") == [1, 2] and ids("o_x") == [2] and ids("") == [1, 2] and ids(None) == []
    assert ids(" cabo") == []


def test_next_codes_count_on_and_pad(spark):
    cats = _cats(spark, ["Informática", "Móveis"])
    prods = _prods(spark, [(1, "TI-999", "a", None, 1, 1, 1, True), (2, "TI-5000", "b", None, 1, 1, 1, False),
                           (3, "PR-041", "c", None, None, 1, 1, True), (4, "MV-xx", "d", None, 2, 1, 1, True)])
    reqs = spark.createDataFrame(
        [(10, "insert", None, None, "n", None, 1, None, None, None, None, None),
         (11, "insert", None, None, "n", None, 1, None, None, None, None, None),
         (12, "insert", None, None, "n", None, 0, None, None, None, None, None),
         (13, "insert", None, None, "n", None, None, None, None, None, None, None),
         (14, "insert", None, None, "n", None, 2, None, None, None, None, None),
         (15, "update", 1, None, "n", None, 2, None, None, None, None, None)], PRODUCT_REQUESTS)
    out = {r["seq"]: r["code"] for r in catalog.next_product_codes(cats, prods, reqs).collect()}
    assert out == {10: "TI-1000", 11: "TI-1001", 12: "PR-042", 13: "PR-043", 14: "MV-001"}


def test_report_formats(spark):
    prods = _prods(spark, [(1, "A&B/1", "<b>\"x\"'", None, None, 1, 1, True)])
    row = catalog.product_report(prods, _cats(spark, ["x"])).collect()[0]
    assert row["code_html"] == "A&amp;B&#x2F;1"
    assert row["name_html"] == "&lt;b&gt;&quot;x&quot;&#x27;"
    assert row["category"] == "—" and row["location"] == "—" and row["cost_text"] == "R$ 1.234,50"


def test_status_and_gauge_examples(spark):
    prods = _prods(spark, [(i, f"C-{i}", "n", None, None, q, 5, True) for i, q in
                           enumerate([0, 5, 6, 10, 11], start=1)])
    status = [r["status"] for r in catalog.product_summary(prods, _cats(spark, ["x"])).orderBy("id").collect()]
    assert status == ["ZERADO", "CRITICO", "ATENCAO", "ATENCAO", "OK"]
    g = _prods(spark, [(1, "C-1", "n", None, None, 3, 5, True), (2, "C-2", "n", None, None, 30, 5, True),
                       (3, "C-3", "n", None, None, 0, 0, True)])
    got = [(r["fill_percent"], r["level"], r["badge"]) for r in catalog.stock_gauge(g).orderBy("id").collect()]
    assert got == [(30.0, "warn", "BAIXO"), (100.0, "ok", None), (100.0, "bad", "ZERADO")]


def _prefix_of(name):
    import re
    import unicodedata
    fixed = {"informatica": "TI", "eletrico": "EL", "escritorio": "ES", "ferramentas": "FE", "limpeza": "LI"}
    if name is None:
        return "PR"
    low = name.lower()
    plain = "".join(c for c in unicodedata.normalize("NFD", low) if not unicodedata.combining(c))
    if low in fixed or plain in fixed:
        return fixed.get(low) or fixed[plain]
    letters = re.sub("[^A-Za-z]", "", name)[:2]
    return letters.upper() if letters else "PR"


def test_next_codes_match_loop(spark, data_root):
    import re

    from ledgerlens.sources.tables import read_table
    from tests.brute import read_rows
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        cats = {c["id"]: _prefix_of(c["name"]) for c in read_rows(f"{tables}/categories.parquet")}
        prods = [p for p in read_rows(f"{tables}/products.parquet") if p["active"]]
        reqs = {r["seq"]: r for r in read_rows(f"{tables}/product_requests.parquet") if r["op"] == "insert"}
        counters, want = {}, {}
        for seq in sorted(reqs):
            cid = reqs[seq]["category_id"]
            group = None if cid in (None, 0) else cid
            prefix = cats.get(group, "PR") if group is not None else "PR"
            if group not in counters:
                pool = prods if group is None else [p for p in prods if p["category_id"] == group]
                nums = [int(m.group(1)) for p in pool
                        if (m := re.fullmatch(re.escape(prefix) + r"-([0-9]+)", p["code"]))]
                counters[group] = max(nums, default=0)
            counters[group] += 1
            want[seq] = (cid, prefix, f"{prefix}-{counters[group]:03d}")
        got = {r["seq"]: (r["category_id"], r["prefix"], r["code"]) for r in catalog.next_product_codes(
            read_table(spark, tables, "categories"), read_table(spark, tables, "products"),
            read_table(spark, tables, "product_requests")).collect()}
        assert got == want, folder


def test_near_names_are_found_with_few_lookups(spark, monkeypatch):
    """Made-up names of few words: all near pairs are found, each name by few of its trigrams, in however many parts."""
    words = [["luva", "tomada", "disjuntor", "óculos"], ["azul", "branco", "antiderrapante", "😀 inox"], ["P", "500ml", "16A", "50 folhas"]]
    names = [" ".join(w) for w in itertools.product(*words)] + ["--", "luva luva azul P"]
    products = spark.createDataFrame([(n, True) for n in names], "name string, active boolean")

    def grams(name):
        return {f"  {w} "[i:i + 3] for w in re.findall(r"[^\W_]+", name) for i in range(len(w) + 1)}

    clean = sorted(n.lower() for n in names)
    wanted = {(a, b): len(grams(a) & grams(b)) / len(grams(a) | grams(b)) for a, b in itertools.combinations(clean, 2)}
    wanted = {pair: score for pair, score in wanted.items() if score >= 0.7}
    assert wanted
    for names_of_a_part in (1000, 5):
        monkeypatch.setattr(duplicates, "PART_NAMES", names_of_a_part)
        found = duplicates.duplicate_products(products).collect()
        assert len(found) == len(wanted) and {(r["name_a"], r["name_b"]): r["similarity"] for r in found} == wanted
    lookups = duplicates._looked_up_by(spark.createDataFrame([(n,) for n in clean], "name string"), 0.7).groupBy("name").count()
    assert all(r["count"] <= 0.3 * len(grams(r["name"])) + 1.001 for r in lookups.collect())

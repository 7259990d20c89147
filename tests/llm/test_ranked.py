"""Hard negatives and ranked search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives, ranked_search

VECTORS = "vec_id long, embedding array<float>, label int, id string, score double, slot int"


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(5, 8))
    rows = []
    for i in range(600):
        label = i % 5
        v = centres[label] * 0.4 + pick.normal(size=8) * 0.6
        rows.append([i, (v / np.linalg.norm(v)).astype(np.float32).tolist(), label])
    for i in range(600, 700):  # a third of a label in one vector, with equal scores
        rows.append([i, rows[7][1], i % 2])
    rows += [[700, None, 1], [701, [0.1] * 8, None], [702, [None] + [0.1] * 7, 1], [703, [math.nan] + [0.1] * 7, 1], [704, [math.inf] + [0.1] * 7, 2]]
    rows += [[705, [], 3], [706, [0.5], 4], [707, [-3000.0] * 8, 0], [None, [0.1] * 8, 1], rows[20], rows[3]]
    return rows


def mined(rows, anchor):
    """What each anchor and positive should get, by comparing it with every row."""
    kept = {}
    for i, v, label in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (8 - len(v)), label
    out = []
    for a in filter(anchor, kept):
        score = {i: sum(x * y for x, y in zip(kept[a][0], v)) for i, (v, _) in kept.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if kept[i][1] == kept[a][1]][:5]:
            fits = [i for i in best if kept[i][1] != kept[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors", [2048, 7])
def test_hard_negatives(spark, vectors, anchors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    table = spark.createDataFrame([(*r, "x", 0.5, 3) for r in vectors], VECTORS).repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    expected = mined(vectors, lambda i: i % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500
    for nothing in (table.where("false"), table.where("label is null"), table.where("vec_id = 40")):
        assert hard_negatives.hard_negatives(nothing, F.col("vec_id") % 20 == 0).count() == 0


def test_tree_bounds_leave_rows_out():
    """Rows far from what an anchor looks for are not scored with it."""
    pick = np.random.default_rng(4)
    v = np.floor(np.concatenate([pick.normal(c, 2, size=(300, 6)) for c in (-200, 0, 200)]))
    rows = hard_negatives.Rows(np.arange(900), np.zeros(900, np.int64), v, np.linalg.norm(v, axis=1))
    anchors = hard_negatives.Rows(*(x[600:640] for x in rows))
    scored = []
    exact = hard_negatives.products
    hard_negatives.products = lambda a, b: scored.append(len(a)) or exact(a, b)
    try:
        each = np.arange(41)
        best = hard_negatives.search(iter([rows]), anchors, hard_negatives.spanning_tree(anchors.vectors), True, 3, each, np.full(40, 100_000), np.full(40, 2**60))
    finally:
        hard_negatives.products = exact
    assert sum(scored) < 900 * 40 / 2
    for a in range(40):
        score = v @ v[600 + a]
        score[600 + a] = -1
        assert best.found[a][1].tolist() == sorted(range(900), key=lambda i: (-score[i], i))[:3]


def ranked(texts, queries):
    """Every document's score with every query, term by term."""
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(t))
    docs = [(i, Counter(terms(t))) for i, t in texts]
    docs = [(i, c) for i, c in docs if c]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for q, text in queries.items():
        scores = set()
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores |= {(-score, i)} if score else set()
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket, first, block", [(4096, 20_000, 1000), (16, 30, 4)])
def test_ranked_documents(spark, docs, texts, nothing, bucket, first, block, monkeypatch):
    for name, value in (("BUCKET_DOCS", bucket), ("FIRST_DOCS", first), ("BLOCK_QUERIES", block), ("HEAVY_TERMS", 3)):
        monkeypatch.setattr(ranked_search, name, value)
    pick = random.Random(3)
    queries = {k: " ".join(pick.choices((texts[k] or "x").split() or ["y"], k=12)) for k in range(0, 180, 9)}
    queries |= {900: None, 901: "", 902: "Ünï çødé-漢字!", 903: "nowhere", 904: texts[130], 905: "ab ab ab ab"}
    table = spark.createDataFrame([(k, t, "z") for k, t in queries.items()] + [(902, queries[902], "z")], "item_id long, text string, id string")
    found = ranked_search.ranked_documents(docs, table)
    stored = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    expected = ranked(stored, queries)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 200
    assert ranked_search.ranked_documents(nothing, table).count() == 0
    assert ranked_search.ranked_documents(docs, table.where("false")).count() == 0

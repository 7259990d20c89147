"""Plain-Python versions of the sequential jobs, to check the Spark ones against."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

KINDS = ("entrada", "saida", "ajuste")


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def request_valid(r: dict) -> bool:
    q = r["quantity"]
    return (not _missing(r["product_id"]) and r["kind"] in KINDS and not _missing(q)
            and 1 <= q <= 999999 and (r["reason"] is None or len(r["reason"]) <= 200)
            and (r["actor"] is None or 1 <= len(r["actor"]) <= 50))


def post_in_order(products: list[dict], requests: list[dict], key="seq", order=("seq",)):
    """Apply requests one at a time; returns (accepted rows, rejected rows, balances)."""
    balance = {p["id"]: p["quantity"] for p in products if p["active"]}
    seen, accepted, rejected = set(), [], []
    for r in sorted(requests, key=lambda r: tuple(r[c] for c in order)):
        if r[key] in seen:
            continue
        seen.add(r[key])
        if not request_valid(r):
            rejected.append((r[key], r["product_id"], "invalid", None, r["quantity"]))
            continue
        pid = r["product_id"]
        if pid not in balance:
            rejected.append((r[key], pid, "not_found", None, r["quantity"]))
            continue
        b, q = balance[pid], r["quantity"]
        if r["kind"] == "entrada":
            nb = b + q
        elif r["kind"] == "ajuste":
            nb = q
        elif q <= b:
            nb = b - q
        else:
            rejected.append((r[key], pid, "insufficient_stock", b, q))
            continue
        balance[pid] = nb
        accepted.append({"id": r[key], "product_id": pid, "kind": r["kind"], "quantity": q,
                         "quantity_before": b, "quantity_after": nb,
                         "reason": r["reason"] or None,
                         "actor": "web" if r["actor"] is None else r["actor"],
                         "created_at": r.get("created_at")})
    return accepted, rejected, balance


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()

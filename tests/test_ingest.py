"""JSON request bodies and metric exposition pages."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerlens.sources.payloads import (ingest_category_payloads, ingest_movement_payloads,
                                         ingest_product_payloads)
from ledgerlens.sources.schemas import API_PAYLOADS

T0 = dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)


def _payloads(spark, entity, bodies):
    return spark.createDataFrame([(i, entity, T0, b) for i, b in enumerate(bodies, start=1)], API_PAYLOADS)


def test_movement_bodies(spark):
    # made-up request bodies for the test; some are deliberately broken JSON
    bodies = ['{"produto_id": 3, "tipo": "saida", "quantidade": "12", "motivo": "ok", "extra": {"a": 1}}',
              ' \n{"produto_id": "7", "tipo": "entrada", "quantidade": 2.5}\n ',
              '{"produto_id": 1, "tipo": null, "quantidade": "12abc", "motivo": null, "responsavel": null}',
              '{"produto_id": 1, "tipo": 5, "quantidade": 2.0, "responsavel": "ana"}',
              '{"produto_id": 1, "tipo": "saida"',
              '[1, 2]',
              '{"tipo": "ajuste", "quantidade": -4, "responsavel": "José"}']
    rows = {r["payload_id"]: r.asDict() for r in ingest_movement_payloads(_payloads(spark, "movement", bodies)).collect()}
    assert rows[1]["product_id"] == 3 and rows[1]["quantity"] == 12 and rows[1]["actor"] == "web"
    assert rows[1]["errors"] == [] and not rows[1]["malformed"]
    assert rows[2]["product_id"] == 7 and rows[2]["quantity"] is None and rows[2]["errors"] == ["quantity:type"]
    assert rows[3]["errors"] == ["kind:null", "quantity:type", "actor:null"] and rows[3]["reason"] is None
    assert rows[4]["quantity"] == 2 and rows[4]["errors"] == ["kind:type"] and rows[4]["actor"] == "ana"
    for i in (5, 6):
        assert rows[i]["malformed"] and rows[i]["errors"] == [] and rows[i]["kind"] is None
    assert rows[7]["product_id"] is None and rows[7]["quantity"] == -4 and rows[7]["actor"] == "José"


def test_product_and_category_bodies(spark):
    prod = _payloads(spark, "product", [
        '{"codigo": "TI-100", "nome": "Cabo", "categoria_id": "0", "qtd_minima": null, "preco_custo": "12.5"}',
        '{"codigo": 5, "preco_custo": 1.234, "quantidade": true}'])
    rows = {r["payload_id"]: r.asDict() for r in ingest_product_payloads(prod).collect()}
    assert rows[1]["category_id"] == 0 and str(rows[1]["unit_cost"]) == "12.50" and rows[1]["errors"] == []
    assert rows[2]["errors"] == ["code:type", "quantity:type", "unit_cost:type"]
    cat = _payloads(spark, "category", ['{"nome": "Papelaria", "cor": null}', '{"nome": 1}'])
    rows = {r["payload_id"]: r.asDict() for r in ingest_category_payloads(cat).collect()}
    assert rows[1]["name"] == "Papelaria" and rows[1]["errors"] == []
    assert rows[2]["errors"] == ["name:type"]


# a made-up exposition page for the test, with deliberately malformed lines
PAGE = "\n".join([
    "# HELP app_http_requests_total Total",
    "# TYPE app_http_requests_total counter",
    'app_http_requests_total{method="GET",path="/api/quote\\"d",status="200"} 3',
    'app_http_requests_total{method="GET",path="/api/back\\\\slash",status="500"} 1e3',
    'app_http_requests_total{path="/a\\nb",job="wrong"} +Inf',
    "process_lag NaN",
    "",
    "malformed line without value",
    'bad{a="1",a="2"} 4',
])


def test_source_columns_are_renamed(spark):
    src = spark.createDataFrame(
        [(1, "TI-001", "Cabo", None, 2, "un", 5, 1, 3.5, None, True, T0, T0)],
        "id int, codigo string, nome string, descricao string, categoria_id int, unidade string, "
        "quantidade int, qtd_minima int, preco_custo double, localizacao string, ativo boolean, "
        "criado_em timestamp, atualizado_em timestamp")
    from ledgerlens.sources.schemas import PRODUCTS
    from ledgerlens.sources.tables import rename_source_columns
    out = rename_source_columns(src, "produtos")
    assert [f.name for f in out.schema.fields] == [f.name for f in PRODUCTS.fields]
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in PRODUCTS.fields]
    assert out.first()["code"] == "TI-001"


def test_schema_check_rejects_missing_or_mistyped(spark, tmp_path):
    import pytest
    from ledgerlens.sources.tables import SchemaMismatch, read_table
    path = tmp_path / "t"
    spark.createDataFrame([(1, "x")], "id int, name string").write.parquet(str(path / "categories.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(path), "categories")


def _typed_body(body):
    """Plain-Python reading of one movement body, field by field."""
    import json
    import re as _re

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(body.strip(), parse_constant=no_constants)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return True, [None] * 5, []
    out, errors = [], []
    spec = [("produto_id", "product_id", "int64", True), ("tipo", "kind", "text", True),
            ("quantidade", "quantity", "int32", True), ("motivo", "reason", "text", False),
            ("responsavel", "actor", "text", True)]
    for key, name, kind, null_error in spec:
        if key not in obj:
            out.append("web" if key == "responsavel" else None)
            continue
        v = obj[key]
        if v is None:
            out.append(None)
            if null_error:
                errors.append(f"{name}:null")
            continue
        value = None
        if kind == "text":
            value = v if isinstance(v, str) else None
        else:
            limit = 2**63 if kind == "int64" else 2**31
            if isinstance(v, bool):
                value = None
            elif isinstance(v, int) or (isinstance(v, float) and v.is_integer()):
                value = int(v)
            elif isinstance(v, str) and _re.fullmatch(r"-?[0-9]+", v):
                value = int(v)
            if value is not None and not -limit <= value < limit:
                value = None
        if value is None:
            errors.append(f"{name}:type")
        out.append(value)
    return False, out, errors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movement_bodies_match_plain_reading(spark, data_root, folder):
    from ledgerlens.sources.tables import read_table
    tables = f"{data_root}/{folder}"
    payloads = read_table(spark, tables, "api_payloads")
    want = {}
    for r in payloads.filter("entity = 'movement'").collect():
        malformed, vals, errors = _typed_body(r["body"])
        want[r["payload_id"]] = (malformed, *vals, errors)
    got = {r["payload_id"]: (r["malformed"], r["product_id"], r["kind"], r["quantity"], r["reason"],
                             r["actor"], list(r["errors"]))
           for r in ingest_movement_payloads(payloads).collect()}
    assert got == want


def _parse_page(body):
    """Plain-Python reading of one exposition page: (metric, labels, value) per kept line."""
    import math
    import re as _re
    line_rx = _re.compile(r"([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{(.*)\})? ([^ ]+)")
    pair_rx = _re.compile(r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"')
    labels_rx = _re.compile(r'(?:[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"'
                            r'(?:,[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*")*,?)?')
    value_rx = _re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]Inf")
    out, bad = [], 0
    for line in body.split("\n"):
        if not line.strip() or line.startswith("#"):
            continue
        m = line_rx.fullmatch(line)
        if not m or not labels_rx.fullmatch(m.group(2) or "") or not value_rx.fullmatch(m.group(3)):
            bad += 1
            continue
        pairs = pair_rx.findall(m.group(2) or "")
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            bad += 1
            continue

        def unescape(v):
            return _re.sub(r'\\(["\\n])', lambda x: "\n" if x.group(1) == "n" else x.group(1), v)

        raw = m.group(3)
        value = math.inf if raw == "+Inf" else -math.inf if raw == "-Inf" else float(raw)
        out.append((m.group(1), {k: unescape(v) for k, v in pairs}, value))
    return out, bad


def _typed_product(body):
    """Plain-Python reading of one product body."""
    import json
    import re as _re
    from decimal import Decimal

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(body.strip(), parse_constant=no_constants, parse_float=Decimal)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return True, [None] * 9, []
    spec = [("codigo", "code", "text"), ("nome", "name", "text"), ("descricao", "description", "text"),
            ("categoria_id", "category_id", "int64"), ("unidade", "unit", "text"),
            ("quantidade", "quantity", "int32"), ("qtd_minima", "min_quantity", "int32"),
            ("preco_custo", "unit_cost", "money"), ("localizacao", "location", "text")]
    out, errors = [], []
    for key, name, kind in spec:
        v = obj.get(key)
        if v is None:
            out.append(None)
            continue
        value = None
        if kind == "text":
            value = v if isinstance(v, str) else None
        elif kind == "money":
            if isinstance(v, bool):
                value = None
            elif isinstance(v, (int, Decimal)):
                d = Decimal(v)
                value = d.quantize(Decimal("0.01")) if d == d.quantize(Decimal("0.01")) else None
            elif isinstance(v, str) and _re.fullmatch(r"-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", v):
                value = Decimal(v).quantize(Decimal("0.01"))
            if value is not None and abs(value) >= Decimal("100000000"):
                value = None
        else:
            limit = 2**63 if kind == "int64" else 2**31
            if isinstance(v, bool):
                value = None
            elif isinstance(v, int) or (isinstance(v, Decimal) and v == v.to_integral_value()):
                value = int(v)
            elif isinstance(v, str) and _re.fullmatch(r"-?[0-9]+", v):
                value = int(v)
            if value is not None and not -limit <= value < limit:
                value = None
        if value is None:
            errors.append(f"{name}:type")
        out.append(value)
    return False, out, errors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_bodies_match_plain_reading(spark, data_root, folder):
    from ledgerlens.sources.tables import read_table
    tables = f"{data_root}/{folder}"
    payloads = read_table(spark, tables, "api_payloads")
    want = {}
    for r in payloads.filter("entity = 'product'").collect():
        malformed, vals, errors = _typed_product(r["body"])
        want[r["payload_id"]] = (malformed, *vals, errors)
    cols = ["code", "name", "description", "category_id", "unit", "quantity", "min_quantity", "unit_cost",
            "location"]
    got = {r["payload_id"]: (r["malformed"], *[r[c] for c in cols], list(r["errors"]))
           for r in ingest_product_payloads(payloads).collect()}
    assert got == want

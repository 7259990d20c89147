"""Declared schemas of every stored and incoming table.

Tables are read with these schemas; nothing is inferred.  A column that is
missing from the files, or stored with another type, fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


CATEGORIES = _schema(
    ("id", _LONG, False), ("name", _STR, False), ("color", _STR, False),
    ("created_at", _TS, False), ("updated_at", _TS, False))

PRODUCTS = _schema(
    ("id", _LONG, False), ("code", _STR, False), ("name", _STR, False),
    ("description", _STR, True), ("category_id", _LONG, True), ("unit", _STR, False),
    ("quantity", _INT, False), ("min_quantity", _INT, False), ("unit_cost", _MONEY, False),
    ("location", _STR, True), ("active", T.BooleanType(), False),
    ("created_at", _TS, False), ("updated_at", _TS, False))

MOVEMENTS = _schema(
    ("id", _LONG, False), ("product_id", _LONG, False), ("kind", _STR, False),
    ("quantity", _INT, False), ("quantity_before", _INT, False), ("quantity_after", _INT, False),
    ("reason", _STR, True), ("actor", _STR, False), ("created_at", _TS, False))

MOVEMENT_REQUESTS = _schema(
    ("seq", _LONG, False), ("product_id", _LONG, True), ("kind", _STR, True),
    ("quantity", _INT, True), ("reason", _STR, True), ("actor", _STR, True),
    ("created_at", _TS, False))

PRODUCT_REQUESTS = _schema(
    ("seq", _LONG, False), ("op", _STR, False), ("id", _LONG, True), ("code", _STR, True),
    ("name", _STR, True), ("description", _STR, True), ("category_id", _LONG, True),
    ("unit", _STR, True), ("quantity", _INT, True), ("min_quantity", _INT, True),
    ("unit_cost", _MONEY, True), ("location", _STR, True))

CATEGORY_REQUESTS = _schema(
    ("seq", _LONG, False), ("name", _STR, True), ("color", _STR, True))

AUDIT_LOG = _schema(
    ("id", _LONG, False), ("table_name", _STR, False), ("record_id", _LONG, False),
    ("action", _STR, False), ("old_data", _STR, True), ("new_data", _STR, True),
    ("actor", _STR, False), ("ip_address", _STR, True), ("user_agent", _STR, True),
    ("created_at", _TS, False))

HTTP_REQUESTS = _schema(
    ("ts", _TS, False), ("instance", _STR, False), ("method", _STR, False),
    ("path", _STR, False), ("status", _INT, False), ("duration_s", T.DoubleType(), False))

SCRAPE_PAGES = _schema(
    ("job", _STR, False), ("instance", _STR, False), ("ts", _TS, False),
    ("duration_s", T.DoubleType(), False), ("body", _STR, True))

SAMPLES = _schema(
    ("metric", _STR, False), ("labels", T.MapType(_STR, _STR, True), False),
    ("ts", _TS, False), ("value", T.DoubleType(), False))

API_PAYLOADS = _schema(
    ("payload_id", _LONG, False), ("entity", _STR, False),
    ("received_at", _TS, False), ("body", _STR, False))

TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "movements": MOVEMENTS,
    "movement_requests": MOVEMENT_REQUESTS,
    "product_requests": PRODUCT_REQUESTS,
    "category_requests": CATEGORY_REQUESTS,
    "audit_log": AUDIT_LOG,
    "http_requests": HTTP_REQUESTS,
    "scrape_pages": SCRAPE_PAGES,
    "samples": SAMPLES,
    "api_payloads": API_PAYLOADS,
}

# Batches that are posted on request; loading all tables leaves them out.
BATCHES: dict[str, T.StructType] = {"hot_movement_requests": MOVEMENT_REQUESTS}

# The movement columns in ledger order, shared by every job that emits movements.
MOVEMENT_COLUMNS = [f.name for f in MOVEMENTS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

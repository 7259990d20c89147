"""Inputs that once broke a parser or a pattern, and scans bounded by their time grid."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.functions.text import like_pattern_from_term, strip_accents
from ledgerlens.operators import changes, timeseries
from ledgerlens.plans import monitoring_jobs
from ledgerlens.sources import payloads


@pytest.mark.parametrize("body, malformed", [
    ('{"nome": "Cabos"}', False), ('{"nome": "A", "nome": "Cabos"}', False), ('{"nome": "Cabos"} x', True),
    ('{"nome": "Cabos"}{"nome": "B"}', True), ('{"nome": "Cabos"}, {}', True), ('{"nome": "Cabos"}} x', True), ('{}], [{}', True), ("[1]", True),
])
def test_body_is_exactly_one_object(spark, body, malformed):
    # made-up request bodies
    rows = spark.createDataFrame([(1, "category", dt.datetime(2026, 3, 1), body)], "payload_id long, entity string, received_at timestamp, body string")
    row = payloads.ingest_category_payloads(rows).first()
    assert row["malformed"] == malformed
    if not malformed:
        assert row["name"] == "Cabos"


def test_backslashes_in_category_names(spark):
    stored = spark.createDataFrame([(1, "cabos")], "id long, name string")
    asked = spark.createDataFrame([(1, "x\\\\abc", None), (2, "ca\\bos", None), (3, "tail\\", None)], "seq long, name string, color string")
    outcomes = {r["seq"]: r["outcome"] for r in changes.insert_categories(stored, asked).collect()}
    assert outcomes == {1: "inserted", 2: "duplicate_name", 3: "inserted"}
    assert like_pattern_from_term("x\\\\a\\b\\%") == "x\\\\ab\\%"


def test_accents_beyond_the_first_latin_blocks(spark):
    from pyspark.sql import functions as F

    assert spark.range(1).select(strip_accents(F.lit("Ẹlétrico Ứ"))).first()[0] == "Eletrico U"


def test_time_grid_bounds_the_scan(spark, sf0001):
    plan = monitoring_jobs.gauge_at_steps_job(spark, sf0001)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan

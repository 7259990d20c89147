"""Plan checks: filters reach the scan, no Python outside the ledger, no single-partition windows."""

from __future__ import annotations

import pytest

from ledgerlens.plans import catalog_jobs, inventory_jobs, ledger_jobs, monitoring_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(catalog_jobs.filter_products_by_category_job(spark, sf0001))
    assert "EqualTo(category_id,1)" in plan and "EqualTo(active,true)" in plan
    plan = _plan(inventory_jobs.movement_history_job(spark, sf0001))
    assert "EqualTo(product_id,1)" in plan
    plan = _plan(inventory_jobs.inventory_kpis_job(spark, sf0001))
    assert "GreaterThanOrEqual(created_at" in plan
    plan = _plan(monitoring_jobs.gauge_at_steps_job(spark, sf0001))
    assert "EqualTo(metric,app_nodejs_heap_size_used_bytes)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(inventory_jobs.daily_movement_stats_job(spark, sf0001))
    assert "ReadSchema: struct<kind:string,quantity:int,quantity_before:int,quantity_after:int,created_at" in plan


@pytest.mark.parametrize("job", [
    catalog_jobs.product_summary_job, catalog_jobs.search_products_job, inventory_jobs.latest_movement_job,
    inventory_jobs.validate_movements_job, inventory_jobs.audit_changed_fields_job,
    monitoring_jobs.counter_rate_job, monitoring_jobs.request_counters_job, monitoring_jobs.ingest_scrapes_job,
    inventory_jobs.ingest_movement_payloads_job])
def test_no_python_outside_the_ledger(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_ledger_python_is_arrow_batched(spark, sf0001):
    plan = _plan(ledger_jobs.rejected_movements_job(spark, sf0001))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [inventory_jobs.movement_feed_job, monitoring_jobs.top_routes_job])
def test_top_n_per_key_is_trimmed_before_the_shuffle(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [ledger_jobs.ledger_chain_breaks_job, monitoring_jobs.counter_rate_job,
                                 catalog_jobs.low_stock_alerts_job, monitoring_jobs.request_counters_job])
def test_windows_over_rows_have_a_partition_key(spark, sf0001, job):
    """The only key-less window allowed runs over the per-partition offsets (one row per partition)."""
    plan = _plan(job(spark, sf0001))
    windows = 0
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            windows += 1
            first_arg = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
            unpartitioned = " ASC" in first_arg or " DESC" in first_arg
            assert not unpartitioned or "_part" in first_arg, line
    assert windows > 0

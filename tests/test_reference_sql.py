"""Each job with a DuckDB statement of its result equals that statement on the same tables."""

from __future__ import annotations

import pytest

from ledgerlens.operators.reference_sql import oracle_queries
from ledgerlens.plans import catalog_jobs, inventory_jobs, ledger_jobs, monitoring_jobs
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {}
for module in (catalog_jobs, inventory_jobs, ledger_jobs, monitoring_jobs):
    for attr in dir(module):
        if attr.endswith("_job"):
            JOBS.setdefault(attr[:-4], getattr(module, attr))

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    cols, rows = duckdb_rows(SQL[name], tables)
    assert_same_rows(JOBS[name](spark, tables), cols, rows, f"{name}@{folder}")

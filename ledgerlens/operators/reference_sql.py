"""DuckDB statements of what the simpler jobs return, used to test them.

Each ``<job>.sql`` file beside the operator modules states one job's result
over the tables registered as views under their own names.  Tests run the
statement in DuckDB and compare it with the Spark job on the same files.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files("ledgerlens.operators").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

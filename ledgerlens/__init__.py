"""ledgerlens: inventory and service-monitoring analytics on Spark DataFrames.

The library turns a stock catalog, its movement ledger, change requests, an
audit log, an HTTP request log and metric scrapes into reports, validated
batches and time-series indicators.  Every job is a function from DataFrames
to DataFrames, so Catalyst plans and distributes the work.
"""

from ledgerlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]

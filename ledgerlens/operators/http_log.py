"""Request-log analytics: counters, latency histograms, slow requests and quantiles.

Redelivered log lines are exact repeats and count once.  Every metric here is
an aggregate that Spark combines map-side, so a hot path or instance never
gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000

# Upper bounds of the latency histogram buckets, in seconds, with their labels.
LATENCY_BOUNDS = [(0.005, "0.005"), (0.01, "0.01"), (0.025, "0.025"), (0.05, "0.05"),
                  (0.1, "0.1"), (0.25, "0.25"), (0.5, "0.5"), (1.0, "1"), (2.5, "2.5"),
                  (5.0, "5"), (10.0, "10")]
SLOW_SECONDS = 1.0
SERIES_KEYS = ["instance", "method", "path", "status"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.distinct()


def is_5xx():
    return (F.col("status") >= 500) & (F.col("status") <= 599)


def request_counters(requests: DataFrame, start: dt.datetime, end: dt.datetime,
                     interval: dt.timedelta) -> DataFrame:
    """Cumulative requests per (instance, method, path, status) at each scrape time.

    Scrape times run from ``start`` to ``end`` every ``interval``.  Requests
    are counted into the first scrape at or after them (map-side partial
    counts); a running sum over each combination's non-empty scrapes (at most
    one row per scrape time, so bounded by the grid, not the log) gives the
    counter, and each value is repeated up to the next non-empty scrape.
    """
    start_us, step_us = int(start.timestamp() * _US), int(interval.total_seconds() * _US)
    last = int((end - start) // interval)
    k = F.greatest(F.lit(0).cast("bigint"),
                   F.ceil((F.unix_micros("ts") - F.lit(start_us)) / F.lit(step_us)).cast("bigint"))
    per_step = (distinct_requests(requests).withColumn("k", k).filter(F.col("k") <= last)
                .groupBy(*SERIES_KEYS, "k").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("k")
    running = per_step.select(
        *SERIES_KEYS, "k", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("requests"),
        F.coalesce(F.lead("k").over(w) - 1, F.lit(last).cast("bigint")).alias("k_end"))
    filled = running.select(*SERIES_KEYS, "requests",
                            F.explode(F.sequence("k", "k_end")).alias("k"))
    return filled.select(
        F.timestamp_micros(F.lit(start_us) + F.col("k") * F.lit(step_us)).alias("t"), *SERIES_KEYS,
        "requests")


def latency_histogram(requests: DataFrame) -> DataFrame:
    """Cumulative counts at each latency bound (inclusive) and +Inf per method and path."""
    d = F.col("duration_s")
    aggs = [F.count_if(d <= F.lit(b)).alias(f"b{i}") for i, (b, _) in enumerate(LATENCY_BOUNDS)]
    per = distinct_requests(requests).groupBy("method", "path").agg(
        *aggs, F.sum(d).alias("sum_s"), F.count(F.lit(1)).alias("total"))
    pairs = ", ".join(f"'{lbl}', b{i}" for i, (_, lbl) in enumerate(LATENCY_BOUNDS))
    return per.selectExpr("method", "path", "sum_s", "total",
                          f"stack({len(LATENCY_BOUNDS) + 1}, {pairs}, '+Inf', total) "
                          "AS (le, bucket_count)") \
        .select("method", "path", "le", "bucket_count", "sum_s", "total")


def slow_requests(requests: DataFrame, threshold: float = SLOW_SECONDS) -> DataFrame:
    """Distinct requests that took strictly longer than the threshold."""
    return distinct_requests(requests.filter(F.col("duration_s") > F.lit(threshold)))


def hourly_request_stats(requests: DataFrame, threshold: float = SLOW_SECONDS) -> DataFrame:
    """Per UTC hour and instance: requests, 5xx errors, slow requests and error percent."""
    return (distinct_requests(requests)
            .groupBy(F.date_trunc("hour", "ts").alias("hour"), "instance")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_5xx()).alias("errors_5xx"),
                 F.count_if(F.col("duration_s") > F.lit(threshold)).alias("slow"))
            .withColumn("error_percent", F.col("errors_5xx") * 100.0 / F.col("requests")))


def request_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p95 and p99 latency per method and path, with the exact request count.

    ``percentile_approx`` keeps a fixed-size sketch per group, so a hot path
    costs bounded memory; its rank error is at most 1/accuracy of the count.
    """
    q = F.percentile_approx("duration_s", [0.95, 0.99], accuracy)
    return (distinct_requests(requests).groupBy("method", "path")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("method", "path", "requests", F.col("_q")[0].alias("p95_s"),
                    F.col("_q")[1].alias("p99_s")))


def route_latency_slo(requests: DataFrame, objective: float = SLOW_SECONDS, target: float = 0.99) -> DataFrame:
    """Per path and hour: the share of requests within a latency objective, and whether it misses the target."""
    per = distinct_requests(requests).groupBy("path", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("duration_s") <= F.lit(objective)).alias("within"))
    return (per.withColumn("share", F.col("within") / F.col("requests"))
            .withColumn("missed", F.col("share") < F.lit(target)))

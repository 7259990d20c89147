"""Monitoring jobs over the request log, metric samples and archived scrapes.

Each takes (spark, tables_dir).  Grid, ranges and lookbacks default to the
reporting window of the stored metrics: hourly steps over the last two days
with two-hour ranges (the live dashboards use 15 s steps and 1 or 5 minute
ranges; pass a different ``Grid`` to the operators for those).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import http_log, incidents, timeseries as ts
from ledgerlens.operators.timeseries import Grid, Matcher
from ledgerlens.session import checkpoint_root, fresh_folder
from ledgerlens.sources import scrapes
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import read_table

UTC = dt.timezone.utc
GRID = Grid(dt.datetime(2026, 3, 29, 6, tzinfo=UTC), dt.datetime(2026, 3, 31, tzinfo=UTC),
            dt.timedelta(hours=1))
LOOKBACK = dt.timedelta(hours=2)
RATE_RANGE = dt.timedelta(hours=2)
RESTART_RANGE = dt.timedelta(hours=6)
COUNTER_START = dt.datetime(2026, 3, 1, 1, tzinfo=UTC)
COUNTER_END = dt.datetime(2026, 3, 31, tzinfo=UTC)
REQUESTS_METRIC = "app_http_requests_total"


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "samples")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "http_requests")


def _vector_out(v: DataFrame) -> DataFrame:
    return v.select("t", "series", "value")


# -- request log -------------------------------------------------------------------------

def request_counters_job(spark, tables_dir):
    return http_log.request_counters(_requests(spark, tables_dir), COUNTER_START, COUNTER_END,
                                     dt.timedelta(hours=1))


def latency_histogram_job(spark, tables_dir):
    return http_log.latency_histogram(_requests(spark, tables_dir))


def slow_requests_job(spark, tables_dir):
    return http_log.slow_requests(_requests(spark, tables_dir))


def hourly_request_stats_job(spark, tables_dir):
    return http_log.hourly_request_stats(_requests(spark, tables_dir))


def request_latency_quantiles_job(spark, tables_dir):
    return http_log.request_latency_quantiles(_requests(spark, tables_dir))


# -- scrapes -----------------------------------------------------------------------------

def ingest_scrapes_job(spark, tables_dir):
    """Samples from the archived pages; the per-page counts of skipped lines are written aside."""
    pages = read_table(spark, tables_dir, "scrape_pages")
    write_table(scrapes.scrape_line_report(pages), fresh_folder(spark, "scrape-line-report"))
    return scrapes.ingest_scrapes(pages)


def scrape_health_job(spark, tables_dir):
    return scrapes.scrape_health(read_table(spark, tables_dir, "scrape_pages"))


def merge_scraped_samples_job(spark, tables_dir):
    """Merge parsed scrapes into the samples table; write it by date and return it."""
    merged = ts.merge_samples(_samples(spark, tables_dir),
                              scrapes.ingest_scrapes(read_table(spark, tables_dir, "scrape_pages")))
    path = fresh_folder(spark, "samples-merged")
    write_table(merged.withColumn("date", F.to_date("ts")), path, partition_by=["date"])
    return spark.read.parquet(path).select("metric", "series", "ts", "value")


# -- samples -----------------------------------------------------------------------------

def relabel_samples_job(spark, tables_dir):
    return ts.relabel_samples(_samples(spark, tables_dir), "node", "instance", "monitor-host",
                              {"env": "prod"})


def select_series_job(spark, tables_dir):
    rows = ts.select_series(_samples(spark, tables_dir), REQUESTS_METRIC,
                            [Matcher("status", "=~", "5.."), Matcher("path", "!=", "/metrics")])
    return ts.render(rows)


def gauge_at_steps_job(spark, tables_dir, metric: str = "app_nodejs_heap_size_used_bytes"):
    return _vector_out(ts.gauge_at_steps(_samples(spark, tables_dir), metric, GRID, LOOKBACK))


def counter_rate_job(spark, tables_dir, metric: str = REQUESTS_METRIC):
    return ts.counter_rate(_samples(spark, tables_dir), metric, GRID, RATE_RANGE) \
        .select("t", "series", "rate")


def aggregate_series_job(spark, tables_dir):
    up = ts.gauge_at_steps(_samples(spark, tables_dir), "up", GRID, LOOKBACK)
    return ts.aggregate_series(up, "sum", ["job"])


def request_throughput_job(spark, tables_dir, by=("status",)):
    return ts.request_throughput(_samples(spark, tables_dir), GRID, RATE_RANGE, list(by))


def error_rate_job(spark, tables_dir):
    return ts.error_rate(_samples(spark, tables_dir), GRID, RATE_RANGE)


def top_routes_job(spark, tables_dir, k: int = 5):
    return ts.top_routes(_samples(spark, tables_dir), GRID, RATE_RANGE, k)


def heap_used_percent(samples: DataFrame) -> DataFrame:
    used = ts.gauge_at_steps(samples, "app_nodejs_heap_size_used_bytes", GRID, LOOKBACK)
    total = ts.gauge_at_steps(samples, "app_nodejs_heap_size_total_bytes", GRID, LOOKBACK)
    return ts.series_ratio(used, total, 100.0)


def heap_used_percent_job(spark, tables_dir):
    return _vector_out(heap_used_percent(_samples(spark, tables_dir)))


def scale_series_job(spark, tables_dir, metric: str = "app_nodejs_eventloop_lag_p99_seconds",
                     factor: float = 1000.0):
    lag = ts.gauge_at_steps(_samples(spark, tables_dir), metric, GRID, LOOKBACK)
    return _vector_out(ts.scale_series(lag, factor))


def cpu_busy_percent_job(spark, tables_dir):
    return ts.cpu_busy_percent(_samples(spark, tables_dir), GRID, RATE_RANGE)


def disk_used_percent_job(spark, tables_dir):
    return _vector_out(ts.disk_used_percent(_samples(spark, tables_dir), GRID, LOOKBACK))


def uptime_seconds_job(spark, tables_dir):
    return ts.uptime_seconds(_samples(spark, tables_dir), GRID, LOOKBACK)


def restart_count_job(spark, tables_dir):
    return ts.restart_count(_samples(spark, tables_dir), GRID, RESTART_RANGE)


def target_availability_job(spark, tables_dir):
    return ts.target_availability(_samples(spark, tables_dir), GRID, LOOKBACK)


def latest_values_job(spark, tables_dir):
    return ts.latest_values(heap_used_percent(_samples(spark, tables_dir))) \
        .select("series", "t", "value")


def threshold_status_job(spark, tables_dir):
    """Every panel value of the five status panels, colored on its scale."""
    samples = _samples(spark, tables_dir)
    parts = [
        ts.threshold_status(ts.error_rate(samples, GRID, RATE_RANGE)
                            .withColumnRenamed("error_percent", "value"), "error_percent", F.lit("")),
        ts.threshold_status(heap_used_percent(samples), "heap_percent", F.col("series")),
        ts.threshold_status(ts.cpu_busy_percent(samples, GRID, RATE_RANGE), "cpu_percent",
                            F.col("instance")),
        ts.threshold_status(ts.disk_used_percent(samples, GRID, LOOKBACK), "disk_percent",
                            F.col("series")),
        ts.threshold_status(ts.target_availability(samples, GRID, LOOKBACK)
                            .withColumnRenamed("ratio", "value"), "targets_share", F.col("job")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def active_series_estimate_job(spark, tables_dir):
    return ts.active_series_estimate(_samples(spark, tables_dir))


def api_error_panel(scrape_pages: DataFrame, job: str = "stock-api") -> DataFrame:
    """The 5xx panel end to end: scrapes to samples, error percent, last value, color."""
    samples = scrapes.ingest_scrapes(scrape_pages.filter(F.col("job") == F.lit(job)))
    errors = ts.error_rate(samples, GRID, RATE_RANGE).withColumnRenamed("error_percent", "value") \
        .withColumn("series", F.lit(""))
    last = ts.latest_values(errors)
    return last.select("t", F.col("value").alias("error_percent"),
                       ts.threshold_color(F.col("value"), "error_percent").alias("color"))


def api_error_panel_job(spark, tables_dir):
    return api_error_panel(read_table(spark, tables_dir, "scrape_pages"))


def target_outages_job(spark, tables_dir):
    return ts.target_outages(_samples(spark, tables_dir))


def fleet_overview_job(spark, tables_dir):
    return ts.fleet_overview(_samples(spark, tables_dir), GRID, LOOKBACK, RATE_RANGE)


def route_latency_slo_job(spark, tables_dir):
    return http_log.route_latency_slo(_requests(spark, tables_dir))


def incident_report_job(spark, tables_dir):
    return incidents.incident_report(_requests(spark, tables_dir), _samples(spark, tables_dir))


def scraped_latency_percentiles_job(spark, tables_dir):
    return ts.daily_latency_percentiles(scrapes.ingest_scrapes(read_table(spark, tables_dir, "scrape_pages")))


def rollup_samples_job(spark, tables_dir):
    """Roll the samples up by hour; a run over the same tables replaces the dates that it writes."""
    folder = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    path = f"{checkpoint_root(spark)}/rollup-{folder}"
    rolled = ts.rollup_samples(_samples(spark, tables_dir))
    (rolled.withColumn("date", F.to_date("hour")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
    return spark.read.parquet(path).select(rolled.columns)

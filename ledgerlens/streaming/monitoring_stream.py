"""Request-log metrics and windowed rates on a stream of log lines.

Both hold for the whole log: their streams remember every line and count it
once, however late it or a copy of it arrives.  A window of the rates is sent
once event time has passed its end, and sent again whenever a late line
changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.http_log import LATENCY_BOUNDS, SERIES_KEYS
from ledgerlens.sources.schemas import HTTP_REQUESTS

SERIES_COLUMNS = SERIES_KEYS


def _log_stream(spark: SparkSession, source_dir: str, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(HTTP_REQUESTS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def request_metric_state(requests: DataFrame) -> DataFrame:
    """Running counters and latency buckets per (instance, method, path, status)."""
    d = F.col("duration_s")
    return requests.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(d <= F.lit(b)).alias(f"le_{i}") for i, (b, _) in enumerate(LATENCY_BOUNDS)],
        F.sum(d).alias("sum_s"))


def start_request_metrics(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep request counters and latency buckets; emit updated rows per micro-batch.

    Each micro-batch's updated counters go to ``out_dir/updates/batch=<id>``;
    the current value of a counter is its row from the highest batch.
    """
    state = request_metric_state(_log_stream(spark, source_dir, files_per_trigger).dropDuplicates())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def current_request_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted state of every counter."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    cols = [c for c in updates.columns if c not in SERIES_KEYS and c != "batch"]
    latest = updates.groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct(*cols), "batch").alias("_s"))
    return latest.select(*SERIES_KEYS, *[F.col("_s")[c].alias(c) for c in cols])


def histogram_from_state(metrics: DataFrame) -> DataFrame:
    """The latency histogram per (method, path) from the streamed bucket state."""
    sums = metrics.groupBy("method", "path").agg(
        *[F.sum(f"le_{i}").alias(f"b{i}") for i in range(len(LATENCY_BOUNDS))],
        F.sum("sum_s").alias("sum_s"), F.sum("requests").alias("total"))
    pairs = ", ".join(f"'{lbl}', b{i}" for i, (_, lbl) in enumerate(LATENCY_BOUNDS))
    return sums.selectExpr("method", "path", "sum_s", "total",
                           f"stack({len(LATENCY_BOUNDS) + 1}, {pairs}, '+Inf', total) "
                           "AS (le, bucket_count)")


def window_counts(requests: DataFrame, range_: str, slide: str) -> DataFrame:
    """Requests, 5xx errors and the newest time per event-time window."""
    status = F.col("status")
    return (requests.groupBy(F.window("ts", range_, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if((status >= 500) & (status <= 599)).alias("errors_5xx"), F.max("ts").alias("newest"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "errors_5xx", "newest"))


def with_rates(counts: DataFrame, range_seconds: float) -> DataFrame:
    return counts.select("window_start", "window_end", "requests", "errors_5xx",
                         (F.col("requests") / F.lit(range_seconds)).alias("rate_per_s"),
                         (F.col("errors_5xx") * 100.0 / F.col("requests")).alias("error_percent"))


def windowed_rates(requests: DataFrame, range_: str, slide: str, range_seconds: float) -> DataFrame:
    """Requests, 5xx errors, rate and error percent per event-time window."""
    return with_rates(window_counts(requests, range_, slide), range_seconds)


WINDOW_STATE = ("window_start timestamp, window_end timestamp, requests long, errors_5xx long, "
                "newest timestamp, changed boolean")


def update_windows(batch: DataFrame, batch_id: int, out_dir: str, range_: str, slide: str, delay: str) -> None:
    """Add a micro-batch's new lines to the windows and send those that it closes or corrects.

    ``windows/batch=<id>`` holds every window after the micro-batch, one row
    each, and ``sent/batch=<id>`` the rows that it sends.  Both depend only on
    the micro-batch and the folder of the one before, so a replay after a
    failure writes the same again.
    """
    spark = batch.sparkSession
    before = (spark.read.schema(WINDOW_STATE).parquet(f"{out_dir}/windows/batch={batch_id - 1}") if batch_id
              else spark.createDataFrame([], WINDOW_STATE))
    fresh = window_counts(batch, range_, slide).withColumn("changed", F.lit(True))
    path = f"{out_dir}/windows/batch={batch_id}"
    (before.withColumn("changed", F.lit(False)).unionByName(fresh).groupBy("window_start", "window_end")
     .agg(F.sum("requests").alias("requests"), F.sum("errors_5xx").alias("errors_5xx"),
          F.max("newest").alias("newest"), F.max("changed").alias("changed"))
     .write.mode("overwrite").parquet(path))
    windows = spark.read.schema(WINDOW_STATE).parquet(path)
    closed_at = F.col("window_end") + F.expr(f"INTERVAL {delay}")
    now, earlier = (rows.agg(F.max("newest")).first()[0] for rows in (windows, before))
    new = F.lit(True) if earlier is None else F.col("changed") | (closed_at > F.lit(earlier))
    (windows.filter((closed_at <= F.lit(now)) & new).drop("newest", "changed")
     .write.mode("overwrite").parquet(f"{out_dir}/sent/batch={batch_id}"))


def start_windowed_rates(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         range_: str = "1 hour", slide: str = "15 minutes", delay: str = "15 minutes",
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Sliding-window request rates; late lines correct the windows already sent.

    ``current_windowed_rates`` reads what the stream writes to ``out_dir``.
    """
    lines = _log_stream(spark, source_dir, files_per_trigger).dropDuplicates()
    writer = (lines.writeStream
              .foreachBatch(lambda batch, batch_id: update_windows(batch, batch_id, out_dir, range_, slide, delay))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def send_open_windows(spark: SparkSession, out_dir: str) -> None:
    """Send the windows that are still open when the input has ended."""
    states = spark.read.parquet(f"{out_dir}/windows")
    last = states.agg(F.max("batch")).first()[0]
    sent = spark.read.parquet(f"{out_dir}/sent").select("window_start")
    (states.filter(F.col("batch") == last).join(sent, "window_start", "left_anti")
     .select("window_start", "window_end", "requests", "errors_5xx")
     .write.mode("append").parquet(f"{out_dir}/sent/batch={last}"))


def current_windowed_rates(spark: SparkSession, out_dir: str, range_seconds: float = 3600.0) -> DataFrame:
    """Every window as it was last sent.  Its requests only grow, so the highest number is the newest."""
    sent = spark.read.parquet(f"{out_dir}/sent").groupBy("window_start", "window_end").agg(
        F.max("requests").alias("requests"), F.max_by("errors_5xx", "requests").alias("errors_5xx"))
    return with_rates(sent, range_seconds)

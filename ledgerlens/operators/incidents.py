"""Hours in which the API failed, told from the request log and the metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.http_log import distinct_requests, is_5xx
from ledgerlens.operators.timeseries import SCALES, with_previous

RED_PERCENT = dict((color, bound) for bound, color in SCALES["error_percent"][1])["red"]
# A path segment made only of digits names a record, not a route.
_RECORD_ID = r"(?<=^|/)[0-9]+(?=/|\z)"


def incident_report(requests: DataFrame, samples: DataFrame, red_percent: float = RED_PERCENT) -> DataFrame:
    """Every run of adjoining UTC hours whose share of 5xx requests is in the red.

    Each has its requests and errors, its worst hour's share, the route with
    most errors (the first in binary order among equals), the process restarts
    and the number of targets seen down.  Requests are counted per hour and
    route first; what follows works on those counts.
    """
    route = F.concat_ws(" ", "method", F.regexp_replace("path", _RECORD_ID, ":id"))
    routes = distinct_requests(requests).groupBy(F.date_trunc("hour", "ts").alias("hour"), route.alias("route")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_5xx()).alias("errors"))
    percent = F.col("errors") * 100.0 / F.col("requests")
    red = (routes.groupBy("hour").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
           .withColumn("percent", percent).filter(F.col("percent") >= F.lit(red_percent)))
    # one row per red hour: 8,760 a year at most, so one ordered pass is enough
    number = F.row_number().over(Window.orderBy("hour"))
    hours = red.withColumn("run", F.unix_seconds("hour") / 3600 - number)
    started = F.min("hour").over(Window.partitionBy("run"))
    hours = hours.select("hour", started.alias("started_at"), "requests", "errors", "percent")
    incidents = hours.groupBy("started_at").agg(
        (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("ended_at"), F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors_5xx"), F.max("percent").alias("peak_percent"))

    of_incident = hours.select("hour", "started_at")
    worst = (routes.select("hour", "route", "errors").join(of_incident, "hour").groupBy("started_at", "route").agg(F.sum("errors").alias("errors"))
             .groupBy("started_at").agg(F.min(F.struct(-F.col("errors"), "route"))["route"].alias("worst_route")))
    starts, up = F.col("metric") == "app_process_start_time_seconds", F.col("metric") == "up"
    seen = with_previous(samples.filter(starts | up)).withColumn("hour", F.date_trunc("hour", "ts")).join(of_incident, "hour")
    monitored = seen.groupBy("started_at").agg(
        F.count_if(starts & (F.col("value") != F.col("previous"))).alias("restarts"),
        F.count_distinct(F.when(up & (F.col("value") == 0), F.col("_entries"))).alias("targets_down"))
    return (incidents.join(worst, "started_at").join(monitored, "started_at", "left")
            .select("started_at", "ended_at", "requests", "errors_5xx", "peak_percent", "worst_route",
                    F.coalesce("restarts", F.lit(0)).alias("restarts"), F.coalesce("targets_down", F.lit(0)).alias("targets_down")))

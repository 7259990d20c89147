"""Time-series operators over metric samples ``(metric, labels, ts, value)``.

A grid is ``(start, end, step)``.  A vector is a DataFrame with one row per
series and step: ``series`` (the rendered label set), ``labels``, ``t`` and
``value``.

Range and as-of lookups never cross-join samples with the grid: each sample
knows the steps for which it is the newest or the oldest one in reach, and a
range is read at its two ends only, from totals that run along the series.
Step numbers come from arithmetic on microseconds, so windows are closed on
both ends as the evaluation rules require.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.functions.series import label, render_labels, round_half_up
from ledgerlens.functions.text import full_match
from ledgerlens.operators.ordering import broadcast_if_small

_US = 1_000_000


@dataclass(frozen=True)
class Grid:
    start: dt.datetime
    end: dt.datetime
    step: dt.timedelta

    @property
    def steps(self) -> int:
        return int((self.end - self.start) // self.step)

    def start_us(self) -> int:
        return int(self.start.timestamp() * _US)

    def step_us(self) -> int:
        return int(self.step.total_seconds() * _US)

    def time_of(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us()) + k * F.lit(self.step_us()))


@dataclass(frozen=True)
class Matcher:
    """A label matcher: op is '=', '!=', '=~' or '!~'; a missing label is ''."""
    name: str
    op: str
    value: str

    def column(self) -> Column:
        v = label(F.col("labels"), self.name)
        if self.op == "=":
            return v == F.lit(self.value)
        if self.op == "!=":
            return v != F.lit(self.value)
        if self.op == "=~":
            return full_match(v, self.value)
        if self.op == "!~":
            return ~full_match(v, self.value)
        raise ValueError(f"unknown matcher operator {self.op!r}")


def _us(col: Column) -> Column:
    return F.unix_micros(col)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with a rendered ``series`` column, identical rows kept once.

    Maps cannot be grouped, so the labels travel as their sorted entries
    (``_entries``, an array, which can) through a whole-row ``distinct``;
    that runs as a hash aggregate with map-side combining.
    """
    entries = F.array_sort(F.map_entries(F.col("labels")))
    rows = samples.select("metric", entries.alias("_entries"), "ts", "value").distinct()
    return rows.select("metric", "_entries", F.map_from_entries("_entries").alias("labels"), "ts", "value",
                       render_labels(F.map_from_entries("_entries")).alias("series"))


def select_series(samples: DataFrame, metric: str, matchers: list[Matcher] = ()) -> DataFrame:
    """Distinct samples of one metric whose labels satisfy every matcher (NaN kept)."""
    cond = F.col("metric") == F.lit(metric)
    for m in matchers:
        cond = cond & m.column()
    return distinct_samples(samples.filter(cond))


def render(df: DataFrame) -> DataFrame:
    """Samples as (metric, series, ts, value) with labels rendered sorted by key."""
    return df.select("metric", render_labels(F.col("labels")).alias("series"), "ts", "value")


def relabel_samples(samples: DataFrame, job: str, target: str, replacement: str,
                    extra: dict[str, str]) -> DataFrame:
    """Set ``target`` to ``replacement`` on one job's samples, then add constant labels."""
    labels = F.col("labels")
    hit = F.coalesce(F.try_element_at(labels, F.lit("job")) == F.lit(job), F.lit(False))
    replaced = F.map_concat(F.map_filter(labels, lambda k, v: k != F.lit(target)),
                            F.create_map(F.lit(target), F.lit(replacement)))
    labels = F.when(hit, replaced).otherwise(labels)
    if extra:
        keys = list(extra)
        labels = F.map_concat(F.map_filter(labels, lambda k, v: ~k.isin(keys)),
                              F.create_map(*[F.lit(x) for kv in extra.items() for x in kv]))
    return distinct_samples(samples).select("metric", render_labels(labels).alias("series"), "ts",
                                            "value")


def _series_samples(samples: DataFrame, metric: str, matchers: list[Matcher], grid: Grid,
                    window: dt.timedelta) -> DataFrame:
    """Distinct non-NaN samples of one metric with their rendered series.

    Only the time from one window before the grid to its last step is read.
    """
    first = grid.start_us() - int(window.total_seconds() * _US)
    last = grid.start_us() + grid.steps * grid.step_us()
    samples = samples.filter((F.col("ts") >= F.timestamp_micros(F.lit(first)))
                             & (F.col("ts") <= F.timestamp_micros(F.lit(last))))
    rows = select_series(samples, metric, matchers).filter(~F.isnan("value"))
    return rows.select("series", "_entries", "ts", "value")


def _steps(grid: Grid, first_us: Column, last_us: Column) -> Column:
    """The steps from one moment to another, both included; none where the second comes first."""
    start, step = F.lit(grid.start_us()), F.lit(grid.step_us())
    lo = F.greatest(F.lit(0).cast("bigint"), F.ceil((first_us - start) / step).cast("bigint"))
    hi = F.least(F.lit(grid.steps).cast("bigint"), F.floor((last_us - start) / step).cast("bigint"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def _by_time() -> WindowSpec:
    """One series' samples by time.

    A target gives one per scrape, so those of a grid's time are few enough to
    stand in one window.
    """
    return Window.partitionBy("series", "_entries").orderBy("ts", "value")


def _steps_as_last(grid: Grid, window: dt.timedelta) -> Column:
    """Steps whose newest sample within ``window`` is this one."""
    ts, after = _us(F.col("ts")), _us(F.lead("ts").over(_by_time()))
    return _steps(grid, ts, F.least(ts + F.lit(int(window.total_seconds() * _US)), after - 1))


def _steps_as_first(grid: Grid, window: dt.timedelta) -> Column:
    """Steps whose oldest sample within ``window`` is this one."""
    span = F.lit(int(window.total_seconds() * _US))
    ts, before = _us(F.col("ts")), _us(F.lag("ts").over(_by_time()))
    return _steps(grid, F.greatest(ts, before + span + 1), ts + span)


def gauge_at_steps(samples: DataFrame, metric: str, grid: Grid, lookback: dt.timedelta,
                   matchers: list[Matcher] = ()) -> DataFrame:
    """The newest sample of each series within the lookback at each step.

    Ties on ts take the highest value.  No sample in the lookback gives no row.
    """
    rows = _series_samples(samples, metric, matchers, grid, lookback)
    served = rows.withColumn("_served", _steps_as_last(grid, lookback))
    return (served.select("series", "_entries", "value", F.explode("_served").alias("k"))
            .select(grid.time_of(F.col("k")).alias("t"), "series",
                    F.map_from_entries("_entries").alias("labels"), "value"))


def _range_ends(rows: DataFrame, grid: Grid, range_: dt.timedelta, running: Column) -> DataFrame:
    """Per series and step ``k``, the ``first`` and ``last`` sample of [t - range, t].

    Each carries its number ``n`` in the series and the ``total`` of
    ``running`` up to it, so that what lies between the two ends follows from
    the ends alone.  A series has two rows per step, however long the range is.
    """
    numbered = rows.withColumns({
        "n": F.row_number().over(_by_time()), "_add": running,
        "_first": _steps_as_first(grid, range_), "_last": _steps_as_last(grid, range_)})
    total = F.sum("_add").over(_by_time().rowsBetween(Window.unboundedPreceding, 0))
    ends = numbered.withColumn("end", F.struct("ts", "value", "n", total.alias("total")))
    tagged = lambda steps, last: F.transform(steps, lambda k: F.struct(k.alias("k"), F.lit(last).alias("last")))
    steps = ends.select("series", "_entries", "end", F.explode(F.concat(tagged(F.col("_first"), False), tagged(F.col("_last"), True))).alias("s"))
    return steps.groupBy("series", "_entries", F.col("s.k").alias("k")).agg(
        F.max(F.when(~F.col("s.last"), F.col("end"))).alias("first"), F.max(F.when(F.col("s.last"), F.col("end"))).alias("last"))


def counter_rate(samples: DataFrame, metric: str, grid: Grid, range_: dt.timedelta,
                 matchers: list[Matcher] = ()) -> DataFrame:
    """Per-second growth of each counter over [t - range, t], reset-corrected, extrapolated.

    With n >= 2 samples in the range: increase is last - first plus the earlier
    value at every drop between consecutive samples; the sampled span is
    extended toward the range edges (by at most half an average gap when an
    edge is far, and not below zero at the start), then divided by the range.
    """
    before = F.lag("value").over(_by_time())
    dropped = F.when(F.col("value") < before, before).otherwise(F.lit(0.0))
    ends = _range_ends(_series_samples(samples, metric, matchers, grid, range_), grid, range_, dropped)
    w = range_.total_seconds()
    t_sec = (F.lit(grid.start_us()) + F.col("k") * F.lit(grid.step_us())) / F.lit(float(_US))
    first_s = _us(F.col("first.ts")) / F.lit(float(_US))
    last_s = _us(F.col("last.ts")) / F.lit(float(_US))
    increase = F.col("last.value") - F.col("first.value") + (F.col("last.total") - F.col("first.total"))
    span = last_s - first_s
    gap = span / (F.col("last.n") - F.col("first.n"))
    head = first_s - (t_sec - F.lit(w))
    tail = t_sec - last_s
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    tail = F.when(tail >= gap * 1.1, gap / 2).otherwise(tail)
    to_zero = F.try_divide(span * F.col("first.value"), increase)
    head = F.when((increase > 0) & (F.col("first.value") >= 0) & (to_zero < head), to_zero).otherwise(head)
    rate = F.try_divide(increase * (span + head + tail), span) / F.lit(w)
    return (ends.filter(F.col("last.n") > F.col("first.n"))
            .select(grid.time_of(F.col("k")).alias("t"), "series",
                    F.map_from_entries("_entries").alias("labels"), rate.alias("rate")))


def changes_in_range(samples: DataFrame, metric: str, grid: Grid, range_: dt.timedelta,
                     matchers: list[Matcher] = ()) -> DataFrame:
    """Per series and step: consecutive samples in [t - range, t] whose values differ."""
    changed = F.coalesce((F.col("value") != F.lag("value").over(_by_time())).cast("long"), F.lit(0))
    ends = _range_ends(_series_samples(samples, metric, matchers, grid, range_), grid, range_, changed)
    return ends.select(grid.time_of(F.col("k")).alias("t"), "series", F.map_from_entries("_entries").alias("labels"),
                       (F.col("last.total") - F.col("first.total")).alias("changes"))


def target_outages(samples: DataFrame, metric: str = "up", chunk: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Every longest run of zero samples of a series: its ends, its length and the sample that ended it.

    Equal neighbours are first joined within chunks of time, which leaves a few
    runs per series and chunk, and then from chunk to chunk.
    """
    rows = select_series(samples, metric).filter(~F.isnan("value"))
    down = F.max("value") == 0
    states = rows.groupBy("series", "_entries", "ts").agg(down.alias("down"))

    def runs(rows: DataFrame, keys: list[str], order: str, first: Column, last: Column, samples: Column) -> DataFrame:
        by_time = Window.partitionBy(*keys).orderBy(order)
        starts = F.coalesce(F.col("down") != F.lag("down").over(by_time), F.lit(True)).cast("int")
        numbered = rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(by_time))
        return numbered.groupBy(*keys, "_run", "down").agg(first.alias("first"), last.alias("last"), samples.alias("samples"))

    number = F.floor(_us(F.col("ts")) / F.lit(int(chunk.total_seconds() * _US)))
    parts = runs(states.withColumn("_chunk", number), ["series", "_entries", "_chunk"], "ts",
                 F.min("ts"), F.max("ts"), F.count(F.lit(1)))
    whole = runs(parts.drop("_run"), ["series", "_entries"], "first", F.min("first"), F.max("last"), F.sum("samples"))
    recovered = F.lead("first").over(Window.partitionBy("series", "_entries").orderBy("first"))
    return whole.withColumn("recovered_at", recovered).filter(F.col("down")).select(
        "series", F.col("first").alias("started_at"), F.col("last").alias("last_down_at"), "recovered_at",
        F.col("samples").alias("down_samples"))


def aggregate_series(vector: DataFrame, op: str, by: list[str], value: str = "value") -> DataFrame:
    """sum, avg or count of a vector per step, overall or by labels (missing label = '')."""
    funcs = {"sum": F.sum(value), "avg": F.avg(value), "count": F.count(value).cast("double")}
    if op not in funcs:
        raise ValueError(f"unknown aggregation {op!r}")
    keys = [label(F.col("labels"), b).alias(b) for b in by]
    return vector.groupBy("t", *keys).agg(funcs[op].alias(value))


def request_throughput(samples: DataFrame, grid: Grid, range_: dt.timedelta, by: list[str],
                       metric: str = "app_http_requests_total",
                       matchers: list[Matcher] = ()) -> DataFrame:
    """Requests per second summed overall or by labels; each series' rate comes first."""
    rates = counter_rate(samples, metric, grid, range_, matchers)
    return aggregate_series(rates, "sum", by, "rate")


def error_rate(samples: DataFrame, grid: Grid, range_: dt.timedelta,
               metric: str = "app_http_requests_total") -> DataFrame:
    """Percent of request rate with a 5xx status, at steps where some 5xx series has a rate."""
    rates = counter_rate(samples, metric, grid, range_)
    is5 = full_match(label(F.col("labels"), "status"), "5..")
    agg = rates.groupBy("t").agg(
        F.sum(F.when(is5, F.col("rate"))).alias("errors"), F.sum("rate").alias("all"),
        F.count_if(is5).alias("n5"))
    pct = F.when(F.col("all") == 0, F.lit(None).cast("double")) \
        .otherwise(F.try_divide(F.col("errors") * 100.0, F.col("all")))
    return agg.filter(F.col("n5") > 0).select("t", pct.alias("error_percent"))


def top_routes(samples: DataFrame, grid: Grid, range_: dt.timedelta, k: int = 5,
               metric: str = "app_http_requests_total") -> DataFrame:
    """The k paths with the highest summed rate at each step, ties by path."""
    by_path = request_throughput(samples, grid, range_, ["path"], metric)
    w = Window.partitionBy("t").orderBy(F.col("rate").desc(), F.col("path"))
    return (by_path.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("t", F.col("rank").cast("int").alias("rank"), "path", "rate"))


def series_ratio(left: DataFrame, right: DataFrame, scale: float = 1.0) -> DataFrame:
    """left / right for series with identical labels at the same step; null when right is 0."""
    r = right.select(F.col("t").alias("_t"), F.col("series").alias("_s"), F.col("value").alias("_rv"))
    j = left.join(r, (left["t"] == r["_t"]) & (left["series"] == r["_s"]))
    value = F.when(F.col("_rv") == 0, F.lit(None).cast("double")) \
        .otherwise(F.lit(scale) * F.col("value") / F.col("_rv"))
    return j.select("t", "series", "labels", value.alias("value"))


def scale_series(vector: DataFrame, factor: float) -> DataFrame:
    return vector.withColumn("value", F.col("value") * F.lit(factor))


def cpu_busy_percent(samples: DataFrame, grid: Grid, range_: dt.timedelta, job: str = "node",
                     metric: str = "node_cpu_seconds_total") -> DataFrame:
    """100 - 100 x mean idle rate per instance and step, to the nearest tenth (halves up)."""
    rates = counter_rate(samples, metric, grid, range_,
                         [Matcher("job", "=", job), Matcher("mode", "=", "idle")])
    avg = rates.groupBy("t", label(F.col("labels"), "instance").alias("instance")) \
        .agg(F.avg("rate").alias("idle"))
    return avg.select("t", "instance",
                      round_half_up(F.lit(100.0) - F.lit(100.0) * F.col("idle")).alias("value"))


def fleet_overview(samples: DataFrame, grid: Grid, lookback: dt.timedelta, range_: dt.timedelta,
                   job: str = "node") -> DataFrame:
    """Targets up, targets in all and their ratio over all jobs, and one job's CPU busy percent, per step."""
    up = gauge_at_steps(samples, "up", grid, lookback).groupBy("t").agg(
        F.sum("value").alias("targets_up"), F.count(F.lit(1)).alias("targets"))
    idle = counter_rate(samples, "node_cpu_seconds_total", grid, range_,
                        [Matcher("job", "=", job), Matcher("mode", "=", "idle")]).groupBy("t").agg(F.avg("rate").alias("idle"))
    return up.join(idle, "t", "full").select(
        "t", "targets_up", "targets", (F.col("targets_up") / F.col("targets")).alias("ratio"),
        round_half_up(F.lit(100.0) - F.lit(100.0) * F.col("idle")).alias("cpu_percent"))


def disk_used_percent(samples: DataFrame, grid: Grid, lookback: dt.timedelta, job: str = "node",
                      mountpoint: str = "/") -> DataFrame:
    """100 x (1 - free / size) of a mount per series and step, to the nearest tenth."""
    ms = [Matcher("mountpoint", "=", mountpoint), Matcher("job", "=", job)]
    free = gauge_at_steps(samples, "node_filesystem_free_bytes", grid, lookback, ms)
    size = gauge_at_steps(samples, "node_filesystem_size_bytes", grid, lookback, ms)
    ratio = series_ratio(free, size)
    return ratio.select("t", "series", "labels",
                        round_half_up(F.lit(100.0) * (F.lit(1.0) - F.col("value"))).alias("value"))


def uptime_seconds(samples: DataFrame, grid: Grid, lookback: dt.timedelta,
                   job: str = "node") -> DataFrame:
    """Step time in seconds since 1970 minus the boot time, per instance."""
    boot = gauge_at_steps(samples, "node_boot_time_seconds", grid, lookback,
                          [Matcher("job", "=", job)])
    return boot.select("t", label(F.col("labels"), "instance").alias("instance"),
                       (F.unix_micros("t") / F.lit(float(_US)) - F.col("value")).alias("value"))


def restart_count(samples: DataFrame, grid: Grid, range_: dt.timedelta,
                  metric: str = "app_process_start_time_seconds") -> DataFrame:
    """Process restarts per instance: changes of the start time within the range."""
    ch = changes_in_range(samples, metric, grid, range_)
    return ch.select("t", label(F.col("labels"), "instance").alias("instance"), "changes")


def target_availability(samples: DataFrame, grid: Grid, lookback: dt.timedelta) -> DataFrame:
    """Targets up, targets in all and their ratio per job and step."""
    up = gauge_at_steps(samples, "up", grid, lookback)
    agg = up.groupBy("t", label(F.col("labels"), "job").alias("job")).agg(
        F.sum("value").alias("targets_up"), F.count(F.lit(1)).alias("targets"))
    return agg.select("t", "job", "targets_up", "targets",
                      (F.col("targets_up") / F.col("targets")).alias("ratio"))


def latest_values(vector: DataFrame, key: str = "series") -> DataFrame:
    """Each series reduced to its last non-null value and that step."""
    return (vector.filter(F.col("value").isNotNull())
            .groupBy(key).agg(F.max("t").alias("t"), F.max_by("value", "t").alias("value")))


# Panel color scales: base color, then (bound, color) pairs in rising order.
SCALES = {
    "error_percent": ("green", [(1.0, "yellow"), (5.0, "red")]),
    "heap_percent": ("green", [(70.0, "yellow"), (85.0, "red")]),
    "lag_ms": ("green", [(100.0, "yellow"), (500.0, "red")]),
    "cpu_percent": ("green", [(70.0, "yellow"), (90.0, "red")]),
    "disk_percent": ("green", [(70.0, "yellow"), (85.0, "red")]),
    "targets_share": ("red", [(0.75, "yellow"), (1.0, "green")]),
}


def threshold_color(value: Column, scale: str) -> Column:
    """The color of the highest bound the value reaches, else the base; null stays null."""
    base, bounds = SCALES[scale]
    out = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, color in sorted(bounds, reverse=True):
        out = out.when(value >= F.lit(bound), F.lit(color))
    return out.otherwise(F.lit(base))


def threshold_status(vector: DataFrame, measure: str, series: Column) -> DataFrame:
    """Rows (measure, t, series, value, color) of one panel on its scale."""
    return vector.select(F.lit(measure).alias("measure"), "t", series.alias("series"), "value",
                         threshold_color(F.col("value"), measure).alias("color"))


def active_series_estimate(samples: DataFrame, rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """Approximate distinct series per metric, exact for small metrics.

    A HyperLogLog++ sketch per metric (map-side, fixed size) gives the
    estimate.  Metrics whose estimate is under ``exact_below`` are recounted
    exactly; that recount only ever shuffles a bounded number of series.
    """
    rendered = samples.select("metric", render_labels(F.col("labels")).alias("series"))
    est = rendered.groupBy("metric").agg(F.approx_count_distinct("series", rsd).alias("approx"))
    small = est.filter(F.col("approx") < exact_below).select(F.col("metric").alias("_m"))
    exact = (rendered.join(broadcast_if_small(small), rendered["metric"] == small["_m"], "left_semi")
             .distinct().groupBy(F.col("metric").alias("_em")).agg(F.count(F.lit(1)).alias("exact")))
    j = est.join(exact, est["metric"] == exact["_em"], "left")
    return j.select("metric", F.coalesce("exact", "approx").cast("bigint").alias("series_estimate"))


def merge_samples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union of two sample sets keeping one row per (metric, labels, ts).

    The new side wins; within one side the highest value wins, NaN highest.
    One aggregate over the union replaces a full outer join.
    """
    entries = F.array_sort(F.map_entries("labels")).alias("_entries")
    side = lambda rows, n: rows.select("metric", entries, "ts", "value", F.lit(n).alias("side"))
    best = side(old, 0).unionByName(side(new, 1)).groupBy("metric", "_entries", "ts").agg(
        F.max(F.struct("side", "value"))["value"].alias("value"))
    return best.select("metric", render_labels(F.map_from_entries("_entries")).alias("series"), "ts", "value")


def with_previous(samples: DataFrame) -> DataFrame:
    """One value per series and time, the highest, with the series' ``previous`` value; NaN counts as no sample."""
    entries = F.array_sort(F.map_entries("labels")).alias("_entries")
    rows = (samples.filter(~F.isnan("value")).select("metric", entries, "ts", "value")
            .groupBy("metric", "_entries", "ts").agg(F.max("value").alias("value")))
    return rows.withColumn("previous", F.lag("value").over(Window.partitionBy("metric", "_entries").orderBy("ts")))


def counter_growth() -> Column:
    """Growth of a counter since its ``previous`` value, or since zero after a restart; a first sample adds nothing."""
    value, previous = F.col("value"), F.col("previous")
    return F.when(value < previous, value).otherwise(F.coalesce(value - previous, F.lit(0.0)))


def rollup_samples(samples: DataFrame) -> DataFrame:
    """Every series by hour: samples, their least, greatest, mean and last value, and a counter's growth.

    Growth counts from the sample before, whichever hour holds it, and from
    zero after a restart, so that hours in a row add up.  Only metrics named
    ``*_total`` are counters.
    """
    rows = with_previous(samples)
    hours = rows.withColumn("growth", counter_growth()).groupBy("metric", "_entries", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.max_by("value", "ts").alias("last_value"), F.sum("growth").alias("growth"))
    return hours.select("metric", render_labels(F.map_from_entries("_entries")).alias("series"), "hour", "samples", "min_value",
                        "max_value", "mean_value", "last_value", F.when(F.col("metric").endswith("_total"), F.col("growth")).alias("increase"))


def daily_latency_percentiles(samples: DataFrame, metric: str = "app_http_request_duration_seconds_bucket") -> DataFrame:
    """Median, 95th and 99th percentile latency per UTC date, method and path, from histogram samples.

    A bucket counts requests up to its bound ``le``.  Its growth over the day is
    summed over all instances, and a percentile lies between the bounds of the
    bucket that reaches its rank, in proportion.  Beyond the last finite bound
    that bound is the answer.
    """
    at = lambda name: F.try_element_at(F.map_from_entries("_entries"), F.lit(name))
    route = ["date", "method", "path"]
    grown = with_previous(samples.filter(F.col("metric") == metric)).select(
        F.to_date("ts").alias("date"), at("method").alias("method"), at("path").alias("path"),
        at("le").try_cast("double").alias("le"), counter_growth().alias("growth"))
    buckets = grown.filter(F.col("le").isNotNull() & ~F.isnan("le")).groupBy(*route, "le").agg(F.sum("growth").alias("growth"))
    # a route and day has one row per bound from here on
    rising = Window.partitionBy(*route).orderBy("le")
    counts = buckets.withColumn("count", F.max("growth").over(rising))
    whole = F.max(F.when(F.col("le") == float("inf"), F.col("count"))).over(Window.partitionBy(*route))
    counts = counts.withColumns({"lower": F.lag("le").over(rising), "below": F.coalesce(F.lag("count").over(rising), F.lit(0.0)),
                                 "requests": whole}).filter(F.col("requests") > 0)

    def percentile(q: float) -> Column:
        rank, lower = F.lit(q) * F.col("requests"), F.coalesce("lower", F.lit(0.0))
        inside = lower + (F.col("le") - lower) * (rank - F.col("below")) / (F.col("count") - F.col("below"))
        value = F.when(F.col("le") == float("inf"), F.col("lower")).when(F.col("count") >= rank, inside)
        return F.min_by(value, F.when(F.col("count") >= rank, F.col("le")))

    return counts.groupBy(*route, "requests").agg(
        percentile(0.5).alias("p50_s"), percentile(0.95).alias("p95_s"), percentile(0.99).alias("p99_s"))

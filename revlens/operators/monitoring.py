"""Service monitoring aggregates over request, prediction and batch logs.

Sliding windows are computed from 15-second slots: events are first counted
per slot (a partial aggregate, so the event rows never fan out), then each
slot row is copied into the windows that cover it. Histograms keep fixed
bucket bounds, so windows, series and whole-log totals all sum the same
small count arrays, and quantiles are interpolated within buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import LABELS

SLOT_SECONDS = 15
# Latency histogram bounds in seconds.
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0)
# Confidence histogram bounds: 0.1 to 1.0 by 0.1.
CONFIDENCE_BOUNDS = tuple(round(0.1 * i, 1) for i in range(1, 11))
# Accepted batch size histogram bounds.
BATCH_BOUNDS = (1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 200.0, 500.0)
LOW_CONFIDENCE = 0.6
ALL_SERIES = "all"

# Dashboard bands: (yellow from, red from).
KPI_BANDS = {
    "p95_latency": (0.1, 0.5),
    "errors": (1.0, 10.0),
    "low_confidence": (5.0, 20.0),
    "in_flight": (10.0, 50.0),
}


# ---------------------------------------------------------------- inputs

def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (lines logged twice are identical copies)."""
    return requests.distinct()


def latency_observations(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).filter(F.col("duration").isNotNull())


# ---------------------------------------------------------------- counts

def request_counts(requests: DataFrame) -> DataFrame:
    """Requests per (endpoint, method, status_code) plus a grand-total row of nulls."""
    req = distinct_requests(requests.select("request_id", "endpoint", "method", "status_code"))
    groups = req.groupBy("endpoint", "method", "status_code").agg(F.count(F.lit(1)).alias("requests"))
    total = groups.agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("requests")).select(
        F.lit(None).cast("string").alias("endpoint"), F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("int").alias("status_code"), "requests")
    return groups.unionByName(total)


def error_counts(requests: DataFrame) -> DataFrame:
    """Errors per error_type plus a total row (error_type null) that is 0 without errors."""
    req = distinct_requests(requests.select("request_id", "error_type"))
    typed = (req.filter(F.col("error_type").isNotNull())
                .groupBy("error_type").agg(F.count(F.lit(1)).alias("errors")))
    total = typed.agg(F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("errors")).select(
        F.lit(None).cast("string").alias("error_type"), "errors")
    return typed.unionByName(total)


def prediction_counts(predictions: DataFrame, threshold: float = LOW_CONFIDENCE) -> DataFrame:
    """Predictions and low-confidence predictions per label, plus a total row."""
    groups = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("confidence") < threshold).alias("low_confidence"))
    total = groups.agg(F.coalesce(F.sum("predictions"), F.lit(0)).cast("long").alias("predictions"),
                       F.coalesce(F.sum("low_confidence"), F.lit(0)).cast("long").alias("low_confidence"))
    return groups.unionByName(total.select(F.lit(None).cast("string").alias("label"), "predictions",
                                           "low_confidence"))


# ---------------------------------------------------------------- histograms

def bucket_index(value: Column, bounds) -> Column:
    """0-based bucket of ``value``: the first bound it does not exceed; len(bounds) is +Inf."""
    idx = F.lit(0)
    for b in bounds:
        idx = idx + (value > F.lit(float(b))).cast("int")
    return idx


def bucket_counts(value: Column, bounds) -> list[Column]:
    """Aggregates giving the non-cumulative count of each bucket, +Inf last."""
    idx = bucket_index(value, bounds)
    return [F.count_if(idx == i).alias(f"_c{i}") for i in range(len(bounds) + 1)]


def counts_array(bounds) -> Column:
    return F.array(*[F.col(f"_c{i}").cast("long") for i in range(len(bounds) + 1)])


def cumulative_rows(df: DataFrame, metric: str, series: Column, value: Column, bounds) -> DataFrame:
    """metric, series, le, cumulative, total_count, total_sum for one histogram."""
    agg = df.groupBy(series.alias("series")).agg(
        *[F.count_if(value <= F.lit(float(b))).alias(f"_le{i}") for i, b in enumerate(bounds)],
        F.count(value).alias("total_count"), F.sum(value).cast("double").alias("total_sum"))
    entries = [F.struct(F.lit(float(b)).alias("le"), F.col(f"_le{i}").alias("cumulative"))
               for i, b in enumerate(bounds)]
    entries.append(F.struct(F.lit(float("inf")).alias("le"), F.col("total_count").alias("cumulative")))
    return (agg.select(F.lit(metric).alias("metric"), "series", F.inline(F.array(*entries)),
                       "total_count", "total_sum")
               .select("metric", F.col("series").cast("string"), F.col("le").cast("double"),
                       F.col("cumulative").cast("long"), F.col("total_count").cast("long"), "total_sum"))


def accepted_batch_sizes(batches: DataFrame, requests: DataFrame) -> DataFrame:
    """Remaining texts of every accepted batch whose request answered 200."""
    from revlens.operators.batches import batch_status

    checked = batch_status(batches).filter(F.col("status") == "accepted")
    ok = distinct_requests(requests.select("request_id", "status_code")).filter(F.col("status_code") == 200)
    return checked.join(ok.select("request_id"), "request_id", "left_semi").select(
        "request_id", F.size("clean").cast("double").alias("size"))


def metric_histograms(requests: DataFrame, predictions: DataFrame, batches: DataFrame) -> DataFrame:
    lat = cumulative_rows(latency_observations(requests.select("request_id", "endpoint", "duration", "ts")),
                          "latency", F.col("endpoint"), F.col("duration"), LATENCY_BOUNDS)
    conf = cumulative_rows(predictions, "confidence", F.lit(None).cast("string"), F.col("confidence"),
                           CONFIDENCE_BOUNDS)
    size = cumulative_rows(accepted_batch_sizes(batches, requests), "batch_size", F.lit(None).cast("string"),
                           F.col("size"), BATCH_BOUNDS)
    return lat.unionByName(conf).unionByName(size)


# ---------------------------------------------------------------- windows

def slot_of(ts: Column, seconds: int = SLOT_SECONDS) -> Column:
    """Start (epoch microseconds) of the ``seconds``-long slot holding ``ts``."""
    step = seconds * 1_000_000
    return F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step)


def spread_to_windows(slots: DataFrame, window_seconds: int, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Copy each slot row (column ``_slot``) into every sliding window covering it."""
    k = window_seconds // slot_seconds
    step = slot_seconds * 1_000_000
    offsets = F.sequence(F.lit(0), F.lit(k - 1))
    return (slots.withColumn("_k", F.explode(offsets))
                 .withColumn("_wstart", F.col("_slot") - F.col("_k") * F.lit(step))
                 .drop("_k", "_slot"))


def sliding_counts(events: DataFrame, ts: str, key: str, window_seconds: int, out: str) -> DataFrame:
    """Events per sliding window [start, start + window) with 15 s steps, and key."""
    slots = events.groupBy(slot_of(F.col(ts)).alias("_slot"), F.col(key)).agg(F.count(F.lit(1)).alias("_n"))
    windows = spread_to_windows(slots, window_seconds)
    agg = windows.groupBy("_wstart", key).agg(F.sum("_n").cast("long").alias(out))
    return agg.select(F.timestamp_micros("_wstart").alias("window_start"), key, out)


def request_rate(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    req = distinct_requests(requests.select("request_id", "ts", "endpoint"))
    counts = sliding_counts(req, "ts", "endpoint", window_seconds, "requests")
    return counts.withColumn("rate", F.col("requests") / F.lit(float(window_seconds)))


def label_trend(predictions: DataFrame, window_seconds: int = 300) -> DataFrame:
    counts = sliding_counts(predictions, "ts", "label", window_seconds, "predictions")
    return counts.withColumn("rate", F.col("predictions") / F.lit(float(window_seconds)))


def bucket_quantile(counts: Column, bounds, q: float, inf_value: float) -> Column:
    """Quantile ``q`` interpolated linearly within fixed buckets.

    r = q * n; the first bucket whose cumulative count reaches r gives
    lower + (upper - lower) * (r - below) / count; lower is 0 for the first
    bucket, and the +Inf bucket answers ``inf_value``. Written as one CASE
    over running sums of the bucket counts, so it compiles to plain code.
    """
    width = len(bounds) + 1
    c = [counts[i] for i in range(width)]
    cum = [c[0]]
    for i in range(1, width):
        cum.append(cum[-1] + c[i])
    n = cum[-1]
    r = F.lit(float(q)) * n
    expr = F.when(n <= 0, F.lit(None).cast("double"))
    for i in range(len(bounds)):
        lower = F.lit(0.0) if i == 0 else F.lit(float(bounds[i - 1]))
        below = F.lit(0) if i == 0 else cum[i - 1]
        upper = F.lit(float(bounds[i]))
        expr = expr.when(cum[i] >= r, lower + (upper - lower) * (r - below) / c[i])
    return expr.otherwise(F.lit(float(inf_value))).cast("double")


def _slot_histograms(events: DataFrame, ts: Column, series: Column, value: Column, bounds) -> DataFrame:
    return (events.groupBy(slot_of(ts).alias("_slot"), series.alias("series"))
                  .agg(*bucket_counts(value, bounds))
                  .select("_slot", "series", counts_array(bounds).alias("_counts")))


def _sum_arrays(col: str, width: int) -> Column:
    return F.array(*[F.sum(F.col(col)[i]).cast("long") for i in range(width)])


def quantiles_from_slots(slots: DataFrame, bounds, quantiles: dict, inf_value: float,
                         window_seconds: int = 300, with_all: bool = False) -> DataFrame:
    """Bucketed quantiles per sliding window and series from 15-second slot histograms.

    ``slots`` has ``_slot`` (epoch microseconds), ``series`` and ``_counts``
    (non-cumulative bucket counts, +Inf last); ``with_all`` adds a series
    summing every other one.
    """
    width = len(bounds) + 1
    if with_all:
        # Each slot row also counts towards the overall series.
        slots = slots.select("_slot", F.explode(F.array(F.col("series"), F.lit(ALL_SERIES))).alias("series"),
                             "_counts")
    windows = spread_to_windows(slots, window_seconds)
    agg = windows.groupBy("_wstart", "series").agg(_sum_arrays("_counts", width).alias("_counts"))
    n = F.aggregate(F.col("_counts"), F.lit(0).cast("long"), lambda a, x: a + x)
    cols = [F.timestamp_micros("_wstart").alias("window_start"), F.col("series")]
    cols += [bucket_quantile(F.col("_counts"), bounds, q, inf_value).alias(name) for name, q in quantiles.items()]
    cols.append(n.alias("observations"))
    return agg.select(*cols).filter(F.col("observations") > 0)


def windowed_quantiles(events: DataFrame, ts: Column, series: Column | None, value: Column, bounds,
                       quantiles: dict, inf_value: float, window_seconds: int = 300,
                       with_all: bool = False) -> DataFrame:
    """Bucketed quantiles per sliding window and series (plus an ``all`` series)."""
    s = series if series is not None else F.lit(None).cast("string")
    slots = _slot_histograms(events, ts, s, value, bounds)
    return quantiles_from_slots(slots, bounds, quantiles, inf_value, window_seconds, with_all)


LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
CONFIDENCE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def latency_quantiles(requests: DataFrame, window_seconds: int = 300) -> DataFrame:
    obs = latency_observations(requests.select("request_id", "ts", "endpoint", "duration"))
    out = windowed_quantiles(obs, F.col("ts"), F.col("endpoint"), F.col("duration"), LATENCY_BOUNDS,
                             {"p50": 0.5, "p95": 0.95, "p99": 0.99}, LATENCY_BOUNDS[-1], window_seconds,
                             with_all=True)
    return out.withColumnRenamed("series", "endpoint")


def confidence_quantiles(predictions: DataFrame, window_seconds: int = 300) -> DataFrame:
    out = windowed_quantiles(predictions, F.col("ts"), None, F.col("confidence"), CONFIDENCE_BOUNDS,
                             {"p25": 0.25, "p50": 0.5, "p75": 0.75}, 1.0, window_seconds)
    return out.drop("series")


def overall_quantile(obs: DataFrame, value: Column, bounds, q: float, inf_value: float) -> DataFrame:
    """One-row quantile of all observations, interpolated in the buckets."""
    agg = obs.agg(*bucket_counts(value, bounds))
    return agg.select(bucket_quantile(counts_array(bounds), bounds, q, inf_value).alias("value"))


def feedback_counts(feedback: DataFrame) -> DataFrame:
    """Distinct submissions per UTC minute, plus a total row with window_start null."""
    subs = feedback.distinct()
    minutes = subs.groupBy(F.date_trunc("minute", "timestamp").alias("window_start")) \
                  .agg(F.count(F.lit(1)).alias("feedback"))
    total = minutes.agg(F.coalesce(F.sum("feedback"), F.lit(0)).cast("long").alias("feedback")) \
                   .select(F.lit(None).cast("timestamp").alias("window_start"), "feedback")
    return minutes.unionByName(total)


def approx_latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Raw-value p50, p95, p99 per endpoint with rank error at most n / accuracy."""
    obs = latency_observations(requests.select("request_id", "ts", "endpoint", "duration"))
    pct = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    agg = obs.groupBy("endpoint").agg(pct.alias("_p"), F.count(F.lit(1)).alias("observations"))
    return agg.select("endpoint", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                      F.col("_p")[2].alias("p99"), "observations")


# ---------------------------------------------------------------- in flight

def _running_total(df: DataFrame, order: str, value: str, block: str, out: str) -> DataFrame:
    """Running sum of ``value`` ordered by ``order``, computed per ``block``
    with offsets from a small per-block table, so no single task sees it all."""
    totals = df.groupBy(block).agg(F.sum(value).alias("_bt"))
    cum = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    # One row per block (a day of ticks), a small table.
    offsets = totals.select(block, F.coalesce(F.sum("_bt").over(cum), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(block).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("_in", F.sum(value).over(inner))
              .join(F.broadcast(offsets), block)
              .withColumn(out, (F.col("_off") + F.col("_in")).cast("long"))
              .drop("_in", "_off"))


def _flight_ticks(tick_seconds: int) -> tuple[Column, Column]:
    """Numbers of the first tick that a request is in flight at, and of the first one that it no longer is."""
    step = tick_seconds * 1_000_000
    end_us = F.unix_micros("ts").cast("double") + F.col("duration") * F.lit(1e6)
    return F.ceil(F.unix_micros("ts") / F.lit(step)).cast("long"), F.ceil(end_us / F.lit(float(step))).cast("long")


def flight_changes(requests: DataFrame, tick_seconds: int = SLOT_SECONDS) -> DataFrame:
    """(tick, delta): how many more requests are in flight at each tick than at the one before.

    Takes one row per request. The changes of separate parts of a log add up to those of the whole.
    """
    first, end = _flight_ticks(tick_seconds)
    live = requests.select(first.alias("_t1"), end.alias("_t2")).filter(F.col("_t2").isNull() | (F.col("_t2") > F.col("_t1")))
    return (live.select(F.explode(F.array(
                F.struct(F.col("_t1").alias("tick"), F.lit(1).alias("delta")),
                F.struct(F.col("_t2").alias("tick"), F.lit(-1).alias("delta")))).alias("e"))
                .select("e.*").filter(F.col("tick").isNotNull())
                .groupBy("tick").agg(F.sum("delta").alias("delta")))


def flight_span(requests: DataFrame, tick_seconds: int = SLOT_SECONDS) -> DataFrame:
    """One row: the tick at or before the first start, and those that end the log with and without durations."""
    first, end = _flight_ticks(tick_seconds)
    step = F.lit(tick_seconds * 1_000_000)
    return requests.agg(F.floor(F.min(F.unix_micros("ts")) / step).cast("long").alias("first"),
                        F.max(end).alias("last_end"), F.max(first).alias("last_start"))


def in_flight_at_ticks(changes: DataFrame, span: DataFrame, tick_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Requests in flight at every tick, zeros included, from (tick, delta) and :func:`flight_span` rows."""
    spark = changes.sparkSession
    ends = span.agg(F.min("first"), F.max("last_end"), F.max("last_start")).first()
    if ends[0] is None:
        return spark.createDataFrame([], "tick TIMESTAMP, in_flight BIGINT")
    last = ends[1] if ends[1] is not None else ends[2]
    ticks = spark.range(ends[0], last + 1).select(F.col("id").alias("tick"))
    grid = ticks.join(changes, "tick", "left").fillna(0, ["delta"]) \
                .withColumn("_day", F.floor(F.col("tick") * F.lit(tick_seconds) / F.lit(86400)))
    run = _running_total(grid, "tick", "delta", "_day", "in_flight")
    return run.select(F.timestamp_micros(F.col("tick") * F.lit(tick_seconds * 1_000_000)).alias("tick"), "in_flight")


def requests_in_flight(requests: DataFrame, tick_seconds: int = SLOT_SECONDS) -> DataFrame:
    """In-flight requests at every tick: ts <= t < ts + duration; null never ends."""
    req = distinct_requests(requests.select("request_id", "ts", "duration"))
    return in_flight_at_ticks(flight_changes(req, tick_seconds), flight_span(req, tick_seconds), tick_seconds)


# ---------------------------------------------------------------- KPIs

def band_status(kpi: Column, value: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, (yellow, red) in KPI_BANDS.items():
        status = (F.when(value >= F.lit(red), F.lit("red"))
                   .when(value >= F.lit(yellow), F.lit("yellow"))
                   .otherwise(F.lit("green")))
        expr = F.when(kpi == F.lit(name), status).otherwise(expr)
    return expr


def kpi_status(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    obs = latency_observations(requests.select("request_id", "ts", "endpoint", "duration"))
    p95 = overall_quantile(obs, F.col("duration"), LATENCY_BOUNDS, 0.95, LATENCY_BOUNDS[-1]) \
        .select(F.lit("p95_latency").alias("kpi"), F.col("value"))
    errors = error_counts(requests).filter(F.col("error_type").isNull()) \
        .select(F.lit("errors").alias("kpi"), F.col("errors").cast("double").alias("value"))
    low = prediction_counts(predictions).filter(F.col("label").isNull()) \
        .select(F.lit("low_confidence").alias("kpi"), F.col("low_confidence").cast("double").alias("value"))
    flight = requests_in_flight(requests)
    last = flight.orderBy(F.col("tick").desc()).limit(1) \
        .select(F.lit("in_flight").alias("kpi"), F.col("in_flight").cast("double").alias("value"))
    allk = p95.unionByName(errors).unionByName(low).unionByName(last)
    return allk.select("kpi", "value", band_status(F.col("kpi"), F.col("value")).alias("status"))


def _worst(*statuses: Column) -> Column:
    rank = [F.when(s == "red", 2).when(s == "yellow", 1).otherwise(0) for s in statuses]
    top = F.greatest(*rank)
    return F.when(top == 2, F.lit("red")).when(top == 1, F.lit("yellow")).otherwise(F.lit("green"))


def kpi_timeline(requests: DataFrame, predictions: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Per tumbling five-minute window: requests, errors, p95 latency, low confidence, status."""
    step = window_seconds * 1_000_000

    def wstart(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step)
    req = distinct_requests(requests.select("request_id", "ts", "duration", "error_type"))
    idx = bucket_index(F.col("duration"), LATENCY_BOUNDS)
    width = len(LATENCY_BOUNDS) + 1
    r = req.groupBy(wstart(F.col("ts")).alias("_w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error_type").isNotNull()).alias("errors"),
        F.array(*[F.count_if(F.col("duration").isNotNull() & (idx == i)).cast("long")
                  for i in range(width)]).alias("_counts"))
    p = predictions.groupBy(wstart(F.col("ts")).alias("_w")).agg(
        F.count_if(F.col("confidence") < LOW_CONFIDENCE).alias("low_confidence"))
    both = r.join(p, "_w", "full_outer")
    p95 = bucket_quantile(F.col("_counts"), LATENCY_BOUNDS, 0.95, LATENCY_BOUNDS[-1])
    out = both.select(
        F.timestamp_micros("_w").alias("window_start"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.when(F.col("_counts").isNotNull(), p95).alias("p95_latency"),
        F.coalesce("low_confidence", F.lit(0)).cast("long").alias("low_confidence"))
    status = _worst(F.coalesce(band_status(F.lit("p95_latency"), F.col("p95_latency")), F.lit("green")),
                    band_status(F.lit("errors"), F.col("errors")),
                    band_status(F.lit("low_confidence"), F.col("low_confidence")))
    return out.withColumn("status", status)


def served_model_comparison(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per served model: volume, label mix, confidence and latency of its requests."""
    per_request = predictions.groupBy("model_name", "request_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("label") == F.lit(l)).alias(f"_{l}") for l in LABELS],
        F.sum("confidence").alias("_conf"),
        F.count_if(F.col("confidence") < LOW_CONFIDENCE).alias("_low"))
    durations = distinct_requests(requests.select("request_id", "duration"))
    joined = per_request.join(durations, "request_id", "left")
    agg = joined.groupBy("model_name").agg(
        F.sum("_n").alias("predictions"), F.count(F.lit(1)).alias("requests"),
        *[F.sum(f"_{l}").alias(f"_{l}") for l in LABELS],
        F.sum("_conf").alias("_conf"), F.sum("_low").alias("_low"),
        F.avg("duration").alias("mean_latency"))
    n = F.col("predictions")
    return agg.select(
        "model_name", F.col("predictions").cast("long"), F.col("requests").cast("long"),
        *[(F.col(f"_{l}") / n).alias(f"share_{l.lower()}") for l in LABELS],
        (F.col("_conf") / n).alias("mean_confidence"), (F.col("_low") / n).alias("low_confidence_share"),
        F.col("mean_latency").cast("double"))

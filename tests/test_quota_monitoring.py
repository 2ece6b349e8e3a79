"""Exact quotas, in-flight gauge, bucket quantiles and histograms."""

import datetime as dt
import math

from pyspark.sql import functions as F

from revlens.operators import monitoring as mon
from revlens.operators.quota import flag_first, rank_within
from revlens.operators.sampling import stratified_folds


def test_flag_first_exact_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id").alias("review_id"), (F.col("id") % 3).cast("string").alias("g"))
    quotas = {"0": 100, "1": 1667, "2": 2000}
    a = flag_first(df, "g", "review_id", 42, lambda sizes: quotas)
    b = flag_first(df.repartition(7), "g", "review_id", 42, lambda sizes: quotas)
    counts = {r["g"]: r["n"] for r in a.filter("selected").groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert counts == {"0": 100, "1": 1667, "2": 1666}
    sel_a = {r.review_id for r in a.filter("selected").collect()}
    sel_b = {r.review_id for r in b.filter("selected").collect()}
    assert sel_a == sel_b


def test_ranks_and_folds(spark):
    df = spark.range(1000).select(F.col("id").alias("review_id"), (F.col("id") % 4).cast("string").alias("label"))
    ranks = sorted(r["rank"] for r in rank_within(df, "label", "review_id", 42).filter("label = '1'").collect())
    assert ranks == list(range(1, 251))
    folds = stratified_folds(df).groupBy("label", "fold").count().collect()
    per_label = {}
    for r in folds:
        per_label.setdefault(r["label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per_label.values())


def test_requests_in_flight_brute_force(spark):
    base = dt.datetime(2026, 11, 1, 0, 0, 0)
    reqs = [(1, base + dt.timedelta(seconds=3), 20.0), (2, base + dt.timedelta(seconds=14), None),
            (3, base + dt.timedelta(seconds=15), 0.0), (4, base + dt.timedelta(seconds=29), -1.0),
            (5, base + dt.timedelta(seconds=30), 15.0), (5, base + dt.timedelta(seconds=30), 15.0),
            (6, base + dt.timedelta(seconds=31), 44.5)]
    df = spark.createDataFrame(reqs, "request_id long, ts timestamp, duration double")
    got = {r.tick: r.in_flight for r in mon.requests_in_flight(df).collect()}
    seen = {}
    for rid, ts, d in reqs:
        seen[rid] = (ts, d)
    for tick, value in got.items():
        want = 0
        for ts, d in seen.values():
            if d is None:
                want += ts <= tick
            elif d >= 0:
                want += ts <= tick < ts + dt.timedelta(seconds=d)
        assert value == want, tick
    assert min(got) == base and max(got) == base + dt.timedelta(seconds=90)


def py_quantile(values, bounds, q, inf):
    counts = [0] * (len(bounds) + 1)
    for v in values:
        counts[sum(v > b for b in bounds)] += 1
    n = sum(counts)
    r = q * n
    cum = 0
    for i, c in enumerate(counts):
        if cum + c >= r:
            if i == len(bounds):
                return inf
            lower = 0.0 if i == 0 else bounds[i - 1]
            return lower + (bounds[i] - lower) * (r - cum) / c
        cum += c


def test_bucket_quantile_matches_python(spark):
    values = [0.001, 0.02, 0.02, 0.05, 0.3, 0.7, 1.0, 2.0, 7.0, -0.5, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "duration double")
    for q in (0.5, 0.95, 0.99):
        got = mon.overall_quantile(df, F.col("duration"), mon.LATENCY_BOUNDS, q, 5.0).first()["value"]
        assert math.isclose(got, py_quantile(values, mon.LATENCY_BOUNDS, q, 5.0))


def test_histogram_boundary_values(spark):
    df = spark.createDataFrame([(0.1,), (0.10000001,), (-2.0,)], "confidence double")
    rows = {r.le: r.cumulative for r in mon.cumulative_rows(df, "confidence", F.lit(None).cast("string"),
                                                            F.col("confidence"), mon.CONFIDENCE_BOUNDS).collect()}
    assert rows[0.1] == 2 and rows[0.2] == 3 and rows[float("inf")] == 3

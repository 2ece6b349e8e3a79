"""Streams equal the batch jobs and survive a restart without double counting."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens import schemas
from revlens.operators import monitoring as mon
from revlens.plans import monitoring as plans
from revlens.streaming import jobs


def test_request_stream_restart(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "api_requests.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    # The log arrives in time order: the restart resumes with the later half.
    cut = table.agg(F.percentile_approx("ts", 0.5)).first()[0]
    first, second = table.filter(F.col("ts") < cut), table.filter(F.col("ts") >= cut)
    first.orderBy("ts").coalesce(1).write.parquet(f"{folder}/part1")
    os.rename(next(p for p in _files(f"{folder}/part1")), f"{folder}/api_requests.parquet.1")
    jobs.run_request_metrics(spark, folder, out)
    second.orderBy("ts").coalesce(1).write.parquet(f"{folder}/part2")
    os.rename(next(p for p in _files(f"{folder}/part2")), f"{folder}/api_requests.parquet.2")
    jobs.run_request_metrics(spark, folder, out)
    jobs.run_request_metrics(spark, folder, out)
    got = jobs.request_metrics(spark, out)
    dedup = mon.distinct_requests(table)
    want = dedup.groupBy(F.window("ts", "1 minute").start.alias("window_start"), "endpoint", "status_code").agg(
        F.count("*").alias("requests"), F.count_if(F.col("error_type").isNotNull()).alias("errors"))
    cols = ["window_start", "endpoint", "status_code", "requests", "errors"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_parts_finished_out_of_order_lose_nothing(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "api_requests.parquet"))
    predictions = spark.read.parquet(os.path.join(sf001, "api_predictions.parquet"))
    feedback = spark.read.parquet(os.path.join(sf001, "review_feedback.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    for name, rows, time in [("api_requests", table, "ts"), ("api_predictions", predictions, "ts"), ("review_feedback", feedback, "timestamp")]:
        rows.repartitionByRange(4, time).write.parquet(f"{folder}/{name}.parquet")
        parts = sorted(_files(f"{folder}/{name}.parquet"))
        assert len(parts) == 4
        for part, finished in zip(parts, [3, 1, 4, 2]):
            os.utime(part, (1_700_000_000 + finished, 1_700_000_000 + finished))
    requests = jobs.stream_request_metrics(spark, folder).agg(F.sum("requests")).first()[0]
    assert requests == mon.distinct_requests(table).count()
    submissions = jobs.stream_feedback_counts(spark, folder).agg(F.sum("feedback")).first()[0]
    assert submissions == feedback.distinct().count()
    for stream, batch in [(jobs.stream_label_trend, plans.label_trend), (jobs.stream_latency_quantiles, plans.latency_quantiles)]:
        assert stream(spark, folder).count() == batch(spark, sf001).count()


def test_requests_in_flight_after_a_restart(spark, tmp_path):
    """Made-up log: late lines, copies on both sides of the restart, requests without an end."""
    start = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(4)
    lengths = [None, -3.0, 0.0, 2.5, 15.0, 40.0, 4000.0]
    rows = [(i, start + dt.timedelta(seconds=30 * i + rng.randrange(-3000, 3000)), rng.choice(lengths)) for i in range(900)]
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    for number, part in enumerate([rows[:400], rows[380:700] + rows[395:399], rows[700:]]):
        log = spark.createDataFrame(part, "request_id long, ts timestamp, duration double")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schemas.API_REQUESTS) if f.name not in log.columns]
        log.select("*", *others).write.parquet(f"{folder}/api_requests.parquet{number}")
        jobs.run_requests_in_flight(spark, folder, out)
    jobs.run_requests_in_flight(spark, folder, out)
    got = {r["tick"].timestamp(): r["in_flight"] for r in jobs.requests_in_flight(spark, out).collect()}
    spans = [(ts.timestamp(), None if d is None else ts.timestamp() + d) for _, ts, d in rows]
    first, last = min(a for a, _ in spans) // 15 * 15, -(-max(b for _, b in spans if b is not None) // 15) * 15
    assert got == {t: sum(a <= t and (b is None or t < b) for a, b in spans) for t in range(int(first), int(last) + 1, 15)}


def _files(path):
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]


def test_score_stream_restart_without_duplicates(spark, sf001):
    from revlens.operators import scoring as sc
    from revlens.plans import scoring as plans

    raw = spark.read.parquet(os.path.join(sf001, "reviews_raw.parquet"))
    folder = tempfile.mkdtemp(prefix="score-src-")
    out = tempfile.mkdtemp(prefix="score-out-")
    first = raw.filter(F.col("review_id") % 2 == 0)
    # The second delivery repeats part of the first one.
    second = raw.filter((F.col("review_id") % 2 == 1) | (F.col("review_id") % 3 == 0))
    model = sc.load_term_model(spark.read.parquet(os.path.join(sf001, "model_terms.parquet")))
    first.coalesce(1).write.parquet(f"{folder}/p1")
    os.rename(_files(f"{folder}/p1")[0], f"{folder}/reviews_raw.parquet.1")
    jobs.run_score_reviews(spark, folder, model, out)
    second.coalesce(1).write.parquet(f"{folder}/p2")
    os.rename(_files(f"{folder}/p2")[0], f"{folder}/reviews_raw.parquet.2")
    jobs.run_score_reviews(spark, folder, model, out)
    got = jobs.scored_reviews(spark, out)
    assert got.count() == got.select("review_id").distinct().count() == raw.select("review_id").distinct().count()
    batch = plans.predict_reviews(spark, sf001).select("review_id", "label", "confidence")
    scored = got.filter(F.col("status") == "scored").select("review_id", "label", "confidence")
    assert sorted(scored.collect()) == sorted(batch.collect())

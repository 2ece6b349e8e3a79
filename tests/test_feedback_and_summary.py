"""Feedback ingestion is idempotent; the drift summary reader has fixed defaults."""

import os
import tempfile

from pyspark.sql import functions as F

from revlens.operators import drift
from revlens.plans import drift as drift_jobs
from revlens.plans import monitoring


def test_ingest_feedback_twice_adds_nothing(spark, sf001):
    store = tempfile.mkdtemp(prefix="feedback-store-")
    first = monitoring.ingest_feedback(spark, sf001, store=store).count()
    second = monitoring.ingest_feedback(spark, sf001, store=store).count()
    distinct = spark.read.parquet(os.path.join(sf001, "review_feedback.parquet")).distinct()
    long_comments = distinct.filter(F.length(F.coalesce("comment", F.lit(""))) > 500).count()
    assert first == second == distinct.count() - long_comments
    table = spark.read.parquet(f"{store}/table")
    assert table.select("feedback_key").distinct().count() == table.count()
    assert spark.read.parquet(f"{store}/quarantine").count() == long_comments


def test_summary_defaults_without_records(spark):
    row = drift.latest_summary(None, spark).first()
    assert (row.drift_score, row.drift_detected, row.threshold, row.report_available) == (0.0, False, 0.1, False)
    assert row.generated_at is None and row.label_mean_gap is None


def test_latest_summary_picks_newest(spark, sf001):
    store = tempfile.mkdtemp(prefix="drift-store-")
    drift_jobs.dataset_drift(spark, sf001, store=store)
    drift_jobs.dataset_drift(spark, sf001, cutoff="2025-01-01 00:00:00", store=store)
    rows = drift_jobs.read_summaries(spark, store).collect()
    latest = drift_jobs.latest_drift_summary(spark, store).first()
    assert len(rows) == 2 and latest.report_available
    assert latest.generated_at == max(r.generated_at for r in rows)

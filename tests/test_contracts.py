"""Edge cases of ingestion, optional columns, empty drift sides and multi-file streams. Rows are made up."""

import datetime as dt

from revlens.operators import feedback as fb
from revlens.plans import drift, monitoring
from revlens.plans.reviews import normalize_schema, validate_inputs
from revlens.streaming import jobs

FEEDBACK = "id string, text string, predicted string, correct string, comment string, timestamp timestamp"


def submission(micros, comment=None):
    return ("ab12cd34", "good shoes", "NEUTRE", "POSITIF", comment, dt.datetime(2026, 11, 3, 10, 0, 0, micros))


def test_submissions_microseconds_apart_get_their_own_keys(spark):
    rows = fb.prepare_feedback(spark.createDataFrame([submission(1), submission(900), submission(900)], FEEDBACK)).collect()
    assert len({r["feedback_key"] for r in rows}) == len(rows) == 2


def test_ingestion_after_a_crash_between_its_writes_adds_nothing(spark, tmp_path):
    spark.createDataFrame([submission(1), submission(2), submission(3, "x" * 501)], FEEDBACK).write.parquet(str(tmp_path / "review_feedback.parquet"))
    store = str(tmp_path / "store")
    accepted = fb.prepare_feedback(spark.read.parquet(str(tmp_path / "review_feedback.parquet"))).where("not too_long").drop("too_long")
    accepted.write.parquet(f"{store}/table")  # the run ended before it wrote the quarantine
    assert monitoring.ingest_feedback(spark, str(tmp_path), store).count() == 2
    assert monitoring.ingest_feedback(spark, str(tmp_path), store).count() == 2
    assert spark.read.parquet(f"{store}/quarantine").count() == 1


def test_a_dump_without_the_flag_counts_as_verified(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/reviews_legacy.parquet").drop("verified").limit(20).write.parquet(str(tmp_path / "reviews_legacy.parquet"))
    assert {r[0] for r in normalize_schema(spark, str(tmp_path)).select("verified_purchase").collect()} == {True}


def test_rejected_inputs_reach_the_quarantine(spark, sf001, tmp_path):
    out = validate_inputs(spark, sf001, str(tmp_path / "rejected"))
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == out.where("status <> 'valid'").count() > 0


def test_drift_with_an_empty_current_side(spark, sf001, tmp_path):
    row = drift.dataset_drift(spark, sf001, cutoff="2100-01-01 00:00:00Z", store=str(tmp_path / "summary")).first()
    assert row["n_current"] == 0 and row["n_baseline"] > 0 and not row["drift_detected"]


def test_streams_read_single_files_and_folders_alike(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/api_requests.parquet")
    table.orderBy("ts").coalesce(1).write.option("maxRecordsPerFile", 1000).parquet(str(tmp_path / "api_requests.parquet"))
    one = jobs.stream_request_metrics(spark, sf001)
    many = jobs.stream_request_metrics(spark, str(tmp_path))
    assert one.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0

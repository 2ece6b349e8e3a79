"""Monitoring jobs over the service logs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import batches as bt
from revlens.operators import digest as dg
from revlens.operators import feedback as fb
from revlens.operators import monitoring as mon
from revlens.session import work_path
from revlens.sources.tables import read_if_written, read_table


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "api_requests")


def _predictions(spark, data_dir):
    return read_table(spark, data_dir, "api_predictions")


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.request_counts(_requests(spark, data_dir))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.error_counts(_requests(spark, data_dir))


def prediction_counts(spark: SparkSession, data_dir: str, threshold: float = mon.LOW_CONFIDENCE) -> DataFrame:
    return mon.prediction_counts(_predictions(spark, data_dir), threshold)


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.metric_histograms(_requests(spark, data_dir), _predictions(spark, data_dir),
                                 read_table(spark, data_dir, "batch_requests"))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.request_rate(_requests(spark, data_dir))


def label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.label_trend(_predictions(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latency_quantiles(_requests(spark, data_dir))


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.confidence_quantiles(_predictions(spark, data_dir))


def feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.feedback_counts(read_table(spark, data_dir, "review_feedback"))


def requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.requests_in_flight(_requests(spark, data_dir))


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.kpi_status(_requests(spark, data_dir), _predictions(spark, data_dir))


def kpi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.kpi_timeline(_requests(spark, data_dir), _predictions(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.approx_latency_percentiles(_requests(spark, data_dir))


def served_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.served_model_comparison(_predictions(spark, data_dir), _requests(spark, data_dir))


def explode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.explode_batches(read_table(spark, data_dir, "batch_requests"))


def prediction_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.prediction_digest(_predictions(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.encode_corrections(read_table(spark, data_dir, "review_feedback"))


def feedback_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.feedback_confusion(read_table(spark, data_dir, "review_feedback"))


def ingest_feedback(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Append new submissions to the feedback store; replays and re-runs add nothing.

    Comments over 500 characters go to ``{store}/quarantine``; the number of
    submissions added by the run is appended to ``{store}/counts``.
    """
    store = store or work_path(spark, "feedback-store")
    table = f"{store}/table"
    prepared = fb.prepare_feedback(read_table(spark, data_dir, "review_feedback")).persist()
    rejected = prepared.filter("too_long").drop("too_long")
    accepted = prepared.filter(~F.col("too_long")).drop("too_long")
    existing, quarantined = read_if_written(spark, table), read_if_written(spark, f"{store}/quarantine")
    if existing is not None:
        accepted = accepted.join(existing.select("feedback_key"), "feedback_key", "left_anti")
    if quarantined is not None:
        rejected = rejected.join(quarantined.select("feedback_key"), "feedback_key", "left_anti")
    new = accepted.persist()
    added = new.count()
    new.write.mode("append").parquet(table)
    rejected.write.mode("append").parquet(f"{store}/quarantine")
    spark.createDataFrame([(added,)], "added BIGINT").withColumn("at", F.current_timestamp()) \
         .write.mode("append").parquet(f"{store}/counts")
    new.unpersist()
    prepared.unpersist()
    return spark.read.parquet(table)


# Reference SQL (DuckDB, tables as views under their names) stating what
# some of these jobs return; the tests compare the jobs with them.
REQUEST_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint, method, status_code FROM api_requests)
SELECT endpoint, method, status_code, count(*) AS requests FROM r GROUP BY endpoint, method, status_code
UNION ALL
SELECT NULL, NULL, NULL, count(*) FROM r
"""

ERROR_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, error_type FROM api_requests)
SELECT error_type, count(*) AS errors FROM r WHERE error_type IS NOT NULL GROUP BY error_type
UNION ALL
SELECT NULL, count(*) FILTER (WHERE error_type IS NOT NULL) FROM r
"""

PREDICTION_COUNTS_SQL = """
SELECT label, count(*) AS predictions, count(*) FILTER (WHERE confidence < 0.6) AS low_confidence
FROM api_predictions GROUP BY label
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE confidence < 0.6) FROM api_predictions
"""

ENCODE_LABELS_SQL = """
SELECT correct,
       CASE correct WHEN 'NEGATIF' THEN 0 WHEN 'NEUTRE' THEN 1 WHEN 'POSITIF' THEN 2 WHEN 'SPAM' THEN 3 END AS label_code,
       CASE WHEN correct IN ('NEGATIF', 'NEUTRE', 'POSITIF', 'SPAM') THEN correct END AS decoded
FROM (SELECT DISTINCT correct FROM review_feedback)
"""

FEEDBACK_CONFUSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM review_feedback)
SELECT predicted,
       CASE WHEN correct IN ('NEGATIF', 'NEUTRE', 'POSITIF', 'SPAM') THEN correct ELSE 'unknown' END AS corrected,
       count(*) AS submissions,
       coalesce(predicted = CASE WHEN correct IN ('NEGATIF', 'NEUTRE', 'POSITIF', 'SPAM') THEN correct
                                 ELSE 'unknown' END, false) AS agrees
FROM s GROUP BY 1, 2
"""

SERVED_MODEL_COMPARISON_SQL = """
WITH r AS (SELECT DISTINCT request_id, duration FROM api_requests),
     per AS (SELECT model_name, request_id FROM api_predictions GROUP BY model_name, request_id),
     lat AS (SELECT per.model_name, avg(r.duration) AS mean_latency
             FROM per LEFT JOIN r USING (request_id) GROUP BY per.model_name)
SELECT p.model_name, count(*) AS predictions, count(DISTINCT p.request_id) AS requests,
       avg(CASE WHEN label = 'NEGATIF' THEN 1.0 ELSE 0.0 END) AS share_negatif,
       avg(CASE WHEN label = 'NEUTRE' THEN 1.0 ELSE 0.0 END) AS share_neutre,
       avg(CASE WHEN label = 'POSITIF' THEN 1.0 ELSE 0.0 END) AS share_positif,
       avg(CASE WHEN label = 'SPAM' THEN 1.0 ELSE 0.0 END) AS share_spam,
       avg(confidence) AS mean_confidence,
       avg(CASE WHEN confidence < 0.6 THEN 1.0 ELSE 0.0 END) AS low_confidence_share,
       any_value(lat.mean_latency) AS mean_latency
FROM api_predictions p JOIN lat USING (model_name) GROUP BY p.model_name
"""

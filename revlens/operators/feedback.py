"""User corrections: ingestion with stable keys, label coding and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.functions.rules import label_code, label_name

MAX_COMMENT = 500
FEEDBACK_COLUMNS = ["id", "text", "predicted", "correct", "comment", "timestamp"]


def submissions(feedback: DataFrame) -> DataFrame:
    """Rows identical in every column are one submission."""
    return feedback.select(*FEEDBACK_COLUMNS).distinct()


def feedback_key(*cols) -> F.Column:
    """A string equal for identical submissions and different otherwise:
    the SHA-256 of the JSON encoding of all their values (times as whole microseconds)."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def prepare_feedback(feedback: DataFrame) -> DataFrame:
    """Keyed submissions; ``too_long`` marks comments over 500 characters."""
    subs = submissions(feedback)
    comment = F.coalesce(F.col("comment"), F.lit(""))
    return subs.select(
        feedback_key(*[F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c) for c in FEEDBACK_COLUMNS]).alias("feedback_key"),
        "id", "text", "predicted", "correct", comment.alias("comment"),
        F.col("timestamp").alias("submitted_at"),
        (F.length(comment) > MAX_COMMENT).alias("too_long"))


def encode_corrections(feedback: DataFrame) -> DataFrame:
    """Code of every distinct corrected label, and the label it decodes to."""
    values = feedback.select("correct").distinct()
    code = label_code(F.col("correct"))
    return values.select("correct", code.alias("label_code"), label_name(code).alias("decoded"))


def feedback_confusion(feedback: DataFrame) -> DataFrame:
    """Submissions per (predicted, corrected); free-text corrections become unknown."""
    subs = submissions(feedback)
    corrected = F.when(F.col("correct").isin(*LABELS), F.col("correct")).otherwise(F.lit("unknown"))
    counts = subs.groupBy("predicted", corrected.alias("corrected")).agg(F.count(F.lit(1)).alias("submissions"))
    return counts.withColumn("agrees", F.coalesce(F.col("predicted") == F.col("corrected"), F.lit(False)))

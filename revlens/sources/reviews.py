"""Review dump formats: JSON lines as published, and the labelled CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_CSV_SCHEMA = "review_id BIGINT, text STRING, rating INT, verified_purchase BOOLEAN, label STRING"

# The JSON-lines layout of the raw dump: review time as epoch milliseconds.
REVIEWS_JSONL_SCHEMA = (
    "review_id BIGINT, rating DOUBLE, title STRING, text STRING, images ARRAY<STRING>, "
    "asin STRING, parent_asin STRING, user_id STRING, timestamp BIGINT, helpful_vote INT, "
    "verified_purchase BOOLEAN, _corrupt_record STRING"
)

# Nulls are written as unquoted empty fields and empty strings as "". The
# reader maps unquoted empty fields to this marker and the marker to null,
# so the two stay apart.
NULL_MARK = "\u0000"


def write_labelled_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; fields with quotes, commas or line breaks are
    quoted with inner quotes doubled; spaces at the ends are kept."""
    (df.write.mode("overwrite")
       .option("header", "true").option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("quoteAll", "false").option("encoding", "UTF-8")
       .csv(path))


def read_labelled_csv(spark: SparkSession, path: str, schema: str = LABELLED_CSV_SCHEMA) -> DataFrame:
    """Read the labelled CSV back with a declared schema; records may span lines."""
    return (spark.read.schema(schema)
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", NULL_MARK)
            .option("mode", "FAILFAST")
            .csv(path))


def read_reviews_jsonl(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Read the raw dump from JSON lines with a declared schema.

    Lines that do not parse keep their raw text in ``_corrupt_record``; with
    ``quarantine`` they are written there, and the good rows are returned
    with the review time converted from epoch milliseconds.
    """
    raw = (spark.read.schema(REVIEWS_JSONL_SCHEMA)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .json(path))
    if quarantine is not None:
        raw = raw.persist()
        (raw.filter(F.col("_corrupt_record").isNotNull())
            .select(F.col("_corrupt_record").alias("line"))
            .write.mode("append").text(quarantine))
    good = raw.filter(F.col("_corrupt_record").isNull())
    return good.select(
        "review_id", "rating", "title", "text", "images", "asin", "parent_asin", "user_id",
        F.timestamp_millis(F.col("timestamp")).alias("timestamp"),
        "helpful_vote", "verified_purchase",
    )

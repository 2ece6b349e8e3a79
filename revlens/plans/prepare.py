"""Preparation jobs: raw dump -> labelled table -> cleaned train/test tables.

Each job reads a folder of Parquet tables, writes its stage output under
the session's checkpoint root (or a given path) and returns the written
table read back, so later stages scan files instead of replaying lineage.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.functions import text as txt
from revlens.operators import reviews as rv
from revlens.operators.sampling import SEED, sample_by_rating, stratified_split
from revlens.session import file_stamps, work_path
from revlens.sources.tables import read_table

LABELLED_COLUMNS = ["review_id", "text", "rating", "verified_purchase", "label"]
SPLIT_COLUMNS = ["review_id", "text", "label", "split", "rating", "verified_purchase",
                 *txt.FEATURE_COLUMNS]
MIN_CLEAN = 10


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews_raw")


def valid_reviews(raw: DataFrame) -> DataFrame:
    """One row per review_id, valid rows only, integer rating; keeps the review time."""
    distinct = rv.distinct_reviews(raw, ["text", "rating", "verified_purchase", "timestamp"])
    return rv.filter_valid_reviews(distinct)


def label_reviews(valid: DataFrame, max_samples: int | None = None, seed: int = SEED,
                  profile: str = "label", strict_caps: bool = False) -> DataFrame:
    """Optionally sample equal quotas per rating, then label by rule and rating."""
    if max_samples is not None:
        valid = sample_by_rating(valid, max_samples, seed).drop("sampled")
    return rv.with_label(valid, profile, strict_caps)


def clean_rows(labelled: DataFrame, cleaner: str = "basic") -> DataFrame:
    """Replace text by its cleaned form; keep cleaned texts of 10+ characters with a label."""
    clean = txt.cleaner(cleaner)
    return (labelled.withColumn("text", clean(F.col("text")))
                    .filter(F.col("text").isNotNull() & (F.length("text") >= MIN_CLEAN)
                            & F.col("label").isNotNull()))


def featurize_and_clean(labelled: DataFrame, cleaner: str = "basic") -> DataFrame:
    """Raw-text features first, then cleaning and the short-text filter."""
    with_features = labelled.select("*", *txt.text_features(F.col("text")))
    return clean_rows(with_features, cleaner)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_report(spark: SparkSession, path: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report STRING") \
         .coalesce(1).write.mode("overwrite").text(path)


def prepare_labelled_reviews(spark: SparkSession, data_dir: str, max_samples: int | None = None,
                             seed: int = SEED, out: str | None = None) -> DataFrame:
    """Validate, optionally sample and label the raw dump; overwrite the labelled table.

    Also writes a report of counts per label and per rating beside the table.
    """
    out = out or work_path(spark, "labelled")
    labelled = label_reviews(valid_reviews(raw_reviews(spark, data_dir)), max_samples, seed)
    table = write_table(labelled.select(*LABELLED_COLUMNS, "timestamp"), f"{out}/table")
    by_label = {r["label"]: r["n"] for r in table.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    by_rating = {str(r["rating"]): r["n"] for r in table.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).collect()}
    _write_report(spark, f"{out}/report", {"labels": by_label, "ratings": by_rating})
    return table


def legacy_reviews_import(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Map the legacy dump's columns, validate and label it; write the labelled table.

    The legacy dump has no record id, so every passing row is kept as it is.
    """
    out = out or work_path(spark, "legacy-labelled")
    legacy = read_table(spark, data_dir, "reviews_legacy")
    mapped = rv.normalize_schema(legacy)
    labelled = rv.with_label(rv.filter_valid_reviews(mapped))
    return write_table(labelled.select("text", "rating", "verified_purchase", "label"), out)


def preprocess_and_split(spark: SparkSession, data_dir: str, cleaner: str = "basic", seed: int = SEED,
                         out: str | None = None) -> DataFrame:
    """Features, cleaning, 80/20 stratified split; writes train and test partitioned by split.

    Writes a report of rows read, kept and removed and label counts per split.
    """
    out = out or work_path(spark, f"split-{cleaner}")
    raw = raw_reviews(spark, data_dir)
    labelled = write_table(label_reviews(valid_reviews(raw)).select(*LABELLED_COLUMNS, "timestamp"),
                           f"{out}/labelled")
    kept = write_table(featurize_and_clean(labelled, cleaner), f"{out}/kept")
    split = stratified_split(kept, seed=seed)
    table = write_table(split.select(*SPLIT_COLUMNS, "timestamp"), f"{out}/table", partition_by="split")
    n_valid, n_kept = labelled.count(), kept.count()
    per_split = {f"{r['split']}/{r['label']}": r["n"]
                 for r in table.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    _write_report(spark, f"{out}/report", {"read": raw.count(), "valid": n_valid, "kept": n_kept,
                                           "removed": n_valid - n_kept, "labels": per_split})
    return table


_SPLITS: dict = {}


def split_table(spark: SparkSession, data_dir: str, cleaner: str = "basic") -> DataFrame:
    """The written output of :func:`preprocess_and_split`, with the review time.

    Later stages of the same application read the table written the first
    time instead of preparing it again, unless the reviews' files have changed.
    """
    files = file_stamps(spark, f"{data_dir.rstrip('/')}/reviews_raw.parquet")
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), cleaner, files)
    path = _SPLITS.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except Exception:  # the folder was removed: prepare it again
            _SPLITS.pop(key, None)
    out = work_path(spark, f"split-{cleaner}")
    table = preprocess_and_split(spark, data_dir, cleaner, out=out)
    _SPLITS[key] = f"{out}/table"
    return table


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, distinct, valid, kept, removed, train and test."""
    raw = raw_reviews(spark, data_dir)
    table = split_table(spark, data_dir)
    valid = valid_reviews(raw)
    n_read = raw.count()
    n_distinct = raw.select("review_id").distinct().count()
    n_valid = valid.count()
    per_split = {r["split"]: r["n"] for r in table.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_kept = sum(per_split.values())
    rows = [("read", n_read), ("distinct", n_distinct), ("valid", n_valid), ("kept", n_kept),
            ("removed", n_valid - n_kept), ("train", per_split.get("train", 0)),
            ("test", per_split.get("test", 0))]
    return spark.createDataFrame(rows, "stage STRING, rows BIGINT")


def label_distribution(split: DataFrame) -> DataFrame:
    """Count and percent per label for train, test and all rows together."""
    counts = split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("reviews"))
    overall = counts.groupBy("label").agg(F.sum("reviews").alias("reviews")).withColumn("split", F.lit("all"))
    both = counts.unionByName(overall)
    from pyspark.sql import Window
    per_split = Window.partitionBy("split")
    return both.select("split", "label", F.col("reviews").cast("long").alias("reviews"),
                       F.bround(100.0 * F.col("reviews") / F.sum("reviews").over(per_split), 1)
                       .alias("percent"))


def labelled_csv_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the labelled table as CSV with a header and read it back with its schema."""
    from revlens.sources.reviews import read_labelled_csv, write_labelled_csv

    out = out or work_path(spark, "labelled-csv")
    labelled = label_reviews(valid_reviews(raw_reviews(spark, data_dir))).select(*LABELLED_COLUMNS)
    write_labelled_csv(labelled, out)
    return read_labelled_csv(spark, out)


__all__ = ["LABELS", "prepare_labelled_reviews", "legacy_reviews_import", "preprocess_and_split",
           "row_audit", "label_distribution", "labelled_csv_round_trip"]

"""Review-level jobs over a data folder: text, rules, validation and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import rules
from revlens.functions import text as txt
from revlens.operators import reviews as rv
from revlens.operators import sampling as smp
from revlens.plans import prepare
from revlens.session import work_path
from revlens.sources.tables import read_table


def _distinct_raw(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), columns)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned text of every review."""
    df = _distinct_raw(spark, data_dir, ["text"])
    return df.select("review_id", txt.clean_text(F.col("text")).alias("text_clean"))


def clean_text_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lightly cleaned text of every review (null stays null)."""
    df = _distinct_raw(spark, data_dir, ["text"])
    return df.select("review_id", txt.clean_text_basic(F.col("text")).alias("text_clean"))


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw-text features of every review."""
    df = _distinct_raw(spark, data_dir, ["text"])
    return df.select("review_id", *txt.text_features(F.col("text")))


def spam_flags(spark: SparkSession, data_dir: str, profile: str = "label", strict_caps: bool = False) -> DataFrame:
    """Rule-based spam flag of every review under a pattern profile."""
    df = _distinct_raw(spark, data_dir, ["text", "verified_purchase"])
    return df.select("review_id", rules.is_spam(F.col("text"), F.col("verified_purchase"),
                                                profile, strict_caps).alias("is_spam"))


def assign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every review, invalid ratings included (they count as NEUTRE)."""
    df = _distinct_raw(spark, data_dir, ["text", "verified_purchase", "rating"])
    return df.select("review_id", rules.assign_label(F.col("text"), F.col("verified_purchase"),
                                                     rules.rating_int(F.col("rating"))).alias("label"))


def validate_inputs(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Scoring-request checks of every review; rejects are appended to the ``quarantine`` table
    (default: a new one in the shared work folder)."""
    df = rv.validate_inputs(_distinct_raw(spark, data_dir, ["text", "verified_purchase"]))
    out = df.select("review_id", "status", "text_valid", "verified")
    (df.filter(F.col("status") != "valid").select("review_id", "status", "text")
       .write.mode("append").parquet(quarantine or work_path(spark, "rejected-reviews")))
    return out


def filter_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = prepare.valid_reviews(prepare.raw_reviews(spark, data_dir))
    return valid.select("review_id", "text", "rating", "verified_purchase")


def normalize_schema(spark: SparkSession, data_dir: str, table: str = "reviews_legacy") -> DataFrame:
    """Map one review table (legacy by default) onto text, rating, verified_purchase."""
    return rv.normalize_schema(read_table(spark, data_dir, table))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = prepare.valid_reviews(prepare.raw_reviews(spark, data_dir))
    return valid.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_distribution(prepare.split_table(spark, data_dir))


def sample_by_rating(spark: SparkSession, data_dir: str, max_samples: int = 10000, seed: int = smp.SEED) -> DataFrame:
    valid = prepare.valid_reviews(prepare.raw_reviews(spark, data_dir)).select("review_id", "rating").persist()
    return smp.sample_by_rating(valid, max_samples, seed).select("review_id", "rating", "sampled")


def filter_clean_rows(spark: SparkSession, data_dir: str, cleaner: str = "basic") -> DataFrame:
    labelled = prepare.label_reviews(prepare.valid_reviews(prepare.raw_reviews(spark, data_dir)))
    return prepare.clean_rows(labelled, cleaner).select("review_id", "text", "label")


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = smp.SEED) -> DataFrame:
    rows = filter_clean_rows(spark, data_dir).persist()
    return smp.stratified_split(rows, test_size=test_size, seed=seed).select("review_id", "label", "split")


def train_rows(spark: SparkSession, data_dir: str, cleaner: str = "basic") -> DataFrame:
    return prepare.split_table(spark, data_dir, cleaner).filter(F.col("split") == "train")


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = smp.SEED) -> DataFrame:
    train = train_rows(spark, data_dir)
    return smp.stratified_folds(train, folds, seed=seed).select("review_id", "label", "fold")


def fast_sample(spark: SparkSession, data_dir: str, seed: int = smp.SEED) -> DataFrame:
    table = prepare.split_table(spark, data_dir)
    return smp.fast_sample(table, seed=seed).select("review_id", "split", "label")


def class_weights(spark: SparkSession, data_dir: str, all_classes: bool = False) -> DataFrame:
    return smp.class_weights(train_rows(spark, data_dir), all_classes=all_classes)


def preprocess_and_split(spark: SparkSession, data_dir: str, cleaner: str = "basic") -> DataFrame:
    return prepare.split_table(spark, data_dir, cleaner).select(*prepare.SPLIT_COLUMNS)


def prepare_labelled_reviews(spark: SparkSession, data_dir: str, max_samples: int | None = None) -> DataFrame:
    return prepare.prepare_labelled_reviews(spark, data_dir, max_samples).select(*prepare.LABELLED_COLUMNS)


# Reference SQL (DuckDB): valid reviews per integer rating.
RATING_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT review_id, text, rating FROM reviews_raw),
     v AS (SELECT CAST(trunc(rating) AS INTEGER) AS rating FROM d
           WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
             AND trunc(rating) BETWEEN 1 AND 5 AND length(text) >= 10)
SELECT rating, count(*) AS reviews FROM v GROUP BY rating
"""

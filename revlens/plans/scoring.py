"""Scoring jobs with a saved TF-IDF logistic model (the ``model_terms`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.operators import batches as bt
from revlens.operators import evaluation as ev
from revlens.operators import reviews as rv
from revlens.operators import scoring as sc
from revlens.plans import prepare
from revlens.session import work_path
from revlens.sources.tables import read_table


def term_model(spark: SparkSession, data_dir: str, run_id: str | None = None) -> sc.TermModel:
    return sc.load_term_model(read_table(spark, data_dir, "model_terms"), run_id)


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), ["text", "verified_purchase"])
    return rv.validate_inputs(raw).filter(F.col("status") == "valid")


def predict_reviews(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Serving rules, then the model, for every review that passes request validation."""
    model = term_model(spark, data_dir, run_id)
    pred = sc.predict(valid_requests(spark, data_dir), model)
    return sc.rounded_prediction(pred)


def product_sentiment_report(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per product and month (UTC): reviews by predicted label, and the mean rating without spam.

    Ratings outside 1 to 5 count everywhere but in the mean.
    """
    about = ["parent_asin", "timestamp", "rating"]
    raw = rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), ["text", "verified_purchase", *about])
    valid = rv.validate_inputs(raw).filter(F.col("status") == "valid")
    pred = sc.predict(valid, term_model(spark, data_dir, run_id), carry=about)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    rated = (F.col("label") != "SPAM") & F.col("rating").between(1, 5)
    return pred.groupBy("parent_asin", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(F.col("label") == l).alias(l.lower()) for l in LABELS],
        F.avg(F.when(rated, F.col("rating"))).alias("mean_rating"))


def product_complaints(spark: SparkSession, data_dir: str, run_id: str | None = None, k: int = 10) -> DataFrame:
    """Per product, the ``k`` terms that weigh most in the reviews predicted to be negative."""
    raw = rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), ["text", "verified_purchase", "parent_asin"])
    valid = rv.validate_inputs(raw).filter(F.col("status") == "valid")
    found = sc.label_terms(valid, term_model(spark, data_dir, run_id), "NEGATIF", carry=["parent_asin"])
    # A product has at most one row for each term of the model from here on.
    summed = found.groupBy("parent_asin", "term").agg(F.count(F.lit(1)).alias("reviews"),
                                                      F.bround(F.sum("contribution"), 4).alias("contribution"))
    strongest = Window.partitionBy("parent_asin").orderBy(F.desc("contribution"), "term")
    ranked = summed.withColumn("rank", F.row_number().over(strongest)).filter(F.col("rank") <= k)
    return ranked.select("parent_asin", "rank", "term", "reviews", "contribution")


def reliability_by_threshold(spark: SparkSession, data_dir: str, thresholds: tuple = tuple(i / 10 for i in range(10)),
                             run_id: str | None = None) -> DataFrame:
    """How many labelled reviews the model decides with at least each confidence, and how often it is right.

    Reviews that a spam rule decides are left out, as the model has no part in them.
    """
    pred = sc.predict(valid_requests(spark, data_dir), term_model(spark, data_dir, run_id)).filter(~F.col("rule_hit"))
    truth = prepare.prepare_labelled_reviews(spark, data_dir).select("review_id", F.col("label").alias("truth"))
    sure = [F.col("confidence") >= t for t in thresholds]
    counts = pred.join(truth, "review_id").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.count_if(at_least).alias("reliable"),
                 F.count_if(at_least & (F.col("label") == F.col("truth"))).alias("right"))
        for t, at_least in zip(thresholds, sure)]).alias("rows"))
    return counts.select("n", F.inline("rows")).select(
        "threshold", "reliable", F.coalesce(F.try_divide("reliable", "n"), F.lit(0.0)).alias("coverage"),
        F.try_divide("right", "reliable").alias("accuracy"))


def explain_terms(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    model = term_model(spark, data_dir, run_id)
    return sc.explain_terms(valid_requests(spark, data_dir), model)


def score_for_drift(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    model = term_model(spark, data_dir, run_id)
    raw = rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), ["text"])
    return sc.score_for_drift(raw, model)


def score_batch_requests(spark: SparkSession, data_dir: str, run_id: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Validate and score logged batches in order; writes predictions and accepted batch sizes."""
    out = out or work_path(spark, "batch-scores")
    model = term_model(spark, data_dir, run_id)
    exploded = bt.explode_batches(read_table(spark, data_dir, "batch_requests"))
    accepted = exploded.filter(F.col("status") == "accepted")
    pred = sc.rounded_prediction(sc.predict(accepted, model, key="request_id", text="text", verified=None,
                                            carry=["position", "text"]), key="request_id",
                                 carry=["position", "text"])
    # predict() groups by key and carry columns, so (request_id, position) stays one row.
    scored = pred.select("request_id", "position", F.lit("scored").alias("status"), "text", "label",
                         "confidence", "is_reliable")
    per_batch = Window.partitionBy("request_id")
    scored = scored.withColumn("batch_count", F.count(F.lit(1)).over(per_batch).cast("int"))
    rejected = exploded.filter(F.col("status") != "accepted").select(
        "request_id", "position", "status", "text", F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("boolean").alias("is_reliable"),
        F.lit(0).alias("batch_count"))
    result = scored.unionByName(rejected)
    result.write.mode("overwrite").parquet(f"{out}/predictions")
    table = spark.read.parquet(f"{out}/predictions")
    (table.filter(F.col("status") == "scored").select("request_id", "batch_count").distinct()
          .write.mode("overwrite").parquet(f"{out}/batch_sizes"))
    return table


def shadow_score_agreement(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Re-score logged texts and compare with the labels the service returned, per served model."""
    model = term_model(spark, data_dir, run_id)
    logged = read_table(spark, data_dir, "api_predictions").select(
        "prediction_id", "model_name", F.col("label").alias("logged_label"),
        F.col("confidence").alias("logged_confidence"), "text",
        F.coalesce(F.col("verified_purchase"), F.lit(False)).alias("verified"))
    new = sc.predict(logged, model, key="prediction_id", text="text", verified="verified",
                     carry=["model_name", "logged_label", "logged_confidence"])
    agg = new.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("label") == F.col("logged_label")).alias("agreements"),
        F.count_if("rule_hit").alias("rule_hits"),
        F.avg(F.col("confidence") - F.col("logged_confidence")).alias("mean_confidence_delta"))
    return agg.select("model_name", F.col("predictions").cast("long"), F.col("agreements").cast("long"),
                      (F.col("agreements") / F.col("predictions")).alias("agreement_rate"),
                      F.col("rule_hits").cast("long"), "mean_confidence_delta")


def test_pairs(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """(review_id, label, prediction) for test rows that pass request validation."""
    table = prepare.split_table(spark, data_dir).filter(F.col("split") == "test").select("review_id", "label")
    pred = predict_reviews(spark, data_dir, run_id).select("review_id", F.col("label").alias("prediction"))
    return table.join(pred, "review_id")


def confusion_matrix(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return ev.confusion_matrix(test_pairs(spark, data_dir, run_id))


def class_report(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return ev.class_report(confusion_matrix(spark, data_dir, run_id)).drop("_pred")


def summary_metrics(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return ev.summary_metrics(ev.class_report(confusion_matrix(spark, data_dir, run_id)))

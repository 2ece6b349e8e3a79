"""Drift jobs: a baseline and a current set of reviews, compared by label and column.

The default pair splits the cleaned labelled reviews at a review-time cutoff.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import text as txt
from revlens.functions.terms import terms
from revlens.operators import drift as dr
from revlens.operators import scoring as sc
from revlens.plans import prepare
from revlens.session import work_path
from revlens.sources.tables import read_table

CUTOFF = "2026-01-01 00:00:00Z"
SERVED_CUTOFF = "2026-11-20 00:00:00Z"


def drift_pair(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, model: sc.TermModel | None = None) -> tuple[DataFrame, DataFrame]:
    """The reviews before and after ``cutoff``, with prediction and confidence of the ``model`` if there is one."""
    table = prepare.split_table(spark, data_dir)
    before = F.col("timestamp") < F.to_timestamp(F.lit(cutoff))
    return tuple(side if model is None else _scored(side, model) for side in (table.filter(before), table.filter(~before)))


def _scored(side: DataFrame, model: sc.TermModel) -> DataFrame:
    return sc.score_for_drift(side, model, carry=[c for c in side.columns if c != "review_id"])


def label_drift(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    b, c = drift_pair(spark, data_dir, cutoff)
    return dr.label_drift(b, c)


def label_drift_alert(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return dr.label_drift_alert(label_drift(spark, data_dir, cutoff))


def served_label_drift(spark: SparkSession, data_dir: str, cutoff: str = SERVED_CUTOFF) -> DataFrame:
    """Label mix of served predictions before and after a cutoff, with the mean gap."""
    pred = read_table(spark, data_dir, "api_predictions")
    side = F.when(F.col("ts") < F.to_timestamp(F.lit(cutoff)), F.lit("b")).otherwise(F.lit("c"))
    gaps = dr.label_gaps(pred.select(side.alias("_side"), "label"))
    from pyspark.sql import Window
    whole = Window.partitionBy(F.lit(0))  # one row per served label
    return gaps.withColumn("mean_gap", F.avg("gap").over(whole)) \
               .withColumn("mean_alert", F.col("mean_gap") > dr.ALERT_GAP)


def _features(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, run_id: str | None = None):
    model = sc.load_term_model(read_table(spark, data_dir, "model_terms"), run_id)
    return dr.drift_columns(*drift_pair(spark, data_dir, cutoff, model))


def drift_features(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    columns, bw, cw = _features(spark, data_dir, cutoff)
    return dr.long_values(columns, bw, cw)


def missing_values(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    columns, bw, cw = _features(spark, data_dir, cutoff)
    return dr.missing_values(columns, bw, cw)


def _tests(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF):
    columns, bw, cw = _features(spark, data_dir, cutoff)
    values = dr.long_values(columns, bw, cw).persist()
    results = dr.column_tests(values)
    values.unpersist()
    return results, bw, cw


def _tests_of(spark, data_dir, kinds, cols, cutoff=CUTOFF):
    results, _, _ = _tests(spark, data_dir, cutoff)
    return dr.tests_frame(spark, [r for r in results if r["test"] in kinds]).select(*cols)


def drift_wasserstein(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return _tests_of(spark, data_dir, {"wasserstein"}, ["column", "stat", "drifted"], cutoff)


def drift_jensen_shannon(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return _tests_of(spark, data_dir, {"jensen_shannon"}, ["column", "stat", "drifted"], cutoff)


def drift_ks(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return _tests_of(spark, data_dir, {"ks"}, ["column", "stat", "p_value", "drifted"], cutoff)


def drift_categorical(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return _tests_of(spark, data_dir, {"chi_square", "z"}, ["column", "test", "stat", "p_value", "drifted"], cutoff)


def write_summary(spark: SparkSession, store: str, record: dict) -> None:
    """Append one drift summary as a JSON record."""
    rec = dict(record)
    rec["generated_at"] = rec["generated_at"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    spark.createDataFrame([(json.dumps(rec),)], "value STRING").coalesce(1).write.mode("append").text(store)


def read_summaries(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        raw = spark.read.schema(dr.SUMMARY_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX") \
                   .json(store)
        raw.schema  # resolves the path
        return raw
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no summary written yet


def dataset_drift(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, store: str | None = None,
                  threshold: float = dr.DRIFT_THRESHOLD) -> DataFrame:
    """Share of drifted columns; appends the drift summary with its generation time."""
    store = store or work_path(spark, "drift-summaries")
    results, bw, cw = _tests(spark, data_dir, cutoff)
    drift = dr.dataset_drift(results, bw.count(), cw.count(), threshold)
    bw.unpersist()
    cw.unpersist()
    alert = label_drift_alert(spark, data_dir, cutoff).first()
    write_summary(spark, store, dr.summary_record(drift, alert.asDict() if alert else None,
                                                  dt.datetime.now(dt.timezone.utc)))
    return spark.createDataFrame(
        [(drift["columns"], drift["drifted_columns"], float(drift["drift_score"]), float(drift["threshold"]),
          bool(drift["drift_detected"]), int(drift["n_baseline"]), int(drift["n_current"]))],
        "columns INT, drifted_columns INT, drift_score DOUBLE, threshold DOUBLE, drift_detected BOOLEAN, "
        "n_baseline BIGINT, n_current BIGINT")


def drift_report(spark: SparkSession, data_dir: str, store: str | None = None, run_id: str | None = None,
                 threshold: float = dr.DRIFT_THRESHOLD) -> DataFrame:
    """Compare the training reviews with the texts the service scored.

    Baseline: train rows of the cleaned labelled reviews. Current: logged
    predictions, their served label standing for the label. Columns are
    tested one by one, labels compared, dataset drift scored, and the
    summary appended to ``store`` for the service to read. Returns one row
    per compared column with the dataset result on every row.
    """
    store = store or work_path(spark, "drift-summaries")
    train = prepare.split_table(spark, data_dir).filter(F.col("split") == "train")
    served = read_table(spark, data_dir, "api_predictions").select(
        F.col("prediction_id").alias("review_id"), "text", "label")
    model = sc.load_term_model(read_table(spark, data_dir, "model_terms"), run_id)
    columns, bw, cw = dr.drift_columns(_scored(train, model), _scored(served, model))
    values = dr.long_values(columns, bw, cw).persist()
    results = dr.column_tests(values)
    values.unpersist()
    drift = dr.dataset_drift(results, bw.count(), cw.count(), threshold)
    bw.unpersist()
    cw.unpersist()
    alert = dr.label_drift_alert(dr.label_drift(train, served)).first()
    alert = alert.asDict() if alert else None
    write_summary(spark, store, dr.summary_record(drift, alert, dt.datetime.now(dt.timezone.utc)))
    per_column = dr.tests_frame(spark, results)
    return per_column.select(
        "*", F.lit(float(drift["drift_score"])).alias("drift_score"),
        F.lit(bool(drift["drift_detected"])).alias("drift_detected"),
        F.lit(None if alert is None else float(alert["mean_gap"])).cast("double").alias("label_mean_gap"),
        F.lit(None if alert is None else bool(alert["alert"])).cast("boolean").alias("label_alert"))


def compare_tables(spark: SparkSession, baseline: DataFrame, current: DataFrame, model: sc.TermModel, store: str,
                   threshold: float = dr.DRIFT_THRESHOLD) -> DataFrame:
    """Drift between any two tables of (review_id, text, label), the key unique in each.

    Compared are the text features, the model's confidence and predicted label, and the label,
    each by the test that suits its values; nothing if a side is empty. One row per column, with the
    dataset's result on every row; the summary is appended to ``store`` for the service to read.
    A chi-square statistic is null if the baseline lacks a value that the current side has.
    """
    sides = [side.select("review_id", "text", "label", *txt.text_features(F.col("text"))) for side in (baseline, current)]
    columns, *wide = dr.drift_columns(*[_scored(side, model) for side in sides])
    values = dr.long_values(columns, *wide).persist()
    both = values.select("side").distinct().count() == 2
    results = dr.column_tests(values) if both else []
    drift = dr.dataset_drift(results, *[side.count() for side in wide], threshold)
    for held in (values, *wide):
        held.unpersist()
    alert = dr.label_drift_alert(dr.label_drift(*sides)).first()
    write_summary(spark, store, dr.summary_record(drift, alert.asDict() if alert else None, dt.datetime.now(dt.timezone.utc)))
    return dr.tests_frame(spark, results).select(
        "column", "test", F.nullif("stat", F.lit(float("inf"))).alias("stat"), "drifted",
        F.lit(float(drift["drift_score"])).alias("drift_score"), F.lit(bool(drift["drift_detected"])).alias("drift_detected"))


def training_serving_drift(spark: SparkSession, data_dir: str, baseline: DataFrame | None = None, current: DataFrame | None = None,
                           store: str | None = None, run_id: str | None = None) -> DataFrame:
    """Whether the texts the service is sent still look like the reviews the model learns from.

    Default sides: all labelled reviews, and all logged predictions with their served labels."""
    if baseline is None:
        baseline = prepare.prepare_labelled_reviews(spark, data_dir)
    if current is None:
        current = read_table(spark, data_dir, "api_predictions").select(F.col("prediction_id").alias("review_id"), "text", "label")
    model = sc.load_term_model(read_table(spark, data_dir, "model_terms"), run_id)
    return compare_tables(spark, baseline, current, model, store or work_path(spark, "drift-summaries"))


def vocabulary_drift(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per term, its share of the labelled reviews' texts and of the served texts, and whether the model knows it."""
    model = sc.load_term_model(read_table(spark, data_dir, "model_terms"), run_id)
    return term_shares(prepare.prepare_labelled_reviews(spark, data_dir), read_table(spark, data_dir, "api_predictions")) \
        .join(model.terms.select("term", F.lit(True).alias("known")).distinct(), "term", "left").fillna(False, ["known"])


def term_shares(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Per term, the texts of each side that hold it, their shares, and the gap between these."""
    sides = {"baseline": baseline, "current": current}
    held = [side.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term"), F.lit(name).alias("side"))
            for name, side in sides.items()]
    counts = held[0].unionByName(held[1]).groupBy("term").agg(
        *[F.count_if(F.col("side") == name).alias(f"{name}_texts") for name in sides])
    shares = [(F.col(f"{name}_texts") / F.lit(float(max(side.count(), 1)))).alias(f"{name}_share") for name, side in sides.items()]
    return counts.select("*", *shares).withColumn("gap", F.col("current_share") - F.col("baseline_share"))


def latest_drift_summary(spark: SparkSession, store: str) -> DataFrame:
    """The most recent summary in ``store``, or the defaults when there is none."""
    return dr.latest_summary(read_summaries(spark, store), spark)

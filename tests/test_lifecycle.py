"""Saved text models, their ageing, tuning and replacement, and reports on what they say."""

import math

import pytest
from pyspark.sql import functions as F
from revlens.plans import drift, prepare, scoring


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, small):
    return prepare.split_table(spark, small).select("review_id", "timestamp", "split", "label", "text").persist()


def test_reliability_by_threshold(spark, small):
    rows = sorted(scoring.reliability_by_threshold(spark, small).collect())
    pred = scoring.predict_reviews(spark, small).where("not rule_hit").join(
        prepare.prepare_labelled_reviews(spark, small).select("review_id", F.col("label").alias("truth")), "review_id").collect()
    sure = [r for r in pred if r["is_reliable"]]
    at = {r["threshold"]: r for r in rows}
    assert len(rows) == 10 and at[0.0]["reliable"] == len(pred) and at[0.0]["coverage"] == 1
    assert at[0.6]["reliable"] == len(sure)
    assert at[0.6]["accuracy"] == pytest.approx(sum(r["label"] == r["truth"] for r in sure) / len(sure))


def test_term_shares(spark):
    old = spark.createDataFrame([("good pump, good",), ("bad pump",), ("",)], "text string")
    new = spark.createDataFrame([("Bad bad",)], "text string")
    got = {r["term"]: (r["baseline_texts"], r["current_texts"], round(r["gap"], 3)) for r in drift.term_shares(old, new).collect()}
    assert got == {"good": (1, 0, -.333), "pump": (2, 0, -.667), "bad": (1, 1, .667), "good pump": (1, 0, -.333),
                   "pump good": (1, 0, -.333), "bad pump": (1, 0, -.333), "bad bad": (0, 1, 1.0)}
    assert {r["gap"] for r in drift.term_shares(old.limit(0), new).collect()} == {1.0}

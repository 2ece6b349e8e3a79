"""Boosted trees, published models and the product report."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from revlens import LABELS
from revlens.plans import scoring


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up rows: feature i marks label i; feature 4 says nothing; every ninth row is empty."""
    rows = []
    for i in range(240):
        label = i % 4
        vector = Vectors.sparse(5, {} if i % 9 == 0 else {label: 0.8, 4: 0.6})
        rows.append((i, LABELS[label], label, 1.0, vector))
    return spark.createDataFrame(rows, ["review_id", "label", "label_idx", "weight", "features"]).persist()


def test_product_report_counts_every_prediction_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = scoring.product_sentiment_report(spark, folder).toPandas()
    labels = scoring.predict_reviews(spark, folder).groupBy("label").count().collect()
    for row in labels:
        assert report[row["label"].lower()].sum() == row["count"]
    assert report["reviews"].sum() == sum(row["count"] for row in labels)
    assert not report.duplicated(["parent_asin", "month"]).any()
    assert report["mean_rating"].dropna().between(1, 5).all()

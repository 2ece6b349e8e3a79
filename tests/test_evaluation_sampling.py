"""Metrics, vocabulary, weights and samples against plain Python on small made-up tables."""

import math
import random
from collections import Counter

import pytest

from revlens import LABELS
from revlens.operators import sampling as smp
from revlens.operators.digest import prediction_digest
from revlens.plans import prepare


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, LABELS[i % 7 % 3], i % 5 + 1, "test" if i % 4 == 0 else "train") for i in range(700)]
    return spark.createDataFrame(rows, "review_id long, label string, rating int, split string"), rows


def test_class_weights_balance_the_labels(labelled):
    df, rows = labelled
    count = Counter(label for _, label, _, _ in rows)
    assert {r["label"]: r["weight"] for r in smp.class_weights(df).collect()} == {k: pytest.approx(700 / 3 / n) for k, n in count.items()}
    assert {r["label"]: r["weight"] for r in smp.class_weights(df, all_classes=True).collect()} == {k: pytest.approx(700 / 4 / n) for k, n in count.items()}


def test_fast_sample_caps_labels_and_test_rows(labelled):
    df, rows = labelled
    found = smp.fast_sample(df, per_label=120, test_rows=50).collect()
    size = Counter((split, label) for _, label, _, split in rows)
    train = Counter(r["label"] for r in found if r["split"] == "train")
    assert train == {k: min(120, size["train", k]) for k in LABELS[:3]}
    assert sum(r["split"] == "test" for r in found) == 50 and len({r["review_id"] for r in found}) == len(found)


def test_sample_by_rating_takes_equal_quotas(labelled):
    df, _ = labelled
    uneven = df.where("rating <> 1 or review_id < 50")
    found = Counter(r["rating"] for r in smp.sample_by_rating(uneven, 300).collect())
    assert found == {1: 10, 2: 60, 3: 60, 4: 60, 5: 60}
    assert smp.sample_by_rating(uneven, 10_000).count() == uneven.count()


def test_label_shares_per_split(labelled):
    df, rows = labelled
    found = {(r["split"], r["label"]): (r["reviews"], r["percent"]) for r in prepare.label_distribution(df).collect()}
    for split in ("train", "test", "all"):
        own = [label for _, label, _, s in rows if split in (s, "all")]
        for label, n in Counter(own).items():
            assert found[split, label] == (n, pytest.approx(round(100 * n / len(own), 1)))


def test_clean_rows_drop_short_texts_and_missing_labels(spark):
    rows = [(1, "A <b>fine</b> little pump!", "POSITIF"), (2, "ok 123456789", "POSITIF"), (3, None, "SPAM"), (4, "long enough text", None)]
    found = prepare.clean_rows(spark.createDataFrame(rows, "review_id long, text string, label string")).collect()
    assert [(r["review_id"], r["text"].split(), r["label"]) for r in found] == [(1, ["a", "fine", "little", "pump"], "POSITIF")]


def test_prediction_digest(spark):
    schema = "prediction_id long, text string, confidence double, probabilities struct<NEGATIF: double, NEUTRE: double, POSITIF: double, SPAM: double>"
    rows = [(1, "x" * 61, 0.876, (0.1, 0.2, 0.6, 0.1)), (2, "y" * 60, 0.5, (0.5, 0.0, 0.5, 0.0))]
    found = [tuple(r) for r in prediction_digest(spark.createDataFrame(rows, schema)).orderBy("prediction_id").collect()]
    assert found == [(1, "x" * 60 + "...", 88, ["POSITIF", "NEUTRE", "NEGATIF", "SPAM"]), (2, "y" * 60, 50, ["NEGATIF", "POSITIF", "NEUTRE", "SPAM"])]


def test_split_is_prepared_again_when_the_reviews_change(spark, data_root, tmp_path):
    source = spark.read.parquet(f"{data_root}/sf0.001/reviews_raw.parquet")
    source.limit(60).write.parquet(f"{tmp_path}/reviews_raw.parquet")
    before = prepare.split_table(spark, str(tmp_path)).count()
    source.write.mode("append").parquet(f"{tmp_path}/reviews_raw.parquet")
    assert prepare.split_table(spark, str(tmp_path)).count() > before

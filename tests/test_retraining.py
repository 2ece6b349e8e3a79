"""Drift between training and served texts, and retraining with corrections. All rows are made up."""

import datetime as dt

import numpy as np
import pytest
from revlens.operators import scoring as sc
from revlens.plans import drift, training


def reviews(spark, lengths, label="POSITIF"):
    return spark.createDataFrame([(i, "x" * n, label) for i, n in enumerate(lengths)], "review_id long, text string, label string")


@pytest.fixture(scope="module")
def model(spark, data_root):
    return sc.load_term_model(spark.read.parquet(f"{data_root}/sf0.001/model_terms.parquet"))


def test_longer_served_texts_are_found_to_drift(spark, model, tmp_path):
    rng = np.random.default_rng(2)
    learnt, served = rng.integers(20, 60, 1500), rng.integers(30, 90, 700)
    found = {r["column"]: r for r in drift.compare_tables(spark, reviews(spark, learnt), reviews(spark, served), model, str(tmp_path)).collect()}
    values = np.sort(np.concatenate([learnt, served]))
    below = lambda side: np.searchsorted(np.sort(side), values[:-1], "right") / len(side)
    area = (np.abs(below(learnt) - below(served)) * np.diff(values)).sum()
    row = found["text_length"]
    assert (row["test"], row["drifted"]) == ("wasserstein", True)
    assert row["stat"] == pytest.approx(area / learnt.std())
    assert not found["label_code"]["drifted"] and found["label_code"]["test"] == "jensen_shannon"
    share = sum(r["drifted"] for r in found.values()) / len(found)
    assert {(r["drift_score"], r["drift_detected"]) for r in found.values()} == {(share, True)}
    summary = drift.latest_drift_summary(spark, str(tmp_path)).first()
    assert summary["drift_score"] == pytest.approx(share)


def test_an_empty_side_gives_no_rows(spark, model, tmp_path):
    some = reviews(spark, [30] * 20)
    assert drift.compare_tables(spark, some, some.limit(0), model, str(tmp_path)).count() == 0
    assert drift.compare_tables(spark, some.limit(0), some, model, str(tmp_path)).count() == 0


def test_usable_corrections(spark):
    at, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    good = "A GOOD pump, really"
    rows = [("a", good, "NEUTRE", "POSITIF", "", at), ("a", good, "NEUTRE", "POSITIF", "", at), ("b", good, "NEUTRE", "POSITIF", "", later),
            ("c", good, "NEUTRE", "positif", "", at), ("d", good, "NEUTRE", "", "", at), ("e", "short 123", "NEUTRE", "SPAM", "", at)]
    table = spark.createDataFrame(rows, "id string, text string, predicted string, correct string, comment string, timestamp timestamp")
    found = [tuple(r) for r in training.usable_corrections(table).select("text", "label").collect()]
    assert [label for _, label in found] == ["POSITIF", "POSITIF"]
    assert {text.split()[1] for text, _ in found} == {"good"}

"""Label drift, promotion decisions, split quotas and drift statistics."""

import datetime as dt
from bisect import bisect_left
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from revlens.functions import stats
from revlens.operators import drift, runs
from revlens.operators.sampling import split_quotas


def labels(spark, counts):
    rows = [(l,) for l, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label string")


@pytest.mark.parametrize("base,cur,gap,alert", [
    ({"POSITIF": 30, "NEGATIF": 20}, {"POSITIF": 30, "NEGATIF": 20}, 0.0, False),
    ({"POSITIF": 50, "NEGATIF": 50}, {"POSITIF": 100}, 50.0, True),
    ({"POSITIF": 40, "NEGATIF": 40, "NEUTRE": 20}, {"POSITIF": 30, "NEGATIF": 30, "NEUTRE": 10, "SPAM": 30}, 15.0, True),
    ({"POSITIF": 50, "NEGATIF": 50}, {"POSITIF": 52, "NEGATIF": 48}, 2.0, False),
    ({"POSITIF": 75, "NEGATIF": 25}, {"POSITIF": 50, "NEGATIF": 50}, 25.0, True),
])
def test_label_drift_cases(spark, base, cur, gap, alert):
    gaps = drift.label_drift(labels(spark, base), labels(spark, cur))
    row = drift.label_drift_alert(gaps).first()
    assert row["mean_gap"] == pytest.approx(gap)
    assert row["alert"] is alert


def test_label_drift_without_label_column(spark):
    a = spark.createDataFrame([("x",)], "text string")
    assert drift.label_drift(a, a).count() == 0
    assert drift.label_drift_alert(drift.label_drift(a, a)).count() == 0


RUN_SCHEMA = ("run_id string, experiment string, run_name string, model_tag string, status string, "
              "start_time timestamp, f1_weighted double, f1_macro double, accuracy double, f1_negatif double, "
              "f1_neutre double, f1_positif double, f1_spam double, has_model boolean")
PROMO_SCHEMA = ("promotion_id long, experiment string, model_name string, run_id string, f1_weighted double, "
                "f1_macro double, accuracy double, f1_negatif double, f1_neutre double, f1_positif double, "
                "f1_spam double, stage string, promoted_at timestamp")
T0 = dt.datetime(2026, 1, 1)


def run(rid, exp, f1, has_model=True, name=None):
    return (rid, exp, name, None, "FINISHED", T0, f1, f1, f1, f1, f1, f1, f1, has_model)


def promo(pid, exp, f1):
    return (pid, exp, "m", "r", f1, f1, f1, f1, f1, f1, f1, "Production", T0)


def decide(spark, run_rows, promo_rows, threshold=0.65):
    r = spark.createDataFrame(run_rows, RUN_SCHEMA)
    p = spark.createDataFrame(promo_rows, PROMO_SCHEMA)
    return {x["experiment"]: x for x in runs.promotion_decisions(r, p, threshold).collect()}


def test_promotion_gate(spark):
    got = decide(spark,
                 [run("a", "low", 0.50), run("b", "worse", 0.70), run("c", "good", 0.65, name="lr"),
                  run("d", "tie", 0.70), run("e", "nomodel", 0.80, has_model=False),
                  ("f", "empty", None, None, "FAILED", T0, None, None, None, None, None, None, None, False)],
                 [promo(1, "worse", 0.80), promo(2, "tie", 0.70)])
    assert got["low"]["decision"] == "refused_threshold"
    assert got["worse"]["decision"] == "refused_not_better"
    assert got["tie"]["decision"] == "refused_not_better"
    assert got["good"]["decision"] == "promote" and got["good"]["deployed_model_name"] == "lr"
    assert got["nomodel"]["decision"] == "refused_no_model"
    assert got["empty"]["decision"] == "refused_no_runs"


def test_promotion_threshold_parameter(spark):
    got = decide(spark, [run("a", "x", 0.75)], [], threshold=0.80)
    assert got["x"]["decision"] == "refused_threshold"


def test_split_quota_example():
    sizes = {"NEGATIF": 113737, "NEUTRE": 56921, "POSITIF": 113522, "SPAM": 15221}
    test = split_quotas(sizes)
    train = {k: sizes[k] - v for k, v in test.items()}
    assert train == {"NEGATIF": 90989, "NEUTRE": 45537, "POSITIF": 90817, "SPAM": 12177}


def test_ks_exact_small_cases():
    assert stats.ks_two_sample_pvalue(1.0, 5, 5) == pytest.approx(2 / 252)
    assert stats.ks_two_sample_pvalue(0.5, 10, 10) == pytest.approx(0.16782134, abs=1e-7)
    for m, n in [(1, 6), (3, 5), (4, 6), (6, 3)]:
        places = list(combinations(range(m + n), m))
        gaps = [max(abs(bisect_left(mine, k) / m - (k - bisect_left(mine, k)) / n) for k in range(m + n + 1)) for mine in places]
        for d in set(gaps):
            assert stats.ks_two_sample_pvalue(d, m, n) == pytest.approx(sum(g >= d - 1e-9 for g in gaps) / len(places))
    # A large second sample acts like the limit law of one sample.
    assert stats.ks_two_sample_pvalue(0.043, 1000, 10_000_000) == pytest.approx(stats.ks_two_sample_pvalue(0.043, 1000, 10**9), abs=1e-3)


def test_chi2_and_normal():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-9)


def test_wasserstein_and_ks_statistics(spark):
    rows = [("baseline", i, "x", float(v)) for i, v in enumerate([1, 2, 3, 4])] + \
           [("current", 10 + i, "x", float(v)) for i, v in enumerate([2, 3, 4, 5])]
    values = spark.createDataFrame(rows, "side string, review_id long, column string, value double")
    r = drift.cdf_statistics(values).first()
    assert r["area"] == pytest.approx(1.0)
    assert r["ks"] == pytest.approx(0.25)


def test_scored_sides_are_compared_without_a_join(spark):
    side = spark.createDataFrame([(1, "good", "POSITIF", "POSITIF", 0.9), (2, "bad one", "NEGATIF", "POSITIF", 0.8)],
                                 "review_id LONG, text STRING, label STRING, prediction STRING, confidence DOUBLE")
    columns, wide, _ = drift.drift_columns(side, side)
    assert columns == ["text_length", "word_count", "confidence", "label_code"]
    assert sorted(map(tuple, wide.select("review_id", *columns, "prediction_code").collect())) == [(1, 4, 1, 0.9, 2, 2), (2, 7, 2, 0.8, 0, 2)]
    assert "Join" not in wide._jdf.queryExecution().executedPlan().toString()

"""Scoring with saved term weights, checked against a direct Python computation."""

import math
import os
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.operators import reviews as rv
from revlens.operators import scoring as sc
from revlens.plans import scoring

LABELS = ["NEGATIF", "NEUTRE", "POSITIF", "SPAM"]
COEF = ["coef_negatif", "coef_neutre", "coef_positif", "coef_spam"]


def py_terms(t):
    t = (t or "").lower()
    t = "".join(c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c))
    toks = re.findall(r"(?u)\b\w\w+\b", t)
    return Counter(toks + [a + " " + b for a, b in zip(toks, toks[1:])])


def py_score(text, terms, intercept):
    tf = py_terms(text)
    w = {t: (1 + math.log(n)) * terms[t][0] for t, n in tf.items() if t in terms}
    norm = math.sqrt(sum(v * v for v in w.values()))
    s = [intercept[i] + (sum(v * terms[t][1][i] for t, v in w.items()) / norm if norm else 0.0) for i in range(4)]
    top = max(s)
    e = [math.exp(x - top) for x in s]
    p = [x / sum(e) for x in e]
    return LABELS[s.index(top)], max(p), p


def test_predictions_match_python(spark, sf001):
    mt = spark.read.parquet(os.path.join(sf001, "model_terms.parquet"))
    run = mt.agg(F.min("run_id")).first()[0]
    rows = mt.filter(F.col("run_id") == run).collect()
    terms = {r.term: (r.idf, [r[c] for c in COEF]) for r in rows if r.term is not None}
    intercept = next([r[c] for c in COEF] for r in rows if r.term is None)
    raw = spark.read.parquet(os.path.join(sf001, "reviews_raw.parquet")).select("review_id", "text", "verified_purchase")
    sample = rv.validate_inputs(raw.dropDuplicates(["review_id"]).orderBy("review_id").limit(150)) \
               .filter(F.col("status") == "valid").withColumn("verified", F.lit(True))
    texts = {r.review_id: r.text_valid for r in sample.collect()}
    model = sc.load_term_model(mt)
    got = sc.rounded_prediction(sc.predict(sample, model)).collect()
    assert len(got) == len(texts)
    for r in got:
        label, conf, p = py_score(texts[r.review_id], terms, intercept)
        assert r.label == label
        assert r.confidence == pytest.approx(round(conf, 4), abs=1e-4)
        assert sum([r.p_negatif, r.p_neutre, r.p_positif, r.p_spam]) == pytest.approx(1.0, abs=0.01)
        assert r.is_reliable == (conf >= 0.6)
        assert r.rule_hit is False


def test_rule_hits_are_spam(spark, sf001):
    df = spark.createDataFrame([(1, "buy now and get free shipping on every order", False),
                                (2, "a pleasant jacket that keeps me warm in winter", True)],
                               "review_id long, text_valid string, verified boolean")
    model = sc.load_term_model(spark.read.parquet(os.path.join(sf001, "model_terms.parquet")))
    got = {r.review_id: r for r in sc.rounded_prediction(sc.predict(df, model)).collect()}
    assert got[1].label == "SPAM" and got[1].confidence == 1.0 and got[1].p_spam == 1.0 and got[1].rule_hit
    assert not got[2].rule_hit


def test_missing_run_falls_back(spark, sf001):
    mt = spark.read.parquet(os.path.join(sf001, "model_terms.parquet"))
    model = sc.load_term_model(mt, run_id="no-such-run")
    df = spark.createDataFrame([(1, "some text here")], "review_id long, text string")
    r = sc.score_for_drift(df, model).first()
    assert r.prediction == "INCONNU" and r.confidence == 0.0


def test_explanations_are_ordered(spark, sf001):
    rows = scoring.explain_terms(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault((r.review_id, r.direction), []).append((r.rank, r.contribution))
    for (rid, direction), items in by.items():
        items.sort()
        assert [i for i, _ in items] == list(range(1, len(items) + 1)) and len(items) <= 5
        values = [c for _, c in items]
        assert values == sorted(values, reverse=(direction == "positive"))
        assert all((c > 0) if direction == "positive" else (c < 0) for c in values if c != 0)


def test_texts_are_explained_and_scored_without_moving_them(spark, monkeypatch):
    """A model too large for every task is joined instead, with the same results."""
    weights = [("m", None, None, 0.1, 0.0, 0.2, -1.0), ("m", "good", 1.5, -1.0, 0.2, 2.0, 0.0),
               ("m", "bad", 2.0, 3.0, 0.1, -1.0, 0.0), ("m", "bad pump", 2.5, 1.0, 0.5, -0.5, 0.1)]
    model = sc.load_term_model(spark.createDataFrame(
        weights, "run_id string, term string, idf double, " + ", ".join(f"{c} double" for c in sc.COEF)))
    texts = [(1, "good good bad"), (2, "bad pump, bad pump"), (3, "unknown words"), (4, ""), (5, "good pump")]
    df = spark.createDataFrame(texts, "review_id long, text_valid string").withColumn("verified", F.lit(True))

    def results():
        return sc.explain_terms(df, model), sc.rounded_prediction(sc.predict(df, model))

    plans = [found._jdf.queryExecution().executedPlan().toString() for found in results()]
    assert not any("Exchange" in plan for plan in plans)
    in_place = [sorted(found.collect()) for found in results()]
    monkeypatch.setattr(sc, "BROADCAST_TERMS", 0)
    assert [sorted(found.collect()) for found in results()] == in_place
    assert len(in_place[0]) == 5 and len(in_place[1]) == 5

"""Rates, quantiles and indicators of the service against plain Python. The logs are made up."""

import datetime as dt
import random
from collections import Counter

import pytest

from revlens.operators import drift
from revlens.operators import monitoring as mon

START = dt.datetime(2026, 11, 1, 10, 0, 0)
STEP = dt.timedelta(seconds=15)


@pytest.fixture(scope="module")
def requests(spark):
    rng = random.Random(1)
    rows = [(i, START + dt.timedelta(seconds=rng.uniform(0, 900)), rng.choice(["/predict", "/health"]), rng.choice([None, rng.expovariate(8)]),
             rng.choice([None] * 9 + ["model_error"])) for i in range(400)]
    schema = "request_id long, ts timestamp, endpoint string, duration double, error_type string"
    return spark.createDataFrame(rows + rows[:20], schema), rows  # some lines are logged twice


@pytest.fixture(scope="module")
def predictions(spark):
    rng = random.Random(2)
    rows = [(i, START + dt.timedelta(seconds=rng.uniform(0, 900)), rng.choice(["SPAM", "NEUTRE"]), rng.uniform(0.3, 1)) for i in range(300)]
    return spark.createDataFrame(rows, "prediction_id long, ts timestamp, label string, confidence double"), rows


def windows(rows, at, seconds):
    """Rows of every sliding window that holds any, by window start and series."""
    found = {}
    for row in rows:
        first = START - dt.timedelta(seconds=seconds) + STEP * ((row[1] - START) // STEP + 1)
        for i in range(seconds // 15):
            found.setdefault((first + STEP * i, at(row)), []).append(row)
    return found


def quantile(values, bounds, q, beyond):
    need, below, low = q * len(values), 0, 0.0
    for bound in bounds:
        inside = sum(low < v <= bound or (low == 0 and v <= bound) for v in values)
        if below + inside >= need:
            return low + (bound - low) * (need - below) / inside
        below, low = below + inside, bound
    return beyond


def test_request_rate(requests):
    df, rows = requests
    found = {(r["window_start"], r["endpoint"]): (r["requests"], r["rate"]) for r in mon.request_rate(df).collect()}
    assert found == {k: (len(v), pytest.approx(len(v) / 60)) for k, v in windows(rows, lambda r: r[2], 60).items()}


def test_label_trend(predictions):
    df, rows = predictions
    found = {(r["window_start"], r["label"]): (r["predictions"], r["rate"]) for r in mon.label_trend(df).collect()}
    assert found == {k: (len(v), pytest.approx(len(v) / 300)) for k, v in windows(rows, lambda r: r[2], 300).items()}


def test_latency_quantiles(requests):
    df, rows = requests
    timed = [r for r in rows if r[3] is not None]
    groups = windows(timed, lambda r: r[2], 300) | windows(timed, lambda r: "all", 300)
    found = {(r["window_start"], r["endpoint"]): [r["p50"], r["p95"], r["p99"], r["observations"]] for r in mon.latency_quantiles(df).collect()}
    assert found == {k: pytest.approx([*(quantile([r[3] for r in v], mon.LATENCY_BOUNDS, q, 5.0) for q in (0.5, 0.95, 0.99)), len(v)]) for k, v in groups.items()}


def test_confidence_quantiles(predictions):
    df, rows = predictions
    found = {r["window_start"]: [r["p25"], r["p50"], r["p75"]] for r in mon.confidence_quantiles(df).collect()}
    assert found == {k: pytest.approx([quantile([r[3] for r in v], mon.CONFIDENCE_BOUNDS, q, 1.0) for q in (0.25, 0.5, 0.75)])
                     for (k, _), v in windows(rows, lambda r: None, 300).items()}


def test_feedback_counts(spark):
    times = [START, START, START + dt.timedelta(seconds=59), START + dt.timedelta(seconds=60)]
    df = spark.createDataFrame([("a", times[0]), ("a", times[1]), ("b", times[2]), ("c", times[3])], "id string, timestamp timestamp")
    assert {r["window_start"]: r["feedback"] for r in mon.feedback_counts(df).collect()} == {START: 2, START + dt.timedelta(minutes=1): 1, None: 3}


def test_kpi_status(requests, predictions):
    df, rows = requests
    found = {r["kpi"]: (r["value"], r["status"]) for r in mon.kpi_status(df, predictions[0]).collect()}
    errors, low = sum(r[4] is not None for r in rows), sum(r[3] < 0.6 for r in predictions[1])
    p95 = quantile([r[3] for r in rows if r[3] is not None], mon.LATENCY_BOUNDS, 0.95, 5.0)
    assert found["errors"] == (errors, "red" if errors >= 10 else "yellow")
    assert found["low_confidence"] == (low, "red")
    assert found["p95_latency"] == (pytest.approx(p95), "red" if p95 >= 0.5 else "yellow")
    never_done = sum(r[3] is None for r in rows)
    assert found["in_flight"] == (never_done, "red")


def sides(spark, baseline, current):
    rows = [(side, "c", float(v)) for side, values in (("baseline", baseline), ("current", current)) for v in values]
    return spark.createDataFrame(rows, "side string, column string, value double")


def test_categorical_drift(spark):
    base, now = [0] * 50 + [1] * 30 + [2] * 20, [0] * 20 + [1] * 30 + [2] * 30
    result = drift.column_tests(sides(spark, base, now))[0]
    expected = {v: n * 0.8 for v, n in Counter(base).items()}
    assert (result["test"], result["drifted"]) == ("chi_square", True)
    assert result["stat"] == pytest.approx(sum((Counter(now)[v] - e) ** 2 / e for v, e in expected.items()))
    result = drift.column_tests(sides(spark, [0] * 60 + [1] * 40, [0] * 55 + [1] * 45))[0]
    pooled = 115 / 200
    assert (result["test"], result["drifted"]) == ("z", False)
    assert result["stat"] == pytest.approx((0.6 - 0.55) / (pooled * (1 - pooled) * 2 / 100) ** 0.5)


def test_missing_values_count_null_and_nan(spark):
    base = spark.createDataFrame([(1.0, None), (float("nan"), 2.0), (None, 3.0)], "a double, b double")
    found = {(r["side"], r["column"]): (r["missing"], r["rows"]) for r in drift.missing_values(["a", "b"], base, base.limit(0)).collect()}
    assert found == {("baseline", "a"): (2, 3), ("baseline", "b"): (1, 3), ("current", "a"): (0, 0), ("current", "b"): (0, 0)}

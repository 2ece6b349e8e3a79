"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from revlens.plans import monitoring, reviews, runs

CASES = [
    ("request_counts", monitoring.request_counts, monitoring.REQUEST_COUNTS_SQL),
    ("error_counts", monitoring.error_counts, monitoring.ERROR_COUNTS_SQL),
    ("prediction_counts", monitoring.prediction_counts, monitoring.PREDICTION_COUNTS_SQL),
    ("encode_labels", monitoring.encode_labels, monitoring.ENCODE_LABELS_SQL),
    ("feedback_confusion_matrix", monitoring.feedback_confusion_matrix, monitoring.FEEDBACK_CONFUSION_SQL),
    ("served_model_comparison", monitoring.served_model_comparison, monitoring.SERVED_MODEL_COMPARISON_SQL),
    ("run_leaderboard", runs.run_leaderboard, runs.RUN_LEADERBOARD_SQL),
    ("production_model", runs.production_model, runs.PRODUCTION_MODEL_SQL),
    ("rating_distribution", reviews.rating_distribution, reviews.RATING_DISTRIBUTION_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, f)}')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, duck, name, job, sql):
    got_df = job(spark, sf001)
    cols = got_df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in got_df.collect()), key=key)
    want = sorted((tuple(norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=key)
    assert got == want

"""Drift between a baseline and a current table: labels, columns and the dataset.

Numeric columns travel in long form (side, review_id, column, value). Each
test reduces to a few sums per column: shares per value, or the two
empirical distribution functions evaluated at every distinct value. The
running sums behind the distribution functions are computed per value block
with offsets from a small per-block table, so one column never has to sit in
a single task. Only the per-column statistics (a handful of rows) reach the
driver, where the p-values are evaluated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.functions import stats
from revlens.functions.rules import label_code
from revlens.functions.text import FEATURE_COLUMNS, text_length, word_count

ALERT_GAP = 10.0
DRIFT_THRESHOLD = 0.1       # share of drifted columns above which the dataset drifts
STAT_THRESHOLD = 0.1        # Wasserstein and Jensen-Shannon drift at stat >= 0.1
P_THRESHOLD = 0.05
LARGE_BASELINE = 1000
FEW_VALUES = 5
CDF_BLOCKS = 64


# ---------------------------------------------------------------- labels

def label_drift(baseline: DataFrame, current: DataFrame, label: str = "label") -> DataFrame:
    """Per label: baseline and current percent, gap and alert (gap > 10 points)."""
    spark = baseline.sparkSession
    if label not in baseline.columns or label not in current.columns:
        return spark.createDataFrame([], "label STRING, baseline_pct DOUBLE, current_pct DOUBLE, gap DOUBLE, alert BOOLEAN")
    sides = (baseline.select(F.lit("b").alias("_side"), F.col(label).alias("label"))
             .unionByName(current.select(F.lit("c").alias("_side"), F.col(label).alias("label")))
             .filter(F.col("label").isNotNull()))
    return label_gaps(sides)


def label_gaps(sides: DataFrame) -> DataFrame:
    """``sides`` has _side ('b' or 'c') and label; shares are per side."""
    counts = sides.groupBy("label").agg(F.count_if(F.col("_side") == "b").alias("_b"),
                                       F.count_if(F.col("_side") == "c").alias("_c"))
    whole = Window.partitionBy(F.lit(0))  # one row per label: a tiny table
    b = F.coalesce(F.try_divide(F.col("_b"), F.sum("_b").over(whole)), F.lit(0.0))
    c = F.coalesce(F.try_divide(F.col("_c"), F.sum("_c").over(whole)), F.lit(0.0))
    out = counts.select("label", F.bround(100 * b, 1).alias("baseline_pct"), F.bround(100 * c, 1).alias("current_pct"),
                        F.bround(100 * F.abs(b - c), 1).alias("gap"))
    return out.withColumn("alert", F.col("gap") > ALERT_GAP)


def label_drift_alert(gaps: DataFrame) -> DataFrame:
    """Mean of the rounded gaps; alert above 10. Empty without label rows."""
    agg = gaps.agg(F.count(F.lit(1)).cast("int").alias("labels"), F.avg("gap").alias("mean_gap"))
    return agg.filter(F.col("labels") > 0).withColumn("alert", F.col("mean_gap") > ALERT_GAP)


# ---------------------------------------------------------------- columns

def drift_columns(baseline: DataFrame, current: DataFrame, key: str = "review_id") -> tuple:
    """Choose the compared columns and build both sides' wide tables.

    The five text features when both sides have them, else length and word
    count of the compared text; the coded label; and, if both sides have the model's
    ``confidence`` and ``prediction``, each of them (coded) of which the baseline
    holds more than one distinct value.
    Returns (columns, baseline_wide, current_wide).
    """
    present = [c for c in FEATURE_COLUMNS if c in baseline.columns and c in current.columns]
    scored = all(c in df.columns for df in (baseline, current) for c in ("confidence", "prediction"))

    def wide(df: DataFrame) -> DataFrame:
        text_col = "text_clean" if "text_clean" in df.columns else "text"
        cols = [F.col(key)]
        if present:
            cols += [F.col(c).cast("double").alias(c) for c in present]
        else:
            cols += [text_length(F.col(text_col)).cast("double").alias("text_length"),
                     word_count(F.col(text_col)).cast("double").alias("word_count")]
        if "label" in df.columns:
            cols.append(label_code(F.col("label")).cast("double").alias("label_code"))
        if scored:
            cols += [F.col("confidence").cast("double").alias("confidence"),
                     label_code(F.col("prediction")).cast("double").alias("prediction_code")]
        return df.select(*cols)

    # Both sides are read several times (value checks, counts, melting);
    # keeping them avoids scoring every text again each time.
    b, c = wide(baseline).persist(), wide(current).persist()
    columns = list(present) if present else ["text_length", "word_count"]
    varies = b.agg(*[(F.min(name) < F.max(name)).alias(name) for name in ("confidence", "prediction_code")]).first() if scored else {}
    if scored and varies["confidence"]:
        columns.append("confidence")
    if "label_code" in b.columns and "label_code" in c.columns:
        columns.append("label_code")
    if scored and varies["prediction_code"]:
        columns.append("prediction_code")
    return columns, b, c


def long_values(columns: list[str], baseline_wide: DataFrame, current_wide: DataFrame,
                key: str = "review_id") -> DataFrame:
    """(side, review_id, column, value) of complete rows (no null in any chosen column)."""
    def melt(df: DataFrame, side: str) -> DataFrame:
        complete = df.dropna(subset=columns)
        return complete.select(F.lit(side).alias("side"), F.col(key).alias("review_id"),
                               F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                                  for c in columns])))
    return melt(baseline_wide, "baseline").unionByName(melt(current_wide, "current"))


def missing_values(columns: list[str], baseline_wide: DataFrame, current_wide: DataFrame) -> DataFrame:
    """Missing (null or NaN) cells per side and column, before any row is dropped."""
    def side(df: DataFrame, name: str) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(c) for c in columns])
        return agg.select(F.lit(name).alias("side"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("missing")) for c in columns])),
            F.col("rows").cast("long"))
    return side(baseline_wide, "baseline").unionByName(side(current_wide, "current"))


def value_counts(values: DataFrame) -> DataFrame:
    """Per column and value: baseline and current counts."""
    return values.groupBy("column", "value").agg(F.count_if(F.col("side") == "baseline").alias("nb"),
                                                F.count_if(F.col("side") == "current").alias("nc"))


def column_profile(values: DataFrame, counts: DataFrame) -> DataFrame:
    """Per column: baseline rows, current rows, distinct values over both sides, baseline std."""
    distinct = counts.groupBy("column").agg(F.count("value").alias("distinct"))
    return values.groupBy("column").agg(
        F.count_if(F.col("side") == "baseline").alias("n_b"),
        F.count_if(F.col("side") == "current").alias("n_c"),
        F.stddev_pop(F.when(F.col("side") == "baseline", F.col("value"))).alias("std_b")).join(F.broadcast(distinct), "column")


def cdf_points(counts: DataFrame, blocks: int = CDF_BLOCKS) -> DataFrame:
    """Both empirical distribution functions at every distinct value of each column,
    with the next distinct value (for areas). Running sums go per value block."""
    bounds = counts.groupBy("column").agg(
        F.percentile_approx("value", [i / blocks for i in range(1, blocks)], 1000).alias("_bounds"))
    blocked = counts.join(F.broadcast(bounds), "column") \
                    .withColumn("_blk", F.size(F.filter("_bounds", lambda b: b < F.col("value")))).drop("_bounds")
    per_block = blocked.groupBy("column", "_blk").agg(F.sum("nb").alias("_sb"), F.sum("nc").alias("_sc"),
                                                      F.min("value").alias("_first"))
    before = Window.partitionBy("column").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    nxt = Window.partitionBy("column").orderBy("_blk")
    # One row per (column, block): at most columns * blocks rows.
    offsets = per_block.select("column", "_blk",
                               F.coalesce(F.sum("_sb").over(before), F.lit(0)).alias("_ob"),
                               F.coalesce(F.sum("_sc").over(before), F.lit(0)).alias("_oc"),
                               F.lead("_first").over(nxt).alias("_next_block"))
    inner = Window.partitionBy("column", "_blk").orderBy("value")
    run = Window.partitionBy("column", "_blk").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = blocked.join(F.broadcast(offsets), ["column", "_blk"]).select(
        "column", "value", "nb", "nc",
        (F.col("_ob") + F.sum("nb").over(run)).alias("cb"),
        (F.col("_oc") + F.sum("nc").over(run)).alias("cc"),
        F.coalesce(F.lead("value").over(inner), F.col("_next_block")).alias("next_value"))
    return out


def cdf_statistics(values: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: n_b, n_c, distinct, std_b, Wasserstein area and KS distance."""
    counts = counts if counts is not None else value_counts(values)
    profile = column_profile(values, counts)
    pts = cdf_points(counts).join(F.broadcast(profile.select("column", "n_b", "n_c")), "column")
    fb = F.coalesce(F.try_divide("cb", "n_b"), F.lit(0.0))
    fc = F.coalesce(F.try_divide("cc", "n_c"), F.lit(0.0))
    gap = F.abs(fb - fc)
    area = gap * (F.col("next_value") - F.col("value"))
    agg = pts.groupBy("column").agg(F.sum(F.coalesce(area, F.lit(0.0))).alias("area"), F.max(gap).alias("ks"))
    return profile.join(agg, "column", "left")


def share_statistics(values: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column and value: baseline and current counts with side totals."""
    counts = counts if counts is not None else value_counts(values)
    totals = counts.groupBy("column").agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    return counts.join(F.broadcast(totals), "column")


def _test_kind(n_b: int, distinct: int) -> str:
    large = n_b > LARGE_BASELINE
    few = distinct <= FEW_VALUES
    if large:
        return "jensen_shannon" if few else "wasserstein"
    return "categorical" if few else "ks"


def column_tests(values: DataFrame) -> list[dict]:
    """One result per compared column from the test that qualifies for it.

    With an empty side there is nothing to compare, and no column has drifted."""
    counts = value_counts(values).persist()  # read by both statistics
    cdf = {r["column"]: r.asDict() for r in cdf_statistics(values, counts).collect()}
    few_cols = [c for c, r in cdf.items() if r["distinct"] <= FEW_VALUES]
    shares: dict[str, list] = {}
    if few_cols:
        for r in share_statistics(values, counts.filter(F.col("column").isin(few_cols))).collect():
            shares.setdefault(r["column"], []).append(r.asDict())
    counts.unpersist()
    results = []
    for col, r in sorted(cdf.items()):
        kind = _test_kind(r["n_b"], r["distinct"])
        if not r["n_b"] or not r["n_c"]:
            results.append(dict(column=col, test=kind, stat=0.0, p_value=None, drifted=False))
        elif kind == "wasserstein":
            stat = (r["area"] or 0.0) / max(r["std_b"] or 0.0, 0.001)
            results.append(dict(column=col, test="wasserstein", stat=stat, p_value=None, drifted=stat >= STAT_THRESHOLD))
        elif kind == "ks":
            d = float(r["ks"] or 0.0)
            p = stats.ks_two_sample_pvalue(d, int(r["n_b"]), int(r["n_c"]))
            results.append(dict(column=col, test="ks", stat=d, p_value=p, drifted=p < P_THRESHOLD))
        elif kind == "jensen_shannon":
            stat = _jensen_shannon(shares.get(col, []))
            results.append(dict(column=col, test="jensen_shannon", stat=stat, p_value=None,
                                drifted=stat >= STAT_THRESHOLD))
        else:
            results.append(dict(column=col, **_categorical(shares.get(col, []))))
    return results


def _jensen_shannon(rows: list[dict]) -> float:
    total = 0.0
    for r in rows:
        p = r["nb"] / r["tb"] if r["tb"] else 0.0
        q = r["nc"] / r["tc"] if r["tc"] else 0.0
        m = (p + q) / 2
        if p > 0:
            total += p * math.log(p / m)
        if q > 0:
            total += q * math.log(q / m)
    return math.sqrt(max(total / 2, 0.0))


def _categorical(rows: list[dict]) -> dict:
    rows = sorted(rows, key=lambda r: r["value"])
    k = len(rows)
    if k >= 3:
        nc_total = rows[0]["tc"] if rows else 0
        tb = rows[0]["tb"] if rows else 0
        if any(r["nb"] == 0 for r in rows):
            return dict(test="chi_square", stat=float("inf"), p_value=0.0, drifted=True)
        stat = 0.0
        for r in rows:
            expected = r["nb"] / tb * nc_total
            stat += (r["nc"] - expected) ** 2 / expected
        p = stats.chi2_sf(stat, k - 1)
        return dict(test="chi_square", stat=stat, p_value=p, drifted=p < P_THRESHOLD)
    if k == 0:
        return dict(test="z", stat=0.0, p_value=1.0, drifted=False)
    target = rows[0]
    n1, n2 = target["tb"], target["tc"]
    x1, x2 = target["nb"], target["nc"]
    pooled = (x1 + x2) / (n1 + n2) if (n1 + n2) else 0.0
    denom = math.sqrt(pooled * (1 - pooled) * ((1 / n1 if n1 else 0.0) + (1 / n2 if n2 else 0.0)))
    if denom == 0 or n1 == 0 or n2 == 0:
        return dict(test="z", stat=0.0, p_value=1.0, drifted=False)
    z = (x1 / n1 - x2 / n2) / denom
    p = stats.normal_two_sided(z)
    return dict(test="z", stat=z, p_value=p, drifted=p < P_THRESHOLD)


TEST_SCHEMA = "column STRING, test STRING, stat DOUBLE, p_value DOUBLE, drifted BOOLEAN"


def tests_frame(spark, results: list[dict]) -> DataFrame:
    rows = [(r["column"], r["test"], float(r["stat"]) if r["stat"] is not None else None,
             float(r["p_value"]) if r["p_value"] is not None else None, bool(r["drifted"])) for r in results]
    return spark.createDataFrame(rows, TEST_SCHEMA)


def dataset_drift(results: list[dict], n_baseline: int, n_current: int,
                  threshold: float = DRIFT_THRESHOLD) -> dict:
    columns = len(results)
    drifted = sum(1 for r in results if r["drifted"])
    score = drifted / columns if columns else 0.0
    return dict(columns=columns, drifted_columns=drifted, drift_score=score, threshold=threshold,
                drift_detected=score > threshold, n_baseline=n_baseline, n_current=n_current)


def summary_record(drift: dict, label_alert: dict | None, generated_at) -> dict:
    return dict(drift_score=drift["drift_score"], drift_detected=drift["drift_detected"],
                threshold=drift["threshold"],
                label_mean_gap=None if label_alert is None else label_alert["mean_gap"],
                label_alert=None if label_alert is None else label_alert["alert"],
                generated_at=generated_at)


SUMMARY_SCHEMA = ("drift_score DOUBLE, drift_detected BOOLEAN, threshold DOUBLE, label_mean_gap DOUBLE, "
                  "label_alert BOOLEAN, generated_at TIMESTAMP")


def latest_summary(summaries: DataFrame | None, spark) -> DataFrame:
    """The record with the greatest generated_at, or fixed defaults without one."""
    if summaries is None or summaries.limit(1).count() == 0:
        defaults = spark.createDataFrame([(0.0, False, 0.1, None, None, None)], SUMMARY_SCHEMA)
        return defaults.withColumn("report_available", F.lit(False))
    fields = ["drift_score", "drift_detected", "threshold", "label_mean_gap", "label_alert", "generated_at"]
    latest = summaries.agg(F.max_by(F.struct(*[F.col(c) for c in fields]), F.col("generated_at")).alias("r"))
    return latest.select("r.*").withColumn("report_available", F.lit(True))


__all__ = ["LABELS", "label_drift", "label_drift_alert", "drift_columns", "long_values", "missing_values",
           "column_tests", "dataset_drift", "latest_summary"]

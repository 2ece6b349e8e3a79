"""Tracked training runs: leaderboard, production model and promotion gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["f1_weighted", "f1_macro", "accuracy", "f1_negatif", "f1_neutre", "f1_positif", "f1_spam"]
THRESHOLD = 0.65


def readable_name(run_name: Column, model_tag: Column, run_id: Column) -> Column:
    """run_name, else model_tag, else 'run-' and the first 8 characters of run_id."""
    return F.coalesce(run_name, model_tag, F.concat(F.lit("run-"), F.substring(run_id, 1, 8)))


def _run_order():
    return [F.col("f1_weighted").desc_nulls_last(), F.col("start_time").desc(), F.col("run_id").asc()]


def run_leaderboard(runs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best runs of each experiment by weighted F1 (nulls last)."""
    w = Window.partitionBy("experiment").orderBy(*_run_order())
    ranked = runs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("experiment", F.col("rank").cast("int"), "run_id",
                         readable_name(F.col("run_name"), F.col("model_tag"), F.col("run_id")).alias("model_name"),
                         "status", "f1_weighted", "f1_macro", "accuracy", "has_model")


def current_promotions(promotions: DataFrame) -> DataFrame:
    """Latest promotion per experiment (greatest promoted_at, then promotion_id)."""
    w = Window.partitionBy("experiment").orderBy(F.col("promoted_at").desc(), F.col("promotion_id").desc())
    return promotions.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def production_model(runs: DataFrame, promotions: DataFrame) -> DataFrame:
    """Current production record of every experiment; F1 0 when none was promoted."""
    experiments = runs.select("experiment").unionByName(promotions.select("experiment")).distinct()
    current = current_promotions(promotions)
    joined = experiments.join(current, "experiment", "left")
    return joined.select(
        "experiment", "model_name", "run_id",
        F.coalesce(F.col("f1_weighted"), F.lit(0.0)).alias("f1_weighted"),
        *[F.col(m) for m in METRICS[1:]], "promoted_at")


def promotion_decisions(runs: DataFrame, promotions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Decide per experiment whether its best run replaces production, and which run to deploy."""
    candidates = runs.filter(F.col("f1_weighted").isNotNull())
    w = Window.partitionBy("experiment").orderBy(*_run_order())
    ranked = candidates.withColumn("_rank", F.row_number().over(w))
    best = ranked.filter(F.col("_rank") == 1).select("experiment", F.col("f1_weighted").alias("best_f1"))
    prod = current_promotions(promotions).select("experiment", F.col("f1_weighted").alias("_prod"))
    experiments = runs.select("experiment").distinct()
    base = (experiments.join(best, "experiment", "left").join(prod, "experiment", "left")
                       .withColumn("production_f1", F.coalesce(F.col("_prod"), F.lit(0.0))).drop("_prod"))
    eligible = (ranked.join(base.select("experiment", "production_f1"), "experiment")
                      .filter(F.col("has_model") & (F.col("f1_weighted") >= F.lit(threshold))
                              & (F.col("f1_weighted") > F.col("production_f1"))))
    ew = Window.partitionBy("experiment").orderBy("_rank")
    deploy = (eligible.withColumn("_d", F.row_number().over(ew)).filter(F.col("_d") == 1)
                      .select("experiment", F.col("run_id").alias("_run"),
                              readable_name(F.col("run_name"), F.col("model_tag"), F.col("run_id")).alias("_name"),
                              *[F.col(m).alias(f"_m_{m}") for m in METRICS]))
    out = base.join(deploy, "experiment", "left")
    decision = (F.when(F.col("best_f1").isNull(), F.lit("refused_no_runs"))
                 .when(F.col("best_f1") < F.lit(threshold), F.lit("refused_threshold"))
                 .when(F.col("best_f1") <= F.col("production_f1"), F.lit("refused_not_better"))
                 .when(F.col("_run").isNotNull(), F.lit("promote"))
                 .otherwise(F.lit("refused_no_model")))
    out = out.withColumn("decision", decision)
    promoted = F.col("decision") == "promote"
    return out.select(
        "experiment", "best_f1", "production_f1", "decision",
        F.when(promoted, F.col("_run")).alias("deployed_run_id"),
        F.when(promoted, F.col("_name")).alias("deployed_model_name"),
        *[F.when(promoted, F.col(f"_m_{m}")).alias(f"_m_{m}") for m in METRICS])


def promotion_records(decisions: DataFrame, next_id: int, at: Column | None = None) -> DataFrame:
    """Production records (seven metrics, stage, time) for the promoted experiments."""
    promoted = decisions.filter(F.col("decision") == "promote")
    w = Window.orderBy("experiment")
    return promoted.select(
        (F.lit(next_id) + F.row_number().over(w) - 1).cast("long").alias("promotion_id"),
        "experiment", F.col("deployed_model_name").alias("model_name"), F.col("deployed_run_id").alias("run_id"),
        *[F.col(f"_m_{m}").alias(m) for m in METRICS],
        F.lit("Production").alias("stage"),
        (at if at is not None else F.current_timestamp()).alias("promoted_at"))

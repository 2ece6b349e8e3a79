"""Jobs over tracked training runs and production promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import runs as rn
from revlens.session import copy_folder, work_path
from revlens.sources.tables import read_if_written, read_table


def run_leaderboard(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    return rn.run_leaderboard(read_table(spark, data_dir, "training_runs"), top)


def production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.production_model(read_table(spark, data_dir, "training_runs"),
                               read_table(spark, data_dir, "model_promotions"))


def promotion_history(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The promotions recorded at ``path``, which starts with the folder's history."""
    if read_if_written(spark, path) is None:
        read_table(spark, data_dir, "model_promotions").write.parquet(path)
    return spark.read.parquet(path)


def promote_best_model(spark: SparkSession, data_dir: str, threshold: float = rn.THRESHOLD,
                       store: str | None = None, models: str | None = None) -> DataFrame:
    """Gate every experiment's best run against production and record promotions.

    The promotion history is copied to ``{store}/promotions`` and each new
    Production record is appended there; ``{store}/serving`` names the run
    now served for each promoted experiment. With ``models``, a folder of
    saved models by run id, each promoted model is copied to ``{store}/models``.
    """
    store = store or work_path(spark, "promotions")
    runs = read_table(spark, data_dir, "training_runs")
    history_path = f"{store}/promotions"
    history = promotion_history(spark, data_dir, history_path)
    # Decisions are written before the history changes, so appending to it
    # cannot alter them.
    decided_path = work_path(spark, f"{store.rstrip('/').rsplit('/', 1)[-1]}-decisions")
    rn.promotion_decisions(runs, history, threshold).write.mode("overwrite").parquet(decided_path)
    decisions = spark.read.parquet(decided_path)
    next_id = (history.agg(F.max("promotion_id")).first()[0] or 0) + 1
    records = rn.promotion_records(decisions, next_id)
    if models is not None:
        for row in records.select("run_id").distinct().collect():  # one run for each experiment
            copy_folder(spark, f"{models}/{row['run_id']}", f"{store}/models/{row['run_id']}")
    records.write.mode("append").parquet(history_path)
    records.select("experiment", "run_id", "model_name", "promoted_at") \
           .write.mode("append").parquet(f"{store}/serving")
    out = decisions.select("experiment", "best_f1", "production_f1", "decision",
                           "deployed_run_id", "deployed_model_name")
    return out


# Reference SQL (DuckDB) for the leaderboard and the production model.
RUN_LEADERBOARD_SQL = """
SELECT * FROM (
  SELECT experiment,
         row_number() OVER (PARTITION BY experiment
                            ORDER BY f1_weighted DESC NULLS LAST, start_time DESC, run_id ASC) AS rank,
         run_id, coalesce(run_name, model_tag, 'run-' || substr(run_id, 1, 8)) AS model_name,
         status, f1_weighted, f1_macro, accuracy, has_model
  FROM training_runs) WHERE rank <= 20
"""

PRODUCTION_MODEL_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment
                                              ORDER BY promoted_at DESC, promotion_id DESC) AS r
                 FROM model_promotions) WHERE r = 1),
     ex AS (SELECT experiment FROM training_runs UNION SELECT experiment FROM model_promotions)
SELECT ex.experiment, model_name, run_id, coalesce(f1_weighted, 0.0) AS f1_weighted, f1_macro, accuracy,
       f1_negatif, f1_neutre, f1_positif, f1_spam, promoted_at
FROM ex LEFT JOIN cur USING (experiment)
"""

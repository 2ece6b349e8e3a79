"""Promotion copies the deployed models."""

from pyspark.sql import functions as F

from revlens.plans.runs import promote_best_model


def test_promoted_models_are_copied(spark, sf001, tmp_path):
    decided = promote_best_model(spark, sf001, store=str(tmp_path / "first"))
    runs = [r[0] for r in decided.filter(F.col("decision") == "promote").select("deployed_run_id").collect()]
    assert runs
    for run in runs:  # made-up model files
        (tmp_path / "models" / run).mkdir(parents=True)
        (tmp_path / "models" / run / "weights").write_text(run)
    promote_best_model(spark, sf001, store=str(tmp_path / "second"), models=str(tmp_path / "models"))
    assert all((tmp_path / "second" / "models" / run / "weights").read_text() == run for run in runs)

"""Report columns for logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import LABELS

PREVIEW = 60


def prediction_digest(predictions: DataFrame) -> DataFrame:
    """Text preview, whole-percent confidence and labels by descending probability."""
    text = F.col("text")
    preview = F.when(F.length(text) > PREVIEW, F.concat(F.substring(text, 1, PREVIEW), F.lit("...")))\
               .otherwise(text)
    entries = F.array(*[
        F.struct(F.col(f"probabilities.{l}").isNull().alias("missing"),
                 (-F.col(f"probabilities.{l}")).alias("neg"),
                 F.lit(i).alias("order"), F.lit(l).alias("label"))
        for i, l in enumerate(LABELS)])
    ranked = F.transform(F.sort_array(entries), lambda e: e["label"])
    return predictions.select("prediction_id", preview.alias("preview"),
                              F.bround(F.col("confidence") * 100, 0).cast("int").alias("confidence_pct"),
                              ranked.alias("ranked_labels"))

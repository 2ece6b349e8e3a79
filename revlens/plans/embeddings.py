"""Classifiers over precomputed dense embeddings."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import models as md
from revlens.operators import neighbors as nb
from revlens.operators.sampling import SEED, split_quotas
from revlens.operators.quota import flag_first

CLASSES = 4


def train_embedding_lr(df: DataFrame, C: float = 1.0, max_iter: int = 1000, seed: int = SEED,
                       oversample: str = "adasyn") -> DataFrame:
    """80/20 stratified split by vec_id, oversampling of train only, multinomial
    logistic regression, and per-class probabilities of every test row.

    ``df`` has vec_id, integer label (0..3) and embedding; rows missing
    either cannot be fitted or scored and are left out.
    """
    df = df.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    split = flag_first(df, "label", "vec_id", seed, lambda sizes: split_quotas(sizes, 0.2), flag="_test").persist()
    train = split.filter(~F.col("_test")).drop("_test")
    test = split.filter("_test").drop("_test")
    grow = nb.adasyn if oversample == "adasyn" else nb.smote
    grown = grow(train, seed=seed).persist()
    data = grown.select(array_to_vector("embedding").alias("features"), F.col("label").cast("double").alias("label_idx"))
    model = md.fit_logistic(data, None, C, max_iter)
    scored = model.transform(test.select("vec_id", "label", array_to_vector("embedding").alias("features")))
    arr = vector_to_array(F.col("probability"))
    probs = [F.coalesce(F.try_element_at(arr, F.lit(i + 1)), F.lit(0.0)).alias(f"p{i}") for i in range(CLASSES)]
    out = scored.select("vec_id", "label", *probs)
    top = F.greatest(*[F.col(f"p{i}") for i in range(CLASSES)])
    pred = F.lit(CLASSES - 1)
    for i in reversed(range(CLASSES - 1)):
        pred = F.when(F.col(f"p{i}") == top, F.lit(i)).otherwise(pred)
    return out.select("vec_id", "label", pred.cast("int").alias("prediction"), *[f"p{i}" for i in range(CLASSES)])

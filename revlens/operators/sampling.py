"""Sampling, splitting and class balancing with exact, seed-fixed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.operators.quota import flag_first, rank_within

SEED = 42


def rating_quotas(max_samples: int | None):
    """Equal quota floor(max_samples / 5) per rating once the total exceeds max_samples."""
    def quotas(sizes: dict) -> dict:
        total = sum(sizes.values())
        if max_samples is None or total <= max_samples:
            return dict(sizes)
        share = max_samples // 5
        return {g: min(n, share) for g, n in sizes.items()}
    return quotas


def sample_by_rating(df: DataFrame, max_samples: int | None = 10000, seed: int = SEED,
                     key: str = "review_id") -> DataFrame:
    """Rows kept by the per-rating quota; short ratings keep all and are not refilled."""
    flagged = flag_first(df, "rating", key, seed, rating_quotas(max_samples), flag="sampled")
    return flagged.filter("sampled")


def split_quotas(sizes: dict, test_size: float = 0.2, order=LABELS) -> dict:
    """Test rows per label: floor(test_size * n_c), then one more to the largest
    fractional parts until the total is ceil(test_size * n); ties to the earlier label.

    Fractions are exact (test_size is read as a decimal fraction), so equal
    remainders tie exactly.
    """
    from fractions import Fraction

    frac = Fraction(str(test_size))
    n = sum(sizes.values())
    target = int(-(-(frac * n) // 1))
    base = {g: int((frac * c) // 1) for g, c in sizes.items()}
    rank_of = {g: ((order.index(g), 0) if g in order else (len(order), g)) for g in sizes}
    rest = sorted(sizes, key=lambda g: (-(frac * sizes[g] - base[g]), rank_of[g]))
    missing = target - sum(base.values())
    for g in rest[:max(missing, 0)]:
        base[g] += 1
    return base


def stratified_split(df: DataFrame, label: str = "label", test_size: float = 0.2, seed: int = SEED,
                     key: str = "review_id") -> DataFrame:
    """Add ``split`` (train or test) with exact per-label test quotas."""
    flagged = flag_first(df, label, key, seed, lambda sizes: split_quotas(sizes, test_size), flag="_test")
    return flagged.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def stratified_folds(df: DataFrame, folds: int = 3, label: str = "label", seed: int = SEED,
                     key: str = "review_id") -> DataFrame:
    """Add ``fold``: within a label, rows take folds 0, 1, 2, ... in seeded order."""
    ranked = rank_within(df, label, key, seed, out="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank")


def fast_sample(df: DataFrame, per_label: int = 1000, test_rows: int = 1000, seed: int = SEED,
                key: str = "review_id") -> DataFrame:
    """At most ``per_label`` train rows per label and ``test_rows`` test rows overall."""
    train = flag_first(df.filter(F.col("split") == "train"), "label", key, seed, per_label, flag="_keep")
    test = flag_first(df.filter(F.col("split") == "test"), None, key, seed, test_rows, flag="_keep")
    return train.unionByName(test).filter("_keep").drop("_keep")


def class_weights(train: DataFrame, label: str = "label", all_classes: bool = False) -> DataFrame:
    """Balanced weights n / (k * rows) per label present in ``train``.

    k is the number of labels present, or 4 with ``all_classes``.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    k = F.lit(len(LABELS)) if all_classes else F.count(F.lit(1)).over(_whole())
    n = F.sum("rows").over(_whole())
    return counts.select(F.col(label).alias("label"), "rows",
                         (n / (k * F.col("rows"))).cast("double").alias("weight"))


def _whole():
    from pyspark.sql import Window
    # The count table has one row per label, so one window partition is tiny.
    return Window.partitionBy(F.lit(0))


def with_class_weights(train: DataFrame, label: str = "label", out: str = "weight",
                       all_classes: bool = False) -> DataFrame:
    """Attach each row's balanced weight (one-row-per-label table, broadcast)."""
    w = class_weights(train, label, all_classes).select(F.col("label").alias(label), F.col("weight").alias(out))
    return train.join(F.broadcast(w), label)

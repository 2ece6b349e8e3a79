"""Exact per-group quotas and ranks without a per-group task.

Rows are ordered within their group by a seeded 64-bit hash of a unique key
(ties broken by the key), so a choice depends on the seed and the rows'
values, never on partitioning. The top bits of the hash split every group
into buckets; counts per (group, bucket) form a small table from which the
bucket holding each group's quota boundary is found. Only that bucket's
rows are ranked, and each group gets a (hash, key) threshold that all other
rows compare against where they are. A group holding most of the data
therefore never lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 16


def seeded_hash(seed: int, key: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), key)


def _prepare(df: DataFrame, group: str | None, key: str, seed: int, bits: int) -> tuple[DataFrame, T.DataType]:
    g = F.col(group) if group else F.lit(0)
    gtype = df.schema[group].dataType if group else T.IntegerType()
    h = seeded_hash(seed, F.col(key))
    return (df.withColumn("_g", g).withColumn("_h", h)
              .withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))), gtype


def flag_first(df: DataFrame, group: str | None, key: str, seed: int,
               quota: Callable[[dict], dict] | int, flag: str = "selected",
               bits: int = BUCKET_BITS) -> DataFrame:
    """Add boolean ``flag``: true for the ``quota`` first rows of each group.

    ``quota`` is an int (same for every group) or a function from the group
    sizes ``{group: rows}`` to ``{group: quota}``. ``key`` must be unique
    within a group.
    """
    spark = df.sparkSession
    work, gtype = _prepare(df, group, key, seed, bits)
    counts = work.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.persist()
    totals = {r["_g"]: int(r["_t"]) for r in counts.groupBy("_g").agg(F.sum("_n").alias("_t")).collect()}
    quotas = quota(totals) if callable(quota) else {g: int(quota) for g in totals}
    qschema = T.StructType([T.StructField("_g", gtype), T.StructField("_q", T.LongType()),
                            T.StructField("_t", T.LongType())])
    qdf = spark.createDataFrame([(g, int(quotas.get(g, 0)), n) for g, n in totals.items()], qschema)

    cum_w = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(cum_w)).join(F.broadcast(qdf), "_g")
    boundary = (cum.filter((F.col("_q") > 0) & (F.col("_q") < F.col("_t"))
                           & (F.col("_cum") - F.col("_n") < F.col("_q")) & (F.col("_cum") >= F.col("_q")))
                   .select("_g", "_b", (F.col("_q") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    edge = work.select("_g", "_b", "_h", key).join(F.broadcast(boundary), ["_g", "_b"])
    rank_w = Window.partitionBy("_g").orderBy("_h", key)
    thresholds = (edge.withColumn("_r", F.row_number().over(rank_w))
                      .filter(F.col("_r") == F.col("_need"))
                      .select("_g", F.col("_h").alias("_th"), F.col(key).alias("_tk")))
    info = qdf.join(thresholds, "_g", "left")
    out = work.join(F.broadcast(info), "_g", "left")
    below = (F.col("_h") < F.col("_th")) | ((F.col("_h") == F.col("_th")) & (F.col(key) <= F.col("_tk")))
    selected = (F.when(F.col("_q") >= F.col("_t"), F.lit(True))
                 .when(F.col("_q") <= 0, F.lit(False))
                 .otherwise(F.coalesce(below, F.lit(False))))
    counts.unpersist()
    return out.withColumn(flag, selected).drop("_g", "_h", "_b", "_q", "_t", "_th", "_tk")


def rank_within(df: DataFrame, group: str | None, key: str, seed: int, out: str = "rank",
                bits: int = 12) -> DataFrame:
    """Add the 1-based position of each row in its group's seeded order.

    Offsets of every (group, bucket) come from the small count table; rows
    are only ranked inside their bucket.
    """
    work, _ = _prepare(df, group, key, seed, bits)
    counts = work.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    cum_w = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_g", "_b", (F.sum("_n").over(cum_w) - F.col("_n")).alias("_off"))
    local_w = Window.partitionBy("_g", "_b").orderBy("_h", key)
    ranked = work.withColumn("_lr", F.row_number().over(local_w))
    # One offset row per (group, bucket): at most groups * 2**bits rows, a few MB.
    return (ranked.join(F.broadcast(offsets), ["_g", "_b"])
                  .withColumn(out, (F.col("_off") + F.col("_lr")).cast("long"))
                  .drop("_g", "_h", "_b", "_lr", "_off"))

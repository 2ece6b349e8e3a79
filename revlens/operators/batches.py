"""Batch scoring requests: validation and explosion into ordered texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import strip_unicode

MAX_BATCH = 500


def batch_status(batches: DataFrame, texts: str = "texts") -> DataFrame:
    """Add ``clean`` (stripped, non-empty entries in order) and ``status``:
    empty, too_many (over 500 entries before cleaning), all_blank or accepted."""
    n = F.size(F.col(texts))
    clean = F.filter(F.transform(F.col(texts), lambda x: strip_unicode(x)),
                     lambda x: x.isNotNull() & (F.length(x) > 0))
    status = (F.when(F.col(texts).isNull() | (n == 0), F.lit("empty"))
               .when(n > MAX_BATCH, F.lit("too_many"))
               .when(F.size(clean) == 0, F.lit("all_blank"))
               .otherwise(F.lit("accepted")))
    return batches.withColumn("clean", F.when(n > 0, clean)).withColumn("status", status)


def explode_batches(batches: DataFrame) -> DataFrame:
    """One row per remaining text of accepted batches (0-based position), one
    row with the reason for every rejected batch."""
    checked = batch_status(batches)
    items = F.when(F.col("status") == "accepted",
                   F.transform(F.col("clean"), lambda x, i: F.struct(i.cast("int").alias("position"),
                                                                     x.alias("text"))))\
             .otherwise(F.array(F.struct(F.lit(None).cast("int").alias("position"),
                                         F.lit(None).cast("string").alias("text"))))
    return checked.select("request_id", "status", F.inline(items))

"""Prepare documents for training, stage by stage.

Each stage reads what the one before has written: toxic documents go, one document of
each group of near duplicates stays, repeated strings are cut out, documents with
benchmark passages go, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from revlens.llm import decontamination, near_duplicates, packing, repeated_bytes, toxicity
from revlens.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_on(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each similarity group, once if its row is repeated.

    The ids to drop are written first, so that Spark knows their size before it chooses a join:
    while they are few, the texts stay where they are.
    """
    groups = near_duplicates.similar_groups(docs).groupBy("doc_id").agg(
        F.min("group").alias("group"), F.count(F.lit(1)).alias("rows"))
    folder = work_path(spark, "near-duplicates")
    groups.where((F.col("group") != F.col("doc_id")) | (F.col("rows") > 1)).write.parquet(folder)
    listed = spark.read.parquet(folder)
    repeated = listed.where(F.col("group") == F.col("doc_id")).select("doc_id")
    single = docs.join(listed.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that occurred earlier; those left empty go. Bytes of
    characters that a cut has split go, too. The other columns travel with the texts as JSON."""
    others = [f for f in docs.schema if f.name not in ("doc_id", "text")]
    schema = StructType([StructField("absent", BooleanType()), StructField("row", StructType(others))])
    form = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    row = F.struct(F.col("text").isNull().alias("absent"), F.struct(*[F.col(f"`{f.name}`") for f in others]).alias("row"))
    cut = repeated_bytes.remove_repeated_bytes(docs.withColumn("_row", F.to_json(row, form)), carried="_row")
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(~F.col("of.absent"), F.when(F.col("n_removed") > 0, whole).otherwise(F.col("kept").cast("string")))
    kept = cut.withColumn("of", F.from_json("carried", schema, form)).withColumn("text", text)
    kept = kept.where((F.col("n_removed") == 0) | (F.trim("text") != "")).select("doc_id", "text", "of.row.*")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training."""
    return packing.pack_documents(docs, packing.word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Preparation jobs over the sf0.01 tables: schemas, round trips and the split's laws."""

import os
import tempfile

from pyspark.sql import functions as F

from revlens.operators import reviews as rv
from revlens.operators.sampling import split_quotas
from revlens.plans import prepare
from revlens.sources.reviews import read_labelled_csv, write_labelled_csv


def test_normalize_schema_layouts(spark, sf001):
    legacy = spark.read.parquet(os.path.join(sf001, "reviews_legacy.parquet"))
    out = rv.normalize_schema(legacy)
    assert out.columns == ["text", "rating", "verified_purchase"]
    assert out.count() == legacy.count()
    no_flag = rv.normalize_schema(legacy.drop("verified"))
    assert no_flag.filter(~F.col("verified_purchase")).count() == 0
    odd = spark.createDataFrame([("a", "the review body", 4.0)], "id string, my_review string, overall double")
    assert rv.normalize_schema(odd).first().text == "the review body"


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up reviews holding quotes, commas, line breaks, tabs, emoji and padding.
    rows = [(1, ' "quoted", with comma\r\nand CRLF\tand tab 😀 ', 5, None, "POSITIF"),
            (2, "line one\nline two\rline three", 1, True, "NEGATIF"),
            (3, "", 3, False, "NEUTRE")]
    df = spark.createDataFrame(rows, "review_id BIGINT, text STRING, rating INT, verified_purchase BOOLEAN, label STRING")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_labelled_csv(df, path)
    assert sorted(read_labelled_csv(spark, path).collect()) == sorted(df.collect())


def test_split_laws(spark, sf001):
    table = prepare.split_table(spark, sf001)
    counts = {(r["label"], r["split"]): r["n"] for r in
              table.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    sizes = {}
    for (label, _), n in counts.items():
        sizes[label] = sizes.get(label, 0) + n
    quotas = split_quotas(sizes)
    assert {l: counts.get((l, "test"), 0) for l in sizes} == quotas
    assert table.select("review_id").distinct().count() == table.count()
    assert table.filter(F.length("text") < 10).count() == 0


def test_labels_depend_only_on_own_row(spark, sf001):
    raw = prepare.raw_reviews(spark, sf001)
    whole = prepare.label_reviews(prepare.valid_reviews(raw)).select("review_id", "label")
    part = prepare.label_reviews(prepare.valid_reviews(raw.filter(F.col("review_id") % 2 == 0))) \
                  .select("review_id", "label")
    joined = part.join(whole.withColumnRenamed("label", "whole"), "review_id")
    assert joined.filter(F.col("label") != F.col("whole")).count() == 0

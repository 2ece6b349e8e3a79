"""Jobs with the frozen text encoder (tables ``encoder_tokens`` and ``encoder_weights``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import encoder as en
from revlens.operators import reviews as rv
from revlens.plans import prepare
from revlens.sources.tables import read_table


def text_encoder(spark: SparkSession, data_dir: str) -> en.TextEncoder:
    return en.load_encoder(read_table(spark, data_dir, "encoder_tokens"), read_table(spark, data_dir, "encoder_weights"))


def encode_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, vector): a 384-value sentence vector of every review, those without text included."""
    reviews = rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), ["text"])
    return en.encode_sentences(reviews, text_encoder(spark, data_dir)).select("review_id", "vector")


def score_transformer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable label of every review by the encoder's classifier, with all probabilities."""
    reviews = rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), ["text"])
    return en.score_transformer(reviews, text_encoder(spark, data_dir)).drop("text")

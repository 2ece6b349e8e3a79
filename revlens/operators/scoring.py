"""Scoring with a saved TF-IDF logistic model held in long form.

A model is a table of (term, idf, coef_negatif, coef_neutre, coef_positif,
coef_spam) plus one intercept row with a null term. Every task gets the model
and counts, weighs and sums up the terms of its texts where they lie. Only a
model with too many rows for that is joined to (review, term) rows instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.functions import rules
from revlens.functions.terms import count_lists, term_counts, terms

COEF = [f"coef_{l.lower()}" for l in LABELS]
PROBS = [f"p_{l.lower()}" for l in LABELS]
RELIABLE = 0.6
UNKNOWN = "INCONNU"
# Largest model (terms) that is broadcast to every task; beyond it the join shuffles.
BROADCAST_TERMS = 2_000_000


@dataclass
class TermModel:
    run_id: str | None
    terms: DataFrame          # term, idf, coef_* (no intercept row)
    intercepts: tuple         # one per label, in LABELS order
    n_terms: int

    @property
    def usable(self) -> bool:
        return self.run_id is not None and (self.n_terms > 0 or any(self.intercepts))


def default_run(model_terms: DataFrame) -> str | None:
    return model_terms.agg(F.min("run_id")).first()[0]


def load_term_model(model_terms: DataFrame, run_id: str | None = None) -> TermModel:
    """The weights of ``run_id`` (default: the smallest run_id)."""
    run_id = run_id if run_id is not None else default_run(model_terms)
    rows = model_terms.filter(F.col("run_id") == F.lit(run_id)) if run_id is not None else model_terms.limit(0)
    intercept = rows.filter(F.col("term").isNull()).select(*COEF).first()
    terms = rows.filter(F.col("term").isNotNull()).select("term", "idf", *COEF).distinct()
    n_terms = terms.count()
    if intercept is None and n_terms == 0:
        return TermModel(None, terms, (0.0,) * len(LABELS), 0)
    inter = tuple(float(intercept[c] or 0.0) for c in COEF) if intercept is not None else (0.0,) * len(LABELS)
    return TermModel(run_id, terms, inter, n_terms)


def as_model_terms(model, vocabulary: DataFrame, run_id: str) -> DataFrame:
    """A fitted multinomial logistic model in the layout that ``load_term_model`` reads.

    ``vocabulary`` gives each feature's ``index``, term and idf. Its size is capped when it is
    fitted, so the weights fit on the driver.
    """
    spark = vocabulary.sparkSession
    weights, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    missing = len(LABELS) - len(intercepts)  # labels after the last one seen in training
    rows = [(i, *map(float, column), *[0.0] * missing) for i, column in enumerate(weights.T)]
    coefs = spark.createDataFrame(rows, "index INT, " + ", ".join(f"{c} DOUBLE" for c in COEF))
    terms = vocabulary.join(coefs, "index").select(F.lit(run_id).alias("run_id"), "term", "idf", *COEF)
    # An unseen label must never win.
    last = spark.createDataFrame([(run_id, None, None, *map(float, intercepts), *[-1e3] * missing)], terms.schema)
    return terms.unionByName(last)


def _model_side(model: TermModel) -> DataFrame:
    return F.broadcast(model.terms) if model.n_terms <= BROADCAST_TERMS else model.terms


def term_rows(df: DataFrame, key: str, text: Column, carry: list[str] = ()) -> DataFrame:
    """(key, carry..., term, tf) for every distinct term; texts without terms keep one null row."""
    return term_counts(df, key, text, carry, keep_empty=True)


def weighted_terms(rows: DataFrame, model: TermModel) -> DataFrame:
    """Adds ``w`` = (1 + ln tf) * idf and the term's coefficients (null off-vocabulary)."""
    joined = rows.join(_model_side(model), "term", "left")
    return joined.withColumn("w", (F.lit(1.0) + F.log(F.col("tf"))) * F.col("idf"))


def _lookup(model: TermModel) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Terms, idf and coefficients (terms x labels) of a model of bounded size."""
    rows = model.terms.toArrow().combine_chunks()
    numbers = np.stack([rows[c].to_numpy() for c in ("idf", *COEF)], axis=1).astype(float)
    return pa.array(rows["term"].to_pylist(), pa.string()), np.nan_to_num(numbers[:, 0]), np.nan_to_num(numbers[:, 1:])


def _weigh(lists: pa.Array, known: tuple, intercepts: tuple) -> tuple[np.ndarray, ...]:
    """Row, term number and normalised weight of each known term, and the class scores of each row."""
    names, idf, coefs = known
    found = pc.fill_null(pc.index_in(lists.flatten(), value_set=names), -1).to_numpy(zero_copy_only=False)
    row, term, tf = count_lists(lists, found, len(names))
    w = (1 + np.log(tf)) * idf[term]
    norm = np.sqrt(np.bincount(row, w * w, len(lists)))
    w = w / np.where(norm > 0, norm, 1)[row]
    return row, term, w, np.stack([i + np.bincount(row, w * coefs[term, c], len(lists)) for c, i in enumerate(intercepts)])


def scores(df: DataFrame, key: str, text: Column, model: TermModel, carry: list[str] = ()) -> DataFrame:
    """Per row of ``df``: key, carry columns and the four class scores s_*.

    Texts are scored where they lie. Only a model too large for every task is joined to their terms."""
    names = [f"s{i}" for i in range(len(LABELS))]
    if model.n_terms <= BROADCAST_TERMS:
        shared, intercepts = df.sparkSession.sparkContext.broadcast(_lookup(model)), model.intercepts

        @F.arrow_udf("struct<" + ",".join(f"{n}:double" for n in names) + ">")
        def score(lists: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays([pa.array(s) for s in _weigh(lists, shared.value, intercepts)[3]], names)

        return df.select(key, *carry, score(terms(text)).alias("_s")).select(key, *carry, *[f"_s.{n}" for n in names])
    w = weighted_terms(term_rows(df, key, text, list(carry)), model)
    agg = w.groupBy(key, *carry).agg(
        F.sum(F.col("w") * F.col("w")).alias("_s2"),
        *[F.sum(F.col("w") * F.col(c)).alias(f"_d{i}") for i, c in enumerate(COEF)])
    norm = F.sqrt(F.col("_s2"))
    cols = [F.lit(model.intercepts[i]) + F.coalesce(F.col(f"_d{i}") / norm, F.lit(0.0)) for i in range(len(LABELS))]
    return agg.select(key, *carry, *[c.alias(n) for n, c in zip(names, cols)])


def top_label(s: list[Column]) -> Column:
    """Label of the highest score, the first of equal ones."""
    top = F.greatest(*s)
    label = F.lit(LABELS[-1])
    for i in reversed(range(len(LABELS) - 1)):
        label = F.when(s[i] == top, F.lit(LABELS[i])).otherwise(label)
    return label


def with_probabilities(df: DataFrame) -> DataFrame:
    """Softmax of s0..s3 into p_*, label (first of the maximum) and confidence."""
    s = [F.col(f"s{i}") for i in range(len(LABELS))]
    top = F.greatest(*s)
    e = [F.exp(x - top) for x in s]
    total = e[0] + e[1] + e[2] + e[3]
    out = df.select("*", *[(e[i] / total).alias(PROBS[i]) for i in range(len(LABELS))])
    return out.withColumn("label", top_label(s)).withColumn("confidence", F.lit(1.0) / total) \
              .drop(*[f"s{i}" for i in range(len(LABELS))])


def predict(df: DataFrame, model: TermModel, key: str = "review_id", text: str = "text_valid",
            verified: str | None = "verified", profile: str = "serve", carry: list[str] = ()) -> DataFrame:
    """Rule first, then model: key, carry, label, confidence (unrounded), p_*, rule_hit.

    A rule hit gives SPAM with probability 1. Without ``verified`` every text
    counts as verified, so rules never fire.
    """
    if verified is None:
        hit = F.lit(False)
    else:
        hit = rules.is_spam(F.col(text), F.col(verified), profile)
    marked = df.select(key, *carry, F.col(text).alias("_text"), hit.alias("rule_hit"))
    scored = with_probabilities(scores(marked, key, F.when(~F.col("rule_hit"), F.col("_text")), model,
                                       list(carry) + ["rule_hit"]))
    one_hot = [F.lit(1.0 if l == "SPAM" else 0.0) for l in LABELS]
    return scored.select(
        key, *carry,
        F.when(F.col("rule_hit"), F.lit("SPAM")).otherwise(F.col("label")).alias("label"),
        F.when(F.col("rule_hit"), F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        *[F.when(F.col("rule_hit"), one_hot[i]).otherwise(F.col(PROBS[i])).alias(PROBS[i])
          for i in range(len(LABELS))],
        "rule_hit")


def rounded_prediction(pred: DataFrame, key: str = "review_id", carry: list[str] = ()) -> DataFrame:
    """Values rounded to 4 places (half to even); reliability from the unrounded confidence."""
    return pred.select(key, *carry, "label", F.bround("confidence", 4).alias("confidence"),
                       *[F.bround(p, 4).alias(p) for p in PROBS],
                       (F.col("confidence") >= RELIABLE).alias("is_reliable"), "rule_hit")


def score_for_drift(df: DataFrame, model: TermModel, key: str = "review_id", carry: list[str] = ()) -> DataFrame:
    """key, carry, prediction and unrounded confidence of the model, no rules; fallbacks without a model."""
    col = "text_clean" if "text_clean" in df.columns else "text"
    if not model.usable:
        return df.select(key, *carry, F.lit(UNKNOWN).alias("prediction"), F.lit(0.0).alias("confidence"))
    scored = scores(df, key, F.coalesce(F.col(col), F.lit("")), model, carry)
    # The carried columns may be named like the model's.
    named = scored.select(F.struct(key, *carry).alias("_row"), *[f"s{i}" for i in range(len(LABELS))])
    return with_probabilities(named).select("_row.*", F.col("label").alias("prediction"), "confidence")


def contributions(df: DataFrame, model: TermModel, key: str, carry: list[str] = ()) -> DataFrame:
    """key, carry, the ``predicted`` label of each text ``_t`` and its known ``terms`` (term, weight): each
    term's normalised weight times its coefficient for that label. Texts without known terms may be left out."""
    if model.n_terms <= BROADCAST_TERMS:
        shared, intercepts = df.sparkSession.sparkContext.broadcast(_lookup(model)), model.intercepts

        @F.arrow_udf("struct<predicted:string,terms:array<struct<term:string,weight:double>>>")
        def explain(lists: pa.Array) -> pa.Array:
            row, term, w, s = _weigh(lists, shared.value, intercepts)
            names, _, coefs = shared.value
            top = s.argmax(axis=0)
            items = pa.StructArray.from_arrays([names.take(pa.array(term)), pa.array(w * coefs[term, top[row]])], ["term", "weight"])
            ends = pa.array(np.searchsorted(row, np.arange(len(lists) + 1)), pa.int32())
            return pa.StructArray.from_arrays([pa.array([LABELS[i] for i in top], pa.string()), pa.ListArray.from_arrays(ends, items)],
                                              ["predicted", "terms"])

        return df.select(key, *carry, explain(terms(F.col("_t"))).alias("_e")).select(key, *carry, "_e.predicted", "_e.terms")
    w = weighted_terms(term_rows(df, key, F.col("_t"), list(carry)), model).filter(F.col("idf").isNotNull())
    per = Window.partitionBy(key)
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(per))
    s = [F.lit(model.intercepts[i]) + F.sum(F.col("w") * F.col(c)).over(per) / norm for i, c in enumerate(COEF)]
    rows = w.select(key, *carry, "term", (F.col("w") / norm).alias("w"), *COEF, top_label(s).alias("predicted"))
    coef = F.coalesce(*[F.when(F.col("predicted") == label, F.col(c)) for label, c in zip(LABELS, COEF)])
    return rows.groupBy(key, *carry, "predicted").agg(F.collect_list(F.struct("term", (F.col("w") * coef).alias("weight"))).alias("terms"))


def label_terms(df: DataFrame, model: TermModel, label: str, key: str = "review_id", text: str = "text_valid",
                verified: str = "verified", carry: list[str] = (), profile: str = "serve") -> DataFrame:
    """(key, carry..., term, contribution): the terms that speak for ``label`` in the texts predicted to have it."""
    live = df.filter(~rules.is_spam(F.col(text), F.col(verified), profile)).select(key, *carry, F.col(text).alias("_t"))
    found = contributions(live, model, key, carry).filter(F.col("predicted") == label)
    return found.select(key, *carry, F.inline(F.filter("terms", lambda t: t["weight"] > 0)).alias("term", "contribution"))


def explain_terms(df: DataFrame, model: TermModel, key: str = "review_id", text: str = "text_valid",
                  verified: str = "verified", top: int = 5, profile: str = "serve") -> DataFrame:
    """Top terms pushing the predicted class up (positive) and down (negative).

    Contribution = normalised TF-IDF weight times the predicted label's
    coefficient; at most ``top`` per direction, ties by term.
    """
    live = df.filter(~rules.is_spam(F.col(text), F.col(verified), profile)).select(key, F.col(text).alias("_t"))

    def strongest(direction: str, sign: int) -> Column:
        own = F.filter("terms", lambda t: t["weight"] * sign > 0)
        ordered = F.array_sort(F.transform(own, lambda t: F.struct((t["weight"] * -sign).alias("order"), t["term"].alias("term"))))
        return F.transform(F.slice(ordered, 1, top), lambda t, i: F.struct(
            F.lit(direction).alias("direction"), (i + 1).cast("int").alias("rank"), t["term"].alias("term"),
            F.bround(t["order"] * -sign, 4).alias("contribution")))

    return contributions(live, model, key).select(key, F.inline(F.concat(strongest("positive", 1), strongest("negative", -1))))

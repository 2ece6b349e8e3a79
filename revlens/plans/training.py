"""Training jobs: TF-IDF models, word-vector models, cross-validation and comparison.

All fits use train rows only; the TF-IDF vocabulary is refitted on exactly
the rows a model is fitted on. Every trained model is saved with MLlib
persistence and gets a run record appended to ``{out}/runs``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.functions.terms import terms
from revlens.operators import boosting
from revlens.operators import evaluation as ev
from revlens.operators import models as md
from revlens.operators import sampling as smp
from revlens.operators import scoring as sc
from revlens.operators import svm
from revlens.operators import tfidf as tf
from revlens.operators.vectorizer import TermVectorizerModel
from revlens.operators.wordvectors import fit_word_vectors
from revlens.plans import prepare
from revlens.session import copy_folder, work_path
from revlens.sources.tables import read_if_written, read_table

TFIDF_MODELS = ("tfidf_lr", "tfidf_svm", "tfidf_gbt")
DEFAULT_MODELS = ("tfidf_lr", "tfidf_svm", "tfidf_gbt", "w2v_lr")
PRED_COLUMNS = ["review_id", "label", "prediction", *md.PROBS]


# ---------------------------------------------------------------- features

def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.split_table(spark, data_dir).select("review_id", "split", "label", "text")


def tfidf_dataset(docs: DataFrame, fit_rows, max_features: int = tf.MAX_FEATURES):
    """Sparse TF-IDF features and class weights for ``docs``; vocabulary and weights
    come from the rows selected by the boolean column ``fit_rows``.

    Returns (features, vocabulary); features carry review_id, split, label,
    label_idx, weight (balanced, from the fitted rows) and features.
    """
    marked = docs.withColumn("_fit", fit_rows)
    fitted = marked.filter("_fit")
    vocab = tf.choose_vocabulary(tf.term_stats(fitted, terms(F.col("text"))), fitted.count(), max_features=max_features).persist()
    vectors = TermVectorizerModel.of(vocab).transform(marked.select("review_id", "split", "label", "_fit", "text")).drop("text")
    cw = smp.class_weights(fitted).select("label", F.col("weight"))
    feats = (md.with_label_index(vectors).join(F.broadcast(cw), "label", "left")
               .withColumn("weight", F.coalesce("weight", F.lit(1.0))).persist())
    return feats, vocab


# ---------------------------------------------------------------- fits

def _fit_predict(kind: str, feats: DataFrame, fit_rows, score_rows, C: float = 1.0,
                 gbt_rounds: int = 200, seed: int = md.SEED, out: str | None = None):
    """Predictions of a newly fitted model, which is saved under ``out`` if given."""
    train = feats.filter(fit_rows)
    test = feats.filter(score_rows)
    if kind == "tfidf_lr":
        model = md.fit_logistic(train, "weight", C, 1000)
        if out is not None:
            model.write().overwrite().save(out)
        return model, md.predict_logistic(model, test)
    if kind == "tfidf_svm":
        folded = smp.stratified_folds(train.drop("fold") if "fold" in train.columns else train, 3, seed=seed)
        model = svm.fit_calibrated_svm(folded, C)
        if out is not None:
            model.save(train.sparkSession, out)
        return model, md.label_from_probs(model.probabilities(test, md.PROBS))
    if kind == "tfidf_gbt":
        model = boosting.fit_boosted_trees(train, rounds=gbt_rounds)
        if out is not None:
            model.save(train.sparkSession, out)
        return model, md.label_from_probs(model.probabilities(test, md.PROBS))
    raise ValueError(f"unknown TF-IDF model {kind!r}; use one of {TFIDF_MODELS}")


def record_run(spark: SparkSession, out: str, model_name: str, metrics: dict, n_train: int,
                started: dt.datetime, imbalance: str, has_model: bool, cv: tuple | None = None,
                extra: dict | None = None, experiment: str = "revlens") -> str:
    run_id = uuid.uuid4().hex
    row = dict(run_id=run_id, experiment=experiment, run_name=model_name, model_tag=model_name, status="FINISHED",
               start_time=started, end_time=dt.datetime.now(dt.timezone.utc), imbalance=imbalance,
               n_train=int(n_train), accuracy=metrics.get("accuracy"), f1_weighted=metrics.get("f1_weighted"),
               f1_macro=metrics.get("f1_macro"), **{f"f1_{l.lower()}": metrics.get(f"f1_{l.lower()}") for l in LABELS},
               cv_f1_mean=cv[0] if cv else None, cv_f1_std=cv[1] if cv else None, has_model=has_model,
               params=str(extra or {}))
    schema = ("run_id STRING, experiment STRING, run_name STRING, model_tag STRING, status STRING, "
              "start_time TIMESTAMP, end_time TIMESTAMP, imbalance STRING, n_train BIGINT, accuracy DOUBLE, "
              "f1_weighted DOUBLE, f1_macro DOUBLE, f1_negatif DOUBLE, f1_neutre DOUBLE, f1_positif DOUBLE, "
              "f1_spam DOUBLE, cv_f1_mean DOUBLE, cv_f1_std DOUBLE, has_model BOOLEAN, params STRING")
    cols = [c.split()[0] for c in schema.split(", ")]
    spark.createDataFrame([tuple(row[c] for c in cols)], schema).write.mode("append").parquet(f"{out}/runs")
    return run_id


def train_tfidf_model(spark: SparkSession, data_dir: str, kind: str, out: str | None = None,
                      C: float = 1.0, gbt_rounds: int = 200, seed: int = md.SEED) -> DataFrame:
    """Fit one TF-IDF model on train rows, predict every test row, save and record it."""
    out = out or work_path(spark, kind)
    started = dt.datetime.now(dt.timezone.utc)
    feats, vocab = tfidf_dataset(_docs(spark, data_dir), F.col("split") == "train")
    _, preds = _fit_predict(kind, feats, F.col("split") == "train", F.col("split") == "test", C, gbt_rounds, seed,
                                f"{out}/model")
    table = prepare.write_table(preds.select(*PRED_COLUMNS), f"{out}/predictions")
    vocab.write.mode("overwrite").parquet(f"{out}/vocabulary")
    metrics = ev.metrics_row(table)
    record_run(spark, out, kind, metrics, feats.filter(F.col("split") == "train").count(), started,
                "class_weight", True, extra={"C": C, "seed": seed})
    feats.unpersist()
    return table


def train_tfidf_lr(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return train_tfidf_model(spark, data_dir, "tfidf_lr", out)


def train_tfidf_svm(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return train_tfidf_model(spark, data_dir, "tfidf_svm", out)


def train_tfidf_gbt(spark: SparkSession, data_dir: str, out: str | None = None, rounds: int = 200) -> DataFrame:
    return train_tfidf_model(spark, data_dir, "tfidf_gbt", out, gbt_rounds=rounds)


def publish_trained_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the TF-IDF logistic model and add it to a store that the scoring jobs read.

    The store, ``{out}/model_terms.parquet``, starts with the folder's published runs; later
    calls with the same ``out`` only append. The test reviews are then scored from the store,
    and these metrics go into the run record. Returns the rows of the new run.
    """
    out = out or work_path(spark, "published")
    store = f"{out}/model_terms.parquet"
    started = dt.datetime.now(dt.timezone.utc)
    docs = _docs(spark, data_dir)
    feats, vocab = tfidf_dataset(docs, F.col("split") == "train")
    train = feats.filter(F.col("split") == "train")
    model = md.fit_logistic(train, "weight", 1.0, 1000)
    run_id = uuid.uuid4().hex
    if read_if_written(spark, store) is None:
        read_table(spark, data_dir, "model_terms").write.parquet(store)
    sc.as_model_terms(model, vocab, run_id).write.mode("append").parquet(store)
    published = read_table(spark, out, "model_terms")
    test = docs.filter(F.col("split") == "test")
    scored = sc.predict(test, sc.load_term_model(published, run_id), text="text", verified=None) \
               .withColumnRenamed("label", "prediction").join(test.select("review_id", "label"), "review_id")
    table = prepare.write_table(scored.select(*PRED_COLUMNS), f"{out}/predictions-{run_id}")
    record_run(spark, out, "tfidf_lr", ev.metrics_row(table), train.count(), started, "class_weight", True,
                extra={"published_as": run_id})
    feats.unpersist()
    vocab.unpersist()
    return published.filter(F.col("run_id") == run_id)


def add_to_store(spark: SparkSession, data_dir: str, out: str, model_terms: DataFrame) -> None:
    """Append a model to ``{out}/model_terms.parquet``, which starts with the folder's published runs."""
    store = f"{out}/model_terms.parquet"
    if read_if_written(spark, store) is None:
        read_table(spark, data_dir, "model_terms").write.parquet(store)
    model_terms.write.mode("append").parquet(store)


def fit_published_layout(spark: SparkSession, data_dir: str, out: str, experiment: str) -> tuple[str, dict, DataFrame]:
    """Fit the TF-IDF logistic model anew, and write its test predictions and run record under ``out``.

    Returns the run's id and metrics, and the model as the rows that the scoring jobs read."""
    started = dt.datetime.now(dt.timezone.utc)
    is_train = F.col("split") == "train"
    feats, vocab = tfidf_dataset(_docs(spark, data_dir), is_train)
    model, preds = _fit_predict("tfidf_lr", feats, is_train, F.col("split") == "test")
    name = uuid.uuid4().hex
    table = prepare.write_table(preds.select(*PRED_COLUMNS), f"{out}/predictions-{name}")
    metrics = ev.metrics_row(table)
    run_id = record_run(spark, out, "tfidf_lr", metrics, feats.where(is_train).count(), started, "class_weight", True,
                        extra={"predictions": f"predictions-{name}"}, experiment=experiment)
    terms = sc.as_model_terms(model, prepare.write_table(vocab, f"{out}/vocabulary-{name}"), run_id)
    feats.unpersist()
    vocab.unpersist()
    return run_id, metrics, terms


def usable_corrections(feedback: DataFrame) -> DataFrame:
    """(text, label) of each distinct submission whose correction is exactly a label and whose
    cleaned text is long enough to learn from."""
    rows = feedback.distinct().where(F.col("correct").isin(*LABELS)).select("text", F.col("correct").alias("label"))
    return prepare.clean_rows(rows)


def retrain_with_feedback(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the TF-IDF logistic model with and without the users' corrections and keep the better one.

    Both are judged on the test reviews; corrections only ever join the training rows. Predictions
    and run records are written under ``out``, and the chosen model (the one without corrections on a
    tie) is added to the store ``{out}/model_terms.parquet`` that the scoring jobs read.
    """
    out = out or work_path(spark, "retrained")
    docs = _docs(spark, data_dir)
    lowest = docs.agg(F.least(F.min("review_id"), F.lit(0))).first()[0] or 0
    numbered = usable_corrections(read_table(spark, data_dir, "review_feedback")).select(
        (F.lit(lowest - 1) - F.monotonically_increasing_id()).alias("review_id"), F.lit("train").alias("split"), "label", "text")
    corrections = prepare.write_table(numbered, f"{out}/corrections")
    rows, models = [], []
    for name, table in (("reviews", docs), ("reviews_and_feedback", docs.unionByName(corrections))):
        started = dt.datetime.now(dt.timezone.utc)
        feats, vocab = tfidf_dataset(table, F.col("split") == "train")
        model, preds = _fit_predict("tfidf_lr", feats, F.col("split") == "train", F.col("split") == "test")
        metrics = ev.metrics_row(prepare.write_table(preds.select(*PRED_COLUMNS), f"{out}/predictions-{name}"))
        n_train = feats.where(F.col("split") == "train").count()
        run_id = record_run(spark, out, f"tfidf_lr_{name}", metrics, n_train, started, "class_weight", True, extra={"rows": name})
        rows.append((name, n_train, metrics["rows"], metrics["accuracy"], metrics["f1_weighted"], metrics["f1_macro"]))
        models.append(sc.as_model_terms(model, prepare.write_table(vocab, f"{out}/vocabulary-{name}"), run_id))
        feats.unpersist()
        vocab.unpersist()
    best = int(rows[1][4] > rows[0][4])
    add_to_store(spark, data_dir, out, models[best])
    return spark.createDataFrame([(*row, i == best) for i, row in enumerate(rows)],
                                 "fit STRING, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, f1_weighted DOUBLE, f1_macro DOUBLE, chosen BOOLEAN")


def calibrate_svm_scores(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Calibrated one-vs-rest SVM probabilities of every test review."""
    feats, _ = tfidf_dataset(_docs(spark, data_dir), F.col("split") == "train")
    train = smp.stratified_folds(feats.filter(F.col("split") == "train"), 3)
    probs = svm.fit_calibrated_svm(train, C).probabilities(feats.filter(F.col("split") == "test"), md.PROBS)
    return probs.select("review_id", *md.PROBS)


def cross_validate(spark: SparkSession, data_dir: str, model: str = "tfidf_lr", folds: int = 3,
                   C: float = 1.0, gbt_rounds: int = 200) -> DataFrame:
    """Weighted F1 per fold, with the vocabulary refitted on the other folds each time."""
    if model not in TFIDF_MODELS:
        raise ValueError(f"cross-validation covers TF-IDF models only: {TFIDF_MODELS}")
    train = smp.stratified_folds(_docs(spark, data_dir).filter(F.col("split") == "train"), folds)
    train = prepare.write_table(train, work_path(spark, "cv-folds"))

    def score(f: int) -> float:
        feats, _ = tfidf_dataset(train, F.col("fold") != f)
        _, preds = _fit_predict(model, feats, F.col("_fit"), ~F.col("_fit"), C, gbt_rounds)
        f1 = float(ev.metrics_row(preds)["f1_weighted"])
        feats.unpersist()
        return f1

    with ThreadPool(folds) as pool:
        scores = pool.map(score, range(folds))
    mean = sum(scores) / len(scores)
    std = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5
    return spark.createDataFrame([(model, f, s, mean, std) for f, s in enumerate(scores)],
                                 "model_name STRING, fold INT, f1_weighted DOUBLE, cv_mean DOUBLE, cv_std DOUBLE")


# ---------------------------------------------------------------- vocabulary and vectors

def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    from revlens.operators import reviews as rv

    raw = rv.distinct_reviews(prepare.raw_reviews(spark, data_dir), ["text"])
    return tf.ngram_terms(raw)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _docs(spark, data_dir).filter(F.col("split") == "train")
    return tf.choose_vocabulary(tf.term_stats(train, terms(F.col("text"))), train.count()).drop("index")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir)
    train = docs.filter(F.col("split") == "train")
    vocab = tf.choose_vocabulary(tf.term_stats(train, terms(F.col("text"))), train.count()).persist()
    vector = F.unwrap_udt("features")
    weights = TermVectorizerModel.of(vocab).transform(docs).select(
        "review_id", F.inline(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("weight"))).alias("index", "weight"))
    return weights.join(F.broadcast(vocab.select("index", "term")), "index").select("review_id", "term", "weight")


def word2vec_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _docs(spark, data_dir).filter(F.col("split") == "train")
    return fit_word_vectors(train)


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir)
    vectors = fit_word_vectors(docs.filter(F.col("split") == "train")).persist()
    return md.mean_word_vectors(docs, vectors)


# ---------------------------------------------------------------- word vectors + SMOTE

def _w2v_predictions(docs: DataFrame, fit_rows, score_rows, C: float = 1.0, seed: int = md.SEED,
                     out: str | None = None):
    from revlens.operators.neighbors import smote

    train = docs.filter(fit_rows)
    vectors = fit_word_vectors(train, seed=seed).persist()
    emb = md.mean_word_vectors(docs, vectors).join(docs.select("review_id", "label", "_fit", "_score"), "review_id")
    emb = emb.persist()
    train_emb = emb.filter("_fit").select(F.col("review_id").alias("vec_id"), "label", "embedding")
    before = {r["label"]: r["count"] for r in train_emb.groupBy("label").count().collect()}
    grown = smote(train_emb, seed=seed).persist()
    after = {r["label"]: r["count"] for r in grown.groupBy("label").count().collect()}
    from pyspark.ml.functions import array_to_vector
    data = md.with_label_index(grown).select(array_to_vector("embedding").alias("features"), "label_idx")
    model = md.fit_logistic(data, None, C, 1000)
    test = emb.filter("_score").select("review_id", "label", array_to_vector("embedding").alias("features"))
    preds = md.predict_logistic(model, test)
    if out is not None:
        vectors.write.mode("overwrite").parquet(f"{out}/word_vectors")
        model.write().overwrite().save(f"{out}/model")
    return preds, before, after


def train_w2v_lr(spark: SparkSession, data_dir: str, out: str | None = None, seed: int = md.SEED) -> DataFrame:
    """Mean word vectors, SMOTE on train rows only, logistic regression; test predictions."""
    out = out or work_path(spark, "w2v_lr")
    started = dt.datetime.now(dt.timezone.utc)
    docs = _docs(spark, data_dir).withColumn("_fit", F.col("split") == "train") \
                                 .withColumn("_score", F.col("split") == "test")
    preds, before, after = _w2v_predictions(docs, F.col("_fit"), F.col("_score"), seed=seed, out=out)
    table = prepare.write_table(preds.select(*PRED_COLUMNS), f"{out}/predictions")
    record_run(spark, out, "w2v_lr", ev.metrics_row(table), sum(after.values()), started, "smote", True,
                extra={"before": before, "after": after})
    return table


# ---------------------------------------------------------------- comparison

def train_and_compare(spark: SparkSession, data_dir: str, models=DEFAULT_MODELS, out: str | None = None,
                      seed: int = md.SEED) -> DataFrame:
    """Train each chosen model on train rows, evaluate on test rows, keep the best.

    Writes every model's predictions, run record and confusion matrix under
    ``out``. The best model's folder is copied to a new one, which ``{out}/serving`` names.
    """
    out = out or work_path(spark, "compare")
    trainers = {"tfidf_lr": train_tfidf_lr, "tfidf_svm": train_tfidf_svm, "tfidf_gbt": train_tfidf_gbt,
                "w2v_lr": train_w2v_lr}
    _docs(spark, data_dir)  # writes the split once, before the models share it

    def train(name: str) -> dict:
        preds = trainers[name](spark, data_dir, out=f"{out}/{name}")
        ev.confusion_matrix(preds).write.mode("overwrite").parquet(f"{out}/{name}/confusion")
        return ev.metrics_row(preds)

    def validate(name: str) -> tuple:
        if name not in TFIDF_MODELS:
            return None, None
        folds = cross_validate(spark, data_dir, name).first()
        return folds["cv_mean"], folds["cv_std"]

    chosen, rows = [name for name in models if name in trainers], []
    with ThreadPool(max(1, 2 * len(chosen))) as pool:
        started = [(name, pool.apply_async(train, [name]), pool.apply_async(validate, [name])) for name in chosen]
        for name, metrics, cv in started:
            try:
                rows.append((name, metrics.get(), cv.get()))
            except Exception as exc:  # a failing model is left out of the comparison
                print(f"model {name} failed: {type(exc).__name__}: {exc}")
    if not rows:
        raise RuntimeError("every model failed to train")
    best = max(range(len(rows)), key=lambda i: (rows[i][1]["f1_weighted"], -i))
    served = f"{out}/served-{uuid.uuid4().hex[:12]}"
    copy_folder(spark, f"{out}/{rows[best][0]}", served)
    spark.createDataFrame([(rows[best][0], served)], "model_name STRING, path STRING") \
         .write.mode("overwrite").parquet(f"{out}/serving")
    result = [(name, m["accuracy"], m["f1_weighted"], m["f1_macro"], m.get("f1_negatif"), m.get("f1_neutre"),
               m.get("f1_positif"), m.get("f1_spam"), cv[0], cv[1], i == best)
              for i, (name, m, cv) in enumerate(rows)]
    return spark.createDataFrame(result, "model_name STRING, accuracy DOUBLE, f1_weighted DOUBLE, f1_macro DOUBLE, "
                                         "f1_negatif DOUBLE, f1_neutre DOUBLE, f1_positif DOUBLE, f1_spam DOUBLE, "
                                         "cv_f1_mean DOUBLE, cv_f1_std DOUBLE, is_best BOOLEAN")

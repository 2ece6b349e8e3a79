"""Score texts for toxicity with averaged character n-gram embeddings.

A word is the mean of its character n-gram vectors. The vectors of a text's worst words are
averaged and go to a linear softmax over two classes; vectors and classifier are trained
together. Only the worst words count, so a few insults tell in a text of any length.
Misspelt words share most n-grams with the words they come from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.textblocks import INVERSE, IS_SPACE, LOWER_VALUES, U64, chunks, mix, powers, prefix_sums, span_hashes

GRAMS = (3, 4, 5, 6, 8)
BUCKETS = 1 << 18
WORST_WORDS = 3
DIMENSIONS = 8
SAMPLE_PER_CLASS = 1500
STEPS = 60
THRESHOLD = 0.3

VALUES = LOWER_VALUES.copy()
VALUES[IS_SPACE] = LOWER_VALUES[32]


def word_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts and their n-grams.

    Returns the first word of each text (one more at the end), a hash of each word, and the
    bucket and word of each n-gram. N-grams are of bytes and reach one byte beyond the word on
    both sides, so they know where it begins and ends.
    """
    codes = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = IS_SPACE[codes]
    begins = np.flatnonzero(space[:-1] & ~space[1:])  # the space before each word
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 2
    first = np.searchsorted(begins, np.cumsum([0] + [len(t) + 1 for t in texts]))
    word_at = np.cumsum(np.r_[False, space[:-1] & ~space[1:]]) - 1  # of a character inside a word
    sums = prefix_sums(VALUES[codes])
    buckets, words = [], []
    for n in GRAMS:
        m = len(codes) - n + 1
        if m <= 0:
            continue
        inner = space[1:m + 1].copy()  # no white space between the first and the last character
        for k in range(2, n - 1):
            inner |= space[k:m + k]
        at = np.flatnonzero(~inner)
        h = mix((sums[at + n] - sums[at]) * powers(INVERSE, len(codes))[at] + U64(n))
        buckets.append((h & U64(BUCKETS - 1)).astype(np.int32))
        words.append(word_at[at + 1].astype(np.int32))
    empty = np.zeros(0, np.int32)
    return first, span_hashes(sums, begins, ends), np.concatenate(buckets or [empty]), np.concatenate(words or [empty])


def worst_words(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the highest scores of each text, a row per text, -1 where it has fewer words.
    Equal scores are taken in text order."""
    n = len(first) - 1
    found = np.full((n, WORST_WORDS), -1)
    full = np.flatnonzero(first[1:] > first[:-1])
    if not len(full):
        return found
    rest, owner = scores.copy(), np.repeat(np.arange(n), np.diff(first))
    best = np.full(n, -np.inf)
    for k in range(WORST_WORDS):
        best[full] = np.maximum.reduceat(rest, first[full])
        hits = np.flatnonzero((rest == best[owner]) & (rest > -np.inf))
        found[owner[hits][::-1], k] = hits[::-1]
        rest[found[found[:, k] >= 0, k]] = -np.inf
    return found


def mean_of(scores: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Mean score of the positions in each row; nan for a row without any."""
    some = found >= 0
    total = np.where(some, scores[np.maximum(found, 0)] if len(scores) else 0.0, 0.0).sum(axis=1)
    return np.where(some.any(axis=1), total / np.maximum(some.sum(axis=1), 1), np.nan)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """``weights``: each n-gram vector projected on the classifier, all that scoring needs."""

    weights: np.ndarray
    scale: float
    offset: float
    empty: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        first, hashes, buckets, words = word_grams(texts)
        totals = np.bincount(words, self.weights[buckets], minlength=len(hashes))
        scores = totals / np.maximum(np.bincount(words, minlength=len(hashes)), 1)
        worst = mean_of(scores, worst_words(scores, first))
        return np.where(np.isnan(worst), self.empty, logistic(self.scale * worst + self.offset))


class Lexicon:
    """Distinct words of the training texts with their n-grams, and each text as word numbers."""

    def __init__(self, texts: list[bytes]):
        hashes, counts, buckets, tokens, first = [], [], [], [], [np.zeros(1, np.int64)]
        for _, chunk in chunks(texts):
            starts, own, grams, words = word_grams(chunk)
            kinds, at = np.unique(own, return_index=True)
            number = np.full(len(own), -1)
            number[at] = np.arange(len(at))
            keep = number[words] >= 0
            order = np.argsort(number[words[keep]], kind="stable")
            hashes.append(kinds)
            counts.append(np.bincount(number[words[keep]], minlength=len(kinds)))
            buckets.append(grams[keep][order])
            tokens.append(own)
            first.append(starts[1:] + first[-1][-1])
        each, counts = np.concatenate(hashes), np.concatenate(counts)
        kinds, at = np.unique(each, return_index=True)
        begin = np.cumsum(np.r_[0, counts])
        self.first, self.counts = np.concatenate(first), counts[at]
        self.buckets = np.concatenate(buckets)[ranges(begin[at], self.counts)]
        self.begin = np.cumsum(np.r_[0, self.counts])
        self.tokens = np.searchsorted(kinds, np.concatenate(tokens))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.buckets], dtype=np.float64)])
        return ((sums[self.begin[1:]] - sums[self.begin[:-1]]) / np.maximum(self.counts, 1))[self.tokens]


def ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... for each begin and length, joined."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - (ends - lengths), lengths)


def fit(texts: list[bytes], labels: np.ndarray, base_rate: float, steps: int = STEPS, seed: int = 5) -> ToxicityModel:
    """Train n-gram vectors and classifier together on whole texts.

    Every step takes the worst words of each text and moves vectors and classifier along the
    gradient of the class-balanced logistic loss (Adagrad). Vectors start from each n-gram's
    log-odds, so that the first choice of words is already telling. With one label only, every
    text gets ``base_rate``.
    """
    if len(set(labels.tolist())) < 2:
        offset = float(np.log((base_rate + 1e-9) / (1 - base_rate + 1e-9)))
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, offset, base_rate)
    words = Lexicon(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    seen = np.zeros((2, BUCKETS))
    for text in range(len(texts)):
        own = np.unique(words.tokens[words.first[text]:words.first[text + 1]])
        # A stem with many endings in one text counts for each; repeats of a word do not.
        seen[labels[text]] += np.bincount(words.buckets[ranges(words.begin[own], words.counts[own])], minlength=BUCKETS)
    n0, n1 = int((labels == 0).sum()), int((labels == 1).sum())
    odds = np.log((seen[1] + 0.5) / (n1 + 1)) - np.log((seen[0] + 0.5) / (n0 + 1))
    odds[seen.sum(axis=0) < 3] = 0
    rng = np.random.default_rng(seed)
    out = rng.normal(0, 1, DIMENSIONS)
    out /= np.linalg.norm(out)
    vectors = np.outer(odds, out) + rng.normal(0, 0.01, (BUCKETS, DIMENSIONS))
    bias, vector_steps, out_steps, bias_step = -2.0, np.full(BUCKETS, 1e-4), np.full(DIMENSIONS, 1e-2), 1e-2
    share = np.where(labels == 1, 0.5 / n1, 0.5 / n0)
    for _ in range(steps):
        scores = words.scores(vectors @ out)
        found = worst_words(scores, words.first)
        worst = mean_of(scores, found)
        error = np.where(np.isnan(worst), 0.0, share * (logistic(np.nan_to_num(worst) + bias) - labels))
        used = found[found >= 0]
        kinds = words.tokens[used]
        each = error[owner[used]] / (found >= 0).sum(axis=1)[owner[used]] / np.maximum(words.counts[kinds], 1)
        grams = words.buckets[ranges(words.begin[kinds], words.counts[kinds])]
        pull = np.bincount(grams, np.repeat(each, words.counts[kinds]), minlength=BUCKETS)
        out_pull, touched = pull @ vectors, np.flatnonzero(pull)
        vector_steps[touched] += pull[touched] ** 2
        vectors[touched] -= 0.5 * np.outer(pull[touched] / np.sqrt(vector_steps[touched]), out)
        out_steps += out_pull ** 2
        out -= 0.05 * out_pull / np.sqrt(out_steps)
        bias_step += error.sum() ** 2
        bias -= 0.05 * error.sum() / np.sqrt(bias_step)
    weights = (vectors @ out).astype(np.float32)
    scores = words.scores(weights)
    worst = mean_of(scores, worst_words(scores, words.first))
    some = ~np.isnan(worst)
    return ToxicityModel(weights, *calibrate(worst[some], labels[some]), base_rate)


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on one score, lightly regularised (Newton steps)."""
    a, b = 1.0, -float(np.mean(x))
    for _ in range(50):
        p = logistic(a * x + b)
        w = p * (1 - p) + 1e-9
        g = np.array([((p - y) * x).sum() + 0.01 * a, (p - y).sum()])
        h = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(h, g)
        a, b = a - float(np.clip(step[0], -2, 2)), b - float(np.clip(step[1], -2, 2))
    return max(a, 0.0), b


def fit_on(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
           per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each label, chosen by hash of the key.

    The sample is drawn from the labels, so only its few keys meet the texts. Labels other than 0
    and 1 and labels without a document teach nothing; a null text is empty."""
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1) and key is not null")
    counted = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    chosen = marked.withColumn("h", F.xxhash64("key"))
    chosen = chosen.where("label = 0").orderBy("h", "key").limit(per_class).union(chosen.where("label = 1").orderBy("h", "key").limit(per_class))
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = sorted(texts.join(F.broadcast(chosen), "key").select("h", "text", "label").collect())
    base_rate = counted.get(1, 0) / max(1, sum(counted.values()))
    return fit([r["text"].encode() for r in sample], np.array([r["label"] for r in sample], int), base_rate)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to every row; such a column is replaced.
    A null or blank text gets the share of toxic texts among the labelled ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [shared.value.scores(chunk) for _, chunk in chunks(batch)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return documents.withColumn("score", score(F.col(text)))


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to a fold, by checksum of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(in_fold("doc_id", 4, 2), F.lit(False))
    model = fit_on(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

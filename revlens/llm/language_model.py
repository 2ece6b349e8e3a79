"""Score texts with a smoothed n-gram language model learnt from the corpus.

The model is a weighted backoff automaton. Its states are contexts seen in training; an
arc consumes a word that followed the context, and a failure arc leads to the next
shorter context at the price of a backoff weight. A text is read once from left to right
and its log-probabilities are summed up.

The automaton of a whole corpus fits nowhere, so texts lie in blocks of bounded size.
Each block reports its n-grams, hash buckets add up the counts of all blocks, and every
block gets back the counts of exactly the n-grams it asked for: the part of the automaton
that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.textblocks import U64, Block, bucket_order, exact_keys, mix, text_blocks

ORDER = 3
DISCOUNT = 0.75
BLOCK_BYTES = 12 << 20
END_WORD = U64(0x5BD1E9955BD1E995)
PAIR = U64(0x9E3779B97F4A7C15)
LOW = U64(0xFFFFFFFF)


class Grams:
    """N-grams of one block of documents, by order."""

    def __init__(self, rows: pd.DataFrame, n_buckets: int, order: int):
        self.block, self.n_buckets = Block(rows), n_buckets
        words, first = self.block.words(lower=True)
        self.first = first + np.arange(len(first))  # each text has one end more
        self.words = np.insert(words, first[1:], END_WORD)
        self.learn = np.repeat(rows["train"].to_numpy(bool)[self.block.order], np.diff(self.first))
        place = np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))
        self.levels = []
        gram, context = self.words, np.zeros(len(self.words), U64)
        for n in range(1, order + 1):
            if n > 1:  # the context is the (n-1)-gram that ends one word earlier
                context = np.r_[U64(0), gram[:-1]]
                gram = mix(context * PAIR + self.words + U64(n))
            at = np.flatnonzero(place >= n - 1)
            kinds, which = np.unique(gram[at], return_inverse=True)
            counts = np.bincount(which, self.learn[at], minlength=len(kinds)).astype(np.uint32)
            one = np.zeros(len(kinds), np.int64)
            one[which] = at
            before = context[one] if n > 1 else kinds
            order_, buckets, cuts = bucket_order(before, n_buckets)
            self.levels.append((at, which, kinds, counts, before, order_, buckets, cuts))

    def questions(self) -> pd.DataFrame:
        """What each bucket is asked for. Words go as 64-bit hashes; words after a context, which few
        others follow, as 32-bit ones. Every bucket is asked for words, if only for its totals."""
        asked = set(self.levels[0][6].tolist())
        found = [(b, 1, b"", b"", b"", b"") for b in range(self.n_buckets) if b not in asked]
        for n, (_, _, kinds, counts, before, order, buckets, cuts) in enumerate(self.levels, 1):
            for b, lo, hi in zip(buckets, cuts, cuts[1:]):
                own = order[lo:hi]
                ahead = before[own]
                new = np.flatnonzero(np.r_[True, ahead[1:] != ahead[:-1]])
                found.append((int(b), n, (kinds[own] if n == 1 else (kinds[own] & LOW).astype(np.uint32)).tobytes(), counts[own].tobytes(), ahead[new].tobytes() if n > 1 else b"",
                              np.diff(np.r_[new, len(own)]).astype(np.uint32).tobytes() if n > 1 else b""))
        return pd.DataFrame(found, columns=["bucket", "n", "grams", "counts", "contexts", "runs"])


def add_up(rows: pd.DataFrame) -> tuple[list[tuple[bytes, bytes, bytes]], int, int]:
    """Counts over all blocks of the n-grams of one order in one bucket, for each asking block:
    of its n-grams, then of its contexts (words that followed, and how many different ones).
    Also the sum of all counts and the number of different n-grams seen in training."""
    if rows["n"].iloc[0] == 1:
        grams = [np.frombuffer(g, U64) for g in rows["grams"]]
    else:
        grams = [mix(np.repeat(np.frombuffer(c, U64), np.frombuffer(r, np.uint32)) * PAIR + np.frombuffer(g, np.uint32))
                 for g, c, r in zip(rows["grams"], rows["contexts"], rows["runs"])]
    kinds, which = np.unique(np.concatenate(grams), return_inverse=True)
    count = np.bincount(which, np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]]), minlength=len(kinds))
    contexts = [np.frombuffer(c, U64) for c in rows["contexts"]]
    runs = [np.frombuffer(r, np.uint32) for r in rows["runs"]]
    before = np.concatenate(contexts)
    total = different = heads = np.zeros(0)
    if len(before):
        heads, head = np.unique(before, return_inverse=True)
        owner = np.zeros(len(kinds), np.int64)
        owner[which] = np.repeat(head, np.concatenate(runs))
        total = np.bincount(owner, count, minlength=len(heads))
        different = np.bincount(owner, count > 0, minlength=len(heads))
    cuts, out = np.cumsum([0] + [len(g) for g in grams]), []
    for lo, hi, own in zip(cuts, cuts[1:], contexts):
        at = np.searchsorted(heads, own) if len(own) else np.zeros(0, np.int64)
        out.append((count[which[lo:hi]].astype(np.uint32).tobytes(), total[at].astype(np.int64).tobytes(), different[at].astype(np.uint32).tobytes()))
    return out, int(count.sum()), int(np.count_nonzero(count))


class Automaton:
    """The states and arcs that one block of texts can reach, with their log10 weights."""

    def __init__(self, grams: Grams, answers: dict[tuple[int, int], tuple], tokens: int, kinds: int, discount: float):
        self.grams, self.tokens = grams, tokens
        words = grams.words
        self.known = self.counts(1, answers)[0][grams.levels[0][1]]
        self.base = np.log10((self.known + 0.5) / (tokens + 0.5 * (kinds + 1)))
        # log-probability of the arc that each word takes from the longest known context
        self.score = self.base.copy()
        for n in range(2, len(grams.levels) + 1):
            at, which = grams.levels[n - 1][:2]
            count, total, different = (x[which] for x in self.counts(n, answers))
            state = total > 0  # the context was seen in training; otherwise reading goes on in the shorter one
            total = np.maximum(total, 1)
            failure = discount * different / total
            taken = np.maximum(count - discount, 0) / total + failure * 10 ** self.score[at]
            followed = np.where(count > 0, np.log10(np.maximum(taken, 1e-300)), np.log10(np.maximum(failure, 1e-300)) + self.score[at])
            self.score[at] = np.where(state, followed, self.score[at])
        assert len(self.score) == len(words)

    def counts(self, n: int, answers: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, _, kinds, _, before, order, buckets, cuts = self.grams.levels[n - 1]
        count, total, different = np.zeros(len(kinds)), np.zeros(len(kinds)), np.zeros(len(kinds))
        for b, lo, hi in zip(buckets, cuts, cuts[1:]):
            own = order[lo:hi]
            counted, totals, kinds_after = answers[int(b), n]
            count[own] = np.frombuffer(counted, np.uint32)
            if n > 1:
                ahead = before[own]
                run = np.cumsum(np.r_[True, ahead[1:] != ahead[:-1]]) - 1
                total[own] = np.frombuffer(totals, np.int64)[run]
                different[own] = np.frombuffer(kinds_after, np.uint32)[run]
        return count, total, different

    def texts(self) -> pd.DataFrame:
        first = self.grams.first
        each = lambda values: np.diff(np.r_[0.0, np.cumsum(values)][first])
        return pd.DataFrame({
            "key": pd.Series(self.grams.block.keys, dtype=object), "n_tokens": np.diff(first), "n_known": each(self.known > 0).round().astype(np.int64),
            "train_tokens": self.tokens, "base_score": each(self.base), "score": each(self.score)})


def score_texts(documents: DataFrame, train, key: str = "doc_id", text: str = "text", order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """log10 probability of every text under a model of the texts where ``train`` (a column) is true.

    Words are separated by ASCII white space, A-Z folded; each text ends with an end token that
    counts as one. Single words have additive smoothing (one half each, one unknown word);
    longer n-grams have absolute discounting, interpolated with the shorter ones, so the
    probabilities of all words after any context add up to one. One row per input row:
    the key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words only) and ``score``. A null text is empty: only its end is scored. A null
    ``train`` is false. Rows with equal keys are scored separately. Other columns are left out.
    """
    rows = exact_keys(documents.withColumn("train", F.coalesce(train, F.lit(False))), key)
    blocks, n = text_blocks(rows, key, text, BLOCK_BYTES, ["train"])

    def ask(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return Grams(rows, n, order).questions().assign(block=block[0])

    def count(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counted, tokens, kinds = add_up(rows)
        return pd.DataFrame(counted, columns=["counts", "totals", "different"]).assign(
            tokens=tokens, kinds=kinds, block=rows["block"].to_numpy(), bucket=bucket[0], n=bucket[1])

    def read(block: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = {(b, m): (c, t, d) for b, m, c, t, d in answers[["bucket", "n", "counts", "totals", "different"]].itertuples(index=False)}
        single = answers[answers["n"] == 1]
        return Automaton(Grams(rows, n, order), found, int(single["tokens"].sum()), int(single["kinds"].sum()), discount).texts()

    asked = blocks.groupBy("block").applyInPandas(ask, "bucket int, n int, grams binary, counts binary, contexts binary, runs binary, block int")
    counted = asked.groupBy("bucket", "n").applyInPandas(count, "counts binary, totals binary, different binary, tokens long, kinds long, block int, bucket int, n int")
    return (
        blocks.groupBy("block").cogroup(counted.groupBy("block"))
        .applyInPandas(read, "key string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumn("key", F.col("key").cast(documents.schema[key].dataType)).withColumnRenamed("key", key))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model of four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    return score_texts(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

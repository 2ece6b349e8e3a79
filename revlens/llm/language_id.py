"""Tell the language of texts by how well byte trees of each language compress them.

For every language a tree holds which bytes followed each context of up to four bytes in
its training texts. The trees are then frozen, and a text is charged the exact code length
of its bytes under prediction by partial matching: a byte unknown after the longest known
context costs an escape to the next shorter one, where the bytes already ruled out are
excluded. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.textblocks import U64, chunks
from revlens.llm.toxicity import in_fold

ORDER = 4
TRAINING_BYTES = 2 << 20
UNDETERMINED = "und"
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``order`` bytes before it as one integer, and where each
    text begins (one more at the end). A-Z count as a-z; before a text stand spaces."""
    pad = b" " * order
    codes = FOLD[np.frombuffer(pad + pad.join(texts), np.uint8)].astype(U64)
    packed = np.zeros(len(codes) - order, U64)
    for k in range(order + 1):
        packed = packed << U64(8) | codes[k:k + len(packed)]
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(np.r_[0, lengths])
    inside = np.arange(first[-1]) + np.repeat(np.arange(len(texts)) * order, lengths)
    return packed[inside], first


def place(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, -1 if it is absent."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


@dataclass
class Level:
    """All contexts of one length: which bytes follow them how often."""

    pairs: np.ndarray      # context and byte as one integer, sorted
    counts: np.ndarray     # of each pair
    contexts: np.ndarray   # sorted
    total: np.ndarray      # bytes seen after each context
    kinds: np.ndarray      # distinct ones
    excluded: np.ndarray   # total of these kinds after the context that is one byte shorter


class ByteTree:
    """Frozen statistics of one language."""

    def __init__(self, packed: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[Level] = []
        for k in range(order + 1):
            keys = packed & U64((1 << 8 * (k + 1)) - 1)
            pairs, at = np.unique(keys, return_inverse=True)
            number = np.bincount(at, counts).astype(np.int64)
            contexts, node = np.unique(pairs >> U64(8), return_inverse=True)
            excluded = np.zeros(len(contexts), np.int64)
            if k:
                shorter = self.levels[-1]
                also = shorter.counts[place(shorter.pairs, pairs & U64((1 << 8 * k) - 1))]
                excluded = np.bincount(node, also).astype(np.int64)
            self.levels.append(Level(pairs, number, contexts, np.bincount(node, number).astype(np.int64), np.bincount(node), excluded))

    def code_lengths(self, packed: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each integer costs after the bytes before it."""
        bits = np.zeros(len(packed))
        left = np.arange(len(packed))
        seen, kinds = np.zeros(len(packed), np.int64), np.zeros(len(packed), np.int64)  # ruled out by longer contexts
        for k in reversed(range(len(self.levels))):
            level, keys = self.levels[k], packed[left] & U64((1 << 8 * (k + 1)) - 1)
            node = place(level.contexts, keys >> U64(8))
            known = node >= 0
            fresh = np.where(known, level.kinds[node] - kinds, 0)
            room = np.where(known, level.total[node] - seen, 0) + fresh
            pair = np.full(len(left), -1)
            pair[known] = place(level.pairs, keys[known])
            hit = pair >= 0
            weight = np.where(hit, level.counts[pair], fresh)
            priced = room > 0
            bits[left[priced]] += np.log2(room[priced]) - np.log2(weight[priced])
            seen, kinds = np.where(known, level.excluded[node], seen)[~hit], np.where(known, level.kinds[node], kinds)[~hit]
            left = left[~hit]
        bits[left] += np.log2(256 - kinds)
        return bits


@dataclass
class LanguageModel:
    """One tree for each language, in the order of their names."""

    languages: list[str]
    trees: list[ByteTree]
    order: int

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text (row) under each language (column)."""
        packed, first = grams(texts, self.order)
        kinds, at = np.unique(packed, return_inverse=True)
        bits = np.empty((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees):
            sums = np.r_[0.0, np.cumsum(tree.code_lengths(kinds)[at])]
            bits[:, column] = sums[first[1:]] - sums[first[:-1]]
        return bits


def fit_languages(documents: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER,
                  training_bytes: int = TRAINING_BYTES) -> LanguageModel:
    """Count the bytes after each context in about ``training_bytes`` of whole texts of every language.

    Texts are drawn by a hash of their content, so the same texts are chosen whatever their order.
    Rows without a language or text teach nothing."""
    rows = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text != ''")
    sizes = {r["lang"]: r["bytes"] for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    if not sizes:
        return LanguageModel([], [], order)
    share = F.create_map(*[F.lit(v) for lang, size in sizes.items() for v in (lang, min(1.0, training_bytes / size))])
    drawn = rows.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for _, part in chunks(texts):
                    kinds, n = np.unique(grams(part, order)[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": kinds.astype(np.int64), "n": n})

    found = drawn.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    trees = {name: ByteTree(part["gram"].to_numpy().astype(U64), part["n"].to_numpy(), order) for name, part in found.groupby("lang")}
    return LanguageModel(sorted(trees), [trees[name] for name in sorted(trees)], order)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced.

    ``score`` is the probability of the language if all are equally likely beforehand. A text that
    is null, empty or without a letter is ``und`` with score 0, and so is every text if no language
    was learnt. On a tie the first name in alphabetical order wins. Texts of any length are read whole."""
    if not model.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            bits = np.concatenate([shared.value.text_bits(part) for _, part in chunks(batch)] or [np.zeros((0, len(names)))])
            best = bits.argmin(axis=1) if len(bits) else np.zeros(0, int)
            margin = bits - bits[np.arange(len(bits)), best][:, None]
            yield pd.DataFrame({"lang": names[best], "score": 1 / np.exp2(-np.minimum(margin, 1000)).sum(axis=1)})

    judged = documents.withColumn("_judged", judge(F.col(text)))
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return judged.withColumns({
        "lang_pred": F.when(lettered, F.col("_judged.lang")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("_judged.score")).otherwise(0.0)}).drop("_judged")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(in_fold("doc_id", 4, 2), F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")

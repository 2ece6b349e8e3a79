"""Remove passages of words that occur more than once in the corpus.

Reference blocks of consecutive words, cut at fixed distances in every document, are
indexed; every rolling window of the same size probes them. Any repeated passage holds a
whole reference block, so only text around blocks with a second occurrence is examined
further: all longer windows around them are compared, which extends each hit to the
maximal repeat.

Texts lie in blocks of bounded size. Each block tells every hash bucket the windows it has,
once each, and gets one bit back for each, so a passage with any number of copies
costs a bucket no more than one entry for each block of texts.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.textblocks import U64, Block, bucket_order, covered, exact_keys, pack_bits, room_left, text_blocks, unpack_bits, window_hashes

PASSAGE_WORDS = 35
LOW = U64(0xFFFFFFFF)


class Passages:
    """Windows of one block of documents."""

    def __init__(self, rows: pd.DataFrame, n_buckets: int, length: int):
        self.block, self.n_buckets, self.length = Block(rows), n_buckets, length
        self.anchor = (length + 1) // 2
        self.words, self.first = self.block.words()
        self.room = room_left(self.first)

    def hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of n words that lie in one document."""
        starts = np.flatnonzero(self.room >= n)
        return starts, window_hashes(self.words, n)[starts] if len(starts) else np.zeros(0, U64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Probes, then reference blocks: their starts, hashes and bucket order."""
        starts, probes = self.hashes(self.anchor)
        owner = np.repeat(self.first[:-1], np.diff(self.first))
        fixed = (starts - owner[starts]) % self.anchor == 0
        return probes, starts[fixed], probes[fixed], *bucket_order(probes[fixed], self.n_buckets)

    def questions(self) -> pd.DataFrame:
        """For each bucket the probes (each at most twice) and the reference blocks, as 32-bit rests."""
        probes, _, anchors, order, buckets, cuts = self.anchors()
        probes = np.sort(probes)
        probes = probes[np.r_[np.ones(min(2, len(probes)), bool), probes[2:] != probes[:-2]]]
        _, probe_buckets, probe_cuts = bucket_order(probes, self.n_buckets)
        asked = {int(b): (anchors[order[lo:hi]] & LOW).astype(np.uint32).tobytes() for b, lo, hi in zip(buckets, cuts, cuts[1:])}
        rows = [(int(b), (probes[lo:hi] & LOW).astype(np.uint32).tobytes(), asked.get(int(b), b""))
                for b, lo, hi in zip(probe_buckets, probe_cuts, probe_cuts[1:])]
        return pd.DataFrame(rows, columns=["bucket", "probes", "anchors"])

    def candidates(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts of passages around reference blocks with a second occurrence, then their
        distinct hashes, which of these each start has, and how often each occurs here."""
        _, starts, _, order, buckets, cuts = self.anchors()
        hit = np.zeros(len(starts), bool)
        for b, lo, hi in zip(buckets, cuts, cuts[1:]):
            hit[order[lo:hi]] = unpack_bits(answers[int(b)], hi - lo)
        near = (starts[hit][:, None] + np.arange(self.anchor - self.length, 1)[None, :]).ravel()
        owner = np.repeat(self.first[:-1], np.diff(self.first))
        low = np.repeat(owner[starts[hit]], self.length - self.anchor + 1)
        near = near[near >= low]
        near = np.unique(near[self.room[near] >= self.length])
        kinds, which, count = np.unique(window_hashes(self.words, self.length)[near] if len(near) else np.zeros(0, U64),
                                        return_inverse=True, return_counts=True)
        return near, kinds, which, count


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """Drop every word that lies in a run of ``length`` words found anywhere else too.

    All occurrences go, the first included; runs are judged on the input. Words are
    separated by ASCII white space and compared unchanged. One row per input row: the key,
    ``kept`` (remaining words, joined by one space), ``n_words`` and ``n_removed``. Texts
    shorter than a run stay whole; null and empty texts have no words. Rows with equal keys
    count as different documents. Other columns are left out.
    """
    blocks, n = text_blocks(exact_keys(documents, key), key, text)

    def ask(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return Passages(rows, n, length).questions().assign(block=block[0])

    def answer(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        probes = np.sort(np.concatenate([np.frombuffer(p, np.uint32) for p in rows["probes"]]))
        bits = []
        for anchors in rows["anchors"]:
            wanted = np.frombuffer(anchors, np.uint32)
            bits.append(pack_bits(np.searchsorted(probes, wanted, "right") - np.searchsorted(probes, wanted, "left") > 1))
        return pd.DataFrame({"block": rows["block"], "step": 1, "bucket": bucket[0], "bits": bits})

    def answers_of(step: int, rows: pd.DataFrame) -> dict[int, bytes]:
        return {b: bits for b, s, bits in zip(rows["bucket"], rows["step"], rows["bits"]) if s == step}

    def extend(block: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        _, kinds, _, _ = Passages(rows, n, length).candidates(answers_of(1, answers))
        order, buckets, cuts = bucket_order(kinds, n)
        found = [(int(b), block[0], kinds[order[lo:hi]].tobytes()) for b, lo, hi in zip(buckets, cuts, cuts[1:])]
        return pd.DataFrame(found, columns=["bucket", "block", "passages"])

    def confirm(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        each = [np.frombuffer(p, U64) for p in rows["passages"]]
        kinds, count = np.unique(np.concatenate(each), return_counts=True)
        bits = [pack_bits(count[np.searchsorted(kinds, e)] > 1) for e in each]
        return pd.DataFrame({"block": rows["block"], "step": 2, "bucket": bucket[0], "bits": bits})

    def remove(block: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        passages = Passages(rows, n, length)
        starts, kinds, which, count = passages.candidates(answers_of(1, answers))
        order, buckets, cuts = bucket_order(kinds, n)
        repeated, elsewhere = count > 1, answers_of(2, answers)
        for b, lo, hi in zip(buckets, cuts, cuts[1:]):
            repeated[order[lo:hi]] |= unpack_bits(elsewhere[int(b)], hi - lo)
        keep = ~covered(starts[repeated[which]], length, len(passages.words))
        first, kept = passages.first, []
        removed = np.diff(np.r_[0, np.cumsum(~keep)][first])
        for i, raw in enumerate(passages.block.texts):
            words = raw.split()
            kept.append(b" ".join(compress(words, keep[first[i]:first[i + 1]].tolist()) if removed[i] else words).decode("utf-8", "replace"))
        return pd.DataFrame({"key": pd.Series(passages.block.keys, dtype=object), "kept": kept, "n_words": np.diff(first), "n_removed": removed})

    reply = "block int, step int, bucket int, bits binary"
    asked = blocks.groupBy("block").applyInPandas(ask, "bucket int, probes binary, anchors binary, block int")
    hits = asked.groupBy("bucket").applyInPandas(answer, reply)
    extended = blocks.groupBy("block").cogroup(hits.groupBy("block")).applyInPandas(extend, "bucket int, block int, passages binary")
    confirmed = extended.groupBy("bucket").applyInPandas(confirm, reply)
    return (
        blocks.groupBy("block").cogroup(hits.unionByName(confirmed).groupBy("block"))
        .applyInPandas(remove, "key string, kept string, n_words long, n_removed long")
        .withColumn("key", F.col("key").cast(documents.schema[key].dataType)).withColumnRenamed("key", key))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after removal of repeated passages, with a checksum of what remains."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

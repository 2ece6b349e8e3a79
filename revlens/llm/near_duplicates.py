"""Group documents whose sets of word shingles are alike, exactly and without comparing all pairs.

Two sets with a Jaccard similarity of at least 80 % share a token in their prefixes under
any global order of the tokens. Orders that begin with the rarest shingles make prefixes
telling; a pair is compared only when it shares prefix tokens under every one of several
orders. Texts lie in blocks; hash buckets tell each block how frequent its shingles are, so
shingles of one document only are dropped before any row is made.

Groups of many copies are not expanded into pairs. Equal sets are one member; each member is
first compared with the one most like it among the leaders of its prefix tokens. Only
candidates that this leaves in different groups are compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.textblocks import U64, Block, bucket_order, chunks, mix, room_left, split_words, text_blocks, window_hashes
from revlens.session import work_path

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_BYTES = 8 << 20
ORDER_SEEDS = (U64(0x243F6A8885A308D3), U64(0x13198A2E03707344))
LOW = U64(0xFFFFFFFF)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, joined and sorted by text and hash, and where each text begins.
    A text with fewer words has its whole sequence as its only shingle; one without words has none."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    room = room_left(first)
    starts = np.flatnonzero(room >= size)
    hashes, texts = (window_hashes(words, size)[starts], owner[starts]) if len(starts) else (np.zeros(0, U64), starts)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [window_hashes(words[first[i]:first[i + 1]], int(count[i]))[0] for i in short]
    hashes, texts = np.concatenate([hashes, np.array(whole, U64)]), np.concatenate([texts, short])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    if len(hashes):
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])]
        hashes, texts = hashes[new], texts[new]
    return hashes, np.searchsorted(texts, np.arange(len(first)))


class ShingleBlock:
    """Shingle sets of one block of documents."""

    def __init__(self, rows: pd.DataFrame, n_buckets: int, size: int):
        self.block = Block(rows)
        self.shingles, self.first = shingle_sets(*self.block.words(lower=True), size)
        self.kinds, self.which, self.count = np.unique(self.shingles, return_inverse=True, return_counts=True)
        self.order, self.buckets, self.cuts = bucket_order(self.kinds, n_buckets)

    def questions(self) -> pd.DataFrame:
        kinds = (self.kinds[self.order] & LOW).astype(np.uint32)
        count = np.minimum(self.count[self.order], 255).astype(np.uint8)
        return pd.DataFrame([(int(b), kinds[lo:hi].tobytes(), count[lo:hi].tobytes()) for b, lo, hi in zip(self.buckets, self.cuts, self.cuts[1:])],
                            columns=["bucket", "kinds", "counts"])

    def members(self, answers: dict[int, bytes], percent: int) -> pd.DataFrame:
        """Each document's set size and digest, its shared prefix tokens under every order, and its
        text if it has such tokens."""
        level = np.zeros(len(self.kinds), np.uint8)
        for b, lo, hi in zip(self.buckets, self.cuts, self.cuts[1:]):
            level[self.order[lo:hi]] = np.frombuffer(answers[int(b)], np.uint8)
        level, sizes = level[self.which], np.diff(self.first)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        reach = sizes - -(-percent * sizes // 100) + 1
        place = np.arange(len(owner)) - self.first[:-1][owner]
        prefixes = []
        for seed in ORDER_SEEDS:
            order = np.lexsort((mix(self.shingles ^ seed), level, owner))
            use = (place < reach[owner]) & (level[order] > 0)
            cuts = np.searchsorted(owner[use], np.arange(len(sizes) + 1))
            prefixes.append((self.shingles[order[use]].view(np.int64), place[use].astype(np.int32), cuts))
        sums = np.r_[U64(0), np.cumsum(mix(self.shingles ^ U64(1)))]
        digest = mix((sums[self.first[1:]] - sums[self.first[:-1]]) ^ mix(sizes.astype(U64))).view(np.int64)
        (tokens, places, cuts), others = prefixes[0], prefixes[1:]
        shared = np.diff(cuts) > 0
        cut = lambda values, at: [values[a:b] for a, b in zip(at, at[1:])]
        return pd.DataFrame({
            "key": self.block.keys, "size": sizes, "digest": digest, "tokens": cut(tokens, cuts), "places": cut(places, cuts),
            "others": [list(x) for x in zip(*[cut(t, c) for t, _, c in others])] if len(sizes) else [],
            "text": [t.decode("utf-8", "replace") if s else None for t, s in zip(self.block.texts, shared)]})


def frequency_levels(rows: pd.DataFrame) -> list[bytes]:
    """For each block's shingles: 0 if only one document has it, else the magnitude of the number."""
    each = [np.frombuffer(k, np.uint32) for k in rows["kinds"]]
    kinds, which = np.unique(np.concatenate(each), return_inverse=True)
    count = np.bincount(which, np.concatenate([np.frombuffer(c, np.uint8) for c in rows["counts"]]), minlength=len(kinds))
    level = np.floor(2 * np.log2(count)).astype(np.uint8)
    return [part.tobytes() for part in np.split(level[which], np.cumsum([len(e) for e in each])[:-1])]


def alike(size: int, percent: int):
    """Column function: whether two texts' shingle sets reach the similarity."""
    @F.pandas_udf("boolean")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            found = []
            for at, part in chunks([t for pair in zip(left, right) for t in pair], 1 << 20):
                words = split_words(part, lower=True)
                shingles, first = shingle_sets(words.hashes, words.first, size)
                found += [(at + i, shingles[first[i]:first[i + 1]]) for i in range(len(part))]
            out = []
            for (_, a), (_, b) in zip(found[::2], found[1::2]):
                both = np.sort(np.concatenate([a, b]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                out.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pd.Series(out, dtype=bool)
    return compare


def save(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table into the shared folder and read it back, which cuts its lineage."""
    table.write.parquet(f"{folder}/{name}")
    return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node that can be
    reached. Every round takes the smallest root among neighbours, then follows roots once
    more, until nothing changes."""
    both = save(links.select("a", "b").union(links.select("b", "a")).distinct(), folder, "edges")
    roots = save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), folder, "roots-0")
    step = 0
    while True:
        step += 1
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").select(F.col("a").alias("node"), "root")
        least = near.union(roots).groupBy("node").agg(F.min("root").alias("root"))
        after = least.join(roots.select(F.col("node").alias("root"), F.col("root").alias("next")), "root")
        new = save(after.select("node", F.least("root", "next").alias("root")), folder, f"roots-{step}")
        changed = new.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0] != roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        roots = new
        if not changed:
            return roots


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Similarity groups of all documents: key, ``n_shingles`` and ``group`` (smallest key in it).

    Words are separated by ASCII white space, A-Z folded. A document's set holds its distinct
    runs of ``size`` words; a shorter text is one run. Two documents are linked when their
    sets' Jaccard similarity is at least ``percent`` %, and groups are what links connect. Null,
    empty and blank texts have no set and stay alone. Keys must be integers; rows with equal
    keys fall into one group, null keys are ignored. Other columns are left out.
    """
    spark = documents.sparkSession
    folder = work_path(spark, "similar-groups")
    blocks, n = text_blocks(documents.where(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("long")), key, text, BLOCK_BYTES)

    def ask(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return ShingleBlock(rows, n, size).questions().assign(block=block[0])

    def answer(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"], "bucket": bucket[0], "levels": frequency_levels(rows)})

    def describe(block: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return ShingleBlock(rows, n, size).members(dict(zip(answers["bucket"], answers["levels"])), percent)

    asked = blocks.groupBy("block").applyInPandas(ask, "bucket int, kinds binary, counts binary, block int")
    levels = asked.groupBy("bucket").applyInPandas(answer, "block int, bucket int, levels binary")
    described = save(blocks.groupBy("block").cogroup(levels.groupBy("block")).applyInPandas(
        describe, "key long, size long, digest long, tokens array<long>, places array<int>, others array<array<long>>, text string"),
        folder, "documents")

    equal = described.where("size > 0").groupBy("digest").agg(F.min("key").alias("leader"))
    leaders = save(described.where("text is not null").join(equal, "digest").where("key = leader")
                   .dropDuplicates(["key"]).drop("leader", "digest"), folder, "members")
    tokens = leaders.select("key", "size", F.posexplode("tokens").alias("i", "token"), "places").select(
        "token", "key", "size", F.get("places", F.col("i")).alias("place"))
    of_token = Window.partitionBy("token").orderBy("place", "key").rowsBetween(Window.unboundedPreceding, 0)
    stars = tokens.withColumn("leader", F.first("key").over(of_token)).where("leader <> key")
    best = stars.groupBy("key", "leader").count().groupBy("key").agg(F.max(F.struct("count", -F.col("leader"))).alias("best"))
    first_pairs = best.select(F.least("key", -F.col("best.col2")).alias("a"), F.greatest("key", -F.col("best.col2")).alias("b")).distinct()

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda x: leaders.select(F.col("key").alias(x), F.col("others").alias(f"others_{x}"), F.col("text").alias(f"text_{x}"))
        agree = F.lit(True)
        for i in range(len(ORDER_SEEDS) - 1):
            agree = agree & F.arrays_overlap(F.get("others_a", F.lit(i)), F.get("others_b", F.lit(i)))
        joined = pairs.join(side("a"), "a").join(side("b"), "b").where(agree)
        return save(joined.select("a", "b", alike(size, percent)("text_a", "text_b").alias("linked")), folder, name)

    links = verified(first_pairs, "first-links").where("linked").select("a", "b")
    groups = connected_groups(links, f"{folder}/first")
    labelled = tokens.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    mixed = labelled.groupBy("token").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi").select("token")
    open_tokens = save(labelled.join(mixed, "token"), folder, "open-tokens")
    other = open_tokens.select("token", *[F.col(c).alias(f"{c}_b") for c in ("key", "size", "place", "root")])
    needed = percent * (F.col("size") + F.col("size_b")) / (100 + percent)
    overlap = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    second_pairs = (
        open_tokens.join(other, "token").where((F.col("key") < F.col("key_b")) & (F.col("root") != F.col("root_b")) & (overlap >= needed))
        .select(F.col("key").alias("a"), F.col("key_b").alias("b")).distinct().join(first_pairs, ["a", "b"], "left_anti"))
    more = verified(second_pairs, "second-links").where("linked").select("a", "b")
    if not more.isEmpty():
        groups = connected_groups(links.union(more), f"{folder}/second")
    return (
        described.select("key", "size", "digest").join(equal, "digest", "left")
        .withColumn("leader", F.when(F.col("size") > 0, F.col("leader")).otherwise(F.col("key")))
        .join(groups.withColumnRenamed("node", "leader"), "leader", "left")
        .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("root", "leader").alias("group")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity group of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return similar_groups(documents).withColumnRenamed("group", "component_id")

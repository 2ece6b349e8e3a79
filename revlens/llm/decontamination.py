"""Find benchmark items that leaked into documents, verbatim or slightly edited.

An item with few edits keeps most of its character q-grams, and keeps them close to one
diagonal of the comparison with the document (q-gram lemma). Shared q-grams are counted in
overlapping diagonal bands; bands that reach the number which the edit budget guarantees are
verified by alignment inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.textblocks import BYTE_VALUES, INVERSE, U64, chunks, mix, powers, prefix_sums

Q = 12
EDIT_RATE = 0.06
MIN_BYTES = 24
ITEMS_PER_BLOCK = 10_000
LETTERS = np.array([c > 127 or chr(c).isalnum() for c in range(256)])
FILTER_BITS = 22


def folded(text: str | None) -> str:
    """Lower case, character by character, so that positions stay."""
    low = (text or "").lower()
    return low if len(low) == len(text or "") else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    sums = prefix_sums(BYTE_VALUES[codes])
    m = len(codes) - Q + 1
    return mix((sums[Q:] - sums[:m]) * powers(INVERSE, len(sums))[:m]) if m > 0 else np.zeros(0, U64)


def aligned(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int, int]:
    """Best alignment of a whole item inside ``text``, where text position minus item position stays
    between 0 and ``width``: (edits, begin, end in text)."""
    one, diagonals = np.int64(1 << 32), np.arange(width + 1, dtype=np.int64)
    padded = np.zeros(len(item) + width + 1, np.uint8)
    padded[:min(len(text), len(padded))] = text[:len(padded)]
    row = diagonals.copy()  # edits in the upper half, begin in the lower
    for i, code in enumerate(item.tolist()):
        change = row + one * (padded[i:i + width + 1] != code)
        change[:-1] = np.minimum(change[:-1], row[1:] + one)
        row = np.minimum.accumulate(change - diagonals * one) + diagonals * one
    best = int(np.argmin(row))
    return int(row[best] >> 32), int(row[best] & (one - 1)), min(len(item) + best, len(text))


class ItemIndex:
    """Q-grams of a bounded block of benchmark items."""

    def __init__(self, items: list[tuple]):
        self.items, parts = [], []
        for key, text in items:
            codes = np.frombuffer(folded(text).encode("utf-8", "surrogatepass"), np.uint8)
            codes = codes[LETTERS[codes]]
            if len(codes) >= MIN_BYTES:
                grams = gram_hashes(codes)
                parts.append((grams, np.full(len(grams), len(self.items)), np.arange(len(grams))))
                self.items.append((key, codes))
        grams, owner, place = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, U64),) * 3
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order].astype(np.int64), place[order].astype(np.int64)
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[(self.grams >> U64(64 - FILTER_BITS)).astype(np.int64)] = True
        length = np.array([len(c) for _, c in self.items] or [MIN_BYTES])
        self.edits = np.minimum((EDIT_RATE * length).astype(np.int64), (length - Q) // Q)
        self.needed = length - Q + 1 - Q * self.edits
        self.band = int(self.edits.max()) + 1

    def search(self, texts: list[bytes]) -> list[tuple]:
        """(text, item key, begin, end, edits) for each folded text and item that match, in characters."""
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        where = np.flatnonzero(LETTERS[raw])
        codes = raw[where]
        begins = np.searchsorted(where, np.cumsum([0] + [len(t) + 1 for t in texts]))
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.likely[(hashes >> U64(64 - FILTER_BITS)).astype(np.int64)])
        low, high = np.searchsorted(self.grams, hashes[at], "left"), np.searchsorted(self.grams, hashes[at], "right")
        count = high - low
        ends = np.cumsum(count)
        posting = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(low - (ends - count), count)
        if not len(posting):
            return []
        at = np.repeat(at, count)
        item, diagonal = self.owner[posting], at - self.place[posting] + (1 << 20)
        band = diagonal // self.band
        keys, shared = np.unique((item << 40) | band, return_counts=True)
        after = np.searchsorted(keys, keys + 1)
        after[after == len(keys)] = 0
        shared = shared + np.where(keys[after] == keys + 1, shared[after], 0)
        kept = np.flatnonzero(shared >= self.needed[keys >> 40])
        found: dict[tuple[int, int], tuple] = {}
        for k in kept[np.argsort(-shared[kept], kind="stable")]:
            number, start = int(keys[k] >> 40), int(keys[k] & ((1 << 40) - 1)) * self.band - (1 << 20)
            key, wanted = self.items[number]
            middle = min(max(start + self.band + len(wanted) // 2, 0), len(codes) - 1)
            for owner in {int(np.searchsorted(begins, p, "right")) - 1 for p in (max(start, 0), middle, min(start + len(wanted), len(codes) - 1))}:
                if (owner, number) in found:
                    continue
                lo = max(start - int(self.edits[number]), int(begins[owner]))
                width = start + 2 * self.band + int(self.edits[number]) - lo
                if width < 0:
                    continue
                edits, a, b = aligned(wanted, codes[lo:int(begins[owner + 1])], width)
                if edits <= self.edits[number] and b > a:
                    base = int(np.cumsum([0] + [len(t) + 1 for t in texts])[owner])
                    first, last = int(where[lo + a]) - base, int(where[lo + b - 1]) + 1 - base
                    found[owner, number] = (owner, key, len(texts[owner][:first].decode("utf-8", "ignore")),
                                            len(texts[owner][:last].decode("utf-8", "ignore")), edits)
        return list(found.values())


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item it contains.

    Only letters and digits count, in lower case. An item matches when all of it is found with at
    most 6 % of its bytes edited. Columns: the two keys, ``begin`` and ``end`` (characters of the
    document) and ``edits``. Items with under 24 bytes of letters are too short to tell and are
    ignored, as are null items; null and empty texts match nothing. Repeated items and rows
    are matched separately. Documents are read once for each 10,000 items.
    """
    spark = documents.sparkSession
    kinds = documents.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, begin long, end long, edits long"

    def search(items: list[tuple]) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex(items))

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys, found = batch["key"].tolist(), []
                for first, part in chunks(map(folded, batch["text"])):
                    found += [(keys[first + i], *rest) for i, *rest in shared.value.search(part)]
                yield pd.DataFrame(found, columns=["key", "item", "begin", "end", "edits"])

        return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(scan, schema)

    leaks, block = None, []
    for row in benchmark.select(item_key, item_text).where(F.col(item_text).isNotNull()).toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_PER_BLOCK:
            leaks, block = search(block) if leaks is None else leaks.unionByName(search(block)), []
    if block or leaks is None:
        leaks = search(block) if leaks is None else leaks.unionByName(search(block))
    return leaks.withColumnsRenamed({"key": key, "item": item_key})


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))

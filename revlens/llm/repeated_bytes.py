"""Remove byte strings that already occurred earlier in the corpus.

Suffixes of the corpus are compared by their leading bytes, as in a suffix array. A
repeated string of 100 bytes shares all its suffix starts with its copies, so one start for
each string is enough: the one whose next 24 bytes have the smallest hash. Equal strings
choose the same start, wherever they lie. Suffixes whose first 24 bytes are unique are
settled at once. The others, with the text around their start, are dealt out by sampled
splitters over their leading bytes, sorted in their range, and each string of 100 bytes
that sorts next to an equal, earlier one is marked for removal. A splitter never separates
suffixes with the same 24 leading bytes, so no comparison crosses ranges.

Leading bytes that very many suffixes share would fill one range. Their strings of 100 bytes
are dealt out by a hash of the whole string instead, once for each block that holds them:
equal strings still meet, and no group grows with the number of copies.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.textblocks import (
    BYTE_VALUES,
    INVERSE,
    U64,
    Block,
    bucket_order,
    chunks,
    covered,
    mix,
    pack_bits,
    powers,
    prefix_sums,
    span_hashes,
    text_blocks,
    unpack_bits,
)

STRING_BYTES = 100
LEAD_BYTES = 24
SPLITTER_SAMPLE = 2000
#: Bytes of text that one task holds. If all of it is hot, each byte needs about 50 more.
BLOCK_BYTES = 5 << 20
#: Stands for a null key inside tasks, where nulls would turn large keys into rounded ones.
LAST_KEY = 2**63 - 1
#: Suffixes with the same leading bytes from which on their strings are dealt out by hash.
HOT_SUFFIXES = 4000
LOW = U64(0xFFFFFFFF)
HIGH = U64(0xFFFFFFFF00000000)


def fixed_hashes(sums: np.ndarray, starts: np.ndarray | slice, n: int) -> np.ndarray:
    """Hashes of the strings of n bytes at ``starts``, from prefix sums."""
    inverse = powers(INVERSE, len(sums))
    if isinstance(starts, slice):
        return mix((sums[n:] - sums[:-n]) * inverse[:len(sums) - n])
    return mix((sums[starts + n] - sums[starts]) * inverse[starts])


def suffix_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Chosen suffix starts of a few joined texts.

    Every string of ``length`` bytes in a text chooses one start inside itself. Returns for
    each chosen start its position, a hash of its leading bytes, the first string that chose
    it, how many did (they are consecutive), and a hash of all their text.
    """
    codes = np.frombuffer(b"\n".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    if len(codes) < length:
        return (*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.int64)] * 2, np.zeros(0, U64))
    sums = prefix_sums(BYTE_VALUES[codes])
    lead = fixed_hashes(sums, slice(None), LEAD_BYTES)
    choice = (lead & HIGH) | np.arange(len(lead), dtype=U64)
    width, done = length - LEAD_BYTES + 1, 1
    while done * 2 <= width:
        choice = np.minimum(choice[:-done], choice[done:])
        done *= 2
    if width > done:
        choice = np.minimum(choice[:len(choice) - (width - done)], choice[width - done:])
    begins = ends - sizes
    inside = np.zeros(len(codes) + 2, np.int8)
    long = sizes >= length
    inside[begins[long]] += 1
    inside[ends[long] - length + 1] -= 1
    string = np.flatnonzero(np.cumsum(inside) > 0)
    chosen = (choice[string] & LOW).astype(np.int64)
    cut = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (string[1:] != string[:-1] + 1)]) if len(string) else string
    count = np.diff(np.r_[cut, len(string)])
    at, first = chosen[cut], string[cut]
    around = span_hashes(sums, first, first + count - 1 + length) + (at - first).astype(U64)
    return at, lead[at], first, count, around


class Suffixes:
    """Chosen suffix starts of one block of documents, in block positions."""

    def __init__(self, rows: pd.DataFrame, n_buckets: int, length: int):
        self.block, self.n_buckets, self.length = Block(rows), n_buckets, length
        self.begins = np.cumsum([0] + [len(t) + 1 for t in self.block.texts])
        parts = []
        for text, part in chunks(self.block.texts):
            at, lead, first, count, around = suffix_starts(part, length)
            parts.append((at + self.begins[text], lead.astype(U64), first + self.begins[text], count, around))
        self.at, self.lead, self.first, self.count, self.around = (
            np.concatenate(c) for c in zip(*parts or [suffix_starts([], length)]))
        self.lead = self.lead.astype(U64)
        self.order, self.buckets, self.cuts = bucket_order(self.lead, n_buckets)

    def kinds(self, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
        """Different leading bytes of one bucket, and how many suffixes have each."""
        lead = self.lead[self.order[lo:hi]]
        new = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
        return (lead[new] & LOW).astype(np.uint32), np.diff(np.r_[new, hi - lo])

    def questions(self) -> list[tuple[int, bytes, bytes]]:
        found = []
        for b, lo, hi in zip(self.buckets, self.cuts, self.cuts[1:]):
            rests, sizes = self.kinds(lo, hi)
            found.append((int(b), rests.tobytes(), np.minimum(sizes, 65535).astype(np.uint16).tobytes()))
        return found

    def shared(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes whose leading bytes occur twice or more: those to compare with other blocks, those
        of them with hot leading bytes, and those whose surrounding text already occurred earlier in
        this block."""
        twice, hot = np.zeros(len(self.at), bool), np.zeros(len(self.at), bool)
        for b, lo, hi in zip(self.buckets, self.cuts, self.cuts[1:]):
            _, sizes = self.kinds(lo, hi)
            bits = unpack_bits(answers[int(b)], 2 * len(sizes))
            twice[self.order[lo:hi]] = np.repeat(bits[:len(sizes)], sizes)
            hot[self.order[lo:hi]] = np.repeat(bits[len(sizes):], sizes)
        found = np.flatnonzero(twice)
        _, earliest = np.unique(self.around[found], return_index=True)
        fresh = np.zeros(len(found), bool)
        fresh[earliest] = True
        return found[fresh & ~hot[found]], found[fresh & hot[found]], found[~fresh]

    def strings(self, own: np.ndarray) -> np.ndarray:
        """Positions of all strings that chose these suffixes."""
        count = self.count[own]
        ends = np.cumsum(count)
        return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.first[own] - (ends - count), count)

    def text(self, own: np.ndarray, data: bytes) -> bytes:
        """The strings that chose these suffixes, overlaps once."""
        first = self.first[own]
        return b"".join([data[a:b] for a, b in zip(first.tolist(), (first + self.count[own] + self.length - 1).tolist())])

    def hot_strings(self, hot: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different strings of the hot suffixes as sorted hashes, the first position of each in this
        block, and the positions of their later copies."""
        at = self.strings(hot)
        hashes, earliest = np.unique(string_hashes(np.frombuffer(self.text(hot, data), np.uint8), self.count[hot], self.length), return_index=True)
        later = np.ones(len(at), bool)
        later[earliest] = False
        return hashes, at[earliest], at[later]

    def leading(self, chosen: np.ndarray, data: bytes) -> np.ndarray:
        codes = np.frombuffer(data, np.uint8)
        return np.ascontiguousarray(codes[self.at[chosen][:, None] + np.arange(LEAD_BYTES)]).view(f"S{LEAD_BYTES}").ravel()


def dealt(suffixes: Suffixes, chosen: np.ndarray, splitters: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the chosen suffixes by range, the ranges that occur, and where each begins."""
    part = np.searchsorted(splitters, suffixes.leading(chosen, data), "right") if len(chosen) else np.zeros(0, np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1]]) if len(part) else np.zeros(0, np.int64)
    return order, part[order][cuts], np.r_[cuts, len(part)]


def string_hashes(text: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings in joined runs of text; run i holds ``count[i]`` overlapping strings."""
    begin = np.cumsum(np.r_[0, count + length - 1])
    string = np.cumsum(np.r_[0, count])
    hashes = np.empty(int(string[-1]), U64)
    step = 1 << 13
    for lo in range(0, len(count), step):
        hi = min(lo + step, len(count))
        sums = prefix_sums(BYTE_VALUES[text[begin[lo]:begin[hi]]])
        inner = np.arange(string[lo], string[hi]) - np.repeat(string[lo:hi] - begin[lo:hi] + begin[lo], count[lo:hi])
        hashes[string[lo]:string[hi]] = fixed_hashes(sums, inner, length)
    return hashes


def repeats_of_hashes(rows: pd.DataFrame) -> list[bytes]:
    """For each block's hashed strings of one group: which occurred earlier in another block."""
    each = [np.frombuffer(t, U64) for t in rows["texts"]]
    cuts = np.cumsum([0] + [len(h) for h in each])
    hashes, block = np.concatenate(each), np.repeat(rows["block"].to_numpy(), np.diff(cuts))
    keys = np.concatenate([np.frombuffer(k, np.int64) for k in rows["keys"]])
    order = np.lexsort((block, keys, hashes))
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return [pack_bits(repeated[a:b]) for a, b in zip(cuts, cuts[1:])]


def repeats_in_range(rows: pd.DataFrame, length: int) -> list[bytes]:
    """For each block's suffixes of one range: which of their strings occurred earlier."""
    count = [np.frombuffer(c, np.uint8).astype(np.int64) for c in rows["counts"]]
    owner = np.repeat(np.arange(len(count)), [len(c) for c in count])
    count = np.concatenate(count)
    keys = np.concatenate([np.frombuffer(k, np.int64) for k in rows["keys"]])
    first = np.concatenate([np.frombuffer(f, np.uint32) for f in rows["firsts"]])
    rank = np.lexsort((first, rows["block"].to_numpy()[owner], keys))
    hashes = string_hashes(np.frombuffer(b"".join(rows["texts"]), np.uint8), count, length)
    string = np.cumsum(np.r_[0, count])
    ends = np.cumsum(count[rank])
    by_rank = np.arange(len(hashes)) + np.repeat(string[:-1][rank] - (ends - count[rank]), count[rank])
    order = by_rank[np.argsort(hashes[by_rank], kind="stable")]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    each = np.bincount(owner, count, minlength=len(rows)).astype(np.int64)
    cuts = np.r_[0, np.cumsum(each)]
    return [pack_bits(repeated[a:b]) for a, b in zip(cuts, cuts[1:])]


def sample_splitters(documents: DataFrame, text: str, ranges: int, length: int, sample: int = SPLITTER_SAMPLE) -> np.ndarray:
    """Leading bytes that cut the suffixes into about equal ranges, from at most ``sample`` texts."""
    rows = documents.where(F.octet_length(text) >= length).select(F.substring(text, 1, 20000).alias("t")).limit(sample).collect()
    leads = []
    for _, part in chunks([r["t"] for r in rows]):
        data = b"\n".join(part)
        leads += [data[a:a + LEAD_BYTES] for a in suffix_starts(part, length)[0].tolist()[::7]]
    leads = np.sort(np.array(leads or [b""], f"S{LEAD_BYTES}"))
    return np.unique(leads[np.linspace(0, len(leads) - 1, ranges + 1).astype(int)[1:-1]])


def remove_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = STRING_BYTES,
                          carried: str | None = None, hot_suffixes: int = HOT_SUFFIXES) -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller (integer) key, or in the same document at a
    smaller position; strings are judged on the input and never cross documents. One row per
    input row: the key, ``kept`` (remaining bytes, joined), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs). Texts shorter than ``length`` stay whole; null and
    empty texts have no bytes. Rows with equal keys are different documents in a fixed order,
    null keys come last. The string column ``carried`` is returned unchanged as ``carried``;
    other columns are left out.
    """
    known = documents.withColumn(key, F.coalesce(F.col(key), F.lit(LAST_KEY)))
    blocks, n = text_blocks(known, key, text, BLOCK_BYTES, extra=[F.col(carried).alias("carried")] if carried else [])
    ranges = 2 * n
    splitters = sample_splitters(documents, text, ranges, length)

    def ask(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(Suffixes(rows, n, length).questions(), columns=["bucket", "leads", "sizes"]).assign(block=block[0])

    def answer(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        each = [np.frombuffer(x, np.uint32) for x in rows["leads"]]
        kinds, which = np.unique(np.concatenate(each), return_inverse=True)
        count = np.bincount(which, np.concatenate([np.frombuffer(x, np.uint16) for x in rows["sizes"]]), minlength=len(kinds))[which]
        cuts = np.cumsum([0] + [len(e) for e in each])
        bits = [pack_bits(np.r_[count[a:b] > 1, count[a:b] >= hot_suffixes]) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({"block": rows["block"], "step": 1, "bucket": bucket[0], "bits": bits})

    def answers_of(step: int, rows: pd.DataFrame) -> dict[int, bytes]:
        return {b: bits for b, s, bits in zip(rows["bucket"], rows["step"], rows["bits"]) if s == step}

    def deal(block: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        suffixes = Suffixes(rows, n, length)
        data = b"\n".join(suffixes.block.texts)
        chosen, hot, _ = suffixes.shared(answers_of(1, answers))
        order, parts, cuts = dealt(suffixes, chosen, splitters, data)
        keys = np.array(suffixes.block.keys, np.int64)
        found = []
        for part, lo, hi in zip(parts, cuts, cuts[1:]):
            own = chosen[order[lo:hi]]
            first, count = suffixes.first[own], suffixes.count[own]
            owner = np.searchsorted(suffixes.begins, first, "right") - 1
            found.append((int(part), block[0], keys[owner].tobytes(), first.astype(np.uint32).tobytes(), count.astype(np.uint8).tobytes(), suffixes.text(own, data)))
        hashes, at, _ = suffixes.hot_strings(hot, data)
        owner = np.searchsorted(suffixes.begins, at, "right") - 1
        _, groups, cuts = bucket_order(hashes, ranges)
        for group, lo, hi in zip(groups, cuts, cuts[1:]):  # negative numbers, apart from the ranges
            found.append((-1 - int(group), block[0], keys[owner[lo:hi]].tobytes(), b"", b"", hashes[lo:hi].tobytes()))
        return pd.DataFrame(found, columns=["part", "block", "keys", "firsts", "counts", "texts"])

    def compare(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = repeats_of_hashes(rows) if part[0] < 0 else repeats_in_range(rows, length)
        return pd.DataFrame({"block": rows["block"], "step": 2, "bucket": part[0], "bits": bits})

    def remove(block: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        suffixes = Suffixes(rows, n, length)
        data = b"\n".join(suffixes.block.texts)
        chosen, hot, copies = suffixes.shared(answers_of(1, answers))
        order, parts, cuts = dealt(suffixes, chosen, splitters, data)
        compared = answers_of(2, answers)

        hashes, at, later = suffixes.hot_strings(hot, data)
        starts = [suffixes.strings(copies), later]
        for part, lo, hi in zip(parts, cuts, cuts[1:]):
            own = suffixes.strings(chosen[order[lo:hi]])
            starts.append(own[unpack_bits(compared[int(part)], len(own))])
        _, groups, cuts = bucket_order(hashes, ranges)
        for group, lo, hi in zip(groups, cuts, cuts[1:]):
            starts.append(at[lo:hi][unpack_bits(compared[-1 - int(group)], hi - lo)])
        gone = covered(np.concatenate(starts), length, len(data) + 1)
        codes, begins, out = np.frombuffer(data, np.uint8), suffixes.begins, []
        for i, (k, raw) in enumerate(zip(suffixes.block.keys, suffixes.block.texts)):
            own = gone[begins[i]:begins[i] + len(raw)]
            removed = int(np.count_nonzero(own))
            spans = int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if removed else 0
            out.append((k, codes[begins[i]:begins[i] + len(raw)][~own].tobytes() if removed else raw, len(raw), removed, spans))
        table = pd.DataFrame(out, columns=["key", "kept", "n_bytes", "n_removed", "n_spans"])
        return table.assign(carried=rows["carried"].to_numpy()[suffixes.block.order]) if carried else table

    reply = "block int, step int, bucket int, bits binary"
    asked = blocks.groupBy("block").applyInPandas(ask, "bucket int, leads binary, sizes binary, block int")
    shared = asked.groupBy("bucket").applyInPandas(answer, reply)
    parts = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        deal, "part int, block int, keys binary, firsts binary, counts binary, texts binary")
    compared = parts.groupBy("part").applyInPandas(compare, reply)
    return (
        blocks.groupBy("block").cogroup(shared.unionByName(compared).groupBy("block"))
        .applyInPandas(remove, "key long, kept binary, n_bytes long, n_removed long, n_spans long" + ", carried string" * bool(carried))
        .withColumn("key", F.nullif("key", F.lit(LAST_KEY)).cast(documents.schema[key].dataType)).withColumnRenamed("key", key))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after removal of repeated strings, with a checksum of what remains."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Words and rolling hashes of many texts at once, as numpy arrays.

Texts are UTF-8 bytes. Words are maximal runs of bytes other than the six ASCII
white-space characters. All hashes are 64-bit polynomial hashes taken from prefix
sums, so every window of a text costs the same whatever its length, and equal
content gives equal hashes in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_RANDOM = np.random.default_rng(20240607)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
CHUNK_BYTES = 1 << 20

_powers = {BASE: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table is kept and grows on demand."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 4096), base, U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the values behind ``sums``."""
    lengths = (ends - starts).astype(U64)
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + lengths)


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values."""
    m = len(values) - n + 1
    if m <= 0:
        return np.zeros(0, U64)
    sums = prefix_sums(values)
    return mix((sums[n:] - sums[:m]) * powers(INVERSE, m) + U64(n))


@dataclass
class Words:
    """Words of a few texts: ``first[i]:first[i+1]`` are those of text i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def chunks(texts: Iterable[str | bytes | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 in chunks of about ``limit`` bytes, each with the
    position of its first text. A text is never cut; a null text is empty."""
    part: list[bytes] = []
    size = begin = 0
    for i, text in enumerate(texts):
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text
        if part and size + len(raw) > limit:
            yield begin, part
            part, size, begin = [], 0, i
        part.append(raw)
        size += len(raw) + 1
    if part:
        yield begin, part


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Words of each text with a hash each; ``lower`` folds A-Z to a-z in the hashes."""
    data = b"\n".join(texts)
    codes = np.frombuffer(data, np.uint8)
    space = np.ones(len(codes) + 2, np.int8)
    space[1:-1] = IS_SPACE[codes]
    turn = np.diff(space)
    starts, ends = np.flatnonzero(turn == -1), np.flatnonzero(turn == 1)
    hashes = span_hashes(prefix_sums((LOWER_VALUES if lower else BYTE_VALUES)[codes]), starts, ends)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def buckets_for(table: DataFrame, column: str, bytes_each: int) -> int:
    """Number of buckets that keeps each at about ``bytes_each`` bytes of ``column``."""
    total = table.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(8, -(-int(total) // bytes_each))


def bucket_order(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spread hashed keys over buckets by their upper half: the order that sorts keys by bucket
    and value, the buckets that occur, and where each begins (one more at the end)."""
    order = np.argsort(keys, kind="stable")
    bucket = (keys[order] >> U64(32)) * U64(n_buckets) >> U64(32)
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return order, bucket[cuts].astype(np.int64), np.r_[cuts, len(keys)]


def exact_keys(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with keys as strings: pandas rounds large numbers that stand beside a null."""
    return documents.withColumn(key, F.col(key).cast("string"))


def text_blocks(documents: DataFrame, key: str, text: str, block_bytes: int = 16 << 20,
                extra: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Documents as (key, text, extra columns, block), moved so that each block of about ``block_bytes`` lies
    in one partition, and the number of blocks. A null text is empty."""
    n = buckets_for(documents, text, block_bytes)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), *extra)
    return rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(n)).cast("int")).repartition(n, "block"), n


class Block:
    """The documents of one block in an order that every pass repeats."""

    def __init__(self, rows):
        keys, texts = [None if k != k else k for k in rows["key"].tolist()], rows["text"].tolist()
        order = sorted(range(len(keys)), key=lambda i: (keys[i] is None, 0 if keys[i] is None else keys[i], texts[i]))
        self.order, self.keys = order, [keys[i] for i in order]
        self.texts = [texts[i].encode("utf-8", "surrogatepass") for i in order]

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words and the first word of each text (one more at the end)."""
        hashes, first = [np.zeros(0, U64)], [np.zeros(1, np.int64)]
        for _, part in chunks(self.texts):
            found = split_words(part, lower)
            hashes.append(found.hashes)
            first.append(found.first[1:] + first[-1][-1])
        return np.concatenate(hashes), np.concatenate(first)


def room_left(first: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    total = int(first[-1])
    return np.repeat(first[1:], np.diff(first)) - np.arange(total)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``length`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    change[:len(change)] += np.bincount(starts, minlength=total + 1)[:total + 1].astype(np.int32)
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0


def pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpack_bits(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)

"""Tokenise documents and pack them into fixed-length training sequences.

Each partition packs its own documents in one pass with a fixed number of open
windows, so memory stays the same whatever the input and no token is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.textblocks import exact_keys

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 32
END_ID = 2
CACHED_WORDS = 1 << 20


class WordTokenizer:
    """Token ids of texts for a vocabulary whose tokens never span white space.

    Words between ASCII white space are encoded once and remembered, which gives the
    ids of the whole text at a fraction of the cost.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark_id, mark = max((i, t) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.mark = f" {mark.content} "
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 16, np.int64)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and how many each has. Words are encoded many at a time, with a
        special token between them."""
        texts = [w.decode("utf-8", "replace") for w in words]
        ids, lengths = [], []
        for at in range(0, len(texts), 64):
            part = texts[at:at + 64]
            found = np.array(self.tokenizer.encode_batch_fast([self.mark.join(part)], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(found == self.mark_id)
            if len(marks) != len(part) - 1:  # a word holds the special token itself
                each = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                ids += each
                lengths += [np.array([len(e) for e in each])]
            else:
                ids.append(found[found != self.mark_id])
                lengths.append(np.diff(np.r_[-1, marks, len(found)]) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    def learn(self, words: list[bytes]) -> None:
        known = len(self.number)
        ids, lengths = self.encode_words(words)
        ends = self.first[known] + np.cumsum(lengths)
        while known + len(words) + 1 > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.first[known]:ends[-1]] = ids
        self.first[known + 1:known + 1 + len(words)] = ends
        self.number.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: list[str | None], end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text, closed by ``end_id``; a null text has only that one."""
        if len(self.number) > CACHED_WORDS:
            self.forget()
        parts = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
        words = list(chain.from_iterable(parts))
        at = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            self.learn(list(dict.fromkeys(new)))
            at[missing] = np.fromiter(map(self.number.__getitem__, new), np.int64, len(new))
        begin, lengths = self.first[at], self.first[at + 1] - self.first[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - (ends - lengths), lengths)]
        stop = np.r_[0, ends][np.cumsum([0] + [len(p) for p in parts])]
        for lo, hi in zip(stop[:-1].tolist(), stop[1:].tolist()):
            yield np.append(ids[lo:hi], np.uint32(end_id))


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer for each Python worker: tasks that follow find frequent words encoded."""
    return WordTokenizer(vocabulary)


class Packer:
    """Best-fit packing with a bounded number of open windows.

    A piece goes to the open window that it fills best. If none has room and no more may
    be opened, the head of the piece completes the fullest window, which is emitted.
    """

    def __init__(self, size: int, max_open: int):
        self.size, self.max_open = size, max_open
        self.open: list[tuple[int, list]] = []  # (tokens, pieces)
        self.done: list[tuple] = []
        self.sequence = 0

    def add(self, row: tuple, ids: np.ndarray) -> None:
        """``row`` is kept with each piece; pieces carry their start in the document."""
        start, total = 0, len(ids)
        while start < total:
            left = min(total - start, self.size)
            fitting = [i for i, (used, _) in enumerate(self.open) if used + left <= self.size]
            if left == self.size or not fitting and len(self.open) < self.max_open:
                self.open.append((0, []))
                i = len(self.open) - 1
            elif fitting:
                i = max(fitting, key=lambda k: self.open[k][0])
            else:
                i = max(range(len(self.open)), key=lambda k: self.open[k][0])
            used, pieces = self.open[i]
            take = min(left, self.size - used)
            pieces.append((row, start, ids[start:start + take], total))
            self.open[i] = (used + take, pieces)
            start += take
            if used + take == self.size:
                self.emit(self.open.pop(i)[1])

    def emit(self, pieces: list) -> None:
        offset = 0
        for row, start, ids, total in pieces:
            self.done.append((row, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Merge what is left in open windows: full sequences, then one sequence for each
        power of two in the rest, which needs no padding."""
        pieces = [p for _, window in sorted(self.open, key=lambda w: -w[0]) for p in window]
        left = sum(len(p[2]) for p in pieces)
        pieces.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                row, start, ids, total = pieces.pop()
                window.append((row, start, ids[:room], total))
                if len(ids) > room:
                    pieces.append((row, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self.emit(window)
        self.open = []


def pack_documents(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, max_open: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Pack every row's tokens into sequences of at most ``size`` tokens.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file whose tokens never span
    white space. One row per piece: the key, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A text is closed by ``end_id``; null and empty texts are that
    one token. Rows with equal or null keys are packed separately. Other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, packer = word_tokenizer(shared.value), Packer(size, max_open)
        first_sequence = TaskContext.get().partitionId() << 33

        def rows() -> pd.DataFrame:
            keys, starts, lengths, ids, totals, sequences, offsets = zip(*packer.done)
            packer.done = []
            return pd.DataFrame({
                "key": pd.Series(keys, dtype=object), "start": starts, "length": lengths, "ids": ids, "doc_tokens": totals,
                "sequence_id": np.asarray(sequences, np.int64) + first_sequence, "offset": offsets})

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                keys = part["key"].tolist()
                for row, ids in zip(keys, tokenizer.encode(part["text"].tolist(), end_id)):
                    packer.add(row, ids)
                if len(packer.done) > 2000:
                    yield rows()
        packer.finish()
        if packer.done:
            yield rows()

    schema = "key string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    packed = exact_keys(documents, key).select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(pack, schema)
    return packed.withColumn("key", F.col("key").cast(documents.schema[key].dataType)).withColumnRenamed("key", key)


def word_vocabulary(folder: str | None = None) -> str:
    """The lower-casing word-piece vocabulary of a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed for training, with a checksum of each piece's token ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(documents, word_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the same byte,
the text falls into groups: the shortest runs of tokens that cover the same bytes. The last
tokens of a group are linked, and links are counted over the whole corpus to tell which
token of one vocabulary best stands for a token of the other.

Both vocabularies always end a token before a space that follows a visible character, so
words are aligned once and remembered, which gives the alignment of the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from revlens.session import work_path

BLOCK_BYTES = 16 << 20
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
SPACE_MARK = "▁"


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: printable Latin-1
    characters stand for themselves, the other bytes for characters from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level vocabulary (a ``tokenizers`` JSON file); special tokens in a text are plain text."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.encode_special_tokens = True
        value = byte_characters()
        self.token_bytes = {i: bytes(value[c] for c in token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                            if all(c in value for c in token)}

    def encode(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokenizer:
    """A ``sentencepiece`` vocabulary that writes a space before every text and unknown characters as bytes."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor
        self.pieces = SentencePieceProcessor(model_proto=content)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", name) for name in names):
            raise ValueError("the vocabulary has pieces that reach over the end of a word")
        self.space = self.pieces.piece_to_id(SPACE_MARK)
        self.token_bytes = {i: bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                            for i, name in enumerate(names)}

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words that each begin with a space."""
        found = self.pieces.encode([word[1:] for word in words], num_threads=1)
        return [ids or [self.space] for ids in found]


def common_ends(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B end at or before each byte where tokens of both end."""
    in_a, in_b = ({end: i for i, end in enumerate(np.cumsum(lengths).tolist(), 1)} for lengths in (a_lengths, b_lengths))
    ends = sorted(in_a.keys() & in_b.keys())
    return tuple(np.fromiter(map(found.__getitem__, ends), np.int64, len(ends)) for found in (in_a, in_b))


class WordAligner:
    """Alignment of texts from remembered words.

    Words are numbered from 0 until ``forget``. Kept are each word's groups as text, its numbers of
    tokens and groups, whether its tokens give it back, and the linked tokens of all words, each pair as one integer."""

    def __init__(self, a_content: bytes, b_content: bytes):
        self.a, self.b = ByteLevelTokenizer(a_content), PieceTokenizer(b_content)
        top = 1 + max(*self.a.token_bytes, *self.b.token_bytes)
        self.written = np.array([[f"{i}{mark}" for i in range(top)] for mark in ",|;"], object)
        self.byte_lengths = np.zeros((2, top), np.int64)
        for row, side in zip(self.byte_lengths, (self.a, self.b)):
            row[list(side.token_bytes)] = [len(token) for token in side.token_bytes.values()]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.links, self.sound = [np.zeros((0, 3), np.int32)], [np.zeros(0, np.int64)], np.zeros(0, bool)

    def learn(self, words: list[str]) -> None:
        """Align new words, laid end to end as if they were one text."""
        found = [(side.encode(words), side.token_bytes) for side in (self.a, self.b)]
        back = [[b"".join(map(known.__getitem__, ids)) for ids in lists] for lists, known in found]
        sound = np.array([word.encode() == a == b for word, a, b in zip(words, *back)])
        counts, ids, lengths = [], [], []
        for (lists, _), size in zip(found, self.byte_lengths):
            lists = [each if fine else [] for each, fine in zip(lists, sound)]
            counts.append(np.array([len(each) for each in lists]))
            ids.append(np.fromiter(chain.from_iterable(lists), np.int64, counts[-1].sum()))
            lengths.append(size[ids[-1]])
        a_to, b_to = common_ends(*lengths)
        a_each, b_each = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        marks, tokens = np.zeros((2, len(ids[0]) + len(ids[1])), np.int64)  # all groups in order, each with A's tokens first
        tokens[np.arange(len(ids[0])) + np.repeat(b_to - b_each, a_each)] = ids[0]
        tokens[np.arange(len(ids[1])) + np.repeat(a_to, b_each)] = ids[1]
        marks[a_to + b_to - b_each - 1], marks[a_to + b_to - 1] = 1, 2
        text, ends = self.written[marks, tokens].tolist(), np.cumsum(counts[0] + counts[1]).tolist()
        self.groups += ["".join(text[begin:end]) for begin, end in zip([0, *ends], ends)]
        groups = np.diff(np.searchsorted(a_to, np.cumsum(counts[0]), "right"), prepend=0)
        self.sizes.append(np.stack([*counts, groups], axis=1).astype(np.int32))
        self.links.append(ids[0][a_to - 1] << 32 | ids[1][b_to - 1])
        self.sound = np.append(self.sound, sound)
        self.number.update(zip(words, range(len(self.number), len(self.groups))))

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray]]:
        """Each text's groups, written as ``a1,a2|b1;a3|b2,b3``, and its words by number; both are
        empty if the tokens do not give back the text."""
        parts = [BEFORE_SPACE.split(" " + text) if text else [] for text in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(parts)) if word not in self.number]
        if new:
            self.learn(new)
        for words in parts:
            numbers = np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))
            if self.sound[numbers].all():
                yield "".join(map(self.groups.__getitem__, numbers.tolist()))[:-1], numbers
            else:
                yield "", numbers[:0]


@lru_cache(maxsize=1)
def word_aligner(a_content: bytes, b_content: bytes) -> WordAligner:
    """One aligner for each Python worker."""
    return WordAligner(a_content, b_content)


PAIRS = "array<struct<a: int, b: int, n: long>>"
PAIR_LIST = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_blocks(documents: DataFrame, a_vocabulary: bytes, b_vocabulary: bytes, block_bytes: int) -> str:
    """Align ``key, text`` rows where they lie and write the result to a shared folder, which is returned.

    Each document gives a row with the numbers of its words, each block of documents one more
    with its words' sizes and links and with its linked pairs and their counts.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((a_vocabulary, b_vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(*shared.value)
        aligner.forget()
        block, size, used = TaskContext.get().partitionId() << 32, 0, []

        def rows(keys: pa.Array, digests: list, words: list, block_row: tuple = (None, None, None)) -> pa.RecordBatch:
            n = len(keys)
            whole = [pa.array([v] * n, kind) for v, kind in zip(block_row, (pa.binary(), pa.binary(), PAIR_LIST))]
            return pa.RecordBatch.from_arrays(
                [keys, pa.array([block] * n, pa.int64()), pa.array(digests, pa.string()), pa.array(words, pa.binary()), *whole],
                ["key", "block", "groups_sha256", "words", "sizes", "links", "pairs"])

        def close(kind: pa.DataType) -> pa.RecordBatch:
            sizes, links = np.concatenate(aligner.sizes), np.concatenate(aligner.links)
            times = np.bincount(np.frombuffer(b"".join(used), np.int32), minlength=len(sizes))
            pairs, at = np.unique(links, return_inverse=True)
            n = np.bincount(at, np.repeat(times, sizes[:, 2]), minlength=len(pairs)).astype(np.int64)
            listed = [{"a": p >> 32, "b": p & 0xFFFFFFFF, "n": c} for p, c in zip(pairs.tolist(), n.tolist())]
            return rows(pa.nulls(1, kind), [None], [None], (sizes.tobytes(), at.astype(np.int32).tobytes(), listed))

        kind = None
        for batch in batches:
            kind = batch.column("key").type
            for begin in range(0, batch.num_rows, 256):
                texts = batch.column("text")[begin:begin + 256].to_pylist()
                digests, words = [], []
                for groups, numbers in aligner.align(texts):
                    digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                    words.append(numbers.tobytes())
                used += words
                yield rows(batch.column("key")[begin:begin + 256], digests, words)
                size += sum(len(text or "") for text in texts)
                if size >= block_bytes:
                    yield close(kind)
                    aligner.forget()
                    block, size, used = block + 1, 0, []
        if used:
            yield close(kind)

    schema = StructType([StructField("key", documents.schema["key"].dataType), *StructType.fromDDL(
        f"block long, groups_sha256 string, words binary, sizes binary, links binary, pairs {PAIRS}").fields])
    folder = work_path(spark, "aligned")
    documents.mapInArrow(run, schema).write.parquet(folder)
    return folder


def pair_totals(aligned: DataFrame) -> DataFrame:
    """For each block and pair (by its place in the block's list): ``total`` links of the pair in the
    corpus, and whether no other partner of its second token has more."""
    pairs = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    total = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    ranked = total.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))
    return pairs.join(ranked, ["a", "b"]).select("block", "place", "total", "best")


def align_tokens(documents: DataFrame, a_vocabulary: bytes, b_vocabulary: bytes, key: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align a byte-level vocabulary (A) with a piece vocabulary (B) over every text.

    ``a_vocabulary`` is the content of a ``tokenizers`` JSON file, ``b_vocabulary`` that of a
    ``sentencepiece`` model. A space is put before each text. One row per document: the key; the
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``, links whose pair is the most
    frequent one of its B token (ties included); ``count_sum``, the corpus-wide counts of all its links
    added up; and ``groups_sha256``, a digest of all groups. A text that is null, empty or not given back
    by the tokens of either vocabulary has zeros and an empty digest. Repeated rows and rows
    with null or equal keys are kept apart; other columns are left out.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    folder = align_blocks(rows, a_vocabulary, b_vocabulary, block_bytes)

    def add_up(found: pa.Table, totals: pa.Table) -> pa.Table:
        whole = found.filter(pa.compute.is_valid(found["sizes"])).select(["sizes", "links"]).to_pylist()[0]
        sizes = np.frombuffer(whole["sizes"], np.int32).reshape(-1, 3)
        links, first = np.frombuffer(whole["links"], np.int32), np.cumsum(np.r_[0, sizes[:, 2]])
        total = np.zeros((totals.num_rows, 2), np.int64)
        total[totals["place"].to_numpy()] = np.stack([totals["best"].to_numpy().astype(np.int64), totals["total"].to_numpy()], axis=1)
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(total[links], axis=0)])
        each = np.concatenate([sizes, sizes[:, 2:], sums[first[1:]] - sums[first[:-1]]], axis=1)
        docs = found.filter(pa.compute.is_valid(found["words"]))
        counts = [each[np.frombuffer(words.as_py(), np.int32)].sum(axis=0) for words in docs["words"]]
        columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
        return pa.table([docs["key"], *map(pa.array, columns), docs["groups_sha256"]], names=["key", *COUNTS, "groups_sha256"])

    schema = StructType([rows.schema["key"], *StructType.fromDDL(", ".join(f"{n} long" for n in COUNTS) + ", groups_sha256 string").fields])
    read = documents.sparkSession.read
    aligned, totals = read.parquet(folder).drop("pairs"), pair_totals(read.parquet(folder))
    counted = aligned.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(add_up, schema)
    return counted.withColumnRenamed("key", key)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A file of a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents aligned between a byte-level and a piece vocabulary."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokens(documents, read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model"))

"""Alignment of two tokenizers against whole-text encoding. The texts are made up, odd characters included."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlens.llm.token_alignment import align_tokens, byte_characters, read_vocabulary

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def texts():
    rng = random.Random(4)
    pieces = ["river", "Don't", "naïve", "🌊", "東京", "12,5", "a b", "x\ty", "\n", "  ", "", "<|endoftext|>", "</s>", "é́", "\x1c", "http://a.b/c?d=1"]
    rows = [None, "", " ", "\n", " leading", "trailing ", "a  b   c", "kept ▁ mark", "x" * 3000, "    z"]
    rows += [" ".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    return rows + [rows[20], rows[20]]


def whole_text_tokens(text):
    """Ids and byte strings of both vocabularies over the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{FILES[0]}")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/{FILES[1]}")
    value = byte_characters()
    for one in text:
        found = a.encode(f" {one}", add_special_tokens=False)
        ids = b.encode(one)
        names = [b.id_to_piece(i) for i in ids]
        yield (found.ids, [bytes(value[c] for c in token) for token in found.tokens],
               ids, [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)])


def expected(rows):
    docs, counts = [], Counter()
    for text, (a, a_bytes, b, b_bytes) in zip(rows, whole_text_tokens([t or "" for t in rows])):
        raw = f" {text}".encode() if text else None
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            docs.append((0, 0, [], ""))
            continue
        groups, links, i, j = [], [], 0, 0
        a_ends, b_ends = (list(accumulate(map(len, t))) for t in (a_bytes, b_bytes))
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        docs.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, links, digest in docs]


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_alignment_equals_that_of_whole_texts(spark, block_bytes):
    rows = texts()
    keys = [None, *range(2**60, 2**60 + len(rows) - 1)]  # a null key leaves large ones as they are
    table = spark.createDataFrame([(k, t, "clash") for k, t in zip(keys, rows)], "doc_id long, text string, block string").repartition(3)
    found = [tuple(r) for r in align_tokens(table, *map(read_vocabulary, FILES), block_bytes=block_bytes).collect()]
    order = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(found, key=order) == [(k, *values) for k, values in zip(keys, expected(rows))]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty, *map(read_vocabulary, FILES)).count() == 0

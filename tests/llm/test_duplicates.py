"""Duplicate removal and grouping against plain, quadratic versions. All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from revlens.llm.near_duplicates import similar_groups
from revlens.llm.repeated_bytes import Suffixes, remove_repeated_bytes
from revlens.llm.repeated_passages import remove_repeated_passages
from revlens.llm.textblocks import bucket_order


def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(60))
    base = [word() for _ in range(120)]
    rows = [None, "", " \t\n", "one", "One", "two words", "x" * 500, "x" * 350, "ab " * 90]
    for _ in range(25):
        rows.append(" ".join([*(word() for _ in range(rng.randint(0, 80))), passage[:rng.randint(150, 400)], word()]))
    for _ in range(60):  # copies of one text with up to six changed words
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "old", word()])
        rows.append("\n".join(copy) if rng.random() < 0.3 else " ".join(copy).upper() if rng.random() < 0.1 else " ".join(copy))
    rows += [rows[20], rows[40], rows[40]]
    rng.shuffle(rows)
    return list(enumerate(rows))


SCHEMA = "doc_id long, text string, kept string, size int"


def frame(spark, rows):
    return spark.createDataFrame([(k, t, "clash", 1) for k, t in rows], SCHEMA)


def words_of(text, lower=False):
    raw = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", raw.lower() if lower else raw)


@pytest.mark.parametrize("hot", [2, 20, 4000])
def test_repeated_bytes_match_plain_search(spark, hot):
    rows, seen, expected = texts(), set(), {}
    for key, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(raw[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[key] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated_bytes(frame(spark, rows), hot_suffixes=hot).collect()}
    assert found == expected and sum(v[1] for v in expected.values()) > 10_000


def test_strings_around_a_hot_passage_spread_evenly():
    rng = random.Random(7)
    noise = lambda: "".join(rng.choice("abcdefgh ") for _ in range(150))
    passage = noise()
    rows = pd.DataFrame({"key": range(500), "text": [noise() + passage + noise() for _ in range(500)]})
    suffixes = Suffixes(rows, 8, 100)
    lead, copies = np.unique(suffixes.lead, return_counts=True)
    assert copies.max() >= 500
    hot = np.flatnonzero(np.isin(suffixes.lead, lead[copies >= 500]))
    hashes, at, later = suffixes.hot_strings(hot, b"\n".join(suffixes.block.texts))
    sizes = np.diff(bucket_order(hashes, 8)[2])
    assert len(sizes) == 8 and sizes.max() < 1.2 * sizes.mean()
    assert len(np.unique(hashes)) == len(at) and len(at) + len(later) == suffixes.count[hot].sum()


def test_repeated_passages_match_plain_search(spark):
    rows, expected = texts(), {}
    words = {key: words_of(text) for key, text in rows}
    count = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - 34):
            if count[tuple(own[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        expected[key] = (len(own), len(gone), kept)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert found == expected and sum(v[1] for v in expected.values()) > 1000


def test_similar_groups_match_all_pairs(spark):
    rows = texts()
    sets = {}
    for key, text in rows:
        own = words_of(text, lower=True)
        sets[key] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    expected = {key: (len(sets[key]), find(key)) for key in sets}
    found = {r["doc_id"]: (r["n_shingles"], r["group"]) for r in similar_groups(frame(spark, rows)).collect()}
    assert found == expected and len({g for _, g in expected.values()}) < len(rows) - 20


def test_empty_tables(spark):
    empty = frame(spark, [(1, "a")]).where("false")
    for operator in (remove_repeated_bytes, remove_repeated_passages, similar_groups):
        assert operator(empty).count() == 0


def test_checksum_of_kept_text_is_stable(spark):
    rows = texts()
    digest = lambda: hashlib.sha256("".join(sorted(r["kept"] for r in remove_repeated_passages(frame(spark, rows)).collect())).encode()).hexdigest()
    assert digest() == digest()


def test_large_keys_beside_a_null_key_stay_exact(spark):
    rows = [(None, "b" * 150), (2**60 + 1, "a" * 150), (2**60 + 3, "a" * 150 + "x"), (2**60 + 5, None)]
    found = {r["doc_id"]: r["n_removed"] for r in remove_repeated_bytes(frame(spark, rows)).collect()}
    assert found == {None: 149, 2**60 + 1: 149, 2**60 + 3: 150, 2**60 + 5: 0}
    found = {r["doc_id"]: r["n_words"] for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert found == {None: 1, 2**60 + 1: 1, 2**60 + 3: 1, 2**60 + 5: 0}

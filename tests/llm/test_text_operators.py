"""Scoring, filtering and packing operators on small made-up texts and URLs."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.decontamination import find_leaks
from revlens.llm.language_model import document_likelihood, score_texts
from revlens.llm.packing import Packer, pack_documents
from revlens.llm.quality_rules import filter_quality
from revlens.llm.toxicity import fit, fit_on, score_toxicity
from revlens.llm.url_filter import filter_urls
from revlens.llm.web_archive import read_archives, write_archives


def words(rng, n):
    return " ".join(rng.choice(["the", "sea", "of", "Green", "stones", "is", "deep", "and", "old", "river"]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_matches_plain_counts(spark, order):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randint(1, 60)), i % 4 != 0) for i in range(60)] + [(60, None, True), (61, " ", False), (62, "UNSEEN sea", None)]
    docs = {k: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["</s>"] for k, t, _ in rows}
    counts = [Counter(tuple(docs[k][i:i + n]) for k, _, train in rows if train for i in range(len(docs[k]) - n + 1)) for n in range(1, order + 1)]
    total, kinds = sum(counts[0].values()), len(counts[0])

    def p(gram):
        if len(gram) == 1:
            return (counts[0][gram] + 0.5) / (total + 0.5 * (kinds + 1))
        after = [c for g, c in counts[len(gram) - 1].items() if g[:-1] == gram[:-1]]
        lower = p(gram[1:])
        return (max(counts[len(gram) - 1][gram] - 0.75, 0) + 0.75 * len(after) * lower) / sum(after) if after else lower

    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"), order=order).collect()
    assert len(found) == len(rows)
    for r in found:
        own = docs[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
        assert r["n_known"] == sum((w,) in counts[0] for w in own)
        assert r["score"] == pytest.approx(sum(math.log10(p(tuple(own[max(0, i - order + 1):i + 1]))) for i in range(len(own))))


def test_rows_with_null_keys_teach_and_leave_large_keys_exact(spark):
    rows = [(None, "sea", True), (2**60 + 1, "sea", False), (2**60 + 3, None, False)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    assert {k: r["n_known"] for k, r in found.items()} == {None: 2, 2**60 + 1: 2, 2**60 + 3: 1}
    assert {r["train_tokens"] for r in found.values()} == {2}


def test_documents_are_scored_with_trigrams(spark, tmp_path):
    rng = random.Random(6)
    table = spark.createDataFrame([(i, words(rng, 50)) for i in range(40)], "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["held_out"], r["score"]) for r in document_likelihood(spark, str(tmp_path)).collect()}
    trained = F.col("doc_id").isin([k for k, (held_out, _) in found.items() if not held_out])
    expected = {r["doc_id"]: r["score"] for r in score_texts(table, trained, order=3).collect()}
    assert {k: score for k, (_, score) in found.items()} == pytest.approx(expected)


def test_toxicity_learns_a_stem_from_two_texts():
    """Syllables and the toxic stem are made up."""
    rng = np.random.default_rng(0)
    syllables = ["ka", "lo", "mi", "ren", "tas", "vu", "der", "pol", "sin", "go"]

    def text(toxic):
        endings = rng.choice(syllables, 5 * toxic, replace=False)
        return " ".join(["".join(rng.choice(syllables, 3)) for _ in range(60)] + ["grumbax" + e for e in endings]).encode()

    labels = np.array([1] * 2 + [0] * 40)
    model = fit([text(label) for label in labels], labels, 0.05)
    assert model.scores([text(1) for _ in range(20)]).min() > model.scores([text(0) for _ in range(20)]).max()


def test_toxicity_finds_misspelt_insults(spark):
    rng = random.Random(2)
    insults = ["grumblewort", "snarkface", "blatherskite"]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        text = words(rng, rng.randint(5, 200)).split()
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_on(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [(1, "you old grumblewrt and snarkfaces"), (2, "the deep river is old"), (3, None), (4, "")]
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.3 > scores[2] and scores[3] == scores[4] == pytest.approx(0.25)


def test_leaks_are_found_despite_edits(spark):
    item = "Élan vital was, in 1907, the name for a force that drives all living things"
    docs = [(1, f"intro {item.upper()} end"), (2, "before " + item.replace("living", "livng").replace("drives", "drive") + " after"),
            (3, "the force that drives things is another matter altogether, in every way"), (4, None), (5, ""), (6, item)]
    items = [(7, item), (8, "short"), (9, None)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(1, 7, 0), (2, 7, 2), (6, 7, 0)}
    one = next(r for r in found if r["doc_id"] == 1)
    assert docs[0][1][one["begin"]:one["end"]] == item.upper()


def test_quality_counts_and_adaptive_limits(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 80), "en", "a") for i in range(150)]
    rows += [(1000, " ".join(w + "###" for w in words(rng, 80).split()), "en", "a"), (1001, "one two three four five six seven eight nine " * 5, None, None),
             (1002, None, "en", "a"), (1003, "a b\n\na b\n c", "xx", "y")]
    found = {r["doc_id"]: r for r in filter_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows) and all(found[i]["kept"] for i in range(150))
    assert not found[1000]["kept"] and not found[1000]["base_failed"] and found[1000]["n_symbols"] == 240
    assert found[1001]["n_repeat_words"] == 45 and found[1001]["base_failed"]
    assert found[1002]["n_words"] == 0 and (found[1003]["n_words"], found[1003]["n_dup_lines"], found[1003]["word_chars"]) == (5, 1, 5)


def test_quality_limits_hold_in_sources_full_of_junk(spark):
    rng = random.Random(5)
    junk = lambda: " ".join(w + "###" for w in words(rng, 80).split())  # made up for the test
    rows = []
    for lang, source, share in [("en", "a", 0), ("en", "b", 40), ("en", "c", 80), ("en", "d", 0), ("fr", "a", 40)]:
        rows += [(len(rows) + i, junk() if i % 100 < share else words(rng, 80), lang, source) for i in range(200)]
    for table in (rows, [r for r in rows if r[2] == "fr"]):
        found = filter_quality(spark.createDataFrame(table, "doc_id long, text string, lang string, source string")).collect()
        assert len(found) == len(table) and all(r["kept"] == (r["n_symbols"] == 0) for r in found)


def test_packer_loses_nothing_and_never_overfills():
    rng = np.random.default_rng(0)
    packer, docs = Packer(64, 4), {i: rng.integers(0, 99, rng.integers(1, 200)).astype(np.uint32) for i in range(200)}
    for key, ids in docs.items():
        packer.add(key, ids)
        assert len(packer.open) <= 4
    packer.finish()
    back, filled = {k: [] for k in docs}, Counter()
    for key, start, length, ids, total, sequence, offset in packer.done:
        assert offset == filled[sequence] and total == len(docs[key])
        filled[sequence] += length
        back[key].append((start, ids))
    assert all(b"".join(i for _, i in sorted(v)) == docs[k].tobytes() for k, v in back.items())
    assert all(n == 64 or n < 64 and n & (n - 1) == 0 for n in filled.values())


def test_packing_encodes_whole_texts(spark):
    vocabulary = json.dumps({"version": "1.0", "added_tokens": [{"id": 9, "content": "<end>", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}],
                             "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "decoder": None, "truncation": None, "padding": None,
                             "model": {"type": "WordLevel", "vocab": {"a": 3, "b": 4, "?": 5, "<end>": 9}, "unk_token": "?"}})
    rows = [(1, "a b  a"), (2, None), (3, "<end> b"), (4, "a<end>")]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).orderBy("doc_id", "start").collect()
    ids = {}
    for r in found:
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(bytes(r["ids"]), np.uint32).tolist())
    assert ids == {1: [3, 4, 3, 2], 2: [2], 3: [9, 4, 2], 4: [3, 9, 2]}
    large = spark.createDataFrame([(2**60 + 1, "a"), (None, "b"), (2**60 + 3, None)], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in pack_documents(large, vocabulary).collect()} == {2**60 + 1, None, 2**60 + 3}
    assert pack_documents(large.limit(0), vocabulary).count() == 0


def test_archives_round_trip(spark, tmp_path):
    same = "<p>équal</p>\r\n\r\nWARC/1.1\r\n" * 9
    rows = [(1, "http://a.example/x?y#z", same), (2, "https://b.example", same), (3, None, None), (4, "http://c.example/ d", "tiny"), (5, "http://c.example", "tiny")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    found = {int(r["metadata"]["key"]): r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert set(found) == {1, 2, 3, 4, 5} and all(r["request_id"] for r in found.values())
    assert {k: r["response"]["record_type"] for k, r in found.items()} == {1: "response", 2: "revisit", 3: "response", 4: "response", 5: "response"}
    assert found[1]["response"]["payload"] == same and found[3]["response"]["payload"] == ""
    assert found[2]["response"]["refers_to"] == found[1]["capture_id"]


def test_url_rules_then_models(spark):
    rows = [(i, f"https://good{i}.com/news/{i}") for i in range(60)] + [(100 + i, f"http://casino{i}.net/fr/win/{i}") for i in range(60)]
    odd = [(900, None, "", "", None), (901, "no scheme", "", "", None), (902, "HTTP://Www.Example.COM/en/1?a", "www.example.com", "/en/1", "www.example.com/en/"),
           (903, "http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"), (904, "http://casino7.org/fr/win/3", "casino7.org", "/fr/win/3", None),
           (905, "http://good3.org/news/5", "good3.org", "/news/5", None)]
    table = spark.createDataFrame(rows + [o[:2] for o in odd], "page_id long, url string")
    found = {r["page_id"]: r for r in filter_urls(table).collect()}
    assert [(k, u, found[k]["host"], found[k]["path"], found[k]["rule"])[0:1] + tuple(found[k][c] for c in ("url", "host", "path", "rule")) for k, u, *_ in odd] == odd
    assert [found[k]["verdict"] for k in (902, 903, 904, 905)] == ["allow", "block", "block", "allow"]
    assert {r["verdict"] for r in filter_urls(table.where("page_id > 900 and page_id < 902")).collect()} == {"allow"}

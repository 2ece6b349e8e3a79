"""Language identification on made-up languages, and the code lengths behind it."""

import random

import numpy as np
import pytest

from revlens.llm.language_id import ByteTree, fit_languages, grams, identify_language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "lha", "nho", "ém"]}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(lang, sentence(rng, lang)) for lang in SYLLABLES for _ in range(40)] + [(None, "ignored"), ("aa", None), ("dd", "")]
    return fit_languages(spark.createDataFrame(rows, "lang string, text string"))


def test_unseen_texts_get_their_language(spark, model):
    rng = random.Random(9)
    rows = [(lang, sentence(rng, lang, n).upper()) for lang in SYLLABLES for n in (2, 30, 3000)]
    found = identify_language(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert [r["lang_pred"] for r in found] == [r["lang"] for r in found]
    assert all(0.5 < r["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, "old"), ("", "old"), (" \n", "old"), ("12, 5 %!", "old"), ("é", "old")]
    found = identify_language(spark.createDataFrame(rows, "text string, score string"), model).collect()
    assert [(r["lang_pred"] == "und", r["score"] == 0) for r in found] == [(True, True)] * 4 + [(False, False)]


def test_without_training_texts_all_is_undetermined(spark):
    empty = fit_languages(spark.createDataFrame([], "lang string, text string"))
    found = identify_language(spark.createDataFrame([("text",)], "text string"), empty).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)]
    assert identify_language(spark.createDataFrame([], "text string"), empty).count() == 0


def test_chances_of_all_bytes_add_up_to_one():
    packed, _ = grams([b"abracadabra, abracadabra", b"abbra cad"], 2)
    kinds, counts = np.unique(packed, return_counts=True)
    tree = ByteTree(kinds, counts, 2)
    for context in (b"ab", b"ra", b"zb", b"zz", b"a,", b"  "):
        after = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert np.exp2(-tree.code_lengths(after)).sum() == pytest.approx(1)


def test_code_length_of_a_known_context():
    """After "ab" come c twice and d once: c costs log2((3 + 2) / 2) bits. After an unseen context
    that ends in b, the statistics after b hold."""
    packed, _ = grams([b"abcabcabd"], 2)
    kinds, counts = np.unique(packed, return_counts=True)
    tree = ByteTree(kinds, counts, 2)
    cost = lambda gram: tree.code_lengths(np.array([int.from_bytes(gram, "big")], np.uint64))[0]
    assert cost(b"abc") == pytest.approx(np.log2(5 / 2))
    assert cost(b"xbd") == pytest.approx(np.log2(5))

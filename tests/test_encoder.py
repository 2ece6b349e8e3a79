"""The text encoder against a plain version that encodes one text at a time. Weights and texts are made up."""

import math
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.operators import encoder as en

SIZE = 6
TOKENS = ["[CLS]", "[SEP]", "[UNK]", *"abcdefghij", *(f"##{c}" for c in "abcdefghij"), "bad", "##bad", "bag", "cafe", "##de"]
TEXTS = [None, "", "  \n", "bad", "BAD bag!", "Café bagbad", "zz top", "bade_bag 東 🙂", "a" * 101, "bad " * 300, "a b c d e f g h i j"]


def model_tables(spark, positions=40):
    rng = random.Random(8)
    row = lambda: [rng.gauss(0, 1) for _ in range(SIZE)]
    tokens = spark.createDataFrame([(t, row()) for t in TOKENS], "token string, vector array<double>")
    sizes = {"position": positions, "query": SIZE, "key": SIZE, "value": SIZE, "output": 9, "classifier": 4}
    weights = [(name, i, row()) for name, n in sizes.items() for i in range(n)]
    return tokens, spark.createDataFrame([*weights, weights[3]], "matrix string, row_no int, weights array<double>")


@pytest.fixture(scope="module")
def encoder(spark):
    return en.load_encoder(*model_tables(spark))


def plain_hidden(encoder, text, limit):
    """Token by token, with loops."""
    folded = "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if unicodedata.category(c) != "Mn")
    words, word = [], ""
    for c in folded + " ":
        if c.isalnum():
            word += c
            continue
        words += [word] * bool(word) + [c] * (not c.isspace())
        word = ""
    tokens = ["[CLS]"]
    for word in words:
        found, rest = [], word
        while rest:
            options = [t for t in TOKENS if t[0] != "[" and t.startswith("##") == bool(found) and rest.startswith(t.removeprefix("##"))]
            if not options or len(word) > 100:
                found = ["[UNK]"]
                break
            found.append(max(options, key=len))
            rest = rest[len(found[-1].removeprefix("##")):]
        tokens += found
    tokens = [*tokens[:limit - 1], "[SEP]"]
    w = encoder.weights
    x = [encoder.vectors[encoder.tokens.index(t)] + w["position"][i] for i, t in enumerate(tokens)]
    out = []
    for own in x:
        match = [math.exp((w["query"] @ own) @ (w["key"] @ other) / math.sqrt(SIZE)) for other in x]
        out.append(own + sum(m * (w["value"] @ other) for m, other in zip(match, x)) / sum(match))
    return out


def test_sentence_vectors_equal_the_plain_version(spark, encoder):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    found = {r["id"]: r["vector"] for r in en.encode_sentences(df, encoder, batch_size=4, max_tokens=30).collect()}
    for i, text in enumerate(TEXTS):
        vector = encoder.weights["output"] @ np.mean(plain_hidden(encoder, text, 30), axis=0)
        assert found[i] == pytest.approx(vector / np.linalg.norm(vector), abs=1e-6)


def test_probabilities_do_not_depend_on_the_batch(spark, encoder):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    first = {r["id"]: r for r in en.score_transformer(df, encoder, batch_size=3).collect()}
    again = {r["id"]: r for r in en.score_transformer(df.orderBy(F.desc("id")), encoder, batch_size=64).collect()}
    for i, text in enumerate(TEXTS):
        p = [first[i][f"p_{label.lower()}"] for label in LABELS]
        logits = encoder.weights["classifier"] @ plain_hidden(encoder, text, 40)[0]
        assert p == pytest.approx(np.exp(logits) / np.exp(logits).sum())
        assert p == pytest.approx([again[i][f"p_{label.lower()}"] for label in LABELS])
        assert sum(p) == pytest.approx(1) and first[i]["label"] == LABELS[p.index(max(p))] and first[i]["confidence"] == max(p)


def test_short_texts_are_not_padded_to_the_longest(encoder, monkeypatch):
    shapes, hidden = [], en.TextEncoder.hidden
    monkeypatch.setattr(en.TextEncoder, "hidden", lambda self, ids, tokens: shapes.append((len(ids), max(map(len, ids)))) or hidden(self, ids, tokens))
    encoder.sentence_vectors(["a"] * 20 + ["a " * 30], 40)
    assert sorted(shapes) == [(1, 32), (20, 3)]


def test_incomplete_models_are_refused(spark):
    tokens, weights = model_tables(spark)
    with pytest.raises(ValueError, match="UNK"):
        en.load_encoder(tokens.where("token != '[UNK]'"), weights)
    with pytest.raises(ValueError, match="query lacks rows"):
        en.load_encoder(tokens, weights.where("matrix != 'query' or row_no != 2"))

"""Sentence vectors and class probabilities from a small frozen attention encoder.

The encoder is a pair of tables: a word-piece vocabulary with a vector for each token, and
weight matrices by row. Texts become tokens by longest match; every token then looks at all
others once (scaled dot-product attention with a residual connection). The mean over a
text's tokens, projected and scaled to length 1, is its sentence vector; the first token
goes to a softmax over the labels.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from revlens import LABELS

START, END, UNKNOWN = "[CLS]", "[SEP]", "[UNK]"
WORDS = re.compile(r"[^\W_]+|[^\w\s]|_")
MAX_WORD = 100
MAX_MODEL_VALUES = 50_000_000
CACHED_WORDS = 1 << 16
MATRICES = ("position", "query", "key", "value", "output", "classifier")


@dataclass
class TextEncoder:
    """Vocabulary and weights; every matrix maps a token's vector by ``matrix @ vector``."""

    tokens: list[str]
    vectors: np.ndarray
    weights: dict[str, np.ndarray]
    known: dict[str, list[int]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.number = {token: i for i, token in enumerate(self.tokens)}
        self.longest = max(map(len, self.tokens))

    def pieces(self, word: str) -> list[int]:
        """Longest known pieces from left to right; one unknown token if some part has no piece."""
        found, start = [], 0
        while start < len(word) <= MAX_WORD:
            lead = "##" if start else ""
            for end in range(min(len(word), start + self.longest), start, -1):
                if (number := self.number.get(lead + word[start:end])) is not None:
                    break
            else:
                break
            found.append(number)
            start = end
        return found if start == len(word) else [self.number[UNKNOWN]]

    def token_ids(self, text: str, max_tokens: int) -> list[int]:
        """Tokens of the lower-case, accent-free text, cut to ``max_tokens`` with start and end."""
        plain = text.lower()
        if not plain.isascii():
            plain = "".join(c for c in unicodedata.normalize("NFD", plain) if unicodedata.category(c) != "Mn")
        ids = [self.number[START]]
        for word in WORDS.finditer(plain):
            if len(ids) >= max_tokens - 1:
                break
            word = word.group()
            if word not in self.known:
                if len(self.known) >= CACHED_WORDS:
                    self.known.clear()
                self.known[word] = self.pieces(word)
            ids += self.known[word]
        return [*ids[:max_tokens - 1], self.number[END]]

    def hidden(self, ids: list[list[int]], tokens: slice) -> tuple[np.ndarray, np.ndarray]:
        """Vectors after attention (text, token, dimension) of the given tokens, and which of all tokens are not padding."""
        lengths = np.array([len(each) for each in ids])
        real = np.arange(lengths.max(initial=0)) < lengths[:, None]
        padded = np.zeros(real.shape, np.int64)
        padded[real] = np.concatenate([np.zeros(0, np.int64), *ids])
        x = self.vectors[padded] + self.weights["position"][:real.shape[1]]
        key, value = (x @ self.weights[name].T for name in ("key", "value"))
        x = x[:, tokens]
        match = x @ self.weights["query"].T @ key.transpose(0, 2, 1) / np.sqrt(x.shape[2])
        return x + softmax(np.where(real[:, None, :], match, -np.inf)) @ value, real

    def by_length(self, texts: list[str], max_tokens: int, size: int, method: Callable) -> np.ndarray:
        """``method`` of the texts' tokens, a row of ``size`` values each. Texts of like length go together,
        as attention costs the square of the longest one's tokens for all."""
        ids = [self.token_ids(text, min(max_tokens, len(self.weights["position"]))) for text in texts]
        kind, out = np.array([len(each).bit_length() for each in ids], int), np.zeros((len(ids), size))
        for each in np.unique(kind):
            at = np.flatnonzero(kind == each)
            out[at] = method([ids[i] for i in at])
        return out

    def sentence_vectors(self, texts: list[str], max_tokens: int) -> np.ndarray:
        def encode(ids: list[list[int]]) -> np.ndarray:
            hidden, real = self.hidden(ids, slice(None))
            mean = (hidden * real[:, :, None]).sum(axis=1) / real.sum(axis=1)[:, None]
            vectors = mean @ self.weights["output"].T
            return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

        return self.by_length(texts, max_tokens, len(self.weights["output"]), encode)

    def probabilities(self, texts: list[str], max_tokens: int) -> np.ndarray:
        def classify(ids: list[list[int]]) -> np.ndarray:
            return softmax(self.hidden(ids, slice(0, 1))[0][:, 0] @ self.weights["classifier"].T)

        return self.by_length(texts, max_tokens, len(self.weights["classifier"]), classify)


def softmax(x: np.ndarray) -> np.ndarray:
    grown = np.exp(x - x.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def load_encoder(tokens: DataFrame, weights: DataFrame) -> TextEncoder:
    """Collect the encoder's tables (token, vector) and (matrix, row_no, weights), repeated rows once.

    A model of over 50 million values is refused, as every worker holds a copy."""
    size = lambda table, column: table.agg(F.coalesce(F.sum(F.size(column)), F.lit(0))).first()[0]
    values = size(tokens, "vector") + size(weights, "weights")
    if values > MAX_MODEL_VALUES:
        raise ValueError(f"the encoder has {values} values, more than {MAX_MODEL_VALUES}")
    rows = {row["token"]: row["vector"] for row in tokens.collect()}
    if missing := {START, END, UNKNOWN} - rows.keys():
        raise ValueError(f"the vocabulary lacks {sorted(missing)}")
    parts = {name: {} for name in MATRICES}
    for row in weights.where(F.col("matrix").isin(*MATRICES)).collect():
        parts[row["matrix"]][row["row_no"]] = row["weights"]
    for name, part in parts.items():
        if sorted(part) != list(range(len(part))) or not part:
            raise ValueError(f"matrix {name} lacks rows")
    names = sorted(rows)
    return TextEncoder(names, np.array([rows[n] for n in names], float), {name: np.array([part[i] for i in range(len(part))], float) for name, part in parts.items()})


def _applied(encoder: TextEncoder, method: Callable, kind, batch_size: int, max_tokens: int, text: Column) -> Column:
    def load():
        return lambda texts: method(encoder, texts.tolist(), max_tokens)

    return predict_batch_udf(load, return_type=ArrayType(kind), batch_size=batch_size)(F.coalesce(text, F.lit("")))


def encode_sentences(df: DataFrame, encoder: TextEncoder, text: str = "text", vector: str = "vector",
                     batch_size: int = 64, max_tokens: int = 256) -> DataFrame:
    """Add the sentence vector of every text. A null text counts as empty, which has a vector, too."""
    return df.withColumn(vector, _applied(encoder, TextEncoder.sentence_vectors, FloatType(), batch_size, max_tokens, F.col(text)))


def score_transformer(df: DataFrame, encoder: TextEncoder, text: str = "text", batch_size: int = 32, max_tokens: int = 128) -> DataFrame:
    """Add ``label``, ``confidence`` and a probability for each label (``p_negatif`` ...) to every row.

    Equal probabilities give the first label. A null text counts as empty."""
    scored = df.withColumn("_p", _applied(encoder, TextEncoder.probabilities, DoubleType(), batch_size, max_tokens, F.col(text)))
    top = F.array_max("_p")
    label = F.element_at(F.array(*map(F.lit, LABELS)), F.array_position("_p", top).cast("int"))
    return scored.withColumns({"label": label, "confidence": top, **{f"p_{name.lower()}": F.col("_p")[i] for i, name in enumerate(LABELS)}}).drop("_p")

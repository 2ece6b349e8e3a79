"""Term extraction as a TF-IDF vectoriser counts it: unigrams and bigrams.

Text is lower-cased, decomposed compatibly (NFKD) and stripped of combining
marks; tokens are maximal runs of two or more word characters (letters, digits,
underscore). Bigrams are consecutive token pairs joined by one space.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

WORD = re.compile(r"\w{2,}")
# Texts split at once, as their terms take many times their bytes.
TEXTS_AT_ONCE = 1000


def _words(text: str | None) -> list[str]:
    text = (text or "").lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return WORD.findall(text)


def _lists(texts: pa.Array, split: Callable[[str | None], list[str]]) -> pa.Array:
    """The strings that ``split`` finds in each text."""
    parts = [pa.array([], pa.list_(pa.string()))]
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        parts.append(pa.array([split(t) for t in texts[at:at + TEXTS_AT_ONCE].to_pylist()], pa.list_(pa.string())))
    return pa.concat_arrays(parts)


@F.arrow_udf(ArrayType(StringType()))
def tokens(texts: pa.Array) -> pa.Array:
    """Array of word tokens of two or more characters, in text order."""
    return _lists(texts, _words)


@F.arrow_udf(ArrayType(StringType()))
def terms(texts: pa.Array) -> pa.Array:
    """Unigrams followed by bigrams, with repeats, as a TF-IDF vectoriser counts them."""
    def split(text: str | None) -> list[str]:
        words = _words(text)
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    return _lists(texts, split)


def count_lists(lists: pa.ListArray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and count of each distinct code in each list; ``codes`` has one code below ``size`` for
    each item of the lists, or -1 to leave it out."""
    row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    pairs, counts = np.unique((row * size + codes)[codes >= 0], return_counts=True)
    return pairs // max(size, 1), pairs % max(size, 1), counts


@F.arrow_udf(ArrayType(StructType([StructField("term", StringType()), StructField("tf", IntegerType())])))
def counted(lists: pa.Array) -> pa.Array:
    """The distinct strings of each list with their counts."""
    coded = lists.flatten().dictionary_encode()
    row, code, tf = count_lists(lists, coded.indices.to_numpy(zero_copy_only=False), len(coded.dictionary))
    ends = np.searchsorted(row, np.arange(len(lists) + 1))
    items = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(code)), pa.array(tf, pa.int32())], ["term", "tf"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)


def term_counts(df: DataFrame, key: str, text: Column, carry: list[str] = (), keep_empty: bool = False) -> DataFrame:
    """(key, carry..., term, tf): one row per distinct term of each text.

    Terms are counted where their text lies; nothing is moved. With ``keep_empty`` a text
    without terms keeps one row with null term and tf.
    """
    rows = F.inline_outer if keep_empty else F.inline
    return df.select(key, *carry, counted(terms(text)).alias("_counted")).select(key, *carry, rows("_counted"))

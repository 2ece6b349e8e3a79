"""Column expressions for review text: cleaning, accent folding and features.

Character classes that must follow Python's Unicode rules (white space, accent
folding) are generated from ``unicodedata`` once per process and passed to Spark as
literal patterns or translation tables. What a job does to every review (light
cleaning, words, capitals) runs on Arrow batches with Python's own string methods,
which take a tenth of the time of such patterns.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

# ASCII white space as Java's default \s sees it: space, tab, LF, VT, FF, CR.
ASCII_SPACE_CLASS = r" \t\n\x0B\f\r"


def _java_class(code_points: list[int]) -> str:
    """Contents of a Java regex character class matching exactly ``code_points``."""
    ranges: list[tuple[int, int]] = []
    for cp in sorted(code_points):
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], cp)
        else:
            ranges.append((cp, cp))
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


@functools.lru_cache(maxsize=None)
def python_space_chars() -> str:
    """Every character Python's ``str.isspace`` accepts (what ``str.strip`` removes)."""
    return "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())


@functools.lru_cache(maxsize=None)
def python_space_class() -> str:
    """Regex class contents for Python's white space; includes U+001C..U+001F."""
    return _java_class([ord(c) for c in python_space_chars()])


@functools.lru_cache(maxsize=None)
def accent_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: characters whose canonical
    decomposition keeps exactly one ASCII character map to it.

    Derived from ``unicodedata``: NFD followed by dropping non-ASCII keeps,
    for every such character, a single ASCII letter or symbol.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        kept = "".join(c for c in unicodedata.normalize("NFD", ch) if ord(c) < 128)
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept)
        elif len(kept) > 1:
            raise ValueError(f"U+{cp:04X} folds to several characters")
    return "".join(src), "".join(dst)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing white space in Python's sense."""
    return F.trim(col, F.lit(python_space_chars()))


def fold_accents(col: Column) -> Column:
    """Canonical decomposition, then delete every non-ASCII character."""
    src, dst = accent_fold_table()
    return F.regexp_replace(F.translate(col, src, dst), r"[^\x00-\x7F]", "")


def clean_text(col: Column) -> Column:
    """Full cleaning: the result holds only a-z words separated by single spaces.

    Null becomes ''; lower case; tags and links become spaces; accents fold to
    ASCII (other non-ASCII characters vanish); everything but letters becomes
    a space; white-space runs collapse; the ends are trimmed.
    """
    ws = python_space_class()
    t = F.lower(F.coalesce(col, F.lit("")))
    t = F.regexp_replace(t, r"<[^>]+>", " ")
    t = F.regexp_replace(t, rf"https?://[^{ws}]+", " ")
    t = F.regexp_replace(t, rf"www\.[^{ws}]+", " ")
    t = fold_accents(t)
    ascii_ws = r"\t\n\x0B\f\r\x1C-\x1F "
    t = F.regexp_replace(t, rf"[^a-z{ascii_ws}]", " ")
    t = F.regexp_replace(t, rf"[{ascii_ws}]+", " ")
    return F.trim(t)


TAG, LINK = re.compile(r"<[^>]+>"), re.compile(r"https?://\S+|www\.\S+", re.ASCII)
# By byte: letters and ASCII white space stay, all else becomes a space.
PLAIN = bytes(c if chr(c) in "abcdefghijklmnopqrstuvwxyz \t\n\x0b\f\r" else 32 for c in range(256))


def _clean_basic(text: str) -> str:
    text = text.lower()
    if "<" in text:
        text = TAG.sub(" ", text)
    if "http" in text or "www." in text:
        text = LINK.sub(" ", text)
    # Every other character counts as one, however many bytes it has.
    return text.encode("ascii", "replace").translate(PLAIN).decode("ascii").strip(" ")


@F.arrow_udf(StringType())
def clean_text_basic(texts: pa.Array) -> pa.Array:
    """Light cleaning: lower case, drop tags, links and non-letters, trim spaces.

    No accent folding ('très' gives 'tr s'); inner runs of white space are
    kept; only U+0020 is trimmed; null stays null.
    """
    return pa.array([None if t is None else _clean_basic(t) for t in texts.to_pylist()], pa.string())


CLEANERS = {"basic": clean_text_basic, "full": clean_text}


def cleaner(name: str):
    try:
        return CLEANERS[name]
    except KeyError:
        raise ValueError(f"unknown cleaner {name!r}; use one of {sorted(CLEANERS)}") from None


def text_length(col: Column) -> Column:
    return F.length(F.coalesce(col, F.lit(""))).cast("int")


@F.arrow_udf(IntegerType())
def word_count(texts: pa.Array) -> pa.Array:
    """Runs of non-white-space characters, white space in Python's sense."""
    return pa.array([len(t.split()) if t else 0 for t in texts.to_pylist()], pa.int32())


def exclamation_count(col: Column) -> Column:
    t = F.coalesce(col, F.lit(""))
    return (F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))).cast("int")


ASCII = re.compile("[\x00-\x7f]+")
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
NO_CAPITALS = bytes(c for c in range(128) if not chr(c).isupper())


def _uppercase_ratio(text: str) -> float:
    plain = text.encode("ascii", "ignore")
    letters, upper = len(plain.translate(None, NO_LETTERS)), len(plain.translate(None, NO_CAPITALS))
    if len(plain) < len(text):
        kinds = [unicodedata.category(c) for c in ASCII.sub("", text)]
        letters += sum(k[0] == "L" for k in kinds)
        upper += kinds.count("Lu")
    return upper / letters if letters else 0.0


@F.arrow_udf(DoubleType())
def uppercase_ratio(texts: pa.Array) -> pa.Array:
    """Upper-case letters over all letters; 0.0 without letters."""
    return pa.array([_uppercase_ratio(t or "") for t in texts.to_pylist()], pa.float64())


def has_url(col: Column) -> Column:
    return F.coalesce(col, F.lit("")).rlike(r"(?i)https?://|www\.").cast("int")


FEATURE_COLUMNS = ("text_length", "word_count", "exclamation_count", "uppercase_ratio", "has_url")


def text_features(col: Column) -> list[Column]:
    """The five raw-text features, aliased, in their usual order."""
    return [
        text_length(col).alias("text_length"),
        word_count(col).alias("word_count"),
        exclamation_count(col).alias("exclamation_count"),
        uppercase_ratio(col).alias("uppercase_ratio"),
        has_url(col).alias("has_url"),
    ]

"""Judge URLs by site rules and, where none fits, by two character models.

The models are variable-order Markov models over the characters of URLs that the
rules accept and of URLs that they reject. A URL without a rule is rejected when the
rejected model explains it better, by more than a margin calibrated on labelled URLs
that neither model has seen.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 5
SAMPLE_PER_CLASS = 5000
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


class CharacterModel:
    """Markov model that uses the longest context it has seen, smoothed towards shorter ones."""

    def __init__(self, texts: Sequence[str], order: int = ORDER):
        self.order = order
        self.next: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for text in texts:
            padded = "\x02" * order + text + "\x03"
            for i in range(order, len(padded)):
                for k in range(order + 1):
                    self.next[padded[i - k:i]][padded[i]] += 1
        self.next = {context: dict(seen) for context, seen in self.next.items()}
        self.totals = {context: sum(seen.values()) for context, seen in self.next.items()}

    def mean_log_probability(self, text: str) -> float:
        """Mean natural log-probability of a character, the end included."""
        padded = "\x02" * self.order + text + "\x03"
        total = 0.0
        for i in range(self.order, len(padded)):
            p = 1 / 0x110000
            for k in range(self.order + 1):
                seen = self.next.get(padded[i - k:i])
                if seen is None:
                    break
                kinds = len(seen)
                p = (seen.get(padded[i], 0) + kinds * p) / (self.totals[padded[i - k:i]] + kinds)
            total += math.log(p)
        return total / (len(text) + 1)


class UrlClassifier:
    """Length-normalised log-likelihood ratio of an accepted and a rejected model."""

    def __init__(self, accepted: list[str], rejected: list[str]):
        self.usable = bool(accepted) and bool(rejected)
        self.margin = 0.0
        if not self.usable:
            return
        train = [[u for i, u in enumerate(side) if i % 5 or len(side) < 5] for side in (accepted, rejected)]
        self.accepted, self.rejected = map(CharacterModel, train)
        held = [[self.difference(u) for i, u in enumerate(side) if i % 5 == 0] for side in (accepted, rejected)]
        self.margin = best_margin(*held)

    def difference(self, url: str) -> float:
        return self.accepted.mean_log_probability(url) - self.rejected.mean_log_probability(url)

    def allows(self, url: str) -> bool:
        return not self.usable or self.difference(url) >= self.margin


def best_margin(accepted: list[float], rejected: list[float]) -> float:
    """Cut with the smallest sum of both error rates; among equals, the one closest to 0."""
    values = sorted({*accepted, *rejected})
    cuts = [0.0, *((a + b) / 2 for a, b in zip(values, values[1:]))]
    marks = sorted([(v, 1 / len(accepted), 0.0) for v in accepted] + [(v, 0.0, 1 / len(rejected)) for v in rejected])
    best, at, lost, caught = (math.inf, 0.0, 0.0), 0, 0.0, 0.0
    for cut in sorted(cuts):
        while at < len(marks) and marks[at][0] < cut:
            lost, caught, at = lost + marks[at][1], caught + marks[at][2], at + 1
        best = min(best, (round(lost + 1 - caught, 9), abs(cut), cut))
    return best[2]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(text, pattern, 2),
    })


def first_rule(rules: Sequence[tuple[str, str, str]], value) -> Column:
    """``value(rule)`` of the longest rule that fits host and path, else null."""
    out = None
    for rule in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        host, path, _ = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, value(rule)) if out is None else out.when(fits, value(rule))
    return F.lit(None).cast("string") if out is None else out


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES, url: str = "url",
                sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest rule that fits decides. Other URLs are judged by character models
    fitted on at most ``sample_per_class`` distinct URLs of each verdict, chosen by
    hash. Without URLs of both verdicts there is nothing to compare, and URLs without
    a rule are allowed. Null and empty URLs are judged as empty texts. Columns of these
    four names in the input are replaced; repeated rows stay.
    """
    judged = with_host_and_path(pages, url).withColumns({
        "rule": first_rule(rules, lambda r: F.lit(r[0] + r[1])),
        "verdict": first_rule(rules, lambda r: F.lit(r[2])),
    })

    def sample(verdict: str) -> list[str]:
        rows = judged.where(F.col("verdict") == verdict).select(F.col(url).alias("u")).distinct()
        return [r[0] for r in rows.orderBy(F.xxhash64("u"), "u").limit(sample_per_class).collect()]

    model = UrlClassifier(sample("allow"), sample("block"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def by_models(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = shared.value
        for urls in batches:
            yield urls.map(lambda u: "allow" if classifier.allows(u or "") else "block").astype(object)

    ruled = judged.where(F.col("rule").isNotNull())
    others = judged.where(F.col("rule").isNull()).withColumn("verdict", by_models(F.coalesce(F.col(url), F.lit(""))))
    return ruled.unionByName(others)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every crawled page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")

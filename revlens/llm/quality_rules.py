"""Quality filter with thresholds learnt from the corpus itself.

Text statistics are column expressions. Fixed rules reject very short and very
repetitive texts; further limits adapt to each language and source, from quantile
sketches that executors build in parallel and Spark merges. A source that is mostly junk
cannot set its own limits: the usual ones of its language and of the corpus bound them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import work_path

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Values compared with their group's usual ones, and the least excess that counts. The negative
#: word length finds texts of unusually short words.
MARGINS = {"symbol_share": 0.05, "exclamation_share": 0.05, "duplicate_line_share": 0.30, "capital_share": 0.10,
           "word_length": 1.0, "negative_word_length": 1.0}
#: These differ between languages by nature, so the corpus does not bound them.
OF_LANGUAGE = {"word_length", "negative_word_length"}
SPREADS = 8.0
MIN_GROUP = 100


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once a row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of 8 words found twice or more in the same text."""
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.transform(s, lambda x, j: F.when(
                (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]), x["i"]))
            return F.sort_array(F.filter(same, lambda p: p.isNotNull()))

        def total(starts: Column) -> Column:
            gaps = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

        return bound(bound(pairs, repeats), total)

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    found = bound(bound(hashed, windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def occurrences(text: Column, characters: str) -> Column:
    """How many of these ASCII characters the text holds."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of word, symbol, line and repetition counts of a text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    of_lines = bound(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(of_words.alias("w"), of_lines.alias("l"), occurrences(text, SYMBOLS).alias("n_symbols"),
                    occurrences(text, "!").alias("n_exclamations"),
                    F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"))


def group_limits(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Upper limit of each value per group of enough usable rows: the median, plus a multiple
    of its distance from the first quartile, plus a fixed margin. Junk has high values, so
    both quantiles are those of normal texts while junk is less than half of the group."""
    usable = rows.where(~F.col("base_failed"))
    sketches = usable.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in MARGINS])

    def limit(name: str) -> Column:
        at = lambda q: F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))
        return at(0.5) + SPREADS * (at(0.5) - at(0.25)) + MARGINS[name]

    return sketches.where(F.col("n") >= (MIN_GROUP if keys else 1)).select(
        *keys, F.struct(*[limit(name).alias(name) for name in MARGINS]).alias("limits"))


def usual_limits(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Median of the groups' limits. Each group counts once, however many rows it has."""
    medians = [F.percentile_approx(f"limits.{name}", 0.5).alias(name) for name in MARGINS]
    return groups.groupBy(*keys).agg(F.count("*").alias("n"), *medians).where(F.col("n") > 0).select(
        *keys, F.struct(*MARGINS).alias("usual"))


def filter_quality(documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Add text statistics, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated 8-word runs.
    Other rows are dropped from ``kept`` when their share of symbols, of exclamation
    marks, of capitals or of repeated lines exceeds the limit of their language and source,
    or their mean word length lies outside its limits. Groups under 100 usable rows take the
    usual limit of their language, small languages that of the whole corpus. No limit exceeds
    the usual one of its language, nor (word lengths apart) that of the corpus, by more than
    the value's margin; limits of word lengths are no stricter than those of the language.
    Null languages and sources form groups of their own; null texts count as empty.
    Statistics and limits are written once to the shared folder. An input column with the
    name of an added one is replaced.
    """
    added = {"n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_exclamations",
             "base_failed", "kept"}
    own = [c for c in documents.columns if c not in added and c != text]
    path = work_path(documents.sparkSession, "text-statistics")
    documents.select(F.struct(*own).alias("row"), text_statistics(F.col(text)).alias("m")).write.parquet(path)
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    rows = documents.sparkSession.read.parquet(path).select(
        "row", "m.w.*", "m.l.*", "m.n_symbols", "m.n_exclamations", "m.n_capitals",
        F.coalesce(F.col(f"row.{language}"), F.lit("")).alias("by_language"),
        F.coalesce(F.col(f"row.{source}"), F.lit("")).alias("by_source"),
    ).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "symbol_share": share(F.col("n_symbols"), F.col("word_chars")),
        "exclamation_share": share(F.col("n_exclamations"), F.col("word_chars")),
        "duplicate_line_share": share(F.col("n_dup_lines"), F.col("n_lines")),
        "capital_share": share(F.col("n_capitals"), F.col("word_chars")),
        "word_length": share(F.col("word_chars"), F.col("n_words")),
        "negative_word_length": -share(F.col("word_chars"), F.col("n_words")),
    })
    folder = work_path(documents.sparkSession, "group-limits")
    group_limits(rows, ["by_language", "by_source"]).write.parquet(folder)
    fine = documents.sparkSession.read.parquet(folder)
    middle = group_limits(rows, ["by_language"]).join(usual_limits(fine, ["by_language"]), "by_language", "left").select(
        "by_language", F.coalesce("usual", "limits").alias("middle"))
    whole = (usual_limits(fine, []).first() or group_limits(rows, []).first() or [None])[0]
    passes = F.lit(True)
    for name, margin in MARGINS.items():
        overall = F.lit(whole[name] if whole else None).cast("double")
        own, usual = F.col("fine")[name], F.col("middle")[name]
        if name in OF_LANGUAGE:  # where most texts are junk, normal words must not count as too short or long
            own, bounds = F.greatest(own, usual), [usual + margin]
        else:
            bounds = [usual + margin, overall + margin]
        passes = passes & F.coalesce(F.col(name) <= F.least(F.coalesce(own, usual, overall), *bounds, F.lit(float("inf"))), F.lit(True))
    return (
        rows.join(fine.select("by_language", "by_source", F.col("limits").alias("fine")), ["by_language", "by_source"], "left")
        .join(middle, "by_language", "left")
        .withColumn("kept", ~F.col("base_failed") & passes)
        .select("row.*", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return filter_quality(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

"""Review-table operators: schema mapping, validation, spam flags and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import rules
from revlens.functions.text import strip_unicode

MIN_TEXT = 10
# Most repeated ids that every task gets.
BROADCAST_IDS = 2_000_000


def normalize_schema(df: DataFrame) -> DataFrame:
    """Map either review layout onto ``text, rating, verified_purchase``.

    text: ``text``, else ``reviewText``, else the first column whose lower-cased
    name holds "text" or "review". rating: ``rating``, else ``overall``.
    verified_purchase: ``verified_purchase``, else ``verified``, else true.
    Values are not changed.
    """
    cols = df.columns
    if "text" in cols:
        text = "text"
    elif "reviewText" in cols:
        text = "reviewText"
    else:
        found = [c for c in cols if "text" in c.lower() or "review" in c.lower()]
        if not found:
            raise ValueError(f"no text column among {cols}")
        text = found[0]
    if "rating" in cols:
        rating = F.col("rating")
    elif "overall" in cols:
        rating = F.col("overall")
    else:
        raise ValueError(f"no rating column among {cols}")
    if "verified_purchase" in cols:
        verified = F.col("verified_purchase")
    elif "verified" in cols:
        verified = F.col("verified")
    else:
        verified = F.lit(True)
    return df.select(
        F.col(text).cast("string").alias("text"),
        rating.cast("double").alias("rating"),
        verified.cast("boolean").alias("verified_purchase"),
    )


def distinct_reviews(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per review_id: copies of a review are equal in every column,
    so a distinct over the needed columns keeps exactly one of them.

    Only ids are moved to find those that repeat. Rows of all other ids stay where
    they are, unless there are too many repeated ids for every task to hold.
    """
    rows = df.select("review_id", *[c for c in columns if c != "review_id"])
    repeated = rows.groupBy(F.col("review_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_id")
    n = repeated.count()
    if n == 0:
        return rows
    if n > BROADCAST_IDS:
        return rows.repartition("review_id").distinct()
    same = F.col("review_id").eqNullSafe(F.col("_id"))
    copies = rows.join(F.broadcast(repeated), same, "left_semi").distinct()
    return rows.join(F.broadcast(repeated), same, "left_anti").unionByName(copies)


def valid_review_condition(text: Column, rating_as_int: Column) -> Column:
    """Text present, integer rating 1..5, at least 10 code points untrimmed."""
    return text.isNotNull() & rating_as_int.between(1, 5) & (F.length(text) >= MIN_TEXT)


def filter_valid_reviews(df: DataFrame) -> DataFrame:
    """Keep valid reviews and turn the rating into its integer part."""
    r = rules.rating_int(F.col("rating"))
    return (df.withColumn("rating", r)
              .filter(valid_review_condition(F.col("text"), F.col("rating"))))


def with_spam_flag(df: DataFrame, profile: str = "label", strict_caps: bool = False,
                   text: str = "text", verified: str = "verified_purchase", out: str = "is_spam") -> DataFrame:
    return df.withColumn(out, rules.is_spam(F.col(text), F.col(verified), profile, strict_caps))


def with_label(df: DataFrame, profile: str = "label", strict_caps: bool = False) -> DataFrame:
    """Add ``label``: SPAM by rule, else from the integer ``rating`` column."""
    return df.withColumn("label", rules.assign_label(F.col("text"), F.col("verified_purchase"),
                                                     F.col("rating"), profile, strict_caps))


# Reasons a scoring request is refused, in the order they are checked.
MIN_REQUEST, MAX_REQUEST = 5, 5000


def validate_inputs(df: DataFrame, text: str = "text", verified: str = "verified_purchase") -> DataFrame:
    """Add ``status`` (missing, too_short, too_long, blank or valid), ``text_valid``
    (stripped text of valid rows) and ``verified`` (null read as false)."""
    t = F.col(text)
    stripped = strip_unicode(t)
    status = (F.when(t.isNull(), F.lit("missing"))
               .when(F.length(t) < MIN_REQUEST, F.lit("too_short"))
               .when(F.length(t) > MAX_REQUEST, F.lit("too_long"))
               .when(F.length(stripped) == 0, F.lit("blank"))
               .otherwise(F.lit("valid")))
    return (df.withColumn("status", status)
              .withColumn("text_valid", F.when(F.col("status") == "valid", stripped))
              .withColumn("verified", F.coalesce(F.col(verified), F.lit(False))))

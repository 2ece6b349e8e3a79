"""Spam rules and the rating-to-label mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens import LABELS
from revlens.functions.text import strip_unicode

# Promotional patterns shared by every profile, matched anywhere with case
# ignored: links, www., call-to-action and discount phrases, "$" before a
# digit, four or more "!" in a row.
BASE_PATTERNS = (
    r"https?://",
    r"www\.",
    "click here",
    "buy now",
    "discount code",
    "promo code",
    "free shipping",
    "limited offer",
    r"\$\p{Nd}",
    "!{4,}",
)
# Extra phrases of the labelling and serving profiles.
CONTACT_PATTERNS = ("contact me", "message me")
SERVE_PATTERNS = ("cliquez ici",)

PROFILES = {
    "preprocess": BASE_PATTERNS,
    "label": BASE_PATTERNS + CONTACT_PATTERNS,
    "serve": BASE_PATTERNS + CONTACT_PATTERNS + SERVE_PATTERNS,
}

# Ten letters in a row. With case ignored (the default) any ten-letter word
# matches; strict mode asks for ten capitals.
LETTER_RUN = "[a-z]{10}"
CAPITAL_RUN = "(?-i:[A-Z]{10})"

SHORT_TEXT = 20


def spam_pattern(profile: str = "label", strict_caps: bool = False) -> str:
    try:
        patterns = PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown spam profile {profile!r}; use one of {sorted(PROFILES)}") from None
    return "(?i)" + "|".join(patterns + (CAPITAL_RUN if strict_caps else LETTER_RUN,))


def is_spam(text: Column, verified: Column, profile: str = "label", strict_caps: bool = False) -> Column:
    """Unverified and (a promotional pattern, or under 20 characters once stripped).

    Only a true ``verified`` counts as verified; a null text is empty.
    """
    t = F.coalesce(text, F.lit(""))
    unverified = ~F.coalesce(verified, F.lit(False))
    hit = t.rlike(spam_pattern(profile, strict_caps)) | (F.length(strip_unicode(t)) < SHORT_TEXT)
    return unverified & hit


def rating_int(rating: Column) -> Column:
    """Rating truncated toward zero; null when it cannot be represented."""
    d = rating.cast("double")
    ok = (~F.isnan(d)) & (F.abs(d) < F.lit(2147483648.0))
    return F.when(ok, d.cast("int"))


def sentiment(rating_as_int: Column) -> Column:
    """1-2 NEGATIF, 3 NEUTRE, 4-5 POSITIF; anything else, null included, NEUTRE."""
    return (
        F.when(rating_as_int.isin(1, 2), F.lit("NEGATIF"))
        .when(rating_as_int.isin(4, 5), F.lit("POSITIF"))
        .otherwise(F.lit("NEUTRE"))
    )


def assign_label(text: Column, verified: Column, rating_as_int: Column,
                 profile: str = "label", strict_caps: bool = False) -> Column:
    """SPAM by rule first, else the sentiment of the rating."""
    return F.when(is_spam(text, verified, profile, strict_caps), F.lit("SPAM")).otherwise(sentiment(rating_as_int))


def label_code(label: Column) -> Column:
    """NEGATIF 0, NEUTRE 1, POSITIF 2, SPAM 3; any other string null (exact match)."""
    expr = F.lit(None).cast("int")
    for code, name in reversed(list(enumerate(LABELS))):
        expr = F.when(label == F.lit(name), F.lit(code)).otherwise(expr)
    return expr


def label_name(code: Column) -> Column:
    """Inverse of :func:`label_code`; null stays null."""
    expr = F.lit(None).cast("string")
    for i, name in enumerate(LABELS):
        expr = F.when(code == F.lit(i), F.lit(name)).otherwise(expr)
    return expr

"""Spam rules, labels, validation and label codes."""

from pyspark.sql import functions as F

from revlens.functions import rules
from revlens.operators import batches, reviews


def flags(spark, rows, profile="label", strict=False):
    df = spark.createDataFrame(rows, "id long, text string, verified boolean, rating int")
    out = df.select("id", rules.is_spam(F.col("text"), F.col("verified"), profile, strict).alias("spam"),
                    rules.assign_label(F.col("text"), F.col("verified"), F.col("rating"), profile, strict)
                    .alias("label"))
    return {r.id: (r.spam, r.label) for r in out.collect()}


def test_spam_cases(spark):
    got = flags(spark, [
        (1, "Great product see www.shop.com for details", False, 5),
        (2, "Great product see http://shop.com for details", True, 5),
        (3, "too short", False, 3),
        (4, "these shoes are comfortable", False, 5),
        (5, "good bike and a fair deal!!!", False, 4),
        (6, "good bike and a fair deal!!!!", False, 4),
        (7, "cliquez ici pour en voir plus", False, 4),
        (8, None, False, 4),
        (9, "   short text but padded out    ", None, 2),
    ])
    assert got[1] == (True, "SPAM")
    assert got[2] == (False, "POSITIF")
    assert got[3] == (True, "SPAM")
    assert got[4] == (True, "SPAM")
    assert got[5] == (False, "POSITIF")
    assert got[6] == (True, "SPAM")
    assert got[7] == (False, "POSITIF")
    assert got[8] == (True, "SPAM")
    assert got[9] == (False, "NEGATIF")


def test_profiles_and_strict_caps(spark):
    serve = flags(spark, [(7, "cliquez ici pour en voir plus", False, 4)], profile="serve")
    assert serve[7] == (True, "SPAM")
    strict = flags(spark, [(4, "these shoes are comfortable", False, 5),
                           (5, "THESE SHOES ARE COMFORTABLE", False, 5)], strict=True)
    assert strict[4] == (False, "POSITIF")
    assert strict[5] == (True, "SPAM")


def test_rating_labels(spark):
    rows = [(r, "a perfectly fine review text", True, r) for r in range(0, 7)]
    got = flags(spark, rows)
    assert [got[r][1] for r in range(1, 6)] == ["NEGATIF", "NEGATIF", "NEUTRE", "POSITIF", "POSITIF"]
    assert got[0][1] == "NEUTRE" and got[6][1] == "NEUTRE"


def test_filter_valid_truncates(spark):
    df = spark.createDataFrame([(1, "long enough text", 4.5, True), (2, "long enough text", 0.5, True),
                                (3, "short", 5.0, True), (4, None, 5.0, True), (5, "long enough text", None, True),
                                (6, "long enough text", 6.0, False), (7, "   spaces  ", 1.0, None)],
                               "review_id long, text string, rating double, verified_purchase boolean")
    got = {r.review_id: r.rating for r in reviews.filter_valid_reviews(df).collect()}
    assert got == {1: 4, 7: 1}


def test_validate_inputs(spark):
    texts = [None, "", "      ", "   ", "ab", "x" * 5001, " " * 4990 + "hello" + " " * 10, "  fine text  "]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                               "review_id long, text string, verified_purchase boolean")
    got = {r.review_id: (r.status, r.text_valid, r.verified) for r in reviews.validate_inputs(df).collect()}
    assert got[0][0] == "missing"
    assert got[1][0] == "too_short"
    assert got[2][0] == "blank"
    assert got[3][0] == "too_short"
    assert got[4][0] == "too_short"
    assert got[5][0] == "too_long"
    assert got[6][0] == "too_long"
    assert got[7] == ("valid", "fine text", False)


def test_label_codes_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["NEGATIF", "NEUTRE", "POSITIF", "SPAM", "positif", " NEUTRE", ""]],
                               "c string")
    code = rules.label_code(F.col("c"))
    got = {r.c: (r.code, r.name) for r in df.select("c", code.alias("code"), rules.label_name(code).alias("name")).collect()}
    assert got["NEGATIF"] == (0, "NEGATIF") and got["SPAM"] == (3, "SPAM")
    assert got["positif"] == (None, None) and got[" NEUTRE"] == (None, None) and got[""] == (None, None)


def test_batches(spark):
    df = spark.createDataFrame([(1, []), (2, ["x"] * 600), (3, ["  ", None, " "]),
                                (4, [" a ", "", "b", "a", "c"])], "request_id long, texts array<string>")
    rows = batches.explode_batches(df).collect()
    by = {}
    for r in rows:
        by.setdefault(r.request_id, []).append((r.status, r.position, r.text))
    assert by[1] == [("empty", None, None)]
    assert by[2] == [("too_many", None, None)]
    assert by[3] == [("all_blank", None, None)]
    assert sorted(by[4]) == [("accepted", 0, "a"), ("accepted", 1, "b"), ("accepted", 2, "a"), ("accepted", 3, "c")]


def test_only_repeated_reviews_are_moved(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, None)]
    table = spark.createDataFrame(rows, "review_id LONG, text STRING")
    assert sorted(map(tuple, reviews.distinct_reviews(table, ["text"]).collect()), key=str) == sorted(set(rows), key=str)
    single = reviews.distinct_reviews(table.filter("review_id != 2"), ["text"])
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()

"""Stages of the corpus pipeline on small made-up documents with repeated rows, nulls and copies."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark):
    long = " ".join(f"word{i}" for i in range(60))
    tail = " ".join(f"other{i}" for i in range(40))
    rows = [(1, long), (1, long), (2, long), (3, tail), (4, f"é {tail} end"), (5, None), (6, ""), (7, "short"), (7, "short"), (None, "no id")]
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark), "")
    assert kept.schema.names == SCHEMA_NAMES
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 5, 6, 7]


def test_repeated_strings_go_and_other_columns_stay(spark):
    kept = corpus_pipeline.cut_repeated_strings(spark, documents(spark), "")
    assert kept.schema.names == SCHEMA_NAMES
    rows = sorted(((r["doc_id"] or 0, r["text"], r["lang"], r["source"], r["n_chars"]) for r in kept.collect()), key=lambda r: r[0])
    assert [r[0] for r in rows] == [0, 1, 3, 4, 5, 6, 7, 7]
    assert {r[0]: r[1] for r in rows}[4] == "é  end" and {r[0]: r[1] for r in rows}[5] is None
    assert all(r[2:4] == ("en", None) and r[4] == (None if r[1] is None else len(r[1])) for r in rows)


SCHEMA_NAMES = ["doc_id", "text", "lang", "source", "n_chars"]

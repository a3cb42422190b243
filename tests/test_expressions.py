"""Scalar expressions: number parsing, whitespace stripping, tokens and cell keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from revspark.functions.expressions import cell_key, parse_integer, parse_truncated_score, strip_whitespace, tokens_of

SCORES = {
    "4.7": 4, "5.0": 5, "-4.7": -4, "-0.5": 0, ".5": 0, "5.": 5, "+3": 3, "1e3": 1000, "1.5e-1": 0,
    "4.9999999999999": 4, "n/a": None, "five": None, "": None, "5d": None, "99999999999": None, None: None,
}
INTEGERS = {"1192233600": 1192233600, "+5": 5, "-7": -7, "12.0": None, "1e9": None, "": None, " 5": None, None: None}


def test_scores_truncate_toward_zero(spark):
    df = spark.createDataFrame([(k,) for k in SCORES], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_truncated_score(F.col("s")).alias("v")).collect()}
    assert got == SCORES


def test_integers_are_plain_digits(spark):
    df = spark.createDataFrame([(k,) for k in INTEGERS], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_integer(F.col("s")).alias("v")).collect()}
    assert got == INTEGERS


def test_strip_tokens_and_cell_keys(spark):
    df = spark.createDataFrame([(" \t Blue Co \r\n\x0b\x0c", "Kid's 12\" RED--ball ", 99, "U1")], "a string, t string, ts long, u string")
    row = df.select(
        strip_whitespace(F.col("a")).alias("a"), tokens_of(F.col("t")).alias("k"), cell_key(F.col("ts"), F.col("u")).alias("c")
    ).first()
    assert row["a"] == "Blue Co"
    assert row["k"] == ["kid's", "12", "red", "ball"]
    assert row["c"] == "0000000099_U1"

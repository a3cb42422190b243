"""Estimates and record linkage against brute-force versions on small built rows."""
# Reviews below are made up for these tests.

from __future__ import annotations

import itertools
import os
import random

from pyspark.sql import functions as F

from revspark.functions.expressions import REVIEW_SCHEMA
from revspark.operators import cleaning, estimates, indexes
from tests.conftest import data_root


def _review(product, user, text, time=1, title="T"):
    return (product, title, "unknown", user, "n", "0/0", 5, time, "s", text)


def test_reviewer_estimates_within_tolerance(spark):
    clean = cleaning.clean_reviews(spark.read.parquet(os.path.join(data_root(), "sf0.01", "reviews.parquet")))
    est = estimates.approx_reviewers_per_product(clean)
    exact = clean.groupBy("product_id").agg(F.countDistinct("user_id").alias("e"))
    joined = est.join(exact, "product_id", "full")
    assert joined.where(F.col("reviewers").isNull() | F.col("e").isNull()).count() == 0
    off = joined.where("abs(reviewers - e) > greatest(0.1 * e, case when e <= 20 then 1 else 0 end)")
    assert off.count() == 0


def test_reviewer_estimates_count_case_variants_separately(spark):
    rows = [_review("P1", u, f"t{i}") for i, u in enumerate(["U1", "U1", "Unknown", "UNKNOWN", "U2"])]
    clean = cleaning.clean_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA))
    assert estimates.approx_reviewers_per_product(clean).collect()[0]["reviewers"] == 4.0


def test_keyword_occurrences_count_repeats(spark):
    titles = spark.createDataFrame([("P1", "Ball ball widget"), ("P2", "Widget")], "product_id string, title string")
    got = {r["keyword"]: r["occurrences"] for r in estimates.approx_keyword_occurrences(indexes.title_tokens(titles)).collect()}
    assert got == {"ball": 2.0, "widget": 2.0}


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}

"""Tokens of review texts, and the work done on them."""
# Reviews below are made up for these tests.

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from revspark.functions.expressions import REVIEW_SCHEMA, tokens_of
from revspark.operators import complaints


def test_tokens_are_what_lies_between_other_characters(spark):
    texts = ["", " ", "--", "naïve İX ΣΑΣ 'tis", "Don't—stop\n12-pack!", "a", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    split = F.array_remove(F.split(F.lower("t"), "[^a-z0-9']+"), "")
    for row in df.select(tokens_of(F.col("t")).alias("found"), split.alias("split")).collect():
        assert row["found"] == row["split"]


def test_complaint_terms_read_the_reviews_once(spark):
    read = spark.sparkContext.accumulator(0)
    reviews = [("P1", "T", "1", f"U{i}", "n", "0/0", 1 + i % 5, i, "s", f"word{i % 3} bad") for i in range(20)]

    def counted(row):
        read.add(1)
        return row

    unique = spark.createDataFrame(spark.sparkContext.parallelize(reviews, 2).map(counted), REVIEW_SCHEMA)
    brands = spark.createDataFrame([("P1", "B")], "product_id string, brand string")
    complaints.brand_complaint_terms(unique, brands, min_reviews=5).collect()
    assert read.value == len(reviews)

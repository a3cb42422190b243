"""Cheap counts for monitoring: distinct reviewers per product and keyword frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# log2 of the HLL sketch's register count: 4096 registers give a relative
# standard error of about 1.6%, so a 10% tolerance is six standard errors.
# Small sets are held as exact hash lists before the sketch switches to
# registers, so counts up to a few hundred are exact in practice.
REVIEWER_SKETCH_LG_K = 12


def approx_reviewers_per_product(clean: DataFrame, lg_k: int = REVIEWER_SKETCH_LG_K) -> DataFrame:
    """(product_id, reviewers): estimated distinct user ids per product.

    One HLL sketch per product is built map-side and merged after the
    shuffle, so a product with a huge number of reviews costs one sketch, not
    one row per reviewer.  The sketches are mergeable, so daily sketches can
    be combined without rereading reviews.
    """
    return clean.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("reviewers")
    )


def approx_keyword_occurrences(tokens: DataFrame) -> DataFrame:
    """(keyword, occurrences): token count per keyword.

    The count is combined map-side, so the shuffle carries one row per
    keyword per task however common a keyword is; at that cost an exact
    count is as cheap as a sketch and has no error.
    """
    return tokens.groupBy("keyword").agg(F.count(F.lit(1)).cast("double").alias("occurrences"))

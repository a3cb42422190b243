"""Words that set a brand's low-rated reviews apart from its others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspark.functions.expressions import tokens_of

LOW_SCORE = 2
COMPLAINT_MIN_REVIEWS = 500
COMPLAINT_TERMS = 25


def brand_complaint_terms(
    unique: DataFrame, brands: DataFrame, min_reviews: int = COMPLAINT_MIN_REVIEWS, k: int = COMPLAINT_TERMS
) -> DataFrame:
    """(brand, rank, term, low_share, other_share): the ``k`` terms most typical of each brand's low reviews.

    A review counts once for each brand of its product and a term once a
    review; reviews without a score are left out.  Brands need ``min_reviews``
    reviews, and low ones as well as others.  Terms rank by their share of the
    low reviews less that of the others, compared as exact fractions, and only
    where that is above 0; ties go by term.

    Terms are counted by product first, so that a popular product meets its
    brands as one row a term.
    """
    owned = brands.select("product_id", "brand").distinct()
    low = F.col("score") <= LOW_SCORE
    scored = unique.where("score IS NOT NULL").select("product_id", low.cast("long").alias("low"), "text").checkpoint()
    by_product = scored.groupBy("product_id").agg(F.sum("low").alias("low"), F.count(F.lit(1)).alias("n"))
    totals = (
        by_product.join(owned, "product_id")
        .groupBy("brand")
        .agg(F.sum("low").alias("lows"), (F.sum("n") - F.sum("low")).alias("others"))
        .where((F.col("lows") + F.col("others") >= min_reviews) & (F.col("lows") > 0) & (F.col("others") > 0))
        .checkpoint()
    )
    ranked = owned.join(totals.select("brand"), "brand", "left_semi").checkpoint()
    terms = (
        scored.join(ranked, "product_id", "left_semi")
        .select("product_id", "low", F.explode(F.array_distinct(tokens_of(F.col("text")))).alias("term"))
        .groupBy("product_id", "term")
        .agg(F.sum("low").alias("low"), F.count(F.lit(1)).alias("n"))
    )
    counted = (
        terms.join(ranked, "product_id")
        .groupBy("brand", "term")
        .agg(F.sum("low").alias("low"), (F.sum("n") - F.sum("low")).alias("other"))
        .join(totals, "brand")
    )
    exact = "decimal(19,0)"
    # Both shares over the brand's common denominator, lows times others.
    lead = F.col("low").cast(exact) * F.col("others").cast(exact) - F.col("other").cast(exact) * F.col("lows").cast(exact)
    order = Window.partitionBy("brand").orderBy(F.desc("lead"), "term")
    best = counted.withColumn("lead", lead).where("lead > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("brand", "rank", "term", (F.col("low") / F.col("lows")).alias("low_share"), (F.col("other") / F.col("others")).alias("other_share"))

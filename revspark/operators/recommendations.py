"""Products to recommend to each reviewer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspark.operators.cleaning import ANONYMOUS_USER

RECOMMENDED_PRODUCTS = 10
LIKED_SCORE = 4


def recommend_to_reviewers(
    unique: DataFrame, clean: DataFrame, related: DataFrame, titles: DataFrame, k: int = RECOMMENDED_PRODUCTS, liked_score: int = LIKED_SCORE
) -> DataFrame:
    """Up to ``k`` products per named reviewer, from those related to what the reviewer rated well.

    ``related`` lists other products with their similarity for each product.  A
    candidate's score adds up its similarity to each liked product that lists
    it.  Products under which the reviewer has any cleaned review are left out.
    Ties on the score, rounded to six places, go by product code.
    """
    liked = unique.where((F.lower("user_id") != ANONYMOUS_USER) & (F.col("score") >= liked_score)).select("user_id", "product_id").distinct()
    # Decimals add up to the same sum in any order.
    near = related.select("product_id", F.col("other_product_id").alias("other"), F.col("similarity").cast("decimal(28,18)").alias("near"))
    candidates = liked.join(near, "product_id").groupBy("user_id", F.col("other").alias("product_id")).agg(F.round(F.sum("near"), 6).alias("score"))
    fresh = candidates.join(clean.select("user_id", "product_id").distinct(), ["user_id", "product_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    best = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(titles.select("product_id", "title"), "product_id").select("user_id", "rank", "product_id", "title", F.col("score").cast("double").alias("score"))

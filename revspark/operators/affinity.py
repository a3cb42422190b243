"""Products related by their reviewers.

Pairs of products come from the reviewers that both share.  A reviewer of very
many products would give the square of that number in pairs, nearly all of
which share nobody else and rank low.  Such reviewers are counted exactly, but
a pair that shares only them is formed only if it can still be listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspark.operators.cleaning import ANONYMOUS_USER

RELATED_PRODUCTS = 10
ACTIVE_REVIEWER_PRODUCTS = 300


def product_reviewers(unique: DataFrame) -> DataFrame:
    """Distinct (product_id, user_id) of named reviewers."""
    return unique.where(F.lower("user_id") != ANONYMOUS_USER).select("product_id", "user_id").distinct()


def _pairs_by_few(reviewers: DataFrame) -> DataFrame:
    """(a, b, few) with a < b: how many of these reviewers two products share."""
    one, two = (reviewers.select("user_id", F.col("product_id").alias(side)) for side in "ab")
    return one.join(two, "user_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("few"))


def also_reviewed_products(
    unique: DataFrame, titles: DataFrame, k: int = RELATED_PRODUCTS, active: int = ACTIVE_REVIEWER_PRODUCTS
) -> DataFrame:
    """For each product the ``k`` others whose reviewers overlap most with its own.

    Columns: product_id, rank, other_product_id, other_title, shared_reviewers
    and similarity, the shared reviewers over those of either product.  Ties go
    by shared reviewers, then by product code.

    Reviewers of more than ``active`` products are set apart.  Products with
    the same set of them are alike to any product that shares no other
    reviewer, except for their number of reviewers: only the ``k`` + 1 with
    the fewest can be listed.
    """
    reviewers = product_reviewers(unique).checkpoint()
    busy = reviewers.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > active).select("user_id").checkpoint()
    few = _pairs_by_few(reviewers.join(busy, "user_id", "left_anti"))
    sizes = reviewers.groupBy("product_id").agg(F.count(F.lit(1)).alias("size"))
    active_sets = reviewers.join(busy, "user_id").groupBy("product_id").agg(F.array_sort(F.collect_list("user_id")).alias("busy"))
    products = sizes.join(active_sets, "product_id", "left").withColumn("busy", F.coalesce("busy", F.array().cast("array<string>"))).checkpoint()

    grouped = products.where(F.size("busy") > 0)
    place = F.row_number().over(Window.partitionBy("busy").orderBy("size", "product_id"))
    smallest = grouped.withColumn("place", place).where(F.col("place") <= k + 1).select(F.col("busy").alias("other_busy"), F.col("product_id").alias("b"))
    by_user = grouped.select("busy").distinct().select("busy", F.explode("busy").alias("user_id"))
    related = by_user.join(by_user.withColumnRenamed("busy", "other_busy"), "user_id").select("busy", "other_busy").distinct()
    by_busy = grouped.select("busy", F.col("product_id").alias("a")).join(related, "busy").join(smallest, "other_busy").where("a <> b")

    both = few.unionByName(few.select(F.col("b").alias("a"), F.col("a").alias("b"), "few"))
    pairs = both.unionByName(by_busy.select("a", "b", F.lit(0).cast("long").alias("few"))).groupBy("a", "b").agg(F.max("few").alias("few"))
    sides = [products.select(F.col("product_id").alias(s), F.col("size").alias(f"size_{s}"), F.col("busy").alias(f"busy_{s}")) for s in "ab"]
    counted = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("shared", F.col("few") + F.size(F.array_intersect("busy_a", "busy_b")))
    scored = counted.select("a", "b", "shared", (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity"))
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("shared"), "b")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(titles.select(F.col("product_id").alias("b"), F.col("title").alias("other_title")), "b").select(
        F.col("a").alias("product_id"),
        "rank",
        F.col("b").alias("other_product_id"),
        "other_title",
        F.col("shared").alias("shared_reviewers"),
        "similarity",
    )

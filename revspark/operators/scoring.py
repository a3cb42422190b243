"""What a product's votes and scores say: its most helpful reviews, and when its rating turned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspark.functions.expressions import REVIEW_ORDER, order_columns

HELPFUL_REVIEWS = 3
CONFIDENCE_Z = 1.96
_VOTES = r"\A([0-9]{1,9})/([0-9]{1,9})\z"


def helpful_score(votes: Column, total: Column, z: float = CONFIDENCE_Z) -> Column:
    """Lower end of the Wilson interval of the share of helpful votes: few votes count for little."""
    p, n, zz = votes / total, total.cast("double"), z * z
    return (p + zz / (2 * n) - z * F.sqrt(p * (1 - p) / n + zz / (4 * n * n))) / (1 + zz / n)


def most_helpful_reviews(servable: DataFrame, k: int = HELPFUL_REVIEWS) -> DataFrame:
    """Each product's ``k`` reviews that readers found most helpful, ranked from 1.

    ``servable`` holds unique reviews with all their columns.  Helpfulness must
    read votes/total with at least one vote; other reviews take no part.  Ties
    on the score, rounded to six places, go by review order.
    """
    voted = servable.where(F.col("helpfulness").rlike(_VOTES)).select(
        "*", *[F.regexp_extract("helpfulness", _VOTES, i).cast("bigint").alias(name) for i, name in ((1, "votes"), (2, "total"))]
    )
    scored = voted.where("votes >= 1 AND votes <= total").withColumn("helpful_score", F.round(helpful_score(F.col("votes"), F.col("total")), 6))
    order = Window.partitionBy("product_id").orderBy(F.desc("helpful_score"), *order_columns(scored, REVIEW_ORDER))
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("product_id", "rank", "user_id", F.col("time").alias("timestamp"), "votes", "total", "helpful_score", "text")


def _fraction_order(numerator: Column, denominator: Column) -> list[Column]:
    """Parts that sort as numerator / denominator does: the whole part and twice 18 further digits.

    That tells any two fractions apart whose denominators are below 10**18.
    """
    rest, below, parts = numerator, denominator.cast("decimal(19,0)"), []
    for _ in range(3):
        left = (rest % below).cast("decimal(19,0)")
        parts.append(((rest - left) / below).cast("decimal(20,0)"))
        rest = left * F.lit(10**18).cast("decimal(19,0)")
    return parts


def rating_shifts(scores: DataFrame) -> DataFrame:
    """The time that best separates each product's earlier scores from its later ones.

    ``scores`` holds product_id, score and time of unique reviews; rows without
    score or time take no part.  A split's strength is n1 * n2 / (n1 + n2) *
    (m1 - m2)**2 for counts n and means m before and from the time on.  The
    strongest split wins, compared as exact fractions for up to 10**9 reviews a
    product, and the earliest of equals.  Products whose scores never differ
    between two sides give no row.

    Reviews of one moment are added up first, so that a product brings no more
    rows to one task than it has review times.
    """
    moments = (
        scores.where("score IS NOT NULL AND time IS NOT NULL")
        .groupBy("product_id", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("bigint")).alias("s"))
    )
    earlier = Window.partitionBy("product_id").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("product_id").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    splits = moments.select(
        "product_id", "time", F.sum("n").over(earlier).alias("n1"), F.sum("s").over(earlier).alias("s1"), F.sum("n").over(whole).alias("n"), F.sum("s").over(whole).alias("s")
    ).where("n1 IS NOT NULL")
    splits = splits.select("product_id", "time", "n1", "s1", (F.col("n") - F.col("n1")).alias("n2"), (F.col("s") - F.col("s1")).alias("s2"))
    # strength = gap**2 / (n1 * n2) / (n1 + n2), and n1 + n2 is the same for all splits of a product.
    gap = (F.col("s1") * F.col("n2") - F.col("s2") * F.col("n1")).cast("decimal(19,0)")
    measured = splits.withColumn("gap", gap).where("gap <> 0").withColumn("square", (F.col("gap") * F.col("gap")).cast("decimal(38,0)"))
    parts = [p.alias(f"p{i}") for i, p in enumerate(_fraction_order(F.col("square"), F.col("n1") * F.col("n2")))]
    best = measured.groupBy("product_id").agg(F.max(F.struct(*parts, (-F.col("time")).alias("t"), "n1", "s1", "n2", "s2", "square")).alias("b"))
    return best.select("product_id", "b.*").select(
        "product_id",
        (-F.col("t")).alias("shift_time"),
        F.col("n1").alias("before_count"),
        (F.col("s1") / F.col("n1")).alias("before_average"),
        F.col("n2").alias("after_count"),
        (F.col("s2") / F.col("n2")).alias("after_average"),
        (F.col("square").cast("double") / F.col("n1") / F.col("n2") / (F.col("n1") + F.col("n2"))).alias("strength"),
    )

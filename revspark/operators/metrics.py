"""Score exports, counts, brand metrics and leaderboards.

Brand metrics are computed from per-product partial sums: reviews are first
reduced to one row per product (a partial aggregate that runs before any
shuffle), and only those rows meet the brand table.  A product holding a large
share of all reviews therefore never reaches the join as a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspark.operators.cleaning import ANONYMOUS_USER

TOP_BRANDS_MIN_REVIEWS = 500
TOP_BRANDS_K = 25
MOST_REVIEWED_MIN_REVIEWS = 1000
TOP_REVIEWED_K = 100


def score_series(reviews: DataFrame) -> DataFrame:
    """Every raw review's score against its time in epoch milliseconds."""
    return reviews.select(
        "product_id",
        F.try_multiply(F.col("time"), F.lit(1000).cast("bigint")).alias("timestamp"),
        "score",
    )


def anonymous_average(reviews: DataFrame) -> DataFrame:
    """One row: the mean score of reviews whose user is exactly ``unknown``.

    A global aggregate always yields one row; it holds null when no review
    qualifies.
    """
    return reviews.where(F.col("user_id") == F.lit(ANONYMOUS_USER)).agg(
        F.avg(F.col("score").cast("double")).alias("average_score")
    )


def review_counts(unique: DataFrame) -> DataFrame:
    """Unique reviews per product."""
    return unique.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))


def scores_with_brand(unique: DataFrame, brands: DataFrame) -> DataFrame:
    """Each unique review's score once per brand row of its product (inner match)."""
    return unique.select("product_id", "score").join(
        brands.select("product_id", "brand"), "product_id", "inner"
    )


def product_score_sums(unique: DataFrame) -> DataFrame:
    """Per product: review count, sum of scores and count of non-null scores."""
    return unique.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        F.count("score").alias("n_scores"),
    )


def brand_score_sums(sums: DataFrame, brands: DataFrame) -> DataFrame:
    """Per-product sums added up by brand; each brand row of a product counts."""
    joined = sums.join(brands.select("product_id", "brand"), "product_id", "inner")
    return joined.groupBy("brand").agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.coalesce(F.sum("score_sum"), F.lit(0)).alias("score_sum"),
        F.sum("n_scores").alias("n_scores"),
    )


def metrics_from_sums(brand_sums: DataFrame) -> DataFrame:
    """Review count and mean score per brand from the brand's sums."""
    mean = F.col("score_sum").cast("double") / F.nullif(F.col("n_scores"), F.lit(0)).cast("double")
    return brand_sums.select("brand", F.col("n_reviews").cast("bigint").alias("review_count"), mean.alias("average_score"))


def brand_metrics(unique: DataFrame, brands: DataFrame) -> DataFrame:
    """Review count and mean score per brand, weighted by (review, brand row) pair.

    Equal to aggregating ``scores_with_brand``: null scores are counted but not
    averaged, and a brand whose scores are all null has a null mean.
    """
    return metrics_from_sums(brand_score_sums(product_score_sums(unique), brands))


def display_two_places(x: Column) -> Column:
    """Round half up to two places: 4.125 shows as 4.13."""
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def _leaderboard(metrics: DataFrame, min_reviews: int, k: int, best_first: bool) -> DataFrame:
    score = F.col("average_score").desc() if best_first else F.col("average_score").asc()
    order = [score, F.col("brand").asc()]
    top = (
        metrics.where((F.col("review_count") >= F.lit(min_reviews)) & F.col("average_score").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    # Ranking after the limit touches only k rows in one task.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "brand",
        "review_count",
        "average_score",
        display_two_places(F.col("average_score")).alias("display_score"),
    )


def top_brands(
    metrics: DataFrame, min_reviews: int = TOP_BRANDS_MIN_REVIEWS, k: int = TOP_BRANDS_K
) -> DataFrame:
    """Best-rated brands with at least ``min_reviews`` reviews, ranked from 1."""
    return _leaderboard(metrics, min_reviews, k, best_first=True)


def bottom_brands(
    metrics: DataFrame, min_reviews: int = TOP_BRANDS_MIN_REVIEWS, k: int = TOP_BRANDS_K
) -> DataFrame:
    """Worst-rated brands with at least ``min_reviews`` reviews, ranked from 1."""
    return _leaderboard(metrics, min_reviews, k, best_first=False)


def most_reviewed(
    counts: DataFrame, titles: DataFrame, min_reviews: int = MOST_REVIEWED_MIN_REVIEWS
) -> DataFrame:
    """Products with at least ``min_reviews`` unique reviews and a catalogue title."""
    return (
        counts.where(F.col("review_count") >= F.lit(min_reviews))
        .join(titles, "product_id", "inner")
        .select("product_id", "title", "review_count")
    )


def top_reviewed(most: DataFrame, k: int = TOP_REVIEWED_K) -> DataFrame:
    """The ``k`` most reviewed products, ties by product id, ranked from 1."""
    order = [F.col("review_count").desc(), F.col("product_id").asc()]
    top = most.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "title",
        "review_count",
    )


def leaderboards(brands: DataFrame, store: DataFrame) -> DataFrame:
    """Best and worst rated brands and most reviewed products, from their published tables.

    One row per (board, rank): ``name`` is the brand or product id; brands have
    no title and products no mean score.
    """
    def board(name: str, rows: DataFrame, key: str, **missing: str) -> DataFrame:
        full = rows.withColumns({c: F.lit(None).cast(t) for c, t in missing.items()})
        return full.select(F.lit(name).alias("board"), "rank", F.col(key).alias("name"), "title", "review_count", "average_score")

    return (
        board("top_brands", top_brands(brands), "brand", title="string")
        .unionByName(board("bottom_brands", bottom_brands(brands), "brand", title="string"))
        .unionByName(board("most_reviewed", top_reviewed(store), "product_id", average_score="double"))
    )


def product_catalogue(titles: DataFrame, counts: DataFrame, brands: DataFrame) -> DataFrame:
    """Catalogue products with title, unique review count (0 if none) and sorted brands."""
    brand_lists = brands.groupBy("product_id").agg(
        F.sort_array(F.collect_set("brand")).alias("brands")
    )
    return (
        titles.join(counts, "product_id", "left")
        .join(brand_lists, "product_id", "left")
        .select(
            "product_id",
            "title",
            F.coalesce(F.col("review_count"), F.lit(0).cast("bigint")).alias("review_count"),
            F.coalesce(F.col("brands"), F.array().cast("array<string>")).alias("brands"),
        )
    )


def utc_month(seconds: Column) -> Column:
    """``yyyy-MM`` of an epoch time in UTC, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "yyyy-MM")


def monthly_score_distribution(reviews: DataFrame) -> DataFrame:
    """(product_id, month, score, review_count): raw reviews per product, month and star.

    ``month`` is the review's UTC calendar month as ``yyyy-MM``; rows with a
    null time or score are left out.  The counts combine map-side, so a very
    popular product costs one row per month and star per task.
    """
    month = utc_month(F.col("time"))
    return (
        reviews.where(F.col("time").isNotNull() & F.col("score").isNotNull())
        .groupBy("product_id", month.alias("month"), "score")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def copied_review_users(clean: DataFrame) -> DataFrame:
    """(user_id, copied_texts, products, copies): users whose same text appears under several products.

    Per user: how many distinct texts they posted under two or more products,
    how many distinct products those texts cover, and how many rows
    de-duplication removes for them.  Rows are first counted per (user, text,
    product), map-side, so a text copied millions of times shrinks to one row
    per product before it moves; one window over (user, text) then tells each
    of those rows how many products share its text.
    """
    per_product = clean.groupBy("user_id", "text", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    by_text = Window.partitionBy("user_id", "text")
    tagged = per_product.select(
        "user_id",
        "product_id",
        "_n",
        F.count(F.lit(1)).over(by_text).alias("_products"),
        (F.row_number().over(by_text.orderBy("product_id")) == 1).cast("int").alias("_first"),
    )
    copied = F.col("_products") >= 2
    per_user = tagged.groupBy("user_id").agg(
        F.sum(F.when(copied, F.col("_first")).otherwise(0)).cast("bigint").alias("copied_texts"),
        F.countDistinct(F.when(copied, F.col("product_id"))).cast("bigint").alias("products"),
        (F.sum("_n") - F.sum("_first")).cast("bigint").alias("copies"),
    )
    return per_user.where(F.col("copied_texts") > 0).select("user_id", "copied_texts", "products", "copies")


def brand_score_trend(unique: DataFrame, brands: DataFrame) -> DataFrame:
    """(brand, month, review_count, average_score): brand metrics per UTC month.

    Reviews are reduced to one row per product and month before they meet
    the brand rows, as in ``brand_metrics``; each brand row of a product
    counts, and reviews with a null time are left out.
    """
    month = utc_month(F.col("time"))
    sums = (
        unique.where(F.col("time").isNotNull())
        .groupBy("product_id", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum(F.col("score").cast("bigint")).alias("score_sum"),
            F.count("score").alias("n_scores"),
        )
    )
    per_brand = (
        sums.join(brands.select("product_id", "brand"), "product_id", "inner")
        .groupBy("brand", "month")
        .agg(
            F.sum("n_reviews").alias("review_count"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("n_scores").alias("n_scores"),
        )
    )
    return per_brand.select(
        "brand",
        "month",
        F.col("review_count").cast("bigint").alias("review_count"),
        (F.col("score_sum").cast("double") / F.nullif(F.col("n_scores"), F.lit(0)).cast("double")).alias(
            "average_score"
        ),
    )

"""Review cleaning, catalogue, counts and leaderboards over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.operators import metrics
from revspark.plans import inputs


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews without anonymous or incomplete rows."""
    return inputs.clean(spark, data_dir)


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unique reviews: one per (user_id, text) after cleaning."""
    return inputs.unique(spark, data_dir)


def servable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique reviews fit to serve, in the seven served fields."""
    return inputs.servable(spark, data_dir)


def product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue: one title per product."""
    return inputs.catalogue(spark, data_dir)


def review_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review cells keyed by (product_id, timestamp, user_id)."""
    return inputs.cells(spark, data_dir)


def title_review_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review cells keyed by (title_key, timestamp, user_id)."""
    return inputs.title_cells(spark, data_dir)


def score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw review's score against its time in milliseconds."""
    return metrics.score_series(inputs.reviews(spark, data_dir))


def anonymous_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of anonymous raw reviews (one row)."""
    return metrics.anonymous_average(inputs.reviews(spark, data_dir))


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique reviews per product."""
    return metrics.review_counts(inputs.unique_scores(spark, data_dir))


def most_reviewed(
    spark: SparkSession, data_dir: str, min_reviews: int = metrics.MOST_REVIEWED_MIN_REVIEWS
) -> DataFrame:
    """Products with at least ``min_reviews`` unique reviews, with catalogue titles."""
    counts = metrics.review_counts(inputs.unique_scores(spark, data_dir))
    return metrics.most_reviewed(counts, inputs.catalogue(spark, data_dir), min_reviews)


def top_reviewed(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = metrics.MOST_REVIEWED_MIN_REVIEWS,
    k: int = metrics.TOP_REVIEWED_K,
) -> DataFrame:
    """Leaderboard of the most reviewed products."""
    return metrics.top_reviewed(most_reviewed(spark, data_dir, min_reviews), k)


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products with title, unique review count and brands."""
    counts = metrics.review_counts(inputs.unique_scores(spark, data_dir))
    return metrics.product_catalogue(inputs.catalogue(spark, data_dir), counts, inputs.brands(spark, data_dir))


def scores_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of unique reviews, once per brand row of their product."""
    return metrics.scores_with_brand(inputs.unique_scores(spark, data_dir), inputs.brands(spark, data_dir))


def brand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean score per brand."""
    return metrics.brand_metrics(inputs.unique_scores(spark, data_dir), inputs.brands(spark, data_dir))


def top_brands(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = metrics.TOP_BRANDS_MIN_REVIEWS,
    k: int = metrics.TOP_BRANDS_K,
) -> DataFrame:
    """Best-rated brands with enough reviews."""
    return metrics.top_brands(brand_metrics(spark, data_dir), min_reviews, k)


def bottom_brands(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = metrics.TOP_BRANDS_MIN_REVIEWS,
    k: int = metrics.TOP_BRANDS_K,
) -> DataFrame:
    """Worst-rated brands with enough reviews."""
    return metrics.bottom_brands(brand_metrics(spark, data_dir), min_reviews, k)


def best_brands_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which brands rate best once anonymous and copied reviews are removed.

    The raw review and brand dumps go through cleaning, de-duplication, brand
    parsing and brand metrics to a leaderboard of brands with at least 100
    unique reviews.
    """
    return top_brands(spark, data_dir, min_reviews=100, k=metrics.TOP_BRANDS_K)


# Equivalent SQL (DuckDB dialect) over the raw tables, one constant per query.
_B = inputs
CLEAN_REVIEWS_SQL = _B.with_sql(_B.CLEAN_SQL) + "SELECT * FROM clean"
DEDUP_REVIEWS_SQL = _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL) + "SELECT * FROM uniq"
SERVABLE_REVIEWS_SQL = _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.SERVABLE_SQL) + "SELECT * FROM servable"
PRODUCT_TITLES_SQL = _B.with_sql(_B.CLEAN_SQL, _B.TITLES_SQL) + "SELECT * FROM titles"
REVIEW_CELLS_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.SERVABLE_SQL, _B.CELLS_SQL) + "SELECT * FROM cells"
)
TITLE_REVIEW_CELLS_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.SERVABLE_SQL, _B.TITLE_CELLS_SQL) + "SELECT * FROM title_cells"
)
SCORE_SERIES_SQL = "SELECT product_id, time * 1000 AS timestamp, score FROM reviews"
ANONYMOUS_AVERAGE_SQL = "SELECT avg(score) AS average_score FROM reviews WHERE user_id = 'unknown'"
REVIEW_COUNTS_SQL = _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.COUNTS_SQL) + "SELECT * FROM counts"
MOST_REVIEWED_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.COUNTS_SQL, _B.TITLES_SQL)
    + """SELECT c.product_id, t.title, c.review_count
FROM counts c JOIN titles t ON c.product_id = t.product_id
WHERE c.review_count >= 1000"""
)
TOP_REVIEWED_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.COUNTS_SQL, _B.TITLES_SQL)
    + """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY c.review_count DESC, c.product_id) AS INTEGER) AS rank,
         c.product_id, t.title, c.review_count
  FROM counts c JOIN titles t ON c.product_id = t.product_id
  WHERE c.review_count >= 1000)
WHERE rank <= 100"""
)
PRODUCT_CATALOGUE_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.COUNTS_SQL, _B.TITLES_SQL, _B.BRANDS_PARSED_SQL)
    + """SELECT t.product_id, t.title, CAST(coalesce(c.review_count, 0) AS BIGINT) AS review_count,
       coalesce(b.brands, CAST([] AS VARCHAR[])) AS brands
FROM titles t
LEFT JOIN counts c ON t.product_id = c.product_id
LEFT JOIN (SELECT product_id, list_sort(list(DISTINCT brand)) AS brands FROM brands GROUP BY product_id) b
  ON t.product_id = b.product_id"""
)
SCORES_WITH_BRAND_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.BRANDS_PARSED_SQL)
    + "SELECT u.product_id, u.score, b.brand FROM uniq u JOIN brands b ON u.product_id = b.product_id"
)
BRAND_METRICS_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.BRANDS_PARSED_SQL, _B.BRAND_METRICS_SQL_CTE)
    + "SELECT * FROM brand_metrics"
)


def leaderboard_sql(min_reviews: int, k: int, descending: bool) -> str:
    """Equivalent SQL of a brand leaderboard with the given threshold and size."""
    direction = "DESC" if descending else "ASC"
    return _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.BRANDS_PARSED_SQL, _B.BRAND_METRICS_SQL_CTE) + f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY average_score {direction}, brand) AS INTEGER) AS rank,
         brand, review_count, average_score,
         floor(average_score * 100 + 0.5) / 100 AS display_score
  FROM brand_metrics
  WHERE review_count >= {min_reviews} AND average_score IS NOT NULL)
WHERE rank <= {k}"""


TOP_BRANDS_SQL = leaderboard_sql(500, 25, descending=True)
BOTTOM_BRANDS_SQL = leaderboard_sql(500, 25, descending=False)
BEST_BRANDS_AFTER_CLEANING_SQL = leaderboard_sql(100, 25, descending=True)


def monthly_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews per product, month and star, for score charts."""
    return metrics.monthly_score_distribution(inputs.reviews(spark, data_dir))


def copied_review_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose identical text appears under several products, with what de-duplication removes."""
    return metrics.copied_review_users(inputs.clean(spark, data_dir))


def brand_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand review count and mean score per month, to see brands move on the leaderboard."""
    return metrics.brand_score_trend(inputs.unique_scores(spark, data_dir), inputs.brands(spark, data_dir))


BRAND_SCORE_TREND_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.BRANDS_PARSED_SQL)
    + """SELECT b.brand, strftime(to_timestamp(u.time), '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS review_count, avg(u.score) AS average_score
FROM uniq u JOIN brands b ON u.product_id = b.product_id
WHERE u.time IS NOT NULL
GROUP BY b.brand, strftime(to_timestamp(u.time), '%Y-%m')"""
)
MONTHLY_SCORE_DISTRIBUTION_SQL = """SELECT product_id, strftime(to_timestamp(time), '%Y-%m') AS month, score,
       CAST(count(*) AS BIGINT) AS review_count
FROM reviews WHERE time IS NOT NULL AND score IS NOT NULL
GROUP BY product_id, strftime(to_timestamp(time), '%Y-%m'), score"""
COPIED_REVIEW_USERS_SQL = (
    _B.with_sql(_B.CLEAN_SQL)
    + """, per_text AS (
  SELECT user_id, text, count(*) AS n, count(DISTINCT product_id) AS p FROM clean GROUP BY user_id, text)
SELECT t.user_id, CAST(sum(CASE WHEN t.p >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS copied_texts,
       CAST((SELECT count(DISTINCT c.product_id) FROM clean c JOIN per_text x
               ON c.user_id = x.user_id AND c.text = x.text
             WHERE x.p >= 2 AND c.user_id = t.user_id) AS BIGINT) AS products,
       CAST(sum(t.n - 1) AS BIGINT) AS copies
FROM per_text t GROUP BY t.user_id
HAVING sum(CASE WHEN t.p >= 2 THEN 1 ELSE 0 END) > 0"""
)

"""Derived inputs shared by the queries: each is a lazy DataFrame over ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.operators import cleaning, indexes
from revspark.sources import dumps
from revspark.sources.tables import read_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(reviews(spark, data_dir))


def unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_reviews(clean(spark, data_dir))


def unique_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, score and time of the unique reviews, for counts and means."""
    return cleaning.dedup_scores(clean(spark, data_dir))


def servable(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.servable_reviews(unique(spark, data_dir))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.review_cells(servable(spark, data_dir))


def title_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.title_review_cells(servable(spark, data_dir))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.product_titles(clean(spark, data_dir))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexes.title_tokens(catalogue(spark, data_dir))


def title_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexes.title_postings(catalogue(spark, data_dir))


def keyword_postings(
    spark: SparkSession, data_dir: str, max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES
) -> DataFrame:
    return indexes.keyword_postings(tokens(spark, data_dir), max_occurrences)


def brand_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "brand_dump")


def brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.ingest_brand_dump(brand_dump(spark, data_dir))


def review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_dump")


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries")


# Equivalent SQL (DuckDB dialect) for the derived inputs above, as WITH-clause
# fragments over tables registered under their own names.  The queries'
# equivalent SQL is built from these and checked against the DataFrame plans.


def unicode_lower_sql(expr: str) -> str:
    """DuckDB lower-casing that agrees with Unicode (and Spark) on the two letters
    DuckDB's ``lower`` treats differently: capital dotted I becomes ``i`` plus a
    combining dot above, and a capital sigma ending a word becomes final sigma."""
    return (
        f"lower(regexp_replace(replace({expr}, chr(304), 'i' || chr(775)), "
        r"'(\pL)' || chr(931) || '(\PL|$)', '\1' || chr(962) || '\2', 'g'))"
    )

WS = r"[ \t\n\v\f\r]"

CLEAN_SQL = """clean AS (
  SELECT * FROM reviews
  WHERE user_id <> '' AND user_id <> 'unknown'
    AND product_id <> '' AND title <> '' AND text <> ''
)"""

UNIQUE_SQL = """uniq AS (
  SELECT product_id, title, price, user_id, profile_name, helpfulness, score, time, summary, text
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, text
      ORDER BY time NULLS LAST, product_id NULLS LAST, user_id NULLS LAST, score NULLS LAST,
               title NULLS LAST, text NULLS LAST, summary NULLS LAST, profile_name NULLS LAST,
               helpfulness NULLS LAST, price NULLS LAST) AS rn
    FROM clean)
  WHERE rn = 1
)"""

SERVABLE_SQL = """servable AS (
  SELECT product_id, title, user_id, profile_name, CAST(score AS FLOAT) AS score,
         time AS timestamp, text
  FROM uniq
  WHERE title <> '' AND text <> '' AND lower(user_id) <> 'unknown'
    AND score IS NOT NULL AND time IS NOT NULL
)"""

CELLS_SQL = """cells AS (
  SELECT product_id, title, user_id, profile_name, score, timestamp, text,
         printf('%010d_%s', timestamp, user_id) AS cell_key
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id, timestamp, user_id
      ORDER BY score, title, text, profile_name NULLS LAST) AS rn
    FROM servable)
  WHERE rn = 1
)"""

TITLE_CELLS_SQL = """title_cells AS (
  SELECT title_key, product_id, title, user_id, score, timestamp, text,
         printf('%010d_%s', timestamp, user_id) AS cell_key
  FROM (
    SELECT *, """ + unicode_lower_sql("title") + """ AS title_key, row_number() OVER (
      PARTITION BY """ + unicode_lower_sql("title") + """, timestamp, user_id
      ORDER BY product_id, score, title, text, profile_name NULLS LAST) AS rn
    FROM servable)
  WHERE rn = 1
)"""

TITLES_SQL = """titles AS (
  SELECT product_id, title
  FROM (
    SELECT product_id, title, row_number() OVER (
      PARTITION BY product_id ORDER BY time NULLS LAST, title NULLS LAST) AS rn
    FROM clean)
  WHERE rn = 1
)"""

TOKENS_SQL = """tokens AS (
  SELECT unnest(list_filter(regexp_split_to_array(""" + unicode_lower_sql("title") + """, '[^a-z0-9'']+'), lambda t: t <> '')) AS keyword,
         product_id
  FROM titles
)"""

OCCURRENCES_SQL = """occurrences AS (
  SELECT keyword, CAST(count(*) AS BIGINT) AS occurrences FROM tokens GROUP BY keyword
)"""

KEYWORD_POSTINGS_SQL = """kpost AS (
  SELECT DISTINCT t.keyword, t.product_id
  FROM tokens t JOIN occurrences o ON t.keyword = o.keyword
  WHERE o.occurrences <= 100001
)"""

TITLE_POSTINGS_SQL = """tpost AS (
  SELECT """ + unicode_lower_sql("title") + """ AS title_key, product_id FROM titles WHERE product_id <> '' AND title <> ''
)"""

BRANDS_PARSED_SQL = (
    """brand_parsed AS (
  SELECT line_no, line,
         CASE WHEN pos > 0 THEN substr(line, 1, pos - 1) END AS product_id,
         CASE WHEN pos > 0 THEN regexp_replace(substr(line, pos + 1), '^"""
    + WS
    + "+|"
    + WS
    + """+$', '', 'g') END AS brand,
         pos
  FROM (SELECT line_no, line, instr(line, ' ') AS pos FROM brand_dump)
),
brand_checked AS (
  SELECT *, CASE WHEN pos = 0 THEN 'no_space'
                 WHEN product_id = '' THEN 'blank_id'
                 WHEN brand = '' THEN 'blank_brand' END AS reason
  FROM brand_parsed
),
brands AS (
  SELECT line_no, product_id, brand FROM brand_checked WHERE reason IS NULL
)"""
)

BRAND_METRICS_SQL_CTE = """brand_metrics AS (
  SELECT b.brand, CAST(count(*) AS BIGINT) AS review_count, avg(u.score) AS average_score
  FROM uniq u JOIN brands b ON u.product_id = b.product_id
  GROUP BY b.brand
)"""

COUNTS_SQL = """counts AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS review_count FROM uniq GROUP BY product_id
)"""

MATCHES_SQL = """exact AS (
  SELECT q.query_id, tp.product_id
  FROM search_queries q JOIN tpost tp ON """ + unicode_lower_sql("q.query") + """ = tp.title_key
  WHERE q.query <> ''
),
qtok AS (
  SELECT query_id, keyword, count(*) AS m
  FROM (SELECT query_id,
               unnest(list_filter(regexp_split_to_array(""" + unicode_lower_sql("query") + """, '[^a-z0-9'']+'), lambda t: t <> '')) AS keyword
        FROM search_queries WHERE query IS NOT NULL)
  GROUP BY query_id, keyword
),
hits AS (
  SELECT qt.query_id, kp.product_id, CAST(sum(qt.m) AS BIGINT) AS hits
  FROM qtok qt JOIN kpost kp ON qt.keyword = kp.keyword
  GROUP BY qt.query_id, kp.product_id
),
merged AS (
  SELECT coalesce(e.query_id, h.query_id) AS query_id,
         coalesce(e.product_id, h.product_id) AS product_id,
         e.product_id IS NOT NULL AS is_exact,
         CAST(coalesce(h.hits, 0) AS BIGINT) AS hits
  FROM exact e FULL OUTER JOIN hits h ON e.query_id = h.query_id AND e.product_id = h.product_id
),
matches AS (
  SELECT query_id, rank, product_id, is_exact, hits FROM (
    SELECT query_id, CAST(row_number() OVER (
             PARTITION BY query_id
             ORDER BY is_exact DESC, CASE WHEN is_exact THEN 0 ELSE hits END DESC, product_id) AS INTEGER) AS rank,
           product_id, is_exact, hits
    FROM merged)
  WHERE rank <= 50
)"""


def with_sql(*ctes: str) -> str:
    """Join WITH-clause fragments into one WITH clause."""
    return "WITH " + ",\n".join(ctes) + "\n"

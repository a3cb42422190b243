"""Jobs that publish keyed lookup tables and brand metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.operators import cleaning, metrics
from revspark.plans import inputs
from revspark.session import new_run_dir
from revspark.sources import dumps, snapshots
from revspark.sources.tables import read_table


def publish_review_cells(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Fully refresh the review-cell lookup table, files organised by product_id."""
    path = table_path or new_run_dir(spark, "review_cells") + "/table"
    snapshots.publish(inputs.cells(spark, data_dir), path, key=["product_id", "cell_key"])
    return snapshots.read_published(spark, path)


def build_title_review_tables(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Build and publish the by-title review lookup table, organised by title_key."""
    path = table_path or new_run_dir(spark, "title_review_cells") + "/table"
    snapshots.publish(inputs.title_cells(spark, data_dir), path, key=["title_key", "cell_key"])
    return snapshots.read_published(spark, path)


def refresh_most_reviewed_store(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = metrics.MOST_REVIEWED_MIN_REVIEWS,
    store_path: str | None = None,
) -> DataFrame:
    """Upsert fresh most-reviewed products into the keyed store, deleting nothing.

    The store at ``store_path`` starts from the ``published_counts`` table and
    then from its own current version.  The new version becomes current only
    once fully written.
    """
    path = store_path or new_run_dir(spark, "most_reviewed_store") + "/table"
    counts = metrics.review_counts(inputs.unique_scores(spark, data_dir))
    updates = metrics.most_reviewed(counts, inputs.catalogue(spark, data_dir), min_reviews)
    started = snapshots.current_version(spark, path) is not None
    current = snapshots.read_published(spark, path) if started else read_table(spark, data_dir, "published_counts")
    current = current.select("product_id", "title", "review_count")
    snapshots.publish(snapshots.upsert_by_key(current, updates, "product_id"), path, key="product_id")
    return snapshots.read_published(spark, path)


def build_brand_metrics_from_lines(spark: SparkSession, reviews: DataFrame, brand_lines: DataFrame, out: str) -> DataFrame:
    """Brand dump lines and raw reviews to the published brand metrics table.

    Writes the rejected brand lines, replaces the metrics table with a new
    version (brands no longer present vanish) and returns it read back.
    """
    parsed = dumps.parse_brand_lines(brand_lines).checkpoint()
    snapshots.publish(parsed.where("reason is not null").select("line_no", "line", "reason"), f"{out}/rejected_brand_lines")
    brands = parsed.where("reason is null").select("line_no", "product_id", "brand")
    unique = cleaning.dedup_scores(cleaning.clean_reviews(reviews))
    snapshots.publish(metrics.brand_metrics(unique, brands), f"{out}/brand_metrics", key="brand")
    return snapshots.read_published(spark, f"{out}/brand_metrics")


def build_brand_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole brand job over the reviews and brand_dump tables."""
    out = out_dir or new_run_dir(spark, "brand_metrics")
    return build_brand_metrics_from_lines(spark, inputs.reviews(spark, data_dir), inputs.brand_dump(spark, data_dir), out)


def refresh_leaderboards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the published brand metrics and most-reviewed store, then draw the leaderboards from them."""
    out = out_dir or new_run_dir(spark, "leaderboards")
    brands = build_brand_metrics(spark, data_dir, out)
    store = refresh_most_reviewed_store(spark, data_dir, store_path=f"{out}/most_reviewed_store")
    return metrics.leaderboards(brands, store)


# Equivalent SQL (DuckDB dialect) over the raw tables, one constant per query.
_B = inputs
PUBLISH_REVIEW_CELLS_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.SERVABLE_SQL, _B.CELLS_SQL) + "SELECT * FROM cells"
)
BUILD_TITLE_REVIEW_TABLES_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.SERVABLE_SQL, _B.TITLE_CELLS_SQL) + "SELECT * FROM title_cells"
)
REFRESH_MOST_REVIEWED_STORE_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.COUNTS_SQL, _B.TITLES_SQL)
    + """, updates AS (
  SELECT c.product_id, t.title, c.review_count
  FROM counts c JOIN titles t ON c.product_id = t.product_id WHERE c.review_count >= 1000)
SELECT * FROM updates
UNION ALL
SELECT product_id, title, review_count FROM published_counts
WHERE product_id NOT IN (SELECT product_id FROM updates)"""
)
BUILD_BRAND_METRICS_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.BRANDS_PARSED_SQL, _B.BRAND_METRICS_SQL_CTE)
    + "SELECT * FROM brand_metrics"
)
REFRESH_LEADERBOARDS_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.COUNTS_SQL, _B.TITLES_SQL, _B.BRANDS_PARSED_SQL, _B.BRAND_METRICS_SQL_CTE)
    + """, updates AS (
  SELECT c.product_id, t.title, c.review_count
  FROM counts c JOIN titles t ON c.product_id = t.product_id WHERE c.review_count >= 1000),
store AS (
  SELECT * FROM updates
  UNION ALL
  SELECT product_id, title, review_count FROM published_counts
  WHERE product_id NOT IN (SELECT product_id FROM updates)),
rated AS (SELECT * FROM brand_metrics WHERE review_count >= 500 AND average_score IS NOT NULL),
boards AS (
  SELECT 'top_brands' AS board, row_number() OVER (ORDER BY average_score DESC, brand) AS rank,
         brand AS name, NULL AS title, review_count, average_score, 25 AS k FROM rated
  UNION ALL
  SELECT 'bottom_brands', row_number() OVER (ORDER BY average_score, brand), brand, NULL, review_count, average_score, 25
  FROM rated
  UNION ALL
  SELECT 'most_reviewed', row_number() OVER (ORDER BY review_count DESC, product_id), product_id, title, review_count, NULL, 100
  FROM store)
SELECT board, CAST(rank AS INTEGER) AS rank, name, title, review_count, average_score FROM boards WHERE rank <= k"""
)

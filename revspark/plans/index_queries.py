"""Title and keyword indexes and nested review lists over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators import cleaning, indexes
from revspark.plans import inputs
from revspark.session import new_run_dir
from revspark.sources import snapshots


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tokens of every catalogue title, repeats kept."""
    return inputs.tokens(spark, data_dir)


def reviews_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's servable reviews as one oldest-first list."""
    return indexes.reviews_by_product(inputs.servable(spark, data_dir))


def reviews_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servable reviews nested per lower-cased title across products."""
    return indexes.reviews_by_title(inputs.servable(spark, data_dir))


def products_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title index with sorted product ids."""
    return indexes.products_by_title(inputs.catalogue(spark, data_dir))


def overfrequent_keywords(
    spark: SparkSession, data_dir: str, max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES
) -> DataFrame:
    """Keywords too common to index, with their token counts."""
    return indexes.overfrequent_keywords(inputs.tokens(spark, data_dir), max_occurrences)


def products_by_keyword(
    spark: SparkSession, data_dir: str, max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES
) -> DataFrame:
    """Keyword index with sorted product ids."""
    return indexes.products_by_keyword(inputs.tokens(spark, data_dir), max_occurrences)


def build_keyword_index(
    spark: SparkSession,
    data_dir: str,
    max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES,
    out_dir: str | None = None,
) -> DataFrame:
    """Build, publish and audit the keyword index in one job.

    Publishes the postings (keyword, product_id, occurrences) keyed by keyword
    and the dropped keywords with their counts; returns the published postings.
    The token counts are computed once and feed both tables.
    """
    out = out_dir or new_run_dir(spark, "keyword_index")
    clean = cleaning.clean_reviews(inputs.reviews(spark, data_dir))
    tokens = indexes.title_tokens(cleaning.product_titles(clean))
    pairs = indexes.keyword_pair_counts(tokens).checkpoint()
    dropped = indexes.keyword_occurrences(pairs).where(F.col("occurrences") > F.lit(max_occurrences)).checkpoint()
    kept = indexes.without_keywords(pairs, dropped)
    postings = kept.join(indexes.keyword_occurrences(kept), "keyword").select("keyword", "product_id", "occurrences")
    snapshots.publish(postings, f"{out}/keyword_postings", key="keyword")
    snapshots.publish(dropped, f"{out}/dropped_keywords")
    return snapshots.read_published(spark, f"{out}/keyword_postings")


# Equivalent SQL (DuckDB dialect) over the raw tables, one constant per query.
_B = inputs
_INDEX_BASE = (_B.CLEAN_SQL, _B.TITLES_SQL, _B.TOKENS_SQL, _B.OCCURRENCES_SQL)
TITLE_TOKENS_SQL = _B.with_sql(_B.CLEAN_SQL, _B.TITLES_SQL, _B.TOKENS_SQL) + "SELECT keyword, product_id FROM tokens"
PRODUCTS_BY_TITLE_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.TITLES_SQL, _B.TITLE_POSTINGS_SQL)
    + "SELECT title_key, list_sort(list(product_id)) AS product_ids FROM tpost GROUP BY title_key"
)
OVERFREQUENT_KEYWORDS_SQL = _B.with_sql(*_INDEX_BASE) + "SELECT * FROM occurrences WHERE occurrences > 100001"
PRODUCTS_BY_KEYWORD_SQL = (
    _B.with_sql(*_INDEX_BASE, _B.KEYWORD_POSTINGS_SQL)
    + "SELECT keyword, list_sort(list(product_id)) AS product_ids FROM kpost GROUP BY keyword"
)
BUILD_KEYWORD_INDEX_SQL = (
    _B.with_sql(*_INDEX_BASE, _B.KEYWORD_POSTINGS_SQL)
    + "SELECT k.keyword, k.product_id, o.occurrences FROM kpost k JOIN occurrences o ON k.keyword = o.keyword"
)
_NESTED_PRODUCT = """SELECT product_id, CAST(count(*) AS BIGINT) AS review_count,
       list(struct_pack(productId := product_id, title := title, userId := user_id,
                        profileName := profile_name, score := score, timestamp := timestamp, text := text)
            ORDER BY timestamp, user_id, product_id, score, title, text, profile_name NULLS LAST) AS reviews
FROM servable GROUP BY product_id"""
REVIEWS_BY_PRODUCT_SQL = _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.SERVABLE_SQL) + _NESTED_PRODUCT
REVIEWS_BY_TITLE_SQL = (
    _B.with_sql(_B.CLEAN_SQL, _B.UNIQUE_SQL, _B.SERVABLE_SQL)
    + """SELECT """ + _B.unicode_lower_sql("title") + """ AS title_key, CAST(count(*) AS BIGINT) AS review_count,
       list(struct_pack(productId := product_id, title := title, userId := user_id,
                        score := score, timestamp := timestamp, text := text)
            ORDER BY timestamp, user_id, product_id, score, title, text, profile_name NULLS LAST) AS reviews
FROM servable GROUP BY """ + _B.unicode_lower_sql("title") + """"""
)

"""Title and keyword indexes and nested review lists.

Indexes are kept long, one row per (key, product_id) posting, which is how
they are published and joined.  The nested forms (``product_ids`` arrays and
per-product review lists) are built only at the edges, for export.

The keyword cap drops keywords whose token count exceeds ``max_occurrences``
whole, by an anti-join against the short list of such keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.functions.expressions import not_blank, tokens_of
from revspark.session import checkpoint_root

MAX_KEYWORD_OCCURRENCES = 100001

_PRODUCT_REVIEW_FIELDS = ["productId", "title", "userId", "profileName", "score", "timestamp", "text"]
_TITLE_REVIEW_FIELDS = ["productId", "title", "userId", "score", "timestamp", "text"]
_SOURCE_COLUMN = {
    "productId": "product_id",
    "title": "title",
    "userId": "user_id",
    "profileName": "profile_name",
    "score": "score",
    "timestamp": "timestamp",
    "text": "text",
}


def title_tokens(titles: DataFrame) -> DataFrame:
    """One row per keyword occurrence in each catalogue title: (keyword, product_id)."""
    return titles.select(F.explode(tokens_of(F.col("title"))).alias("keyword"), "product_id")


def keyword_pair_counts(tokens: DataFrame) -> DataFrame:
    """(keyword, product_id, n): occurrences of a keyword in one product's title."""
    return tokens.groupBy("keyword", "product_id").agg(F.count(F.lit(1)).alias("n"))


def keyword_occurrences(pairs: DataFrame) -> DataFrame:
    """(keyword, occurrences): token count per keyword, repeats included."""
    return pairs.groupBy("keyword").agg(F.sum("n").cast("bigint").alias("occurrences"))


def overfrequent_keywords(
    tokens: DataFrame, max_occurrences: int = MAX_KEYWORD_OCCURRENCES
) -> DataFrame:
    """Keywords with more than ``max_occurrences`` token rows, and their count."""
    counts = tokens.groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > F.lit(max_occurrences))


def without_keywords(postings: DataFrame, dropped: DataFrame) -> DataFrame:
    """``postings`` without the keywords of ``dropped``, a stored table of one row per keyword.

    Few keywords are too common to index, but each has very many postings.
    They go first, so that no later join or grouping gathers them in one task.
    """
    return postings.join(dropped.select("keyword"), "keyword", "left_anti")


def keyword_postings(tokens: DataFrame, max_occurrences: int = MAX_KEYWORD_OCCURRENCES) -> DataFrame:
    """Distinct (keyword, product_id) postings of indexable keywords."""
    checkpoint_root(tokens.sparkSession)
    dropped = overfrequent_keywords(tokens, max_occurrences).checkpoint()
    return without_keywords(tokens.select("keyword", "product_id"), dropped).distinct()


def products_by_keyword(
    tokens: DataFrame, max_occurrences: int = MAX_KEYWORD_OCCURRENCES
) -> DataFrame:
    """Keyword index: each indexable keyword with its sorted product ids."""
    return (
        keyword_postings(tokens, max_occurrences)
        .groupBy("keyword")
        .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))
    )


def title_postings(titles: DataFrame) -> DataFrame:
    """(title_key, product_id) postings of the non-blank catalogue.

    The catalogue has one title per product, so the pairs are already distinct.
    """
    return titles.where(not_blank("product_id") & not_blank("title")).select(
        F.lower("title").alias("title_key"), "product_id"
    )


def products_by_title(titles: DataFrame) -> DataFrame:
    """Title index: each lower-cased title with its sorted product ids."""
    return (
        title_postings(titles)
        .groupBy("title_key")
        .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))
    )


def _nested_reviews(servable: DataFrame, key: F.Column, key_name: str, fields: list[str]) -> DataFrame:
    # The fields in review order, so that sorting the structs sorts the reviews; a missing name comes last.
    order = ["timestamp", "userId", "productId", "score", "title", "text"]
    entry = F.struct(
        *[F.col(_SOURCE_COLUMN[f]).alias(f) for f in order], F.col("profile_name").isNull().alias("_unnamed"), F.col("profile_name").alias("profileName")
    )
    nested = servable.groupBy(key.alias(key_name)).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    return nested.select(
        key_name,
        F.size("_entries").cast("bigint").alias("review_count"),
        F.transform("_entries", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("reviews"),
    )


def reviews_by_product(servable: DataFrame) -> DataFrame:
    """Each product's servable reviews as one oldest-first list of JSON-named structs."""
    return _nested_reviews(servable, F.col("product_id"), "product_id", _PRODUCT_REVIEW_FIELDS)


def reviews_by_title(servable: DataFrame) -> DataFrame:
    """Servable reviews per lower-cased title across products, oldest first, no profile name."""
    return _nested_reviews(servable, F.lower("title"), "title_key", _TITLE_REVIEW_FIELDS)

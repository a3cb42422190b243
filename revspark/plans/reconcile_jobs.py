"""Comparison of earlier text exports with the lookup tables built from the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators import cleaning, indexes
from revspark.plans import inputs
from revspark.session import new_run_dir
from revspark.sources import snapshots, textfiles
from revspark.sources.tables import read_table

ENTRY = ["table_name", "key", "timestamp", "user_id", "product_id"]


def _entries(df: DataFrame, table_name: str | F.Column, key: str, review: bool) -> DataFrame:
    """Rows as entries of a lookup table: a review by time and user, or else a product."""
    name = F.lit(table_name) if isinstance(table_name, str) else table_name
    time, user, product = (F.col(c) if held else F.lit(None) for c, held in (("timestamp", review), ("user_id", review), ("product_id", not review)))
    return df.select(
        name.alias("table_name"), F.col(key).alias("key"), time.cast("bigint").alias("timestamp"), user.cast("string").alias("user_id"), product.cast("string").alias("product_id")
    )


def new_entries(reviews: DataFrame, max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES) -> DataFrame:
    """The entries of the four lookup tables that ``reviews`` give."""
    clean = cleaning.clean_reviews(reviews)
    servable = cleaning.servable_reviews(cleaning.dedup_reviews(clean)).checkpoint()
    titles = cleaning.product_titles(clean).checkpoint()
    by_keyword = indexes.keyword_postings(indexes.title_tokens(titles), max_occurrences)
    return (
        _entries(cleaning.review_cells(servable), "reviews_by_product_id", "product_id", True)
        .unionByName(_entries(cleaning.title_review_cells(servable), "reviews_by_title", "title_key", True))
        .unionByName(_entries(indexes.title_postings(titles), "products_by_title", "title_key", False))
        .unionByName(_entries(by_keyword, "products_by_keyword", "keyword", False))
    )


def compare_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct entry with ``is_old`` and ``is_new``; nulls equal each other.

    Both sides are grouped together, so copies of an entry are merged before
    they move and no join meets a hot key.
    """
    sides = old.select(*ENTRY, F.lit(True).alias("is_old"), F.lit(False).alias("is_new"))
    sides = sides.unionByName(new.select(*ENTRY, F.lit(False).alias("is_old"), F.lit(True).alias("is_new")))
    return sides.groupBy(*ENTRY).agg(F.max("is_old").alias("is_old"), F.max("is_new").alias("is_new"))


def reconcile_old_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the newly built lookup tables keep, lack and add against earlier exports, key by key.

    Publishes the entries that only one side has (``differences``, with the
    side) and the export lines that give no entry (``unreadable_lines``).
    """
    out = out_dir or new_run_dir(spark, "reconciled_exports")
    reviews, unread = textfiles.parse_review_json_lines(read_table(spark, data_dir, "review_exports").select("export_name", "line"))
    lines = read_table(spark, data_dir, "posting_lines").select("index_name", "line")
    postings = textfiles.parse_posting_lines(lines)
    no_posting = lines.where(F.col("line").isNull() | ~F.col("line").rlike(r"(?s)\A[^\t]+\t+[^\t]"))
    unread = unread.select(F.col("export_name").alias("table_name"), "line").unionByName(no_posting.select(F.col("index_name").alias("table_name"), "line"))
    snapshots.publish(unread, f"{out}/unreadable_lines")

    old = _entries(reviews, F.col("export_name"), "key", True).unionByName(_entries(postings, F.col("index_name"), "key", False))
    compared = compare_entries(old, new_entries(inputs.reviews(spark, data_dir))).checkpoint()
    one_side = compared.where("is_old <> is_new").select(*ENTRY, F.when(F.col("is_old"), "old").otherwise("new").alias("side"))
    snapshots.publish(one_side, f"{out}/differences", key=["table_name", "key"])
    return compared.groupBy("table_name", "key").agg(
        F.count_if("is_old").alias("old_entries"), F.count_if("is_new").alias("new_entries"), F.count_if(F.expr("is_old AND is_new")).alias("common_entries")
    )

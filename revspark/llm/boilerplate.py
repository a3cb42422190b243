"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.near_duplicates import near_duplicates
from revspark.llm.storage import apart, documents, saved

# Of the lines of a site with some 500 distinct pages, 98 in 100 stand on one page and 1 in 100 on more than two.
MAX_PAGE_RATIO = 0.005
MIN_PAGES = 3


def _line_keys(text: F.Column) -> F.Column:
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def _page_lines(docs: DataFrame, host: F.Column, text: str) -> tuple[DataFrame, DataFrame]:
    """(_host, _page, _line) of each distinct page's lines, and (_host, _pages): how many such pages there are."""
    given = docs.where(F.col(text).isNotNull())
    groups = near_duplicates(given.select("doc_id", F.col(text).alias("text"))).where("doc_id IS NOT NULL")
    groups = saved(groups.groupBy("doc_id").agg(F.min("class_id").alias("_class")), "site-copies")
    keyed = given.select(F.col("doc_id").cast("long").alias("doc_id"), host.alias("_host"), F.xxhash64(text).alias("_text"), F.array_distinct(_line_keys(F.col(text))).alias("_lines"))
    placed = keyed.join(groups, "doc_id", "left").select("_host", F.coalesce("_class", "_text").alias("_page"), "_lines")
    placed = saved(placed, "site-pages")
    lines = placed.select("_host", "_page", F.explode("_lines").alias("_line")).where(F.col("_line") != F.xxhash64(F.lit(""))).distinct()
    pages = placed.select("_host", "_page").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    return lines, pages


def drop_site_boilerplate(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``docs`` without the lines found on more than ``max_ratio`` of their host's pages.

    A line counts once a page, whitespace at its ends aside, and must be on at
    least ``min_pages`` pages of the host; blank lines always stay.  The columns
    stay as they are and no row is dropped: a text of boilerplate alone becomes
    empty.  Null texts stay null and are no pages; rows without a host are one
    host.

    Copies and near copies of a text count as one page of a host.  What they
    share is their content, and which of them to keep is not decided here.

    Other columns may have any names.

    Lines are counted per task before they are shuffled.  A host has at most
    (lines a page) / max_ratio such lines, so its list stays short.
    """
    name = F.coalesce(F.col(host).cast("string"), F.lit("\u0000"))
    lines, pages = _page_lines(docs, name, text)
    counted = lines.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_n"))
    common = (
        counted.where(F.col("_n") >= min_pages)
        .join(pages, "_host")
        .where(F.col("_n") > F.col("_pages") * max_ratio)
        .groupBy("_host")
        .agg(F.collect_set("_line").alias("_common"))
    )
    common = saved(common, "site-lines")
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_common", F.xxhash64(F.trim(line))))
    cleaned = F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    own = apart(docs, "_host", "_common")
    return own.withColumn("_host", name).join(common, "_host", "left").withColumn(text, cleaned).select(*own.columns).toDF(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats across its pages."""
    return drop_site_boilerplate(documents(spark, data_dir))

"""Whole job from raw dump files to published lookup tables and the answers drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.functions.expressions import not_blank
from revspark.operators import cleaning, indexes, merging, search
from revspark.plans import inputs
from revspark.plans.ingest_jobs import DUMP_RECORDS_SQL, ingest_dump_records, kept_reviews, record_counts, rejected_records
from revspark.session import new_run_dir
from revspark.sources.table_sets import Table, TableSet
from revspark.sources.tables import read_table

TITLE_CELL_SCHEMA = (
    "title_key string, product_id string, title string, user_id string, score float, timestamp long, text string, cell_key string"
)
LOOKUP_TABLES = {
    "review_cells": Table(merging.CELL_SCHEMA, ("product_id", "cell_key")),
    "title_review_cells": Table(TITLE_CELL_SCHEMA, ("title_key", "cell_key")),
    "title_postings": Table("title_key string, product_id string", ("title_key",)),
    "keyword_postings": Table("keyword string, product_id string", ("keyword",)),
    "rejected_records": Table("dump_file string, block_no long, record_no int, field_count int, fields array<string>", ("dump_file",)),
    "ingest_counts": Table("outcome string, row_count long", ("outcome",)),
}
ANSWER_TABLES = {
    "answers": Table(
        "kind string, request_id long, product_id string, rank int, review_count long, first_time long, last_time long",
        ("kind", "request_id", "rank"),
    ),
    "answered_reviews": Table(
        "kind string, key string, timestamp long, user_id string, product_id string, title string, score float, text string",
        ("kind", "key", "timestamp", "user_id"),
    ),
}


def publish_lookup_tables(
    spark: SparkSession, blocks: DataFrame, out: str, max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES
) -> TableSet:
    """Dump blocks to review cells, title cells and both indexes, which all become current together.

    Dump files that an earlier run has parsed are not parsed again.
    """
    records = ingest_dump_records(spark, blocks, f"{out}/records")
    clean = cleaning.clean_reviews(kept_reviews(records))
    servable = cleaning.servable_reviews(cleaning.dedup_reviews(clean)).checkpoint()
    titles = cleaning.product_titles(clean).checkpoint()
    tables = TableSet(spark, f"{out}/lookup", LOOKUP_TABLES)
    tables.stage("review_cells", cleaning.review_cells(servable))
    tables.stage("title_review_cells", cleaning.title_review_cells(servable))
    tables.stage("title_postings", indexes.title_postings(titles))
    tables.stage("keyword_postings", indexes.keyword_postings(indexes.title_tokens(titles), max_occurrences))
    tables.stage("rejected_records", rejected_records(records))
    tables.stage("ingest_counts", record_counts(records))
    tables.commit()
    return tables


def _spans(cells: DataFrame, *keys: str) -> DataFrame:
    """Number of cells and their first and last time, by ``keys``."""
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("review_count"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )


def answer_requests(
    tables: TableSet, queries: DataFrame, products: DataFrame, titles: DataFrame, limit: int = search.SEARCH_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Answers of three request tables from published tables, and the reviews they answer with.

    Answers have one row for each request and product.  Reviews are given once
    for each product ('product') or title ('title') that any request asks for,
    oldest first, however many requests that are.
    """
    cells, title_cells = tables.read("review_cells"), tables.read("title_review_cells")
    matches = search.search_products(queries, tables.read("title_postings"), tables.read("keyword_postings"), limit).select(
        F.lit("search").alias("kind"), F.col("query_id").alias("request_id"), "product_id", "rank"
    )
    asked = products.where("product_id IS NOT NULL").select(F.lit("product").alias("kind"), "request_id", "product_id", F.lit(None).cast("int").alias("rank"))
    wanted = matches.unionByName(asked).checkpoint()
    found_cells = search.cells_of(cells, wanted)
    by_product = wanted.join(_spans(found_cells, "product_id"), "product_id", "left").where("kind = 'search' OR review_count > 0")

    keyed = titles.where(not_blank("title")).select("request_id", F.lower("title").alias("title_key"))
    found_titles = search.cells_of(title_cells, keyed, "title_key")
    by_title = keyed.join(_spans(found_titles, "title_key", "product_id"), "title_key").withColumns(
        {"kind": F.lit("title"), "rank": F.lit(None).cast("int")}
    )
    columns = ["kind", "request_id", "product_id", "rank", F.coalesce("review_count", F.lit(0)).alias("review_count"), "first_time", "last_time"]
    reviews = [
        found.select(F.lit(kind).alias("kind"), F.col(key).alias("key"), "timestamp", "user_id", "product_id", "title", "score", "text")
        for found, kind, key in ((found_cells, "product", "product_id"), (found_titles, "title", "title_key"))
    ]
    return by_product.select(*columns).unionByName(by_title.select(*columns)), reviews[0].unionByName(reviews[1])


def answer_requests_from_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the lookup tables from the review dump, then answer every search and lookup from them."""
    out = out_dir or new_run_dir(spark, "dump_requests")
    lookup = publish_lookup_tables(spark, inputs.review_dump(spark, data_dir), out)
    requests = [read_table(spark, data_dir, name) for name in ("search_queries", "product_requests", "title_requests")]
    answers, reviews = answer_requests(lookup, *requests)
    results = TableSet(spark, f"{out}/results", ANSWER_TABLES)
    results.stage("answers", answers)
    results.stage("answered_reviews", reviews)
    results.commit()
    return results.read("answers")


# Equivalent SQL (DuckDB dialect), with the dump's rows in place of the reviews.
ANSWER_REQUESTS_FROM_DUMP_SQL = (
    inputs.with_sql(
        DUMP_RECORDS_SQL,
        """reviews AS (
  SELECT product_id, title, price, user_id, profile_name, helpfulness, score, time, summary, text
  FROM dump_records WHERE len(fields) = 10)""",
        inputs.CLEAN_SQL,
        inputs.TITLES_SQL,
        inputs.TOKENS_SQL,
        inputs.OCCURRENCES_SQL,
        inputs.KEYWORD_POSTINGS_SQL,
        inputs.TITLE_POSTINGS_SQL,
        inputs.UNIQUE_SQL,
        inputs.SERVABLE_SQL,
        inputs.CELLS_SQL,
        inputs.TITLE_CELLS_SQL,
        inputs.MATCHES_SQL,
    )
    + """SELECT 'search' AS kind, m.query_id AS request_id, m.product_id, m.rank, count(c.product_id) AS review_count,
       min(c.timestamp) AS first_time, max(c.timestamp) AS last_time
FROM matches m LEFT JOIN cells c ON m.product_id = c.product_id GROUP BY ALL
UNION ALL
SELECT 'product', r.request_id, r.product_id, NULL, count(*), min(c.timestamp), max(c.timestamp)
FROM product_requests r JOIN cells c ON r.product_id = c.product_id GROUP BY ALL
UNION ALL
SELECT 'title', r.request_id, c.product_id, NULL, count(*), min(c.timestamp), max(c.timestamp)
FROM title_requests r JOIN title_cells c ON """
    + inputs.unicode_lower_sql("r.title")
    + """ = c.title_key WHERE r.title <> '' GROUP BY ALL"""
)

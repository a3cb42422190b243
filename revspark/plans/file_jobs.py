"""Text exports and imports: TSV review files, nested JSON and posting lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators import indexes
from revspark.plans import inputs
from revspark.session import new_run_dir
from revspark.sources import snapshots, textfiles
from revspark.sources.tables import read_table


def write_review_tsv(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = textfiles.ROWS_PER_FILE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the raw review table as unquoted TSV files; return the lines read back."""
    path = out_dir or new_run_dir(spark, "review_tsv")
    textfiles.write_tsv(inputs.reviews(spark, data_dir), path, rows_per_file)
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_review_tsv_files(spark: SparkSession, path: str, rejects_dir: str | None = None) -> DataFrame:
    """Read review TSV files; reports wrong-width lines with their field count.

    The rejected lines are written under ``rejects_dir`` (a new run folder by
    default); the typed review rows are returned.
    """
    rows, rejects = textfiles.read_review_tsv(spark, path)
    snapshots.publish(rejects, rejects_dir or new_run_dir(spark, "review_tsv_rejects"))
    return rows


def export_review_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One line per product: its id, a tab and the JSON array of its reviews."""
    lines = textfiles.review_json_lines(indexes.reviews_by_product(inputs.servable(spark, data_dir)), "product_id")
    path = out_dir or new_run_dir(spark, "reviews_by_product_json")
    return _write_lines(spark, lines, "product_id", path)


def export_title_review_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One line per title key: the key, a tab and the JSON array of its reviews."""
    lines = textfiles.review_json_lines(indexes.reviews_by_title(inputs.servable(spark, data_dir)), "title_key")
    path = out_dir or new_run_dir(spark, "reviews_by_title_json")
    return _write_lines(spark, lines, "title_key", path)


def _write_lines(spark: SparkSession, lines: DataFrame, key: str, path: str) -> DataFrame:
    lines = lines.checkpoint()
    lines.select("line").write.text(path)
    return lines.select(key, "line")


def import_review_json(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Earlier nested review exports back to one row per review.

    Rejected lines are kept under ``rejects_dir`` (a new run folder by default),
    and their number per export beside it, under ``<rejects_dir>_counts``.
    """
    exports = read_table(spark, data_dir, "review_exports")
    rows, rejects = textfiles.parse_review_json_lines(exports)
    out = rejects_dir or new_run_dir(spark, "review_json_rejects")
    snapshots.publish(rejects, out)
    kept = snapshots.read_published(spark, out)
    snapshots.publish(kept.groupBy("export_name").agg(F.count(F.lit(1)).alias("rejected")), f"{out}_counts")
    return rows.select(
        "export_name", "key", "product_id", "title", "user_id", "profile_name", "score", "timestamp", "text"
    )


def export_postings(
    spark: SparkSession,
    data_dir: str,
    max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES,
    out_dir: str | None = None,
) -> DataFrame:
    """Title and keyword indexes as ragged posting lines, each index in its own files."""
    out = out_dir or new_run_dir(spark, "posting_lines")
    titles = inputs.catalogue(spark, data_dir)
    by_title = textfiles.posting_lines(indexes.products_by_title(titles), "title_key").select(
        F.lit("products_by_title").alias("index_name"), F.col("title_key").alias("key"), "line"
    )
    by_keyword = textfiles.posting_lines(
        indexes.products_by_keyword(indexes.title_tokens(titles), max_occurrences), "keyword"
    ).select(F.lit("products_by_keyword").alias("index_name"), F.col("keyword").alias("key"), "line")
    lines = by_title.unionByName(by_keyword).checkpoint()
    lines.select("index_name", "line").write.partitionBy("index_name").text(out)
    return lines


def import_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier posting lines back to distinct (index_name, key, product_id) triples."""
    lines = read_table(spark, data_dir, "posting_lines").select("index_name", "line")
    return textfiles.parse_posting_lines(lines).select("index_name", "key", "product_id")


def load_text_table(
    spark: SparkSession,
    text_path: str,
    table_name: str,
    columns_ddl: str,
    database: str | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Load tab-separated text into a managed table through a temporary external table.

    An external table is defined over the files (no quoting or escaping), the
    managed table is overwritten from it, and the external table is dropped,
    which leaves the files in place.  Returns the managed table.  Without a
    ``database`` the table goes to a new database of its own in a new run
    folder, so nothing published earlier is replaced unless a caller names it.
    """
    db = database or f"revspark_{uuid.uuid4().hex[:12]}"
    location = database_location or new_run_dir(spark, "warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    external = f"`{db}`.`{table_name}_text_{uuid.uuid4().hex[:8]}`"
    managed = f"`{db}`.`{table_name}`"
    spark.sql(
        f"CREATE TABLE {external} ({columns_ddl}) USING csv "
        f"OPTIONS (path '{text_path}', sep '\\t', quote '', escape '', header 'false', mode 'PERMISSIVE')"
    )
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {managed} ({columns_ddl}) USING parquet")
        spark.sql(f"INSERT OVERWRITE TABLE {managed} SELECT * FROM {external}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {external}")
    return spark.table(managed)


# Equivalent SQL (DuckDB dialect) over the raw tables, one constant per query.
_TSV_FIELD = "coalesce(regexp_replace(CAST({c} AS VARCHAR), '[\\t\\r\\n]', ' ', 'g'), '')"
WRITE_REVIEW_TSV_SQL = (
    "SELECT concat_ws(chr(9), "
    + ", ".join(
        _TSV_FIELD.format(c=c)
        for c in ["product_id", "title", "price", "user_id", "profile_name", "helpfulness", "score", "time", "summary", "text"]
    )
    + ") AS line FROM reviews"
)
IMPORT_POSTINGS_SQL = """SELECT DISTINCT index_name, key, product_id FROM (
  SELECT index_name, f[1] AS key, unnest(list_filter(f[2:], lambda x: x <> '')) AS product_id
  FROM (SELECT index_name, string_split(line, chr(9)) AS f FROM posting_lines))
WHERE key <> ''"""

"""Ingest of the raw dumps and the whole build jobs.

Parsed records, kept and rejected alike, go into a new folder for each commit.
Only then are the dump files noted as done, in one file.  A rerun after a stop
skips these and parses the others again, so that every dump file counts exactly
once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.functions.expressions import REVIEW_COLUMNS
from revspark.operators import cleaning, indexes
from revspark.plans import inputs
from revspark.session import new_run_dir
from revspark.sources import dumps, snapshots

FILES_PER_COMMIT = 64
DONE_SCHEMA = "dump_file string, commit string"


def _done_dump_files(spark: SparkSession, records_path: str) -> DataFrame:
    """(dump_file, commit) of every dump file whose records are completely written."""
    try:
        return spark.read.schema(DONE_SCHEMA).parquet(f"{records_path}.done")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], DONE_SCHEMA)
        raise


def _commit_records(spark: SparkSession, blocks: DataFrame, records_path: str) -> None:
    """Write the records of ``blocks``, then note their dump files as done.

    The note is one file, so it appears whole or not at all.  Records without
    it are never read, and their dump files are parsed again.
    """
    commit = uuid.uuid4().hex
    path = f"{records_path}/commit={commit}"
    _parsed_records(blocks).write.parquet(path)
    done = spark.read.parquet(path).select("dump_file").distinct().withColumn("commit", F.lit(commit))
    done.coalesce(1).write.mode("append").parquet(f"{records_path}.done")


def _read_records(spark: SparkSession, blocks: DataFrame, records_path: str) -> DataFrame:
    commits = [r["commit"] for r in _done_dump_files(spark, records_path).select("commit").distinct().collect()]
    schema = _parsed_records(blocks).schema
    if not commits:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{records_path}/commit={c}" for c in sorted(commits)])


def ingest_dump_records(spark: SparkSession, dump: DataFrame, records_path: str) -> DataFrame:
    """Parse ``dump`` into ``records_path`` in one pass, skipping dump files already ingested.

    Returns the parsed records table (all runs), with columns dump_file,
    block_no, record_no, status ('kept' or 'rejected'), fields (of rejected
    records) and the ten review columns.
    """
    done = _done_dump_files(spark, records_path).select("dump_file")
    _commit_records(spark, dump.join(done, "dump_file", "left_anti"), records_path)
    return _read_records(spark, dump, records_path)


def ingest_dump_files(
    spark: SparkSession,
    path: str,
    records_path: str,
    files_per_commit: int = FILES_PER_COMMIT,
    crlf: bool = False,
) -> DataFrame:
    """Parse raw dump text files under ``path`` into ``records_path``, restartable per group of files.

    The files are listed once; each commit reads only its own files, and files
    of finished commits are skipped, so a rerun after a stop takes every file
    exactly once.
    """
    listed = dumps.read_review_dump_text(spark, path, crlf)
    finished = {r["dump_file"] for r in _done_dump_files(spark, records_path).collect()}
    todo = [f for f in sorted(set(listed.inputFiles())) if f not in finished]
    for start in range(0, len(todo), files_per_commit):
        chunk = todo[start : start + files_per_commit]
        _commit_records(spark, dumps.read_review_dump_text(spark, chunk, crlf), records_path)
    return _read_records(spark, listed, records_path)


def _parsed_records(blocks: DataFrame) -> DataFrame:
    return dumps.parse_review_records(blocks).select(
        "dump_file",
        "block_no",
        "record_no",
        F.when(F.col("ingest_reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("ingest_reason").isNotNull(), F.col("fields")).alias("fields"),
        *REVIEW_COLUMNS,
    )


def kept_reviews(records: DataFrame) -> DataFrame:
    """The raw review table from ingested records."""
    return records.where(F.col("status") == "kept").select(*REVIEW_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records without ten fields, with where they came from."""
    return records.where(F.col("status") == "rejected").select(
        "dump_file", "block_no", "record_no", F.size("fields").alias("field_count"), "fields"
    )


def record_counts(records: DataFrame) -> DataFrame:
    """(outcome, row_count): kept records and those rejected for their field count."""
    return records.groupBy(
        F.when(F.col("status") == "kept", F.lit("kept")).otherwise(F.lit("field_count")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def ingest_review_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the review dump into the raw review table, restartable per dump file.

    Writes the parsed records (kept rows and rejects) under ``out_dir`` and
    the kept and rejected counts as a published table; returns the kept rows.
    """
    out = out_dir or new_run_dir(spark, "review_ingest")
    records = ingest_dump_records(spark, inputs.review_dump(spark, data_dir), f"{out}/records")
    snapshots.publish(record_counts(records), f"{out}/counts")
    return kept_reviews(records)


def rejected_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump record that does not reach serving, with the first failing check."""
    return dumps.rejected_review_records(inputs.review_dump(spark, data_dir))


def review_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and skipped records of the review dump and lines of the brand dump."""
    return dumps.ingest_counts(inputs.review_dump(spark, data_dir), inputs.brand_dump(spark, data_dir))


def ingest_brand_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the brand dump; publish the brands, the rejected lines and the counts.

    Returns the published brands (line_no, product_id, brand).
    """
    out = out_dir or new_run_dir(spark, "brand_ingest")
    parsed = dumps.parse_brand_lines(inputs.brand_dump(spark, data_dir)).checkpoint()
    snapshots.publish(
        parsed.where(F.col("reason").isNull()).select("line_no", "product_id", "brand"),
        f"{out}/brands",
        key="product_id",
    )
    snapshots.publish(parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"), f"{out}/rejected")
    snapshots.publish(
        parsed.groupBy(F.coalesce("reason", F.lit("kept")).alias("outcome")).agg(
            F.count(F.lit(1)).alias("row_count")
        ),
        f"{out}/counts",
    )
    return snapshots.read_published(spark, f"{out}/brands")


def rejected_brand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand dump lines that parsing skips, with the reason."""
    return dumps.rejected_brand_lines(inputs.brand_dump(spark, data_dir))


def build_search_tables_from_blocks(
    spark: SparkSession,
    blocks: DataFrame,
    out: str,
    max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES,
) -> DataFrame:
    """Dump blocks to the published review cells, title index and keyword index.

    The cleaned reviews are materialised once and feed both branches: unique
    reviews, servable reviews and cells on one, the catalogue and both
    indexes on the other.  Returns (table_name, row_count) per published table.
    """
    records = ingest_dump_records(spark, blocks, f"{out}/records")
    snapshots.publish(record_counts(records), f"{out}/ingest_counts")
    # The records are already written; both branches re-read them filtered.
    clean = cleaning.clean_reviews(kept_reviews(records))

    cells = cleaning.review_cells(cleaning.servable_reviews(cleaning.dedup_reviews(clean)))
    snapshots.publish(cells, f"{out}/review_cells", key=["product_id", "cell_key"])

    titles = cleaning.product_titles(clean).checkpoint()
    title_postings = indexes.title_postings(titles)
    snapshots.publish(title_postings, f"{out}/title_postings", key="title_key")

    pairs = indexes.keyword_pair_counts(indexes.title_tokens(titles)).checkpoint()
    dropped = indexes.keyword_occurrences(pairs).where(F.col("occurrences") > F.lit(max_occurrences)).checkpoint()
    snapshots.publish(
        indexes.without_keywords(pairs, dropped).select("keyword", "product_id"),
        f"{out}/keyword_postings",
        key="keyword",
    )
    snapshots.publish(dropped, f"{out}/dropped_keywords")

    counts = [
        snapshots.read_published(spark, f"{out}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in ("review_cells", "title_postings", "keyword_postings")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def build_search_tables(
    spark: SparkSession,
    data_dir: str,
    max_occurrences: int = indexes.MAX_KEYWORD_OCCURRENCES,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole build job: the review dump table to the three published search tables."""
    out = out_dir or new_run_dir(spark, "search_tables")
    return build_search_tables_from_blocks(spark, inputs.review_dump(spark, data_dir), out, max_occurrences)


# Equivalent SQL (DuckDB dialect) over the raw tables, one constant per query.
_B = inputs
_FIELD = "replace(regexp_replace(substr(line, instr(line, ':') + 1), '^{ws}+|{ws}+$', '', 'g'), '\\', '')".format(
    ws=_B.WS
)
_SCORE = r"""CASE WHEN regexp_full_match(fields[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN
    CASE WHEN regexp_matches(fields[7], '[eE]') THEN TRY_CAST(trunc(TRY_CAST(fields[7] AS DOUBLE)) AS INTEGER)
         ELSE (CASE WHEN starts_with(fields[7], '-') THEN -1 ELSE 1 END)
              * TRY_CAST(CASE WHEN regexp_extract(fields[7], '^[+-]?([0-9]*)', 1) = '' THEN '0'
                              ELSE regexp_extract(fields[7], '^[+-]?([0-9]*)', 1) END AS INTEGER) END END"""
_TIME = r"CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN TRY_CAST(fields[8] AS BIGINT) END"
DUMP_RECORDS_SQL = (
    """dump_lines AS (
  SELECT dump_file, block_no, unnest(range(1, len(lines) + 1)) AS i,
         regexp_replace(unnest(lines), '^"""
    + _B.WS
    + "+|"
    + _B.WS
    + """+$', '', 'g') AS line
  FROM (SELECT dump_file, block_no, string_split(block, chr(10)) AS lines FROM review_dump)
),
dump_marked AS (
  SELECT *, instr(line, ':') = 0 AS is_sep,
         sum(CASE WHEN instr(line, ':') = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY dump_file, block_no ORDER BY i ROWS UNBOUNDED PRECEDING) AS seg
  FROM dump_lines
),
dump_fields AS (
  SELECT dump_file, block_no, seg, list("""
    + _FIELD
    + """ ORDER BY i) AS fields
  FROM dump_marked WHERE NOT is_sep
  GROUP BY dump_file, block_no, seg
),
dump_records AS (
  SELECT dump_file, block_no,
         CAST(row_number() OVER (PARTITION BY dump_file, block_no ORDER BY seg) - 1 AS INTEGER) AS record_no,
         fields,
         CASE WHEN len(fields) = 10 THEN fields[1] END AS product_id,
         CASE WHEN len(fields) = 10 THEN fields[2] END AS title,
         CASE WHEN len(fields) = 10 THEN fields[3] END AS price,
         CASE WHEN len(fields) = 10 THEN fields[4] END AS user_id,
         CASE WHEN len(fields) = 10 THEN fields[5] END AS profile_name,
         CASE WHEN len(fields) = 10 THEN fields[6] END AS helpfulness,
         CASE WHEN len(fields) = 10 THEN """
    + _SCORE
    + """ END AS score,
         CASE WHEN len(fields) = 10 THEN """
    + _TIME
    + """ END AS time,
         CASE WHEN len(fields) = 10 THEN fields[9] END AS summary,
         CASE WHEN len(fields) = 10 THEN fields[10] END AS text
  FROM dump_fields
),
dump_checked AS (
  SELECT *, CASE WHEN len(fields) <> 10 THEN 'field_count'
                 WHEN score IS NULL OR time IS NULL THEN 'bad_number'
                 WHEN fields[2] = '' THEN 'blank_title'
                 WHEN fields[10] = '' THEN 'blank_text'
                 WHEN lower(fields[4]) = 'unknown' THEN 'anonymous' END AS reason
  FROM dump_records
)"""
)
INGEST_REVIEW_DUMP_SQL = (
    _B.with_sql(DUMP_RECORDS_SQL)
    + """SELECT product_id, title, price, user_id, profile_name, helpfulness, score, time, summary, text
FROM dump_records WHERE len(fields) = 10"""
)
REJECTED_REVIEW_RECORDS_SQL = (
    _B.with_sql(DUMP_RECORDS_SQL)
    + "SELECT dump_file, block_no, record_no, reason, fields FROM dump_checked WHERE reason IS NOT NULL"
)
REVIEW_INGEST_COUNTS_SQL = (
    _B.with_sql(DUMP_RECORDS_SQL, _B.BRANDS_PARSED_SQL)
    + """SELECT 'reviews' AS stage, coalesce(reason, 'kept') AS outcome, CAST(count(*) AS BIGINT) AS row_count
FROM dump_checked GROUP BY 2
UNION ALL
SELECT 'brands' AS stage, coalesce(reason, 'kept') AS outcome, CAST(count(*) AS BIGINT) AS row_count
FROM brand_checked GROUP BY 2"""
)
INGEST_BRAND_DUMP_SQL = _B.with_sql(_B.BRANDS_PARSED_SQL) + "SELECT line_no, product_id, brand FROM brands"
REJECTED_BRAND_LINES_SQL = (
    _B.with_sql(_B.BRANDS_PARSED_SQL) + "SELECT line_no, line, reason FROM brand_checked WHERE reason IS NOT NULL"
)

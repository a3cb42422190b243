"""Parsers for the raw review dump and the brand dump.

Review dump: records of ``label: value`` lines.  Any line with no colon ends a
record, as does the end of a block; every other line contributes one field,
the text after its first colon, stripped, with backslashes deleted.  Labels
carry no meaning: position decides the column.  Records of exactly ten fields
become review rows.

Brand dump: one ``product_id brand`` pair per line, split at the first space.

Both parsers keep every record with its outcome, so the kept rows, the rejects
and the ingest counts all come from one pass and always add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.functions.expressions import (
    REVIEW_COLUMNS,
    parse_integer,
    parse_truncated_score,
    strip_whitespace,
)

FIELD_COUNT = len(REVIEW_COLUMNS)

# Reject reasons, in the order they are checked.
REVIEW_REASONS = ["field_count", "bad_number", "blank_title", "blank_text", "anonymous"]
BRAND_REASONS = ["no_space", "blank_id", "blank_brand"]


def _field_value(line: Column) -> Column:
    """Text after the first colon, stripped, with every backslash deleted."""
    return F.regexp_replace(
        strip_whitespace(F.substr(line, F.instr(line, ":") + F.lit(1))), r"\\", ""
    )


def split_block_records(block: Column) -> Column:
    """``array<array<string>>``: the non-empty records of a block, fields in order.

    Lines are split at LF and stripped (CR included).  A colon-free line closes
    the current record; the higher-order ``aggregate`` walks the few lines of
    one block inside the JVM.
    """
    lines = F.transform(F.split(block, "\n", -1), strip_whitespace)
    empty_record = F.array().cast("array<string>")
    start = F.array(empty_record)

    def step(acc: Column, line: Column) -> Column:
        closed = F.concat(acc, F.array(empty_record))
        last = F.element_at(acc, -1)
        extended = F.concat(
            F.slice(acc, 1, F.size(acc) - 1),
            F.array(F.concat(last, F.array(_field_value(line)))),
        )
        return F.when(F.instr(line, ":") == 0, closed).otherwise(extended)

    records = F.aggregate(lines, start, step)
    return F.filter(records, lambda r: F.size(r) > 0)


def parse_review_records(dump: DataFrame) -> DataFrame:
    """One row per non-empty record of each block.

    Columns: dump_file, block_no, record_no (from 0 within the block), fields
    (the parsed strings), then the ten review columns (null unless the record
    has ten fields) and ``reason`` (the first failing check, null if kept for
    serving).  ``ingest_reason`` only looks at the field count.
    """
    exploded = dump.select(
        "dump_file",
        "block_no",
        F.posexplode(split_block_records(F.col("block"))).alias("record_no", "fields"),
    )
    ten = F.size("fields") == FIELD_COUNT
    cols = []
    for i, name in enumerate(REVIEW_COLUMNS):
        raw = F.when(ten, F.col("fields")[i])
        if name == "score":
            raw = parse_truncated_score(raw)
        elif name == "time":
            raw = parse_integer(raw)
        cols.append(raw.alias(name))
    parsed = exploded.select(
        "dump_file", "block_no", F.col("record_no").cast("int").alias("record_no"), "fields", *cols
    )
    return parsed.withColumn("ingest_reason", review_ingest_reason()).withColumn(
        "reason", review_reject_reason()
    )


def review_ingest_reason() -> Column:
    """Why a record cannot become a raw review row: only the field count matters."""
    return F.when(F.size("fields") != FIELD_COUNT, F.lit("field_count"))


def review_reject_reason() -> Column:
    """The first check a parsed record fails on its way to serving, or null."""
    fields = F.col("fields")
    return (
        F.when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when(F.col("score").isNull() | F.col("time").isNull(), F.lit("bad_number"))
        .when(fields[1] == "", F.lit("blank_title"))
        .when(fields[9] == "", F.lit("blank_text"))
        .when(F.lower(fields[3]) == "unknown", F.lit("anonymous"))
    )


def read_review_dump_text(spark: SparkSession, path: str | list[str], crlf: bool = False) -> DataFrame:
    """Read dump text files as (dump_file, block_no, block) rows.

    Blocks are blank-line separated; ``crlf`` selects CRLF line ends.  A gzip
    file is read by one task, so large dumps should arrive as many files.
    ``block_no`` is a per-file increasing identifier (not dense).
    """
    sep = "\r\n\r\n" if crlf else "\n\n"
    raw = spark.read.option("lineSep", sep).text(path)
    return raw.select(
        F.input_file_name().alias("dump_file"),
        F.monotonically_increasing_id().alias("block_no"),
        F.col("value").alias("block"),
    )


def parse_brand_lines(lines: DataFrame) -> DataFrame:
    """Split each (line_no, line) at its first space; add product_id, brand, reason."""
    line = F.col("line")
    pos = F.instr(line, " ")
    product_id = F.when(pos > 0, F.substr(line, F.lit(1), pos - F.lit(1)))
    brand = F.when(pos > 0, strip_whitespace(F.substr(line, pos + F.lit(1))))
    reason = (
        F.when(pos == 0, F.lit("no_space"))
        .when(product_id == "", F.lit("blank_id"))
        .when(brand == "", F.lit("blank_brand"))
    )
    return lines.select(
        "line_no", "line", product_id.alias("product_id"), brand.alias("brand"), reason.alias("reason")
    )


def ingest_brand_dump(brand_dump: DataFrame) -> DataFrame:
    """Kept brand pairs: (line_no, product_id, brand)."""
    return (
        parse_brand_lines(brand_dump)
        .where(F.col("reason").isNull())
        .select("line_no", "product_id", "brand")
    )


def rejected_brand_lines(brand_dump: DataFrame) -> DataFrame:
    """Skipped brand lines with the first failing check: (line_no, line, reason)."""
    return (
        parse_brand_lines(brand_dump)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "reason")
    )


def ingest_review_dump(dump: DataFrame) -> DataFrame:
    """The raw review table: ten typed columns from every ten-field record."""
    return (
        parse_review_records(dump)
        .where(F.col("ingest_reason").isNull())
        .select(*REVIEW_COLUMNS)
    )


def rejected_review_records(dump: DataFrame) -> DataFrame:
    """Every record that does not reach serving, with the first failing check."""
    return (
        parse_review_records(dump)
        .where(F.col("reason").isNotNull())
        .select("dump_file", "block_no", "record_no", "reason", "fields")
    )


def ingest_counts(dump: DataFrame, brand_dump: DataFrame) -> DataFrame:
    """Records and lines per (stage, outcome): 'kept' or the reject reason."""
    reviews = (
        parse_review_records(dump)
        .groupBy(F.coalesce("reason", F.lit("kept")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("reviews").alias("stage"), "outcome", "row_count")
    )
    brands = (
        parse_brand_lines(brand_dump)
        .groupBy(F.coalesce("reason", F.lit("kept")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("brands").alias("stage"), "outcome", "row_count")
    )
    return reviews.unionByName(brands)


def read_review_dump(spark: SparkSession, path: str, crlf: bool = False) -> DataFrame:
    """Review rows straight from dump text files (file, folder or glob, gzip or plain)."""
    return ingest_review_dump(read_review_dump_text(spark, path, crlf))


def read_brand_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Brand dump text files as (line_no, line); line_no increases in file order.

    Lines are split at LF only, so a trailing CR stays in the line and is
    stripped from the brand like other trailing whitespace.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def read_brand_dump(spark: SparkSession, path: str) -> DataFrame:
    """Kept (line_no, product_id, brand) pairs straight from brand dump text files."""
    return ingest_brand_dump(read_brand_dump_text(spark, path))

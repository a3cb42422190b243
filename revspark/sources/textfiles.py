"""Plain-text formats: unquoted TSV, nested JSON review exports and posting lines.

All are written with ``DataFrame.write.text`` and read with ``read.text`` plus
column expressions; the CSV reader is avoided because its quote handling and
width fixing would change the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspark.functions.expressions import (
    REVIEW_COLUMNS,
    REVIEW_SCHEMA,
    parse_integer,
    parse_truncated_score,
)

ROWS_PER_FILE = 100000

# JSON field names of a nested review and the column each maps to.
REVIEW_JSON_FIELDS = [
    ("productId", "product_id"),
    ("title", "title"),
    ("userId", "user_id"),
    ("profileName", "profile_name"),
    ("score", "score"),
    ("timestamp", "timestamp"),
    ("text", "text"),
]

REVIEW_JSON_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("productId", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("userId", T.StringType()),
            T.StructField("profileName", T.StringType()),
            T.StructField("score", T.FloatType()),
            T.StructField("timestamp", T.DoubleType()),
            T.StructField("text", T.StringType()),
        ]
    )
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_field(c: Column) -> Column:
    """A value safe for one TSV field: tab, CR and LF become a space; null becomes ''."""
    return F.coalesce(F.regexp_replace(c.cast("string"), "[\t\r\n]", " "), F.lit(""))


def tsv_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row: the values joined by tabs, nothing quoted."""
    cols = list(columns or df.columns)
    return df.select(F.concat_ws("\t", *[flatten_field(F.col(c)) for c in cols]).alias("line"))


def write_tsv(df: DataFrame, path: str, rows_per_file: int | None = ROWS_PER_FILE, mode: str = "errorifexists") -> None:
    """Write ``df`` as unquoted TSV text files of at most ``rows_per_file`` lines."""
    writer = tsv_lines(df).write.mode(mode)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.text(path)


def split_tsv(lines: DataFrame, width: int) -> DataFrame:
    """Split ``line`` at every tab; adds ``fields`` and ``field_count``, flags wrong widths."""
    return lines.select(
        "line", F.split(F.col("line"), "\t", -1).alias("fields")
    ).withColumn("field_count", F.size("fields")).withColumn("ok", F.col("field_count") == F.lit(width))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows of unquoted TSV files with a fixed schema, and the wrong-width lines.

    Strings are kept as read; integer columns accept an optional sign and
    digits, other numbers are read as decimals (integers truncated toward
    zero); unparsable numbers are null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    split = split_tsv(lines, len(schema.fields))
    cols = []
    for i, field in enumerate(schema.fields):
        value = F.col("fields")[i]
        if isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            value = parse_truncated_score(value).cast(field.dataType)
        elif isinstance(field.dataType, T.LongType):
            value = parse_integer(value)
        elif not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return split.where("ok").select(*cols), split.where(~F.col("ok")).select("line", "field_count")


def review_rows_from_fields(fields: Column) -> list[Column]:
    """The ten typed review columns from a ten-field array (numbers parsed, else null)."""
    out = []
    for i, name in enumerate(REVIEW_COLUMNS):
        value = fields[i]
        if name == "score":
            value = parse_truncated_score(value)
        elif name == "time":
            value = parse_integer(value)
        out.append(value.alias(name))
    return out


def read_review_tsv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed review rows from TSV lines, and the rejected lines with their field count."""
    split = split_tsv(lines, len(REVIEW_COLUMNS))
    rows = split.where("ok").select(*review_rows_from_fields(F.col("fields")))
    rejects = split.where(~F.col("ok")).select("line", "field_count")
    return rows, rejects


def read_review_tsv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read review TSV files (file, folder or glob) with the fixed review schema."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    rows, rejects = read_review_tsv_lines(lines)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in REVIEW_SCHEMA.fields]), rejects


def flat_key(c: Column) -> Column:
    """A key safe for the first field of a line: tab and LF become a space."""
    return F.regexp_replace(c, "[\t\n]", " ")


def review_json_lines(nested: DataFrame, key: str) -> DataFrame:
    """``(key, line)``: the key, a tab, then the JSON array of its ``reviews``."""
    return nested.select(
        key,
        F.concat(flat_key(F.col(key)), F.lit("\t"), F.to_json("reviews")).alias("line"),
    )


def parse_review_json_lines(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of nested review exports, one per array element, and the rejected lines.

    A line is rejected when it has no tab or its rest is not a JSON array of
    objects (a truncated array, a lone object, an array holding other values,
    or an array with anything but white space after it).
    """
    tab = F.instr("line", "\t")
    # Spark's parser stops at the end of the first value.  With the rest as the
    # first of two array elements, text after it breaks the whole.
    wrapped = F.concat(F.lit("["), F.substr(F.col("line"), tab + F.lit(1)), F.lit(", []]"))
    parsed = exports.select(
        "*",
        F.when(tab > 0, F.substr(F.col("line"), F.lit(1), tab - F.lit(1))).alias("key"),
        F.when(tab > 0, F.from_json(wrapped, T.ArrayType(REVIEW_JSON_SCHEMA), STRICT_JSON)).alias("_parts"),
    ).withColumn("_reviews", F.when(F.size("_parts") == 2, F.get("_parts", F.lit(0))))
    objects_only = ~F.exists("_reviews", lambda r: r.isNull())
    ok = F.col("_reviews").isNotNull() & objects_only
    rows = parsed.where(ok).select(
        *[c for c in exports.columns if c != "line"],
        "key",
        F.explode("_reviews").alias("_r"),
    )
    rows = rows.select(
        *[c for c in exports.columns if c != "line"],
        "key",
        *[
            (F.col("_r")[js].try_cast("long") if col == "timestamp" else F.col("_r")[js]).alias(col)
            for js, col in REVIEW_JSON_FIELDS
        ],
    )
    rejects = parsed.where(~ok).select(*exports.columns)
    return rows, rejects


def posting_lines(postings: DataFrame, key: str) -> DataFrame:
    """``(key, line)``: the key and its sorted product ids, all tab-separated."""
    return postings.select(
        key,
        F.concat_ws("\t", flat_key(F.col(key)), F.concat_ws("\t", "product_ids")).alias("line"),
    )


def parse_posting_lines(lines: DataFrame) -> DataFrame:
    """Distinct (key, product_id) pairs (plus other columns) from ragged posting lines."""
    others = [c for c in lines.columns if c != "line"]
    fields = F.split(F.col("line"), "\t", -1)
    pairs = lines.select(
        *others,
        fields[0].alias("key"),
        F.explode(F.filter(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(1))), lambda x: x != "")).alias(
            "product_id"
        ),
    )
    return pairs.where(F.col("key") != "").distinct()

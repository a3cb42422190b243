"""Schemas and column expressions used across the library.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten columns of a review record, in dump order.
REVIEW_COLUMNS = [
    "product_id",
    "title",
    "price",
    "user_id",
    "profile_name",
    "helpfulness",
    "score",
    "time",
    "summary",
    "text",
]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("helpfulness", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("time", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Review order: the deterministic tie-break used whenever one review must be
# chosen from several (de-duplication, cells, nested lists).  Every column is
# ascending with nulls last; strings compare by code point.
REVIEW_ORDER = [
    "time",
    "product_id",
    "user_id",
    "score",
    "title",
    "text",
    "summary",
    "profile_name",
    "helpfulness",
    "price",
]

# The seven fields a served review keeps.
SERVED_COLUMNS = ["product_id", "title", "user_id", "profile_name", "score", "timestamp", "text"]

# Title and query tokenizer: lower-case, then take every run of ASCII letters,
# digits and apostrophes.  Splitting at all other characters gives the same
# tokens, but takes several times as long.
TOKEN_PATTERN = "[a-z0-9']+"

# Leading or trailing whitespace: space, tab, LF, vertical tab, form feed, CR.
_EDGE_WHITESPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def is_blank(c: Column | str) -> Column:
    """True when the value is null or the empty string (whitespace is not blank)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing ASCII whitespace, CR and vertical tab included.

    Spark's ``trim`` only removes spaces, so a regular expression is used.
    """
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_truncated_score(s: Column) -> Column:
    """Parse a decimal number and truncate it toward zero; null if unparsable.

    ``'4.7'`` gives 4, ``'-0.5'`` gives 0 and ``'five'`` gives null.  Plain
    decimals keep their integer digits exactly (no floating-point rounding);
    numbers with an exponent go through a double.
    """
    digits = F.regexp_extract(s, r"^[+-]?([0-9]*)", 1)
    whole = _try_cast(F.when(digits == "", F.lit("0")).otherwise(digits), "int")
    plain = F.when(F.startswith(s, F.lit("-")), -whole).otherwise(whole)
    with_exponent = _try_cast(_try_cast(s, "double"), "int")
    return F.when(
        s.rlike(DECIMAL_NUMBER_PATTERN),
        F.when(s.rlike("[eE]"), with_exponent).otherwise(plain),
    )


def parse_integer(s: Column) -> Column:
    """Parse an optionally signed run of digits as a long; null otherwise."""
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), _try_cast(s, "bigint"))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def tokens_of(text: Column) -> Column:
    """Keyword tokens of a title, query or review text, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))


def cell_key(timestamp: Column, user_id: Column) -> Column:
    """Sortable cell key: the timestamp as ten zero-padded digits, '_', the user."""
    return F.format_string("%010d_%s", timestamp, user_id)


def order_columns(df: DataFrame, names: Sequence[str] = REVIEW_ORDER) -> list[Column]:
    """Ascending, nulls-last sort columns for the given names present in ``df``."""
    present = set(df.columns)
    return [F.col(n).asc_nulls_last() for n in names if n in present]

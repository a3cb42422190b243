"""Reject reasons and ingest counts for every stage that skips input rows.

``records`` are split but unchecked rows: a ``record`` column holding the
fields as ``array<string>``.  Each skipped row gets the first check it fails,
using the same predicates the readers and filters apply, so kept plus
rejected rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspark.functions.expressions import parse_integer, parse_truncated_score

STAGES = ("reviews", "titles", "brands")


def reject_reason(record: Column, stage: str) -> Column:
    """The first failing check of one split record for ``stage``, or null if kept."""
    if stage == "reviews":
        return (
            F.when(F.size(record) != 10, F.lit("field_count"))
            .when(
                parse_truncated_score(record[6]).isNull() | parse_integer(record[7]).isNull(), F.lit("bad_number")
            )
            .when(record[1] == "", F.lit("blank_title"))
            .when(record[9] == "", F.lit("blank_text"))
            .when(F.lower(record[3]) == "unknown", F.lit("anonymous"))
        )
    if stage == "titles":
        return (
            F.when(F.size(record) != 2, F.lit("field_count"))
            .when(record[0] == "", F.lit("blank_id"))
            .when(record[1] == "", F.lit("blank_title"))
        )
    if stage == "brands":
        return (
            F.when(F.size(record) != 2, F.lit("field_count"))
            .when(record[0] == "", F.lit("blank_id"))
            .when(record[1] == "", F.lit("blank_brand"))
        )
    raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")


def rejected_records(records: DataFrame, stage: str) -> DataFrame:
    """(stage, reason, record) for every record the stage skips."""
    return (
        records.select(F.lit(stage).alias("stage"), reject_reason(F.col("record"), stage).alias("reason"), "record")
        .where(F.col("reason").isNotNull())
    )


def ingest_counts(records: DataFrame, stage: str) -> DataFrame:
    """(stage, outcome, row_count): rows kept and rows skipped per reason."""
    return (
        records.groupBy(F.coalesce(reject_reason(F.col("record"), stage), F.lit("kept")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(stage).alias("stage"), "outcome", "row_count")
    )

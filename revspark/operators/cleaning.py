"""Cleaning, de-duplication, the product catalogue and stored review cells.

Picks of "the first row of a group" use ``row_number() == 1`` over a window.
Catalyst plans that as a ``WindowGroupLimit`` on both sides of the shuffle, so
a group holding a large share of the rows (a whole review copied many times)
is cut to one row per map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspark.functions.expressions import (
    REVIEW_ORDER,
    SERVED_COLUMNS,
    cell_key,
    not_blank,
    order_columns,
)

ANONYMOUS_USER = "unknown"


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop anonymous and incomplete reviews.

    Keeps a row when the user is not blank and not exactly ``unknown`` (the
    check is case-sensitive) and product id, title and text are not blank.
    Blank means null or ``''``; whitespace is not blank.  Columns pass through.
    """
    return reviews.where(
        not_blank("user_id")
        & (F.col("user_id") != F.lit(ANONYMOUS_USER))
        & not_blank("product_id")
        & not_blank("title")
        & not_blank("text")
    )


def first_in_group(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending, nulls last).

    When the keys include the review text, the window is partitioned by a
    64-bit hash of the keys ahead of the keys themselves: groups are
    unchanged, but the sort that forms them compares the hash as its leading
    fixed-width prefix instead of long texts.  Other picks keep plain key
    partitioning, which later joins on the same key can reuse.
    """
    partition = [F.xxhash64(*keys), *keys] if "text" in keys else list(keys)
    w = Window.partitionBy(*partition).orderBy(*order_columns(df, order))
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")


def dedup_reviews(clean: DataFrame) -> DataFrame:
    """One review per (user_id, text) across products: the first in review order.

    Text is compared exactly.  The same text from another user stays.
    """
    return first_in_group(clean, ["user_id", "text"], REVIEW_ORDER).select(*clean.columns)


def scores_by_text(clean: DataFrame) -> DataFrame:
    """The columns that tell copies apart and rate products, with a digest in place of the text."""
    return clean.select("user_id", _text_digest().alias("text"), "product_id", "score", "time")


def dedup_scores(clean: DataFrame) -> DataFrame:
    """(product_id, score, time) of the reviews that ``dedup_reviews`` keeps.

    Counts and means need no more.  A digest stands for the text, and columns
    that break ties only between equal products, times and scores are not read.
    """
    narrow = clean.select("user_id", F.sha2("text", 256).alias("text"), "product_id", "score", "time")
    return first_in_group(narrow, ["user_id", "text"], REVIEW_ORDER).select("product_id", "score", "time")


def product_titles(clean: DataFrame) -> DataFrame:
    """The catalogue: one title per product, from the earliest review.

    Ties on time go to the smallest title; null times come last.  Taken from
    cleaned reviews before de-duplication, so a product whose reviews are all
    copies still gets a title.
    """
    return first_in_group(
        clean.select("product_id", "title", "time"), ["product_id"], ["time", "title"]
    ).select("product_id", "title")


def servable_filter(unique: DataFrame) -> DataFrame:
    """Unique reviews fit to serve, all columns kept.

    Title and text must not be blank, the user must not be ``unknown`` in any
    case, and score and time must be present.
    """
    return unique.where(not_blank("title") & not_blank("text") & _named_and_rated())


def _named_and_rated() -> F.Column:
    return (F.lower(F.col("user_id")) != F.lit(ANONYMOUS_USER)) & F.col("score").isNotNull() & F.col("time").isNotNull()


def servable_reviews(unique: DataFrame) -> DataFrame:
    """Served projection: product_id, title, user_id, profile_name, score (float),
    timestamp (epoch seconds), text."""
    return servable_filter(unique).select(
        "product_id",
        "title",
        "user_id",
        "profile_name",
        F.col("score").cast("float").alias("score"),
        F.col("time").alias("timestamp"),
        "text",
    )


# Review order expressed on the served columns.  Servable rows are unique on
# (user_id, text), so these six columns already order any two of them.
SERVED_ORDER = ["timestamp", "product_id", "user_id", "score", "title", "text", "profile_name"]


def review_cells(servable: DataFrame) -> DataFrame:
    """Stored cells: one review per (product_id, timestamp, user_id).

    Two reviews by one user of one product at one time share a cell; the first
    in review order keeps it.  ``cell_key`` is the zero-padded timestamp, '_'
    and the user, so cells sort oldest first within a product.
    """
    cells = first_in_group(servable, ["product_id", "timestamp", "user_id"], SERVED_ORDER)
    return cells.select(*SERVED_COLUMNS, cell_key(F.col("timestamp"), F.col("user_id")).alias("cell_key"))


CELL_KEY = ["product_id", "timestamp", "user_id"]
BROADCAST_KEYS = 1_000_000


def _text_digest() -> F.Column:
    return F.unhex(F.sha2("text", 256))


def cell_keys(clean: DataFrame) -> DataFrame:
    """(product_id, timestamp, user_id, cell_key, texts): the cells that ``review_cells`` makes of cleaned reviews.

    ``texts`` are digests of the unique reviews that compete for the cell.
    Digests stand for the texts throughout, so that counting or choosing cells
    moves none of them between tasks; ``cells_at`` fetches those needed.
    """
    narrow = clean.select("user_id", _text_digest().alias("text"), "time", "product_id", "score")
    # Cleaned reviews have a title and a text.
    unique = first_in_group(narrow, ["user_id", "text"], REVIEW_ORDER).where(_named_and_rated())
    keys = unique.groupBy("product_id", F.col("time").alias("timestamp"), "user_id").agg(F.collect_list("text").alias("texts"))
    return keys.withColumn("cell_key", cell_key(F.col("timestamp"), F.col("user_id")))


def cells_at(clean: DataFrame, keys: DataFrame, few: bool = False) -> DataFrame:
    """The whole cells that ``keys``, rows of ``cell_keys``, name.

    With ``few`` keys, stored ones, reviews of other cells are left out before
    any are moved between tasks.
    """
    rows = servable_filter(clean).withColumnRenamed("time", "timestamp")
    if few and keys.count() <= BROADCAST_KEYS:
        # Equal hashes of different keys are told apart by the join below.
        near = keys.select(F.xxhash64(*CELL_KEY).alias("_near")).distinct()
        rows = rows.withColumn("_near", F.xxhash64(*CELL_KEY)).join(F.broadcast(near), "_near", "left_semi").drop("_near")
    competing = rows.join(keys.select(*CELL_KEY, "texts"), CELL_KEY).where(F.array_contains("texts", _text_digest())).drop("texts")
    cells = first_in_group(competing, CELL_KEY, REVIEW_ORDER).withColumn("score", F.col("score").cast("float"))
    return cells.select(*SERVED_COLUMNS, cell_key(F.col("timestamp"), F.col("user_id")).alias("cell_key"))


def title_review_cells(servable: DataFrame) -> DataFrame:
    """Title cells: one review per (lower(title), timestamp, user_id) across products."""
    keyed = servable.withColumn("title_key", F.lower("title"))
    cells = first_in_group(keyed, ["title_key", "timestamp", "user_id"], SERVED_ORDER)
    return cells.select(
        "title_key",
        "product_id",
        "title",
        "user_id",
        "score",
        "timestamp",
        "text",
        cell_key(F.col("timestamp"), F.col("user_id")).alias("cell_key"),
    )


__all__ = [
    "cell_keys",
    "cells_at",
    "clean_reviews",
    "dedup_reviews",
    "first_in_group",
    "product_titles",
    "review_cells",
    "servable_filter",
    "servable_reviews",
    "title_review_cells",
]
